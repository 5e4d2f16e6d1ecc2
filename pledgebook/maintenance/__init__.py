"""Table maintenance: compaction, upserts and incremental refreshes."""
