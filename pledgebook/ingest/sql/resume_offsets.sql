SELECT 'unopened' AS table_name, coalesce(max(block_number) + 1, 0) AS next_block FROM unopened
UNION ALL SELECT 'opened', coalesce(max(block_number) + 1, 0) FROM opened
UNION ALL SELECT 'processed', coalesce(max(block_number) + 1, 0) FROM processed
UNION ALL SELECT 'new_l1_blocks', coalesce(max(block_number) + 1, 0) FROM new_l1_blocks
UNION ALL SELECT 'l1_transactions', coalesce(max(block_number) + 1, 0) FROM l1_transactions
UNION ALL SELECT 'missing_table', 0
