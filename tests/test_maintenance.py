"""Tests that merges and refreshes are idempotent and order-independent."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from pledgebook.functions.times import DAY_MS
from pledgebook.maintenance.compaction import write_compacted_copy
from pledgebook.maintenance.merges import CanonicalTransactions, CommitmentStatus
from pledgebook.sources.keyed import KeyedTable
from tests.comparison import assert_same_rows
from tests.rows import T0, make_dataframe


def test_repeated_compaction_keeps_distinct_logs_partitioned_by_day(spark, store):
    log = {"block_number": 1, "bid": None}
    opened_df = make_dataframe(
        spark, "opened", log, log, {"block_number": 2, "block_time": T0 + DAY_MS}
    )
    compacted_table = store.table("opened")
    write_compacted_copy(opened_df, compacted_table)
    write_compacted_copy(compacted_table.read(), compacted_table)
    assert_same_rows(compacted_table.read().drop("day"), opened_df.distinct())
    partition_dirs = sorted(
        Path(file).parent.name for file in compacted_table.read().inputFiles()
    )
    assert partition_dirs == ["day=2025-03-03", "day=2025-03-04"]


def test_older_log_does_not_overwrite_newer_log(spark, store):
    status = CommitmentStatus(store)

    def merge(**logs):
        stages = ("unopened", "opened", "processed")
        return status.merge(
            *(make_dataframe(spark, name, *logs.get(name, [])) for name in stages)
        )

    assert (
        merge(processed=[{"block_number": 5, "log_index": 1, "is_slash": False}]) == 1
    )
    older_logs = {
        "unopened": [{"block_number": 1}],
        "processed": [{"block_number": 5, "log_index": 0, "is_slash": True}],
    }
    assert [merge(**older_logs), merge(**older_logs)] == [1, 0]
    assert_same_rows(status.read(), [("c", "0xp", None, None, False, "honoured")])


def test_reorged_transaction_keeps_latest_block_after_interrupted_merge(
    spark, store, monkeypatch
):
    canonical = CanonicalTransactions(store)
    newer_df = make_dataframe(
        spark, "l1_transactions", {"block_hash": "0x2", "gas_used": None}
    )
    older_df = make_dataframe(
        spark, "l1_transactions", {"block_hash": "0x1"}, {"block_hash": "0x1"}
    )

    def raise_interrupted(*_):
        raise InterruptedError

    canonical.merge(newer_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        canonical.merge(older_df)
    assert [canonical.merge(older_df), canonical.merge(newer_df)] == [1, 0]
    assert_same_rows(canonical.read(), [(*newer_df.first(), 2)])
