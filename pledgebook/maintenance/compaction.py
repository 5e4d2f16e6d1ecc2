"""Compaction for tables that have accumulated duplicates and small files from frequent appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.numbers import sum_wei
from pledgebook.functions.times import calendar_day
from pledgebook.schemas import LOG_IDENTITY
from pledgebook.sources.keyed import KeyedTable
from pledgebook.sources.store import Table

SMALL_COMMIT_BYTES = 16 * 1024**2


def write_compacted_copy(logs_df: DataFrame, destination: Table) -> None:
    """Overwrite ``destination`` with deduplicated logs, in chain order and partitioned by ``day``.

    Rebalancing writes one file for a low-volume day and splits a high-volume day across as many
    tasks as needed.
    """
    rebalanced_df = (
        logs_df.distinct()
        .withColumn("day", calendar_day("block_time"))
        .hint("rebalance", "day")
    )
    destination.replace(
        rebalanced_df.sortWithinPartitions("day", *LOG_IDENTITY), split_by=["day"]
    )


def reconcile_copy(opened_df: DataFrame, compacted_df: DataFrame) -> DataFrame:
    """Report daily source row counts with the compacted row count, block range and bid total."""
    before_df = opened_df.groupBy(calendar_day("block_time").alias("day")).agg(
        F.count("*").alias("rows_before")
    )
    after_df = compacted_df.groupBy("day").agg(
        F.count("*").alias("rows_after"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        sum_wei("bid").alias("total_bid_wei"),
    )
    return before_df.join(after_df, "day", "full")


def compact_table(table: Table) -> None:
    """Compact a table into a single commit of well-sized files without changing its contents.

    The latest commit's label is preserved, so a stream that replays its last batch still skips it.
    Run this only from the table's writer, or while the writer is stopped.
    """
    keyed_table = KeyedTable.recognize(table)
    if keyed_table:
        keyed_table.compact()
    else:
        table.fold()


def compact_small_commits(table: Table) -> None:
    """Compact the table if its average commit size is below ``SMALL_COMMIT_BYTES``.

    When run periodically, this makes the directory count scale with the table's size rather than
    its age, and rewrites at most ``SMALL_COMMIT_BYTES`` per commit.
    """
    num_commits = len(table.commits())
    if num_commits > 1 and table.location().size() < num_commits * SMALL_COMMIT_BYTES:
        table.fold()
