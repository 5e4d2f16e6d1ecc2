"""Deduplication and aggregation of the raw logs, shared by many queries.

The log tables have no primary key: they contain duplicate rows, and a commitment can be logged
again with different values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.hexadecimal import ensure_prefix
from pledgebook.operators.selection import first_per_key, last_per_key
from pledgebook.schemas import LOG_IDENTITY


def get_latest_logs(
    logs: DataFrame, *columns: str, key: str = "commitment_index"
) -> DataFrame:
    """Return ``key`` and ``columns`` from the latest log for each key."""
    projected = logs.select(*dict.fromkeys([key, *columns, *LOG_IDENTITY]))
    return last_per_key(projected, [key], LOG_IDENTITY).select(key, *columns)


def get_earliest_logs(
    logs: DataFrame, *columns: str, key: str = "commitment_index"
) -> DataFrame:
    """Return ``key`` and ``columns`` from the earliest log for each key."""
    projected = logs.select(*dict.fromkeys([key, *columns, *LOG_IDENTITY]))
    return first_per_key(projected, [key], LOG_IDENTITY).select(key, *columns)


def get_processed_commitments(
    opened: DataFrame, processed: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` of each commitment's latest opened log with its latest ``is_slash``."""
    return get_latest_logs(opened, *columns).join(
        get_latest_logs(processed, "is_slash"), "commitment_index"
    )


def get_referenced_hashes(opened: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of each opened row and the L1 transaction it references as ``tx_hash``."""
    if "txn_hash" not in opened.columns:
        raise ValueError(
            f"Commitments need a txn_hash column, but have only {opened.columns}."
        )
    return opened.select(*columns, ensure_prefix("txn_hash").alias("tx_hash"))


def get_inclusion_blocks(l1_transactions: DataFrame) -> DataFrame:
    """Return the highest L1 block that includes each ``tx_hash``, as ``landed_block``."""
    return l1_transactions.groupBy("tx_hash").agg(
        F.max("block_number").alias("landed_block")
    )
