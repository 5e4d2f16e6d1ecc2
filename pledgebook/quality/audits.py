"""Data quality audits for the stored tables and the event feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgebook.functions.decay import decay_range
from pledgebook.functions.hexadecimal import (
    address,
    is_bundle,
    is_placeholder,
    repaired_hash,
    with_prefix,
)
from pledgebook.functions.numbers import floor_div
from pledgebook.functions.times import HOUR_MS, to_epoch_millis
from pledgebook.ingest.feed import filter_decodable
from pledgebook.operators.joins import mark_matches, skew_safe_join
from pledgebook.operators.running import with_running_aggregates, running_max
from pledgebook.operators.selection import union_all
from pledgebook.plans.logs import get_latest_logs
from pledgebook.schemas import L1_IDENTITY, LOG_IDENTITY, TEXT, columns
from pledgebook.sources.frames import create_small_df


def count_duplicates_and_conflicts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate rows and conflicting keys (keys shared by distinct rows) per table.

    Each table's first column is its key. Rows are compared only on the log or L1 identity
    columns, so wide columns are never read.
    """
    table_stats_df = (
        union_all(_keys_and_identities(name, df) for name, df in tables.items())
        .groupBy("table_name", "key", "identity")
        .agg(F.count("*").alias("copies"))
        .groupBy("table_name", "key")
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("variants"))
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum("variants").alias("distinct_rows"),
            F.count("*").alias("distinct_keys"),
            F.count_if(F.col("variants") > 1).alias("conflicting_keys"),
            F.max("rows").alias("max_rows_per_key"),
        )
    )
    names_df = create_small_df(
        table_stats_df.sparkSession, zip(tables), columns(table_name=TEXT)
    )
    return names_df.join(table_stats_df, "table_name", "left").fillna(0)


def find_log_gaps(
    tables: Mapping[str, DataFrame], threshold_ms: int = HOUR_MS
) -> DataFrame:
    """Return each table's log gaps longer than ``threshold_ms``, with their bounding blocks.

    Such a gap cannot fit inside a time bucket of ``threshold_ms``, so only the first and last log
    of each bucket matter. The window processes one row per bucket regardless of log volume.
    """
    logs_df = union_all(
        df.select(F.lit(name).alias("table_name"), "block_time", "block_number")
        for name, df in tables.items()
    )
    log_position = F.struct("block_time", "block_number")
    return (
        logs_df.groupBy(
            "table_name", floor_div("block_time", threshold_ms).alias("slot")
        )
        .agg(F.min(log_position).alias("first"), F.max(log_position).alias("last"))
        .withColumn(
            "before",
            F.lag("last").over(Window.partitionBy("table_name").orderBy("slot")),
        )
        .select(
            "table_name",
            F.col("before.block_time").alias("gap_start"),
            F.col("first.block_time").alias("gap_end"),
            (F.col("first.block_time") - F.col("before.block_time")).alias("gap_ms"),
            F.col("before.block_number").alias("last_block"),
            F.col("first.block_number").alias("next_block"),
        )
        .filter(F.col("gap_ms") > threshold_ms)
    )


def find_skipped_late_events(feed_df: DataFrame) -> DataFrame:
    """Return the late-arriving events that an offset-based incremental load skips.

    An event is skipped if an earlier poll already delivered its block or a higher one. Offsets
    never decrease, so if an event's first delivery is skipped, its redeliveries are too.
    """
    events_df = (
        filter_decodable(feed_df)
        .groupBy("event_name", *LOG_IDENTITY)
        .agg(
            F.min("polled_at").alias("first_polled_at"),
            F.count("*").alias("deliveries"),
        )
        .withColumn("earliness", -to_epoch_millis("first_polled_at"))
    )
    # "record" is the high-water mark: the highest block so far and the earliest poll to reach it.
    # Blocks ascend within a poll, so an event is on time if and only if its own poll set the mark.
    high_water_df = with_running_aggregates(
        events_df,
        ["event_name"],
        ["first_polled_at", *LOG_IDENTITY],
        record=running_max(F.struct("block_number", "earliness")),
    )
    return high_water_df.filter(F.col("record.earliness") > F.col("earliness")).select(
        "event_name",
        *LOG_IDENTITY,
        "first_polled_at",
        (F.col("record.block_number") - F.col("block_number")).alias("blocks_behind"),
        "deliveries",
    )


def find_unmatched_hashes(
    opened_df: DataFrame, l1_transactions_df: DataFrame
) -> DataFrame:
    """Return the commitments that fail the view's L1 transaction join, with a reason for each.

    If the raw or repaired form of the hash does match, it is returned as ``matched_hash``.
    """
    l1_hashes_df = l1_transactions_df.select("tx_hash").distinct()
    commitments_df = get_latest_logs(opened_df, "txn_hash").withColumn(
        "tx_hash", with_prefix("txn_hash")
    )
    candidates_df = skew_safe_join(
        commitments_df, l1_hashes_df, "tx_hash", "left_anti"
    ).withColumn(
        "tx_hash",
        F.explode(F.array_distinct(F.array("txn_hash", repaired_hash("txn_hash")))),
    )
    reason_rules = [
        ("empty", F.trim("txn_hash") == "", None),
        ("bundle", is_bundle("txn_hash"), None),
        (
            "prefixed",
            F.col("found") & (F.col("tx_hash") == F.col("txn_hash")),
            F.col("tx_hash"),
        ),
        ("repairable", F.col("found"), F.col("tx_hash")),
        ("placeholder", is_placeholder("txn_hash"), None),
        ("not_found", F.lit(True), None),
    ]
    first_matching_rule = F.coalesce(
        *(
            F.when(
                condition,
                F.struct(
                    F.lit(precedence).alias("precedence"),
                    F.lit(reason).alias("reason"),
                    F.lit(matched_hash).cast("string").alias("matched_hash"),
                ),
            )
            for precedence, (reason, condition, matched_hash) in enumerate(reason_rules)
        )
    )
    return (
        mark_matches(candidates_df, l1_hashes_df, "tx_hash", "found")
        .groupBy("commitment_index")
        .agg(F.min(first_matching_rule).alias("best"))
        .select("commitment_index", "best.reason", "best.matched_hash")
    )


def find_contradictions(
    unopened_df: DataFrame, opened_df: DataFrame, processed_df: DataFrame
) -> DataFrame:
    """Find inconsistent lifecycle logs, returning one row per commitment and ``finding``."""

    def select_stage(
        df: DataFrame, time_alias: str, *extra_cols: Column | str
    ) -> DataFrame:
        return df.select(
            "commitment_index", F.col("block_time").alias(time_alias), *extra_cols
        )

    def has_multiple_values(col_name: str) -> Column:
        return F.min(col_name) != F.max(col_name)

    logs_df = union_all(
        [
            select_stage(unopened_df, "stored_at", address("committer")),
            select_stage(
                opened_df,
                "opened_at",
                address("committer"),
                "bid",
                decay_range().alias("window"),
            ),
            select_stage(processed_df, "judged_at", "is_slash"),
        ]
    )
    checks = {
        "provider_changed": has_multiple_values("committer"),
        "bid_changed": has_multiple_values("bid"),
        "verdict_reversed": has_multiple_values("is_slash"),
        "no_decay_window": F.min("window") <= 0,
        "opened_before_stored": F.min("opened_at") < F.min("stored_at"),
        "judged_before_opened": F.min("judged_at") < F.min("opened_at"),
    }
    findings = F.array_compact(
        F.array(*(F.when(check, name) for name, check in checks.items()))
    )
    return (
        logs_df.groupBy("commitment_index")
        .agg(findings.alias("findings"))
        .select("commitment_index", F.explode("findings").alias("finding"))
    )


def _keys_and_identities(table_name: str, df: DataFrame) -> DataFrame:
    key_col = df.columns[0]
    identity_cols = (
        LOG_IDENTITY if set(LOG_IDENTITY) <= set(df.columns) else L1_IDENTITY
    )
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(key_col).cast("string").alias("key"),
        F.concat_ws(":", *(name for name in identity_cols if name != key_col)).alias(
            "identity"
        ),
    )
