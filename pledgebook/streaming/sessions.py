"""Sessionize bidder activity, starting a new session after more than 30 minutes of inactivity.

Spark's session windows require a watermark and sort all of a bidder's logs in one task. Instead,
each batch is pre-aggregated into one partial session per bidder and 30-minute bucket, then merged
with the stored sessions within the session gap. This prevents skew from high-volume bidders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pledgebook.functions.hexadecimal import address
from pledgebook.functions.numbers import floor_div, sum_wei
from pledgebook.functions.times import MINUTE_MS
from pledgebook.schemas import LOG_IDENTITY, LONG, TEXT, WEI_TOTAL, columns
from pledgebook.session import cached
from pledgebook.sources import layout
from pledgebook.sources.keyed import KeyedTable
from pledgebook.sources.store import Store
from pledgebook.streaming.runner import Batch, Schedule, start
from pledgebook.streaming.state import deduplicate_stream, with_event_time_watermark

SESSION_GAP_MS = 30 * MINUTE_MS


def session_table(store: Store) -> KeyedTable:
    """Return the sessions table. Sessions are never final: a late log can extend or merge them."""
    schema = columns(
        bidder=TEXT, first_time=LONG, last_time=LONG, logs=LONG, total_bid_wei=WEI_TOTAL
    )
    return KeyedTable(
        store.table(layout.BIDDER_SESSIONS), ["bidder", "first_time"], schema
    )


def start_bidder_sessions(
    opened: DataFrame, *, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Start the streaming query that incrementally updates ``session_table``."""
    sessions = session_table(store)

    def write_batch(batch: Batch) -> None:
        with cached(_build_partial_sessions(batch.rows)) as partial_df:
            min_time = partial_df.agg(F.min("first_time")).first()[0]
            if min_time is not None:
                _merge_partial_sessions(partial_df, min_time, sessions, batch.label)

    bidder_logs = opened.filter(F.col("bidder").isNotNull())
    logs = bidder_logs.select(address("bidder"), "bid", "block_time", *LOG_IDENTITY)
    new_logs = deduplicate_stream(
        with_event_time_watermark(logs, schedule.horizon), LOG_IDENTITY
    )
    name = sessions.table.name
    return start(
        new_logs,
        write_batch,
        store,
        name,
        schedule,
        "update",
        rebuilds=[sessions.table],
    )


def _build_partial_sessions(logs: DataFrame) -> DataFrame:
    """Aggregate logs by bidder and time bucket.

    Each bucket is one session gap wide, so its logs always belong to the same session.
    """
    return (
        logs.groupBy("bidder", floor_div("block_time", SESSION_GAP_MS).alias("slot"))
        .agg(
            F.min("block_time").alias("first_time"),
            F.max("block_time").alias("last_time"),
            F.count("*").alias("logs"),
            sum_wei("bid").alias("total_bid_wei"),
        )
        .drop("slot")
    )


def _merge_partial_sessions(
    partial_df: DataFrame, min_time: int, sessions: KeyedTable, label: str
) -> None:
    # A session's last_time never decreases, so old files can be pruned before comparing versions.
    is_merge_candidate = F.col("last_time") >= min_time - SESSION_GAP_MS
    existing_df = sessions.lookup(partial_df.select("bidder"), is_merge_candidate)

    window = Window.partitionBy("bidder").orderBy("first_time")
    prev_end_time = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("first_time") - prev_end_time <= SESSION_GAP_MS
    combined_df = (
        partial_df.withColumn("is_new", F.lit(True))
        .unionByName(existing_df.withColumn("is_new", F.lit(False)))
        .withColumn(
            "own_start", F.when(is_within_gap, None).otherwise(F.col("first_time"))
        )
        .withColumn("session_start", F.max("own_start").over(window))
    )
    upserts_df = (
        combined_df.groupBy("bidder", F.col("session_start").alias("first_time"))
        .agg(
            F.max("last_time").alias("last_time"),
            F.sum("logs").alias("logs"),
            F.sum("total_bid_wei").alias("total_bid_wei"),
            F.max("is_new").alias("is_new"),
        )
        .filter("is_new")
    )
    deletes_df = combined_df.filter(
        ~F.col("is_new") & (F.col("first_time") != F.col("session_start"))
    )
    sessions.upsert(upserts_df, label, deletions=deletes_df)
