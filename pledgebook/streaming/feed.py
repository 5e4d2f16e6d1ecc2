"""Streaming jobs that consume the indexer feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pledgebook.functions.numbers import floor_div
from pledgebook.functions.payloads import is_json_object
from pledgebook.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    to_epoch_millis,
    millis_to_utc_timestamp,
)
from pledgebook.ingest.events import EventLoader
from pledgebook.ingest.feed import EVENT_KEY_COLUMNS, filter_decodable
from pledgebook.ingest.staging import append_unseen
from pledgebook.schemas import LONG, TEXT, UTC_TIME, columns
from pledgebook.session import materialize
from pledgebook.sources import layout
from pledgebook.sources.keyed import KeyedTable
from pledgebook.sources.store import Store
from pledgebook.streaming.runner import Batch, Schedule, make_idempotent_writer, start

# Two indexer polling intervals.
LATE_AFTER_MS = MINUTE_MS


def start_event_ingest(
    feed: DataFrame,
    *,
    store: Store,
    schedule: Schedule,
    listed: Mapping[str, StructType] | None = None,
) -> StreamingQuery:
    """Append each delivery not yet stored to its event type's table or the quarantine table.

    ``listed`` is an optional allowlist of event types and fields to load.
    """
    loader = EventLoader(store, listed)

    def write_batch(batch: Batch) -> None:
        loader.load_all(batch.rows)

    return start(
        feed,
        write_batch,
        store,
        "event_ingest",
        schedule,
        appends_to=loader.written_tables,
    )


def start_deduplication(
    feed: DataFrame, *, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate decodable deliveries, appending each event to ``unique_events`` when first seen.

    That table is the only deduplication state, and reads are limited to each batch's blocks.
    """
    events = store.table(layout.UNIQUE_EVENTS)

    def write_batch(batch: Batch) -> None:
        append_unseen(
            events,
            materialize(batch.rows, store.spark),
            EVENT_KEY_COLUMNS,
            "delivery_id",
        )

    return start(
        filter_decodable(feed),
        write_batch,
        store,
        events.name,
        schedule,
        appends_to=lambda: [events],
    )


def lag_table(store: Store) -> KeyedTable:
    """Return the table of volume, malformed payloads and lag per event type and polling hour."""
    schema = columns(
        event_name=TEXT,
        hour_start=UTC_TIME,
        deliveries=LONG,
        unreadable=LONG,
        late=LONG,
        max_lag_ms=LONG,
        highest_block=LONG,
    )
    return KeyedTable(
        store.table(layout.INGEST_LAG), ["event_name", "hour_start"], schema
    )


def start_lag_monitor(
    feed: DataFrame, *, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Aggregate hourly ingestion metrics and upsert them into ``lag_table``."""
    polled_at_ms = F.floor(to_epoch_millis("polled_at")).cast("long")
    lag_ms = polled_at_ms - F.col("block_time")
    hour_start = millis_to_utc_timestamp(floor_div(polled_at_ms, HOUR_MS) * HOUR_MS)
    hourly_metrics = feed.groupBy("event_name", hour_start.alias("hour_start")).agg(
        F.count("*").alias("deliveries"),
        F.count_if(~is_json_object("payload")).alias("unreadable"),
        F.count_if(lag_ms > LATE_AFTER_MS).alias("late"),
        F.max(lag_ms).alias("max_lag_ms"),
        F.max("block_number").alias("highest_block"),
    )
    target = lag_table(store)
    return start(
        hourly_metrics,
        make_idempotent_writer(target.table, target.upsert),
        store,
        layout.INGEST_LAG,
        schedule,
        "update",
    )
