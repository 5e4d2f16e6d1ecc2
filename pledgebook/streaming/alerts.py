"""Streaming alerts on commitments and providers. Later rows can update or retract an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pledgebook.functions.hexadecimal import address
from pledgebook.functions.numbers import share
from pledgebook.functions.times import HOUR_MS, millis_to_utc_timestamp
from pledgebook.operators.joins import semi_join
from pledgebook.plans.logs import get_latest_logs
from pledgebook.plans.reports import sum_measures
from pledgebook.schemas import DOUBLE, LOG_IDENTITY, LONG, TEXT, UTC_TIME, columns
from pledgebook.session import cached, materialize
from pledgebook.sources import layout
from pledgebook.sources.keyed import DELETED, KeyedTable
from pledgebook.sources.store import Store
from pledgebook.streaming.runner import (
    Batch,
    Schedule,
    make_idempotent_writer,
    multiplex_streams,
    demultiplex_stream,
    start,
)
from pledgebook.streaming.state import deduplicate_stream, with_event_time_watermark

VERDICT_DEADLINE_MS = HOUR_MS

SPIKE_WINDOW = "60 minutes"
SPIKE_SLIDE = "15 minutes"
SPIKE_MIN_SLASHES = 2
SPIKE_MIN_RATE = 0.25


def overdue_table(store: Store) -> KeyedTable:
    """Return the table of overdue commitments: ``waiting`` for a verdict or processed ``late``."""
    schema = columns(
        commitment_index=TEXT, opened_time=LONG, processed_time=LONG, status=TEXT
    )
    return KeyedTable(store.table(layout.OVERDUE_ALERTS), ["commitment_index"], schema)


def start_overdue_alerts(
    opened: DataFrame, processed: DataFrame, *, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Maintain ``overdue_table``, using the latest block time in either stream as the current time.

    Spark's event-time timers require a watermark, which would drop late verdicts. Instead, the few
    pending commitments still within their deadline are kept in a small table that each batch scans.
    """
    logs = opened.selectExpr(
        "commitment_index", "block_time AS opened_time"
    ).unionByName(
        processed.selectExpr("commitment_index", "block_time AS processed_time"),
        allowMissingColumns=True,
    )
    # The rollup's grand total row is emitted in every batch and provides the max event time.
    event_times = (
        logs.filter(F.col("commitment_index").isNotNull())
        .rollup("commitment_index")
        .agg(
            F.min("opened_time").alias("opened_time"),
            F.min("processed_time").alias("processed_time"),
            F.max(F.coalesce("opened_time", "processed_time")).alias("latest_time"),
        )
    )

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            max_event_time = batch_df.agg(F.max("latest_time")).first()[0]
            if max_event_time is not None:
                updates = batch_df.dropna(subset=["commitment_index", "opened_time"])
                _update_overdue(
                    updates.drop("latest_time"), max_event_time, store, batch.label
                )

    return start(
        event_times, write_batch, store, layout.OVERDUE_ALERTS, schedule, "update"
    )


def slash_spike_table(store: Store) -> KeyedTable:
    """Return the table of slash rate spikes per provider and one-hour sliding window."""
    schema = columns(
        committer=TEXT,
        window_start=UTC_TIME,
        verdicts=LONG,
        slashes=LONG,
        slash_rate=DOUBLE,
    )
    return KeyedTable(
        store.table(layout.SLASH_ALERTS), ["committer", "window_start"], schema
    )


def commitment_providers(unopened: DataFrame) -> DataFrame:
    """Return each commitment's provider, taken from its latest log."""
    return get_latest_logs(unopened, "committer").select(
        "commitment_index", address("committer")
    )


def verdicts_by_window(verdicts: DataFrame, providers: DataFrame) -> DataFrame:
    """Count verdicts and slashes per provider and window, pre-aggregating before the join."""
    sliding_window = F.window(
        millis_to_utc_timestamp("block_time"), SPIKE_WINDOW, SPIKE_SLIDE
    )
    return (
        verdicts.groupBy("commitment_index", sliding_window)
        .agg(F.count("*").alias("verdicts"), F.count_if("is_slash").alias("slashes"))
        .join(providers, "commitment_index")
        .groupBy("committer", F.col("window.start").alias("window_start"))
        .agg(*sum_measures("verdicts", "slashes"))
    )


def start_slash_alerts(
    processed: DataFrame, *, providers: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Maintain ``slash_spike_table`` from a verdict stream and a static provider lookup.

    ``providers`` is the output of ``commitment_providers``, preferably passed as a
    ``standing_side``. If commitments are still being ingested, use ``start_live_slash_alerts``.
    """
    spikes = slash_spike_table(store)
    windows = _window_table(store)

    def write_batch(verdicts: DataFrame, label: str) -> None:
        deltas = verdicts_by_window(materialize(verdicts, store.spark), providers)
        _update_spikes(deltas, store, label)

    return start(
        _deduplicate_verdicts(processed, schedule),
        make_idempotent_writer(windows.table, write_batch),
        store,
        layout.SLASH_ALERTS,
        schedule,
        "update",
        rebuilds=[spikes.table, windows.table],
    )


def start_live_slash_alerts(
    unopened: DataFrame, processed: DataFrame, *, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Maintain ``slash_spike_table`` from both the commitment and verdict streams.

    A verdict that arrives before its commitment is counted once the commitment arrives. If a later
    log changes the provider, the commitment's verdicts are reassigned to the new provider. To
    support this, a ledger table stores a few columns from both streams. Each batch scans the
    ledger but re-aggregates only the affected commitments.
    """
    ledger = store.table(layout.VERDICT_LEDGER)

    def write_batch(df: DataFrame, label: str) -> None:
        df = materialize(df, store.spark)
        logs = materialize(
            get_latest_logs(demultiplex_stream(df, "log"), "committer", *LOG_IDENTITY)
        )
        verdicts = demultiplex_stream(df, "verdict")
        history = ledger.read(if_missing=df.schema)
        affected_keys = logs.select("commitment_index").union(
            verdicts.select("commitment_index")
        )
        old_logs = materialize(
            semi_join(
                demultiplex_stream(history, "log"), affected_keys, "commitment_index"
            )
        )
        old_verdicts = materialize(
            semi_join(demultiplex_stream(history, "verdict"), logs, "commitment_index")
        )
        old_counts = verdicts_by_window(old_verdicts, commitment_providers(old_logs))
        new_counts = verdicts_by_window(
            old_verdicts.unionByName(verdicts),
            commitment_providers(old_logs.unionByName(logs)),
        )
        retractions = old_counts.withColumns(
            {name: -F.col(name) for name in ("verdicts", "slashes")}
        )
        _update_spikes(new_counts.unionByName(retractions), store, label)
        ledger.append(multiplex_streams(log=logs, verdict=verdicts), label)

    commitments = unopened.select("commitment_index", "committer", *LOG_IDENTITY)
    return start(
        multiplex_streams(
            log=commitments, verdict=_deduplicate_verdicts(processed, schedule)
        ),
        make_idempotent_writer(ledger, write_batch),
        store,
        "live_slash_alerts",
        schedule,
        "update",
        rebuilds=[slash_spike_table(store).table, _window_table(store).table, ledger],
        appends_to=lambda: [ledger],
    )


def _deduplicate_verdicts(processed: DataFrame, schedule: Schedule) -> DataFrame:
    logs = processed.select("commitment_index", "is_slash", "block_time", *LOG_IDENTITY)
    return deduplicate_stream(
        with_event_time_watermark(logs, schedule.horizon), LOG_IDENTITY
    )


def _window_table(store: Store) -> KeyedTable:
    spikes = slash_spike_table(store)
    return KeyedTable(
        store.table(layout.VERDICT_WINDOWS), spikes.keys, spikes.schema[:-1]
    )


def _update_spikes(deltas: DataFrame, store: Store, label: str) -> None:
    """Apply verdict and slash count deltas, then raise or retract alerts for affected windows."""
    windows = _window_table(store)
    deltas = materialize(deltas)
    combined = deltas.unionByName(windows.lookup(deltas.select(windows.keys)))
    counts = materialize(
        combined.groupBy(windows.keys).agg(*sum_measures("verdicts", "slashes"))
    )
    rates = counts.withColumn("slash_rate", share("slashes", "verdicts"))
    is_spike = (F.col("slashes") >= SPIKE_MIN_SLASHES) & (
        F.col("slash_rate") >= SPIKE_MIN_RATE
    )
    slash_spike_table(store).upsert(rates.withColumn(DELETED, ~is_spike), label)
    # Write the counts last, so their commit label guarantees that the alerts were also written.
    windows.upsert(counts, label)


def _update_overdue(
    updates: DataFrame, max_event_time: int, store: Store, label: str
) -> None:
    alerts = overdue_table(store)
    pending_table = KeyedTable(
        store.table(layout.AWAITING_VERDICT), alerts.keys, updates.schema
    )
    # The pending table is written last, so its commit label marks the whole batch as complete.
    if pending_table.table.has_commit(label):
        return
    old_pending = materialize(pending_table.read())
    tracked = updates.unionByName(old_pending.join(updates, alerts.keys, "left_anti"))

    deadline = F.col("opened_time") + VERDICT_DEADLINE_MS
    is_waiting = F.col("processed_time").isNull()
    is_overdue = F.coalesce("processed_time", F.lit(max_event_time)) > deadline
    overdue = tracked.filter(is_overdue).withColumn(
        "status", F.when(is_waiting, "waiting").otherwise("late")
    )
    retractions = alerts.lookup(updates.filter(~is_overdue).select(alerts.keys))
    alerts.upsert(overdue, label, deletions=retractions)
    is_pending = is_waiting & ~is_overdue
    no_longer_pending = old_pending.join(
        tracked.filter(is_pending), alerts.keys, "left_anti"
    )
    pending_table.upsert(updates.filter(is_pending), label, deletions=no_longer_pending)
