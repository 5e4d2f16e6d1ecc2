"""Entry points that run the streaming jobs to completion over a directory of input tables.

Each replays the tables as streams into a dedicated store, restarting between waves, and returns
the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pledgebook import schemas
from pledgebook.functions.times import millis_to_utc_timestamp
from pledgebook.ingest.application import run_application
from pledgebook.ingest.events import stored_events
from pledgebook.ingest.provenance import newest_commits, build_row_lineage
from pledgebook.operators.selection import union_all
from pledgebook.plans.reports import daily_totals_table, format_daily_report
from pledgebook.schemas import BOOLEAN, LONG, TEXT, WEI, columns
from pledgebook.sources import layout
from pledgebook.sources.frames import align_to_schema
from pledgebook.sources.inputs import read_commitment_tables, read_input, read_inputs
from pledgebook.sources.store import Store
from pledgebook.streaming import (
    alerts,
    application,
    commitments,
    feed,
    sessions,
    timely,
)
from pledgebook.streaming.hot_keys import find_hot_keys
from pledgebook.streaming.replay import (
    WAVES,
    assign_waves_by_time,
    landing_in_waves,
    replay,
)
from pledgebook.streaming.state import standing_side


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into one table per event type and return each delivery's destination."""
    store = _replay_job(spark, data_dir, feed.start_event_ingest, "event_feed")
    output_cols = {
        "block_number": LONG,
        "commitment_index": TEXT,
        "bid": WEI,
        "is_slash": BOOLEAN,
    }
    schema = columns(delivery_id=LONG, event_name=TEXT, **output_cols)
    quarantined = align_to_schema(
        store.table(layout.QUARANTINE).read(if_missing=schema), schema
    )
    return (
        stored_events(store, schema, search_raw=True)
        .drop("table_name")
        .unionByName(quarantined.withColumn("event_name", F.lit(layout.QUARANTINE)))
        .select("delivery_id", F.lower("event_name").alias("destination"), *output_cols)
    )


def backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (datetime(2025, 3, 25), datetime(2025, 4, 5)),
) -> DataFrame:
    """Backfill a store, stream into it across a checkpoint loss, and return what each run added."""
    tables = {
        name: read_input(spark, data_dir, name)
        for name in ("event_feed", "l1_transactions")
    }
    store = Store.for_job(spark, "application")
    run_commits = []
    with landing_in_waves(tables, store, assign_waves_by_time(cuts)) as landing:
        fetch = application.make_landed_l1_fetcher(
            partial(landing.landed, "l1_transactions")
        )
        start_job = partial(application.start_application, fetch=fetch, store=store)
        for wave in range(len(cuts) + 1):
            landing.release(wave)
            if wave:
                checkpoint_dir = (store.root / f"_progress-{wave}").path
                schedule = replace(
                    landing.schedule, progress_dir=checkpoint_dir, fold_every=None
                )
                # Use a single batch so that the earliest delivery of each event is the one stored.
                start_job(*landing.streams(None), schedule=schedule).awaitTermination()
            else:
                run_application(landing.landed("event_feed"), fetch, store)
            run_commits.append(newest_commits(store))
    return build_row_lineage(store, run_commits)


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event feed, regardless of how often or how late an event is delivered."""
    store = _replay_job(spark, data_dir, feed.start_deduplication, "event_feed")
    events = store.table(layout.UNIQUE_EVENTS).read(if_missing=schemas.EVENT_FEED)
    return events.select(
        "event_name", "block_number", "log_index", "delivery_id", "payload"
    )


def stream_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly feed metrics: volume, malformed payloads and lag behind the chain."""
    return feed.lag_table(
        _replay_job(spark, data_dir, feed.start_lag_monitor, "event_feed")
    ).read()


def stream_l1_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the L1 transactions referenced by commitments, streaming both inputs."""
    store = _replay_job(
        spark, data_dir, commitments.start_l1_enrichment, "opened", "l1_transactions"
    )
    transactions = store.table(layout.L1_TRANSACTIONS).read(
        if_missing=schemas.L1_TRANSACTIONS
    )
    return transactions.select(
        "tx_hash",
        "block_hash",
        "block_number",
        "from_address",
        "to_address",
        "gas_used",
    )


def stream_commitments_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each view row as soon as its three events and its L1 transaction have arrived."""
    store = _replay_job_with_salting(
        spark, data_dir, commitments.start_commitments_view
    )
    return _summarize_view(store, layout.COMMITMENTS_VIEW)


def stream_commitments_view_bounded(
    spark: SparkSession,
    data_dir: str,
    horizon: timedelta = timely.DEFAULT_HORIZON,
    cuts: Sequence[datetime] = (datetime(2025, 3, 15), datetime(2025, 4, 1)),
) -> DataFrame:
    """Stream the view within ``horizon`` and return its rows plus expired and pending opened rows."""
    tables = read_commitment_tables(spark, data_dir)._asdict()
    store = Store.for_job(spark, "stream")
    with landing_in_waves(tables, store, assign_waves_by_time(cuts)) as landing:
        schedule = replace(landing.schedule, horizon=horizon)
        for wave in range(len(cuts) + 1):
            landing.release(wave)
            # Process each wave as a single batch so that the four inputs advance together.
            streams = landing.streams(None)
            timely.start_timely_view(
                *streams, store=store, schedule=schedule
            ).awaitTermination()

    output_cols = ["commitment_index", "bidder", "target_block", "bid"]
    output_cols.append(millis_to_utc_timestamp("block_time").alias("opened_at"))
    by_status = {
        "emitted": _summarize_view(store, layout.TIMELY_VIEW),
        "given_up": store.table(layout.GIVEN_UP)
        .read(if_missing=schemas.OPENED)
        .select(*output_cols),
        "pending": timely.get_pending_commitments(store, horizon).select(*output_cols),
    }
    return union_all(
        df.withColumn("status", F.lit(status)) for status, df in by_status.items()
    )


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily report as verdicts arrive, including earlier days."""
    static_dfs = read_inputs(spark, data_dir, "unopened", "opened", "l1_transactions")
    with standing_side(
        commitments.verdict_weights(*static_dfs), "commitment_index"
    ) as weights:
        start_job = partial(commitments.start_daily_report, weights=weights)
        store = _replay_job(spark, data_dir, start_job, "processed")
    return format_daily_report(daily_totals_table(store).read())


def stream_daily_report_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily report from streams of commitments, verdicts and L1 blocks."""
    store = _replay_job_with_salting(
        spark, data_dir, commitments.start_live_daily_report
    )
    return format_daily_report(daily_totals_table(store).read())


def stream_overdue_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each opened commitment that gets no verdict within an hour."""
    store = _replay_job(
        spark, data_dir, alerts.start_overdue_alerts, "opened", "processed"
    )
    return alerts.overdue_table(store).read()


def stream_slash_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a provider's slashes spike within a one-hour sliding window."""
    unopened = read_input(spark, data_dir, "unopened")
    with standing_side(
        alerts.commitment_providers(unopened), "commitment_index"
    ) as providers:
        start_job = partial(alerts.start_slash_alerts, providers=providers)
        store = _replay_job(spark, data_dir, start_job, "processed")
    return alerts.slash_spike_table(store).read()


def stream_slash_alerts_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise slash alerts from commitment and verdict streams, which may arrive in either order."""
    store = _replay_job(
        spark, data_dir, alerts.start_live_slash_alerts, "unopened", "processed"
    )
    return alerts.slash_spike_table(store).read()


def stream_bidder_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each bidder's activity as commitments are opened."""
    store = _replay_job(spark, data_dir, sessions.start_bidder_sessions, "opened")
    return sessions.session_table(store).read()


def _summarize_view(store: Store, table_name: str) -> DataFrame:
    view = store.table(table_name).read(if_missing=schemas.COMMITMENTS_VIEW)
    return view.select(
        F.col("commitmentIndex").alias("commitment_index"),
        "committer",
        "bidder",
        F.col("isSlash").alias("is_slash"),
        F.col("inc_block_number").alias("target_block"),
        "block_number_l1",
        F.col("date").alias("opened_at"),
        "bid",
    )


def _replay_job(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamingQuery],
    *table_names: str,
) -> Store:
    store = Store.for_job(spark, "stream")
    replay(
        {name: read_input(spark, data_dir, name) for name in table_names},
        start_job,
        store,
    )
    return store


def _replay_job_with_salting(
    spark: SparkSession, data_dir: str, start_job: Callable[..., StreamingQuery]
) -> Store:
    """Replay the view's inputs through a job, salting the hot keys detected in the landed data."""
    tables = read_commitment_tables(spark, data_dir)._asdict()
    store = Store.for_job(spark, "stream")
    with landing_in_waves(tables, store) as landing:
        for wave in range(WAVES):
            landing.release(wave)
            landed_tables = {name: landing.landed(name) for name in tables}
            hot_keys = find_hot_keys(landed_tables, landing.schedule.state_partitions)
            schedule = replace(landing.schedule, hot_keys=hot_keys)
            start_job(
                *landing.streams(), store=store, schedule=schedule
            ).awaitTermination()
    return store
