"""Tests for streaming job output between micro-batches and for crash recovery."""

from __future__ import annotations

import re
import time
from datetime import timedelta
from decimal import Decimal
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pledgebook.definitions import with_shared_ctes
from pledgebook.functions.times import HOUR_MS, MINUTE_MS
from pledgebook.ingest.lookups import build_lookup_report
from pledgebook.plans.reports import daily_totals_table
from pledgebook.schemas import LONG, WEI, columns
from pledgebook.session import session_settings
from pledgebook.sources import layout
from pledgebook.sources.inputs import CommitmentTables
from pledgebook.sources.store import Table
from pledgebook.streaming import (
    alerts,
    application,
    commitments,
    feed,
    hot_keys,
    jobs,
    sessions,
    state,
    timely,
)
from pledgebook.streaming.runner import Schedule, read_landed, read_landing
from tests.comparison import (
    assert_same_rows,
    execute_and_get_plan,
    run_query,
    get_shuffle_row_counts,
)
from tests.rows import (
    T0,
    make_arrow_table,
    make_commitment_rows,
    make_dataframe,
    create_input_folder,
    append_input_files,
)


@pytest.fixture
def drain(spark, store, tmp_path):
    """Write input rows, then run a job from its checkpoint until all input is processed."""
    landing_dir = create_input_folder(tmp_path / "landing")

    def run(start_job, horizon=None, checkpoint="progress", fold_every=100, **tables):
        append_input_files(
            tmp_path / "landing",
            **{name: rows for name, rows in tables.items() if rows},
        )
        streams = (read_landing(spark, landing_dir, name) for name in tables)
        options = {"progress_dir": str(tmp_path / checkpoint), "fold_every": fold_every}
        schedule = Schedule(drain=True, state_partitions=1, horizon=horizon, **options)
        query = start_job(*streams, store=store, schedule=schedule)
        query.awaitTermination()
        return query

    return run


@pytest.fixture
def crash_then_drain(drain, monkeypatch):
    """Like ``drain``, but first fail the job between a table write and the checkpoint commit."""
    original_append = Table.append

    def append_then_fail(*args):
        original_append(*args)
        raise RuntimeError("power cut")

    def run(start_job, **tables):
        expect_crash = pytest.raises(StreamingQueryException, match="power cut")
        with monkeypatch.context() as patch, expect_crash:
            patch.setattr(Table, "append", append_then_fail)
            drain(start_job, **tables)
        drain(start_job, **dict.fromkeys(tables, []))

    return run


def test_event_ingest_is_idempotent_on_batch_replay(store, crash_then_drain):
    crash_then_drain(feed.start_event_ingest, event_feed=[{}, {}, {"payload": None}])
    counts = {table.name: table.read().count() for table in store.tables()}
    assert counts == {"commitmentprocessed": 2, layout.QUARANTINE: 1}


def test_polling_job_ingests_new_files(spark, store, tmp_path):
    stream = read_landing(spark, create_input_folder(tmp_path), "event_feed")
    query = feed.start_event_ingest(
        stream, store=store, schedule=Schedule(poll_seconds=0.2)
    )
    try:
        append_input_files(tmp_path, event_feed=[{}])
        deadline = time.monotonic() + 120
        while not store.tables() and query.isActive and time.monotonic() < deadline:
            time.sleep(0.2)
        assert query.isActive and store.table("commitmentprocessed").exists()
    finally:
        query.stop()


def test_deduplication_state_survives_crash(store, drain, crash_then_drain):
    deliveries = [
        {"block_number": 1, "delivery_id": 1},
        {"block_number": 2, "payload": None},
    ]
    redeliveries = [
        {"block_number": 1, "delivery_id": 3},
        {"block_number": 2, "delivery_id": 4},
    ]
    crash_then_drain(feed.start_deduplication, event_feed=deliveries)
    drain(feed.start_deduplication, event_feed=redeliveries)
    assert_same_rows(
        store.table(layout.UNIQUE_EVENTS).read().select("delivery_id"), [(1,), (4,)]
    )


def test_deduplication_emits_one_readable_delivery_per_event(spark, awkward_dir):
    emitted = [
        tuple(row) for row in jobs.stream_dedup_deliveries(spark, awkward_dir).collect()
    ]
    sql = (
        "SELECT event_name, block_number, log_index, delivery_id, payload FROM readable"
    )
    readable = run_query(awkward_dir, with_shared_ctes(sql))
    assert set(emitted) <= set(readable)
    assert sorted(row[:3] for row in emitted) == sorted({row[:3] for row in readable})


def test_enrichment_matches_when_only_one_stream_has_new_rows(store, drain):
    def enrich_and_get_hashes(opened, l1_transactions):
        drain(
            commitments.start_l1_enrichment,
            opened=opened,
            l1_transactions=l1_transactions,
        )
        table = store.table(layout.L1_TRANSACTIONS)
        return (
            sorted(row.tx_hash for row in table.read().collect())
            if table.exists()
            else []
        )

    same_hash_logs = [{"txn_hash": "aa", "block_number": n} for n in range(4)]
    assert enrich_and_get_hashes(same_hash_logs * 10, [{"tx_hash": "0xbb"}]) == []
    assert enrich_and_get_hashes([], [{"tx_hash": "0xaa"}]) == ["0xaa"]
    assert enrich_and_get_hashes([{"txn_hash": "0xbb"}, {"txn_hash": "aa"}], []) == [
        "0xaa",
        "0xbb",
    ]


@pytest.mark.parametrize(
    ("start_job", "inputs", "output"),
    [
        (
            commitments.start_commitments_view,
            CommitmentTables._fields,
            layout.COMMITMENTS_VIEW,
        ),
        (
            commitments.start_l1_enrichment,
            ("opened", "l1_transactions"),
            layout.L1_TRANSACTIONS,
        ),
    ],
)
def test_watermark_evicts_state_from_every_operator(
    store, drain, start_job, inputs, output
):
    tables = {name: [] for name in inputs}
    for key, event_time_ms in (("0" * 64, T0), ("bb", T0 + 100 * HOUR_MS)):
        rows = make_commitment_rows({"commitment_index": key, "txn_hash": key})
        for name in inputs:
            block_time = (
                event_time_ms // 1_000 if name == "l1_transactions" else event_time_ms
            )
            tables[name].append({**rows[name][0], "block_time": block_time})
    query = drain(start_job, horizon=timedelta(hours=1), **tables)
    assert store.table(output).read().count() == 2
    assert all(
        operator.numRowsRemoved > 0 for operator in query.lastProgress.stateOperators
    )


def test_rows_dropped_by_watermark_are_logged(drain, caplog):
    job = sessions.start_bidder_sessions
    horizon = timedelta(hours=1)
    drain(job, horizon, opened=[{"block_time": T0 + 9 * HOUR_MS}])
    for progress in drain(job, horizon, opened=[{}, {}]).recentProgress:
        state.LateRowLogger().onQueryProgress(SimpleNamespace(progress=progress))
    assert "gave up on 2 late rows" in caplog.text


def test_live_slash_alerts_attribute_late_commitments_to_latest_provider(
    store, drain, crash_then_drain
):
    def read_alerts():
        alert_rows = alerts.slash_spike_table(store).read().collect()
        return sorted(
            (alert.committer, alert.verdicts, alert.slashes) for alert in alert_rows
        )

    job = alerts.start_live_slash_alerts
    slashes = [{"is_slash": True}] * 2
    crash_then_drain(job, unopened=[], processed=slashes)
    assert read_alerts() == []
    crash_then_drain(
        job, unopened=[{"committer": "0xP", "block_number": 5}], processed=[{}]
    )
    assert read_alerts() == [("0xp", 3, 2)] * 4
    logs = [
        {"committer": "0xq", "block_number": 6},
        {"committer": "0xr", "block_number": 4},
    ]
    drain(job, unopened=logs * 2, processed=[], fold_every=1)
    assert read_alerts() == [("0xq", 3, 2)] * 4
    drain(job, checkpoint="lost", unopened=[], processed=[{}])
    assert read_alerts() == [("0xq", 4, 2)] * 4


def test_live_report_counts_commitments_regardless_of_arrival_order(
    store, drain, crash_then_drain
):
    def read_daily_totals():
        days = daily_totals_table(store).read().collect()
        return [(day.preconf_count, day.total_bid) for day in days]

    names = CommitmentTables._fields
    job = commitments.start_live_daily_report
    rows_by_index = {
        n: make_commitment_rows({"commitment_index": n, "txn_hash": n}) for n in names
    }
    drain(
        job,
        **{
            n: [rows_by_index[other][n][0] for other in names if other != n]
            for n in names
        },
    )
    assert read_daily_totals() == []
    crash_then_drain(job, **{name: rows_by_index[name][name] for name in names})
    assert read_daily_totals() == [(4, 4.0)]


def test_overdue_alerts_are_raised_updated_and_retracted(
    store, drain, crash_then_drain
):
    def make_log(index, offset_ms):
        return {"commitment_index": index, "block_time": T0 + offset_ms}

    def read_alert_statuses():
        alert_rows = alerts.overdue_table(store).read().collect()
        return {alert.commitment_index: alert.status for alert in alert_rows}

    job = alerts.start_overdue_alerts
    drain(
        job,
        opened=[make_log("a", 0), make_log("b", 0), make_log("c", HOUR_MS)],
        processed=[],
    )
    assert read_alert_statuses() == {}
    crash_then_drain(job, opened=[], processed=[make_log("unrelated", HOUR_MS + 1)])
    assert read_alert_statuses() == {"a": "waiting", "b": "waiting"}
    drain(
        job, opened=[], processed=[make_log("a", HOUR_MS), make_log("b", 3 * HOUR_MS)]
    )
    assert read_alert_statuses() == {"b": "late", "c": "waiting"}


def test_slash_alert_is_retracted_when_late_verdicts_lower_slash_rate(
    spark, store, drain
):
    providers = alerts.commitment_providers(make_dataframe(spark, "unopened", {}))
    job = partial(alerts.start_slash_alerts, providers=providers)
    drain(job, processed=[{"is_slash": True}] * 2 + [{}] * 6)
    assert_same_rows(
        alerts.slash_spike_table(store).read().select("slash_rate"), [(0.25,)] * 4
    )
    drain(job, processed=[{}])
    assert alerts.slash_spike_table(store).read().collect() == []


def test_stream_static_join_shuffles_only_aggregated_batch(spark, monkeypatch):
    monkeypatch.setattr(state, "STANDING_ROWS_PER_TASK", 1)
    unopened = make_dataframe(spark, "unopened", {}, {"commitment_index": "d"})
    opened = make_dataframe(spark, "opened", {}, {"commitment_index": "d"})
    weights = commitments.verdict_weights(
        unopened, opened, make_dataframe(spark, "l1_transactions", {})
    )
    batch_df = make_dataframe(spark, "processed", *[{}] * 1_200)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
    }
    for join_batch, df in (
        (alerts.verdicts_by_window, alerts.commitment_providers(unopened)),
        (commitments.added_totals, weights),
    ):
        with session_settings(spark, conf), state.standing_side(
            df, "commitment_index"
        ) as static_df:
            result = join_batch(batch_df, static_df)
            final_plan = execute_and_get_plan(result).partition("\n+- == Initial Plan")[
                0
            ]
        assert (
            len(re.findall(r"\(commitment_index#\d+, \d+\), ENSURE_REQ", final_plan))
            == 1
        )
        assert (
            0
            < max(get_shuffle_row_counts(result._jdf.queryExecution().executedPlan()))
            < 300
        )


def test_late_log_merges_adjacent_sessions(store, drain, crash_then_drain):
    def make_logs(*minutes):
        return [
            {"block_number": m, "block_time": m * MINUTE_MS, "bid": 1} for m in minutes
        ]

    def make_session(start_minute, end_minute, count):
        return (
            "0xb",
            start_minute * MINUTE_MS,
            end_minute * MINUTE_MS,
            count,
            Decimal(count),
        )

    table = sessions.session_table(store)
    drain(sessions.start_bidder_sessions, opened=make_logs(0, 60, 91))
    assert_same_rows(
        table.read(),
        [make_session(0, 0, 1), make_session(60, 60, 1), make_session(91, 91, 1)],
    )
    crash_then_drain(sessions.start_bidder_sessions, opened=make_logs(30, 60))
    assert_same_rows(table.read(), [make_session(0, 60, 3), make_session(91, 91, 1)])
    drain(sessions.start_bidder_sessions, opened=make_logs(90))
    assert_same_rows(table.read(), [make_session(0, 91, 5)])


@pytest.mark.parametrize("flooded", CommitmentTables._fields)
def test_view_distributes_hot_key_across_tasks_after_restart(
    spark, store, tmp_path, monkeypatch, flooded
):
    monkeypatch.setattr(hot_keys, "MIN_HOT_ROWS", 1_000)
    rows = make_commitment_rows({})
    input_dir = create_input_folder(tmp_path / "landing", **rows)
    names = CommitmentTables._fields

    def start_query(schedule):
        streams = (read_landing(spark, input_dir, name) for name in names)
        return commitments.start_commitments_view(
            *streams, store=store, schedule=schedule
        )

    def read_new_rows(since):
        return {name: read_landed(spark, input_dir, name, since) for name in names}

    hot_keys.run_with_hot_key_monitoring(
        start_query, read_new_rows, Schedule(drain=True, state_partitions=4)
    )
    append_input_files(
        tmp_path / "landing",
        **{flooded: [{**rows[flooded][0], "block_number": 7}] * 1_200},
    )
    hot_keys.run_with_hot_key_monitoring(
        start_query, read_new_rows, Schedule(drain=True, state_partitions=4)
    )
    view = store.table(layout.COMMITMENTS_VIEW).read()
    rows_per_file = (
        view.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    rows_per_task = [count for _, count in rows_per_file.collect()]
    assert sum(rows_per_task) == 1_201 and max(rows_per_task) < 600


@pytest.mark.parametrize("job", ["enrichment", "sessions", "slashes"])
def test_duplicates_are_reduced_before_stateful_processing_after_restart(
    spark, drain, job
):
    providers = alerts.commitment_providers(make_dataframe(spark, "unopened", {}))
    start_job, *names = {
        "enrichment": (commitments.start_l1_enrichment, "opened", "l1_transactions"),
        "sessions": (sessions.start_bidder_sessions, "opened"),
        "slashes": (
            partial(alerts.start_slash_alerts, providers=providers),
            "processed",
        ),
    }[job]
    drain(start_job, **dict.fromkeys(names, [{}]))
    query = drain(start_job, **dict.fromkeys(names, [{"block_number": 100}] * 1_200))
    plan = query._jsq.streamingQuery().lastExecution().executedPlan()
    assert get_shuffle_row_counts(plan) == [len(names)]


def test_redeliveries_are_deduplicated_across_checkpoint_reset(store, drain):
    deliveries = [{"block_number": 7}] * 1_200 + [{"block_number": 8}]
    for checkpoint in ("first", "first", "fresh"):
        drain(feed.start_deduplication, checkpoint=checkpoint, event_feed=deliveries)
    assert_same_rows(
        store.table(layout.UNIQUE_EVENTS).read().select("block_number"), [(7,), (8,)]
    )


def test_checkpoint_reset_does_not_drop_or_duplicate_deliveries(store, drain):
    wide_event = {"payload": {f"field{n}": n for n in range(1_001)}}
    invalid_events = [{"event_name": f"junk{n}", "payload": None} for n in range(1_001)]
    drain(feed.start_event_ingest, event_feed=[{}, *invalid_events])
    drain(
        feed.start_event_ingest,
        checkpoint="fresh",
        event_feed=[wide_event, {"payload": None}],
    )
    counts = {table.name: table.read().count() for table in store.tables()}
    assert counts == {"commitmentprocessed": 2, layout.QUARANTINE: 1_002}


def test_checkpoint_reset_rebuilds_view_report_and_sessions(spark, store, drain):
    static_dfs = (
        make_dataframe(spark, name, {})
        for name in ("unopened", "opened", "l1_transactions")
    )
    report_job = partial(
        commitments.start_daily_report, weights=commitments.verdict_weights(*static_dfs)
    )
    rows = dict.fromkeys(CommitmentTables._fields, [{}])
    for checkpoint in ("first", "fresh"):
        drain(commitments.start_commitments_view, checkpoint=checkpoint, **rows)
        drain(report_job, checkpoint=checkpoint, processed=[])
        drain(sessions.start_bidder_sessions, checkpoint=checkpoint, opened=[])
        rows = dict.fromkeys(rows, []) | {"processed": [{}]}
    assert store.table(layout.COMMITMENTS_VIEW).read().count() == 2
    assert daily_totals_table(store).read().first().preconf_count == 2
    assert sessions.session_table(store).read().first().logs == 1


def test_periodic_compaction_bounds_commit_count(store, drain):
    table = store.table("commitmentprocessed")
    for expected_commits in (1, 1, 2, 1):
        drain(feed.start_event_ingest, fold_every=2, event_feed=[{}])
        assert len(table.commits()) == expected_commits
    assert table.read().count() == 4


def test_service_lookup_retries_only_failed_and_missing_hashes(spark, store, drain):
    transactions = make_arrow_table("l1_transactions", [{"tx_hash": "0xaa"}] * 2)

    def failing_service(hashes):
        raise ConnectionError("down")

    def healthy_service(hashes):
        return transactions.filter(
            [tx_hash in hashes for tx_hash in transactions["tx_hash"].to_pylist()]
        )

    store.table(layout.L1_TRANSACTIONS).append(
        make_dataframe(spark, "l1_transactions", {"tx_hash": "0xcc"})
    )
    logs = [{"txn_hash": tx_hash} for tx_hash in ("aa", "0xaa", "bb", "cc")]
    for service, opened in (
        (failing_service, logs),
        (healthy_service, []),
        (healthy_service, logs),
    ):
        drain(partial(application.start_service_lookup, service=service), opened=opened)
    error = "ConnectionError: down"
    expected_lookups = [("0xaa", 2, 2, 1, 1, error), ("0xbb", 3, None, 0, 1, error)]
    assert_same_rows(
        build_lookup_report(store), [*expected_lookups, ("0xcc", 0, None, 1, 0, None)]
    )


def test_timely_view_tracks_every_opened_row_and_evicts_expired_state(
    store, drain, crash_then_drain
):
    def make_logs(minutes, *indexes):
        event_time_ms = T0 + minutes * MINUTE_MS
        return [
            {"commitment_index": index, "block_time": event_time_ms}
            for index in indexes
        ]

    def make_batch(**rows):
        return dict.fromkeys(CommitmentTables._fields, []) | rows

    def collect_indexes(df):
        return sorted(row[0] for row in df.collect())

    job = timely.start_timely_view
    day_minutes = 24 * 60
    drain(
        job,
        **make_batch(
            unopened=make_logs(0, "a", "b"),
            opened=make_logs(1, "a", "b"),
            l1_transactions=[{}],
        ),
    )
    crash_then_drain(
        job,
        **make_batch(
            processed=make_logs(day_minutes, "a") + make_logs(day_minutes + 1, "b")
        ),
    )
    assert collect_indexes(store.table(layout.TIMELY_VIEW).read()) == ["a"]
    assert collect_indexes(timely.get_pending_commitments(store)) == ["b"]
    drain(job, **make_batch(opened=make_logs(3 * day_minutes, "c")))
    assert collect_indexes(store.table(layout.GIVEN_UP).read()) == ["b"]
    assert collect_indexes(timely.get_pending_commitments(store)) == ["c"]
    assert store.table(layout.WITHIN_HORIZON).read().count() == 1


def test_duplicates_do_not_affect_alerts_sessions_or_enrichment(spark, tmp_path):
    duplicate_row = {"block_number": 7, "is_slash": True}
    rows = [duplicate_row] * 1_200 + [
        {**duplicate_row, "log_index": 1, "block_hash": "0xother"}
    ]
    skewed_tables = dict.fromkeys(("opened", "processed", "l1_transactions"), rows)
    input_dir = create_input_folder(tmp_path, unopened=[{}], **skewed_tables)
    assert_same_rows(
        jobs.stream_slash_alerts(spark, input_dir).select("verdicts"), [(2,)] * 4
    )
    assert_same_rows(
        jobs.stream_bidder_sessions(spark, input_dir).select("logs"), [(2,)]
    )
    enriched_df = jobs.stream_l1_enrichment(spark, input_dir).select("block_hash")
    assert_same_rows(enriched_df, [("0xblock",), ("0xother",)])
