"""Tests that incremental jobs keep shuffle and storage volumes close to the minimum needed."""

from __future__ import annotations

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from pledgebook.functions.hexadecimal import pack_hex, unpack_hex
from pledgebook.functions.times import DAY_MS
from pledgebook.maintenance import jobs as maintenance
from pledgebook.operators import sieve
from pledgebook.plans.commitments import (
    join_packed,
    view_columns,
    build_commitments_view,
)
from pledgebook.plans.reports import daily_totals, daily_totals_table
from pledgebook.schemas import EVENT_BY_TABLE
from pledgebook.sources import layout
from pledgebook.sources.inputs import CommitmentTables, read_commitment_tables
from pledgebook.streaming import commitments
from pledgebook.streaming import jobs as streaming
from pledgebook.streaming.replay import WAVES, by_hash, landing_in_waves
from pledgebook.streaming.runner import Schedule, read_landing
from tests.comparison import assert_same_rows, shuffled_by_writes, written_rows
from tests.rows import (
    START,
    T0,
    make_commitment_deliveries,
    make_commitment_tables,
    make_commitment_rows,
    make_dataframe,
    create_input_folder,
    append_input_files,
)

NEXT_DAY = START + timedelta(days=1)
UNREFERENCED_TRANSACTIONS = [{"tx_hash": f"0xother{number}"} for number in range(200)]


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_bloom_filter_splits_rows_without_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(2_000).selectExpr("nullif(id % 1000, 0) AS key")
    keys_df = df.filter("key IS NULL OR key < 30")
    bloom_filter = sieve.KeyBloomFilter.of(keys_df, "key").saved()
    assert bloom_filter.words.count() <= words
    assert keys_df.exceptAll(bloom_filter.likely(df)).isEmpty()
    assert bloom_filter.likely(df).count() < (1_000 if words == 1 else 70)
    assert_same_rows(bloom_filter.likely(df).union(bloom_filter.others(df)), df)


def test_pack_hex_round_trips_any_string_and_halves_hex_size(spark):
    texts = [
        "0x" + "0a" * 32,
        "",
        "0",
        "0x",
        "0x0",
        "0x00",
        "0xAb",
        "0Xab",
        "abcd",
        "0xzz",
        None,
    ]
    texts += ["0xé", "0x0xab", "0xab,0xcd", "0xab ", "\x01ab", "\x00"]
    df = spark.range(1).select(F.explode(F.array(*map(F.lit, texts))).alias("text"))
    packed = pack_hex(F.col("text"))
    results = df.select(unpack_hex(packed), F.length(packed)).collect()
    assert [text for text, _ in results] == texts and results[0][1] == 33


def test_stored_hashes_compress_to_about_half_their_string_size(spark, store):
    table = store.table("hashes")
    table.append(
        spark.range(0, 5_000, 1, 1).selectExpr("sha2(string(id), 256) AS digest")
    )
    assert table.location().size() < 5_000 * 40


def test_timely_view_shuffles_matched_logs_once_per_join(spark, tmp_path):
    rows = make_commitment_rows(*[{}] * 100, {"block_time": T0 + 3 * DAY_MS})
    rows["opened"].append({"commitment_index": "alone"})
    input_dir = create_input_folder(tmp_path, **rows)
    with shuffled_by_writes(spark, "bid_signature") as shuffle_counts:
        result = streaming.stream_commitments_view_bounded(spark, input_dir, cuts=())
    expected_counts = [("emitted", 100), ("given_up", 1), ("pending", 1)]
    assert_same_rows(result.groupBy("status").count(), expected_counts)
    assert 200 <= sum(shuffle_counts) < 220


@pytest.mark.parametrize("key", ["commitment_index", "_hash"])
def test_timely_view_does_not_shuffle_matched_join_keys_as_strings(
    spark, tmp_path, key
):
    input_dir = create_input_folder(tmp_path, **make_commitment_rows({}, {}))
    with shuffled_by_writes(spark, f"{key}:string") as shuffle_counts:
        result = streaming.stream_commitments_view_bounded(spark, input_dir, cuts=())
    expected = [("c0", "emitted"), ("c1", "emitted")]
    assert_same_rows(result.select("commitment_index", "status"), expected)
    assert sum(shuffle_counts) == 0


def test_replay_uses_concurrent_file_writers_instead_of_sorting(spark, store):
    transactions = make_dataframe(spark, "l1_transactions", *UNREFERENCED_TRANSACTIONS)

    def get_max_concurrent_writers():
        return int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))

    def assign_batch(name, df):
        assert get_max_concurrent_writers() > WAVES
        return by_hash(name, df)

    with landing_in_waves(
        {"l1_transactions": transactions}, store, assign_batch
    ) as landing:
        assert get_max_concurrent_writers() == 0
        for batch_number in range(WAVES):
            landing.release(batch_number)
        assert_same_rows(landing.landed("l1_transactions"), transactions)


def test_packed_key_join_matches_string_key_join(spark):
    indexes = ["0xab", "0xAB", "0Xab", "ab", "0x0ab", "0x00ab", "0x", "", "\x01", None]
    hashes = ["ab", "AB", "0xab", "0ab", "00ab", "", "ab,cd", "é", "ab ", "cd"]
    opened = [
        {"commitment_index": index, "txn_hash": tx_hash}
        for index, tx_hash in zip(indexes, hashes)
    ]
    tables = make_commitment_tables(spark, *opened, opened[0], {"txn_hash": None})
    joined_rows = join_packed(tables).select(*view_columns()).collect()
    assert len(joined_rows) == 10
    assert_same_rows(joined_rows, build_commitments_view(tables))


def start_and_catch_up(start_job, store, input_dir, **schedule_options):
    streams = (
        read_landing(store.spark, input_dir, name) for name in CommitmentTables._fields
    )
    query = start_job(
        *streams, store=store, schedule=Schedule(poll_seconds=0.1, **schedule_options)
    )
    query.processAllAvailable()
    query.stop()
    return query


@pytest.mark.parametrize("drain_first", [True, False])
def test_backlog_uses_batch_join_and_restart_keeps_initial_join_mode(
    spark, store, tmp_path, drain_first
):
    rows = make_commitment_rows({}, {"bid_signature": "0x00ff"})
    input_dir = create_input_folder(tmp_path / "landing", **rows)
    for drain in (drain_first, not drain_first):
        append_input_files(tmp_path / "landing", processed=rows["processed"])
        job = commitments.start_commitments_view
        query = start_and_catch_up(
            job, store, input_dir, drain=drain, state_partitions=1, fold_every=1
        )
        assert bool(query.recentProgress[0].stateOperators) != drain_first
    expected = build_commitments_view(read_commitment_tables(spark, input_dir))
    assert_same_rows(store.table(layout.COMMITMENTS_VIEW).read(), expected)


def test_report_in_drain_mode_uses_no_state_store(spark, store, tmp_path):
    rows = make_commitment_rows({}, {"block_time": T0 + DAY_MS})
    input_dir = create_input_folder(tmp_path / "landing")
    job = commitments.start_live_daily_report
    for _ in range(3):
        append_input_files(tmp_path / "landing", **rows)
        query = start_and_catch_up(
            job, store, input_dir, drain=True, state_partitions=2, fold_every=1
        )
        assert not query.recentProgress[0].stateOperators
    expected = daily_totals(read_commitment_tables(spark, input_dir))
    assert_same_rows(daily_totals_table(store).read(), expected)


def test_report_in_drain_mode_builds_one_bloom_filter_for_backlog_and_three_for_next_batch(
    spark, store, tmp_path
):
    input_dir = create_input_folder(tmp_path / "landing")
    job = commitments.start_live_daily_report
    for expected_calls in (1, 3):
        append_input_files(tmp_path / "landing", **make_commitment_rows({}, {}))
        with patch.object(
            sieve.KeyBloomFilter, "of", wraps=sieve.KeyBloomFilter.of
        ) as build_spy:
            start_and_catch_up(job, store, input_dir, drain=True, state_partitions=1)
        assert build_spy.call_count == expected_calls
    expected = daily_totals(read_commitment_tables(spark, input_dir))
    assert_same_rows(daily_totals_table(store).read(), expected)


def test_refresh_does_not_shuffle_unreferenced_l1_rows(spark, tmp_path):
    rows = make_commitment_rows({}, {"block_time": T0 + DAY_MS})
    rows["l1_transactions"] += UNREFERENCED_TRANSACTIONS
    input_dir = create_input_folder(tmp_path, **rows)
    with shuffled_by_writes(spark, "parent_beacon_block_root") as shuffle_counts:
        view = maintenance.refresh_view_incrementally(spark, input_dir, NEXT_DAY)
    assert_same_rows(
        view.select("commitment_index", "refresh_number"), [("c0", 1), ("c1", 2)]
    )
    assert sum(shuffle_counts) == 2


def test_refreshes_do_not_shuffle_signatures_as_strings(spark, tmp_path):
    input_dir = create_input_folder(
        tmp_path, **make_commitment_rows({}, {"block_time": T0 + DAY_MS})
    )
    with shuffled_by_writes(spark, "signature:string") as shuffle_counts:
        view = maintenance.refresh_view_incrementally(spark, input_dir, NEXT_DAY)
    assert_same_rows(
        view.select("commitment_index", "refresh_number"), [("c0", 1), ("c1", 2)]
    )
    assert sum(shuffle_counts) == 0


def test_packed_view_supports_hash_normalization_and_decay_clamping(spark):
    tables = make_commitment_tables(
        spark, {"txn_hash": "0xaa", "dispatch_timestamp": 3_000}, l1_transactions=[{}]
    )
    view = build_commitments_view(
        tables, floor_decay=True, normalize_hashes=True, packed=True
    )
    assert_same_rows(view.select("txnHash", "decayed_bid_eth"), [("0xaa", 0.0)])


def test_merge_does_not_shuffle_stored_transactions_absent_from_batch(spark, tmp_path):
    reorged_tx = {
        **UNREFERENCED_TRANSACTIONS[0],
        "block_hash": "0xnew",
        "block_time": (T0 + DAY_MS) // 1_000,
    }
    input_dir = create_input_folder(
        tmp_path, l1_transactions=[*UNREFERENCED_TRANSACTIONS, reorged_tx]
    )
    with shuffled_by_writes(spark, "parent_beacon_block_root") as shuffle_counts:
        merged_df = maintenance.merge_l1_reorgs(spark, input_dir, NEXT_DAY)
    block_counts = merged_df.groupBy("block_hash", "blocks_seen").count()
    assert_same_rows(block_counts, [("0xblock", 1, 199), ("0xnew", 2, 1)])
    assert sum(shuffle_counts) == 202


def test_live_application_finds_reorged_transaction_without_full_l1_shuffle(
    spark, tmp_path
):
    transactions = [
        {},
        {"block_hash": "0xnew", "block_time": (T0 + DAY_MS) // 1_000},
        *UNREFERENCED_TRANSACTIONS,
    ]
    feed = make_commitment_deliveries("aa", 1)
    input_dir = create_input_folder(
        tmp_path, event_feed=feed, l1_transactions=transactions
    )
    with shuffled_by_writes(spark, "tx_hash") as shuffle_counts:
        added_df = streaming.backfill_then_stream(spark, input_dir, [NEXT_DAY])
    view = added_df.filter("kind = 'view'").select("block_hash", "run_number")
    assert_same_rows(view, [("0xblock", 1), ("0xnew", 2)])
    assert 0 < max(shuffle_counts) < 10


def test_live_application_does_not_copy_full_l1_input(spark, tmp_path):
    transactions = [
        {},
        {"block_hash": "0xnew", "block_time": (T0 + DAY_MS) // 1_000},
        *UNREFERENCED_TRANSACTIONS,
    ]
    feed = make_commitment_deliveries("aa", 1)
    input_dir = create_input_folder(
        tmp_path, event_feed=feed, l1_transactions=transactions
    )
    with written_rows("parent_beacon_block_root") as write_counts:
        added_df = streaming.backfill_then_stream(spark, input_dir, [NEXT_DAY])
    stored_df = added_df.filter("kind = 'transaction'").select(
        "block_hash", "run_number"
    )
    assert_same_rows(stored_df, [("0xblock", 1), ("0xnew", 2)])
    landing_count, *downstream_counts = write_counts
    assert landing_count == len(transactions) and max(downstream_counts) == 2
