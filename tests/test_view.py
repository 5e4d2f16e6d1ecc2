"""Tests for the commitments view, pagination and reports against hand-computed results."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pledgebook.functions.times import DAY_MS
from pledgebook.plans import jobs, pages
from pledgebook.plans.commitments import filter_view_inputs, build_commitments_view
from pledgebook.plans.reports import daily_totals, daily_totals_from_view, report_by_day
from pledgebook.quality.records import SchemaMismatchError, find_incomplete_rows
from pledgebook.schemas import COMMITMENTS_VIEW, OPTIONAL_VIEW_FIELDS
from pledgebook.session import session_settings
from pledgebook.sources.inputs import CommitmentTables, read_commitment_tables
from tests.comparison import assert_same_rows, execute_and_get_plan
from tests.rows import ETH, START, T0, make_commitment_tables, make_dataframe


def collect_commitment_indexes(tables):
    return sorted(
        row.commitmentIndex for row in build_commitments_view(tables).collect()
    )


def test_view_columns_come_from_correct_source_tables(spark):
    log_tx_fields = {"to_address": "0xcontract", "gas_used": 1, "block_number": 7}
    tables = make_commitment_tables(
        spark, {"committer": "0xother", "bid": 2 * ETH, **log_tx_fields}
    )
    row = build_commitments_view(tables).first()
    assert (row.committer, row.to_l1, row.gas_used_l1) == ("0xp", "0xto", 21_000)
    assert (row.block_number, row.block_number_l1, row.date) == (7, 100, START)
    assert (row.bid_eth, row.decayed_bid_eth, row.builder_graffiti) == (2.0, 1.0, "ok")


def test_joins_drop_unmatched_rows_and_fan_out_on_duplicate_keys(spark):
    tables = make_commitment_tables(
        spark,
        {},
        {},
        {"commitment_index": None},
        processed=[{"commitment_index": "c0"}] * 3 + [{"commitment_index": None}],
        l1_transactions=[{"tx_hash": f"0xt{n}"} for n in (0, 0, 1, 2)],
    )
    assert collect_commitment_indexes(tables) == ["c0"] * 6
    assert_same_rows(
        daily_totals(tables), daily_totals_from_view(build_commitments_view(tables))
    )


def test_view_options_normalize_hashes_and_clamp_decay_at_zero(spark):
    tables = make_commitment_tables(
        spark, {"txn_hash": "0xaa", "dispatch_timestamp": 2_500}, l1_transactions=[{}]
    )
    assert build_commitments_view(tables).isEmpty()
    assert (
        build_commitments_view(tables, normalize_hashes=True).first().decayed_bid_eth
        == -0.5
    )
    options = {"normalize_hashes": True, "floor_decay": True}
    assert build_commitments_view(tables, **options).first().decayed_bid_eth == 0
    assert report_by_day(tables, **options).first().total_decayed_bid == 0


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        (
            {"bid_hash": "", "bidders": [], "providers": "", "past_days": 0},
            ["c0", "c1", "c2"],
        ),
        ({"block_number_l1": 0}, []),
        ({"bid_hash": "0xh1", "block_number_l1": 100}, ["c1"]),
        ({"bidders": "0xB"}, ["c2"]),
        ({"bidders": ("0xb", "0xb"), "providers": ["0xp"]}, ["c0", "c1"]),
        ({"providers": "0xP"}, []),
        ({"past_days": 7, "as_of": START + timedelta(days=7)}, ["c1", "c2"]),
    ],
)
def test_filters(spark, filters, expected):
    tables = make_commitment_tables(
        spark,
        {"block_time": T0 - 1},
        {"bid_hash": "0xh1"},
        {"bidder": "0xB", "block_time": T0 + 30 * DAY_MS},
    )
    assert collect_commitment_indexes(filter_view_inputs(tables, **filters)) == expected


def test_null_bids_count_as_zero_in_average(spark):
    tables = make_commitment_tables(
        spark, {"bid": None, "block_time": T0 + DAY_MS}, {}, {"bid": None}
    )
    assert [tuple(row) for row in report_by_day(tables).collect()] == [
        (2, 0.5, 1.0, 0.5, 0, "2025-03-03T00:00:00"),
        (1, 0.0, 0.0, 0.0, 0, "2025-03-04T00:00:00"),
    ]


def test_reports_count_join_fan_out_without_materializing_it(spark):
    copy_number = F.explode(F.sequence(F.lit(1), F.lit(2_000)))
    tables = make_commitment_tables(spark, {})
    duplicated_dfs = (df.withColumn("copy", copy_number).drop("copy") for df in tables)
    assert (
        report_by_day(CommitmentTables(*duplicated_dfs)).first().preconf_count
        == 2_000**4
    )


@pytest.mark.parametrize("shallow_rows", [0, 100])
def test_pagination_splits_ties_without_duplicates_or_gaps(
    spark, monkeypatch, shallow_rows
):
    monkeypatch.setattr(pages, "_SHALLOW_ROWS", shallow_rows)
    tables = make_commitment_tables(
        spark, *({"target_block": n} for n in (5, 7, 5, None, 5, 5, 4))
    )
    results = [
        pages.get_view_page(tables, page, limit=3).first() for page in (1, 2, 3, 4)
    ]
    assert [[row.commitmentIndex for row in page.data] for page in results] == [
        ["c3", "c1", "c0"],
        ["c2", "c4", "c5"],
        ["c6"],
        [],
    ]
    assert {page.total for page in results} == {7}


def test_deep_pagination_splits_duplicates_within_skewed_block(spark):
    verdicts = [{"commitment_index": "c0"}] * 10_002 + [{"commitment_index": "c1"}] * 50
    page = pages.get_view_page(
        make_commitment_tables(spark, {}, {}, processed=verdicts), 2_001, limit=5
    )
    assert [row.commitmentIndex for row in page.first().data] == ["c0"] * 2 + ["c1"] * 3
    assert "TakeOrdered" not in execute_and_get_plan(page)


def test_pagination_filters_by_bid_hash_or_l1_block(spark):
    transactions = [
        {"tx_hash": "0xt0"},
        {"tx_hash": "0xt1"},
        {"tx_hash": "0xt1", "block_number": 0},
    ]
    tables = make_commitment_tables(
        spark, {}, {"bid_hash": "0xh1"}, l1_transactions=transactions
    )

    def fetch_page(**filters):
        page = pages.get_view_page(tables, **filters).first()
        return page.total, [
            (row.commitmentIndex, row.block_number_l1) for row in page.data
        ]

    assert fetch_page(bid_hash="0xh1") == (2, [("c1", 0), ("c1", 100)])
    assert fetch_page(bid_hash="", block_number_l1=0) == (1, [("c1", 0)])
    assert fetch_page(bid_hash="0xh", block_number_l1=0) == (0, [])


def test_page_request_over_duplicate_rows_returns_each_position_once(spark):
    tables = make_commitment_tables(
        spark, {}, processed=[{"commitment_index": "c0"}] * 250
    )
    requests = make_dataframe(
        spark, "page_requests", {"page_number": 15, "page_limit": 7}
    )
    result = pages.resolve_page_requests(tables, requests).select("position", "total")
    assert_same_rows(result, [(position, 250) for position in range(99, 106)])


@pytest.mark.parametrize(("page", "limit"), [(0, 50), (1, 0), (1, 101)])
def test_pagination_rejects_out_of_range_page_or_limit(spark, page, limit):
    with pytest.raises(ValueError):
        pages.get_view_page(make_commitment_tables(spark), page, limit)


def test_incomplete_rows_are_reported_and_schema_mismatch_raises(spark):
    view = build_commitments_view(
        make_commitment_tables(spark, {"reverting_tx_hashes": None}, {"bidder": None})
    )
    incomplete_df = find_incomplete_rows(view, COMMITMENTS_VIEW, OPTIONAL_VIEW_FIELDS)
    assert_same_rows(
        incomplete_df.select("commitmentIndex", "null_fields"), [("c1", "bidder")]
    )
    wrong_type_df = view.withColumn("bid", F.col("bid").cast("double"))
    for invalid_df in (
        wrong_type_df,
        view.drop("builder_graffiti"),
        view.select(sorted(view.columns)),
    ):
        with pytest.raises(SchemaMismatchError):
            find_incomplete_rows(invalid_df, COMMITMENTS_VIEW, OPTIONAL_VIEW_FIELDS)


def test_view_is_registered_for_sql_queries(spark, data_dir):
    view = jobs.commitments_view(spark, data_dir)
    assert spark.sql("SELECT count(*) FROM commitments_view").first()[0] == view.count()


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    tables = read_commitment_tables(spark, data_dir)
    sample_row = build_commitments_view(tables).first()
    filters = {
        "bid_hash": sample_row.bidHash,
        "block_number_l1": sample_row.block_number_l1,
    }
    filters |= {
        "providers": sample_row.committer,
        "past_days": 1,
        "as_of": sample_row.date,
    }
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = execute_and_get_plan(
            report_by_day(filter_view_inputs(tables, **filters))
        )
    equality_predicates = [
        "EqualTo(bid_hash",
        "EqualTo(block_number",
        "EqualTo(committer",
    ]
    for predicate in (*equality_predicates, "GreaterThanOrEqual(block_time"):
        assert predicate in plan
    assert not re.search("signature|extra_data|EvalPython|Cartesian|NestedLoop", plan)


def test_page_requests_rank_only_blocks_overlapping_requested_pages(spark, monkeypatch):
    tables = make_commitment_tables(
        spark, *({"target_block": n // 50} for n in range(1_000))
    )
    requests = make_dataframe(
        spark, "page_requests", {"page_number": 4, "page_limit": 100}
    )
    captured_dfs, original = [], pages._numbered_runs
    monkeypatch.setattr(
        pages, "_numbered_runs", lambda df: captured_dfs.append(df) or original(df)
    )
    result = pages.resolve_page_requests(tables, requests).select(
        "position", "target_block"
    )
    assert_same_rows(result, [(301 + n, 13 - n // 50) for n in range(100)])
    assert captured_dfs[0].count() == 100
