"""Tests that sketch estimates match exact results within their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest

from pledgebook.analytics import jobs, sketches
from pledgebook.definitions import with_shared_ctes
from pledgebook.sources.inputs import read_input
from tests.comparison import run_query


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, folder):
    rows = run_query(
        folder, "SELECT epoch_ms(block_time)::DATE, lower(bidder), txn_hash FROM opened"
    )
    daily_estimates = jobs.approx_active_bidders(spark, folder).collect()
    assert {
        estimate.day: estimate.opened_rows for estimate in daily_estimates
    } == Counter(row[0] for row in rows)
    for estimate in daily_estimates:
        exact = {
            "bidders": {bidder for day, bidder, _ in rows if day == estimate.day},
            "bidders_7d": {
                bidder for day, bidder, _ in rows if 0 <= (estimate.day - day).days < 7
            },
            "txn_hashes": {
                txn_hash for day, _, txn_hash in rows if day == estimate.day
            },
        }
        for name, distinct_values in exact.items():
            assert estimate[name] == pytest.approx(len(distinct_values), rel=0.05)


def test_quantiles(spark, folder):
    groups = defaultdict(list)
    query = "SELECT epoch_ms(block_time)::DATE, lower(committer), bid FROM opened WHERE bid >= 0"
    for day, committer, bid in run_query(folder, query + " ORDER BY bid"):
        groups[day, committer].append(float(bid) / 1e18)
        groups[day, "all"].append(float(bid) / 1e18)
    rows = jobs.approx_bid_quantiles(spark, folder).collect()
    assert {row[:2]: row.bids for row in rows} == {
        key: len(bids) for key, bids in groups.items()
    }
    for row in rows:
        bids = groups[row[:2]]
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(bids)), 1)
            max_rank = min(math.ceil((percentile + 0.5) / 100 * len(bids)), len(bids))
            assert bids[min_rank - 1] <= row[f"p{percentile}_eth"] <= bids[max_rank - 1]


def test_heavy_hitter_addresses(spark, folder):
    rows = jobs.approx_heavy_addresses(spark, folder).collect()
    for role, column in (("sender", "from_address"), ("recipient", "to_address")):
        query = (
            f"SELECT lower({column}) FROM l1_transactions WHERE {column} IS NOT NULL"
        )
        exact = Counter(address for (address,) in run_query(folder, query))
        estimated = {
            row.address: row.estimated_rows for row in rows if row.role == role
        }
        assert {
            a for a, n in exact.items() if n >= 0.005 * exact.total()
        } <= estimated.keys()
        for address, estimate in estimated.items():
            assert exact[address] >= 0.004 * exact.total()
            assert abs(estimate - exact[address]) <= 0.001 * exact.total()


def test_bloom_filter_is_compact_and_passes_all_referenced_transactions(
    spark, folder, store
):
    query = "SELECT tx_hash, landed_block, tx_hash IN (SELECT tx_hash FROM named) FROM landed"
    landed = run_query(folder, with_shared_ctes(query))
    referenced, unreferenced = (
        {row[:2] for row in landed if row[2] == flag} for flag in (True, False)
    )
    passed = {
        tuple(row) for row in jobs.approx_named_tx_filter(spark, folder).collect()
    }
    assert referenced <= passed <= referenced | unreferenced
    assert len(passed - referenced) <= 0.02 * len(unreferenced) + 5

    opened_df = read_input(spark, folder, "opened")
    table = store.table("filter")
    table.replace(sketches.named_hash_filter(opened_df))
    size_bytes = sum(
        file.stat().st_size for file in Path(table.location().path).rglob("*.parquet")
    )
    assert size_bytes <= 4 * opened_df.count() + 1_024


def test_provider_overlaps(spark, folder):
    bidders = defaultdict(set)
    for committer, bidder in run_query(
        folder, "SELECT lower(committer), lower(bidder) FROM opened"
    ):
        bidders[committer].add(bidder)
    exact = {
        (a, b): len(bidders[a] & bidders[b]) / len(bidders[a] | bidders[b])
        for a, b in combinations(sorted(bidders), 2)
    }
    pairs = jobs.approx_provider_overlap(spark, folder).collect()
    estimated = {row[:2]: row.overlap for row in pairs}
    assert estimated == pytest.approx(exact, abs=0.05)


def test_each_pair_appears_once_with_thousands_of_providers(spark):
    opened_df = spark.range(2_001).selectExpr(
        "string(id) AS committer", "string(id % 2) AS bidder"
    )
    pairs = sketches.estimate_provider_overlaps(opened_df)
    assert pairs.count() == math.comb(2_001, 2)
    overlaps = {
        row.committer_b: row.overlap
        for row in pairs.filter("committer_a = '0'").collect()
    }
    assert overlaps == {
        str(provider_id): 1 - provider_id % 2 for provider_id in range(1, 2_001)
    }


def test_set_estimates_are_accurate_and_stable_beyond_sketch_capacity(spark):
    opened_df = spark.range(300_000).selectExpr(
        "0L AS block_time",
        "string(id) AS bidder",
        "string(id) AS txn_hash",
        "explode(array_compact(array(if(id < 200000, 'a', NULL), if(id >= 100000, 'b', NULL))))"
        " AS committer",
    )
    original_estimate, repartitioned_estimate = (
        sketches.active_bidders(sketches.build_daily_activity_sketches(df))
        .first()
        .bidders
        for df in (opened_df, opened_df.union(opened_df).repartition(3))
    )
    assert (
        original_estimate == repartitioned_estimate == pytest.approx(300_000, rel=0.03)
    )
    assert sketches.estimate_provider_overlaps(
        opened_df
    ).first().overlap == pytest.approx(1 / 3, abs=0.02)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    transactions = spark.range(0, 400_000, 1, 5).selectExpr(
        "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 260 = 1 THEN 'light' ELSE string(id) END"
        " AS from_address",
        "string(NULL) AS to_address",
    )
    (row,) = sketches.find_heavy_hitter_addresses(transactions).collect()
    assert tuple(row) == ("sender", "heavy", pytest.approx(2_000, abs=400))


def test_quantiles_are_accurate_beyond_sketch_capacity(spark):
    opened_df = spark.range(0, 600_000, 1, 7).selectExpr(
        "0L AS block_time", "string(id % 3) AS committer", "id * 1000000000000 AS bid"
    )
    rows = sketches.estimate_bid_quantiles(opened_df).orderBy("committer").collect()
    assert [row.bids for row in rows] == [200_000] * 3 + [600_000]
    for row in rows:
        assert [value / 0.6 for value in row[3:]] == pytest.approx(
            [0.5, 0.9, 0.99], abs=0.005
        )
