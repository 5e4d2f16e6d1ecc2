"""Tests for generic operators against brute-force results, with hot keys split across tasks."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgebook.operators import graphs
from pledgebook.operators.bloom import build_filter, screen, aggregate_matching_keys
from pledgebook.operators.joins import as_of_join, mark_matches, skew_safe_join
from pledgebook.operators.lookup import batched_lookup, summarize_lookups
from pledgebook.operators.running import (
    with_running_aggregates,
    exact_percentiles,
    running_max,
    total,
)
from pledgebook.operators.selection import (
    first_per_key,
    find_hot_values,
    last_per_key,
    top_per_key,
)
from pledgebook.session import materialize, session_settings
from pledgebook.sources.frames import create_small_df
from tests.comparison import (
    assert_same_rows,
    execute_and_get_plan,
    get_shuffle_row_counts,
)


def table(spark, schema, rows):
    return create_small_df(spark, rows, StructType.fromDDL(schema))


@pytest.fixture
def many_tasks(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed_rows():
    """Return (key, position, value) rows with one hot key and some null keys and values."""
    rng = random.Random(0)
    keys = ["hot"] * 12 + ["a", "b", "z", None]
    return [
        (rng.choice(keys), n, rng.choice([None, *range(-20, 20)])) for n in range(600)
    ]


def test_running_aggregates_accumulate_across_partitions(
    spark, many_tasks, skewed_rows
):
    result = with_running_aggregates(
        table(spark, "key string, position long, value long", skewed_rows),
        ["key"],
        [F.desc("position")],
        so_far=total("value"),
        best_before=running_max("value", include_current=False),
    )
    expected, seen = [], defaultdict(list)
    for key, position, value in reversed(skewed_rows):
        previous_max = max(seen[key], default=None)
        seen[key] += [] if value is None else [value]
        expected.append(
            (key, position, value, sum(seen[key]) if seen[key] else None, previous_max)
        )
    assert_same_rows(result, expected)
    partitioned_rows = result.select(
        "*", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in partitioned_rows if row.key == "hot"}) > 2


def test_percentiles_are_exact(spark, many_tasks, skewed_rows):
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "top": 100}
    df = table(spark, "key string, position long, value long", skewed_rows)
    expected = []
    for key in {row[0] for row in skewed_rows}:
        values = sorted(v for k, _, v in skewed_rows if k == key and v is not None)
        ranks = (-(-p * len(values) // 100) for p in percentiles.values())
        expected.append((key, len(values), *(values[rank - 1] for rank in ranks)))
    assert_same_rows(
        exact_percentiles(df, ["key"], "value", percentiles, "n"), expected
    )


def test_as_of_join_matches_latest_entry_with_unbounded_lookback(spark, many_tasks):
    fee_history = [(10, 1), (10, 2), (50, 0), (51, 7), (10**12, 3)]
    events = list(enumerate([9, 10, 11, 49, 52, 10**11] + [50] * 200))
    result = as_of_join(
        table(spark, "id long, time long", events),
        table(spark, "since long, fee long", fee_history),
        at="time",
        since="since",
        row_id="id",
    )
    expected = [
        (n, time, *max((e for e in fee_history if e[0] <= time), default=(None, None)))
        for n, time in events
    ]
    assert_same_rows(result, expected)


def test_skew_safe_join_splits_skewed_partitions_unlike_plain_join(spark):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, settings):
        fact_df = spark.range(0, 30_000, 1, 8).select(
            join_key, F.md5(F.col("id").cast("string"))
        )
        lookup_df = (
            spark.range(30_000).groupBy((F.col("id") % 20_000).alias("key")).count()
        )
        assert "skew=true" not in execute_and_get_plan(
            fact_df.join(lookup_df, "key", "left")
        )
        assert "skew=true" in execute_and_get_plan(
            skew_safe_join(fact_df, lookup_df, "key", "left")
        )


def test_skew_safe_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_safe_join(
            table(spark, "key int", [[1]]), table(spark, "key long", [[1]]), "key"
        )


def test_mark_matches_does_not_drop_or_duplicate_rows(spark):
    df = table(spark, "key long", [[1], [1], [2], [None]])
    marked_df = mark_matches(
        df, table(spark, "key long", [[1], [1], [None]]), "key", "known"
    )
    assert_same_rows(marked_df, [(1, True), (1, True), (2, False), (None, False)])


def test_selects_first_last_and_top_n_per_key(spark):
    df = table(
        spark,
        "k string, n long, `v.w` long",
        [("a", 1, 5), ("a", 3, None), ("a", 2, 6)],
    )
    assert_same_rows(first_per_key(df, ["k"], ["n"]), [("a", 1, 5)])
    assert_same_rows(last_per_key(df, ["k"], ["n"]), [("a", 3, None)])
    top_df = top_per_key(df, ["k"], ["n"], 2, "place")
    assert_same_rows(top_df, [("a", 1, 5, 1), ("a", 2, 6, 2)])
    assert "row_number(), 2, Partial" in execute_and_get_plan(top_df)


def test_finds_hot_values_in_long_tail_distribution(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN 'hot' ELSE string(id) END AS key"
    assert find_hot_values(spark.range(90_000).selectExpr(key_expr), "key") == ["hot"]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).select(
        "id", F.sha1(F.col("id").cast("string")).alias("key")
    )
    filtered_df = screen(
        keys_df, "key", build_filter(keys_df.filter("id < 10000"), "key", 10_000)
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000
    assert false_positives < 0.015 * 50_000


def test_bloom_filtering_and_aggregation_shuffle_rows_once(spark):
    bloom_filter = materialize(build_filter(spark.range(100), "id", 100))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = aggregate_matching_keys(
            spark.range(5_000), "id", bloom_filter, F.count("*")
        )
        assert len(result.collect()) >= 100
    shuffle_row_counts = get_shuffle_row_counts(
        result._jdf.queryExecution().executedPlan()
    )
    assert sorted(shuffle_row_counts) == [bloom_filter.count(), 5_000]


def test_connected_components_of_long_path_star_and_cycle(spark):
    path = [(n, n + 1) for n in range(300)]
    star = [(n, 1_000) for n in range(1_001, 1_200)]
    cycle = [(2_000, 2_001), (2_001, 2_002), (2_002, 2_000), (2_001, 2_000)]
    edges = table(spark, "src long, dst long", [*path, *star, *cycle, (3_000, 3_000)])
    nodes_by_component = defaultdict(list)
    for node, component in graphs.connected_components(edges).collect():
        nodes_by_component[component].append(node)
    expected = [range(301), range(1_000, 1_200), range(2_000, 2_003)]
    assert sorted(map(sorted, nodes_by_component.values())) == list(map(list, expected))


@pytest.fixture
def hub_edges(monkeypatch):
    """Return weighted edges, a third from one hub node that exceeds the patched salting threshold."""
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 20)
    rng = random.Random(0)
    pairs = {(0, n) for n in range(1, 40)} | {
        tuple(rng.sample(range(60), 2)) for _ in range(80)
    }
    return [(src, dst, rng.randint(1, 5)) for src, dst in sorted(pairs)]


def test_page_rank_with_hub_and_dangling_nodes(spark, hub_edges):
    nodes = {node for edge in hub_edges for node in edge[:2]}
    out_weights = {
        node: sum(w for src, _, w in hub_edges if src == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(4):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst, weight in hub_edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * value
            for node, value in contributions.items()
        }
    edges = table(spark, "src long, dst long, weight long", hub_edges)
    assert_same_rows(graphs.page_rank(edges, iterations=4), scores.items())


def assert_nearest_sources(spark, edges, sources):
    nearest = {source: (0, source) for source in sources}
    for _ in edges:
        for src, dst in edges:
            if src in nearest:
                candidate = (nearest[src][0] + 1, nearest[src][1])
                nearest[dst] = min(nearest.get(dst, candidate), candidate)
    result = graphs.nearest_sources(
        table(spark, "src long, dst long", edges),
        table(spark, "node long", zip(sources)),
    )
    assert_same_rows(
        result, [(node, *hops_and_source) for node, hops_and_source in nearest.items()]
    )


def test_nearest_sources_through_a_hub(spark, hub_edges, monkeypatch):
    monkeypatch.setattr(graphs, "_MAX_ROUTE_TABLES", 2)
    assert_nearest_sources(
        spark, [(99, 0), *(edge[:2] for edge in hub_edges)], [99, 50, 55]
    )


def test_nearest_sources_on_long_paths(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_PLAIN_SEARCH_LEVELS", 1)
    long_path = [1, *range(1_000, 1_400), 5_000, *range(6_000, 6_300)]
    # This path is shorter but found later, because two unreachable nodes also have edges into it.
    short_path = [2, *range(2_000, 2_100), 5_000]
    tied_short_path = [3, *range(3_000, 3_100), 5_000]
    unreachable_paths = [[7, 8, 9, 7], [8, 2_030], [10, 2_060]]
    paths = [long_path, short_path, tied_short_path, *unreachable_paths]
    assert_nearest_sources(
        spark, [edge for path in paths for edge in pairwise(path)], [1, 2, 3]
    )


def test_batched_lookup_reports_errors_and_retries_only_failed_batches(spark):
    def fake_service(keys):
        if len(keys) > 1_000 or 1_500 in keys:
            raise TimeoutError("too slow")
        response_keys = [key for key in keys for _ in range(key % 3)]
        return pa.table(
            {"square": [key**2 for key in response_keys], "id": response_keys}
        )

    keys_df = spark.range(2_001).union(spark.range(5))
    schema = StructType.fromDDL("id long, square long")
    responses_df = batched_lookup(keys_df, fake_service, schema, parallel_calls=1)
    by_call = responses_df.groupBy("attempt", "call_id", "error")
    calls_df = by_call.agg(F.count_distinct("id")).drop("call_id")
    error = "TimeoutError: too slow"
    assert_same_rows(
        calls_df, [(1, None, 1_000), (1, error, 1_000), (1, None, 1), (2, error, 1_000)]
    )
    expected = [
        (
            (n, 0, None, 2, error)
            if n // 1_000 == 1
            else (n, n % 3, n**2 if n % 3 else None, 1, None)
        )
        for n in range(2_001)
    ]
    assert_same_rows(
        summarize_lookups(responses_df, "id", F.max("square")).drop("call_id"), expected
    )
