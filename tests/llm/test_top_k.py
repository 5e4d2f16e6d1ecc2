"""Test tiled top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math
import random

import pytest

from pledgebook.llm import jobs
from pledgebook.llm.tables import read_table
from pledgebook.llm.top_k import quantize_embedding, top_inner_products
from tests.comparison import assert_same_rows, execute_and_get_plan
from tests.llm.corpus import make_dataframe

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    def score(a, b):
        return min(max(sum(x * y for x, y in zip(a, b)), -(2**63)), 2**63 - 1)

    for query_id, query in queries:
        scored = sorted((-score(query, v), i) for i, v in candidates if i != query_id)
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        )


def test_tie_order_is_preserved_across_tiles_and_merge_levels(spark, with_clashes):
    rng = random.Random(1)
    rows = [(i - 50, [rng.randint(-2, 2) for _ in range(3)]) for i in range(200)]
    rows += [(i, [1, 1, 1]) for i in range(1_000, 1_100)]
    queries, candidates = (
        with_clashes(make_dataframe(spark, r, VECTORS_SCHEMA))
        for r in (rows[::9], rows)
    )
    result = top_inner_products(
        queries, candidates, 10, block_rows=12, shard_rows=35, fan_in=3
    )
    assert_same_rows(result, brute_force_top_k(rows[::9], rows, 10))
    assert not any(
        operator in execute_and_get_plan(result)
        for operator in ("Cartesian", "Broadcast")
    )


@pytest.mark.parametrize("size", [2**10, 2**20, 2**29, 2**62])
def test_scores_are_exact_at_every_magnitude(spark, size):
    rng = random.Random(size)
    rows = [
        (i, [rng.choice([-1, 1]) * size + rng.randint(0, 3) for _ in "abc"])
        for i in range(20)
    ]
    df = make_dataframe(spark, rows, VECTORS_SCHEMA)
    assert_same_rows(top_inner_products(df, df, 30), brute_force_top_k(rows, rows, 30))


def test_handles_edge_case_rows_and_empty_tiles(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [1, 1, 9]), (4, [1, 1, 9])]
    df = make_dataframe(
        spark, [*valid_rows, (None, [5, 5]), (5, None), (6, [7, None])], VECTORS_SCHEMA
    )
    result = top_inner_products(df, df, 10, block_rows=1, shard_rows=1)
    assert_same_rows(result, brute_force_top_k(valid_rows[:4], valid_rows, 10))
    empty_df = make_dataframe(spark, [], VECTORS_SCHEMA)
    single_row_df = make_dataframe(spark, valid_rows[:1], VECTORS_SCHEMA)
    for queries, candidates in (
        (df, empty_df),
        (empty_df, df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries, candidates, 3).isEmpty()
    assert top_inner_products(
        single_row_df, single_row_df, 3, exclude_own=False
    ).collect() == [(1, 1, 1, 5)]


def test_quantization_rounds_down_and_rejects_non_finite_values(spark):
    vectors = [[0.5, -0.0001], [math.nan], [-math.inf], [1.0, None], None, [3e38]]
    df = make_dataframe(
        spark, [(vector,) for vector in vectors], "embedding array<float>"
    )
    result = [
        row[0] for row in df.select(quantize_embedding("embedding", 1_024)).collect()
    ]
    assert result == [[512, -1], None, None, None, None, [2**63 - 1]]


def test_job_uses_every_hundredth_id_as_query(spark, data_dir):
    embeddings = read_table(spark, data_dir, "embeddings").collect()
    rows = [
        (row.vec_id, [math.floor(1_024 * x) for x in row.embedding])
        for row in embeddings
    ]
    queries = [row for row in rows if row[0] % 100 == 0]
    assert_same_rows(
        jobs.nearest_embeddings(spark, data_dir), brute_force_top_k(queries, rows, 10)
    )
