"""Test SimHash clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from pledgebook.llm import simhash
from pledgebook.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    cluster_near_duplicates,
)
from pledgebook.session import materialize
from tests.comparison import assert_same_rows, execute_and_get_plan
from tests.llm.corpus import make_dataframe, make_edge_case_rows, generate_prose


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    bit_strings = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    bits = [2 * column.count("1") > len(bit_strings) for column in zip(*bit_strings)]
    return to_signed_int64(
        sum(bit << (63 - position) for position, bit in enumerate(bits))
    )


def to_signed_int64(number: int) -> int:
    return (number + 2**63) % 2**64 - 2**63


def find_near_pairs(nodes, max_distance):
    return [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def groups(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.fixture(scope="module")
def rows():
    originals = [generate_prose(seed, 900) for seed in range(8)]
    near_duplicates = [
        text + f" and {n} more" for text in originals[:4] for n in range(4)
    ]
    texts = [
        *originals,
        *near_duplicates,
        originals[5].upper(),
        originals[6].replace(" ", "\n\t"),
    ]
    return [*enumerate(texts + [originals[7]] * 20), *make_edge_case_rows()]


def expected_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    nodes = {fingerprint for _, fingerprint in fingerprints}
    for component in groups(nodes, find_near_pairs(nodes, 4)):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in fingerprints
            if fingerprint in component
        ]
        yield min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        ), members


def test_clusters_match_brute_force(spark, rows, with_clashes):
    clusters = list(expected_clusters(rows))
    assert any(
        len({fingerprint for _, fingerprint in members}) > 1 for _, members in clusters
    )
    expected = [
        (*member, min_doc_id) for min_doc_id, members in clusters for member in members
    ]
    assert_same_rows(
        cluster_near_duplicates(with_clashes(make_dataframe(spark, rows))), expected
    )


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark, rows, with_clashes):
    docs = with_clashes(make_dataframe(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    deduplicated = deduplicated.collect()
    assert all(row[:2] in rows and set(row[2:]) == {"extra"} for row in deduplicated)
    assert_same_rows(
        [row[:1] for row in deduplicated],
        [(min_doc_id,) for min_doc_id, _ in expected_clusters(rows)],
    )


@pytest.mark.parametrize(
    ("distance", "block_size"), [(1, 4_096), (3, 5), (4, 24), (7, 4_096)]
)
def test_connected_components_match_brute_force_with_skewed_segments(
    spark, distance, block_size
):
    rng = random.Random(distance)
    nodes = {0, -1, -(2**63)}
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for num_flips in (0, distance, distance + 1, distance):
            fingerprint ^= sum(1 << bit for bit in rng.sample(range(64), num_flips))
            nodes.add(to_signed_int64(fingerprint))
    nodes |= {to_signed_int64(0xABCDEF << 40 | rng.getrandbits(22)) for _ in range(200)}
    nodes_df = make_dataframe(spark, [(node,) for node in nodes], "node bigint")
    edges = build_hamming_edges(nodes_df, distance, block_size).collect()
    assert groups(nodes, edges) == groups(nodes, find_near_pairs(nodes, distance))


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    edges = build_hamming_edges(spark.range(4_096).toDF("node"), 4, block_size=1_000)
    assert 4_095 <= edges.count() < 4_096 * 20


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_dataframe(spark, [])).isEmpty()
    assert drop_near_duplicates(make_dataframe(spark, [])).isEmpty()


def test_variant_join_avoids_broadcast_even_for_small_inputs(spark):
    plan = execute_and_get_plan(build_hamming_edges(spark.range(50).toDF("node"), 4))
    assert "SortMergeJoin [signature" in plan and "Broadcast" not in plan


def test_cluster_assignment_avoids_broadcast(spark, rows):
    assert "Broadcast" not in execute_and_get_plan(
        cluster_near_duplicates(make_dataframe(spark, rows))
    )


def test_deduplication_avoids_broadcast(spark, rows):
    assert "Broadcast" not in execute_and_get_plan(
        drop_near_duplicates(make_dataframe(spark, rows))
    )


def test_fingerprint_component_join_avoids_broadcast(spark, rows, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        if "component" in df.columns:
            plans.append(execute_and_get_plan(df))
        return materialize(df)

    monkeypatch.setattr(simhash, "materialize", capture_plan_and_materialize)
    cluster_near_duplicates(make_dataframe(spark, rows))
    (plan,) = plans
    assert re.search(r"\w+Join", plan)[0] == "SortMergeJoin"
