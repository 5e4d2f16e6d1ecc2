"""Graph algorithms on an edge DataFrame with ``src`` and ``dst`` columns.

Each iteration is materialized to shared storage, so query plans stay small and losing an executor
costs at most one iteration. Only counts and sums are collected to the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.operators.joins import skew_safe_join
from pledgebook.operators.selection import first_per_key, union_all
from pledgebook.session import cached, materialize, materialize_with_metric, release

EDGES_PER_TASK = 250_000

# Nearly all nodes in a transaction graph are reached within this many hops.
_PLAIN_SEARCH_LEVELS = 12

# A search compacts its path DataFrames once it has accumulated more than this many.
_MAX_ROUTE_TABLES = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` with an edge to another node, ignoring direction.

    The component ID is an arbitrary member node. Uses local contraction (Łącki, Mirrokni and
    Włodarczyk, 2018): nodes get pseudorandom labels, each adopts the minimum label within two hops,
    and nodes that share a label are merged. The graph shrinks by a constant factor per iteration,
    so a star takes one iteration and a path takes O(log n).
    """
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both_directions = F.array(F.struct("src", "dst"), reversed_edge)
    graph_df, edge_count = _materialize_edges(edges.select(F.inline(both_directions)))
    contractions = []
    while edge_count:
        labels_df = materialize(
            _min_label_within_two_hops(graph_df, seed=len(contractions))
        )
        contractions.append(labels_df)
        previous_df = graph_df
        for endpoint in ("src", "dst"):
            graph_df = skew_safe_join(
                graph_df, labels_df.withColumnRenamed("node", endpoint), endpoint
            )
            graph_df = graph_df.withColumn(endpoint, F.col("component")).drop(
                "component"
            )
        graph_df, edge_count = _materialize_edges(graph_df)
        release(previous_df)

    components_df = (
        contractions.pop() if contractions else graph_df.toDF("node", "component")
    )
    for labels_df in reversed(contractions):
        components_df = skew_safe_join(
            labels_df,
            components_df.toDF("component", "merged_into"),
            "component",
            "left",
        ).select("node", F.coalesce("merged_into", "component").alias("component"))
    return components_df


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` using a fixed number of iterations.

    Edges must have a ``weight`` column. Dangling nodes (those with no outgoing edges) distribute
    their score uniformly, so the scores always sum to 1.
    """
    edges = materialize(edges)
    endpoints_df = union_all(
        edges.select(F.col(endpoint).alias("node"), weight.alias("weight"))
        for endpoint, weight in (("src", F.col("weight")), ("dst", F.lit(0)))
    )
    # Assign numeric IDs to avoid shuffling the much longer node names in every iteration.
    nodes_df, node_count = materialize_with_metric(
        endpoints_df.groupBy("node")
        .agg(F.sum("weight").alias("outgoing"))
        .withColumn("id", F.monotonically_increasing_id()),
        F.count("*"),
    )
    transitions_df = skew_safe_join(
        edges, nodes_df.withColumnRenamed("node", "src"), "src"
    ).select(
        F.col("id").alias("src"),
        F.col("dst").alias("node"),
        (F.col("weight") / F.col("outgoing")).alias("share"),
    )
    transitions_df = skew_safe_join(transitions_df, nodes_df, "node").select(
        "src", F.col("id").alias("dst"), "share"
    )

    # A score is the incoming contributions plus a uniform base score that brings the total to 1.
    incoming_df = nodes_df.select(
        F.col("id").alias("src"), F.lit(0.0).alias("received")
    ).limit(0)
    base_score = 1 / max(node_count, 1)
    with _edge_joiner(transitions_df) as join_edges:
        for _ in range(iterations if node_count else 0):
            contribution = F.col("share") * (F.zeroifnull("received") + base_score)
            previous_df = incoming_df
            incoming_df, propagated_score = materialize_with_metric(
                join_edges(incoming_df, "left")
                .groupBy(F.col("dst").alias("src"))
                .agg((F.sum(contribution) * damping).alias("received")),
                F.sum("received"),
            )
            release(previous_df)
            base_score = (1 - propagated_score) / node_count
    return nodes_df.join(
        incoming_df.withColumnRenamed("src", "id"), "id", "left"
    ).select("node", (F.zeroifnull("received") + base_score).alias("score"))


def nearest_sources(edges: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    Ties go to the lowest source. Uses multi-source breadth-first search. Deep searches are usually
    caused by chains of single-use addresses, so those are shortcut before the search continues.
    """
    start_df = sources_df.toDF("node").distinct()
    path_dfs = [
        materialize(start_df.withColumns({"hops": F.lit(0), "source": F.col("node")}))
    ]
    unit_edges_df = (
        edges.select("src", "dst")
        .distinct()
        .withColumn("length", F.lit(1).cast("long"))
    )
    path_dfs, converged = _relax_edges(
        unit_edges_df, path_dfs, range(_PLAIN_SEARCH_LEVELS)
    )
    if converged:
        return union_all(path_dfs).withColumn("hops", F.col("hops").cast("int"))
    unvisited_df = skew_safe_join(
        unit_edges_df, union_all(path_dfs).selectExpr("node AS dst"), "dst", "anti"
    )
    path_dfs, _ = _relax_edges(
        _shortcut_chains(unvisited_df), path_dfs, itertools.count()
    )
    nearest_df = first_per_key(union_all(path_dfs), ["node"], ["hops", "source"])
    return nearest_df.withColumn("hops", F.col("hops").cast("int"))


def _relax_edges(
    steps: DataFrame, found: list[DataFrame], iterations: Iterable[int]
) -> tuple[list[DataFrame], bool]:
    """Relax the edges in ``steps`` from the frontier ``found[-1]``, appending improved paths.

    Return the path DataFrames and whether the search converged within ``iterations``.
    """
    candidate_path = F.struct((F.col("hops") + F.col("length")).alias("hops"), "source")
    is_dominated = (F.col("node") == F.col("known_node")) & (
        F.col("route") >= F.col("known")
    )
    with _edge_joiner(steps) as join_edges:
        for _ in iterations:
            if len(found) > _MAX_ROUTE_TABLES:
                found = [materialize(union_all(found[:-1])), found[-1]]
            known_df = union_all(found).selectExpr(
                "node AS known_node", "(hops, source) AS known"
            )
            improved_df, improved_count = materialize_with_metric(
                join_edges(found[-1].withColumnRenamed("node", "src"), "inner")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.min(candidate_path).alias("route"))
                .join(known_df, is_dominated, "left_anti")
                .select("node", "route.*"),
                F.count("*"),
            )
            if not improved_count:
                return found, True
            found = [*found, improved_df]
    return found, False


def _shortcut_chains(steps: DataFrame) -> DataFrame:
    """Rewrite the edges in each chain to start at its head, preserving edge count and distances.

    Uses pointer jumping: an edge out of a node with in-degree 1 can start at that node's
    predecessor instead. Each pass over all edges doubles their span. Only cycles with no incoming
    edge never converge.
    """
    steps = materialize(steps)
    previous_count = math.inf
    while True:
        predecessors_df = (
            steps.groupBy("dst")
            .agg(
                F.count("*").alias("ways"),
                F.max(F.struct("src", "length")).alias("way_in"),
            )
            .filter(F.col("ways") == 1)
            .select(F.col("dst").alias("src"), "way_in")
        )
        joined_df, shortcut_count = materialize_with_metric(
            skew_safe_join(steps, predecessors_df, "src", "left"), F.count("way_in")
        )
        if not 0 < shortcut_count < previous_count:
            return steps
        previous_count = shortcut_count
        steps = joined_df.select(
            F.coalesce("way_in.src", "src").alias("src"),
            "dst",
            (F.zeroifnull("way_in.length") + F.col("length")).alias("length"),
        )


@contextmanager
def _edge_joiner(edges: DataFrame) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Partition and cache ``edges``, then yield a function that joins them to values on ``src``.

    The edges stay partitioned and sorted on the executors, so each iteration shuffles only the
    values. A hub node's edges are salted across several tasks, and its value is replicated to each.
    """
    edges, edge_count = materialize_with_metric(edges, F.count("*"))
    shuffle_partitions = int(
        edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(1, min(shuffle_partitions, edge_count // EDGES_PER_TASK))
    edges_per_salt = max(EDGES_PER_TASK, edge_count // num_partitions) // 4
    # Each hub has more than a quarter of a task's edges, so there are at most four per task.
    hubs_df = (
        edges.groupBy("src")
        .agg(F.ceil(F.count("*") / edges_per_salt).alias("salts"))
        .filter(F.col("salts") > 1)
    )
    hubs_df, hub_count = materialize_with_metric(hubs_df, F.count("*"))

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(hubs_df), "src", "left").fillna(1, ["salts"])

    keys = ["src", "salt"] if hub_count else ["src"]
    if hub_count:
        salt = F.pmod(F.xxhash64("dst"), "salts")
        edges = with_salt_counts(edges).withColumn("salt", salt).drop("salts")

    with cached(
        edges.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    ) as cached_df:

        def join_edges(values_df: DataFrame, how: str) -> DataFrame:
            if hub_count:
                all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
                values_df = (
                    with_salt_counts(values_df)
                    .withColumn("salt", all_salts)
                    .drop("salts")
                )
            return cached_df.join(values_df, keys, how)

        yield join_edges


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_metric(edges.filter("src != dst").distinct(), F.count("*"))


def _min_label_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    labels = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("src", "dst")
    )
    one_hop_min_df = edges.groupBy("dst").agg(F.min(F.least(*labels)).alias("lowest"))
    return (
        skew_safe_join(edges, one_hop_min_df, "dst")
        .groupBy(F.col("src").alias("node"))
        .agg(F.min("lowest")["node"].alias("component"))
    )
