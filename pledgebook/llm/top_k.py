"""Exact top-k maximum inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and candidates into shards, both of bounded size. Each task
multiplies a block by a shard and selects each query's top candidates without a full sort. The
partial results are combined by tree aggregation. Nothing is broadcast or collected, so either
input can be arbitrarily large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pledgebook.llm.cluster import tree_merge
from pledgebook.llm.texts import to_list_array, to_struct_array
from pledgebook.session import materialize_with_metric

# ``cost`` is the bitwise complement of the score, so an ascending sort puts the highest score first
# and breaks ties by the smaller id.
_TOP_K_SCHEMA = (
    "query_id bigint, node int, best array<struct<cost: bigint, vec_id: bigint>>"
)
_SCORES_PER_BATCH = 1 << 21


def quantize_embedding(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any is null or non-finite.

    Integer scores make results, including ties, independent of summation order. Components that
    overflow are clamped to the int64 range.
    """
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    block_rows: int = 4_096,
    shard_rows: int = 8_192,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties are broken by the smaller
    ``vec_id``, and ``exclude_own`` skips candidates with the query's own id. Rows with a null id,
    vector or component are dropped. Shorter vectors are zero-padded. Queries are deduplicated by
    id, keeping the greatest vector; duplicate candidates are kept. Scores that overflow are clamped
    to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries_df = (
        _filter_valid_vectors(queries_df)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    queries_df, num_blocks = _assign_partitions(queries_df, "block", block_rows)
    candidates_df, num_shards = _assign_partitions(
        _filter_valid_vectors(candidates_df), "shard", shard_rows
    )
    # Tiles are compute-heavy for their size, so fix the partition count to prevent coalescing.
    num_partitions = int(
        queries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        min(num_partitions, 4 * num_blocks * num_shards), num_blocks * num_shards // 256
    )

    def group_by_tile(
        df: DataFrame, replica_col: str, num_replicas: int
    ) -> GroupedData:
        replicated_df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated_df.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, exclude_own)

    tiles = group_by_tile(queries_df, "shard", num_shards).cogroup(
        group_by_tile(candidates_df, "block", num_blocks)
    )
    top_k_agg = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    top_k_df = tree_merge(
        tiles.applyInArrow(search, _TOP_K_SCHEMA),
        ["query_id"],
        num_shards,
        fan_in,
        lambda g: g.agg(top_k_agg),
    )
    return top_k_df.select(
        "query_id", F.posexplode("best").alias("place", "match")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "match.vec_id",
        F.bitwise_not("match.cost").alias("score"),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    # Use explode because a row filter would make Spark recompute the vector for each predicate.
    valid_vectors = F.filter(
        F.array("vector"), lambda vector: F.forall(vector, F.isnotnull)
    )
    return df.dropna(subset="vec_id").select(
        "vec_id", F.explode(valid_vectors).alias("vector")
    )


def _assign_partitions(
    df: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``partition_col`` independent of ``vec_id``, and the partition count."""
    indexed_df = df.withColumn(partition_col, F.monotonically_increasing_id())
    indexed_df, row_count = materialize_with_metric(indexed_df, F.count("*"))
    num_partitions = max(1, -(-row_count // rows_per_partition))
    return (
        indexed_df.withColumn(
            partition_col,
            F.pmod(F.xxhash64(partition_col), F.lit(num_partitions)).cast("int"),
        ),
        num_partitions,
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    block = block[: len(block) if len(shard) else 0]
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates = _cast_for_exact_matmul(
        _to_matrix(block["vector"]), _to_matrix(shard["vector"])
    )
    batch_results = [np.zeros((3, 0), np.int64)]
    batch_size = max(1, _SCORES_PER_BATCH // max(len(candidate_ids), 1))
    for start in range(0, len(query_ids), batch_size):
        scores = queries[start : start + batch_size] @ candidates.T
        if scores.dtype == object:
            scores = scores.clip(-(2**63), 2**63 - 1).astype(np.int64)
        is_self_match = exclude_own & (
            query_ids[start : start + batch_size, None] == candidate_ids
        )
        rows, columns = _select_top_k(scores, is_self_match, k)
        costs = ~scores[rows, columns].astype(np.int64)
        batch_results.append(np.stack([start + rows, costs, candidate_ids[columns]]))
    rows, costs, match_ids = np.hstack(batch_results)
    top_k = to_list_array(
        to_struct_array(cost=costs, vec_id=match_ids),
        np.bincount(rows, minlength=len(block)),
    )
    node_ids = np.repeat(shard["shard"].to_numpy()[:1], len(block))
    return pa.table({"query_id": query_ids, "node": node_ids, "best": top_k})


def _select_top_k(
    scores: np.ndarray, is_excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, highest first.

    Ties are broken by the lower column index.
    """
    scores[is_excluded] = scores.min()
    kth = max(scores.shape[1] - k, 0)
    thresholds = np.partition(scores, kth, axis=1)[:, [kth]]
    rows, columns = np.nonzero((scores >= thresholds) & ~is_excluded)
    columns = columns[np.lexsort((~scores[rows, columns].astype(np.int64), rows))]
    in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[in_top_k], columns[in_top_k]


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _cast_for_exact_matmul(*matrices: np.ndarray) -> list[np.ndarray]:
    """Truncate to a common width and cast to the fastest dtype that keeps all partial sums exact."""
    width = min(matrix.shape[1] for matrix in matrices)
    upper_bound = np.prod(
        [np.linalg.norm(matrix, axis=1).max(initial=1) for matrix in matrices]
    )
    dtype_limits = (
        (np.float32, 2**23),
        (np.float64, 2**52),
        (np.int64, 2**62),
        (object, np.inf),
    )
    exact_dtype = next(dtype for dtype, limit in dtype_limits if upper_bound <= limit)
    return [matrix[:, :width].astype(exact_dtype) for matrix in matrices]
