"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance *k* are split into *k* // 2 + 1 segments, at least one
segment differs by at most one bit (Zhang, Qin, Wang, Sun and Lu, "HmSearch", 2013). Each segment is
indexed by its exact value and once per bit, with that bit replaced by a wildcard. An equi-join on
those variants finds every candidate pair, which is then verified by its Hamming distance.

Skew is mitigated at every step. Identical fingerprints are indexed once. Those that share a segment
are grouped into blocks of bounded size, so a hot segment is verified across many tasks, one tile
(pair of blocks) at a time. Each task emits only the edges needed to connect the matches it found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.texts import apply_text_udf
from pledgebook.operators.graphs import connected_components
from pledgebook.operators.joins import skew_safe_join
from pledgebook.session import materialize, materialize_with_metric

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
# Tiles of up to this many pairs are verified in the join, which is cheaper than sending them on.
_SMALL_TILE_SIZE = 256
_PAIR_BATCH_SIZE = 1 << 19


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, duplicates included. A text shorter than ``shingle_words``
    forms a single shingle, and a null or blank text gives 0.
    """

    def hash_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return apply_text_udf(hash_batch, "bigint", text)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null and blank texts count as
    duplicates of each other. Duplicate rows are preserved. A row with a null id is linked like any
    other, but never supplies the component id.
    """
    hashed = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("node"))
    )
    nodes = hashed.groupBy("node").agg(F.min("doc_id").alias("first"))
    clustered = _with_components(nodes, max_distance)
    min_ids = clustered.groupBy("component").agg(F.min("first").alias("component_id"))
    # Avoid broadcast joins: every side has about one row per document, however small its files are.
    lookup = skew_safe_join(clustered, min_ids.hint("merge"), "component").select(
        "node", "component_id"
    )
    return skew_safe_join(hashed, lookup.hint("merge"), "node").select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, in each ``cluster_near_duplicates`` cluster.

    Exactly one row per cluster is kept, even with duplicate rows or duplicate or null ids.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("is_nameless"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    ).alias("identity")
    nodes = (
        docs.select(row_key, fingerprint("text", shingle_words).alias("node"))
        .groupBy("node", "identity")
        .agg(F.count("*").alias("repeats"))
        .groupBy("node")
        .agg(F.min(F.struct("identity", "repeats")).alias("first"))
    )
    clustered = _with_components(nodes, max_distance)
    canonical_keys, max_copies = materialize_with_metric(
        clustered.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*"),
        F.max("repeats"),
    )
    keyed_rows = docs.select(row_key, F.struct("*").alias("row"))
    # Avoid a broadcast: most rows are kept, and their keys are far larger in memory than on disk.
    deduplicated = skew_safe_join(
        keyed_rows, canonical_keys.hint("merge"), "identity", "left_semi"
    )
    if max_copies != 1:
        deduplicated = deduplicated.groupBy("identity").agg(F.first("row").alias("row"))
    return deduplicated.select("row.*")


def build_hamming_edges(
    nodes: DataFrame, max_distance: int, block_size: int = 4_096
) -> DataFrame:
    """Build ``src``, ``dst`` edges with the same connectivity as all pairs within ``max_distance``.

    Distance is Hamming distance. ``nodes`` must hold distinct 64-bit integers in column ``node``.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}.")
    blocks = materialize(
        _build_segment_blocks(nodes, max_distance // 2 + 1, block_size)
    )
    left = _expand_wildcard_variants(blocks, hidden_bit=0).toDF(
        "signature", "left_block", "left"
    )
    right = _expand_wildcard_variants(blocks, hidden_bit=1).toDF(
        "signature", "right_block", "right"
    )

    def has_near_match(node: Column) -> Column:
        return F.exists(
            "right",
            lambda other: F.bit_count(node.bitwiseXOR(other)).between(1, max_distance),
        )

    is_large = F.size("left").cast("long") * F.size("right") > _SMALL_TILE_SIZE
    # Force a sort-merge join. Spark estimates the variants' size from the compressed source blocks,
    # which is dozens of times too low, and would collect them all on the driver for a broadcast.
    tiles = (
        left.join(right.hint("merge"), "signature")
        .filter(F.col("left_block") <= F.col("right_block"))
        .filter(is_large | F.exists("left", has_near_match))
        .select("left", "right")
    )
    return tiles.hint("rebalance").mapInArrow(
        lambda batches: _find_spanning_edges(batches, max_distance),
        "src bigint, dst bigint",
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _with_components(nodes: DataFrame, max_distance: int) -> DataFrame:
    nodes = materialize(nodes)
    components = connected_components(build_hamming_edges(nodes, max_distance))
    labelled = skew_safe_join(nodes, components.hint("merge"), "node", "left")
    return materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )


def _build_segment_blocks(
    nodes: DataFrame, num_segments: int, block_size: int
) -> DataFrame:
    """Group nodes by segment ``value``, salted into blocks of about ``block_size`` ``members``."""
    boundaries = [
        _FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
    ]
    segments = (
        F.struct(
            F.lit(low).alias("segment"),
            F.lit(high - low).alias("width"),
            F.shiftrightunsigned(
                F.shiftleft("node", low), _FINGERPRINT_BITS - high + low
            ).alias("value"),
        )
        for low, high in pairwise(boundaries)
    )
    keys = ["segment", "width", "value"]
    entries = nodes.select("node", F.inline(F.array(*segments)))
    hot_keys = entries.groupBy(*keys).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    hot_keys = materialize(hot_keys.filter(F.col("blocks") > 1))
    salt = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1)))
    return (
        skew_safe_join(entries, hot_keys, keys, "left")
        .groupBy(*keys, salt.alias("block"))
        .agg(F.collect_list("node").alias("members"))
    )


def _expand_wildcard_variants(blocks: DataFrame, hidden_bit: int) -> DataFrame:
    """Key each block by its exact segment and by each variant masking a bit equal to ``hidden_bit``.

    Segments one bit apart have a 0 and a 1 at the wildcard position, so each side of the join needs
    only half of the variants. Blocks with the same segment value match in both orders, so they keep
    their block number to deduplicate those pairs.
    """
    wildcard = F.col("wildcard")
    is_exact = wildcard == F.col("width")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), wildcard)
    masked_value = F.when(is_exact, F.col("value")).otherwise(
        F.col("value").bitwiseOR(mask)
    )
    return (
        blocks.withColumn("wildcard", F.explode(F.sequence(F.lit(0), "width")))
        .filter(
            is_exact | (F.bit_get("value", wildcard % _FINGERPRINT_BITS) == hidden_bit)
        )
        .select(
            F.xxhash64("segment", wildcard, masked_value),
            F.when(is_exact, F.col("block")).otherwise(0),
            "members",
        )
    )


def _find_spanning_edges(
    tiles: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify every pair in every tile, flushing matches as star edges when the buffer fills."""
    edge_buffer, buffer_size = [], 0
    for batch in tiles:
        for left, right in zip(*batch.columns):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            step = max(1, _PAIR_BATCH_SIZE // len(right))
            for start in range(0, len(left), step):
                diff_bits = (left[start : start + step, None] ^ right).view(np.uint64)
                rows, columns = np.nonzero(np.bitwise_count(diff_bits) <= max_distance)
                edge_buffer.append(np.stack([left[start + rows], right[columns]]))
                buffer_size += len(rows) + 1
                if buffer_size >= _PAIR_BATCH_SIZE:
                    yield _reduce_to_star_edges(np.hstack(edge_buffer))
                    edge_buffer, buffer_size = [], 0
    if edge_buffer:
        yield _reduce_to_star_edges(np.hstack(edge_buffer))


def _reduce_to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a 2 x N edge array to one star per component, centred on its smallest node."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"src": nodes[is_leaf], "dst": nodes[roots[is_leaf]]})
