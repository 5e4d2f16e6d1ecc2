"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the
squared lengths of its pieces. Pieces are placed longest first, each into the best-fitting sequence
that satisfies every capacity (after Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector
Bin Packing", 2011).

Pieces are distributed round-robin into groups of bounded size, and one task packs each group using
only the lengths. All groups have the same length distribution, so each wastes about one sequence.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.texts import to_list_array, offsets, to_struct_array, apply_text_udf
from pledgebook.llm.token_files import compute_checksums
from pledgebook.operators.running import with_running_aggregates, total
from pledgebook.session import materialize_with_metric

# Takes the capacity weights, a piece's demand and the candidates' remaining capacity (one column
# each), the last two as fractions of the limits. The candidate with the lowest cost is chosen.
FitRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# A capacity's weight is its total demand, relative to the scarcest one's, raised to this power.
_SCARCITY_POWER = 16


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits. Documents and attention default to the most the token limit allows."""

    tokens: int = 2_048
    documents: int | None = None
    attention: int | None = None

    def __post_init__(self) -> None:
        if min(self.limits()) < 1:
            raise ValueError("Every capacity must be at least 1.")

    def limits(self) -> tuple[int, int, int]:
        """Return the token, document and attention cost limits."""
        documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    def longest_piece(self) -> int:
        """Return the maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits()[2]))


def residual_norm(
    weights: np.ndarray, demand: np.ndarray, room: np.ndarray
) -> np.ndarray:
    """Prefer the sequence with the least remaining capacity after placement."""
    return weights @ (room - demand) ** 2


def dot_product(
    weights: np.ndarray, demand: np.ndarray, room: np.ndarray
) -> np.ndarray:
    """Prefer the sequence that is fullest in the dimensions where the piece's demand is highest."""
    return weights @ (room * demand)


def split_into_pieces(
    docs: DataFrame, encoder: Broadcast, capacity: Capacity
) -> DataFrame:
    """Tokenize each ``text`` in full, splitting only documents too long for one sequence.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` in the
    document, ``length``, ``token_ids`` and their checksum ``ids_crc32``. A null or empty text gives
    one piece with only the end token. Duplicate rows give duplicate pieces, and other columns are
    ignored.
    """
    max_length = capacity.longest_piece()

    def encode_and_split(texts: list[bytes]) -> pa.Array:
        ids, doc_lengths = encoder.value.encode(texts)
        piece_counts = -(-doc_lengths // max_length)
        lengths = np.full(piece_counts.sum(), max_length)
        lengths[offsets(piece_counts)[1:] - 1] = (
            doc_lengths - (piece_counts - 1) * max_length
        )
        pieces = to_struct_array(
            ids_crc32=compute_checksums(ids, lengths),
            token_ids=to_list_array(ids, lengths),
        )
        return to_list_array(pieces, piece_counts)

    pieces = apply_text_udf(
        encode_and_split,
        "array<struct<ids_crc32: bigint, token_ids: array<int>>>",
        "text",
    )
    return docs.select("doc_id", F.posexplode(pieces).alias("piece", "cut")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * max_length).alias("start"),
        F.size("cut.token_ids").cast("long").alias("length"),
        "cut.*",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: Capacity,
    rule: FitRule = residual_norm,
    group_size: int = 8_192,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Requires ``doc_id``, ``piece`` and ``length``; other columns pass through. Offsets are
    contiguous from 0. Every row is placed, including duplicates, and a null length counts as 0. A
    piece too long for an empty sequence raises an error. The result is independent of input order.
    """
    indexed, num_pieces = materialize_with_metric(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("number"),
            F.xxhash64("doc_id", "piece", "length").alias("lot"),
            F.zeroifnull("length").cast("long").alias("length"),
        ),
        F.count("*"),
    )
    num_groups = max(1, -(-num_pieces // group_size))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("turn")
        local_ids, piece_offsets = best_fit(group["length"].to_numpy(), capacity, rule)
        ids = local_ids * num_groups + group["group"].to_numpy()
        return pa.table(
            {"number": group["number"], "sequence_id": ids, "offset": piece_offsets}
        )

    assignments = (
        with_running_aggregates(
            indexed.drop("row"), [], ["lot", "number"], turn=total(F.lit(1))
        )
        .withColumn("group", F.col("turn") % num_groups)
        .groupBy("group")
        .applyInArrow(pack_group, "number bigint, sequence_id bigint, offset bigint")
    )
    return indexed.join(assignments, "number").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into ``token_ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.token_ids").alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: Capacity, rule: FitRule = residual_norm
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence id and offset, using best-fit decreasing.

    Ties are broken in favour of the earlier piece and sequence.
    """
    if not ((lengths >= 0) & (lengths <= capacity.longest_piece())).all():
        raise ValueError(
            f"Pieces must have from 0 to {capacity.longest_piece()} tokens."
        )
    limits = np.array(capacity.limits())[:, None]
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2])
    scarcity = (demands / limits).sum(axis=1)
    weights = (scarcity / scarcity.max(initial=1e-9)) ** _SCARCITY_POWER
    remaining = np.repeat(limits, len(lengths), axis=1)
    sequence_ids = np.empty_like(lengths)
    piece_offsets = np.empty_like(lengths)
    num_open = 0
    for piece in np.argsort(-lengths, kind="stable"):
        demand = demands[:, piece, None]
        (candidates,) = (remaining[:, :num_open] >= demand).all(axis=0).nonzero()
        if len(candidates):
            costs = rule(
                weights, demand / limits, remaining.take(candidates, axis=1) / limits
            )
            chosen = candidates[costs.argmin()]
        else:
            chosen, num_open = num_open, num_open + 1
        sequence_ids[piece], piece_offsets[piece] = (
            chosen,
            capacity.tokens - remaining[0, chosen],
        )
        remaining[:, chosen] -= demand[:, 0]
    return sequence_ids, piece_offsets
