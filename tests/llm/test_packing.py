"""Test that sequence packing respects capacity limits, packs densely and preserves all tokens."""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pledgebook.llm.jobs import PACKING_TOKENIZER, named_encoder
from pledgebook.llm.packing import (
    Capacity,
    assemble_sequences,
    best_fit,
    split_into_pieces,
    dot_product,
    pack_pieces,
    residual_norm,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_dataframe, make_edge_case_rows, generate_prose


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 16), max_size=60),
    st.builds(Capacity, st.integers(16, 40), st.integers(1, 8), st.integers(256, 900)),
    st.sampled_from([residual_norm, dot_product]),
)
def test_sequences_respect_capacity_and_cannot_be_merged(lengths, capacity, rule):
    lengths = np.array(lengths, np.int64)
    sequence_ids, offsets = best_fit(lengths, capacity, rule)
    loads = []
    for sequence_id in set(sequence_ids):
        order = np.argsort(offsets[sequence_ids == sequence_id])
        piece_lengths = lengths[sequence_ids == sequence_id][order]
        assert (
            sorted(offsets[sequence_ids == sequence_id])
            == [0, *accumulate(piece_lengths)][:-1]
        )
        load = np.array(
            [piece_lengths.sum(), len(piece_lengths), (piece_lengths**2).sum()]
        )
        assert (load <= capacity.limits()).all()
        assert all((load + other > capacity.limits()).any() for other in loads)
        loads.append(load)


@pytest.mark.parametrize("rule", [residual_norm, dot_product])
def test_assigns_best_fit_sequence_under_each_capacity_limit(rule):
    lengths = np.array([12, 9, 9, 2])
    assert best_fit(lengths, Capacity(20), rule)[0].tolist() == [0, 1, 1, 1]
    assert best_fit(lengths, Capacity(20, documents=2), rule)[0].tolist() == [
        0,
        1,
        1,
        0,
    ]
    assert best_fit(lengths, Capacity(20, attention=164), rule)[0].tolist() == [
        0,
        1,
        1,
        0,
    ]


def test_invalid_capacity_or_oversized_piece_raises():
    with pytest.raises(ValueError):
        Capacity(documents=0)
    with pytest.raises(ValueError):
        best_fit(np.array([11]), Capacity(20, attention=100))


def test_packing_preserves_all_document_tokens(spark, tokenizer_dir, with_clashes):
    rows = [
        *((n, generate_prose(n, n * 7 % 190)) for n in range(300)),
        (-1, "a " * 255),
        *make_edge_case_rows(),
    ]
    capacity = Capacity(256, documents=16)
    docs = with_clashes(make_dataframe(spark, rows))
    pieces = split_into_pieces(docs, named_encoder(spark, PACKING_TOKENIZER), capacity)
    packed_df = pack_pieces(with_clashes(pieces), capacity, group_size=300)

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / PACKING_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), 256)):
            piece_tokens = ids[start : start + 256]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), checksum, piece_tokens)
            )
    packed_rows = packed_df.collect()
    assert_same_rows([row[:6] for row in packed_rows], expected)

    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        assert (
            sequences[row.sequence_id][row.offset : row.offset + row.length]
            == row.token_ids
        )
    total_tokens = sum(row.length for row in packed_rows)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 256
    )
    assert len(sequences) <= 1.02 * total_tokens / 256


def test_packing_is_independent_of_input_order(spark):
    pieces = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "id * 31 % 97 + 1 AS length"
    )
    results = [
        pack_pieces(df, Capacity(128), group_size=90)
        for df in (pieces, pieces.repartition(3))
    ]
    assert_same_rows(*results)


def test_empty_input_returns_no_sequences(spark):
    pieces = split_into_pieces(
        make_dataframe(spark, []), named_encoder(spark, PACKING_TOKENIZER), Capacity()
    )
    assert assemble_sequences(pack_pieces(pieces, Capacity())).isEmpty()
