"""Tests for text batching, tokenization, fold assignment, sampling and tree aggregation."""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pledgebook.llm import texts
from pledgebook.llm.cluster import bounded_sample, tree_merge
from pledgebook.llm.tables import in_fold
from tests.llm.corpus import make_dataframe


@given(
    st.lists(st.text("aZ9É_ \t\n\x00\x1c\xa0.", max_size=20), min_size=1, max_size=5)
)
def test_tokenization_matches_regex(strings):
    block = [text.encode() for text in strings]
    for separators, pattern in (
        (texts.WHITESPACE, rb"[^\x20\x09-\x0D]+"),
        (texts.NON_ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        matches = [list(re.finditer(pattern, text.lower())) for text in block]
        words = texts.TokenizedBlock.of(block, separators)
        assert words.counts.tolist() == list(map(len, matches))
        assert words.values.to_pylist() == [
            match[0] for row in matches for match in row
        ]
        assert words.starts.tolist() == [
            match.start() for row in matches for match in row
        ]


def test_blocks_respect_size_limits_and_preserve_all_text(monkeypatch):
    monkeypatch.setattr(texts, "BLOCK_BYTES", 10)
    monkeypatch.setattr(texts, "BLOCK_ROWS", 3)
    values = [b"", b"", b"", b"a" * 6, b"b" * 4, b"c", b"d" * 25, b"e"]
    blocks = list(texts.iter_text_blocks([pa.record_batch({"text": values})]))
    assert blocks == [values[:3], values[3:5], values[5:6], values[6:7], values[7:]]


def test_assigns_folds_by_crc32_of_id(spark):
    ids = [-7, 0, 1, 2, 3, 10**15, None]
    rows = (
        make_dataframe(spark, [(i, "") for i in ids])
        .select("doc_id", in_fold(1, 4))
        .collect()
    )
    assert dict(rows) == {
        i: i is not None and zlib.crc32(b"%d" % i) % 4 == 1 for i in ids
    }


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5_000, 1, n), 50, "id").collect() for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50


def test_tree_merge_aggregates_all_rows_with_bounded_fan_in(spark):
    partials_df = spark.range(100).select(
        F.col("id").alias("node"), "id", F.lit(1).alias("widest")
    )
    agg_exprs = [
        F.sum("id").alias("id"),
        F.greatest(F.max("widest"), F.count("*")).alias("widest"),
    ]
    assert tree_merge(
        partials_df, [], 100, 4, lambda g: g.agg(*agg_exprs)
    ).collect() == [(4_950, 4)]
