"""Tests for benchmark decontamination, using a brute-force n-gram search as the reference."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pledgebook.llm import decontamination, jobs
from pledgebook.llm.decontamination import (
    WindowIndex,
    drop_contaminated,
    remove_contaminated_spans,
    with_contamination,
)
from pledgebook.llm.tables import read_table
from tests.comparison import assert_same_rows, execute_and_get_plan
from tests.llm.corpus import make_dataframe, make_edge_case_rows, generate_prose

BENCHMARK_SCHEMA = "item_id bigint, text string"
LONG_ITEM = " ".join(f"q{n}" for n in range(14))
BENCHMARK = [
    (2, LONG_ITEM),
    (10, LONG_ITEM),
    (3, "Short, ITEM!"),
    (3, "Short, ITEM!"),
    (4, None),
    (5, "?!"),
    (None, "nameless item"),
    (6, "again " * 12),
    (7, "école"),
]
DOCS = [
    (1, f"Before ñ. {LONG_ITEM.upper().replace(' ', ',  ')}. After."),
    (2, " ".join(LONG_ITEM.split()[:9])),
    (3, " ".join(LONG_ITEM.split()[9:])),
    (4, "a short item, a nameless-item, short"),
    (5, "item " + generate_prose(1)),
    *make_edge_case_rows(),
]


def search(text, benchmark, ngram_size=10):
    def tokenize(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    doc_words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in benchmark:
        item = tokenize(item)
        length = min(ngram_size, len(item))
        ngrams = {
            tuple(item[i : i + length]) for i in range(len(item) - length + 1) if item
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("max_index_bytes", [10**6, 80])
def test_contamination_matches_brute_force_search(spark, with_clashes, max_index_bytes):
    docs_df = with_clashes(make_dataframe(spark, DOCS))
    benchmark_df = with_clashes(make_dataframe(spark, BENCHMARK, BENCHMARK_SCHEMA))
    result_df = with_contamination(
        docs_df, benchmark_df, max_index_bytes=max_index_bytes
    )
    assert sorted(result_df.columns) == sorted([*docs_df.columns, "n_hit"])
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        [(doc_id, *search(text, BENCHMARK)) for doc_id, text in DOCS],
    )


@pytest.mark.parametrize("multiplier", [decontamination._MULTIPLIER, np.uint64(1)])
@settings(deadline=None)
@given(*[st.lists(st.text("abA  .", max_size=24), min_size=1, max_size=4)] * 2)
def test_scan_is_exact_despite_hash_collisions(multiplier, items, texts):
    span_type = pa.struct({"first_word": pa.int64(), "words": pa.int64()})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decontamination, "_MULTIPLIER", multiplier)
        ids = pa.array(map(str, range(len(items))))
        index = WindowIndex.of(ids, [item.encode() for item in items], 3)
        matches = index.scan(
            [t.encode() for t in texts],
            pa.array([[]] * len(texts), pa.list_(span_type)),
        )
    for text, row in zip(texts, matches.to_pylist(), strict=True):
        num_matched_words = sum(span["words"] for span in row["spans"])
        assert (row["n_words"], num_matched_words, row["item_ids"]) == search(
            text, list(enumerate(items)), 3
        )


def test_removes_contaminated_spans_or_documents_without_shuffle(spark):
    docs_df = make_dataframe(spark, DOCS)
    benchmark_df = make_dataframe(spark, BENCHMARK, BENCHMARK_SCHEMA)
    clean_rows = [row for row in DOCS if not search(row[1], BENCHMARK)[1]]
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert_same_rows(filtered_df, clean_rows)
    assert "Exchange" not in execute_and_get_plan(filtered_df)
    decontaminated_rows = [
        tuple(row) for row in remove_contaminated_spans(docs_df, benchmark_df).collect()
    ]
    assert len(decontaminated_rows) == len(DOCS) and set(clean_rows) <= set(
        decontaminated_rows
    )
    assert {(1, "Before ñ. . After."), (4, "a , a , short")} <= set(decontaminated_rows)


def test_handles_empty_documents_or_benchmark(spark):
    assert with_contamination(
        make_dataframe(spark, []), make_dataframe(spark, BENCHMARK, BENCHMARK_SCHEMA)
    ).isEmpty()
    assert drop_contaminated(
        make_dataframe(spark, DOCS), make_dataframe(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(DOCS)


def test_job_hashes_matched_item_ids_per_document(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    benchmark = read_table(spark, input_dir, "benchmark").collect()
    expected = []
    for row in read_table(spark, input_dir, "documents").collect():
        num_words, num_matched_words, item_ids = search(row.text, benchmark)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                row.doc_id,
                num_words,
                num_matched_words,
                len(item_ids),
                digest,
                num_matched_words > 0,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.benchmark_overlap(spark, input_dir), expected)
