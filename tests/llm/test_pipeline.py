"""Test that each pipeline stage filters out its target documents and the rest are packed."""

from __future__ import annotations

import corpus_pipeline
from pledgebook.llm.tables import read_table
from pledgebook.session import materialize
from tests.llm.corpus import make_dataframe, generate_prose

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_tables(spark, input_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        make_dataframe(spark, tables.get(name, []), schema).write.parquet(
            str(input_dir / f"{name}.parquet")
        )
    return str(input_dir)


def test_each_stage_filters_out_expected_documents(spark, tmp_path):
    languages = {n: ("north", "south")[n % 2] for n in range(400)}
    benchmark_text = generate_prose(999, 30)
    clean_texts = {n: generate_prose(n, 150, languages[n]) for n in range(60)} | {
        60: generate_prose(60, 3_000)
    }
    # The second group is deliberately corrupted synthetic text.
    rejected_by_stage = [
        {100: None, 101: "", 102: "404 ..."},
        {
            n: generate_prose(n, 150, languages[n]).replace(" ", "### ")
            for n in range(200, 215)
        },
        {300: clean_texts[4], 302: clean_texts[60] + " Thing."},
        {304: f"{generate_prose(304)} {benchmark_text}"},
    ]
    texts = {
        n: text
        for group in (clean_texts, *rejected_by_stage)
        for n, text in group.items()
    }
    input_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            (n, t, languages[n] if n % 7 else None, None, None)
            for n, t in texts.items()
        ],
        labels=[(n, int(n < 200), None) for n in [*range(30), *range(200, 208)]],
        benchmark=[(1, benchmark_text)],
    )
    docs = read_table(spark, input_dir, "documents")
    expected = set(docs.collect())
    for (_, stage), rejected in zip(corpus_pipeline.STAGES, rejected_by_stage):
        docs = materialize(stage(spark, docs, input_dir))
        expected = {row for row in expected if row.doc_id not in rejected}
        assert sorted(docs.collect()) == sorted(expected)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).collect()
    assert {row.doc_id for row in pieces} == set(clean_texts) and len(pieces) > len(
        clean_texts
    )
    assert all(row.offset + len(row.token_ids) <= 2_048 for row in pieces)


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()
