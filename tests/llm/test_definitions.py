"""Tests that corpus jobs with a SQL definition match it on regular and edge-case data."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pytest

from pledgebook.llm import definitions, jobs
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_dataframe, make_edge_case_rows, generate_prose

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    item_text = generate_prose(1, 25)
    input_dir = tmp_path_factory.mktemp("odd")
    vectors = [
        [0.5, -0.0001],
        [0.5, -0.0001],
        [0.0, 0.0],
        [math.nan, 1.0],
        [1.0, None],
        None,
    ]
    tables = {
        "documents": [
            (1, f"{generate_prose(2)} {item_text.upper()}"),
            (2, item_text[:40]),
            *make_edge_case_rows(),
        ],
        "benchmark": [
            (9, item_text),
            (10, item_text),
            (10, item_text),
            (11, "École!"),
            (12, None),
            (None, "x"),
        ],
        "embeddings": [(50 * n, vectors[n % len(vectors)]) for n in range(-3, 27)],
    }
    for name, rows in tables.items():
        make_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            str(input_dir / f"{name}.parquet")
        )
    return str(input_dir)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            jobs.nearest_embeddings, definitions.NEAREST_EMBEDDINGS, id="search"
        ),
        pytest.param(
            jobs.benchmark_overlap, definitions.BENCHMARK_OVERLAP, id="overlap"
        ),
    ],
)
def test_job_matches_sql_definition(request, spark, job, sql, tables):
    input_dir = request.getfixturevalue(tables)
    result_df = job(spark, input_dir)
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
