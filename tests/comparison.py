"""Helpers for comparing Spark results with DuckDB and inspecting query execution."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pledgebook.schemas import INPUT_TABLES
from pledgebook.session import session_settings

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query against the input tables in DuckDB and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [str(data_type).lower() for data_type in relation.types]
        expected_columns = list(
            zip(relation.columns, (_SPARK_TYPE_NAMES.get(t, t) for t in types))
        )
        expected_rows = relation.fetchall()
    assert (
        result_df.dtypes == expected_columns
    ), f"{result_df.dtypes} != {expected_columns}"
    assert_same_rows(result_df.collect(), expected_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match as multisets, with a float tolerance to allow for summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def execute_and_get_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final plan chosen by adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def get_shuffle_row_counts(plan, carrying: str = "") -> list[int]:
    """Return the number of rows written by each shuffle in an executed JVM physical plan.

    If ``carrying`` is set, include only shuffles whose schema contains that substring.
    """
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(plan.executedPlan(), carrying)
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(plan.plan(), carrying)
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_plans = map(children.apply, range(children.size()))
    child_counts = [
        count
        for child in child_plans
        for count in get_shuffle_row_counts(child, carrying)
    ]
    is_matching_shuffle = (
        records_written.isDefined() and carrying in plan.schema().catalogString()
    )
    return (
        [records_written.get().value(), *child_counts]
        if is_matching_shuffle
        else child_counts
    )


@contextmanager
def shuffled_by_writes(spark: SparkSession, carrying: str) -> Iterator[list[int]]:
    """Record ``get_shuffle_row_counts`` for every Parquet write in the ``with`` block.

    Automatic broadcast joins are disabled so queries are planned as they would be for large tables.
    """
    counts = []
    original_write = DataFrameWriter.parquet

    def count_then_write(writer, *args, **options):
        writer._df.collect()
        counts.extend(
            get_shuffle_row_counts(
                writer._df._jdf.queryExecution().executedPlan(), carrying
            )
        )
        original_write(writer, *args, **options)

    no_auto_broadcast = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_auto_broadcast, patch.object(DataFrameWriter, "parquet", count_then_write):
        yield counts


@contextmanager
def written_rows(carrying: str) -> Iterator[list[int]]:
    """Record row counts for Parquet writes in the ``with`` block whose schema contains ``carrying``."""
    counts = []
    original_write = DataFrameWriter.parquet

    def write_then_count(writer, path, **options):
        original_write(writer, path, **options)
        schema = writer._df.schema
        if carrying in schema.simpleString():
            counts.append(
                writer._df.sparkSession.read.schema(schema).parquet(path).count()
            )

    with patch.object(DataFrameWriter, "parquet", write_then_count):
        yield counts


def _sort_rows(rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
