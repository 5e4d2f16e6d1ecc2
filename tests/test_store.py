"""Tests for table storage, the catalog, and the working directory."""

from __future__ import annotations

import json
import math
import os
import tempfile
import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pledgebook import schemas
from pledgebook.maintenance.compaction import compact_table
from pledgebook.schemas import LONG, TEXT, columns
from pledgebook.session import (
    run_concurrently,
    materialize,
    release,
    scratch_scope,
    get_shared_dir,
)
from pledgebook.sources import jobs, keyed
from pledgebook.sources.catalog import Database, bytes_to_mib
from pledgebook.sources.conform import normalize_chain_columns, to_storable_types
from pledgebook.sources.exports import read_json_lines, write_json_lines
from pledgebook.sources.frames import create_small_df
from pledgebook.sources.keyed import KeyedTable
from pledgebook.sources.store import (
    Store,
    TableNotFoundError,
    commit_label,
    commit_number,
)
from tests.comparison import assert_same_rows, run_query

KEY_VALUE_SCHEMA = columns(key=TEXT, value=LONG)


def pairs(spark, **values):
    return create_small_df(spark, values.items(), KEY_VALUE_SCHEMA)


def database(store):
    return Database(store, f"test_{uuid.uuid4().hex}")


def test_empty_batch_does_not_create_table(spark, store):
    table = store.table("pairs")
    assert table.append(pairs(spark)) == 0
    assert store.tables() == []
    assert table.read(if_missing=KEY_VALUE_SCHEMA).collect() == []
    with pytest.raises(TableNotFoundError):
        table.read()


def test_append_aligns_columns_by_name_to_initial_schema(spark, store):
    table = store.table("pairs")
    table.append(pairs(spark, a=1))
    table.append(spark.sql("SELECT true AS extra, 1 AS value, 'a' AS key"))
    table.append(spark.sql("SELECT 'b' AS key"))
    assert table.schema() == KEY_VALUE_SCHEMA
    assert_same_rows(table.read(), [("a", 1), ("a", 1), ("b", None)])


def test_labelled_append_is_idempotent(spark, store):
    table = store.table("pairs")
    appended_counts = [
        table.append(pairs(spark, a=1), label) for label in ("1", "1", "2", "1")
    ]
    assert appended_counts == [1, 0, 1, 0]
    assert_same_rows(
        table.history().select(commit_number(), commit_label()), [(1, "1"), (2, "2")]
    )


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, store, write):
    table = store.table("pairs")
    table.append(pairs(spark, a=1))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "'b' AS key", "if(id = 7, raise_error('lost'), id) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(failing_df)
    assert_same_rows(table.read(), [("a", 1)])


def test_read_returns_snapshot_isolated_from_later_writes(spark, store):
    table = store.table("pairs")
    table.append(pairs(spark, a=1))
    first_snapshot = table.read()
    table.append(pairs(spark, b=2))
    second_snapshot = table.read()
    table.replace(pairs(spark, c=3))
    assert_same_rows(
        second_snapshot.join(first_snapshot, "key", "left_anti"), [("b", 2)]
    )
    assert_same_rows(table.read(), [("c", 3)])


def test_compaction_preserves_rows_partitions_and_last_label(spark, store):
    table = store.table("pairs")
    table.replace(pairs(spark, a=1), split_by=["value"])
    table.append(pairs(spark, a=1, b=2), "last")
    compact_table(table)
    assert [commit.label for commit in table.commits()] == ["last"]
    assert_same_rows(table.read(), [("a", 1), ("a", 1), ("b", 2)])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "value=1",
        "value=2",
    }


@pytest.mark.parametrize("name", ["", "../outside", "_hidden", "Upper", "a b"])
def test_rejects_unsafe_table_names(store, name):
    with pytest.raises(ValueError):
        store.table(name)


def test_keyed_table_keeps_latest_row_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_COMMITS", 2)
    table = KeyedTable(store.table("pairs"), ["key"], KEY_VALUE_SCHEMA)
    assert table.read().collect() == []
    table.upsert(pairs(spark, a=1, b=2, c=3))
    table.upsert(pairs(spark, a=0), deletions=pairs(spark, b=2, c=3))
    assert_same_rows(database(store).table("pairs"), [("a", 0)])
    table.upsert(pairs(spark, c=4), "third")
    assert len(table.table.commits()) == 1
    assert table.upsert(pairs(spark, c=5), "third") == 0
    assert_same_rows(table.read(), [("a", 0), ("c", 4)])


def test_merge_writes_only_changed_rows(spark, store):
    table = KeyedTable(store.table("pairs"), ["key"], KEY_VALUE_SCHEMA)
    table.upsert(pairs(spark, a=5, b=5))
    assert table.merge(pairs(spark, a=4, b=6, c=None), F.greatest) == 2
    assert_same_rows(table.read(), [("a", 5), ("b", 6), ("c", None)])


def test_catalog_lists_only_its_own_tables(spark, store):
    store.table("pairs").append(pairs(spark, a=1))
    pairs(spark, a=1).createOrReplaceTempView("passing_by")
    catalog = database(store)
    assert_same_rows(catalog.table_names(), [("pairs",)])
    expected_columns = [("pairs", 1, "key", "string"), ("pairs", 2, "value", "bigint")]
    assert_same_rows(catalog.describe(), expected_columns)
    for unknown_table in ("passing_by", "x`; DROP TABLE pairs"):
        with pytest.raises(TableNotFoundError):
            catalog.describe(unknown_table)


def test_catalog_refresh_reflects_appends_and_replacements(spark, tmp_path):
    store = Store(spark, os.path.relpath(tmp_path / "o'brien, a store"))
    table = store.table("pairs")
    table.append(pairs(spark, a=1))
    catalog = database(store)
    query = f"SELECT key FROM {catalog.name}.pairs"
    assert spark.sql(query).count() == 1
    table.append(pairs(spark, b=2))
    catalog.refresh()
    assert spark.sql(query).count() == 2

    table.replace(
        spark.range(50_000).selectExpr("md5(string(id)) || repeat('x', 99) AS key")
    )
    catalog.refresh()
    assert catalog.table("pairs").columns == ["key"]
    stats = catalog.sizes().first()
    bytes_on_disk = sum(
        file.stat().st_size for file in Path(table.location().path).rglob("*.parquet")
    )
    assert stats.row_count == 50_000
    assert 0.95 * bytes_on_disk < stats.compressed_size_mb * 2**20 <= bytes_on_disk
    assert stats.uncompressed_size_mb > 2 * stats.compressed_size_mb


def test_bytes_to_mib_rounds_half_to_even(spark):
    sizes = spark.range(1).select(
        bytes_to_mib(F.lit(65_536)), bytes_to_mib(F.lit(196_608))
    )
    assert tuple(sizes.first()) == (0.062, 0.188)


def test_table_sizes_count_every_row(spark, data_dir, empty_dir):
    count_query = " UNION ALL ".join(
        f"SELECT '{t}', count(*) FROM {t}" for t in schemas.CHAIN_TABLES
    )
    sizes = jobs.table_sizes(spark, data_dir).select("table_name", "row_count")
    assert_same_rows(sizes, run_query(data_dir, count_query))
    assert jobs.table_sizes(spark, empty_dir).collect() == []


def test_preview_shows_fifty_stored_rows(spark, data_dir):
    rows = [tuple(row) for row in jobs.table_preview(spark, data_dir).collect()]
    assert len(rows) == 50
    assert set(rows) <= set(run_query(data_dir, "FROM new_l1_blocks"))


def test_unsupported_types_are_converted_to_strings(spark):
    supported_cases = {
        "1Y": 1,
        "CAST(18446744073709551615 AS DECIMAL(20,0))": Decimal(2**64 - 1),
        "0.5F": 0.5,
        "X'00'": b"\x00",
        "DATE '2025-03-09'": date(2025, 3, 9),
        "TIMESTAMP_NTZ '2025-03-09 02:30:00'": datetime(2025, 3, 9, 2, 30),
        "array(1, NULL)": [1, None],
        "array(0.5D)": [0.5],
    }
    unsupported_cases = {
        "1.50BD": "1.50",
        "array(1L)": "[1]",
        "array('a', '')": '["a",""]',
        "map('k', true)": '{"k":true}',
        "named_struct('z', 1, 'a', CAST(NULL AS INT))": '{"z":1,"a":null}',
        "CAST(NULL AS ARRAY<STRING>)": None,
    }
    expected = supported_cases | unsupported_cases
    batch_df = spark.range(1).selectExpr(
        *(f"{sql} AS `c.{n}`" for n, sql in enumerate(expected))
    )
    conformed_df = to_storable_types(batch_df)
    assert list(conformed_df.first()) == list(expected.values())
    assert (
        conformed_df.dtypes[: len(supported_cases)]
        == batch_df.dtypes[: len(supported_cases)]
    )


def test_exported_chain_columns_are_normalized_to_schema(spark):
    exported_df = spark.sql(
        "SELECT 'c' AS commitmentIndex, 7 AS blockNumber, 9 AS block_number, 'x' AS `from`,"
        " CAST(5 AS DECIMAL(20,0)) AS decayEndTimeStamp, 3 AS dispatchTimestamp"
    )
    opened_df = normalize_chain_columns(exported_df, schemas.OPENED)
    assert opened_df.schema.simpleString() == schemas.OPENED.simpleString()
    assert {
        name: value for name, value in opened_df.first().asDict().items() if value
    } == {
        "commitment_index": "c",
        "target_block": 7,
        "block_number": 9,
        "from_address": "x",
        "decay_end_timestamp": 5,
        "dispatch_timestamp": 3,
    }


def test_json_export_is_valid_lossless_and_overwritten_on_rerun(spark, tmp_path):
    schema = columns(
        bid=schemas.WEI, factor=schemas.DOUBLE, tag=TEXT, time=schemas.UTC_TIME
    )
    rows = [
        (
            Decimal(2**64 - 1),
            math.inf,
            'a"b\n\r\x00é\u2028🙂',
            datetime(2025, 3, 9, 2, 30),
        ),
        (None, math.nan, None, datetime(2025, 3, 2, 7, 5, 9, 120_000)),
    ]
    write_json_lines(pairs(spark, stale=1), tmp_path)
    path = write_json_lines(create_small_df(spark, rows, schema).coalesce(1), tmp_path)
    (file,) = Path(path).glob("*.json")
    lines = file.read_bytes().splitlines()
    records = [json.loads(line, parse_constant=pytest.fail) for line in lines]
    assert records[0]["bid"] == 2**64 - 1
    assert list(records[1].values()) == [
        None,
        "NaN",
        None,
        "2025-03-02T07:05:09.120000",
    ]
    assert_same_rows(
        read_json_lines(spark, tmp_path, schema), [(*row, 4) for row in rows]
    )


def test_scratch_tables_are_deleted_on_release_or_scope_exit(spark):
    def get_backing_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    retained_df = materialize(spark.range(3))
    released_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df = run_concurrently(spark, materialize, [spark.range(3)])[0]
        assert get_backing_file(scoped_df).exists()
    release(released_df)
    release(retained_df.select("id"))
    assert [
        get_backing_file(df).exists() for df in (retained_df, released_df, scoped_df)
    ] == [True, False, False]


def test_sizes_count_only_current_rows_of_keyed_table(spark, store):
    table = KeyedTable(store.table("pairs"), ["key"], KEY_VALUE_SCHEMA)
    for value in range(3):
        table.upsert(pairs(spark, a=value))
    assert database(store).sizes().first().row_count == 1


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_dir_defaults_to_temp_dir_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        get_shared_dir(local_session)
        == get_shared_dir(local_session)
        == str(*tmp_path.iterdir())
    )
