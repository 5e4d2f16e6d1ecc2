"""Catalog metadata jobs that run on a directory of input tables.

Each job imports into a new store unless ``store_dir`` is given, in which case existing tables are
left unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pledgebook.session import run_concurrently
from pledgebook.sources.catalog import Database, preview
from pledgebook.sources.inputs import read_chain_tables, read_input
from pledgebook.sources.store import Store


def list_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Import the chain tables into a new database and return its table names."""
    return _import_chain_tables(spark, data_dir, store_dir).table_names()


def table_schemas(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Import the chain tables into a new database and return their schemas."""
    return _import_chain_tables(spark, data_dir, store_dir).describe()


def table_sizes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Import the chain tables into a new database and return their row counts and byte sizes."""
    return _import_chain_tables(spark, data_dir, store_dir).sizes()


def table_preview(
    spark: SparkSession, data_dir: str, name: str = "new_l1_blocks"
) -> DataFrame:
    """Return up to 50 arbitrary rows from a table."""
    return preview(read_input(spark, data_dir, name))


def _import_chain_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> Database:
    store = Store.for_job(spark, "database", store_dir)
    inputs = read_chain_tables(spark, data_dir)
    missing_tables = [name for name in inputs if not store.table(name).exists()]
    run_concurrently(
        spark, lambda name: store.table(name).append(inputs[name]), missing_tables
    )
    return Database(store, f"pledgebook_{uuid.uuid4().hex}")
