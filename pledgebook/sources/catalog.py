"""Expose a store as a Spark catalog database for SQL queries and inspection."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.columns import identifier
from pledgebook.schemas import INT, TEXT, columns
from pledgebook.sources.frames import create_small_df
from pledgebook.sources.keyed import DELETED, KeyedTable
from pledgebook.sources.store import COMMIT_ID, Store, Table, TableNotFoundError

PREVIEW_ROWS = 50
BYTES_PER_MIB = 1_048_576
FOOTERS_PER_TASK = 100


class Database:
    """A catalog database that exposes the tables of ``store`` to SQL as ``<name>.<table>``.

    The catalog only references the store's files, so dropping the database deletes no data.
    """

    def __init__(self, store: Store, name: str):
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"{name!r} is not a database name.")
        self.store = store
        self.spark = store.spark
        self.name = name
        self._keyed: set[str] = set()
        db_dir = (store.root / "_database").absolute()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_sql_string_literal(db_dir)}"
        )
        self.refresh()

    def refresh(self) -> None:
        """Register new tables and re-register existing ones to pick up recent writes."""
        for table in self.store.tables():
            keyed_table = KeyedTable.recognize(table)
            if keyed_table:
                self._keyed.add(table.name)
                self._register_current_rows(keyed_table)
            elif table.split_by() and table.read().inputFiles():
                self._register_split_files(table)
            else:
                self._register_files(table)

    def table_names(self) -> DataFrame:
        """Return one row per table in this database."""
        tables_df = self.spark.sql(f"SHOW TABLES IN {self.name}").filter(
            ~F.col("isTemporary")
        )
        return tables_df.select(F.col("tableName").alias("table_name"))

    def table(self, name: str) -> DataFrame:
        """Return the named table, or raise ``TableNotFoundError`` if it does not exist."""
        if not self.spark.catalog.tableExists(self._qualified(name)):
            raise TableNotFoundError(f"Table {name!r} does not exist.")
        return self.spark.table(self._qualified(name))

    def describe(self, *names: str) -> DataFrame:
        """Return the column names and types of the named tables, or of all tables by default."""
        rows = [
            (name, position, column, data_type)
            for name in names or self._names()
            for position, (column, data_type) in enumerate(
                self.table(name).dtypes, start=1
            )
        ]
        schema = columns(
            table_name=TEXT, position=INT, column_name=TEXT, data_type=TEXT
        )
        return create_small_df(self.spark, rows, schema)

    def sizes(self) -> DataFrame:
        """Return each table's row count and size in MiB from its current files' Parquet footers.

        Keyed (upsert) tables use ``count()`` instead, as their files also contain superseded rows.
        """
        names = self._names()
        files = [(name, uri) for name in names for uri in self.table(name).inputFiles()]
        files_df = create_small_df(
            self.spark, files, columns(table_name=TEXT, uri=TEXT)
        )
        keyed_row_counts = (
            F.when(F.col("table_name") == name, self.table(name).count())
            for name in self._keyed.intersection(names)
        )
        return (
            _read_parquet_footers(files_df.coalesce(len(files) // FOOTERS_PER_TASK + 1))
            .groupBy("table_name")
            .agg(
                F.coalesce(*keyed_row_counts, F.sum("rows")).alias("row_count"),
                bytes_to_mib(F.sum("uncompressed")).alias("uncompressed_size_mb"),
                bytes_to_mib(F.sum("compressed")).alias("compressed_size_mb"),
            )
        )

    def _register_files(self, table: Table) -> None:
        name = self._qualified(table.name)
        path = table.location().absolute()
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is already a table of its own; use another database."
                )
            # Dropping an external table removes the catalog entry but keeps the files.
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(
            name, path, "parquet", table.schema(), recursiveFileLookup="true"
        )

    def _register_split_files(self, table: Table) -> None:
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self._qualified(table.name)} AS
            SELECT * EXCEPT ({COMMIT_ID}) FROM parquet.{identifier(table.location().absolute())}
            """)

    def _register_current_rows(self, keyed_table: KeyedTable) -> None:
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self._qualified(keyed_table.table.name)} AS
            SELECT * EXCEPT ({DELETED}, {COMMIT_ID}, _age) FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {", ".join(map(identifier, keyed_table.keys))}
                    ORDER BY {COMMIT_ID} DESC
                ) AS _age
                FROM parquet.{identifier(keyed_table.table.location().absolute())}
            )
            WHERE _age = 1 AND NOT {DELETED}
            """)

    def _names(self) -> list[str]:
        return [row.table_name for row in self.table_names().collect()]

    def _qualified(self, table_name: str) -> str:
        return f"{self.name}.{identifier(table_name)}"


def preview(df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``limit`` arbitrary rows. Spark stops scanning once it has enough."""
    return df.limit(limit)


def bytes_to_mib(size_bytes: Column) -> Column:
    """Convert bytes to MiB, rounded half to even at three decimal places."""
    return F.bround(size_bytes / BYTES_PER_MIB, 3)


def _read_parquet_footers(files_df: DataFrame) -> DataFrame:
    # Nested and self-contained, so that executors don't need this package installed.
    def read_footers(batches):
        from urllib.parse import unquote

        from pyarrow import fs, parquet

        for batch in batches:
            for file in batch.to_pylist():
                scheme, _, rest = file["uri"].partition(":")
                if scheme == "file":
                    file_system = fs.LocalFileSystem()
                    path = "/" + unquote(rest).lstrip("/")
                else:
                    arrow_scheme = "s3" if scheme == "s3a" else scheme
                    file_system, path = fs.FileSystem.from_uri(f"{arrow_scheme}:{rest}")
                footer = parquet.read_metadata(path, filesystem=file_system)
                chunks = [
                    footer.row_group(group).column(column)
                    for group in range(footer.num_row_groups)
                    for column in range(footer.num_columns)
                ]
                yield pa.record_batch(
                    {
                        "table_name": [file["table_name"]],
                        "rows": [footer.num_rows],
                        "uncompressed": [
                            sum(chunk.total_uncompressed_size for chunk in chunks)
                        ],
                        "compressed": [
                            sum(chunk.total_compressed_size for chunk in chunks)
                        ],
                    }
                )

    return files_df.mapInArrow(
        read_footers, "table_name string, rows long, uncompressed long, compressed long"
    )


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
