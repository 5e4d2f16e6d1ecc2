"""Parquet tables with atomic, idempotent writes.

Spark writes each batch to a hidden staging directory, and one rename publishes it as a *commit*::

    <store>/<table>/v00000001/commit_id=00000001.<label>/part-....parquet
                              commit_id=00000002.<label>/part-....parquet

Appending adds a commit to the latest version directory; replacing creates a new version directory.
The latest version holds the current table as standard partitioned Parquet. Published files are
never modified or deleted, so a failed job leaves the previous snapshot readable. Each table
supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pledgebook.schemas import TEXT
from pledgebook.session import CHAIN_CODEC, new_work_dir
from pledgebook.sources.files import Location
from pledgebook.sources.frames import align_to_schema, create_empty_df

COMMIT_ID = "commit_id"

_METADATA_FILE = "_table.json"
_TABLE_NAME_PATTERN = re.compile(r"[a-z0-9][a-z0-9_]*")
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]*")


class TableNotFoundError(LookupError):
    """Raised when the requested table does not exist."""


class Commit(NamedTuple):
    """A single write to a table. Commit numbers increase monotonically across table versions."""

    number: int
    label: str

    @property
    def id(self) -> str:
        """The value of ``commit_id`` in this commit's rows. IDs sort in commit order."""
        return f"{self.number:08d}.{self.label}".rstrip(".")


def commit_number() -> Column:
    """Extract the commit number from the ``commit_id`` column of a table's history."""
    return F.substring_index(COMMIT_ID, ".", 1).cast("int")


def commit_label() -> Column:
    """Extract the commit label from the ``commit_id`` column of a table's history."""
    return F.split_part(COMMIT_ID, F.lit("."), F.lit(2))


class Store:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, str(path))

    @classmethod
    def for_job(
        cls, spark: SparkSession, purpose: str, path: str | None = None
    ) -> Store:
        """Open the store at ``path``, defaulting to a new one in the cluster's shared directory."""
        return cls(spark, path or new_work_dir(spark, purpose))

    def table(self, name: str) -> Table:
        """Return a handle to the named table. The table is created on first write."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} is not a table name: use a-z, 0-9 and underscores."
            )
        return Table(self, name)

    def folder(self, name: str) -> str:
        """Return the path for a non-table output, such as an export or model."""
        return (self.root / "job-outputs" / name).path

    def tables(self) -> list[Table]:
        """List the existing tables, ordered by name."""
        names = filter(_TABLE_NAME_PATTERN.fullmatch, self.root.children())
        return [table for table in map(self.table, names) if table.exists()]


class Table:
    """A table in a store. The first batch written defines its schema."""

    def __init__(self, store: Store, name: str):
        self.store = store
        self.spark = store.spark
        self.name = name
        self._folder = store.root / name

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return self._folder.latest_version() > 0

    def location(self) -> Location:
        """Return the latest version directory, which contains only the current files."""
        version = self._folder.latest_version()
        if not version:
            raise TableNotFoundError(f"Table {self.name!r} does not exist.")
        return self._folder.version(version)

    def schema(self) -> StructType:
        """Return the stored schema."""
        return _read_table_metadata(self.location())[0]

    def split_by(self) -> list[str]:
        """Return the partition column names."""
        return _read_table_metadata(self.location())[1]

    def commits(self) -> list[Commit]:
        """Return the current commits, oldest first, or an empty list if the table is missing."""
        return _list_commits(self._folder.current_version())

    def newest_commit(self) -> Commit:
        """Return the latest commit, or a placeholder with number 0 if there are no commits."""
        return max(self.commits(), default=Commit(0, ""))

    def has_commit(self, label: str) -> bool:
        """Return whether the table has a commit with the given non-empty ``label``."""
        return bool(label) and any(commit.label == label for commit in self.commits())

    def history(self, if_missing: StructType | None = None) -> DataFrame:
        """Return a snapshot of the table, including each row's ``commit_id``.

        If the table does not exist, return an empty DataFrame based on the ``if_missing`` schema,
        or raise ``TableNotFoundError`` if no schema is given.
        """
        version_dir = self._folder.current_version()
        commits = _list_commits(version_dir)
        data_schema = (
            _read_table_metadata(version_dir)[0]
            if commits
            else if_missing or self.schema()
        )
        schema = StructType([*data_schema, StructField(COMMIT_ID, TEXT)])
        if not commits:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(version_dir.path)
        # Spark treats two reads of the same path as identical unless their filters differ.
        return df.filter(F.col(COMMIT_ID) <= commits[-1].id)

    def read(self, if_missing: StructType | None = None) -> DataFrame:
        """Return ``history`` without the ``commit_id`` column."""
        return self.history(if_missing).drop(COMMIT_ID)

    def append(self, df: DataFrame, label: str = "") -> int:
        """Append ``df``, matching columns by name, and return the number of rows written.

        An empty batch commits nothing and does not create the table. A batch whose ``label`` is
        already committed is skipped, which makes retries idempotent.
        """
        version_dir = self._folder.current_version()
        commits = _list_commits(version_dir)
        if label and any(commit.label == label for commit in commits):
            return 0
        if not commits:
            return self._start_version(df, Commit(1, label), (), keep_empty=False)
        schema, split_by = _read_table_metadata(version_dir)
        commit_dir = version_dir / _commit_dir_name(
            Commit(commits[-1].number + 1, label)
        )
        with self.store.root.draft() as staging_dir:
            row_count = _write_and_count(
                align_to_schema(df, schema), staging_dir, split_by
            )
            if row_count:
                staging_dir.move_to(commit_dir)
        return row_count

    def replace(
        self, df: DataFrame, label: str = "", split_by: Sequence[str] = ()
    ) -> int:
        """Overwrite the table with ``df``, partitioned by ``split_by``; return the row count."""
        commits = self.commits()
        commit = Commit(commits[-1].number + 1 if commits else 1, label)
        return self._start_version(df, commit, split_by, keep_empty=True)

    def fold(self) -> None:
        """Compact all commits into one, preserving the latest commit's number and label."""
        if len(commits := self.commits()) > 1:
            df = self.read().hint("rebalance")
            self._start_version(df, commits[-1], self.split_by(), keep_empty=True)

    def _start_version(
        self, df: DataFrame, commit: Commit, split_by: Sequence[str], keep_empty: bool
    ) -> int:
        with self.store.root.draft() as staging_dir:
            row_count = _write_and_count(
                df, staging_dir / _commit_dir_name(commit), split_by
            )
            if row_count or keep_empty:
                metadata = {
                    "schema": df.schema.toNullable().jsonValue(),
                    "split_by": split_by,
                }
                (staging_dir / _METADATA_FILE).write_text(json.dumps(metadata))
                staging_dir.move_to(self._folder.version(commit.number))
        return row_count


def _list_commits(version_dir: Location) -> list[Commit]:
    ids = (
        name.partition("=")[2].partition(".")
        for name in version_dir.children()
        if "=" in name
    )
    return [Commit(int(number), label) for number, _, label in ids]


def _read_table_metadata(version_dir: Location) -> tuple[StructType, list[str]]:
    metadata = json.loads((version_dir / _METADATA_FILE).read_text())
    return StructType.fromJson(metadata["schema"]), metadata["split_by"]


def _commit_dir_name(commit: Commit) -> str:
    if not _LABEL_PATTERN.fullmatch(commit.label):
        raise ValueError(
            f"{commit.label!r} is not a label: use letters, digits, '-' and '_'."
        )
    return f"{COMMIT_ID}={commit.id}"


def _write_and_count(df: DataFrame, target: Location, split_by: Sequence[str]) -> int:
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.partitionBy(*split_by).parquet(
        target.path, compression=CHAIN_CODEC
    )
    return observation.get["rows"]
