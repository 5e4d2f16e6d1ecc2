"""Merge-on-read upserts on top of an append-only table.

Rows keyed by a hash are distributed evenly across all files, so copy-on-write would rewrite the
whole table for every batch. Instead, each batch appends only its changed rows, and readers select
the latest version of each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgebook.operators.sieve import KeyBloomFilter
from pledgebook.sources.frames import create_empty_df
from pledgebook.sources.store import COMMIT_ID, Table

DELETED = "is_deleted"

# Reads deduplicate across all commits, so compact the table once it exceeds this many.
MAX_COMMITS = 100


class KeyedTable:
    """A table with the given ``schema`` and one current row per key. Keys must be non-null."""

    def __init__(self, table: Table, keys: Sequence[str], schema: StructType):
        self.table = table
        self.keys = list(keys)
        self.schema = schema

    @classmethod
    def recognize(cls, table: Table) -> KeyedTable | None:
        """Wrap an existing ``table`` as a keyed table, or return None if it has no key metadata."""
        *fields, last_field = table.schema()
        keys = last_field.metadata.get("keys")
        return cls(table, keys, StructType(fields)) if keys else None

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first upsert."""
        return self._current(lambda history: history)

    def lookup(self, lookup_keys: DataFrame, where: Column | None = None) -> DataFrame:
        """Return the current rows matching ``lookup_keys``, which has a subset of the key columns.

        Both the key filter and ``where`` are applied before deduplication, so once ``where`` is
        true for a key, it must remain true for all later versions of that key.
        """

        def filter_history(history: DataFrame) -> DataFrame:
            candidates = history if where is None else history.filter(where)
            return candidates.join(lookup_keys, lookup_keys.columns, "left_semi")

        return self._current(filter_history)

    def sifted(self, bloom_filter: KeyBloomFilter) -> DataFrame:
        """Return the current rows whose keys pass ``bloom_filter``, applied before the shuffle."""
        return self._current(bloom_filter.likely)

    def upsert(
        self, rows: DataFrame, label: str = "", deletions: DataFrame | None = None
    ) -> int:
        """Upsert ``rows`` and delete the keys in ``deletions`` in a single commit.

        Each key may occur only once. Rows with ``is_deleted`` set to true also delete their key.
        """
        changes = self._changes(
            rows, F.col(DELETED) if DELETED in rows.columns else F.lit(False)
        )
        if deletions is not None:
            changes = changes.unionByName(self._changes(deletions, F.lit(True)))
        row_count = self.table.append(changes, label)
        if row_count and len(self.table.commits()) > MAX_COMMITS:
            self.compact()
        return row_count

    def merge(
        self,
        source: DataFrame,
        merge_fn: Callable[[Column, Column], Column],
        label: str = "",
    ) -> int:
        """Merge ``source`` into the table and return the number of inserted or changed rows.

        ``source`` must have one row per key. It is read twice, so materialize it if it is expensive
        to compute. For an existing key, ``merge_fn`` receives the stored and incoming values as two
        structs and returns the merged struct.
        """
        values = F.struct(
            *(name for name in self.schema.names if name not in self.keys)
        )
        existing = self.lookup(source.select(self.keys))
        joined = source.select(*self.keys, values.alias("_incoming")).join(
            existing.select(*self.keys, values.alias("_stored")), self.keys, "left"
        )
        old, new = F.col("_stored"), F.col("_incoming")
        merged = joined.withColumn(
            "_merged", F.when(old.isNull(), new).otherwise(merge_fn(old, new))
        )
        changed = merged.filter(~F.col("_merged").eqNullSafe(old))
        return self.upsert(changed.select(*self.keys, "_merged.*"), label)

    def compact(self) -> None:
        """Rewrite the table without superseded rows, preserving the latest commit's label."""
        self.table.replace(
            self._changes(self.read(), F.lit(False)), self.table.commits()[-1].label
        )

    def _changes(self, rows: DataFrame, deleted: Column) -> DataFrame:
        return rows.select(
            *self.schema.names, deleted.alias(DELETED, metadata={"keys": self.keys})
        )

    def _current(self, prefilter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        commits = self.table.commits()
        if not commits:
            return create_empty_df(self.table.spark, self.schema)
        rows = prefilter(self.table.history())
        if len(commits) > 1:
            # A key has at most one row per commit, so no window partition exceeds MAX_COMMITS rows.
            latest_id = F.max(COMMIT_ID).over(Window.partitionBy(self.keys))
            rows = rows.withColumn("_newest", latest_id).filter(
                F.col(COMMIT_ID) == F.col("_newest")
            )
        return rows.filter(~F.col(DELETED)).select(self.schema.names)
