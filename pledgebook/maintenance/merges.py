"""Idempotent upserts whose results are independent of batch order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgebook import schemas
from pledgebook.operators.selection import union_all
from pledgebook.operators.sieve import KeyBloomFilter
from pledgebook.schemas import (
    BOOLEAN,
    L1_IDENTITY,
    L1_RECENCY,
    LONG,
    TEXT,
    WEI,
    columns,
)
from pledgebook.session import materialize
from pledgebook.sources import layout
from pledgebook.sources.keyed import KeyedTable
from pledgebook.sources.store import Store

# Fields stored from each stage's latest log. Position comes first so that later logs sort higher.
_LOG_POSITION_FIELDS = {"block_number": LONG, "log_index": LONG}
_STAGE_SCHEMAS = {
    "unopened": columns(**_LOG_POSITION_FIELDS, committer=TEXT),
    "opened": columns(**_LOG_POSITION_FIELDS, bidder=TEXT, bid=WEI),
    "processed": columns(**_LOG_POSITION_FIELDS, is_slash=BOOLEAN),
}


class CommitmentStatus:
    """Tracks the current state of each commitment using the latest log from each stage."""

    def __init__(self, store: Store):
        table = store.table(layout.COMMITMENT_STATUS)
        schema = columns(commitment_index=TEXT, **_STAGE_SCHEMAS)
        self._table = KeyedTable(table, ["commitment_index"], schema)

    def merge(
        self, unopened: DataFrame, opened: DataFrame, processed: DataFrame
    ) -> int:
        """Merge a batch of logs from all three stages and return the changed commitment count."""
        logs_df = union_all(
            df.select("commitment_index", F.struct(*schema.names).alias(stage))
            for df, (stage, schema) in zip(
                (unopened, opened, processed), _STAGE_SCHEMAS.items()
            )
        )
        latest_df = logs_df.groupBy("commitment_index").agg(
            *(F.max(s).alias(s) for s in _STAGE_SCHEMAS)
        )
        return self._table.merge(materialize(latest_df), _merge_latest_logs)

    def read(self) -> DataFrame:
        """Return one row per commitment with its parties, bid, slash flag and ``status``."""
        status = (
            F.when(F.col("processed.is_slash"), "slashed")
            .when(F.col("processed").isNotNull(), "honoured")
            .when(F.col("opened").isNotNull(), "opened")
            .otherwise("unopened")
        )
        return self._table.read().select(
            "commitment_index",
            "unopened.committer",
            "opened.bidder",
            "opened.bid",
            "processed.is_slash",
            status.alias("status"),
        )


class CanonicalTransactions:
    """Stores one row per L1 transaction, keeping the latest block's row after a chain reorg."""

    def __init__(self, store: Store):
        schema = StructType([*schemas.L1_TRANSACTIONS, *columns(blocks_seen=LONG)])
        self._table = KeyedTable(
            store.table(layout.CANONICAL_TRANSACTIONS), ["tx_hash"], schema
        )
        self._sightings = store.table(layout.TRANSACTION_SIGHTINGS)

    def merge(self, batch_df: DataFrame) -> int:
        """Upsert a batch of L1 rows and return the changed transaction count.

        Each (transaction, block) pair is recorded first and ``blocks_seen`` is derived from those
        records, so an interrupted merge can be completed by rerunning it.
        """
        batch_keys_df = batch_df.select(*L1_IDENTITY).distinct()
        bloom_filter = KeyBloomFilter.of(batch_df, "tx_hash").saved()
        existing_keys_df = bloom_filter.likely(
            self._sightings.read(if_missing=batch_keys_df.schema)
        )
        self._sightings.append(
            batch_keys_df.join(existing_keys_df, list(L1_IDENTITY), "left_anti")
        )

        tx_blocks_df = bloom_filter.likely(
            self._sightings.read(if_missing=batch_keys_df.schema)
        )
        counts_df = tx_blocks_df.groupBy("tx_hash").agg(
            F.count("block_hash").alias("blocks_seen")
        )
        value_cols = [
            name for name in schemas.L1_TRANSACTIONS.names if name != "tx_hash"
        ]
        stored_df = self._table.sifted(bloom_filter).dropna(subset="tx_hash")
        grouped = union_all(
            [batch_df.withColumn("in_batch", F.lit(True)), stored_df]
        ).groupBy("tx_hash")
        latest_df = grouped.agg(
            F.max_by(F.struct(*value_cols), F.struct(*L1_RECENCY)).alias("newest"),
            F.max("blocks_seen").alias("seen_before"),
            F.max("in_batch").alias("in_batch"),
        ).filter("in_batch")
        # Both sides are already partitioned by tx_hash, so the wide rows are shuffled only once.
        merged_df = latest_df.join(counts_df.hint("merge"), "tx_hash", "left").fillna(
            0, ["blocks_seen"]
        )
        changed_df = merged_df.filter(
            ~F.col("blocks_seen").eqNullSafe(F.col("seen_before"))
        )
        return self._table.upsert(
            changed_df.select("tx_hash", "newest.*", "blocks_seen")
        )

    def read(self) -> DataFrame:
        """Return the full current row for each transaction, with its ``blocks_seen`` count."""
        return self._table.read()


def _merge_latest_logs(stored: Column, incoming: Column) -> Column:
    return F.struct(
        *(
            F.greatest(stored[stage], incoming[stage]).alias(stage)
            for stage in _STAGE_SCHEMAS
        )
    )
