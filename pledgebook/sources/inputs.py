"""Readers that load the input tables with their declared schemas."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook import schemas
from pledgebook.functions.times import SECOND_MS, epoch_ms, millis_to_utc_timestamp


class CommitmentTables(NamedTuple):
    """The four input tables of the commitments view."""

    unopened: DataFrame
    opened: DataFrame
    processed: DataFrame
    l1_transactions: DataFrame

    def split_at(self, moment: datetime) -> tuple[CommitmentTables, CommitmentTables]:
        """Split each table by block time into rows before ``moment`` and rows at or after it."""
        predicates = [logged_before(moment)] * 3 + [landed_before(moment)]
        return (
            CommitmentTables(
                *(df.filter(predicate) for df, predicate in zip(self, predicates))
            ),
            CommitmentTables(
                *(df.filter(~predicate) for df, predicate in zip(self, predicates))
            ),
        )


def logged_before(moment: datetime) -> Column:
    """Return a predicate for protocol logs with a block time before ``moment``."""
    return F.col("block_time") < epoch_ms(moment)


def landed_before(moment: datetime) -> Column:
    """Return a predicate for L1 transactions with a block time before ``moment``."""
    return F.col("block_time") < -(-epoch_ms(moment) // SECOND_MS)


def polled_before(moment: datetime) -> Column:
    """Return a predicate for feed deliveries polled before ``moment``."""
    return F.col("polled_at") < millis_to_utc_timestamp(F.lit(epoch_ms(moment)))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order of ``names``."""
    return [read_input(spark, data_dir, name) for name in names]


def read_commitment_tables(spark: SparkSession, data_dir: str) -> CommitmentTables:
    """Read the four input tables of the commitments view."""
    return CommitmentTables(*read_inputs(spark, data_dir, *CommitmentTables._fields))


def read_chain_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four event tables and the L1 transactions, keyed by table name."""
    return {name: read_input(spark, data_dir, name) for name in schemas.CHAIN_TABLES}
