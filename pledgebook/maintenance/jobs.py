"""Compaction, merge and refresh jobs that run on a directory of input tables.

Each job writes to a new store unless given a ``store_dir`` to reuse. Incremental jobs split the
input into batches at a cutoff time and return the resulting table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook import schemas
from pledgebook.ingest.application import stored_inputs
from pledgebook.ingest.enrichment import enrich, from_chain_table
from pledgebook.ingest.events import EventLoader
from pledgebook.ingest.migration import to_imported_events
from pledgebook.ingest.offsets import next_block
from pledgebook.maintenance.compaction import reconcile_copy, write_compacted_copy
from pledgebook.maintenance.merges import CanonicalTransactions, CommitmentStatus
from pledgebook.maintenance.refresh import new_view_rows, refresh_view, restate_days
from pledgebook.maintenance.rewind import rewind
from pledgebook.operators.selection import union_all
from pledgebook.plans.commitments import build_commitments_view, prune_l1_transactions
from pledgebook.plans.reports import daily_totals, daily_totals_table
from pledgebook.session import run_concurrently
from pledgebook.sources import layout
from pledgebook.sources.inputs import (
    landed_before,
    logged_before,
    read_commitment_tables,
    read_input,
)
from pledgebook.sources.store import Store, commit_label


def compact_opened_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated, day-partitioned copy of the opened logs and reconcile it to the source."""
    opened_df = read_input(spark, data_dir, "opened")
    compacted_table = Store.for_job(spark, "compaction", store_dir).table("opened")
    write_compacted_copy(opened_df, compacted_table)
    return reconcile_copy(opened_df, compacted_table.read())


def merge_commitment_status(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 4, 1),
    store_dir: str | None = None,
) -> DataFrame:
    """Merge the early and late logs, replay the early ones, and return each commitment's state."""
    early_batch, late_batch = read_commitment_tables(spark, data_dir).split_at(cutoff)
    status_table = CommitmentStatus(Store.for_job(spark, "status", store_dir))
    for batch in (early_batch, late_batch, early_batch):
        status_table.merge(batch.unopened, batch.opened, batch.processed)
    return status_table.read()


def merge_l1_reorgs(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 4, 1),
    store_dir: str | None = None,
) -> DataFrame:
    """Merge the early blocks, then the late ones, and return each L1 transaction's latest block."""
    l1_df = read_input(spark, data_dir, "l1_transactions")
    canonical_table = CanonicalTransactions(
        Store.for_job(spark, "canonical", store_dir)
    )
    canonical_table.merge(l1_df.filter(landed_before(cutoff)))
    canonical_table.merge(l1_df.filter(~landed_before(cutoff)))
    return canonical_table.read().select(
        "tx_hash", "block_number", "block_hash", "effective_gas_price", "blocks_seen"
    )


def refresh_view_incrementally(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 4, 10)
) -> DataFrame:
    """Materialize the view from the early batch, then append the rows the late batch completes.

    Return all rows, tagged with the ``refresh_number`` that added them.
    """
    early_batch, late_batch = read_commitment_tables(spark, data_dir).split_at(cutoff)
    view = Store.for_job(spark, "view").table(layout.COMMITMENTS_VIEW)
    view.append(
        build_commitments_view(prune_l1_transactions(early_batch), packed=True),
        label="1",
    )
    view.append(new_view_rows(early_batch, late_batch), label="2")
    return view.history(if_missing=schemas.COMMITMENTS_VIEW).select(
        F.col("commitmentIndex").alias("commitment_index"),
        "committer",
        "bid",
        F.col("isSlash").alias("is_slash"),
        "block_hash_l1",
        commit_label().cast("int").alias("refresh_number"),
    )


def restate_daily_report(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 4, 10)
) -> DataFrame:
    """Write the report from the early batch, restate it with the late batch, and flag changes."""
    early_batch, late_batch = read_commitment_tables(spark, data_dir).split_at(cutoff)
    report_table = daily_totals_table(Store.for_job(spark, "report"))
    report_table.upsert(daily_totals(early_batch))
    previous_df = report_table.read().select(
        "day", F.col("preconf_count").alias("previous_count")
    )
    restate_days(report_table, early_batch, late_batch)
    action = (
        F.when(F.col("previous_count").isNull(), "inserted")
        .when(F.col("previous_count") != F.col("preconf_count"), "updated")
        .otherwise("unchanged")
    )
    restated_df = report_table.read().drop("total_decayed_bid")
    return restated_df.join(previous_df, "day", "left").withColumn("action", action)


def rewind_store_to_block(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 4, 10)
) -> DataFrame:
    """Seed a store, roll it back to the first block at or after ``cutoff``, and return table stats."""
    store = Store.for_job(spark, "rewind")
    loader = EventLoader(store)
    inputs = stored_inputs(store)
    logs = {name: read_input(spark, data_dir, name) for name in schemas.EVENT_BY_TABLE}
    tables = {
        name: loader.table(event) for name, event in schemas.EVENT_BY_TABLE.items()
    }
    tables |= {
        n: store.table(n) for n in (layout.L1_TRANSACTIONS, layout.COMMITMENTS_VIEW)
    }

    def seed_table(name: str) -> None:
        tables[name].replace(
            to_imported_events(logs[name], schemas.EVENT_BY_TABLE[name])
        )

    def compute_table_stats(*metrics: Column) -> DataFrame:
        fallback_schema = schemas.columns(block_number=schemas.LONG)
        return union_all(
            table.read(if_missing=fallback_schema).agg(
                F.lit(name).alias("table_name"), *metrics
            )
            for name, table in tables.items()
        )

    run_concurrently(spark, seed_table, logs)
    l1_df = read_input(spark, data_dir, "l1_transactions")
    enrich(logs["opened"], from_chain_table(l1_df), inputs.l1_transactions)
    refresh_view(inputs, tables[layout.COMMITMENTS_VIEW], traced_by=["delivery_id"])
    before_df = compute_table_stats(F.count("*").alias("rows_before"))
    late_logs_df = union_all(logs.values()).filter(~logged_before(cutoff))
    target_block = late_logs_df.agg(F.min("block_number")).first()[0]
    if target_block is not None:
        rewind(store, target_block)
    return before_df.join(
        compute_table_stats(F.count("*").alias("rows_after"), next_block()),
        "table_name",
    )
