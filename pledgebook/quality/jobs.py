"""Data quality jobs that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgebook.plans.commitments import build_commitments_view
from pledgebook.quality import audits, deliveries
from pledgebook.quality.records import find_incomplete_rows
from pledgebook.schemas import COMMITMENTS_VIEW, OPTIONAL_VIEW_FIELDS
from pledgebook.sources.inputs import (
    read_chain_tables,
    read_commitment_tables,
    read_input,
    read_inputs,
)


def view_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows of the commitments view with a null in a field that consumers require."""
    view_df = build_commitments_view(read_commitment_tables(spark, data_dir))
    violations_df = find_incomplete_rows(
        view_df, COMMITMENTS_VIEW, OPTIONAL_VIEW_FIELDS
    )
    return violations_df.select("commitmentIndex", "block_hash_l1", "null_fields")


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and conflicting keys per table; both cause join fan-out in the view."""
    return audits.count_duplicates_and_conflicts(read_chain_tables(spark, data_dir))


def offset_rule_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late events skipped when resuming from the highest stored block, for backfilling."""
    return audits.find_skipped_late_events(read_input(spark, data_dir, "event_feed"))


def hash_join_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why commitments match no L1 transaction and are dropped from the view."""
    return audits.find_unmatched_hashes(
        *read_inputs(spark, data_dir, "opened", "l1_transactions")
    )


def ingest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log gaps of over an hour in the commitment tables, which may indicate an outage."""
    names = ("unopened", "opened", "processed")
    return audits.find_log_gaps(
        {name: read_input(spark, data_dir, name) for name in names}
    )


def lifecycle_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commitments with inconsistent logs, such as a reversed slashing decision."""
    return audits.find_contradictions(
        *read_inputs(spark, data_dir, "unopened", "opened", "processed")
    )


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events with malformed deliveries and whether another delivery recovered them."""
    return deliveries.find_malformed_events(read_input(spark, data_dir, "event_feed"))


def payload_field_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each declared event field's nulls by cause: absent, explicit null or type mismatch."""
    return deliveries.count_field_states(read_input(spark, data_dir, "event_feed"))
