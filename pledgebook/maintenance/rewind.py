"""Roll a store back to a protocol block after a chain reorg or a bad load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.ingest.application import refresh_outputs, stored_inputs
from pledgebook.ingest.events import EventLoader
from pledgebook.ingest.lookups import pending_lookups
from pledgebook.maintenance.refresh import covered_commits, retract_from_view
from pledgebook.operators.joins import skew_safe_join
from pledgebook.operators.sieve import KeyBloomFilter
from pledgebook.plans.logs import get_referenced_hashes
from pledgebook.schemas import L1_TRANSACTIONS
from pledgebook.session import CHAIN_CODEC, run_concurrently, materialize, scratch_scope
from pledgebook.sources import layout
from pledgebook.sources.inputs import CommitmentTables
from pledgebook.sources.store import Store, Table


def rewind(store: Store, block: int) -> None:
    """Delete the deliveries at or above ``block``, along with any data that depends only on them.

    This includes L1 transactions and pending lookups that no remaining commitment references, and
    the corresponding data in the view and the report. Unaffected tables are not rewritten; affected
    tables get a new version. Every step works from stored state, so an interrupted rewind is safe
    to rerun.
    """
    inputs = stored_inputs(store)
    pending = pending_lookups(store)
    view = store.table(layout.COMMITMENTS_VIEW)
    is_removed = (F.col("block_number") >= block).eqNullSafe(True)
    removed_logs = [logs_df.filter(is_removed) for logs_df in inputs.read()[:3]]
    # A view that fails this check, e.g. after an interrupted rewind, is rebuilt at the end.
    view_was_current = (
        covered_commits(view) == inputs.newest_commits()
        and "delivery_id" in view.schema().names
    )

    def roll_back_table(table: Table) -> None:
        if not table.read().filter(is_removed).isEmpty():
            table.replace(table.read().filter(~is_removed), split_by=table.split_by())

    run_concurrently(store.spark, roll_back_table, EventLoader(store).written_tables())
    with scratch_scope(store.spark):
        referenced_df = materialize(
            get_referenced_hashes(inputs.history("opened")).distinct(),
            codec=CHAIN_CODEC,
        )
        removed_hashes_df = _prune_unreferenced_transactions(
            inputs.l1_transactions, referenced_df
        )
        if pending.table.exists():
            unreferenced_df = pending.read().join(referenced_df, "tx_hash", "left_anti")
            pending.upsert(unreferenced_df.limit(0), deletions=unreferenced_df)
        if view_was_current:
            retract_from_view(
                inputs, view, CommitmentTables(*removed_logs, removed_hashes_df)
            )
    # Skip views built by a streaming join over landed files, as they don't derive from stored events.
    if covered_commits(view):
        refresh_outputs(store)


def _prune_unreferenced_transactions(
    transactions: Table, referenced_df: DataFrame
) -> DataFrame:
    """Delete the ``transactions`` that are not in ``referenced_df`` and return their hashes."""
    df = transactions.read(if_missing=L1_TRANSACTIONS)
    unreferenced_df = materialize(
        skew_safe_join(df.select("tx_hash"), referenced_df, "tx_hash", "left_anti")
    )
    if not unreferenced_df.isEmpty():
        bloom_filter = KeyBloomFilter.of(unreferenced_df, "tx_hash")
        false_positives_df = skew_safe_join(
            bloom_filter.likely(df),
            bloom_filter.likely(referenced_df),
            "tx_hash",
            "semi",
        )
        transactions.replace(bloom_filter.others(df).unionByName(false_positives_df))
    return unreferenced_df
