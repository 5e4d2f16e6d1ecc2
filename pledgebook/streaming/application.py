"""End-to-end streaming pipeline for events, L1 transactions, the view and the report.

Every step checks the store for missing data, so the stream can resume after a batch load or a lost
checkpoint without dropping or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pledgebook.ingest.application import refresh_outputs, stored_inputs
from pledgebook.ingest.enrichment import Fetch, from_chain_table, from_service
from pledgebook.ingest.events import EventLoader
from pledgebook.ingest.lookups import pending_lookups, poll_transactions
from pledgebook.ingest.staging import append_unseen
from pledgebook.operators.joins import semi_join, skew_safe_join
from pledgebook.operators.lookup import Service
from pledgebook.operators.sieve import KeyBloomFilter
from pledgebook.schemas import L1_IDENTITY
from pledgebook.session import CHAIN_CODEC, materialize
from pledgebook.sources import layout
from pledgebook.sources.store import Store, Table, commit_number
from pledgebook.streaming.runner import (
    Batch,
    Schedule,
    heartbeat_stream,
    multiplex_streams,
    demultiplex_stream,
    start,
)


def make_landed_l1_fetcher(read_landed: Callable[[], DataFrame]) -> Fetch:
    """Return a fetcher that re-reads the landed L1 rows on each call."""
    return lambda hashes: from_chain_table(read_landed())(hashes)


def start_application(
    feed: DataFrame,
    chain: DataFrame | None = None,
    *,
    fetch: Fetch,
    store: Store,
    schedule: Schedule,
    listed: Mapping[str, StructType] | None = None,
) -> StreamingQuery:
    """Run the same steps as ``run_application`` on each micro-batch of ``feed``.

    If the ``chain`` stream is given, new L1 rows also trigger a batch, and transactions moved by a
    chain reorg are appended with their new blocks. Otherwise, lookups run on every trigger.
    """
    loader = EventLoader(store, listed)
    inputs = stored_inputs(store)
    transactions = inputs.l1_transactions

    def write_batch(batch: Batch) -> None:
        loader.load_unseen(
            materialize(
                demultiplex_stream(batch.rows, "feed"), store.spark, CHAIN_CODEC
            )
        )
        if chain is not None and transactions.exists():
            reorged = _find_reorged_transactions(
                demultiplex_stream(batch.rows, "chain"), transactions.read()
            )
            append_unseen(transactions, reorged, L1_IDENTITY, "block_number")
        # The pending lookups' commit label records the last processed commit of opened events.
        _, _, high_water_mark = (
            pending_lookups(store).table.newest_commit().label.partition("-covers-")
        )
        opened = inputs.history("opened").filter(
            commit_number() > int(high_water_mark or 0)
        )
        label = f"{batch.label}-covers-{inputs.opened.newest_commit().number}"
        poll_transactions(opened, fetch, store, batch.number + 1, label)
        refresh_outputs(store)

    def get_append_tables() -> list[Table]:
        view = store.table(layout.COMMITMENTS_VIEW)
        return [*loader.written_tables(), *_lookup_tables(store), view]

    streams = multiplex_streams(
        feed=feed, chain=heartbeat_stream(store.spark) if chain is None else chain
    )
    return start(
        streams,
        write_batch,
        store,
        "application",
        schedule,
        appends_to=get_append_tables,
    )


def start_service_lookup(
    opened: DataFrame,
    *,
    service: Service,
    store: Store,
    schedule: Schedule,
    parallel_calls: int | None = None,
) -> StreamingQuery:
    """Query ``service`` once per trigger for each referenced transaction that is not yet stored.

    Hashes that failed or were not found are retried even if no new commitments arrive.
    """
    failures = store.table(layout.FAILED_LOOKUPS)

    def write_batch(batch: Batch) -> None:
        if not pending_lookups(store).table.has_commit(batch.label):
            poll_number = batch.number + 1
            fetch = from_service(
                service,
                failures,
                poll_number,
                attempts=1,
                parallel_calls=parallel_calls,
            )
            poll_transactions(
                demultiplex_stream(batch.rows, "opened"),
                fetch,
                store,
                poll_number,
                batch.label,
            )

    streams = multiplex_streams(
        opened=opened.select("txn_hash"), clock=heartbeat_stream(store.spark)
    )
    name = "service_lookup"
    return start(
        streams,
        write_batch,
        store,
        name,
        schedule,
        appends_to=lambda: _lookup_tables(store),
    )


def _find_reorged_transactions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows whose transaction is in ``existing``, but not with that block.

    Either side may be much larger than the other, so both are Bloom-filtered before being
    materialized or shuffled. Without a checkpoint, ``incoming`` is the entire chain, so it is
    scanned twice rather than materialized.
    """
    existing_keys = (
        KeyBloomFilter.of(incoming, "tx_hash").likely(existing).select(*L1_IDENTITY)
    )
    existing_keys = materialize(existing_keys, codec=CHAIN_CODEC)
    candidates = KeyBloomFilter.of(existing_keys, "tx_hash").likely(incoming)
    candidates = materialize(candidates, existing.sparkSession, CHAIN_CODEC)
    unmatched = skew_safe_join(candidates, existing_keys, L1_IDENTITY, "left_anti")
    return materialize(semi_join(unmatched, existing_keys, "tx_hash"))


def _lookup_tables(store: Store) -> list[Table]:
    names = (layout.L1_TRANSACTIONS, layout.ANSWERED_LOOKUPS, layout.FAILED_LOOKUPS)
    return [store.table(name) for name in names]
