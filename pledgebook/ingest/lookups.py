"""Retry lookups of referenced transactions on every poll until they are resolved.

Unresolved hashes are tracked in a separate table, so a poll shuffles only pending and newly
referenced hashes, regardless of the size of the commitment history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.ingest.enrichment import FAILED_LOOKUP, Fetch
from pledgebook.operators.joins import mark_matches, semi_join
from pledgebook.operators.selection import union_all
from pledgebook.plans.logs import get_referenced_hashes
from pledgebook.schemas import INT, L1_TRANSACTIONS, LONG, TEXT, columns
from pledgebook.session import materialize, materialize_with_metric
from pledgebook.sources import layout
from pledgebook.sources.keyed import DELETED, KeyedTable
from pledgebook.sources.store import Store

_PENDING_SCHEMA = columns(tx_hash=TEXT, attempts=LONG)
_RESOLVED_SCHEMA = columns(tx_hash=TEXT, attempts=LONG, found_poll=INT)


def pending_lookups(store: Store) -> KeyedTable:
    """Return the table of unresolved hashes and their lookup attempt counts."""
    return KeyedTable(store.table(layout.PENDING_LOOKUPS), ["tx_hash"], _PENDING_SCHEMA)


def poll_transactions(
    opened_events: DataFrame, fetch: Fetch, store: Store, poll: int, label: str
) -> None:
    """Look up each hash that is pending or referenced by ``opened_events`` once, unless stored.

    Pending hashes are committed last, under ``label``, so an interrupted poll can be retried.
    """
    pending = pending_lookups(store)
    destination = store.table(layout.L1_TRANSACTIONS)
    candidates = union_all(
        [pending.read(), get_referenced_hashes(opened_events).dropna()]
    )
    lookups, count = materialize_with_metric(
        candidates.groupBy("tx_hash").agg(
            (F.zeroifnull(F.max("attempts")) + 1).alias("attempts")
        ),
        F.count("*"),
    )
    if not count:
        return
    existing = semi_join(
        destination.read(if_missing=L1_TRANSACTIONS), lookups, "tx_hash"
    )
    lookups = materialize(mark_matches(lookups, existing, "tx_hash", "is_held"))
    fetched = materialize(
        fetch(lookups.filter("NOT is_held").select("tx_hash")).distinct()
    )
    destination.append(fetched.select(L1_TRANSACTIONS.names))

    results = mark_matches(lookups, fetched, "tx_hash", "is_found")
    resolved = results.filter("is_found").withColumn("found_poll", F.lit(poll))
    store.table(layout.ANSWERED_LOOKUPS).append(resolved.select(_RESOLVED_SCHEMA.names))
    changes = results.withColumn(DELETED, F.col("is_held") | F.col("is_found"))
    pending.upsert(changes.filter(~F.col(DELETED) | (F.col("attempts") > 1)), label)


def build_lookup_report(store: Store) -> DataFrame:
    """Summarize each hash's attempts, the poll that resolved it, its stored rows and failures."""
    transactions = store.table(layout.L1_TRANSACTIONS).read(if_missing=L1_TRANSACTIONS)
    records = union_all(
        [
            pending_lookups(store).read(),
            store.table(layout.ANSWERED_LOOKUPS).read(if_missing=_RESOLVED_SCHEMA),
            store.table(layout.FAILED_LOOKUPS).read(if_missing=FAILED_LOOKUP),
            transactions.select("tx_hash", F.lit(True).alias("is_stored")),
        ]
    )
    return records.groupBy("tx_hash").agg(
        F.zeroifnull(F.max("attempts")).alias("attempts"),
        F.max("found_poll").alias("found_poll"),
        F.count("is_stored").alias("stored_rows"),
        F.count("error").alias("failures"),
        F.max(F.struct("poll", "error"))["error"].alias("last_error"),
    )
