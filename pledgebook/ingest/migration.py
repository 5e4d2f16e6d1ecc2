"""Backfill a store with historical data exported from another system."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook import schemas
from pledgebook.ingest.events import table_name_of
from pledgebook.ingest.feed import RAW_FIELDS, UNDECLARED_FIELDS
from pledgebook.operators.joins import skew_safe_join
from pledgebook.session import run_concurrently
from pledgebook.sources import layout
from pledgebook.sources.conform import normalize_chain_columns
from pledgebook.sources.store import Store, Table

_EVENT_NAME_BY_TABLE = {
    table_name_of(event_name): event_name for event_name in schemas.KNOWN_EVENTS
}

IMPORTABLE_TABLES = (*_EVENT_NAME_BY_TABLE, layout.L1_TRANSACTIONS)


def import_history(exports: Mapping[str, DataFrame], store: Store) -> dict[str, int]:
    """Append exports that use on-chain field names and return the added row count per table.

    ``exports`` may contain any of the ``IMPORTABLE_TABLES``. Existing logs and transactions are
    skipped, so exports may overlap. Later loads resume after the highest block.
    """
    unknown = sorted(exports.keys() - set(IMPORTABLE_TABLES))
    if unknown:
        raise ValueError(
            f"Cannot import {unknown}; the known tables are {IMPORTABLE_TABLES}."
        )

    def import_table(name: str) -> int:
        table = store.table(name)
        return table.append(
            _exclude_existing_rows(table, _to_storage_schema(name, exports[name]))
        )

    return dict(zip(exports, run_concurrently(store.spark, import_table, exports)))


def to_imported_events(logs: DataFrame, event_name: str) -> DataFrame:
    """Convert typed logs to event table rows with null ``delivery_id`` and raw fields."""
    raw_fields = (
        F.lit(None)
        .cast("string")
        .alias(RAW_FIELDS, metadata=UNDECLARED_FIELDS.metadata)
    )
    return logs.select("*", raw_fields).withColumns(
        {"delivery_id": F.lit(None).cast("long"), "event_name": F.lit(event_name)}
    )


def _to_storage_schema(table_name: str, df: DataFrame) -> DataFrame:
    if table_name == layout.L1_TRANSACTIONS:
        return normalize_chain_columns(df, schemas.L1_TRANSACTIONS)
    event_name = _EVENT_NAME_BY_TABLE[table_name]
    # For this event only, blockNumber refers to a built block rather than a target block.
    renames = (
        {"blockNumber": "l1_block_number"}
        if event_name == schemas.NEW_L1_BLOCK_EVENT
        else {}
    )
    logs = normalize_chain_columns(df, schemas.KNOWN_EVENTS[event_name], **renames)
    return to_imported_events(logs, event_name)


def _exclude_existing_rows(table: Table, df: DataFrame) -> DataFrame:
    key_columns = (
        schemas.L1_IDENTITY
        if table.name == layout.L1_TRANSACTIONS
        else schemas.LOG_IDENTITY
    )
    # Struct equality is null-safe, so an export without log_index is matched at block level.
    join_key = F.struct(*key_columns).alias("_identity")
    existing_keys = table.read(if_missing=df.schema).select(join_key).distinct()
    new_rows = skew_safe_join(
        df.select("*", join_key), existing_keys, "_identity", "left_anti"
    )
    return new_rows.select(df.columns)
