"""Factories for small input tables. Tests override only the defaults relevant to them.

All hashes, addresses, signatures and keys here are synthetic test data.
"""

from __future__ import annotations

import itertools
import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pledgebook.functions.times import epoch_ms
from pledgebook.schemas import (
    INPUT_TABLES,
    OPENED_EVENT,
    PROCESSED_EVENT,
    UNOPENED_EVENT,
)
from pledgebook.sources.inputs import CommitmentTables

ETH = 10**18
START = datetime(2025, 3, 3)
T0 = epoch_ms(START)

_LOG_DEFAULTS = {"commitment_index": "c", "log_index": 0, "block_time": T0}
_DEFAULTS = {
    "unopened": {**_LOG_DEFAULTS, "committer": "0xp", "commitment_digest": "0xd"},
    "opened": {
        **_LOG_DEFAULTS,
        "bidder": "0xb",
        "committer": "0xp",
        "commitment_signature": "0xcs",
        "bid": ETH,
        "target_block": 100,
        "bid_hash": "0xh",
        "decay_start_timestamp": 1_000,
        "decay_end_timestamp": 2_000,
        "dispatch_timestamp": 1_500,
        "txn_hash": "aa",
        "reverting_tx_hashes": "",
        "bid_signature": "0xbs",
        "shared_secret_key": "0xk",
    },
    "processed": {**_LOG_DEFAULTS, "is_slash": False},
    "new_l1_blocks": {**_LOG_DEFAULTS, "l1_block_number": 100, "winner": "0xp"},
    "l1_transactions": {
        "tx_hash": "0xaa",
        "block_number": 100,
        "block_time": T0 // 1_000,
        "extra_data": "0x6f6b",
        "to_address": "0xto",
        "from_address": "0xfrom",
        "nonce": 0,
        "tx_type": 2,
        "block_hash": "0xblock",
        "base_fee_per_gas": 8,
        "gas_used_block": 1_000_000,
        "parent_beacon_block_root": "0xroot",
        "max_priority_fee_per_gas": 2,
        "max_fee_per_gas": 32,
        "effective_gas_price": 10,
        "gas_used": 21_000,
    },
    "event_feed": {
        **_LOG_DEFAULTS,
        "polled_at": START,
        "event_name": "CommitmentProcessed",
        "payload": {},
    },
    "page_requests": {},
    "report_requests": {"requested_at": START},
}

# By default, each row is a distinct log entry, ordered after all previously generated rows.
_row_counter = itertools.count(1)


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build the named input table as an Arrow table, filling missing fields with defaults."""
    records = []
    for row in rows:
        generated_ids = dict.fromkeys(
            ("block_number", "delivery_id", "request_id"), next(_row_counter)
        )
        record = {**generated_ids, **_DEFAULTS[table_name], **row}
        if record.get("bid") is not None:
            record["bid"] = Decimal(record["bid"])
        if isinstance(record.get("payload"), dict):
            record["payload"] = json.dumps(record["payload"])
        records.append(record)
    return pa.Table.from_pylist(records, to_arrow_schema(INPUT_TABLES[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Build the named input table as a DataFrame, filling missing fields with defaults."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def make_commitment_rows(
    *opened: dict, **table_overrides: list[dict]
) -> dict[str, list[dict]]:
    """Build the view's input rows, with a matching row in every other stage for each opened row.

    ``table_overrides`` replaces the rows of individual tables.
    """
    opened = [
        {"commitment_index": f"c{i}", "txn_hash": f"t{i}", **row}
        for i, row in enumerate(opened)
    ]
    index_rows = [
        {"commitment_index": index}
        for index in {row["commitment_index"] for row in opened}
    ]
    transaction_rows = [
        {"tx_hash": f"0x{txn_hash}"} for txn_hash in {row["txn_hash"] for row in opened}
    ]
    stages = {
        "unopened": index_rows,
        "processed": index_rows,
        "l1_transactions": transaction_rows,
    }
    return {"opened": opened, **stages, **table_overrides}


def make_commitment_tables(
    spark: SparkSession, *opened: dict, **table_overrides
) -> CommitmentTables:
    """Return the output of ``make_commitment_rows`` as DataFrames."""
    rows = make_commitment_rows(*opened, **table_overrides)
    return CommitmentTables(
        *(make_dataframe(spark, name, *rows[name]) for name in CommitmentTables._fields)
    )


def make_commitment_deliveries(txn_hash: str, bid: int) -> list[dict]:
    """Build the unopened, opened and processed feed deliveries for one honoured commitment."""
    payloads = {
        UNOPENED_EVENT: _DEFAULTS["unopened"],
        OPENED_EVENT: {**_DEFAULTS["opened"], "txn_hash": txn_hash, "bid": bid},
        PROCESSED_EVENT: _DEFAULTS["processed"],
    }
    return [
        {
            "event_name": name,
            "block_number": next(_row_counter),
            "payload": {**payload, "commitment_index": f"for-{txn_hash}"},
        }
        for name, payload in payloads.items()
    ]


def append_input_files(input_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table in ``input_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(name, rows), table_dir / "_writing")
        (table_dir / "_writing").rename(
            table_dir / f"part-{next(_row_counter)}.parquet"
        )
    return str(input_dir)


def create_input_folder(input_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``input_dir`` and return its path. Unspecified tables are empty."""
    return append_input_files(
        input_dir, **{**dict.fromkeys(INPUT_TABLES, []), **tables}
    )
