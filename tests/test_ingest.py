"""Tests for loading the event feed and fetching L1 transactions. Malformed payloads are synthetic."""

from __future__ import annotations

import json

import pytest

from pledgebook import schemas
from pledgebook.ingest.feed import scan_events
from pledgebook.sources import layout
from tests.rows import make_dataframe

PROCESSED_TABLE = "commitmentprocessed"


def feed(spark, *deliveries):
    return make_dataframe(spark, "event_feed", *deliveries)


def get_commit_counts(store):
    return {
        t.name: len(t.commits()) for t in store.tables() if t.name != layout.LOAD_LOG
    }


def blocks(table):
    return sorted(row.block_number for row in table.read().collect())


def test_type_mismatch_nulls_only_the_invalid_field(spark):
    valid_payload = {"bidder": "0xb", "bid": 2**64 - 1, "tx_type": 2, "nonce": 5}
    invalid_values = {
        "bidder": [7, {"a": 1}, None],
        "bid": ["12", 1.5, True, 10**20],
        "tx_type": ["2", 2**31, [2], ""],
    }
    payloads = [
        {**valid_payload, name: value}
        for name, values in invalid_values.items()
        for value in values
    ]
    deliveries = (
        {"event_name": schemas.OPENED_EVENT, "payload": p}
        for p in [valid_payload, *payloads]
    )
    expected = [
        {**valid_payload, name: None}
        for name, values in invalid_values.items()
        for _ in values
    ]
    parsed_df = scan_events(feed(spark, *deliveries), schemas.OPENED_EVENT).orderBy(
        "delivery_id"
    )
    assert [row.asDict() for row in parsed_df.select(*valid_payload).collect()] == [
        valid_payload,
        *expected,
    ]


def test_scan_events_returns_no_rows_for_missing_event_type(spark):
    assert scan_events(feed(spark, {}), "NeverSeen").collect() == []
