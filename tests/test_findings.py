"""Test analytics and audits against expected rows derived by hand from each job's requirements.

The malformed payloads are synthetic test data.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pledgebook.analytics import collateral, inclusion, providers
from pledgebook.functions.times import DAY_MS
from pledgebook.models.forecast import forecast_week
from pledgebook.quality import audits, deliveries
from tests.comparison import assert_same_rows
from tests.rows import T0, make_dataframe


def logs(spark, name, **rows_by_index):
    rows = [
        {"commitment_index": index, **row}
        for index, log_rows in rows_by_index.items()
        for row in log_rows
    ]
    return make_dataframe(spark, name, *rows)


def test_classifies_reorg_effect_for_each_target_block_position(spark):
    transactions = [{"block_number": n, "block_hash": f"0x{n}"} for n in (99, 100, 101)]
    opened = make_dataframe(
        spark,
        "opened",
        *({"commitment_index": str(n), "target_block": n} for n in range(98, 102)),
    )
    effects = inclusion.find_reorged_commitments(
        opened, make_dataframe(spark, "l1_transactions", *transactions)
    )
    expected = [(98, "no_effect"), (99, "broke"), (100, "broke"), (101, "rescued")]
    assert_same_rows(effects.select("target_block", "effect"), expected)


def test_daily_earnings_split_bids_into_earned_lost_and_forfeited(spark):
    dispatch_times = {
        "early": 500,
        "third": 1_667,
        "late": 2_500,
        "slashed": 1_000,
        "open": 1_000,
    }
    opened = {
        index: [{"bid": 100, "dispatch_timestamp": ts}]
        for index, ts in dispatch_times.items()
    }
    processed = {
        "early": [{}],
        "third": [{}],
        "late": [{}],
        "slashed": [{}, {"is_slash": True}],
    }
    earnings = providers.compute_daily_earnings(
        logs(spark, "opened", **opened), logs(spark, "processed", **processed)
    )
    assert_same_rows(earnings, [(date(2025, 3, 3), "0xp", 4, 100 + 33, 67 + 100, 100)])


def test_detects_each_contradiction_and_ignores_benign_duplicates(spark):
    contradictions = audits.find_contradictions(
        logs(
            spark,
            "unopened",
            fine=[{}],
            a=[{"committer": "0xq"}],
            b=[{"block_time": T0 + 1}],
        ),
        logs(
            spark,
            "opened",
            fine=[{"committer": "0xP"}, {"bid": None}],
            a=[{}, {"bid": 1}],
            b=[{"decay_end_timestamp": 1_000}],
        ),
        logs(
            spark,
            "processed",
            fine=[{}, {}],
            a=[{}, {"is_slash": True}],
            b=[{"block_time": 0}],
        ),
    )
    assert_same_rows(
        contradictions,
        [
            ("a", name)
            for name in ("provider_changed", "bid_changed", "verdict_reversed")
        ]
        + [
            ("b", n)
            for n in ("no_decay_window", "opened_before_stored", "judged_before_opened")
        ],
    )


def test_malformed_event_is_recovered_only_by_valid_delivery_of_same_event(spark):
    block_payloads = [(1, "{"), (1, {}), (1, {}), (2, None), (2, "[]"), (3, {})]
    rows = [
        {"delivery_id": n, "block_number": b, "payload": p}
        for n, (b, p) in enumerate(block_payloads)
    ]
    feed = make_dataframe(
        spark, "event_feed", *rows, {"block_number": 2, "event_name": "Other"}
    )
    malformed_events = deliveries.find_malformed_events(feed).drop(
        "event_name", "log_index"
    )
    assert_same_rows(malformed_events, [(1, 1, 1, "recovered"), (2, 2, None, "lost")])


def test_field_state_counts_distinguish_causes_of_nulls(spark):
    payloads = [
        {"is_slash": True},
        {},
        {},
        *[{"is_slash": None}] * 3,
        *[{"is_slash": 1}] * 4,
        "{",
    ]
    feed = make_dataframe(
        spark, "event_feed", *({"payload": payload} for payload in payloads)
    )
    state_counts = deliveries.count_field_states(feed).drop("event_name")
    assert_same_rows(
        state_counts, [("is_slash", 1, 2, 3, 4), ("commitment_index", 0, 10, 0, 0)]
    )


def test_shortfall_persists_until_deposit_or_processed_event(spark):
    deposit = {"event_name": "DepositMade", "block_number": 1, "block_time": 20}
    deposit["payload"] = {"account": "0xB", "amount": 6}
    opened = {"a": [{"bid": 10, "block_time": 10}], "b": [{"bid": 1, "block_time": 20}]}
    coverage = collateral.compute_deposit_coverage(
        make_dataframe(spark, "event_feed", deposit, deposit),
        logs(spark, "opened", **opened, instant=[{"block_time": 15}]),
        logs(
            spark, "processed", a=[{"block_time": 30}, {}], instant=[{"block_time": 15}]
        ),
    )
    expected = [(10, 0, 10, 10), (20, 6, 11, 5), (30, 6, 1, 0)]
    assert_same_rows(
        coverage,
        [("0xb", time, *map(Decimal, amounts_wei)) for time, *amounts_wei in expected],
    )


def test_commitments_join_to_latest_stake_change_as_of_their_block(spark):
    stake_changes = [
        {
            "event_name": "StakeChanged",
            "block_number": n,
            "block_time": n,
            "payload": payload,
        }
        for n, payload in (
            (20, {"provider": "0xP", "share": 1}),
            (15, {"provider": "0xp", "share": "half"}),
            (10, {"provider": "0xp", "share": 0.5, "terms": {"tier": "a"}}),
        )
    ]
    opened = {f"c{n}": [{"block_number": n, "bid": n}] for n in (9, 10, 19)}
    periods = collateral.build_stake_periods(
        make_dataframe(spark, "event_feed", *stake_changes),
        logs(spark, "opened", **opened),
        logs(spark, "processed", c19=[{"is_slash": True}]),
    )
    assert_same_rows(
        periods.drop("log_index", "provider"),
        [
            (10, 0.5, "a", 10, 20, 2, 1, Decimal(29)),
            (20, 1.0, None, 20, None, 0, 0, Decimal(0)),
        ],
    )


def test_forecast_adapts_when_one_provider_replaces_another(spark):
    opened = {
        f"{day}-{n}": [
            {"committer": "old" if day < 14 else "new", "block_time": T0 + day * DAY_MS}
        ]
        for day in range(35)
        for n in range(3)
    }
    forecast = forecast_week(logs(spark, "opened", **opened), date(2025, 3, 31))
    assert_same_rows(forecast.drop("day"), [("old", 0, 0.0), ("new", 3, 3.0)] * 7)
