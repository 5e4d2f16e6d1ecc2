"""Random input tables with a high rate of edge cases.

Values are drawn from small ranges to produce duplicate keys, tied timestamps, and rows exactly on
day, hour and cutoff boundaries. All data, including the malformed payloads, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from pledgebook import schemas
from pledgebook.functions.times import DAY_MS, HOUR_MS, epoch_ms

# The second date is the start of daylight saving time in New York; the later ones are job cutoffs.
_DAYS = [(3, 2), (3, 9), (3, 25), (4, 1), (4, 5), (4, 8), (4, 10), (4, 14)]
_TIME_OFFSETS_MS = [
    -1,
    0,
    1,
    HOUR_MS // 2,
    HOUR_MS,
    5 * HOUR_MS // 2,
    DAY_MS // 2 - 1,
    DAY_MS // 2,
    DAY_MS,
]
_BIDDERS = ["0xb0"] * 4 + ["0xB0", "0xb1", "0xB1", "0xb2", "0xb3", "0xé"]
_PROVIDERS = ["0xp0", "0xp0", "0xP0", "0xp1", "0xp2"]
_WALLETS = [f"0xw{n}" for n in range(25)] + ["0xW1", "0xb3"]
_BIDS = [None, 0, 1, 7, 10**15, 10**15, 3 * 10**15, 10**18, 2**64 - 1]
_TAGS = [
    None,
    "",
    "0x",
    "0x6f6b",
    "0x6F6B",
    "0x66c3a9",
    "0x66e9",
    "0x220a005c",
    "0xabc",
    "0xzz",
]
_HASHES = [f"a{n}" for n in range(12)]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "{",
    '{"a":1',
    '{"a":1} x',
    "{}{}",
    "{'a':1}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    row_factories = {
        "unopened": _random_unopened_row,
        "opened": _random_opened_row,
        "processed": _random_processed_row,
        "new_l1_blocks": _random_new_l1_block,
    }
    tables = {
        name: [
            {**make_row(rng), **_random_log_fields(rng), "log_index": i}
            for i in range(160)
        ]
        for name, make_row in row_factories.items()
    }
    transactions = (_random_l1_transaction(rng) for _ in range(70))
    transactions_by_key = {
        (row["tx_hash"], row["block_hash"]): row for row in transactions
    }
    tables["l1_transactions"] = list(transactions_by_key.values())
    for rows in tables.values():
        rows += rng.choices(rows, k=15)
        rng.shuffle(rows)
    tables["event_feed"] = [_random_delivery(rng) for _ in range(400)]
    tables["page_requests"] = [_random_page_request(rng) for _ in range(120)]
    tables["report_requests"] = [_random_report_request(rng) for _ in range(40)]
    tables["event_feed"] += [_random_rare_delivery(rng) for _ in range(160)]
    return tables


def _random_timestamp(rng) -> datetime:
    return datetime(2025, *rng.choice(_DAYS)) + timedelta(
        milliseconds=rng.choice(_TIME_OFFSETS_MS)
    )


def _random_log_fields(rng) -> dict:
    return {
        "block_number": rng.randrange(40),
        "block_time": epoch_ms(_random_timestamp(rng)),
    }


def _random_commitment_index(rng) -> dict:
    return {"commitment_index": rng.choice("ccccC") + str(rng.randrange(60))}


def _random_unopened_row(rng) -> dict:
    return {
        **_random_commitment_index(rng),
        "committer": rng.choice(_PROVIDERS),
        "commitment_digest": "0xd",
    }


def _random_processed_row(rng) -> dict:
    return {**_random_commitment_index(rng), "is_slash": rng.random() < 0.4}


def _random_new_l1_block(rng) -> dict:
    return {
        "l1_block_number": rng.randrange(102, 110),
        "winner": rng.choice([*_PROVIDERS, "0x0"]),
    }


def _random_opened_row(rng) -> dict:
    hash_a, hash_b = rng.choices(_HASHES, k=2)
    edge_case_hashes = [
        f"0x{hash_a}",
        hash_a.upper(),
        f" {hash_a} ",
        "",
        " ",
        "000",
        "gone",
        ",",
        " ,a1",
    ]
    bundles = [f"{hash_a},{hash_b}", f"{hash_a}, 0x{hash_b},{hash_a.upper()},gone"]
    start_ms = epoch_ms(_random_timestamp(rng))
    return {
        **_random_commitment_index(rng),
        "bidder": rng.choice(_BIDDERS),
        "committer": rng.choice(_PROVIDERS),
        "bid": rng.choice(_BIDS),
        "target_block": rng.choice([0, *range(100, 105), 9_000]),
        "bid_hash": f"0xh{rng.randrange(30)}",
        "decay_start_timestamp": start_ms,
        "decay_end_timestamp": start_ms + rng.choice([1_000] * 20 + [3, 3, -1_000, 0]),
        "dispatch_timestamp": start_ms
        + rng.choice([-500, 0, 1, 300, 700, 1_000, 1_001]),
        "txn_hash": rng.choice([hash_a] * 16 + edge_case_hashes + bundles * 2),
        "reverting_tx_hashes": rng.choice([None, "", hash_a, f"0x{hash_b} ,gone"]),
    }


def _random_l1_transaction(rng) -> dict:
    return {
        "tx_hash": "0x" + rng.choice([*_HASHES, *(f"f{n}" for n in range(20))]),
        "block_number": rng.choice([0, *range(100, 106), 7_302]),
        "block_time": epoch_ms(_random_timestamp(rng)) // 1_000,
        "block_hash": f"0xblock{rng.randrange(8)}",
        "extra_data": rng.choice(_TAGS),
        "from_address": rng.choice(_WALLETS),
        "to_address": rng.choice([None, None, *_WALLETS]),
        "base_fee_per_gas": rng.choice([8, 9]),
        "parent_beacon_block_root": rng.choice([None, "0xroot", "0xroot"]),
        "effective_gas_price": rng.choice([None, 8, 9, 9, 50, 2**62]),
        "gas_used": rng.choice([None, 0, 21_000, 21_000, 30_000_000]),
    }


def _random_delivery(rng) -> dict:
    event_name, fields = rng.choice(
        [
            (schemas.UNOPENED_EVENT, _random_unopened_row(rng)),
            (schemas.OPENED_EVENT, _random_opened_row(rng)),
            (schemas.PROCESSED_EVENT, _random_processed_row(rng)),
        ]
        * 3
        + [
            (
                "Tipped",
                {"amount": rng.choice(_BIDS), "terms": {"days": [1, 2]}, "a.b": 0.5},
            )
        ]
    )
    return _build_delivery(rng, event_name, fields)


def _random_rare_delivery(rng) -> dict:
    deposit = {
        "account": rng.choice(_BIDDERS),
        "amount": rng.choice(_BIDS),
        "auto_renew": True,
    }
    stake = {
        "provider": rng.choice(_PROVIDERS),
        "share": rng.choice([0.25, 1, 1e-30]),
        "epochs": rng.choices(
            [1, 2**63 - 1, 2**63, "3", 4.0, None, [5]], k=rng.randrange(4)
        ),
        "terms": {
            "lock_days": rng.choice([7, 2**31, "7"]),
            "tier": rng.choice(["a", 1, None]),
        },
    }
    name_variants = [
        (schemas.PROCESSED_EVENT.upper(), {**_random_processed_row(rng), "bid": 5}),
        (schemas.DEPOSIT_EVENT.lower(), {**deposit, "memo": "other"}),
        (
            "Fee-Paid",
            {**_random_processed_row(rng), "bid": rng.choice([0.5, 2**64 - 1, "7"])},
        ),
    ]
    events = [
        (schemas.DEPOSIT_EVENT, deposit),
        (schemas.STAKE_EVENT, stake),
    ] * 2 + name_variants
    return _build_delivery(rng, *rng.choice(events))


def _build_delivery(rng, event_name: str, fields: dict) -> dict:
    if rng.random() < 0.2:
        fields[rng.choice([*fields, "extra"])] = rng.choice(
            [None, "12", 1.5, True, 10**30, [], {}]
        )
    if rng.random() < 0.1:
        del fields[rng.choice(list(fields))]
    return {
        **_random_log_fields(rng),
        "log_index": rng.randrange(3),
        "polled_at": _random_timestamp(rng),
        "event_name": event_name,
        "payload": (
            rng.choice(_MALFORMED_PAYLOADS)
            if rng.random() < 0.15
            else json.dumps(fields)
        ),
    }


def _random_page_request(rng) -> dict:
    return {
        "page_number": rng.choice([None, -1, 0, 1, 1, 2, 3, 15, 2**31 - 1]),
        "page_limit": rng.choice([None, 0, 1, 2, 7, 99, 100, 101]),
        "bid_hash": rng.choice([None, None, "", "0xh1", "0xh2", "0xh3", "0xH1"]),
        "block_number_l1": rng.choice([None, None, None, 0, 101, 102, 5]),
    }


def _random_report_request(rng) -> dict:
    def random_addresses(known_addresses):
        return rng.choice(
            [
                None,
                [],
                rng.choices([None, "0xunknown", *known_addresses], k=rng.randint(1, 4)),
            ]
        )

    return {
        "requested_at": _random_timestamp(rng)
        + timedelta(microseconds=rng.choice([0, 0, 1])),
        "bidders": random_addresses(_BIDDERS),
        "providers": random_addresses(_PROVIDERS),
        "past_days": rng.choice([None, 0, 1, 4, 7, 30, -2]),
    }
