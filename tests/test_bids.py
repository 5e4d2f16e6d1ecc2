"""Test rebid chain detection against a sequential scan of the blocks."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from pledgebook.analytics import bids
from tests.rows import make_dataframe


@pytest.mark.parametrize("span_blocks", [1, 4, bids.SPAN_BLOCKS])
def test_rebid_chains_continue_across_span_boundaries(spark, monkeypatch, span_blocks):
    monkeypatch.setattr(bids, "SPAN_BLOCKS", span_blocks)
    rng = random.Random(3)
    bid_by_block = {
        block: rng.choice([None, 1, 2])
        for block in range(-60, 240)
        if rng.random() < 0.75
    }
    rows = [{"target_block": block, "bid": bid} for block, bid in bid_by_block.items()]
    chains = (
        [block for _, block in chain]
        for _, chain in groupby(enumerate(bid_by_block), lambda pair: pair[1] - pair[0])
    )
    expected = [
        (chain[0], len(chain), bid_by_block[chain[0]], bid_by_block[chain[-1]])
        for chain in chains
        if chain[1:]
    ]
    result = bids.find_rebid_chains(
        make_dataframe(spark, "opened", *rows, *rows)
    ).orderBy("first_target")
    assert [row[2:] for row in result.collect()] == expected
