"""Bid analytics: decay, provider competition, rebids and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgebook.functions.decay import (
    DECAY_COLUMNS,
    decay_multiplier,
    decay_range,
    dispatch_range,
)
from pledgebook.functions.hexadecimal import address, is_placeholder
from pledgebook.functions.numbers import floor_div, rate, share, sum_wei, wei_to_eth
from pledgebook.operators.joins import skew_safe_join
from pledgebook.operators.running import exact_percentiles
from pledgebook.operators.selection import top_per_key
from pledgebook.plans.logs import get_processed_commitments
from pledgebook.schemas import LOG_IDENTITY

DECAY_BANDS = 10

# Span size, in blocks, for the first pass of finding runs of consecutive target blocks.
SPAN_BLOCKS = 4_096


def compute_decayed_bids(opened: DataFrame) -> DataFrame:
    """Return each opened log's bid in ETH before and after decay, with and without a zero floor."""
    logs = opened.select(
        *LOG_IDENTITY, "commitment_index", "bid", *DECAY_COLUMNS
    ).distinct()
    bid_eth = wei_to_eth("bid")
    multiplier = decay_multiplier()
    floored_multiplier = decay_multiplier(floored=True)
    return logs.select(
        *LOG_IDENTITY,
        "commitment_index",
        bid_eth.alias("bid_eth"),
        decay_range().alias("decay_range"),
        dispatch_range().alias("dispatch_range"),
        multiplier.alias("decay_multiplier"),
        floored_multiplier.alias("floored_multiplier"),
        (bid_eth * multiplier).alias("decayed_bid_eth"),
        (bid_eth * floored_multiplier).alias("floored_bid_eth"),
    )


def compute_slash_rate_by_decay(opened: DataFrame, processed: DataFrame) -> DataFrame:
    """Compute the commitment count, slash rate and total bid per 0.1-wide decay multiplier band.

    Band -1 holds commitments dispatched after the decay window, band 10 at or before its start.
    """
    band_index = floor_div(
        dispatch_range().cast("decimal(20,0)") * DECAY_BANDS, decay_range()
    )
    band = (
        F.when(dispatch_range() < 0, -1)
        .when(dispatch_range() >= decay_range(), DECAY_BANDS)
        .otherwise(band_index.cast("int"))
    )
    return (
        get_processed_commitments(opened, processed, "bid", *DECAY_COLUMNS)
        .filter(decay_range() > 0)
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("commitments"),
            rate("is_slash").alias("slash_rate"),
            sum_wei("bid").alias("total_bid_wei"),
        )
    )


def rank_competing_providers(opened: DataFrame) -> DataFrame:
    """Return the first two providers and the time between them for each multi-provider bid."""
    dispatches = opened.groupBy("bid_hash", address("committer")).agg(
        F.min("dispatch_timestamp").alias("time")
    )
    # Select the first provider here so both branches read the same columns and share one scan.
    contested_bids = (
        dispatches.groupBy("bid_hash")
        .agg(
            F.count("*").alias("providers"),
            F.min(F.struct("time", "committer")).alias("first"),
        )
        .filter(F.col("providers") > 1)
    )
    top_two = top_per_key(dispatches, ["bid_hash"], ["time", "committer"], 2, "place")
    return contested_bids.join(top_two.filter(F.col("place") == 2), "bid_hash").select(
        "bid_hash",
        "providers",
        F.col("first.committer").alias("first_committer"),
        F.col("committer").alias("second_committer"),
        (F.col("time") - F.col("first.time")).alias("lead_ms"),
    )


def find_rebid_chains(opened: DataFrame) -> DataFrame:
    """Find runs of consecutive target blocks for which a bidder bid on the same transaction.

    Runs are first found within each span. Only those that touch a span boundary (at most two per
    span) are then merged across spans, so no single task sorts all bids for one transaction.
    """
    span = floor_div("first_target", SPAN_BLOCKS)
    span_offset = F.pmod("first_target", F.lit(SPAN_BLOCKS))
    is_interior = (span_offset > 0) & (span_offset + F.col("attempts") < SPAN_BLOCKS)
    is_repeated = F.col("attempts") > 1
    single_block_runs = (
        opened.filter(~is_placeholder("txn_hash"))
        .groupBy(
            address("bidder"), "txn_hash", F.col("target_block").alias("first_target")
        )
        .agg(F.max("bid").alias("first_bid"))
        .withColumns({"attempts": F.lit(1), "last_bid": F.col("first_bid")})
    )
    span_runs = _merge_adjacent_runs(single_block_runs, within=span).filter(
        is_repeated | ~is_interior
    )
    return _merge_adjacent_runs(span_runs, within=F.when(is_interior, span)).filter(
        is_repeated
    )


def find_bid_outliers(
    opened: DataFrame, factor: int = 5, min_bids: int = 5
) -> DataFrame:
    """Find bids above ``factor`` times the bidder's median, given at least ``min_bids`` bids."""
    bids = (
        opened.filter(F.col("bid") > 0)
        .select(address("bidder"), "bid_hash", "bid")
        .distinct()
    )
    medians = exact_percentiles(
        bids, ["bidder"], "bid", {"median_bid": 50}, count="bids"
    )
    return (
        skew_safe_join(bids, medians.filter(F.col("bids") >= min_bids), "bidder")
        .filter(F.col("bid") > F.col("median_bid") * factor)
        .select(*bids.columns, "median_bid", share("bid", "median_bid").alias("ratio"))
    )


def _merge_adjacent_runs(runs: DataFrame, within: Column) -> DataFrame:
    """Merge adjacent runs that have the same bidder, transaction and ``within`` value."""
    group_cols = ["bidder", "txn_hash", "part"]
    window = Window.partitionBy(*group_cols).orderBy("first_target")
    preceding_blocks = F.sum("attempts").over(window) - F.col("attempts")
    # Gaps and islands: first_target minus the preceding block count is constant until a gap.
    return (
        runs.withColumn("part", within)
        .withColumn("run", F.col("first_target") - preceding_blocks)
        .groupBy(*group_cols, "run")
        .agg(
            F.min("first_target").alias("first_target"),
            F.sum("attempts").alias("attempts"),
            F.min_by("first_bid", "first_target").alias("first_bid"),
            F.max_by("last_bid", "first_target").alias("last_bid"),
        )
        .drop("part", "run")
    )
