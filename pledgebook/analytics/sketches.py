"""Approximate analytics using bounded-size sketches to avoid shuffling every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.hexadecimal import address
from pledgebook.functions.numbers import wei_to_eth
from pledgebook.functions.times import calendar_day
from pledgebook.operators.bloom import build_filter, aggregate_matching_keys
from pledgebook.plans.logs import get_referenced_hashes
from pledgebook.plans.reports import SUBTOTAL
from pledgebook.session import materialize_with_metric

# 16,384 entries: at most 128 KiB per set, exact up to that size, then within 0.8% (one sigma).
SET_SKETCH_LOG_SIZE = 14

# Exact up to this many values; above that, rank error is within 0.1% (99% confidence).
QUANTILE_SKETCH_SIZE = 4_096

# Keeps the count error below 0.03% of the total row count.
MAX_TRACKED_ADDRESSES = 10_000

# Halfway between the 0.5% that must be reported and the 0.4% that must not be.
HEAVY_HITTER_MIN_SHARE = 0.0045

# Approximate providers per side of a self-join tile, or up to 16 MiB of sketches per tile.
PROVIDERS_PER_TILE = 64

# Pre-merge partial sketches in this many groups so that no single task has to merge them all.
MERGE_GROUPS = 256


def build_daily_activity_sketches(opened: DataFrame) -> DataFrame:
    """Build daily opened row counts and mergeable sketches of bidders and transaction hashes."""
    activity = opened.select(
        calendar_day("block_time").alias("day"), address("bidder"), "txn_hash"
    )
    sketches = _build_set_sketches(
        activity, "day", bidders="bidder", txn_hashes="txn_hash"
    )
    return sketches.withColumnRenamed("rows", "opened_rows")


def active_bidders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bidders (daily and rolling 7-day) and hashes (daily) from the sketches."""
    rolling_sketches = (
        sketches.select(
            "bidders", F.explode(F.sequence("day", F.date_add("day", 6))).alias("day")
        )
        .groupBy("day")
        .agg(F.theta_union_agg("bidders", SET_SKETCH_LOG_SIZE).alias("bidders_7d"))
    )
    sketch_columns = ("bidders", "bidders_7d", "txn_hashes")
    return sketches.join(rolling_sketches, "day").select(
        "day",
        "opened_rows",
        *(F.theta_sketch_estimate(name).alias(name) for name in sketch_columns),
    )


def estimate_bid_quantiles(opened: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 bids in ETH per day and provider, with daily subtotals.

    Each bid is added only to its provider's sketch. Daily subtotals merge those sketches.
    """
    probabilities = {"p50_eth": 0.5, "p90_eth": 0.9, "p99_eth": 0.99}
    sketch_agg = F.kll_sketch_agg_double("bid_eth", QUANTILE_SKETCH_SIZE)
    merge_aggs = (
        F.sum("bids").alias("bids"),
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(probability)).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        opened.filter(F.col("bid").isNotNull())
        .select(
            calendar_day("block_time").alias("day"),
            address("committer"),
            wei_to_eth("bid").alias("bid_eth"),
        )
        .transform(_with_merge_group)
        .groupBy("day", "committer", "merge_group")
        .agg(F.count("*").alias("bids"), sketch_agg.alias("sketch"))
        .groupBy("day", "committer")
        .agg(*merge_aggs)
        .withColumn("committer", F.explode(F.array("committer", F.lit(SUBTOTAL))))
        .groupBy("day", "committer")
        .agg(*merge_aggs)
        .select("day", "committer", "bids", *quantiles)
    )


def find_heavy_hitter_addresses(l1_transactions: DataFrame) -> DataFrame:
    """Find senders and recipients that account for roughly 0.5% or more of L1 rows."""
    address_by_role = F.create_map(
        F.lit("sender"), "from_address", F.lit("recipient"), "to_address"
    )
    max_tracked = F.lit(MAX_TRACKED_ADDRESSES)
    sketch_agg = F.call_function(
        "approx_top_k_accumulate", F.lower("address"), max_tracked
    )
    merge_agg = F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked)
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / HEAVY_HITTER_MIN_SHARE))
    )
    return (
        l1_transactions.select(F.explode(address_by_role).alias("role", "address"))
        .filter(F.col("address").isNotNull())
        .transform(_with_merge_group)
        .groupBy("role", "merge_group")
        .agg(F.count("*").alias("rows"), sketch_agg.alias("sketch"))
        .groupBy("role")
        .agg(F.sum("rows").alias("rows"), merge_agg.alias("sketch"))
        .select("role", "rows", F.inline(top_k))
        .filter(F.col("count") >= F.col("rows") * HEAVY_HITTER_MIN_SHARE)
        .select(
            "role",
            F.col("item").alias("address"),
            F.col("count").alias("estimated_rows"),
        )
    )


def named_hash_filter(opened: DataFrame) -> DataFrame:
    """Build a Bloom filter of the L1 hashes referenced by commitments."""
    return build_filter(
        get_referenced_hashes(opened), "tx_hash", capacity=opened.count()
    )


def find_bloom_filter_matches(
    l1_transactions: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Return each L1 hash that passes ``named_hash_filter``, with its highest block number."""
    highest_block = F.max("block_number").alias("block_number")
    return aggregate_matching_keys(
        l1_transactions, "tx_hash", bloom_filter, highest_block
    )


def estimate_provider_overlaps(opened: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the bidder sets for each pair of providers.

    The self-join uses only provider sketches, never bidder or commitment rows. The pair matrix is
    partitioned into tiles, so a sketch is shuffled once per tile rather than once per pair.
    """
    provider_bidders = opened.select(address("committer"), address("bidder"))
    sketches, provider_count = materialize_with_metric(
        _build_set_sketches(provider_bidders, "committer", bidders="bidder").drop(
            "rows"
        ),
        F.count("*"),
    )
    band_count = provider_count // PROVIDERS_PER_TILE + 1

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches.select(
            F.col("committer").alias(f"committer_{suffix}"),
            F.col("bidders").alias(f"bidders_{suffix}"),
            F.pmod(F.hash("committer"), F.lit(band_count)).alias(f"band_{suffix}"),
            F.explode(F.sequence(F.lit(0), F.lit(band_count - 1))).alias(
                f"band_{other_suffix}"
            ),
        )

    intersection = F.theta_intersection("bidders_a", "bidders_b")
    union = F.theta_union("bidders_a", "bidders_b", SET_SKETCH_LOG_SIZE + 1)
    jaccard = F.theta_sketch_estimate(intersection) / F.theta_sketch_estimate(union)
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["band_a", "band_b"])
        .filter(F.col("committer_a") < F.col("committer_b"))
        .select("committer_a", "committer_b", jaccard.alias("overlap"))
    )


def _build_set_sketches(
    rows: DataFrame, key: str, **columns_by_alias: str
) -> DataFrame:
    """Group by ``key`` and compute a row count and a Theta sketch of each given column."""
    # Hash the values first because Theta sketches ignore empty strings.
    partial_aggs = (
        F.theta_sketch_agg(F.xxhash64(column), SET_SKETCH_LOG_SIZE).alias(name)
        for name, column in columns_by_alias.items()
    )
    merge_aggs = (
        F.theta_union_agg(name, SET_SKETCH_LOG_SIZE).alias(name)
        for name in columns_by_alias
    )
    return (
        _with_merge_group(rows)
        .groupBy(key, "merge_group")
        .agg(F.count("*").alias("rows"), *partial_aggs)
        .groupBy(key)
        .agg(F.sum("rows").alias("rows"), *merge_aggs)
    )


def _with_merge_group(rows: DataFrame) -> DataFrame:
    return rows.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
