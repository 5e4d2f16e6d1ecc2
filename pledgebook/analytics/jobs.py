"""Market analytics jobs that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.analytics import (
    bidders,
    bids,
    blocks,
    collateral,
    inclusion,
    networks,
    providers,
    sketches,
    wash,
)
from pledgebook.plans.logs import get_latest_logs
from pledgebook.sources import layout
from pledgebook.sources.inputs import read_commitment_tables, read_input, read_inputs
from pledgebook.sources.store import Store


def bid_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each opened bid in ETH before and after decay, with and without a zero floor."""
    return bids.compute_decayed_bids(read_input(spark, data_dir, "opened"))


def decay_slash_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the commitment count, total bid and slash rate per decay multiplier band."""
    return bids.compute_slash_rate_by_decay(
        *read_inputs(spark, data_dir, "opened", "processed")
    )


def competing_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first provider to commit, and its lead time, for each multi-provider bid."""
    return bids.rank_competing_providers(read_input(spark, data_dir, "opened"))


def rebid_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions rebid for consecutive target blocks, with their first and last bids."""
    return bids.find_rebid_chains(read_input(spark, data_dir, "opened"))


def bid_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bids far above the bidder's median, such as mistyped amounts."""
    return bids.find_bid_outliers(read_input(spark, data_dir, "opened"))


def top_bidders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten bidders by total bid, with their share of the daily total."""
    return bidders.rank_daily_top_bidders(read_input(spark, data_dir, "opened"))


def bidder_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bidder retention by weekly cohort."""
    return bidders.compute_weekly_cohort_retention(
        read_input(spark, data_dir, "opened")
    )


def bidder_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commitment with its bidder's running total and rolling 24-hour total."""
    return bidders.compute_running_spend(read_input(spark, data_dir, "opened"))


def provider_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily concentration of commitments among providers."""
    return providers.compute_daily_concentration(
        read_input(spark, data_dir, "unopened")
    )


def provider_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's drop-off at every stage leading to the commitments view."""
    return providers.compute_stage_funnel(read_commitment_tables(spark, data_dir))


def lifecycle_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per provider for opening and processing commitments."""
    logs = read_inputs(spark, data_dir, "unopened", "opened", "processed")
    return providers.compute_stage_latencies(*logs)


def provider_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's daily earnings and losses from decay and slashing."""
    return providers.compute_daily_earnings(
        *read_inputs(spark, data_dir, "opened", "processed")
    )


def block_winner_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each provider built the target block it committed to."""
    return providers.summarize_block_wins(
        *read_inputs(spark, data_dir, "opened", "new_l1_blocks")
    )


def provider_peak_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak value of each provider's outstanding commitments."""
    return providers.compute_peak_exposure(
        *read_inputs(spark, data_dir, "opened", "processed")
    )


def bidder_deposit_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the shortfall between each bidder's deposits and outstanding bids over time."""
    inputs = read_inputs(spark, data_dir, "event_feed", "opened", "processed")
    return collateral.compute_deposit_coverage(*inputs)


def provider_stake_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each provider's stake history, with commitment and slash counts per period."""
    inputs = read_inputs(spark, data_dir, "event_feed", "opened", "processed")
    return collateral.build_stake_periods(*inputs)


def inclusion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between target and inclusion blocks per provider."""
    return inclusion.compute_inclusion_delays(
        *read_inputs(spark, data_dir, "opened", "l1_transactions")
    )


def slash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slashing verdicts that disagree with the L1 chain."""
    inputs = read_inputs(spark, data_dir, "opened", "processed", "l1_transactions")
    return inclusion.find_incorrect_verdicts(*inputs)


def reorged_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commitments affected by a reorg and classify its effect on target block inclusion."""
    return inclusion.find_reorged_commitments(
        *read_inputs(spark, data_dir, "opened", "l1_transactions")
    )


def bundle_inclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each transaction in a bundle commitment for inclusion in the target block."""
    return inclusion.compute_bundle_outcomes(
        *read_inputs(spark, data_dir, "opened", "l1_transactions")
    )


def builder_graffiti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the builder tag of each L1 block as text."""
    return blocks.extract_builder_tags(read_input(spark, data_dir, "l1_transactions"))


def builder_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each builder's daily block count and share of preconfirmed transactions."""
    return blocks.compute_builder_shares(
        *read_inputs(spark, data_dir, "opened", "l1_transactions")
    )


def l1_block_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare honoured bids with transaction tips for each L1 block."""
    inputs = read_inputs(spark, data_dir, "opened", "processed", "l1_transactions")
    return blocks.compute_block_values(*inputs)


def preconf_fee_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily L1 tips between preconfirmed transactions and all others."""
    return blocks.compare_daily_tips(
        *read_inputs(spark, data_dir, "opened", "l1_transactions")
    )


def base_fee_at_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest L1 block and its base fee as of each commitment's dispatch time."""
    opened, l1_transactions = read_inputs(spark, data_dir, "opened", "l1_transactions")
    commitments = get_latest_logs(opened, "dispatch_timestamp", "target_block")
    return blocks.with_chain_head(commitments, l1_transactions).select(
        "commitment_index",
        "head_block",
        "base_fee_per_gas",
        (F.col("dispatch_timestamp") - F.col("head_time")).alias("age_ms"),
        (F.col("target_block") - F.col("head_block")).alias("blocks_ahead"),
    )


def bidder_wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bidders and L1 senders that likely belong to the same operator."""
    return networks.cluster_wallets(
        *read_inputs(spark, data_dir, "opened", "l1_transactions")
    )


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each L1 address in the transaction graph and flag bidders."""
    return networks.rank_addresses(
        *read_inputs(spark, data_dir, "opened", "l1_transactions")
    )


def slashed_bidder_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find L1 addresses reachable from bidders of slashed commitments, with minimum hop counts."""
    inputs = read_inputs(spark, data_dir, "opened", "processed", "l1_transactions")
    return networks.find_reachable_from_slashed_bidders(*inputs)


def wash_bidding_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bidder-provider pairs suspected of wash bidding to inflate volume."""
    return wash.score_bidder_provider_pairs(read_commitment_tables(spark, data_dir))


def approx_active_bidders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store daily activity sketches and use them to estimate daily and weekly active bidders."""
    table = Store.for_job(spark, "sketches", store_dir).table(layout.ACTIVITY_SKETCHES)
    table.replace(
        sketches.build_daily_activity_sketches(read_input(spark, data_dir, "opened"))
    )
    return sketches.active_bidders(table.read())


def approx_bid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bid percentiles per provider and day for price guidance."""
    return sketches.estimate_bid_quantiles(read_input(spark, data_dir, "opened"))


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among L1 senders and recipients, with estimated counts."""
    return sketches.find_heavy_hitter_addresses(
        read_input(spark, data_dir, "l1_transactions")
    )


def approx_named_tx_filter(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store a Bloom filter of referenced hashes and match L1 transactions using only the filter."""
    opened, l1_transactions = read_inputs(spark, data_dir, "opened", "l1_transactions")
    table = Store.for_job(spark, "filter", store_dir).table(layout.NAMED_HASH_FILTER)
    table.replace(sketches.named_hash_filter(opened))
    return sketches.find_bloom_filter_matches(l1_transactions, table.read())


def approx_provider_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bidder overlap for each pair of providers."""
    return sketches.estimate_provider_overlaps(read_input(spark, data_dir, "opened"))
