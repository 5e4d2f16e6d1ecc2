"""L1 block analytics: builder market share and commitment value versus transaction fees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.hexadecimal import decode_graffiti
from pledgebook.functions.numbers import share, to_summable_wei, sum_wei
from pledgebook.functions.times import SECOND_MS, calendar_day
from pledgebook.operators.joins import as_of_join, mark_matches, skew_safe_join
from pledgebook.operators.running import exact_percentiles
from pledgebook.operators.selection import last_per_key
from pledgebook.plans.logs import get_processed_commitments, get_referenced_hashes
from pledgebook.schemas import L1_IDENTITY, L1_RECENCY, WEI
from pledgebook.session import materialize


def extract_builder_tags(l1_transactions: DataFrame) -> DataFrame:
    """Return each block's ``extra_data`` and the builder tag decoded from it."""
    blocks = l1_transactions.select(
        "block_number", "block_hash", "extra_data"
    ).distinct()
    return blocks.withColumn("builder_graffiti", decode_graffiti("extra_data"))


def compute_builder_shares(opened: DataFrame, l1_transactions: DataFrame) -> DataFrame:
    """Compute block counts and the share of preconfirmed transactions per day and builder tag."""
    builder_tag = F.coalesce(decode_graffiti("extra_data"), F.lit(""))
    is_preconf = F.col("is_preconf")
    builder_stats = materialize(
        mark_matches(
            l1_transactions, get_referenced_hashes(opened), "tx_hash", "is_preconf"
        )
        .groupBy(_inclusion_day(), builder_tag.alias("builder_graffiti"))
        .agg(
            F.count_distinct("block_hash").alias("blocks"),
            F.count_distinct(F.when(is_preconf, F.col("block_hash"))).alias(
                "preconf_blocks"
            ),
            F.count_distinct(F.when(is_preconf, F.col("tx_hash"))).alias("preconf_txs"),
        )
    )
    daily_totals = builder_stats.groupBy("day").agg(
        F.sum("preconf_txs").alias("day_total")
    )
    return skew_safe_join(builder_stats, daily_totals, "day").select(
        *builder_stats.columns, share("preconf_txs", "day_total").alias("preconf_share")
    )


def compute_block_values(
    opened: DataFrame, processed: DataFrame, l1_transactions: DataFrame
) -> DataFrame:
    """Sum the tips and honoured bids for the transactions in each L1 block.

    A transaction moved by a reorg counts only towards its latest block.
    """
    tips = (_priority_fee_per_gas().cast(WEI) * F.col("gas_used")).alias("tips_wei")
    transactions = last_per_key(
        l1_transactions.select("tx_hash", *L1_RECENCY, tips), ["tx_hash"], L1_RECENCY
    )
    honoured = get_processed_commitments(opened, processed, "txn_hash", "bid").filter(
        ~F.col("is_slash")
    )
    bid_totals = (
        get_referenced_hashes(honoured, "bid")
        .groupBy("tx_hash")
        .agg(F.count("*").alias("commitments"), sum_wei("bid").alias("bids_wei"))
    )
    return (
        transactions.join(bid_totals, "tx_hash", "left")
        .groupBy("block_number")
        .agg(
            F.count("*").alias("transactions"),
            sum_wei("tips_wei").alias("tips_wei"),
            F.zeroifnull(F.sum("commitments")).alias("commitments"),
            sum_wei("bids_wei").alias("bids_wei"),
        )
        .withColumn(
            "bid_share", share("bids_wei", F.col("bids_wei") + F.col("tips_wei"))
        )
    )


def compare_daily_tips(opened: DataFrame, l1_transactions: DataFrame) -> DataFrame:
    """Compare daily tips per gas between preconfirmed transactions and all others."""
    group_cols = ["day", "is_preconf"]
    receipts = (
        l1_transactions.dropna(subset=["effective_gas_price", "gas_used"])
        .select(
            *L1_IDENTITY,
            _inclusion_day(),
            _priority_fee_per_gas().alias("tip"),
            "gas_used",
        )
        .distinct()
    )
    tip_counts = materialize(
        mark_matches(receipts, get_referenced_hashes(opened), "tx_hash", "is_preconf")
        .groupBy(*group_cols, "tip")
        .agg(
            F.count("*").alias("payers"),
            F.sum(to_summable_wei("gas_used")).alias("gas"),
        )
    )
    medians = exact_percentiles(
        tip_counts, group_cols, "tip", {"median_tip": 50}, "transactions", "payers"
    )
    zero_tip_count = F.sum(F.when(F.col("tip") == 0, F.col("payers")).otherwise(0))
    averages = tip_counts.groupBy(*group_cols).agg(
        share(F.sum(F.col("gas") * F.col("tip")), F.sum("gas")).alias(
            "gas_weighted_tip"
        ),
        share(zero_tip_count, F.sum("payers")).alias("zero_tip_share"),
    )
    return medians.join(averages, group_cols)


def with_chain_head(commitments: DataFrame, l1_transactions: DataFrame) -> DataFrame:
    """Join each commitment to the latest L1 block as of its ``dispatch_timestamp``.

    Adds ``head_time`` (in milliseconds), ``head_block`` and that block's ``base_fee_per_gas``.
    """
    chain_heads = l1_transactions.select(
        (F.col("block_time") * SECOND_MS).alias("head_time"),
        F.col("block_number").alias("head_block"),
        "base_fee_per_gas",
    )
    return as_of_join(
        commitments,
        chain_heads,
        at="dispatch_timestamp",
        since="head_time",
        row_id="commitment_index",
    )


def _priority_fee_per_gas() -> Column:
    """Return the fee per gas paid to the builder, which excludes the burned base fee."""
    return F.col("effective_gas_price") - F.col("base_fee_per_gas")


def _inclusion_day() -> Column:
    return calendar_day(F.col("block_time") * SECOND_MS).alias("day")
