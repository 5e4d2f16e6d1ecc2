"""Collateral analytics: bidder deposits and provider stakes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.hexadecimal import address
from pledgebook.functions.numbers import to_summable_wei, sum_wei
from pledgebook.ingest.feed import unique_events
from pledgebook.operators.running import with_running_aggregates, running_max, total
from pledgebook.operators.selection import union_all
from pledgebook.plans.logs import get_earliest_logs, get_latest_logs
from pledgebook.schemas import (
    DEPOSIT_EVENT,
    DOUBLE,
    LOG_IDENTITY,
    STAKE_EVENT,
    TEXT,
    WEI,
    columns,
)
from pledgebook.session import materialize


def compute_deposit_coverage(
    feed: DataFrame, opened: DataFrame, processed: DataFrame
) -> DataFrame:
    """Compute each bidder's total deposits, outstanding bids and shortfall at every change.

    A bid is outstanding from its commitment's first opened log until its first processed log, if
    any. Nothing is ever deducted from deposits.
    """
    deposits = (
        unique_events(feed, DEPOSIT_EVENT, columns(account=TEXT, amount=WEI))
        .dropna(subset=["account", "amount"])
        .select(F.lower("account").alias("bidder"), "block_time", "amount")
    )
    verdicts = get_earliest_logs(processed, "block_time").withColumnRenamed(
        "block_time", "judged_at"
    )
    delta_structs = (
        F.struct(F.col(time_col).alias("block_time"), delta.alias("change"))
        for time_col, delta in (
            ("block_time", F.col("bid")),
            ("judged_at", -F.col("bid")),
        )
    )
    bid_deltas = (
        get_earliest_logs(opened, "bidder", "bid", "block_time")
        .join(verdicts, "commitment_index", "left")
        .filter(
            F.col("judged_at").isNull() | (F.col("judged_at") > F.col("block_time"))
        )
        .select(address("bidder"), F.inline(F.array(*delta_structs)))
        .dropna(subset="block_time")
    )
    net_deltas = (
        union_all([deposits, bid_deltas])
        .groupBy("bidder", "block_time")
        .agg(sum_wei("amount").alias("amount"), sum_wei("change").alias("change"))
    )
    balances = {"deposited_wei": total("amount"), "outstanding_wei": total("change")}
    shortfall = F.greatest("outstanding_wei", "deposited_wei") - F.col("deposited_wei")
    return with_running_aggregates(
        net_deltas, ["bidder"], ["block_time"], **balances
    ).select("bidder", "block_time", *balances, shortfall.alias("shortfall_wei"))


def build_stake_periods(
    feed: DataFrame, opened: DataFrame, processed: DataFrame
) -> DataFrame:
    """Return one row per provider stake change, with commitment totals up to the next change.

    Stake changes and commitments are sorted into one timeline per provider, and the latest change
    is forward-filled. A high-volume provider's timeline is split across as many tasks as needed.
    """
    stake_schema = columns(provider=TEXT, share=DOUBLE, terms=columns(tier=TEXT))
    stake_changes = materialize(
        unique_events(feed, STAKE_EVENT, stake_schema)
        .dropna(subset=["provider", "share"])
        .select(*LOG_IDENTITY, address("provider"), "share", "terms.tier", "block_time")
    )
    commitments = (
        get_latest_logs(opened, "committer", "bid", *LOG_IDENTITY)
        .join(get_latest_logs(processed, "is_slash"), "commitment_index", "left")
        .select(
            F.lower("committer").alias("provider"), *LOG_IDENTITY, "bid", "is_slash"
        )
    )
    period_starts = stake_changes.select(
        "provider", *LOG_IDENTITY, F.struct(*LOG_IDENTITY).alias("change")
    )
    is_commitment = F.col("change").isNull()
    timeline = union_all([period_starts, commitments])
    period_totals = (
        with_running_aggregates(
            timeline,
            ["provider"],
            [*LOG_IDENTITY, is_commitment],
            period=running_max("change"),
        )
        .filter(is_commitment)
        .groupBy("period.block_number", "period.log_index")
        .agg(
            F.count("*").alias("commitments"),
            F.count_if("is_slash").alias("slashed"),
            sum_wei("bid").alias("total_bid_wei"),
        )
    )
    reverse_order = [F.bitwise_not(name) for name in LOG_IDENTITY]
    next_change = running_max(
        F.struct(*reverse_order, "block_time"), include_current=False
    )
    return (
        with_running_aggregates(
            stake_changes, ["provider"], reverse_order, following=next_change
        )
        .join(period_totals, list(LOG_IDENTITY), "left")
        .select(
            *stake_changes.columns[:-1],
            F.col("block_time").alias("valid_from"),
            F.col("following.block_time").alias("valid_to"),
            F.zeroifnull("commitments").alias("commitments"),
            F.zeroifnull("slashed").alias("slashed"),
            to_summable_wei("total_bid_wei").alias("total_bid_wei"),
        )
    )
