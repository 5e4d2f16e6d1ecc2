"""Bidder analytics: daily rankings, cohort retention and running spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgebook.functions.hexadecimal import address
from pledgebook.functions.numbers import share, to_summable_wei, sum_wei
from pledgebook.functions.times import DAY_MS, calendar_day, week_start
from pledgebook.operators.running import with_running_aggregates, running_max, total
from pledgebook.operators.selection import top_per_key, union_all
from pledgebook.plans.logs import get_latest_logs
from pledgebook.schemas import LOG_IDENTITY


def rank_daily_top_bidders(opened: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` bidders by total bid, with their share of the daily total."""
    daily_spend = (
        get_latest_logs(opened, "block_time", "bidder", "bid")
        .groupBy(calendar_day("block_time").alias("day"), address("bidder"))
        .agg(F.count("*").alias("commitments"), sum_wei("bid").alias("total_bid_wei"))
    )
    daily_totals = daily_spend.groupBy("day").agg(
        F.sum("total_bid_wei").alias("day_total")
    )
    top_bidders = top_per_key(
        daily_spend, ["day"], [F.desc("total_bid_wei"), "bidder"], top_n, "place"
    )
    return top_bidders.join(daily_totals, "day").select(
        "day",
        "place",
        "bidder",
        "commitments",
        "total_bid_wei",
        share("total_bid_wei", "day_total").alias("share"),
    )


def compute_weekly_cohort_retention(opened: DataFrame) -> DataFrame:
    """Compute weekly bidder retention, with cohorts defined by first active week."""
    # Both windows have small partitions, with one row per week.
    return (
        opened.select(address("bidder"), week_start("block_time").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("bidder")))
        .withColumn("weeks_later", (F.date_diff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "weeks_later")
        .agg(F.count("*").alias("active_bidders"))
        .withColumn(
            "cohort_size",
            F.max("active_bidders").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", share("active_bidders", "cohort_size"))
    )


def compute_running_spend(opened: DataFrame) -> DataFrame:
    """Return each commitment's bidder running total, 24-hour total and time since the prior bid."""
    commitments = get_latest_logs(
        opened, "bidder", "bid", "block_time", *LOG_IDENTITY
    ).withColumns({"bidder": address("bidder"), "bid": to_summable_wei("bid")})
    running_totals = with_running_aggregates(
        commitments,
        ["bidder"],
        LOG_IDENTITY,
        sequence_number=total(F.lit(1)),
        running_bid_wei=total("bid"),
        previous=running_max(
            F.struct(*LOG_IDENTITY, "block_time"), include_current=False
        ),
    ).withColumn("gap_ms", F.col("block_time") - F.col("previous.block_time"))

    # Compute the rolling sum as a running sum of deltas: add each bid, then subtract it a day later.
    # Deltas have a null commitment_index, so they sort before commitments with the same timestamp.
    entry_delta = F.struct(
        F.col("block_time").alias("time"), F.col("bid").alias("change")
    )
    expiry_time = F.col("block_time") + DAY_MS
    expiry_delta = F.struct(expiry_time.alias("time"), (-F.col("bid")).alias("change"))
    deltas = (
        running_totals.select("bidder", F.inline(F.array(entry_delta, expiry_delta)))
        .groupBy("bidder", F.col("time").alias("block_time"))
        .agg(F.sum("change").alias("change"))
    )
    output_cols = ["commitment_index", "bidder", "sequence_number", "running_bid_wei"]
    timeline = union_all(
        [running_totals.select(*output_cols, "gap_ms", "block_time"), deltas]
    )
    order_cols = ["block_time", "commitment_index"]
    return (
        with_running_aggregates(
            timeline, ["bidder"], order_cols, bid_24h_wei=total("change")
        )
        .filter(F.col("change").isNull())
        .select(*output_cols, "bid_24h_wei", "gap_ms")
    )
