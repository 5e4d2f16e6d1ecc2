"""Provider analytics: market concentration, latency, reliability and exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgebook.functions.decay import DECAY_COLUMNS, decay_range, dispatch_range
from pledgebook.functions.hexadecimal import address, with_prefix
from pledgebook.functions.numbers import share, to_summable_wei, sum_wei
from pledgebook.functions.times import calendar_day
from pledgebook.operators.joins import mark_matches, skew_safe_join
from pledgebook.operators.running import (
    with_running_aggregates,
    exact_percentiles,
    total,
)
from pledgebook.operators.selection import union_all
from pledgebook.plans.logs import (
    get_earliest_logs,
    get_processed_commitments,
    get_latest_logs,
)
from pledgebook.schemas import LOG_IDENTITY, WEI
from pledgebook.sources.inputs import CommitmentTables


def compute_daily_concentration(unopened: DataFrame) -> DataFrame:
    """Compute daily market concentration from each provider's share of commitments.

    ``concentration`` is the Herfindahl index. ``majority_providers`` is the minimum number of
    providers whose combined share exceeds 50%.
    """
    # Each window partition contains only one row per provider.
    day_window = Window.partitionBy("day")
    preceding_window = day_window.orderBy(F.desc("held"), "committer").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_majority_provider = F.col("held_by_bigger") * 2 <= F.col("all_held")
    return (
        get_latest_logs(unopened, "block_time", "committer")
        .groupBy(calendar_day("block_time").alias("day"), address("committer"))
        .agg(F.count("*").alias("held"))
        .withColumn("all_held", F.sum("held").over(day_window))
        .withColumn(
            "held_by_bigger", F.zeroifnull(F.sum("held").over(preceding_window))
        )
        .withColumn("share", share("held", "all_held"))
        .groupBy("day")
        .agg(
            F.sum("held").alias("commitments"),
            F.count("*").alias("providers"),
            F.min_by("committer", "held_by_bigger").alias("top_committer"),
            F.max("share").alias("top_share"),
            F.sum(F.col("share") * F.col("share")).alias("concentration"),
            F.count_if(is_majority_provider).alias("majority_providers"),
        )
    )


def compute_stage_funnel(tables: CommitmentTables) -> DataFrame:
    """Count each provider's commitments by funnel stage: opened, processed and included on L1."""
    referenced_hashes = tables.opened.select(
        "commitment_index", with_prefix("txn_hash").alias("tx_hash")
    )
    log_struct = F.struct(*LOG_IDENTITY, "committer")
    stage_logs = [
        tables.unopened.select("commitment_index", log_struct.alias("log")),
        mark_matches(
            referenced_hashes, tables.l1_transactions, "tx_hash", "has_landed"
        ),
        tables.processed.select("commitment_index", F.lit(True).alias("verdict")),
    ]
    is_opened = F.col("has_landed").isNotNull()
    is_processed = F.col("verdict").isNotNull()
    return (
        union_all(stage_logs)
        .groupBy("commitment_index")
        .agg(*(F.max(name).alias(name) for name in ("log", "has_landed", "verdict")))
        .groupBy(
            F.coalesce(F.lower("log.committer"), F.lit("unknown")).alias("committer")
        )
        .agg(
            F.count("*").alias("commitments"),
            F.count_if(is_opened).alias("opened_count"),
            F.count_if(is_opened & is_processed).alias("processed_count"),
            F.count_if(F.col("has_landed") & is_processed).alias("landed_count"),
            F.count_if(~is_opened & is_processed).alias("orphan_verdicts"),
        )
    )


def compute_stage_latencies(
    unopened: DataFrame, opened: DataFrame, processed: DataFrame
) -> DataFrame:
    """Compute exact percentiles of commitment opening and processing latency per provider.

    Each stage's timestamp comes from its earliest log.
    """

    def get_stage_times(logs: DataFrame, time_column: str, *columns: str) -> DataFrame:
        return get_earliest_logs(logs, "block_time", *columns).withColumnRenamed(
            "block_time", time_column
        )

    def build_stage_struct(name: str, start: str, end: str) -> Column:
        return F.struct(
            F.lit(name).alias("stage"), (F.col(end) - F.col(start)).alias("duration")
        )

    stages = F.array(
        build_stage_struct("open", "stored_at", "opened_at"),
        build_stage_struct("process", "opened_at", "judged_at"),
    )
    durations = (
        get_stage_times(unopened, "stored_at", "committer")
        .join(get_stage_times(opened, "opened_at"), "commitment_index")
        .join(get_stage_times(processed, "judged_at"), "commitment_index", "left")
        .select(address("committer"), F.inline(stages))
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    return exact_percentiles(
        durations, ["committer", "stage"], "duration", percentiles, "commitments"
    )


def compute_daily_earnings(opened: DataFrame, processed: DataFrame) -> DataFrame:
    """Compute earned, decayed and forfeited bid totals per day and provider, in exact wei.

    A slashed commitment's bid is ``forfeited``. Other bids are split into ``lost_to_decay`` and
    ``earned``. The provider earns the full bid at or before the start of the decay window, and
    nothing at or after its end.
    """
    bid = F.coalesce("bid", F.lit(0))
    decay_window_ms = decay_range().cast("decimal(17,0)")
    scaled_bid = bid * dispatch_range().cast("decimal(17,0)")
    decayed_bid = (
        F.when(dispatch_range() <= 0, 0)
        .when(dispatch_range() >= decay_range(), bid)
        .otherwise(
            ((scaled_bid - scaled_bid % decay_window_ms) / decay_window_ms).cast(WEI)
        )
    )
    not_slashed = ~F.col("is_slash")
    return (
        get_processed_commitments(
            opened, processed, "block_time", "committer", "bid", *DECAY_COLUMNS
        )
        .groupBy(calendar_day("block_time").alias("day"), address("committer"))
        .agg(
            F.count("*").alias("commitments"),
            sum_wei(F.when(not_slashed, decayed_bid)).alias("earned_wei"),
            sum_wei(F.when(not_slashed, bid - decayed_bid)).alias("lost_to_decay_wei"),
            sum_wei(F.when(~not_slashed, bid)).alias("forfeited_wei"),
        )
    )


def summarize_block_wins(opened: DataFrame, new_l1_blocks: DataFrame) -> DataFrame:
    """Aggregate commitments by provider and block outcome: ``won``, ``lost`` or ``unrecorded``."""
    block_logs = new_l1_blocks.withColumnRenamed("l1_block_number", "target_block")
    winners = get_latest_logs(block_logs, "winner", key="target_block")
    commitments = get_latest_logs(opened, "committer", "target_block", "bid")
    outcome = (
        F.when(F.col("winner").isNull(), "unrecorded")
        .when(F.lower("winner") == F.col("committer"), "won")
        .otherwise("lost")
    )
    block_totals = commitments.groupBy(address("committer"), "target_block").agg(
        F.count("*").alias("commitments"), sum_wei("bid").alias("total_bid_wei")
    )
    return (
        skew_safe_join(block_totals, winners, "target_block", "left")
        .groupBy("committer", outcome.alias("outcome"))
        .agg(
            F.sum("commitments").alias("commitments"),
            F.count("*").alias("blocks"),
            F.sum("total_bid_wei").alias("total_bid_wei"),
        )
    )


def compute_peak_exposure(opened: DataFrame, processed: DataFrame) -> DataFrame:
    """Compute each provider's peak outstanding bid value and commitment count.

    A commitment is outstanding from its earliest opened log until its earliest processed log.
    Emitting a positive delta at the start and a negative delta at the end lets a running sum
    total the overlapping intervals.
    """
    processed_times = get_earliest_logs(processed, "block_time").withColumnRenamed(
        "block_time", "judged_at"
    )
    boundary_events = F.array(
        F.struct(F.col("block_time").alias("time"), F.lit(1).alias("sign")),
        F.struct(F.col("judged_at").alias("time"), F.lit(-1).alias("sign")),
    )
    deltas = (
        get_earliest_logs(opened, "committer", "bid", "block_time")
        .join(processed_times, "commitment_index")
        .filter(F.col("judged_at") > F.col("block_time"))
        .select("committer", "bid", F.inline(boundary_events))
        .groupBy(address("committer"), "time")
        .agg(
            F.sum(to_summable_wei("bid") * F.col("sign")).alias("bid_change"),
            F.sum("sign").alias("count_change"),
            (F.max("sign") > 0).alias("is_opening"),
        )
    )
    running_totals = {"bids": total("bid_change"), "open": total("count_change")}
    return (
        with_running_aggregates(deltas, ["committer"], ["time"], **running_totals)
        .filter("is_opening")
        .groupBy("committer")
        .agg(
            F.max("bids").alias("peak_bid_wei"),
            F.max_by("time", F.struct("bids", -F.col("time"))).alias("peak_time"),
            F.max("open").alias("peak_commitments"),
        )
    )
