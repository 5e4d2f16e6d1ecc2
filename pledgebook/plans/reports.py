"""Reports on commitment counts, slash counts and bid values.

A report's *day* is the time a commitment was opened, rounded to the nearest UTC midnight, so it
runs from noon to noon. Only ``corrected_report_by_day`` uses calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgebook.functions.decay import DECAY_COLUMNS, decay_multiplier, decay_range
from pledgebook.functions.hexadecimal import ensure_prefix
from pledgebook.functions.numbers import share, wei_to_eth
from pledgebook.functions.times import (
    DAY_MS,
    calendar_day,
    epoch_ms,
    to_epoch_millis,
    format_iso_midnight,
    nearest_day,
)
from pledgebook.operators.joins import skew_safe_join
from pledgebook.plans.commitments import filter_view_inputs, aggregate_view_by_opened
from pledgebook.plans.logs import get_processed_commitments
from pledgebook.schemas import DATE, DOUBLE, LONG, columns
from pledgebook.session import materialize_with_metric
from pledgebook.sources import layout
from pledgebook.sources.inputs import CommitmentTables
from pledgebook.sources.keyed import KeyedTable
from pledgebook.sources.store import Store

REPORT_MEASURES = ("preconf_count", "slash_count", "total_bid", "total_decayed_bid")

SUBTOTAL = "all"


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum expression for each given column, aliased to the same name."""
    return [F.sum(name).alias(name) for name in measures]


def report_columns(label: Column) -> list[Column]:
    """Return the output columns of a report row, derived from summed ``REPORT_MEASURES``.

    The average is over all commitments, including those with a null bid.
    """
    return [
        F.col("preconf_count"),
        share("total_bid", "preconf_count").alias("average_bid"),
        F.col("total_bid"),
        F.col("total_decayed_bid"),
        F.col("slash_count"),
        label.alias("group_by_value"),
    ]


def report_day() -> Column:
    """Return the reporting ``day`` of an opened row."""
    return nearest_day("block_time").alias("day")


def daily_totals(
    tables: CommitmentTables,
    *,
    floor_decay: bool = False,
    normalize_hashes: bool = False,
) -> DataFrame:
    """Sum ``REPORT_MEASURES`` for each ``day`` that has view rows."""
    opened_totals = aggregate_view_by_opened(
        tables, floor_decay=floor_decay, normalize_hashes=normalize_hashes
    )
    return opened_totals.groupBy(report_day()).agg(*sum_measures(*REPORT_MEASURES))


def daily_totals_table(store: Store) -> KeyedTable:
    """Return the table in ``store`` for incrementally updated ``daily_totals``, keyed by day."""
    schema = columns(
        day=DATE,
        preconf_count=LONG,
        slash_count=LONG,
        total_bid=DOUBLE,
        total_decayed_bid=DOUBLE,
    )
    return KeyedTable(store.table(layout.DAILY_TOTALS), ["day"], schema)


def daily_totals_from_view(view: DataFrame) -> DataFrame:
    """Compute ``daily_totals`` from a pre-joined view, such as a stored copy."""
    return view.groupBy(nearest_day(to_epoch_millis("date")).alias("day")).agg(
        F.count("*").alias("preconf_count"),
        F.count_if("isSlash").alias("slash_count"),
        F.coalesce(F.sum("bid_eth"), F.lit(0.0)).alias("total_bid"),
        F.coalesce(F.sum("decayed_bid_eth"), F.lit(0.0)).alias("total_decayed_bid"),
    )


def format_daily_report(totals: DataFrame) -> DataFrame:
    """Format daily totals as report rows, earliest day first."""
    return totals.orderBy("day").select(*report_columns(format_iso_midnight("day")))


def merge_reports(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two reports by summing their measures per group and recomputing the average."""
    totals = (
        left.unionByName(right)
        .groupBy("group_by_value")
        .agg(*sum_measures(*REPORT_MEASURES))
    )
    return totals.select(*report_columns(F.col("group_by_value")))


def report_by_day(
    tables: CommitmentTables,
    *,
    floor_decay: bool = False,
    normalize_hashes: bool = False,
) -> DataFrame:
    """Build the daily report with the view's options. Use ``filter_view_inputs`` to filter it."""
    return format_daily_report(
        daily_totals(tables, floor_decay=floor_decay, normalize_hashes=normalize_hashes)
    )


def report_by_bidder(tables: CommitmentTables) -> DataFrame:
    """Aggregate the report's measures by bidder, without normalizing addresses."""
    totals = (
        aggregate_view_by_opened(tables)
        .groupBy("bidder")
        .agg(*sum_measures(*REPORT_MEASURES))
    )
    return totals.select(*report_columns(F.col("bidder")))


def reports_for_requests(tables: CommitmentTables, requests: DataFrame) -> DataFrame:
    """Build the daily report for every saved request in one pass over the view.

    The view is pre-aggregated into groups that no request's filters split, at three grains: per
    bidder and provider, per provider, and overall. Each request then joins to the coarsest grain
    that can answer it, so no request is joined to individual commitments.
    """
    has_bidder_filter = _is_non_empty("bidders")
    has_provider_filter = _is_non_empty("providers")
    requested_at_ms = F.ceil(to_epoch_millis("requested_at")).cast("long")
    requests = requests.withColumn(
        "cutoff",
        F.when(
            F.col("past_days") != 0,
            requested_at_ms - F.col("past_days").cast("long") * DAY_MS,
        ),
    )
    scopes = (
        F.when(has_bidder_filter, F.transform("bidders", _bidder_scope))
        .when(has_provider_filter, F.transform("providers", _provider_scope))
        .otherwise(F.array(F.lit(SUBTOTAL)))
    )
    lookups = requests.select(
        "request_id",
        "providers",
        "cutoff",
        F.explode(F.array_distinct(scopes)).alias("scope"),
    )
    return (
        skew_safe_join(
            _report_cells(tables, requests.select("cutoff")), lookups, "scope"
        )
        .filter(
            ~has_provider_filter | F.array_contains("providers", F.col("committer"))
        )
        .filter(F.col("cutoff").isNull() | (F.col("block_time") >= F.col("cutoff")))
        .groupBy("request_id", "day")
        .agg(*sum_measures(*REPORT_MEASURES))
        .select("request_id", *report_columns(format_iso_midnight("day")))
    )


def corrected_report_by_day(tables: CommitmentTables) -> DataFrame:
    """Build the daily report with the view's data quality issues corrected.

    Commitments are deduplicated to their latest logs and grouped by calendar day. Hashes logged
    with ``0x`` match their transaction, and a bid that decayed fully or had no decay window is
    valued at 0.
    """
    commitments = (
        get_processed_commitments(
            tables.opened,
            tables.processed,
            "block_time",
            "bid",
            "txn_hash",
            *DECAY_COLUMNS,
        )
        .join(tables.unopened.select("commitment_index").distinct(), "commitment_index")
        .withColumn("tx_hash", ensure_prefix("txn_hash"))
    )
    l1_tx_hashes = tables.l1_transactions.select("tx_hash").distinct()
    bid_eth = F.coalesce(wei_to_eth("bid"), F.lit(0.0))
    multiplier = F.when(decay_range() != 0, decay_multiplier(floored=True)).otherwise(
        0.0
    )
    return (
        skew_safe_join(commitments, l1_tx_hashes, "tx_hash")
        .groupBy(calendar_day("block_time").alias("day"))
        .agg(
            F.count("*").alias("preconf_count"),
            F.count_if("is_slash").alias("slash_count"),
            F.sum(bid_eth).alias("total_bid"),
            F.sum(bid_eth * multiplier).alias("total_decayed_bid"),
        )
        .withColumn("average_bid", share("total_bid", "preconf_count"))
    )


def rank_providers(
    tables: CommitmentTables, as_of: datetime, lookback_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Rank providers by view row count since each of ``lookback_days`` days before ``as_of``."""
    recent_tables = filter_view_inputs(
        tables, past_days=max(lookback_days), as_of=as_of
    )
    cutoff = epoch_ms(as_of) - F.col("past_days").cast("long") * DAY_MS
    return (
        aggregate_view_by_opened(recent_tables, by_provider=True)
        .withColumn("past_days", F.explode(F.lit(list(lookback_days))))
        .filter(F.col("block_time") >= cutoff)
        .groupBy("past_days", "committer")
        .agg(
            F.sum("preconf_count").alias("preconf_count"),
            F.count_distinct("bidder").alias("bidders"),
            share(F.sum("slash_count"), F.sum("preconf_count")).alias("slash_rate"),
            F.sum("total_bid").alias("total_bid"),
        )
        .withColumn(
            "place",
            F.rank().over(
                Window.partitionBy("past_days").orderBy(F.desc("preconf_count"))
            ),
        )
    )


def build_totals_cube(tables: CommitmentTables) -> DataFrame:
    """Build a cube of counts and exact bid totals over day, provider and bidder.

    A rolled-up dimension has the value ``all``. Rows are pre-aggregated at the finest grain, so
    the cube's eightfold expansion applies to those aggregates rather than to the commitments.
    """
    dimensions = ("day", "committer", "bidder")
    measures = ("preconf_count", "slash_count", "total_bid_wei")
    return (
        aggregate_view_by_opened(tables, by_provider=True)
        .groupBy(report_day(), "committer", "bidder")
        .agg(*sum_measures(*measures))
        .cube(*dimensions)
        .agg(
            *sum_measures(*measures),
            *(F.grouping(name).alias(f"over_{name}") for name in dimensions),
        )
        .select(
            *(
                F.when(F.col(f"over_{name}") == 1, SUBTOTAL)
                .otherwise(F.col(name).cast("string"))
                .alias(name)
                for name in dimensions
            ),
            *measures,
        )
    )


def rolling_slash_rates(tables: CommitmentTables) -> DataFrame:
    """Compute each provider's daily counts and seven-day slash rate, up to the view's last day."""
    count_columns = ("preconf_count", "slash_count")
    active_days, last_day = materialize_with_metric(
        aggregate_view_by_opened(tables, by_provider=True)
        .groupBy("committer", nearest_day("block_time").alias("active_day"))
        .agg(*sum_measures(*count_columns)),
        F.max(F.unix_date("active_day")),
    )
    # Each window partition holds at most one row per day. Date gaps are filled by expanding each
    # active day over the inactive days that follow it.
    provider_window = Window.partitionBy("committer")
    gap_end = F.coalesce(
        F.date_sub(F.lead("active_day").over(provider_window.orderBy("active_day")), 1),
        F.date_from_unix_date(F.lit(last_day).cast("int")),
    )
    is_active = F.col("day") == F.col("active_day")
    rolling_window = provider_window.orderBy("day").rowsBetween(-6, Window.currentRow)
    return (
        active_days.withColumn("quiet_until", gap_end)
        .withColumn("day", F.explode(F.sequence("active_day", "quiet_until")))
        .select(
            "committer",
            "day",
            *(
                F.when(is_active, F.col(name)).otherwise(0).alias(name)
                for name in count_columns
            ),
        )
        .withColumn("preconf_count_7d", F.sum("preconf_count").over(rolling_window))
        .withColumn(
            "slash_rate_7d",
            share(F.sum("slash_count").over(rolling_window), "preconf_count_7d"),
        )
    )


def _report_cells(tables: CommitmentTables, cutoffs: DataFrame) -> DataFrame:
    """Sum ``REPORT_MEASURES`` by ``scope`` and interval, splitting each day at the ``cutoffs``.

    All commitments in an interval are on the same side of every cutoff, so any one ``block_time``
    in a group can be used to filter the whole group.
    """
    # Saved requests are configuration, which does not grow with the chain.
    cutoffs_by_day = cutoffs.groupBy(nearest_day("cutoff").alias("day")).agg(
        F.collect_set("cutoff").alias("cutoffs")
    )
    interval_start = F.array_max(
        F.filter("cutoffs", lambda cutoff: cutoff <= F.col("block_time"))
    )
    aggregates = [
        *sum_measures(*REPORT_MEASURES),
        F.max("block_time").alias("block_time"),
    ]
    opened_totals = aggregate_view_by_opened(tables, by_provider=True).select(
        "*", report_day()
    )
    grains = F.array(
        F.struct(_bidder_scope(F.col("bidder")).alias("scope"), "committer"),
        F.struct(_provider_scope(F.col("committer")).alias("scope"), "committer"),
        F.struct(F.lit(SUBTOTAL).alias("scope"), F.lit(SUBTOTAL).alias("committer")),
    )
    return (
        skew_safe_join(opened_totals, cutoffs_by_day, "day", "left")
        .groupBy("day", interval_start.alias("stretch"), "committer", "bidder")
        .agg(*aggregates)
        .select("day", "stretch", "block_time", *REPORT_MEASURES, F.inline(grains))
        .groupBy("day", "stretch", "scope", "committer")
        .agg(*aggregates)
    )


def _is_non_empty(array_column: str) -> Column:
    return F.coalesce(F.array_size(array_column), F.lit(0)) > 0


def _bidder_scope(address: Column) -> Column:
    return F.concat(F.lit("bidder:"), address)


def _provider_scope(address: Column) -> Column:
    return F.concat(F.lit("provider:"), address)
