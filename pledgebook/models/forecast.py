"""Forecast each provider's daily commitment count for the next week.

A provider's level is its daily mean over the last two weeks. Per-provider counts are too noisy to
estimate weekly seasonality, so it is estimated from market-wide totals and applied only if it
improves the providers' forecasts in a backtest on the previous week.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.hexadecimal import address
from pledgebook.functions.times import calendar_day
from pledgebook.plans.logs import get_latest_logs
from pledgebook.session import materialize

HORIZON_DAYS = 7
LEVEL_DAYS = 14
PATTERN_DAYS = 28

# Number of average-volume pseudo-observations used to shrink each weekday factor towards 1.
PRIOR_DAYS = 2


def forecast_week(opened_df: DataFrame, start_date: date) -> DataFrame:
    """Return a week of ``forecast`` and ``actual`` from ``start_date``, per previously seen provider."""
    counts_df = materialize(
        get_latest_logs(opened_df, "committer", "block_time")
        .groupBy(address("committer"), calendar_day("block_time").alias("day"))
        .agg(F.count("*").alias("actual"))
    )
    age_days = F.date_diff(F.lit(start_date), "day")
    in_lookback = age_days.between(1, PATTERN_DAYS + HORIZON_DAYS)
    market_totals = dict(
        counts_df.filter(in_lookback).groupBy("day").agg(F.sum("actual")).collect()
    )
    if _seasonality_improves_forecast(
        counts_df, market_totals, start_date - timedelta(HORIZON_DAYS)
    ):
        return _compute_forecasts(counts_df, market_totals, start_date).drop("level")
    return _compute_forecasts(counts_df, {}, start_date).drop("level")


def _seasonality_improves_forecast(
    counts_df: DataFrame, market_totals: Mapping[date, int], start_date: date
) -> bool:
    reduces_error = F.expr("sum(abs(actual - forecast)) < sum(abs(actual - level))")
    return bool(
        _compute_forecasts(counts_df, market_totals, start_date)
        .agg(reduces_error)
        .first()[0]
    )


def _compute_forecasts(
    counts_df: DataFrame, market_totals: Mapping[date, int], start_date: date
) -> DataFrame:
    """Forecast the week from ``start_date`` using earlier provider counts and market totals."""
    age_days = F.date_diff(F.lit(start_date), "day")
    daily_factors = F.array(
        *(
            F.struct(F.lit(day).alias("day"), F.lit(factor).alias("factor"))
            for day, factor in _weekday_factors(market_totals, start_date).items()
        )
    )
    recent_total = F.sum(F.when(age_days <= LEVEL_DAYS, F.col("actual")).otherwise(0))
    return (
        counts_df.filter(age_days > 0)
        .groupBy("committer")
        .agg((recent_total / LEVEL_DAYS).alias("level"))
        .select("*", F.inline(daily_factors))
        .join(counts_df, ["committer", "day"], "left")
        .select(
            "committer",
            "day",
            F.zeroifnull("actual").alias("actual"),
            (F.col("level") * F.col("factor")).alias("forecast"),
            "level",
        )
    )


def _weekday_factors(
    market_totals: Mapping[date, int], start_date: date
) -> dict[date, float]:
    """Estimate each forecast day's weekday factor from the ``PATTERN_DAYS`` before ``start_date``."""
    # Days with no commitments are outages and are excluded, as they carry no seasonal signal.
    volumes = {
        day: n
        for day, n in market_totals.items()
        if 0 < (start_date - day).days <= PATTERN_DAYS
    }
    mean_volume = fmean(volumes.values()) if volumes else 1.0
    factors = {}
    for day in (start_date + timedelta(offset) for offset in range(HORIZON_DAYS)):
        ratios = [
            n / mean_volume
            for past_day, n in volumes.items()
            if past_day.weekday() == day.weekday()
        ]
        factors[day] = fmean(ratios + [1.0] * PRIOR_DAYS)
    return factors
