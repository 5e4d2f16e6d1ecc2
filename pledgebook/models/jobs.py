"""Model jobs that train on earlier rows of the input tables and score the later rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pledgebook.models import bid_price, slash_risk
from pledgebook.models.forecast import forecast_week
from pledgebook.models.saved import ProfiledRegression
from pledgebook.models.segments import build_bidder_features, segment
from pledgebook.plans.logs import get_latest_logs
from pledgebook.session import materialize
from pledgebook.sources.inputs import logged_before, read_input, read_inputs
from pledgebook.sources.store import Store


def slash_risk_model(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = datetime(2025, 4, 5),
    store_dir: str | None = None,
) -> DataFrame:
    """Train and save the slash risk model, then score commitments opened at or after ``cut``."""
    opened_df, processed_df = read_inputs(spark, data_dir, "opened", "processed")
    commitments_df = materialize(slash_risk.build_slash_risk_dataset(opened_df))
    model_dir = Store.for_job(spark, "slash-risk", store_dir).folder("slash_risk_model")
    slash_risk.train(commitments_df, processed_df, cut).save(model_dir)
    model = ProfiledRegression.load(spark, model_dir)
    return (
        slash_risk.score(commitments_df.filter(~logged_before(cut)), model)
        .join(get_latest_logs(processed_df, "is_slash"), "commitment_index", "left")
        .select("commitment_index", "is_slash", "slash_probability")
    )


def bid_price_model(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = datetime(2025, 4, 5),
    store_dir: str | None = None,
) -> DataFrame:
    """Train and save the bid price model, then score commitments opened at or after ``cut``."""
    input_dfs = read_inputs(spark, data_dir, "opened", "l1_transactions")
    commitments_df = materialize(bid_price.build_bid_price_dataset(*input_dfs))
    model_dir = Store.for_job(spark, "bid-price", store_dir).folder("bid_price_model")
    bid_price.train(commitments_df.filter(logged_before(cut))).save(model_dir)
    model = ProfiledRegression.load(spark, model_dir)
    return bid_price.score(commitments_df.filter(~logged_before(cut)), model)


def bidder_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bidders into five segments by bid count, bid size and number of active days."""
    return segment(build_bidder_features(read_input(spark, data_dir, "opened")))


def provider_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 4, 8)
) -> DataFrame:
    """Return forecast and actual commitments per provider for the week starting ``first_day``."""
    return forecast_week(read_input(spark, data_dir, "opened"), first_day)
