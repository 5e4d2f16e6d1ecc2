"""Predict the probability that a commitment is slashed, as of the time it is opened.

The model is a logistic regression on the provider's historical slash rate, the bid size, the
elapsed fraction of the decay window, and whether the transaction hash is a placeholder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.decay import DECAY_COLUMNS, decay_multiplier, decay_range
from pledgebook.functions.hexadecimal import address, is_placeholder
from pledgebook.functions.numbers import wei_to_eth
from pledgebook.models.saved import PREDICTION_DECIMALS, ProfiledRegression
from pledgebook.plans.logs import get_latest_logs
from pledgebook.session import materialize
from pledgebook.sources.inputs import logged_before

# Pseudo-count for smoothing each provider's slash rate toward the global rate.
PRIOR_VERDICTS = 20


def build_slash_risk_dataset(opened_df: DataFrame) -> DataFrame:
    """Return one row per commitment with the features available when it was opened."""
    latest_df = get_latest_logs(
        opened_df, "block_time", "committer", "bid", "txn_hash", *DECAY_COLUMNS
    )
    return latest_df.select(
        "commitment_index",
        "block_time",
        address("committer"),
        F.when(F.col("bid") > 0, F.log(wei_to_eth("bid"))).alias("log_bid_eth"),
        F.when(decay_range() > 0, 1 - decay_multiplier()).alias("window_used"),
        is_placeholder("txn_hash").alias("is_placeholder"),
    )


def train(
    df: DataFrame, processed_df: DataFrame, cutoff: datetime
) -> ProfiledRegression:
    """Train on the ``build_slash_risk_dataset`` rows and labels logged before ``cutoff``."""
    labels_df = get_latest_logs(
        processed_df.filter(logged_before(cutoff)), "is_slash"
    ).dropna()
    train_df = materialize(
        df.filter(logged_before(cutoff)).join(labels_df, "commitment_index")
    )
    labeled_count, slashed_count = train_df.agg(
        F.count("*"), F.count_if("is_slash")
    ).first()
    global_rate = (slashed_count + 1) / (labeled_count + 2)
    prior_slashes = PRIOR_VERDICTS * global_rate
    smoothed_rate = (F.count_if("is_slash") + prior_slashes) / (
        F.count("*") + PRIOR_VERDICTS
    )
    profiles_df = train_df.groupBy("committer").agg(
        smoothed_rate.alias("provider_rate")
    )
    model = ProfiledRegression(profiles_df, {"provider_rate": global_rate})
    if labeled_count:
        model.fit(
            train_df, _feature_columns(), F.col("is_slash").cast("double"), "binomial"
        )
    return model


def score(df: DataFrame, model: ProfiledRegression) -> DataFrame:
    """Predict ``slash_probability`` for each commitment from ``build_slash_risk_dataset``."""
    return model.predict(df, _feature_columns(), untrained=0.5).select(
        "commitment_index",
        F.round("prediction", PREDICTION_DECIMALS).alias("slash_probability"),
    )


def _feature_columns() -> list[Column]:
    rate = F.col("provider_rate")
    window_used = F.col("window_used")
    return [
        F.log(rate / (1 - rate)),
        F.col("log_bid_eth"),
        F.col("log_bid_eth").isNull(),
        F.when(window_used > 1, 1.0).when(window_used > 0, window_used),
        window_used > 1,
        F.col("is_placeholder"),
    ]
