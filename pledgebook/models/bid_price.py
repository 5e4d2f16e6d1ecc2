"""Predict a bidder's bid from the L1 base fee at dispatch time.

Each bidder has their own baseline. A regression pooled across all bidders predicts the deviation
from that baseline, given the fee's deviation from the bidder's mean fee. All values are in log space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.analytics.blocks import with_chain_head
from pledgebook.functions.hexadecimal import address
from pledgebook.models.saved import PREDICTION_DECIMALS, ProfiledRegression
from pledgebook.plans.logs import get_latest_logs


def build_bid_price_dataset(
    opened_df: DataFrame, l1_transactions_df: DataFrame
) -> DataFrame:
    """Return commitments with a positive bid, with ``log_bid`` and ``log_fee`` as of dispatch."""
    commitments_df = get_latest_logs(
        opened_df, "block_time", "dispatch_timestamp", "bidder", "bid"
    )
    return with_chain_head(
        commitments_df.filter(F.col("bid") > 0), l1_transactions_df
    ).select(
        "commitment_index",
        "block_time",
        address("bidder"),
        F.log("bid").alias("log_bid"),
        F.log1p("base_fee_per_gas").alias("log_fee"),
    )


def train(train_df: DataFrame) -> ProfiledRegression:
    """Fit the model on the output of ``build_bid_price_dataset``, which is scanned several times."""
    mean_exprs = [
        F.avg("log_bid").alias("usual_log_bid"),
        F.avg("log_fee").alias("usual_log_fee"),
    ]
    global_means = train_df.agg(*mean_exprs).first().asDict()
    default_profile = {name: mean or 0.0 for name, mean in global_means.items()}
    model = ProfiledRegression(
        train_df.groupBy("bidder").agg(*mean_exprs), default_profile
    )
    if global_means["usual_log_fee"] is not None:
        model.fit(
            train_df,
            _feature_columns(),
            F.col("log_bid") - F.col("usual_log_bid"),
            "gaussian",
        )
    return model


def score(commitments_df: DataFrame, model: ProfiledRegression) -> DataFrame:
    """Return the predicted and actual log bid for each row from ``build_bid_price_dataset``."""
    predicted = F.round(
        F.col("usual_log_bid") + F.col("prediction"), PREDICTION_DECIMALS
    )
    return model.predict(commitments_df, _feature_columns(), untrained=0.0).select(
        "commitment_index", "log_bid", predicted.alias("predicted_log_bid")
    )


def _feature_columns() -> list[Column]:
    return [F.col("log_fee") - F.col("usual_log_fee")]
