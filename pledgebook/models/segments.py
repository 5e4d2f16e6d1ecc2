"""K-means segmentation of bidders by bid count, bid size and number of active days."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.hexadecimal import address
from pledgebook.functions.times import calendar_day
from pledgebook.plans.logs import get_latest_logs
from pledgebook.session import materialize_with_metric

BIDDERS_PER_TASK = 100_000
SEED = 7

# A standard deviation below this is floating-point noise, not real variation between bidders.
_MIN_STDDEV = 1e-12


def build_bidder_features(opened_df: DataFrame) -> DataFrame:
    """Compute each bidder's bid count, mean log bid and active days, using only positive bids."""
    return (
        get_latest_logs(opened_df, "bidder", "bid", "block_time")
        .filter(F.col("bid") > 0)
        .groupBy(address("bidder"))
        .agg(
            F.count("*").alias("commitments"),
            F.avg(F.log("bid")).alias("mean_log_bid"),
            F.count_distinct(calendar_day("block_time")).alias("active_days"),
        )
    )


def segment(features_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a k-means ``segment`` to the bidder features, numbered from least to most active."""
    features_df, bidder_count = materialize_with_metric(features_df, F.count("*"))
    scaled_cols = _standardize_features(features_df)
    if not scaled_cols:
        return features_df.withColumn("segment", F.lit(0))
    vectors_df = features_df.withColumn("point", array_to_vector(F.array(*scaled_cols)))
    # Seeded initialization depends on row position, so partitions and order must be deterministic.
    partitioned_df = vectors_df.repartition(
        bidder_count // BIDDERS_PER_TASK + 1, "bidder"
    )
    kmeans = KMeans(
        k=num_segments, seed=SEED, featuresCol="point", maxIter=50, tol=0.01
    )
    model = kmeans.fit(partitioned_df.sortWithinPartitions("bidder"))
    centers = [tuple(center) for center in model.clusterCenters()]
    rank = F.get(
        F.lit([sorted(centers).index(center) for center in centers]), "prediction"
    )
    return model.transform(vectors_df).select(
        *features_df.columns, rank.alias("segment")
    )


def _standardize_features(features_df: DataFrame) -> list[Column]:
    """Return the features scaled to zero mean and unit variance, dropping constant ones."""
    cols = [F.log("commitments"), F.col("mean_log_bid"), F.log("active_days")]
    stats = features_df.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in cols)
    ).first()
    return [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(cols, stats)
        if (stddev or 0) > _MIN_STDDEV
    ]
