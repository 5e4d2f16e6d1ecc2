"""A regression model that is persisted between training and scoring."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.operators.joins import skew_safe_join
from pledgebook.session import cached
from pledgebook.sources.files import Location

# Just enough to prevent divergence on constant features or under perfect separation.
REGULARIZATION = 1e-4

# Distributed floating-point sums vary slightly between runs; rounding keeps predictions stable.
PREDICTION_DECIMALS = 6


@dataclass
class ProfiledRegression:
    """A generalized linear model with features derived from per-bidder or per-provider profiles.

    ``profiles`` is a DataFrame keyed by its first column, so it scales to any number of profiles.
    Keys without a profile fall back to the default values in ``newcomer``.
    """

    profiles: DataFrame
    newcomer: dict[str, float]
    regression: GeneralizedLinearRegressionModel | None = None

    def fit(
        self, df: DataFrame, features: Sequence[Column], label: Column, family: str
    ) -> None:
        """Fit the regression on ``df``, which must not be empty."""
        train_df = self._with_features(df, features).select(
            "features", label.alias("label")
        )
        with cached(train_df):
            estimator = GeneralizedLinearRegression(
                family=family, regParam=REGULARIZATION
            )
            self.regression = estimator.fit(train_df)

    def predict(
        self, df: DataFrame, features: Sequence[Column], untrained: float
    ) -> DataFrame:
        """Add profile columns and a ``prediction``. An unfitted model predicts ``untrained``."""
        features_df = self._with_features(df, features)
        if self.regression is None:
            return features_df.withColumn("prediction", F.lit(untrained))
        return self.regression.transform(features_df)

    def save(self, model_dir: str) -> None:
        """Save the model as the latest version in ``model_dir``."""
        with Location(
            self.profiles.sparkSession, model_dir
        ).next_version() as version_dir:
            self.profiles.write.parquet((version_dir / "profiles").path)
            (version_dir / "newcomer.json").write_text(json.dumps(self.newcomer))
            if self.regression is not None:
                self.regression.save((version_dir / "regression").path)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ProfiledRegression:
        """Load the latest model version from ``model_dir``."""
        version_dir = Location(spark, model_dir).current_version()
        glm_dir = version_dir / "regression"
        return cls(
            spark.read.parquet((version_dir / "profiles").path),
            json.loads((version_dir / "newcomer.json").read_text()),
            (
                GeneralizedLinearRegressionModel.load(glm_dir.path)
                if glm_dir.exists()
                else None
            ),
        )

    def _with_features(self, df: DataFrame, features: Sequence[Column]) -> DataFrame:
        joined_df = skew_safe_join(df, self.profiles, self.profiles.columns[0], "left")
        numeric_cols = (
            F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
        )
        vector = array_to_vector(F.array(*numeric_cols))
        return joined_df.fillna(self.newcomer).withColumn("features", vector)
