"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model each document has a *strength*, and the log-odds that one is preferred to
another are the difference of their strengths. Strength is linear in the text features, so it is
fitted with logistic loss on the feature differences of preference pairs. A quantile of the
strengths across the corpus then serves as the filtering threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgebook.llm.cluster import bounded_sample
from pledgebook.llm.learning import adam, sigmoid
from pledgebook.llm.quality_features import (
    NUM_FEATURES,
    NUM_STYLE_FEATURES,
    extract_text_features,
)
from pledgebook.llm.texts import to_list_array, apply_text_udf
from pledgebook.operators.joins import semi_join, skew_safe_join
from pledgebook.session import materialize
from pledgebook.sources.frames import create_small_df

# The score of a document whose strength equals the threshold.
PASS_SCORE = 0.3

# Strengths are clipped and binned, so the histogram has at most 65,537 bins.
_MAX_STRENGTH = 128
_CELLS_PER_UNIT = 256
# How far outside the range of strengths the threshold lies when all documents pass or all fail.
_MARGIN = 4.0


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one learned weight per feature."""

    weights: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Predict the strength of the full text, treating null as empty."""
        return apply_text_udf(partial(_predict_strengths, self.weights), "double", text)


@dataclass(frozen=True)
class StrengthDistribution:
    """Histogram of corpus strengths, with total, labelled and labelled-good counts per bin."""

    strengths: np.ndarray
    documents: np.ndarray
    labelled: np.ndarray
    good: np.ndarray

    @classmethod
    def of(
        cls, scored: DataFrame, labels: DataFrame | None = None
    ) -> StrengthDistribution:
        """Build the histogram from all ``doc_id``, ``strength`` rows, with a bin width of 1/256."""
        scored = scored.select("doc_id", "strength")
        if labels is None:
            scored = scored.withColumn("is_good", F.lit(None).cast("boolean"))
        else:
            scored = skew_safe_join(
                scored, _resolve_labels(scored, labels), "doc_id", "left"
            )
        midpoint = (
            F.floor(F.col("strength") * _CELLS_PER_UNIT) + 0.5
        ) / _CELLS_PER_UNIT
        bins = scored.groupBy(midpoint.alias("middle")).agg(
            F.count("*"), F.count("is_good"), F.count_if("is_good")
        )
        return cls(
            *(column.to_numpy() for column in bins.toArrow().sort_by("middle").columns)
        )

    def quantile(self, share: float) -> float:
        """Return the threshold rejecting the bottom ``share`` of documents. Ties all pass."""
        if not 0 <= share <= 1:
            raise ValueError("The share must be from 0 to 1.")
        return float(
            self._thresholds()[np.searchsorted(self._shares(), share, "right") - 1]
        )

    def share_of_bad(self) -> float:
        """Return the corpus quantile whose threshold misclassifies the fewest labelled documents.

        Ties are broken by taking the midpoint between the surrounding labels, which maximises the
        margin. Returns 0 unless both label classes are present.
        """
        if not 0 < self.good.sum() < self.labelled.sum():
            return 0.0
        added_errors = np.append(0, np.cumsum(2 * self.good - self.labelled))
        best_splits = np.flatnonzero(added_errors == added_errors.min())
        midpoint = self.strengths.take(
            [best_splits[0] - 1, best_splits[-1]], mode="clip"
        ).mean()
        distances = np.abs(best_splits - np.searchsorted(self.strengths, midpoint))
        return float(self._shares()[best_splits[distances.argmin()]])

    def _shares(self) -> np.ndarray:
        return np.append(0, np.cumsum(self.documents)) / max(self.documents.sum(), 1)

    def _thresholds(self) -> np.ndarray:
        strengths = self.strengths if len(self.strengths) else np.zeros(1)
        midpoints = (strengths[1:] + strengths[:-1]) / 2
        return np.concatenate(
            [strengths[:1] - _MARGIN, midpoints, strengths[-1:] + _MARGIN]
        )


def build_preference_pairs(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_per_label: int = 2_000,
    pairs_per_doc: int = 4,
) -> DataFrame:
    """Pair ids from ``docs`` as ``winner`` (``quality`` 1) and ``loser`` (``quality`` 0).

    Samples at most ``max_per_label`` documents per label. Each appears in ``pairs_per_doc`` pairs,
    or more if it is in the minority class. Null and conflicting labels are ignored.
    """
    resolved = materialize(
        semi_join(_resolve_labels(docs, labels), docs.select("doc_id"), "doc_id")
    )
    good_ids, bad_ids = (
        [
            row.doc_id
            for row in bounded_sample(subset, max_per_label, "doc_id").collect()
        ]
        for subset in (resolved.filter("is_good"), resolved.filter("NOT is_good"))
    )
    num_pairs = (
        pairs_per_doc * max(len(good_ids), len(bad_ids)) if good_ids and bad_ids else 0
    )
    index_pairs = enumerate(np.random.default_rng(0).permutation(num_pairs))
    pairs = [
        (good_ids[i % len(good_ids)], bad_ids[j % len(bad_ids)]) for i, j in index_pairs
    ]
    id_type = docs.schema["doc_id"].dataType
    schema = StructType().add("winner", id_type).add("loser", id_type)
    return create_small_df(docs.sparkSession, pairs, schema)


def train_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = 8_000,
    l2_penalty: float = 1e-3,
) -> Ranker:
    """Train a ranker on at most ``max_pairs`` (``winner``, ``loser``) pairs of ``doc_id`` values.

    Pairs that reference an unknown document are ignored, and without pairs every strength is 0. If
    several texts share an id, one is chosen deterministically.
    """
    pairs = preferences.select("winner", "loser").dropna()
    pairs = bounded_sample(pairs, max_pairs, "winner", "loser")
    paired_ids = F.broadcast(
        pairs.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    )
    features = apply_text_udf(_extract_feature_arrays, "array<float>", "text")
    examples = (
        docs.select("doc_id", "text")
        .join(paired_ids, "doc_id", "left_semi")
        .select("doc_id", features.alias("features"))
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    index = {doc_id: row for row, doc_id in enumerate(examples["doc_id"].to_pylist())}
    valid_pairs = [
        (index[a], index[b]) for a, b in pairs.collect() if a in index and b in index
    ]
    if not valid_pairs:
        return Ranker(np.zeros(NUM_FEATURES))
    matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    return Ranker(fit_bradley_terry(matrix, *np.transpose(valid_pairs), l2_penalty))


def fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights that minimise the mean of ``-log sigmoid(w . (x_winner - x_loser))``."""
    # Hashed word features stay unscaled, so they are regularised more strongly than style features.
    scales = np.ones(features.shape[1], np.float32)
    scales[:NUM_STYLE_FEATURES] /= features[:, :NUM_STYLE_FEATURES].std(axis=0) + 0.05
    scaled = (features - features.mean(axis=0)) * scales
    weights = np.zeros_like(scales)

    def compute_gradients() -> list[np.ndarray]:
        strengths = scaled @ weights
        errors = sigmoid(strengths[losers] - strengths[winners]) / len(winners)
        grad = np.bincount(losers, errors, len(scaled)) - np.bincount(
            winners, errors, len(scaled)
        )
        return [grad.astype(np.float32) @ scaled + l2_penalty * weights]

    adam([weights], compute_gradients, steps=200, rate=0.05)
    return (weights * scales).astype(np.float64)


def calibrate_score(strength: Column, threshold: float) -> Column:
    """Map ``strength`` to an increasing 0-1 score that equals ``PASS_SCORE`` at ``threshold``."""
    return 1 / (1 + F.exp(threshold - strength + math.log(1 / PASS_SCORE - 1)))


def score_quality(
    docs: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (1 or 0) and ``strength`` for each input row.

    The bottom ``reject_share`` of all rows are predicted 0; by default that share is estimated
    from ``labels`` (``doc_id``, ``quality``). Scores depend only on the text, with null treated as
    empty, so duplicates get the same prediction. All rows pass unless both label classes are
    present.
    """
    ranker = train_ranker(docs, build_preference_pairs(docs, labels))
    scored = materialize(_compute_document_strengths(docs, ranker))
    score = calibrate_score(
        F.col("strength"), _compute_threshold(scored, labels, reject_share)
    )
    predicted = (score >= PASS_SCORE).cast("int")
    return scored.select(
        "doc_id", score.alias("score"), predicted.alias("predicted"), "strength"
    )


def filter_high_quality(
    docs: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Return the rows, unchanged, for which ``score_quality`` predicts 1.

    Texts are scored twice, for the quantile and for the filter, to avoid shuffling them.
    """
    ranker = train_ranker(docs, build_preference_pairs(docs, labels))
    threshold = _compute_threshold(
        _compute_document_strengths(docs, ranker), labels, reject_share
    )
    return docs.filter(
        calibrate_score(ranker.strength("text"), threshold) >= PASS_SCORE
    )


def _compute_document_strengths(docs: DataFrame, ranker: Ranker) -> DataFrame:
    return docs.select("doc_id", ranker.strength("text").alias("strength"))


def _compute_threshold(
    scored: DataFrame, labels: DataFrame, reject_share: float | None
) -> float:
    histogram = StrengthDistribution.of(
        scored, labels if reject_share is None else None
    )
    return histogram.quantile(
        histogram.share_of_bad() if reject_share is None else reject_share
    )


def _resolve_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, typed as in ``docs``, and ``is_good`` for documents whose labels agree."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"))
        .agg(F.avg("quality").alias("approval"))
        .filter(F.col("approval").isin(0, 1))
        .select("doc_id", (F.col("approval") == 1).alias("is_good"))
    )


def _predict_strengths(weights: np.ndarray, texts: list[bytes]) -> pa.Array:
    strengths = (extract_text_features(texts) * weights).sum(axis=1)
    return pa.array(strengths.clip(-_MAX_STRENGTH, _MAX_STRENGTH))


def _extract_feature_arrays(texts: list[bytes]) -> pa.Array:
    return to_list_array(
        extract_text_features(texts).ravel(), [NUM_FEATURES] * len(texts)
    )
