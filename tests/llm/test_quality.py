"""Test pairwise preference ranking, quantile thresholds and accuracy on held-out labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgebook.llm import jobs
from pledgebook.llm.learning import sigmoid
from pledgebook.llm.quality import (
    StrengthDistribution,
    fit_bradley_terry,
    filter_high_quality,
    build_preference_pairs,
    score_quality,
    train_ranker,
)
from pledgebook.llm.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_dataframe, make_edge_case_rows, generate_prose

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting synthetic prose in one of three ways."""
    words = generate_prose(seed).split()
    return (" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 80))[
        seed % 3
    ]


DOC_ROWS = [(n, generate_prose(n) if n % 4 else junk(n)) for n in range(200)]
LABEL_ROWS = [(n, int(n % 4 > 0)) for n in range(100)]


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 3)).astype(np.float32)
    true_weights = np.array([1.0, -2.0, 0.0])
    a, b = rng.integers(300, size=(2, 20_000))
    a_wins = rng.random(20_000) < sigmoid((features[a] - features[b]) @ true_weights)
    weights = fit_bradley_terry(
        features, np.where(a_wins, a, b), np.where(a_wins, b, a), 1e-5
    )
    assert weights == pytest.approx(true_weights, abs=0.1)


def test_ranker_learns_from_preference_pairs_only(spark):
    pairs = [(n + 1, n) for n in range(0, 100, 4)] + [(None, 1), (5, 777)]
    docs = make_dataframe(spark, DOC_ROWS)
    ranker = train_ranker(
        docs, make_dataframe(spark, pairs, "winner bigint, loser bigint"), max_pairs=20
    )
    ranked_rows = docs.orderBy(ranker.strength("text")).collect()
    assert all(row.doc_id % 4 == 0 for row in ranked_rows[:50])


def test_preference_pairs_are_capped_and_skip_invalid_labels(spark):
    labels = make_dataframe(
        spark,
        [*LABEL_ROWS, *LABEL_ROWS, (1, 0), (150, None), (None, 1), (777, 0)],
        LABELS_SCHEMA,
    )
    pairs = build_preference_pairs(
        make_dataframe(spark, DOC_ROWS), labels, max_per_label=30
    ).collect()
    assert len(pairs) == 120
    assert all(
        1 < winner < 100 and winner % 4 and loser % 4 == 0 for winner, loser in pairs
    )


def test_rejects_unlabelled_low_quality_text_and_scores_edge_cases(spark, with_clashes):
    corrupted_suffix_row = (500, f"{generate_prose(1, 2_000)} {junk(1) * 400}")
    rows = [*DOC_ROWS, corrupted_suffix_row, *make_edge_case_rows()]
    docs = with_clashes(make_dataframe(spark, rows))
    labels = with_clashes(make_dataframe(spark, LABEL_ROWS, LABELS_SCHEMA))
    result = score_quality(docs, labels).collect()
    assert len(result) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    predicted = {row.doc_id: row.predicted for row in result}
    assert all(predicted[n] == (n % 4 > 0) for n in [*range(200), 500])
    filtered_df = filter_high_quality(docs, labels)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [row[:1] for row in result if row.predicted]
    )


def test_quantile_threshold_rejects_expected_fraction_without_splitting_ties(spark):
    strengths = [-3.0, -1.0, 0.0, 0.0, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0]
    strengths_df = make_dataframe(
        spark, enumerate(strengths), "doc_id bigint, strength double"
    )
    distribution = StrengthDistribution.of(strengths_df)
    rejected_counts = [
        sum(s < distribution.quantile(q) for s in strengths)
        for q in (0, 0.2, 0.4, 0.5, 0.75, 1)
    ]
    assert rejected_counts == [0, 2, 2, 5, 7, 10]


def test_quantile_threshold_separates_imbalanced_classes(spark):
    strengths = [0.0, 0.1, 0.2, 0.8, 0.9, *[1.0] * 95]
    strengths_df = make_dataframe(
        spark, enumerate(strengths), "doc_id bigint, strength double"
    )
    labels = make_dataframe(
        spark, [(0, 0), *((n, 1) for n in range(5, 100))], LABELS_SCHEMA
    )
    assert StrengthDistribution.of(strengths_df, labels).share_of_bad() == 0.03


def test_keeps_all_documents_when_a_label_class_is_missing(spark):
    negative_labels = make_dataframe(spark, [(0, 0)], LABELS_SCHEMA)
    assert filter_high_quality(
        make_dataframe(spark, DOC_ROWS), negative_labels
    ).count() == len(DOC_ROWS)
    assert score_quality(
        make_dataframe(spark, []), make_dataframe(spark, [], LABELS_SCHEMA)
    ).isEmpty()


def test_job_is_accurate_on_held_out_labels(spark, data_dir):
    result = jobs.document_quality(spark, data_dir).filter("held_out")
    joined_df = result.join(read_table(spark, data_dir, "labels"), "doc_id")
    assert joined_df.agg(F.avg(F.expr("int(quality = predicted)"))).first()[0] > 0.95
