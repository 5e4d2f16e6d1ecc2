"""Tests for exact unigram scores, normalised network probabilities and held-out likelihood gains."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from pledgebook.llm import jobs, log_bilinear
from pledgebook.llm.language_model import score_texts, train_language_model
from pledgebook.llm.log_bilinear import END_TOKEN_ID, LogBilinear
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_dataframe, make_edge_case_rows, generate_prose


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def expected_unigram_scores(rows, train_rows):
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        score = math.fsum(
            math.log10((c + 1) / (total + len(counts) + 1)) for c in token_counts
        )
        yield doc_id, len(token_counts), sum(c > 0 for c in token_counts), total, score


def random_network(vocab_size: int) -> LogBilinear:
    network = LogBilinear.untrained(
        np.arange(vocab_size, 0, -1), context=3, dimensions=4
    )
    weights = np.random.default_rng(1).normal(0, 0.5, network.weights.shape)
    return replace(network, weights=weights)


def test_next_token_probabilities_sum_to_one():
    network = random_network(23)
    log_probs = [
        network.log_probabilities(np.array([5, 22, 7, token]))[-1]
        for token in range(23)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_score_is_independent_of_other_texts_and_batch_size(monkeypatch):
    network = random_network(23)
    token_ids = [3, 9, 4, 4, 17, END_TOKEN_ID]
    expected = network.log_probabilities(np.array(token_ids))
    monkeypatch.setattr(log_bilinear, "_TOKENS_AT_ONCE", 2)
    assert network.log_probabilities(np.array([8, 2, END_TOKEN_ID, *token_ids]))[
        3:
    ] == pytest.approx(expected)


def test_contrastive_gradient_matches_finite_differences():
    network = random_network(16)
    rng = np.random.default_rng(2)
    contexts = rng.integers(16, size=(2, 5, 3))
    targets = rng.integers(16, size=(2, 5))
    noise = rng.integers(16, size=(2, 6)), rng.integers(4, size=(2, 6))
    valid_mask = rng.random((2, 5)) < 0.8

    def compute_loss(weights):
        predicted = weights[contexts].reshape(2, 5, 12) @ weights[-12:] + [1, 0, 0, 0]
        total = 0
        for offset, target_ids, noise_ids in (
            (16, targets, noise[0]),
            (32, targets // 4, noise[1]),
        ):
            target_logits = (predicted * weights[offset + target_ids]).sum(
                axis=2
            ) - math.log(6)
            noise_logits = predicted @ weights[offset + noise_ids].swapaxes(
                1, 2
            ) - math.log(6)
            total += np.logaddexp(0, -target_logits) + np.logaddexp(
                0, noise_logits
            ).sum(axis=2)
        return total[valid_mask].sum()

    step = 1e-6 * rng.normal(size=network.weights.shape)
    central_difference = (
        compute_loss(network.weights + step) - compute_loss(network.weights - step)
    ) / 2
    gradient = network.gradient(contexts, targets, valid_mask, noise)
    assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-5)


@pytest.mark.parametrize("max_broadcast_words", [0, 30, 10**6])
def test_unigram_columns_are_exact_for_any_broadcast_limit(
    spark, with_clashes, max_broadcast_words
):
    train_rows = [*((n, generate_prose(n)) for n in range(30)), *make_edge_case_rows()]
    rows = [
        *train_rows,
        (100, generate_prose(100, 40, "west")),
        (101, generate_prose(101)),
    ]
    train_df = with_clashes(make_dataframe(spark, train_rows))
    model = train_language_model(train_df, max_broadcast_words=max_broadcast_words)
    scored_rows = score_texts(
        with_clashes(make_dataframe(spark, rows)), model
    ).collect()
    assert len(model.predictor.words) <= max_broadcast_words
    assert_same_rows(
        [row[:5] for row in scored_rows], expected_unigram_scores(rows, train_rows)
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_rare_and_unseen_word_probabilities_sum_to_oov_probability(spark):
    train_df = make_dataframe(spark, [(1, "a a a a b b b c c d d e f")])
    model = train_language_model(train_df, vocabulary_size=1, max_broadcast_words=2)
    words = [*"bcdef", "unseen"]
    scores = [
        row.score
        for row in score_texts(make_dataframe(spark, enumerate(words)), model).collect()
    ]
    oov_score = model.predictor.tally([b"unseen"])[0]["network_score"].as_py()
    assert sum(10**score for score in scores) == pytest.approx(10**oov_score)


def test_learns_word_order_across_partitions(spark):
    def make_word_sequence(start, step=1):
        return " ".join(f"w{(start + step * n) % 40}" for n in range(60))

    train_df = make_dataframe(spark, [(n, make_word_sequence(n)) for n in range(400)])
    model = train_language_model(train_df.repartition(11))
    eval_df = make_dataframe(
        spark, [(1, make_word_sequence(7)), (2, make_word_sequence(7, -1))]
    )
    forward, backward = score_texts(eval_df, model).orderBy("doc_id").collect()
    assert (
        forward.score > forward.base_score / 2 and backward.score < backward.base_score
    )


def test_model_trained_on_empty_corpus_scores_texts(spark):
    model = train_language_model(make_dataframe(spark, []))
    (row,) = score_texts(make_dataframe(spark, [(1, "two words")]), model).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and row.score < 0
    assert score_texts(make_dataframe(spark, []), model).isEmpty()


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    rows = jobs.document_likelihoods(spark, data_dir).filter("held_out").collect()
    gain = sum(row.score - row.base_score for row in rows) / sum(
        row.n_tokens for row in rows
    )
    assert gain > 0.1
