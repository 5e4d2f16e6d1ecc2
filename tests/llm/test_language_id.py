"""Tests for GRU gradients and language identification accuracy on unseen text."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgebook.llm import jobs
from pledgebook.llm.byte_gru import PADDING, ByteGru
from pledgebook.llm.language_id import (
    filter_identified_languages,
    language_spans,
    train_language_identifier,
    with_language,
)
from pledgebook.llm.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_dataframe,
    make_edge_case_rows,
    generate_prose,
)

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark, with_clashes):
    languages = ["north"] * 200 + ["south", "west"] * 20 + ["east"] * 3
    rows = [(n, generate_prose(n, 60, lang), lang) for n, lang in enumerate(languages)]
    rows += [(None, None, "void"), (1, "123", "void"), (2, generate_prose(2), None)]
    docs_df = with_clashes(make_dataframe(spark, rows, LABELLED_DOCS_SCHEMA))
    return train_language_identifier(docs_df, max_windows=600, steps=80)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteGru(*(weights.astype(float) for weights in ByteGru.random(3, 4, rng)))
    windows = rng.integers(0, 3, (6, 5))
    labels = rng.integers(0, 3, 5)
    windows[4:, :2] = PADDING

    def compute_loss():
        true_class_probs = network.probabilities(windows)[:, labels, np.arange(5)]
        return -np.log(true_class_probs[windows != PADDING]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        step = 1e-6 * rng.normal(size=weights.shape)
        weights += step
        loss_plus = compute_loss()
        weights -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )
        weights += step


def test_padding_does_not_affect_predictions():
    network = ByteGru.random(3, 4, np.random.default_rng(1))
    byte_ids = np.array([[5], [6], [7]])
    padded_probs = network.probabilities(np.vstack([byte_ids, [[PADDING]] * 4]))
    assert (
        np.allclose(padded_probs[:3], network.probabilities(byte_ids), atol=1e-6)
        and not padded_probs[3:].any()
    )


def test_classifies_unseen_texts_including_rare_languages(spark, identifier):
    rows = [
        (n, generate_prose(1_000 + n, 12, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    predictions = with_language(
        make_dataframe(spark, rows, LABELLED_DOCS_SCHEMA), identifier
    ).collect()
    assert identifier.languages == tuple(sorted(SYLLABLES))
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_full_text_and_spans_cover_every_byte(spark, identifier):
    north_text = generate_prose(1, 700, "north")
    east_text = generate_prose(2, 900, "east")
    docs_df = with_language(
        make_dataframe(spark, [(1, f"{north_text} {east_text}"), (2, None)]), identifier
    )
    mixed_row, null_row = docs_df.withColumn(
        "spans", language_spans("text", identifier)
    ).collect()
    total_bytes = len(mixed_row.text.encode())
    assert mixed_row.lang_pred == "east" and mixed_row.score == pytest.approx(
        1 - len(north_text) / total_bytes, 0.1
    )
    assert (
        sum(span.end - span.start for span in mixed_row.spans) == total_bytes
        and null_row.spans == []
    )
    north_bytes = sum(
        span.end - span.start for span in mixed_row.spans if span.lang == "north"
    )
    assert north_bytes == pytest.approx(len(north_text), 0.1)


def test_texts_without_letters_are_undetermined_and_dropped(
    spark, identifier, with_clashes
):
    docs_df = with_clashes(make_dataframe(spark, make_edge_case_rows()))
    rows_with_letters = [
        row for row in make_edge_case_rows() if any(map(str.isalpha, row[1] or ""))
    ]
    predictions = with_language(docs_df, identifier).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        assert (
            (row[:2] not in rows_with_letters)
            == (row.lang_pred == "und")
            == (row.score == 0)
        )
    filtered_df = filter_identified_languages(docs_df, identifier, min_score=0.0)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), rows_with_letters)
    assert filter_identified_languages(
        docs_df, identifier, min_score=0.95
    ).count() < len(rows_with_letters)


def test_filter_keeps_only_selected_languages(spark, identifier):
    rows = [(n, generate_prose(n, 30, lang), lang) for n, lang in enumerate(SYLLABLES)]
    docs_df = make_dataframe(spark, rows, LABELLED_DOCS_SCHEMA)
    selected_langs = {"east", "south"}
    assert {
        row.lang
        for row in filter_identified_languages(
            docs_df, identifier, 0.5, selected_langs
        ).collect()
    } == selected_langs
    with pytest.raises(ValueError, match="nowhere"):
        filter_identified_languages(docs_df, identifier, languages=["nowhere"])


@pytest.mark.parametrize("count", [1, 2, 3])
def test_filter_drops_unknown_languages_and_keeps_known_and_mixed_texts(spark, count):
    known_langs = list(SYLLABLES)[:count]
    unknown_langs = list(SYLLABLES)[count:]
    rows = [
        (n, generate_prose(n, 60, lang), lang)
        for n, lang in enumerate(known_langs * 40)
    ]
    identifier = train_language_identifier(
        make_dataframe(spark, rows, LABELLED_DOCS_SCHEMA), max_windows=900, steps=80
    )
    valid_texts = [
        generate_prose(500 + num_words, num_words, lang)
        for lang in known_langs
        for num_words in (1, 3, 12, 2_000)
    ]
    valid_texts += [
        f"{generate_prose(600, 80, known_langs[0])} {generate_prose(601, 80, lang)}"
        for lang in known_langs
    ]
    valid_texts += [f"{generate_prose(602, 3)} Zbigniew", "Ok"]
    unknown_lang_texts = [
        generate_prose(700 + num_words, num_words, lang)
        for lang in unknown_langs
        for num_words in (12, 2_000)
    ]
    filtered_df = filter_identified_languages(
        make_dataframe(spark, list(enumerate(valid_texts + unknown_lang_texts))),
        identifier,
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(valid_texts))
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_dataframe(spark, [], LABELLED_DOCS_SCHEMA)
    untrained_model = train_language_identifier(empty_df)
    assert with_language(empty_df, untrained_model).isEmpty()
    assert (
        with_language(make_dataframe(spark, [(1, "words")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    held_out_df = jobs.document_languages(spark, data_dir).filter("held_out")
    joined_df = held_out_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    assert joined_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.98
