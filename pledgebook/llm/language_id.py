"""Language identification with a recurrent network that classifies every byte of a text.

The full text is split into consecutive windows of ``WINDOW_BYTES``. The hidden state is reset for
each window, as in training, so windows from long and short texts can be batched together. The
probabilities are then averaged over all positions. Inference on a corpus requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.byte_gru import PADDING, ByteGru
from pledgebook.llm.cluster import lot
from pledgebook.llm.spelling import SpellingModel
from pledgebook.llm.texts import (
    to_list_array,
    offsets,
    to_struct_array,
    apply_text_udf,
    to_utf8,
)
from pledgebook.operators.selection import top_per_key
from pledgebook.session import materialize_with_metric

UNDETERMINED = "und"
WINDOW_BYTES = 64

_WINDOWS_PER_DOCUMENT = 8
# Score threshold low enough to accept a text that mixes two languages.
_MIXED_LANGUAGE_SCORE = 1 / 3
# Sized so that a batch's hidden states fit in the CPU cache.
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network, the language for each of its class labels, and a spelling model."""

    languages: tuple[str, ...]
    network: ByteGru
    spelling: SpellingModel

    def identify(self, texts: list[bytes]) -> pa.Array:
        """Return the language with the highest mean probability for each text, and that mean."""
        windows, counts = _split_into_windows(texts)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        sums = np.zeros((len(texts), len(self.languages)))
        for batch, probabilities in self._label(windows):
            np.add.at(sums, text_indices[batch], probabilities.sum(axis=0).T)
        return to_struct_array(
            lang=pa.array(self.languages).take(sums.argmax(axis=1)),
            score=sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1e-9),
        )

    def screen(self, texts: list[bytes]) -> pa.Array:
        """Run ``identify`` and set the score to 0 for texts that the spelling model rejects."""
        lang, score = self.identify(texts).flatten()
        return to_struct_array(
            lang=lang, score=score.to_numpy() * self.spelling.recognises(texts)
        )

    def spans(self, texts: list[bytes]) -> pa.Array:
        """Split each text into spans of consecutive bytes with the same predicted language."""
        windows, counts = _split_into_windows(texts)
        predictions = np.zeros(windows.shape[::-1], np.int32)
        for batch, probabilities in self._label(windows):
            predictions[batch] = probabilities.argmax(axis=1).T
        runs = []
        for text, offset in zip(texts, offsets(counts) * WINDOW_BYTES):
            labels = predictions.ravel()[offset : offset + len(text)]
            boundaries = np.append(
                np.flatnonzero(np.diff(labels, prepend=-1)), len(text)
            )
            runs.append((boundaries[:-1], boundaries[1:], labels[boundaries[:-1]]))
        starts, ends, labels = map(np.concatenate, zip(*runs))
        spans = to_struct_array(
            start=starts, end=ends, lang=pa.array(self.languages).take(labels)
        )
        return to_list_array(spans, [len(run[0]) for run in runs])

    def _label(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, windows.shape[1], _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            yield batch, self.network.probabilities(windows[:, batch])


def train_language_identifier(
    labelled_docs: DataFrame,
    *,
    max_windows: int = 24_000,
    units: int = 16,
    steps: int = 300,
) -> LanguageIdentifier:
    """Train an identifier on ``text`` and ``lang``; ``doc_id`` is used only for sampling.

    The network is fitted on at most ``max_windows`` windows, split evenly across languages (one per
    language if there are more languages than that). Rows with a null language or no letters are
    ignored. If no rows remain, the identifier's only language is ``UNDETERMINED``.
    """
    sample = _sample_windows(labelled_docs, max_windows).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("window", "ascending")])
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(0)
    network = ByteGru.random(max(len(languages), 1), units, rng)
    excerpts = sample["window"].to_pylist()
    if len(languages) > 1:
        network.fit(_split_into_windows(excerpts)[0], labels, steps, rng)
    spelling = SpellingModel.learn(excerpts, labels, sample["lot"].to_numpy())
    return LanguageIdentifier(tuple(languages) or (UNDETERMINED,), network, spelling)


def with_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add or overwrite the predicted language ``lang_pred`` and its probability ``score``.

    A ``text`` that is null or has no letters gets ``UNDETERMINED`` with score 0. Ties go to the
    language that sorts first. Rows are classified independently, so duplicates are preserved.
    """
    prediction = apply_text_udf(
        identifier.identify, "lang string, score double", "text"
    )
    return docs.withColumns(
        {
            "lang_pred": F.when(_has_letter(), prediction["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), prediction["score"]).otherwise(0.0),
        }
    )


def filter_identified_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, that contain a letter and are in a known language or a mix of two.

    The network predicts a language for any input, so by default the spelling model must also score
    the text nearly as well as held-out documents. If ``min_score`` is set, only the predicted
    language's probability is checked instead. An identifier trained on no data accepts every text
    with a letter. If ``languages`` is set, the prediction must be one of them; passing a language
    the identifier was not trained on raises ``ValueError``.
    """
    allowed_languages = identifier.languages if languages is None else languages
    if unknown := set(allowed_languages) - set(identifier.languages):
        raise ValueError(f"The identifier has not learned {sorted(unknown)}.")
    predict = identifier.identify
    if min_score is None:
        predict = identifier.screen
        min_score = _MIXED_LANGUAGE_SCORE
    prediction = apply_text_udf(predict, "lang string, score double", "text")
    return docs.filter(
        _has_letter()
        & (prediction["score"] >= min_score)
        & prediction["lang"].isin(*allowed_languages)
    )


def language_spans(text: Column | str, identifier: LanguageIdentifier) -> Column:
    """Segment a text into spans with ``lang`` and UTF-8 byte offsets ``start`` and ``end``."""
    return_type = "array<struct<start: bigint, end: bigint, lang: string>>"
    return apply_text_udf(identifier.spans, return_type, text)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, list[int]]:
    """Return a matrix with one window per column (A-Z lowercased) and each text's window count."""
    counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    padded = (
        text.ljust(n * WINDOW_BYTES, bytes([PADDING])) for text, n in zip(texts, counts)
    )
    return (
        np.frombuffer(b"".join(padded).lower(), np.uint8).reshape(-1, WINDOW_BYTES).T,
        counts,
    )


def _sample_windows(labelled_docs: DataFrame, max_windows: int) -> DataFrame:
    """Sample windows at pseudorandom offsets from a subset of documents, stratified by language.

    Each window is returned with its document's sampling key, ``lot``.
    """
    labelled_docs = labelled_docs.select("doc_id", "text", F.col("lang").cast("string"))
    labelled_docs = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter())
    doc_counts, num_languages = materialize_with_metric(
        labelled_docs.groupBy("lang").count(), F.count("*")
    )
    windows_per_language = max(1, max_windows // max(num_languages, 1))
    docs_per_language = 2 * windows_per_language / _WINDOWS_PER_DOCUMENT + 20
    num_start_positions = F.greatest(
        F.octet_length("text") - WINDOW_BYTES + 1, F.lit(1)
    )
    start = (lot("lot", "draw") * num_start_positions).cast("int") + 1
    # Safe to broadcast: one row per language is smaller than the network, which every task also gets.
    candidates = (
        labelled_docs.join(F.broadcast(doc_counts), "lang")
        .withColumn("lot", lot("doc_id", "text"))
        .filter(F.col("lot") < docs_per_language / F.col("count"))
        .withColumn(
            "draw", F.explode(F.sequence(F.lit(1), F.lit(_WINDOWS_PER_DOCUMENT)))
        )
        .select(
            "lang",
            "lot",
            F.substring(to_utf8("text"), start, WINDOW_BYTES).alias("window"),
        )
        .groupBy("lang", "window")
        .agg(F.min("lot").alias("lot"))
    )
    order_by = [lot("window"), "window"]
    return top_per_key(
        candidates, ["lang"], order_by, windows_per_language, "place"
    ).drop("place")
