"""Score texts by their log probability under a language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended per text. Exact
counts of all training tokens are kept in a distributed table. A log-bilinear network predicts
frequent words from their context. All other words map to a single rare-word class, whose
probability is divided in proportion to their add-one smoothed counts, including one unknown token
for all unseen words. The probabilities of all possible next tokens therefore sum to 1.

Only a bounded number of frequent words is broadcast. Other word counts are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.cluster import bounded_sample, broadcast, tree_merge
from pledgebook.llm.log_bilinear import END_TOKEN_ID, LogBilinear
from pledgebook.llm.texts import (
    TokenizedBlock,
    to_list_array,
    offsets,
    to_struct_array,
    iter_text_blocks,
    apply_text_udf,
    to_utf8,
)
from pledgebook.operators.joins import skew_safe_join
from pledgebook.session import materialize, materialize_with_metric

_RARE_TOKEN_ID = 1
_FIRST_WORD_ID = 2
# Longer words are never broadcast, so limiting the word count also limits the size in bytes.
_MAX_WORD_BYTES = 64
_WARM_UP_TOKENS = 1_000_000
_STEPS_PER_PASS = 300
_STATE_SCHEMA = "node int, tokens bigint, state binary"
_MERGE_FAN_IN = 8


@dataclass(frozen=True)
class Predictor:
    """The broadcast part of a model: the network and ``words``, sorted by descending count.

    The first ``vocabulary_size`` words have their own token IDs in the network.
    """

    words: pa.Array
    counts: np.ndarray
    vocabulary_size: int
    network: LogBilinear

    def tokens(self, block: TokenizedBlock, word_indices: np.ndarray) -> np.ndarray:
        """Encode ``block`` as token IDs, given the index of each of its words in ``words``."""
        in_vocab = (word_indices >= 0) & (word_indices < self.vocabulary_size)
        return block.with_ends(
            np.where(in_vocab, word_indices + _FIRST_WORD_ID, _RARE_TOKEN_ID),
            END_TOKEN_ID,
        )

    def tally(self, texts: list[bytes]) -> pa.Array:
        """Return each text's partial score sums and its words that are missing from ``words``."""
        block = TokenizedBlock.of(texts)
        word_indices = block.places_in(self.words)
        text_indices = block.owners()
        log_probs = self.network.log_probabilities(self.tokens(block, word_indices))
        log_counts = np.log10(np.append(self.counts, 0) + 1)[word_indices]
        is_unlisted = word_indices < 0
        is_rare = is_unlisted | (word_indices >= self.vocabulary_size)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values, len(texts)).astype(np.float64)

        return to_struct_array(
            n_words=block.counts,
            network_score=np.add.reduceat(log_probs, offsets(block.counts + 1)[:-1])
            / math.log(10),
            log_counts=sum_per_text(log_counts),
            n_rare=sum_per_text(is_rare),
            rare_log_counts=sum_per_text(log_counts * is_rare),
            unlisted=to_list_array(
                block.values.filter(is_unlisted).cast("binary"),
                sum_per_text(is_unlisted),
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the count ``n`` of each ``word``, corpus totals, and the predictor."""

    counts: DataFrame
    texts: int
    words: int
    distinct_words: int
    predictor: Predictor


def train_language_model(
    docs: DataFrame,
    *,
    vocabulary_size: int = 16_382,
    context_size: int = 3,
    embedding_dim: int = 16,
    epochs: int = 1,
    max_broadcast_words: int = 1 << 18,
) -> LanguageModel:
    """Train on the full ``text`` of every row, including duplicates. Nulls are treated as empty.

    In each epoch, every task trains a copy of the network on its partition, and the copies are
    averaged. All copies start from one network warmed up on a sample of about a million tokens,
    which keeps their embeddings aligned. Unlike the counts, the network depends slightly on how the
    input is partitioned.
    """
    docs = docs.select("doc_id", to_utf8("text").alias("text"))
    word_counts, (n_words, n_distinct_words) = materialize_with_metric(
        docs.select("text")
        .mapInArrow(_count_words, "word binary, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n")),
        F.struct(F.zeroifnull(F.sum("n")), F.count("*")),
    )
    n_texts = docs.count()
    frequent_words = _collect_frequent_words(word_counts, max_broadcast_words)
    broadcast_words = frequent_words["word"].combine_chunks()
    broadcast_counts = frequent_words["n"].to_numpy()
    # Words seen once stay in the rare class, so the network learns where unseen words are likely.
    vocab_counts = broadcast_counts[broadcast_counts > 1][:vocabulary_size]
    network = LogBilinear.untrained(
        np.r_[n_texts, n_words - vocab_counts.sum(), vocab_counts],
        context_size,
        embedding_dim,
    )
    predictor = Predictor(
        broadcast_words.cast(pa.large_binary()),
        broadcast_counts,
        len(vocab_counts),
        network,
    )
    if n_texts:
        n_tokens = n_texts + n_words
        warm_up_sample = bounded_sample(
            docs, -(-n_texts * _WARM_UP_TOKENS // n_tokens), "doc_id"
        )
        predictor = _train_pass(
            predictor, warm_up_sample, min(n_tokens, _WARM_UP_TOKENS)
        )
        for _ in range(epochs):
            predictor = _train_pass(predictor, docs, n_tokens)
    return LanguageModel(word_counts, n_texts, n_words, n_distinct_words, predictor)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the log10 probability of the full ``text`` for each row of ``docs``.

    ``score`` comes from the model. ``base_score`` is an add-one smoothed unigram baseline over the
    same outcomes: the sum of log10((c + 1) / (N + V + 1)), for a token seen c times among N training
    tokens, V of them distinct. ``n_tokens`` counts the text's tokens, ``n_known`` counts those seen
    in training, and ``train_tokens`` is N. A null or blank text contains only the end token. IDs may
    be null or duplicated.
    """
    broadcast_predictor = broadcast(docs.sparkSession, model.predictor)
    stats_col = apply_text_udf(
        lambda texts: broadcast_predictor.value.tally(texts),
        "n_words bigint, network_score double, log_counts double, n_rare double, "
        "rare_log_counts double, unlisted array<binary>",
        "text",
    )
    text_stats = docs.select("doc_id", stats_col.alias("tally")).select(
        "doc_id", "tally.*"
    )
    text_stats = materialize(
        text_stats.withColumns(
            {"row": F.monotonically_increasing_id(), "n_unlisted": F.size("unlisted")}
        )
    )
    unlisted_words = text_stats.select("row", F.explode("unlisted").alias("word"))
    lookup_stats = (
        skew_safe_join(unlisted_words, model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(F.col("n") + 1)).alias("found_logs"),
        )
    )

    has_end_token = min(model.texts, 1)
    train_tokens = model.texts + model.words
    vocab_counts = model.predictor.counts[: model.predictor.vocabulary_size]
    rare_total = (
        model.words
        - int(vocab_counts.sum())
        + model.distinct_words
        - len(vocab_counts)
        + 1
    )
    n_tokens = F.col("n_words") + 1
    lookup_log_counts = F.zeroifnull("found_logs")
    n_known = (
        F.col("n_words") - F.col("n_unlisted") + F.zeroifnull("n_found") + has_end_token
    )
    base_score = F.col("log_counts") + lookup_log_counts + math.log10(model.texts + 1)
    base_score -= n_tokens * math.log10(
        train_tokens + model.distinct_words + has_end_token + 1
    )
    rare_word_score = (
        F.col("rare_log_counts")
        + lookup_log_counts
        - F.col("n_rare") * math.log10(rare_total)
    )
    return text_stats.join(lookup_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (F.col("network_score") + rare_word_score).alias("score"),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_blocks(batches):
        words, counts = TokenizedBlock.of(texts).values.value_counts().flatten()
        yield pa.record_batch({"word": words.cast("binary"), "n": counts})


def _collect_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect short words by descending count, using the lowest cutoff that fits ``limit``."""
    word_counts = word_counts.filter(F.length("word") <= _MAX_WORD_BYTES)
    # With 16 buckets per doubling of the count, the histogram has at most about a thousand rows.
    bucket = F.floor(F.log2("n") * 16).alias("level")
    min_bucket, cumulative_words = math.inf, 0
    for bucket_id, n_words in sorted(
        word_counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_words += n_words
        if cumulative_words <= limit:
            min_bucket = bucket_id
    frequent_words = word_counts.filter(bucket >= min_bucket).toArrow()
    return frequent_words.sort_by([("n", "descending"), ("word", "ascending")])


def _train_pass(predictor: Predictor, docs: DataFrame, n_tokens: int) -> Predictor:
    """Train one network per partition, then tree-reduce them to a token-weighted average."""
    batch_tokens = int(np.clip(n_tokens // _STEPS_PER_PASS, 256, 16_384))
    broadcast_predictor = broadcast(docs.sparkSession, predictor)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial = broadcast_predictor.value
        partition_id = TaskContext.get().partitionId()
        tokens_seen = 0
        network = _with_state(initial.network, _flatten_state(initial.network))
        rng = np.random.default_rng(partition_id)
        for texts in iter_text_blocks(batches):
            block = TokenizedBlock.of(texts)
            token_ids = initial.tokens(
                block, block.places_in(initial.words[: initial.vocabulary_size])
            )
            network.train(token_ids, batch_tokens, rng)
            tokens_seen += len(token_ids)
        if tokens_seen:
            yield from _serialize_state(
                partition_id, tokens_seen, _flatten_state(network)
            ).to_batches()

    states = docs.select("text").mapInArrow(train_partition, _STATE_SCHEMA)
    states, max_partition_id = materialize_with_metric(states, F.max("node"))
    if max_partition_id is None:
        return predictor
    (merged,) = tree_merge(
        states,
        [],
        max_partition_id + 1,
        _MERGE_FAN_IN,
        lambda g: g.applyInArrow(_average_states, _STATE_SCHEMA),
    ).collect()
    state = np.frombuffer(merged.state, np.float32)
    return replace(predictor, network=_with_state(predictor.network, state))


def _flatten_state(network: LogBilinear) -> np.ndarray:
    return np.concatenate([network.weights, network.squares], axis=None)


def _with_state(network: LogBilinear, state: np.ndarray) -> LogBilinear:
    weights, squares = np.split(state, [network.weights.size])
    return replace(
        network, weights=weights.reshape(network.weights.shape), squares=squares
    )


def _serialize_state(node_id: int, n_tokens: int, state: np.ndarray) -> pa.Table:
    state_bytes = state.astype(np.float32).tobytes()
    return pa.table(
        {
            "node": pa.array([node_id], pa.int32()),
            "tokens": [n_tokens],
            "state": [state_bytes],
        }
    )


def _average_states(states: pa.Table) -> pa.Table:
    token_counts = states["tokens"].to_pylist()
    arrays = (np.frombuffer(state.as_buffer(), np.float32) for state in states["state"])
    weighted_sum = sum(
        count * array.astype(np.float64) for count, array in zip(token_counts, arrays)
    )
    return _serialize_state(
        states["node"][0].as_py(), sum(token_counts), weighted_sum / sum(token_counts)
    )
