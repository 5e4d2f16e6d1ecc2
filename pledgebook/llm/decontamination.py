"""Detect and remove benchmark contamination in training documents.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
*window* is an n-gram of ``window_words`` words from a benchmark item, or the entire item if it is
shorter. The window hashes are broadcast, every document n-gram is looked up, and each hash match is
verified word by word. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.cluster import broadcast
from pledgebook.llm.texts import (
    NON_ALPHANUMERIC,
    TokenizedBlock,
    to_list_array,
    offsets,
    to_struct_array,
    apply_text_udf,
    to_utf8,
)
from pledgebook.operators.running import with_running_aggregates, total
from pledgebook.session import materialize

WINDOW_WORDS = 10
# Maximum bytes of benchmark items per broadcast. The resulting index is about eight times as large.
MAX_INDEX_BYTES = 8 << 20

_SPANS_SCHEMA = (
    "array<struct<first_word: bigint, words: bigint, start: bigint, end: bigint>>"
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WindowIndex:
    """Index of the distinct windows in a set of benchmark items, sorted by hash.

    ``words`` stores all items as 1-based ``vocabulary`` indices, with a 0 terminating each item. A
    window is a start offset and a length into ``words``. ``items`` lists the items containing each
    window as indices into ``item_ids``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: pa.Array
    item_ids: pa.Array

    @classmethod
    def of(
        cls, item_ids: pa.Array, texts: list[bytes], window_words: int
    ) -> WindowIndex:
        """Build an index from the given benchmark items."""
        tokenized = TokenizedBlock.of(texts, NON_ALPHANUMERIC)
        vocabulary = tokenized.values.unique()
        words = tokenized.with_ends(tokenized.places_in(vocabulary) + 1, 0)
        window_batches = []
        for length, starts, hashes in _hash_ngrams(words, window_words):
            is_window = (words[starts - 1] == 0) & (words[starts + length] == 0)
            is_window |= length == window_words
            window_batches.append(
                (hashes[is_window], starts[is_window], np.full(is_window.sum(), length))
            )
        hashes, starts, lengths = map(np.concatenate, zip(*window_batches))
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order]
        lengths = lengths[order]
        is_new = np.ones(len(order), bool)
        is_new[1:] = ~_ngrams_equal(
            words, starts[1:], lengths[1:], words, starts[:-1], lengths[:-1]
        )
        item_indices = (
            np.searchsorted(offsets(tokenized.counts + 1), starts, "right") - 1
        )
        items = to_list_array(
            item_indices, np.diff(np.flatnonzero(is_new), append=len(order))
        )
        windows = (hashes[is_new], starts[is_new], lengths[is_new])
        return cls(vocabulary, words, *windows, items, item_ids)

    def scan(self, texts: list[bytes], previous_spans: pa.Array) -> pa.Array:
        """Return each text's word count, matched item IDs, and spans merged with previous ones."""
        tokenized = TokenizedBlock.of(texts, NON_ALPHANUMERIC)
        words = tokenized.with_ends(tokenized.places_in(self.vocabulary) + 1, 0)
        doc_offsets = offsets(tokenized.counts + 1)
        starts, windows = self._occurrences(words)

        previous = previous_spans.flatten()
        previous_offsets = np.repeat(
            doc_offsets[:-1], previous_spans.value_lengths().to_numpy()
        )
        all_starts = np.concatenate(
            [starts, previous_offsets + previous.field("first_word").to_numpy()]
        )
        all_lengths = np.concatenate(
            [self.lengths[windows], previous.field("words").to_numpy()]
        )
        span_starts, span_ends = _merge_intervals(
            all_starts, all_starts + all_lengths, len(words)
        )
        span_docs = np.searchsorted(doc_offsets, span_starts, "right") - 1
        last_words = span_ends - 1 - span_docs
        spans = to_struct_array(
            first_word=span_starts - doc_offsets[span_docs],
            words=span_ends - span_starts,
            start=tokenized.starts[span_starts - span_docs],
            end=tokenized.starts[last_words] + tokenized.lengths[last_words],
        )

        match_docs, windows = _unique_pairs(
            np.searchsorted(doc_offsets, starts, "right") - 1, windows
        )
        window_items = self.items.take(windows)
        match_docs = np.repeat(match_docs, window_items.value_lengths().to_numpy())
        match_docs, items = _unique_pairs(match_docs, window_items.flatten().to_numpy())
        return to_struct_array(
            n_words=tokenized.counts,
            item_ids=to_list_array(
                self.item_ids.take(items), np.bincount(match_docs, minlength=len(texts))
            ),
            spans=to_list_array(spans, np.bincount(span_docs, minlength=len(texts))),
        )

    def _occurrences(self, words: np.ndarray) -> np.ndarray:
        """Return all matches as two rows: start offsets in ``words``, and window indices."""
        matches = [np.zeros((2, 0), np.int64)]
        counts_by_length = np.bincount(self.lengths)
        for length, starts, hashes in _hash_ngrams(words, len(counts_by_length) - 1):
            if not counts_by_length[length]:
                continue
            windows = np.searchsorted(self.hashes, hashes)
            # Probe consecutive entries while the hash matches, to handle hash collisions.
            while len(windows):
                is_hit = self.hashes.take(windows, mode="clip") == hashes
                is_hit &= windows < len(self.hashes)
                starts = starts[is_hit]
                hashes = hashes[is_hit]
                windows = windows[is_hit]
                candidates = (self.words, self.starts[windows], self.lengths[windows])
                is_exact_match = _ngrams_equal(words, starts, length, *candidates)
                matches.append(
                    np.stack([starts[is_exact_match], windows[is_exact_match]])
                )
                windows = windows + 1
        return np.hstack(matches)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with the overlap of their ``text`` and ``benchmark`` (``item_id``, ``text``).

    Adds or overwrites these columns: ``n_words``; ``n_hit``, the number of words covered by a
    matching window; ``item_ids``, distinct and sorted as strings; and ``spans``, the ranges of
    matched words, each with ``first_word``, ``words``, and UTF-8 byte offsets ``start`` and ``end``.

    Null texts have no words. Items with a null ID still match but are omitted from ``item_ids``.
    Duplicate items count once, and duplicate documents are preserved. A benchmark larger than
    ``max_index_bytes`` is broadcast in chunks that exceed that size by at most one item, with one
    pass over ``docs`` per chunk.
    """
    scanned = _scan_documents(docs, benchmark, window_words, max_index_bytes)
    new_columns = {
        "n_words": F.col("n_words"),
        "n_hit": F.aggregate(
            "spans.words", F.lit(0).cast("long"), lambda acc, x: acc + x
        ),
        "item_ids": F.sort_array(F.array_compact("item_ids")),
        "spans": F.col("spans"),
    }
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return scanned.select(row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows in which ``with_contamination`` finds no match, unchanged."""
    return (
        _scan_documents(docs, benchmark, **options)
        .filter(F.size("spans") == 0)
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the ``with_contamination`` spans from ``text``, preserving all rows and null texts."""
    text = F.col("row.text").cast("binary")
    clean_segments = F.zip_with(
        F.array_prepend("spans.end", F.lit(0).cast("long")),
        F.array_append("spans.start", F.length(text).cast("long")),
        lambda start, end: F.substring(
            text, start.cast("int") + 1, (end - start).cast("int")
        ),
    )
    clean_text = F.when(
        text.isNotNull(), F.array_join(clean_segments.cast("array<string>"), "")
    )
    scanned = _scan_documents(docs, benchmark, **options)
    return scanned.select(
        F.col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return each document as a ``row`` struct alongside ``n_words``, ``item_ids`` and ``spans``."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1.")
    scanned = docs.select(
        F.struct("*").alias("row"),
        F.array().cast("array<string>").alias("item_ids"),
        F.array().cast(_SPANS_SCHEMA).alias("spans"),
    )
    for chunk_index, chunk in enumerate(_parts(benchmark, max_index_bytes)):
        ids = chunk["item_id"].combine_chunks()
        texts = chunk["text"].to_pylist()
        scan_result = _build_scan_column(
            broadcast(docs.sparkSession, WindowIndex.of(ids, texts, window_words))
        )
        # Materialize between passes so that a task never holds more than one index.
        scanned = (materialize(scanned) if chunk_index else scanned).select(
            "row",
            scan_result["n_words"].alias("n_words"),
            F.array_union("item_ids", scan_result["item_ids"]).alias("item_ids"),
            scan_result["spans"].alias("spans"),
        )
    return scanned


def _build_scan_column(index: Broadcast) -> Column:
    return_type = f"n_words bigint, item_ids array<string>, spans {_SPANS_SCHEMA}"
    return apply_text_udf(
        lambda texts, spans: index.value.scan(texts, spans),
        return_type,
        "row.text",
        F.col("spans"),
    )


def _parts(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8("text").alias("text")
    ).distinct()
    size = F.length("text") + F.zeroifnull(F.octet_length("item_id")) + 1
    total_bytes = items.agg(F.sum(size)).first()[0] or 0
    if total_bytes <= max_bytes:
        yield items.toArrow()
        return
    items = materialize(
        with_running_aggregates(items, [], ["item_id", "text"], reached=total(size))
    )
    for offset in range(0, total_bytes, max_bytes):
        chunk = items.filter(
            F.col("reached").between(offset + 1, offset + max_bytes)
        ).toArrow()
        if len(chunk):
            yield chunk


def _hash_ngrams(
    words: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length with the start offsets and hashes of its n-grams that contain no 0."""
    starts = np.flatnonzero(words)
    hashes = np.zeros(len(starts), np.uint64)
    for length in range(1, max_length + 1):
        last_words = words[starts + length - 1]
        valid = np.flatnonzero(last_words)
        starts = starts[valid]
        hashes = hashes[valid] + last_words[valid].astype(np.uint64)
        hashes *= _MULTIPLIER
        yield length, starts, hashes


def _ngrams_equal(
    words, starts, lengths, other_words, other_starts, other_lengths
) -> np.ndarray:
    """Return whether each n-gram in ``words`` equals the corresponding one in ``other_words``."""
    is_equal = lengths == other_lengths
    for offset in range(other_lengths.max(initial=0)):
        word = words.take(starts + offset, mode="clip")
        other_word = other_words.take(other_starts + offset, mode="clip")
        is_equal &= (offset >= lengths) | (word == other_word)
    return is_equal


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the merged intervals. All must end before ``size``."""
    coverage = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    )
    boundaries = np.flatnonzero(np.diff(coverage > 0, prepend=False))
    return boundaries[::2], boundaries[1::2]


def _unique_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the ``(left, right)`` pairs."""
    return np.divmod(np.unique((left << 32) + right), 1 << 32)
