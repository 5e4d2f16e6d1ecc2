"""Detect whether a text's spelling matches any of the training languages.

A classifier's probabilities sum to one, so they cannot flag an unknown language. N-gram coverage,
the fraction of a text's byte n-grams that also occur in the training sample, can.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pledgebook.llm.texts import offsets

_NGRAM_BYTES = 5
_HASH_BITS = 24
# Vocabulary varies by topic, so a text only needs this fraction of the held-out coverage.
_TOLERANCE = 0.75
_LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class SpellingModel:
    """A bitset of the n-gram hashes ``seen`` in training, and a new document's expected coverage.

    ``held_out`` is the fraction of a sampled document's n-grams that also occur in other documents,
    for the language where that is lowest. A small sample therefore gives a lenient threshold.
    """

    seen: np.ndarray
    held_out: float

    @classmethod
    def learn(
        cls, texts: list[bytes], labels: np.ndarray, doc_keys: np.ndarray
    ) -> SpellingModel:
        """Fit the model on excerpts, given each one's language index and document key."""
        hashes, counts = _hash_ngrams(texts)
        doc_keys = np.unique(doc_keys, return_inverse=True)[1]
        doc_hashes = np.unique(np.repeat(doc_keys, counts) << _HASH_BITS | hashes) % (
            1 << _HASH_BITS
        )
        distinct, doc_freqs = np.unique(doc_hashes, return_counts=True)
        is_shared, labels = np.isin(hashes, distinct[doc_freqs > 1]), np.repeat(
            labels, counts
        )
        coverage = [is_shared[labels == label].mean() for label in np.unique(labels)]
        seen = np.zeros(1 << _HASH_BITS, bool)
        seen[distinct] = True
        return cls(
            np.packbits(seen, bitorder="little"), float(min(coverage, default=0))
        )

    def recognises(self, texts: list[bytes]) -> np.ndarray:
        """Return whether each text's n-gram coverage meets the threshold.

        Coverage may fall short by 2 / sqrt(distinct n-grams), which is at least four standard
        errors, so a few rare words never cause a rejection, however often they are repeated.
        """
        hashes, counts = _hash_ngrams(texts)
        unseen = np.flatnonzero(
            self.seen[hashes >> 3] >> (hashes & 7).astype(np.uint8) & 1 == 0
        )
        coverage = 1 - np.diff(np.searchsorted(unseen, offsets(counts))) / np.maximum(
            counts, 1
        )
        shortfalls = _TOLERANCE * self.held_out - coverage
        starts = offsets(counts)
        for i in np.flatnonzero(shortfalls > 0):
            shortfalls[i] -= 2 / np.sqrt(
                len(np.unique(hashes[starts[i] : starts[i + 1]]))
            )
        return shortfalls <= 0


def _hash_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all byte n-grams within space-padded words, and the count per text."""
    joined = b" ".join([b"", *texts, b" " * _NGRAM_BYTES]).translate(
        _LETTER_TRANSLATION_TABLE
    )
    ngrams = sliding_window_view(np.frombuffer(joined, np.uint8), _NGRAM_BYTES)
    hashes = np.zeros(len(ngrams), np.uint32)
    in_word = np.ones(len(ngrams), bool)
    for column in ngrams.T:
        hashes += column
        hashes *= np.uint32(0x9E3779B1)
    for column in ngrams.T[1:-1]:
        in_word &= column != ord(" ")
    starts = np.flatnonzero(in_word)
    counts = np.diff(
        np.searchsorted(starts, offsets([len(text) + 1 for text in texts]))
    )
    return hashes[starts] >> (32 - _HASH_BITS), counts
