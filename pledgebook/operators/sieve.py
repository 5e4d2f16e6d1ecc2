"""Pre-filter a wide table at scan time so that a join shuffles few unmatched rows.

A semi join does this only while its keys fit in a broadcast; otherwise it shuffles every row. This
Bloom filter has a bounded size regardless of key count. More keys only raise the false positive
rate (under 1% at a million keys), and the subsequent join drops the false positives.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.session import materialize

WORDS = 1 << 19


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over the ``on`` columns: two bits per key in at most ``WORDS`` 64-bit words.

    Null is treated as a regular key. Filtered DataFrames must have the same key column types.
    """

    on: tuple[str, ...]
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, *on: str) -> KeyBloomFilter:
        """Build a filter from ``keys``, which may contain duplicates."""
        word_index, mask = _place(on)
        return cls(
            on,
            keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits")),
        )

    def saved(self) -> KeyBloomFilter:
        """Return a materialized copy of this filter for reuse."""
        return replace(self, words=materialize(self.words))

    def likely(self, rows: DataFrame) -> DataFrame:
        """Return all ``rows`` whose key matches the filter, including false positive keys."""
        return self._joined(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is definitely absent, the complement of ``likely``."""
        return self._joined(rows, "left_anti")

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, mask = _place(self.on)
        is_match = (F.col("_word") == word_index) & (
            mask.bitwiseAND(F.bitwise_not("_bits")) == 0
        )
        return rows.join(F.broadcast(self.words), is_match, how)


def _place(on: tuple[str, ...]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("long")
    shifts = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (58, 52)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", one, shift) for shift in shifts
    )
    return key_hash.bitwiseAND(WORDS - 1), first_bit.bitwiseOR(second_bit)
