"""Utilities for passing whole texts to NumPy in size-bounded blocks and splitting them into words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgebook.functions.columns import as_column

BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 2_048

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def to_utf8(text: Column | str) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit("")).cast("binary")


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` to blocks of texts as an Arrow UDF, producing one value per text.

    ``func`` receives a list of UTF-8 texts, with nulls replaced by empty bytes, followed by an
    Arrow array of the same rows for each of ``extra_cols``.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _iter_block_slices(texts):
                yield func(
                    texts[row_slice].to_pylist(),
                    *(column[row_slice] for column in columns),
                )

    return F.arrow_udf(process_batches, return_type)(to_utf8(text), *extra_cols)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Yield blocks of texts from each batch's first column, which must come from ``to_utf8``."""
    for batch in batches:
        for row_slice in _iter_block_slices(batch[0]):
            yield batch[0][row_slice].to_pylist()


@dataclass(frozen=True)
class TokenizedBlock:
    """The words in a block of texts, in order and with ASCII letters lowercased."""

    values: pa.Array
    counts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], separators: bytes = WHITESPACE) -> TokenizedBlock:
        """Split on ``separators``. ``counts`` is per text; ``starts`` are byte offsets into it."""
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        joined = b" ".join([b"", *texts, b""]).translate(translation_table.lower())
        in_word = np.frombuffer(joined, np.uint8) != ord(" ")
        bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = bounds[::2], bounds[1::2]
        text_offsets = offsets([len(text) + 1 for text in texts]) + 1
        counts = np.diff(np.searchsorted(starts, text_offsets))
        values = split_at_offsets(joined, np.append(bounds, len(joined))).take(
            np.arange(0, len(bounds), 2)
        )
        return cls(
            values, counts, starts - np.repeat(text_offsets[:-1], counts), ends - starts
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if it is out of vocabulary."""
        return pc.index_in(self.values, vocabulary).fill_null(-1).to_numpy()

    def with_ends(self, word_values: np.ndarray, end: int) -> np.ndarray:
        """Insert the ``end`` marker into ``word_values`` after the words of each text."""
        return np.insert(word_values, np.cumsum(self.counts), end)


def offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_at_offsets(data: bytes, cuts: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets in ``cuts``."""
    buffers = [
        None,
        pa.py_buffer(cuts.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, sizes) -> pa.Array:
    """Group ``values`` into an Arrow array of consecutive lists with the given ``sizes``."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices within the block size limits. An oversized text gets its own block."""
    byte_offsets = offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_end = (
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + BLOCK_BYTES, "right"
                )
            )
            - 1
        )
        end = min(max(max_end, start + 1), start + BLOCK_ROWS)
        yield slice(start, end)
        start = end
