"""Feature extraction for the quality classifier, for texts of any language or length."""

from __future__ import annotations

import string
import zlib

import numpy as np

# Bytes grouped by their role in prose. The remaining control bytes form one final class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"'\"`-",
    b"()[]{}<>",
    b"|/\\_",
    b"#$%&*+=@^~",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (i for i, members in enumerate(_BYTE_CLASSES) if byte in members),
        _NUM_BYTE_CLASSES - 1,
    )
    for byte in range(256)
)
_NUM_STATISTICS = 7
_NUM_WORD_BUCKETS = 1_024

# Feature vector layout: style features first, then hashed word features.
NUM_STYLE_FEATURES = _NUM_STATISTICS + _NUM_BYTE_CLASSES**2
NUM_FEATURES = NUM_STYLE_FEATURES + _NUM_WORD_BUCKETS


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one row per full text: length and repetition, byte-class bigrams and hashed words."""
    return np.array([_featurize_text(text) for text in texts], np.float32).reshape(
        -1, NUM_FEATURES
    )


def _featurize_text(text: bytes) -> np.ndarray:
    classes = np.frombuffer((b"\n%b\n" % text).translate(_BYTE_CLASS_LOOKUP), np.uint8)
    bigrams = np.bincount(
        classes[:-1] * _NUM_BYTE_CLASSES + classes[1:], minlength=_NUM_BYTE_CLASSES**2
    ) / (len(text) + 1)
    hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
    num_words = max(len(hashes), 1)
    buckets = np.bincount(hashes % _NUM_WORD_BUCKETS, minlength=_NUM_WORD_BUCKETS)
    lines = [line for line in text.splitlines() if line]
    stats = (
        np.log1p(len(hashes)) / 10,
        np.log1p(len(text) / num_words) / 3,
        _count_duplicates(hashes) / num_words,
        _count_duplicates((hashes[:-2] << 30) ^ (hashes[1:-1] << 15) ^ hashes[2:])
        / num_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / num_words,
        max(buckets.max() - 1, 0) / num_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    )
    return np.concatenate(
        [stats, np.sqrt(bigrams), np.sqrt(buckets / num_words)], dtype=np.float32
    )


def _count_duplicates(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return np.count_nonzero(sorted_values[1:] == sorted_values[:-1])
