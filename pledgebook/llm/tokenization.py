"""Encode whole texts as token ids using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats. If a tokenizer is known never to use context across certain
boundaries, texts are split at those boundaries, each distinct *chunk* is encoded once per worker,
and the ids are gathered with Arrow. The result is identical to encoding each text in one call.
All other tokenizers fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import AddedToken, Tokenizer

from pledgebook.llm.cluster import broadcast
from pledgebook.llm.texts import (
    to_list_array,
    offsets,
    split_at_offsets,
    apply_text_udf,
)

# Tokenizer steps that give the same result whether applied per chunk or to the whole text.
_CHUNKWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_MAPPERS = ({"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},)

# Texts are split before a space that precedes a word, and between a word and a punctuation mark.
# Among non-ASCII UTF-8 lead bytes, only C2 and E1 to E3 can start a whitespace character.
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_BEGINS_WORD, _ENDS_WORD, _IS_MARK = (
    bytes(byte in byte_class for byte in range(256))
    for byte_class in (
        bytes([*_ALPHANUMERIC, *range(0xC3, 0xE1), *range(0xE4, 0xF5)]),
        _ALPHANUMERIC,
        b"\n!#$%&*,.:;?",
    )
)

_SEPARATOR = "\0"
_CHUNKS_PER_CALL = 256
_MEMORY_BYTES = 24 << 20


class TextEncoder:
    """Encodes blocks of texts within a task, using a size-bounded cache of encoded chunks."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._definition = tokenizer_json
        self._end_id = end_id
        self._is_chunkwise = _is_chunkwise(json.loads(tokenizer_json))
        self._plain = self._separating = None
        self._chunks = pa.array([], pa.large_binary())
        self._chunk_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with the end token after each text, and per-text counts."""
        if self._plain is None:
            self._load()
        if self._is_chunkwise:
            chunks, text_offsets = _split_into_chunks(texts)
            encoded = self._recall(chunks)
        else:
            encoded = self._encode_each(texts)
            text_offsets = np.arange(len(texts) + 1)
        token_offsets = encoded.offsets.to_numpy()[text_offsets]
        ids = np.insert(encoded.flatten().to_numpy(), token_offsets[1:], self._end_id)
        return ids, np.diff(token_offsets) + 1

    def _load(self) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._plain, self._separating = (
            Tokenizer.from_str(self._definition) for _ in range(2)
        )
        for tokenizer in (self._plain, self._separating):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self._separating.add_tokens([AddedToken(_SEPARATOR, normalized=False)])

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Look up each chunk's token ids in the cache, encoding any misses.

        The newest entries are evicted first, because chunks seen early tend to be frequent.
        """
        while self._chunks.nbytes + self._chunk_ids.nbytes > _MEMORY_BYTES:
            new_size = len(self._chunks) * 7 // 8
            self._chunks, self._chunk_ids = (
                self._chunks[:new_size],
                self._chunk_ids[:new_size],
            )
        dict_encoded = chunks.dictionary_encode()
        # Probe the block's few distinct chunks with the cached ones to keep the hash table small.
        dict_indices = (
            pc.index_in(self._chunks, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_chunks = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(new_chunks)
        )
        new_ids = [
            self._encode_together(
                new_chunks[start : start + _CHUNKS_PER_CALL].to_pylist()
            )
            for start in range(0, len(new_chunks), _CHUNKS_PER_CALL)
        ]
        self._chunks, self._chunk_ids = (
            pa.concat_arrays([self._chunks, new_chunks]),
            pa.concat_arrays([self._chunk_ids, *new_ids]),
        )
        return self._chunk_ids.take(cache_indices).take(dict_encoded.indices)

    def _encode_together(self, chunks: list[bytes]) -> pa.Array:
        """Encode chunks in one call using a separator token, or one by one if any contains it."""
        joined = _SEPARATOR.encode().join([*chunks, b""]).decode(errors="replace")
        (encoding,) = self._separating.encode_batch_fast(
            [joined], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        is_separator = ids == self._separating.token_to_id(_SEPARATOR)
        if is_separator.sum() != len(chunks):
            return self._encode_each(chunks)
        return to_list_array(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )

    def _encode_each(self, texts: list[bytes]) -> pa.Array:
        strings = (text.decode(errors="replace") for text in texts)
        ids = (
            self._plain.encode(text, add_special_tokens=False).ids for text in strings
        )
        return pa.array([np.array(row, np.int32) for row in ids], pa.list_(pa.int32()))


def load_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int = 0
) -> Broadcast:
    """Load a tokenizer from a file local to the application and broadcast it to the executors.

    The encoder appends ``end_id`` to each text. It does not truncate, pad or add other special
    tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        return broadcast(spark, TextEncoder(file.read(), end_id))


def token_ids(text: Column | str, encoder: Broadcast) -> Column:
    """Encode a whole text as token ids followed by the end token. Null is treated as empty."""
    return apply_text_udf(
        lambda texts: to_list_array(*encoder.value.encode(texts)), "array<int>", text
    )


def _split_into_chunks(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return all chunks, plus the index of each text's first chunk followed by the chunk count."""
    joined = b"".join(texts)
    byte_offsets = offsets([len(text) for text in texts])
    begins_word, ends_word, is_punctuation = (
        np.frombuffer(joined.translate(table), bool)
        for table in (_BEGINS_WORD, _ENDS_WORD, _IS_MARK)
    )
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[:-2] = (np.frombuffer(joined, np.uint8)[:-1] == ord(" ")) & begins_word[
        1:
    ]
    is_boundary[1:-1] |= ends_word[:-1] & is_punctuation[1:]
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_at_offsets(joined, boundaries), np.searchsorted(
        boundaries, byte_offsets
    )


def _is_chunkwise(config: dict) -> bool:
    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return config[stage].get(steps_key, [config[stage]]) if config[stage] else []

    def all_supported(steps: list[dict], supported: tuple[dict, ...]) -> bool:
        return all(any(step | spec == step for spec in supported) for step in steps)

    def is_chunk_safe(token: dict) -> bool:
        uses_context = any(
            token[key] for key in ("single_word", "lstrip", "rstrip", "normalized")
        )
        probe_text = "a{0}a{0} {0}".format(token["content"]).encode()
        return not uses_context and len(_split_into_chunks([probe_text + b"."])[0]) == 1

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all_supported(get_steps("normalizer", "normalizers"), _CHUNKWISE_NORMALIZERS)
        and all_supported(pre_tokenizers[:1] or [{}], _WORD_SPLITTERS)
        and all_supported(pre_tokenizers[1:], _BYTE_MAPPERS)
        and all(map(is_chunk_safe, config["added_tokens"]))
        and not config["model"].get("dropout")
    )
