"""Test chunked tokenization against the tokenizers library, and the ORC round trip."""

from __future__ import annotations

import json
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pledgebook.llm import tokenization
from pledgebook.llm.jobs import FILE_TOKENIZER, PACKING_TOKENIZER, named_encoder
from pledgebook.llm.token_files import (
    read_token_files,
    build_token_manifest,
    write_token_files,
)
from pledgebook.llm.tokenization import TextEncoder
from pledgebook.session import session_settings
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_dataframe, make_edge_case_rows, generate_prose

FRAGMENTS = [*" \n\t\x00\x1c\x85\xa0\u2003\u3000\u0301.,!'|<aZ7éΣİ日🙂", "  ", "'s"]
FRAGMENTS += ["'ll", "word", "<|endoftext|>", "<|startoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


def assert_encodes_like(
    encoder: TextEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, lengths = encoder.encode([text.encode() for text in texts])
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert [row.tolist() for row in np.split(ids, np.cumsum(lengths)[:-1])] == expected


@pytest.fixture(scope="module", params=[FILE_TOKENIZER, PACKING_TOKENIZER])
def encoders(request, tokenizer_dir):
    config_json = (tokenizer_dir / request.param).read_text("utf-8")
    return TextEncoder(config_json, 0), Tokenizer.from_str(config_json)


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    assert encoders[0]._is_chunkwise
    assert_encodes_like(*encoders, texts)


def test_chunk_cache_eviction_does_not_change_encoding(encoders, monkeypatch):
    monkeypatch.setattr(tokenization, "_MEMORY_BYTES", 2_000)
    for seed in range(4):
        assert_encodes_like(
            *encoders, [generate_prose(seed, 600), "", generate_prose(seed, 50, "west")]
        )


def test_context_dependent_tokenizer_falls_back_to_full_text(tokenizer_dir):
    config = json.loads((tokenizer_dir / FILE_TOKENIZER).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    assert_encodes_like(
        TextEncoder(config_json, 0),
        Tokenizer.from_str(config_json),
        ["One, two.", "", "x"],
    )


def test_token_files_contain_all_documents_sorted_by_id(
    spark, tmp_path, tokenizer_dir, with_clashes
):
    rows = [
        *((n * 37 % 101 - 5, generate_prose(n, n)) for n in range(101)),
        *make_edge_case_rows(),
    ]
    path = tmp_path / "tokens"
    docs = with_clashes(make_dataframe(spark, rows))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs, str(path), named_encoder(spark, FILE_TOKENIZER))
        manifest = build_token_manifest(spark, str(path)).collect()

    files = sorted(path.glob("*.orc"))
    stored_rows = [
        tuple(row.values())
        for file in files
        for row in orc.read_table(file).to_pylist()
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / FILE_TOKENIZER))
    assert len(files) > 1 and all(ids[-1] == 0 for _, ids in stored_rows)
    assert [doc_id for doc_id, _ in stored_rows] == [
        None,
        *sorted(row[0] for row in rows[:-1]),
    ]
    decoded = [(doc_id, tokenizer.decode(ids[:-1])) for doc_id, ids in stored_rows]
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in rows])
    offsets = accumulate((len(ids) for _, ids in stored_rows), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), offset in zip(stored_rows, offsets)
    ]
    assert_same_rows(manifest, expected)


def test_stripes_are_read_in_parallel_and_pruned_by_index_and_bloom_filter(
    spark, tmp_path
):
    path = str(tmp_path / "tokens")
    docs = spark.range(0, 24_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) AS text"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            docs, path, named_encoder(spark, FILE_TOKENIZER), stripe_bytes=400_000
        )
    (file,) = (tmp_path / "tokens").glob("*.orc")
    assert (
        orc.ORCFile(file).nstripes > 2 and orc.ORCFile(file).row_index_stride == 1_000
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200000"}):
        partition_counts = (
            read_token_files(spark, path)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(partition_counts) > 2
        and sum(count for _, count in partition_counts) == 12_000
    )

    def count_matched_and_scanned_rows(doc_id):
        lookup_df = read_token_files(spark, path, [doc_id])
        num_matched = len(lookup_df.collect())
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return num_matched, scan.metrics().apply("numOutputRows").value()

    num_matched, num_scanned = count_matched_and_scanned_rows(5_000)
    assert num_matched == 1 and num_scanned <= 1_000
    # This missing ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(5_001) == (0, 0)


def test_empty_corpus_produces_empty_manifest(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(
        make_dataframe(spark, []), path, named_encoder(spark, FILE_TOKENIZER)
    )
    assert build_token_manifest(spark, path).isEmpty()
