"""Read and write tokenized corpora as ORC, with one ``doc_id``, ``token_ids`` row per document.

Files are range-partitioned and sorted by id. ORC stores the ids, list lengths and tokens as
run-length encoded integers, in stripes that Spark reads in parallel. Each stripe has a row index
with min/max statistics and a Bloom filter on ``doc_id`` for every row group, so a lookup decodes
only the row groups that may contain the requested documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.llm.texts import offsets
from pledgebook.llm.tokenization import token_ids
from pledgebook.operators.running import with_running_aggregates, total
from pledgebook.session import materialize, session_settings

_SCHEMA = "doc_id bigint, token_ids array<int>"
# Each row holds thousands of token ids, so use much smaller read and write batches than usual.
_ROWS_PER_BATCH = "256"


def write_token_files(
    docs_df: DataFrame,
    path: str,
    encoder: Broadcast,
    *,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1_000,
    false_positive_rate: float = 0.01,
) -> None:
    """Tokenize each row's full ``text`` and write the result to ``path``, which must not exist.

    A null text encodes to just the end token. Null ids sort first, duplicate rows are kept, and
    rows with the same id are ordered by a hash of their text. Spark commits the files, so executor
    loss leaves no partial files. The shuffle runs before tokenization because texts are smaller
    than their tokens.
    """
    sort_keys = ["doc_id", F.xxhash64("text")]
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": _ROWS_PER_BATCH,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": false_positive_rate,
    }
    encoded_df = (
        docs_df.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", token_ids("text", encoder).alias("token_ids"))
    )
    settings = {"spark.sql.orc.columnarWriterBatchSize": _ROWS_PER_BATCH}
    with session_settings(docs_df.sparkSession, settings):
        encoded_df.write.options(**options).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all documents, or only ``doc_ids``. Filters on ``doc_id`` use the ORC indexes."""
    df = spark.read.schema(_SCHEMA).orc(path)
    return df if doc_ids is None else df.filter(F.col("doc_id").isin(list(doc_ids)))


def build_token_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Build a manifest with ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` per stored row.

    ``start`` is the total number of tokens in all preceding rows, with files ordered by part number.
    """

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        return compute_checksums(
            ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
        )

    # Sort by name length first, because part numbers above 99,999 exceed the five-digit padding.
    sort_keys = [F.length("file_name"), "file_name", "file_block_start", "row"]
    df = read_token_files(spark, path).select(
        "doc_id",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.size("token_ids").cast("long").alias("n_tokens"),
        checksum("token_ids").alias("ids_crc32"),
    )
    settings = {
        "spark.sql.orc.columnarReaderBatchSize": _ROWS_PER_BATCH,
        "spark.sql.execution.arrow.maxRecordsPerBatch": _ROWS_PER_BATCH,
    }
    with session_settings(spark, settings):
        df = materialize(df.withColumn("row", F.monotonically_increasing_id()))
    return with_running_aggregates(df, [], sort_keys, end=total("n_tokens")).select(
        "doc_id",
        (F.col("end") - F.col("n_tokens")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )


def compute_checksums(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compute the CRC-32 of each consecutive segment of ``ids``, encoded as little-endian uint32."""
    uint32_ids = ids.astype("<u4")
    bounds = pairwise(offsets(sizes).tolist())
    return pa.array(
        [zlib.crc32(uint32_ids[start:end]) for start, end in bounds], pa.int64()
    )
