"""Jobs that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.llm.decontamination import with_contamination
from pledgebook.llm.extraction import extract_main_text, train_block_classifier
from pledgebook.llm.language_id import train_language_identifier, with_language
from pledgebook.llm.language_model import score_texts, train_language_model
from pledgebook.llm.licenses import scan_licenses
from pledgebook.llm.packing import Capacity, split_into_pieces, pack_pieces
from pledgebook.llm.quality import score_quality
from pledgebook.llm.simhash import cluster_near_duplicates
from pledgebook.llm.tables import in_fold, read_table
from pledgebook.llm.token_files import build_token_manifest, write_token_files
from pledgebook.llm.tokenization import load_encoder
from pledgebook.llm.top_k import quantize_embedding, top_inner_products
from pledgebook.session import new_scratch_path

# (held-out fold, number of folds) for each model.
QUALITY_HOLDOUT = (0, 5)
LANGUAGE_MODEL_HOLDOUT = (2, 7)
LANGUAGE_HOLDOUT = (2, 4)

FILE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_CAPACITY = Capacity(tokens=2_048)


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license that applies to each path in the ``files`` table."""
    return scan_licenses(read_table(spark, data_dir, "files"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of four of five folds."""
    held_out = in_fold(*QUALITY_HOLDOUT)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return score_quality(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    scores = score_texts(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def tokenized_corpus(
    spark: SparkSession,
    data_dir: str,
    token_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files and return their manifest.

    ``token_dir`` defaults to a session-scoped scratch directory.
    """
    token_dir = token_dir or new_scratch_path(spark)
    encoder = named_encoder(spark, FILE_TOKENIZER, tokenizer_dir)
    write_token_files(read_table(spark, data_dir, "documents"), token_dir, encoder)
    return build_token_manifest(spark, token_dir)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for each ID divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_embedding("embedding", scale=1_024).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    text = extract_main_text("html", train_block_classifier(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return the position of each piece."""
    encoder = named_encoder(spark, PACKING_TOKENIZER, tokenizer_dir)
    pieces = split_into_pieces(
        read_table(spark, data_dir, "documents"), encoder, SEQUENCE_CAPACITY
    )
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_CAPACITY)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and summarize the benchmark items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    return with_language(
        docs, train_language_identifier(docs.filter(~held_out))
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def named_encoder(
    spark: SparkSession, file_name: str, tokenizer_dir: str | None = None
) -> Broadcast:
    """Load and broadcast a tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return load_encoder(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
    )
