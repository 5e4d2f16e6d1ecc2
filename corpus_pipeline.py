"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory, from which it can read labels or benchmark items. All stages but the last filter rows
without modifying them. Run with ``spark-submit corpus_pipeline.py --data FOLDER --output FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from pledgebook.llm import jobs
from pledgebook.llm.decontamination import drop_contaminated
from pledgebook.llm.language_id import (
    filter_identified_languages,
    train_language_identifier,
)
from pledgebook.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from pledgebook.llm.quality import filter_high_quality
from pledgebook.llm.simhash import drop_near_duplicates
from pledgebook.llm.tables import in_fold, read_table
from pledgebook.session import build_session, materialize, release


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not in one of the corpus languages."""
    identifier = train_language_identifier(
        docs.filter(~in_fold(*jobs.LANGUAGE_HOLDOUT))
    )
    return filter_identified_languages(docs, identifier)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score like the examples labelled as low quality."""
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(*jobs.QUALITY_HOLDOUT))
    return filter_high_quality(docs, labels)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, split them into pieces and pack the pieces into sequences."""
    encoder = jobs.named_encoder(spark, jobs.PACKING_TOKENIZER)
    return pack_pieces(
        split_into_pieces(docs, encoder, jobs.SEQUENCE_CAPACITY), jobs.SEQUENCE_CAPACITY
    )


STAGES = [
    ("language_id", filter_by_language),
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, saving each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
