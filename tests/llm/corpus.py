"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pledgebook.sources.frames import create_small_df

SYLLABLES = {
    "north": "th ing er wh ly and st ea".split(),
    "south": "ción ñ os ll que ado rr mi".split(),
    "west": "eau è oi ment ç aux tre é".split(),
    "east": "жи во ст на ли ка щу ре".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "12345 !!!",
    "ÉCOLE école İ ß\u00a0no\u2003break",
    "日本語のテキスト 🙂 e\u0301",
    "nul\x00inside \x1c\x85 control",
    "w" * 3_000,
    "again " * 70_000,
]


def generate_prose(seed: int, num_words: int = 80, language: str = "north") -> str:
    """Generate sentences of synthetic words from the given language's syllables."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return (
        " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize() + "."
    )


def make_dataframe(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, using the documents schema by default."""
    return create_small_df(spark, rows, StructType.fromDDL(schema))


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Return edge-case text rows, then a duplicated row, its ID with different text, and a null ID."""
    duplicate = (first_id + 100, generate_prose(first_id))
    extra_rows = [
        duplicate,
        duplicate,
        (duplicate[0], generate_prose(first_id + 1)),
        (None, generate_prose(first_id + 2)),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *extra_rows]
