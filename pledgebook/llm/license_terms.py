"""Unigram and bigram extraction and TF-IDF weighting for license template matching."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.operators.joins import skew_safe_join
from pledgebook.session import materialize, materialize_with_metric

# Boilerplate words that appear in notices regardless of the license.
LICENSE_STOP_WORDS = (
    "a an and are available code distributed file identifier is it licence licenced "
    "license licensed of program project provided released software source spdx terms the this "
    "under v version work"
).split()
NUMBER_PATTERN = r"\d++(?:\.\d++)?"

_COPYRIGHT_LINE_PATTERN = r"(?m:^)[ \t#*/;-]*+copyright +(?:\(c\)|©|\d)[^\n]*+\n"


@dataclass(frozen=True)
class TemplateIndex:
    """Distinct templates with term frequencies (``terms``) and document frequencies (``holders``)."""

    templates: DataFrame
    count: int
    terms: DataFrame
    holders: DataFrame

    @classmethod
    def of(cls, templates: DataFrame) -> TemplateIndex:
        """Build an index from a DataFrame with ``license`` and ``text`` columns."""
        template_key = F.struct("license", passage_id()).alias("template")
        templates = (
            templates.dropna(subset=["license", "text"])
            .select(template_key, "text")
            .distinct()
        )
        templates, n_templates = materialize_with_metric(templates, F.count("*"))
        terms = materialize(count_terms(templates, "template"))
        doc_frequencies = materialize(
            terms.groupBy("term").agg(F.count("*").alias("df"))
        )
        return cls(templates, n_templates, terms, doc_frequencies)

    def with_idf(self, terms: DataFrame) -> DataFrame:
        """Add the ``idf`` of each ``term``. Terms absent from all templates get the highest IDF."""
        idf = 1 + F.ln((1 + self.count) / (1 + F.zeroifnull("df")))
        return (
            skew_safe_join(terms, self.holders, "term", "left")
            .withColumn("idf", idf)
            .drop("df")
        )


def term_weight(tf: Column) -> Column:
    """Compute the sublinear TF-IDF weight from ``tf`` and the row's ``idf`` column."""
    return F.when(tf > 0, (1 + F.ln(tf)) * F.col("idf")).otherwise(0.0)


def passage_id() -> Column:
    """Return the MD5 hash of ``text`` as ``passage``."""
    return F.md5("text").alias("passage")


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` so Spark doesn't put too many highly compressible rows in one task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def strip_copyright_lines(text: Column | str) -> Column:
    """Lowercase ``text`` and remove lines that name a copyright holder."""
    return F.regexp_replace(F.lower(text), _COPYRIGHT_LINE_PATTERN, " ")


def normalize_license_text(text: Column | str) -> Column:
    """Lowercase ``text`` and normalize versions so "GPLv3" and "GPL 3.0" yield the same tokens."""
    return F.regexp_replace(F.lower(text), r"(?<=\d)\.0\b|v(?=\d)", " ")


def tokenize_words(text: Column | str) -> Column:
    """Split ``text`` into an ordered array of words, excluding ``LICENSE_STOP_WORDS``."""
    words = F.regexp_extract_all(
        normalize_license_text(text), F.lit(rf"\p{{L}}++|{NUMBER_PATTERN}"), 0
    )
    return F.filter(words, lambda word: ~word.isin(LICENSE_STOP_WORDS))


def unigrams_and_bigrams(words_col: str) -> Column:
    """Return the words in an array column, followed by their bigrams."""
    next_words = F.slice(words_col, 2, F.size(words_col))
    bigrams = F.zip_with(words_col, next_words, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words_col, F.array_compact(bigrams))


def count_terms(texts: DataFrame, key: str) -> DataFrame:
    """Count the occurrences of each unigram and bigram per ``key``."""
    return (
        texts.select(key, tokenize_words(strip_copyright_lines("text")).alias("words"))
        .select(key, F.explode(unigrams_and_bigrams("words")).alias("term"))
        .groupBy(key, "term")
        .agg(F.count("*").alias("tf"))
    )
