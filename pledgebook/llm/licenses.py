"""Detect the license of every file in a directory tree, using only Spark built-ins.

A file's *passages* are its leading comment, each sentence containing a license keyword and, for a
license file, its full text. Each distinct passage is compared with the templates once, using a join
on terms to compute the cosine similarity of sparse unigram and bigram TF-IDF vectors.

Template-sized sliding windows are compared the same way: over the full text if it contains a
license keyword, and otherwise over the leading comment or license file. This finds notices of any
length regardless of the surrounding text. A file with no match of its own inherits from the nearest
ancestor folder that has a license file.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.license_templates import RIGHTS_RESERVED, create_standard_templates
from pledgebook.llm.license_terms import (
    TemplateIndex,
    passage_id,
    repartition_by_key,
    count_terms,
    term_weight,
)
from pledgebook.llm.license_windows import match_windows
from pledgebook.operators.joins import skew_safe_join
from pledgebook.session import materialize

# Reported for a license file that matches no template.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^(\w+[-_])?((un)?licen[cs]e|copying)(v?\d)?([-_][\w-]+(\.\d)?)?"
    r"(\.([al]?gpl|apache|bsd|cc0|isc|lesser|lib|mit|mpl)(-?v?\d(\.\d)?)?)?"
    r"(\.(adoc|markdown|md|rst|txt))?$"
)
_LEADING_COMMENT_PATTERN = (
    r"(?s)\A\x{FEFF}?(?:<\?php|<\?xml[^>]*+>)?"
    r'((?:\s*+(?:(?://|#|--|;|%)[^\n]*+|/\*.*?\*/|<!--.*?-->|""".*?"""))++)'
)
_SENTENCE_END_PATTERN = r"(?<=[.!?])(?<!\bv\.)\s++|\n[ \t\r#*/;-]*+\n"
# A text or sentence is a candidate for matching if it contains one of these keywords.
_LICENSE_KEYWORDS = (
    "licen",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
    "cc0",
    "cc by",
)


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.8
) -> DataFrame:
    """Return each row of ``files`` (``path``, ``text``) with license columns in place of ``text``.

    The added columns overwrite any with the same names and are null where no license applies:
    ``license``; its ``similarity``; ``origin``, which is ``license_file``, ``notice`` or
    ``inherited``; ``license_path``, the declaring file; and ``licenses``, the sorted names of all
    licenses declared by that file or folder. "All rights reserved" applies only as a fallback.

    ``templates`` has ``license`` and ``text`` columns. If a file or folder has several matches, the
    one with the highest matched weight is chosen, with ties broken by name. An unmatched license
    file is ``UNRECOGNISED`` and overrides those in ancestor folders. A null text declares no license,
    and a null path inherits none. Empty and ``.`` path segments are ignored. Duplicate rows are kept.
    """
    if templates is None:
        templates = create_standard_templates(files.sparkSession)
    parsed_files = materialize(_with_passages(files))
    passages = parsed_files.select("number", F.explode("passages").alias("text"))
    search_texts = parsed_files.select(
        "number", F.col("searched").alias("text")
    ).filter(F.col("text") != "")
    matches = (
        match_templates(passages, templates, min_similarity)
        .unionByName(match_windows(search_texts, templates, min_similarity))
        .distinct()
    )
    ranked_match = F.struct(
        (F.col("license") == RIGHTS_RESERVED).cast("int").alias("tier"),
        (-F.col("overlap")).alias("weakness"),
        "license",
        "similarity",
    )
    file_licenses = (
        skew_safe_join(
            passages.union(search_texts).select("number", passage_id()),
            matches,
            "passage",
        )
        .groupBy("number", "license")
        .agg(F.max("overlap").alias("overlap"), F.max("similarity").alias("similarity"))
        .groupBy("number")
        .agg(
            F.min(ranked_match)
            .withField("licenses", _collect_distinct_licenses())
            .alias("own")
        )
    )
    fallback = F.struct(*map(F.lit, (2, 0.0, UNRECOGNISED, None, [UNRECOGNISED])))
    fallback = F.when(
        F.col("is_license_file"), fallback.cast(file_licenses.schema["own"].dataType)
    )
    declared_license = F.coalesce("own", fallback).withField("path", F.col("row.path"))
    classified_files = parsed_files.drop("passages").join(
        file_licenses, "number", "left"
    )
    classified_files = materialize(classified_files.withColumn("own", declared_license))

    effective_license = F.coalesce("own", "inherited")
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.col("own").isNotNull(), "notice")
        .when(F.col("inherited").isNotNull(), "inherited")
    )
    return skew_safe_join(
        classified_files, _resolve_folder_licenses(classified_files), "folder", "left"
    ).select(
        "row.*",
        effective_license["license"].alias("license"),
        effective_license["similarity"].alias("similarity"),
        origin.alias("origin"),
        effective_license["path"].alias("license_path"),
        effective_license["licenses"].alias("licenses"),
    )


def match_templates(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Find the most similar template for each distinct ``text``, at ``min_similarity`` or above.

    Returns the columns ``passage`` (the text's MD5), ``license``, cosine ``similarity`` and
    ``overlap`` (the dot product). A term's weight is (1 + ln tf) * (1 + ln((1 + n) / (1 + df))),
    where df of the n templates contain it, so results don't depend on which other files are scanned.
    """
    index = TemplateIndex.of(templates)

    def vectorize(terms: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        weight = term_weight(F.col("tf")).alias(f"{key}_weight")
        weights = materialize(index.with_idf(terms).select(key, "term", weight))
        norm = F.sqrt(F.sum(F.col(f"{key}_weight") ** 2)).alias(f"{key}_norm")
        return weights, weights.groupBy(key).agg(norm)

    distinct_passages = repartition_by_key(
        passages.select(passage_id(), "text").distinct(), "passage"
    )
    passage_weights, passage_norms = vectorize(
        count_terms(distinct_passages, "passage"), "passage"
    )
    template_weights, template_norms = vectorize(index.terms, "template")
    # Round to nine decimals so ties don't depend on floating-point summation order.
    dot_product = F.round(F.sum(F.col("passage_weight") * F.col("template_weight")), 9)
    cosine = F.round(
        F.col("overlap") / F.col("passage_norm") / F.col("template_norm"), 9
    )
    candidate_pairs = (
        skew_safe_join(passage_weights, template_weights, "term")
        .groupBy("passage", "template")
        .agg(dot_product.alias("overlap"))
        .join(passage_norms, "passage")
    )
    ranked_match = F.struct(
        -F.col("similarity"), "template.license", "similarity", "overlap"
    )
    return (
        skew_safe_join(candidate_pairs, template_norms, "template")
        .withColumn("similarity", F.least(cosine, F.lit(1.0)))
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(F.min(ranked_match).alias("best"))
        .select("passage", "best.license", "best.similarity", "best.overlap")
    )


def _collect_distinct_licenses() -> Column:
    """Collect a group's distinct ``license`` values. The template count bounds the array size."""
    licenses = F.sort_array(F.collect_set("license"))
    return F.when(
        F.size(licenses) > 1, F.array_remove(licenses, RIGHTS_RESERVED)
    ).otherwise(licenses)


def _with_passages(files: DataFrame) -> DataFrame:
    """Extract each file's ``folder`` and ``passages``, and assign it a unique ID (``number``).

    ``row`` holds the passthrough columns, and ``searched`` is the text for sliding-window matching.
    """

    def has_license_keyword(text: Column) -> Column:
        return reduce(or_, map(text.contains, _LICENSE_KEYWORDS))

    path_segments = F.filter(
        F.split("path", "/"), lambda segment: ~segment.isin("", ".")
    )
    file_name = F.try_element_at(path_segments, F.lit(-1))
    files = files.drop(
        "license", "similarity", "origin", "license_path", "licenses"
    ).select(
        F.struct("*").dropFields("text").alias("row"),
        F.slice(
            path_segments, 1, F.greatest(F.size(path_segments) - 1, F.lit(0))
        ).alias("folder"),
        F.coalesce(file_name.rlike(_LICENSE_FILE_PATTERN), F.lit(False)).alias(
            "is_license_file"
        ),
        F.lower("text").alias("text"),
    )
    text = F.col("text")
    header = F.regexp_extract(text, _LEADING_COMMENT_PATTERN, 1)
    leading_passage = F.array(F.when(F.col("is_license_file"), text).otherwise(header))
    # A notice may wrap across several lines, or occupy one line with no closing punctuation.
    sentences = F.concat(
        F.split(text, _SENTENCE_END_PATTERN),
        F.split(text, rf"{_SENTENCE_END_PATTERN}|\n"),
    )
    notices = F.when(
        has_license_keyword(text), F.filter(sentences, has_license_keyword)
    ).otherwise(F.array())
    passages = F.array_union(
        F.filter(leading_passage, lambda passage: passage != ""), notices
    )
    files_with_ids = files.withColumns(
        {"passages": passages, "number": F.monotonically_increasing_id()}
    )
    search_text = F.when(has_license_keyword(text), text).otherwise(leading_passage[0])
    return files_with_ids.withColumn("searched", search_text).drop("text")


def _resolve_folder_licenses(classified_files: DataFrame) -> DataFrame:
    """Resolve each folder's ``inherited`` license from itself or its nearest licensed ancestor."""
    folder_licenses = (
        classified_files.filter("is_license_file")
        .withColumn("license", F.explode("own.licenses"))
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(
            F.min("own")
            .withField("licenses", _collect_distinct_licenses())
            .alias("declared")
        )
    )
    depths = F.sequence(F.lit(0), F.size("folder"))
    ancestor = F.explode(F.transform(depths, lambda depth: F.slice("folder", 1, depth)))
    folder_ancestors = (
        classified_files.select("folder")
        .dropna()
        .distinct()
        .withColumn("ancestor", ancestor)
    )
    return (
        skew_safe_join(folder_ancestors, folder_licenses, "ancestor")
        .groupBy("folder")
        .agg(F.max_by("declared", F.size("ancestor")).alias("inherited"))
    )
