"""Sliding-window matching of license templates in longer texts, using only Spark built-ins.

A template of n words is compared with every *window* of n consecutive words, so text around a
notice doesn't affect the cosine similarity. A *region* contains n consecutive windows. It is pruned
only if it shares too few terms with the template for any of its windows to match.

A template that is only a license *name*, such as "MIT", may mean something else in ordinary text,
so it is matched only against phrases that declare a license.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgebook.llm.license_terms import (
    LICENSE_STOP_WORDS,
    NUMBER_PATTERN,
    TemplateIndex,
    passage_id,
    normalize_license_text,
    repartition_by_key,
    term_weight,
    unigrams_and_bigrams,
    strip_copyright_lines,
    tokenize_words,
)
from pledgebook.operators.joins import skew_safe_join
from pledgebook.session import materialize, materialize_with_metric

# An SPDX expression after its tag or key. It may include licenses that have no template.
_SPDX_EXPRESSION_PATTERN = (
    r"""licen[cs]e(?:-identifier)?["']?[ \t]*+[:=][ \t"'(]*+"""
    r"(?:[\w.+-]++(?: [-+][\w.+-]*+)?[ )]++(?:or|and|with)[ (]++)++[\w.+-]++"
)
_LICENSE_STATEMENT_PATTERN = (
    r"licen|(?:available|distributed|provided|released)\W++under"
)


def match_windows(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Find windows in each distinct ``text`` that match a template at ``min_similarity`` or above.

    Returns the columns ``passage`` (the text's MD5), ``license``, ``similarity`` and ``overlap``
    (the dot product). A text shorter than the template is treated as one window. Where windows
    overlap, the one best explained by its template is kept.
    """
    index = TemplateIndex.of(templates)
    weights = index.with_idf(index.terms).withColumn("weight", term_weight(F.col("tf")))
    norms = weights.groupBy("template").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    words = tokenize_words(strip_copyright_lines("text"))
    is_name = (F.size(words) <= 2) | (words == tokenize_words("template.license"))
    template_metadata = index.templates.join(norms, "template").select(
        "template",
        "norm",
        F.monotonically_increasing_id().alias("wording"),
        F.size(words).alias("length"),
        is_name.alias("is_name"),
        F.when(is_name, words).alias("name"),
    )
    template_metadata, name_words = materialize_with_metric(
        template_metadata, F.flatten(F.collect_set("name"))
    )
    weights = weights.join(template_metadata, "template")
    weights = materialize(
        weights.select("wording", "is_name", "length", "norm", "term", "weight")
    )

    text_and_phrases = F.concat(F.array("text"), _extract_license_phrases(name_words))
    parts = (
        repartition_by_key(passages.select(passage_id(), "text").distinct(), "passage")
        .select("passage", F.posexplode(text_and_phrases).alias("part", "text"))
        .select("passage", "part", tokenize_words("text").alias("words"))
    )
    regions = materialize(
        _find_candidate_regions(materialize(parts), weights, min_similarity)
    )
    cosine = F.round(F.col("overlap") / F.col("window_norm") / F.col("norm"), 9)
    best_windows = _find_best_windows(regions, weights, index).join(
        regions.drop("words", "length"), "region"
    )
    matches = (
        skew_safe_join(best_windows, template_metadata, "wording")
        .withColumn("similarity", F.least(cosine, F.lit(1.0)))
        .filter(F.col("similarity") >= min_similarity)
        .withColumn("start", F.col("first") + F.col("shift"))
        .withColumn("end", F.col("start") + F.col("length"))
    )
    return _drop_overlapping_matches(matches)


def _extract_license_phrases(name_words: list[str]) -> Column:
    """Extract SPDX expressions and license declarations made of names and stop words from ``text``.

    A declaration ends at any other word, at the end of a sentence, or at a line break after a name.
    """
    stop_words = "|".join(
        [
            *LICENSE_STOP_WORDS,
            "licen[cs]es",
            "both",
            "conditions",
            "dual",
            "either",
            "or",
        ]
    )
    names = "|".join([*sorted(set(name_words)), "only", "later"]).replace(".", r"\.")
    stop_word_pattern = rf"(?:v\.|(?:{stop_words})(?!\p{{L}}))[^\p{{L}}\d.!?]*+"
    name_pattern = rf"(?:{NUMBER_PATTERN}|(?:{names})(?!\p{{L}}))[^\p{{L}}\d.!?\n]*+"
    patterns = (
        _SPDX_EXPRESSION_PATTERN,
        rf"(?<![\p{{L}}\d])(?:{stop_word_pattern}|{name_pattern})++",
    )
    phrases = (
        F.regexp_extract_all(normalize_license_text("text"), F.lit(pattern), 0)
        for pattern in patterns
    )
    return F.array_distinct(
        F.filter(
            F.concat(*phrases), lambda phrase: phrase.rlike(_LICENSE_STATEMENT_PATTERN)
        )
    )


def _explode_terms_with_positions(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``words`` into ``term`` rows with span [``start``, ``end``) and array ``size``."""
    terms = F.posexplode(unigrams_and_bigrams("words")).alias("place", "term")
    start = F.col("place") % F.col("size")
    end = start + F.when(F.col("place") < F.col("size"), 1).otherwise(2)
    return (
        df.withColumn("size", F.size("words"))
        .select(*keep_cols, "size", terms)
        .select(*keep_cols, "size", "term", start.alias("start"), end.alias("end"))
    )


def _find_candidate_regions(
    parts: DataFrame, weights: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each ``region`` that could match a template, with its ``words`` from offset ``first``.

    ``wording`` is the template ID. Part 0 of a passage is its full text, and the other parts are its
    license phrases. The norm of the shared terms in the template's unit vector is an upper bound on
    cosine similarity, so pruned regions cannot contain a match.
    """
    terms = _explode_terms_with_positions(
        repartition_by_key(parts, "passage"), "passage", "part"
    )
    terms = terms.withColumn("is_name", F.col("part") > 0)
    region_start = F.col("start") - F.col("start") % F.col("length")
    candidates = (
        skew_safe_join(terms, weights, ["term", "is_name"])
        .withColumn(
            "first", F.explode(F.array(region_start, region_start - F.col("length")))
        )
        .filter(
            (F.col("first") == 0)
            | F.col("first").between(1, F.col("size") - F.col("length"))
        )
        .groupBy("passage", "part", "wording", "length", "first", "term")
        .agg(F.max(F.col("weight") / F.col("norm")).alias("share"))
        .groupBy("passage", "part", "wording", "length", "first")
        .agg(F.sqrt(F.sum(F.col("share") ** 2)).alias("bound"))
        .filter(F.col("bound") >= min_similarity - 1e-9)
        .groupBy("passage", "part")
        .agg(F.collect_list(F.struct("wording", "length", "first")).alias("regions"))
    )

    def with_words(region: Column) -> Column:
        words = F.slice("words", region["first"] + 1, 2 * region["length"] - 1)
        return region.withField("words", words)

    # Use a sort-merge join: similar texts compress so well that Spark might underestimate the size
    # of their word arrays and broadcast them.
    return (
        parts.join(candidates.hint("merge"), ["passage", "part"])
        .select("passage", "part", F.inline(F.transform("regions", with_words)))
        .withColumn("region", F.monotonically_increasing_id())
    )


def _find_best_windows(
    regions: DataFrame, weights: DataFrame, index: TemplateIndex
) -> DataFrame:
    """Return the ``shift``, ``overlap`` and ``window_norm`` of each region's most similar window.

    Each term occurrence enters and leaves the sliding window once. Running sums of these deltas give
    every window's cosine similarity, at a cost per word that is independent of template length.
    """
    terms = index.with_idf(
        _explode_terms_with_positions(
            repartition_by_key(regions, "region"), "region", "wording", "length"
        )
    )
    weights = weights.select("wording", "term", "weight")
    entry_shift = F.greatest(F.col("end") - F.col("length"), F.lit(0))
    exit_shift = F.col("start") + 1
    tf_deltas = (
        F.struct(shift.alias("shift"), F.lit(delta).alias("step"))
        for shift, delta in ((entry_shift, 1), (exit_shift, -1))
    )
    term_window = Window.partitionBy("region", "term").orderBy("shift", F.desc("step"))
    tf = F.sum("step").over(
        term_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_weight = term_weight(F.col("tf"))
    old_weight = term_weight(F.col("tf") - F.col("step"))
    cumulative_window = Window.partitionBy("region").orderBy("shift")
    dot_product = F.sum((new_weight - old_weight) * F.zeroifnull("weight")).over(
        cumulative_window
    )
    norm = F.sqrt(
        F.sum(new_weight * new_weight - old_weight * old_weight).over(cumulative_window)
    )
    # Round to nine decimals so ties don't depend on floating-point summation order.
    sort_key = -F.round(F.col("overlap") / F.col("window_norm"), 9)
    return (
        skew_safe_join(terms, weights, ["wording", "term"], "left")
        .select(
            "region",
            "term",
            "idf",
            "weight",
            "size",
            "length",
            F.inline(F.array(*tf_deltas)),
        )
        .filter(F.col("shift") <= F.greatest(F.col("size") - F.col("length"), F.lit(0)))
        .withColumn("tf", tf)
        .select(
            "region", "shift", dot_product.alias("overlap"), norm.alias("window_norm")
        )
        .distinct()
        .groupBy("region")
        .agg(F.min(F.struct(sort_key, "shift", "overlap", "window_norm")).alias("best"))
        .select("region", "best.shift", "best.overlap", "best.window_norm")
    )


def _drop_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Greedily select non-overlapping matches, best first.

    Matches are ranked by how much subtracting the template vector reduces the window's squared norm.
    The matching template thus outranks both a shorter one it contains and a longer one containing it.
    """
    position_window = Window.partitionBy("passage", "part").orderBy("start", "region")
    prev_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked_match = F.struct(
        F.round(F.col("norm") ** 2 - 2 * F.col("overlap"), 9).alias("rank"),
        "template.license",
        "start",
        "end",
        "similarity",
        F.round("overlap", 9).alias("overlap"),
    )

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        has_overlap = F.exists(
            acc,
            lambda selected: (selected.start < candidate.end)
            & (candidate.start < selected.end),
        )
        return F.when(has_overlap, acc).otherwise(F.array_append(acc, candidate))

    return (
        matches.withColumn("is_apart", F.col("start") >= prev_max_end)
        .withColumn("cluster", F.count_if("is_apart").over(position_window))
        .groupBy("passage", "part", "cluster")
        .agg(F.sort_array(F.collect_list(ranked_match)).alias("rivals"))
        .select(
            "passage",
            F.inline(
                F.aggregate("rivals", F.slice("rivals", 1, 1), append_if_disjoint)
            ),
        )
        .select("passage", "license", "similarity", "overlap")
    )
