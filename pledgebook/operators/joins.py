"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.operators.running import with_running_aggregates, running_max
from pledgebook.operators.selection import union_all

_DIGEST = "_key_digest"


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. That excludes the common lookup against a table just
    grouped by the join key, and consecutive joins on the same key. Also joining on a hash of the
    key forces dedicated shuffles. A side that Spark measures as small is still broadcast.

    Outer, semi and anti joins are split on the left only, so group ``right`` by the key first.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    for key in join_keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"Join key {key!r} must have the same type on both sides.")
    key_hash = F.xxhash64(*join_keys)
    joined_df = left.withColumn(_DIGEST, key_hash).join(
        right.withColumn(_DIGEST, key_hash), [_DIGEST, *join_keys], how
    )
    return joined_df.drop(_DIGEST)


def semi_join(df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``keys_df``. Either side may have any number of duplicates."""
    return skew_safe_join(df, keys_df.select(on).distinct(), on, "left_semi")


def mark_matches(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean column ``flag`` indicating whether each row's key is in ``keys_df``."""
    lookup_df = keys_df.select(on).distinct().withColumn(flag, F.lit(True))
    return skew_safe_join(df, lookup_df, on, "left").withColumn(
        flag, F.col(flag).isNotNull()
    )


def as_of_join(
    df: DataFrame, timeline_df: DataFrame, *, at: str, since: str, row_id: str
) -> DataFrame:
    """Join each row to the latest ``timeline_df`` entry where ``since <= at``.

    Ties on ``since`` are broken by the remaining columns, in order, keeping the highest. Rows that
    precede every entry get nulls. The inputs are unioned and sorted, and the latest entry is
    forward-filled, so each row matches at most one entry with no limit on lookback. The unique
    ``row_id`` lets rows that share a hot timestamp spread across several tasks.
    """
    value_cols = [name for name in timeline_df.columns if name != since]
    entries_df = timeline_df.groupBy(F.col(since).alias("_instant")).agg(
        F.max(F.struct(since, *value_cols)).alias("_entry")
    )
    # Timeline entries have a null row_id, so they sort before rows with the same timestamp.
    union_df = union_all([df.withColumn("_instant", F.col(at)), entries_df])
    return (
        with_running_aggregates(
            union_df, [], ["_instant", row_id], _newest=running_max("_entry")
        )
        .filter(F.col("_entry").isNull())
        .select(*df.columns, "_newest.*")
    )
