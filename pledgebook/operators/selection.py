"""Per-group row selection. Candidates are reduced map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgebook.functions.columns import identifier


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. Prune unneeded columns before calling."""
    return _one_per_key(df, keys, order, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Prune unneeded columns before calling."""
    return _one_per_key(df, keys, order, F.min_by)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark plans this as a window group limit, so each task emits at most ``k`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def find_hot_values(
    df: DataFrame, column: str, k: int = 100, min_rows: int = 1
) -> list:
    """Return up to ``k`` heavy hitters: values in roughly ``1 / k`` or more of the non-null rows.

    Values that occur fewer than ``min_rows`` times are excluded, regardless of table size.
    """
    top_k = F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(20 * k))
    row_count, value_counts = df.dropna(subset=column).agg(F.count("*"), top_k).first()
    return [
        value for value, count in value_counts if count >= max(row_count / k, min_rows)
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(identifier(name) for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order)).alias("_row")
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_row.{identifier(name)}" for name in df.columns)
    )
