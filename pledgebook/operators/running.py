"""Running aggregates and exact percentiles over groups of any size.

A standard window sorts each group in a single task. Here the rows are range-partitioned into
*slices* of similar size, regardless of group boundaries. Each slice is scanned independently, and
one summary row per slice carries the partial result across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pledgebook.functions.columns import as_column
from pledgebook.functions.numbers import floor_div
from pledgebook.session import materialize_with_metric

_SLICE = "_slice"


@dataclass(frozen=True)
class Accumulator:
    """An associative aggregate: ``fold`` reduces values, ``merge`` combines nullable partials."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    include_current: bool


def total(value: Column | str, *, include_current: bool = True) -> Accumulator:
    """Return an accumulator for the running sum of ``value``."""
    return Accumulator(
        as_column(value), F.sum, lambda a, b: F.coalesce(a + b, a, b), include_current
    )


def running_max(value: Column | str, *, include_current: bool = True) -> Accumulator:
    """Return an accumulator for the running maximum of ``value``.

    To track the latest value, pass a struct that starts with the sort key.
    """
    return Accumulator(as_column(value), F.max, F.greatest, include_current)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggs: Accumulator,
) -> DataFrame:
    """Add one running aggregate per accumulator, grouped by ``keys`` and sorted by ``order``.

    ``order`` must be unique within a group; aggregate ties beforehand.
    """
    sliced_df, max_slice_id = _assign_slices(rows, [*keys, *order])
    agg_cols = {
        name: acc.fold(acc.value).over(
            _preceding_rows_window([_SLICE, *keys], order, acc.include_current)
        )
        for name, acc in aggs.items()
    }
    if max_slice_id:
        # Safe to broadcast at any data size: only a slice's first group can start in an earlier
        # slice, so there is at most one carryover row per shuffle partition.
        carry_df = F.broadcast(_compute_slice_carryover(sliced_df, keys, aggs))
        sliced_df = sliced_df.join(
            carry_df, F.struct(_SLICE, *keys) == F.col("_place"), "left"
        )
        agg_cols = {
            name: acc.merge(F.col("_carry")[name], agg_cols[name])
            for name, acc in aggs.items()
        }
    return sliced_df.select(
        *rows.columns, *(col.alias(name) for name, col in agg_cols.items())
    )


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    count: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute each group's non-null ``count`` and one column per entry in ``percentiles``.

    Uses the nearest-rank method: percentile *p* of *n* values is the value at ascending rank
    ``ceil(p * n / 100)``, so 50 gives the lower median and 100 the maximum. If given,
    ``weight_col`` holds each row's frequency weight.
    """
    frequencies_df = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg((F.sum(weight_col) if weight_col else F.count("*")).alias("_rows"))
    )
    sliced_df, _ = _assign_slices(frequencies_df, [*keys, value_col])
    ranks = {
        name: floor_div(F.col(count) * p + 99, 100) for name, p in percentiles.items()
    }
    offset = F.col("_before")
    target_slices_df = (
        sliced_df.groupBy(_SLICE, *keys)
        .agg(F.sum("_rows").alias("_size"))
        .select(
            F.struct(_SLICE, *keys).alias("_place"),
            "_size",
            F.zeroifnull(
                F.sum("_size").over(_preceding_rows_window(keys, [_SLICE]))
            ).alias("_before"),
            F.sum("_size").over(Window.partitionBy(*keys)).alias(count),
        )
        .filter(
            F.exists(
                F.array(*ranks.values()),
                lambda rank: (rank > offset) & (rank <= offset + F.col("_size")),
            )
        )
    )
    running_count = offset + F.sum("_rows").over(
        _preceding_rows_window(["_place"], [value_col], include_current=True)
    )
    return (
        sliced_df.withColumn("_place", F.struct(_SLICE, *keys))
        .join(target_slices_df, "_place")
        .withColumn("_reached", running_count)
        .groupBy(*keys, count)
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def _assign_slices(
    rows: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int | None]:
    """Range-partition ``rows`` and return them with a slice ID column, plus the maximum ID."""
    # Materialize because range boundaries are sampled and would change on recomputation.
    sliced_df = rows.repartitionByRange(*order).withColumn(
        _SLICE, F.spark_partition_id()
    )
    return materialize_with_metric(sliced_df, F.max(_SLICE))


def _compute_slice_carryover(
    sliced_df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Accumulator]
) -> DataFrame:
    """For each slice a group continues into, aggregate the group's rows in preceding slices."""
    window = _preceding_rows_window(keys, [_SLICE])
    carry = F.struct(
        *(acc.fold(name).over(window).alias(name) for name, acc in aggs.items())
    )
    return (
        sliced_df.groupBy(_SLICE, *keys)
        .agg(*(acc.fold(acc.value).alias(name) for name, acc in aggs.items()))
        .select(
            F.struct(_SLICE, *keys).alias("_place"),
            F.count("*").over(window).alias("_earlier_slices"),
            carry.alias("_carry"),
        )
        .filter(F.col("_earlier_slices") > 0)
    )


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str], include_current: bool = False
) -> WindowSpec:
    end = Window.currentRow if include_current else -1
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, end)
    )
