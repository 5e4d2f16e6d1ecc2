"""Helpers for transferring bounded amounts of data between the driver and executors."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast ``value`` to each Python worker once, along with its class definition."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))


def lot(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def bounded_sample(df: DataFrame, limit: int, *hash_columns: str) -> DataFrame:
    """Sample at most ``limit`` rows for model fitting, taking those with the lowest hash values."""
    # Pre-filter so that each task does not send up to ``limit`` rows of its own.
    fraction = (2 * limit + 20) / max(df.count(), 1)
    return (
        df.filter(lot(*hash_columns) < fraction)
        .orderBy(lot(*hash_columns))
        .limit(limit)
    )


def tree_merge(
    partials: DataFrame,
    keys: Sequence[str],
    num_nodes: int,
    fan_in: int,
    merge: Callable[[GroupedData], DataFrame],
) -> DataFrame:
    """Tree-reduce the rows of each key to one row, merging at most ``fan_in`` at a time.

    Within a key, ``node`` values must be distinct and less than ``num_nodes``. ``merge`` reduces
    each group to one row with the same columns.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    while num_nodes > 1:
        num_nodes = -(-num_nodes // fan_in)
        partials = merge(
            partials.withColumn("node", F.col("node") % num_nodes).groupBy(
                *keys, "node"
            )
        )
    return partials.drop("node")


class _PickledWithCode:
    """Wrapper that unpickles as its value. A plain broadcast pickles the class by reference."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
