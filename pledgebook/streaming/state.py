"""Stateful streaming operators whose state is either unbounded or limited by a watermark."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from pledgebook.session import cached, materialize_with_metric

logger = logging.getLogger(__name__)

EVENT_TIME = "_event_time"

STANDING_ROWS_PER_TASK = 100_000


class LateRowLogger(StreamingQueryListener):
    """Listener that logs a warning when the watermark drops late rows."""

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        late_count = sum(
            op.numRowsDroppedByWatermark for op in event.progress.stateOperators
        )
        if late_count:
            logger.warning(
                "Batch %d gave up on %d late rows", event.progress.batchId, late_count
            )

    def onQueryTerminated(self, event) -> None:
        pass


def with_event_time_watermark(
    stream: DataFrame, horizon: timedelta | None, unit_ms: int = 1
) -> DataFrame:
    """Add an ``EVENT_TIME`` column with a watermark delay of ``horizon``, if one is set.

    ``unit_ms`` is the unit of ``block_time`` in milliseconds. Drop ``EVENT_TIME`` before writing.
    """
    if horizon is None:
        return stream
    timestamped = stream.withColumn(
        EVENT_TIME, F.timestamp_millis(F.col("block_time") * unit_ms)
    )
    return timestamped.withWatermark(EVENT_TIME, f"{horizon.total_seconds()} seconds")


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys`` and event time, keeping the first occurrence.

    Expects a stream from ``with_event_time_watermark``. Spark's built-in deduplication shuffles
    every duplicate to one task. This uses an aggregation instead, so each task shuffles one row per
    key. A key is new if it has appeared in only one batch. The query must run in update mode.
    """
    keys = [name for name in (*keys, EVENT_TIME) if name in stream.columns]
    first_values = (
        F.first(name).alias(name) for name in stream.columns if name not in keys
    )
    return (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(keys)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"), *first_values)
        .filter("_is_new")
        .select(stream.drop(EVENT_TIME).columns)
    )


def join_streams(
    left: DataFrame, right: DataFrame, on: Sequence[str], horizon: timedelta | None
) -> DataFrame:
    """Inner join two streams from ``with_event_time_watermark``, keeping the left event time."""
    if horizon is None:
        return left.join(right, list(on))
    left_time = F.col(EVENT_TIME)
    right_time = F.col("_other_time")
    return (
        _rename_event_time(left, EVENT_TIME)
        .join(_rename_event_time(right, "_other_time"), list(on))
        .filter(right_time.between(left_time - horizon, left_time + horizon))
        .drop("_other_time")
    )


@contextmanager
def standing_side(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache ``rows`` as the static side of a stream-static join on ``key``.

    The rows are materialized once, partitioned and sorted, so only the micro-batch is shuffled.
    """
    df, num_rows = materialize_with_metric(rows, F.count("*"))
    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = min(num_rows // STANDING_ROWS_PER_TASK + 1, max_partitions)
    with cached(
        df.repartition(partitions, key).sortWithinPartitions(key)
    ) as partitioned_df:
        # The streaming planner only sees a cache's partitioning and ordering once it is populated.
        partitioned_df.count()
        yield partitioned_df


def _rename_event_time(stream: DataFrame, name: str) -> DataFrame:
    # Match by suffix, since the column may have been prefixed along with all the others.
    return stream.toDF(*(name if c.endswith(EVENT_TIME) else c for c in stream.columns))
