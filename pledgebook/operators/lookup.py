"""Batched key lookups against an external service, run on the executors."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pledgebook.operators.selection import union_all
from pledgebook.schemas import BOOLEAN, TEXT, columns
from pledgebook.session import materialize_with_metric

# Takes a list of keys and returns any number of rows for each, with the key as a column.
Service = Callable[[list], pa.Table]

LOOKUP_BATCH_SIZE = 1_000


def batched_lookup(
    keys_df: DataFrame,
    service: Service,
    response_schema: StructType,
    *,
    keys_per_call: int = LOOKUP_BATCH_SIZE,
    attempts: int = 2,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Query ``service`` for each distinct non-null value in the single-column ``keys_df``.

    The result has the ``response_schema`` columns, then ``found``, ``call_id``, ``error`` and
    ``attempt``. An unmatched key gets one row with ``found`` false. A failed call does not affect
    the others: its keys are reported with the ``error``, and only those keys are retried. Each
    attempt is materialized, so actions on the result never call the service again.

    ``service`` is sent to the executors, so it must be picklable. ``parallel_calls`` limits
    concurrency; by default, it is bounded only by the cluster size and the number of keys.
    """
    (key,) = keys_df.columns
    partition_args = (parallel_calls, key) if parallel_calls else (key,)
    schema = StructType(
        [*response_schema, *columns(found=BOOLEAN, call_id=TEXT, error=TEXT)]
    )
    pending_df = keys_df.where(F.col(key).isNotNull()).distinct()
    result_dfs = []
    for attempt in range(1, attempts + 1):
        # Batch adjacent keys together for better locality in a service with a sorted index.
        lookup_df = (
            pending_df.repartitionByRange(*partition_args)
            .sortWithinPartitions(key)
            .mapInArrow(
                _make_service_caller(
                    service, key, response_schema, keys_per_call, attempt
                ),
                schema,
            )
        )
        result_df, failed_count = materialize_with_metric(lookup_df, F.count("error"))
        result_dfs.append(result_df.withColumn("attempt", F.lit(attempt)))
        if not failed_count:
            break
        pending_df = result_df.where(F.col("error").isNotNull()).select(key)
    return union_all(result_dfs)


def summarize_lookups(results_df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate ``batched_lookup`` output by key: ``found_rows``, ``agg_exprs`` and last call."""
    last_call = F.max(F.struct("attempt", "call_id", "error")).alias("_call")
    found_rows = F.count_if("found").alias("found_rows")
    summary_df = results_df.groupBy(key).agg(found_rows, *agg_exprs, last_call)
    return summary_df.select("*", "_call.*").drop("_call")


def _make_service_caller(
    service: Service, key: str, schema: StructType, keys_per_call: int, attempt: int
):
    arrow_schema = to_arrow_schema(schema)

    # Nested and self-contained, so that executors don't need this package installed.
    def call_service(batches):
        keys = itertools.chain.from_iterable(
            batch[key].to_pylist() for batch in batches
        )
        key_batches = iter(lambda: list(itertools.islice(keys, keys_per_call)), [])
        for batch_index, key_batch in enumerate(key_batches):
            try:
                response = (
                    service(key_batch).select(arrow_schema.names).cast(arrow_schema)
                )
                error = None
            except Exception as exc:
                response = arrow_schema.empty_table()
                error = f"{type(exc).__name__}: {exc}"
            missing_keys = sorted(set(key_batch).difference(response[key].to_pylist()))
            unmatched = pa.Table.from_pylist(
                [{key: value} for value in missing_keys], arrow_schema
            )
            call_id = f"{attempt}-{TaskContext.get().partitionId()}-{batch_index}"
            for table, found in ((response, True), (unmatched, False)):
                yield from (
                    table.append_column("found", pa.repeat(found, len(table)))
                    .append_column("call_id", pa.repeat(call_id, len(table)))
                    .append_column(
                        "error", pa.repeat(pa.scalar(error, pa.string()), len(table))
                    )
                    .to_batches()
                )

    return call_service
