"""Read landing directories as streams and write streams to a store's tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pledgebook.maintenance.compaction import compact_small_commits
from pledgebook.operators.selection import union_all
from pledgebook.schemas import INPUT_TABLES
from pledgebook.session import scratch_scope, session_settings
from pledgebook.sources.files import Location
from pledgebook.sources.store import Store, Table

# A backlog is processed in micro-batches of this size.
MAX_BATCH_BYTES = 8 * 1024**3

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one RocksDB instance per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


class Batch(NamedTuple):
    """A micro-batch, its batch ID, and the commit label used to detect replays."""

    rows: DataFrame
    number: int
    label: str


@dataclass(frozen=True)
class Schedule:
    """Trigger, state and checkpoint settings for a streaming job.

    By default the job polls indefinitely; with ``drain`` it processes the available data and stops.
    ``state_partitions`` defaults to the session's shuffle partitions. Both it and ``horizon`` are
    fixed at the job's first start. ``horizon`` is the state retention period in chain time: rows
    that arrive later or lie further apart than that are dropped. Without it, no row is ever late
    or evicted. ``hot_keys`` maps ``<table>.<column>`` to skewed join key values. Checkpoints are
    written to ``progress_dir``, by default inside the store. Small commits are compacted every
    ``fold_every`` batches; None disables compaction.
    """

    drain: bool = False
    poll_seconds: float = 30
    state_partitions: int | None = None
    horizon: timedelta | None = None
    hot_keys: Mapping[str, list] = field(default_factory=dict)
    progress_dir: str | None = None
    fold_every: int | None = 100

    def partitions(self, spark: SparkSession) -> int:
        """Return the number of state partitions to use when the job first starts."""
        return self.state_partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files arriving in ``<landing_dir>/<name>.parquet`` as a stream."""
    rate_limits = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    return (
        spark.readStream.schema(INPUT_TABLES[name])
        .options(recursiveFileLookup=True, **rate_limits)
        # By default, files a week older than the newest one would be ignored.
        .option("maxFileAge", "36500d")
        .parquet(f"{landing_dir}/{name}.parquet")
    )


def read_landed(
    spark: SparkSession, landing_dir: str, name: str, since: datetime | None = None
) -> DataFrame:
    """Batch-read a table's landed files, optionally only those modified at or after ``since``."""
    reader = spark.read.schema(INPUT_TABLES[name]).option("recursiveFileLookup", True)
    df = reader.parquet(f"{landing_dir}/{name}.parquet")
    return (
        df.filter(F.col("_metadata.file_modification_time") >= since) if since else df
    )


def heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return a stream of one row per trigger, so a job runs even when no other data arrives."""
    return spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, nesting each row in a struct column named after its source stream."""
    return union_all(
        df.select(F.struct("*").alias(name)) for name, df in streams.items()
    )


def demultiplex_stream(df: DataFrame, name: str) -> DataFrame:
    """Extract the rows of stream ``name`` from a ``multiplex_streams`` batch."""
    return df.filter(F.col(name).isNotNull()).select(f"{name}.*")


def get_checkpoint_location(store: Store, name: str, schedule: Schedule) -> Location:
    """Return the checkpoint location for the offsets and state of job ``name``."""
    return (
        Location(store.spark, schedule.progress_dir or (store.root / "_progress").path)
        / name
    )


def start(
    stream: DataFrame,
    write_batch: Callable[[Batch], object],
    store: Store,
    name: str,
    schedule: Schedule,
    output_mode: str = "append",
    *,
    rebuilds: Sequence[Table] = (),
    appends_to: Callable[[], Iterable[Table]] = tuple,
) -> StreamingQuery:
    """Start job ``name``, or resume it from its checkpoint.

    Without a checkpoint, the job reprocesses all landed files and resets each table in ``rebuilds``
    to a new, empty version, since it cannot tell what they already contain. It raises ValueError
    if another job wrote those tables. Tables returned by ``appends_to`` are compacted periodically.
    State is stored in RocksDB unless the session configures its own state store provider.
    """
    for table in rebuilds:
        if table.exists() and not table.newest_commit().label.startswith(f"{name}-"):
            raise ValueError(
                f"Another job keeps the table {table.name}; use another store."
            )
    checkpoint = get_checkpoint_location(store, name, schedule)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, but Spark then generates a new query ID.
        query_id = json.loads((checkpoint / "metadata").read_text())["id"][-12:]
        batch = Batch(batch_df, batch_id, f"{name}-{query_id}-{batch_id}")
        for table in rebuilds if batch_id == 0 else ():
            if table.exists() and not table.has_commit(batch.label):
                table.replace(table.read().limit(0), f"{name}-{query_id}")
        with scratch_scope(store.spark):
            write_batch(batch)
        if schedule.fold_every and (batch_id + 1) % schedule.fold_every == 0:
            for table in appends_to():
                compact_small_commits(table)

    settings = (
        {} if store.spark.conf.get(_STATE_PROVIDER, None) else dict(_ROCKSDB_CONF)
    )
    if schedule.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(schedule.state_partitions)
    trigger = (
        {"availableNow": True}
        if schedule.drain
        else {"processingTime": f"{schedule.poll_seconds} seconds"}
    )
    with session_settings(store.spark, settings):
        return (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )


def make_idempotent_writer(
    table: Table, write: Callable[[DataFrame, str], object]
) -> Callable[[Batch], None]:
    """Wrap ``write(rows, label)`` to skip stateful batches already committed to ``table``."""

    def write_batch(batch: Batch) -> None:
        if table.has_commit(batch.label):
            # The job stopped after writing this batch, which must still run to commit its state.
            batch.rows.write.format("noop").mode("append").save()
        else:
            write(batch.rows, batch.label)

    return write_batch
