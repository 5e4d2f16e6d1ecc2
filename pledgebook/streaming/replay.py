"""Replay stored tables through a streaming job to backfill it or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pledgebook.session import CHAIN_CODEC, run_concurrently, session_settings
from pledgebook.sources.files import Location
from pledgebook.sources.inputs import landed_before, logged_before, polled_before
from pledgebook.sources.store import Store
from pledgebook.streaming.runner import (
    MAX_BATCH_BYTES,
    Schedule,
    read_landed,
    read_landing,
)

ROWS_PER_STATE_PARTITION = 50_000
WAVES = 3

_CUTOFF_PREDICATES = {"event_feed": polled_before, "l1_transactions": landed_before}

# With a single file writer, each task first sorts its rows by wave, which spills on large inputs.
_FILE_PER_WAVE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@dataclass(frozen=True)
class LandingZone:
    """A landing directory and the staged files that are moved into it one wave at a time."""

    folder: Location
    waiting: Location
    names: tuple[str, ...]
    schedule: Schedule

    def release(self, wave: int) -> None:
        """Move one wave's files from staging to the landing directory."""
        for name in self.names:
            source = self.waiting / name / f"wave={wave}"
            target = self.folder / f"{name}.parquet"
            target.make_folder()
            if source.exists():
                source.move_to(target / f"wave-{wave}")

    def streams(self, max_batch_bytes: int | None = MAX_BATCH_BYTES) -> list[DataFrame]:
        """Return a streaming DataFrame over each table's landing files."""
        spark, path = self.folder.spark, self.folder.path
        return [read_landing(spark, path, name, max_batch_bytes) for name in self.names]

    def landed(self, name: str) -> DataFrame:
        """Batch-read the rows of table ``name`` that have landed so far."""
        return read_landed(self.folder.spark, self.folder.path, name)


def by_hash(name: str, rows: DataFrame) -> Column:
    """Assign rows to ``WAVES`` waves by hash to simulate late and out-of-order data."""
    return F.pmod(F.xxhash64(*rows.columns), F.lit(WAVES))


def assign_waves_by_time(
    cutoffs: Sequence[datetime],
) -> Callable[[str, DataFrame], Column]:
    """Return a function that assigns waves by block or poll time, starting one at each cutoff."""

    def assign_wave(name: str, rows: DataFrame) -> Column:
        is_before = _CUTOFF_PREDICATES.get(name, logged_before)
        return sum(
            (F.when(is_before(cutoff), 0).otherwise(1) for cutoff in cutoffs), F.lit(0)
        )

    return assign_wave


@contextmanager
def landing_in_waves(
    tables: Mapping[str, DataFrame],
    store: Store,
    wave_of: Callable[[str, DataFrame], Column] = by_hash,
) -> Iterator[LandingZone]:
    """Yield a temporary landing zone with staged copies of ``tables``, partitioned by wave."""
    with store.root.draft() as temp_dir:

        def stage_table(name: str) -> int:
            observation = Observation()
            wave_df = tables[name].withColumn("wave", wave_of(name, tables[name]))
            observed_df = wave_df.observe(observation, F.count("*").alias("rows"))
            staging_path = (temp_dir / "waiting" / name).path
            observed_df.write.partitionBy("wave").parquet(
                staging_path, compression=CHAIN_CODEC
            )
            return observation.get["rows"]

        with session_settings(store.spark, _FILE_PER_WAVE_CONF):
            num_rows = sum(run_concurrently(store.spark, stage_table, tables))
        partitions = min(
            num_rows // ROWS_PER_STATE_PARTITION + 1, Schedule().partitions(store.spark)
        )
        schedule = Schedule(drain=True, state_partitions=partitions)
        yield LandingZone(
            temp_dir / "landing", temp_dir / "waiting", tuple(tables), schedule
        )


def replay(
    tables: Mapping[str, DataFrame],
    start_job: Callable[..., StreamingQuery],
    store: Store,
) -> None:
    """Feed ``tables`` to ``start_job(*streams, store, schedule)`` in waves assigned by ``by_hash``.

    The job stops after each wave and restarts from its checkpoint alone.
    """
    with landing_in_waves(tables, store) as landing:
        for wave in range(WAVES):
            landing.release(wave)
            start_job(
                *landing.streams(), store=store, schedule=landing.schedule
            ).awaitTermination()
