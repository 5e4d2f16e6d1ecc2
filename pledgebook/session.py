"""SparkSession setup, the cluster's shared work directory, and lineage truncation."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pledgebook.sources.files import Location, OwnedLocation

Item = TypeVar("Item")
Result = TypeVar("Result")

_STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# These do not affect results, so the cluster's own settings take precedence.
_SQL_DEFAULTS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}

MAX_CONCURRENT_JOBS = 8

# Chain data is mostly hex strings, which zstd halves and Spark's default codec fails to compress.
CHAIN_CODEC = "zstd"

_scratch_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)
_materialized: WeakKeyDictionary[DataFrame, OwnedLocation] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. They also run in any other session."""
    builder = SparkSession.builder.appName("pledgebook")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pledgebook-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/pledgebook/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory that is cleaned up on application exit."""
    return _new_scratch_location(spark).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized inside the ``with`` block when the block exits."""
    scratch_dir = _new_scratch_location(spark)
    token = _scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scratch_dir.discard()


def materialize(
    frame: DataFrame, reader: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``frame`` to the shared directory and read it back, so it survives executor loss.

    Unlike a checkpoint, Parquet gives the planner accurate sizes and supports column pruning.
    The files are deleted on application exit. The result belongs to the ``reader`` session, which
    defaults to that of ``frame``. ``codec`` overrides the session's Parquet compression.
    """
    scratch_dir = _new_scratch_location(frame.sparkSession)
    frame.write.parquet(scratch_dir.path, compression=codec)
    saved_df = (
        (reader or frame.sparkSession)
        .read.schema(frame.schema)
        .parquet(scratch_dir.path)
    )
    _materialized[saved_df] = scratch_dir
    return saved_df


def release(frame: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result. No-op for any other DataFrame."""
    if frame in _materialized:
        _materialized.pop(frame).discard()


def materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``frame`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    saved_df = materialize(frame.observe(observation, metric.alias("measure")))
    return saved_df, observation.get["measure"]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings for the duration of a ``with`` block."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small tables don't wait for large ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def _new_scratch_location(spark: SparkSession) -> OwnedLocation:
    return (_scratch_scope.get() or _get_scratch_root(spark)).new_child("table")


@lru_cache(maxsize=16)
def _get_scratch_root(spark: SparkSession) -> Location:
    return Location(spark, f"{get_shared_dir(spark)}/pledgebook").scratch()
