"""Time-bounded commitments view that also tracks every unmatched opened row.

A view row is *timely* if its four source rows are within the horizon of each other. The watermark
is the latest block time of any input minus the horizon. Older rows are evicted from state, so the
inputs must advance together. Spark's stream-stream joins can neither bound four event times at once
nor report which rows they drop. State is therefore kept in a table and joined to each micro-batch
with batch joins, where adaptive query execution handles skewed keys as they appear.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pledgebook.functions.times import SECOND_MS
from pledgebook.maintenance.refresh import new_combinations
from pledgebook.operators.joins import skew_safe_join
from pledgebook.operators.selection import union_all
from pledgebook.operators.sieve import KeyBloomFilter
from pledgebook.plans.commitments import view_columns
from pledgebook.schemas import CHAIN_TABLES, LOG_IDENTITY, LONG, columns
from pledgebook.session import CHAIN_CODEC, materialize
from pledgebook.sources import layout
from pledgebook.sources.frames import align_to_schema
from pledgebook.sources.inputs import CommitmentTables
from pledgebook.sources.store import Store
from pledgebook.streaming.runner import (
    Batch,
    Schedule,
    multiplex_streams,
    demultiplex_stream,
    start,
)

logger = logging.getLogger(__name__)

DEFAULT_HORIZON = timedelta(hours=24)

# Each state row is either an input row or a marker that an opened log is in a timely view row.
_STATE_SCHEMA = columns(
    time=LONG,
    **{name: CHAIN_TABLES[name] for name in CommitmentTables._fields},
    matched=columns(**dict.fromkeys(LOG_IDENTITY, LONG)),
)


def start_timely_view(
    unopened: DataFrame,
    opened: DataFrame,
    processed: DataFrame,
    l1_transactions: DataFrame,
    *,
    store: Store,
    schedule: Schedule,
) -> StreamingQuery:
    """Append timely rows to ``timely_view`` and opened rows that expire unmatched to ``given_up``.

    Uses ``schedule.horizon``, falling back to ``DEFAULT_HORIZON``.
    """
    horizon = DEFAULT_HORIZON if schedule.horizon is None else schedule.horizon
    horizon_ms = horizon // timedelta(milliseconds=1)
    tables = [
        store.table(n)
        for n in (layout.TIMELY_VIEW, layout.GIVEN_UP, layout.WITHIN_HORIZON)
    ]
    view, expired_table, state_table = tables

    def write_batch(batch: Batch) -> None:
        # The state table is written last, so its commit label marks the whole batch as complete.
        if state_table.has_commit(batch.label):
            return
        batch_df = materialize(batch.rows, store.spark, CHAIN_CODEC)
        state_df = state_table.read(if_missing=_STATE_SCHEMA)
        min_state_time, max_state_time = state_df.agg(
            F.min("time"), F.max("time")
        ).first()
        max_event_time = batch_df.agg(
            F.greatest(F.max("time"), F.lit(max_state_time))
        ).first()[0]
        if max_event_time is None:
            return
        state_df = state_df.filter(
            F.col("time") >= F.lit(max_state_time).cast("long") - horizon_ms
        )
        is_recent = F.col("time") >= max_event_time - horizon_ms

        joined_df = new_combinations(
            _split_commitment_tables(state_df), _split_commitment_tables(batch_df)
        )
        timely_df = joined_df.filter(_event_time_span() <= horizon_ms)
        marker_cols = ("block_time", "log_index")
        timely_df = materialize(
            timely_df.select(*view_columns(), *marker_cols), codec=CHAIN_CODEC
        )
        view.append(timely_df.drop(*marker_cols), batch.label)
        matched_df = timely_df.select(
            F.col("block_time").alias("time"), F.struct(*LOG_IDENTITY).alias("matched")
        )
        updates_df = align_to_schema(
            union_all([batch_df, matched_df.distinct()]), _STATE_SCHEMA
        )
        expired_df = _get_unmatched_opened_rows(
            state_df.unionByName(updates_df).filter(~is_recent)
        )
        logger.info(
            "Gave up on %d opened rows", expired_table.append(expired_df, batch.label)
        )
        # Evict expired state only once per horizon, so each row is rewritten about once.
        if (
            min_state_time is not None
            and min_state_time < max_event_time - 2 * horizon_ms
        ):
            state_table.replace(
                state_df.unionByName(updates_df).filter(is_recent), batch.label
            )
        else:
            state_table.append(updates_df.filter(is_recent), batch.label)

    inputs = CommitmentTables(unopened, opened, processed, l1_transactions)
    event_times = (
        _block_time_to_ms(name, F.col(f"{name}.block_time")) for name in inputs._fields
    )
    streams = {
        name: align_to_schema(df, CHAIN_TABLES[name])
        for name, df in inputs._asdict().items()
    }
    stream = multiplex_streams(**streams).withColumn("time", F.coalesce(*event_times))
    return start(
        stream,
        write_batch,
        store,
        view.name,
        schedule,
        rebuilds=tables,
        appends_to=lambda: tables,
    )


def get_pending_commitments(
    store: Store, horizon: timedelta = DEFAULT_HORIZON
) -> DataFrame:
    """Return the opened rows that are still unmatched and have not yet expired."""
    state_df = store.table(layout.WITHIN_HORIZON).read(if_missing=_STATE_SCHEMA)
    watermark = state_df.agg(
        F.max("time") - horizon // timedelta(milliseconds=1)
    ).first()[0]
    return _get_unmatched_opened_rows(state_df.filter(F.col("time") >= watermark))


def _block_time_to_ms(table_name: str, block_time: Column) -> Column:
    return block_time * SECOND_MS if table_name == "l1_transactions" else block_time


def _split_commitment_tables(df: DataFrame) -> CommitmentTables:
    return CommitmentTables(
        *(demultiplex_stream(df, name) for name in CommitmentTables._fields)
    )


def _event_time_span() -> Column:
    log_time_cols = ("unopened_block_time", "block_time", "processed_block_time")
    event_times = (*log_time_cols, F.col("l1_block_time") * SECOND_MS)
    return F.greatest(*event_times) - F.least(*event_times)


def _get_unmatched_opened_rows(df: DataFrame) -> DataFrame:
    opened = demultiplex_stream(df, "opened")
    matched = demultiplex_stream(df, "matched").distinct()
    # Most logs are matched, so anti-join on the keys first to avoid shuffling most full rows.
    unmatched_keys = (
        opened.select(*LOG_IDENTITY)
        .distinct()
        .join(matched, list(LOG_IDENTITY), "left_anti")
    )
    candidates = KeyBloomFilter.of(unmatched_keys, *LOG_IDENTITY).likely(opened)
    return skew_safe_join(candidates, matched, LOG_IDENTITY, "left_anti").select(
        opened.columns
    )
