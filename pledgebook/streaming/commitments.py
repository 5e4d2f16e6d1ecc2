"""Streaming jobs for referenced L1 transactions, the commitments view and the daily report."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pledgebook.functions.decay import DECAY_COLUMNS
from pledgebook.functions.hexadecimal import HEX_PREFIX
from pledgebook.functions.times import SECOND_MS
from pledgebook.ingest.staging import append_unseen
from pledgebook.operators.selection import union_all
from pledgebook.plans.commitments import (
    join_stages,
    view_columns,
    aggregate_view_by_opened,
)
from pledgebook.plans.logs import get_referenced_hashes
from pledgebook.plans.reports import (
    REPORT_MEASURES,
    daily_totals_from_view,
    daily_totals_table,
    report_day,
    sum_measures,
)
from pledgebook.schemas import L1_IDENTITY, L1_TRANSACTIONS
from pledgebook.session import materialize
from pledgebook.sources import layout
from pledgebook.sources.inputs import CommitmentTables
from pledgebook.sources.store import Store, Table
from pledgebook.streaming.arrivals import make_incremental_join_handler
from pledgebook.streaming.hot_keys import LANE, SALT, StateGeneration
from pledgebook.streaming.runner import (
    Batch,
    Schedule,
    make_idempotent_writer,
    get_checkpoint_location,
    multiplex_streams,
    start,
)
from pledgebook.streaming.state import (
    EVENT_TIME,
    join_streams,
    with_event_time_watermark,
)

# Sentinel values used instead of a transaction hash, so any number of commitments may share them.
PLACEHOLDER_HASHES = ("", "0" * 64)

# Columns required from each input to compute the daily totals.
_REPORT_INPUTS = {
    "unopened": ("commitment_index",),
    "opened": ("commitment_index", "txn_hash", "bid", "block_time", *DECAY_COLUMNS),
    "processed": ("commitment_index", "is_slash"),
    "l1_transactions": ("tx_hash",),
}

# Columns required from each input to build the view.
_VIEW_INPUTS = _REPORT_INPUTS | {
    "unopened": ("commitment_index", "committer", "commitment_digest"),
    "opened": (
        *_REPORT_INPUTS["opened"],
        *(
            "bidder",
            "commitment_signature",
            "target_block",
            "bid_hash",
            "reverting_tx_hashes",
        ),
        *("bid_signature", "shared_secret_key", "block_number"),
    ),
    "l1_transactions": L1_TRANSACTIONS.names,
}


def start_l1_enrichment(
    opened: DataFrame, chain: DataFrame, *, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Append new L1 rows referenced by a commitment, regardless of which side arrives first.

    The state has one entry per hash: whether it is referenced, and its row from each of the few
    blocks containing it. Batch cost therefore scales with batch size rather than history size, new
    L1 blocks alone can produce output, and partial aggregation reduces a hot hash to one row per
    task before the shuffle.
    """
    destination = store.table(layout.L1_TRANSACTIONS)
    horizon = schedule.horizon
    block_time_ms = (F.col("block_time") * SECOND_MS).alias("block_time")
    l1_rows = chain.select("tx_hash", block_time_ms, F.struct("*").alias("sighting"))
    hash_events = union_all(
        [get_referenced_hashes(opened, "block_time"), l1_rows]
    ).dropna(subset="tx_hash")
    keys = ["tx_hash"]
    if horizon:
        # Any two rows within the horizon of each other share at least one sliding window.
        seconds = horizon.total_seconds()
        keys.append(
            F.window(EVENT_TIME, f"{2 * seconds} seconds", f"{seconds} seconds")
        )
    matched = (
        with_event_time_watermark(hash_events, horizon)
        .groupBy(*keys)
        .agg(
            F.max(F.isnull("sighting")).alias("named"),
            F.collect_set("sighting").alias("rows"),
        )
        .filter("named")
        .select(F.inline("rows"))
    )

    def write_batch(batch: Batch) -> None:
        batch_df = materialize(batch.rows, store.spark)
        append_unseen(destination, batch_df, L1_IDENTITY, "block_number")

    name = destination.name
    return start(
        matched,
        write_batch,
        store,
        name,
        schedule,
        "update",
        appends_to=lambda: [destination],
    )


def start_commitments_view(
    unopened: DataFrame,
    opened: DataFrame,
    processed: DataFrame,
    l1_transactions: DataFrame,
    *,
    store: Store,
    schedule: Schedule,
) -> StreamingQuery:
    """Append each view row as soon as matching rows have arrived on all four input streams.

    If the schedule introduces new hot keys, the state and view are rebuilt with those keys salted.
    """
    view = store.table(layout.COMMITMENTS_VIEW)
    streams = CommitmentTables(unopened, opened, processed, l1_transactions)
    return _start_view_query(
        streams, view, view.append, view.name, schedule, folded=[view]
    )


def verdict_weights(
    unopened: DataFrame, opened: DataFrame, l1_transactions: DataFrame
) -> DataFrame:
    """Compute the contribution of one slash verdict to the daily totals, for each commitment."""
    verdicts = (
        unopened.select("commitment_index")
        .distinct()
        .withColumn("is_slash", F.lit(True))
    )
    aggregated = aggregate_view_by_opened(
        CommitmentTables(unopened, opened, verdicts, l1_transactions)
    )
    return aggregated.groupBy("commitment_index", report_day()).agg(
        *sum_measures(*REPORT_MEASURES)
    )


def added_totals(verdicts: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute daily total deltas from ``verdicts``, pre-aggregating before joining ``weights``."""
    counts = verdicts.groupBy("commitment_index").agg(
        F.count("*").alias("verdicts"), F.count_if("is_slash").alias("slashes")
    )
    multipliers = dict.fromkeys(REPORT_MEASURES, "verdicts") | {
        "slash_count": "slashes"
    }
    return (
        counts.join(weights, "commitment_index")
        .groupBy("day")
        .agg(
            *(
                F.sum(F.col(name) * F.col(count)).alias(name)
                for name, count in multipliers.items()
            )
        )
    )


def start_daily_report(
    processed: DataFrame, *, weights: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Update the stored daily totals as verdicts arrive, however old the affected day is.

    ``weights`` is the output of ``verdict_weights``, preferably passed as a ``standing_side``. If
    its source tables are still receiving rows, use ``start_live_daily_report``.
    """
    totals = daily_totals_table(store)

    def write_batch(batch: Batch) -> None:
        totals.merge(
            materialize(added_totals(batch.rows, weights)), _add_measures, batch.label
        )

    verdicts = processed.select("commitment_index", "is_slash")
    return start(
        verdicts,
        write_batch,
        store,
        layout.DAILY_TOTALS,
        schedule,
        rebuilds=[totals.table],
    )


def start_live_daily_report(
    unopened: DataFrame,
    opened: DataFrame,
    processed: DataFrame,
    l1_transactions: DataFrame,
    *,
    store: Store,
    schedule: Schedule,
) -> StreamingQuery:
    """Maintain the stored daily totals from all four input streams, regardless of arrival order.

    Uses the same join and hot key handling as ``start_commitments_view``, but keeps only the
    columns required for the totals in state and does not persist the view.
    """
    totals = daily_totals_table(store)
    name = "live_daily_totals"
    streams = CommitmentTables(unopened, opened, processed, l1_transactions)

    def write_batch(df: DataFrame, label: str) -> None:
        totals.merge(
            materialize(daily_totals_from_view(df), store.spark), _add_measures, label
        )

    output_cols = ("date", "isSlash", "bid_eth", "decayed_bid_eth")
    return _start_view_query(
        streams, totals.table, write_batch, name, schedule, output_cols, _REPORT_INPUTS
    )


def _start_view_query(
    inputs: CommitmentTables,
    table: Table,
    write_fn: Callable[[DataFrame, str], object],
    name: str,
    schedule: Schedule,
    output_cols: Sequence[str] = ("*",),
    input_cols: Mapping[str, Sequence[str]] = _VIEW_INPUTS,
    folded: Sequence[Table] = (),
) -> StreamingQuery:
    """Start query ``name``, which writes each batch's view rows to ``table`` using ``write_fn``.

    ``write_fn`` receives ``output_cols``, which are derived from the ``input_cols`` of each input.
    """
    store = table.store
    generation = StateGeneration.covering(store, name, schedule)
    schedule = replace(schedule, progress_dir=generation.folder.path)
    inputs = CommitmentTables(*map(generation.with_lane, inputs))
    table_kwargs = {"rebuilds": [table], "appends_to": lambda: folded}

    def project_view(joined: DataFrame) -> DataFrame:
        return joined.select(*view_columns()).select(*output_cols)

    if not generation.in_table:
        join_fn = partial(join_streams, horizon=schedule.horizon)
        view = project_view(
            _join_stages_salted(inputs, generation, join_fn, schedule.horizon)
        )
        return start(
            view,
            make_idempotent_writer(table, write_fn),
            store,
            name,
            schedule,
            **table_kwargs,
        )

    def write_if_uncommitted(joined: DataFrame, label: str) -> None:
        if not table.has_commit(label):
            write_fn(project_view(joined), label)

    join_fn = partial(
        _repartition_and_join, partitions=schedule.partitions(store.spark)
    )
    join_batch = make_incremental_join_handler(
        get_checkpoint_location(store, name, schedule),
        partial(_join_stages_salted, generation=generation, meet=join_fn),
        write_if_uncommitted,
        schedule.fold_every,
    )
    streams = {
        source: df.select(*input_cols[source], LANE)
        for source, df in inputs._asdict().items()
    }
    return start(
        multiplex_streams(**streams), join_batch, store, name, schedule, **table_kwargs
    )


def _repartition_and_join(
    left: DataFrame, right: DataFrame, on: list[str], partitions: int
) -> DataFrame:
    # Replicated rows compress so well that AQE would otherwise coalesce the salted partitions.
    return left.repartition(partitions, *on).join(
        right.repartition(partitions, *on).hint("merge"), on
    )


def _join_stages_salted(
    inputs: CommitmentTables,
    generation: StateGeneration,
    meet: Callable[[DataFrame, DataFrame, list[str]], DataFrame],
    horizon: timedelta | None = None,
) -> DataFrame:
    """Run ``join_stages`` with hot keys salted. Inputs must already have salt buckets assigned."""
    unopened, opened, processed, l1_transactions = inputs
    hot_keys = generation.hot
    apply_salt = generation.salted

    def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        if key == "tx_hash":
            bucket_sum = (
                F.col(LANE) + F.col(f"unopened_{LANE}") + F.col(f"processed_{LANE}")
            )
            left, right = apply_salt(
                key,
                (
                    left.withColumn(LANE, bucket_sum % generation.lanes),
                    _hot_tx_hashes(hot_keys),
                ),
                (
                    right.withColumnRenamed(f"l1_{LANE}", LANE),
                    hot_keys["l1_transactions.tx_hash"],
                ),
            )
        else:
            left = left.withColumnRenamed(f"unopened_{SALT}", SALT)
            right = right.withColumnRenamed(f"processed_{SALT}", SALT)
        return meet(left, right, [key, SALT])

    stages = apply_salt(
        "commitment_index",
        (unopened, hot_keys["unopened.commitment_index"]),
        (opened, hot_keys["opened.commitment_index"]),
        (processed, hot_keys["processed.commitment_index"]),
    )
    logs = (with_event_time_watermark(stream, horizon) for stream in stages)
    streams = CommitmentTables(
        *logs, with_event_time_watermark(l1_transactions, horizon, SECOND_MS)
    )
    return join_stages(streams, join=salted_join)


def _add_measures(stored: Column, added: Column) -> Column:
    return F.struct(
        *((stored[name] + added[name]).alias(name) for name in REPORT_MEASURES)
    )


def _hot_tx_hashes(hot_keys: Mapping[str, list]) -> list[str]:
    """Return the hot and placeholder ``tx_hash`` values, with and without the hex prefix."""
    hashes = [*PLACEHOLDER_HASHES, *hot_keys["opened.txn_hash"]]
    return [prefix + tx_hash for tx_hash in hashes for prefix in ("", HEX_PREFIX)]
