"""Incremental batch join of the view's four streams, using a Parquet table as the join state.

The state table lives in the job's checkpoint directory, so the two are retained or lost together.
Each micro-batch scans it, but shuffles little beyond the affected commitments. A batch broadcasts
at most three Bloom filters, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pledgebook.maintenance.compaction import compact_small_commits
from pledgebook.maintenance.refresh import new_combinations
from pledgebook.plans.commitments import StageJoin, join_packed, prune_l1_transactions
from pledgebook.schemas import CHAIN_TABLES, INT, columns
from pledgebook.sources.files import Location
from pledgebook.sources.frames import align_to_schema
from pledgebook.sources.inputs import CommitmentTables
from pledgebook.sources.store import Store, commit_label
from pledgebook.streaming.hot_keys import LANE
from pledgebook.streaming.runner import Batch, demultiplex_stream


def make_incremental_join_handler(
    checkpoint_dir: Location,
    join_fn: StageJoin,
    write_fn: Callable[[DataFrame, str], object],
    compact_every: int | None,
) -> Callable[[Batch], None]:
    """Return a handler that stores a batch and passes its new join rows and label to ``write_fn``.

    Each batch contains the four inputs, combined by ``multiplex_streams``, with their salt buckets.
    Missing columns are filled with nulls. Replaying a batch produces the same rows and label.
    """
    state_table = Store(checkpoint_dir.spark, checkpoint_dir.path).table("arrivals")

    def join_batch(batch: Batch) -> None:
        if not state_table.has_commit(batch.label):
            # Compact before appending: a batch must keep its own commit while it can be replayed.
            if (
                compact_every
                and batch.number % compact_every == 0
                and state_table.exists()
            ):
                compact_small_commits(state_table)
            if not state_table.append(batch.rows, batch.label):
                return
        history = state_table.history()
        is_new = commit_label() == batch.label
        existing = _split_inputs(history.filter(~is_new))
        incoming = _split_inputs(history.filter(is_new))
        if len(state_table.commits()) > 1:
            write_fn(new_combinations(existing, incoming, join_fn), batch.label)
        else:
            # Every joined row is new, so Bloom filters on the affected keys would prune nothing.
            write_fn(join_packed(prune_l1_transactions(incoming), join_fn), batch.label)

    return join_batch


def _split_inputs(df: DataFrame) -> CommitmentTables:
    def extract_input(name: str) -> DataFrame:
        schema = StructType([*CHAIN_TABLES[name], *columns(**{LANE: INT})])
        return align_to_schema(demultiplex_stream(df, name), schema)

    return CommitmentTables(*map(extract_input, CommitmentTables._fields))
