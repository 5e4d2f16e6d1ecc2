"""Row-level lineage: trace each event, transaction and view row to the run that added it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.ingest.events import event_tables
from pledgebook.operators.selection import union_all
from pledgebook.schemas import INT, LONG, TEXT, columns
from pledgebook.sources import layout
from pledgebook.sources.frames import align_to_schema, create_empty_df
from pledgebook.sources.store import Store, Table, commit_number

_LINEAGE_SCHEMA = columns(
    kind=TEXT, delivery_id=LONG, tx_hash=TEXT, block_hash=TEXT, run_number=INT
)


def newest_commits(store: Store) -> dict[str, int]:
    """Return each table's latest commit number. Call after a run to get its high-water marks."""
    return {table.name: table.newest_commit().number for table in store.tables()}


def build_row_lineage(store: Store, runs: Sequence[Mapping[str, int]]) -> DataFrame:
    """List each stored event, transaction and view row with the number of the run that added it.

    ``runs`` holds the result of ``newest_commits`` after each run. A view row carries the
    ``delivery_id`` of its opened event.
    """

    def get_lineage(table: Table, kind: str, **source_columns: str) -> DataFrame:
        history = table.history()
        projection = (
            F.col(source).alias(target) for target, source in source_columns.items()
        )
        return align_to_schema(
            history.select(
                F.lit(kind).alias("kind"), *projection, _run_number(table, runs)
            ),
            _LINEAGE_SCHEMA,
        )

    dfs = [
        get_lineage(table, "event", delivery_id="delivery_id")
        for table in event_tables(store)
    ]
    l1_table = store.table(layout.L1_TRANSACTIONS)
    view = store.table(layout.COMMITMENTS_VIEW)
    if l1_table.exists():
        dfs.append(
            get_lineage(
                l1_table, "transaction", tx_hash="tx_hash", block_hash="block_hash"
            )
        )
    if view.exists():
        hash_columns = {"tx_hash": "txnHash", "block_hash": "block_hash_l1"}
        dfs.append(get_lineage(view, "view", delivery_id="delivery_id", **hash_columns))
    return union_all([create_empty_df(store.spark, _LINEAGE_SCHEMA), *dfs])


def _run_number(table: Table, runs: Sequence[Mapping[str, int]]) -> Column:
    prior_run_flags = (
        (commit_number() > run.get(table.name, 0)).cast("int") for run in runs
    )
    return sum(prior_run_flags, F.lit(1)).alias("run_number")
