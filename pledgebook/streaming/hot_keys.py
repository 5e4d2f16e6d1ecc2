"""Hot key detection and salting for stream-stream joins, where Spark cannot handle skew itself.

Other stateful operators pre-aggregate each batch by key before the shuffle and need no salting.

Each row gets a salt bucket (``LANE``) from its position in its source file, so even exact
duplicates are distributed. Only hot keys are salted; salting all keys would multiply the state.
The hot keys determine the state layout, so when another key becomes hot the job starts a new state
*generation*, rebuilt from the landed files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pledgebook.operators.selection import find_hot_values
from pledgebook.session import run_concurrently
from pledgebook.sources.files import Location
from pledgebook.sources.store import Store
from pledgebook.streaming.runner import Schedule, get_checkpoint_location

LANE, SALT = "_lane", "_salt"
MIN_SALT_BUCKETS = 32
# One task can join this many rows of a key faster than a new state generation can be built.
MIN_HOT_ROWS = 50_000
HOT_KEY_CHECK_INTERVAL_SECONDS = 600

# Join keys that partition the state of the view's joins.
STATE_KEYS = (
    "unopened.commitment_index",
    "opened.commitment_index",
    "opened.txn_hash",
    "processed.commitment_index",
    "l1_transactions.tx_hash",
)


@dataclass(frozen=True)
class StateGeneration:
    """One version of a join's state layout: its location, salt bucket count and hot keys.

    Spark's state store looks up matches row by row, which suits the small batches of a polling job.
    A generation created to drain a backlog with no horizon sets ``in_table``: it keeps its state in
    a table and uses batch joins.
    """

    folder: Location
    lanes: int
    hot: Mapping[str, list]
    in_table: bool = False

    @classmethod
    def covering(cls, store: Store, job: str, schedule: Schedule) -> StateGeneration:
        """Return the job's current generation, or create one if the schedule adds hot keys."""
        checkpoint = get_checkpoint_location(store, job, schedule)
        layout_file = checkpoint.current_version() / "layout.json"
        layout = (
            json.loads(layout_file.read_text()) if layout_file.exists() else {"hot": {}}
        )
        hot = {
            key: sorted({*layout["hot"].get(key, ()), *schedule.hot_keys.get(key, ())})
            for key in STATE_KEYS
        }
        if hot != layout["hot"]:
            layout = {
                "hot": hot,
                "lanes": max(MIN_SALT_BUCKETS, schedule.partitions(store.spark)),
            }
            layout["in_table"] = schedule.drain and schedule.horizon is None
            with checkpoint.next_version() as staging_dir:
                (staging_dir / "layout.json").write_text(json.dumps(layout))
        return cls(
            checkpoint.current_version(),
            layout["lanes"],
            hot,
            layout.get("in_table", False),
        )

    def with_lane(self, stream: DataFrame) -> DataFrame:
        """Add the salt bucket column ``LANE``, which is deterministic across batch replays."""
        try:
            metadata = stream.metadataColumn("_metadata")
            position_hash = F.hash(metadata["file_name"], metadata["row_index"])
            return stream.withColumn(LANE, F.pmod(position_hash, F.lit(self.lanes)))
        except AnalysisException:
            # Only Parquet exposes a row index. For other sources, exact duplicates share a bucket.
            return stream.withColumn(
                LANE, F.pmod(F.hash(*stream.columns), F.lit(self.lanes))
            )

    def salted(self, key: str, *sides: tuple[DataFrame, Sequence]) -> list[DataFrame]:
        """Salt streams for a join on ``key`` and ``SALT``.

        Each side pairs a stream from ``with_lane`` with its hot keys. The first side in which a key
        is hot is split across salt buckets; the others replicate that key's rows to every bucket.
        """
        hot_side = F.coalesce(
            *(F.when(F.col(key).isin(hot), i) for i, (_, hot) in enumerate(sides))
        )
        all_salts = F.sequence(
            F.lit(0), F.when(hot_side.isNull(), 0).otherwise(self.lanes - 1)
        )
        # A nullable salt changes the state schema when a job restarts with an idle input.
        row_salt = F.array(F.coalesce(LANE, F.lit(0)))
        return [
            stream.withColumn(
                SALT, F.explode(F.when(hot_side == i, row_salt).otherwise(all_salts))
            )
            for i, (stream, _) in enumerate(sides)
        ]


def find_hot_keys(
    tables: Mapping[str, DataFrame],
    partitions: int,
    new_data: Mapping[str, DataFrame] | None = None,
) -> dict[str, list]:
    """Find the values of ``STATE_KEYS`` with 1% of the rows, or more than one partition's share.

    ``tables`` are the view's inputs so far. If ``new_data`` is given, only its rows are counted.
    """
    if partitions == 1:
        return {}
    share_divisor = min(max(partitions, 100), 50_000)

    def find_for_key(key: str) -> list:
        name, column = key.split(".")
        return find_hot_values(
            (new_data or tables)[name], column, share_divisor, MIN_HOT_ROWS
        )

    hot = dict(
        zip(
            STATE_KEYS,
            run_concurrently(tables["opened"].sparkSession, find_for_key, STATE_KEYS),
        )
    )

    # After the stages are joined, a hot commitment also skews its transaction hash.
    hot_commitments = [
        value for key in hot if key.endswith("commitment_index") for value in hot[key]
    ]
    if hot_commitments:
        hot_logs = tables["opened"].filter(
            F.col("commitment_index").isin(hot_commitments)
        )
        commitment_txns = hot_logs.select("commitment_index", "txn_hash").distinct()
        hot["opened.txn_hash"] += find_hot_values(
            commitment_txns, "txn_hash", share_divisor
        )
    return hot


def run_with_hot_key_monitoring(
    start_job: Callable[[Schedule], StreamingQuery],
    read_landed_since: Callable[[datetime | None], Mapping[str, DataFrame]],
    schedule: Schedule,
) -> None:
    """Run a job until it terminates, restarting it when newly landed files have a new hot key."""
    query = None
    last_checked_at = None
    known_keys = set()
    while query is None or not query.awaitTermination(HOT_KEY_CHECK_INTERVAL_SECONDS):
        last_checked_at, new_data = datetime.now(UTC), read_landed_since(
            last_checked_at
        )
        partitions = schedule.partitions(new_data["opened"].sparkSession)
        hot = find_hot_keys(read_landed_since(None), partitions, new_data)
        detected_keys = {
            (key, value) for key, values in hot.items() for value in values
        }
        if query is None or not detected_keys <= known_keys:
            if query:
                query.stop()
            known_keys |= detected_keys
            hot = {
                key: [*schedule.hot_keys.get(key, ()), *hot.get(key, ())]
                for key in STATE_KEYS
            }
            query = start_job(replace(schedule, hot_keys=hot))
