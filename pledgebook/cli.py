"""The command line: ``python -m pledgebook --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pledgebook import schemas
from pledgebook.ingest.application import run_application, stored_inputs
from pledgebook.ingest.enrichment import Fetch, enrich, from_service, unexpired
from pledgebook.ingest.events import EventLoader, LoadError, parse_event_config
from pledgebook.ingest.feed import scan_events
from pledgebook.ingest.migration import IMPORTABLE_TABLES, import_history
from pledgebook.maintenance.compaction import compact_table
from pledgebook.maintenance.refresh import covered_commits
from pledgebook.maintenance.rewind import rewind
from pledgebook.plans import pages, reports
from pledgebook.plans.commitments import filter_view_inputs, build_commitments_view
from pledgebook.registry import all_jobs
from pledgebook.session import build_session
from pledgebook.sources import layout
from pledgebook.sources.catalog import Database, preview
from pledgebook.sources.exports import to_json_lines, write_json_lines
from pledgebook.sources.files import Location
from pledgebook.sources.inputs import CommitmentTables, read_commitment_tables
from pledgebook.sources.store import Store, TableNotFoundError
from pledgebook.streaming import (
    alerts,
    application,
    commitments,
    feed,
    sessions,
    timely,
)
from pledgebook.streaming.hot_keys import run_with_hot_key_monitoring
from pledgebook.streaming.runner import (
    MAX_BATCH_BYTES,
    Schedule,
    read_landed,
    read_landing,
)
from pledgebook.streaming.state import LateRowLogger

logger = logging.getLogger(__name__)

MAX_PRINTED_ROWS = 10_000

# Each continuous job, and the landing folders that it follows.
_STREAMS: dict[str, tuple[Callable[..., StreamingQuery], Sequence[str]]] = {
    "events": (feed.start_event_ingest, ["event_feed"]),
    "unique-events": (feed.start_deduplication, ["event_feed"]),
    "lag": (feed.start_lag_monitor, ["event_feed"]),
    "l1": (commitments.start_l1_enrichment, ["opened", "l1_transactions"]),
    "l1-service": (application.start_service_lookup, ["opened"]),
    "view": (commitments.start_commitments_view, CommitmentTables._fields),
    "timely-view": (timely.start_timely_view, CommitmentTables._fields),
    "report": (commitments.start_live_daily_report, CommitmentTables._fields),
    "overdue": (alerts.start_overdue_alerts, ["opened", "processed"]),
    "slash-alerts": (alerts.start_live_slash_alerts, ["unopened", "processed"]),
    "sessions": (sessions.start_bidder_sessions, ["opened"]),
}

_FOLDER_HELP = {
    "--data": "folder of input tables, each named <table>.parquet",
    "--store": "folder of the tables that pledgebook writes",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Rows are printed as JSON lines."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pledgebook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        result = args.command(spark, args)
        if result is not None:
            _print_result(result)
    except (ValueError, AnalysisException, LoadError, TableNotFoundError) as error:
        print(f"pledgebook: {error}", file=sys.stderr)
        return 1
    return 0


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Seed the store with tables that were exported under the chain's own names."""
    files = {
        name: Location(spark, f"{args.data}/{name}.parquet")
        for name in IMPORTABLE_TABLES
    }
    exports = {
        name: spark.read.parquet(file.path)
        for name, file in files.items()
        if file.exists()
    }
    if not exports:
        raise ValueError(f"{args.data} holds none of {', '.join(IMPORTABLE_TABLES)}.")
    for name, rows in import_history(exports, Store(spark, args.store)).items():
        logger.info("%s: %d rows appended", name, rows)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the feed into one table per event type."""
    loader = EventLoader(Store(spark, args.store), _load_event_config(spark, args))
    load = loader.load_unseen if args.backfill else loader.load_from_offsets
    for outcome in load(read_landed(spark, args.data, "event_feed")):
        logger.info("%s: %d rows appended", outcome.event_name, outcome.appended_rows)


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the L1 transactions that the stored commitments name."""
    inputs = stored_inputs(Store(spark, args.store))
    opened = inputs.history("opened")
    if args.expire_after is not None:
        opened = unexpired(opened, inputs.l1_transactions, args.expire_after)
    logger.info(
        "%d rows appended",
        enrich(opened, _build_fetcher(spark, args), inputs.l1_transactions),
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load, enrich, and refresh the stored view and daily report."""
    deliveries = read_landed(spark, args.data, "event_feed")
    store = Store(spark, args.store)
    return run_application(
        deliveries, _build_fetcher(spark, args), store, _load_event_config(spark, args)
    )


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the store in batch, then keep its events, transactions, view and report current."""
    _update(spark, args)
    followed = ["event_feed"] if args.service else ["event_feed", "l1_transactions"]
    application.start_application(
        *(read_landing(spark, args.data, name) for name in followed),
        fetch=_build_fetcher(spark, args),
        store=Store(spark, args.store),
        schedule=Schedule(args.drain, args.poll_seconds, progress_dir=args.progress),
        listed=_load_event_config(spark, args),
    ).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the files arriving in the data folder with a continuous job."""

    def source(
        name: str, read: Callable[..., DataFrame] = read_landed, **options
    ) -> DataFrame:
        if args.from_feed and name in schemas.EVENT_BY_TABLE:
            deliveries = read(spark, args.data, "event_feed", **options)
            return scan_events(deliveries, schemas.EVENT_BY_TABLE[name])
        return read(spark, args.data, name, **options)

    def start(schedule: Schedule) -> StreamingQuery:
        # Steps of equal bytes would let the timely view's inputs drift apart in time.
        step = None if args.job == "timely-view" else MAX_BATCH_BYTES
        streams = (
            source(name, read_landing, max_batch_bytes=step) for name in followed
        )
        return start_job(
            *streams, store=Store(spark, args.store), schedule=schedule, **options
        )

    start_job, followed = _STREAMS[args.job]
    hot = {"opened.txn_hash": args.hot_hash or []}
    timing = (args.drain, args.poll_seconds, args.state_partitions, args.horizon)
    schedule = Schedule(*timing, hot_keys=hot, progress_dir=args.progress)
    options = {}
    if args.job == "events":
        options["listed"] = _load_event_config(spark, args)
    elif args.job == "l1-service":
        options |= {
            "service": _resolve_service(args),
            "parallel_calls": args.parallel_calls,
        }
    with ExitStack() as stack:
        if args.horizon is not None:
            spark.streams.addListener(late_rows := LateRowLogger())
            stack.callback(spark.streams.removeListener, late_rows)
        if args.job in ("view", "report"):
            run_with_hot_key_monitoring(
                start, lambda t: {n: source(n, since=t) for n in followed}, schedule
            )
        else:
            start(schedule).awaitTermination()


def _rewind(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll the store back, removing the events from a block on and all that came of them."""
    rewind(Store(spark, args.store), args.block)


def _page(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show one page of the commitments view."""
    filters = {"bid_hash": args.bid_hash, "block_number_l1": args.block_number_l1}
    if args.store:
        store = Store(spark, args.store)
        view = store.table(layout.COMMITMENTS_VIEW)
        if covered_commits(view) == [
            t.newest_commit().number for t in stored_inputs(store)
        ]:
            return pages.get_joined_view_page(
                view.read(), args.page, args.limit, **filters
            )
    return pages.get_view_page(
        _read_view_inputs(spark, args), args.page, args.limit, **filters
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the daily report."""
    tables = filter_view_inputs(
        _read_view_inputs(spark, args),
        bidders=args.bidder,
        providers=args.provider,
        past_days=args.days,
        as_of=args.as_of,
    )
    return reports.report_by_day(
        tables, floor_decay=args.floor_decay, normalize_hashes=args.normalize_hashes
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the commitments view as JSON lines."""
    print(
        write_json_lines(
            build_commitments_view(_read_view_inputs(spark, args)), args.output
        )
    )


def _tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the stored tables."""
    return _database(spark, args).table_names()


def _sizes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the rows and bytes of each stored table."""
    return _database(spark, args).sizes()


def _schema(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Describe the columns of a stored table."""
    return _database(spark, args).describe(args.table)


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show any 50 rows of a stored table."""
    return preview(_database(spark, args).table(args.table))


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold a stored table's many small commits into one."""
    compact_table(Store(spark, args.store).table(args.table))


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run any job of the library over a folder of input tables."""
    job = all_jobs()[args.job]
    if args.store and "store_dir" not in inspect.signature(job).parameters:
        raise ValueError(f"{args.job} keeps no lasting tables, so it takes no --store.")
    result = (
        job(spark, args.data, store_dir=args.store)
        if args.store
        else job(spark, args.data)
    )
    return result.write.parquet(args.output) if args.output else result


def _build_fetcher(spark: SparkSession, args: argparse.Namespace) -> Fetch:
    if args.service:
        failures = Store(spark, args.store).table(layout.FAILED_LOOKUPS)
        return from_service(
            _resolve_service(args), failures, parallel_calls=args.parallel_calls
        )
    if not args.data:
        raise ValueError(
            "Name a --service, or a --data folder that holds l1_transactions."
        )
    return application.make_landed_l1_fetcher(
        lambda: read_landed(spark, args.data, "l1_transactions")
    )


def _resolve_service(args: argparse.Namespace) -> Callable:
    if not args.service:
        raise ValueError("Name the lookup function with --service.")
    return pkgutil.resolve_name(args.service)


def _load_event_config(spark: SparkSession, args: argparse.Namespace) -> dict | None:
    return (
        parse_event_config(Location(spark, args.events).read_text())
        if args.events
        else None
    )


def _read_view_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> CommitmentTables:
    if args.store:
        return stored_inputs(Store(spark, args.store)).read()
    return read_commitment_tables(spark, args.data)


def _database(spark: SparkSession, args: argparse.Namespace) -> Database:
    return Database(Store(spark, args.store), args.database)


def _print_result(result: DataFrame) -> None:
    lines = to_json_lines(result).take(MAX_PRINTED_ROWS + 1)
    if len(lines) > MAX_PRINTED_ROWS:
        raise ValueError(
            f"More than {MAX_PRINTED_ROWS} rows; write them with --output instead."
        )
    for (line,) in lines:
        print(line)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pledgebook")
    parser.add_argument(
        "--master", help="Spark master; by default, that of the Spark installation"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *folders: str, either: bool = False
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=summary, description=summary
        )
        sub.set_defaults(command=run)
        group = sub.add_mutually_exclusive_group(required=True) if either else sub
        for folder in folders:
            group.add_argument(folder, required=not either, help=_FOLDER_HELP[folder])
        return sub

    command(_import, "--data", "--store")
    load = command(_load, "--data", "--store")
    load.add_argument(
        "--backfill",
        action="store_true",
        help="add every unseen event, not just higher blocks",
    )
    enrichment = command(_enrich, "--store")
    update = command(_update, "--data", "--store")
    enrichment.add_argument("--data", help=_FOLDER_HELP["--data"])
    enrichment.add_argument(
        "--expire-after",
        type=int,
        metavar="BLOCKS",
        help="stop asking for hashes this far overdue",
    )
    live = command(_live, "--data", "--store")
    stream = command(_stream, "--data", "--store")
    for fetching in (enrichment, update, live, stream):
        fetching.add_argument(
            "--service",
            metavar="MODULE:FUNCTION",
            help="ask this for L1 rows, not the data folder",
        )
        fetching.add_argument(
            "--parallel-calls", type=int, help="most calls to it at one time"
        )
    for loading in (load, update, live, stream):
        loading.add_argument(
            "--events", metavar="FILE", help="JSON of the event types to load"
        )
    for polling in (live, stream):
        polling.add_argument(
            "--drain", action="store_true", help="work off the backlog, then stop"
        )
        polling.add_argument(
            "--poll-seconds", type=float, default=Schedule.poll_seconds
        )
        polling.add_argument(
            "--progress", help="folder of saved progress; by default in the store"
        )

    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--from-feed", action="store_true", help="decode events from the raw feed"
    )
    stream.add_argument(
        "--hot-hash", action="append", help="a txn_hash for view or report to salt"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="fixed by the job's first start"
    )
    stream.add_argument(
        "--horizon",
        type=lambda days: timedelta(days=float(days)),
        metavar="DAYS",
        help="give up on rows this late, to bound the state; by default, never",
    )

    page = command(_page, "--data", "--store", either=True)
    page.add_argument("--page", type=int, default=pages.FIRST_PAGE)
    page.add_argument(
        "--limit", type=int, default=pages.DEFAULT_LIMIT, help="rows, 1 to 100"
    )
    page.add_argument("--bid-hash", help="only commitments to this bid")
    page.add_argument(
        "--block-number-l1", type=int, help="only transactions in this L1 block"
    )

    report = command(_report, "--data", "--store", either=True)
    report.add_argument(
        "--bidder", action="append", help="only this bidder; may be repeated"
    )
    report.add_argument(
        "--provider", action="append", help="only this provider; may be repeated"
    )
    report.add_argument("--days", type=int, help="only this many days back")
    report.add_argument(
        "--as-of", type=datetime.fromisoformat, help="count back from this time"
    )
    report.add_argument(
        "--floor-decay", action="store_true", help="no negative decayed bids"
    )
    report.add_argument(
        "--normalize-hashes",
        action="store_true",
        help="also match hashes logged with 0x",
    )

    export = command(_export, "--data", "--store", either=True)
    export.add_argument("--output", required=True, help="folder of the export")

    for run in (_tables, _sizes, _schema, _preview):
        listing = command(run, "--store")
        listing.add_argument(
            "--database", default="pledgebook", help="name in Spark's catalog"
        )
        if run in (_schema, _preview):
            listing.add_argument("table")
    command(_consolidate, "--store").add_argument("table")
    command(_rewind, "--store").add_argument(
        "block", type=int, help="the first block to remove"
    )

    job = command(_run, "--data")
    job.add_argument(
        "job", choices=all_jobs(), metavar="JOB", help="one of: %(choices)s"
    )
    job.add_argument(
        "--store", help="where a job that writes tables or models keeps them"
    )
    job.add_argument(
        "--output", help="new folder for the result as Parquet, instead of printing"
    )
    return parser
