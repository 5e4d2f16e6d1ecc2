"""Jobs that build the view, its pages, reports and exports from a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pledgebook.plans import pages, reports
from pledgebook.plans.commitments import build_commitments_view
from pledgebook.schemas import BOOLEAN, TEXT, WEI, columns
from pledgebook.sources import layout
from pledgebook.sources.exports import read_json_lines, write_json_lines
from pledgebook.sources.inputs import read_commitment_tables, read_input
from pledgebook.sources.store import Store


def commitments_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 37-column view and register it as the temp view ``commitments_view``."""
    view = build_commitments_view(read_commitment_tables(spark, data_dir))
    view.createOrReplaceTempView(layout.COMMITMENTS_VIEW)
    return view


def commitments_view_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the view, matching hashes logged with ``0x`` and clamping negative decay to 0."""
    tables = read_commitment_tables(spark, data_dir)
    return build_commitments_view(tables, floor_decay=True, normalize_hashes=True)


def commitments_page(
    spark: SparkSession,
    data_dir: str,
    page: int = pages.FIRST_PAGE,
    limit: int = pages.DEFAULT_LIMIT,
    store_dir: str | None = None,
) -> DataFrame:
    """Write one page of the view as a JSON object, then read it back and return its rows."""
    envelope = pages.get_view_page(read_commitment_tables(spark, data_dir), page, limit)
    output_dir = Store.for_job(spark, "page", store_dir).folder("commitments_page")
    write_json_lines(envelope, output_dir)
    return pages.explode_page(read_json_lines(spark, output_dir, envelope.schema))


def paged_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every logged page request by bid hash or L1 inclusion block."""
    requests = read_input(spark, data_dir, "page_requests")
    return pages.resolve_page_requests(
        read_commitment_tables(spark, data_dir), requests
    )


def export_commitments_json(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the full view as JSON Lines and read back the fields most at risk in a round trip."""
    output_dir = Store.for_job(spark, "export", store_dir).folder(
        "export_commitments_json"
    )
    write_json_lines(
        build_commitments_view(read_commitment_tables(spark, data_dir)), output_dir
    )
    round_trip_schema = columns(
        commitmentIndex=TEXT,
        isSlash=BOOLEAN,
        bid=WEI,
        to_l1=TEXT,
        date=TEXT,
        builder_graffiti=TEXT,
    )
    return read_json_lines(spark, output_dir, round_trip_schema)


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report commitments, slashes and bids before and after decay, per day."""
    return reports.report_by_day(read_commitment_tables(spark, data_dir))


def filtered_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each saved request's daily report, filtered by bidders, providers and trailing days."""
    requests = read_input(spark, data_dir, "report_requests")
    return reports.reports_for_requests(
        read_commitment_tables(spark, data_dir), requests
    )


def daily_report_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report with deduplicated commitments, calendar days and no negative bids."""
    return reports.corrected_report_by_day(read_commitment_tables(spark, data_dir))


def bidder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily report's measures by bidder."""
    return reports.report_by_bidder(read_commitment_tables(spark, data_dir))


def provider_trailing_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 4, 15)
) -> DataFrame:
    """Rank providers by commitment count over the past 1, 7 and 30 days."""
    return reports.rank_providers(read_commitment_tables(spark, data_dir), as_of)


def report_cube(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store counts and bids by day, provider and bidder with all subtotals, for dashboards."""
    table = Store.for_job(spark, "cube", store_dir).table(layout.REPORT_CUBE)
    table.replace(reports.build_totals_cube(read_commitment_tables(spark, data_dir)))
    return table.read()


def provider_rolling_slash_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's rolling seven-day slash rate, including days with no activity."""
    return reports.rolling_slash_rates(read_commitment_tables(spark, data_dir))
