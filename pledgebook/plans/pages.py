"""Paginated lookups in the commitments view, ordered by target block descending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pledgebook.functions.numbers import floor_div
from pledgebook.operators.joins import semi_join, skew_safe_join
from pledgebook.operators.running import with_running_aggregates, total
from pledgebook.plans.commitments import (
    prune_to_opened,
    filter_opened_by_transactions,
    filter_view_inputs,
    build_commitments_view,
    aggregate_view_by_opened,
)
from pledgebook.schemas import COMMITMENTS_VIEW
from pledgebook.session import materialize
from pledgebook.sources.inputs import CommitmentTables

FIRST_PAGE = 1
DEFAULT_LIMIT = 50
MAX_LIMIT = 100

# Pages ending within this many rows use a top-N query on the latest blocks, avoiding a full sort.
_SHALLOW_ROWS = 10_000

# Sentinel for a null target block, which is listed before all known blocks.
_UNKNOWN_BLOCK = 2**63 - 1


def validate_pagination(page: int, limit: int) -> None:
    """Raise ``ValueError`` unless ``page`` and ``limit`` are within bounds."""
    if page < FIRST_PAGE:
        raise ValueError(f"page must be at least {FIRST_PAGE}, not {page}.")
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be from 1 to {MAX_LIMIT}, not {limit}.")


def get_view_page(
    tables: CommitmentTables,
    page: int = FIRST_PAGE,
    limit: int = DEFAULT_LIMIT,
    *,
    bid_hash: str | None = None,
    block_number_l1: int | None = None,
) -> DataFrame:
    """Return a page as one row: ``page``, ``limit``, ``total`` and the view rows in ``data``.

    The filters are those of ``filter_view_inputs``. Rows within a target block are ordered by all
    columns, so pages neither overlap nor leave gaps. A page past the end has no data but still
    reports the correct total.

    Rows are first counted per target block, using only the key columns. That gives the total and
    the few blocks on the page, and the wide rows are joined only for those blocks.
    """
    validate_pagination(page, limit)
    tables = filter_view_inputs(
        tables, bid_hash=bid_hash, block_number_l1=block_number_l1
    )
    if bid_hash:
        tables = prune_to_opened(tables, tables.opened)
    elif block_number_l1 is not None:
        tables = tables._replace(l1_transactions=materialize(tables.l1_transactions))
        tables = prune_to_opened(
            tables, filter_opened_by_transactions(tables.opened, tables.l1_transactions)
        )

    bounds = _locate_page(tables, (page - 1) * limit, limit)
    on_page = F.col("target_block").between(bounds.lowest_block, bounds.highest_block)
    if bounds.highest_block == _UNKNOWN_BLOCK:
        on_page |= F.col("target_block").isNull()
    view = build_commitments_view(
        prune_to_opened(tables, tables.opened.filter(on_page))
    )
    return _build_page(view, bounds.rows_to_skip or 0, page, limit, bounds.total or 0)


def get_joined_view_page(
    view: DataFrame,
    page: int = FIRST_PAGE,
    limit: int = DEFAULT_LIMIT,
    *,
    bid_hash: str | None = None,
    block_number_l1: int | None = None,
) -> DataFrame:
    """Return the same page as ``get_view_page`` from a pre-joined view, such as a stored copy."""
    validate_pagination(page, limit)
    if bid_hash:
        view = view.filter(F.col("bidHash") == bid_hash)
    if block_number_l1 is not None:
        view = view.filter(F.col("block_number_l1") == block_number_l1)
    view = view.select(COMMITMENTS_VIEW.names)
    return _build_page(view, (page - 1) * limit, page, limit, view.count())


def explode_page(page: DataFrame) -> DataFrame:
    """Explode a ``get_view_page`` result into rows, each with its ``position`` in the full view."""
    offset = (F.col("page").cast("long") - 1) * F.col("limit")
    return page.select("*", F.posexplode("data").alias("index", "row")).select(
        F.col("page").alias("page_number"),
        F.col("limit").alias("page_limit"),
        "total",
        (offset + F.col("index") + 1).alias("position"),
        "row.*",
    )


def resolve_page_requests(tables: CommitmentTables, requests: DataFrame) -> DataFrame:
    """Resolve a table of page requests in one batch, returning one row per request and position.

    An invalid request or an empty page gets a single row at position 0.

    Rows are counted per distinct filter and target block, however many requests share the filter.
    That gives the totals, and only the candidate blocks for some page are sorted and numbered.
    For the range join, positions are grouped into buckets of ``MAX_LIMIT`` (the ``shelf`` column),
    so that a request spans at most two buckets.
    """
    parsed_requests = _parse_requests(requests)
    max_positions = (
        parsed_requests.filter("is_valid")
        .groupBy("filter")
        .agg(F.max("last").alias("deepest"))
    )
    matches = materialize(_match_request_filters(tables, max_positions))
    block_counts = matches.groupBy("filter", "deepest", "block").agg(
        F.sum("rows").alias("rows")
    )
    candidate_blocks = _find_candidate_blocks(
        block_counts, parsed_requests.filter("is_valid")
    )
    position_ranges = _numbered_runs(
        skew_safe_join(matches, candidate_blocks, ["filter", "block"])
    )
    totals = matches.groupBy("filter").agg(F.sum("rows").alias("total"))
    parsed_requests = skew_safe_join(
        parsed_requests, totals, "filter", "left"
    ).withColumns(
        {
            "total": F.when(F.col("is_valid"), F.coalesce("total", F.lit(0))),
            "status": F.when(F.col("is_valid"), "ok").otherwise("invalid"),
        }
    )
    has_rows = F.col("is_valid") & (F.col("first") <= F.col("total"))
    bucketed_pages = parsed_requests.filter(has_rows).withColumn(
        "shelf", _explode_position_buckets(F.col("first"), F.col("last"))
    )
    bucketed_ranges = position_ranges.filter(
        F.col("run_first") <= F.col("deepest")
    ).withColumn(
        "shelf",
        _explode_position_buckets(F.col("run_first"), F.least("run_last", "deepest")),
    )
    start = F.greatest("first", "run_first")
    end = F.least("last", "run_last")
    # A page and a range can share two buckets. Match only in the first to avoid duplicates.
    overlap_starts_in_bucket = (start <= end) & (
        F.col("shelf") == _position_bucket(start)
    )
    page_rows = (
        skew_safe_join(bucketed_pages, bucketed_ranges, ["filter", "shelf"])
        .filter(overlap_starts_in_bucket)
        .withColumn("position", F.explode(F.sequence(start, end)))
        .select(
            "request_id",
            "position",
            "status",
            "total",
            "commitment_index",
            "target_block",
        )
    )
    placeholder_rows = parsed_requests.filter(~has_rows).select(
        "request_id", F.lit(0).cast("long").alias("position"), "status", "total"
    )
    return page_rows.unionByName(placeholder_rows, allowMissingColumns=True)


def _build_page(
    view: DataFrame, rows_to_skip: int, page: int, limit: int, size: int
) -> DataFrame:
    entry = F.struct(-F.col("inc_block_number"), F.struct(*view.columns).alias("row"))
    return (
        _paginate_entries(view.select(entry.alias("entry")), rows_to_skip, limit)
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select(
            F.lit(page).alias("page"),
            F.lit(limit).alias("limit"),
            F.lit(size).cast("long").alias("total"),
            F.col("entries.row").alias("data"),
        )
    )


def _locate_page(tables: CommitmentTables, offset: int, limit: int) -> Row:
    """Return the view's row count, the page's target block range and its offset in that range."""
    block_counts = (
        aggregate_view_by_opened(tables)
        .withColumn("block", F.coalesce("target_block", F.lit(_UNKNOWN_BLOCK)))
        .rollup("block")
        .agg(F.sum("preconf_count").alias("rows"))
    )
    # The rollup's grand total has a null block. It sorts first and is left out of the running sum.
    order = [F.desc_nulls_first("block")]
    block_row_count = F.when(F.col("block").isNotNull(), F.col("rows"))
    if offset + limit <= _SHALLOW_ROWS:
        latest_blocks = block_counts.orderBy(order).limit(offset + limit + 1)
        running_counts = latest_blocks.withColumn(
            "rows_so_far", F.sum(block_row_count).over(Window.orderBy(order))
        )
    else:
        running_counts = with_running_aggregates(
            block_counts, [], order, rows_so_far=total(block_row_count)
        )
    rows_before = F.col("rows_so_far") - block_row_count
    on_page = (F.col("rows_so_far") > offset) & (rows_before < offset + limit)
    return running_counts.agg(
        F.max("rows").alias("total"),
        F.min(F.when(on_page, F.col("block"))).alias("lowest_block"),
        F.max(F.when(on_page, F.col("block"))).alias("highest_block"),
        F.max(F.when(on_page, offset - rows_before)).alias("rows_to_skip"),
    ).first()


def _paginate_entries(entries: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return the ``limit`` lowest values of ``entry`` after skipping the first ``offset``.

    Spark passes every skipped row through a single task. For deep offsets, such as within a large
    target block, the rows are therefore numbered in parallel instead.
    """
    if offset + limit <= _SHALLOW_ROWS:
        return entries.orderBy("entry").offset(offset).limit(limit)
    entry_counts = entries.groupBy("entry").agg(F.count("*").alias("copies"))
    end = F.least("last", F.lit(offset + limit))
    copies_on_page = end - F.greatest(F.col("last") - F.col("copies"), F.lit(offset))
    return (
        with_running_aggregates(entry_counts, [], ["entry"], last=total("copies"))
        .filter(copies_on_page > 0)
        .select(
            F.explode(F.array_repeat("entry", copies_on_page.cast("int"))).alias(
                "entry"
            )
        )
    )


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Return each request's filter key, validity, and ``first`` and ``last`` requested position."""
    page = F.coalesce("page_number", F.lit(FIRST_PAGE)).cast("long")
    limit = F.coalesce("page_limit", F.lit(DEFAULT_LIMIT))
    return requests.select(
        "request_id",
        _filter_key(F.col("bid_hash"), F.col("block_number_l1")).alias("filter"),
        ((page >= FIRST_PAGE) & limit.between(1, MAX_LIMIT)).alias("is_valid"),
        ((page - 1) * limit + 1).alias("first"),
        (page * limit).alias("last"),
    )


def _match_request_filters(
    tables: CommitmentTables, max_positions: DataFrame
) -> DataFrame:
    """Pair opened rows with the requested filters they match, counting view ``rows`` per pair."""
    bid_hash = F.col("bid_hash")
    block = F.col("block_number_l1")
    wildcard = F.lit(None)
    filter_keys = [
        _filter_key(h, b) for h in (bid_hash, wildcard) for b in (block, wildcard)
    ]
    matches = aggregate_view_by_opened(tables, by_l1_block=True).select(
        F.explode(F.array_distinct(F.array(*filter_keys))).alias("filter"),
        F.coalesce("target_block", F.lit(_UNKNOWN_BLOCK)).alias("block"),
        "target_block",
        "commitment_index",
        F.col("preconf_count").alias("rows"),
    )
    return skew_safe_join(matches, max_positions, "filter")


def _find_candidate_blocks(block_counts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each filter's blocks that share a bucket with one of its pages, with row offsets."""
    block_first = F.col("block_last") - F.col("rows") + 1
    bucketed_blocks = (
        with_running_aggregates(
            block_counts, ["filter"], [F.desc("block")], block_last=total("rows")
        )
        .filter(block_first <= F.col("deepest"))
        .withColumn(
            "shelf",
            _explode_position_buckets(block_first, F.least("block_last", "deepest")),
        )
    )
    bucketed_pages = pages.withColumn(
        "shelf", _explode_position_buckets(F.col("first"), F.col("last"))
    )
    candidate_blocks = semi_join(bucketed_blocks, bucketed_pages, ["filter", "shelf"])
    return candidate_blocks.select(
        "filter", "block", (block_first - 1).alias("rows_before")
    ).distinct()


def _numbered_runs(matches: DataFrame) -> DataFrame:
    """Compute the position range of each commitment's view rows under each filter."""
    row_counts = matches.groupBy(matches.drop("rows").columns).agg(
        F.sum("rows").alias("rows")
    )
    running_counts = with_running_aggregates(
        row_counts, ["filter", "block"], ["commitment_index"], so_far=total("rows")
    )
    last = F.col("rows_before") + F.col("so_far")
    return running_counts.withColumns(
        {"run_first": last - F.col("rows") + 1, "run_last": last}
    )


def _filter_key(bid_hash: Column, block: Column) -> Column:
    """Combine both lookup filters into one string key, leaving an unset filter empty."""
    parts = (F.coalesce(part.cast("string"), F.lit("")) for part in (bid_hash, block))
    return F.concat_ws("@", *parts)


def _position_bucket(position: Column) -> Column:
    return floor_div(position - 1, MAX_LIMIT)


def _explode_position_buckets(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(_position_bucket(first), _position_bucket(last)))
