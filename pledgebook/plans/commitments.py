"""The commitments view: each commitment's three events joined with its L1 transaction.

The view inner-joins the tables without deduplicating them. A commitment that lacks a stage has no
row, and duplicate rows fan out in the joins. ``build_commitments_view`` produces the view rows;
``aggregate_view_by_opened`` only computes their aggregates, which is all that reports need.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.decay import decay_multiplier, dispatch_range
from pledgebook.functions.hexadecimal import (
    decode_graffiti,
    ensure_prefix,
    pack_hex,
    unpack_hex,
    with_prefix,
)
from pledgebook.functions.numbers import to_summable_wei, wei_to_eth
from pledgebook.functions.times import DAY_MS, epoch_ms, millis_to_utc_timestamp
from pledgebook.operators.joins import semi_join, skew_safe_join
from pledgebook.operators.selection import union_all
from pledgebook.operators.sieve import KeyBloomFilter
from pledgebook.session import materialize
from pledgebook.sources.inputs import CommitmentTables

# An inner join of two DataFrames on one column.
Join = Callable[[DataFrame, DataFrame, str], DataFrame]

# Any function that returns the same rows as ``join_stages``.
StageJoin = Callable[[CommitmentTables], DataFrame]

# Long hex string columns that pass through the joins and are never join keys.
_PASSTHROUGH_HEX_COLUMNS = (
    "commitment_digest",
    "commitment_signature",
    "bid_hash",
    "bid_signature",
    "shared_secret_key",
    "block_hash",
    "parent_beacon_block_root",
)
_PACKED_SUFFIX = "__packed"


def filter_view_inputs(
    tables: CommitmentTables,
    *,
    bid_hash: str | None = None,
    block_number_l1: int | None = None,
    bidders: str | Sequence[str] | None = None,
    providers: str | Sequence[str] | None = None,
    past_days: int | None = None,
    as_of: datetime | None = None,
) -> CommitmentTables:
    """Filter the input tables so that the view contains only rows matching all given filters.

    Strings are compared exactly. ``past_days`` keeps commitments opened at most that many days
    before ``as_of`` (by default, now) or any time after. An empty string, an empty list or 0 days
    disables a filter, whereas block 0 is a valid block number. Every filter is on a stored column,
    so it is pushed down to the Parquet scan.
    """
    unopened, opened, processed, l1_transactions = tables
    if bid_hash:
        opened = opened.filter(F.col("bid_hash") == bid_hash)
    if block_number_l1 is not None:
        l1_transactions = l1_transactions.filter(
            F.col("block_number") == block_number_l1
        )
    if bidders:
        opened = opened.filter(_matches_any_address("bidder", bidders))
    if providers:
        unopened = unopened.filter(_matches_any_address("committer", providers))
    if past_days:
        cutoff = epoch_ms(as_of or datetime.now(UTC)) - past_days * DAY_MS
        opened = opened.filter(F.col("block_time") >= cutoff)
    return CommitmentTables(unopened, opened, processed, l1_transactions)


def prune_to_opened(tables: CommitmentTables, opened: DataFrame) -> CommitmentTables:
    """Prune the input tables to rows that join with ``opened``, a subset of ``tables.opened``.

    Spark cannot estimate a filter's selectivity and would shuffle the other three tables in full.
    Materializing the subset gives it size statistics; if it is small, the other tables are
    filtered as they are read.
    """
    opened = materialize(opened)
    return CommitmentTables(
        semi_join(tables.unopened, opened, "commitment_index"),
        opened,
        semi_join(tables.processed, opened, "commitment_index"),
        semi_join(tables.l1_transactions, _with_tx_hash(opened), "tx_hash"),
    )


def build_affected_commitments_filter(
    changed: CommitmentTables, opened: DataFrame
) -> KeyBloomFilter:
    """Build a Bloom filter of commitments with a ``changed`` log or a changed L1 transaction.

    ``opened`` holds the unchanged opened rows.
    """
    changed_tx_filter = KeyBloomFilter.of(
        changed.l1_transactions.filter("tx_hash IS NOT NULL"), "tx_hash"
    )
    logs = (*changed[:3], changed_tx_filter.likely(_with_tx_hash(opened)))
    indexes = union_all(df.select("commitment_index") for df in logs)
    return KeyBloomFilter.of(
        indexes.filter("commitment_index IS NOT NULL"), "commitment_index"
    ).saved()


def sifted(
    tables: CommitmentTables, commitment_filter: KeyBloomFilter
) -> CommitmentTables:
    """Prune the input tables to commitments that pass ``commitment_filter``, without a shuffle."""
    logs = map(commitment_filter.likely, tables[:3])
    return prune_l1_transactions(CommitmentTables(*logs, tables.l1_transactions))


def prune_l1_transactions(tables: CommitmentTables) -> CommitmentTables:
    """Drop most L1 rows that no opened row references, leaving the resulting view unchanged."""
    referenced_tx_filter = KeyBloomFilter.of(_with_tx_hash(tables.opened), "tx_hash")
    return tables._replace(
        l1_transactions=referenced_tx_filter.likely(tables.l1_transactions)
    )


def filter_opened_by_transactions(
    opened: DataFrame, l1_transactions: DataFrame
) -> DataFrame:
    """Return the opened rows that the view would join with one of ``l1_transactions``."""
    return semi_join(_with_tx_hash(opened), l1_transactions, "tx_hash").drop("tx_hash")


def join_stages(
    tables: CommitmentTables,
    *,
    normalize_hashes: bool = False,
    join: Join = skew_safe_join,
) -> DataFrame:
    """Join the four tables, batch or streaming, into every combination of a commitment's rows.

    Columns of ``opened`` keep their names. The others are prefixed with ``unopened_``,
    ``processed_`` or ``l1_``, except for the join keys ``commitment_index`` and ``tx_hash``.
    """
    commitments = _with_tx_hash(_join_logs(*tables[:3], join), normalize_hashes)
    return join(
        commitments,
        _prefix_columns(tables.l1_transactions, "l1_", "tx_hash"),
        "tx_hash",
    )


def join_on_bytes(
    tables: CommitmentTables, *, normalize_hashes: bool = False
) -> DataFrame:
    """Return the rows of ``join_stages``, shuffling both join keys as binary instead of hex.

    Distinct strings never pack to the same bytes, so the keys still compare exactly.
    """
    opened = _with_tx_hash(tables.opened, normalize_hashes)
    string_columns = {name for name, dtype in opened.dtypes if dtype == "string"}

    def convert_keys(
        df: DataFrame, convert: Callable[[Column], Column], *keys: str
    ) -> DataFrame:
        return df.withColumns(
            {key: convert(F.col(key)) for key in keys if key in string_columns}
        )

    commitments = _join_logs(
        convert_keys(tables.unopened, pack_hex, "commitment_index"),
        convert_keys(opened, pack_hex, "commitment_index", "tx_hash"),
        convert_keys(tables.processed, pack_hex, "commitment_index"),
        skew_safe_join,
    )
    l1_transactions = _prefix_columns(
        convert_keys(tables.l1_transactions, pack_hex, "tx_hash"), "l1_", "tx_hash"
    )
    joined = skew_safe_join(commitments, l1_transactions, "tx_hash")
    return convert_keys(joined, unpack_hex, "commitment_index", "tx_hash")


def join_packed(
    tables: CommitmentTables, stage_join: StageJoin = join_on_bytes
) -> DataFrame:
    """Apply ``stage_join``, shuffling signatures and digests as binary instead of hex."""

    def pack_columns(df: DataFrame) -> DataFrame:
        hex_names = [
            name
            for name, dtype in df.dtypes
            if name in _PASSTHROUGH_HEX_COLUMNS and dtype == "string"
        ]
        packed_columns = (
            pack_hex(F.col(name)).alias(name + _PACKED_SUFFIX) for name in hex_names
        )
        return df.select("*", *packed_columns).drop(*hex_names)

    joined = stage_join(CommitmentTables(*map(pack_columns, tables)))
    packed_names = [name for name in joined.columns if name.endswith(_PACKED_SUFFIX)]
    hex_columns = (
        unpack_hex(F.col(name)).alias(name.removesuffix(_PACKED_SUFFIX))
        for name in packed_names
    )
    return joined.select("*", *hex_columns).drop(*packed_names)


def view_columns(*, floor_decay: bool = False) -> list[Column]:
    """Return the view's 37 output columns as expressions over the result of ``join_stages``."""
    bid_eth = wei_to_eth("bid")
    multiplier = decay_multiplier(floored=floor_decay)
    expressions = {
        "commitmentIndex": F.col("commitment_index"),
        "committer": F.col("unopened_committer"),
        "commitmentDigest": F.col("unopened_commitment_digest"),
        "bidder": F.col("bidder"),
        "isSlash": F.col("processed_is_slash"),
        "commitmentSignature": F.col("commitment_signature"),
        "bid": F.col("bid"),
        "inc_block_number": F.col("target_block"),
        "bidHash": F.col("bid_hash"),
        "decayStartTimeStamp": F.col("decay_start_timestamp").cast("long"),
        "decayEndTimeStamp": F.col("decay_end_timestamp").cast("long"),
        "txnHash": F.col("tx_hash"),
        "revertingTxHashes": F.col("reverting_tx_hashes"),
        "bidSignature": F.col("bid_signature"),
        "sharedSecretKey": F.col("shared_secret_key"),
        "block_number": F.col("block_number"),
        "block_number_l1": F.col("l1_block_number"),
        "extra_data_l1": F.col("l1_extra_data"),
        "to_l1": F.col("l1_to_address"),
        "from_l1": F.col("l1_from_address"),
        "nonce_l1": F.col("l1_nonce"),
        "type_l1": F.col("l1_tx_type"),
        "block_hash_l1": F.col("l1_block_hash"),
        "timestamp_l1": F.col("l1_block_time"),
        "base_fee_per_gas_l1": F.col("l1_base_fee_per_gas"),
        "gas_used_block_l1": F.col("l1_gas_used_block"),
        "parent_beacon_block_root": F.col("l1_parent_beacon_block_root"),
        "max_priority_fee_per_gas_l1": F.col("l1_max_priority_fee_per_gas"),
        "max_fee_per_gas_l1": F.col("l1_max_fee_per_gas"),
        "effective_gas_price_l1": F.col("l1_effective_gas_price"),
        "gas_used_l1": F.col("l1_gas_used"),
        "date": millis_to_utc_timestamp("block_time"),
        "bid_eth": bid_eth,
        "decayed_bid_eth": multiplier * bid_eth,
        "dispatch_range": dispatch_range(),
        "decay_multiplier": multiplier,
        "builder_graffiti": decode_graffiti("l1_extra_data"),
    }
    return [expression.alias(name) for name, expression in expressions.items()]


def build_commitments_view(
    tables: CommitmentTables,
    *,
    floor_decay: bool = False,
    normalize_hashes: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Build the commitments view.

    It has three block numbers: ``inc_block_number`` is the L1 block the bidder requested,
    ``block_number_l1`` is the L1 block that included the transaction, and ``block_number`` is the
    protocol's own block.

    ``floor_decay`` clamps the negative value of a commitment made after its decay window to 0.
    ``normalize_hashes`` also matches transaction hashes that were logged with a ``0x`` prefix.
    ``packed`` shuffles hashes and signatures as binary. Use it when storing the full view, since
    a later filter on those columns can no longer be pushed down to the scan.
    """
    if packed:
        joined = join_packed(
            tables, partial(join_on_bytes, normalize_hashes=normalize_hashes)
        )
    else:
        joined = join_stages(tables, normalize_hashes=normalize_hashes)
    return joined.select(*view_columns(floor_decay=floor_decay))


def aggregate_view_by_opened(
    tables: CommitmentTables,
    *,
    by_provider: bool = False,
    by_l1_block: bool = False,
    floor_decay: bool = False,
    normalize_hashes: bool = False,
) -> DataFrame:
    """Return opened rows, each with aggregates over the view rows that it produces.

    The aggregates are ``preconf_count``, ``slash_count``, ``total_bid`` and ``total_decayed_bid``
    (in ETH) and ``total_bid_wei``. To avoid join fan-out, duplicates are counted per table and the
    counts multiplied, so a commitment repeated a million times in every table costs a million
    rows, not their Cartesian product.

    ``by_provider`` and ``by_l1_block`` also group by the view's ``committer`` and
    ``block_number_l1``, respectively.
    """
    provider_keys = ["committer"] if by_provider else []
    l1_block_keys = (
        [F.col("block_number").alias("block_number_l1")] if by_l1_block else []
    )
    unopened_counts = tables.unopened.groupBy("commitment_index", *provider_keys).agg(
        F.count("*").alias("stored")
    )
    processed_counts = tables.processed.groupBy("commitment_index").agg(
        F.count("*").alias("verdicts"), F.count_if("is_slash").alias("slashes")
    )
    l1_counts = tables.l1_transactions.groupBy("tx_hash", *l1_block_keys).agg(
        F.count("*").alias("landings")
    )
    stage_counts = unopened_counts.join(processed_counts, "commitment_index")
    commitments = skew_safe_join(
        tables.opened.drop("committer"), stage_counts, "commitment_index"
    )
    joined = skew_safe_join(
        _with_tx_hash(commitments, normalize_hashes), l1_counts, "tx_hash"
    )
    rows_per_processed_log = F.col("stored") * F.col("landings")
    row_count = rows_per_processed_log * F.col("verdicts")
    bid_eth = wei_to_eth("bid")
    decayed_bid_eth = decay_multiplier(floored=floor_decay) * bid_eth
    return joined.withColumns(
        {
            "preconf_count": row_count,
            "slash_count": rows_per_processed_log * F.col("slashes"),
            "total_bid": F.coalesce(bid_eth * row_count, F.lit(0.0)),
            "total_decayed_bid": F.coalesce(decayed_bid_eth * row_count, F.lit(0.0)),
            "total_bid_wei": to_summable_wei("bid") * row_count,
        }
    )


def _join_logs(
    unopened: DataFrame, opened: DataFrame, processed: DataFrame, join: Join
) -> DataFrame:
    unopened_with_processed = join(
        _prefix_columns(unopened, "unopened_", "commitment_index"),
        _prefix_columns(processed, "processed_", "commitment_index"),
        "commitment_index",
    )
    return join(opened, unopened_with_processed, "commitment_index")


def _with_tx_hash(opened: DataFrame, normalize: bool = False) -> DataFrame:
    return opened.withColumn(
        "tx_hash", (ensure_prefix if normalize else with_prefix)("txn_hash")
    )


def _prefix_columns(df: DataFrame, prefix: str, join_key: str) -> DataFrame:
    return df.toDF(
        *(name if name == join_key else prefix + name for name in df.columns)
    )


def _matches_any_address(column: str, addresses: str | Sequence[str]) -> Column:
    return F.col(column).isin(
        [addresses] if isinstance(addresses, str) else list(addresses)
    )
