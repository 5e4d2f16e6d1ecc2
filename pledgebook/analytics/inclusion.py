"""Inclusion analytics: check whether transactions were included in their target L1 blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.hexadecimal import (
    address,
    ensure_prefix,
    parse_hash_list,
    is_bundle,
)
from pledgebook.operators.joins import mark_matches, semi_join, skew_safe_join
from pledgebook.plans.logs import (
    get_processed_commitments,
    get_inclusion_blocks,
    get_latest_logs,
    get_referenced_hashes,
)
from pledgebook.session import materialize


def compute_inclusion_delays(
    opened: DataFrame, l1_transactions: DataFrame
) -> DataFrame:
    """Compute inclusion delay statistics, in blocks from the target, per provider and outcome."""
    commitments = get_latest_logs(opened, "committer", "target_block", "txn_hash")
    delay = F.col("landed_block") - F.col("target_block")
    outcome = (
        F.when(delay < 0, "early")
        .when(delay == 0, "on_target")
        .when(delay == 1, "next_block")
        .when(delay > 1, "late")
        .otherwise("not_found")
    )
    return (
        _with_inclusion_block(commitments, l1_transactions)
        .groupBy(address("committer"), outcome.alias("outcome"))
        .agg(
            F.count("*").alias("commitments"),
            F.avg(delay).alias("mean_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def find_incorrect_verdicts(
    opened: DataFrame, processed: DataFrame, l1_transactions: DataFrame
) -> DataFrame:
    """Find single-transaction commitments whose verdict disagrees with the L1 chain.

    These were slashed despite inclusion in the target block, or not slashed despite missing it.
    """
    commitment_cols = ("committer", "target_block", "txn_hash", "bid")
    commitments = get_processed_commitments(opened, processed, *commitment_cols)
    is_on_target = F.col("landed_block").eqNullSafe(F.col("target_block"))
    finding = F.when(is_on_target, "slashed_but_included").otherwise(
        "missed_but_spared"
    )
    return (
        _with_inclusion_block(
            commitments.filter(~is_bundle("txn_hash")), l1_transactions
        )
        .filter(is_on_target == F.col("is_slash"))
        .select(
            "commitment_index",
            address("committer"),
            finding.alias("finding"),
            "target_block",
            "landed_block",
            "bid",
        )
    )


def find_reorged_commitments(
    opened: DataFrame, l1_transactions: DataFrame
) -> DataFrame:
    """Find commitments whose transaction appears in multiple L1 blocks because of a reorg.

    The ``effect`` column is ``broke`` if the reorg moved the transaction out of its target block,
    ``rescued`` if it moved the transaction into that block, and ``no_effect`` otherwise.
    """
    inclusions = l1_transactions.select("tx_hash", "block_hash", "block_number")
    reorged_txs = materialize(
        inclusions.groupBy("tx_hash")
        .agg(
            F.count_distinct("block_hash").alias("blocks_seen"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("landed_block"),
        )
        .filter(F.col("blocks_seen") > 1)
    )
    commitment_cols = ("committer", "target_block")
    commitments = get_referenced_hashes(
        get_latest_logs(opened, "txn_hash", *commitment_cols),
        "commitment_index",
        *commitment_cols,
    )
    reorged_inclusions = semi_join(
        inclusions.toDF("tx_hash", "block_hash", "target_block"), reorged_txs, "tx_hash"
    )
    affected = skew_safe_join(commitments, reorged_txs, "tx_hash")
    is_on_target = F.col("landed_block") == F.col("target_block")
    effect = (
        F.when(F.col("was_on_target") & ~is_on_target, "broke")
        .when(is_on_target & (F.col("first_block") != F.col("target_block")), "rescued")
        .otherwise("no_effect")
    )
    return mark_matches(
        affected, reorged_inclusions, ["tx_hash", "target_block"], "was_on_target"
    ).select(
        "commitment_index",
        address("committer"),
        "target_block",
        *reorged_txs.columns,
        effect.alias("effect"),
    )


def compute_bundle_outcomes(opened: DataFrame, l1_transactions: DataFrame) -> DataFrame:
    """Count the transactions in each bundle commitment that were included in the target block.

    A bundle is ``fulfilled`` if all were included, except those the bidder allowed to revert.
    """
    bundle_hashes = parse_hash_list("txn_hash")
    revertible_hashes = parse_hash_list("reverting_tx_hashes")
    # Compare the two arrays before exploding to avoid copying them into every exploded row.
    hash_groups = F.array(
        *(
            F.struct(
                set_op(bundle_hashes, revertible_hashes).alias("hashes"),
                F.lit(is_optional).alias("optional"),
            )
            for set_op, is_optional in (
                (F.array_intersect, True),
                (F.array_except, False),
            )
        )
    )
    bundle_txs = (
        get_latest_logs(opened, "target_block", "txn_hash", "reverting_tx_hashes")
        .filter(is_bundle("txn_hash"))
        .select(
            "commitment_index",
            F.col("target_block").alias("block_number"),
            F.inline(hash_groups),
        )
        .withColumn("tx_hash", F.explode_outer("hashes"))
        .drop("hashes")
    )
    bundle_txs = mark_matches(
        bundle_txs, l1_transactions, ["tx_hash", "block_number"], "on_target"
    )
    missed_target = F.col("tx_hash").isNotNull() & ~F.col("on_target")
    return (
        mark_matches(bundle_txs, l1_transactions, "tx_hash", "has_landed")
        .groupBy("commitment_index")
        .agg(
            F.count("tx_hash").alias("members"),
            F.count_if("on_target").alias("in_target"),
            F.count_if(missed_target & F.col("has_landed")).alias("elsewhere"),
            F.count_if(missed_target & F.col("optional")).alias("excused"),
        )
        .withColumn(
            "fulfilled", F.col("in_target") + F.col("excused") == F.col("members")
        )
    )


def _with_inclusion_block(
    commitments: DataFrame, l1_transactions: DataFrame
) -> DataFrame:
    with_join_key = commitments.withColumn("tx_hash", ensure_prefix("txn_hash"))
    return skew_safe_join(
        with_join_key, get_inclusion_blocks(l1_transactions), "tx_hash", "left"
    )
