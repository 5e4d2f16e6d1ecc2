"""Graph analytics on bidder and L1 addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.operators.graphs import connected_components, nearest_sources, page_rank
from pledgebook.operators.joins import mark_matches, skew_safe_join
from pledgebook.operators.selection import union_all
from pledgebook.plans.logs import get_processed_commitments, get_referenced_hashes
from pledgebook.session import materialize


def cluster_wallets(opened: DataFrame, l1_transactions: DataFrame) -> DataFrame:
    """Cluster bidders and L1 senders that likely belong to the same operator.

    Each bid links the bidder to the transaction's sender. A cluster is a connected component of
    the resulting graph, and its ID is its lowest address.
    """
    bids = get_referenced_hashes(opened, "bidder").withColumn("src", F.lower("bidder"))
    senders = l1_transactions.select("tx_hash", F.lower("from_address").alias("src"))
    participants = union_all([bids, senders])
    # Linking a transaction's participants to one hub gives the same components as all-pairs edges.
    hubs = (
        participants.groupBy("tx_hash")
        .agg(
            F.min("src").alias("dst"),
            F.count("bidder").alias("bids"),
            F.count("*").alias("rows"),
        )
        .filter((F.col("bids") > 0) & (F.col("bids") < F.col("rows")))
    )
    edges = skew_safe_join(participants, hubs, "tx_hash")
    bidders = opened.select(
        F.lower("bidder").alias("node"), F.lit(True).alias("bids")
    ).distinct()
    members = materialize(
        connected_components(edges)
        .join(bidders, "node", "full")
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count("bids").alias("cluster_bidders"),
    )
    return skew_safe_join(members, clusters, "component").select(
        F.col("node").alias("address"), "cluster_id", "cluster_size", "cluster_bidders"
    )


def rank_addresses(opened: DataFrame, l1_transactions: DataFrame) -> DataFrame:
    """Compute the PageRank of each L1 address, weighted by transaction count, and flag bidders."""
    edges = (
        _select_transfers(l1_transactions)
        .groupBy("src", "dst")
        .agg(F.count_distinct("tx_hash").alias("weight"))
    )
    scores = page_rank(edges).withColumnRenamed("node", "address")
    bidders = opened.select(F.lower("bidder").alias("address"))
    return mark_matches(scores, bidders, "address", "is_bidder")


def find_reachable_from_slashed_bidders(
    opened: DataFrame, processed: DataFrame, l1_transactions: DataFrame
) -> DataFrame:
    """Find L1 addresses reachable from bidders of slashed commitments, with minimum hop counts."""
    slashed = get_processed_commitments(opened, processed, "bidder").filter("is_slash")
    reachable = nearest_sources(
        _select_transfers(l1_transactions), slashed.select(F.lower("bidder"))
    )
    return reachable.withColumnsRenamed({"node": "address", "source": "nearest_bidder"})


def _select_transfers(l1_transactions: DataFrame) -> DataFrame:
    """Select transactions between distinct addresses, skipping contract creations (no recipient)."""
    return l1_transactions.select(
        "tx_hash",
        F.lower("from_address").alias("src"),
        F.lower("to_address").alias("dst"),
    ).filter(F.col("src") != F.col("dst"))
