"""Detect wash bidding, where a bidder and provider create commitments only to inflate volume.

No single commitment is conclusive, so each one is checked for several signals. A bidder-provider
pair is flagged when multiple signals occur far more often than in the rest of the market.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.hexadecimal import address, ensure_prefix
from pledgebook.functions.numbers import share, sum_wei
from pledgebook.operators.joins import mark_matches, skew_safe_join
from pledgebook.operators.selection import last_per_key
from pledgebook.plans.logs import get_latest_logs
from pledgebook.schemas import L1_RECENCY
from pledgebook.session import materialize
from pledgebook.sources.inputs import CommitmentTables

# A faster response to a bid is implausible given network latency.
INSTANT_THRESHOLD_MS = 50

# A signal is significant at a likelihood ratio of 1,000 (the pair's rate vs. the market's).
LOG_LIKELIHOOD_RATIO_THRESHOLD = math.log(1_000)

WASH_SIGNALS = ("instant", "self_addressed", "shared_wallet")


def score_bidder_provider_pairs(
    tables: CommitmentTables, min_commitments: int = 5, min_signals: int = 2
) -> DataFrame:
    """Score each bidder-provider pair with at least ``min_commitments`` for wash bidding.

    The signals are ``instant`` (the provider commits almost immediately after the bid),
    ``self_addressed`` (the transaction's sender is also its recipient), ``shared_wallet`` (the
    wallet belongs to the provider or is used by other bidders) and ``exclusive`` (the bidder uses
    the provider more than its market share predicts).

    ``wash_score`` sums the signals' log-likelihood ratios, ``reasons`` lists the significant
    signals, and ``is_suspect`` is true when at least ``min_signals`` are significant.
    """
    pairs = materialize(
        _flag_commitment_signals(tables)
        .groupBy("bidder", "committer")
        .agg(
            F.count("*").alias("commitments"),
            F.count_if("is_slash").alias("slashes"),
            sum_wei("bid").alias("total_bid_wei"),
            *(F.count_if(signal).alias(signal) for signal in WASH_SIGNALS),
        )
    )
    count_columns = ("commitments", *WASH_SIGNALS)
    market_totals = pairs.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    ).first()
    eligible_pairs = pairs.filter(F.col("commitments") >= min_commitments)
    for party in ("bidder", "committer"):
        party_totals = pairs.groupBy(party).agg(
            F.sum("commitments").alias(f"{party}_total")
        )
        eligible_pairs = skew_safe_join(eligible_pairs, party_totals, party)

    pair_total = F.col("commitments")
    score_exprs = {
        signal: _excess_log_likelihood_ratio(
            F.col(signal),
            pair_total,
            market_totals[signal] - F.col(signal),
            market_totals["commitments"] - pair_total,
        )
        for signal in WASH_SIGNALS
    }
    score_exprs["exclusive"] = _excess_log_likelihood_ratio(
        pair_total,
        F.col("bidder_total"),
        F.col("committer_total") - pair_total,
        market_totals["commitments"] - F.col("bidder_total"),
    )
    scored_pairs = eligible_pairs.withColumns(
        {f"{signal}_evidence": expr for signal, expr in score_exprs.items()}
    )
    scores = {signal: F.col(f"{signal}_evidence") for signal in score_exprs}
    significant_signals = F.array_compact(
        F.array(
            *(
                F.when(score >= LOG_LIKELIHOOD_RATIO_THRESHOLD, signal)
                for signal, score in scores.items()
            )
        )
    )
    return scored_pairs.select(
        "bidder",
        "committer",
        "commitments",
        "slashes",
        "total_bid_wei",
        *(
            share(signal, pair_total).alias(f"{signal}_share")
            for signal in WASH_SIGNALS
        ),
        share(pair_total, "bidder_total").alias("exclusive_share"),
        sum(scores.values()).alias("wash_score"),
        F.array_join(significant_signals, ",").alias("reasons"),
        (F.size(significant_signals) >= min_signals).alias("is_suspect"),
    )


def _flag_commitment_signals(tables: CommitmentTables) -> DataFrame:
    """Return one row per commitment, with a flag for each signal in ``WASH_SIGNALS``."""
    opened = get_latest_logs(
        tables.opened,
        "bidder",
        "bid",
        "txn_hash",
        "dispatch_timestamp",
        "decay_start_timestamp",
    )
    commitments = (
        opened.join(get_latest_logs(tables.unopened, "committer"), "commitment_index")
        .join(get_latest_logs(tables.processed, "is_slash"), "commitment_index", "left")
        .select(
            address("bidder"),
            address("committer"),
            "bid",
            "is_slash",
            ensure_prefix("txn_hash").alias("tx_hash"),
            (F.col("dispatch_timestamp") - F.col("decay_start_timestamp")).alias(
                "reaction_ms"
            ),
        )
    )
    tx_addresses = tables.l1_transactions.select(
        "tx_hash", *L1_RECENCY, address("from_address"), address("to_address")
    )
    transactions = last_per_key(tx_addresses, ["tx_hash"], L1_RECENCY).drop(*L1_RECENCY)
    joined = skew_safe_join(commitments, transactions, "tx_hash", "left")
    enriched = materialize(joined.drop("tx_hash"))
    shared_senders = (
        enriched.groupBy("from_address")
        .agg(F.count_distinct("bidder").alias("bidders"))
        .filter(F.col("bidders") > 1)
    )
    wallet_columns = (F.col(name) for name in ("bidder", "from_address", "to_address"))
    return mark_matches(
        enriched, shared_senders, "from_address", "is_pooled"
    ).withColumns(
        {
            "instant": F.col("reaction_ms") <= INSTANT_THRESHOLD_MS,
            "self_addressed": F.col("from_address") == F.col("to_address"),
            "shared_wallet": F.col("is_pooled")
            | F.col("committer").isin(*wallet_columns),
        }
    )


def _excess_log_likelihood_ratio(
    hits: Column, trials: Column, baseline_hits: Column, baseline_trials: Column
) -> Column:
    """Return the binomial log-likelihood ratio if the rate exceeds the baseline, otherwise 0."""
    observed_rate = hits / trials
    baseline_rate = (baseline_hits + 1) / (baseline_trials + 2)
    miss_term = F.when(
        observed_rate < 1,
        (trials - hits) * F.log((1 - observed_rate) / (1 - baseline_rate)),
    ).otherwise(0.0)
    return F.when(
        observed_rate > baseline_rate,
        hits * F.log(observed_rate / baseline_rate) + miss_term,
    ).otherwise(0.0)
