"""Tests that models beat simple baselines on held-out data without leaking future data."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from pledgebook.analytics.wash import score_bidder_provider_pairs
from pledgebook.definitions import with_shared_ctes
from pledgebook.functions.times import epoch_ms
from pledgebook.models import jobs
from pledgebook.sources.inputs import read_commitment_tables
from tests.comparison import assert_same_rows, run_query
from tests.rows import ETH, T0, make_commitment_tables, create_input_folder

CUTOFF_MS = epoch_ms(datetime(2025, 4, 5))


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def commitments(large_dir):
    query = f"""
        SELECT commitment_index, lower(bidder), lower(committer), epoch_ms(o.block_time)::DATE,
            o.block_time >= {CUTOFF_MS}, if(bid > 0, ln(bid), NULL),
            if(p.block_time < {CUTOFF_MS}, is_slash::INT, NULL)
        FROM last_opened o LEFT JOIN last_processed p USING (commitment_index)
    """
    column_names = (
        "commitment_index bidder committer day held_out amount early_verdict".split()
    )
    return pd.DataFrame(
        run_query(large_dir, with_shared_ctes(query)), columns=column_names
    )


def predict_group_means(train_df, group_col, target_col, test_df):
    means = train_df.groupby(group_col)[target_col].mean()
    return test_df[group_col].map(means).fillna(train_df[target_col].mean())


def test_slash_risk_beats_provider_rate_baseline(spark, large_dir, commitments):
    scored_df = jobs.slash_risk_model(spark, large_dir).toPandas().merge(commitments)
    assert scored_df.held_out.all() and len(scored_df) == commitments.held_out.sum()
    assert scored_df.slash_probability.between(0, 1).all()
    labelled_df = scored_df.dropna(subset="is_slash")
    labels = labelled_df.is_slash.astype(float)
    baseline = predict_group_means(
        commitments[~commitments.held_out], "committer", "early_verdict", labelled_df
    )
    brier_score = ((labelled_df.slash_probability - labels) ** 2).mean()
    assert brier_score < 0.95 * ((baseline - labels) ** 2).mean()


def test_bid_price_beats_bidder_mean_baseline(spark, large_dir, commitments):
    priced_df = commitments.dropna(subset="amount")
    scored_df = jobs.bid_price_model(spark, large_dir).toPandas().merge(priced_df)
    assert scored_df.held_out.all() and len(scored_df) == priced_df.held_out.sum()
    assert np.allclose(scored_df.log_bid, scored_df.amount)
    baseline = predict_group_means(
        priced_df[~priced_df.held_out], "bidder", "amount", scored_df
    )
    mae = (scored_df.predicted_log_bid - scored_df.amount).abs().mean()
    assert mae < 0.95 * (baseline - scored_df.amount).abs().mean()


def test_bidder_segments_are_compact_and_deterministic(spark, large_dir, commitments):
    result = jobs.bidder_segments(spark, large_dir)
    assert_same_rows(result, jobs.bidder_segments(spark, large_dir))
    by_bidder = commitments.dropna(subset="amount").groupby("bidder")
    expected = by_bidder.agg({"amount": ["size", "mean"], "day": "nunique"})
    assert_same_rows(result.drop("segment"), expected.itertuples())

    bidders = result.toPandas().sort_values(
        ["commitments", "bidder"], ignore_index=True
    )
    features = [
        np.log(bidders.commitments),
        bidders.mean_log_bid,
        np.log(bidders.active_days),
    ]
    points = pd.concat(
        [(feature - feature.mean()) / feature.std() for feature in features], axis=1
    )
    centroids = points.groupby(bidders.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == bidders.segment).mean() > 0.95

    def compute_inertia(cluster_labels):
        return (
            (points - points.groupby(cluster_labels).transform("mean")) ** 2
        ).values.sum()

    assert compute_inertia(bidders.segment) < compute_inertia(
        bidders.index * 5 // len(bidders)
    )


def test_forecast_beats_two_week_mean_baseline(spark, large_dir, commitments):
    counts = Counter(zip(commitments.committer, commitments.day))
    recent_df = commitments[
        commitments.day.between(date(2025, 3, 25), date(2025, 4, 7))
    ]
    baseline = recent_df.committer.value_counts() / 14
    rows = jobs.provider_volume_forecast(spark, large_dir).collect()
    assert len(rows) == 7 * commitments.committer.nunique()
    assert all(
        row.actual == counts[row.committer, row.day] and row.forecast >= 0
        for row in rows
    )
    total_abs_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert total_abs_error < sum(
        abs(baseline[row.committer] - row.actual) for row in rows
    )


def test_post_cutoff_data_does_not_leak_into_predictions(spark, tmp_path):
    def get_predictions(name, future_is_slash, future_base_fee):
        train_rows = [
            {"commitment_index": f"c{n}", "bid": (n + 1) * ETH} for n in range(8)
        ]
        input_dir = create_input_folder(
            tmp_path / name,
            opened=[
                *(
                    {**row, "dispatch_timestamp": T0 + n * 1_000}
                    for n, row in enumerate(train_rows)
                ),
                {
                    "commitment_index": "new",
                    "block_time": CUTOFF_MS,
                    "dispatch_timestamp": CUTOFF_MS - 1,
                },
            ],
            processed=[
                *(
                    {"commitment_index": f"c{n}", "is_slash": n % 3 == 0}
                    for n in range(8)
                ),
                {
                    "commitment_index": "c1",
                    "block_time": CUTOFF_MS,
                    "is_slash": future_is_slash,
                },
                {
                    "commitment_index": "new",
                    "block_time": CUTOFF_MS,
                    "is_slash": future_is_slash,
                },
            ],
            l1_transactions=[
                *(
                    {"block_time": T0 // 1_000 + n, "base_fee_per_gas": 10 + n}
                    for n in range(8)
                ),
                {"block_time": CUTOFF_MS // 1_000, "base_fee_per_gas": future_base_fee},
            ],
        )
        return (
            jobs.slash_risk_model(spark, input_dir).first().slash_probability,
            jobs.bid_price_model(spark, input_dir).first().predicted_log_bid,
        )

    assert get_predictions("calm", False, 1) == get_predictions("stormy", True, 10**9)


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path, empty_dir):
    input_dir = create_input_folder(tmp_path, opened=[{"block_time": CUTOFF_MS}])
    assert_same_rows(jobs.slash_risk_model(spark, input_dir), [("c", None, 0.5)])
    assert_same_rows(
        jobs.bid_price_model(spark, input_dir), [("c", math.log(ETH), 0.0)]
    )
    assert_same_rows(
        jobs.bidder_segments(spark, input_dir), [("0xb", 1, math.log(ETH), 1, 0)]
    )
    assert jobs.bidder_segments(spark, empty_dir).collect() == []
    assert jobs.provider_volume_forecast(spark, empty_dir).collect() == []


def test_models_train_on_single_example(spark, tmp_path):
    train_row = {"dispatch_timestamp": T0}
    test_row = {"commitment_index": "new", "block_time": CUTOFF_MS}
    input_dir = create_input_folder(
        tmp_path, opened=[train_row, test_row], processed=[{}], l1_transactions=[{}]
    )
    assert 0 <= jobs.slash_risk_model(spark, input_dir).first().slash_probability < 0.5
    predicted = jobs.bid_price_model(spark, input_dir).first().predicted_log_bid
    assert predicted == pytest.approx(math.log(ETH))


def test_only_injected_wash_trading_pair_is_flagged(spark):
    rng = random.Random(0)
    opened, unopened, transactions = [], [], []

    def add_commitment(bidder, provider, reaction_ms, sender, recipient):
        index = len(opened)
        opened.append({"bidder": bidder, "dispatch_timestamp": 1_000 + reaction_ms})
        unopened.append({"commitment_index": f"c{index}", "committer": provider})
        transactions.append(
            {"tx_hash": f"0xt{index}", "from_address": sender, "to_address": recipient}
        )

    for _ in range(1_500):
        bidder = f"b{rng.randrange(30)}"
        recipient = bidder if rng.random() < 0.1 else "shop"
        add_commitment(
            bidder, f"p{rng.randrange(5)}", rng.randrange(1_000), bidder, recipient
        )
    for _ in range(20):
        add_commitment("Washer", "p0", 0, "p0", "P0")
        add_commitment("loyal", "p1", 500, "loyal", "shop")

    tables = make_commitment_tables(
        spark, *opened, unopened=unopened, l1_transactions=transactions
    )
    pairs = score_bidder_provider_pairs(tables)
    assert_same_rows(
        pairs.where("is_suspect OR bidder = 'loyal'").select(
            "bidder", "reasons", "is_suspect"
        ),
        [
            ("washer", "instant,self_addressed,shared_wallet,exclusive", True),
            ("loyal", "exclusive", False),
        ],
    )


def test_wash_suspect_rate_is_low_in_normal_market(spark, large_dir, empty_dir):
    pairs = score_bidder_provider_pairs(
        read_commitment_tables(spark, large_dir)
    ).toPandas()
    assert np.isfinite(pairs.wash_score).all() and pairs.is_suspect.mean() < 0.01
    assert (
        score_bidder_provider_pairs(read_commitment_tables(spark, empty_dir)).collect()
        == []
    )
