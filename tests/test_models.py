"""Tests for ML jobs: accuracy on held-out data and absence of temporal data leakage."""

import math
from collections import defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest

from claimlake.fraud.rings import fraud_ring_communities
from claimlake.models.features import TRAINING_CUTOFF
from claimlake.models.forecast import claim_volume_forecast
from claimlake.models.predictions import (
    expected_amount_model,
    fraud_model,
    rejection_model,
)
from claimlake.models.unsupervised import claim_anomaly_scores, provider_segments
from tests.results import collect_as_dict, expected_rows, rows
from tests.samples import batch_claim, day, event, member, provider, read_extract


def area_under_roc(scored) -> float:
    positive, negative = (
        np.array([s for s, label in scored if label is target])
        for target in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_fraud_model_meets_auc_threshold_on_holdout(spark, medium_data):
    scored = rows(
        fraud_model(spark, medium_data),
        "feed",
        "claim_id",
        "fraud_probability",
        "verdict",
    )
    claims = expected_rows("claims_unified", medium_data, "feed, claim_id, claim_date")
    assert [row[:2] for row in scored] == [
        row[:2] for row in claims if row[2] and row[2] >= TRAINING_CUTOFF
    ]
    verdicts = dict(expected_rows("claim_verdicts", medium_data))
    for _, claim_id, probability, verdict in scored:
        assert 0 <= probability <= 1 and verdict == verdicts.get(claim_id)
    assert area_under_roc([row[2:] for row in scored]) > 0.78


def test_reviews_after_cutoff_do_not_leak_into_fraud_probabilities(
    spark, small_data, extract
):
    tables = read_extract(small_data)
    for review in tables["fraud_reviews"]:
        if review["reviewed_at"].date() >= TRAINING_CUTOFF:
            review["is_fraud"] = not review["is_fraud"]
    before, after = (
        collect_as_dict(
            fraud_model(spark, folder), "feed || claim_id", "fraud_probability"
        )
        for folder in (small_data, extract(**tables))
    )
    assert len(set(before.values())) > 1
    assert after == pytest.approx(before)


def test_rejection_model_meets_auc_threshold_on_holdout(spark, medium_data):
    scored = rows(
        rejection_model(spark, medium_data), "rejection_probability", "rejected"
    )
    assert area_under_roc(scored) > 0.68


def test_expected_amount_model_beats_constant_baseline(spark, medium_data):
    predictions = rows(
        expected_amount_model(spark, medium_data), "double(amount)", "expected_amount"
    )
    actual, predicted = np.log1p(predictions).T
    assert (
        np.abs(actual - predicted).mean()
        < 0.5 * np.abs(actual - np.median(actual)).mean()
    )


@pytest.mark.parametrize(
    ("model", "prediction", "future"),
    [
        (rejection_model, "rejection_probability", {"status": "Rejected"}),
        (expected_amount_model, "expected_amount", {"amount": "99999"}),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, extract, model, prediction, future
):
    train = [
        batch_claim(
            f"C{n}",
            amount=str(10 + n),
            cpt_codes=str(n % 3),
            status="Paid" if n % 3 else "Rejected",
        )
        for n in range(30)
    ]
    unseen = {
        "provider_id": "new",
        "cpt_codes": " ;new",
        "claim_type": None,
        "submission_channel": None,
    }
    holdout = [
        batch_claim(name, claim_date="2024-09-01") for name in ("seen", "seen too")
    ]
    holdout.append(batch_claim("unseen", claim_date="2024-09-01", **unseen))
    holdout.append(batch_claim("undated", claim_date=None))
    folders = (
        extract(claims_batch=train + [claim | overrides for claim in holdout])
        for overrides in ({}, future)
    )
    before, after = (
        collect_as_dict(model(spark, folder), "claim_id", prediction)
        for folder in folders
    )
    assert set(before) == {"seen", "seen too", "unseen"} and all(
        map(math.isfinite, before.values())
    )
    assert after == pytest.approx(before)


def test_models_return_default_predictions_without_training_data(spark, extract):
    folder = extract(claims_batch=[batch_claim(claim_date="2024-10-01", amount="0")])
    assert rows(fraud_model(spark, folder), "fraud_probability") == [(0.5,)]
    assert rows(rejection_model(spark, folder), "rejection_probability") == [(0.5,)]
    assert rows(expected_amount_model(spark, folder), "expected_amount") == [(0.0,)]


def test_anomaly_scores_detect_fraud_without_labels(spark, medium_data, extract):
    claims = read_extract(medium_data)["claims_batch"]
    duplicates = [
        claims[0] | {"claim_id": f"twin {n}", "amount": "10", "cpt_codes": "1;2;3"}
        for n in range(3)
    ]
    scores_df = claim_anomaly_scores(spark, extract(claims_batch=claims + duplicates))
    ranked = rows(scores_df, "anomaly_rank", "-anomaly_score", "claim_id")
    assert ranked == [
        (rank, *row) for rank, row in enumerate(sorted(row[1:] for row in ranked), 1)
    ]
    assert (
        len({score for _, score, claim_id in ranked if claim_id.startswith("twin")})
        == 1
    )
    verdicts = dict(expected_rows("claim_verdicts", medium_data))
    assert (
        area_under_roc(
            [(-score, verdicts.get(claim_id)) for _, score, claim_id in ranked]
        )
        > 0.78
    )


def test_provider_segments_converge_with_low_within_cluster_variance(
    spark, medium_data
):
    features = (
        "ln(claim_count)",
        "log1p(avg_amount)",
        "rejected_share",
        "member_share",
    )
    result = np.array(rows(provider_segments(spark, medium_data), "segment", *features))
    segments, points = result[:, 0].astype(int), result[:, 1:]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_single_provider_is_assigned_a_segment(spark, extract):
    claims = [batch_claim(f"C{n}", status=None) for n in range(5)]
    folder = extract(claims_batch=claims, providers=[provider()])
    assert rows(provider_segments(spark, folder)) == [("P1", 5, 100.0, 0.0, 0.2, 0)]


def test_forecast_beats_trailing_mean_baseline(spark, medium_data):
    _, actual, forecast = np.array(rows(claim_volume_forecast(spark, medium_data))).T
    in_window = expected_rows(
        "claims_unified",
        medium_data,
        "claim_date BETWEEN '2024-10-04' AND '2024-10-31'",
    )
    assert (
        np.abs(actual - forecast).sum()
        < 0.7 * np.abs(actual - in_window.count((True,)) / 28).sum()
    )


def test_forecast_follows_weekly_seasonality_and_ignores_future_data(spark, extract):
    claim_dates = [day(n).date() for n in range(1, 15) for _ in range(n % 7)] + [
        date(2024, 1, 15)
    ] * 40
    events = [
        event(f"C{i}", ClaimDate=str(claim_date))
        for i, claim_date in enumerate(claim_dates)
    ]
    result = rows(
        claim_volume_forecast(
            spark, extract(claims_stream=events), date(2024, 1, 15), days=7
        )
    )
    assert result == [
        (day(n).date(), 40 * (n == 15), pytest.approx(n % 7)) for n in range(15, 22)
    ]


def test_synthetic_fraud_ring_is_fully_detected_and_ranked_first(spark, extract):
    group_amounts = {"a": "101.37", "b": "98.12", "ring": "900.00"}
    visits = [
        (f"{g}-p{p}", f"{g}-m{m}", group_amounts[g])
        for g, p, m in product(group_amounts, range(4), range(8))
    ]
    visits += [
        ("a-p0", "b-m0", "99.10"),
        ("b-p1", "ring-m1", "99.10"),
        ("alone-p0", "a-m0", "5000.00"),
    ]
    folder = extract(
        claims_batch=[
            batch_claim(p + m, provider_id=p, member_id=m, amount=amount)
            for p, m, amount in visits
        ],
        providers=[provider(p) for p, _, _ in visits],
        members=[member(m) for _, m, _ in visits],
    )
    communities = defaultdict(list)
    for rank, party_id in rows(
        fraud_ring_communities(spark, folder), "ring_rank", "party_id"
    ):
        communities[rank].append(party_id.split("-")[0])
    assert communities[1] == ["ring"] * 12
    assert sorted(communities.values()) == [
        ["a"] * 12,
        ["alone"],
        ["b"] * 12,
        ["ring"] * 12,
    ]
