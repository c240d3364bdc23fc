"""Tests for model accuracy on held-out data and for data leakage from the test week."""

from datetime import timedelta
from decimal import Decimal
from statistics import fmean

import numpy as np
import pytest

from cardmart.domain import DECLINE, SUCCESS, WITHDRAWAL
from cardmart.plans.models.behaviour import (
    SEGMENT_FEATURES,
    card_anomaly_scores,
    card_segments,
)
from cardmart.plans.models.forecast import cash_demand_forecast
from cardmart.plans.models.scoring import decline_model, fraud_score_model
from cardmart.plans.models.sql import CARD_FEATURES, CASH_DEMAND, LATEST_WEEK_OUTCOMES
from tests.awkward_bank import LAST_DAY, generate_edge_case_tables
from tests.small_bank import make_bank_tables as small_bank
from tests.small_bank import fact
from tests.support import (
    roc_auc,
    assert_matches_sql,
    at,
    collect_dicts,
    run_sql,
    values,
    write_tables,
)

TEST_START = LAST_DAY - timedelta(6)


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def write_modified_last_week(folder, **overrides) -> str:
    """Write the edge-case tables with overrides applied to the latest week's facts and labels."""
    tables = generate_edge_case_tables(seed=7)
    holdout_ids = {
        fact["trans_id"]
        for fact in tables["fact_transactions"]
        if fact["trans_date"] >= TEST_START
    }
    for row in tables["fact_transactions"] + tables["fraud_labels"]:
        if row["trans_id"] in holdout_ids:
            row.update(overrides)
    return write_tables(folder, **tables)


def test_fraud_model_meets_holdout_auc_threshold(spark, large):
    scores = dict(values(fraud_score_model(spark, large), "trans_id", "score"))
    holdout_rows = run_sql(large, LATEST_WEEK_OUTCOMES)
    assert set(scores) == {row["trans_id"] for row in holdout_rows}
    labeled_rows = [row for row in holdout_rows if row["is_fraud"] in (0, 1)]
    assert (
        roc_auc((scores[row["trans_id"]], row["is_fraud"] == 1) for row in labeled_rows)
        > 0.78
    )


def test_decline_model_meets_holdout_auc_and_calibration_thresholds(spark, large):
    labeled_rows = decline_model(spark, large).where("declined IS NOT NULL").collect()
    assert roc_auc((row.probability, row.declined) for row in labeled_rows) > 0.76
    assert fmean(row.probability for row in labeled_rows) == pytest.approx(
        fmean(row.declined for row in labeled_rows), rel=0.1
    )


@pytest.mark.parametrize(
    ("model", "column", "change"),
    [
        (fraud_score_model, "score", {"is_fraud": 1}),
        (decline_model, "probability", {"oper_result": DECLINE}),
    ],
)
def test_all_holdout_rows_are_scored_without_label_leakage(
    spark, awkward_bank, tmp_path, model, column, change
):
    scores = values(model(spark, awkward_bank), "trans_id", column)
    assert [trans_id for trans_id, _ in scores] == sorted(
        row["trans_id"] for row in run_sql(awkward_bank, LATEST_WEEK_OUTCOMES)
    )
    assert all(0 < score < 1 for _, score in scores)
    assert (
        values(
            model(spark, write_modified_last_week(tmp_path, **change)),
            "trans_id",
            column,
        )
        == scores
    )


def test_single_class_training_data_falls_back_to_base_rate(spark, tmp_path):
    facts = [
        {
            "trans_id": day,
            "trans_date": at(f"2025-03-{day}"),
            "card_key": 1,
            "terminal_key": 1,
            "oper_result": SUCCESS,
        }
        for day in ("01", "02", "20")
    ]
    assert values(
        decline_model(spark, write_tables(tmp_path, fact_transactions=facts)), "*"
    ) == [("20", False, 0.25)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_cards_match_nearest_centroid(spark, data_root, scale):
    location = str(data_root / scale)
    cards_df = card_segments(spark, location)
    assert_matches_sql(cards_df.drop("segment"), location, CARD_FEATURES)

    data = np.array(values(cards_df, *SEGMENT_FEATURES, "segment"))
    features = (data[:, :4] - data[:, :4].mean(0)) / data[:, :4].std(0)
    segments = data[:, 4].astype(int)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(4)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.55 * (features**2).sum()


def test_forecast_beats_seasonal_naive_baseline(spark, large):
    forecast = {
        (row.terminal_city, row.trans_day): row
        for row in cash_demand_forecast(spark, large).collect()
    }
    demand = run_sql(large, CASH_DEMAND)
    assert {key: row.actual for key, row in forecast.items()} == {
        (r["terminal_city"], r["trans_day"]): r["actual"] for r in demand
    }
    baseline_mae = fmean(abs(row["actual"] - row["week_before"]) for row in demand)
    assert (
        fmean(abs(float(row.actual) - row.forecast) for row in forecast.values())
        < 0.9 * baseline_mae
    )


def test_forecast_ignores_holdout_amounts(spark, awkward_bank, tmp_path):
    modified_path = write_modified_last_week(tmp_path, amt=Decimal(1))
    forecasts = [
        values(cash_demand_forecast(spark, path).drop("actual"), "*")
        for path in (awkward_bank, modified_path)
    ]
    assert forecasts[0] and forecasts[0] == forecasts[1]


def test_forecast_includes_sixty_day_old_withdrawals(spark, tmp_path):
    old_fact = fact("old", "20", terminal=2, kind=WITHDRAWAL) | {
        "trans_date": at("2025-01-19")
    }
    recent_facts = [fact(str(day), str(day), kind=WITHDRAWAL) for day in range(10, 21)]
    forecast_df = cash_demand_forecast(
        spark, write_tables(tmp_path, **small_bank(old_fact, *recent_facts))
    )
    totals_by_city = dict(
        values(forecast_df.groupBy("terminal_city").sum("forecast"), "*")
    )
    assert 0 < totals_by_city["B"] < totals_by_city["A"] / 4


def test_anomaly_scores_detect_confirmed_fraud_without_labels(spark, large):
    labels_df = spark.read.parquet(f"{large}/fraud_labels.parquet").where(
        "is_fraud IN (0, 1)"
    )
    scored_rows = (
        card_anomaly_scores(spark, large).join(labels_df, "trans_id").collect()
    )
    assert roc_auc((row.score, row.is_fraud == 1) for row in scored_rows) > 0.68


def test_each_anomaly_type_increases_its_score_component(spark, tmp_path):
    tables = generate_edge_case_tables(seed=7)
    terminal_key_by_city = {
        terminal["terminal_city"]: terminal["terminal_key"]
        for terminal in tables["dim_terminals_hist"]
    }
    card_key = tables["dim_cards_hist"][0]["card_key"]
    base_row = {
        "trans_date": at("2025-03-03 13:00"),
        "card_key": card_key,
        "amt": Decimal(100),
        "terminal_key": terminal_key_by_city["Альфа"],
    }
    anomalies = {
        "amount_z": {"amt": Decimal(90_000)},
        "hour_surprise": {"trans_date": at("2025-03-03 03:00")},
        "place_surprise": {"terminal_key": terminal_key_by_city["Бета"]},
    }
    normal_cases = {
        "no amount": {"amt": None},
        "no terminal": {"terminal_key": -1},
        **{str(n): {} for n in range(20)},
    }
    tables["fact_transactions"] = [
        base_row | overrides | {"trans_id": name}
        for name, overrides in (anomalies | normal_cases).items()
    ]
    scored_rows = collect_dicts(
        card_anomaly_scores(spark, write_tables(tmp_path, **tables))
    )

    assert [
        max(scored_rows, key=lambda row: row[component])["trans_id"]
        for component in anomalies
    ] == list(anomalies)
    assert {row["trans_id"] for row in scored_rows if row["score"] > 1} == set(
        anomalies
    )


@pytest.mark.parametrize(
    "model",
    [
        fraud_score_model,
        decline_model,
        card_segments,
        card_anomaly_scores,
        cash_demand_forecast,
    ],
)
def test_models_accept_empty_tables(spark, empty_bank, model):
    assert model(spark, empty_bank).isEmpty()
