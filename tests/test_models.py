"""Tests for the ML models: quality on held-out data, leakage of future data, and edge cases."""

from __future__ import annotations

import datetime as dt
import shutil
import statistics
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cardtally import schemas
from cardtally.models import categories, completeness, posting_delay, segments, volume
from cardtally.plans import learning
from cardtally.plans.layers import Layers
from cardtally.sources.inputs import read_input
from tests.awkward_data import write_tables
from tests.support import day, frame

CUTOFF_DATE = day("2020-08-30")


def metrics(spark, warehouse, model_name):
    return spark.table(f"{warehouse.namespace}.{model_name}_metrics").first()


def write_data_up_to_cutoff(data_dir, output_dir, date_column):
    shutil.copy(f"{data_dir}/work_calendar.parquet", output_dir)
    raw = pq.read_table(f"{data_dir}/raw_txns.parquet")
    pq.write_table(
        raw.filter(pc.field(date_column) <= str(CUTOFF_DATE)),
        output_dir / "raw_txns.parquet",
    )
    return str(output_dir)


def test_category_model_generalizes_to_unseen_descriptions(spark, data_dir, warehouse):
    predictions = {
        row.txn_desc: row
        for row in learning.merchant_category_model(
            spark, data_dir, warehouse
        ).collect()
    }
    labels = read_input(spark, data_dir, "merchant_labels").dropna().collect()
    train_texts = {
        label.txn_desc.rstrip(" ")
        for label in labels
        if label.labelled_on < day("2021-03-08")
    }
    examples = [(label.txn_desc.rstrip(" "), label.category) for label in labels]
    is_correct = [
        predictions[text].category == category
        for text, category in examples
        if text in predictions and text not in train_texts
    ]

    assert len(predictions) == Layers(spark, data_dir).descriptions().count()
    assert len(is_correct) >= 80 and statistics.mean(is_correct) >= 0.75
    assert metrics(spark, warehouse, "category") == pytest.approx(
        (len(is_correct), statistics.mean(is_correct))
    )
    assert all(0 <= row.confidence <= 1 for row in predictions.values())
    assert len({row[1:] for row in predictions.values()}) == len(
        {row.desc_cleaned for row in predictions.values()}
    )


def test_delay_model_beats_median_baseline(spark, data_dir, warehouse):
    scored = learning.posting_delay_model(spark, data_dir, warehouse).collect()
    gold = Layers(spark, data_dir).gold().cache()
    train_rows = gold.filter("delay >= 0 AND post_date <= '2020-06-30'").collect()
    median = statistics.median_low(row.delay for row in train_rows)
    test_rows = [
        row for row in scored if row.actual_delay is not None and row.actual_delay >= 0
    ]
    mae = statistics.mean(
        abs(row.predicted_delay - row.actual_delay) for row in test_rows
    )
    baseline_mae = statistics.mean(abs(median - row.actual_delay) for row in test_rows)

    assert (
        len(scored)
        == gold.filter("txn_id IS NOT NULL AND txn_date > '2020-06-30'").count()
    )
    assert len(test_rows) >= 1000 and mae <= 0.6 * baseline_mae
    assert metrics(spark, warehouse, "posting_delay") == pytest.approx(
        (len(test_rows), mae, baseline_mae)
    )


def test_delay_for_unseen_merchant_falls_back_to_similar_merchants(spark):
    history = (
        [("ALDER FUEL", 4)] * 30
        + [("ALDER CAFE", 1)] * 40
        + [("BIRCH BANK", 2)] * 20
        + [("BIRCH BANK", -9)] * 99
    )
    model = posting_delay.train(frame(spark, "txn_desc string, delay int", history))
    expected = {
        "alder  fuel": 4,
        "ALDER INN": 1,
        "CEDAR FUEL": 4,
        "CEDAR INN": 2,
        None: 2,
    }
    predictions = posting_delay.predict(
        model, frame(spark, "txn_desc string", [(text,) for text in expected])
    )
    assert dict(predictions.collect()) == expected


def test_lapse_model_ranks_customers_without_data_leakage(
    spark, data_dir, warehouse, tmp_path
):
    scored = learning.customer_lapse_model(spark, data_dir, warehouse).collect()
    txns = (
        Layers(spark, data_dir)
        .bronze()
        .select("cust_key", "txn_date")
        .dropna()
        .collect()
    )
    recent_txn_cnts = Counter(
        key for key, txn_date in txns if 0 <= (CUTOFF_DATE - txn_date).days < 364
    )
    retained_keys = {
        key for key, txn_date in txns if 0 < (txn_date - CUTOFF_DATE).days <= 91
    }
    assert sorted(row[:3] for row in scored) == sorted(
        (key, n, key not in retained_keys) for key, n in recent_txn_cnts.items()
    )

    lapsed_scores, retained_scores = (
        [row.lapse_score for row in scored if row.lapsed == label]
        for label in (True, False)
    )
    auc = statistics.mean(
        (a > b) + (a == b) / 2 for a in lapsed_scores for b in retained_scores
    )
    assert auc >= 0.8
    assert metrics(spark, warehouse, "lapse").area_under_roc == pytest.approx(auc)

    cutoff_scores = learning.customer_lapse_model(
        spark, write_data_up_to_cutoff(data_dir, tmp_path, "txn_date")
    )
    assert dict(cutoff_scores.select("cust_key", "lapse_score").collect()) == {
        row.cust_key: row.lapse_score for row in scored
    }


def test_segments_are_compact_and_ordered_by_spend(spark, data_dir, warehouse):
    customers = learning.customer_segments(spark, data_dir, warehouse).collect()
    log_features = np.log1p(
        [
            [max(float(row[name] or 0), 0) for name in segments.MEASURES]
            for row in customers
        ]
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = np.array([row.segment - 1 for row in customers])
    centroids = np.array([points[labels == segment].mean(0) for segment in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)

    assert set(labels) == set(range(5)) and list(centroids[:, 0]) == sorted(
        centroids[:, 0]
    )
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert (
        squared_distances[range(len(points)), labels].sum() <= 0.35 * (points**2).sum()
    )
    scaling = dict(
        spark.table(f"{warehouse.namespace}.segment_scaling")
        .select("measure", "log_mean")
        .collect()
    )
    stored_centroids = (
        spark.table(f"{warehouse.namespace}.segment_centres")
        .orderBy("segment")
        .collect()
    )
    assert [scaling[name] for name in segments.MEASURES] == pytest.approx(
        log_features.mean(0)
    )
    assert np.array(stored_centroids)[:, 2:] == pytest.approx(centroids, abs=0.05)


def test_identical_customers_form_one_segment(spark):
    panel = frame(
        spark,
        schemas.PANEL,
        [(str(amount), 52, None, amount, 3, 7) for amount in (None, "-1", "0")],
    )
    assert [
        row.segment
        for row in segments.segment_customers(panel, 5, seed=1).customers.collect()
    ] == [1, 1, 1]


def test_forecast_beats_recent_mean_baseline_without_data_leakage(
    spark, data_dir, warehouse, tmp_path
):
    forecast = (
        learning.posting_volume_forecast(spark, data_dir, warehouse)
        .orderBy("cal_day")
        .collect()
    )
    posted_cnts = Counter(
        row.post_date for row in Layers(spark, data_dir).bronze().collect()
    )
    recent_mean = statistics.mean(
        posted_cnts[CUTOFF_DATE - dt.timedelta(days_ago)] for days_ago in range(91)
    )
    error = sum(abs(row.forecast_cnt - row.actual_cnt) for row in forecast)
    baseline_error = sum(abs(recent_mean - row.actual_cnt) for row in forecast)

    assert [row.actual_cnt for row in forecast] == [
        posted_cnts[CUTOFF_DATE + dt.timedelta(days_ahead)]
        for days_ahead in range(1, 92)
    ]
    assert error <= 0.75 * baseline_error
    assert metrics(spark, warehouse, "posting_volume") == pytest.approx(
        (91, error, baseline_error)
    )
    cutoff_forecast = learning.posting_volume_forecast(
        spark, write_data_up_to_cutoff(data_dir, tmp_path, "post_date")
    ).collect()
    assert [row.forecast_cnt for row in sorted(cutoff_forecast)] == pytest.approx(
        [row.forecast_cnt for row in forecast]
    )


@pytest.mark.parametrize(
    "count", ["5", "IF(id = 0, 1, 0)", "IF(id = 99, 1000000, 1)", "IF(id > 90, 3, 0)"]
)
def test_forecast_is_finite_for_degenerate_history(spark, count):
    days = spark.range(120).selectExpr(
        f"DATE '{CUTOFF_DATE}' + int(id - 99) AS cal_day", f"{count} AS actual_cnt"
    )
    forecast = volume.forecast(
        days.selectExpr("*", "'N' AS is_nonworking"), CUTOFF_DATE
    ).collect()
    assert len(forecast) == 20 and all(
        0 <= row.forecast_cnt < np.inf for row in forecast
    )


def test_lapse_scores_are_zero_when_no_customer_has_lapsed(spark, tmp_path):
    txns = [
        {"cust_key": key, "txn_date": txn_date}
        for key in "ab"
        for txn_date in ("2020-03-01", "2020-08-01")
    ]
    scored = learning.customer_lapse_model(
        spark, write_tables(tmp_path, {"raw_txns": txns})
    )
    assert [row.lapse_score for row in scored.collect()] == [0, 0]


PREDICTION_CHECKS = {
    learning.merchant_category_model: "category IS NOT NULL AND confidence BETWEEN 0 AND 1",
    learning.posting_delay_model: "predicted_delay BETWEEN 0 AND 1000",
    learning.customer_lapse_model: "lapse_score BETWEEN 0 AND 1",
    learning.customer_segments: "segment BETWEEN 1 AND 5",
    learning.posting_volume_forecast: "forecast_cnt BETWEEN 0 AND 1000",
}


@pytest.mark.parametrize("job", PREDICTION_CHECKS)
def test_predictions_are_valid_for_edge_case_rows(spark, awkward_dir, job):
    assert job(spark, awkward_dir).selectExpr(
        PREDICTION_CHECKS[job]
    ).distinct().collect() == [(True,)]


@pytest.mark.parametrize(
    "job",
    [
        learning.posting_delay_model,
        learning.customer_segments,
        learning.posting_volume_forecast,
    ],
)
def test_models_handle_empty_input(spark, empty_dir, job):
    assert (
        job(spark, empty_dir)
        .filter(f"({PREDICTION_CHECKS[job]}) IS NOT TRUE")
        .isEmpty()
    )


def test_category_model_trains_on_descriptions_without_words(spark, tmp_path):
    tables = {
        "raw_txns": [{"txn_desc": "SHOP"}],
        "merchant_labels": [("12", "home", "2021-01-05")],
    }
    assert (
        learning.merchant_category_model(spark, write_tables(tmp_path, tables))
        .first()
        .category
        == "home"
    )


def test_category_model_raises_without_labels(spark, empty_dir):
    with pytest.raises(ValueError, match="no labelled descriptions"):
        learning.merchant_category_model(spark, empty_dir)


def test_category_model_does_not_truncate_large_vocabulary(spark):
    word_expr = "translate(string(id * 8 + nth), '0123456789', 'ABCDEFGHIJ')"
    text_expr = (
        f"array_join(transform(sequence(0, 7), nth -> {word_expr}), ' ') AS txn_desc"
    )
    labels = spark.range(70_000).selectExpr(
        text_expr, "IF(id % 2 = 0, 'fuel', 'home') AS category"
    )
    model = categories.train(labels, []).cache()
    descriptions = frame(spark, "desc_cleaned string", [("A",), ("FFJJJJ",)])
    assert model.filter("word <> ''").count() == 560_000
    assert dict(
        categories.predict(model, descriptions).drop("confidence").collect()
    ) == {"A": "fuel", "FFJJJJ": "home"}


def test_forecast_uses_multi_year_history(spark):
    def forecast_first_day(old_count):
        columns = f"IF(id < 200, {old_count}, 50) AS actual_cnt", "'N' AS is_nonworking"
        days = spark.range(1010).selectExpr(
            f"DATE '{CUTOFF_DATE}' + int(id - 999) AS cal_day", *columns
        )
        return min(volume.forecast(days, CUTOFF_DATE).collect()).forecast_cnt

    assert forecast_first_day(50) == pytest.approx(50) and forecast_first_day(10) > 55


def test_forecast_learns_weekly_seasonality_from_two_weeks_of_history(spark):
    days = spark.range(21).selectExpr(
        f"DATE '{CUTOFF_DATE}' + int(id - 13) AS cal_day", "'N' AS is_nonworking"
    )
    forecast = volume.forecast(
        days.selectExpr("*", "IF(weekday(cal_day) = 0, 90, 10) AS actual_cnt"),
        CUTOFF_DATE,
    )
    assert [row.forecast_cnt for row in sorted(forecast.collect())] == pytest.approx(
        [90, *[10] * 6], rel=0.05
    )


def test_lapse_model_trains_on_short_history(spark, tmp_path):
    txn_ages = {
        "loyal": range(0, 60, 3),
        "gone": [59, 55],
        "also gone": [58],
        "steady": range(1, 60, 7),
    }
    rows = [
        {"cust_key": key, "txn_date": str(CUTOFF_DATE - dt.timedelta(days_ago))}
        for key in txn_ages
        for days_ago in txn_ages[key]
    ]
    scored = learning.customer_lapse_model(
        spark, write_tables(tmp_path, {"raw_txns": rows})
    ).collect()
    assert {row.cust_key for row in scored if row.lapse_score > 0.5} == {
        "gone",
        "also gone",
    }


def test_lapse_model_raises_without_history(spark, empty_dir):
    with pytest.raises(ValueError, match="nothing to learn from"):
        learning.customer_lapse_model(spark, empty_dir)


def test_unposted_spend_is_estimated_without_data_leakage(spark, data_dir, warehouse):
    estimates = sorted(
        learning.posting_completeness(spark, data_dir, warehouse).collect()
    )
    gold = Layers(spark, data_dir).gold().filter("delay >= 0").collect()
    assert len(estimates) == 52 * 5
    for row in estimates[::13]:
        window_txns = [
            txn for txn in gold if 0 <= (row.week_end - txn.txn_date).days < 7 * row.n
        ]
        for is_late, reported_totals in ((False, row[2:4]), (True, row[4:6])):
            amounts = [
                txn.txn_amt
                for txn in window_txns
                if (txn.post_date > row.week_end) == is_late
            ]
            assert reported_totals == (
                len(amounts),
                sum(amount for amount in amounts if amount and abs(amount) < 10**6),
            )
        assert row.gross_up == pytest.approx(
            1 + row.amt_estimate / float(row.posted_amt)
        )

    actual, estimated = (
        np.array([row[start : start + 2] for row in estimates], float)
        for start in (4, 6)
    )
    errors = abs(estimated - actual).sum(axis=0) / actual.sum(axis=0)
    assert max(errors) <= 0.08 + 2.5 / actual[:, 0].mean() ** 0.5
    assert metrics(spark, warehouse, "posting_completeness") == pytest.approx(
        tuple(errors)
    )
    posted_df = frame(
        spark, schemas.GOLD, [txn for txn in gold if txn.post_date <= CUTOFF_DATE]
    )
    week_ends_df = frame(
        spark,
        "week_end date",
        {(row.week_end,) for row in estimates if row.week_end <= CUTOFF_DATE},
    )
    cutoff_estimates_df = completeness.estimate_unposted(
        posted_df, Layers(spark, data_dir).calendar, week_ends_df
    )
    cutoff_estimates = np.array(
        [row[6:8] for row in sorted(cutoff_estimates_df.collect())]
    )
    assert cutoff_estimates == pytest.approx(estimated[: len(cutoff_estimates)])
