"""Logistic regression model of customer lapse (churn), defined as making no transaction in the next quarter.

The model is trained on the latest quarter with a known outcome: features are computed as of one quarter
before the cut-off, and labels from the activity between then and the cut-off. Later rows cannot leak into
a score. A portfolio with under six months of history uses the first half for features and the second for labels.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    least,
    lit,
    log1p,
    when,
)

from cardtally.operators.calendars import Period
from cardtally.operators.shaping import filter_period, drop_nulls

HISTORY_DAYS = 364
HORIZON_DAYS = 91
RECENT_DAYS = (28, 91, 182)
SCORE_DIGITS = 6


class FeatureLabelWindows(NamedTuple):
    """Window lengths in days: ``back`` for features, in both training and scoring, and ``ahead`` for labels."""

    back: int
    ahead: int


def get_input_period(cut_off: dt.date) -> Period:
    """Return the inclusive range of transaction dates needed for training, scoring and evaluation."""
    return cut_off - dt.timedelta(
        HORIZON_DAYS + HISTORY_DAYS - 1
    ), cut_off + dt.timedelta(HORIZON_DAYS)


def choose_windows(txns: DataFrame, cut_off: dt.date) -> FeatureLabelWindows:
    """Choose a one-year feature window and a one-quarter label window, shortened to fit the available history."""
    (first_day,) = (
        drop_nulls(txns, "cust_key").agg(least(F.min("txn_date"), lit(cut_off))).first()
    )
    available_days = (cut_off - first_day).days + 1
    label_days = max(1, min(HORIZON_DAYS, available_days // 2))
    return FeatureLabelWindows(
        min(HISTORY_DAYS, available_days - label_days), label_days
    )


def _build_customer_features(
    txns: DataFrame, as_of: dt.date, windows: FeatureLabelWindows
) -> DataFrame:
    """Build ``features`` and the ``lapsed`` label for each customer active in the year up to ``as_of``."""
    start_date = as_of - dt.timedelta(HISTORY_DAYS - 1)
    end_date = as_of + dt.timedelta(windows.ahead)
    period_txns = filter_period(
        drop_nulls(txns, "cust_key"), "txn_date", start_date, end_date
    )
    days_ago = datediff(lit(as_of), "txn_date")
    txn_age = when(days_ago.between(0, windows.back - 1), days_ago)
    summary = period_txns.groupBy("cust_key").agg(
        count_if(days_ago >= 0).alias("txn_cnt_52w"),
        count(txn_age).alias("txn_cnt"),
        coalesce(F.min(txn_age), lit(windows.back)).alias("idle_days"),
        coalesce(F.max(txn_age), lit(windows.back)).alias("known_days"),
        *(count_if(txn_age < days).alias(f"txn_cnt_{days}d") for days in RECENT_DAYS),
        bool_and(days_ago >= 0).alias("lapsed"),
    )
    missed_txns = expr(
        "idle_days * greatest(txn_cnt, 1) / (known_days - idle_days + 28)"
    )
    feature_cols = [
        "txn_cnt",
        "idle_days",
        "known_days",
        *(f"txn_cnt_{days}d" for days in RECENT_DAYS),
        missed_txns,
    ]
    features = array(*(log1p(column) for column in feature_cols)).alias("features")
    return summary.filter("txn_cnt_52w > 0").select(
        "cust_key", "txn_cnt_52w", "lapsed", features
    )


def build_training_examples(
    txns: DataFrame, cut_off: dt.date, windows: FeatureLabelWindows
) -> DataFrame:
    """Build rows of ``features`` and ``label`` using only transactions on or before ``cut_off``."""
    customers = _build_customer_features(
        txns, cut_off - dt.timedelta(windows.ahead), windows
    )
    return customers.select(
        array_to_vector(col("features")).alias("features"),
        expr("double(lapsed) AS label"),
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the model to the output of ``build_training_examples``. Raises ``ValueError`` if it is empty."""
    if examples.isEmpty():
        raise ValueError(
            "no customer has a transaction before the cut-off, so there is nothing to learn from"
        )
    return LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(examples)


def predict(
    model: LogisticRegressionModel,
    txns: DataFrame,
    cut_off: dt.date,
    windows: FeatureLabelWindows,
) -> DataFrame:
    """Return each customer's ``lapse_score`` as of ``cut_off``, along with the observed ``lapsed`` outcome."""
    customers = _build_customer_features(
        txns, cut_off, windows._replace(ahead=HORIZON_DAYS)
    )
    scored = model.transform(
        customers.withColumn("features", array_to_vector(col("features")))
    )
    # Round because the last digits depend on the nondeterministic order in which partial sums are added.
    score = F.round(vector_to_array(col("probability"))[1], SCORE_DIGITS)
    return scored.select(
        "cust_key", "txn_cnt_52w", "lapsed", score.alias("lapse_score")
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute the exact ``area_under_roc``, counting ties as half. It is null unless both classes are present.

    The unpartitioned window runs over distinct scores, which ``SCORE_DIGITS`` limits to about a million.
    """
    score_counts = scored.groupBy("lapse_score").agg(
        count_if("lapsed").alias("lapsed"), count_if(~col("lapsed")).alias("stayed")
    )
    negatives_below = (
        F.sum("stayed").over(Window.orderBy("lapse_score")) - col("stayed") / 2
    )
    return score_counts.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(lapsed + stayed), 0) AS customer_cnt",
        "coalesce(sum(lapsed), 0) AS lapsed_cnt",
        "try_divide(sum(lapsed * outranked), double(sum(lapsed)) * sum(stayed)) AS area_under_roc",
    )
