"""Forecast daily posting volume with a linear regression of log counts on calendar features.

Counts depend on the weekday, holidays and the backlog after them, the month and a steady growth trend.
On a log scale these effects are additive, and a single outlier cannot dominate the fit. The full history
is used, with recent days weighted more heavily. After the daily aggregation, the data size is bounded by
the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    expm1,
    expr,
    greatest,
    lag,
    lit,
    log1p,
    when,
)

from cardtally.operators.calendars import is_nonworking
from cardtally.operators.shaping import filter_period
from cardtally.scratch import checkpoint

HALF_LIFE_DAYS = 728
# Weight for days before the first posting, which carry almost no information about an active portfolio.
IDLE_WEIGHT = 1e-6


def count_daily_postings(
    txns: DataFrame, calendar: DataFrame, cut_off: dt.date, horizon_days: int
) -> DataFrame:
    """Compute the daily ``actual_cnt`` up to the horizon. ``is_nonworking`` is null for days not in the calendar."""
    horizon_end = cut_off + dt.timedelta(horizon_days)
    txns_by_day = txns.filter(col("post_date") <= horizon_end).groupBy(
        col("post_date").alias("cal_day")
    )
    calendar_days = calendar.select("cal_day", "is_nonworking").filter(
        col("cal_day") <= horizon_end
    )
    return checkpoint(
        calendar_days.join(
            txns_by_day.agg(count("*").alias("actual_cnt")), "cal_day", "full_outer"
        ).fillna(0)
    )


def _with_features(daily: DataFrame, cut_off: dt.date) -> DataFrame:
    is_holiday = is_nonworking() & (F.weekday("cal_day") < 5)
    feature_cols = [
        datediff("cal_day", lit(cut_off)) / 365,
        is_nonworking(),
        lag(is_holiday, 1, False).over(Window.orderBy("cal_day")),
        *(expr(f"weekday(cal_day) = {weekday}") for weekday in range(7)),
        *(expr(f"month(cal_day) = {month}") for month in range(1, 13)),
    ]
    features = array_to_vector(
        array(*(column.cast("double") for column in feature_cols))
    )
    return daily.filter(col("is_nonworking").isNotNull()).withColumn(
        "features", features
    )


def forecast(daily: DataFrame, cut_off: dt.date) -> DataFrame:
    """Fit on the calendar's days up to ``cut_off`` and return its later days with a ``forecast_cnt``.

    Raises ``ValueError`` if there are no days to train on.
    """
    days = checkpoint(_with_features(daily, cut_off))
    history = days.filter(col("cal_day") <= cut_off)
    future = days.filter(col("cal_day") > cut_off)
    if history.isEmpty():
        raise ValueError(f"the calendar has no day up to {cut_off} to learn from")
    is_active = F.sum("actual_cnt").over(Window.orderBy("cal_day")) > 0
    recency_weight = F.pow(0.5, datediff(lit(cut_off), "cal_day") / HALF_LIFE_DAYS)
    weight = when(is_active, recency_weight).otherwise(IDLE_WEIGHT)
    examples = history.withColumns({"label": log1p("actual_cnt"), "weight": weight})
    model = LinearRegression(
        regParam=0.001, solver="normal", weightCol="weight", standardization=False
    ).fit(examples)
    forecast_cnt = greatest(expm1("prediction"), lit(0.0))
    return model.transform(future).select(
        "cal_day", "actual_cnt", forecast_cnt.alias("forecast_cnt")
    )


def evaluate(
    forecasts: DataFrame, daily: DataFrame, cut_off: dt.date, horizon_days: int
) -> DataFrame:
    """Compute the total absolute error of the forecast and of a trailing ``horizon_days`` mean baseline."""
    recent = filter_period(
        daily, "cal_day", cut_off - dt.timedelta(horizon_days - 1), cut_off
    )
    baseline = recent.agg(coalesce(F.sum("actual_cnt"), lit(0)) / horizon_days).scalar()
    return forecasts.withColumn("baseline", baseline).selectExpr(
        "count(*) AS day_cnt",
        "sum(abs(forecast_cnt - actual_cnt)) AS abs_error",
        "sum(abs(baseline - actual_cnt)) AS baseline_abs_error",
    )
