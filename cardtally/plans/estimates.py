"""Approximate aggregation jobs that trade a small, known error for a single pass without a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardtally.operators import sketches
from cardtally.operators.calendars import weekly_windows
from cardtally.operators.panel import get_date_span
from cardtally.plans.layers import Layers
from cardtally.plans.panel import YEAR_END, YEAR_START
from cardtally.sources.tables import Warehouse

JOBS = (
    "approx_window_customers",
    "approx_panel_size",
    "approx_amount_quantiles",
    "approx_frequent_merchants",
)

PERCENTS = (1, 25, 50, 75, 90, 99)


def approx_window_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a sketch per week and use the sketches to estimate distinct customers in each trailing window."""
    layers = Layers(spark, data_dir)
    windows = weekly_windows(layers.days)
    weekly_sketches = sketches.build_customer_sketches(
        layers.bronze(), [window.current for window in windows]
    )
    stored = (warehouse or Warehouse.scratch(spark)).replace_table(
        "weekly_customer_summaries", weekly_sketches
    )
    return sketches.estimate_window_customers(stored, windows)


def approx_panel_size(
    spark: SparkSession,
    data_dir: str,
    first_day: str = YEAR_START,
    last_day: str = YEAR_END,
) -> DataFrame:
    """Estimate the panel's customer count per week and window without building the panel."""
    layers = Layers(spark, data_dir)
    windows = weekly_windows(layers.days, first_day, last_day)
    periods = [
        period for window in windows for period in (window.current, window.previous)
    ]
    bronze = layers.bronze(get_date_span(windows) if windows else None)
    return sketches.estimate_panel_size(
        sketches.build_customer_sketches(bronze, periods), windows
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six quantiles of each month's amounts to monitor their distribution without a full sort."""
    return sketches.estimate_amount_quantiles(
        Layers(spark, data_dir).bronze(), PERCENTS
    )


def approx_frequent_merchants(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the merchants that account for at least ``min_share`` of all transactions, with estimated counts."""
    return sketches.estimate_frequent_values(
        Layers(spark, data_dir).merchant_rows(), "merchant", min_share
    )
