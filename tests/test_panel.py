"""Tests for the customer panel and its history table."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from cardtally import schemas
from cardtally.operators import panel
from cardtally.operators.calendars import PanelWindow, weekly_windows
from cardtally.operators.panel_history import build_weekly_panels
from cardtally.plans import panel as jobs
from cardtally.plans.layers import Layers
from cardtally.sources.tables import PartitionedTable
from tests.support import assert_rows_equal, collect_multiset, day, frame

AUGUST_WINDOW = PanelWindow(
    4, day("2020-08-03"), day("2020-08-30"), day("2019-08-03"), day("2019-08-30")
)


def test_panel_requires_activity_in_both_years_with_inclusive_bounds(spark):
    txns_by_customer = {
        "twice on a day": [
            ("2019-08-03", "9.00"),
            ("2020-08-26", "1.50"),
            ("2020-08-26", "2.25"),
        ],
        "on the bounds": [
            ("2019-08-30", "1.00"),
            ("2020-08-03", "4.00"),
            ("2020-08-30", None),
            (None, "7.00"),
        ],
        "no amounts": [("2019-08-10", "1.00"), ("2020-08-10", None)],
        "too early": [("2019-08-02", "1.00"), ("2020-08-10", "5.00")],
        "too late": [("2019-08-10", "1.00"), ("2020-08-31", "5.00")],
        None: [("2019-08-10", "1.00"), ("2020-08-10", "1.00")],
    }
    rows = [
        (customer, *txn) for customer, txns in txns_by_customer.items() for txn in txns
    ]
    result = panel.window_panel(
        frame(spark, "cust_key string, txn_date date, txn_amt decimal(10,2)", rows),
        AUGUST_WINDOW,
    )
    expected = [
        ("twice on a day", "3.75", 1, 2),
        ("on the bounds", "4.00", 2, 2),
        ("no amounts", None, 1, 1),
    ]
    assert_rows_equal(result.drop("n", "last_day_of_curr_wk"), expected)


def test_active_days_equal_window_length_for_daily_customer(spark, awkward_dir):
    windows = weekly_windows(
        Layers(spark, awkward_dir).calendar,
        "2020-08-30",
        "2020-08-30",
        [1, 9, 10, 52, 64],
    )
    txns = spark.range(2000).selectExpr(
        "'c' AS cust_key", "DATE '2017-01-01' + int(id) AS txn_date", "1.00 AS txn_amt"
    )
    assert_rows_equal(
        panel.periodic_panel(txns, windows).select("n", "total_active_days"),
        [(w.n, 7 * w.n) for w in windows],
    )


def test_running_total_panels_match_per_window_panels(spark, awkward_dir):
    layers = Layers(spark, awkward_dir)
    windows = weekly_windows(layers.calendar, "2020-03-01", "2020-03-08", [1, 60])
    expected_df = panel.union_panels(
        *(panel.window_panel(layers.bronze(), window) for window in windows)
    )
    assert len(windows) == 4
    assert collect_multiset(
        build_weekly_panels(layers.bronze(), windows)
    ) == collect_multiset(expected_df)


def test_panel_table_keeps_only_latest_successful_run(spark, awkward_dir, warehouse):
    jobs.periodic_panel(spark, awkward_dir, warehouse, today="2020-03-12")
    latest = collect_multiset(
        jobs.periodic_panel(spark, awkward_dir, warehouse, today="2020-08-27")
    )
    for invalid_date in ("27/08/2020", "2030-01-01"):
        with pytest.raises(ValueError):
            jobs.periodic_panel(spark, awkward_dir, warehouse, today=invalid_date)
    assert (
        collect_multiset(spark.table(f"{warehouse.namespace}.customer_panel")) == latest
    )
    assert {row[2] for row in latest} == {day("2020-08-30")}


def test_backfill_overwrites_only_requested_week_partition(
    spark, awkward_dir, empty_dir, warehouse
):
    before = jobs.panel_backfill(
        spark, awkward_dir, warehouse, "2020-08-10", "2020-08-30"
    )
    after = jobs.panel_backfill(spark, empty_dir, warehouse, "2020-08-23", "2020-08-23")
    other_week_rows = collect_multiset(
        before.filter(col("last_day_of_curr_wk") != day("2020-08-23"))
    )
    assert collect_multiset(before) != other_week_rows == collect_multiset(after)
    history = PartitionedTable(
        warehouse, "customer_panel_history", schemas.PANEL, "last_day_of_curr_wk"
    )
    assert (
        collect_multiset(spark.table(history.name), *after.columns) == other_week_rows
    )
    assert sorted(history.partitions()) == ["2020-08-16", "2020-08-23", "2020-08-30"]
