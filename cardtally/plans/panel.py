"""Jobs for the customer panel: customers active both in recent weeks and in the same period of the prior year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardtally.operators import panel, panel_history, panel_reports
from cardtally.operators.calendars import PanelWindow, weekly_windows, windows_as_of
from cardtally.plans.layers import Layers, StoredLayers
from cardtally.sources.reports import export_ordered_report
from cardtally.sources.tables import Warehouse

JOBS = (
    "periodic_panel",
    "window_panel",
    "active_customers",
    "ordered_panel_report",
    "panel_transactions",
    "panel_year_on_year",
    "panel_spend_deciles",
    "panel_restatement",
    "merchant_panel",
    "panel_backfill",
    "panel_customer_flows",
    "panel_growth_index",
)

TODAY = "2020-08-27"
YEAR_START, YEAR_END = "2020-01-01", "2020-12-31"


def _panel_of(layers: Layers, windows: list[PanelWindow]) -> DataFrame:
    return panel.periodic_panel(layers.bronze(panel.get_date_span(windows)), windows)


def periodic_panel(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    today: str = TODAY,
) -> DataFrame:
    """Overwrite the panel table with spend, active days and transaction counts over the last 4 to 52 weeks.

    The windows end with the week of ``today``, which must be in the calendar.
    """
    layers = Layers(spark, data_dir)
    panel_df = _panel_of(layers, windows_as_of(layers.days, today))
    return StoredLayers(warehouse or Warehouse.scratch(spark)).panel.replace(panel_df)


def window_panel(
    spark: SparkSession, data_dir: str, today: str = TODAY, weeks: int = 78
) -> DataFrame:
    """Compute the panel for a single window of any length, even one that overlaps its prior-year period."""
    layers = Layers(spark, data_dir)
    [window] = windows_as_of(layers.days, today, [weeks])
    return panel.window_panel(layers.bronze(panel.get_date_span([window])), window)


def active_customers(
    spark: SparkSession, data_dir: str, today: str = TODAY
) -> DataFrame:
    """List the panel's customers, each with the shortest window in which they were active in both years."""
    layers = Layers(spark, data_dir)
    windows = windows_as_of(layers.days, today)
    return panel.active_customers(layers.bronze(panel.get_date_span(windows)), windows)


def ordered_panel_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    today: str = TODAY,
) -> DataFrame:
    """Export the panel, numbered by window and customer, as CSV files whose names sort in the same order."""
    layers = Layers(spark, data_dir)
    panel_df = _panel_of(layers, windows_as_of(layers.days, today))
    return export_ordered_report(
        warehouse or Warehouse.scratch(spark),
        "panel_report",
        panel_df,
        ["n", "cust_key"],
    )


def panel_transactions(
    spark: SparkSession, data_dir: str, today: str = TODAY
) -> DataFrame:
    """Drill through from each panel row to its underlying cleaned transactions."""
    layers = Layers(spark, data_dir)
    windows = windows_as_of(layers.days, today)
    panel_customers = panel.active_customers(
        layers.bronze(panel.get_date_span(windows)), windows
    )
    return panel_reports.panel_transactions(
        layers.silver(max(windows).current), panel_customers, windows
    )


def panel_year_on_year(
    spark: SparkSession, data_dir: str, today: str = TODAY
) -> DataFrame:
    """Compare each panel customer's metrics year on year, including spend growth."""
    layers = Layers(spark, data_dir)
    windows = windows_as_of(layers.days, today)
    return panel_reports.compare_year_on_year(
        layers.bronze(panel.get_date_span(windows)), windows
    )


def panel_spend_deciles(
    spark: SparkSession, data_dir: str, today: str = TODAY
) -> DataFrame:
    """Rank the panel's customers by spend within each window, and assign deciles, highest spend first."""
    layers = Layers(spark, data_dir)
    return panel_reports.compute_spend_deciles(
        _panel_of(layers, windows_as_of(layers.days, today))
    )


def panel_restatement(
    spark: SparkSession, data_dir: str, today: str = "2020-08-13"
) -> DataFrame:
    """Diff the panel published from the previous extract against the one built from the latest extract."""
    previous_layers = Layers(spark, data_dir, "raw_txns_prev")
    latest_layers = Layers(spark, data_dir)
    windows = windows_as_of(latest_layers.days, today)
    return panel_reports.diff_panels(
        _panel_of(previous_layers, windows), _panel_of(latest_layers, windows)
    )


def merchant_panel(spark: SparkSession, data_dir: str, today: str = TODAY) -> DataFrame:
    """Compare each merchant's like-for-like sales year on year, using only the panel's customers."""
    layers = Layers(spark, data_dir)
    windows = windows_as_of(layers.days, today)
    panel_customers = panel.active_customers(
        layers.bronze(panel.get_date_span(windows)), windows
    )
    return panel_reports.merchant_panel(
        layers.merchant_rows(panel.get_date_span(windows)), panel_customers, windows
    )


def panel_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_day: str = YEAR_START,
    last_day: str = YEAR_END,
) -> DataFrame:
    """Backfill the panel for every week end in a period into a history table partitioned by week.

    Partitions outside the period are unchanged. The full history is returned.
    """
    layers = Layers(spark, data_dir)
    windows = weekly_windows(layers.days, first_day, last_day)
    history_table = StoredLayers(warehouse or Warehouse.scratch(spark)).panel_history
    if windows:
        weekly_panels = panel_history.build_weekly_panels(
            layers.bronze(panel.get_date_span(windows)), windows
        )
        # Rebalancing coalesces small weekly partitions into few files and splits large ones across tasks.
        rebalanced_df = weekly_panels.hint("rebalance", history_table.partition_by)
        history_table.replace_partitions(
            rebalanced_df, {window.curr_end for window in windows}
        )
    return history_table.read()


def panel_customer_flows(
    spark: SparkSession,
    data_dir: str,
    first_day: str = YEAR_START,
    last_day: str = YEAR_END,
) -> DataFrame:
    """Count the customers retained, gained and lost year on year for each week, with their spend."""
    layers = Layers(spark, data_dir)
    windows = weekly_windows(layers.days, first_day, last_day)
    return panel_history.compute_customer_flows(
        layers.bronze(panel.get_date_span(windows) if windows else None), windows
    )


def panel_growth_index(
    spark: SparkSession,
    data_dir: str,
    first_day: str = YEAR_START,
    last_day: str = YEAR_END,
) -> DataFrame:
    """Compute like-for-like spend growth for each week, alongside total growth, which acquisition and churn distort."""
    layers = Layers(spark, data_dir)
    windows = weekly_windows(layers.days, first_day, last_day)
    return panel_history.compute_growth_index(
        layers.bronze(panel.get_date_span(windows) if windows else None), windows
    )
