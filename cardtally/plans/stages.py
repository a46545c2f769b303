"""The stages of the daily workflow and the reports on its tables, each of which can be run independently.

A stage takes only the warehouse and its own parameters. It reads the output of upstream stages, never a
source, and writes only its own tables. It raises ``FileNotFoundError`` if a required table is missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from cardtally.operators import delay_reports
from cardtally.operators.calendars import windows_as_of
from cardtally.operators.cleaning import to_silver
from cardtally.operators.panel import periodic_panel, get_date_span
from cardtally.operators.rules import read_rules
from cardtally.plans.layers import StoredLayers
from cardtally.sources import catalog
from cardtally.sources.tables import Warehouse

STAGES = (
    "silver",
    "gold",
    "panel",
    "delay_distribution",
    "overdue_postings",
    "unposted_backlog",
    "spend_rollup",
)


def silver_view(warehouse: Warehouse) -> str:
    """Return the name of the global temp view for a warehouse's silver rows."""
    return f"{warehouse.namespace}_silver_txns"


def silver(warehouse: Warehouse, cleaning_method: str = "checkpoint") -> DataFrame:
    """Clean the bronze table with the stored rules and publish the result as a global temp view."""
    tables = StoredLayers(warehouse)
    silver_df = to_silver(
        tables.bronze_rows(), read_rules(tables.rules.read()), cleaning_method
    )
    return catalog.publish_view(silver_df, silver_view(warehouse))


def gold(
    warehouse: Warehouse, delay_method: str = "seq", cleaning_method: str = "checkpoint"
) -> DataFrame:
    """Merge the silver view into the gold table.

    Global temp views are application-scoped, so a new application first rebuilds silver with ``cleaning_method``.
    """
    spark = warehouse.spark
    view_name = silver_view(warehouse)
    tables = StoredLayers(warehouse)
    view_exists = catalog.global_view_exists(spark, view_name)
    silver_df = (
        catalog.read_global_view(spark, view_name)
        if view_exists
        else silver(warehouse, cleaning_method)
    )
    return tables.sync_gold(silver_df, tables.calendar(), delay_method)


def panel(warehouse: Warehouse, today: dt.date | str) -> DataFrame:
    """Rebuild the panel table as of ``today``, reading only the monthly bronze partitions that its windows span."""
    tables = StoredLayers(warehouse)
    windows = windows_as_of(tables.calendar_flags.read(), today)
    return tables.panel.replace(
        periodic_panel(tables.bronze_rows(get_date_span(windows)), windows)
    )


def delay_distribution(warehouse: Warehouse) -> DataFrame:
    """Count the gold table's rows by month and posting delay in working days."""
    return delay_reports.delay_distribution(*_read_gold_and_calendar(warehouse))


def overdue_postings(
    warehouse: Warehouse, as_of: dt.date | str, allowed_days: int = 3
) -> DataFrame:
    """List the gold table's rows that had missed their posting deadline on ``as_of``."""
    return delay_reports.overdue_postings(
        *_read_gold_and_calendar(warehouse), as_of, allowed_days
    )


def unposted_backlog(warehouse: Warehouse) -> DataFrame:
    """Report the backlog of unposted transactions in the gold table for each calendar day."""
    return delay_reports.unposted_backlog(*_read_gold_and_calendar(warehouse))


def spend_rollup(warehouse: Warehouse) -> DataFrame:
    """Write a rollup of the gold table by month, day type and posting speed."""
    return warehouse.replace_table(
        "spend_rollup", delay_reports.spend_rollup(*_read_gold_and_calendar(warehouse))
    )


def _read_gold_and_calendar(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    tables = StoredLayers(warehouse)
    return tables.gold.read(), tables.calendar()
