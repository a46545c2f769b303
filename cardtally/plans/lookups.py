"""Jobs that maintain the lookup tables: the cleaning rules and the bank calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardtally import schemas
from cardtally.operators import calendars
from cardtally.plans.layers import Layers, StoredLayers
from cardtally.scratch import new_folder
from cardtally.sources import csv_files
from cardtally.sources.inputs import read_input
from cardtally.sources.tables import CsvExport, Warehouse

JOBS = ("load_rules", "load_calendars", "build_calendar", "period_bounds")


def land_lookup_file(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write a manually maintained input table as an editable CSV file, and return its path."""
    return csv_files.write_lookup_file(
        read_input(spark, data_dir, table), new_folder(spark, table)
    ).path


def load_rule_file(warehouse: Warehouse, path: str) -> DataFrame:
    """Validate a CSV file of name, priority and regex, and overwrite the rule table with its valid rules."""
    return StoredLayers(warehouse).store_rules(
        csv_files.read_rule_file(warehouse.spark, path)
    )


def load_calendar_file(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the calendar tables from a CSV file of day and flag, deriving the ordinals."""
    stored_layers = StoredLayers(warehouse)
    raw_calendar = csv_files.read_lookup_file(
        warehouse.spark, path, schemas.CALENDAR_FLAGS
    )
    stored_layers.store_calendar(calendars.sequence_calendar(raw_calendar))
    return stored_layers.calendar()


def load_calendar_seq_file(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the calendar tables from a CSV file with precomputed ordinals: day, flag, seq, wk_seq."""
    stored_layers = StoredLayers(warehouse)
    raw_calendar = csv_files.read_lookup_file(warehouse.spark, path, schemas.CALENDAR)
    ordinals = (
        raw_calendar.groupBy("cal_day")
        .min("seq", "wk_seq")
        .toDF(*schemas.CALENDAR_ORDINALS.names)
    )
    stored_layers.store_calendar(
        calendars.deduplicate_days(raw_calendar).join(ordinals, "cal_day")
    )
    return stored_layers.calendar()


def load_rules(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the valid cleaning rules, numbered in execution order.

    Rules without a priority or a valid Java regular expression are quarantined.
    """
    return load_rule_file(
        warehouse or Warehouse.scratch(spark),
        land_lookup_file(spark, data_dir, "clean_rules"),
    )


def load_calendars(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the bank calendar: one row per day, with its non-working flag, working-day ordinal and week number.

    A day is non-working if any of its rows is flagged exactly 'Y'.
    """
    return load_calendar_file(
        warehouse or Warehouse.scratch(spark),
        land_lookup_file(spark, data_dir, "work_calendar"),
    )


def build_calendar(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_day: str = "2021-05-03",
    last_day: str = "2025-12-28",
) -> DataFrame:
    """Generate the calendar for upcoming years from weekends and announced holidays, and export it as a CSV file."""
    calendar = calendars.build_calendar(
        spark, first_day, last_day, read_input(spark, data_dir, "holiday_notices")
    )
    export = CsvExport(
        warehouse or Warehouse.scratch(spark), "next_calendar", schemas.CALENDAR_FLAGS
    )
    return export.replace(calendar.repartition(1).sortWithinPartitions("cal_day"))


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's current and prior-year window bounds for every possible run date."""
    days = calendars.with_week_end(Layers(spark, data_dir).days)
    return calendars.period_bounds(days).selectExpr(
        "cal_day AS run_date",
        "n",
        "curr_start",
        "curr_end",
        "string(curr_end) AS curr_end_text",
        "prev_start",
        "prev_end",
    )
