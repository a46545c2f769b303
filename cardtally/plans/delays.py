"""Jobs that report on transaction posting delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardtally.operators import delay, delay_reports
from cardtally.operators.calendars import look_up_week_end
from cardtally.operators.merchants import with_merchant
from cardtally.operators.shaping import drop_nulls
from cardtally.plans.layers import Layers
from cardtally.sources.tables import Warehouse

JOBS = (
    "calendar_positions",
    "delay_method_diff",
    "delay_distribution",
    "merchant_delay_stats",
    "overdue_postings",
    "unposted_backlog",
    "spend_rollup",
)


def calendar_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each bronze row with the bank calendar attributes used to compute its posting delay."""
    layers = Layers(spark, data_dir)
    txns = layers.bronze().select("txn_id", "txn_date", "post_date")
    calendar = layers.calendar
    txns = delay.lookup_workday_seq(txns, calendar, "txn_date", "txn_seq")
    txns = delay.lookup_workday_seq(txns, calendar, "post_date", "post_seq")
    txns = delay.flag_nonworking(txns, calendar, "txn_date", "nonworking_start")
    return look_up_week_end(delay.count_nonworking(txns, calendar), calendar)


def delay_method_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date pairs for which the two delay methods give different results, with the reason."""
    layers = Layers(spark, data_dir)
    return delay_reports.delay_method_diff(layers.bronze(), layers.calendar)


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly distribution of gold rows by posting delay in working days."""
    layers = Layers(spark, data_dir)
    return delay_reports.delay_distribution(layers.gold(), layers.calendar)


def merchant_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay statistics per merchant to identify slow settlement, excluding negative delays."""
    txns = with_merchant(
        Layers(spark, data_dir).gold().filter("delay >= 0"), "txn_desc"
    )
    return delay_reports.compute_delay_stats(
        drop_nulls(txns, "merchant").withColumn("txn_cnt", lit(1)), "merchant"
    )


def overdue_postings(
    spark: SparkSession, data_dir: str, as_of: str = "2020-12-31", allowed_days: int = 3
) -> DataFrame:
    """List the gold rows that missed a deadline in working days, whether posted late or still pending."""
    layers = Layers(spark, data_dir)
    return delay_reports.overdue_postings(
        layers.gold(), layers.calendar, as_of, allowed_days
    )


def unposted_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of unposted gold rows per calendar day, with a count of those over a week old."""
    layers = Layers(spark, data_dir)
    return delay_reports.unposted_backlog(layers.gold(), layers.calendar)


def spend_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a summary of gold rows by month, day type and posting speed, with all subtotals."""
    layers = Layers(spark, data_dir)
    summary = delay_reports.spend_rollup(layers.gold(), layers.calendar)
    return (warehouse or Warehouse.scratch(spark)).replace_table(
        "spend_rollup", summary
    )
