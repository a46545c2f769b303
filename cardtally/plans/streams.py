"""Jobs that replay recorded input through a streaming job and return its final output table.

Each stream is stopped between deliveries and resumes from its checkpoint. To process live input
instead, start the classes of ``cardtally.streaming`` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardtally.plans.layers import Layers
from cardtally.sources.inputs import read_input
from cardtally.sources.tables import Warehouse
from cardtally.streaming.csv_ingest import CsvIngest
from cardtally.streaming.daily_totals import DailyTotals
from cardtally.streaming.enrichment import Enrichment
from cardtally.streaming.live_gold import GoldUpsert
from cardtally.streaming.live_panel import LivePanel
from cardtally.streaming.posting_match import PostingMatcher
from cardtally.streaming.replay import DEFAULT_NUM_DELIVERIES, replay_feed, replay_files
from cardtally.streaming.velocity import VelocityAlerts

JOBS = (
    "stream_csv_ingest",
    "stream_enrich",
    "stream_gold_upsert",
    "stream_daily_totals",
    "stream_panel",
    "stream_posting_match",
    "stream_velocity_alerts",
)


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Watch a landing folder and append each new CSV file to a bronze table, exactly once."""
    job = CsvIngest(warehouse or Warehouse.scratch(spark))
    return replay_files(job, read_input(spark, data_dir, "txn_csv_lines"), deliveries)


def stream_enrich(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Clean each posted message and compute its posting delay, dropping duplicates and flagging late arrivals."""
    layers = Layers(spark, data_dir)
    job = Enrichment(
        warehouse or Warehouse.scratch(spark), layers.rules, layers.calendar
    )
    return replay_feed(job, read_input(spark, data_dir, "txn_feed"), deliveries)


def stream_gold_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Build a gold table from the feed alone, handling late, duplicate and out-of-order messages."""
    layers = Layers(spark, data_dir)
    job = GoldUpsert(
        warehouse or Warehouse.scratch(spark), layers.rules, layers.calendar
    )
    return replay_feed(job, read_input(spark, data_dir, "txn_feed"), deliveries)


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Aggregate the feed by sent date and message kind, counting messages over 72 hours late separately."""
    job = DailyTotals(warehouse or Warehouse.scratch(spark))
    return replay_feed(job, read_input(spark, data_dir, "txn_feed"), deliveries)


def stream_panel(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    today: str = "2021-03-25",
) -> DataFrame:
    """Initialize the panel table from the extract's gold rows, then update it incrementally from the feed."""
    layers = Layers(spark, data_dir)
    job = LivePanel(
        warehouse or Warehouse.scratch(spark), layers.rules, layers.calendar, today
    )
    job.rebuild(layers.gold())
    return replay_feed(job, read_input(spark, data_dir, "txn_feed"), deliveries)


def stream_posting_match(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Left join each pending message to its posting within 14 days; unmatched messages get nulls."""
    job = PostingMatcher(warehouse or Warehouse.scratch(spark))
    return replay_feed(job, read_input(spark, data_dir, "txn_feed"), deliveries)


def stream_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Emit an alert for each one-hour sliding window in which a customer makes five or more transactions."""
    job = VelocityAlerts(warehouse or Warehouse.scratch(spark))
    return replay_feed(job, read_input(spark, data_dir, "txn_feed"), deliveries)
