"""Jobs that build the gold table, sync it with its sources and export it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardtally.operators import calendars, delay, feed, merge
from cardtally.operators.gold import GOLD_KEY
from cardtally.parallel import run_concurrently
from cardtally.plans.layers import Layers, StoredLayers
from cardtally.sources.inputs import read_input
from cardtally.sources.reports import export_ordered_report
from cardtally.sources.tables import Warehouse
from cardtally.streaming.live_gold import LiveGold

JOBS = (
    "gold_transactions",
    "gold_transactions_by_count",
    "gold_resync",
    "extract_column_changes",
    "gold_upsert",
    "txn_history",
    "holiday_backfill",
    "ordered_gold_report",
)

REPORT_ORDER = ("txn_date", "txn_id", "post_date", "txn_amt", "txn_desc", "cust_key")


def gold_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the extract into the gold table, computing the delay as a difference of working-day ordinals.

    Identical rows are deduplicated, and conflicting rows with the same id are quarantined.
    """
    layers = Layers(spark, data_dir).with_lookups()
    tables = StoredLayers(warehouse or Warehouse.scratch(spark))
    return tables.sync_gold(layers.bronze(), layers.calendar, "seq", layers.clean)


def gold_transactions_by_count(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the extract into the gold table, computing the delay as elapsed days minus non-working days.

    Returns the stored rows with the non-working day count as ``holiday_count``, which is not persisted.
    """
    layers = Layers(spark, data_dir).with_lookups()
    tables = StoredLayers(warehouse or Warehouse.scratch(spark))
    gold = tables.sync_gold(layers.bronze(), layers.calendar, "count", layers.clean)
    return delay.count_nonworking(gold, layers.calendar)


def gold_resync(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sync the previous extract's gold table with the new extract and return each row's ``merge_action``.

    The previous extract is loaded only if the warehouse has no gold table yet.
    """
    tables = StoredLayers(warehouse or Warehouse.scratch(spark))
    previous = Layers(spark, data_dir, "raw_txns_prev")
    current = Layers(spark, data_dir)
    run_concurrently(
        spark, lambda: tables.gold.read_or_create(previous.gold), current.with_lookups
    )
    tables.sync_gold(current.bronze(), current.calendar, "seq", current.clean)
    return tables.merge_log()


def extract_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of a resync: the old and new gold values that differ between the extracts."""
    previous = Layers(spark, data_dir, "raw_txns_prev")
    current = Layers(spark, data_dir)
    return merge.diff_columns(previous.gold(), current.gold(), GOLD_KEY)


def gold_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert the change feed into the stored gold rows in batches, without a full reload.

    The valid message with the highest ``msg_id`` replaces or deletes its transaction, regardless of arrival order.
    """
    layers = Layers(spark, data_dir)
    gold = LiveGold(
        warehouse or Warehouse.scratch(spark),
        "upserted_gold_txns",
        layers.rules,
        layers.calendar,
    )
    gold.load(layers.gold())
    messages = feed.with_arrival_batch(read_input(spark, data_dir, "txn_feed"), batches)
    for batch_no in range(batches):
        gold.apply(messages.filter(col("batch_no") == batch_no), batch_no)
    return gold.rows().drop("last_msg_kind")


def txn_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write every transaction version from the change feed with its validity period (SCD Type 2)."""
    valid_df, _ = feed.validate_messages(read_input(spark, data_dir, "txn_feed"))
    return StoredLayers(warehouse or Warehouse.scratch(spark)).txn_history.replace(
        feed.txn_history(valid_df)
    )


def holiday_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Add newly announced holidays to the stored calendar, recompute the stored delays and return the changes.

    If the warehouse has no gold table, it is first built using the old calendar.
    """
    layers = Layers(spark, data_dir)
    tables = StoredLayers(warehouse or Warehouse.scratch(spark))
    updated_days = calendars.add_holidays(
        layers.days, read_input(spark, data_dir, "holiday_notices")
    )
    old_gold = tables.gold.read_or_create(layers.gold)
    tables.store_calendar(calendars.sequence_calendar(updated_days))
    new_gold = delay.delay_by_seq(
        old_gold.withColumnRenamed("delay", "old_delay"), tables.calendar()
    )
    tables.gold.replace(new_gold)
    changed = new_gold.filter("delay <> old_delay")
    return changed.selectExpr(
        "txn_id", "txn_date", "post_date", "old_delay", "delay AS new_delay"
    )


def ordered_gold_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the gold rows, numbered in date order, as CSV files whose names sort in the same order."""
    gold = Layers(spark, data_dir).gold()
    return export_ordered_report(
        warehouse or Warehouse.scratch(spark), "gold_report", gold, REPORT_ORDER
    )
