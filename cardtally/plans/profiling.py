"""Jobs that profile a source before loading and reconcile its rows afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardtally.operators import profiling
from cardtally.plans.layers import Layers, StoredLayers, with_txn_month
from cardtally.sources.tables import Warehouse

JOBS = (
    "preview_rows",
    "largest_amounts",
    "field_lengths",
    "data_quality_report",
    "calendar_coverage",
    "merge_key_audit",
    "layer_reconciliation",
    "table_detail",
)


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Check that the extract is readable by returning its first rows, deterministically ordered, and its row count."""
    return profiling.preview(Layers(spark, data_dir).raw, rows)


def largest_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the extract's distinct amounts in descending order, to size the decimal type and spot data entry errors."""
    return profiling.largest_amounts(Layers(spark, data_dir).raw)


def field_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extract's string values by column and length, flagging lengths over the declared column width."""
    return profiling.field_lengths(Layers(spark, data_dir).raw)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extract's rows that fail each of ten checks on ids, widths, dates, amounts and customers."""
    layers = Layers(spark, data_dir)
    return profiling.data_quality_report(layers.raw, layers.days)


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transaction and posting dates missing from the calendar, which cause null or incorrect delays."""
    layers = Layers(spark, data_dir)
    return profiling.calendar_coverage(layers.bronze(), layers.days)


def merge_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids in silver and the columns in which their rows differ; gold rejects conflicting rows."""
    return profiling.merge_key_audit(Layers(spark, data_dir).silver())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw rows with gold by month, classifying each as too long, conflicting, duplicate or loaded."""
    layers = Layers(spark, data_dir)
    return profiling.layer_reconciliation(layers.raw, layers.silver())


def table_detail(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write bronze partitioned by month, and report each partition's row count, file count and size in bytes."""
    table = StoredLayers(warehouse or Warehouse.scratch(spark)).bronze
    table.replace(with_txn_month(Layers(spark, data_dir).bronze()))
    return profiling.table_detail(table.read_with_files(), "txn_month")
