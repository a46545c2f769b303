"""Jobs that rewrite stored tables and vacuum their old files.

They delete only files that they wrote in the same run. Superseded folders from earlier runs are
logged instead, and left to the storage retention policy.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit, when

from cardtally import schemas
from cardtally.functions.money import total
from cardtally.operators.erasure import mark_requested, mark_requested_versions
from cardtally.operators.profiling import control_totals, table_detail
from cardtally.operators.shaping import create_local_df, union_all
from cardtally.parallel import run_concurrently
from cardtally.plans import stages
from cardtally.plans.gold import txn_history
from cardtally.plans.layers import Layers, StoredLayers, with_txn_month
from cardtally.plans.panel import TODAY, panel_backfill
from cardtally.plans.workflow import ExtractSources, Workflow
from cardtally.schemas import INT, LONG, STRING, TOTAL, record
from cardtally.scratch import checkpoint, releasing_scratch
from cardtally.sources.compaction import MonthlyTable
from cardtally.sources.files import Folder
from cardtally.sources.inputs import read_input
from cardtally.sources.tables import PartitionedTable, SnapshotTable, Warehouse

JOBS = ("customer_erasure", "table_compaction")

ERASURE_REPORT = record(
    table_name=STRING,
    before_cnt=LONG,
    erased_cnt=LONG,
    erased_customer_cnt=LONG,
    after_cnt=LONG,
    after_amt=TOTAL,
    left_cnt=LONG,
)

logger = logging.getLogger(__name__)


def erase_customers(
    warehouse: Warehouse, requests: DataFrame, cleaning_method: str = "fold"
) -> DataFrame:
    """Erase the customers in ``requests`` from the ``StoredLayers`` tables, and report on the seven main tables.

    Other rows are unchanged; nothing is recomputed. Each table is updated atomically, so an interrupted
    erasure can be completed by rerunning it. Rejected CSV lines, which have no key, and the tables of
    other jobs, such as the mart and the streams, are not covered.
    """
    stored_layers = StoredLayers(warehouse)
    names = (
        "bronze",
        "bronze_quarantine",
        "gold",
        "gold_quarantine",
        "panel",
        "panel_history",
        "txn_history",
    )
    stored_layers.bronze.require()
    tables = {
        name: table
        for name in (*names, "gold_deletions")
        if (table := getattr(stored_layers, name)).current()
    }
    snapshot_tables = {
        name: table
        for name, table in tables.items()
        if isinstance(table, SnapshotTable)
    }
    partitioned_tables = {
        name: table for name, table in tables.items() if name not in snapshot_tables
    }
    before, *partitioned_counts = run_concurrently(
        warehouse.spark,
        partial(_erase_snapshots, snapshot_tables, requests),
        *(
            partial(_erase_partitioned, table, requests)
            for table in partitioned_tables.values()
        ),
    )
    before.update(zip(partitioned_tables, partitioned_counts, strict=True))
    reported_names = [name for name in names if name in tables]
    after = _collect_by_table(
        {
            name: _summarize_remaining_rows(tables[name], requests)
            for name in reported_names
        }
    )
    stages.silver(warehouse, cleaning_method)
    return create_local_df(
        warehouse.spark,
        [(name, *before[name], *after[name]) for name in reported_names],
        ERASURE_REPORT,
    )


def _erase_snapshots(
    tables: Mapping[str, SnapshotTable], requests: DataFrame
) -> dict[str, tuple]:
    """Erase customers from unpartitioned tables; return each table's row, erased row and erased customer counts."""
    flagged_dfs = {
        name: (mark_requested_versions if name == "txn_history" else mark_requested)(
            table.read(), requests
        )
        for name, table in tables.items()
    }
    agg_exprs = (
        count("*"),
        count_if("erased"),
        count_distinct(when(col("erased"), col("cust_key"))),
    )
    counts = _collect_by_table(
        {name: df.agg(*agg_exprs) for name, df in flagged_dfs.items()}
    )

    def erase_from_table(name: str) -> None:
        _, erased_cnt, _ = counts[name]
        if erased_cnt:
            tables[name].replace(flagged_dfs[name].filter("NOT erased"))
        _warn_superseded_folders(tables[name].vacuum())

    run_concurrently(
        requests.sparkSession, *(partial(erase_from_table, name) for name in tables)
    )
    return counts


def _erase_partitioned(table: PartitionedTable, requests: DataFrame) -> tuple:
    """Erase customers from a partitioned table, collecting the same counts as ``_erase_snapshots`` during the rewrite.

    The write already sorts rows by partition, so separating out the erased keys needs no additional sort.
    """
    flagged_df = mark_requested(table.read(), requests)
    if flagged_df.filter("erased").isEmpty():
        counts = table.read().count(), 0, 0
    else:
        observation = Observation()
        masked_cols = {
            name: when(~col("erased"), col(name))
            for name in table.schema.names
            if name != "cust_key"
        }
        erased_counts = table.replace(
            flagged_df.withColumns(masked_cols)
            .drop("erased")
            .observe(observation, count("*").alias("row_cnt")),
            set_aside=lambda erased_keys: erased_keys.agg(
                count("*"), count_distinct("cust_key")
            ).first(),
        )
        counts = observation.get["row_cnt"], *erased_counts
    _warn_superseded_folders(table.vacuum())
    return counts


def _summarize_remaining_rows(
    table: SnapshotTable | PartitionedTable, requests: DataFrame
) -> DataFrame:
    """Return the table's row count, total amount and number of rows that still match an erasure request."""
    amt_col = "txn_amt" if "txn_amt" in table.schema.names else "total_spent_amt"
    return mark_requested(table.read(), requests).agg(
        count("*"), total(amt_col).alias("amount"), count_if("erased")
    )


def _collect_by_table(summaries: Mapping[str, DataFrame]) -> dict[str, tuple]:
    """Collect each table's single-row summary in one query, so that their joins share a scan of the requests."""
    tagged_dfs = [
        summary.select(lit(name).alias("table_name"), "*")
        for name, summary in summaries.items()
    ]
    return (
        {row.table_name: row[1:] for row in union_all(tagged_dfs).collect()}
        if tagged_dfs
        else {}
    )


def _warn_superseded_folders(folders: Sequence[Folder]) -> None:
    for folder in folders:
        logger.warning(
            "%s is superseded but stems from an earlier run; its rows stay until you remove it",
            folder.path,
        )


def customer_erasure(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Erase the requested customers from every stored layer, history and quarantine, and count the remaining rows.

    Missing tables are first loaded from the extract and the feed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    stored_layers = StoredLayers(warehouse)
    loaders = {
        stored_layers.panel: Workflow(
            warehouse, ExtractSources(data_dir), TODAY, "fold", "seq"
        ).run,
        stored_layers.panel_history: partial(
            panel_backfill, spark, data_dir, warehouse
        ),
        stored_layers.txn_history: partial(txn_history, spark, data_dir, warehouse),
    }
    with releasing_scratch():
        run_concurrently(
            spark,
            *(loader for table, loader in loaders.items() if table.current() is None),
        )
    return erase_customers(warehouse, read_input(spark, data_dir, "erasure_requests"))


def table_compaction(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    target_bytes: int = 128 << 20,
) -> DataFrame:
    """Compact the small files left by daily appends to a bronze table, and report monthly totals and file statistics.

    If the table is missing, it is first loaded in one batch per posting weekday plus one batch of pending rows.
    """
    schema = record(schemas.MONTHLY_BRONZE, batch_no=INT)
    table = MonthlyTable(
        warehouse or Warehouse.scratch(spark), "daily_bronze_txns", schema
    )
    if table.current() is None:
        bronze = with_txn_month(Layers(spark, data_dir).bronze()).withColumn(
            "batch_no", expr("nvl(weekday(post_date), 7)")
        )
        for batch_no in range(8):
            table.append(bronze.filter(col("batch_no") == batch_no), batch_no)

    stats_before = table_detail(table.read_with_files(), "txn_month")
    stats_before = checkpoint(
        stats_before.selectExpr("txn_month", "file_cnt AS files_before")
    )
    _warn_superseded_folders(table.compact(target_bytes))

    compacted_df = table.read_with_files()
    batch_counts = compacted_df.groupBy("txn_month").agg(
        count_distinct("batch_no").cast("int").alias("batch_cnt")
    )
    totals = control_totals(
        compacted_df, "txn_amt", text="txn_desc", by=["txn_month"]
    ).drop("day_total")
    stats_after = table_detail(compacted_df, "txn_month")
    stats_after = stats_after.selectExpr(
        "txn_month", "file_cnt AS files_after", "size_bytes AS bytes_after"
    )
    return (
        batch_counts.join(totals, "txn_month")
        .join(stats_before, "txn_month")
        .join(stats_after, "txn_month")
    )
