"""The daily workflow: setup, cleaning, delay and panel as one restartable job."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cardtally import schemas
from cardtally.functions.dates import coerce_date, month_label
from cardtally.operators.bronze import validate_raw
from cardtally.operators.calendars import sequence_calendar
from cardtally.operators.cleaning import CLEANING_METHODS
from cardtally.operators.delay import DELAY_METHODS
from cardtally.operators.deliveries import validate_records
from cardtally.operators.profiling import control_totals
from cardtally.operators.shaping import union_all
from cardtally.parallel import run_concurrently
from cardtally.plans import stages
from cardtally.plans.ingest import land_csv_files
from cardtally.plans.layers import StoredLayers, with_txn_month
from cardtally.plans.lookups import land_lookup_file, load_calendar_file, load_rule_file
from cardtally.scratch import checkpoint
from cardtally.sources import catalog
from cardtally.sources.csv_files import register_external_csv_table
from cardtally.sources.inputs import read_input, read_verified_input
from cardtally.sources.quarantine import write_with_quarantine
from cardtally.sources.tables import SnapshotTable, Warehouse

JOBS = ("full_workflow", "workflow_restart", "rerun_stored_stages")

logger = logging.getLogger(__name__)


class Sources(Protocol):
    """Interface for loading a run's transactions, rules and calendar."""

    def load(self, warehouse: Warehouse) -> None:
        """Overwrite the bronze and lookup tables and their quarantine tables."""


@dataclass(frozen=True)
class CsvSources:
    """Paths of CSV files with headers; ``transactions`` may be a file, a folder or a landing folder."""

    transactions: str
    rules: str
    calendar: str

    def load(self, warehouse: Warehouse) -> None:
        raw_df = register_external_csv_table(
            warehouse.spark, f"{warehouse.namespace}.delivered_csv", self.transactions
        )
        validated_df = with_txn_month(validate_records(raw_df))
        bronze = StoredLayers(warehouse).bronze
        quarantine = SnapshotTable(
            warehouse, "bronze_line_quarantine", schemas.REJECTED_LINE
        )
        run_concurrently(
            warehouse.spark,
            lambda: write_with_quarantine(
                validated_df,
                bronze.replacing(bronze.partitions()),
                quarantine.replacing(),
                "txn_month",
            ),
            lambda: load_rule_file(warehouse, self.rules),
            lambda: load_calendar_file(warehouse, self.calendar),
        )


@dataclass(frozen=True)
class ExtractSources:
    """A full extract and its lookups, read from the input tables in a data folder."""

    data_dir: str
    extract: str = "raw_txns"

    def load(self, warehouse: Warehouse) -> None:
        spark = warehouse.spark
        tables = StoredLayers(warehouse)
        run_concurrently(
            spark,
            lambda: tables.store_bronze(
                validate_raw(read_verified_input(spark, self.data_dir, self.extract))
            ),
            lambda: tables.store_rules(read_input(spark, self.data_dir, "clean_rules")),
            lambda: tables.store_calendar(
                sequence_calendar(read_input(spark, self.data_dir, "work_calendar"))
            ),
        )


class Workflow:
    """Build the gold and panel tables from ``sources`` with the chosen cleaning and delay methods.

    Tasks exchange data only through stored tables, and each completed task is recorded in the warehouse. A
    failure aborts the run; rerunning with the same ``run_id`` resumes from the failed task.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Sources,
        today: dt.date | str,
        cleaning_method: str = "checkpoint",
        delay_method: str = "seq",
    ) -> None:
        for method, supported_methods in (
            (cleaning_method, CLEANING_METHODS),
            (delay_method, DELAY_METHODS),
        ):
            if method not in supported_methods:
                raise ValueError(
                    f"unknown method {method!r}; choose from {', '.join(supported_methods)}"
                )
        self.tables = StoredLayers(warehouse)
        self.silver_view = stages.silver_view(warehouse)
        self._warehouse = warehouse
        self._sources = sources
        self._today = coerce_date(today)
        self._cleaning_method = cleaning_method
        self._delay_method = delay_method

    def run(self, run_id: str | None = None) -> None:
        """Run the unfinished tasks of ``run_id``, or start a new run if it is omitted."""
        run_id = catalog.validate_identifier(run_id or uuid.uuid4().hex)
        self._run_task(run_id, "setup", lambda: self._sources.load(self._warehouse))
        # Global temp views are application-scoped, so publish silver even when resuming a run.
        stages.silver(self._warehouse, self._cleaning_method)
        self._run_task(
            run_id, "gold", lambda: stages.gold(self._warehouse, self._delay_method)
        )
        self._run_task(run_id, "panel", self._store_panel)

    def finished_tasks(self, run_id: str) -> list[str]:
        """Return the names of a run's completed tasks."""
        return (self._warehouse.root / "_runs" / run_id).names()

    def control_totals(self) -> DataFrame:
        """Return one row of control totals for each of the 'bronze', 'gold' and 'panel' tables."""
        return _union_with_table_name(_compute_control_totals(self.tables))

    def _run_task(
        self, run_id: str, task_name: str, task_fn: Callable[[], object]
    ) -> None:
        if task_name in self.finished_tasks(run_id):
            logger.info("run %s: %s had already finished", run_id, task_name)
            return
        task_fn()
        (self._warehouse.root / "_runs" / run_id).mark(task_name)
        logger.info("run %s: %s finished", run_id, task_name)

    def _store_panel(self) -> None:
        stages.panel(self._warehouse, self._today)


def _compute_control_totals(
    tables: StoredLayers, sliced: bool = False
) -> dict[str, DataFrame]:
    """Compute control totals for each table; if ``sliced``, group by month or window as ``slice_name``."""
    month_keys, window_keys = (
        [label.alias("slice_name")] * sliced
        for label in (month_label("txn_date"), expr("string(n)"))
    )
    return {
        "bronze": control_totals(
            tables.bronze_rows(), "txn_amt", text="txn_desc", by=month_keys
        ),
        "gold": control_totals(
            tables.gold.read(), "txn_amt", text="txn_desc", days="delay", by=month_keys
        ),
        "panel": control_totals(
            tables.panel.read(),
            "total_spent_amt",
            days="total_active_days",
            by=window_keys,
        ),
    }


def _union_with_table_name(totals: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in totals.items()
    )


def full_workflow(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    today: str = "2020-08-27",
    cleaning_method: str = "checkpoint",
    delay_method: str = "seq",
) -> DataFrame:
    """Run the whole workflow on the delivered CSV files, and return the control totals of its tables."""
    paths = run_concurrently(
        spark,
        lambda: land_csv_files(spark, data_dir).path,
        lambda: land_lookup_file(spark, data_dir, "clean_rules"),
        lambda: land_lookup_file(spark, data_dir, "work_calendar"),
    )
    workflow = Workflow(
        warehouse or Warehouse.scratch(spark),
        CsvSources(*paths),
        today,
        cleaning_method,
        delay_method,
    )
    workflow.run()
    return workflow.control_totals()


class _InjectedFailure(Exception):
    """Raised to simulate a failure during a run."""


class _FailingPanelWorkflow(Workflow):
    """A workflow that fails after writing new panel files but before committing them."""

    def _store_panel(self) -> None:
        with self.tables.panel.replacing() as folder:
            self.tables.panel.read().limit(1).write.parquet(folder.path)
            # Drop the view to simulate losing it in an application crash.
            self._warehouse.spark.catalog.dropGlobalTempView(self.silver_view)
            raise _InjectedFailure


def workflow_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    today: str = "2020-08-27",
) -> DataFrame:
    """Test recovery by injecting a failure into the panel task of a run on the new extract, then resuming it.

    Returns the control totals visible to readers 'before' that run, after it has 'stopped' and after it
    has 'resumed'. They show that the old panel stays intact and that no rows are lost or duplicated.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    run_id = f"drill_{uuid.uuid4().hex}"
    attempts = {
        "before": (Workflow, "raw_txns_prev", None),
        "stopped": (_FailingPanelWorkflow, "raw_txns", run_id),
        "resumed": (Workflow, "raw_txns", run_id),
    }
    totals = []
    for phase, (workflow_cls, extract, attempt_id) in attempts.items():
        workflow = workflow_cls(
            warehouse, ExtractSources(data_dir, extract), today, "fold", "count"
        )
        with suppress(_InjectedFailure):
            workflow.run(attempt_id)
        totals.append(
            checkpoint(
                workflow.control_totals().select(lit(phase).alias("moment"), "*")
            )
        )
    return union_all(totals)


def rerun_stored_stages(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_today: str = "2020-08-27",
    today: str = "2020-12-24",
) -> DataFrame:
    """Run the workflow, then rerun each downstream stage from the stored tables with other methods and a new date.

    Returns control totals by month for bronze, gold and the delay report, and by window for the panel.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    Workflow(warehouse, ExtractSources(data_dir), first_today, "fold", "count").run()

    stages.silver(warehouse, "checkpoint")
    stages.gold(warehouse, "seq")
    stages.panel(warehouse, today)
    report_df = stages.delay_distribution(warehouse).selectExpr(
        "txn_month AS slice_name",
        "string(NULL) AS cust_key",
        "total_amt",
        "delay * txn_cnt AS days",
    )
    report_totals = control_totals(
        report_df, "total_amt", days="days", by=["slice_name"]
    )
    return _union_with_table_name(
        _compute_control_totals(StoredLayers(warehouse), sliced=True)
        | {"delay_report": report_totals}
    )
