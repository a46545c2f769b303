"""CLI with one subcommand per job, ``workflow`` and ``inspect`` for CSV files, and ``stage`` for warehouse tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardtally.operators.cleaning import CLEANING_METHODS
from cardtally.operators.delay import DELAY_METHODS
from cardtally.plans import (
    cleaning,
    customers,
    delays,
    estimates,
    gold,
    ingest,
    learning,
    lookups,
    maintenance,
    mart,
    merchants,
    panel,
    profiling,
    stages,
    streams,
    workflow,
)
from cardtally.session import build_session
from cardtally.sources.tables import Warehouse

JOB_MODULES = (
    ingest,
    lookups,
    profiling,
    cleaning,
    gold,
    delays,
    panel,
    workflow,
    mart,
    maintenance,
    customers,
    merchants,
    streams,
    estimates,
    learning,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: getattr(module, name) for module in JOB_MODULES for name in module.JOBS
    }


def _get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the job-specific parameters and their defaults."""
    parameters = inspect.signature(job).parameters
    return {
        name: parameters[name].default
        for name in parameters
        if name not in ("spark", "data_dir", "warehouse")
    }


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common.add_argument(
        "--warehouse", help="folder of the stored tables; without it they are not kept"
    )
    common.add_argument(
        "--namespace", default="cardtally", help="catalog database of the stored tables"
    )
    common.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="cardtally", description="Card-transaction analytics on PySpark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")

    workflow_parser = subparsers.add_parser(
        "workflow", parents=[common], help="Run the daily workflow on CSV files."
    )
    for source in ("transactions", "rules", "calendar"):
        workflow_parser.add_argument(
            f"--{source}", required=True, help="CSV file or folder"
        )
    workflow_parser.add_argument(
        "--today", required=True, help="run date as yyyy-MM-dd"
    )
    workflow_parser.add_argument(
        "--cleaning-method", choices=CLEANING_METHODS, default="checkpoint"
    )
    workflow_parser.add_argument("--delay-method", choices=DELAY_METHODS, default="seq")
    workflow_parser.add_argument(
        "--run-id", help="repeat the id of a failed run to resume it"
    )

    _add_command(subparsers, common, "inspect", ingest.inspect_csv)
    stage_parser = subparsers.add_parser(
        "stage", help="Run one stage or report on the tables of a warehouse."
    )
    stage_subparsers = stage_parser.add_subparsers(required=True, metavar="stage")
    for name in stages.STAGES:
        _add_command(stage_subparsers, common, name, getattr(stages, name))
    for name, job in all_jobs().items():
        job_parser = _add_command(subparsers, common, name, job)
        job_parser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the input tables"
        )
    return parser


def _add_command(
    subparsers: argparse.Action,
    common: argparse.ArgumentParser,
    name: str,
    job: Callable[..., DataFrame],
) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(job)
    job_parser = subparsers.add_parser(
        name, parents=[common], help=docstring.splitlines()[0], description=docstring
    )
    job_parser.set_defaults(job=job)
    for parameter, default in _get_job_parameters(job).items():
        option = f"--{parameter.replace('_', '-')}"
        if default is inspect.Parameter.empty:
            job_parser.add_argument(option, required=True)
        else:
            job_parser.add_argument(
                option, type=type(default), default=default, help="default: %(default)s"
            )
    return job_parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse_dir = args.warehouse
    warehouse = (
        Warehouse(spark, warehouse_dir, args.namespace)
        if warehouse_dir
        else Warehouse.scratch(spark)
    )
    if args.command == "workflow":
        sources = workflow.CsvSources(args.transactions, args.rules, args.calendar)
        daily_workflow = workflow.Workflow(
            warehouse, sources, args.today, args.cleaning_method, args.delay_method
        )
        daily_workflow.run(args.run_id)
        return daily_workflow.control_totals()
    available_args = vars(args) | {"spark": spark, "warehouse": warehouse}
    return args.job(
        **{
            name: available_args[name]
            for name in inspect.signature(args.job).parameters
        }
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show its result or write it as Parquet."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardtally").setLevel(logging.INFO)
    result_df = _run_job(build_session(args.master), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
