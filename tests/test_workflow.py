"""Tests for the daily workflow and CLI. The transactions and phone number are synthetic."""

from __future__ import annotations

import dataclasses
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from cardtally import cli, schemas
from cardtally.operators.bronze import validate_raw
from cardtally.plans import stages
from cardtally.plans.layers import StoredLayers
from cardtally.plans.workflow import CsvSources, ExtractSources, Workflow
from cardtally.sources.catalog import read_global_view
from cardtally.sources.inputs import read_input
from tests.support import assert_rows_equal, frame, count_rows_read

INPUT_FILES = {
    "transactions": [
        "Id,Made,Booked,Amount,Text,Holder",
        "t1,2019-08-23,2019-08-27,7.8,CAFE 020-7946-0018 GBR,CUST1",
        "t2,2020-08-21,2020-08-24,2,CAFE GBR  ,CUST1",
        "t3,2020-08-21,2020-08-21,1,ONE THING,CUST2",
        "t3,2020-08-21,2020-08-21,1,ANOTHER,CUST2",
        "t4,cut short",
    ],
    "rules": [
        "name,priority,regex",
        "country,2, GBR$",
        "phone,1,[0-9-]{13}",
        "broken,3,(",
    ],
    "calendar": [
        "day,is_nonworking",
        *(
            "2019-08-23,N",
            "2019-08-24,Y",
            "2019-08-25,Y",
            "2019-08-26,Y",
            "2019-08-27,N",
        ),
        *("2020-08-21,N", "2020-08-22,Y", "2020-08-23,Y", "2020-08-24,N"),
    ],
}
EXPECTED_GOLD_ROWS = [
    ("t1", "2019-08-23", "2019-08-27", 1, "7.80", "CAFE ", "CUST1"),
    ("t2", "2020-08-21", "2020-08-24", 1, "2.00", "CAFE", "CUST1"),
]
EXPECTED_TOTALS = [
    ("bronze", 4, 2, "11.80", 46, 0),
    ("gold", 2, 1, "9.80", 9, 2),
    ("panel", 5, 1, "10.00", 0, 5),
]


@pytest.fixture
def sources(tmp_path):
    for name, lines in INPUT_FILES.items():
        (tmp_path / f"{name}.csv").write_bytes("\r\n".join(lines).encode())
    return CsvSources(**{name: str(tmp_path / f"{name}.csv") for name in INPUT_FILES})


@pytest.mark.parametrize(
    ("cleaning_method", "delay_method"), [("fold", "seq"), ("checkpoint", "count")]
)
def test_csv_workflow_output_is_identical_across_methods(
    spark, warehouse, sources, cleaning_method, delay_method
):
    workflow = Workflow(warehouse, sources, "2020-08-21", cleaning_method, delay_method)
    workflow.run()
    assert_rows_equal(workflow.tables.gold.read(), EXPECTED_GOLD_ROWS)
    assert_rows_equal(workflow.control_totals(), EXPECTED_TOTALS)
    for table_prefix, expected_count in (
        ("bronze_line", 1),
        ("cleaning_rules", 1),
        ("gold", 2),
    ):
        assert (
            spark.table(f"{warehouse.namespace}.{table_prefix}_quarantine").count()
            == expected_count
        )
    assert (
        spark.table(f"{warehouse.namespace}.bronze_line_quarantine")
        .first()
        .file_path.endswith(sources.transactions)
    )


def test_setup_loads_bronze_and_quarantine_in_single_scan(spark, data_dir, warehouse):
    row_cnt = read_input(spark, data_dir, "raw_txns").count()
    assert (
        row_cnt
        <= count_rows_read(spark, lambda: ExtractSources(data_dir).load(warehouse))
        < 1.5 * row_cnt
    )


def test_bronze_load_keeps_duplicates_and_null_rows_and_quarantines_raw_values(
    spark, warehouse
):
    # Synthetic rows with invalid dates, trailing spaces and strings that exceed the length limits.
    valid_row = ("t1", "2020-01-02", "soon", "1", "CAFE  ", "c")
    null_row = (None,) * 6
    long_id_row = ("t" * 37, "2020-03-04", "soon", "2", "INN  ", None)
    long_key_row = (*null_row[:5], "c" * 17)
    bronze_rows = [("t1", "2020-01-02", None, "1", "CAFE", "c"), null_row]
    rejected_rows = [
        (*long_id_row, "txn_id_too_long"),
        (*long_key_row, "cust_key_too_long"),
    ]
    loads = [
        (
            [valid_row, null_row, long_id_row, long_key_row] * 2,
            bronze_rows * 2,
            rejected_rows * 2,
        ),
        ([valid_row, null_row], bronze_rows, []),
        ([long_id_row, long_key_row], [], rejected_rows),
        ([], [], []),
    ]
    layers = StoredLayers(warehouse)
    for raw_rows, expected_rows, expected_quarantine_rows in loads:
        layers.store_bronze(validate_raw(frame(spark, schemas.RAW_TXN, raw_rows)))
        assert_rows_equal(layers.bronze_rows(), expected_rows)
        assert_rows_equal(layers.bronze_quarantine.read(), expected_quarantine_rows)
        assert set(layers.bronze.current().partitions("txn_month")) == (
            {"2020-01", "unknown"} if expected_rows else set()
        )


def test_task_failure_skips_downstream_tasks(warehouse, sources):
    workflow = Workflow(
        warehouse,
        dataclasses.replace(sources, calendar=f"{sources.calendar}.lost"),
        "2020-08-21",
    )
    with pytest.raises(AnalysisException):
        workflow.run("monday")
    assert workflow.finished_tasks("monday") == []
    assert (
        workflow.tables.gold.current() is None
        and workflow.tables.panel.current() is None
    )


def test_resumed_run_skips_finished_tasks_and_new_run_reruns_them(
    spark, warehouse, sources
):
    failed = Workflow(warehouse, sources, "2021-08-21")
    with pytest.raises(ValueError, match="outside the calendar"):
        failed.run("monday")
    assert failed.finished_tasks("monday") == ["gold", "setup"]
    versions_before = failed.tables.bronze.current(), failed.tables.gold.current()
    spark.catalog.dropGlobalTempView(failed.silver_view)

    resumed = Workflow(warehouse, sources, "2020-08-21")
    resumed.run("monday")
    assert (
        resumed.tables.bronze.current(),
        resumed.tables.gold.current(),
    ) == versions_before
    assert read_global_view(spark, resumed.silver_view).count() == 4
    assert_rows_equal(resumed.control_totals(), EXPECTED_TOTALS)

    resumed.run("tuesday")
    assert resumed.tables.gold.current() not in versions_before
    assert_rows_equal(resumed.tables.gold.read(), EXPECTED_GOLD_ROWS)


def test_stages_and_reports_run_from_warehouse_without_source_files(
    spark, warehouse, sources
):
    workflow = Workflow(warehouse, sources, "2020-08-21")
    workflow.run()
    for path in dataclasses.astuple(sources):
        Path(path).unlink()
    spark.catalog.dropGlobalTempView(workflow.silver_view)
    versions_before = workflow.tables.bronze.current(), workflow.tables.gold.current()

    warehouse_args = [
        f"--warehouse={warehouse.root.path}",
        f"--namespace={warehouse.namespace}",
    ]
    cli.main(["stage", "panel", "--today=2020-08-24", *warehouse_args])
    assert_rows_equal(
        workflow.tables.panel.read().filter("n = 4"),
        [("CUST1", 4, "2020-08-24", "2.00", 1, 1)],
    )
    report_df = stages.delay_distribution(warehouse)
    assert_rows_equal(
        report_df,
        [("2019-08", 1, 1, "7.80", 0, 1.0), ("2020-08", 1, 1, "2.00", 0, 1.0)],
    )
    assert stages.overdue_postings(warehouse, "2020-08-24").isEmpty()
    assert stages.unposted_backlog(warehouse).filter("open_cnt = 1").count() == 7
    assert stages.spend_rollup(warehouse).count() == 12
    assert (
        workflow.tables.bronze.current(),
        workflow.tables.gold.current(),
    ) == versions_before
    assert_rows_equal(stages.gold(warehouse, "count"), EXPECTED_GOLD_ROWS)


@pytest.mark.parametrize(
    "stage", [stages.silver, stages.gold, stages.delay_distribution]
)
def test_stage_error_names_missing_input_table(warehouse, stage):
    with pytest.raises(FileNotFoundError, match="_txns has not been written"):
        stage(warehouse)


def test_workflow_constructor_rejects_unknown_method(warehouse, sources):
    with pytest.raises(ValueError, match="choose from count, seq"):
        Workflow(warehouse, sources, "2020-08-21", delay_method="guess")


def test_cli_runs_workflow(spark, sources, tmp_path):
    source_args = [
        f"--{name}={path}" for name, path in dataclasses.asdict(sources).items()
    ]
    output_args = [
        f"--warehouse={tmp_path}/tables",
        "--namespace=from_command_line",
        f"--output={tmp_path}/totals",
    ]
    cli.main(["workflow", "--today=2020-08-21", *source_args, *output_args])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/totals"), EXPECTED_TOTALS)
    assert_rows_equal(spark.table("from_command_line.gold_txns"), EXPECTED_GOLD_ROWS)


def test_cli_passes_parameters_to_job(spark, awkward_dir, capsys):
    cli.main(["preview_rows", "--data", awkward_dir, "--rows", "2"])
    stdout = capsys.readouterr().out
    assert "|2 " in stdout and "|3 " not in stdout


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.all_jobs())
