"""Tests for customer erasure, compaction and mart reloads, including the files left on disk."""

from __future__ import annotations

from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardtally import schemas, scratch
from cardtally.plans import maintenance, maintenance_sql, stages
from cardtally.plans.layers import StoredLayers, with_txn_month
from cardtally.plans.mart import Mart
from cardtally.sources.catalog import read_global_view
from cardtally.sources.compaction import MonthlyTable
from cardtally.sources.files import Folder
from cardtally.sources.inputs import read_input
from cardtally.sources.tables import Warehouse
from tests.awkward_data import ERASED_KEYS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_multiset,
    frame,
    count_rows_read,
)


def list_data_files(folder: Folder) -> set[Path]:
    return set(Path(folder.path.removeprefix("file:")).rglob("*.parquet"))


def stop(*_):
    raise OSError("stopped")


def test_erasure_removes_customers_from_files_and_views_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    scratch_before = set(scratch.get_shared_folder(spark).names())
    report = maintenance.customer_erasure(spark, awkward_dir, warehouse).collect()
    files = list_data_files(warehouse.root)
    erased_keys = set(ERASED_KEYS) - {None}

    assert len(report) == 7 and all(row.erased_cnt > 0 for row in report)
    assert set(scratch.get_shared_folder(spark).names()) <= scratch_before
    for columns in (pq.ParquetFile(file).read().to_pydict() for file in files):
        assert erased_keys.isdisjoint(columns.get("cust_key", []))
    assert erased_keys.isdisjoint(
        key
        for (key,) in collect_multiset(
            read_global_view(spark, stages.silver_view(warehouse)), "cust_key"
        )
    )
    assert (
        spark.table(StoredLayers(warehouse).bronze.name).count() == report[0].after_cnt
    )

    rerun_report = maintenance.erase_customers(
        warehouse, read_input(spark, awkward_dir, "erasure_requests")
    ).collect()
    assert [row[4:] for row in rerun_report] == [
        row[4:] for row in report
    ] and list_data_files(warehouse.root) == files


def write_bronze_customers(warehouse, keys):
    """Write a bronze table with one 1.00 transaction per entry in ``keys``; every second row has a null date."""
    layers = StoredLayers(warehouse)
    dates = cycle(["2020-01-01", None])
    rows = [
        {"txn_id": "t", "txn_date": next(dates), "txn_amt": "1", "cust_key": key}
        for key in keys
    ]
    layers.bronze.replace(with_txn_month(frame(warehouse.spark, schemas.BRONZE, rows)))
    layers.rules.replace(frame(warehouse.spark, schemas.RULE, []))
    return layers


def run_erasure(warehouse, *keys):
    return maintenance.erase_customers(
        warehouse, frame(warehouse.spark, "cust_key string", zip(keys))
    )


def test_partitioned_table_is_scanned_once_to_erase_and_once_to_verify(
    spark, warehouse
):
    keys = (["a", "a"] + ["b"] * 98) * 500
    write_bronze_customers(warehouse, keys)
    assert (
        1.9
        < count_rows_read(spark, lambda: run_erasure(warehouse, "a")) / len(keys)
        < 2.5
    )


def test_erasure_report_handles_null_keys_duplicates_and_empty_tables(cluster_like):
    warehouse = Warehouse.scratch(cluster_like)
    layers = write_bronze_customers(
        warehouse, ["a", "a", "a", "", "A", "a ", None, None]
    )
    panel_row = {
        "cust_key": "a",
        "last_day_of_curr_wk": "2020-01-05",
        "total_spent_amt": "2",
    }
    layers.panel_history.replace(
        frame(cluster_like, schemas.PANEL, [panel_row, panel_row])
    )
    layers.gold.replace(frame(cluster_like, schemas.GOLD, []))
    empty_stats = (0, 0, 0, 0, "0", 0)

    report = run_erasure(warehouse, "a", "a", "", None, "unknown")
    assert_rows_equal(
        report,
        [
            ("bronze", 8, 4, 2, 4, "4", 0),
            ("gold", *empty_stats),
            ("panel_history", 2, 2, 1, 0, "0", 0),
        ],
    )
    assert collect_multiset(layers.bronze.read(), "cust_key") == {
        ("A",): 1,
        ("a ",): 1,
        (None,): 2,
    }
    rerun_report = run_erasure(warehouse, "a")
    assert_rows_equal(
        rerun_report,
        [
            ("bronze", 4, 0, 0, 4, "4", 0),
            ("gold", *empty_stats),
            ("panel_history", *empty_stats),
        ],
    )


def test_failed_erasure_leaves_data_unchanged_and_completes_on_retry(
    warehouse, monkeypatch
):
    layers = write_bronze_customers(warehouse, ["a", "a", "b"])
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "remove", stop)
        run_erasure(warehouse, "a")
    assert_rows_equal(run_erasure(warehouse, "a"), [("bronze", 3, 2, 1, 1, "1", 0)])
    remaining_keys = [
        pq.ParquetFile(file).read()["cust_key"].to_pylist()
        for file in list_data_files(layers.bronze.folder)
    ]
    assert remaining_keys == [["b"]]


def test_compaction_preserves_totals_and_writes_one_file_per_month(
    spark, awkward_dir, warehouse
):
    report = maintenance.table_compaction(spark, awkward_dir, warehouse)
    assert_matches_sql(
        report.select(report.columns[:6]),
        awkward_dir,
        maintenance_sql.COMPACTED_MONTH_TOTALS,
    )
    months = report.collect()
    files = list_data_files(warehouse.root)
    assert all(
        month.files_after == 1 and month.files_before >= month.batch_cnt
        for month in months
    )
    assert sorted(month.bytes_after for month in months) == sorted(
        file.stat().st_size for file in files
    )


def test_compaction_preserves_rows_on_failure_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    table = MonthlyTable(warehouse, "daily", schemas.MONTHLY_BRONZE)
    rows = [
        {"txn_id": str(i**7), "txn_date": "2020-01-01" if i % 50 else None}
        for i in range(1500)
    ]
    for batch_id in (0, 1, 1):
        table.append(
            with_txn_month(frame(spark, schemas.BRONZE, rows).repartition(8)), batch_id
        )
    expected = collect_multiset(table.read(), *schemas.BRONZE.names)
    assert expected.total() == 3000

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "mark", stop)
        table.compact(20_000)
    assert collect_multiset(table.read(), *schemas.BRONZE.names) == expected

    assert (
        table.compact(20_000) == []
        and collect_multiset(table.read(), *schemas.BRONZE.names) == expected
    )
    files = list_data_files(table.folder)
    assert len(files) == len(table.read().inputFiles())
    for file_cnt, size in (
        folder.files_and_size() for folder in table.partitions().values()
    ):
        assert file_cnt <= 1 + size / 20_000
    table.compact(20_000)
    assert list_data_files(table.folder) == files


def test_mart_surrogate_keys_are_stable_across_reloads_and_failed_fact_write(
    spark, warehouse, monkeypatch
):
    def make_gold_df(*rows):
        return frame(
            spark,
            schemas.GOLD,
            [{"cust_key": key, "txn_desc": text} for key, text in rows],
        )

    def read_mart_keys():
        return mart.read().select("customer_no", "cust_key", "merchant_no", "merchant")

    mart = Mart(warehouse)
    reload_df = make_gold_df(("a", "zoo"), ("c", " "), (None, "Bar"))
    mart.load(make_gold_df(("c", "Zoo "), ("b", "inn")))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(mart.facts, "replace", stop)
        mart.load(reload_df)
    assert_rows_equal(read_mart_keys(), [(2, "c", 2, "ZOO"), (1, "b", 1, "INN")])
    mart.load(reload_df)
    assert_rows_equal(
        read_mart_keys(), [(3, "a", 2, "ZOO"), (2, "c", 0, None), (0, None, 3, "BAR")]
    )
    assert_rows_equal(mart.customers.table.rows(), [(1, "b"), (2, "c"), (3, "a")])
