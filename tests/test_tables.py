"""Tests for table storage, catalog registration and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from cardtally import scratch
from cardtally.parallel import run_concurrently
from cardtally.plans.layers import Layers
from cardtally.plans.profiling import table_detail
from cardtally.schemas import INT, STRING, record
from cardtally.sources import catalog, tables, upserts
from cardtally.sources.files import Folder
from cardtally.sources.tables import (
    AppendTable,
    CsvExport,
    PartitionedTable,
    SnapshotTable,
    Warehouse,
)
from cardtally.sources.upserts import UpsertTable
from tests.support import assert_rows_equal, frame

ITEM_SCHEMA = record(id=INT, label=STRING)


def make_failing_df(spark):
    """Return a DataFrame whose last partition raises an error, to simulate a partial write."""
    return spark.range(0, 8, 1, 4).selectExpr(
        "id", "IF(id < 7, 'new', raise_error('lost executor')) AS label"
    )


def test_snapshot_self_overwrite_does_not_affect_existing_readers(spark, warehouse):
    table = SnapshotTable(warehouse, "items", ITEM_SCHEMA)
    assert table.read_or_empty().isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()

    original_df = table.replace(frame(spark, ITEM_SCHEMA, [(1, "a")]))
    table.replace(table.read().withColumn("id", col("id") + 1))
    assert_rows_equal(original_df, [(1, "a")])
    assert_rows_equal(table.read(), [(2, "a")])
    assert_rows_equal(spark.newSession().table(table.name), [(2, "a")])


@pytest.mark.parametrize(
    "make", [SnapshotTable, lambda *args: PartitionedTable(*args, "label")]
)
def test_failed_write_preserves_existing_rows(spark, warehouse, make):
    table = make(warehouse, "items", ITEM_SCHEMA)
    table.replace(frame(spark, ITEM_SCHEMA, [(1, "old")]))
    with pytest.raises(SparkRuntimeException, match="lost executor"):
        table.replace(make_failing_df(spark))
    assert_rows_equal(table.read(), [(1, "old")])
    assert_rows_equal(spark.table(table.name), [(1, "old")])

    table.replace(frame(spark, ITEM_SCHEMA, [(2, "new")]))
    assert_rows_equal(table.read(), [(2, "new")])
    assert_rows_equal(spark.table(table.name), [(2, "new")])
    assert any("version=1" in folder.path for folder in table.superseded())


def test_table_discovers_existing_files_under_new_namespace(spark, warehouse):
    AppendTable(warehouse, "items", ITEM_SCHEMA).append(
        frame(spark, ITEM_SCHEMA, [(1, "a")]), 0
    )
    reopened = AppendTable(
        Warehouse(spark, warehouse.root.path, f"{warehouse.namespace}_again"),
        "items",
        ITEM_SCHEMA,
    )
    reopened.append(frame(spark, ITEM_SCHEMA, [(2, "b")]), 1)
    assert_rows_equal(spark.table(reopened.name), [(1, "a", 0), (2, "b", 1)])


def test_append_casts_to_table_schema_and_is_idempotent_per_batch(spark, warehouse):
    table = AppendTable(warehouse, "items", ITEM_SCHEMA)
    for batch_no in (0, 1, 1):
        table.append(
            frame(spark, "label int, id string", [(7, str(batch_no))]), batch_no
        )
    assert_rows_equal(table.rows(), [(0, "7"), (1, "7")])
    assert spark.table(table.name).count() == 2


def test_replace_does_not_drop_managed_table_with_same_name(spark, warehouse):
    frame(spark, ITEM_SCHEMA, [(1, "theirs")]).write.saveAsTable(
        f"{warehouse.namespace}.items"
    )
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.replace_table("items", frame(spark, ITEM_SCHEMA, [(2, "ours")]))
    assert_rows_equal(spark.table(f"{warehouse.namespace}.items"), [(1, "theirs")])


def test_csv_export_round_trip_is_lossless(spark, warehouse):
    # Synthetic strings that a misconfigured CSV dialect would corrupt.
    labels = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b',
        "a,b",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
    ]
    labels += ["\r", "#", "\t", "\0", "\ufeff", "🛒"]
    rows = [*enumerate(labels), (None, None), (None, "label"), (None, "null")]
    assert_rows_equal(
        CsvExport(warehouse, "items", ITEM_SCHEMA).replace(
            frame(spark, ITEM_SCHEMA, rows)
        ),
        rows,
    )


def test_small_upserts_rewrite_base_only_at_compaction_threshold(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(upserts, "REWRITE_AT_BATCHES", 2)
    table = UpsertTable(
        warehouse,
        "items",
        ITEM_SCHEMA,
        ["id"],
        precedence="label",
        visible="label <> 'z'",
    )
    table.load(spark.range(50_000).selectExpr("id", "'m' AS label"))
    steps = [
        (
            [(1, "x"), (2, "a"), (-1, "new")],
            [(-1, "new"), (0, "m"), (1, "x"), (2, "m")],
            "version=1",
        ),
        (
            [(1, "w"), (2, None), (0, "z")],
            [(-1, "new"), (1, "x"), (2, "m")],
            "version=1",
        ),
        ([(2, "n")], [(-1, "new"), (1, "x"), (2, "n")], "version=2"),
        ([(0, "y"), (1, "y")], [(-1, "new"), (1, "y"), (2, "n")], "version=2"),
    ]
    for batch, expected, base_version in steps:
        table.upsert(frame(spark, ITEM_SCHEMA, batch))
        assert table.base.current().name == base_version
        assert_rows_equal(table.read().filter("id < 3"), expected)
        assert_rows_equal(spark.table(table.name).filter("id < 3"), expected)


@pytest.mark.parametrize(
    ("step", "expected"),
    [((Folder, "mark"), [(1, "b"), (2, "b")]), ((catalog, "point_table"), [(1, "a")])],
)
def test_interrupted_load_leaves_either_old_or_new_rows(
    spark, warehouse, monkeypatch, step, expected
):
    def raise_os_error(*_):
        raise OSError("stopped")

    table = UpsertTable(warehouse, "items", ITEM_SCHEMA, ["id"], precedence="label")
    table.load(frame(spark, ITEM_SCHEMA, [(1, "a"), (2, "a")]))
    table.upsert(frame(spark, ITEM_SCHEMA, [(1, "b"), (2, "b")]))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(*step, raise_os_error)
        table.load(frame(spark, ITEM_SCHEMA, [(1, "a")]))
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(spark.table(table.name), [(1, "b"), (2, "b")])
    table.upsert(frame(spark, ITEM_SCHEMA, [(3, "c")]))
    assert_rows_equal(spark.table(table.name), [*expected, (3, "c")])


def test_append_caps_partition_count_without_listing_table_directory(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BATCH_FOLDERS", 4)
    table = AppendTable(warehouse, "items", ITEM_SCHEMA)
    listed_folders = []
    original_names = Folder.names
    table.append(frame(spark, ITEM_SCHEMA, [(0, "a")]), 0)
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_folders.append(folder) or original_names(folder),
    )
    for batch_no in [*range(1, 13), 12]:
        table.append(
            frame(spark, ITEM_SCHEMA, [(batch_no, "a")] * (batch_no % 3 != 1)), batch_no
        )
        assert len(table.partitions()) <= 4
    expected = [(batch_no, "a") for batch_no in range(13) if batch_no % 3 != 1]
    assert_rows_equal(AppendTable(warehouse, "items", ITEM_SCHEMA).rows(), expected)
    assert_rows_equal(spark.table(table.name).drop("batch_no"), expected)
    assert table.next_batch_no() == 13 and table.folder not in listed_folders


def test_partitioned_table_stays_in_catalog_during_replace(
    spark, warehouse, monkeypatch
):
    table = PartitionedTable(warehouse, "items", ITEM_SCHEMA, "label")
    table.replace(frame(spark, ITEM_SCHEMA, [(1, "a"), (2, "b")]))
    original_df = table.read()
    monkeypatch.delattr(catalog, "declare_external_table")
    table.replace(frame(spark, ITEM_SCHEMA, [(3, "b"), (4, "c")]))
    assert_rows_equal(spark.table(table.name), [(3, "b"), (4, "c")])
    assert_rows_equal(original_df, [(1, "a"), (2, "b")])


def test_vacuum_removes_only_versions_written_by_current_run(spark, warehouse):
    warehouse.replace_table("items", frame(spark, ITEM_SCHEMA, [(1, "a")]))
    table = SnapshotTable(
        Warehouse(spark, warehouse.root.path, warehouse.namespace), "items", ITEM_SCHEMA
    )
    for item_id in (2, 3):
        table.replace(frame(spark, ITEM_SCHEMA, [(item_id, "a")]))
    assert [folder.name for folder in table.vacuum()] == ["version=1"]
    assert sorted(table.folder.partitions("version")) == ["1", "3"]


def test_releasing_scratch_deletes_only_data_created_in_scope(spark):
    retained_df = scratch.materialize(spark.range(3))
    shared_folder = scratch.get_shared_folder(spark)
    names_before = set(shared_folder.names())
    with scratch.releasing_scratch():
        dfs = run_concurrently(
            spark,
            lambda: scratch.checkpoint(retained_df),
            lambda: scratch.materialize(retained_df),
        )
        assert len(set(shared_folder.names()) - names_before) == len(dfs)
    assert set(shared_folder.names()) <= names_before and retained_df.count() == 3


def test_table_detail_reports_monthly_partition_stats(spark, awkward_dir, warehouse):
    dates_by_month = {}
    for row in Layers(spark, awkward_dir).bronze().collect():
        dates_by_month.setdefault(
            row.txn_date.isoformat()[:7] if row.txn_date else "unknown", []
        ).append(row.txn_date)
    stats_by_month = {
        row.txn_month: row
        for row in table_detail(spark, awkward_dir, warehouse).collect()
    }
    partitions = (warehouse.root / "bronze_txns" / "version=1").partitions("txn_month")

    assert stats_by_month.keys() == dates_by_month.keys() == partitions.keys()
    for month, dates in dates_by_month.items():
        row, non_null_dates = stats_by_month[month], [date for date in dates if date]
        assert row.row_cnt == len(dates)
        assert (row.first_date, row.last_date) == (
            min(non_null_dates, default=None),
            max(non_null_dates, default=None),
        )
        assert (row.file_cnt, row.size_bytes) == (
            len(partitions[month].names()),
            partitions[month].size(),
        )


def test_scratch_data_is_written_to_configured_directory(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in unquote(path)
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in Warehouse.scratch(spark).root.path


def test_cluster_session_requires_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.cardtally.unset")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.get_shared_folder(spark)


def test_local_session_defaults_to_temporary_checkpoint_directory(spark, monkeypatch):
    checkpoint_dirs = []
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.cardtally.unset")
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(
        spark.sparkContext,
        "getCheckpointDir",
        lambda: next(iter(checkpoint_dirs), None),
    )
    assert scratch.get_shared_folder(spark) == scratch.get_shared_folder(spark)
    assert len(checkpoint_dirs) == 1 and Path(checkpoint_dirs[0]).is_dir()
