"""Tests for ingesting extracts and delivered CSV files. All IDs, keys and malformed lines are synthetic."""

from __future__ import annotations

import csv
import itertools
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from cardtally import schemas
from cardtally.plans import ingest, ingest_sql, streams, workflow
from cardtally.sources import csv_files
from cardtally.sources.inputs import read_input
from cardtally.sources.tables import Warehouse
from tests.awkward_data import CSV_FILES, write_tables
from tests.support import assert_matches_sql, assert_rows_equal, collect_multiset, frame


def test_ingest_bronze_is_idempotent_and_row_counts_reconcile(
    spark, awkward_dir, warehouse
):
    first_run = collect_multiset(ingest.ingest_bronze(spark, awkward_dir, warehouse))
    assert (
        collect_multiset(ingest.ingest_bronze(spark, awkward_dir, warehouse))
        == first_run
    )
    reasons = collect_multiset(
        spark.table(f"{warehouse.namespace}.bronze_quarantine"), "reject_reason"
    )
    assert set(reasons) == {
        ("txn_id_too_long",),
        ("txn_desc_too_long",),
        ("cust_key_too_long",),
    }
    assert (
        first_run.total() + reasons.total()
        == read_input(spark, awkward_dir, "raw_txns").count()
    )


def test_rejects_extract_with_schema_mismatch(spark, tmp_path):
    frame(spark, schemas.RAW_TXN, [{}]).drop("cust_key").write.parquet(
        str(tmp_path / "raw_txns.parquet")
    )
    with pytest.raises(ValueError, match="was declared as"):
        ingest.ingest_bronze(spark, str(tmp_path))


def test_landed_files_match_source_after_reregistering_external_table(
    cluster_like, awkward_dir, warehouse
):
    landing = ingest.land_csv_files(cluster_like, awkward_dir)
    for _ in range(2):
        csv_files.register_external_csv_table(
            cluster_like, f"{warehouse.namespace}.delivered", landing.path
        )
    for file_id, lines in CSV_FILES.items():
        [file] = Path(urlparse(landing.path).path, f"file_id={file_id}").glob("part-*")
        assert file.read_text(encoding="utf-8") == "".join(
            f"{line}\n" for line in lines
        )


def test_rejected_lines_are_quarantined_with_file_and_reason(
    spark, awkward_dir, warehouse
):
    ingest.ingest_csv_files(spark, awkward_dir, warehouse)
    quarantine_df = spark.table(f"{warehouse.namespace}.delivered_bronze_quarantine")
    assert collect_multiset(quarantine_df, "file_id", "reject_reason") == {
        (10, "wrong_field_count"): 5,
        (10, "txn_desc_too_long"): 1,
    }
    assert {row.line_text for row in quarantine_df.collect()} <= set(CSV_FILES[10])


def test_parse_csv_line_matches_stdlib_on_short_well_formed_lines(spark):
    quoted, unquoted = '"(?:[^"]|"")*"', '[^",][^,]*'
    well_formed = re.compile(f"(?:(?:{quoted}|{unquoted}|),)*(?:{quoted}?|{unquoted}|)")
    candidates = (
        "".join(parts)
        for length in range(1, 8)
        for parts in itertools.product('a", ', repeat=length)
    )
    lines = [
        line for line in candidates if line.strip() and well_formed.fullmatch(line)
    ]

    df = frame(spark, "line string", [(line,) for line in lines])
    for line, (first, second, malformed) in df.select(
        "line", csv_files.parse_csv_line(col("line"), 2)
    ).collect():
        fields = [field or None for field in next(csv.reader([line]))]
        assert ([first, second], malformed is None) == (
            [*fields, None][:2],
            len(fields) == 2,
        ), line


CSV_ROW_PREFIX = "id,2020-08-20,2020-08-21,1.00,SHOP,"
EDGE_CASE_FILES = {
    1: [
        "header",
        f"{CSV_ROW_PREFIX}A",
        "\x1a",
        " \t",
        f'{CSV_ROW_PREFIX}""""',
        f'{CSV_ROW_PREFIX}"',
        "header",
    ],
    2: ["\x0c", f"{CSV_ROW_PREFIX}B", f"{CSV_ROW_PREFIX}C"],
    3: [" " * 99] * 300 + [f"{CSV_ROW_PREFIX}HEADER", "", f"{CSV_ROW_PREFIX}D", "\x00"],
}
# Maps each CSV ingestion job to its bronze and quarantine tables.
LOADERS = {
    ingest.ingest_csv_files: ("delivered_bronze_txns", "delivered_bronze_quarantine"),
    ingest.append_deliveries: ("appended_bronze_txns", "appended_bronze_quarantine"),
    streams.stream_csv_ingest: ("streamed_bronze_txns", "streamed_bronze_quarantine"),
    workflow.full_workflow: ("bronze_txns", "bronze_line_quarantine"),
}


@pytest.mark.parametrize("job", LOADERS)
def test_classifies_every_line_as_blank_header_accepted_or_rejected(
    cluster_like, tmp_path, job
):
    rows = [
        (file_id, line_no, line)
        for file_id, lines in EDGE_CASE_FILES.items()
        for line_no, line in enumerate(lines, 1)
    ]
    warehouse = Warehouse.scratch(cluster_like)
    tables = {"txn_csv_lines": rows, "work_calendar": [("2020-08-27", "N")]}
    job(cluster_like, write_tables(tmp_path, tables), warehouse)
    accepted_df, rejected_df = (
        cluster_like.table(f"{warehouse.namespace}.{table}") for table in LOADERS[job]
    )

    assert_rows_equal(
        accepted_df.select("cust_key"),
        [("A",), ('"',), (None,), ("B",), ("C",), ("D",)],
    )
    assert_rows_equal(
        rejected_df.select("file_id", "line_text"),
        [(1, "\x1a"), (1, "header"), (3, "\x00")],
    )
    blank_cnt = sum(not line.strip(" \t") for _, _, line in rows)
    assert blank_cnt + len(
        EDGE_CASE_FILES
    ) + accepted_df.count() + rejected_df.count() == len(rows)


def test_infers_column_types_for_unknown_schema(spark, tmp_path):
    (tmp_path / "new.csv").write_text('made,count,note\n2020-01-31,3," a ""b"""\n')
    df = csv_files.scan_csv_inferred(spark, str(tmp_path), field_cnt=3).records
    assert df.dtypes == [
        ("made", "date"),
        ("count", "decimal(38,0)"),
        ("note", "string"),
    ]
    assert_rows_equal(df, [("2020-01-31", "3", ' a "b"')])


def test_inspection_treats_all_files_as_one_source(spark, tmp_path, capsys):
    files = {
        1: [
            "",
            "id,made,posted,amount,text,",
            "1,2020-01-31,,1.005,é😀,-7",
            "2,2020-02-29,,n/a,2020-01-01,3",
        ],
        2: [
            "id,made,posted,amount,text,",
            "cut",
            "30,2020-03-01,,123456789012.5,12,0.5",
            "a,b,c,d,e,f,g",
        ],
        3: [" "],
    }
    rows = [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    expected = [
        (1, "id", "integer", 3, 2, 0, 0, 3, 2, 30.0),
        (2, "made", "date", 3, 2, 0, 3, 0, 10, None),
        (3, "posted", "string", 3, 2, 3, 0, 0, None, None),
        (4, "amount", "string", 3, 2, 0, 0, 2, 14, 123456789012.5),
        (5, "text", "string", 3, 2, 0, 1, 1, 10, 12.0),
        (6, None, "decimal", 3, 2, 0, 0, 3, 3, 3.0),
    ]
    assert_rows_equal(
        ingest.csv_inspection(spark, write_tables(tmp_path, {"txn_csv_lines": rows})),
        expected,
    )
    assert re.search(
        r"n/a.*1\.234567890125E11\|\n\| *1\.005", capsys.readouterr().out, re.DOTALL
    )


def test_inspection_lists_fields_for_empty_input(spark, empty_dir):
    expected = [
        (field_no, None, "string", 0, 0, 0, 0, 0, None, None)
        for field_no in range(1, 7)
    ]
    assert_rows_equal(ingest.csv_inspection(spark, empty_dir), expected)


def test_detects_duplicate_file_across_input_splits(cluster_like, tmp_path):
    body = [
        f"id{number},2020-01-01,2020-01-02,1.00,SHOP {number},KEY"
        for number in range(900)
    ]
    files = {
        1: ["a", *body],
        2: ["a longer header", "", *body[:300], " ", *body[300:]],
        3: ["a", *body[1:], body[0]],
    }
    rows = [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    frame(cluster_like, schemas.CSV_LINE, rows).write.parquet(
        str(tmp_path / "txn_csv_lines.parquet")
    )
    log_df = ingest.append_deliveries(cluster_like, str(tmp_path), runs=1)
    assert_rows_equal(
        log_df.select("file_id", "first_file_id", "appended_cnt"),
        [(1, 1, 900), (2, 1, 0), (3, 3, 900)],
    )


def test_retry_after_failed_log_write_does_not_duplicate_rows(
    spark, awkward_dir, warehouse, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    landing = ingest.land_csv_files(spark, awkward_dir)
    ingest.DeliveryLoader(warehouse, landing).run([-1, 7])
    ingest.DeliveryLoader(warehouse, landing).run([8])
    failing_loader = ingest.DeliveryLoader(warehouse, landing)
    monkeypatch.setattr(failing_loader.log, "append", raise_disk_full)
    with pytest.raises(OSError):
        failing_loader.run([9, 10])

    loader = ingest.DeliveryLoader(warehouse, landing)
    loader.run()
    loader.run()
    log_df = loader.log.rows().drop("fingerprint")
    assert_matches_sql(log_df, awkward_dir, ingest_sql.APPEND_DELIVERIES)
    for table, count_col in (
        (loader.bronze, "appended_cnt"),
        (loader.quarantine, "rejected_cnt"),
    ):
        assert collect_multiset(table.rows(), "file_id") == Counter(
            {(row.file_id,): row[count_col] for row in log_df.collect()}
        )
