"""Round-trip tests for WARC records in the archive and in WARC files."""

from __future__ import annotations

import gzip
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, lit, when

from cardtally.llm import jobs, jobs_sql
from cardtally.llm.warc_archive import WarcArchive
from cardtally.llm.warc_files import read_warc_files, write_warc_files
from cardtally.llm.warc_records import (
    build_response_records,
    split_records,
    warc_field,
    serialise_record,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, collect_multiset, frame

PAGES = [
    (1, "https://a.example/", "x" * 99),
    (2, "https://a.example/", "x" * 99),
    (4, "https://a.example/é", "é" * 50),
    (3, "https://b.example/\r\nWARC-Type: forged", "é" * 50),
    (None, None, "é" * 50),
    (5, None, None),
    (6, "", ""),
    (7, "https://c.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"),
    (8, "https://c.example/long", generate_text(1, 100_000)),
    (8, "https://c.example/long", generate_text(1, 100_000)),
    *(
        (page_id, f"https://hot.example/{page_id}", generate_text(2, 50))
        for page_id in range(100, 700)
    ),
]


@pytest.fixture(scope="module")
def records(cluster_like):
    pages = frame(
        cluster_like, "page_id long, url string, html string", PAGES
    ).repartition(3)
    return with_conflicting_columns(
        build_response_records(with_conflicting_columns(pages))
    )


@pytest.fixture(scope="module")
def archive(cluster_like, records, tmp_path_factory):
    warc_archive = WarcArchive(
        cluster_like, str(tmp_path_factory.mktemp("the crawl's archive"))
    )
    warc_archive.write(records)
    return warc_archive


def test_archive_round_trips_records_and_deduplicates_payloads(spark, records, archive):
    expected_df = records.select(
        "record_id", serialise_record(col("header"), col("payload"))
    )
    assert collect_multiset(
        WarcArchive(spark, archive.path).original_records()
    ) == collect_multiset(expected_df)
    stored_payloads = pq.read_table(f"{archive.path}/payloads")["payload"].to_pylist()
    assert sorted(stored_payloads) == sorted(
        {(html or "").encode() for _, _, html in PAGES}
    )
    lane_counts = Counter(pq.read_table(f"{archive.path}/headers")["lane"].to_pylist())
    assert len(lane_counts) == 5 and max(lane_counts.values()) < 200


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(archive):
    fields = (
        warc_field(col("header"), name)
        for name in ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To")
    )
    rows = (
        archive.deduplicated_records()
        .select("record_id", "refers_to", *fields)
        .collect()
    )
    revisits = {4: 3, None: 3} | dict.fromkeys(range(101, 700), 100)
    response_uris = {row[0]: row[3] for row in rows if row[2] == "response"}
    assert Counter(row[:2] for row in rows) == Counter(
        (page_id, revisits.get(page_id)) for page_id, _, _ in PAGES
    )
    assert all(
        (row[2] == "revisit") == (row[0] in revisits)
        and row[4] == response_uris.get(row[1])
        for row in rows
    )


def test_exported_files_round_trip_headers_and_payloads(
    cluster_like, archive, tmp_path
):
    exported_df = archive.deduplicated_records()
    write_warc_files(exported_df, str(tmp_path / "files"), records_per_file=100)
    actual_df = split_records(read_warc_files(cluster_like, str(tmp_path / "files")))
    expected_df = exported_df.select(
        "header", when(isnull("refers_to"), col("payload")).otherwise(lit(b""))
    )
    assert collect_multiset(actual_df, "header", "payload") == collect_multiset(
        expected_df
    )


def test_preserves_exact_headers_of_third_party_records(spark, tmp_path):
    # Synthetic records with unusual header formatting and non-UTF-8 bytes, each in a separate gzip member.
    raw_records = [
        b"WARC/1.0\r\nwarc-type:  resource\r\nX-Note: \xff\r\ncontent-length: 6\r\n\r\n\xfe\r\n\r\n\0\r\n\r\n",
        b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: 13\r\n\r\nHTTP \xe9\r\n\r\n\x80ab\r\n\r\n",
        b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, raw_records)))
    parsed_df = split_records(read_warc_files(spark, str(tmp_path / "crawl.warc.gz")))
    assert [row.payload for row in parsed_df.collect()] == [
        b"\xfe\r\n\r\n\0",
        b"\x80ab",
        b"",
    ]
    warc_archive = WarcArchive(spark, str(tmp_path / "archive"))
    warc_archive.write(parsed_df.withColumnRenamed("record_no", "record_id"))
    assert collect_multiset(warc_archive.original_records()) == Counter(
        enumerate(raw_records)
    )

    (tmp_path / "cut.warc").write_bytes(raw_records[0][:-6])
    with pytest.raises(PySparkException, match="cut or malformed"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_detects_corrupted_payload(spark, tmp_path):
    warc_archive = WarcArchive(spark, str(tmp_path))
    warc_archive.write(
        build_response_records(
            frame(spark, "page_id long, url string, html string", PAGES[:1])
        )
    )
    (file,) = (tmp_path / "payloads").glob("*.parquet")
    pq.write_table(
        pq.read_table(file).set_column(1, "payload", pa.array([b"altered"])), file
    )
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(PySparkException, match="missing or altered payload"):
        warc_archive.original_records().collect()


def test_archive_allows_empty_input_but_rejects_overwrite_and_read_before_write(
    spark, tmp_path
):
    warc_archive = WarcArchive(spark, str(tmp_path))
    empty_df = frame(spark, "record_id long, header binary, payload binary", [])
    with pytest.raises(FileNotFoundError):
        warc_archive.original_records()
    warc_archive.write(empty_df)
    assert warc_archive.deduplicated_records().collect() == []
    with pytest.raises(FileExistsError):
        warc_archive.write(empty_df)


def test_archived_pages_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.archived_pages(spark, data_dir), data_dir, jobs_sql.ARCHIVED_PAGES
    )
