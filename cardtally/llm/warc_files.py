"""Read and write WARC files."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, substr

from cardtally.llm.warc_records import BLANK_LINE

GZIP_MAGIC = b"\x1f\x8b"
BATCH_BYTES = 8 << 20


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 20_000
) -> None:
    """Write the ``record`` column to a new directory of WARC files, each compressed as a single gzip stream."""
    # The text writer passes bytes through unchanged and appends each record's final line feed.
    lines = records.select(
        substr("record", lit(1), length("record") - 1).cast("string")
    )
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="gzip", lineSep="\n"
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as rows of ``file``, ``record_no`` (zero-based per file) and full ``record``.

    Each task holds one raw file in memory and decompresses it record by record. Raises on a truncated or
    malformed record.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                stream = (
                    gzip.GzipFile(fileobj=stream)
                    if stream.peek(2).startswith(GZIP_MAGIC)
                    else stream
                )
                for record_no, record in enumerate(_iter_records(stream, file_path)):
                    rows.append(
                        {"file": file_path, "record_no": record_no, "record": record}
                    )
                    buffered_bytes += len(record)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, "file string, record_no long, record binary")


def _iter_records(stream: BinaryIO, file_path: str) -> Iterator[bytes]:
    while first_line := stream.readline():
        lines, content_length = [first_line], None
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
            field, _, value = lines[-1].partition(b":")
            if field.lower() == b"content-length" and value.strip().isdigit():
                content_length = int(value)
        body = stream.read((content_length or 0) + len(BLANK_LINE))
        if (
            not first_line.startswith(b"WARC/")
            or content_length is None
            or body[content_length:] != BLANK_LINE
        ):
            raise ValueError(
                f"{file_path} holds a cut or malformed WARC record that begins {first_line[:40]!r}"
            )
        yield b"".join([*lines, body])
