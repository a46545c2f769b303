"""CSV I/O for delivered transaction files, manually maintained lookup files and lossless exports.

A landing folder has one ``file_id=<number>`` subfolder per delivered file. Delivered records never
span lines, so Spark can split a large file across tasks. The files are read as plain text, and all readers
share the same blank-line, header and field handling, because Spark's built-in CSV reader would silently
drop some lines.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardtally import schemas
from cardtally.functions.csv_lines import (
    CSV_DIALECT_OPTIONS,
    PERMISSIVE_OPTIONS,
    is_blank,
    parse_csv_line,
)
from cardtally.operators.deliveries import ScannedCsv, infer_csv_schema
from cardtally.operators.shaping import create_empty_df
from cardtally.schemas import LONG, STRING, record
from cardtally.sources.catalog import declare_external_table
from cardtally.sources.files import Folder

FILE_ID = "file_id"

LINE = record(line_text=STRING)
LANDED_LINE = record(LINE, file_id=LONG)

# Maximum number of files for which header positions (three numbers per file) are broadcast.
MAX_BROADCAST_FILES = 1_000_000

# Nulls are written as empty fields and empty strings as "". The reader can only distinguish them if
# its nullValue is a sentinel that never occurs in the data.
LOSSLESS_WRITE_OPTIONS = {
    **CSV_DIALECT_OPTIONS,
    "header": "true",
    "maxRecordsPerFile": "0",
}
LOSSLESS_READ_OPTIONS = {
    **CSV_DIALECT_OPTIONS,
    "header": "true",
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": f"null-{uuid.uuid4()}",
}


def scan_csv_inferred(
    spark: SparkSession, path: str, field_cnt: int = len(schemas.RAW_TXN)
) -> ScannedCsv:
    """Read all files under ``path`` as one source, naming columns from a header and inferring types from all values."""
    lines_df = spark.read.schema(LINE).text(path, recursiveFileLookup=True)
    return infer_csv_schema(mark_headers(with_file_metadata(lines_df)), field_cnt)


def scan_csv_raw(
    spark: SparkSession, path: str, field_cnt: int = len(schemas.RAW_TXN)
) -> DataFrame:
    """Read the first ``field_cnt`` fields of each non-blank line, including headers, as string columns c0, c1, ..."""
    lines_df = spark.read.text(path).filter(~is_blank(col("value")))
    partition_cols = [name for name in lines_df.columns if name != "value"]
    return lines_df.withColumn(
        "fields", parse_csv_line(col("value"), field_cnt)
    ).select(*partition_cols, *(f"fields.c{position}" for position in range(field_cnt)))


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add ``file_path`` and ``split_start`` columns. Lines within a split are contiguous and in file order."""
    metadata_cols = {
        "file_path": col("_metadata.file_path"),
        "split_start": col("_metadata.file_block_start"),
    }
    return df.withColumns(metadata_cols)


def mark_headers(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines from ``with_file_metadata`` output and flag each file's first remaining line as ``is_header``.

    A first pass locates the headers without parsing. If Spark splits the files differently on the
    second pass, the job fails rather than misclassifying a record as a header.
    """
    row_id = col("_place")
    non_blank_df = lines_df.filter(~is_blank(col("line_text"))).withColumns(
        {
            "_split": xxhash64("file_path", "split_start"),
            "_place": monotonically_increasing_id(),
        }
    )
    splits_df = non_blank_df.groupBy("file_path", "split_start", "_split").agg(
        F.min(row_id).alias("a"), F.max(row_id).alias("z")
    )
    first_splits_df = splits_df.groupBy("file_path").agg(
        min_by(struct("_split", "a", "z"), "split_start").alias("first")
    )
    first_splits_df = first_splits_df.select("first.*").toDF(
        "_split", "_first", "_last"
    )
    can_broadcast = len(lines_df.inputFiles()) <= MAX_BROADCAST_FILES
    joined_df = non_blank_df.join(
        broadcast(first_splits_df) if can_broadcast else first_splits_df,
        "_split",
        "left",
    )
    split_error = raise_error(
        "the files were split differently between two passes; run the job again"
    )
    is_header = when(
        ~row_id.between(col("_first"), col("_last")), split_error
    ).otherwise(expr("_place <=> _first"))
    return joined_df.select(*lines_df.columns, is_header.alias("is_header"))


def drop_headers_and_blanks(lines_df: DataFrame) -> DataFrame:
    """Drop headers and blank lines from ``with_file_metadata`` output."""
    return (
        mark_headers(lines_df).filter("NOT is_header").drop("is_header", "split_start")
    )


def register_external_csv_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Drop and recreate an external text table over CSV files, and return its lines without headers or blanks.

    ``path`` is either a landing folder or a plain file or folder; in the latter case, file_id is null.
    """
    folder = Folder(spark, path).qualified()
    if not folder.partitions(FILE_ID):
        declare_external_table(spark, name, folder.path, LINE, "text")
        return drop_headers_and_blanks(
            with_file_metadata(spark.table(name))
        ).withColumn(FILE_ID, lit(None).cast(LONG))
    declare_external_table(
        spark, name, folder.path, LANDED_LINE, "text", partition_by=FILE_ID
    )
    spark.catalog.recoverPartitions(name)
    return drop_headers_and_blanks(with_file_metadata(spark.table(name)))


def land_lines(lines_df: DataFrame, landing: Folder) -> Folder:
    """Write (file_id, line_no, line_text) rows verbatim to text files in a new landing folder.

    Each file is written sequentially by a single task; the preceding sort spills to disk as needed.
    """
    sorted_df = (
        lines_df.repartition(FILE_ID)
        .sortWithinPartitions(FILE_ID, "line_no")
        .select(FILE_ID, "line_text")
    )
    sorted_df.write.option("maxRecordsPerFile", 0).partitionBy(FILE_ID).text(
        landing.path
    )
    return landing


def list_landed_file_ids(landing: Folder) -> list[int]:
    """Return the file IDs in a landing folder, in delivery order."""
    return sorted(int(file_id) for file_id in landing.partitions(FILE_ID))


def split_into_deliveries(file_ids: list[int], max_deliveries: int) -> list[list[int]]:
    """Split ``file_ids`` into at most ``max_deliveries`` consecutive chunks."""
    chunk_size = max(math.ceil(len(file_ids) / max_deliveries), 1)
    return [
        file_ids[start : start + chunk_size]
        for start in range(0, len(file_ids), chunk_size)
    ]


def read_landed_lines(landing: Folder, file_ids: Sequence[int]) -> DataFrame:
    """Read all lines of the given landed files, including the ``with_file_metadata`` columns."""
    if not file_ids:
        return create_empty_df(
            landing.spark, record(LANDED_LINE, file_path=STRING, split_start=LONG)
        )
    paths = [(landing / f"{FILE_ID}={file_id}").path for file_id in file_ids]
    return with_file_metadata(
        landing.spark.read.schema(LANDED_LINE)
        .option("basePath", landing.path)
        .text(paths)
    )


def write_lookup_file(df: DataFrame, folder: Folder) -> Folder:
    """Write a small lookup table, such as the rules or a calendar, as a single CSV file with a header."""
    df.repartition(1).write.options(**LOSSLESS_WRITE_OPTIONS).csv(folder.path)
    return folder


def read_lookup_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file with a header, mapping columns to ``schema`` by position and failing on malformed lines."""
    return (
        spark.read.schema(schema)
        .options(**LOSSLESS_READ_OPTIONS)
        .csv(path, multiLine=False)
    )


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file of cleaning rules, preserving malformed lines verbatim in ``malformed_line``."""
    reader = spark.read.schema(record(schemas.RAW_RULE, malformed_line=STRING))
    return reader.options(**{**LOSSLESS_READ_OPTIONS, **PERMISSIVE_OPTIONS}).csv(path)
