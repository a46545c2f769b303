"""Delivered CSV files: their records as bronze rows, their field types, and which were sent before."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_and,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    mode,
    posexplode,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
    xxhash64,
)

from cardtally import schemas
from cardtally.functions.csv_lines import MALFORMED_LINE, is_blank, parse_csv_line
from cardtally.functions.dates import parse_iso_date
from cardtally.functions.evaluation import evaluate_once
from cardtally.functions.money import INTEGER_PATTERN, DECIMAL_PATTERN, parse_amount
from cardtally.operators.bronze import cast_to_bronze, width_violation
from cardtally.operators.ordering import number_rows_in_stored_order
from cardtally.scratch import checkpoint

FIELD_CNT = len(schemas.RAW_TXN)
FINGERPRINT_WORDS = 4

# The type in which each inferred kind of field is shown.
INFERRED_TYPES = {
    "date": "date",
    "integer": "decimal(38,0)",
    "decimal": "double",
    "string": "string",
}


class ScannedCsv(NamedTuple):
    """A profile with one row for each of the ``fields``, and the ``records`` under the inferred names and types."""

    fields: DataFrame
    records: DataFrame


def validate_records(lines: DataFrame) -> DataFrame:
    """Bronze rows with their file_id, from delivered lines whose fields bind by position to ``RAW_TXN``.

    A line that cannot be accepted also has a ``reject_reason``, its ``line_text`` and its ``file_path``.
    """
    named = {
        name: col(f"fields.c{position}")
        for position, name in enumerate(schemas.RAW_TXN.names)
    }
    reason = when(_is_well_formed(), width_violation()).otherwise("wrong_field_count")
    checked = (
        _with_fields(lines, FIELD_CNT)
        .withColumns(named)
        .withColumn("reject_reason", reason)
    )
    evidence = {
        name: when(isnotnull("reject_reason"), col(name))
        for name in ("file_path", "line_text")
    }
    return cast_to_bronze(
        checked.withColumns(evidence | {"txn_amt": parse_amount(col("txn_amt"))})
    ).drop("fields")


def _with_fields(lines: DataFrame, field_cnt: int) -> DataFrame:
    return lines.withColumn(
        "fields", evaluate_once(parse_csv_line(col("line_text"), field_cnt))
    )


def _is_well_formed() -> Column:
    return isnull(f"fields.{MALFORMED_LINE}")


def _explode_fields(
    lines: DataFrame, key: str, field_cnt: int = FIELD_CNT
) -> DataFrame:
    values = posexplode(
        array(*(f"fields.c{position}" for position in range(field_cnt)))
    ).alias("place", "value")
    fields = _with_fields(lines, field_cnt).select(
        key, _is_well_formed().alias("is_complete"), values
    )
    return fields.withColumn("field_no", col("place") + 1)


def _narrowest_type() -> Column:
    value = col("value")
    return (
        when(
            bool_and(when(value.isNotNull(), parse_iso_date("value").isNotNull())),
            "date",
        )
        .when(bool_and(value.rlike(INTEGER_PATTERN)), "integer")
        .when(bool_and(value.rlike(DECIMAL_PATTERN)), "decimal")
        .otherwise("string")
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Per file and field, the header's name for it, the narrowest type that fits and the nulls."""
    filled = lines.filter(~is_blank(col("line_text")))
    headers = filled.groupBy("file_id").agg(
        F.min(struct("line_no", "line_text")).alias("first")
    )
    headers = headers.select("file_id", "first.*")
    records = _explode_fields(
        filled.join(headers, ["file_id", "line_no"], "left_anti"), "file_id"
    )
    profile = records.filter("is_complete").groupBy("file_id", "field_no")
    profile = profile.agg(
        _narrowest_type().alias("inferred_type"),
        count("*").alias("record_cnt"),
        count_if(isnull("value")).alias("null_cnt"),
    )
    names = _explode_fields(headers, "file_id").select(
        "file_id", "field_no", col("value").alias("header_name")
    )
    defaults = {"inferred_type": "string", "record_cnt": 0, "null_cnt": 0}
    return names.join(profile, ["file_id", "field_no"], "left").fillna(defaults)


def infer_csv_schema(lines: DataFrame, field_cnt: int) -> ScannedCsv:
    """Profile non-blank lines, some of which are marked ``is_header``, as one source of ``field_cnt`` fields."""
    value = col("value")
    is_record = ~col("is_header") & col("is_complete")
    number = when(value.rlike(DECIMAL_PATTERN), value.cast("double"))
    every_field = lines.sparkSession.range(
        1, field_cnt + 1, numPartitions=1
    ).selectExpr("int(id) AS field_no")
    cells = _explode_fields(lines, "is_header", field_cnt).unionByName(
        every_field, allowMissingColumns=True
    )
    cells = cells.withColumns(
        {"name": when(col("is_header"), value), "value": when(is_record, value)}
    )
    fields = checkpoint(
        cells.groupBy("field_no").agg(
            mode("name", deterministic=True).alias("header_name"),
            _narrowest_type().alias("inferred_type"),
            count_if(is_record).alias("record_cnt"),
            count_if(~col("is_header") & ~col("is_complete")).alias("malformed_cnt"),
            count_if(is_record & value.isNull()).alias("null_cnt"),
            count(parse_iso_date("value")).alias("date_cnt"),
            count(number).alias("number_cnt"),
            F.max(length(value)).alias("max_length"),
            F.max(number).alias("largest_number"),
        )
    )
    columns = [
        col(f"fields.c{place}")
        .try_cast(INFERRED_TYPES[field.inferred_type])
        .alias(field.header_name or f"c{place}")
        for place, field in enumerate(sorted(fields.collect()))
    ]
    records = _with_fields(lines.filter("NOT is_header"), field_cnt).filter(
        _is_well_formed()
    )
    return ScannedCsv(fields, records.select(columns))


def compute_file_fingerprints(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file_id of ``files``, a 256-bit ``fingerprint`` of its non-blank lines after the header, in order.

    Each line is hashed with its position and the hashes are combined in any order, so a file of any
    size is shared among tasks. A file without such lines has the empty fingerprint.
    """
    digest = unhex(sha2("line_text", 256)).alias("digest")
    file_split = struct(substring_index("file_path", "/", -1), "split_start").alias(
        "file_split"
    )
    digests = lines.filter(~is_blank(col("line_text"))).select(
        "file_id", file_split, digest
    )
    body = number_rows_in_stored_order(
        digests, col("file_split"), "place", keys=["file_id"]
    ).filter(col("place") > 1)
    words = [
        F.hex(bit_xor(xxhash64(lit(word), "place", "digest")))
        for word in range(FINGERPRINT_WORDS)
    ]
    fingerprints = body.groupBy("file_id").agg(
        concat_ws("-", *words).alias("fingerprint")
    )
    return files.join(fingerprints, "file_id", "left").fillna({"fingerprint": ""})


def flag_duplicate_files(arrived: DataFrame, seen: DataFrame) -> DataFrame:
    """Add ``first_file_id`` and ``load_status`` to newly arrived files, given those ``seen`` earlier."""
    earlier = seen.select("fingerprint", "file_id", lit(False).alias("is_new"))
    files = earlier.unionByName(
        arrived.select("fingerprint", "file_id", lit(True).alias("is_new"))
    )
    firsts = files.groupBy("fingerprint").agg(
        F.min(struct("is_new", "file_id"))["file_id"].alias("first_file_id")
    )
    status = when(col("file_id") == col("first_file_id"), "loaded").otherwise("resent")
    return arrived.join(firsts, "fingerprint").withColumn("load_status", status)
