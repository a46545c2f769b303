"""The bronze layer: raw transactions with parsed dates, validated against column width limits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, length, struct, when

from cardtally.functions.dates import parse_iso_date
from cardtally.functions.text import trim_trailing
from cardtally.operators.shaping import split_by_reject_reason
from cardtally.schemas import COLUMN_WIDTHS

DATE_COLUMNS = ("txn_date", "post_date")


def parse_dates(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Parse yyyy-MM-dd strings as dates. Any other value becomes null."""
    return df.withColumns({name: parse_iso_date(name) for name in columns})


def width_violation() -> Column:
    """Return the reject reason for a raw row with a value that exceeds its column width, or null if all fit."""
    string_cols = {
        "txn_id": col("txn_id"),
        "txn_desc": trim_trailing("txn_desc"),
        "cust_key": col("cust_key"),
    }
    return coalesce(
        *(
            when(length(column) > COLUMN_WIDTHS[name], f"{name}_too_long")
            for name, column in string_cols.items()
        )
    )


def cast_to_bronze(raw: DataFrame) -> DataFrame:
    """Convert raw rows to bronze by parsing dates and trimming trailing spaces from descriptions."""
    return parse_dates(raw).withColumn("txn_desc", trim_trailing("txn_desc"))


@dataclass(frozen=True)
class RawValidationResult:
    """Accepted and rejected rows, plus the raw input and reject reason expression. Unpacks as ``(accepted, rejected)``."""

    accepted: DataFrame
    rejected: DataFrame
    raw: DataFrame
    reject_reason: Column

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.accepted, self.rejected))

    def undivided(self) -> DataFrame:
        """Cast all rows to bronze in one scan. Rejected rows carry their raw values and reason in a ``rejected`` struct."""
        rejected_record = struct(
            *self.raw.columns, self.reject_reason.alias("reject_reason")
        )
        return cast_to_bronze(
            self.raw.withColumn(
                "rejected", when(self.reject_reason.isNotNull(), rejected_record)
            )
        )


def validate_raw(raw: DataFrame, *source_reasons: Column) -> RawValidationResult:
    """Validate raw rows and cast the accepted ones to bronze.

    Rejected rows keep their raw values, and extra columns pass through. ``source_reasons`` are source-specific
    reject reasons that take precedence over the column width checks.
    """
    reject_reason = coalesce(*source_reasons, width_violation())
    accepted, rejected = split_by_reject_reason(raw, reject_reason)
    return RawValidationResult(cast_to_bronze(accepted), rejected, raw, reject_reason)


def distinct_descriptions(bronze: DataFrame) -> DataFrame:
    """Return the distinct non-null ``txn_desc`` values with their ``txn_cnt``, so each is processed only once."""
    return (
        bronze.filter(col("txn_desc").isNotNull())
        .groupBy("txn_desc")
        .agg(count("*").alias("txn_cnt"))
    )
