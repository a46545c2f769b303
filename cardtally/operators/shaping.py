"""Helpers for creating, filtering and combining DataFrames and conforming them to a schema."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class ValidationResult(NamedTuple):
    """The rows that passed validation, and the rejected rows with their ``reject_reason``."""

    accepted: DataFrame
    rejected: DataFrame


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    rename: Mapping[str, str] | None = None,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, after applying ``rename`` and adding ``constants``."""
    source_columns = {new: col(old) for old, new in (rename or {}).items()}
    source_columns |= {name: lit(value) for name, value in (constants or {}).items()}
    if not source_columns and df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(
        [
            source_columns.get(field.name, col(field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def filter_period(
    df: DataFrame, column: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Return the rows where ``column`` is between ``start`` and ``end``, inclusive."""
    return df.where(col(column).between(start, end))


def split_by_reject_reason(df: DataFrame, reject_reason: Column) -> ValidationResult:
    """Split rows into accepted and rejected by ``reject_reason``, which is null for valid rows."""
    rejected = df.where(reject_reason.isNotNull()).withColumn(
        "reject_reason", reject_reason
    )
    return ValidationResult(df.where(reject_reason.isNull()), rejected)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a predicate that can be pushed down to file scans."""
    return df.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType
) -> DataFrame:
    """Create a local relation from a few driver-side rows. Its size is known and reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins and unions with it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
