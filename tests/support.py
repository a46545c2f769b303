"""Helpers for building small DataFrames and for comparing results with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardtally.operators.shaping import create_local_df

day = dt.date.fromisoformat
moment = dt.datetime.fromisoformat

_PARSERS_BY_TYPE = {DateType: day, TimestampNTZType: moment, DecimalType: Decimal}


def coerce_rows(
    schema: StructType, rows: Iterable[Sequence[object] | dict]
) -> list[tuple]:
    """Convert tuples or partial dicts to tuples matching ``schema``, parsing date, timestamp and decimal strings."""

    def coerce_value(value: object, data_type: DataType) -> object:
        return (
            _PARSERS_BY_TYPE.get(type(data_type), str)(value)
            if isinstance(value, str)
            else value
        )

    ordered = (
        [row.get(name) for name in schema.names] if isinstance(row, dict) else row
        for row in rows
    )
    return [
        tuple(
            coerce_value(value, field.dataType)
            for value, field in zip(row, schema, strict=True)
        )
        for row in ordered
    ]


def frame(
    spark: SparkSession,
    schema: StructType | str,
    rows: Iterable[Sequence[object] | dict],
) -> DataFrame:
    """Create a DataFrame from ``rows``, converting them with ``coerce_rows``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_df(spark, coerce_rows(schema, rows), schema)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect ``df``, or only the given columns, into a multiset of rows for order-independent comparison."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence[object] | dict]
) -> None:
    """Assert that ``df`` contains exactly the ``expected`` rows, in any order, after coercing them to its schema."""
    assert collect_multiset(df) == Counter(coerce_rows(df.schema, expected))


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the query's column names, types and rows, with a small tolerance for floats."""
    actual, expected = df.toArrow(), run_sql(data_dir, sql)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )

    float_cols = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in expected.column_names if name not in float_cols]
    df_rows, sql_rows = (
        Counter(zip(*table.select(exact_cols).to_pydict().values(), strict=True))
        for table in (actual, expected)
    )
    assert not (
        df_rows - sql_rows or sql_rows - df_rows
    ), f"extra {list(df_rows - sql_rows)[:3]}, missing {list(sql_rows - df_rows)[:3]}"

    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in float_cols:
        for a, b in zip(
            actual[name].to_pylist(), expected[name].to_pylist(), strict=True
        ):
            assert a == b or math.isclose(a, b, rel_tol=1e-12), name
