"""Readers for input tables, each stored as a ``<table>.parquet`` file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardtally import schemas

INPUT_SCHEMAS = {
    "raw_txns": schemas.RAW_TXN,
    "raw_txns_prev": schemas.RAW_TXN,
    "mandate_txns": schemas.RAW_TXN,
    "txn_feed": schemas.MESSAGE,
    "txn_csv_lines": schemas.CSV_LINE,
    "merchant_labels": schemas.MERCHANT_LABEL,
    "erasure_requests": schemas.ERASURE_REQUEST,
    "clean_rules": schemas.RAW_RULE,
    "clean_rules_next": schemas.RAW_RULE,
    "work_calendar": schemas.CALENDAR_FLAGS,
    "holiday_notices": schemas.HOLIDAY_NOTICE,
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Lazily read an input table with its declared schema, without opening any files."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_verified_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and validate its stored schema against the declared one."""
    return schemas.require_schema(
        spark.read.parquet(f"{data_dir}/{table}.parquet"), INPUT_SCHEMAS[table]
    )
