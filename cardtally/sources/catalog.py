"""Catalog tables and views that expose the jobs' input and output files to SQL users."""

from __future__ import annotations

import re
from collections.abc import Container, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is safe as a SQL identifier and as a folder name; otherwise raise ``ValueError``."""
    if not re.fullmatch("[A-Za-z0-9][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be letters, digits and underscores, and not start with an underscore"
        )
    return name


def create_namespace(spark: SparkSession, namespace: str, path: str) -> None:
    """Create a database at ``path`` if it does not already exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {validate_identifier(namespace)} LOCATION {_quote_literal(path)}"
    )


def declare_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: str | None = None,
) -> None:
    """Drop and recreate an external table, leaving its data files in place.

    Raises if a managed table has the same name, because dropping it would delete its data.
    """
    if external_table_exists(spark, name):
        spark.sql(f"DROP TABLE {name}")
    clauses = [
        f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING {file_format}"
    ]
    if options:
        clauses.append(
            f"OPTIONS ({', '.join(f'{_quote_literal(key)} {_quote_literal(value)}' for key, value in options.items())})"
        )
    if partition_by:
        clauses.append(f"PARTITIONED BY ({partition_by})")
    spark.sql(" ".join([*clauses, f"LOCATION {_quote_literal(path)}"]))


def external_table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether the external table exists; raise if the name belongs to a view or another table type."""
    if not spark.catalog.tableExists(name):
        return False
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} exists and is not an external table; choose another namespace"
        )
    return True


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Atomically set a table's location to ``path``."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(path)}")


def sync_partitions(
    spark: SparkSession,
    name: str,
    column: str,
    paths: Mapping[str, str],
    moved: Container[str],
) -> None:
    """Sync a table's partitions with ``paths``, which maps each value of ``column`` to its location.

    The table stays in the catalog throughout. An existing partition's location is updated only if it is in ``moved``.
    """
    existing_values = {
        row.partition.partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    partition_specs = {
        value: f"PARTITION ({column} = {_quote_literal(value)})"
        for value in existing_values | paths.keys()
    }
    for value in existing_values & paths.keys():
        if value in moved:
            spark.sql(
                f"ALTER TABLE {name} {partition_specs[value]} SET LOCATION {_quote_literal(paths[value])}"
            )
    if to_drop := [partition_specs[value] for value in existing_values - paths.keys()]:
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(to_drop)}")
    if to_add := [
        f"{partition_specs[value]} LOCATION {_quote_literal(paths[value])}"
        for value in paths.keys() - existing_values
    ]:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(to_add)}")


def publish_view(df: DataFrame, name: str, shared: bool = True) -> DataFrame:
    """Register ``df`` as a temp view, global if ``shared`` and session-scoped otherwise, and read it back."""
    spark = df.sparkSession
    if not shared:
        df.createOrReplaceTempView(name)
        return spark.table(name)
    df.createOrReplaceGlobalTempView(name)
    return read_global_view(spark, name)


def read_global_view(spark: SparkSession, name: str) -> DataFrame:
    """Read a global temp view registered by any session of this application."""
    return spark.table(_global_view_name(spark, name))


def global_view_exists(spark: SparkSession, name: str) -> bool:
    """Return whether a global temp view with this name exists."""
    return spark.catalog.tableExists(_global_view_name(spark, name))


def _global_view_name(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.globalTempDatabase')}.{name}"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
