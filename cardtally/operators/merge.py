"""Merge operations implemented as joins. Keys must be unique on each side, and null keys never match."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    count,
    inline,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from cardtally.operators.shaping import union_all, drop_nulls

ACTION_COL = "merge_action"


def _select_null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(" OR ".join(f"{key} IS NULL" for key in keys))


def _join_target_and_source(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Exclude null keys, which would skew the join by all hashing to one partition.
    values = struct(*(name for name in target_df.columns if name not in keys))
    old_df = drop_nulls(target_df, *keys).select(*keys, values.alias("old"))
    new_df = drop_nulls(source_df, *keys).select(*keys, values.alias("new"))
    return old_df.join(new_df, list(keys), how)


def _require_unique_keys(source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop null keys and fail the job on duplicate keys. The check reuses the join's shuffle and sort."""
    counted_df = drop_nulls(source_df, *keys).withColumn(
        "_rows", count("*").over(Window.partitionBy(*keys))
    )
    error_message = concat(
        lit("the source of a merge repeats the key "), to_json(struct(*keys))
    )
    return counted_df.filter(
        assert_true(col("_rows") == 1, error_message).isNull()
    ).drop("_rows")


def merge_sync(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sync ``target_df`` with the full snapshot ``source_df``, tagging each row with its ``merge_action``.

    The action is 'insert', 'update', 'same' or 'delete', and deleted rows keep their old values.
    Matched rows take the source values, except for the columns in ``update``, whose expressions
    may reference ``old.<column>`` and ``new.<column>``. A duplicate key in the source fails the job.
    """
    old, new = col("old"), col("new")
    updated_row = reduce(
        lambda acc, assignment: acc.withField(*assignment), (update or {}).items(), new
    )
    merged_row = when(old.isNull(), new).when(new.isNull(), old).otherwise(updated_row)
    matched_action = when(old == updated_row, "same").otherwise("update")
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .otherwise(matched_action)
    )
    joined_df = _join_target_and_source(
        target_df, _require_unique_keys(source_df, keys), keys, "full_outer"
    )
    merged_df = joined_df.select(
        *keys, merged_row.alias("row"), action.alias(ACTION_COL)
    )
    null_key_deletes_df = _select_null_key_rows(target_df, keys).withColumn(
        ACTION_COL, lit("delete")
    )
    null_key_inserts_df = _select_null_key_rows(source_df, keys).withColumn(
        ACTION_COL, lit("insert")
    )
    return union_all(
        [
            null_key_deletes_df,
            null_key_inserts_df,
            merged_df.select(*keys, "row.*", ACTION_COL),
        ]
    )


def apply_merge_actions(merged_df: DataFrame) -> DataFrame:
    """Return the table contents after ``merge_sync``, dropping deleted rows and the action column."""
    return merged_df.filter(col(ACTION_COL) != "delete").drop(ACTION_COL)


def diff_columns(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per matched key and changed column, with the old and new values as strings."""

    def build_change_struct(name: str) -> Column:
        old = col(f"old.{name}").cast("string")
        new = col(f"new.{name}").cast("string")
        return struct(
            lit(name).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )

    updated_df = _join_target_and_source(target_df, source_df, keys, "inner").filter(
        col("old") != col("new")
    )
    changes = array(
        *(build_change_struct(name) for name in target_df.columns if name not in keys)
    )
    return updated_df.select(*keys, inline(changes)).filter(
        ~col("old_value").eqNullSafe(col("new_value"))
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Column
) -> DataFrame:
    """Return the row with the highest ``precedence`` for each key, with null ranking lowest.

    Partial aggregation runs before the shuffle, so a key may have any number of rows.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        max_by(values, struct(precedence)).alias("newest")
    )
    return latest_df.select(*keys, "newest.*").select(df.columns)


def merge_upsert(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str], precedence: Column
) -> DataFrame:
    """Upsert ``changes_df`` into ``target_df``, replacing rows of lower ``precedence``. Other rows are unchanged.

    ``changes_df`` may contain duplicate keys but no null keys. When its keys are few enough for Spark to
    broadcast, the target is not shuffled.
    """
    changed_keys_df = changes_df.select(*keys)
    unchanged_df = target_df.join(changed_keys_df, list(keys), "left_anti")
    candidates_df = target_df.join(
        changed_keys_df, list(keys), "left_semi"
    ).unionByName(changes_df)
    return unchanged_df.unionByName(
        get_latest_per_key(candidates_df, keys, precedence)
    ).select(target_df.columns)
