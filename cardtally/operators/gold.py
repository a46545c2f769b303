"""Gold layer: one row per transaction id, with its posting delay.

Identical rows are deduplicated. If an id has conflicting rows, all are rejected, since there is no way
to tell which is correct. Rows with a null id cannot be compared and are all kept.

A single aggregation resolves every id whose rows are identical. The few remaining ids are *conflict
candidates*: their rows are read again, to be compared after cleaning or quarantined.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from cardtally import schemas
from cardtally.operators.delay import DELAY_METHODS
from cardtally.operators.joins import apply_bloom_filter, skew_join
from cardtally.operators.shaping import conform_to_schema, drop_nulls

GOLD_KEY = ["txn_id"]


class RowComparison(NamedTuple):
    """One row per conflict-free id, and the ids whose rows differ. Both share a shuffle when used in one plan."""

    settled: DataFrame
    doubtful_ids: DataFrame


def compare_rows(df: DataFrame) -> RowComparison:
    """Compare the rows of each id, using partial aggregation before the shuffle to handle skewed ids."""
    row_struct = struct(*(name for name in df.columns if name != "txn_id"))
    # Spark infers that the id is non-nullable from a coalesce but not from a filter. That lets it
    # prune this whole branch when a query selects only rows with a null id.
    grouped = drop_nulls(df, "txn_id").groupBy(
        coalesce("txn_id", lit("")).alias("txn_id")
    )
    compared = grouped.agg(
        F.min(row_struct).alias("row"),
        (F.min(row_struct) == F.max(row_struct)).alias("agree"),
    )
    return RowComparison(
        compared.filter("agree").select("txn_id", "row.*"),
        compared.filter("NOT agree").select("txn_id"),
    )


def select_conflict_candidates(df: DataFrame, candidate_ids: DataFrame) -> DataFrame:
    """Return rows with a candidate or null id. A Bloom filter limits the shuffle and a skew join spreads hot keys."""
    candidates = apply_bloom_filter(df, candidate_ids, "txn_id")
    flagged_ids = candidate_ids.withColumn("_doubtful", lit(True))
    joined = skew_join(candidates, flagged_ids, "txn_id", how="left")
    return joined.filter("_doubtful OR txn_id IS NULL").drop("_doubtful")


def find_duplicate_id_rows(df: DataFrame) -> DataFrame:
    """Return all rows with a duplicate id, rebalanced across partitions in case of skew."""
    non_null_id_rows = drop_nulls(df, "txn_id")
    duplicate_ids = (
        non_null_id_rows.groupBy("txn_id")
        .count()
        .filter(col("count") > 1)
        .select("txn_id")
    )
    candidates = apply_bloom_filter(non_null_id_rows, duplicate_ids, "txn_id")
    return skew_join(candidates, duplicate_ids, "txn_id", how="left_semi").hint(
        "rebalance"
    )


def deduplicate_by_id(silver: DataFrame) -> DataFrame:
    """Deduplicate silver rows in a single shuffle, dropping conflicting ids and keeping rows with a null id."""
    null_id_rows = silver.filter(col("txn_id").isNull()).withColumn(
        "txn_id", lit(None).cast("string")
    )
    return compare_rows(silver).settled.unionByName(null_id_rows)


def deduplicate_and_clean(bronze: DataFrame, cleaned_desc: Column) -> DataFrame:
    """Return the same rows as ``deduplicate_by_id`` on cleaned input, but apply ``cleaned_desc`` after the shuffle.

    A query that ignores the description, or filters on other columns, then pays to clean only the conflict candidates.
    """
    deduplicated, candidate_ids = compare_rows(bronze)
    # A surrogate key lets each row with a null id pass through the comparison, which avoids a separate scan.
    with_surrogate_key = bronze.withColumn(
        "own_no", when(isnull("txn_id"), monotonically_increasing_id())
    )
    row_struct = struct(*schemas.SILVER.names)
    grouped = (
        select_conflict_candidates(with_surrogate_key, candidate_ids)
        .withColumn("desc_cleaned", cleaned_desc)
        .groupBy("txn_id", "own_no")
    )
    resolved = (
        grouped.agg(F.min(row_struct).alias("row"), F.max(row_struct).alias("other"))
        .filter("row = other")
        .select("row.*")
    )
    return (
        deduplicated.withColumn("desc_cleaned", cleaned_desc)
        .select(schemas.SILVER.names)
        .union(resolved)
    )


def find_conflicting_rows(silver: DataFrame) -> DataFrame:
    """Return all rows excluded from gold because of a conflicting id, with a ``reject_reason``."""
    conflicts = skew_join(silver, compare_rows(silver).doubtful_ids, "txn_id")
    return conflicts.withColumn("reject_reason", lit("conflicting_id"))


def with_delay(
    silver: DataFrame, calendar: DataFrame, method: str = "seq"
) -> DataFrame:
    """Add the posting delay using one of ``DELAY_METHODS`` and conform the rows to the gold schema."""
    return conform_to_schema(
        DELAY_METHODS[method](silver, calendar),
        schemas.GOLD,
        rename={"desc_cleaned": "txn_desc"},
    )
