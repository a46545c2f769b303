"""Approximate aggregations using bounded-size sketches, which are built in one pass and mergeable in any order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from cardtally.functions.dates import month_label
from cardtally.operators.calendars import PanelWindow, Period
from cardtally.operators.day_slices import DaySlices
from cardtally.operators.shaping import create_local_df, drop_nulls
from cardtally.schemas import DATE, SHORT, record

# HyperLogLog with 2**14 registers: at most 16 KB, and a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# The error in a frequent value's count is at most 3.5 / TRACKED_VALUES of the total row count.
TRACKED_VALUES = 10_000
# Per-task sketches are first merged into this many groups, so that no single task merges them all.
MERGE_GROUPS = 512

_WINDOW_SCHEMA = record(
    n=SHORT, curr_start=DATE, week_end=DATE, prev_start=DATE, prev_end=DATE
)


def build_customer_sketches(txns: DataFrame, periods: Iterable[Period]) -> DataFrame:
    """Return the ``txn_cnt`` and an HLL sketch of ``customers`` per date range (``first_day`` to ``last_day``).

    There is one row per week, or per partial week where one of ``periods`` starts or ends mid-week.
    """
    sliced_txns = DaySlices(periods).assign(drop_nulls(txns, "cust_key"))
    # Hash the key first, because the sketch would ignore an empty key.
    customer_sketch = hll_sketch_agg(xxhash64("cust_key"), HLL_LOG_REGISTERS)
    return sliced_txns.groupBy("first_day", "last_day").agg(
        count("*").alias("txn_cnt"), customer_sketch.alias("customers")
    )


def _join_sketches_to_windows(
    sketches: DataFrame, windows: Sequence[PanelWindow], days: Column
) -> DataFrame:
    windows_df = create_local_df(sketches.sparkSession, windows, _WINDOW_SCHEMA)
    return windows_df.withColumn("first_day", explode(days)).join(
        sketches, "first_day", "left"
    )


def _distinct_estimate(sketches: Column) -> Column:
    return coalesce(hll_sketch_estimate(hll_union_agg(sketches)), lit(0))


def estimate_window_customers(
    sketches: DataFrame, windows: Sequence[PanelWindow]
) -> DataFrame:
    """Return the exact transaction count and estimated distinct customer count for each current window."""
    window_sketches = _join_sketches_to_windows(
        sketches, windows, sequence("curr_start", "week_end")
    )
    return window_sketches.groupBy("week_end", "n").agg(
        coalesce(F.sum("txn_cnt"), lit(0)).alias("txn_cnt"),
        _distinct_estimate(col("customers")).alias("customer_estimate"),
    )


def estimate_panel_size(
    sketches: DataFrame, windows: Sequence[PanelWindow]
) -> DataFrame:
    """Estimate, per window, the customers active in either year and, by inclusion-exclusion, in both."""
    days = array_union(
        sequence("prev_start", "prev_end"), sequence("curr_start", "week_end")
    )
    first_day = col("first_day")
    customer_sketch = col("customers")
    union_size = col("either_estimate")
    group_keys = ["week_end", "n", "prev_start", "prev_end"]
    grouped_by_window = _join_sketches_to_windows(sketches, windows, days).groupBy(
        *group_keys
    )
    estimates = grouped_by_window.agg(
        _distinct_estimate(when(first_day >= col("curr_start"), customer_sketch)).alias(
            "current"
        ),
        _distinct_estimate(when(first_day <= col("prev_end"), customer_sketch)).alias(
            "previous"
        ),
        _distinct_estimate(customer_sketch).alias("either_estimate"),
    )
    intersection_size = greatest(
        least(col("current") + col("previous") - union_size, union_size), lit(0)
    )
    return estimates.select(
        *group_keys, union_size, intersection_size.alias("both_estimate")
    )


def estimate_amount_quantiles(txns: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return the approximate transaction amount at each percentile, per month."""
    quantiles = percentile_approx(
        "txn_amt", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    grouped_by_month = drop_nulls(txns, "txn_date", "txn_amt").groupBy(
        trunc("txn_date", "month").alias("month")
    )
    exploded_quantiles = explode(
        map_from_arrays(lit(list(percentiles)), "quantiles")
    ).alias("pct", "amount_estimate")
    return (
        grouped_by_month.agg(count("*").alias("txn_cnt"), quantiles.alias("quantiles"))
        .select(month_label("month").alias("txn_month"), "txn_cnt", exploded_quantiles)
        .select("txn_month", "pct", "txn_cnt", "amount_estimate")
    )


def estimate_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return every non-null value found in at least ``min_share`` of the rows, with its estimated row count.

    Values just below the threshold may also be returned. The error bound holds for any row order, and
    the raw values are never shuffled.
    """
    max_error = 3.5 / TRACKED_VALUES
    if min_share <= 3 * max_error:
        raise ValueError(
            f"shares of {3 * max_error} or less cannot be told apart from the summary's error"
        )
    partition_groups = (
        drop_nulls(df, column)
        .withColumn("part", spark_partition_id() % MERGE_GROUPS)
        .groupBy("part")
    )
    partial_sketches = partition_groups.agg(
        expr(f"approx_top_k_accumulate({column}, {TRACKED_VALUES})").alias("summary"),
        count("*").alias("row_cnt"),
    )
    max_frequent_values = int(1 / (min_share - 2 * max_error))
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(summary, {TRACKED_VALUES}), {max_frequent_values})"
    # Group by a constant: without a grouping key, Spark would also run the combine on empty partitions and fail.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(expr(top_k_sql).alias("top"), F.sum("row_cnt").alias("total_cnt"))
        .select(inline("top").alias(column, "txn_estimate"), "total_cnt")
        .filter(col("txn_estimate") >= col("total_cnt") * (min_share - max_error))
    )
