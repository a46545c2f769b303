"""Posting delay reports.

Window functions here run over rows pre-aggregated by day or delay, so partition size is bounded by
the date range.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    grouping,
    inline,
    least,
    lit,
    struct,
    when,
)

from cardtally.functions.dates import UNKNOWN, coerce_date, month_label
from cardtally.functions.money import coalesce_to_zero, total
from cardtally.operators.calendars import is_nonworking, look_up_day
from cardtally.operators.delay import (
    add_cumulative_day_counts,
    delay_by_count,
    delay_by_seq,
    flag_nonworking,
)
from cardtally.operators.shaping import drop_nulls

NORMAL_DELAY_DAYS = 3
ROLLUP_LABELS = ("txn_month", "day_kind", "posting_speed")
ALL = "all"
DAY_TYPES = ("working", "nonworking", UNKNOWN, ALL)
POSTING_SPEEDS = ("backward", "same_day", "normal", "slow", UNKNOWN, ALL)
# All possible rollup groups within a month, keyed by bit flag.
ROLLUP_GROUPS = {
    1 << bit_index: {"day_kind": day_type, "posting_speed": speed}
    for bit_index, (day_type, speed) in enumerate(product(DAY_TYPES, POSTING_SPEEDS))
}


def delay_method_diff(bronze: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the date pairs for which the two delay methods differ, with the reason."""
    dated_txns = drop_nulls(bronze, "txn_date", "post_date")
    date_pairs = dated_txns.groupBy("txn_date", "post_date").agg(
        count("*").alias("txn_cnt")
    )
    date_pairs = delay_by_count(date_pairs, calendar).withColumnRenamed(
        "delay", "delay_by_count"
    )
    date_pairs = delay_by_seq(date_pairs, calendar).withColumnRenamed(
        "delay", "delay_by_seq"
    )
    reason = (
        when(col("delay_by_seq").isNull(), "off_calendar")
        .when(col("post_date") < col("txn_date"), "backward")
        .otherwise("calendar_gap")
    )
    return date_pairs.filter(
        ~col("delay_by_count").eqNullSafe(col("delay_by_seq"))
    ).select(
        "txn_date",
        "post_date",
        "delay_by_count",
        "delay_by_seq",
        reason.alias("reason"),
        "txn_cnt",
    )


def _with_cumulative_counts(histogram: DataFrame, key: str) -> DataFrame:
    window = Window.partitionBy(key)
    return histogram.withColumns(
        {
            "up_to_cnt": F.sum("txn_cnt").over(window.orderBy("delay")),
            "all_cnt": F.sum("txn_cnt").over(window),
        }
    )


def delay_distribution(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute a monthly histogram of delays, with the cumulative share of each month's transactions."""
    flagged = flag_nonworking(
        drop_nulls(gold, "delay"), calendar, "txn_date", "idle_start"
    )
    histogram = flagged.groupBy(
        month_label("txn_date").alias("txn_month"), "delay"
    ).agg(
        count("*").alias("txn_cnt"),
        total("txn_amt").alias("total_amt"),
        count_if("idle_start").alias("nonworking_start_cnt"),
    )
    share = (col("up_to_cnt") / col("all_cnt")).alias("cumulative_share")
    return _with_cumulative_counts(histogram, "txn_month").select(
        *histogram.columns, share
    )


def compute_delay_stats(counts: DataFrame, key: str) -> DataFrame:
    """Compute the exact mean, median, 95th percentile and maximum ``delay`` per ``key``, weighted by ``txn_cnt``."""

    def compute_percentile(percent: int) -> Column:
        return F.min(
            when(col("up_to_cnt") * 100 >= col("all_cnt") * percent, col("delay"))
        )

    histogram = counts.groupBy(key, "delay").agg(F.sum("txn_cnt").alias("txn_cnt"))
    grouped = _with_cumulative_counts(histogram, key).groupBy(key)
    return grouped.agg(
        F.sum("txn_cnt").alias("txn_cnt"),
        (F.sum(col("delay") * col("txn_cnt")) / F.sum("txn_cnt")).alias("mean_delay"),
        compute_percentile(50).alias("median_delay"),
        compute_percentile(95).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
    )


def overdue_postings(
    gold: DataFrame, calendar: DataFrame, as_of: dt.date | str, allowed_days: int
) -> DataFrame:
    """Return the transactions not posted within ``allowed_days`` working days, evaluated at the ``as_of`` date."""
    if allowed_days < 1:
        raise ValueError("at least one working day must be allowed")
    working_days = calendar.filter(~is_nonworking()).selectExpr(
        "cal_day AS due_date", "seq AS due_seq"
    )
    due_dates = calendar.join(working_days, col("seq") + allowed_days == col("due_seq"))
    with_due_date = look_up_day(
        gold, due_dates, "txn_date", due_date=col("due_date"), due_seq=col("due_seq")
    )

    cutoff_date = lit(coerce_date(as_of))
    end_date = least("post_date", cutoff_date)
    overdue = add_cumulative_day_counts(
        with_due_date.filter(end_date > col("due_date")),
        calendar,
        ~is_nonworking(),
        end_seq=end_date,
    )
    return overdue.select(
        "txn_id",
        "cust_key",
        "txn_date",
        "post_date",
        "txn_amt",
        "due_date",
        when(col("post_date") <= cutoff_date, "posted")
        .otherwise("pending")
        .alias("posting_status"),
        (col("end_seq") - col("due_seq")).alias("working_days_over"),
    )


def unposted_backlog(
    gold: DataFrame, calendar: DataFrame, aged_after_days: int = 7
) -> DataFrame:
    """Compute the backlog of unposted transactions for each calendar day.

    However long it stays open, a transaction contributes at most three deltas: when it opens, ages
    and closes. The backlog is the running sum of these deltas.
    """
    txn_date = col("txn_date")
    post_date = col("post_date")
    backlog_txns = gold.filter(
        txn_date.isNotNull() & (post_date.isNull() | (post_date > txn_date))
    )
    intervals = backlog_txns.groupBy(txn_date, post_date).agg(
        count("*").alias("cnt"), total("txn_amt").alias("amt")
    )

    def build_delta(day: Column, open_sign: int, aged_sign: Column | int) -> Column:
        return struct(
            day.alias("cal_day"),
            (col("cnt") * open_sign).alias("open_cnt"),
            (col("amt") * open_sign).alias("open_amt"),
            (col("cnt") * aged_sign).alias("aged_cnt"),
        )

    aged_from = date_add(txn_date, aged_after_days + 1)
    aged_flag = (post_date.isNull() | (post_date > aged_from)).cast("int")
    deltas = intervals.select(
        inline(
            array(
                build_delta(txn_date, 1, 0),
                build_delta(aged_from, 0, aged_flag),
                build_delta(post_date, -1, -aged_flag),
            )
        )
    )
    calendar_days = calendar.select("cal_day", lit(1).alias("listed"))
    timeline = drop_nulls(deltas, "cal_day").unionByName(
        calendar_days, allowMissingColumns=True
    )
    daily_deltas = (
        timeline.groupBy("cal_day")
        .agg(*(F.sum(name).alias(name) for name in timeline.columns[1:]))
        .fillna(0)
    )

    date_window = Window.orderBy("cal_day")
    backlog = daily_deltas.withColumns(
        {
            name: F.sum(name).over(date_window)
            for name in ("open_cnt", "open_amt", "aged_cnt")
        }
    )
    return backlog.filter("listed > 0").select(
        "cal_day",
        "open_cnt",
        coalesce_to_zero("open_amt").alias("open_amt"),
        "aged_cnt",
    )


def _rollup_mask_for(dimension: str, value: str) -> Column:
    """Return the bitmask of the ``ROLLUP_GROUPS`` whose ``dimension`` is ``value`` or 'all'."""
    return lit(
        sum(
            bit
            for bit, group in ROLLUP_GROUPS.items()
            if group[dimension] in (value, ALL)
        )
    )


def _with_rollup_mask(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``lines``, a bitmask of the four ``ROLLUP_GROUPS`` that a transaction belongs to."""
    delay = col("delay")
    speed_mask = (
        when(delay < 0, _rollup_mask_for("posting_speed", "backward"))
        .when(delay == 0, _rollup_mask_for("posting_speed", "same_day"))
        .when(delay <= NORMAL_DELAY_DAYS, _rollup_mask_for("posting_speed", "normal"))
        .when(delay > NORMAL_DELAY_DAYS, _rollup_mask_for("posting_speed", "slow"))
        .otherwise(_rollup_mask_for("posting_speed", UNKNOWN))
    )
    nonworking_mask = when(is_nonworking(), _rollup_mask_for("day_kind", "nonworking"))
    with_mask = look_up_day(
        gold,
        calendar,
        "txn_date",
        lines=nonworking_mask.otherwise(_rollup_mask_for("day_kind", "working")),
    )
    day_type_mask = coalesce("lines", _rollup_mask_for("day_kind", UNKNOWN))
    return with_mask.withColumn("lines", day_type_mask.bitwiseAND(speed_mask))


def _explode_rollup_groups(df: DataFrame, mask_col: str) -> DataFrame:
    """Explode each row into one row per ``ROLLUP_GROUPS`` bit set in ``mask_col``, adding that group's dimensions."""
    group_structs = (
        struct(
            lit(bit).alias("bit"),
            *(lit(value).alias(dimension) for dimension, value in group.items()),
        )
        for bit, group in ROLLUP_GROUPS.items()
    )
    return df.select("*", inline(array(*group_structs))).filter(
        col(mask_col).bitwiseAND(col("bit")) != 0
    )


def spend_rollup(gold: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate transactions, exact distinct customers and spend for each combination of ``ROLLUP_LABELS`` and 'all'.

    A cube would keep up to eight entries per row to count distinct customers. Instead, each customer has
    one entry per month and one for all months, with a bitmask of the groups they belong to. Transaction
    counts and spend are additive, so they are aggregated without the customer key. Entries are exploded
    into groups only for the final aggregation, so no task holds a customer's subtotals in memory.
    """
    months = explode(array(month_label("txn_date"), lit(ALL)))
    with_mask = _with_rollup_mask(gold, calendar).withColumn("txn_month", months)
    grouped = with_mask.groupingSets(
        [["txn_month", "cust_key"], ["txn_month", "lines"]],
        "txn_month",
        "cust_key",
        "lines",
    )
    is_all_customers = grouping("cust_key") == 1
    partial_aggs = grouped.agg(
        bit_or("lines").alias("counts_in"),
        when(is_all_customers, count("*")).alias("cnt"),
        when(is_all_customers, F.sum("txn_amt")).alias("amt"),
    )
    exploded = _explode_rollup_groups(partial_aggs, "counts_in")
    return exploded.groupBy(*ROLLUP_LABELS).agg(
        F.sum("cnt").alias("txn_cnt"),
        count("cust_key").alias("customer_cnt"),
        total("amt").alias("total_amt"),
    )
