"""Customer histories.

Transactions are aggregated per customer and day, or month, before any window runs. Even a pooled
account with a third of all rows then has no more rows in its window than there are dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lag,
    lit,
    month,
    pmod,
    trunc,
    unix_date,
    when,
    xxhash64,
    year,
)

from cardtally.functions.dates import month_label
from cardtally.functions.money import coalesce_to_zero, total
from cardtally.operators.calendars import look_up_day
from cardtally.operators.shaping import drop_nulls
from cardtally.schemas import TOTAL

ROLLING_WEEKS = (4, 52)
SAMPLE_BUCKETS = 1_000_000


def aggregate_daily_spend(txns: DataFrame, *carried: str) -> DataFrame:
    """Per customer and txn_date, ``day_amt`` (null without any amount) and ``txn_cnt``."""
    days = drop_nulls(txns, "cust_key").groupBy("cust_key", "txn_date", *carried)
    return days.agg(F.sum("txn_amt").alias("day_amt"), count("*").alias("txn_cnt"))


def customer_activity(txns: DataFrame) -> DataFrame:
    """One row per customer over their whole history, with their longest pause and longest streak."""
    by_day = Window.partitionBy("cust_key").orderBy("txn_date")
    starts_streak = ~col("gap").eqNullSafe(1)
    days = (
        aggregate_daily_spend(txns)
        .withColumn("gap", datediff("txn_date", lag("txn_date").over(by_day)))
        .withColumn(
            "streak_start", F.max(when(starts_streak, col("txn_date"))).over(by_day)
        )
    )
    return days.groupBy("cust_key").agg(
        F.sum("day_amt").cast(TOTAL).alias("total_spent_amt"),
        count("txn_date").cast("int").alias("total_active_days"),
        F.sum("txn_cnt").alias("total_txn_cnt"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.max("gap").alias("longest_gap_days"),
        coalesce(F.max(datediff("txn_date", "streak_start") + 1), lit(0)).alias(
            "longest_streak_days"
        ),
    )


def compute_rolling_spend(txns: DataFrame) -> DataFrame:
    """Per customer and active day, the spend, active days and rows of the trailing ``ROLLING_WEEKS``."""
    by_day = Window.partitionBy("cust_key").orderBy("day_no")

    def trailing(aggregate: Column, weeks: int) -> Column:
        # A sliding frame is summed anew for each row; two growing frames are summed once.
        through = aggregate.over(by_day.rangeBetween(Window.unboundedPreceding, 0))
        before = aggregate.over(
            by_day.rangeBetween(Window.unboundedPreceding, -7 * weeks)
        )
        return through - coalesce(before, lit(0))

    measures = {}
    for weeks in ROLLING_WEEKS:
        measures[f"amt_{weeks}w"] = trailing(F.sum("day_amt"), weeks).cast(TOTAL)
        measures[f"active_days_{weeks}w"] = trailing(count("*"), weeks).cast("int")
        measures[f"txn_cnt_{weeks}w"] = trailing(F.sum("txn_cnt"), weeks)
    days = aggregate_daily_spend(drop_nulls(txns, "txn_date"))
    days = days.withColumns(
        {"day_amt": coalesce_to_zero("day_amt"), "day_no": unix_date("txn_date")}
    )
    return days.withColumns(measures).drop("txn_cnt", "day_no")


def find_unusual_spend_days(
    rolling: DataFrame, factor: int, min_days: int
) -> DataFrame:
    """The days of ``rolling_spend`` with at least ``factor`` times the customer's ``usual_amt``.

    That is their mean spend on the other active days of the trailing 52 weeks, which must be positive
    and rest on at least ``min_days`` days.
    """
    others = rolling.selectExpr(
        "*", "amt_52w - day_amt AS earlier_amt", "active_days_52w - 1 AS earlier_days"
    )
    amount = col("earlier_amt")
    days = col("earlier_days")
    unusual = (
        (days >= min_days) & (amount > 0) & (col("day_amt") * days >= amount * factor)
    )
    usual = (amount.cast("double") / days).alias("usual_amt")
    return others.filter(unusual).select("cust_key", "txn_date", "day_amt", days, usual)


def cohort_retention(txns: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per month of first transaction and months since, the customers still active and their spend.

    Only dates in the calendar count, so that a mistyped year does not start a cohort.
    """
    rows = look_up_day(txns, calendar, "txn_date", month=trunc("cal_day", "month"))
    months = (
        drop_nulls(rows, "cust_key", "month")
        .groupBy("cust_key", "month")
        .agg(F.sum("txn_amt").alias("amt"))
    )
    cells = (
        months.withColumn("cohort", F.min("month").over(Window.partitionBy("cust_key")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_cnt"), total("amt").alias("total_amt"))
        .withColumn(
            "cohort_size", F.max("active_cnt").over(Window.partitionBy("cohort"))
        )
    )
    months_since = (
        (year("month") - year("cohort")) * 12 + month("month") - month("cohort")
    )
    return cells.select(
        month_label("cohort").alias("cohort_month"),
        months_since.alias("months_since"),
        "active_cnt",
        "cohort_size",
        (col("active_cnt") / col("cohort_size")).alias("retention"),
        "total_amt",
    )


def customer_sample(txns: DataFrame, fraction: float, seed: int) -> DataFrame:
    """All rows of a random ``fraction`` of the customers, chosen by key and ``seed`` alone."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    lot = pmod(xxhash64(lit(seed).cast("long"), "cust_key"), lit(SAMPLE_BUCKETS))
    return drop_nulls(txns, "cust_key").filter(lot < fraction * SAMPLE_BUCKETS)
