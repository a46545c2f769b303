"""Estimate recent spend that has not posted yet, using the chain-ladder method insurers apply to unreported claims.

At each week end only the postings up to that date are known, so the delays of recent days are right-truncated.
The chain ladder corrects for this and gives the share of a day's transactions expected to have posted so far.
The remainder is estimated by blending the day's own postings with the recent volume for its weekday, weighted
by that share. Transactions are first aggregated by transaction and posting date, so later steps do not grow
with the number of transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    product,
    struct,
    try_divide,
    weekday,
    when,
)

from cardtally.functions.dates import week_start
from cardtally.functions.money import total, sum_amount_if
from cardtally.operators.calendars import PANEL_WEEKS, is_nonworking, look_up_day
from cardtally.scratch import materialize

KEYING_ERROR_THRESHOLD = 1_000_000
VOLUME_HALF_LIFE_DAYS = 21
AMOUNT_HALF_LIFE_DAYS = 182


def estimate_unposted(
    gold: DataFrame, calendar: DataFrame, week_ends: DataFrame
) -> DataFrame:
    """Return posted totals and actual and estimated late postings per ``week_end`` and panel window.

    ``gross_up`` is the factor that scales the posted amount to the expected final amount. Postings with a negative
    delay are excluded. Absolute amounts of a million or more are treated as keying errors and are not summed.
    """
    valid_amount = when(F.abs("txn_amt") < KEYING_ERROR_THRESHOLD, col("txn_amt"))
    date_totals = gold.filter("delay >= 0").groupBy("txn_date", "post_date", "delay")
    date_totals = materialize(
        date_totals.agg(count("*").alias("cnt"), total(valid_amount).alias("amt"))
    )
    exploded_week_end = explode(week_ends.agg(collect_list("week_end")).scalar())

    # Some merchants settle weekly, so delays depend on the number of working days left in the week.
    days_left = F.max("seq").over(Window.partitionBy(week_start("cal_day"))) - col(
        "seq"
    )
    day_kind = struct(
        is_nonworking().alias("nonworking"), days_left.alias("days_left")
    ).alias("day_kind")
    days = calendar.select(col("cal_day").alias("txn_date"), "seq", day_kind)
    days = days.withColumn("week_end", exploded_week_end).filter("txn_date <= week_end")
    days = look_up_day(days, calendar, "week_end", end_seq=col("seq")).withColumn(
        "age", expr("end_seq - seq")
    )
    snapshots = materialize(
        days.join(date_totals, "txn_date", "left").withColumn(
            "known", expr("post_date <= week_end")
        )
    )

    is_posted = col("known")
    daily = snapshots.groupBy("week_end", "txn_date", "day_kind", "age").agg(
        _count_if(is_posted).alias("posted_cnt"),
        sum_amount_if(is_posted, "amt").alias("posted_amt"),
        _count_if(~is_posted).alias("late_cnt"),
        sum_amount_if(~is_posted, "amt").alias("late_amt"),
    )
    return _aggregate_by_window(
        _with_estimates(
            daily.join(
                _estimate_posted_shares(snapshots), ["week_end", "day_kind", "age"]
            )
        )
    )


def evaluate(estimates: DataFrame) -> DataFrame:
    """Compute the absolute errors of the count and amount estimates, relative to the actual late postings."""
    return estimates.selectExpr(
        "try_divide(sum(abs(cnt_estimate - late_cnt)), sum(late_cnt)) AS cnt_error",
        "try_divide(sum(abs(amt_estimate - late_amt)), double(sum(late_amt))) AS amt_error",
    )


def _count_if(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("cnt"))), lit(0))


def _estimate_posted_shares(snapshots: DataFrame) -> DataFrame:
    """Estimate the ``share`` of transactions that post within ``age`` working days, per week end and ``day_kind``.

    Among posted transactions at least k days old with a delay of at most k, the reverse hazard is the fraction
    with a delay of exactly k. The share is the product of (1 - reverse hazard) over all k greater than ``age``.
    """
    events_sql = "stack(2, IF(known, delay, age), known_cnt, 0L, age, 0L, known_cnt) AS (age, posting, ending)"
    events = snapshots.withColumn("known_cnt", expr("IF(known, cnt, 0)")).selectExpr(
        "week_end", "day_kind", events_sql
    )
    sums = (F.sum(name).alias(name) for name in ("posting", "ending"))
    age_stats = events.groupBy("week_end", "day_kind", "age").agg(*sums)
    age_window = Window.partitionBy("week_end", "day_kind").orderBy("age")
    at_risk_cnt = F.sum(expr("posting - ending")).over(age_window) + col("ending")
    age_stats = age_stats.withColumn(
        "remainder", 1 - col("posting") / (at_risk_cnt + 1)
    )
    share = coalesce(
        product("remainder").over(age_window.rowsBetween(1, Window.unboundedFollowing)),
        lit(1.0),
    )
    return age_stats.select("week_end", "day_kind", "age", share.alias("share"))


def _with_estimates(daily: DataFrame) -> DataFrame:
    def decay_weighted_ratio(
        numerator: str, denominator: str, half_life: int, *partition_cols: Column
    ) -> Column:
        weight = F.pow(0.5, datediff("week_end", "txn_date") / half_life)
        sums = (
            F.sum(weight * expr(term)).over(
                Window.partitionBy("week_end", *partition_cols)
            )
            for term in (numerator, denominator)
        )
        return coalesce(try_divide(*sums), lit(0))

    daily = daily.withColumn(
        "profile",
        decay_weighted_ratio(
            "posted_cnt", "share", AMOUNT_HALF_LIFE_DAYS, weekday("txn_date")
        ),
    )
    expected_cnt = col("profile") * decay_weighted_ratio(
        "posted_cnt", "share * profile", VOLUME_HALF_LIFE_DAYS
    )
    avg_txn_amt = greatest(
        decay_weighted_ratio("posted_amt", "posted_cnt", AMOUNT_HALF_LIFE_DAYS), lit(0)
    )
    unposted_share = 1 - col("share")
    late_cnt = unposted_share * (col("posted_cnt") + unposted_share * expected_cnt)
    return daily.withColumns(
        {"cnt_estimate": late_cnt, "amt_estimate": late_cnt * avg_txn_amt}
    )


def _aggregate_by_window(daily: DataFrame) -> DataFrame:
    aggregations = {
        "posted_cnt": F.sum,
        "posted_amt": total,
        "late_cnt": F.sum,
        "late_amt": total,
    }
    aggregations |= {"cnt_estimate": F.sum, "amt_estimate": F.sum}
    windows = daily.withColumn(
        "n", explode(lit(list(PANEL_WEEKS)).cast("array<smallint>"))
    )
    windows = windows.filter("datediff(week_end, txn_date) < 7 * n").groupBy(
        "week_end", "n"
    )
    window_totals = windows.agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )
    return window_totals.withColumn(
        "gross_up", expr("IF(posted_amt > 0, 1 + amt_estimate / posted_amt, NULL)")
    )
