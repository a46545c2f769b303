"""Working-day arithmetic. Every step is a broadcast lookup, so transactions are never shuffled.

The two delay methods agree for forward postings on a calendar without gaps. Otherwise, ``seq``
returns null for dates missing from the calendar, while ``count`` treats them as working days and
measures backward postings (posted before the transaction date) in calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from cardtally.operators.calendars import (
    get_calendar_range,
    is_nonworking,
    look_up_day,
    nonworking_days,
)


def lookup_workday_seq(
    df: DataFrame, calendar: DataFrame, date_col: str, output_col: str
) -> DataFrame:
    """Add the working-day ordinal of a date, or null if the date is not in the calendar."""
    return look_up_day(df, calendar, date_col, **{output_col: col("seq")})


def flag_nonworking(
    df: DataFrame, calendar: DataFrame, date_col: str, output_col: str
) -> DataFrame:
    """Add a non-null flag indicating whether the calendar marks a date as non-working."""
    flagged = look_up_day(
        df, nonworking_days(calendar), date_col, **{output_col: lit(True)}
    )
    return flagged.withColumn(output_col, col(output_col).isNotNull())


def add_cumulative_day_counts(
    df: DataFrame, calendar: DataFrame, condition: Column, **date_cols: Column
) -> DataFrame:
    """For each of ``date_cols``, add the count of calendar days matching ``condition`` on or before that date.

    The dates need not be in the calendar. Subtracting two counts gives the count for a range without a range join.
    """
    date_window = Window.orderBy("cal_day")
    date_ranges = calendar.select(
        "cal_day",
        coalesce(date_sub(lead("cal_day").over(date_window), 1), "cal_day").alias(
            "until"
        ),
        count_if(condition).over(date_window).alias("so_far"),
    )
    dense_calendar = date_ranges.select(
        explode(sequence("cal_day", "until")).alias("cal_day"), "so_far"
    )
    _, last_day = get_calendar_range(calendar)
    for name, date_col in date_cols.items():
        df = look_up_day(
            df, dense_calendar, least(date_col, lit(last_day)), **{name: col("so_far")}
        )
        df = df.withColumn(
            name, when(date_col.isNotNull(), coalesce(name, lit(0))).cast("int")
        )
    return df


def count_nonworking(
    df: DataFrame, calendar: DataFrame, start: str = "txn_date", end: str = "post_date"
) -> DataFrame:
    """Add ``holiday_count``: the non-working days from ``start`` to ``end`` inclusive, or 0 for an invalid range."""
    with_counts = add_cumulative_day_counts(
        df, calendar, is_nonworking(), _before=date_sub(start, 1), _through=col(end)
    )
    nonworking_cnt = greatest(col("_through") - col("_before"), lit(0))
    return with_counts.withColumn("holiday_count", nonworking_cnt).drop(
        "_before", "_through"
    )


def delay_by_count(
    df: DataFrame, calendar: DataFrame, start: str = "txn_date", end: str = "post_date"
) -> DataFrame:
    """Add ``delay`` (elapsed days minus the non-working days after ``start``) and ``holiday_count``."""
    with_counts = flag_nonworking(
        count_nonworking(df, calendar, start, end), calendar, start, "_idle_start"
    )
    delay = datediff(end, start) - col("holiday_count") + col("_idle_start").cast("int")
    return with_counts.withColumn("delay", delay).drop("_idle_start")


def delay_by_seq(
    df: DataFrame, calendar: DataFrame, start: str = "txn_date", end: str = "post_date"
) -> DataFrame:
    """Add ``delay`` as the difference between two working-day ordinals."""
    with_ordinals = lookup_workday_seq(
        lookup_workday_seq(df, calendar, start, "_from"), calendar, end, "_to"
    )
    return with_ordinals.withColumn("delay", col("_to") - col("_from")).drop(
        "_from", "_to"
    )


DELAY_METHODS = {"count": delay_by_count, "seq": delay_by_seq}
