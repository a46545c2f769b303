"""The bank calendar and the reporting periods derived from it. Weeks run Monday to Sunday.

``deduplicate_days`` accepts only the years 1 to 9999, so a calendar has fewer than 3.7 million narrow
rows regardless of transaction volume. This bound makes calendars safe to broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    raise_error,
    sequence,
    weekday,
    when,
    year,
)

from cardtally.functions.dates import coerce_date, week_start, subtract_one_year

PANEL_WEEKS = (4, 9, 13, 26, 52)

# An inclusive (start, end) date range.
Period = tuple[dt.date, dt.date]


class PanelWindow(NamedTuple):
    """The ``n`` weeks up to a week end, and the same period a year earlier. Bounds are inclusive."""

    n: int
    curr_start: dt.date
    curr_end: dt.date
    prev_start: dt.date
    prev_end: dt.date

    @property
    def current(self) -> Period:
        """The start and end dates of the current period."""
        return self.curr_start, self.curr_end

    @property
    def previous(self) -> Period:
        """The start and end dates of the prior-year period."""
        return self.prev_start, self.prev_end


def is_nonworking() -> Column:
    """Return whether a calendar row's ``is_nonworking`` flag is exactly 'Y'."""
    return col("is_nonworking").eqNullSafe("Y")


def _nonworking_flag(condition: Column) -> Column:
    return when(condition, "Y").otherwise("N").alias("is_nonworking")


def deduplicate_days(raw_calendar: DataFrame) -> DataFrame:
    """Deduplicate by ``cal_day``, marking a day as non-working if any of its rows is flagged."""
    day = col("cal_day")
    invalid_day_error = raise_error(
        "every calendar row needs a day in the years 1 to 9999"
    )
    validated_day = when(year(day).between(1, 9999), day).otherwise(invalid_day_error)
    return raw_calendar.groupBy(validated_day.alias("cal_day")).agg(
        _nonworking_flag(bool_or(is_nonworking()))
    )


def sequence_calendar(raw_calendar: DataFrame) -> DataFrame:
    """Return one row per day with ``seq``, the running count of working days, and ``wk_seq``, the 1-based week number.

    The running count is partitioned by year, then offset by the total of all earlier years.
    """
    days = deduplicate_days(raw_calendar).withColumn("year", year("cal_day"))
    working_days = count_if(~is_nonworking())
    cumulative_window = Window.orderBy("year")
    years = (
        days.groupBy("year")
        .agg(working_days.alias("working"), F.min("cal_day").alias("first_day"))
        .coalesce(1)
    )
    year_offsets = years.select(
        "year",
        (F.sum("working").over(cumulative_window) - col("working")).alias("earlier"),
        week_start(F.min("first_day").over(cumulative_window)).alias("first_monday"),
    )
    within_year_counts = days.withColumn(
        "within", working_days.over(Window.partitionBy("year").orderBy("cal_day"))
    )
    return within_year_counts.join(broadcast(year_offsets), "year").selectExpr(
        "cal_day",
        "is_nonworking",
        "int(earlier + within) AS seq",
        "int(datediff(cal_day, first_monday) DIV 7 + 1) AS wk_seq",
    )


def nonworking_days(calendar: DataFrame) -> DataFrame:
    """Filter the calendar to weekends and holidays."""
    return calendar.filter(is_nonworking())


def add_holidays(calendar: DataFrame, holiday_notices: DataFrame) -> DataFrame:
    """Return the calendar's days and flags, marking each ``holiday_date`` in ``holiday_notices`` as non-working."""
    holidays = holiday_notices.select(
        col("holiday_date").alias("cal_day"), lit(True).alias("announced")
    ).distinct()
    return calendar.join(holidays, "cal_day", "left").select(
        "cal_day", _nonworking_flag(is_nonworking() | col("announced"))
    )


def build_calendar(
    spark: SparkSession, start: dt.date | str, end: dt.date | str, holidays: DataFrame
) -> DataFrame:
    """Build a calendar from ``start`` to ``end`` inclusive, marking weekends and each ``holiday_date`` as non-working."""
    start_date = coerce_date(start)
    end_date = coerce_date(end)
    if end_date < start_date:
        raise ValueError(
            f"the calendar would end on {end_date}, before it starts on {start_date}"
        )
    day = date_add(lit(start_date), col("id").cast("int"))
    days = spark.range((end_date - start_date).days + 1).select(
        day.alias("cal_day"), _nonworking_flag(weekday(day) >= 5)
    )
    return add_holidays(days, holidays)


def look_up_day(
    df: DataFrame, calendar: DataFrame, day: Column | str, **values: Column
) -> DataFrame:
    """Add ``values`` from the calendar row for ``day``, or nulls if unmatched. A broadcast join avoids shuffling ``df``."""
    lookup = calendar.select(
        col("cal_day").alias("_day"),
        *(value.alias(name) for name, value in values.items()),
    )
    join_key = col(day) if isinstance(day, str) else day
    return df.join(broadcast(lookup), join_key == col("_day"), "left").drop("_day")


def get_calendar_range(calendar: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Return the first and last dates in the calendar."""
    return tuple(calendar.agg(F.min("cal_day"), F.max("cal_day")).first())


def with_week_end(calendar: DataFrame) -> DataFrame:
    """Add ``week_end``, the last day of each row's week that is present in the calendar."""
    return calendar.withColumn(
        "week_end", F.max("cal_day").over(Window.partitionBy(week_start("cal_day")))
    )


def week_ends(calendar: DataFrame) -> DataFrame:
    """Return the ``week_end`` of every week in the calendar."""
    return (
        calendar.groupBy(week_start("cal_day"))
        .agg(F.max("cal_day").alias("week_end"))
        .select("week_end")
    )


def look_up_week_end(
    df: DataFrame, calendar: DataFrame, date_col: str = "txn_date"
) -> DataFrame:
    """Add the earliest ``week_end`` on or within six days after ``date_col``, or null if there is none."""
    covered_day = explode(sequence(date_sub("week_end", 6), "week_end")).alias(
        "cal_day"
    )
    lookup = (
        week_ends(calendar)
        .select("week_end", covered_day)
        .groupBy("cal_day")
        .agg(F.min("week_end").alias("week_end"))
    )
    return look_up_day(df, lookup, date_col, week_end=col("week_end"))


def period_bounds(
    df: DataFrame, week_end: str = "week_end", weeks: Sequence[int] = PANEL_WEEKS
) -> DataFrame:
    """Explode each row into one row per window length and add the ``PanelWindow`` fields as columns."""
    if not weeks or min(weeks) < 1:
        raise ValueError(
            f"window lengths must be positive numbers of weeks, not {list(weeks)}"
        )
    end = col(week_end)
    start = date_sub(end, col("n").cast("int") * 7 - 1)
    return df.withColumn(
        "n", explode(lit(sorted(set(weeks))).cast("array<smallint>"))
    ).withColumns(
        {
            "curr_start": start,
            "curr_end": end,
            "prev_start": subtract_one_year(start),
            "prev_end": subtract_one_year(end),
        }
    )


def windows_as_of(
    calendar: DataFrame, as_of: dt.date | str, weeks: Sequence[int] = PANEL_WEEKS
) -> list[PanelWindow]:
    """Return the panel windows, shortest first, ending on the earliest week end on or within six days after ``as_of``.

    ``as_of`` need not be in the calendar. Raises ``ValueError`` if it precedes the calendar or has no such week end.
    """
    day = coerce_date(as_of)
    week_bounds = calendar.groupBy(week_start("cal_day")).agg(
        F.min("cal_day"), F.max("cal_day")
    )
    target_week = week_bounds.toDF("monday", "first_day", "last_day").agg(
        (F.min("first_day") <= day).alias("covered"),
        F.min(
            when(datediff("last_day", lit(day)).between(0, 6), col("last_day"))
        ).alias("week_end"),
    )
    windows = _collect_windows(
        target_week.filter(col("covered") & col("week_end").isNotNull()), weeks
    )
    if not windows:
        raise ValueError(f"{day} is outside the calendar")
    return windows


def weekly_windows(
    calendar: DataFrame,
    start: dt.date | str = dt.date.min,
    end: dt.date | str = dt.date.max,
    weeks: Sequence[int] = PANEL_WEEKS,
) -> list[PanelWindow]:
    """Return the panel windows for every week end from ``start`` to ``end`` inclusive."""
    in_range = col("week_end").between(
        coerce_date(start).isoformat(), coerce_date(end).isoformat()
    )
    return _collect_windows(week_ends(calendar).filter(in_range), weeks)


def _collect_windows(
    week_end_dates: DataFrame, weeks: Sequence[int]
) -> list[PanelWindow]:
    rows = (
        period_bounds(week_end_dates, weeks=weeks)
        .select(*PanelWindow._fields)
        .collect()
    )
    return sorted(PanelWindow(*row) for row in rows)
