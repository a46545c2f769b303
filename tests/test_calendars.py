"""Tests for the bank calendar, posting delays and reporting periods, using hand-computed expected values."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from cardtally import schemas
from cardtally.operators import calendars, delay
from cardtally.plans import lookups
from cardtally.sources.tables import CsvExport
from tests.support import assert_rows_equal, collect_multiset, day, frame

HOLIDAYS = [
    "2019-01-01",
    "2019-05-06",
    "2019-05-06",
    "2019-05-11",
    "2021-01-01",
    "2030-01-01",
]


@pytest.fixture(scope="module")
def calendar(spark):
    holidays_df = frame(
        spark, schemas.HOLIDAY_NOTICE, [(holiday, None) for holiday in HOLIDAYS]
    )
    return calendars.sequence_calendar(
        calendars.build_calendar(spark, "2019-01-01", "2021-01-03", holidays_df)
    ).cache()


def test_day_ordinal_increments_on_working_days_and_week_ordinal_on_mondays(calendar):
    first_days = (
        calendar.orderBy("cal_day").select("is_nonworking", "seq", "wk_seq").take(7)
    )
    assert first_days == [
        ("Y", 0, 1),
        ("N", 1, 1),
        ("N", 2, 1),
        ("N", 3, 1),
        ("Y", 3, 1),
        ("Y", 3, 1),
        ("N", 4, 2),
    ]


def test_delays_by_count_and_by_ordinal(spark, calendar):
    cases = [
        ("2019-03-02", "2019-03-02", 0, 0),
        ("2019-02-15", "2019-02-19", 2, 2),
        ("2019-01-13", "2019-01-16", 3, 3),
        ("2019-03-21", "2019-03-24", 1, 1),
        ("2019-09-07", "2019-09-08", 0, 0),
        ("2019-05-05", "2019-05-08", 2, 2),
        ("2019-02-19", "2019-02-15", -4, -2),
        ("2020-12-30", "2021-01-05", 3, None),
        ("2018-12-30", "2019-01-02", 2, None),
        ("2019-02-15", None, None, None),
        (None, "2019-02-15", None, None),
    ]
    txns_df = frame(
        spark, "txn_date date, post_date date", [case[:2] for case in cases]
    )
    by_count_df = (
        delay.delay_by_count(txns_df, calendar)
        .withColumnRenamed("delay", "counted")
        .drop("holiday_count")
    )
    assert_rows_equal(delay.delay_by_seq(by_count_df, calendar), cases)


def test_delay_methods_agree_for_non_negative_delays_within_calendar(calendar):
    post_date_expr = "explode(sequence(cal_day, least(cal_day + 40, DATE '2021-01-03'))) AS post_date"
    date_pairs_df = calendar.selectExpr("cal_day AS txn_date", post_date_expr)
    by_count_df = delay.delay_by_count(date_pairs_df, calendar).withColumnRenamed(
        "delay", "counted"
    )
    assert (
        delay.delay_by_seq(by_count_df, calendar)
        .filter("NOT delay <=> counted")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("today", "n", "bounds"),
    [
        ("2020-08-27", 4, ("2020-08-03", "2020-08-30", "2019-08-03", "2019-08-30")),
        ("2020-08-30", 9, ("2020-06-29", "2020-08-30", "2019-06-29", "2019-08-30")),
        ("2020-02-29", 4, ("2020-02-03", "2020-03-01", "2019-02-03", "2019-03-01")),
    ],
)
def test_current_window_ends_on_sunday_and_previous_is_one_calendar_year_earlier(
    calendar, today, n, bounds
):
    assert calendars.windows_as_of(calendar, today, [n]) == [(n, *map(day, bounds))]


@pytest.mark.parametrize("today", ["2018-12-31", "2021-01-04"])
def test_rejects_run_date_outside_calendar(calendar, today):
    with pytest.raises(ValueError, match="outside the calendar"):
        calendars.windows_as_of(calendar, today)


@pytest.mark.parametrize("listed", ["DATE '+10000-01-01'", "CAST(NULL AS DATE)"])
def test_rejects_null_or_out_of_range_calendar_dates(spark, listed):
    with pytest.raises(SparkRuntimeException, match="years 1 to 9999"):
        calendars.sequence_calendar(
            spark.sql(f"SELECT {listed} AS cal_day, 'N' AS is_nonworking")
        ).collect()


def test_generated_calendar_round_trips_through_csv(spark, awkward_dir, warehouse):
    generated_df = lookups.build_calendar(
        spark, awkward_dir, warehouse, "2022-05-30", "2022-06-06"
    )
    path = CsvExport(warehouse, "next_calendar", schemas.CALENDAR_FLAGS).current().path
    loaded_df = lookups.load_calendar_file(warehouse, path)
    assert collect_multiset(loaded_df, *generated_df.columns) == collect_multiset(
        generated_df
    )
    assert [row.seq for row in loaded_df.orderBy("cal_day").collect()] == [
        1,
        2,
        2,
        3,
        4,
        4,
        4,
        5,
    ]


def test_loads_calendar_file_with_precomputed_ordinals(spark, warehouse, tmp_path):
    path = tmp_path / "numbered.csv"
    path.write_bytes(
        b"day,off,nth,week\r\n2020-01-03,N,70,9\r\n2020-01-04,Y,70,9\r\n2020-01-04,Y,70,9\r\n"
    )
    loaded_df = lookups.load_calendar_seq_file(warehouse, str(path))
    assert_rows_equal(
        loaded_df, [("2020-01-03", "N", 70, 9), ("2020-01-04", "Y", 70, 9)]
    )
    assert spark.table(f"{warehouse.namespace}.calendar_ordinals").columns == [
        "cal_day",
        "seq",
        "wk_seq",
    ]
