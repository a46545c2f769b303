"""Job tests using small synthetic inputs and hand-calculated expected results."""

from __future__ import annotations

import datetime as dt

import pytest

from cardtally.plans import cleaning, customers, delays, gold, panel, profiling
from tests.awkward_data import write_tables
from tests.support import assert_rows_equal, day


def make_txn(
    txn_id=None, made=None, posted=None, amount=None, text="SHOP", customer="C"
):
    return txn_id, made, posted, amount, text, customer


def after(start_date: str, days: int) -> str:
    return str(day(start_date) + dt.timedelta(days))


def calendar(start_date: str, end_date: str, *holidays: str) -> list[tuple]:
    dates = [
        after(start_date, offset)
        for offset in range((day(end_date) - day(start_date)).days + 1)
    ]
    return [
        (date, "Y" if day(date).weekday() > 4 or date in holidays else "N")
        for date in dates
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, parameters=None, **tables):
        return job(spark, write_tables(tmp_path, tables), **(parameters or {}))

    return run_job


def test_refund_matches_purchase_within_90_days(run):
    rows = [
        make_txn("p2", "2020-01-01", amount="5.00"),
        make_txn("p1", "2020-01-01", amount="5.00", text=" shop"),
        make_txn("p0", "2019-12-31", amount="5.00"),
        make_txn("day 0", "2020-01-01", amount="-5.00"),
        make_txn("day 90", "2020-03-31", amount="-5.00"),
        make_txn("day 91", "2020-04-01", amount="-5.00"),
        make_txn("early", "2019-12-30", amount="-5.00"),
        make_txn("partial", "2020-01-02", amount="-4.00"),
        make_txn("nobody", "2020-01-02", amount="-5.00", customer=None),
        make_txn(None, "2020-01-02", amount="-5.00"),
    ]
    expected = [
        ("day 0", "C", "2020-01-01", "-5.00", "p1", "2020-01-01", 0),
        ("day 90", "C", "2020-03-31", "-5.00", "p1", "2020-01-01", 90),
        ("day 91", "C", "2020-04-01", "-5.00", None, None, None),
        ("early", "C", "2019-12-30", "-5.00", None, None, None),
        ("partial", "C", "2020-01-02", "-4.00", None, None, None),
        ("nobody", None, "2020-01-02", "-5.00", None, None, None),
    ]
    assert_rows_equal(run(customers.refund_matching, raw_txns=rows), expected)


def test_recurring_payments_require_gaps_of_27_to_33_days(run):
    month_days = [
        "01-01",
        "01-28",
        "03-01",
        "03-27",
        "04-26",
        "05-26",
        "05-26",
        "06-25",
        "07-29",
        "08-28",
    ]
    rows = [
        make_txn(made=f"2020-{month_day}", amount="9.99") for month_day in month_days
    ]
    expected = [
        ("C", "SHOP", "9.99", "2020-01-01", "2020-03-01", 3),
        ("C", "SHOP", "9.99", "2020-03-27", "2020-06-25", 4),
    ]
    assert_rows_equal(run(customers.recurring_payments, raw_txns=rows), expected)


def test_price_changes_link_payment_series_by_nearest_date_then_lowest_price(run):
    starts = {"8.00": 0, "12.00": 0, "10.00": 87, "13.00": 93, "9.00": 94, "7.00": 177}
    rows = [
        make_txn(made=after("2020-01-01", starts[price] + n), amount=price)
        for price in starts
        for n in (0, 30, 60)
    ]
    expected = [
        (
            "C",
            "SHOP",
            "2020-01-01",
            1,
            "8.00",
            "2020-03-01",
            "10.00",
            "2020-03-28",
            "2020-05-27",
            3,
        ),
        (
            "C",
            "SHOP",
            "2020-01-01",
            1,
            "12.00",
            "2020-03-01",
            "13.00",
            "2020-04-03",
            "2020-06-02",
            3,
        ),
        (
            "C",
            "SHOP",
            "2020-01-01",
            2,
            "10.00",
            "2020-05-27",
            "7.00",
            "2020-06-26",
            "2020-08-25",
            3,
        ),
    ]
    assert_rows_equal(
        run(
            customers.subscription_price_changes,
            raw_txns=rows[::2],
            mandate_txns=rows[1::2],
        ),
        expected,
    )


def test_posting_is_overdue_after_three_working_days(run):
    rows = [
        make_txn("on time", "2020-12-22", "2020-12-28"),
        make_txn("a day late", "2020-12-22", "2020-12-29"),
        make_txn("saturday", "2020-12-15", "2020-12-19"),
        make_txn("next year", "2020-12-23", "2021-01-04"),
        make_txn(None, "2020-12-26"),
        make_txn("due today", "2020-12-28"),
        make_txn("unlisted", "2020-11-02"),
    ]
    calendar_rows = calendar("2020-12-14", "2021-01-10", "2020-12-25")
    overdue_df = run(
        delays.overdue_postings, raw_txns=rows, work_calendar=calendar_rows
    )
    expected = [
        ("a day late", "2020-12-28", "posted", 1),
        ("saturday", "2020-12-18", "posted", 0),
        ("next year", "2020-12-29", "pending", 2),
        (None, "2020-12-30", "pending", 1),
    ]
    assert_rows_equal(
        overdue_df.select("txn_id", "due_date", "posting_status", "working_days_over"),
        expected,
    )


def test_backlog_counts_txns_as_open_until_posted_and_aged_after_seven_days(run):
    rows = [
        make_txn("a", "2020-06-01", "2020-06-10", "1.00"),
        make_txn(None, "2020-06-09", None, "-10.00"),
        make_txn("no amount", "2020-06-10", "2020-06-11"),
        make_txn("same day", "2020-06-09", "2020-06-09", "100.00"),
        make_txn("undated", None, None, "100.00"),
    ]
    expected = [
        ("2020-06-08", 1, "1.00", 0),
        ("2020-06-09", 2, "-9.00", 1),
        ("2020-06-10", 2, "-10.00", 0),
        ("2020-06-11", 1, "-10.00", 0),
    ]
    calendar_rows = calendar("2020-06-08", "2020-06-11")
    assert_rows_equal(
        run(delays.unposted_backlog, raw_txns=rows, work_calendar=calendar_rows),
        expected,
    )


def test_txn_history_skips_duplicate_and_unchanged_messages(run):
    def make_message(msg_id, msg_type, txn_id, text):
        return (
            msg_id,
            msg_type,
            f"2021-01-0{msg_id}",
            f"2021-02-0{9 - msg_id}",
            *make_txn(txn_id, text=text),
        )

    payloads = [
        ("pending", "a", "X"),
        ("pending", "a", "X  "),
        ("posted", "a", "X"),
        ("pending", "a", "X"),
    ]
    payloads += [("posted", "b", "X"), ("withdrawn", "b", None), ("posted", None, "X")]
    feed = [
        make_message(msg_id, *payload) for msg_id, payload in enumerate(payloads, 1)
    ]
    expected = [
        ("a", 1, 1, "2021-01-01", "2021-01-03", False),
        ("a", 2, 3, "2021-01-03", "2021-01-04", False),
        ("a", 3, 4, "2021-01-04", None, True),
        ("b", 1, 5, "2021-01-05", "2021-01-06", False),
        ("b", 2, 6, "2021-01-06", None, False),
    ]
    history_df = run(gold.txn_history, txn_feed=feed + feed[2:3])
    assert_rows_equal(
        history_df.select(
            "txn_id", "version_no", "msg_id", "valid_from", "valid_to", "is_current"
        ),
        expected,
    )


def test_reconciliation_accounts_for_every_raw_row_by_month(run):
    rows = [
        make_txn("copy", "2020-01-05", amount="1.00", text=text)
        for text in ("A B", "A B ", "A  B")
    ]
    rows += [
        make_txn("clash", date, amount="10.00")
        for date in ("2020-01-31", "2020-01-31", "2020-02-01")
    ]
    rows += [
        make_txn("X" * 37, "2020-02-02", amount="100.00"),
        make_txn(None, "2020-02-30"),
        make_txn(None, "2020-02-30"),
    ]
    expected = [
        ("2020-01", 5, 0, 2, 2, 1, "23.00", "1.00"),
        ("2020-02", 2, 1, 1, 0, 0, "110.00", "0.00"),
        ("unknown", 2, 0, 0, 0, 2, "0.00", "0.00"),
    ]
    assert_rows_equal(run(profiling.layer_reconciliation, raw_txns=rows), expected)


def test_customer_activity_reports_longest_gap_and_streak(run):
    dates = [
        "2020-02-28",
        "2020-02-29",
        "2020-02-29",
        "2020-03-01",
        "2020-03-11",
        "2020-03-12",
        None,
    ]
    rows = [make_txn(made=date, amount="2.00") for date in dates]
    rows += [
        make_txn(made="2020-01-01", amount="-1.00", customer="c"),
        make_txn(customer="D"),
        make_txn(customer=None),
    ]
    expected = [
        ("C", "14.00", 5, 7, "2020-02-28", "2020-03-12", 10, 3),
        ("c", "-1.00", 1, 1, "2020-01-01", "2020-01-01", None, 1),
        ("D", None, 0, 1, None, None, None, 0),
    ]
    assert_rows_equal(run(customers.customer_activity, raw_txns=rows), expected)


def test_cohort_retention_starts_at_first_txn_within_calendar_range(run):
    txn_dates = {
        "A": ["2019-12-31", "2020-01-01"],
        "B": ["2019-12-01", "2020-02-01", "2020-02-02"],
    }
    txn_dates["C"] = ["1999-01-01", "2020-01-31"]
    rows = [
        make_txn(made=date, amount="1.00", customer=key)
        for key, dates in txn_dates.items()
        for date in dates
    ]
    expected = [
        ("2019-12", 0, 2, 2, 1.0, "2.00"),
        ("2019-12", 1, 1, 2, 0.5, "1.00"),
        ("2019-12", 2, 1, 2, 0.5, "2.00"),
        ("2020-01", 0, 1, 1, 1.0, "1.00"),
    ]
    calendar_rows = calendar("2019-12-01", "2020-02-29")
    assert_rows_equal(
        run(customers.cohort_retention, raw_txns=rows, work_calendar=calendar_rows),
        expected,
    )


def test_deciles_rank_by_spend_then_key_with_nulls_last(run):
    spend = {"b": "5.00", "a": "5.00", "c": None, "d": "-1.00"}
    rows = [
        make_txn(made=date, amount=spend[key], customer=key)
        for key in spend
        for date in ("2019-08-20", "2020-08-20")
    ]
    deciles_df = run(
        panel.panel_spend_deciles,
        raw_txns=rows,
        work_calendar=calendar("2020-08-24", "2020-08-30"),
    )
    expected = [
        ("a", 4, "5.00", 1, 1, "5.00"),
        ("b", 4, "5.00", 2, 3, "10.00"),
        ("d", 4, "-1.00", 3, 6, "9.00"),
        ("c", 4, None, 4, 8, "9.00"),
    ]
    assert_rows_equal(deciles_df.filter("n = 4"), expected)


def test_rules_conflict_when_one_creates_or_removes_a_match_for_another(run):
    rules = [("pair", 1, "AB"), ("x", 2, "X"), ("b", 3, "B")]
    rows = [make_txn(text=text) for text in ("AXB", "AXB", "AXXB", "AB", "X", None)]
    expected = [(1, 2, 3, 2, "AXB"), (1, 3, 1, 1, "AB"), (2, 3, 0, 0, None)]
    assert_rows_equal(
        run(cleaning.rule_order_conflicts, raw_txns=rows, clean_rules=rules), expected
    )


def test_like_for_like_growth_excludes_new_and_churned_customers(run):
    spend = [
        ("stays", 2019, "100.00"),
        ("stays", 2020, "150.00"),
        ("left", 2019, "100.00"),
        ("joined", 2020, "650.00"),
    ]
    rows = [
        make_txn(made=f"{year}-08-20", amount=amount, customer=key)
        for key, year, amount in spend
    ]
    growth_df = run(
        panel.panel_growth_index,
        raw_txns=rows,
        work_calendar=calendar("2020-08-24", "2020-08-30"),
    )
    assert_rows_equal(
        growth_df,
        [
            ("2020-08-30", n, 1, "150.00", "100.00", 0.5, 3.0)
            for n in (4, 9, 13, 26, 52)
        ],
    )


def test_unusual_spend_requires_ten_times_prior_mean_and_minimum_history(run):
    spend = {
        "exactly": ["1.00", "3.00", "20.00"],
        "nearly": ["1.00", "3.00", "19.99"],
        "new": ["1.00", "500.00"],
    }
    daily_spend = [
        (key, after("2020-01-01", i), amount)
        for key in spend
        for i, amount in enumerate(spend[key])
    ]
    rows = [
        make_txn(made=date, amount=amount, customer=key)
        for key, date, amount in daily_spend
    ]
    unusual_days_df = run(customers.unusual_spend_days, {"min_days": 2}, raw_txns=rows)
    assert_rows_equal(unusual_days_df, [("exactly", "2020-01-03", "20.00", 2, 2.0)])
