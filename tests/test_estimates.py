"""Tests that estimates and samples stay within their error bounds when compared with exact results."""

from __future__ import annotations

import bisect
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from cardtally.operators import sketches
from cardtally.operators.calendars import PanelWindow
from cardtally.operators.customers import customer_sample
from cardtally.plans import customers, estimates
from cardtally.plans.layers import Layers
from cardtally.plans.layers_sql import IN_CURRENT, WINDOWS, bronze, calendar
from cardtally.plans.merchants_sql import MERCHANT_DIRECTORY
from cardtally.plans.panel_sql import PANEL_CUSTOMER_FLOWS
from tests.support import collect_multiset, day, run_sql

WINDOW_CUSTOMERS_SQL = f"""WITH {bronze()}, {calendar()}, {WINDOWS}
SELECT curr_end, n, count(cust_key) AS txn_cnt, count(DISTINCT cust_key) AS customer_cnt
FROM windows LEFT JOIN bronze ON {IN_CURRENT} GROUP BY curr_end, n"""


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def tables(request, spark, cluster_like):
    """Return the Spark session and data directory for each test dataset."""
    return (
        cluster_like if request.param == "awkward_dir" else spark
    ), request.getfixturevalue(request.param)


def test_approx_window_customers_within_error_bounds(tables):
    exact = {
        (row["curr_end"], row["n"]): row
        for row in run_sql(tables[1], WINDOW_CUSTOMERS_SQL).to_pylist()
    }
    estimated = estimates.approx_window_customers(*tables).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        expected = exact[row.week_end, row.n]
        assert row.txn_cnt == expected["txn_cnt"]
        assert row.customer_estimate == pytest.approx(
            expected["customer_cnt"], rel=0.03
        )


def test_approx_panel_size_within_error_bounds(tables):
    exact = {
        (row["week_end"], row["n"]): row
        for row in run_sql(tables[1], PANEL_CUSTOMER_FLOWS).to_pylist()
    }
    estimated = estimates.approx_panel_size(*tables).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        expected = exact[row.week_end, row.n]
        union_size = (
            expected["kept_cnt"] + expected["gained_cnt"] + expected["lost_cnt"]
        )
        assert 0 <= row.both_estimate <= row.either_estimate
        assert (row.either_estimate, row.both_estimate) == pytest.approx(
            (union_size, expected["kept_cnt"]), abs=0.05 * union_size
        )


def test_customer_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    window = PanelWindow(
        4, day("2020-08-03"), day("2020-08-30"), day("2019-08-03"), day("2019-08-30")
    )

    def generate_txns(start_id: int, end_id: int, txn_date: dt.date):
        return spark.range(start_id, end_id).selectExpr(
            "string(id) AS cust_key", f"DATE '{txn_date}' AS txn_date"
        )

    txns_df = generate_txns(0, 300_000, window.prev_start).unionByName(
        generate_txns(200_000, 600_000, window.curr_end)
    )
    sketches_df = sketches.build_customer_sketches(
        txns_df, [window.current, window.previous]
    ).cache()
    [size] = sketches.estimate_panel_size(sketches_df, [window]).collect()
    assert sketches_df.agg(F.max(length("customers"))).first()[0] < 17_000
    assert (size.either_estimate, size.both_estimate) == pytest.approx(
        (600_000, 100_000), abs=0.03 * 600_000
    )


def test_approx_amount_quantiles_within_error_bounds(tables):
    amounts_by_month = {}
    for row in (
        Layers(*tables)
        .bronze()
        .select("txn_date", "txn_amt")
        .dropna()
        .orderBy("txn_amt")
        .collect()
    ):
        amounts_by_month.setdefault(row.txn_date.isoformat()[:7], []).append(
            row.txn_amt
        )
    estimated = estimates.approx_amount_quantiles(*tables).collect()
    assert len(estimated) == len(amounts_by_month) * len(estimates.PERCENTS)
    for row in estimated:
        amounts = amounts_by_month[row.txn_month]
        estimate = row.amount_estimate
        min_rank = bisect.bisect_left(amounts, estimate) + 1
        max_rank = bisect.bisect_right(amounts, estimate)
        target_rank = len(amounts) * row.pct / 100
        tolerance = 0.002 * len(amounts) + 1
        assert row.txn_cnt == len(amounts)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_approx_frequent_merchants_within_error_bounds(tables):
    exact = {
        row["merchant"]: row["txn_cnt"]
        for row in run_sql(tables[1], MERCHANT_DIRECTORY).to_pylist()
    }
    total = sum(exact.values())
    estimated = {
        row.merchant: row
        for row in estimates.approx_frequent_merchants(*tables).collect()
    }
    assert {
        merchant for merchant, count in exact.items() if count >= 0.005 * total
    } <= estimated.keys()
    for merchant, row in estimated.items():
        assert row.total_cnt == total and exact[merchant] >= 0.004 * total
        assert row.txn_estimate == pytest.approx(exact[merchant], abs=0.001 * total)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "IF(id % 200 = 0, 'even', IF(id < 2011, 'early', IF(id > 398420, 'too rare', hex(id))))"
    frequent_df = sketches.estimate_frequent_values(
        spark.range(0, 400_000, 1, 3).selectExpr(f"{value_expr} AS name"), "name", 0.005
    )
    assert dict(frequent_df.select("name", "txn_estimate").collect()) == pytest.approx(
        {"even": 2000, "early": 2000}, abs=400
    )


def test_sample_includes_all_rows_for_each_sampled_customer(tables):
    population = collect_multiset(Layers(*tables).bronze())
    sample = collect_multiset(customers.customer_sample(*tables))
    all_keys = {row[-1] for row in population} - {None}
    sampled_keys = {row[-1] for row in sample}
    assert sampled_keys <= all_keys
    assert sample == {
        row: count for row, count in population.items() if row[-1] in sampled_keys
    }
    assert (
        abs(len(sampled_keys) - len(all_keys) / 10)
        <= 1.2 * math.sqrt(len(all_keys)) + 1
    )


def test_sampling_depends_only_on_key_and_seed(spark):
    def sample_keys(count, seed):
        return set(
            collect_multiset(
                customer_sample(
                    spark.range(count).selectExpr("string(id) AS cust_key"), 0.1, seed
                )
            )
        )

    assert (
        sample_keys(500, 1)
        == {key for key in sample_keys(5000, 1) if int(key[0]) < 500}
        != sample_keys(500, 2)
    )
