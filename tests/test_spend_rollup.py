"""Tests that the spend rollup computes exact subtotals without materializing each one per customer."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from cardtally import schemas
from cardtally.functions.money import total
from cardtally.operators.delay_reports import ROLLUP_LABELS, spend_rollup
from tests.support import collect_multiset, frame

MONTH_AND_DAY_TYPE_BY_DATE = {
    "2020-01-03": ("2020-01", "working"),
    "2020-01-04": ("2020-01", "nonworking"),
    "2020-01-20": ("2020-01", "unknown"),
    "2020-02-03": ("2020-02", "working"),
    None: ("unknown", "unknown"),
}
SPEED_BY_DELAY = {
    -1: "backward",
    0: "same_day",
    1: "normal",
    3: "normal",
    4: "slow",
    None: "unknown",
}
TXN_SCHEMA = "cust_key string, txn_date date, delay int, txn_amt decimal(10,2)"


@pytest.fixture(scope="module")
def calendar(cluster_like):
    return frame(
        cluster_like,
        schemas.CALENDAR_FLAGS,
        [("2020-01-03", "N"), ("2020-01-04", "Y"), ("2020-02-03", "N")],
    )


def get_aggregate_group_counts(node):
    """Return the number of groups produced by each aggregate node in an executed plan."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return get_aggregate_group_counts(node.executedPlan())
    if name.endswith("QueryStage"):
        return get_aggregate_group_counts(node.plan())
    node_counts = (
        [node.metrics().apply("numOutputRows").value()]
        if name.endswith("Aggregate")
        else []
    )
    children = node.children()
    return node_counts + [
        count
        for i in range(children.size())
        for count in get_aggregate_group_counts(children.apply(i))
    ]


def test_rollup_matches_cube_with_distinct_customer_counts(cluster_like, calendar):
    rows = [
        (
            customer,
            txn_date,
            delay,
            amount,
            *MONTH_AND_DAY_TYPE_BY_DATE[txn_date],
            SPEED_BY_DELAY[delay],
        )
        for i, (txn_date, delay) in enumerate(
            product(MONTH_AND_DAY_TYPE_BY_DATE, SPEED_BY_DELAY)
        )
        for customer, amount in [
            ("pooled", "99999999.99"),
            (f"own{i}", None),
            (f"few{i % 7}", "-2.50"),
            (None, "1"),
        ]
    ]
    txns = frame(
        cluster_like,
        f"{TXN_SCHEMA}, txn_month string, day_kind string, posting_speed string",
        rows + rows[::3],
    )
    cube = (
        txns.cube(*ROLLUP_LABELS)
        .agg(F.count("*"), count_distinct("cust_key"), total("txn_amt"))
        .fillna("all")
    )
    assert collect_multiset(
        spend_rollup(txns.drop(*ROLLUP_LABELS).repartition(3), calendar)
    ) == collect_multiset(cube)


def test_aggregate_cardinality_is_bounded_by_customer_months_plus_totals(
    cluster_like, calendar
):
    customer_cnt = 200
    rows = product(
        map(str, range(customer_cnt)),
        ["2020-01-03", "2020-01-04"],
        SPEED_BY_DELAY,
        ["1.00"],
    )
    summary = spend_rollup(frame(cluster_like, TXN_SCHEMA, rows).coalesce(1), calendar)
    summary_rows = summary.collect()
    assert len(summary_rows) == 36 and {row.customer_cnt for row in summary_rows} == {
        customer_cnt
    }
    assert max(
        get_aggregate_group_counts(summary._jdf.queryExecution().executedPlan())
    ) <= 2 * customer_cnt + len(summary_rows)
