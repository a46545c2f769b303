"""The customer panel as of a single week-end date.

For each window length ``n``, the panel contains the customers who transacted both in the last ``n`` weeks
and in the same period a year earlier, so its measures are like-for-like. All ``windows`` passed to one
call share a week-end date, so shorter windows are nested within longer ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from cardtally import schemas
from cardtally.operators.calendars import PanelWindow, Period
from cardtally.operators.joins import skew_join
from cardtally.operators.shaping import (
    conform_to_schema,
    filter_period,
    union_all,
    drop_nulls,
)

_WORD_BITS = 64


def get_date_span(windows: Sequence[PanelWindow]) -> Period:
    """Return the earliest and latest dates covered by ``windows``."""
    return min(window.prev_start for window in windows), max(
        window.curr_end for window in windows
    )


def _trailing_measures(
    age_col: str, lengths: Sequence[int], txn_cnt: str
) -> dict[str, Column]:
    """Build array aggregates with one element per window. ``age_col`` holds the days from a row to the window end.

    Active days are tracked in a bitmap with one bit per day, which avoids the extra shuffle of a distinct count.
    """

    def build_active_days_sql(length: int) -> str:
        bit_counts = []
        for start in range(0, length, _WORD_BITS):
            word = f"bit_or(IF({age_col} BETWEEN {start} AND {start + _WORD_BITS - 1}, shiftleft(1L, {age_col} - {start}), 0L))"
            bit_counts.append(
                f"bit_count(shiftleft({word}, {max(0, start + _WORD_BITS - length)}))"
            )
        return " + ".join(bit_counts)

    predicates = [f"{age_col} BETWEEN 0 AND {length - 1}" for length in lengths]
    measures = {
        "spent_amt": [
            f"sum(IF({predicate}, txn_amt, NULL))" for predicate in predicates
        ],
        "active_days": [build_active_days_sql(length) for length in lengths],
        "txn_cnt": [
            f"int(sum(IF({predicate}, {txn_cnt}, 0)))" for predicate in predicates
        ],
    }
    return {
        name: F.expr(f"array({', '.join(exprs)})") for name, exprs in measures.items()
    }


def build_panel_with_previous_year(
    txns_df: DataFrame, windows: Sequence[PanelWindow], txn_cnt: str = "1"
) -> DataFrame:
    """Compute spend, active days and transaction count for both years, per panel customer and ``n``.

    All windows share one scan and one shuffle, with partial aggregation per customer before the shuffle. Measures
    that the caller does not select are pruned. Each input row represents ``txn_cnt`` transactions.
    """
    curr_end = windows[0].curr_end
    prev_end = windows[0].prev_end
    if any(window.curr_end != curr_end for window in windows):
        raise ValueError("the windows of one panel must share their week end")
    filtered_df = filter_period(
        drop_nulls(txns_df, "cust_key"), "txn_date", *get_date_span(windows)
    ).withColumns(
        {
            "age": datediff(lit(curr_end), "txn_date"),
            "prev_age": datediff(lit(prev_end), "txn_date"),
        }
    )
    curr_lengths = [(curr_end - window.curr_start).days + 1 for window in windows]
    prev_lengths = [(prev_end - window.prev_start).days + 1 for window in windows]
    yearly_aggs = {
        "total": _trailing_measures("age", curr_lengths, txn_cnt),
        "prev": _trailing_measures("prev_age", prev_lengths, txn_cnt),
    }
    measures = {
        f"{prefix}_{name}": expr
        for prefix, aggs in yearly_aggs.items()
        for name, expr in aggs.items()
    }
    customers_df = filtered_df.groupBy("cust_key").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    window_weeks = lit([window.n for window in windows]).cast("array<smallint>")
    return (
        customers_df.select("*", posexplode(window_weeks).alias("place", "n"))
        .selectExpr("cust_key", "n", *(f"{name}[place] AS {name}" for name in measures))
        .filter("total_txn_cnt > 0 AND prev_txn_cnt > 0")
    )


def periodic_panel(
    txns_df: DataFrame, windows: Sequence[PanelWindow], txn_cnt: str = "1"
) -> DataFrame:
    """Build the panel: current-period spend, active days and transaction count per customer and ``n``."""
    both_years_df = build_panel_with_previous_year(txns_df, windows, txn_cnt)
    return conform_to_schema(
        both_years_df,
        schemas.PANEL,
        constants={"last_day_of_curr_wk": windows[0].curr_end},
    )


def active_customers(txns_df: DataFrame, windows: Sequence[PanelWindow]) -> DataFrame:
    """Return one row per panel customer with their shortest qualifying window, ``least_n``. All longer ones qualify too."""
    txn_date = col("txn_date")
    filtered_df = filter_period(
        drop_nulls(txns_df, "cust_key"), "txn_date", *get_date_span(windows)
    )
    last_seen_df = filtered_df.groupBy("cust_key").agg(
        F.max(txn_date).alias("last_day"),
        F.max(when(txn_date <= windows[0].prev_end, txn_date)).alias("last_prev_day"),
    )
    qualifying_weeks = [
        when(
            (col("last_day") >= window.curr_start)
            & (col("last_prev_day") >= window.prev_start),
            window.n,
        )
        for window in sorted(windows)
    ]
    return drop_nulls(
        last_seen_df.select("cust_key", coalesce(*qualifying_weeks).alias("least_n")),
        "least_n",
    )


def select_member_transactions(
    txns_df: DataFrame, members_df: DataFrame, windows: Sequence[PanelWindow]
) -> DataFrame:
    """Return panel members' transactions, once per applicable ``n``, flagged ``in_current`` or ``in_previous``."""
    txn_date = col("txn_date")
    window_flags = [
        struct(
            lit(window.n).cast("smallint").alias("n"),
            txn_date.between(*window.current).alias("in_current"),
            txn_date.between(*window.previous).alias("in_previous"),
        )
        for window in windows
    ]
    exploded_df = skew_join(txns_df, members_df, "cust_key").select(
        "*", inline(array(*window_flags))
    )
    return exploded_df.filter("n >= least_n AND (in_current OR in_previous)")


def filter_by_customers(txns_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return the transactions whose ``cust_key`` is in ``customers_df``."""
    return skew_join(txns_df, customers_df, "cust_key", how="left_semi").select(
        txns_df.columns
    )


def window_panel(txns_df: DataFrame, window: PanelWindow) -> DataFrame:
    """Build the panel for a single window."""
    return periodic_panel(txns_df, [window])


def union_panels(*panel_dfs: DataFrame) -> DataFrame:
    """Union panels for different windows or week-end dates into one DataFrame."""
    return union_all(
        conform_to_schema(panel_df, schemas.PANEL) for panel_df in panel_dfs
    )
