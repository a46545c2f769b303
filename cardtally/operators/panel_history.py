"""The customer panel for many week-end dates at once.

A year of weekly panels has 520 overlapping periods, and each transaction falls in about 200 of them.
To avoid duplicating it for each one, running totals (prefix sums) are computed per customer at every period
boundary, and a period's measures are the difference between two running totals.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    from_json,
    inline,
    lead,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from cardtally import schemas
from cardtally.functions.money import growth_rate, total, sum_amount_if
from cardtally.operators.calendars import PanelWindow
from cardtally.operators.customers import aggregate_daily_spend
from cardtally.operators.day_slices import DaySlices
from cardtally.operators.shaping import conform_to_schema, create_local_df

_PERIOD_TYPE = (
    "array<struct<week_end: date, n: smallint, curr: array<int>, prev: array<int>>>"
)


def _compute_running_totals(txns_df: DataFrame, slices: DaySlices) -> DataFrame:
    """Compute each customer's running ``totals`` at the end of every slice, starting from their ``first_slice``.

    Regardless of transaction volume, a customer has one row per day going into the window function
    and one array element per slice in the result.
    """
    date_window = Window.partitionBy("cust_key").orderBy("txn_date")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = struct(
        F.sum("day_amt").over(running_window).alias("amt"),
        count("day_amt").over(running_window).alias("priced_days"),
        count("*").over(running_window).alias("days"),
        F.sum("txn_cnt").over(running_window).alias("txns"),
    )
    run_length = lead("slice_no", 1, len(slices)).over(date_window) - col("slice_no")
    daily_df = aggregate_daily_spend(slices.assign(txns_df), "slice_no").withColumns(
        {"totals": totals, "held_for": run_length}
    )
    runs = sort_array(collect_list(struct("slice_no", "held_for", "totals")))
    forward_filled = flatten(
        transform(runs, lambda run: array_repeat(run["totals"], run["held_for"]))
    )
    grouped = daily_df.filter("held_for > 0").groupBy("cust_key")
    return grouped.agg(
        F.min("slice_no").alias("first_slice"), forward_filled.alias("totals")
    )


def _period_total(period_col: str, measure: str) -> Column:
    """Return the total of ``measure`` over slices ``period_col[0]`` to ``period_col[1]``, inclusive."""
    end_total = f"get(totals, {period_col}[1] - first_slice).{measure}"
    prior_total = f"get(totals, {period_col}[0] - 1 - first_slice).{measure}"
    return expr(f"coalesce({end_total}, 0) - coalesce({prior_total}, 0)")


def _build_customer_windows(
    txns_df: DataFrame, windows: Sequence[PanelWindow]
) -> DataFrame:
    """Build one row per customer and window, from which ``_period_total`` computes either year's measures."""
    slices = DaySlices(
        period for window in windows for period in (window.current, window.previous)
    )
    periods = [
        {
            "week_end": window.curr_end.isoformat(),
            "n": window.n,
            "curr": slices.covering(*window.current),
            "prev": slices.covering(*window.previous),
        }
        for window in windows
    ]
    return _compute_running_totals(txns_df, slices).select(
        "*", inline(from_json(lit(json.dumps(periods)), _PERIOD_TYPE))
    )


def build_weekly_panels(
    txns_df: DataFrame, windows: Sequence[PanelWindow]
) -> DataFrame:
    """Build the panel rows for all ``windows``, which may have different week-end dates."""
    members_df = _build_customer_windows(txns_df, windows).filter(
        (_period_total("curr", "days") > 0) & (_period_total("prev", "days") > 0)
    )
    measures = {
        "total_spent_amt": when(
            _period_total("curr", "priced_days") > 0, _period_total("curr", "amt")
        ),
        "total_active_days": _period_total("curr", "days"),
        "total_txn_cnt": _period_total("curr", "txns"),
    }
    return conform_to_schema(
        members_df.withColumns(measures),
        schemas.PANEL,
        rename={"week_end": "last_day_of_curr_wk"},
    )


def _compute_yearly_measures(
    txns_df: DataFrame, windows: Sequence[PanelWindow]
) -> DataFrame:
    return _build_customer_windows(txns_df, windows).withColumns(
        {
            "now": _period_total("curr", "days") > 0,
            "before": _period_total("prev", "days") > 0,
            "amt_now": _period_total("curr", "amt"),
            "amt_before": _period_total("prev", "amt"),
        }
    )


def compute_growth_index(
    txns_df: DataFrame, windows: Sequence[PanelWindow]
) -> DataFrame:
    """Compute year-on-year spend growth for the panel and the whole portfolio, per window with active customers."""
    is_member = col("now") & col("before")
    grouped = (
        _compute_yearly_measures(txns_df, windows)
        .filter("now OR before")
        .groupBy("week_end", "n")
    )
    return grouped.agg(
        count_if(is_member).alias("panel_cnt"),
        sum_amount_if(is_member, "amt_now").alias("panel_amt"),
        sum_amount_if(is_member, "amt_before").alias("panel_prev_amt"),
        growth_rate(
            sum_amount_if(is_member, "amt_now"), sum_amount_if(is_member, "amt_before")
        ).alias("panel_growth"),
        growth_rate(total("amt_now"), total("amt_before")).alias("portfolio_growth"),
    )


def compute_customer_flows(
    txns_df: DataFrame, windows: Sequence[PanelWindow]
) -> DataFrame:
    """Compute the count and spend of customers retained, gained and lost year on year, per window."""
    active_curr = col("now")
    active_prev = col("before")
    grouped = (
        _compute_yearly_measures(txns_df, windows)
        .filter(active_curr | active_prev)
        .groupBy("week_end", "n")
    )
    flows_df = grouped.agg(
        count_if(active_curr & active_prev).alias("kept_cnt"),
        count_if(~active_prev).alias("gained_cnt"),
        count_if(~active_curr).alias("lost_cnt"),
        sum_amount_if(active_curr & active_prev, "amt_now").alias("kept_amt"),
        sum_amount_if(~active_prev, "amt_now").alias("gained_amt"),
        sum_amount_if(~active_curr, "amt_before").alias("lost_amt"),
    )
    key_schema = schemas.record(week_end=schemas.DATE, n=schemas.SHORT)
    windows_df = create_local_df(
        txns_df.sparkSession,
        [(window.curr_end, window.n) for window in windows],
        key_schema,
    )
    return windows_df.join(flows_df, key_schema.names, "left").fillna(0)
