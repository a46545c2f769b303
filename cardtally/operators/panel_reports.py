"""Reports built on the customer panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from cardtally.functions.money import growth_rate, coalesce_to_zero, total
from cardtally.operators.calendars import PanelWindow
from cardtally.operators.ordering import GroupOrder
from cardtally.operators.panel import (
    select_member_transactions,
    build_panel_with_previous_year,
)

MEASURES = ("spent_amt", "active_days", "txn_cnt")


def compare_year_on_year(
    txns_df: DataFrame, windows: Sequence[PanelWindow]
) -> DataFrame:
    """Return the panel with prior-year measures, plus spend growth where prior-year spend is positive."""
    spend_growth = growth_rate(col("total_spent_amt"), col("prev_spent_amt"))
    return build_panel_with_previous_year(txns_df, windows).withColumn(
        "spend_growth", spend_growth
    )


def diff_panels(old_panel_df: DataFrame, new_panel_df: DataFrame) -> DataFrame:
    """Return the rows that differ between two panels for the same week, as 'entered', 'dropped' or 'restated'."""
    measures = struct(*(col(f"total_{name}").alias(name) for name in MEASURES))
    old, new = col("old"), col("new")
    joined_df = old_panel_df.select("cust_key", "n", measures.alias("old")).join(
        new_panel_df.select("cust_key", "n", measures.alias("new")),
        ["cust_key", "n"],
        "full_outer",
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        "cust_key",
        "n",
        when(old.isNull(), "entered")
        .when(new.isNull(), "dropped")
        .otherwise("restated")
        .alias("change_kind"),
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in MEASURES
            for side in ("old", "new")
        ),
    )


def compute_spend_deciles(panel_df: DataFrame) -> DataFrame:
    """Compute exact ranks, deciles and running spend within each ``n``, ordered by descending spend."""
    spend = col("total_spent_amt")
    spend_order = GroupOrder(["n"], ["unpriced", "negated", "cust_key"])
    customers_df = spend_order.cut(
        panel_df.select(
            "cust_key",
            "n",
            spend,
            spend.isNull().alias("unpriced"),
            (-spend).alias("negated"),
        )
    )
    ranked_df = spend_order.running_sums(
        customers_df, spend_rank=lit(1), running_spent_amt=coalesce_to_zero(spend)
    )
    customer_counts_df = customers_df.groupBy("n").agg(count("*").alias("customer_cnt"))
    return ranked_df.join(broadcast(customer_counts_df), "n").select(
        "cust_key",
        "n",
        spend,
        "spend_rank",
        expr("CAST(1 + (10 * (spend_rank - 1)) DIV customer_cnt AS INT)").alias(
            "decile"
        ),
        coalesce_to_zero("running_spent_amt").alias("running_spent_amt"),
    )


def panel_transactions(
    silver_df: DataFrame, members_df: DataFrame, windows: Sequence[PanelWindow]
) -> DataFrame:
    """Return the silver transactions that contribute to each panel row, for the customers in ``members_df``."""
    return (
        select_member_transactions(silver_df, members_df, windows)
        .filter("in_current")
        .select("n", *silver_df.columns)
    )


def merchant_panel(
    txns_df: DataFrame, members_df: DataFrame, windows: Sequence[PanelWindow]
) -> DataFrame:
    """Aggregate sales to panel members by ``merchant`` and ``n``, for the current and previous periods."""
    customer_aggs, merchant_aggs = [], []
    for prefix, in_period in (
        ("curr", col("in_current")),
        ("prev", col("in_previous")),
    ):
        amt_col = f"{prefix}_amt"
        cnt_col = f"{prefix}_txn_cnt"
        customer_aggs += [
            F.sum(when(in_period, col("txn_amt"))).alias(amt_col),
            count_if(in_period).alias(cnt_col),
        ]
        merchant_aggs += [
            total(amt_col).alias(amt_col),
            F.sum(cnt_col).alias(cnt_col),
            count_if(col(cnt_col) > 0).alias(f"{prefix}_customer_cnt"),
        ]
    sales_df = (
        select_member_transactions(txns_df, members_df, windows)
        .groupBy("merchant", "n", "cust_key")
        .agg(*customer_aggs)
    )
    return sales_df.groupBy("merchant", "n").agg(*merchant_aggs)
