"""Detect recurring payments, duplicate charges and refunds per customer and merchant.

Rows are reduced to one per day before any window function, so a window partition has at most one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    struct,
    when,
)

from cardtally.operators.joins import skew_join
from cardtally.operators.shaping import drop_nulls
from cardtally.schemas import TOTAL

PAYMENT_KEY = ("cust_key", "merchant", "txn_amt")


def _filter_charges(txns_df: DataFrame) -> DataFrame:
    return drop_nulls(txns_df, "cust_key", "merchant", "txn_date").filter(
        col("txn_amt") > 0
    )


def recurring_payments(
    txns_df: DataFrame, gap_days: tuple[int, int] = (27, 33), min_charges: int = 3
) -> DataFrame:
    """Find runs of at least ``min_charges`` same-amount charges whose gaps are all in the ``gap_days`` range."""
    date_window = Window.partitionBy(*PAYMENT_KEY).orderBy("txn_date")
    continues_run = (
        datediff("txn_date", lag("txn_date").over(date_window))
        .between(*gap_days)
        .eqNullSafe(True)
    )
    return (
        _filter_charges(txns_df)
        .select(*PAYMENT_KEY, "txn_date")
        .distinct()
        .withColumn("starts_run", when(~continues_run, col("txn_date")))
        .withColumn("first_date", F.max("starts_run").over(date_window))
        .groupBy(*PAYMENT_KEY, "first_date")
        .agg(
            F.max("txn_date").alias("last_date"),
            count("*").cast("int").alias("charge_cnt"),
        )
        .filter(col("charge_cnt") >= min_charges)
    )


def double_charges(txns_df: DataFrame) -> DataFrame:
    """Find same-day, same-amount charges with two or more distinct IDs, and compute the overcharged amount."""
    grouped = drop_nulls(_filter_charges(txns_df), "txn_id").groupBy(
        "cust_key", "txn_date", "merchant", "txn_amt"
    )
    return (
        grouped.agg(
            count_distinct("txn_id").alias("charge_cnt"),
            F.min("txn_id").alias("first_txn_id"),
        )
        .filter(col("charge_cnt") > 1)
        .withColumn(
            "excess_amt", (col("txn_amt") * (col("charge_cnt") - 1)).cast(TOTAL)
        )
    )


def match_refunds(txns_df: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Match each refund to the latest purchase of the opposite amount within the preceding ``lookback_days``.

    ``txns_df`` must have a unique txn_id and a nullable ``merchant`` column.
    """
    amount = col("txn_amt")
    join_keys = ["cust_key", "merchant", "price", "txn_date"]
    with_price_df = drop_nulls(txns_df, "txn_id").withColumn("price", F.abs(amount))
    daily = drop_nulls(with_price_df, *join_keys).groupBy(*join_keys)
    daily = daily.agg(
        F.min(when(amount > 0, col("txn_id"))).alias("id"),
        bool_or(amount < 0).alias("has_refund"),
    )

    purchase = when(col("id").isNotNull(), struct(col("txn_date").alias("day"), "id"))
    date_window = Window.partitionBy(*join_keys[:-1]).orderBy("txn_date")
    days_to_refund = datediff("txn_date", "purchase.day")
    daily = daily.withColumn("purchase", F.max(purchase).over(date_window))
    matches_df = daily.filter(col("has_refund") & (days_to_refund <= lookback_days))
    return skew_join(
        with_price_df.filter(amount < 0), matches_df, *join_keys, how="left"
    ).select(
        col("txn_id").alias("refund_id"),
        "cust_key",
        col("txn_date").alias("refund_date"),
        amount.alias("refund_amt"),
        col("purchase.id").alias("purchase_id"),
        col("purchase.day").alias("purchase_date"),
        days_to_refund.alias("days_to_refund"),
    )
