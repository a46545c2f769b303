"""Jobs that analyse customer histories and payment patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardtally.operators import customers, payments, subscriptions
from cardtally.operators.merchants import merchant_rows, with_merchant
from cardtally.plans.layers import Layers
from cardtally.sources.tables import Warehouse

JOBS = (
    "customer_activity",
    "customer_rolling_spend",
    "unusual_spend_days",
    "cohort_retention",
    "customer_sample",
    "recurring_payments",
    "subscription_price_changes",
    "double_charges",
    "refund_matching",
)


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's lifetime activity, including inactive customers."""
    return customers.customer_activity(Layers(spark, data_dir).bronze())


def customer_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 4-week and 52-week spend and activity per customer and transaction date."""
    return customers.compute_rolling_spend(Layers(spark, data_dir).bronze())


def unusual_spend_days(
    spark: SparkSession, data_dir: str, factor: int = 10, min_days: int = 10
) -> DataFrame:
    """Find days when a customer's spend far exceeds their average, which may indicate fraud or data entry errors."""
    return customers.find_unusual_spend_days(
        customer_rolling_spend(spark, data_dir), factor, min_days
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention, with customers grouped into cohorts by the month of their first transaction."""
    layers = Layers(spark, data_dir)
    return customers.cohort_retention(layers.bronze(), layers.days)


def customer_sample(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Write a deterministic sample of customers with all their rows, so per-customer metrics stay exact."""
    sample = customers.customer_sample(Layers(spark, data_dir).bronze(), fraction, seed)
    return (warehouse or Warehouse.scratch(spark)).replace_table(
        "customer_sample", sample
    )


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriptions: three or more equal charges by one merchant, 27 to 33 days apart."""
    return payments.recurring_payments(Layers(spark, data_dir).merchant_rows())


def subscription_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscription price changes in the union of the extract and the standing mandate transactions."""
    layers = Layers(spark, data_dir)
    txns = merchant_rows(
        layers.bronze().union(Layers(spark, data_dir, "mandate_txns").bronze()),
        layers.rules,
    )
    return subscriptions.detect_price_changes(payments.recurring_payments(txns))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double charges: the same customer, merchant, amount and date with different transaction ids."""
    return payments.double_charges(Layers(spark, data_dir).merchant_rows())


def refund_matching(
    spark: SparkSession, data_dir: str, within_days: int = 90
) -> DataFrame:
    """Match each refund in gold to the latest prior purchase with the same amount, customer and merchant."""
    txns = with_merchant(Layers(spark, data_dir).distinct_silver(), "desc_cleaned")
    return payments.match_refunds(txns, within_days)
