"""Jobs that list and rank merchants and find relationships between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardtally.operators import affinity, merchants, similarity
from cardtally.plans.layers import Layers

JOBS = (
    "merchant_directory",
    "weekly_top_merchants",
    "merchant_clusters",
    "merchant_affinity",
    "similar_merchants",
)


def merchant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each merchant with its spelling, transaction and customer counts, total spend and first and last dates."""
    return merchants.merchant_directory(Layers(spark, data_dir).merchant_rows())


def weekly_top_merchants(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """List the merchants with the highest spend in each week of the calendar."""
    layers = Layers(spark, data_dir)
    return merchants.weekly_top_merchants(layers.merchant_rows(), layers.calendar, top)


def merchant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants by shared phone numbers, naming each cluster after its member with the most transactions."""
    layers = Layers(spark, data_dir)
    return merchants.merchant_clusters(layers.descriptions(), layers.rules)


def merchant_affinity(
    spark: SparkSession, data_dir: str, min_customers: int = 3, min_share: float = 0.01
) -> DataFrame:
    """Find merchant pairs that share many customers, and compute the lift of each pair."""
    return affinity.merchant_affinity(
        Layers(spark, data_dir).merchant_rows(), min_customers, min_share
    )


def similar_merchants(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find all pairs of merchant names with high trigram similarity, such as truncated or misspelt variants."""
    layers = Layers(spark, data_dir)
    names = merchants.merchant_rows(layers.descriptions(), layers.rules).select(
        "merchant"
    )
    return similarity.find_similar_names(names, threshold).toDF(
        "merchant_a", "merchant_b", "similarity"
    )
