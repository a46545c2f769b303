"""Merchant extraction and reports. A merchant name is a cleaned description with normalised case and whitespace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    min_by,
    nullif,
    row_number,
    struct,
)

from cardtally.functions.evaluation import evaluate_once
from cardtally.functions.money import total
from cardtally.functions.text import merchant_name
from cardtally.operators.calendars import look_up_week_end
from cardtally.operators.cleaning import cleaned_text
from cardtally.operators.components import connected_components
from cardtally.operators.joins import skew_join
from cardtally.operators.rule_audits import description_fields
from cardtally.operators.rules import Rule
from cardtally.operators.shaping import drop_nulls
from cardtally.scratch import materialize


def _null_if_empty(name: Column) -> Column:
    return evaluate_once(nullif(name, lit("")))


def with_merchant(df: DataFrame, cleaned_desc: Column | str) -> DataFrame:
    """Add a ``merchant`` column derived from the cleaned description, or null if the name is empty."""
    return df.withColumn("merchant", _null_if_empty(merchant_name(cleaned_desc)))


def merchant_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Derive ``merchant`` from txn_desc and drop rows that have no merchant."""
    return drop_nulls(with_merchant(df, cleaned_text("txn_desc", rules)), "merchant")


def merchant_directory(txns_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``merchant_rows`` to one row per merchant, with spelling and customer counts and spend."""
    return txns_df.groupBy("merchant").agg(
        count_distinct("txn_desc").alias("spelling_cnt"),
        count("*").alias("txn_cnt"),
        count_distinct("cust_key").alias("customer_cnt"),
        total("txn_amt").alias("total_amt"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )


def weekly_top_merchants(
    txns_df: DataFrame, calendar_df: DataFrame, top_n: int
) -> DataFrame:
    """Return each week's ``top_n`` merchants by spend. Each task shuffles only its local top N for ranking."""
    grouped = drop_nulls(look_up_week_end(txns_df, calendar_df), "week_end").groupBy(
        "week_end", "merchant"
    )
    sales_df = grouped.agg(
        total("txn_amt").alias("total_amt"),
        count("*").alias("txn_cnt"),
        count_distinct("cust_key").alias("customer_cnt"),
    )
    rank_window = Window.partitionBy("week_end").orderBy(desc("total_amt"), "merchant")
    ranked_df = sales_df.select(
        "week_end",
        row_number().over(rank_window).alias("spend_rank"),
        *sales_df.columns[1:],
    )
    return ranked_df.filter(col("spend_rank") <= top_n)


def merchant_clusters(descriptions_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per merchant with its cluster: the connected component of names linked by shared phone numbers."""
    parsed_df = description_fields(merchant_rows(descriptions_df, rules), rules)
    merchant_phones_df = materialize(
        parsed_df.groupBy("merchant", "phone").agg(F.sum("txn_cnt").alias("txn_cnt"))
    )

    # Linking each name to one hub per phone number yields the same components as linking every pair.
    with_phone_df = drop_nulls(merchant_phones_df, "phone")
    hubs_df = with_phone_df.groupBy("phone").agg(F.min("merchant").alias("hub"))
    components_df = connected_components(
        skew_join(with_phone_df, hubs_df, "phone").select("merchant", "hub")
    )

    merchants_df = (
        merchant_phones_df.groupBy("merchant")
        .agg(F.sum("txn_cnt").alias("txn_cnt"))
        .join(components_df.withColumnRenamed("node", "merchant"), "merchant", "left")
        .withColumn("root", coalesce("root", "merchant"))
    )
    clusters_df = merchants_df.groupBy("root").agg(
        min_by("merchant", struct(-col("txn_cnt"), "merchant")).alias("cluster_name"),
        count("*").alias("merchant_cnt"),
        F.sum("txn_cnt").alias("cluster_txn_cnt"),
    )
    return skew_join(merchants_df, clusters_df, "root").drop("root", "txn_cnt")
