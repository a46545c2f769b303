"""Predict how many working days a transaction will take to post.

The delay depends mostly on the merchant, and the median minimizes absolute error. The model is therefore
a table of medians at several levels of granularity, and each merchant uses the most specific level with
enough history. The table is joined rather than broadcast, so it scales to any number of merchants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, raise_error

from cardtally.functions.text import merchant_name
from cardtally.operators.delay_reports import compute_delay_stats
from cardtally.operators.joins import skew_join

# (level, SQL deriving its segment from the merchant name, minimum transaction count), most specific first.
LEVELS = (
    ("merchant", "merchant", 30),
    ("first_word", "substring_index(merchant, ' ', 1)", 2),
    ("last_word", "substring_index(merchant, ' ', -1)", 30),
)
OVERALL = "overall"


def _merchant() -> Column:
    return coalesce(merchant_name("txn_desc"), lit("")).alias("merchant")


def train(gold: DataFrame) -> DataFrame:
    """Fit a table of ``level``, ``segment``, ``txn_cnt`` and ``median_delay`` from non-negative posting delays."""
    counts = (
        gold.filter(col("delay") >= 0)
        .groupBy(_merchant(), "delay")
        .agg(count("*").alias("txn_cnt"))
    )
    key_exprs = [
        f"named_struct('level', '{level}', 'segment', {segment_sql}, 'needed', {min_txn_cnt})"
        for level, segment_sql, min_txn_cnt in (*LEVELS, (OVERALL, "''", 1))
    ]
    stats = compute_delay_stats(
        counts.withColumn("key", expr(f"explode(array({', '.join(key_exprs)}))")), "key"
    )
    return stats.filter("txn_cnt >= key.needed").select(
        "key.level", "key.segment", "txn_cnt", "median_delay"
    )


def _overall_median(model: DataFrame) -> Column:
    median = model.filter(col("level") == OVERALL).select("median_delay").scalar()
    return coalesce(
        median, raise_error("there was no posted transaction to learn delays from")
    )


def predict(model: DataFrame, gold: DataFrame) -> DataFrame:
    """Add ``predicted_delay``, which depends only on the cleaned ``txn_desc``."""
    merchants = gold.select(_merchant()).distinct()
    for level, segment_sql, _ in LEVELS:
        medians = model.filter(col("level") == level).select(
            "segment", col("median_delay").alias(f"by_{level}")
        )
        merchants = merchants.withColumn("segment", expr(segment_sql)).join(
            medians, "segment", "left"
        )
    predicted_delay = coalesce(
        *(f"by_{level}" for level, _, _ in LEVELS), _overall_median(model)
    )
    predictions = merchants.select(
        "merchant", predicted_delay.cast("double").alias("predicted_delay")
    )
    return skew_join(gold.select("*", _merchant()), predictions, "merchant").drop(
        "merchant"
    )


def evaluate(model: DataFrame, scored: DataFrame) -> DataFrame:
    """Compute the mean absolute error against ``actual_delay`` for the model and an overall-median baseline."""
    test_rows = scored.filter("actual_delay >= 0").withColumn(
        "baseline", _overall_median(model)
    )
    return test_rows.selectExpr(
        "count(*) AS test_cnt",
        "avg(abs(predicted_delay - actual_delay)) AS mean_abs_error",
        "avg(abs(baseline - actual_delay)) AS baseline_mean_abs_error",
    )
