"""Naive Bayes classifier that predicts spending categories from the words of a cleaned description.

Naive Bayes is fitted in one aggregation, is robust to noisy and conflicting labels, and falls back to the
most common category for a text with no known words. The model is a table of weights per word and category
and is applied with a join, so the vocabulary size is unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_union,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    log,
    log1p,
    map_from_entries,
    regexp_extract_all,
    sqrt,
    struct,
    upper,
    when,
)

from cardtally.functions.evaluation import evaluate_once
from cardtally.functions.text import trim_trailing
from cardtally.operators.cleaning import clean_by_fold
from cardtally.operators.joins import skew_join
from cardtally.operators.rules import Rule
from cardtally.operators.shaping import drop_nulls

WORD_PATTERN = r"[^\p{Z}\s\p{Punct}0-9]+"
# This token is added to every text, so its weight is the category's unnormalized prior.
BIAS_TOKEN = ""
SMOOTHING = 0.1


def _explode_words() -> Column:
    words = regexp_extract_all(upper("desc_cleaned"), lit(WORD_PATTERN), 0)
    return explode(array_union(words, lit([BIAS_TOKEN]))).alias("word")


def _clean_labels(labels: DataFrame) -> DataFrame:
    return drop_nulls(labels, "txn_desc", "category").select(
        trim_trailing("txn_desc").alias("txn_desc"), "category"
    )


def train(labels: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Fit a table of ``word``, ``category`` and ``weight`` from raw ``txn_desc`` values labelled with ``category``."""
    if _clean_labels(labels).isEmpty():
        raise ValueError("there are no labelled descriptions to learn from")
    grouped_labels = clean_by_fold(_clean_labels(labels), rules).groupBy(
        "desc_cleaned", "category"
    )
    # Take the square root of the counts so the largest chains do not bias generic words like LTD towards their category.
    examples = grouped_labels.agg(sqrt(count("*")).alias("weight"))
    return (
        examples.select("*", _explode_words())
        .groupBy("word", "category")
        .agg(F.sum("weight").alias("weight"))
    )


def predict(model: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Add the most likely ``category`` for each ``desc_cleaned`` and its probability as ``confidence``."""
    is_word = col("word") != BIAS_TOKEN
    log_gains = map_from_entries(
        collect_list(struct("category", log1p(col("weight") / SMOOTHING)))
    )
    word_gains = model.filter(is_word).groupBy("word").agg(log_gains.alias("gains"))
    smoothed_total = F.sum(when(is_word, col("weight")).otherwise(0)) + SMOOTHING * (
        word_gains.count() + 1
    )
    prior = F.sum(when(~is_word, col("weight")))
    category_stats = model.groupBy("category").agg(
        log(prior).alias("prior"), log(SMOOTHING / smoothed_total).alias("per_word")
    )

    words = cleaned.select("desc_cleaned").distinct().select("*", _explode_words())
    texts = skew_join(words, word_gains, "word", how="left").groupBy("desc_cleaned")
    texts = texts.agg(collect_list("gains").alias("found"))
    texts = texts.withColumn(
        "categories",
        category_stats.agg(collect_list(struct(*category_stats.columns))).scalar(),
    )
    score_sql = "aggregate(found, c.prior, (so_far, gains) -> so_far + c.per_word + nvl(gains[c.category], 0))"
    scored = texts.withColumn(
        "scores",
        evaluate_once(
            expr(f"transform(categories, c -> ({score_sql} AS score, c.category))")
        ),
    )
    confidence = expr(
        "1 / aggregate(scores, 0D, (odds, other) -> odds + exp(other.score - best.score))"
    )
    with_top_score = scored.withColumn("best", array_max("scores"))
    predictions = with_top_score.select(
        "desc_cleaned", "best.category", confidence.alias("confidence")
    )
    joined = skew_join(cleaned, predictions, "desc_cleaned")
    return joined.select(*cleaned.columns, "category", "confidence")


def evaluate(
    predictions: DataFrame, train_labels: DataFrame, test_labels: DataFrame
) -> DataFrame:
    """Compute ``accuracy`` on the test labels whose description has a prediction and is not in the training set."""
    unseen = predictions.join(
        _clean_labels(train_labels).select("txn_desc").distinct(),
        "txn_desc",
        "left_anti",
    )
    test_rows = skew_join(
        _clean_labels(test_labels).withColumnRenamed("category", "label"),
        unseen,
        "txn_desc",
    )
    is_correct = (col("label") == col("category")).cast("int")
    return test_rows.agg(
        count("*").alias("test_cnt"), avg(is_correct).alias("accuracy")
    )
