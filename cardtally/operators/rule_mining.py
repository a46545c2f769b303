"""Mine new cleaning rules from the noise that the current rules miss.

A phrase is treated as noise if deleting it turns one spelling into another existing spelling, for many
unrelated merchants. Phrases are generalised to patterns in which a digit sequence matches any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from cardtally.functions.evaluation import evaluate_once
from cardtally.functions.text import delete_matches, normalise_spaces
from cardtally.operators.joins import skew_join
from cardtally.operators.ordering import number_rows
from cardtally.parallel import repartition_across_cores
from cardtally.scratch import materialize


def _shape_to_regex(shape: Column) -> Column:
    """Build a whole-word regex from a phrase shape, in which 0 is a placeholder for one or more digits."""
    escaped = regexp_replace(shape, r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    generalised = replace(
        replace(escaped, lit(" "), lit(" +")), lit("0"), lit("[0-9]+")
    )
    return concat(lit("(?<![^ ])"), generalised, lit("(?![^ ])"))


def _extract_phrase_shapes(spellings: DataFrame, max_words: int) -> DataFrame:
    """Return one row per spelling and distinct ``shape``, a word n-gram with each digit sequence replaced by 0."""
    words = col("words")

    def build_ngrams_at(_: Column, index: Column) -> Column:
        return array(
            *(
                array_join(F.slice(words, index + 1, size), " ")
                for size in range(1, max_words + 1)
            )
        )

    tokenised = spellings.withColumn(
        "words", evaluate_once(split(regexp_replace("spelling", "[0-9]+", "0"), " "))
    )
    return tokenised.withColumn(
        "shape", explode(array_distinct(flatten(transform(words, build_ngrams_at))))
    )


def suggest_rules(
    cleaned: DataFrame,
    min_merchants: int = 3,
    min_confirmed_share: float = 0.25,
    max_words: int = 2,
) -> DataFrame:
    """Rank patterns by how many spellings they would merge, given rows of ``desc_cleaned`` and ``txn_cnt``.

    A spelling is a cleaned description with normalised spaces. A deletion is confirmed if the remainder
    is a known spelling. A pattern is suggested if at least ``min_confirmed_share`` of its deletions are
    confirmed, across at least ``min_merchants`` distinct first words. Each pattern is applied to every
    spelling it matches, so ``spellings_merged`` is the exact reduction in distinct spellings.
    """
    normalised = cleaned.withColumn(
        "spelling", evaluate_once(normalise_spaces("desc_cleaned"))
    ).filter("spelling <> ''")
    spellings = materialize(
        normalised.groupBy("spelling").agg(F.sum("txn_cnt").alias("txn_cnt"))
    )

    phrases = _extract_phrase_shapes(
        repartition_across_cores(spellings, "spelling"), max_words
    ).select("shape", "spelling", "txn_cnt")
    frequent_shapes = (
        phrases.groupBy("shape").count().filter(col("count") >= min_merchants)
    )
    regexes = frequent_shapes.select(
        "shape", _shape_to_regex(col("shape")).alias("regex")
    )
    # A sort-merge join keeps each pattern's rows contiguous, so the regex is compiled once for all of them.
    matched = skew_join(phrases, regexes.hint("merge"), "shape")
    remainders = matched.withColumn(
        "remainder",
        evaluate_once(normalise_spaces(delete_matches("spelling", col("regex")))),
    )
    remainder_counts = remainders.groupBy("regex", "remainder").agg(
        count("*").alias("spelling_cnt"),
        F.sum("txn_cnt").alias("txn_cnt"),
        F.min("spelling").alias("spelling"),
    )

    known_spellings = spellings.select(
        col("spelling").alias("remainder"), lit(True).alias("confirmed")
    )
    is_confirmed = col("confirmed").isNotNull()
    spelling_cnt = col("spelling_cnt")
    example = F.max(when(is_confirmed, struct("txn_cnt", "spelling", "remainder")))
    grouped_by_regex = skew_join(
        remainder_counts, known_spellings, "remainder", how="left"
    ).groupBy("regex")
    scored = grouped_by_regex.agg(
        F.sum(when(is_confirmed, spelling_cnt).otherwise(spelling_cnt - 1)).alias(
            "spellings_merged"
        ),
        F.sum(spelling_cnt).alias("spellings_matched"),
        (F.sum(when(is_confirmed, spelling_cnt)) / F.sum(spelling_cnt)).alias(
            "confirmed_share"
        ),
        count_distinct(when(is_confirmed, substring_index("remainder", " ", 1))).alias(
            "merchant_cnt"
        ),
        F.sum("txn_cnt").alias("txn_cnt"),
        example["spelling"].alias("example_before"),
        example["remainder"].alias("example_after"),
    )
    meets_thresholds = (col("merchant_cnt") >= min_merchants) & (
        col("confirmed_share") >= min_confirmed_share
    )
    return number_rows(
        scored.filter(meets_thresholds),
        [desc("spellings_merged"), "regex"],
        "suggestion_no",
    )
