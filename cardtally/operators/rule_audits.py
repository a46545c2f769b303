"""Audits of how cleaning rules affect the data, used to decide which rules to add, reorder or retire.

Most functions take ``descriptions``, the distinct descriptions with their ``txn_cnt``, so that each
description is processed once regardless of how often it occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    posexplode_outer,
    replace,
    right,
    size,
    transform,
    trim,
    when,
)

from cardtally import schemas
from cardtally.functions.evaluation import evaluate_once, to_sql_literal
from cardtally.functions.text import delete_matches, first_match
from cardtally.operators.cleaning import (
    build_rule_dispatch_sql,
    cleaned_by_checkpoint,
    cleaned_text,
    matches,
    trace_rules,
)
from cardtally.operators.rules import Rule
from cardtally.operators.shaping import create_local_df

# Maps each extractable description field to the name of the rule that matches it, in extraction order.
FIELD_RULES = {
    "phone": "phone_number",
    "postcode": "post_code",
    "country": "country_suffix",
}
PHONE_DIGITS = 10


def match_rules(
    df: DataFrame, rules: Sequence[Rule], column: str = "txn_desc", after: int = 0
) -> DataFrame:
    """Return one row per input row and matching rule with a priority above ``after``.

    Adds ``rule_no`` (0 if no rule matches), ``rule_name``, ``match_cnt`` and ``is_first``.
    """
    match_count_exprs = [
        f"struct({rule.rule_no}, {to_sql_literal(rule.rule_name)}, regexp_count({column}, {to_sql_literal(rule.regex)}))"
        for rule in rules
        if rule.priority > after
    ]
    match_counts = _array(match_count_exprs).cast(
        "array<struct<rule_no: int, rule_name: string, match_cnt: int>>"
    )
    exploded_matches = posexplode_outer(
        F.filter(match_counts, lambda rule: rule["match_cnt"] > 0)
    ).alias("place", "match")
    return df.select("*", exploded_matches).select(
        *df.columns,
        coalesce("match.rule_no", lit(0)).alias("rule_no"),
        "match.rule_name",
        coalesce("match.match_cnt", lit(0)).alias("match_cnt"),
        col("place").eqNullSafe(0).alias("is_first"),
    )


def rows_needing_cleaning(bronze: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return silver rows that still match a rule, with the ``first_rule_no`` and ``rule_cnt`` of the matching rules."""
    matching_rule_nos = _array(
        [f"IF({matches('desc_cleaned', rule)}, {rule.rule_no}, NULL)" for rule in rules]
    )
    return (
        bronze.withColumn(
            "desc_cleaned", evaluate_once(cleaned_text("txn_desc", rules))
        )
        .withColumn(
            "rule_nos",
            evaluate_once(array_compact(matching_rule_nos.cast("array<int>"))),
        )
        .filter(size("rule_nos") > 0)
        .selectExpr(
            *schemas.SILVER.names,
            "array_min(rule_nos) AS first_rule_no",
            "size(rule_nos) AS rule_cnt",
        )
    )


def _array(elements: Sequence[str]) -> Column:
    return expr(f"array({', '.join(elements)})")


def _trace_cleaning_steps(
    descriptions: DataFrame, rules: Sequence[Rule], by_checkpoint: bool
) -> DataFrame:
    traced = descriptions.withColumn(
        "walk", evaluate_once(trace_rules("txn_desc", rules, by_checkpoint))
    )
    step_no = col("place") + 1
    text_after = coalesce(get("walk.steps", step_no)["text_before"], "walk.text")
    return traced.select("*", posexplode("walk.steps").alias("place", "step")).select(
        *descriptions.columns,
        step_no.alias("step_no"),
        "step.*",
        text_after.alias("text_after"),
    )


def cleaning_trace(descriptions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per description and step of the checkpoint method."""
    first_match_sql = build_rule_dispatch_sql(
        rules,
        lambda rule: f"get(regexp_extract_all(text_before, {to_sql_literal(rule.regex)}, 0), 0)",
    )
    return _trace_cleaning_steps(descriptions, rules, by_checkpoint=True).select(
        "txn_desc",
        "step_no",
        "rule_no",
        expr(build_rule_dispatch_sql(rules, lambda rule: rule.priority))
        .cast("int")
        .alias("priority"),
        "text_before",
        "text_after",
        expr(first_match_sql).cast("string").alias("first_match"),
    )


def rule_effects(descriptions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return per-rule deletion metrics under the fold method, with zeros for rules that change nothing."""
    chars_removed = length("text_before") - length("text_after")
    changes = _trace_cleaning_steps(descriptions, rules, by_checkpoint=False).filter(
        chars_removed > 0
    )
    effects = changes.groupBy("rule_no").agg(
        F.sum("txn_cnt").alias("rows_changed"),
        count("*").alias("descriptions_changed"),
        F.sum(chars_removed * col("txn_cnt")).alias("chars_removed"),
        F.sum(when(trim("text_after") == "", col("txn_cnt"))).alias("rows_emptied"),
    )
    all_rules = create_local_df(descriptions.sparkSession, rules, schemas.RULE).select(
        "rule_no", "rule_name"
    )
    return all_rules.join(effects, "rule_no", "left").fillna(0)


def rule_order_conflicts(descriptions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each pair of rules (numbered from 1), count the descriptions whose result depends on their order.

    Order can only matter if one of the two rules changes the text, so the second rule is evaluated
    only after the few first rules that do.
    """

    def apply_each_rule(text: Column) -> Column:
        return array(*(delete_matches(text, rule.regex) for rule in rules)).cast(
            "array<string>"
        )

    original = col("txn_desc")
    first_idx = col("first")
    second_idx = col("second")
    after_one_rule = col("after_one")
    after_two_rules = col("after_two")
    second_rule_results = transform(
        after_one_rule, lambda text: when(text != original, apply_each_rule(text))
    )
    pair_results = (
        descriptions.withColumn("after_one", evaluate_once(apply_each_rule(original)))
        .withColumn("after_two", evaluate_once(second_rule_results))
        .select("*", posexplode(after_two_rules).alias("first", "then"))
        .select("*", posexplode("then").alias("second", "in_order"))
    )
    reverse_order_result = coalesce(after_two_rules[second_idx], after_one_rule)[
        first_idx
    ]
    is_canonical_pair = (first_idx < second_idx) | after_two_rules[second_idx].isNull()
    conflicts = (
        pair_results.filter(
            (col("in_order") != reverse_order_result) & is_canonical_pair
        )
        .groupBy(
            (least(first_idx, second_idx) + 1).alias("rule_a"),
            (greatest(first_idx, second_idx) + 1).alias("rule_b"),
        )
        .agg(
            F.sum("txn_cnt").alias("txn_cnt"),
            count("*").alias("description_cnt"),
            F.min(original).alias("example_desc"),
        )
    )
    later_rules = create_local_df(descriptions.sparkSession, rules[1:], schemas.RULE)
    all_pairs = later_rules.selectExpr(
        "explode(sequence(1, rule_no - 1)) AS rule_a", "rule_no AS rule_b"
    )
    return all_pairs.join(conflicts, ["rule_a", "rule_b"], "left").fillna(0)


def cleaning_method_diff(descriptions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the descriptions that the fold and checkpoint methods clean differently, with both results."""
    return (
        descriptions.withColumn(
            "by_all_rules", evaluate_once(cleaned_text("txn_desc", rules))
        )
        .withColumn(
            "by_checkpoint", evaluate_once(cleaned_by_checkpoint("txn_desc", rules))
        )
        .filter(col("by_all_rules") != col("by_checkpoint"))
        .select("txn_desc", "by_all_rules", "by_checkpoint", "txn_cnt")
    )


def description_fields(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Extract the ``FIELD_RULES`` fields from ``txn_desc`` into columns, leaving the rest in ``remainder``."""
    remainder = col("remainder")
    df = df.withColumn("remainder", col("txn_desc"))
    for field, rule_name in FIELD_RULES.items():
        if regex := next(
            (rule.regex for rule in rules if rule.rule_name == rule_name), None
        ):
            df = df.withColumns(
                {
                    field: first_match(remainder, regex),
                    "remainder": delete_matches(remainder, regex),
                }
            )
        else:
            df = df.withColumn(field, lit(None).cast("string"))
    return df.withColumns(
        {
            "phone": right(delete_matches("phone", "[^0-9]"), lit(PHONE_DIGITS)),
            "postcode": replace("postcode", lit(" ")),
            "country": replace("country", lit(" ")),
        }
    )
