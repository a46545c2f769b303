"""Validate and number cleaning rules in Spark, and collect them for use as literals in query plans.

A literal pattern is compiled once per task, whereas a pattern joined in from a table would be
recompiled for every row and rule.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from cardtally import schemas
from cardtally.functions import patterns
from cardtally.functions.csv_lines import MALFORMED_LINE
from cardtally.operators.ordering import number_rows
from cardtally.operators.shaping import (
    ValidationResult,
    conform_to_schema,
    split_by_reject_reason,
)


class Rule(NamedTuple):
    """A validated cleaning rule: a Java regular expression whose matches are deleted."""

    rule_no: int
    rule_name: str | None
    priority: int
    regex: str


STANDARD_RULES = (
    Rule(1, "phone_number", 1, patterns.PHONE_PATTERN),
    Rule(2, "post_code", 2, patterns.POSTCODE_PATTERN),
    Rule(3, "country_suffix", 3, patterns.COUNTRY_PATTERN),
)


def validate_rules(raw_rules: DataFrame) -> ValidationResult:
    """Return deduplicated valid and rejected rules, numbering valid ones by priority, name (nulls last) and pattern."""
    valid, rejected = _split_valid_rules(raw_rules)
    numbered = number_rows(valid.distinct(), [_execution_order()], "rule_no")
    return ValidationResult(
        conform_to_schema(numbered, schemas.RULE), rejected.distinct()
    )


def read_rules(raw_rules: DataFrame) -> list[Rule]:
    """Collect the rules that ``validate_rules`` accepts, with the same numbering, for building a query plan."""
    (sorted_rules,) = (
        _split_valid_rules(raw_rules)
        .accepted.agg(sort_array(collect_set(_execution_order())))
        .first()
    )
    return [
        Rule(rule_no, rule.rule_name, rule.priority, rule.regex)
        for rule_no, rule in enumerate(sorted_rules, 1)
    ]


def _execution_order() -> Column:
    return struct(
        "priority", isnull("rule_name").alias("unnamed"), "rule_name", "regex"
    )


def _split_valid_rules(raw_rules: DataFrame) -> ValidationResult:
    malformed_line = (
        col(MALFORMED_LINE)
        if MALFORMED_LINE in raw_rules.columns
        else lit(None).cast("string")
    )
    reject_reason = (
        when(malformed_line.isNotNull(), MALFORMED_LINE)
        .when(isnull("priority"), "priority_missing")
        .when(expr("nvl(regex, '') = ''"), "regex_missing")
        .when(
            expr("try_reflect('java.util.regex.Pattern', 'compile', regex) IS NULL"),
            "regex_invalid",
        )
    )
    valid, rejected = split_by_reject_reason(
        raw_rules.withColumn("regex", coalesce(malformed_line, "regex")), reject_reason
    )
    return ValidationResult(
        valid.select(schemas.RAW_RULE.names),
        rejected.select(schemas.REJECTED_RULE.names),
    )
