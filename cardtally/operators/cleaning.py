"""Silver layer: clean transaction descriptions using a table of regex rules.

Two methods are supported. ``fold`` applies every rule once, in order. ``checkpoint`` applies the first
matching rule whose priority is above the row's checkpoint, advances the checkpoint to that priority and
repeats, so it skips priorities of 0 or less and applies at most one rule per priority. Both finish by
replacing each double space with a single space. Each method is a single expression: it needs no key or
shuffle, and Spark prunes it from plans that do not use the text.

The expressions are built as SQL and passed to Spark in one call, regardless of the number of rules.
A ``text`` argument is also a SQL expression, such as a column name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, size

from cardtally import schemas
from cardtally.functions.evaluation import to_sql_literal
from cardtally.functions.text import squeeze_spaces
from cardtally.operators.joins import skew_join
from cardtally.operators.rules import Rule

# Up to this many rules are nested into one generated expression; more are applied in a loop.
MAX_NESTED_RULES = 32


def matches(text: str, rule: Rule) -> str:
    """Return a SQL predicate that checks whether ``rule`` matches ``text``."""
    return f"rlike({text}, {to_sql_literal(rule.regex)})"


def applied(text: str, rule: Rule) -> str:
    """Return SQL that removes all matches of ``rule`` from ``text``."""
    return f"regexp_replace({text}, {to_sql_literal(rule.regex)}, '')"


def build_rule_dispatch_sql(
    rules: Sequence[Rule], value_fn: Callable[[Rule], object]
) -> str:
    """Build SQL that binary-searches on ``rule_no`` and evaluates only that rule's ``value_fn`` expression."""
    if len(rules) <= 1:
        return str(value_fn(rules[0])) if rules else "NULL"
    lower = rules[: len(rules) // 2]
    upper = rules[len(rules) // 2 :]
    return f"IF(rule_no < {upper[0].rule_no}, {build_rule_dispatch_sql(lower, value_fn)}, {build_rule_dispatch_sql(upper, value_fn)})"


def _build_fold_sql(rules: Sequence[Rule], initial_sql: str, step_sql: str) -> str:
    rule_nos = ", ".join(str(rule.rule_no) for rule in rules)
    return (
        f"aggregate(array({rule_nos}), {initial_sql}, (state, rule_no) -> {step_sql})"
        if rules
        else initial_sql
    )


def _build_apply_rules_sql(text: str, rules: Sequence[Rule]) -> str:
    if len(rules) <= MAX_NESTED_RULES:
        return reduce(applied, rules, text)
    return _build_fold_sql(
        rules, text, build_rule_dispatch_sql(rules, lambda rule: applied("state", rule))
    )


def cleaned_text(text: str, rules: Sequence[Rule]) -> Column:
    """Return ``text`` cleaned with the fold method."""
    return squeeze_spaces(expr(_build_apply_rules_sql(text, rules)))


def trace_rules(text: str, rules: Sequence[Rule], by_checkpoint: bool = True) -> Column:
    """Apply the rules to ``text`` and record each step, without collapsing spaces.

    Returns a struct of the final ``text``, the final ``checkpoint`` and a ``steps`` array holding the
    ``rule_no`` and input text (``text_before``) of each rule applied.
    """
    state_template = "named_struct('text', {}, 'checkpoint', {}, 'steps', {})"
    initial_state = state_template.format(
        text, 0, "CAST(array() AS array<struct<rule_no: int, text_before: string>>)"
    )

    def build_condition(rule: Rule) -> str:
        match_sql = matches("state.text", rule)
        return (
            f"state.checkpoint < {rule.priority} AND {match_sql}"
            if by_checkpoint
            else match_sql
        )

    next_state = state_template.format(
        build_rule_dispatch_sql(rules, lambda rule: applied("state.text", rule)),
        build_rule_dispatch_sql(rules, lambda rule: rule.priority),
        "concat(state.steps, array(named_struct('rule_no', rule_no, 'text_before', state.text)))",
    )
    return expr(
        _build_fold_sql(
            rules,
            initial_state,
            f"IF({build_rule_dispatch_sql(rules, build_condition)}, {next_state}, state)",
        )
    )


def cleaned_by_checkpoint(text: str, rules: Sequence[Rule]) -> Column:
    """Return ``text`` cleaned with the checkpoint method."""
    return squeeze_spaces(trace_rules(text, rules)["text"])


CLEANING_METHODS = {"fold": cleaned_text, "checkpoint": cleaned_by_checkpoint}


def clean_by_fold(
    df: DataFrame, rules: Sequence[Rule], column: str = "txn_desc"
) -> DataFrame:
    """Add ``desc_cleaned`` using the fold method."""
    return df.withColumn("desc_cleaned", cleaned_text(column, rules))


def clean_by_rule_table(bronze: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``desc_cleaned`` using the checkpoint method, along with the final ``regex_chkpt`` and ``step_cnt``."""
    return bronze.withColumn("_walk", trace_rules("txn_desc", rules)).select(
        *bronze.columns,
        squeeze_spaces("_walk.text").alias("desc_cleaned"),
        col("_walk.checkpoint").alias("regex_chkpt"),
        size("_walk.steps").alias("step_cnt"),
    )


def to_silver(
    bronze: DataFrame, rules: Sequence[Rule], method: str = "fold"
) -> DataFrame:
    """Return one silver row per bronze row, cleaned with one of ``CLEANING_METHODS``."""
    cleaned_desc = CLEANING_METHODS[method]("txn_desc", rules).alias("desc_cleaned")
    return bronze.select(
        [
            cleaned_desc if name == "desc_cleaned" else name
            for name in schemas.SILVER.names
        ]
    )


def join_cleaned(
    bronze: DataFrame, cleaned: DataFrame, join_key: str = "txn_desc"
) -> DataFrame:
    """Build silver rows by joining bronze to pre-cleaned descriptions, which must be unique on ``join_key``."""
    lookup = cleaned.select(join_key, "desc_cleaned")
    return skew_join(bronze, lookup, join_key, how="left").select(schemas.SILVER.names)


def with_first_matching_rule(
    df: DataFrame, rules: Sequence[Rule], column: str = "txn_desc", after: str | int = 0
) -> DataFrame:
    """Add the ``rule_no`` of the first matching rule with priority above ``after`` (a column or number), or null."""
    match_exprs = [
        f"IF({after} < {rule.priority} AND {matches(column, rule)}, {rule.rule_no}, NULL)"
        for rule in rules
    ]
    return df.withColumn(
        "rule_no", expr(f"coalesce({', '.join([*match_exprs, 'int(NULL)'])})")
    )


def apply_next_rule(
    df: DataFrame,
    rules: Sequence[Rule],
    column: str = "txn_desc",
    checkpoint: str = "regex_chkpt",
) -> DataFrame:
    """Run one step of the checkpoint method: update the text and checkpoint, and add the applied ``rule_no``."""
    updates = {
        column: build_rule_dispatch_sql(rules, lambda rule: applied(column, rule)),
        checkpoint: build_rule_dispatch_sql(rules, lambda rule: rule.priority),
    }
    return with_first_matching_rule(df, rules, column, checkpoint).withColumns(
        {
            name: expr(f"IF(rule_no IS NULL, {name}, {value})")
            for name, value in updates.items()
        }
    )


def clean_to_fixpoint(
    df: DataFrame, rules: Sequence[Rule], column: str = "txn_desc"
) -> DataFrame:
    """Repeat the fold method until the text converges; add ``desc_cleaned`` and ``pass_cnt``.

    Any pass that changes the text shortens it, so the text length bounds the number of passes. Each row
    iterates independently and stops evaluating rules once a pass leaves it unchanged.
    """
    state_template = "named_struct('text', {}, 'before', {}, 'passes', {})"
    next_state = state_template.format(
        f"replace({_build_apply_rules_sql('run.text', rules)}, '  ', ' ')",
        "run.text",
        "run.passes + 1",
    )
    final_state = expr(
        f"aggregate(sequence(0, length({column})), {state_template.format(column, 'string(NULL)', 0)}, "
        f"(run, nth) -> IF(run.text <=> run.before, run, {next_state}))"
    )
    output_cols = {
        "desc_cleaned": col("_settled.text"),
        "pass_cnt": col("_settled.passes") - 1,
    }
    return (
        df.withColumn("_settled", final_state).withColumns(output_cols).drop("_settled")
    )
