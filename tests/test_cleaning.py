"""Tests for cleaning rules and both cleaning methods. All phone numbers and postcodes are synthetic."""

from __future__ import annotations

import re
import time

import pytest
from pyspark.sql.functions import lit

from cardtally import schemas
from cardtally.operators import cleaning, similarity
from cardtally.operators.rule_mining import suggest_rules
from cardtally.operators.rules import STANDARD_RULES, Rule, validate_rules, read_rules
from cardtally.plans import cleaning as jobs
from cardtally.plans import lookups
from cardtally.plans.layers import Layers
from cardtally.sources.catalog import publish_view, read_global_view
from cardtally.sources.inputs import read_input
from tests.support import assert_rows_equal, collect_multiset, get_final_plan, frame

STANDARD_CASES = {
    "CAFE GBR": "CAFE",
    "CAFE LUX": "CAFE LUX",
    "CAFE GBR LTD": "CAFE GBR LTD",
    "CAFE IRL GBR": "CAFE IRL",
    "CAFE 020-7946-0018 GBR": "CAFE ",
    "CAFE 01632 960123 LUX": "CAFE LUX",
    "CAFE LS14AP GBR": "CAFE ",
    "CAFE 020 7946 0018 EC2A 4NE LUX": "CAFE  LUX",
    "REF 123456789012": "REF 12",
    "cafe ls1 4ap gbr": "cafe ls1 4ap gbr",
    "02079460018": "",
    None: None,
}


def texts(spark, descriptions):
    return frame(
        spark,
        schemas.BRONZE,
        [{"txn_id": value, "txn_desc": value} for value in descriptions],
    )


@pytest.mark.parametrize("method", cleaning.CLEANING_METHODS)
def test_cleaning_methods_agree_on_standard_rules(spark, method):
    silver_df = cleaning.to_silver(texts(spark, STANDARD_CASES), STANDARD_RULES, method)
    assert dict(silver_df.select("txn_id", "desc_cleaned").collect()) == STANDARD_CASES


def test_checkpoint_method_skips_non_positive_priorities_and_applies_one_rule_per_priority(
    spark,
):
    rules = [
        Rule(1, "a", 0, "a"),
        Rule(2, "b", 5, "b"),
        Rule(3, "c", 5, "c"),
        Rule(4, "d", 9, "d"),
    ]
    cleaned_df = cleaning.clean_by_rule_table(
        texts(spark, ["abcd", "ac", "a", None]), rules
    )
    expected = [("ac", 9, 2), ("a", 5, 1), ("a", 0, 0), (None, 0, 0)]
    assert_rows_equal(
        cleaned_df.select("desc_cleaned", "regex_chkpt", "step_cnt"), expected
    )


def test_applying_rules_stepwise_matches_checkpoint_method(spark):
    df = texts(spark, STANDARD_CASES).withColumn("regex_chkpt", lit(0))
    for _ in STANDARD_RULES:
        df = cleaning.apply_next_rule(df, STANDARD_RULES)
    assert (
        dict(df.selectExpr("txn_id", "replace(txn_desc, '  ', ' ')").collect())
        == STANDARD_CASES
    )


@pytest.mark.parametrize("method", cleaning.CLEANING_METHODS)
def test_large_rule_set_is_planned_quickly_and_applied_in_order(spark, method):
    rules = [Rule(number, None, number, f"^<{number}>") for number in range(1, 2001)]
    start_time = time.monotonic()
    silver_df = cleaning.to_silver(texts(spark, ["<1><250><2000><3>x"]), rules, method)
    assert time.monotonic() - start_time < 10
    assert silver_df.first().desc_cleaned == "<3>x"


def test_patterns_are_not_interpreted_as_sql(spark):
    rules = [Rule(1, None, -(2**31), r"'\)\\ -- é"), Rule(2, None, 2, r"\$\{x}")]
    assert (
        cleaning.to_silver(texts(spark, ["a')\\ -- é${x}b"]), rules)
        .first()
        .desc_cleaned
        == "ab"
    )


def test_fixpoint_iterates_until_each_description_converges(spark):
    cleaned_df = cleaning.clean_to_fixpoint(
        texts(spark, ["x" * 100, " " * 64, "y", ""]), [Rule(1, "last", 1, "x$")]
    )
    assert_rows_equal(
        cleaned_df.select("desc_cleaned", "pass_cnt"),
        [("", 100), (" ", 6), ("y", 0), ("", 0)],
    )


def test_find_frequent_keys_respects_limit(spark):
    keys_df = spark.range(1000).selectExpr("string(IF(id < 600, id % 3, id)) AS key")
    assert_rows_equal(
        similarity.find_frequent_keys(keys_df, "key", at_most=5),
        [("0", 200), ("1", 200), ("2", 200)],
    )


def test_silver_plan_has_one_scan_and_no_shuffle_regardless_of_split_count(
    spark, cluster_like, awkward_dir
):
    for session in (spark, cluster_like):
        plan = get_final_plan(Layers(session, awkward_dir).silver())
        assert plan.count("Scan ") == 1 and "Exchange" not in plan


def test_invalid_rules_are_quarantined_with_reason(spark, awkward_dir, warehouse):
    lookups.load_rules(spark, awkward_dir, warehouse)
    quarantine_df = spark.table(f"{warehouse.namespace}.cleaning_rules_quarantine")
    assert dict(quarantine_df.select("rule_name", "reject_reason").collect()) == {
        "unclosed": "regex_invalid",
        "empty": "regex_missing",
        "missing": "regex_missing",
        "unranked": "priority_missing",
        None: "priority_missing",
    }


def test_load_rule_file_preserves_spaces_and_backslashes(spark, warehouse, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_bytes(
        b'name,priority,regex\r\ntail,2, END *$\r\ndigits,1,"\\d{2,}"\r\nunquoted,3,x{1,2}\r\nlast,soon,y'
    )
    assert_rows_equal(
        lookups.load_rule_file(warehouse, str(path)),
        [(1, "digits", 1, r"\d{2,}"), (2, "tail", 2, " END *$")],
    )
    quarantine_df = spark.table(f"{warehouse.namespace}.cleaning_rules_quarantine")
    reasons = dict(quarantine_df.select("rule_name", "reject_reason").collect())
    assert reasons == {"unquoted": "malformed_line", "last": "malformed_line"}


def test_validate_rules_handles_large_table(spark):
    rules_df = spark.range(150_000).selectExpr(
        "'r' AS rule_name", "int(-id % 120000) AS priority", "'x' AS regex"
    )
    valid_df, rejected_df = validate_rules(rules_df)
    assert (
        valid_df.filter("rule_no = priority + 120000").count()
        == valid_df.count()
        == 120_000
        and rejected_df.isEmpty()
    )


@pytest.mark.parametrize("job", [jobs.silver_transactions, jobs.silver_by_checkpoint])
def test_silver_view_is_visible_to_other_sessions(spark, awkward_dir, job):
    silver_df = job(spark, awkward_dir, view="shared_silver")
    assert collect_multiset(
        read_global_view(spark.newSession(), "shared_silver")
    ) == collect_multiset(silver_df, *schemas.SILVER.names)


def test_unshared_view_is_session_scoped(spark):
    assert publish_view(spark.range(3), "private_rows", shared=False).count() == 3
    assert not spark.newSession().catalog.tableExists("private_rows")


def test_rule_change_backfill_applies_new_rules_to_silver_table(
    spark, awkward_dir, warehouse
):
    jobs.rule_change_backfill(spark, awkward_dir, warehouse)
    next_rules = read_rules(read_input(spark, awkward_dir, "clean_rules_next"))
    expected_df = cleaning.to_silver(Layers(spark, awkward_dir).bronze(), next_rules)
    assert collect_multiset(
        spark.table(f"{warehouse.namespace}.silver_txns")
    ) == collect_multiset(expected_df)


def test_suggested_rules_match_injected_noise_but_not_merchant_names(spark):
    merchants = [f"{name} BAKERY" for name in ("ALDER", "BIRCH", "CEDAR", "DAMSON")]
    noisy = [f"{name} TILL {till}" for name in merchants for till in (1, 22)] + [
        f"P*Y(1) {name}" for name in merchants[:3]
    ]
    cleaned_df = frame(
        spark,
        "desc_cleaned string, txn_cnt long",
        [(text, 1) for text in [*merchants, *noisy, "", None]],
    )
    suggestions_df = suggest_rules(cleaned_df).select(
        "suggestion_no", "regex", "spellings_merged"
    )
    assert_rows_equal(
        suggestions_df,
        [
            (1, "(?<![^ ])TILL +[0-9]+(?![^ ])", 8),
            (2, r"(?<![^ ])P\*Y\([0-9]+\)(?![^ ])", 3),
        ],
    )


def test_suggested_rules_report_correct_merged_spelling_counts(spark, data_dir):
    def normalise_spaces(text):
        return re.sub(" +", " ", text).strip(" ")

    cleaned_rows = (
        Layers(spark, data_dir)
        .silver()
        .select("desc_cleaned")
        .dropna()
        .distinct()
        .collect()
    )
    spellings = {normalise_spaces(row.desc_cleaned) for row in cleaned_rows} - {""}
    suggestions = (
        jobs.suggest_cleaning_rules(spark, data_dir).orderBy("suggestion_no").collect()
    )
    merged_counts = [
        len(spellings)
        - len({normalise_spaces(re.sub(row.regex, "", text)) for text in spellings})
        for row in suggestions
    ]
    assert suggestions
    assert (
        [row.spellings_merged for row in suggestions]
        == merged_counts
        == sorted(merged_counts, reverse=True)
    )
