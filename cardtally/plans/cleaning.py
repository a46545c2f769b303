"""Jobs that clean transaction descriptions and audit the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardtally import schemas
from cardtally.functions import text
from cardtally.operators import cleaning, rule_audits, rule_mining
from cardtally.operators.rules import read_rules
from cardtally.operators.shaping import conform_to_schema
from cardtally.plans.layers import Layers, StoredLayers
from cardtally.scratch import materialize
from cardtally.sources.catalog import publish_view
from cardtally.sources.inputs import read_input
from cardtally.sources.tables import SnapshotTable, Warehouse

JOBS = (
    "silver_transactions",
    "silver_by_checkpoint",
    "silver_by_dictionary",
    "standard_cleaning",
    "apply_next_rule",
    "clean_to_fixpoint",
    "description_fields",
    "rule_change_backfill",
    "rule_matches",
    "cleaning_trace",
    "rows_needing_cleaning",
    "rule_effects",
    "rule_order_conflicts",
    "cleaning_method_diff",
    "suggest_cleaning_rules",
)


def silver_transactions(
    spark: SparkSession, data_dir: str, view: str = "silver_txns"
) -> DataFrame:
    """Apply all rules in order to every description, and publish the result as a view visible to all sessions."""
    return publish_view(Layers(spark, data_dir).silver(), view)


def silver_by_checkpoint(
    spark: SparkSession, data_dir: str, view: str = "silver_txns_by_checkpoint"
) -> DataFrame:
    """Clean by the checkpoint method, publish the silver view, and return rows with their checkpoint and step count."""
    layers = Layers(spark, data_dir)
    cleaned = cleaning.clean_by_rule_table(layers.bronze(), layers.rules)
    publish_view(cleaned.select(schemas.SILVER.names), view)
    return cleaned.select(*schemas.SILVER.names, "regex_chkpt", "step_cnt")


def silver_by_dictionary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the silver rows by writing a lookup table of cleaned distinct descriptions and joining it to bronze.

    This costs a shuffle but evaluates fewer regexes, which pays off when there are hundreds of rules.
    """
    layers = Layers(spark, data_dir)
    lookup = cleaning.clean_by_fold(layers.descriptions(), layers.rules)
    stored_lookup = (warehouse or Warehouse.scratch(spark)).replace_table(
        "cleaned_descriptions", lookup
    )
    return cleaning.join_cleaned(layers.bronze(), stored_lookup)


def standard_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each description after each built-in rule, as a starting point for a portfolio without rules."""
    return (
        Layers(spark, data_dir)
        .descriptions()
        .withColumn("without_phones", text.strip_phones("txn_desc"))
        .withColumn("without_postcodes", text.strip_postcodes("without_phones"))
        .withColumn("without_country", text.strip_country("without_postcodes"))
        .withColumn("desc_cleaned", text.squeeze_spaces("without_country"))
    )


def apply_next_rule(
    spark: SparkSession, data_dir: str, checkpoint: int = 0
) -> DataFrame:
    """Advance every bronze row by one step of the checkpoint method, to show which rule fires next."""
    layers = Layers(spark, data_dir)
    txns = layers.bronze().withColumn("regex_chkpt", lit(checkpoint))
    return cleaning.apply_next_rule(txns, layers.rules)


def clean_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each description repeatedly until it stops changing, removing matches exposed by earlier passes."""
    layers = Layers(spark, data_dir)
    converged = cleaning.clean_to_fixpoint(layers.descriptions(), layers.rules)
    return converged.select("txn_desc", "desc_cleaned", "pass_cnt", "txn_cnt")


def description_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each description into its phone number, postcode, country and the remaining text."""
    layers = Layers(spark, data_dir)
    fields = rule_audits.description_fields(layers.descriptions(), layers.rules)
    return fields.select(
        "txn_desc", "phone", "postcode", "country", "remainder", "txn_cnt"
    )


def rule_change_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the stored silver table with the next version of the rules, and return the changed rows.

    Both versions are applied to the bronze text, so text deleted by a since-removed rule is restored.
    If the warehouse has no silver table, one is first created with the current rules.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    layers = Layers(spark, data_dir)
    next_raw_rules = read_input(spark, data_dir, "clean_rules_next")
    rule_versions = {
        "old_cleaned": layers.rules,
        "new_cleaned": read_rules(next_raw_rules),
    }
    cleaned_columns = {
        name: cleaning.cleaned_text("txn_desc", rules)
        for name, rules in rule_versions.items()
    }
    txns = materialize(layers.bronze().withColumns(cleaned_columns))

    silver = SnapshotTable(warehouse, "silver_txns", schemas.SILVER)
    silver.read_or_create(
        lambda: conform_to_schema(
            txns, schemas.SILVER, rename={"old_cleaned": "desc_cleaned"}
        )
    )
    StoredLayers(warehouse).store_rules(next_raw_rules)
    silver.replace(
        conform_to_schema(txns, schemas.SILVER, rename={"new_cleaned": "desc_cleaned"})
    )
    return txns.filter("old_cleaned <> new_cleaned").select(
        "txn_id", "txn_date", "txn_desc", *rule_versions
    )


def rule_matches(spark: SparkSession, data_dir: str, checkpoint: int = 0) -> DataFrame:
    """Pair each uncleaned description with every matching rule whose priority is above ``checkpoint``."""
    layers = Layers(spark, data_dir)
    matches = rule_audits.match_rules(
        layers.descriptions(), layers.rules, after=checkpoint
    )
    return matches.select(
        "txn_desc", "rule_no", "rule_name", "match_cnt", "is_first", "txn_cnt"
    )


def cleaning_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show, step by step, how the checkpoint method turns each description into its cleaned form."""
    layers = Layers(spark, data_dir)
    return rule_audits.cleaning_trace(layers.descriptions(), layers.rules)


def rows_needing_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the silver rows that still match a rule because one deletion exposed another match."""
    layers = Layers(spark, data_dir)
    return rule_audits.rows_needing_cleaning(layers.bronze(), layers.rules)


def rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and characters each rule changes when applied in order, to find unused and overly broad rules."""
    layers = Layers(spark, data_dir)
    return rule_audits.rule_effects(layers.descriptions(), layers.rules)


def rule_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of rules, count the rows whose cleaned text depends on which rule runs first."""
    layers = Layers(spark, data_dir)
    return rule_audits.rule_order_conflicts(layers.descriptions(), layers.rules)


def cleaning_method_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the descriptions that the fold and checkpoint methods clean differently."""
    layers = Layers(spark, data_dir)
    return rule_audits.cleaning_method_diff(layers.descriptions(), layers.rules)


def suggest_cleaning_rules(
    spark: SparkSession, data_dir: str, min_merchants: int = 3
) -> DataFrame:
    """Suggest patterns for the noise left after cleaning, ranked by how many spellings each would merge."""
    layers = Layers(spark, data_dir)
    return rule_mining.suggest_rules(
        cleaning.clean_by_fold(layers.descriptions(), layers.rules), min_merchants
    )
