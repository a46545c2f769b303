"""The bronze, silver and gold layers, as lazy views of the input tables and as stored tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from cardtally import schemas
from cardtally.functions.dates import month_label
from cardtally.operators import gold
from cardtally.operators.bronze import (
    RawValidationResult,
    distinct_descriptions,
    validate_raw,
)
from cardtally.operators.calendars import Period, deduplicate_days, sequence_calendar
from cardtally.operators.cleaning import cleaned_text, to_silver
from cardtally.operators.merchants import merchant_rows
from cardtally.operators.merge import ACTION_COL, merge_sync
from cardtally.operators.rules import Rule, validate_rules, read_rules
from cardtally.operators.shaping import filter_period
from cardtally.parallel import repartition_across_cores, run_concurrently
from cardtally.schemas import STRING, record
from cardtally.scratch import materialize, releasing_scratch
from cardtally.sources.inputs import read_input
from cardtally.sources.tables import PartitionedTable, SnapshotTable, Warehouse


class Layers:
    """The layers of one extract, computed lazily so that a report reads only what it needs."""

    def __init__(
        self, spark: SparkSession, data_dir: str, extract: str = "raw_txns"
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._extract = extract

    @cached_property
    def raw(self) -> DataFrame:
        """The unprocessed source extract."""
        return read_input(self._spark, self._data_dir, self._extract)

    @cached_property
    def rules(self) -> list[Rule]:
        """The valid, active cleaning rules."""
        return read_rules(read_input(self._spark, self._data_dir, "clean_rules"))

    @cached_property
    def days(self) -> DataFrame:
        """The deduplicated calendar days with their non-working flag."""
        return deduplicate_days(
            read_input(self._spark, self._data_dir, "work_calendar")
        )

    @cached_property
    def calendar(self) -> DataFrame:
        """The calendar days with their non-working flag and ordinals, materialized for repeated lookups."""
        return materialize(sequence_calendar(self.days))

    def with_lookups(self) -> Layers:
        """Preload the rules and the calendar concurrently, and return ``self``."""
        run_concurrently(self._spark, lambda: self.rules, lambda: self.calendar)
        return self

    def bronze(self, period: Period | None = None) -> DataFrame:
        """Return the bronze rows, optionally filtered to those with a txn_date in ``period``.

        yyyy-MM-dd strings sort chronologically, so the filter can be pushed down to the raw scan.
        """
        in_period = (
            col("txn_date").between(*(day.isoformat() for day in period))
            if period
            else lit(True)
        )
        return validate_raw(self.raw.filter(in_period)).accepted

    def descriptions(self) -> DataFrame:
        """Return the distinct bronze descriptions with their ``txn_cnt``."""
        return repartition_across_cores(distinct_descriptions(self.bronze()))

    def clean(self, bronze: DataFrame) -> DataFrame:
        """Transform the given bronze rows to silver using the active cleaning rules."""
        return to_silver(bronze, self.rules)

    def silver(self, period: Period | None = None) -> DataFrame:
        """Return the bronze rows with cleaned descriptions."""
        return self.clean(self.bronze(period))

    def merchant_rows(self, period: Period | None = None) -> DataFrame:
        """Return the bronze rows with a ``merchant`` column added, dropping rows that have no merchant."""
        return merchant_rows(self.bronze(period), self.rules)

    def distinct_silver(self) -> DataFrame:
        """Return the deduplicated silver rows that feed the gold layer."""
        return gold.deduplicate_and_clean(
            self.bronze(), cleaned_text("txn_desc", self.rules)
        )

    def gold(self) -> DataFrame:
        """Return the gold rows: deduplicated silver rows with their posting delay."""
        return gold.with_delay(self.with_lookups().distinct_silver(), self.calendar)


def with_txn_month(bronze: DataFrame) -> DataFrame:
    """Add the ``txn_month`` partition column to bronze rows."""
    return bronze.withColumn("txn_month", month_label("txn_date"))


class StoredLayers:
    """The warehouse tables of the daily workflow, and the steps that load them."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self.bronze = PartitionedTable(
            warehouse, "bronze_txns", schemas.MONTHLY_BRONZE, "txn_month"
        )
        self.bronze_quarantine = SnapshotTable(
            warehouse, "bronze_quarantine", schemas.REJECTED_TXN
        )
        self.rules = SnapshotTable(warehouse, "cleaning_rules", schemas.RULE)
        self.rules_quarantine = SnapshotTable(
            warehouse, "cleaning_rules_quarantine", schemas.REJECTED_RULE
        )
        self.calendar_flags = SnapshotTable(
            warehouse, "calendar_flags", schemas.CALENDAR_FLAGS
        )
        self.calendar_ordinals = SnapshotTable(
            warehouse, "calendar_ordinals", schemas.CALENDAR_ORDINALS
        )
        self.gold = SnapshotTable(warehouse, "gold_txns", schemas.GOLD)
        self.gold_quarantine = SnapshotTable(
            warehouse, "gold_quarantine", schemas.REJECTED_SILVER
        )
        self.gold_deletions = SnapshotTable(warehouse, "gold_deletions", schemas.GOLD)
        self.panel = SnapshotTable(warehouse, "customer_panel", schemas.PANEL)
        self.panel_history = PartitionedTable(
            warehouse, "customer_panel_history", schemas.PANEL, "last_day_of_curr_wk"
        )
        self.txn_history = SnapshotTable(warehouse, "txn_history", schemas.TXN_HISTORY)

    def store_bronze(self, validated: RawValidationResult) -> None:
        """Overwrite the bronze table and its quarantine in one source scan. The quarantine is committed first."""
        accepted_cols = {
            name: when(isnull("rejected"), col(name))
            for name in self.bronze.schema.names
        }
        self.bronze.replace(
            with_txn_month(validated.undivided()).withColumns(accepted_cols),
            set_aside=lambda rejected_df: self.bronze_quarantine.replace(
                rejected_df.select("rejected.*")
            ),
        )

    def bronze_rows(self, period: Period | None = None) -> DataFrame:
        """Read the bronze table, optionally filtered to ``period`` with partition pruning by month."""
        self.bronze.require()
        df = self.bronze.read()
        if period:
            df = filter_period(df, "txn_date", *period)
            df = df.filter(
                col("txn_month").between(*(day.isoformat()[:7] for day in period))
            )
        return df.drop("txn_month")

    def store_rules(self, rules_df: DataFrame) -> DataFrame:
        """Validate the rules, overwrite the rule table and its quarantine, and return the stored rules."""
        valid_df, rejected_df = validate_rules(rules_df)
        stored, _ = run_concurrently(
            self._spark,
            lambda: self.rules.replace(valid_df),
            lambda: self.rules_quarantine.replace(rejected_df),
        )
        return stored

    def store_calendar(self, calendar: DataFrame) -> None:
        """Overwrite both calendar lookup tables."""
        run_concurrently(
            self._spark,
            lambda: self.calendar_flags.replace(calendar),
            lambda: self.calendar_ordinals.replace(calendar),
        )

    def calendar(self) -> DataFrame:
        """Read the calendar by joining its two lookup tables."""
        return self.calendar_flags.read().join(self.calendar_ordinals.read(), "cal_day")

    def sync_gold(
        self,
        source_df: DataFrame,
        calendar: DataFrame,
        delay_method: str = "seq",
        clean: Callable[[DataFrame], DataFrame] = lambda silver: silver,
    ) -> DataFrame:
        """Merge a full snapshot into the gold table, creating it if absent, and return the stored rows.

        ``source_df`` is silver, or bronze if ``clean`` converts it to silver. The first pass compares and merges
        nearly all rows in one scan and one shuffle. A second scan selects only rows with a null or possibly
        conflicting id and merges them with the unmatched target rows. Every new row is written once.
        """

        def to_gold(df: DataFrame) -> DataFrame:
            return gold.with_delay(clean(df), calendar, delay_method)

        with releasing_scratch(), self.gold.replacing() as version, version.staging() as staging:
            deduplicated, candidate_ids = gold.compare_rows(source_df)
            first_pass = merge_sync(
                self.gold.read_or_empty(), to_gold(deduplicated), gold.GOLD_KEY
            )
            partition = (
                when(isnull(ACTION_COL), "doubtful")
                .when(col(ACTION_COL) == "delete", "unmatched")
                .otherwise("kept")
            )
            first_pass = first_pass.unionByName(
                candidate_ids, allowMissingColumns=True
            ).withColumn("part", partition)
            first_pass.write.partitionBy("part").parquet(staging.path)
            (staging / "part=kept").create().move_to(version)
            unmatched_dir = (staging / "part=unmatched").create()
            candidate_dir = (staging / "part=doubtful").create()

            read_parquet = self._spark.read.schema(schemas.GOLD).parquet
            candidates = materialize(
                to_gold(
                    gold.select_conflict_candidates(
                        source_df, read_parquet(candidate_dir.path).select("txn_id")
                    )
                )
            )
            second_pass = merge_sync(
                read_parquet(unmatched_dir.path),
                gold.deduplicate_by_id(candidates),
                gold.GOLD_KEY,
            )
            is_deleted = col(ACTION_COL) == "delete"
            silver_df = candidates.withColumnRenamed("txn_desc", "desc_cleaned")
            run_concurrently(
                self._spark,
                lambda: second_pass.filter(~is_deleted)
                .write.mode("append")
                .parquet(version.path),
                lambda: self.gold_deletions.replace(second_pass.filter(is_deleted)),
                lambda: self.gold_quarantine.replace(
                    gold.find_conflicting_rows(silver_df)
                ),
            )
        return self.gold.read()

    def merge_log(self) -> DataFrame:
        """Return the last ``sync_gold`` result: gold rows with the ``merge_action`` in their files, plus deletions."""
        gold_df = self._spark.read.schema(
            record(schemas.GOLD, merge_action=STRING)
        ).parquet(self.gold.require().path)
        return gold_df.unionByName(
            self.gold_deletions.read().withColumn(ACTION_COL, lit("delete"))
        )
