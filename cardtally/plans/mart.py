"""The reporting mart: a star schema of gold transactions with surrogate keys for customers and merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from cardtally import schemas
from cardtally.operators.joins import skew_join
from cardtally.operators.merchants import with_merchant
from cardtally.operators.ordering import number_rows
from cardtally.parallel import run_concurrently
from cardtally.plans.layers import Layers
from cardtally.schemas import LONG, STRING, record
from cardtally.scratch import materialize, releasing_scratch
from cardtally.sources.tables import AppendTable, SnapshotTable, Warehouse

JOBS = ("reporting_mart",)

FACT = record(schemas.GOLD[:5], customer_no=LONG, merchant_no=LONG)
NO_MEMBER = 0


class DimensionTable:
    """An append-only dimension that maps each natural ``key`` to a permanent ``surrogate_key``."""

    def __init__(
        self, warehouse: Warehouse, name: str, surrogate_key: str, key: str
    ) -> None:
        self.table = AppendTable(
            warehouse, name, record(**{surrogate_key: LONG, key: STRING})
        )
        self._number, self._key = surrogate_key, key

    def add(self, rows: DataFrame) -> None:
        """Append the new natural keys in ``rows``, assigning surrogate keys in sort order after the current maximum."""
        existing_df = self.table.rows()
        keys = rows.select(self._key).dropna().distinct()
        new_keys = (
            keys.join(existing_df, self._key, "left")
            .filter(isnull(self._number))
            .select(self._key)
        )
        max_id = existing_df.agg(coalesce(F.max(self._number), lit(NO_MEMBER))).scalar()
        new_members = number_rows(new_keys, [self._key], "nth").withColumn(
            self._number, col("nth") + max_id
        )
        self.table.append(new_members, self.table.next_batch_no())

    def with_numbers(self, rows: DataFrame) -> DataFrame:
        """Add each row's surrogate key, or ``NO_MEMBER`` if its natural key is null."""
        return skew_join(rows, self.table.rows(), self._key, how="left").fillna(
            {self._number: NO_MEMBER}
        )

    def with_keys(self, rows: DataFrame) -> DataFrame:
        """Add the natural key for each row's surrogate key."""
        return skew_join(rows, self.table.rows(), self._number, how="left")


class Mart:
    """The fact table and its customer and merchant dimensions."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.customers = DimensionTable(
            warehouse, "mart_customers", "customer_no", "cust_key"
        )
        self.merchants = DimensionTable(
            warehouse, "mart_merchants", "merchant_no", "merchant"
        )
        self.facts = SnapshotTable(warehouse, "mart_facts", FACT)

    def load(self, gold: DataFrame) -> None:
        """Add new dimension members before overwriting the fact table, to preserve referential integrity."""
        with releasing_scratch():
            txns = materialize(with_merchant(gold, "txn_desc").drop("txn_desc"))
            run_concurrently(
                gold.sparkSession,
                lambda: self.customers.add(txns),
                lambda: self.merchants.add(txns),
            )
            self.facts.replace(
                self.merchants.with_numbers(self.customers.with_numbers(txns))
            )

    def read(self) -> DataFrame:
        """Return the facts joined to the customer and merchant dimensions."""
        joined_df = self.merchants.with_keys(
            self.customers.with_keys(self.facts.read())
        )
        return joined_df.select(*FACT.names[:-1], "cust_key", "merchant_no", "merchant")


def reporting_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the gold rows into the reporting mart, keeping customer and merchant surrogate keys stable across reloads.

    If the mart does not exist, it is first loaded from the previous extract.
    """
    mart = Mart(warehouse or Warehouse.scratch(spark))
    if mart.facts.current() is None:
        mart.load(Layers(spark, data_dir, "raw_txns_prev").gold())
    mart.load(Layers(spark, data_dir).gold())
    return mart.read()
