"""Incremental updates to the customer panel as transactions are added, corrected and withdrawn."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit, struct, when

from cardtally import schemas
from cardtally.operators.calendars import windows_as_of
from cardtally.operators.gold import GOLD_KEY
from cardtally.operators.merge import get_latest_per_key
from cardtally.operators.panel import periodic_panel, get_date_span, union_panels
from cardtally.operators.rules import Rule
from cardtally.operators.shaping import (
    ValidationResult,
    conform_to_schema,
    filter_period,
    drop_nulls,
)
from cardtally.parallel import run_concurrently
from cardtally.schemas import DATE, LONG, STRING, TOTAL, record
from cardtally.scratch import materialize
from cardtally.sources.tables import Warehouse
from cardtally.sources.upserts import UpsertTable
from cardtally.streaming.base import StreamJob
from cardtally.streaming.live_gold import NOT_WITHDRAWN, LiveGold

KEY_SCHEMA = record(cust_key=STRING, txn_date=DATE)
MEASURES_SCHEMA = record(txn_cnt=LONG, amount_cnt=LONG, txn_amt=TOTAL)
PANEL_SCHEMA = record(schemas.PANEL, as_of_batch=LONG)
BATCH_COL = "as_of_batch"


class LivePanel(StreamJob):
    """Maintains daily totals per customer by applying each batch's deltas.

    Each batch scans the stored transactions once to find the versions it replaces. It writes only the
    affected daily totals and the panel rows of the affected customers.
    """

    name = "live_panel"

    def __init__(
        self,
        warehouse: Warehouse,
        rules: Sequence[Rule],
        calendar: DataFrame,
        today: dt.date | str,
        interval: str | None = None,
    ) -> None:
        super().__init__(warehouse, interval)
        self.gold = LiveGold(warehouse, "live_panel_txns", rules, calendar)
        self.days = UpsertTable(
            warehouse,
            "live_panel_days",
            record(KEY_SCHEMA, MEASURES_SCHEMA, as_of_batch=LONG),
            KEY_SCHEMA.names,
            BATCH_COL,
        )
        self.panel = UpsertTable(
            warehouse,
            "live_panel",
            PANEL_SCHEMA,
            ["cust_key", "n"],
            BATCH_COL,
            visible="total_txn_cnt > 0",
        )
        self._windows = windows_as_of(calendar, today)

    def rebuild(self, extract: DataFrame) -> None:
        """Recompute and store the full panel. Call this initially and whenever the week changes.

        The gold rows of ``extract`` are loaded only on the first call, so no applied message is lost.
        """
        txns = self.gold.rows() if self.gold.table.exists() else self.gold.load(extract)
        daily_totals = self.days.load(
            _sum_by_customer_day(self._counted(txns, 1)).withColumn(BATCH_COL, lit(-1))
        )
        self.panel.load(self._panel_of(daily_totals).withColumn(BATCH_COL, lit(-1)))

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Update the daily totals and the panel, then the transactions.

        Retries are idempotent: a retried batch either computes the same deltas and skips the totals already
        tagged with its batch number, or finds no changes because all writes had completed.
        """
        changes, rejected = self.gold.changes(batch_df)
        changes = materialize(changes)
        before = materialize(self.gold.table.latest_versions(changes.select(GOLD_KEY)))
        after = get_latest_per_key(
            before.unionByName(changes), GOLD_KEY, col("last_msg_id")
        )
        deltas = materialize(
            _sum_by_customer_day(
                self._counted(after, 1).union(self._counted(before, -1))
            )
        )

        customers = deltas.select("cust_key").distinct()
        daily_totals = materialize(
            _apply_deltas(self.days.latest_versions(customers), deltas, batch_no)
        )
        run_concurrently(
            self.spark,
            lambda: self.days.upsert(daily_totals.filter(col(BATCH_COL) == batch_no)),
            lambda: self.panel.upsert(
                self._panel_or_absence(daily_totals, customers).withColumn(
                    BATCH_COL, lit(batch_no)
                )
            ),
        )
        self.gold.store(ValidationResult(changes, rejected), batch_no)

    def rows(self) -> DataFrame:
        return self.panel.read().drop(BATCH_COL)

    def _counted(self, txns: DataFrame, sign: int) -> DataFrame:
        eligible_txns = filter_period(
            drop_nulls(txns.filter(NOT_WITHDRAWN), "cust_key"),
            "txn_date",
            *get_date_span(self._windows),
        )
        measures = lit(1), isnotnull("txn_amt").cast("int"), col("txn_amt")
        return eligible_txns.select(
            *KEY_SCHEMA.names, *(sign * measure for measure in measures)
        ).toDF(*KEY_SCHEMA.names, *MEASURES_SCHEMA.names)

    def _panel_of(self, daily_totals: DataFrame) -> DataFrame:
        active_days = daily_totals.filter("txn_cnt > 0").withColumn(
            "txn_amt", when(col("amount_cnt") > 0, col("txn_amt"))
        )
        return periodic_panel(active_days, self._windows, txn_cnt="txn_cnt")

    def _panel_or_absence(
        self, daily_totals: DataFrame, customers: DataFrame
    ) -> DataFrame:
        """Return one panel row per customer and window. Rows with zero transactions act as tombstones."""
        tombstone_values = dict.fromkeys(schemas.PANEL.names[3:], 0) | {
            "last_day_of_curr_wk": self._windows[0].curr_end
        }
        customer_windows = customers.withColumn(
            "n", explode(lit([window.n for window in self._windows]))
        )
        candidates = union_panels(
            self._panel_of(daily_totals),
            conform_to_schema(
                customer_windows, schemas.PANEL, constants=tombstone_values
            ),
        )
        return get_latest_per_key(candidates, ["cust_key", "n"], col("total_txn_cnt"))


def _sum_by_customer_day(df: DataFrame) -> DataFrame:
    return df.groupBy(KEY_SCHEMA.names).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in MEASURES_SCHEMA.names)
    )


def _apply_deltas(
    daily_totals: DataFrame, deltas: DataFrame, batch_no: int
) -> DataFrame:
    joined = daily_totals.join(
        deltas.select(
            *KEY_SCHEMA.names, struct(*MEASURES_SCHEMA.names).alias("change")
        ),
        KEY_SCHEMA.names,
        "full",
    )
    needs_update = f"change IS NOT NULL AND nvl({BATCH_COL}, -1) < {batch_no}"
    sum_exprs = (
        f"nvl({name}, 0) + IF({needs_update}, change.{name}, 0) AS {name}"
        for name in MEASURES_SCHEMA.names
    )
    return joined.selectExpr(
        *KEY_SCHEMA.names,
        *sum_exprs,
        f"IF({needs_update}, {batch_no}, {BATCH_COL}) AS {BATCH_COL}",
    )
