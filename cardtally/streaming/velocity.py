"""Velocity alerts for customers who make many transactions within an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, floor, sequence

from cardtally.functions.dates import to_epoch_micros
from cardtally.operators.feed import PENDING
from cardtally.operators.joins import skew_join
from cardtally.operators.shaping import drop_nulls
from cardtally.schemas import LONG, TIMESTAMP_NTZ, STRING, record
from cardtally.sources.tables import Warehouse
from cardtally.sources.upserts import UpsertTable
from cardtally.streaming.archive import MessageArchive
from cardtally.streaming.base import StreamJob

WINDOW_MINUTES, STEP_MINUTES = 60, 15
ALERT_TXN_THRESHOLD = 5

ALERT_KEY = ["cust_key", "window_start"]
ALERT_SCHEMA = record(
    cust_key=STRING,
    window_start=TIMESTAMP_NTZ,
    txn_cnt=LONG,
    first_sent_at=TIMESTAMP_NTZ,
    last_sent_at=TIMESTAMP_NTZ,
)


def velocity_alerts(messages: DataFrame) -> DataFrame:
    """Return the sliding windows in which a customer has at least ``ALERT_TXN_THRESHOLD`` distinct transactions."""
    window = F.window("sent_at", f"{WINDOW_MINUTES} minutes", f"{STEP_MINUTES} minutes")
    return (
        messages.withColumn("window_start", window["start"])
        .groupBy(ALERT_KEY)
        .agg(
            count_distinct("txn_id").alias("txn_cnt"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .filter(col("txn_cnt") >= ALERT_TXN_THRESHOLD)
    )


def _filter_to_affected_windows(archived: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``archived`` messages that share a window with an ``incoming`` message for the same customer."""
    step_no = floor(
        to_epoch_micros(col("sent_at")).cast("decimal(19,0)")
        / (STEP_MINUTES * 60_000_000)
    ).cast("long")
    max_offset = WINDOW_MINUTES // STEP_MINUTES - 1
    affected_steps = incoming.select(
        "cust_key",
        explode(sequence(step_no - max_offset, step_no + max_offset)).alias("step_no"),
    )
    return skew_join(
        archived.withColumn("step_no", step_no),
        affected_steps.distinct(),
        "cust_key",
        "step_no",
    )


class VelocityAlerts(StreamJob):
    """Recomputes the windows affected by each batch's pending messages and upserts their alerts."""

    name = "velocity_alerts"

    def __init__(self, warehouse: Warehouse, interval: str | None = None) -> None:
        super().__init__(warehouse, interval)
        # Adjacent windows are only partially aggregated. The count and time span never decrease as messages
        # are added, so a partial aggregate cannot overwrite the complete one.
        version_expr = "struct(txn_cnt, last_sent_at - first_sent_at)"
        self.alerts = UpsertTable(
            warehouse, self.name, ALERT_SCHEMA, ALERT_KEY, version_expr
        )
        self._archive = MessageArchive(
            self.folder / "archive", "cust_key", "txn_id", "sent_at"
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        pending = drop_nulls(batch_df, "cust_key", "txn_id").filter(
            col("msg_kind") == PENDING
        )
        self._archive.add(pending, batch_no)
        self.alerts.upsert(
            velocity_alerts(
                _filter_to_affected_windows(
                    self._archive.around(pending, days=1), pending
                )
            )
        )

    def rows(self) -> DataFrame:
        return self.alerts.read()
