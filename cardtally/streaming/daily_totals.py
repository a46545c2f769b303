"""Daily totals of feed messages, aggregated by sent date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cardtally import schemas
from cardtally.functions.money import sum_amount_if
from cardtally.operators.feed import is_late
from cardtally.parallel import run_concurrently
from cardtally.schemas import DATE, LONG, STRING, TOTAL, record
from cardtally.scratch import checkpoint
from cardtally.sources.tables import AppendTable, SnapshotTable, Warehouse
from cardtally.streaming.archive import MessageArchive
from cardtally.streaming.base import StreamJob

KEY_SCHEMA = record(sent_day=DATE, msg_kind=STRING)
MEASURES_SCHEMA = record(
    on_time_cnt=LONG, on_time_amt=TOTAL, late_cnt=LONG, late_amt=TOTAL
)


def daily_totals(messages_df: DataFrame) -> DataFrame:
    """Aggregate on-time and late counts and amounts by sent date and message kind."""
    late = is_late()
    return messages_df.groupBy(
        col("sent_at").cast("date").alias("sent_day"), "msg_kind"
    ).agg(
        count_if(~late).alias("on_time_cnt"),
        sum_amount_if(~late, "txn_amt").alias("on_time_amt"),
        count_if(late).alias("late_cnt"),
        sum_amount_if(late, "txn_amt").alias("late_amt"),
    )


class DailyTotals(StreamJob):
    """Adds each batch's deduplicated messages to the totals and appends late arrivals to a separate table.

    The totals track the last applied batch in ``as_of_batch``, so retried batches are not double-counted.
    """

    name = "daily_totals"

    def __init__(self, warehouse: Warehouse, interval: str | None = None) -> None:
        super().__init__(warehouse, interval)
        self.totals = SnapshotTable(
            warehouse,
            "feed_daily_totals",
            record(KEY_SCHEMA, MEASURES_SCHEMA, as_of_batch=LONG),
        )
        self.late_messages = AppendTable(
            warehouse, "feed_late_messages", schemas.MESSAGE
        )
        self._seen = MessageArchive(self.folder / "archive", "msg_id")

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        messages_df = checkpoint(self._seen.first_seen(batch_df, batch_no))
        run_concurrently(
            self.spark,
            lambda: self._add_to_totals(messages_df, batch_no),
            lambda: self.late_messages.append(messages_df.filter(is_late()), batch_no),
            lambda: self._seen.add(messages_df, batch_no),
        )

    def rows(self) -> DataFrame:
        return self.totals.read_or_empty().drop("as_of_batch")

    def _add_to_totals(self, messages_df: DataFrame, batch_no: int) -> None:
        if self.totals.read_or_empty().filter(col("as_of_batch") >= batch_no).isEmpty():
            grouped = (
                self.rows()
                .unionByName(daily_totals(messages_df))
                .groupBy(KEY_SCHEMA.names)
            )
            totals_df = grouped.agg(
                *(F.sum(name).alias(name) for name in MEASURES_SCHEMA.names)
            )
            self.totals.replace(totals_df.withColumn("as_of_batch", lit(batch_no)))
