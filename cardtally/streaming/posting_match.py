"""Match pending messages to their postings, regardless of arrival order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from cardtally.operators.feed import PENDING, POSTED, match_postings
from cardtally.operators.joins import skew_join
from cardtally.operators.shaping import drop_nulls
from cardtally.schemas import LONG, STRING, record
from cardtally.sources.tables import Warehouse
from cardtally.sources.upserts import UpsertTable
from cardtally.streaming.archive import MessageArchive
from cardtally.streaming.base import StreamJob

MAX_WAIT = dt.timedelta(days=14)

MATCH_SCHEMA = record(
    pending_msg_id=LONG,
    txn_id=STRING,
    posted_msg_id=LONG,
    wait_seconds=LONG,
    amount_change=DecimalType(11, 2),
)


class PostingMatcher(StreamJob):
    """Stores each pending message on arrival and recomputes its match whenever a batch contains its ``txn_id``."""

    name = "posting_match"

    def __init__(self, warehouse: Warehouse, interval: str | None = None) -> None:
        super().__init__(warehouse, interval)
        prefer_lowest_posted_id = "~posted_msg_id"
        self.matches = UpsertTable(
            warehouse,
            "posting_matches",
            MATCH_SCHEMA,
            ["pending_msg_id"],
            prefer_lowest_posted_id,
        )
        self._archive = MessageArchive(
            self.folder / "archive",
            "msg_id",
            "msg_kind",
            "sent_at",
            "txn_id",
            "txn_amt",
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        incoming = drop_nulls(batch_df, "txn_id").filter(
            col("msg_kind").isin(PENDING, POSTED)
        )
        self._archive.add(incoming, batch_no)
        candidates = self._archive.around(incoming, MAX_WAIT.days)
        affected_messages = skew_join(
            candidates, incoming.select("txn_id").distinct(), "txn_id", how="left_semi"
        )
        self.matches.upsert(match_postings(affected_messages, MAX_WAIT))

    def rows(self) -> DataFrame:
        return self.matches.read()
