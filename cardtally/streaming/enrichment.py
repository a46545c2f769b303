"""Streaming enrichment of posted transactions with cleaned descriptions and posting delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardtally import schemas
from cardtally.operators.bronze import validate_raw
from cardtally.operators.cleaning import cleaned_text
from cardtally.operators.delay import delay_by_seq
from cardtally.operators.feed import POSTED, is_late
from cardtally.operators.rules import Rule
from cardtally.parallel import run_concurrently
from cardtally.schemas import BOOLEAN, LONG, record
from cardtally.scratch import checkpoint
from cardtally.sources.tables import AppendTable, Warehouse
from cardtally.streaming.archive import MessageArchive
from cardtally.streaming.base import StreamJob

ENRICHED_SCHEMA = record(record(msg_id=LONG), schemas.GOLD, is_late=BOOLEAN)


class Enrichment(StreamJob):
    """Appends one gold row per posted message, deduplicating redeliveries no matter how late they arrive."""

    name = "enrichment"

    def __init__(
        self,
        warehouse: Warehouse,
        rules: Sequence[Rule],
        calendar: DataFrame,
        interval: str | None = None,
    ) -> None:
        super().__init__(warehouse, interval)
        self.postings = AppendTable(warehouse, "enriched_postings", ENRICHED_SCHEMA)
        self.quarantine = AppendTable(
            warehouse, "enriched_postings_quarantine", schemas.REJECTED_MESSAGE
        )
        self._rules = rules
        self._calendar = calendar
        self._seen = MessageArchive(self.folder / "archive", "msg_id")

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        new_messages = checkpoint(
            self._seen.first_seen(batch_df.filter(col("msg_kind") == POSTED), batch_no)
        )
        accepted, rejected = validate_raw(new_messages)
        enriched = delay_by_seq(accepted, self._calendar).withColumns(
            {"txn_desc": cleaned_text("txn_desc", self._rules), "is_late": is_late()}
        )
        run_concurrently(
            self.spark,
            lambda: self.postings.append(enriched, batch_no),
            lambda: self.quarantine.append(rejected, batch_no),
            lambda: self._seen.add(new_messages, batch_no),
        )

    def rows(self) -> DataFrame:
        return self.postings.rows()
