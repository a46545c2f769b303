"""A gold table updated incrementally from the change feed, without full reloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardtally import schemas
from cardtally.operators.feed import WITHDRAWN, build_gold_changes, validate_messages
from cardtally.operators.gold import GOLD_KEY
from cardtally.operators.rules import Rule
from cardtally.operators.shaping import ValidationResult, conform_to_schema
from cardtally.parallel import run_concurrently
from cardtally.sources.tables import AppendTable, Warehouse
from cardtally.sources.upserts import UpsertTable
from cardtally.streaming.base import StreamJob

NOT_WITHDRAWN = f"last_msg_kind IS DISTINCT FROM '{WITHDRAWN}'"


class LiveGold:
    """Gold rows with the ``last_msg_id`` and ``last_msg_kind`` of their latest update (null for the initial load).

    A withdrawal is stored as a tombstone and filtered out on read, so that an older message
    arriving out of order cannot restore the row.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        rules: Sequence[Rule],
        calendar: DataFrame,
    ) -> None:
        self.table = UpsertTable(
            warehouse,
            name,
            schemas.LIVE_GOLD,
            GOLD_KEY,
            "last_msg_id",
            visible=NOT_WITHDRAWN,
        )
        self.quarantine = AppendTable(
            warehouse, f"{name}_quarantine", schemas.REJECTED_MESSAGE
        )
        self._spark = warehouse.spark
        self._rules = rules
        self._calendar = calendar

    def load(self, gold: DataFrame) -> DataFrame:
        """Initialize the table from the gold rows of a full extract and return the stored rows."""
        null_metadata = {"last_msg_id": None, "last_msg_kind": None}
        return self.table.load(
            conform_to_schema(gold, schemas.LIVE_GOLD, constants=null_metadata)
        )

    def changes(self, messages: DataFrame) -> ValidationResult:
        """Validate ``messages`` and return the gold rows to upsert along with the rejected messages."""
        accepted, rejected = validate_messages(messages)
        return ValidationResult(
            build_gold_changes(accepted, self._rules, self._calendar), rejected
        )

    def store(self, changes: ValidationResult, batch_no: int) -> None:
        """Upsert the accepted rows of ``changes`` and quarantine its rejected messages."""
        run_concurrently(
            self._spark,
            lambda: self.table.upsert(changes.accepted),
            lambda: self.quarantine.append(changes.rejected, batch_no),
        )

    def apply(self, messages: DataFrame, batch_no: int) -> None:
        """Merge one batch of messages. Idempotent, and safe to apply out of order."""
        self.store(self.changes(messages), batch_no)

    def rows(self) -> DataFrame:
        """Return the current transactions, excluding withdrawn ones."""
        return self.table.read()


class GoldUpsert(StreamJob):
    """Merges each batch of the feed into a ``LiveGold`` table, which is the job's only state."""

    name = "gold_upsert"

    def __init__(
        self,
        warehouse: Warehouse,
        rules: Sequence[Rule],
        calendar: DataFrame,
        interval: str | None = None,
    ) -> None:
        super().__init__(warehouse, interval)
        self.gold = LiveGold(warehouse, "streamed_gold_txns", rules, calendar)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.gold.apply(batch_df, batch_no)

    def rows(self) -> DataFrame:
        return self.gold.rows()
