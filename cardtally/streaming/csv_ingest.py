"""Streaming ingestion of CSV files into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from cardtally import schemas
from cardtally.operators.deliveries import validate_records
from cardtally.sources.csv_files import (
    LANDED_LINE,
    drop_headers_and_blanks,
    with_file_metadata,
)
from cardtally.sources.quarantine import write_with_quarantine
from cardtally.sources.tables import AppendTable, Warehouse
from cardtally.streaming.base import StreamJob


class CsvIngest(StreamJob):
    """Ingests each file arriving under ``inbox/file_id=<number>`` into a bronze table exactly once."""

    name = "csv_ingest"

    def __init__(self, warehouse: Warehouse, interval: str | None = None) -> None:
        super().__init__(warehouse, interval)
        self.bronze = AppendTable(
            warehouse, "streamed_bronze_txns", schemas.DELIVERED_BRONZE
        )
        self.quarantine = AppendTable(
            warehouse, "streamed_bronze_quarantine", schemas.REJECTED_LINE
        )

    def read(self, reader: DataStreamReader) -> DataFrame:
        return with_file_metadata(reader.schema(LANDED_LINE).text(self.inbox.path))

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        validated_df = validate_records(drop_headers_and_blanks(batch_df))
        write_with_quarantine(
            validated_df,
            self.bronze.appending(batch_no),
            self.quarantine.appending(batch_no),
        )

    def rows(self) -> DataFrame:
        return self.bronze.rows()
