"""Base class for streaming jobs: input folder, checkpointing and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cardtally import schemas
from cardtally.scratch import releasing_scratch
from cardtally.sources.tables import Warehouse

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30


class StreamJob(ABC):
    """Incrementally updates warehouse tables from files arriving in ``inbox``.

    Checkpoints are stored in the warehouse and batch writes are idempotent, so a job can be stopped
    and restarted at any time. With a trigger ``interval`` such as "1 minute", it runs until stopped;
    otherwise, it processes the available data and exits.
    """

    name: str

    def __init__(self, warehouse: Warehouse, interval: str | None = None) -> None:
        self.spark = warehouse.spark
        self.folder = warehouse.root / "_streams" / self.name
        self.inbox = self.folder / "inbox"
        self.inbox.create()
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def read(self, reader: DataStreamReader) -> DataFrame:
        """Return the input stream. Reads feed messages from Parquet files by default."""
        return (
            reader.schema(schemas.MESSAGE)
            .option("recursiveFileLookup", True)
            .parquet(self.inbox.path)
        )

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        stream_df = self.read(
            self.spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        )
        writer = stream_df.writeStream.foreachBatch(self._run_batch).trigger(
            **self._trigger
        )
        return writer.option(
            "checkpointLocation", (self.folder / "progress").path
        ).start()

    def catch_up(self) -> None:
        """Process all available input and stop."""
        query = self.start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def _run_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with releasing_scratch():
            self.write_batch(batch_df, batch_no)
