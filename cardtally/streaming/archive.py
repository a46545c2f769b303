"""File-backed message history for streaming jobs.

Messages can arrive arbitrarily late, so a watermark could never evict Spark's built-in streaming state: it
would grow unbounded on the executors and send all messages for a hot key to one task. Instead, messages are
archived in partitions by the week they were sent. A batch reads only the weeks that it touches, so its cost
does not grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, date_sub, expr, lit, sequence
from pyspark.sql.types import StructType

from cardtally import schemas
from cardtally.functions.dates import week_start
from cardtally.operators.shaping import create_empty_df
from cardtally.schemas import LONG, record
from cardtally.sources.files import Folder

_WEEK_COL = "sent_week"


class MessageArchive:
    """Stores the selected ``columns`` of every message that a job has received, along with its ``batch_no``.

    Retried batches are appended again, so readers must tolerate duplicate rows.
    """

    def __init__(self, folder: Folder, *columns: str) -> None:
        self._folder = folder
        self._columns = columns
        self._schema = record(
            StructType([schemas.MESSAGE[name] for name in columns]), batch_no=LONG
        )

    def add(self, messages_df: DataFrame, batch_no: int) -> None:
        """Append a batch of messages to the archive."""
        week = week_start(col("sent_at").cast("date")).alias(_WEEK_COL)
        df = (
            messages_df.select(*self._columns, week)
            .distinct()
            .withColumn("batch_no", lit(batch_no).cast(LONG))
        )
        df.write.mode("append").partitionBy(_WEEK_COL).parquet(self._folder.path)

    def around(self, messages_df: DataFrame, days: int = 0) -> DataFrame:
        """Read the weekly archive partitions within ``days`` days of any ``sent_at`` in ``messages_df``."""
        sent_days_df = messages_df.select(
            col("sent_at").cast("date").alias("day")
        ).distinct()
        week_starts = sequence(
            week_start(date_sub("day", days)),
            date_add("day", days),
            expr("INTERVAL 7 DAYS"),
        )
        weeks = {
            start.isoformat()
            for row in sent_days_df.select(week_starts).collect()
            for start in row[0]
        }
        paths = [
            folder.path
            for week, folder in self._folder.partitions(_WEEK_COL).items()
            if week in weeks
        ]
        spark = self._folder.spark
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self._schema)
        )

    def first_seen(self, messages_df: DataFrame, batch_no: int) -> DataFrame:
        """Deduplicate messages within the batch and against earlier batches. Assumes duplicates share a ``sent_at``."""
        seen_df = self.around(messages_df).filter(col("batch_no") < batch_no)
        # Avoid an anti join: Spark would push it below the distinct and shuffle every duplicate.
        return (
            messages_df.distinct()
            .join(seen_df, "msg_id", "left")
            .filter("batch_no IS NULL")
            .select(messages_df.columns)
        )
