"""An append-only table partitioned by month, with small-file compaction."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from cardtally.schemas import STRING, record
from cardtally.sources.files import Folder
from cardtally.sources.tables import PartitionedTable, Warehouse


class MonthlyTable(PartitionedTable):
    """A table with one partition per ``txn_month`` and batch; compaction merges a month's partitions into one."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType) -> None:
        super().__init__(
            warehouse, name, record(schema, month_part=STRING), "month_part"
        )

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Append a batch. Retrying the same batch is idempotent until the next compaction."""
        stale_partitions = [
            value for value in self.partitions() if value.endswith(f"_{batch_no}")
        ]
        self.replace_partitions(
            self._as_part(df, str(batch_no)), dropped=stale_partitions
        )

    def compact(self, target_bytes: int) -> list[Folder]:
        """Rewrite months that have more files than their size requires, then run ``vacuum`` and return its result.

        Each pass commits atomically. Compaction shrinks the total size, so further passes may be needed.
        """
        if target_bytes < 1:
            raise ValueError("the target file size must be positive")
        while file_cnts := self._wanted_file_counts(target_bytes):
            partitions = [
                value for value in self.partitions() if _parse_month(value) in file_cnts
            ]
            file_cnt = create_map(
                *(lit(item) for entry in file_cnts.items() for item in entry)
            )[col("txn_month")]
            df = self.read().filter(col(self.partition_by).isin(partitions))
            salted_df = df.withColumn(
                "file_no", monotonically_increasing_id() % file_cnt
            )
            repartitioned_df = salted_df.repartition(
                sum(file_cnts.values()), "txn_month", "file_no"
            )
            self.replace_partitions(
                self._as_part(repartitioned_df, "all"), dropped=partitions
            )
        return self.vacuum()

    def _as_part(self, df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumn(self.partition_by, concat("txn_month", lit(f"_{suffix}")))

    def _wanted_file_counts(self, target_bytes: int) -> dict[str, int]:
        stats_by_month = defaultdict(list)
        for value, folder in self.partitions().items():
            stats_by_month[_parse_month(value)].append(folder.files_and_size())
        totals = {
            month: tuple(map(sum, zip(*stats, strict=True)))
            for month, stats in stats_by_month.items()
        }
        target_cnts = {
            month: size // target_bytes + 1 for month, (_, size) in totals.items()
        }
        return {
            month: target_cnts[month]
            for month, (file_cnt, _) in totals.items()
            if file_cnt > target_cnts[month]
        }


def _parse_month(partition_value: str) -> str:
    return partition_value.rpartition("_")[0]
