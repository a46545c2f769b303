"""Single-pass writes to a table and its quarantine table, for sources that are expensive to scan twice."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from cardtally.sources.files import Folder

TableWrite = AbstractContextManager[Folder]


def write_with_quarantine(
    df: DataFrame,
    accepted: TableWrite,
    rejected: TableWrite,
    partition_by: str | None = None,
) -> None:
    """Write rows with a null ``reject_reason`` to ``accepted``, optionally partitioned, and the rest to ``rejected``.

    ``df`` must have the correctly typed columns of both tables; each table reads only its own. The
    quarantine commits first, so accepted rows are never visible without a record of the rejected ones.
    """
    partition_col = partition_by or "outcome"
    outcome = when(
        isnull("reject_reason"), col(partition_col) if partition_by else "accepted"
    ).otherwise("rejected")
    with accepted as accepted_folder, rejected as rejected_folder, rejected_folder.staging() as staging_folder:
        df.withColumn(partition_col, outcome).write.partitionBy(partition_col).parquet(
            staging_folder.path
        )
        (staging_folder / f"{partition_col}=rejected").create().move_to(rejected_folder)
        (
            staging_folder
            if partition_by
            else staging_folder / f"{partition_col}=accepted"
        ).create().move_to(accepted_folder)
