"""Replay recorded input through a streaming job to backfill or rebuild its tables.

The input is split, unmodified, into several deliveries. The job stops after each delivery and resumes
from its checkpoint for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cardtally.operators.feed import with_arrival_batch
from cardtally.sources.csv_files import (
    FILE_ID,
    split_into_deliveries,
    land_lines,
    list_landed_file_ids,
)
from cardtally.streaming.base import StreamJob

DEFAULT_NUM_DELIVERIES = 3


def replay_feed(
    job: StreamJob, feed: DataFrame, deliveries: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Replay messages through ``job`` in ``received_at`` order and return its final output."""
    staging_dir = job.folder / f"replay-{uuid.uuid4().hex}"
    with_arrival_batch(feed, deliveries).write.partitionBy("batch_no").parquet(
        staging_dir.path
    )
    batch_dirs = staging_dir.partitions("batch_no")
    for batch_no in sorted(batch_dirs, key=int):
        batch_dirs[batch_no].move_to(job.inbox / f"{staging_dir.name}-{batch_no}")
        job.catch_up()
    return job.rows()


def replay_files(
    job: StreamJob, lines: DataFrame, deliveries: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Replay the CSV files in ``lines`` that ``job`` has not yet received and return its final output."""
    staging_dir = land_lines(lines, job.folder / f"replay-{uuid.uuid4().hex}")
    new_file_ids = sorted(
        set(list_landed_file_ids(staging_dir)) - set(list_landed_file_ids(job.inbox))
    )
    for delivery in split_into_deliveries(new_file_ids, deliveries):
        for file_id in delivery:
            (staging_dir / f"{FILE_ID}={file_id}").move_to(
                job.inbox / f"{FILE_ID}={file_id}"
            )
        job.catch_up()
    return job.rows()
