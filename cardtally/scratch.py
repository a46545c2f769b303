"""Scratch storage for intermediate results that must survive executor loss.

Everything is written under the folder configured by ``spark.checkpoint.dir``. The setting is
optional only in local mode, where the session falls back to its own temporary folder.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardtally.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folder_lock = threading.Lock()
_folders_to_release: ContextVar[list[Folder]] = ContextVar("scratch folders to release")


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return this application's checkpoint folder, shared by all executors, configuring it if needed."""
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and Folder(spark, configured_dir).contains(current_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            sc.setCheckpointDir(_local_scratch_folder(sc.master))
        return Folder(spark, sc.getCheckpointDir())


def new_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique path under the shared folder."""
    folder = get_shared_folder(spark) / f"{purpose}-{uuid.uuid4().hex}"
    _folders_to_release.get([]).append(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving its partitions and their row order."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (tracked_folders := _folders_to_release.get(None)) is not None:
        tracked_folders.append(
            Folder(
                df.sparkSession,
                checkpointed_df._jdf.queryExecution()
                .logical()
                .rdd()
                .getCheckpointFile()
                .get(),
            )
        )
    return checkpointed_df


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet so downstream steps get column pruning and accurate size statistics."""
    folder = new_folder(df.sparkSession, "step")
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. DataFrames backed by them become unusable."""
    tracked_folders: list[Folder] = []
    token = _folders_to_release.set(tracked_folders)
    try:
        yield
    finally:
        _folders_to_release.reset(token)
        for folder in tracked_folders:
            folder.remove()


def _local_scratch_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor of {master} can reach"
        )
    folder = tempfile.mkdtemp(prefix="cardtally-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
