"""Helpers that increase parallelism when a single Spark job would underutilise the cluster."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for every action to finish before returning or raising, so a failure leaves nothing running.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def repartition_across_cores(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition ``df`` into at least one partition per core, for compute-heavy stages with small inputs.

    Adaptive query execution coalesces partitions by size, but respects an explicit partition count. Rows
    are distributed round-robin, or hash-partitioned by ``columns``, which should form a unique key.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *columns
    )
