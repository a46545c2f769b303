"""Helpers for joining rows with a per-key summary when the join key may be skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from cardtally.functions.evaluation import evaluate_once

# Maximum Bloom filter size in 64-bit words. Keeps the false positive rate low for up to 30 million keys.
BLOOM_WORDS = 1 << 22


def skew_join(
    rows: DataFrame, summary_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with ``summary_df``, which has one row per key, without sending a hot key to a single task.

    Adaptive query execution (AQE) broadcasts the summary if it is small, and otherwise splits skewed
    partitions across tasks. It only splits them if both sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. A summary just aggregated by the key violates the first
    condition and a downstream aggregation by the key violates the second, so the partitioning is hidden
    from the optimizer both before and after the join.
    """
    unpartitioned_key = evaluate_once(col(keys[0]))
    joined_df = rows.join(
        summary_df.withColumn(keys[0], unpartitioned_key), list(keys), how
    )
    return joined_df.withColumn(keys[0], unpartitioned_key)


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` is null or in ``keys``, plus some false positives, without shuffling them.

    The filter is broadcast as a table of its non-zero words, so its size is bounded regardless of the key count.
    Spark pushes a subquery, unlike a join, below a projection, so columns are computed only for the rows that pass.
    """
    hash_sql = f"xxhash64({key})"
    word_index = expr(f"shiftright({hash_sql}, 24) & {BLOOM_WORDS - 1}")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in range(0, 24, 6)
        )
    )
    # Null hashes like any other value, so adding it to the filter lets rows with a null key pass.
    keys_df = keys.select(key).union(keys.sparkSession.sql("SELECT NULL"))
    bloom_df = keys_df.groupBy(word_index.alias("_word_no")).agg(
        bit_or(mask).alias("_word")
    )
    is_match = (col("_word_no") == word_index.outer()) & (
        col("_word").bitwiseAND(mask.outer()) == mask.outer()
    )
    return rows.filter(broadcast(bloom_df).filter(is_match).exists())
