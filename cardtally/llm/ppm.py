"""Byte-level prediction by partial matching (PPM), with the context trie stored as a DataFrame.

A byte is predicted from the longest context in which it was observed. A context with n observations of d distinct
bytes gives a byte seen c times the probability c / (n + d), and escapes to the next shorter context with
d / (n + d): method C of Moffat, "Implementing the PPM Data Compression Scheme" (1990). After an escape, the
bytes observed in the longer context are excluded. Past the empty context all remaining bytes are equally likely.

An n-gram (``gram``) is a context plus the next byte, packed losslessly into one little-endian integer.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    shiftright,
    when,
)

from cardtally.llm import words
from cardtally.llm.arrays import sizes_to_offsets, concat_ranges
from cardtally.operators.joins import skew_join

MAX_ORDER = 6
BYTE_VALUES = 256


def extract_ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for every byte of each text, including a terminating line feed, and the per-text offsets.

    The initial context of each text is padded with line feeds.
    """
    padded = words.concatenate([b"\n" * order + text for text in texts])
    within_text = np.ones(len(padded.data), bool)
    within_text[
        concat_ranges(padded.offsets[1:] - order, np.full(len(texts), order))
    ] = False
    ngrams = words.sliding_uint64_view(padded.data)[:-1] & np.uint64(
        BYTE_VALUES ** (order + 1) - 1
    )
    return ngrams[within_text].view(np.int64), sizes_to_offsets(
        np.diff(padded.offsets) - order
    )


def build_context_trie(counts: DataFrame, order: int) -> DataFrame:
    """Build the context trie from n-gram training counts, with one row per ``depth`` and ``gram``.

    Observed n-grams have a ``log_p``. Those with a count of 0 have ``log_escape`` instead: the log weight of
    backing off to the shorter context, with that context's probabilities renormalised for the excluded bytes.
    """
    edges = (
        _expand_suffixes(counts, order)
        .groupBy("depth", "gram")
        .agg(F.sum("count").alias("count"))
    )
    context_window = Window.partitionBy("depth", "context")
    edges = edges.withColumn("context", expr("gram & (shiftleft(1L, 8 * depth) - 1)"))
    edges = edges.withColumn("kinds", count_if(col("count") > 0).over(context_window))
    edges = edges.withColumn("mass", F.sum("count").over(context_window) + col("kinds"))

    backoff_df = edges.selectExpr(
        "depth + 1 AS depth",
        "gram AS suffix",
        "count AS shorter_count",
        "mass AS shorter_mass",
    )
    joined_df = edges.withColumn("suffix", shiftright("gram", 8)).join(
        backoff_df, ["depth", "suffix"], "left"
    )
    joined_df = joined_df.fillna({"shorter_count": 1, "shorter_mass": BYTE_VALUES})
    excluded_count = F.sum(when(col("count") > 0, col("shorter_count"))).over(
        context_window
    )
    return joined_df.withColumn("excluded", excluded_count).selectExpr(
        "depth",
        "gram",
        "IF(count > 0, log10(count / mass), NULL) AS log_p",
        "IF(count = 0 AND mass > 0, log10(kinds / mass * shorter_mass / (shorter_mass - excluded)), 0) AS log_escape",
    )


def compute_ngram_log_probs(counts: DataFrame, order: int) -> DataFrame:
    """Return each n-gram as ``key``, with the log10 probability of its last byte as ``value``.

    ``counts`` has one row per ``key`` with its training ``count``, which is 0 for n-grams that are only scored.
    """
    trie = build_context_trie(counts, order)
    seen_df = trie.filter(f"depth = {order} AND log_p IS NOT NULL").selectExpr(
        "gram AS key", "log_p AS value"
    )
    backoff_paths = skew_join(
        _expand_suffixes(counts.filter("count = 0"), order), trie, "gram", "depth"
    )
    longest_match_log_p = max_by("log_p", when(col("log_p").isNotNull(), col("depth")))
    log_p = F.sum("log_escape") + coalesce(
        longest_match_log_p, lit(-math.log10(BYTE_VALUES))
    )
    return seen_df.union(backoff_paths.groupBy("key").agg(log_p))


def _expand_suffixes(counts: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per ``depth`` from 0 to ``order``, truncating its context to that length."""
    exploded_df = counts.withColumn("depth", explode(sequence(lit(0), lit(order))))
    return exploded_df.withColumn(
        "gram", expr(f"shiftright(key, 8 * ({order} - depth))")
    )
