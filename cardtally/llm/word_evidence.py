"""Vocabulary features based on words that are under- or over-represented in trusted documents.

Words are hashed into a fixed number of buckets, so the model covers the whole vocabulary at a fixed size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, arrow_udf, explode, lit

from cardtally.llm import words
from cardtally.llm.arrays import (
    distinct_per_segment,
    from_list_array,
    segment_sums,
    to_list_array,
)

BUCKETS = 1 << 16
# A bucket is informative only if its share of trusted documents is above or below the base rate by at least this factor.
MIN_RATIO = 2.5
EVIDENCE_FEATURES = ("avoided_words", "favoured_words")


def word_buckets(text: Column) -> Column:
    """Return the distinct hash buckets of all words in a text."""

    @arrow_udf("array<smallint>")
    def hash_words(batch: pa.Array) -> pa.Array:
        tokenized_slices = map(words.lower_words, words.iter_text_slices(batch))
        bucketed_slices = (
            distinct_per_segment(tokens.hashes.astype(np.int16), tokens.offsets)
            for tokens in tokenized_slices
        )
        return pa.concat_arrays(
            [to_list_array(*bucketed) for bucketed in bucketed_slices]
        )

    return hash_words(text)


def learn_evidence(texts: DataFrame, trusted_texts: DataFrame) -> np.ndarray:
    """Compute each bucket's log ratio of observed to expected trusted documents.

    Both inputs need a ``buckets`` column, and ``trusted_texts`` is a subset of ``texts``. The log ratio is set to 0
    unless the difference is both large and statistically significant after correcting for the number of buckets.
    """
    (text_cnt, doc_freq), (trusted_cnt, trusted_freq) = map(
        _count_document_frequencies, (texts, trusted_texts)
    )
    base_rate = trusted_cnt / max(text_cnt, 1)
    expected = base_rate * doc_freq
    log_ratio = np.log((trusted_freq + 1) / (expected + 1))
    significant = (trusted_freq - expected) ** 2 >= 2 * np.log(BUCKETS) * (
        expected + 2
    ) * (1 - base_rate)
    return np.where(
        significant & (abs(log_ratio) >= np.log(MIN_RATIO)), log_ratio, 0
    ).astype(np.float32)


def _count_document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of texts, counted via a null sentinel bucket, and each real bucket's document frequency."""
    with_sentinel = array_append("buckets", lit(None).cast("smallint"))
    counts = dict(
        texts.select(explode(with_sentinel).alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    )
    text_cnt = counts.pop(None, 0)
    doc_freq = np.zeros(BUCKETS)
    doc_freq[list(counts)] = list(counts.values())
    return text_cnt, doc_freq


def evidence_features(buckets: Column, evidence: np.ndarray) -> Column:
    """Compute a text's ``EVIDENCE_FEATURES``: the square roots of its mean negative and positive evidence magnitudes."""

    @arrow_udf("array<double>")
    def compute_features(batch: pa.Array) -> pa.Array:
        bucket_ids, offsets = from_list_array(batch)
        sums = (
            segment_sums(np.maximum(sign * evidence, 0)[bucket_ids], offsets)
            for sign in (-1, 1)
        )
        features = [np.sqrt(total / np.maximum(np.diff(offsets), 1)) for total in sums]
        return to_list_array(
            np.column_stack(features).ravel(), len(features) * np.arange(len(batch) + 1)
        )

    return compute_features(buckets)
