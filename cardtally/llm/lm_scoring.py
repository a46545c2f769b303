"""Score documents with language models trained on the corpus itself.

Both models are tables that grow with the corpus; neither is collected or broadcast. Each pack of documents
sends its distinct words and byte n-grams once, with their counts in the training rows, and receives the
corresponding corpus-wide word counts and n-gram log probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from cardtally.llm import words
from cardtally.llm.arrays import (
    from_list_array,
    segment_sums,
    slices_by_weight,
    sum_by_key,
)
from cardtally.llm.packs import Buckets, Columns, Packs, KeyCounts, lookup_global_counts
from cardtally.llm.ppm import MAX_ORDER, compute_ngram_log_probs, extract_ngrams

# Key of the end-of-text token appended to every text.
END_TOKEN = 0
SLICE_BYTES = 1 << 21

UnitExtractor = Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]

_SCORED_SCHEMA = "id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double, n_bytes long"


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    Texts are tokenised on ASCII whitespace, with A to Z lowercased and an end-of-text token appended.
    Each output row has the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-one unigram model), ``score`` (log10 probability of the words,
    single spaces and terminator under PPM with contexts of up to ``order`` bytes) and PPM's ``bits_per_byte``.

    A null or blank text has only the end-of-text token, and long texts are not truncated. Duplicate rows are all
    counted and returned regardless of id, including null ids. A null ``held_out`` is treated as false. Without
    training rows, ``base_score`` is 0 and every byte costs 8 bits. Other columns are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}, not {order}")
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    input_df = docs.select(
        col(id_column).cast("long"), held_out, col(text_column)
    ).toDF("id", "held_out", "text")
    packs = Packs.of(input_df)
    scorer = _PackScorer(order, packs.buckets)

    word_counts = lookup_global_counts(packs.ask(scorer.tally_words))
    # End both DataFrames with a shuffle so downstream consumers reuse the exchange instead of recomputing them.
    ngram_requests = packs.ask(scorer.tally_grams).repartition("bucket")
    ngram_counts = (
        ngram_requests.groupBy("bucket")
        .applyInArrow(_sum_counts, "key long, count long")
        .repartition("key")
    )
    ngram_scores = packs.answer_from(
        ngram_requests, compute_ngram_log_probs(ngram_counts, order)
    )

    responses = word_counts.selectExpr(
        "pack", "bucket", "CAST(values AS array<double>)", "true AS of_words"
    )
    responses = responses.union(ngram_scores.withColumn("of_words", lit(False)))
    bucket_stats = word_counts.select(
        "bucket", "bucket_total", "bucket_keys"
    ).distinct()
    training_stats = bucket_stats.selectExpr(
        "struct(nvl(sum(bucket_total), 0) AS tokens, nvl(sum(bucket_keys), 0) AS kinds)"
    )
    scored_df = packs.map_with(responses, scorer.score, _SCORED_SCHEMA).withColumn(
        "training", training_stats.scalar()
    )
    return scored_df.select(
        col("id").alias(id_column),
        "held_out",
        "n_tokens",
        "n_known",
        col("training.tokens").alias("train_tokens"),
        expr(
            "log_counts - n_tokens * log10(training.tokens + training.kinds + 1)"
        ).alias("base_score"),
        "score",
        expr("-score / log10(2) / n_bytes").alias("bits_per_byte"),
    )


def _sum_counts(requests: pa.Table) -> pa.Table:
    keys, counts = sum_by_key(
        from_list_array(requests["keys"])[0],
        from_list_array(requests["counts"])[0].astype(np.int64),
    )
    return pa.table({"key": keys, "count": counts})


@dataclass(frozen=True)
class _PackScorer:
    """Counts tokens and n-grams and scores documents, one pack at a time."""

    order: int
    buckets: Buckets

    def tally_words(self, pack: pa.Table) -> KeyCounts:
        """Return the distinct tokens and their counts in the training rows."""
        return _count_training_units(pack, _tokens)

    def tally_grams(self, pack: pa.Table) -> KeyCounts:
        """Return the distinct byte n-grams and their counts in the training rows."""
        return _count_training_units(pack, self._grams)

    def score(self, pack: pa.Table, responses: pa.Table) -> Columns:
        """Aggregate the token and n-gram lookup results for each document."""
        metrics = {
            name: []
            for name in ("n_tokens", "n_known", "log_counts", "score", "n_bytes")
        }
        for counts, offsets in self._answered(
            pack, _tokens, responses.filter(responses["of_words"])
        ):
            metrics["n_tokens"].append(np.diff(offsets))
            metrics["n_known"].append(segment_sums(counts > 0, offsets))
            metrics["log_counts"].append(segment_sums(np.log10(counts + 1), offsets))
        for log_p, offsets in self._answered(
            pack, self._grams, responses.filter(pc.invert(responses["of_words"]))
        ):
            metrics["score"].append(segment_sums(log_p, offsets))
            metrics["n_bytes"].append(np.diff(offsets))
        sums = {name: np.concatenate(chunks) for name, chunks in metrics.items()}
        return {"id": pack["id"], "held_out": pack["held_out"], **sums}

    def _answered(
        self, pack: pa.Table, extract_units: UnitExtractor, responses: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice, yield the lookup value of every unit (token or n-gram) and the per-text offsets."""
        keys, _ = _count_training_units(pack, extract_units)
        values = self.buckets.answers_for(keys, responses)
        for rows in _slice_pack(pack):
            unit_keys, offsets = extract_units(rows["text"])
            unique_keys, inverse = np.unique(unit_keys, return_inverse=True)
            yield values[np.searchsorted(keys, unique_keys)][inverse], offsets

    def _grams(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        return extract_ngrams(
            [b" ".join(text.lower().split()) for text in words.encode_utf8(texts)],
            self.order,
        )


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    tokens = words.lower_words(texts)
    terminated_keys = np.insert(
        tokens.hashes.view(np.int64), tokens.offsets[1:], END_TOKEN
    )
    return terminated_keys, tokens.offsets + np.arange(len(tokens.offsets))


def _slice_pack(pack: pa.Table) -> Iterator[pa.Table]:
    return (
        pack[row_slice]
        for row_slice in slices_by_weight(
            words.byte_lengths(pack["text"]) + 1, SLICE_BYTES
        )
    )


def _count_training_units(pack: pa.Table, extract_units: UnitExtractor) -> KeyCounts:
    partial_counts = []
    for rows in _slice_pack(pack):
        for weight, mask in ((0, rows["held_out"]), (1, pc.invert(rows["held_out"]))):
            keys, counts = sum_by_key(extract_units(rows["text"].filter(mask))[0])
            partial_counts.append((keys, (weight * counts).astype(np.int32)))
    return sum_by_key(*map(np.concatenate, zip(*partial_counts, strict=True)))
