"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The method follows Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). The
dimensions are split into m slices, so a score is a sum of m partial scores, and each task holds m score lists.

1. Each task emits the top k rows of each list as candidates. The k-th highest score among all candidates is the
   *cutoff*, a lower bound on the true k-th highest score.
2. The cutoffs are broadcast. A row can meet a cutoff only if one of its partial scores is at least cutoff / m, so
   only those entries are used. They give an upper bound on each row's score, which prunes most rows.
3. The remaining rows are scored exactly. All slices of a row are in the same task, so scoring is local, and
   only the scores that meet their cutoff are shuffled for ranking.

Queries are broadcast in parts of bounded size. Each part is searched and released before the next is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    isnotnull,
    row_number,
    size,
    transform,
    when,
)

from cardtally.llm.arrays import from_list_array, offsets_to_segment_ids, concat_ranges
from cardtally.llm.parts import collect_in_parts
from cardtally.operators.shaping import union_all
from cardtally.scratch import materialize

SCORES_PER_BATCH = 1 << 20
QUERY_PART_BYTES = 32 << 20

_NO_SCORE = -(1 << 62)
_SCORES_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int = 256) -> Column:
    """Multiply each component by ``scale`` and round down. Returns null if any component is null or not finite."""
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return when(
        all_finite, transform(vector, lambda value: floor(value.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    num_slices: int = 2,
    part_bytes: int = QUERY_PART_BYTES,
) -> DataFrame:
    """For each query, find up to ``k`` rows of ``corpus`` with the highest inner products.

    Both inputs need a ``vec_id`` and an integer ``vector``. Returns ``query_id``, one-based ``rank``, ``vec_id`` and
    ``score``, with ties broken by the smaller id. Rows with a null id, vector or component are dropped, and duplicate
    ids keep the lexicographically smallest vector. Shorter vectors are zero-padded. Other columns are ignored.
    Raises ``OverflowError`` if the components are so large that a score might not fit in 62 bits.
    """
    if k < 1 or num_slices < 1:
        raise ValueError("k and the number of slices must be positive")
    # Only the first k + 1 copies of a duplicate vector can appear in a result, so drop the rest.
    copy_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    corpus = materialize(
        _clean_vectors(corpus)
        .withColumn("copy", copy_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    parts = collect_in_parts(
        _clean_vectors(queries), 8 * size("vector") + 16, part_bytes
    )
    return union_all(
        _search(part.sort_by("vec_id"), corpus, k, exclude_own_id, num_slices)
        for part in parts
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    df = df.selectExpr("CAST(vec_id AS long)", "CAST(vector AS array<long>)")
    valid_df = df.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _search(
    queries: pa.Table, corpus: DataFrame, k: int, exclude_own_id: bool, num_slices: int
) -> DataFrame:
    sc = corpus.sparkSession.sparkContext
    worker = _TopKWorker(sc.broadcast(queries), k, exclude_own_id, num_slices)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )

    candidates = corpus.mapInArrow(worker.best_rows, _SCORES_SCHEMA)
    kth_best = candidates.withColumn("rank", rank).filter(col("rank") == k).toArrow()
    cutoffs = np.full((2, len(queries)), _NO_SCORE)
    query_idx = np.searchsorted(
        np.asarray(queries["vec_id"]), np.asarray(kth_best["query_id"])
    )
    cutoffs[:, query_idx] = np.asarray(kth_best["score"]), np.asarray(
        kth_best["vec_id"]
    )
    cutoffs_bc = sc.broadcast(cutoffs)

    scored = corpus.mapInArrow(
        lambda batches: worker.scores_reaching(cutoffs_bc.value, batches),
        _SCORES_SCHEMA,
    )
    ranked = scored.withColumn("rank", rank).filter(col("rank") <= k)
    result = materialize(ranked.select("query_id", "rank", "vec_id", "score"))
    worker.queries.destroy()
    cutoffs_bc.destroy()
    return result


class _Tile(NamedTuple):
    """A block of queries and id-sorted corpus rows, with per-slice ``partial`` scores and an ``allowed`` pair mask."""

    chosen: slice
    query_ids: np.ndarray
    queries: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    partial: np.ndarray
    allowed: np.ndarray

    def resolve(
        self, mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, row ids and exact scores for the allowed pairs in ``mask``, in bounded batches."""
        pairs = np.array(np.nonzero(mask & self.allowed))
        for query_idx, row_idx in np.array_split(
            pairs,
            pairs.shape[1] * self.queries.shape[1] // SCORES_PER_BATCH + 1,
            axis=1,
        ):
            yield query_idx, self.ids[row_idx], np.einsum(
                "ij,ij->i", self.queries[query_idx], self.vectors[row_idx]
            )


@dataclass(frozen=True)
class _TopKWorker:
    """Per-partition logic for each phase of the search."""

    queries: Broadcast
    k: int
    exclude_own_id: bool
    slices: int

    def best_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phase 1: yield the top k rows of each partial score list, with their exact scores."""
        for tile in self._tiles(batches):
            local_k = min(self.k, len(tile.ids))
            partial_scores = np.where(tile.allowed, tile.partial, _NO_SCORE)
            kth_best = np.partition(partial_scores, -local_k)[..., -local_k, None]
            above = partial_scores > kth_best
            tied = partial_scores == kth_best
            in_top_k = above | tied & (
                tied.cumsum(axis=-1) <= local_k - above.sum(axis=-1, keepdims=True)
            )
            for query_idx, ids, scores in tile.resolve(in_top_k.any(axis=0)):
                yield pa.record_batch(
                    {
                        "query_id": tile.query_ids[query_idx],
                        "vec_id": ids,
                        "score": scores,
                    }
                )

    def scores_reaching(
        self, cutoffs: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Phases 2 and 3: prune rows by their score upper bounds, then yield the exact scores that meet the cutoff."""
        for tile in self._tiles(batches):
            cutoff, cutoff_id = cutoffs[:, tile.chosen]
            threshold = -(-cutoff[:, None] // self.slices)
            bounds = np.where(
                tile.partial >= threshold, tile.partial, threshold - 1
            ).sum(axis=0)
            for query_idx, ids, scores in tile.resolve(
                _meets_cutoff(bounds, tile.ids, cutoff[:, None], cutoff_id[:, None])
            ):
                scored = pa.record_batch(
                    {
                        "query_id": tile.query_ids[query_idx],
                        "vec_id": ids,
                        "score": scores,
                    }
                )
                yield scored.filter(
                    _meets_cutoff(scores, ids, cutoff[query_idx], cutoff_id[query_idx])
                )

    def _tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_Tile]:
        query_ids = np.asarray(self.queries.value["vec_id"])
        queries = _to_padded_matrix(self.queries.value["vector"])
        for batch in batches:
            rows = batch.sort_by("vec_id")
            ids = np.asarray(rows["vec_id"])
            vectors = _to_padded_matrix(rows["vector"], queries.shape[1])
            dtype = _select_exact_dtype(queries, vectors)
            vector_slices = np.array_split(vectors.T.astype(dtype), self.slices)
            queries_per_tile = max(1, SCORES_PER_BATCH // (self.slices * len(ids)))
            for start in range(0, len(queries), queries_per_tile):
                query_range = slice(start, start + queries_per_tile)
                query_slices = np.array_split(
                    queries[query_range].astype(dtype), self.slices, axis=1
                )
                partial = np.array(
                    list(map(np.matmul, query_slices, vector_slices))
                ).astype(np.int64)
                allowed = (query_ids[query_range, None] != ids) | (
                    not self.exclude_own_id
                )
                yield _Tile(
                    query_range,
                    query_ids[query_range],
                    queries[query_range],
                    ids,
                    vectors,
                    partial,
                    allowed,
                )


def _meets_cutoff(
    scores: np.ndarray, ids: np.ndarray, cutoff: np.ndarray, cutoff_id: np.ndarray
) -> np.ndarray:
    return (scores > cutoff) | (scores == cutoff) & (ids <= cutoff_id)


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components beyond ``width`` would be multiplied by zero, so are dropped."""
    values, offsets = from_list_array(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros(
        (len(sizes), sizes.max(initial=0) if width is None else width), np.int64
    )
    columns = concat_ranges(0, sizes)
    in_bounds = columns < matrix.shape[1]
    matrix[offsets_to_segment_ids(offsets)[in_bounds], columns[in_bounds]] = values[
        in_bounds
    ]
    return matrix


def _select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that computes all inner products of ``left`` and ``right`` without rounding."""
    score_bound = np.prod(
        [
            np.linalg.norm(side.astype(float), axis=1).max(initial=0)
            for side in (left, right)
        ]
    )
    if score_bound >= 2**61:
        raise OverflowError("the vectors are too large for exact 64-bit scores")
    return np.float64 if score_bound < 2**52 else np.int64
