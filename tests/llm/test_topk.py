"""Test top-k vector search against brute-force pairwise scoring."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from cardtally.llm import jobs, jobs_sql
from cardtally.llm.topk import quantize, top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, collect_multiset, frame


def vectors(spark, rows):
    return with_conflicting_columns(
        frame(spark, "vec_id long, vector array<long>", rows).repartition(3)
    )


def brute_force_top_k(queries, corpus, k: int, exclude_own_id: bool = True) -> Counter:
    results = Counter()
    for query_id, query in queries:
        candidates = (row for row in corpus if row[0] != query_id or not exclude_own_id)
        neighbors = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        results.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbors, 1)
        )
    return results


@pytest.mark.parametrize(
    ("spread", "slices", "part_bytes"),
    [(100, 2, 10**6), (1, 3, 10**6), (3, 1, 2500), (2**27, 12, 10**6)],
)
def test_top_k_matches_brute_force(cluster_like, spread, slices, part_bytes):
    rng = random.Random(spread)
    embeddings = [
        [rng.randint(-spread, spread) for _ in range(rng.choice([9, 9, 9, 4, 11]))]
        for _ in range(200)
    ]
    embeddings += [embeddings[0]] * 100 + [[0] * 9, []] * 5
    rng.shuffle(embeddings)
    corpus = list(enumerate(embeddings, -50))
    result_df = top_k(
        vectors(cluster_like, corpus[::7]),
        vectors(cluster_like, corpus),
        5,
        True,
        slices,
        part_bytes,
    )
    assert collect_multiset(result_df) == brute_force_top_k(corpus[::7], corpus, 5)


@pytest.mark.parametrize("exclude_own_id", [True, False])
def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark, exclude_own_id):
    valid_rows = [(1, [1, 2]), (2, [-3, -4]), (3, [5, 0])]
    vectors_df = vectors(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (3, [6, 0]),
            (4, None),
            (5, [1, None]),
            (None, [9, 9]),
        ],
    )
    assert collect_multiset(
        top_k(vectors_df, vectors_df, 5, exclude_own_id)
    ) == brute_force_top_k(valid_rows, valid_rows, 5, exclude_own_id)


def test_empty_tables(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1])])
    assert (
        top_k(empty_df, single_row_df, 3).isEmpty()
        and top_k(single_row_df, empty_df, 3).isEmpty()
        and top_k(single_row_df, single_row_df, 3).isEmpty()
    )


def test_raises_when_values_are_too_large_for_exact_scores(spark):
    large_values_df = vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PySparkException, match="too large for exact"):
        top_k(large_values_df, large_values_df, 1)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [None],
        [float("nan")],
        [1.0, float("-inf")],
    ]
    embeddings_df = frame(
        spark, "embedding array<float>", [(embedding,) for embedding in embeddings]
    ).coalesce(1)
    actual = [
        vector
        for (vector,) in embeddings_df.select(quantize(col("embedding"))).collect()
    ]
    assert actual == [[128, -1, 255], [], None, None, None, None]


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.nearest_vectors(spark, data_dir), data_dir, jobs_sql.NEAREST_VECTORS
    )
