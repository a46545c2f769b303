"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from cardtally.llm import jobs, jobs_sql
from cardtally.llm.arrays import sizes_to_offsets
from cardtally.llm.jaccard import drop_near_duplicates, jaccard_join
from cardtally.llm.sparse_product import count_overlaps
from tests.llm.corpus import replace_words, documents, generate_text
from tests.support import assert_matches_sql, collect_multiset


def brute_force_jaccard(rows, threshold=Fraction(4, 5), width=5) -> Counter:
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    doc_ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [get_shingles(text) for _, text in rows]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and left and len(left & right) >= threshold * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    component_ids = doc_ids
    while (
        updated_ids := [
            min(component_ids[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    ) != component_ids:
        component_ids = updated_ids
    return Counter(
        zip(
            doc_ids,
            map(len, shingle_sets),
            component_ids,
            map(len, adjacency),
            strict=True,
        )
    )


def numbered(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def build_mixed_corpus() -> list[tuple]:
    rng = random.Random(1)
    base_text = generate_text(1, 120)
    shared_prefix = generate_text(2, 80)
    long_text = generate_text(3, 30_000)
    texts = [
        replace_words(base_text, *rng.sample(range(120), rng.randint(0, 4)))
        for _ in range(60)
    ]
    texts += [
        f"{shared_prefix} {generate_text(seed, rng.choice([3, 10, 40, 200]))}"
        for seed in range(100, 150)
    ]
    texts += [numbered(start, start + 100) for start in range(1000, 1160, 8)]
    texts += (
        [generate_text(4, 50)] * 70
        + [generate_text(seed, 60) for seed in range(200, 220)]
        + [long_text, replace_words(long_text, 29_000)]
    )
    texts += [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "one\ttwo\n",
        "É",
        "é",
        "one\xa0two",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, -20), (5, texts[25])]


@pytest.mark.parametrize(
    ("threshold", "width", "block_rows"), [(0.8, 5, 512), (0.8, 5, 7), (0.5, 2, 16)]
)
def test_connected_components_and_degrees_match_brute_force(
    cluster_like, threshold, width, block_rows
):
    rows = build_mixed_corpus()
    joined_df = jaccard_join(
        documents(cluster_like, rows), threshold, width, block_rows=block_rows
    )
    assert collect_multiset(joined_df) == brute_force_jaccard(
        rows, Fraction(str(threshold)), width
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, numbered(0, 104)),
        (2, numbered(0, 84)),
        (3, numbered(500, 604)),
        (4, numbered(500, 583)),
    ]
    expected = [(1, 100, 1, 1), (2, 80, 1, 1), (3, 100, 3, 0), (4, 79, 4, 0)]
    assert collect_multiset(
        jaccard_join(documents(spark, [*rows, (None, numbered(0, 104))]))
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (4, replace_words(text, 7)),
        (5, generate_text(2, 50)),
        (6, None),
        (7, ""),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[0], *rows[3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_counts_overlaps_with_sparse_and_dense_columns():
    rng = np.random.default_rng(1)
    rows = [
        np.unique(np.append(rng.integers(0, 1500, 600), rng.integers(0, 10**5, 900)))
        for _ in range(90)
    ]
    left, right = (
        (np.concatenate(block), sizes_to_offsets(list(map(len, block))))
        for block in (rows[:50], rows[50:])
    )
    assert count_overlaps(left, right).tolist() == [
        [len(np.intersect1d(a, b)) for b in rows[50:]] for a in rows[:50]
    ]


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, data_dir),
        data_dir,
        jobs_sql.NEAR_DUPLICATE_GROUPS,
    )
