"""Test benchmark decontamination against a brute-force comparison of each item with all windows up to its size."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from cardtally.llm import jobs
from cardtally.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_leaks,
)
from cardtally.llm.simhash import HammingIndex
from tests.llm.corpus import (
    replace_words,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, frame

PREAMBLE = "choose the one best answer to the question that follows here"
BENCHMARK_ITEMS = [
    (item_id, f"{PREAMBLE} {generate_text(item_id, size)}")
    for item_id, size in enumerate([8, 20, 20, 50, 90, 90])
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(frame(spark, "item_id long, text string", items))


def brute_force_contamination(rows, threshold: float, items=BENCHMARK_ITEMS) -> dict:
    def get_shingles(text):
        words = re.findall(r"\w+", text.casefold())
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    def compute_idf_weight(shingle):
        return round(64 * math.log1p(len(items) / max(item_frequencies[shingle], 1)))

    item_frequencies = Counter(
        shingle for _, text in items for shingle in set(get_shingles(text))
    )
    matches = {}
    for doc_id, text in rows:
        for item_id, item_text in items:
            doc_shingles, item_shingles = get_shingles(text), Counter(
                get_shingles(item_text)
            )
            if item_shingles.keys().isdisjoint(doc_shingles):
                continue
            vocabulary = list({*doc_shingles, *item_shingles})
            weights = np.array([compute_idf_weight(term) for term in vocabulary])
            occurrences = np.array(
                [[shingle == term for term in vocabulary] for shingle in doc_shingles]
            )
            counts = np.array([item_shingles[term] for term in vocabulary])
            windows = (
                occurrences[i : i + item_shingles.total()].cumsum(axis=0)
                for i in range(len(doc_shingles))
            )
            similarities = [
                max(np.minimum(n, counts) @ weights / (np.maximum(n, counts) @ weights))
                for n in windows
            ]
            if (max_similarity := max(similarities, default=0)) >= threshold:
                matches[doc_id, item_id] = (
                    similarities.index(max_similarity),
                    max_similarity,
                )
    return matches


def build_contaminated_corpus() -> list[tuple]:
    leaks = [
        replace_words(text, *positions)
        for _, text in BENCHMARK_ITEMS
        for positions in ([], [0], [15], [15, 25], [12, 40, 70])
    ]
    texts = [
        f"{generate_text(100 + i, 3 * i)} {leak} {generate_text(200 + i, i % 4 * 10)}"
        for i, leak in enumerate(leaks)
    ]
    return list(
        enumerate(
            texts
            + [f"{PREAMBLE} {generate_text(seed, 100)}" for seed in range(300, 310)]
        )
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_max_radius_matches_brute_force(cluster_like, threshold):
    rows = build_contaminated_corpus()
    leaks_df = find_benchmark_leaks(
        documents(cluster_like, rows),
        benchmark(cluster_like),
        MatchConfig(threshold, radius=64),
    )
    actual = {
        (row.doc_id, row.item_id): (row.first_word, row.similarity)
        for row in leaks_df.collect()
    }
    assert actual == brute_force_contamination(rows, threshold)


def test_default_config_finds_all_near_duplicates(spark):
    rows = [
        (
            position,
            f"{generate_text(position + 50, 9)} {replace_words(BENCHMARK_ITEMS[3][1], position)} and so on",
        )
        for position in range(61)
    ]
    leaks_df = find_benchmark_leaks(documents(spark, rows), benchmark(spark))
    actual = set(collect_multiset(leaks_df, "doc_id", "item_id"))
    expected = set(brute_force_contamination(rows, 0.8))
    assert actual == expected and len(expected) > 52


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(radius=0)], ids=["default", "no radius"]
)
def test_finds_borderline_matches_outside_hamming_radius(spark, matching):
    # Synthetic items, two of each length, copied with one word deliberately changed.
    items = [
        (item_id, generate_text(400 + item_id, 49 + item_id // 2))
        for item_id in range(22)
    ]
    copies = [
        replace_words(text, position)
        for _, text in items
        for position in range(4, 44, 2)
    ]
    rows = [
        (i, f"{generate_text(i, 3)} {copy} and so on") for i, copy in enumerate(copies)
    ]
    leaks = find_benchmark_leaks(
        documents(spark, rows), benchmark(spark, items), matching
    ).collect()
    assert len(leaks) == len(rows)
    actual = {
        (row.doc_id, row.item_id): (row.first_word, row.similarity) for row in leaks
    }
    assert actual == brute_force_contamination(rows, 0.8, items)
    assert any(row.distance > matching.radius for row in leaks)


def test_handles_edge_case_documents_and_items(spark):
    item_text = BENCHMARK_ITEMS[1][1]
    midpoint = len(item_text) // 2
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, item_text[:midpoint]),
        (5, item_text[midpoint:]),
        (6, "große Straßen"),
    ]
    contaminated_rows = [
        (7, f"“{item_text.upper().replace(' ', ',  ')}”"),
        (None, item_text),
        (8, f"{generate_text(9, 80_000)}\n{item_text}"),
    ]
    contaminated_rows += [(9, "eine GROSSE\xa0STRASSE.")] * 2
    items_df = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[1],
            (20, None),
            (21, ""),
            (22, "..."),
            (None, "Große Straße"),
        ],
    )
    docs_df = documents(spark, clean_rows + contaminated_rows, partitions=1)
    expected = [(7, 1, 0), (None, 1, 0), (8, 1, 80_000), (9, None, 1), (9, None, 1)]
    assert collect_multiset(
        find_benchmark_leaks(docs_df, items_df), "doc_id", "item_id", "first_word"
    ) == Counter(expected)
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and collect_multiset(
        clean_df, "doc_id", "text"
    ) == Counter(clean_rows)


def test_partitioned_benchmark_matches_all_items(spark):
    docs_df = documents(spark, [*BENCHMARK_ITEMS, (9, generate_text(9, 200))])
    config = MatchConfig(part_bytes=1200)
    leaks_df = find_benchmark_leaks(docs_df, benchmark(spark), config)
    assert collect_multiset(leaks_df, "doc_id", "item_id") == Counter(
        (item_id, item_id) for item_id, _ in BENCHMARK_ITEMS
    )
    assert list(
        collect_multiset(drop_contaminated(docs_df, benchmark(spark), config), "doc_id")
    ) == [(9,)]


def test_partitioned_benchmark_preserves_idf_weights(spark):
    rows = build_contaminated_corpus()
    config = MatchConfig(0.5, radius=64, part_bytes=1200)
    leaks_df = find_benchmark_leaks(documents(spark, rows), benchmark(spark), config)
    actual = {
        (row.doc_id, row.item_id): (row.first_word, row.similarity)
        for row in leaks_df.collect()
    }
    assert actual == brute_force_contamination(rows, 0.5)


def test_flags_documents_containing_most_of_an_item(spark):
    words = BENCHMARK_ITEMS[4][1].split()
    rows = list(
        enumerate(
            map(
                " ".join,
                [
                    words[:-1],
                    words[11:],
                    words[:50] + words[51:],
                    words[:60],
                    words[60:],
                ],
            )
        )
    )
    leaks = find_benchmark_leaks(
        documents(spark, rows, partitions=1), benchmark(spark)
    ).collect()
    assert {
        (row.doc_id, row.item_id): (row.first_word, row.similarity) for row in leaks
    } == brute_force_contamination(rows, 0.8)
    assert sorted((row.doc_id, row.n_words) for row in leaks) == [
        (0, 100),
        (1, 90),
        (2, 100),
    ]


def test_partial_match_score_is_independent_of_surrounding_text(spark):
    item_text = generate_text(500, 59)
    item_words = item_text.split()
    excerpts = [item_words[:50], item_words[4:54], item_words[9:], item_words[:47]]
    paddings = [(0, 0), (0, 30), (30, 0), (30, 30), (2, 2)]
    cases = list(
        enumerate((excerpt, *padding) for excerpt in excerpts for padding in paddings)
    )
    rows = [
        (
            i,
            f"{generate_text(501, prefix_len)} {' '.join(excerpt)} {generate_text(502, suffix_len)}",
        )
        for i, (excerpt, prefix_len, suffix_len) in cases
    ]
    docs_df = documents(spark, rows, partitions=1)
    items_df = benchmark(spark, [(1, item_text)])
    expected = [
        (i, prefix_len, 50, 46 / 55)
        for i, (excerpt, prefix_len, _) in cases
        if len(excerpt) == 50
    ]
    assert collect_multiset(
        find_benchmark_leaks(docs_df, items_df),
        "doc_id",
        "first_word",
        "n_words",
        "similarity",
    ) == Counter(expected)
    assert drop_contaminated(docs_df, items_df).count() == len(paddings)


def test_finds_all_matches_for_overlapping_repetitive_items(spark):
    # Synthetic items use a two-word vocabulary, so their shingles repeat and have much lower weights than the surrounding text.
    rng = np.random.default_rng(0)
    items = [
        (item_id, " ".join(rng.choice(["tick", "tock"], 30 + item_id // 2)))
        for item_id in range(8)
    ]
    excerpts = [
        " ".join(text.split()[start:]) for _, text in items for start in range(8)
    ]
    repeated_excerpts = [
        f"{excerpt} " * (1 + i % 3) for i, excerpt in enumerate(excerpts)
    ]
    rows = [
        (i, f"{generate_text(i, 9)} {text} {generate_text(i, i % 5)}")
        for i, text in enumerate(repeated_excerpts)
    ]
    leaks = find_benchmark_leaks(
        documents(spark, rows, partitions=1), benchmark(spark, items)
    ).collect()
    actual = {
        (row.doc_id, row.item_id): (row.first_word, row.similarity) for row in leaks
    }
    assert actual and actual == brute_force_contamination(rows, 0.8, items)


def test_reports_first_occurrence_of_repeated_item(spark):
    items = [(1, "ha " * 200), (2, BENCHMARK_ITEMS[3][1])]
    rows = [
        (item_id, f"first three words {f'{text} ' * 3000}") for item_id, text in items
    ] * 2
    leaks_df = find_benchmark_leaks(
        documents(spark, rows, partitions=1), benchmark(spark, items)
    )
    assert collect_multiset(
        leaks_df, "doc_id", "item_id", "first_word", "similarity"
    ) == Counter([(1, 1, 3, 1.0), (2, 2, 3, 1.0)] * 2)


def test_empty_tables(spark):
    assert find_benchmark_leaks(documents(spark, []), benchmark(spark)).isEmpty()
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


@pytest.mark.parametrize("radius", [0, 7, 8, 15, 26])
def test_hamming_index_returns_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.random((300, 64)) < 0.5
    groups = rng.integers(0, 3, 300)
    queries = fingerprints ^ (rng.random((300, 64)) < np.linspace(0, 0.4, 300)[:, None])
    distances = (queries[:, None] ^ fingerprints).sum(axis=2)
    expected_pairs = np.argwhere((distances <= radius) & (groups[:, None] == groups))
    actual = HammingIndex(np.packbits(fingerprints, axis=1), groups).within(
        np.packbits(queries, axis=1), groups, radius
    )
    assert sorted(actual) == [
        (query, entry, distances[query, entry]) for query, entry in expected_pairs
    ]


def test_job_flags_exactly_the_documents_containing_an_item(spark, data_dir):
    docs, items = (
        jobs.read_table(spark, data_dir, table).collect()
        for table in ("documents", "benchmark")
    )
    texts = [(doc.doc_id, doc.text.casefold()) for doc in docs]
    expected = {
        (doc_id, item.item_id)
        for item in items
        for doc_id, text in texts
        if item.text.casefold() in text
    }
    assert (
        expected
        and set(
            collect_multiset(jobs.benchmark_leaks(spark, data_dir), "doc_id", "item_id")
        )
        == expected
    )
