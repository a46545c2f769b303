"""Tests that compare connected components, name similarity and merchant affinity with brute-force results."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from cardtally.operators import components
from cardtally.operators.affinity import count_shared_customers, merchant_affinity
from cardtally.operators.similarity import find_similar_names
from tests.support import assert_rows_equal, frame


def test_connected_components_converges_quickly_on_chains_and_stars(spark, monkeypatch):
    nodes = random.Random(1).sample(range(10_000), 900)
    chain = nodes[:500]
    star = nodes[500:890]
    triangle = nodes[890:893]
    isolated = nodes[899]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *itertools.permutations(triangle, 2),
    ]
    materialize_calls = []
    materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: materialize_calls.append(df) or materialize(df),
    )

    roots = components.connected_components(
        frame(spark, "a int, b int", [*edges, (isolated, isolated), (isolated, None)])
    )
    assert_rows_equal(
        roots,
        [
            (node, min(component))
            for component in (chain, star, triangle)
            for node in sorted(component)[1:]
        ],
    )
    assert len(materialize_calls) <= 12


@pytest.mark.parametrize("threshold", [0.55, 0.7, 1.0])
def test_similar_names_match_brute_force_jaccard(cluster_like, threshold):
    rng = random.Random(2)
    names = {
        "",
        "AB",
        "AAA",
        "AAAA",
        "AAAAA",
        "ABAB",
        "BABA",
        "A🛒B",
        "A🛒B🛒",
        "X\nYX\nY",
        "\nYX\nY",
    }
    for length in rng.choices([4, 8, 15, 30, 95], k=40):
        stem = "".join(rng.choices("ABCDE É🛒", k=length))
        edit_positions = rng.choices(range(length), k=6)
        names |= {
            stem,
            f"{stem} LTD",
            *(
                stem[:pos] + rng.choice(["", "Z"]) + stem[pos + 1 :]
                for pos in edit_positions
            ),
        }
    trigrams = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in names
        if len(name) >= 3
    }
    pairs = (
        (a, b, len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b]))
        for a, b in itertools.combinations(sorted(trigrams), 2)
    )
    expected = [
        (a, b, intersection / union)
        for a, b, intersection, union in pairs
        if intersection >= Fraction(str(threshold)) * union
    ]

    names_df = frame(
        cluster_like, "name string", [(name,) for name in [*names, *names, None]]
    )
    assert expected
    assert_rows_equal(
        find_similar_names(names_df, threshold, names_per_shard=2), expected
    )


def test_shared_customers_are_counted_across_tiles_and_partitions(spark):
    rng = random.Random(3)
    merchants = [f"{letter}{number}" for letter in "aZＡ🛒" for number in range(5)]
    baskets = [rng.sample(merchants, rng.randrange(6)) for _ in range(200)] + [
        merchants
    ]
    expected = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )
    baskets_df = frame(
        spark, "merchants array<string>", [(basket,) for basket in baskets]
    ).repartition(3)
    assert_rows_equal(
        count_shared_customers(baskets_df, tile_width=7),
        [(*pair, count) for pair, count in expected.items()],
    )


def test_affinity_min_share_threshold_is_inclusive(spark):
    customer_cnts = {"common": 100, "just enough": 7, "rare": 6}
    rows = [
        (str(customer), merchant)
        for merchant, count in customer_cnts.items()
        for customer in range(count)
    ]
    pairs = merchant_affinity(
        frame(spark, "cust_key string, merchant string", rows), min_share=0.07
    )
    assert_rows_equal(pairs, [("common", "just enough", 7, 100, 7, 1.0)])
