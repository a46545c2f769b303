"""Test shingle hashing, row packing and collection in size-limited parts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit

from cardtally.llm.arrays import sum_by_key
from cardtally.llm.packs import ROW_BYTES, Packs, lookup_global_counts
from cardtally.llm.parts import collect_in_parts
from cardtally.llm.words import lower_words, hash_shingles
from tests.llm.corpus import documents, generate_text
from tests.support import collect_multiset


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("aAbé\0 \n\x0b\xa0", max_size=40), max_size=6))
def test_hashes_match_iff_shingles_match(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    expected = [
        [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
        for words in tokenized
    ]
    hashes, offsets = hash_shingles(lower_words(pa.array(texts, pa.string())), 3)
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert (
        len(set(zip(all_shingles, hashes, strict=True)))
        == len(set(all_shingles))
        == len(set(hashes))
    )


def test_packs_respect_size_limit_and_send_hot_key_once_each(cluster_like):
    texts = [f"{'the ' * 20}{generate_text(seed, 30)}" for seed in range(200)]
    packs = Packs.of(
        documents(cluster_like, enumerate(texts)).select("doc_id", "text"),
        pack_bytes=4000,
    )
    buckets = packs.buckets

    def count_words(pack):
        return sum_by_key(lower_words(pack["text"]).hashes.view(np.int64))

    def get_global_counts(pack, responses):
        keys, _ = count_words(pack)
        return {
            "key": keys,
            "total": buckets.answers_for(keys, responses),
            "rows": [len(pack)] * len(keys),
        }

    requests_df = packs.ask(count_words)
    results = packs.map_with(
        lookup_global_counts(requests_df),
        get_global_counts,
        "key long, total long, rows long",
    ).collect()
    expected_counts = Counter(
        word for text in texts for word in text.encode().lower().split()
    )
    assert sorted(
        total for _, total in {(row.key, row.total) for row in results}
    ) == sorted(expected_counts.values())
    assert (
        max(row.rows for row in results)
        <= 4000 // (min(map(len, texts)) + ROW_BYTES) + 1
    )
    assert max(collect_multiset(requests_df.select(explode("keys"))).values()) == len(
        {row.pack for row in results}
    )


def test_packing_is_independent_of_row_order_on_task_retry(spark):
    rows = [(seed // 2, generate_text(seed, 30)) for seed in range(60)]
    original_df, reversed_df = (
        documents(spark, ordered_rows, 1).select("doc_id", "text")
        for ordered_rows in (rows, rows[::-1])
    )
    packs = collect_multiset(Packs.of(original_df, pack_bytes=2000).frame)
    assert (
        len(packs) > 3
        and collect_multiset(Packs.of(reversed_df, pack_bytes=2000).frame) == packs
    )


def test_parts_respect_size_limit_and_contain_each_row_once(spark):
    parts = [
        part["id"].to_pylist()
        for part in collect_in_parts(spark.range(60), lit(10), 200)
    ]
    assert sorted(sum(parts, [])) == list(range(60)) and max(map(len, parts)) <= 20
    assert [len(part) for part in collect_in_parts(spark.range(0), lit(10), 200)] == [0]
