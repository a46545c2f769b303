"""Test shard assignment against the optimal partitioning computed by dynamic programming."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest

from cardtally.llm import jobs
from cardtally.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, generate_text


def compute_min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    capacities = prefix_sums = [0, *accumulate(sizes)]
    for _ in range(num_shards - 1):
        capacities = [
            min(
                max(capacities[split], total - prefix_sums[split])
                for split in range(i + 1)
            )
            for i, total in enumerate(prefix_sums)
        ]
    return capacities[-1]


@pytest.mark.parametrize(
    ("shards", "copies", "longest"),
    [(1, 0, 300), (3, 0, 30_000), (5, 0, 100), (6, 60, 100)],
)
def test_minimizes_max_shard_size(cluster_like, shards, copies, longest):
    rng = random.Random(shards)
    texts = rng.choices(
        [
            generate_text(seed, rng.randint(0, longest // rng.choice([1, 50])))
            for seed in range(80)
        ],
        k=120,
    )
    texts += [generate_text(99, 80)] * copies
    rng.shuffle(texts)
    manifest = (
        assign_shards(documents(cluster_like, enumerate(texts)), shards)
        .orderBy("shard", "slot")
        .collect()
    )

    assert [row.doc_id for row in manifest] == sorted(
        range(len(texts)), key=lambda doc_id: texts.index(texts[doc_id])
    )
    assert len({(texts[row.doc_id], row.shard) for row in manifest}) == len(set(texts))
    rows_by_shard = {
        shard: list(rows) for shard, rows in groupby(manifest, lambda row: row.shard)
    }
    assert list(rows_by_shard) == list(range(shards))
    assert all(
        [row.slot for row in rows] == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    sizes = [(len(text.encode()) + 1) * count for text, count in Counter(texts).items()]
    assert max(
        sum(row.size for row in rows) for rows in rows_by_shard.values()
    ) == compute_min_shard_capacity(sizes, shards)


def test_assigns_and_writes_edge_case_rows(spark, tmp_path):
    docs_df = documents(
        spark, [(2, None), (1, "é"), (3, ""), (1, "é"), (None, "first")]
    )
    manifest_df = assign_shards(docs_df, 4)
    ascii_crc = zlib.crc32(b"first")
    accented_crc = zlib.crc32("é".encode())
    expected = [
        (None, 6, ascii_crc, 0, 0),
        (1, 3, accented_crc, 1, 0),
        (1, 3, accented_crc, 1, 1),
        (2, 1, 0, 2, 0),
        (3, 1, 0, 2, 1),
    ]
    assert manifest_df.orderBy("shard", "slot").collect() == expected

    write_shards(docs_df, manifest_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ] == ["first", "é", "é", "", ""]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_job_produces_eight_balanced_shards(spark, data_dir):
    sizes = dict(
        jobs.shard_manifest(spark, data_dir).groupBy("shard").sum("size").collect()
    )
    assert (
        sorted(sizes) == list(range(8))
        and max(sizes.values()) < 1.03 * sum(sizes.values()) / 8
    )
