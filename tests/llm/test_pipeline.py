"""Test the corpus pipeline with injected low-quality, duplicate and contaminated documents."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from cardtally.scratch import materialize
from tests.llm.corpus import replace_words, documents, generate_text
from tests.support import frame

BENCHMARK_ITEM = generate_text(5000, 30)
CLEAN_DOCS = {seed: generate_text(seed, 40 + seed) for seed in range(300)}
# Synthetic text, deliberately corrupted for testing.
LOW_QUALITY_DOCS = {
    seed: "$$$ ".join(generate_text(seed, 80).split()) for seed in range(300, 360)
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[1],
    401: replace_words(CLEAN_DOCS[200], 50),
    402: CLEAN_DOCS[200].replace(" ", "  ", 3),
}
CONTAMINATED_DOCS = {
    500: f"{generate_text(500, 100)} {BENCHMARK_ITEM} {generate_text(501, 100)}"
}


def write_data_folder(spark, tmp_path, rows) -> str:
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, 1) for doc_id in list(CLEAN_DOCS)[::2]] + [(1, None), (None, 1)]
    frame(spark, "doc_id long, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    frame(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    edge_case_rows = [
        (7, CLEAN_DOCS[7]),
        (600, None),
        (601, ""),
        (None, generate_text(602, 90)),
    ]
    input_dir = write_data_folder(spark, tmp_path, [*texts.items(), *edge_case_rows])
    docs_df = input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for (_, stage), docs_to_drop in zip(
        corpus_pipeline.STAGES[:-1],
        (LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS),
        strict=True,
    ):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in docs_to_drop
        }
        assert docs_df.schema == input_df.schema
        assert {row.doc_id for row in docs_df.collect()} - {600, 601} == {*texts, None}

    encoded = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir)
        .filter("doc_id < 600")
        .collect()
    )
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in CLEAN_DOCS.items()
    ]
    assert sorted((row.doc_id, row.decoded_sha256) for row in encoded) == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))
    assert (
        result_df.columns
        == ["doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"]
        and result_df.isEmpty()
    )
