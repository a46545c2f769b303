"""Turn raw documents into training tokens: quality filtering, deduplication, decontamination and tokenization.

Every stage takes the Spark session, the previous stage's output and the data directory. All stages except
the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardtally.llm import jobs
from cardtally.llm.decontamination import drop_contaminated
from cardtally.llm.jaccard import drop_near_duplicates
from cardtally.llm.quality import filter_by_quality, train_quality_model
from cardtally.scratch import new_folder, releasing_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs`` and their trusted subset, then drop the documents it rejects."""
    return filter_by_quality(
        docs, train_quality_model(docs, jobs.get_trusted_doc_ids(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids (empty for null text), with digests of the ids and the decoded text."""
    return jobs.encode_with_digests(docs, jobs.load_default_vocabulary())


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to shared storage as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_path = new_folder(spark, name).path
        with releasing_scratch():
            stage(spark, docs, sf_dir).write.parquet(result_path)
        docs = spark.read.parquet(result_path)
    return docs
