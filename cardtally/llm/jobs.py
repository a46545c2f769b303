"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

| Table | Columns |
| --- | --- |
| documents | doc_id, text |
| labels | doc_id, quality (1 for good) |
| benchmark | item_id, text |
| pages | page_id, url, html |
| conversations | conv_id, turn, role, text |
| embeddings | vec_id, embedding |
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from cardtally.llm.bpe import encode_documents
from cardtally.llm.byte_bpe import Vocabulary, read_vocabulary
from cardtally.llm.chat_layouts import normalise_turns
from cardtally.llm.chat_template import ChatTemplate, format_chats
from cardtally.llm.decontamination import find_benchmark_leaks
from cardtally.llm.html_extraction import extract_main_text
from cardtally.llm.jaccard import jaccard_join
from cardtally.llm.lm_scoring import score_documents
from cardtally.llm.quality import MIN_QUALITY_SCORE, score_quality
from cardtally.llm.sharding import assign_shards
from cardtally.llm.topk import quantize, top_k
from cardtally.llm.warc_archive import WarcArchive
from cardtally.llm.warc_records import build_response_records, warc_field
from cardtally.scratch import new_folder

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return read_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``. This depends only on its id, so it is stable as the corpus grows."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def get_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids labelled as good, excluding the 20% held out to evaluate the classifier."""
    return (
        read_table(spark, data_dir, "labels")
        .filter((col("quality") == 1) & ~in_fold(0, 5))
        .select("doc_id")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its position."""
    return find_benchmark_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping identical texts together.

    The manifest's sharding strategy (``law``) is 'bytes'. Adding a shard moves every shard boundary, so
    ``grown_shard`` is null.
    """
    manifest = assign_shards(read_table(spark, data_dir, "documents"), n_shards)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def compute_chat_digests(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format chat records and parse them back, to verify that every turn and the loss mask survive a round trip.

    Returns per conversation: the turn count and a digest of the roles and texts, each followed by a newline;
    the length and digest of the text covered by the loss mask; and the length of the formatted text.
    """
    formatted = col("formatted")
    parsed = format_chats(
        normalise_turns(records, order_column="turn"), template
    ).select(
        "conv_id",
        template.read_turns(formatted).alias("turns"),
        array_join(template.read_loss_texts(formatted, col("loss_spans")), "").alias(
            "loss"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under PPM and unigram models trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(2, 7)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and keep flag, from a model trained with positive labels only."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), get_trusted_doc_ids(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted, "prior"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write every page to a new WARC archive and return metadata for the deduplicated records read back."""
    archive = WarcArchive(spark, archive_dir or new_folder(spark, "warc").path)
    archive.write(build_response_records(read_table(spark, data_dir, "pages")))
    return archive.deduplicated_records().select(
        col("record_id").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        warc_field(col("header"), "WARC-Type").alias("record_type"),
        "refers_to",
    )


def encode_with_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the comma-separated ids and decoded text."""
    ids = col("ids")
    with_digests = encode_documents(docs, vocabulary, round_trip=True).withColumns(
        {
            "n_tokens": size(ids).cast("long"),
            "ids_sha256": sha2(array_join(ids.cast("array<string>"), ","), 256),
            "decoded_sha256": sha2("decoded", 256),
        }
    )
    return with_digests.drop("decoded")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests for comparing runs or tokenizers."""
    docs = read_table(spark, data_dir, "documents")
    return encode_with_digests(docs, load_default_vocabulary(tokenizer_dir)).drop("ids")


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` neighbours of each id divisible by ``query_every``, with embeddings quantized to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)
