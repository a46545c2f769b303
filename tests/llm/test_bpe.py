"""Tests for chunked BPE, using the tokenizers library as the reference implementation."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cardtally.llm import jobs
from cardtally.llm.bpe import decode_token_ids, encode_documents
from cardtally.llm.byte_bpe import Codec, read_vocabulary
from cardtally.llm.chunks import ChunkedTexts
from tests.llm.corpus import documents, generate_text
from tests.support import frame

EDGE_CASE_CHARS = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.1é語😀\0"]
EDGE_CASE_CHARS += ["  ", "'s", "'ll", "the", "ing", "<|endoftext|>", "<|end", "aaaa"]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_default_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(*vocabulary)


@settings(database=None, deadline=None, max_examples=600)
@given(st.lists(EDGE_CASE_TEXTS, max_size=4), st.sampled_from([1, 2, 5, 16]))
def test_chunked_encoding_matches_full_text_encoding(
    tokenizer, codec, texts, mean_bytes
):
    chunked = ChunkedTexts([text.encode() for text in texts], mean_bytes)
    ids, offsets = chunked.join(codec.encode(chunked.chunks()), codec)
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("length", [2199, 2200, 2201, 2202, 4400, 4401, 1_100_000])
def test_long_whitespace_runs_match_reference_encoding(tokenizer, codec, length):
    texts = ["a" + "\n" * length + "b", "a" + "\n" * (length - 1) + " b", "\n" * length]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids.tolist() for ids in codec.encode(map(str.encode, texts))] == expected


def test_chunk_boundaries_are_content_defined():
    passage = generate_text(1, 2000)
    first, second = (
        ChunkedTexts([f"{generate_text(seed, seed)} {passage}".encode()], 256).chunks()
        for seed in (31, 77)
    )
    assert sum(map(len, set(first) & set(second))) > 0.9 * len(passage.encode())
    assert 150 < np.mean(list(map(len, first))) < 450


@pytest.mark.parametrize("chunk_bytes", [16, 256])
def test_edge_case_and_duplicate_documents_round_trip(
    cluster_like, tokenizer, vocabulary, chunk_bytes
):
    rows = [
        (
            seed,
            f"{generate_text(seed, seed)} {generate_text(0, 300)} {generate_text(seed + 50, 20)}",
        )
        for seed in range(40)
    ]
    rows += [
        (50, None),
        (51, ""),
        (52, " " * 3000),
        (53, "語" * 3000),
        (54, "".join(EDGE_CASE_CHARS) * 40),
    ]
    rows += [(55, generate_text(5, 90_000)), (None, "no id"), rows[3]]
    encoded = encode_documents(
        documents(cluster_like, rows), vocabulary, chunk_bytes, round_trip=True
    )
    actual = encoded.withColumn(
        "text", decode_token_ids(cluster_like, col("ids"), vocabulary)
    ).collect()
    expected = [
        (doc_id, tuple(tokenizer.encode(text or "").ids), text or "")
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in actual) == Counter(
        expected
    )
    assert all(row.decoded == row.text for row in actual)


def test_decode_handles_invalid_utf8_and_unknown_ids(spark, tokenizer, vocabulary):
    emoji_ids = tokenizer.encode("😀").ids
    id_lists = [emoji_ids[:1], emoji_ids[1:] + [64], [50256, 64], [64, 999_999, 65], []]
    ids_df = frame(
        spark,
        "ids array<int>",
        [(ids,) for ids in [*id_lists, None, [64, None, -1, 65]]],
    ).coalesce(1)
    decoded = [
        text
        for (text,) in ids_df.select(
            decode_token_ids(spark, col("ids"), vocabulary)
        ).collect()
    ]
    assert decoded == [
        *tokenizer.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "ab",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert jobs.encode_with_digests(documents(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_digests_match_reference(spark, data_dir, tokenizer):
    def compute_reference_digests(doc):
        ids = tokenizer.encode(doc.text, add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = map(
        compute_reference_digests,
        jobs.read_table(spark, data_dir, "documents").collect(),
    )
    assert sorted(jobs.token_digests(spark, data_dir).collect()) == sorted(expected)
