"""Test language model scores against reference byte-level PPM and word unigram models."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, median

from cardtally.llm import jobs
from cardtally.llm.lm_scoring import score_documents
from cardtally.llm.ppm import compute_ngram_log_probs, extract_ngrams
from tests.llm.corpus import documents, generate_text
from tests.support import frame


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def get_context_target_pairs(text: str | None, order: int) -> list[tuple[bytes, int]]:
    data = b"\n" * order + b" ".join(tokens(text)[:-1]) + b"\n"
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def train_ngram_model(texts, order: int) -> dict[bytes, Counter]:
    trie = defaultdict(Counter)
    for context, byte in (
        pair for text in texts for pair in get_context_target_pairs(text, order)
    ):
        for start in range(order + 1):
            trie[context[start:]][byte] += 1
    return trie


def probability(trie: dict[bytes, Counter], context: bytes, byte: int) -> float:
    escape_prob, excluded = 1.0, set()
    for counts in filter(
        None, (trie.get(context[start:]) for start in range(len(context) + 1))
    ):
        denominator = len(counts) + sum(
            count for symbol, count in counts.items() if symbol not in excluded
        )
        if byte in counts:
            return escape_prob * counts[byte] / denominator
        escape_prob *= len(counts) / denominator
        excluded |= counts.keys()
    return escape_prob / (256 - len(excluded))


@pytest.mark.parametrize("order", [0, 2, 5])
def test_scores_match_reference_models(cluster_like, order):
    rows = [(seed, generate_text(seed % 50, 150)) for seed in range(60)] + [
        (61, generate_text(61, 15_000)),
        (61, generate_text(61, 15_000)),
    ]
    rows += [
        (63, None),
        (64, ""),
        (66, " \r\n"),
        (69, "Zyx\x0bÉ 😀\xa0\0 q"),
        (70, "A"),
        (None, "a b"),
    ]
    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3]
    trie = train_ngram_model(train_texts, order)
    counts = Counter(token for text in train_texts for token in tokens(text))

    scored = score_documents(
        documents(cluster_like, rows), col("doc_id") % 3 == 0, order
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        text = dict(rows)[row.doc_id]
        frequencies = [counts[token] for token in tokens(text)]
        assert row.held_out == (row.doc_id is not None and row.doc_id % 3 == 0)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
        )
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        score = sum(
            math.log10(probability(trie, *pair))
            for pair in get_context_target_pairs(text, order)
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-10
        )


def test_probabilities_sum_to_one_for_each_context(spark):
    counts = Counter(extract_ngrams([b"abracadabra", b"cadabra cab"], 3)[0].tolist())
    contexts = [
        int.from_bytes(context, "little")
        for context in (b"abr", b"xab", b"xxa", b"xxx")
    ]
    counts.update(
        {context + (byte << 24): 0 for context in contexts for byte in range(256)}
    )
    log_probs = dict(
        compute_ngram_log_probs(
            frame(spark, "key long, count long", counts.items()), 3
        ).collect()
    )
    for context in contexts:
        assert sum(
            10 ** log_probs[context + (byte << 24)] for byte in range(256)
        ) == pytest.approx(1)


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    (row,) = score_documents(documents(spark, [(1, "ab  c")]), lit(True)).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0) and row.bits_per_byte == pytest.approx(8)


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, [])).collect() == []


def test_model_outperforms_uniform_baseline_on_held_out_text(spark, data_dir):
    scores_df = jobs.language_model_scores(spark, data_dir)
    median_bits = dict(
        scores_df.groupBy("held_out").agg(median("bits_per_byte")).collect()
    )
    assert median_bits[False] < median_bits[True] < 3
