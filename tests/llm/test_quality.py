"""Test the positive-unlabelled (PU) quality classifier on examples whose labels are held out."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr, lit

from cardtally.llm import jobs
from cardtally.llm.pu_learning import fit_pu
from cardtally.llm.quality import filter_by_quality, score_quality, train_quality_model
from cardtally.llm.text_features import FEATURES, extract_text_features
from tests.llm.corpus import documents, generate_text
from tests.support import collect_multiset, frame


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted synthetic text for testing."""
    words = generate_text(seed, 100).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * 100,
        "$$$ ".join(words),
    ][seed % 4]


ROWS = [
    (
        seed,
        (
            generate_corrupted_text(seed)
            if seed < 120
            else generate_text(seed, 20 + seed % 300)
        ),
    )
    for seed in range(600)
]
TRUSTED_IDS = [(seed,) for seed in range(120, 600, 2)]


def test_filters_low_quality_text_without_negative_labels(cluster_like):
    docs_df = documents(cluster_like, ROWS)
    model = train_quality_model(
        docs_df,
        frame(
            cluster_like,
            "doc_id long",
            [*TRUSTED_IDS, TRUSTED_IDS[0], (None,), (9999,)],
        ),
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert (
        model.prior == pytest.approx(0.8, abs=0.02)
        and filtered_df.columns == docs_df.columns
    )
    assert sorted(collect_multiset(filtered_df, "doc_id").elements()) == [
        (seed,) for seed in range(120, 600)
    ]


def test_detects_well_formed_spam_by_vocabulary(spark):
    rows = [
        (seed, f"{generate_text(seed, 60)} {'jackpot' if seed < 120 else 'garden'}")
        for seed in range(600)
    ]
    scored = score_quality(
        documents(spark, rows), frame(spark, "doc_id long", TRUSTED_IDS)
    ).collect()
    assert sorted(row.doc_id for row in scored if row.score < 0.3) == list(range(120))


def test_edge_case_scores_depend_only_on_text(spark):
    edge_case_rows = [
        (700, None),
        (701, ""),
        (702, generate_text(1, 60_000)),
        (None, ROWS[200][1]),
        ROWS[200],
    ]
    scored = score_quality(
        documents(spark, ROWS + edge_case_rows),
        frame(spark, "doc_id long", TRUSTED_IDS),
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(ROWS + edge_case_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[700] == scores[701] and scores[None] == scores[200]


@pytest.mark.parametrize("rows", [[], ROWS[:5]])
def test_warns_and_returns_neutral_scores_without_trusted_documents(spark, rows):
    with pytest.warns(UserWarning, match="no document is trusted"):
        scored_df = score_quality(
            documents(spark, rows), frame(spark, "doc_id long", [])
        )
    assert [row.score for row in scored_df.collect()] == [0.5] * len(rows)


@pytest.mark.parametrize("prior", [0.6, 0.9])
def test_fit_reaches_local_minimum_of_non_negative_risk(spark, prior):
    rng = np.random.default_rng(2)
    features = np.concatenate(
        [rng.normal(1.5, 1, (300, 2)), rng.normal(-1.5, 1, (200, 2))]
    )
    is_trusted = np.arange(500) < 60
    train_df = frame(
        spark,
        "features array<double>, trusted boolean",
        zip(features.tolist(), is_trusted.tolist()),
    )
    model = fit_pu(train_df, 2, prior, ridge=1e-3)

    def compute_risk(coefficients: np.ndarray) -> float:
        margins = features @ coefficients[:2] + coefficients[2]
        negative_risk = (
            np.logaddexp(0, margins).mean()
            - prior * np.logaddexp(0, margins[is_trusted]).mean()
        )
        positive_risk = prior * np.logaddexp(0, -margins[is_trusted]).mean()
        return (
            positive_risk
            + max(0, negative_risk)
            + 1e-3 * coefficients @ coefficients / 2
        )

    fitted_coefficients = np.array([*model.weights, model.bias])
    assert all(
        compute_risk(fitted_coefficients)
        <= compute_risk(fitted_coefficients + delta) + 2e-4
        for delta in rng.normal(0, 0.1, (500, 3))
    )


def test_text_features_match_hand_computed_values(spark):
    (row,) = (
        spark.range(1)
        .select(extract_text_features(lit("Go go go!\n42 | x\n42 | x")))
        .collect()
    )
    expected = dict.fromkeys(FEATURES, 0.0) | {
        "capitals": 1 / 24,
        "digits": 4 / 24,
        "line_feeds": 2 / 24,
        "exclamations": 1 / 24,
        "symbols": 2 / 24,
        "words_without_letters": 4 / 9,
        "short_words": 5 / 9,
        "repeated_words": 3 / 9,
        "repeated_trigrams": 1 / 7,
        "repeated_lines": 1 / 3,
        "brevity": 10**-0.5,
    }
    assert dict(zip(FEATURES, row[0], strict=True)) == pytest.approx(expected)


def test_held_out_recall_is_high_for_both_classes(spark, data_dir):
    labels_df = jobs.read_table(spark, data_dir, "labels")
    predictions_df = (
        jobs.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall = dict(
        predictions_df.groupBy("quality")
        .agg(avg(expr("int(predicted = quality)")))
        .collect()
    )
    assert recall[1] >= 0.97 and recall[0] >= 0.9
