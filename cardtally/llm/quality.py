"""A text quality classifier that requires no negative labels.

It uses positive-unlabelled (PU) learning on style and vocabulary features to distinguish trusted documents from
the overall corpus. Training uses every document, and scores depend only on the text. Null texts are treated
as empty, long texts are not truncated, and duplicate rows are counted separately.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    flatten,
    greatest,
    lit,
    sqrt,
    transform,
    zip_with,
)

from cardtally.llm.pu_learning import LinearModel, estimate_prior, fit_pu
from cardtally.llm.text_features import FEATURES, extract_text_features
from cardtally.llm.word_evidence import (
    EVIDENCE_FEATURES,
    evidence_features,
    learn_evidence,
    word_buckets,
)
from cardtally.operators.joins import apply_bloom_filter, skew_join
from cardtally.scratch import materialize

MIN_QUALITY_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Word evidence, trusted feature means (``typical``), a classifier on deviations from them, and the class prior."""

    word_evidence: np.ndarray
    typical: Sequence[float]
    classifier: LinearModel
    prior: float

    def probability(self, features: Column) -> Column:
        """Return the probability that a text with these features is high quality."""
        return self.classifier.probability(_feature_deviations(features, self.typical))


def train_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a model on ``docs``, using the documents in ``trusted_ids`` as positive examples.

    ``prior`` is the fraction of high-quality documents and is estimated if omitted. Null, duplicate and unknown
    trusted ids are ignored. If no document is trusted, this warns and the model scores every text 0.5.
    """
    return _fit(*_build_examples(docs, trusted_ids, id_column, text_column), prior)


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train as in ``train_quality_model`` and return each row's id, ``score`` in [0, 1] and the ``prior``.

    The texts are scanned only once. Rows with a null id are also scored, and other columns are ignored.
    """
    examples, evidence = _build_examples(docs, trusted_ids, id_column, text_column)
    model = _fit(examples, evidence, prior)
    score = model.probability(col("features"))
    return examples.select(
        col("id").alias(id_column),
        score.alias("score"),
        lit(model.prior).alias("prior"),
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_QUALITY_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that ``model`` scores at least ``min_score``. Preserves all columns and requires no shuffle."""
    text = col(text_column)
    features = _build_features(
        extract_text_features(text), word_buckets(text), model.word_evidence
    )
    return docs.filter(model.probability(features) >= min_score)


def _build_features(ratios: Column, buckets: Column, evidence: np.ndarray) -> Column:
    """Build the feature vector. Square roots stabilise the ratios' variance, so one penalty suits all weights."""
    return concat(transform(ratios, sqrt), evidence_features(buckets, evidence))


def _feature_deviations(features: Column, means: Sequence[float]) -> Column:
    """Split each feature's deviation from its mean into positive and negative parts.

    The parts are weighted separately, so an unusually high value of a good feature need not offset a defect.
    """
    deviations = zip_with(
        features,
        lit(list(means)),
        lambda value, mean: array(value - mean, mean - value),
    )
    return transform(
        flatten(deviations), lambda deviation: greatest(deviation, lit(0.0))
    )


def _build_examples(
    docs: DataFrame, trusted_ids: DataFrame, id_column: str, text_column: str
) -> tuple[DataFrame, np.ndarray]:
    """Return the training examples (``id``, ``features``, ``trusted``) and the word evidence used to build them."""
    text = col(text_column)
    extracted = docs.select(
        id_column, extract_text_features(text), word_buckets(text)
    ).toDF("id", "shares", "buckets")
    extracted = materialize(extracted)
    trusted = trusted_ids.select(
        col(id_column).cast(extracted.schema["id"].dataType).alias("id")
    ).distinct()
    # Word buckets are large, so pre-filter to avoid shuffling those of unlabelled documents.
    likely_trusted = apply_bloom_filter(extracted, trusted, "id")
    evidence = learn_evidence(
        extracted, skew_join(likely_trusted, trusted, "id", how="left_semi")
    )

    features = extracted.select(
        "id", _build_features(col("shares"), col("buckets"), evidence).alias("features")
    )
    labelled = skew_join(
        features, trusted.withColumn("trusted", lit(True)), "id", how="left"
    )
    return materialize(labelled.fillna({"trusted": False})), evidence


def _fit(
    examples: DataFrame, evidence: np.ndarray, prior: float | None
) -> QualityModel:
    dim = len(FEATURES + EVIDENCE_FEATURES)
    means = tuple(
        examples.filter("trusted")
        .selectExpr(*(f"avg(features[{i}])" for i in range(dim)))
        .first()
    )
    if None in means:
        warnings.warn(
            "no document is trusted, so nothing was learned and every score is 0.5",
            stacklevel=3,
        )
        return QualityModel(
            evidence, (0.0,) * dim, LinearModel((0.0,) * 2 * dim, bias=0.0), prior=0.5
        )
    prior = estimate_prior(examples, dim) if prior is None else prior
    deviations = examples.withColumn(
        "features", _feature_deviations(col("features"), means)
    )
    return QualityModel(evidence, means, fit_pu(deviations, 2 * dim, prior), prior)
