"""Train a logistic classifier from only positive and unlabelled (PU) examples.

With the class prior p as the fraction of positives in the unlabelled data, the loss on negatives is estimated as the
loss of labelling all unlabelled examples negative, minus p times the loss of labelling the positives negative. The
estimate is unbiased but can be driven below zero, so it is clamped at zero: the non-negative risk of Kiryo et
al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). For the logistic loss this risk is
the maximum of two convex functions, which Newton's method minimises in a few passes over all examples.

The prior is the best-bin estimate of Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    zip_with,
)

from cardtally.llm.arrays import from_list_array

MAX_PASSES = 60
TOLERANCE = 1e-4
SCORE_BINS = 1000
# Allowed failure probability of the best bin's confidence bound.
BIN_RISK = 0.1
# Regularise the ranker: overfitting the labelled positives would underestimate the prior.
RANKER_RIDGE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """The ``weights`` and the ``bias`` of a logistic classifier."""

    weights: Sequence[float]
    bias: float

    def probability(self, features: Column) -> Column:
        """Return the probability that an example is positive."""
        terms = zip_with(
            features, lit(list(self.weights)), lambda value, weight: value * weight
        )
        return 1 / (
            1 + exp(-aggregate(terms, lit(self.bias), lambda acc, term: acc + term))
        )


class _QuadraticApproximation(NamedTuple):
    """Second-order Taylor expansion of a function of the coefficients."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_pu(
    examples: DataFrame, num_features: int, prior: float, ridge: float = 1e-4
) -> LinearModel:
    """Fit a PU classifier on ``features`` arrays. At least one example must be ``trusted`` (a labelled positive).

    All examples, trusted or not, form the unlabelled population, of which a fraction ``prior`` is positive.
    The DataFrame is scanned several times, so it should be persisted.
    """
    coefficients = np.zeros(num_features + 1)
    risks = _compute_risks(
        _compute_mean_losses(examples, coefficients), coefficients, prior, ridge
    )
    step, predicted_decrease = _newton_step(*risks)
    for _ in range(MAX_PASSES):
        if predicted_decrease < TOLERANCE:
            break
        candidate_risks = _compute_risks(
            _compute_mean_losses(examples, coefficients + step),
            coefficients + step,
            prior,
            ridge,
        )
        if max(risk.value for risk in candidate_risks) < max(
            risk.value for risk in risks
        ):
            coefficients, risks = coefficients + step, candidate_risks
            step, predicted_decrease = _newton_step(*risks)
        else:
            step = step / 2
            predicted_decrease = predicted_decrease / 2
    return _build_model(coefficients)


def estimate_prior(examples: DataFrame, num_features: int) -> float:
    """Estimate the fraction of positives in ``examples``, which has the same schema as for ``fit_pu``.

    Above a score threshold that no negative reaches, the fraction of all examples is the prior times the fraction
    of trusted examples. The threshold is chosen to minimise the upper confidence bound of that ratio.
    """
    # The first Newton step on the unbiased risk is a least-squares fit of the density ratio of trusted to all examples.
    origin = np.zeros(num_features + 1)
    _, unbiased = _compute_risks(
        _compute_mean_losses(examples, origin), origin, 1, RANKER_RIDGE
    )
    ranker = _build_model(-np.linalg.solve(unbiased.hessian, unbiased.gradient))
    score_bin = floor(ranker.probability(col("features")) * SCORE_BINS).alias("bin")
    bins = examples.groupBy(score_bin).agg(count("*"), count_if("trusted")).collect()
    unlabelled, trusted = np.array(sorted(bins, reverse=True))[:, 1:].cumsum(axis=0).T
    confidence_margin = sum(
        np.sqrt(np.log(4 / BIN_RISK) / (2 * counts[-1]))
        for counts in (unlabelled, trusted)
    )
    unlabelled, trusted = (
        counts[trusted > 0] / counts[-1] for counts in (unlabelled, trusted)
    )
    best_bin = np.argmin((unlabelled + confidence_margin) / trusted)
    return float(min(1, unlabelled[best_bin] / trusted[best_bin]))


def _build_model(coefficients: np.ndarray) -> LinearModel:
    return LinearModel(tuple(coefficients[:-1].tolist()), float(coefficients[-1]))


def _compute_mean_losses(examples: DataFrame, coefficients: np.ndarray) -> np.ndarray:
    """Return the value, gradient and Hessian of three mean losses, flattened into one row per loss.

    The losses are for labelling trusted examples positive, trusted examples negative, and all examples negative.
    """

    def sum_loss_terms(features: np.ndarray, label: int) -> np.ndarray:
        margins = label * (features @ coefficients)
        error_probs = np.exp(-np.logaddexp(0, margins))
        hessian = features.T @ (features * (error_probs * (1 - error_probs))[:, None])
        return np.concatenate(
            [
                [len(features), np.logaddexp(0, -margins).sum()],
                -label * error_probs @ features,
                hessian.ravel(),
            ]
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(3 * (2 + len(coefficients) + len(coefficients) ** 2))
        for batch in batches:
            features = np.column_stack(
                [
                    from_list_array(batch["features"])[0].reshape(len(batch), -1),
                    np.ones(len(batch)),
                ]
            )
            positives = features[np.asarray(batch["trusted"])]
            sums += np.concatenate(
                [
                    sum_loss_terms(positives, 1),
                    sum_loss_terms(positives, -1),
                    sum_loss_terms(features, -1),
                ]
            )
        yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    partial_sums = examples.select("features", "trusted").mapInArrow(
        aggregate_partition, "place long, value double"
    )
    sums = np.array(
        [
            value
            for _, value in sorted(partial_sums.groupBy("place").sum("value").collect())
        ]
    )
    if not len(sums) or not sums[0]:
        raise ValueError(
            "positive-unlabelled learning needs at least one trusted example"
        )
    sums = sums.reshape(3, -1)
    return sums[:, 1:] / sums[:, :1]


def _compute_risks(
    mean_losses: np.ndarray, coefficients: np.ndarray, prior: float, ridge: float
) -> tuple[_QuadraticApproximation, _QuadraticApproximation]:
    """Return two regularised risks: one with the loss on negatives clamped to zero, one with its unbiased estimate."""
    size = len(coefficients)
    penalty = ridge * np.concatenate(
        [[coefficients @ coefficients / 2], coefficients, np.eye(size).ravel()]
    )
    clamped = prior * mean_losses[0] + penalty
    unbiased = clamped + mean_losses[2] - prior * mean_losses[1]
    return tuple(
        _QuadraticApproximation(
            flat[0], flat[1 : size + 1], flat[size + 1 :].reshape(size, size)
        )
        for flat in (clamped, unbiased)
    )


def _newton_step(
    clamped: _QuadraticApproximation, unbiased: _QuadraticApproximation
) -> tuple[np.ndarray, float]:
    """Return the step that minimises the maximum of two quadratic approximations, and the predicted decrease in risk.

    This is the Newton step of a convex combination of the two, whose weight is found by bisection.
    """
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        weight = (low + high) / 2
        combined = _QuadraticApproximation(
            *(
                (1 - weight) * a + weight * b
                for a, b in zip(clamped, unbiased, strict=True)
            )
        )
        step = -np.linalg.solve(combined.hessian, combined.gradient)
        predicted_risks = [
            risk.value + risk.gradient @ step + step @ risk.hessian @ step / 2
            for risk in (clamped, unbiased)
        ]
        low, high = (
            (weight, high) if predicted_risks[1] > predicted_risks[0] else (low, weight)
        )
    return step, max(clamped.value, unbiased.value) - max(predicted_risks)
