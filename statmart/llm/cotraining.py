"""Co-training of two logistic classifiers (Blum and Mitchell, "Combining Labeled and Unlabeled Data", 1998).

Each view is first fitted on the labelled rows. Each iteration runs one Spark job over all unlabelled rows, in which
one view's confident predictions become pseudo-labels for the other. The job returns only the summed coefficients of a
quadratic bound on those rows' loss (Jaakkola and Jordan, 2000), so the result size depends only on the feature count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statmart.llm.batches import sum_over_rows

Views = Sequence[np.ndarray]
ViewExtractor = Callable[[pa.RecordBatch], Views]

_RIDGE_PENALTY = 0.02
_CALIBRATION_RIDGE_PENALTY = 0.5
_NEWTON_STEPS = 50
_ROWS_PER_BATCH = 4_096


class LabelledExamples(NamedTuple):
    """Feature matrices for the two views, each with a leading intercept column of ones, and their 0/1 labels."""

    views: Views
    labels: np.ndarray


@dataclass(frozen=True)
class CoTrainedModel:
    """Per-view weights that produce calibrated log-odds, plus the intercept and weights that combine the views.

    `exchanged` records the number of pseudo-labels each view received in each iteration.
    """

    weights: Views
    combination: np.ndarray
    exchanged: Sequence[tuple[int, ...]]

    def probabilities(self, views: Views) -> tuple[np.ndarray, ...]:
        """Return the positive-class probabilities from the first view, the second view and the combined model."""
        log_odds = [
            features @ weights for features, weights in zip(views, self.weights)
        ]
        return *map(_sigmoid, log_odds), _sigmoid(
            _add_intercept(*log_odds) @ self.combination
        )


def co_train(
    training: LabelledExamples,
    calibration: LabelledExamples,
    unlabelled: DataFrame,
    extract_views: ViewExtractor,
    iterations: int = 3,
    min_confidence: float = 0.95,
    pseudo_weight: float = 0.5,
) -> CoTrainedModel:
    """Co-train a classifier for each view. `extract_views` builds the feature matrices for an `unlabelled` batch.

    A prediction becomes a pseudo-label if its calibrated probability is at least `min_confidence`. The total weight of
    a class's pseudo-labels is capped at `pseudo_weight` times its true label count, so they can neither dominate the
    true labels nor skew the class balance.
    """
    dims = [features.shape[1] for features in training.views]
    raw_weights = [
        _fit_logistic_regression(
            x, training.labels, _RIDGE_PENALTY * np.eye(n), np.zeros(n)
        )
        for x, n in zip(training.views, dims)
    ]
    pseudo_label_counts = []
    for _ in range(iterations):
        teacher_weights = _calibrate_views(raw_weights, calibration)
        sums = _aggregate_pseudo_labels(
            unlabelled, extract_views, raw_weights, teacher_weights, min_confidence
        )
        counts = 2 * np.abs(sums[:, :, -1, 0])
        weight_caps = pseudo_weight * np.bincount(training.labels, minlength=2)
        loss_bounds = np.einsum(
            "vc,vcij->vij",
            np.minimum(weight_caps / np.maximum(counts, 1), pseudo_weight),
            sums,
        )
        raw_weights = [
            _fit_logistic_regression(
                features,
                training.labels,
                _RIDGE_PENALTY * np.eye(n) + bound[:n, :n],
                bound[-1, :n],
            )
            for features, n, bound in zip(training.views, dims, loss_bounds)
        ]
        pseudo_label_counts.append(
            tuple(counts.sum(axis=1).round().astype(int).tolist())
        )

    weights = _calibrate_views(raw_weights, calibration)
    meta_features = _add_intercept(
        *(features @ w for features, w in zip(calibration.views, weights))
    )
    # The prior treats the views as conditionally independent; the calibration data can override it.
    n_negative, n_positive = np.bincount(training.labels, minlength=2) + 1
    prior = np.array([np.log(n_negative / n_positive), 1.0, 1.0])
    return CoTrainedModel(
        weights,
        _fit_platt_scaling(meta_features, calibration.labels, prior),
        pseudo_label_counts,
    )


def _aggregate_pseudo_labels(
    unlabelled: DataFrame,
    extract_views: ViewExtractor,
    student_weights: Views,
    teacher_weights: Views,
    min_confidence: float,
) -> np.ndarray:
    """Aggregate the loss bound for each view and pseudo-label: its Hessian, with the linear term as a final row."""
    max_dim = max(map(len, student_weights))

    def accumulate(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            views = extract_views(batch.slice(start, _ROWS_PER_BATCH))
            for student, teacher in ((0, 1), (1, 0)):
                probs = _sigmoid(views[teacher] @ teacher_weights[teacher])
                n = len(student_weights[student])
                for label, is_confident in enumerate(
                    (probs <= 1 - min_confidence, probs >= min_confidence)
                ):
                    features = views[student][is_confident]
                    margins = np.maximum(
                        np.abs(features @ student_weights[student]), 1e-6
                    )
                    sums[student, label, :n, :n] += (
                        features.T * (np.tanh(margins / 2) / (2 * margins)) @ features
                    )
                    sums[student, label, -1, :n] += (label - 0.5) * features.sum(axis=0)

    return sum_over_rows(unlabelled, (2, 2, max_dim + 1, max_dim), accumulate)


def _calibrate_views(raw_weights: Views, calibration: LabelledExamples) -> Views:
    """Fit Platt scaling for each view and apply it to that view's weights."""
    calibrated = []
    for features, weights in zip(calibration.views, raw_weights):
        intercept, slope = _fit_platt_scaling(
            _add_intercept(features @ weights), calibration.labels, np.array([0.0, 1.0])
        )
        calibrated.append(slope * weights + intercept * (np.arange(len(weights)) == 0))
    return calibrated


def _fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit with smoothed targets to avoid overconfidence on small, separable samples. Empty input yields `prior`."""
    n_negative, n_positive = np.bincount(labels, minlength=2)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return _fit_logistic_regression(
        features,
        targets,
        _CALIBRATION_RIDGE_PENALTY * np.eye(len(prior)),
        _CALIBRATION_RIDGE_PENALTY * prior,
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, quadratic: np.ndarray, linear: np.ndarray
) -> np.ndarray:
    """Minimise the log loss plus `w @ quadratic @ w / 2 - linear @ w` using Newton's method with backtracking."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + (weights @ quadratic / 2 - linear) @ weights
        )

    weights = np.zeros(len(linear))
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = (probs - targets) @ features + quadratic @ weights - linear
        step = np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features + quadratic, gradient
        )
        if gradient @ step < 1e-8:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _add_intercept(*columns: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(columns[0])), *columns])
