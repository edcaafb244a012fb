"""Logistic regression on a sample, with a few dense features or any number of sparse features."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tallyloom.llm.arrays import slice_by_size, sizes_to_offsets

_MAX_STEPS = 100
_TOLERANCE = 1e-7
_ROWS_PER_BATCH = 2_048
_MAX_SPARSE_STEPS = 2_000
_SPARSE_TOLERANCE = 1e-3
_LBFGS_HISTORY_SIZE = 6
# Smooth each feature's lift with this many pseudo-observations at the base rate.
_PRIOR_ROWS = 10
_MIN_FEATURE_SCALE = 0.01
_LONG_ROW_THRESHOLD = 500
_ENTRIES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix stored as row-major column indices (`columns`) and row lengths (`sizes`).

    Values are length-normalized: close to 1 in short rows and smaller in long rows, which contain
    more features by chance.
    """

    columns: np.ndarray
    sizes: np.ndarray
    width: int

    @property
    def entries(self) -> np.ndarray:
        """The value shared by all nonzero entries of each row."""
        return (1 + self.sizes / _LONG_ROW_THRESHOLD) ** -0.5

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, mask: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.columns[mask.repeat(self.sizes)], self.sizes[mask], self.width
        )

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self))
        for rows, starts, columns in self._parts:
            sums[rows] = np.add.reduceat(weights.take(columns, mode="wrap"), starts)
        return sums * self.entries

    def column_sums(self, values: np.ndarray) -> np.ndarray:
        """For each column, sum `values` over the rows in which that column is nonzero."""
        sums = np.zeros(self.width)
        values = values.astype(float)
        for rows, _, columns in self._parts:
            np.add.at(sums, columns, values[rows].repeat(self.sizes[rows]))
        return sums

    @cached_property
    def _parts(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Cache-sized batches of (non-empty row indices, row start offsets, column indices)."""
        offsets = sizes_to_offsets(self.sizes)
        batches = []
        for batch in slice_by_size(self.sizes, _ENTRIES_PER_BATCH):
            rows = batch.start + np.flatnonzero(self.sizes[batch])
            start = offsets[batch.start]
            batches.append(
                (rows, offsets[rows] - start, self.columns[start : offsets[batch.stop]])
            )
        return batches


class Logistic(NamedTuple):
    """A binary logistic regression model."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray, ridge: float) -> "Logistic":
        """Minimize the ridge-penalized log loss using damped Newton steps.

        The intercept is also weakly regularized, so single-class data gives a finite model and
        empty data gives a probability of 0.5.
        """
        design = np.column_stack([features, np.ones(len(features))])
        penalty = np.append(np.full(features.shape[1], ridge), 0.01)

        def loss(theta: np.ndarray) -> float:
            logits = design @ theta
            return (
                np.logaddexp(0, logits) - targets * logits
            ).sum() + penalty @ theta**2 / 2

        theta = np.zeros(len(penalty))
        for _ in range(_MAX_STEPS):
            probs = sigmoid(design @ theta)
            gradient = design.T @ (probs - targets) + penalty * theta
            step = np.linalg.solve(
                _compute_hessian(design, probs) + np.diag(penalty), gradient
            )
            current_loss = loss(theta)
            if gradient @ step <= _TOLERANCE * (1 + current_loss):
                return cls(theta[:-1], float(theta[-1]))
            while loss(theta - step) > current_loss:
                step /= 2
            theta -= step
        raise RuntimeError(f"The logistic fit did not converge in {_MAX_STEPS} steps")

    @classmethod
    def fit_sparse(
        cls, features: SparseRows, targets: np.ndarray, ridge: float
    ) -> "Logistic":
        """Fit one weight per sparse feature, with a weaker ridge penalty for high-lift features.

        With a uniform penalty, the many features that occur only once would overfit each row before
        a rare but predictive feature gained any weight.
        """
        base_rate = (targets.sum() + 1) / (len(targets) + 2)
        positives = features.column_sums(targets)
        counts = features.column_sums(np.ones(len(features)))
        lift = np.log((positives / base_rate + _PRIOR_ROWS) / (counts + _PRIOR_ROWS))
        feature_scale = _MIN_FEATURE_SCALE + np.tanh(
            (lift * positives / (positives + 2)) ** 4
        )
        penalty = np.append(ridge / feature_scale**2, 0.01)

        def loss(theta: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features @ theta[:-1] + theta[-1]
            errors = sigmoid(logits) - targets
            penalty_gradient = penalty * theta
            value = (
                np.logaddexp(0, logits) - targets * logits
            ).sum() + penalty_gradient @ theta / 2
            gradient = np.append(
                features.column_sums(errors * features.entries), errors.sum()
            )
            return value, gradient + penalty_gradient

        # Features that separate the classes leave little curvature in the loss of their rows.
        minority_counts = np.append(
            np.minimum(positives, counts - positives), base_rate * len(features)
        )
        initial_theta = np.append(
            np.zeros(features.width), np.log(base_rate / (1 - base_rate))
        )
        theta = _minimize_lbfgs(
            loss, initial_theta, penalty + 0.02 * (minority_counts + 1)
        )
        return cls(theta[:-1], float(theta[-1]))

    def log_odds(self, features: np.ndarray | SparseRows) -> np.ndarray:
        """Return the predicted log-odds for each row of `features`."""
        return features @ self.weights + self.intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimize_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    theta: np.ndarray,
    diagonal: np.ndarray,
) -> np.ndarray:
    """Run L-BFGS on a strictly convex loss from `theta`, given an estimated Hessian `diagonal`."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    (current_loss, gradient), scale = loss(theta), 1.0
    for _ in range(_MAX_SPARSE_STEPS):
        if gradient @ (gradient / diagonal) <= _SPARSE_TOLERANCE * (1 + current_loss):
            return theta
        step, alphas = gradient.copy(), []
        for prev_step, grad_diff, curvature in reversed(history):
            alphas.append(prev_step @ step / curvature)
            step -= alphas[-1] * grad_diff
        step *= scale / diagonal
        for prev_step, grad_diff, curvature in history:
            step += (alphas.pop() - grad_diff @ step / curvature) * prev_step
        while (trial := loss(theta - step))[0] > current_loss - 1e-4 * (
            gradient @ step
        ):
            step /= 4
        grad_diff = gradient - trial[1]
        history.append((step, grad_diff, step @ grad_diff))
        scale = step @ grad_diff / (grad_diff @ (grad_diff / diagonal))
        theta, (current_loss, gradient) = theta - step, trial
    raise RuntimeError(
        f"The logistic fit did not converge in {_MAX_SPARSE_STEPS} steps"
    )


def _compute_hessian(design: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Compute the Hessian of the log loss in batches to avoid copying the full design matrix."""
    std = np.sqrt(probs * (1 - probs))[:, None]
    hessian = np.zeros((design.shape[1], design.shape[1]))
    for start in range(0, len(design), _ROWS_PER_BATCH):
        scaled = (
            design[start : start + _ROWS_PER_BATCH]
            * std[start : start + _ROWS_PER_BATCH]
        )
        hessian += scaled.T @ scaled
    return hessian
