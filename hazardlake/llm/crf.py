"""A linear-chain conditional random field (CRF) with binary labels.

Sequences are concatenated into one array, and `lengths` gives the length of each. `features` is a matrix with one
row per position, or any object that supports left and right matrix multiplication with a vector.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Odds beyond e**30 are effectively certain, and clipping there keeps products of a few from overflowing a double.
_LOG_ODDS_RANGE = (-30, 30)

# At this batch size, a lattice's many intermediate arrays fit in the CPU cache.
_POSITIONS_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: `weights` score label 1 at a position, and `transitions[i, j]` scores label j after label i."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its whole sequence."""
        return np.concatenate(
            [
                lattice.marginals
                for _, lattice in _iter_lattices(
                    self, features, _sequence_starts(lengths)
                )
            ]
        )


def fit_crf(
    features, lengths: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 100
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional log-likelihood, with L2 regularisation of strength `penalty`."""
    is_start, labels = _sequence_starts(lengths), labels.astype(np.int64)
    non_start_idx = np.flatnonzero(~is_start)
    observed_pairs = np.bincount(
        2 * labels[non_start_idx - 1] + labels[non_start_idx], minlength=4
    )

    def build_model(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[4:], parameters[:4].reshape(2, 2))

    def compute_loss_and_grad(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss = -_dot(np.clip(parameters[:4], *_LOG_ODDS_RANGE), observed_pairs)
        expected_pairs = np.zeros(4)
        residuals = np.empty(len(labels))
        for positions, lattice in _iter_lattices(
            build_model(parameters), features, is_start
        ):
            loss += lattice.log_partition() - _dot(lattice.scores, labels[positions])
            expected_pairs += lattice.expected_pairs()
            residuals[positions] = lattice.marginals - labels[positions]
        grad = np.concatenate([expected_pairs - observed_pairs, residuals @ features])
        return (
            loss + penalty / 2 * _dot(parameters, parameters),
            grad + penalty * parameters,
        )

    return build_model(
        _minimise_lbfgs(compute_loss_and_grad, np.zeros(4 + features.shape[1]), steps)
    )


def sum_per_sequence(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.bincount(
        np.repeat(np.arange(len(lengths)), lengths), values, minlength=len(lengths)
    )


def _sequence_starts(lengths: np.ndarray) -> np.ndarray:
    is_start = np.zeros(lengths.sum(), bool)
    is_start[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    return is_start


def _iter_lattices(
    model: LinearChainCRF, features, is_start: np.ndarray
) -> Iterator[tuple[slice, "_Lattice"]]:
    """Yield the position slice and lattice for each batch of whole sequences. Empty input yields one empty batch."""
    scores = features @ model.weights
    starts = np.flatnonzero(is_start)
    boundaries = starts[1:][np.diff(starts // _POSITIONS_AT_ONCE) > 0]
    for start, end in pairwise([0, *boundaries, len(is_start)]):
        yield slice(start, end), _Lattice(
            scores[start:end], model.transitions, is_start[start:end]
        )


class _Lattice:
    """Forward and backward messages, stored as odds of label 1. Both include the current position's score."""

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
    ):
        self.scores = np.clip(scores, *_LOG_ODDS_RANGE)
        self.steps = np.exp(np.clip(transitions, *_LOG_ODDS_RANGE))
        self.firsts = is_start
        self.lasts = np.roll(is_start, -1)
        odds = np.exp(self.scores)
        self.forward = _messages(odds, is_start, self.steps)
        self.backward = _messages(odds[::-1], self.lasts[::-1], self.steps.T)[::-1]
        product = self.forward * self.backward
        self.marginals = product / (product + odds)

    def log_partition(self) -> float:
        scale_factors = self.steps[0, 0] + self.steps[1, 0] * self.forward[~self.lasts]
        return np.log(scale_factors).sum() + np.log1p(self.forward[self.lasts]).sum()

    def expected_pairs(self) -> np.ndarray:
        """Return the expected counts of the label transitions 00, 01, 10 and 11."""
        alpha = self.forward[~self.lasts]
        beta = self.backward[~self.firsts]
        weights = [
            factor * odds
            for factor, odds in zip(
                self.steps.ravel(), (1, beta, alpha, alpha * beta), strict=True
            )
        ]
        total = sum(weights)
        return np.array([(weight / total).sum() for weight in weights])


def _messages(odds: np.ndarray, is_start: np.ndarray, steps: np.ndarray) -> np.ndarray:
    (_, t01), (t10, t11) = steps / steps[0, 0]
    return _solve_recurrence(
        np.where(is_start, 0, odds * t11),
        np.where(is_start, odds, odds * t01),
        ~is_start * t10,
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1) with x[0] = b[0].

    Two steps compose into one of the same form, so each recursion halves the problem and avoids a per-position loop.
    """
    if len(b) < 2:
        return b
    (a1, b1, c1), (a2, b2, c2) = (a[:-1:2], b[:-1:2], c[:-1:2]), (
        a[1::2],
        b[1::2],
        c[1::2],
    )
    scale = 1 / (c2 * b1 + 1)
    x = np.empty_like(b)
    x[0] = b[0]
    x[1::2] = _solve_recurrence(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


def _minimise_lbfgs(objective: Callable, x: np.ndarray, steps: int) -> np.ndarray:
    """Minimise `objective`, which returns the loss and gradient, using L-BFGS with a backtracking line search."""
    loss, grad = objective(x)
    history = deque(maxlen=8)
    for _ in range(steps):
        direction = -_lbfgs_direction(grad, history)
        step_size = 1.0
        directional_derivative = _dot(grad, direction)
        if -directional_derivative < 1e-6 * max(loss, 1):
            break
        while (trial := objective(x + step_size * direction))[
            0
        ] > loss + 1e-4 * step_size * directional_derivative:
            step_size /= 2
            if step_size < 1e-8:
                return x
        delta_x = step_size * direction
        delta_grad = trial[1] - grad
        if (curvature := _dot(delta_x, delta_grad)) > 0:
            history.append((delta_x, delta_grad, curvature))
        x, (loss, grad) = x + delta_x, trial
    return x


def _lbfgs_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(np.sqrt(_dot(grad, grad)), 1)
    direction, alphas = grad.copy(), []
    for delta_x, delta_grad, curvature in reversed(history):
        alphas.append(_dot(delta_x, direction) / curvature)
        direction -= alphas[-1] * delta_grad
    _, delta_grad, curvature = history[-1]
    direction *= curvature / _dot(delta_grad, delta_grad)
    for delta_x, delta_grad, curvature in history:
        direction += (alphas.pop() - _dot(delta_grad, direction) / curvature) * delta_x
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without multithreaded BLAS, whose summation order is machine-dependent."""
    return float(np.einsum("i,i", a, b))
