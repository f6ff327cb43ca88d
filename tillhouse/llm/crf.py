"""A linear-chain conditional random field with binary labels.

Sequences are processed in batches: their items are concatenated as the rows of one matrix, and
``lengths`` gives the length of each sequence. See Lafferty, McCallum and Pereira (2001).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 20
_MAX_ITERATIONS = 300
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF with emission score ``features @ weights + bias`` for label 1 and 0 for label 0.

    ``transitions[a, b]`` is the score of a transition from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole sequence."""
        log_scores = sum(self.path_scores(features, lengths))
        return np.exp(log_scores[:, 1] - np.logaddexp(*log_scores.T))

    def path_scores(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the forward, emission and backward log scores for each item and label.

        The forward and backward scores exclude the item's own emission score.
        """
        emissions = np.column_stack(
            [np.zeros(len(features)), features @ self.weights + self.bias]
        )
        ends = np.cumsum(lengths)
        forward = _pass_messages(
            emissions, self.transitions, ends - lengths, lengths, 1
        )
        backward = _pass_messages(emissions, self.transitions.T, ends - 1, lengths, -1)
        return forward, emissions, backward


def _pass_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Run a forward or backward pass from ``starts``, vectorised over the unfinished sequences."""
    messages = np.zeros_like(emissions)
    for offset in range(1, lengths.max(initial=0)):
        starts = starts[lengths > offset]
        lengths = lengths[lengths > offset]
        positions = starts + direction * offset
        prev_scores = messages[positions - direction] + emissions[positions - direction]
        from_0 = prev_scores[:, :1] + transitions[0]
        from_1 = prev_scores[:, 1:] + transitions[1]
        messages[positions] = np.logaddexp(from_0, from_1)
    return messages


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex ``objective``, which returns (value, gradient), using L-BFGS."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(1.0, np.linalg.norm(direction))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )

        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        params = params + direction
        if value - trial[0] <= _TOLERANCE * max(1.0, value):
            break
        history.append((direction, trial[1] - gradient))
        value, gradient = trial
    return params


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    penalty: float,
    prior_bias: float,
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood of non-empty labelled sequences.

    The L2 ``penalty`` applies to standardised features and shrinks the bias towards ``prior_bias``.
    With no training data, the model has that bias and zero weights and transitions.
    """
    if not len(labels):
        return LinearChainCRF(np.zeros(features.shape[1]), prior_bias, np.zeros((2, 2)))
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    scaled_features = (features - mean) / std
    starts = np.cumsum(lengths) - lengths
    non_starts = np.delete(np.arange(len(labels)), starts)
    observed_transitions = np.bincount(
        2 * labels[non_starts - 1] + labels[non_starts], minlength=4
    )
    observed = np.concatenate(
        [labels @ scaled_features, [labels.sum()], observed_transitions]
    )

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            params[:-5], prior_bias + params[-5], params[-4:].reshape(2, 2)
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        forward, emissions, backward = model.path_scores(scaled_features, lengths)
        log_scores = forward + emissions + backward
        log_z = np.logaddexp(*log_scores.T)
        marginals = np.exp(log_scores[:, 1] - log_z)
        prefix = (forward + emissions)[non_starts - 1]
        suffix = (emissions + backward - log_z[:, None])[non_starts]
        expected_transitions = np.exp(
            prefix[:, :, None] + model.transitions + suffix[:, None, :]
        ).sum(axis=0)
        expected = np.concatenate(
            [
                marginals @ scaled_features,
                [marginals.sum()],
                expected_transitions.ravel(),
            ]
        )
        loss = log_z[starts].sum() - observed @ params - prior_bias * labels.sum()
        return (
            loss + penalty / 2 * (params @ params),
            expected - observed + penalty * params,
        )

    fitted = build_model(_minimise_lbfgs(objective, np.zeros(len(observed))))
    weights = fitted.weights / std
    return LinearChainCRF(
        weights, float(fitted.bias - mean @ weights), fitted.transitions
    )
