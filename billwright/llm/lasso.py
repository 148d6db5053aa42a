"""L1-regularized (lasso) logistic regression for a bounded sample with binary features.

The sample reduces to a few distinct feature vectors, so coordinate descent (Friedman et al., "Regularization
Paths for Generalized Linear Models", 2010) finishes faster than one of the hundreds of Spark jobs MLlib would run.
"""

import numpy as np

_NEWTON_STEPS = 60
_MOVES_PER_STEP = 2000
_LEAST_GAIN = 1e-10


def log_loss(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the mean log loss, or 0 for an empty sample. ``weights[0]`` is the intercept."""
    logits = weights[0] + features @ weights[1:]
    return float(
        (np.logaddexp(0, logits) - labels * logits).sum() / max(len(labels), 1)
    )


def _run_coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimize an L1-penalized quadratic by greedily updating the highest-gain weight, keeping the solution sparse."""
    weights = weights.copy()
    curvature = hessian.diagonal() + 1e-12
    for _ in range(_MOVES_PER_STEP):
        unpenalized = weights - gradient / curvature
        thresholded = np.sign(unpenalized) * np.maximum(
            abs(unpenalized) - penalties / curvature, 0
        )
        gains = (thresholded - weights) ** 2 * curvature
        best_index = gains.argmax()
        if gains[best_index] < _LEAST_GAIN:
            break
        gradient = (
            gradient
            + (thresholded[best_index] - weights[best_index]) * hessian[best_index]
        )
        weights[best_index] = thresholded[best_index]
    return weights


def fit_lasso(features: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
    """Return the intercept and weights that minimize `log_loss` plus ``penalty`` times the weights' L1 norm.

    Features are not standardized, so rare features need a stronger signal to get a nonzero weight.
    """
    _, unique_indices, inverse = np.unique(
        np.packbits(features, axis=1), axis=0, return_index=True, return_inverse=True
    )
    design = np.column_stack([np.ones(len(unique_indices)), features[unique_indices]])
    freqs, positive_freqs = (
        np.bincount(inverse, bin_weights) / max(len(labels), 1)
        for bin_weights in (None, labels)
    )
    weights, penalties = np.zeros(design.shape[1]), np.append(
        0, np.full(features.shape[1], penalty)
    )

    def objective(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return (
            freqs @ np.logaddexp(0, logits)
            - positive_freqs @ logits
            + penalties @ abs(candidate)
        )

    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T * (freqs * probs * (1 - probs)) @ design
        newton_weights = _run_coordinate_descent(
            weights, design.T @ (freqs * probs - positive_freqs), hessian, penalties
        )
        steps = (
            newton_weights + (weights - newton_weights) * (1 - 0.5**n_backtracks)
            for n_backtracks in range(10)
        )
        next_weights = next(
            (
                step
                for step in steps
                if objective(step) < objective(weights) - _LEAST_GAIN
            ),
            None,
        )
        if next_weights is None:
            break
        weights = next_weights
    return weights
