"""Solvers for linear model weights, operating on small matrices aggregated by Spark.

Throughout, ``gram`` is the centred Gram matrix X'X and ``xty`` is the centred feature-target
cross product X'y. A complete one-hot block makes ``gram`` singular, so both solvers also
define their solution for the rank-deficient case.
"""

import numpy as np

# Correlation matrix eigenvalues below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-12

# Minimum L2 penalty per unit of variance; breaks lasso ties in favour of evenly spread weights.
MIN_CURVATURE = 1e-10
OPTIMALITY_TOLERANCE = 1e-13
MAX_STEPS = 10_000


def least_squares(gram: np.ndarray, xty: np.ndarray, ridge: float = 0.0) -> np.ndarray:
    """Minimise SSE + ridge * sum(w^2), returning the minimum-norm solution if not unique."""
    weights = np.zeros(len(xty))
    nonconstant_idx = np.flatnonzero(gram.diagonal() > 0)
    if nonconstant_idx.size:
        gram = gram[np.ix_(nonconstant_idx, nonconstant_idx)]
        eigenvalues, directions, null_space = _decompose(gram)
        if ridge:
            eigenvalues, directions, _ = _decompose(
                gram + ridge * np.eye(nonconstant_idx.size)
            )
        solution = directions @ (directions.T @ xty[nonconstant_idx] / eigenvalues)
        # Projecting out the null space reduces the norm without changing the fitted values.
        null_basis = np.linalg.qr(null_space).Q
        weights[nonconstant_idx] = solution - null_basis @ (null_basis.T @ solution)
    return weights


def _decompose(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero eigenvalues, their rescaled eigenvectors and a null space basis.

    Decomposes the correlation matrix so that the rank does not depend on feature scale.
    """
    scale = np.sqrt(gram.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    directions = eigenvectors / scale[:, None]
    is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues[-1]
    return (
        eigenvalues[is_nonzero],
        directions[:, is_nonzero],
        directions[:, ~is_nonzero],
    )


def elastic_net_path(
    gram: np.ndarray, xty: np.ndarray, alphas: np.ndarray, l1_ratio: float
) -> np.ndarray:
    """Compute the elastic net regularisation path, with one row of weights per alpha.

    ``gram`` and ``xty`` must already be divided by the row count n. Each fit minimises
    SSE/(2n) + alpha * (l1_ratio * sum|w| + (1 - l1_ratio) * sum(w^2)/2) and is warm-started
    from the solution for the next larger alpha.
    """
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    correlations = gram / np.outer(scale, scale)
    path = np.zeros((len(alphas), len(xty)))
    weights = np.zeros(len(xty))
    for i in np.argsort(alphas)[::-1]:
        l2_penalty = np.maximum(alphas[i] * (1 - l1_ratio) / scale**2, MIN_CURVATURE)
        l1_penalty = alphas[i] * l1_ratio / scale
        weights = _feature_sign_search(
            correlations + np.diag(l2_penalty), xty / scale, l1_penalty, weights
        )
        path[i] = weights / scale
    return path


def _feature_sign_search(
    hessian: np.ndarray,
    xty: np.ndarray,
    l1_penalty: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise w'Hw/2 - xty'w + l1_penalty'|w| by feature-sign search (Lee et al., 2006).

    With the signs fixed the problem is a linear system, so the result is exact. Coordinate
    descent would converge slowly along the nearly flat directions of the one-hot blocks.
    """
    weights = initial_weights.copy()
    signs = np.sign(initial_weights)
    tolerance = OPTIMALITY_TOLERANCE * np.abs(xty).max()
    for _ in range(MAX_STEPS):
        active_idx = np.flatnonzero(signs)
        candidate = np.zeros_like(weights)
        rhs = xty - l1_penalty * signs
        candidate[active_idx] = np.linalg.solve(
            hessian[active_idx][:, active_idx], rhs[active_idx]
        )
        flipped_idx = np.flatnonzero(candidate * signs < 0)
        if flipped_idx.size:
            step_sizes = weights[flipped_idx] / (
                weights[flipped_idx] - candidate[flipped_idx]
            )
            if step_sizes.min() == 0:
                # The newly active feature flips sign immediately, so its violation was numerical noise.
                return weights
            weights += step_sizes.min() * (candidate - weights)
            weights[flipped_idx[step_sizes.argmin()]] = 0.0
            signs = np.sign(weights)
            continue
        weights, signs = candidate, np.sign(candidate)
        neg_gradient = xty - hessian @ weights
        kkt_violations = np.where(signs == 0, np.abs(neg_gradient) - l1_penalty, 0.0)
        if kkt_violations.max() <= tolerance:
            return weights
        signs[kkt_violations.argmax()] = np.sign(neg_gradient[kkt_violations.argmax()])
    raise ArithmeticError(f"the elastic net did not settle in {MAX_STEPS} steps")
