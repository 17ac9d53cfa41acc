"""Compute the leading eigenvectors of a symmetric matrix by spectral divide and conquer.

The orthogonal polar factor of `A - shift` has eigenvalue 1 where A's lie above the shift and -1
where they lie below, so it gives the projector onto the upper invariant subspace. Each subspace is
split recursively until diagonal (Nakatsukasa and Higham 2013). Polar factors come from QDWH, the
QR-based dynamically weighted Halley iteration (Nakatsukasa, Bai and Gygi 2010).
"""

import numpy as np
from numpy.linalg import LinAlgError, norm, qr

_EPSILON = np.finfo(np.float64).eps
# QDWH converges in at most six iterations, unless the matrix is singular to working precision.
_MAX_STEPS = 12
_MAX_SHIFTS = 20


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest eigenvalues in descending order, and unit eigenvectors as columns.

    Subspaces that contain none of them are never split. Each vector's largest-magnitude entry is
    positive. Repeated eigenvalues get an arbitrary but deterministic orthonormal basis.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1.0
    matrix = matrix / scale
    tolerance = 10 * np.sqrt(size) * _EPSILON * norm(matrix)
    rng = np.random.default_rng(0)
    eigenvalues, eigenvectors = [], []
    # The upper subspace is pushed last, so subspaces are popped in descending eigenvalue order.
    stack = [(matrix, np.eye(size))]
    while stack and len(eigenvalues) < k:
        block, basis = stack.pop()
        if norm(block - np.diag(block.diagonal())) <= tolerance:
            eigenvalues.extend(block.diagonal())
            eigenvectors.extend(basis.T)
        else:
            subspaces = _split_spectrum(block, tolerance, rng)
            stack += [
                (_symmetrize(subspace.T @ block @ subspace), basis @ subspace)
                for subspace in subspaces
            ]
    order = np.argsort(np.negative(eigenvalues), kind="stable")[:k]
    sign_normalized = [
        eigenvectors[i] * np.sign(max(eigenvectors[i], key=abs)) for i in order
    ]
    return (
        scale * np.array(eigenvalues)[order],
        np.array(sign_normalized).reshape(len(order), size).T,
    )


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the orthogonal U in `matrix = U @ H` (H positive definite) for an invertible matrix."""
    size = len(matrix)
    # The singular values of `factor` lie in [lower_bound, 1], and each step moves them towards 1.
    factor = matrix / norm(matrix)
    lower_bound = _EPSILON
    for _ in range(_MAX_STEPS):
        a, b, c = _compute_halley_weights(lower_bound)
        q, _ = qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        previous = factor
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        lower_bound = min(
            1.0, lower_bound * (a + b * lower_bound**2) / (1 + c * lower_bound**2)
        )
        if 1 - lower_bound <= 10 * _EPSILON and norm(factor - previous) <= np.cbrt(
            _EPSILON
        ):
            break
    return factor


def _compute_halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the weights for which x(a + bx^2)/(1 + cx^2) maps [lower_bound, 1] closest to 1."""
    bound_squared = lower_bound**2
    d = np.cbrt(4 * (1 - bound_squared) / bound_squared**2)
    root = np.sqrt(1 + d)
    a = root + np.sqrt(2 - d + 2 * (2 - bound_squared) / (bound_squared * root))
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above a shift near the mean.

    A shift that hits an eigenvalue leaves the subspaces coupled, so retry with a new random shift.
    """
    size, identity = len(block), np.eye(len(block))
    centred = block - block.trace() / size * identity
    spread = norm(centred) / size
    for _ in range(_MAX_SHIFTS):
        sign = polar_factor(centred - rng.uniform(-0.5, 0.5) * spread * identity)
        projector = (_symmetrize(sign) + identity) / 2
        rank = round(projector.trace())
        if 0 < rank < size:
            approx_basis, _ = qr(projector @ rng.standard_normal((size, rank)))
            basis, _ = qr(projector @ approx_basis, mode="complete")
            upper, lower = basis[:, :rank], basis[:, rank:]
            if norm(lower.T @ centred @ upper) <= tolerance:
                return lower, upper
    raise LinAlgError(
        "no shift splits the spectrum; is the matrix symmetric and finite?"
    )


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
