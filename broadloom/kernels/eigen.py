"""Matrix-free solver for the leading eigenvectors of a covariance matrix too large to decompose or materialize."""

from collections.abc import Callable

import numpy as np

# Loadings this close in magnitude count as tied when the sign of an axis is chosen.
SIGN_TIE_TOLERANCE = 1e-9
# Residuals below this fraction of the largest eigenvalue are treated as rounding error.
NOISE_TOLERANCE = 1e-14


class ConvergenceError(ArithmeticError):
    """Raised when an iterative fit hits its iteration limit before reaching the requested tolerance."""


def normalize_signs(axes: np.ndarray) -> np.ndarray:
    """Flip each row so that its largest-magnitude loading is positive, breaking ties by lowest column index."""
    magnitudes = np.abs(axes)
    max_columns = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - SIGN_TIE_TOLERANCE, axis=1
    )
    return (
        axes * np.where(axes[np.arange(len(axes)), max_columns] < 0, -1.0, 1.0)[:, None]
        + 0.0
    )


def _orthonormalize(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize the non-zero ``vectors`` against an orthonormal ``basis``, dropping dependent directions."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for _ in range(2):
        vectors = vectors - (vectors @ basis.T) @ basis
        eigenvalues, eigenvectors = np.linalg.eigh(vectors @ vectors.T)
        is_independent = eigenvalues > 1e-12
        vectors = (
            eigenvectors[:, is_independent] / np.sqrt(eigenvalues[is_independent])
        ).T @ vectors
    return vectors


def leading_eigenpairs(
    times: Callable[[np.ndarray], np.ndarray],
    size: int,
    count: int,
    *,
    tolerance: float,
    max_steps: int,
    spare: int = 0,
    depth: int = 8,
    seed: int = 0,
    diagonal: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues of a positive semi-definite matrix and their eigenvectors as rows.

    Uses block Lanczos with thick restarts (Wu and Simon, 2000). Each iteration calls ``times`` once to multiply
    the matrix by ``count + spare`` vectors; oversampling with ``spare`` reduces the number of iterations. Converges
    when every residual is within ``tolerance`` relative to its eigenvalue, and raises ``ConvergenceError`` if that
    takes more than ``max_steps``. If given, the matrix's ``diagonal`` weights the random initial vectors towards the
    likely leading eigenvectors. The basis holds at most about ``depth`` blocks of vectors; a depth of 2 gives
    subspace iteration with a Rayleigh-Ritz step.
    """
    block_size = min(size, count + spare)
    basis = basis_products = np.empty((0, size))
    next_block = (
        np.eye(size)
        if size <= 2 * block_size
        else np.random.default_rng(seed).standard_normal((block_size, size))
    )
    if diagonal is not None and diagonal.any():
        next_block *= diagonal / diagonal.max() + 1e-3
    for _ in range(max_steps):
        next_block = _orthonormalize(next_block, basis)
        if not len(next_block):
            break
        basis = np.vstack([basis, next_block])
        basis_products = np.vstack([basis_products, times(next_block)])
        ritz_values, ritz_coeffs = np.linalg.eigh(basis @ basis_products.T)
        ritz_values = np.maximum(ritz_values[::-1], 0.0)
        ritz_coeffs = np.ascontiguousarray(ritz_coeffs.T[::-1])
        ritz_vectors = ritz_coeffs[:block_size] @ basis
        residuals = (
            ritz_coeffs[:block_size] @ basis_products
            - ritz_values[:block_size, None] * ritz_vectors
        )
        errors = np.linalg.norm(residuals, axis=1) - NOISE_TOLERANCE * ritz_values[0]
        if len(basis) == size or np.all(
            errors[:count] <= tolerance * ritz_values[:count]
        ):
            return ritz_values[:count], ritz_vectors[:count]
        next_block = residuals[errors > 0]
        if len(basis) + len(next_block) > max(depth * block_size, 64):
            restart_coeffs = ritz_coeffs[: max(len(basis) // 2, block_size)]
            basis = restart_coeffs @ basis
            basis_products = restart_coeffs @ basis_products
    raise ConvergenceError(
        f"{count} axes did not reach a relative residual of {tolerance} in {max_steps} steps"
    )
