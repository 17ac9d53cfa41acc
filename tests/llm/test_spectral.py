import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from standpipe.llm.spectral import leading_eigenpairs, polar_factor

SPECTRA = {
    "spread": np.linspace(-3, 9, 40),
    "power law": 1 / np.arange(1, 129) ** 2,
    "graded": 10.0 ** -np.arange(20),
    "ties": np.repeat([5.0, 2.0, 0.0], 7),
    "close": 1 + 1e-11 * np.arange(30),
    "all equal": np.ones(9),
    "mean is an eigenvalue": np.array([1.0, 2.0, 3.0]),
    "huge": np.array([1e250, 3e249, 0.0]),
    "zero": np.zeros(4),
    "single": np.array([7.0]),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    rotation, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def assert_eigenpairs(matrix: np.ndarray, k: int) -> None:
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, k)
    tolerance = 1e-12 * np.abs(matrix).max()
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1][:k], 0, tolerance
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, 0, tolerance
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), 0, 1e-13
    )


@pytest.mark.parametrize("k", [1, 16, 1000])
@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_eigenpairs_match_dense_solver(spectrum, k):
    assert_eigenpairs(make_matrix_with_spectrum(spectrum), k)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-2, 2), min_size=25, max_size=25))
def test_eigenpairs_of_small_integer_matrices_with_ties(entries):
    matrix = np.reshape(entries, (5, 5)).astype(float)
    assert_eigenpairs(matrix + matrix.T, 5)


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(2).normal(size=(30, 30)) * np.logspace(0, -4, 30)
    u, _, vt = np.linalg.svd(matrix)
    np.testing.assert_allclose(polar_factor(matrix), u @ vt, 0, 1e-10)


def test_polar_factor_of_nearly_singular_matrix_preserves_signs():
    eigenvalues = np.array([1, 1e-15, -1e-15, -0.5])
    np.testing.assert_allclose(
        polar_factor(np.diag(eigenvalues)), np.diag(np.sign(eigenvalues)), 0, 1e-14
    )
