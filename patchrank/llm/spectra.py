"""Incremental eigendecomposition using rank-one updates (Bunch, Nielsen and Sorensen, 1978).

In the current eigenbasis, an updated scatter matrix is a diagonal matrix plus the outer product of a vector z with
itself. Its eigenvalues are the roots of the secular equation ``1 + sum(z[j]^2 / (values[j] - root)) = 0``, with one
root above each previous eigenvalue.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import atan, cos, hypot, pi, sin, sqrt

import numpy as np

_TOLERANCE = 8 * np.finfo(float).eps
_MAX_ITERATIONS = 200
_MAX_SWEEPS = 30


@dataclass
class Spectrum:
    """Row count, mean and eigendecomposition of a dataset's centered scatter matrix.

    ``values`` holds the eigenvalues in ascending order, and the columns of ``vectors`` are the matching eigenvectors.
    """

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def add_rows(self, rows: np.ndarray) -> None:
        """Apply one rank-one update per centered row.

        If there are more rows than dimensions, a QR decomposition first reduces them to one row per dimension.
        """
        mean = rows.mean(axis=0)
        centered = rows - mean
        self._add(
            len(rows),
            mean,
            np.linalg.qr(centered, "r") if len(rows) > len(mean) else centered,
        )

    def add_spectrum(self, other: Spectrum) -> None:
        """Merge ``other`` into this spectrum, applying one rank-one update per eigenvector."""
        self._add(other.count, other.mean, (other.vectors * np.sqrt(other.values)).T)

    def _add(self, count: int, mean: np.ndarray, updates: np.ndarray) -> None:
        """Apply ``updates``, followed by a final update that corrects for the difference between the two means."""
        total = self.count + count
        mean_delta = mean - self.mean
        for update in (*updates, mean_delta * sqrt(self.count * count / total)):
            self.values, self.vectors = rank_one_update(
                self.values, self.vectors, update
            )
        self.count, self.mean = total, self.mean + mean_delta * (count / total)


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and eigenvectors after adding the outer product of ``update`` with itself."""
    values, vectors, z = values.copy(), vectors.copy(), update @ vectors
    active = _deflate(values, vectors, z)
    if len(active):
        poles = values[active]
        values[active], distances = _solve_secular_equation(poles, z[active] ** 2)
        vectors[:, active] = vectors[:, active] @ _compute_eigenvectors(
            poles, distances, np.sign(z[active])
        )
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def diagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and eigenvectors of a small, nearly diagonal covariance matrix.

    Uses Jacobi rotations, which, unlike standard solvers, preserve the relative accuracy of small eigenvalues when
    others are many orders of magnitude larger.
    """
    matrix, vectors = matrix.copy(), np.eye(len(matrix))
    for _ in range(_MAX_SWEEPS):
        scales = np.sqrt(np.abs(matrix.diagonal()))
        for pair in np.argwhere(
            np.triu(np.abs(matrix) > _TOLERANCE * np.outer(scales, scales), 1)
        ):
            (a_pp, a_pq), (_, a_qq) = matrix[np.ix_(pair, pair)].tolist()
            angle = atan(2 * a_pq / (a_qq - a_pp)) / 2 if a_pp != a_qq else pi / 4
            rotation = np.array([[cos(angle), sin(angle)], [-sin(angle), cos(angle)]])
            matrix[:, pair], vectors[:, pair] = (
                matrix[:, pair] @ rotation,
                vectors[:, pair] @ rotation,
            )
            matrix[pair] = rotation.T @ matrix[pair]
            matrix[pair, pair[::-1]] = 0
    order = np.argsort(matrix.diagonal(), kind="stable")
    return matrix.diagonal()[order], vectors[:, order]


def _deflate(values: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return the indices of the eigenpairs affected by the update.

    For repeated eigenvalues, ``vectors`` and ``z`` are rotated in place so that only the last eigenpair is affected.
    """
    tolerance = _TOLERANCE * max(values[-1], z @ z)
    active = np.flatnonzero(np.abs(z) * sqrt(z @ z) > tolerance)
    repeats = np.flatnonzero(np.diff(values[active]) <= tolerance)
    for low, high in zip(active[repeats], active[repeats + 1]):
        norm = hypot(z[low], z[high])
        cosine, sine = z[high] / norm, z[low] / norm
        vectors[:, [low, high]] = vectors[:, [low, high]] @ [
            [cosine, sine],
            [-sine, cosine],
        ]
        z[low], z[high] = 0, norm
    return np.delete(active, repeats)


def _solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all roots, along with the differences ``poles[j] - roots[i]`` to full relative precision.

    Each root is computed as an offset from its nearest pole. Each iteration approximates the poles on either side
    with a single pole of matching slope and solves the resulting quadratic (Li's "middle way" method), falling back
    to bisection if the solution lies outside the bracket.
    """
    indices = np.arange(len(poles))
    gaps = np.append(np.diff(poles), 4 * weights.sum())
    is_upper_nearer = (
        1 + (weights / (poles - poles[:, None] - gaps[:, None] / 2)).sum(axis=1) < 0
    )
    origins = poles[indices + is_upper_nearer]
    shifted_poles = poles - origins[:, None]
    is_lower_pole = indices <= indices[:, None]
    lower_pole = -gaps * is_upper_nearer
    upper_pole = gaps * ~is_upper_nearer
    low = lower_pole
    high = upper_pole
    offsets = (lower_pole + upper_pole) / 2

    for _ in range(_MAX_ITERATIONS):
        distances = shifted_poles - offsets[:, None]
        terms = weights / distances
        residuals = 1 + terms.sum(axis=1)
        unconverged = np.abs(residuals) > _TOLERANCE * (1 + np.abs(terms).sum(axis=1))
        unconverged &= high - low > _TOLERANCE * np.abs(offsets)
        if not unconverged.any():
            return origins + offsets, distances
        low = np.where(residuals < 0, offsets, low)
        high = np.where(residuals > 0, offsets, high)

        slopes = terms / distances
        lower_term = slopes.sum(axis=1, where=is_lower_pole) * (lower_pole - offsets)
        upper_term = slopes.sum(axis=1, where=~is_lower_pole) * (upper_pole - offsets)
        lower_weight = lower_term * (lower_pole - offsets)
        upper_weight = upper_term * (upper_pole - offsets)
        quadratic = residuals - lower_term - upper_term
        linear = quadratic * (lower_pole + upper_pole) + lower_weight + upper_weight
        constant = lower_weight * upper_pole + upper_weight * lower_pole
        with np.errstate(all="ignore"):
            sqrt_disc = np.sqrt(linear**2 - 4 * quadratic * constant)
            estimates = np.where(
                linear > 0,
                2 * constant / (linear + sqrt_disc),
                (linear - sqrt_disc) / (2 * quadratic),
            )
        offsets = np.where(
            unconverged,
            np.where(
                (low < estimates) & (estimates < high), estimates, (low + high) / 2
            ),
            offsets,
        )
    raise ArithmeticError("the secular equation did not converge")


def _compute_eigenvectors(
    poles: np.ndarray, distances: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Compute the eigenvectors of the update for which the computed roots are exact.

    This keeps the eigenvectors numerically orthogonal (Gu and Eisenstat).
    """
    pole_diffs = poles - poles[:, None]
    np.fill_diagonal(pole_diffs, -1)
    vectors = signs * np.sqrt(np.prod(distances / pole_diffs, axis=0)) / distances
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).T
