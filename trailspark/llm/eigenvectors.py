"""Leading eigenvectors of a symmetric matrix that is known only by its products with vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Products that one correction may take; more make a correction better, fewer make it cheaper.
CORRECTION_STEPS = 6
EXTRA_DIRECTIONS = 8


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], dimension: int, wanted: int,
                         seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Jacobi-Davidson for a block of vectors. Each round takes the best approximations within a subspace
    (Rayleigh-Ritz), solves the correction equation of each one that isn't exact yet, and widens the subspace
    by the corrections. An eigenvector is locked, so gets no more corrections, once its residual is as small
    as rounding allows. ``multiply`` is called once for a whole block of columns.
    """
    wanted = min(wanted, dimension)
    room = min(dimension, max(4 * wanted, wanted + 2 * EXTRA_DIRECTIONS))
    start = np.random.default_rng(seed).standard_normal((dimension, min(dimension, wanted + EXTRA_DIRECTIONS)))
    basis = np.linalg.qr(start)[0]
    images = multiply(basis)
    while True:
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, images = basis @ turn, images @ turn
        best = vectors[:, :wanted]
        residuals = images[:, :wanted] - best * values[:wanted]
        exact = np.finfo(float).eps * dimension * max(abs(values[0]), np.finfo(float).tiny)
        unlocked = np.linalg.norm(residuals, axis=0) > exact
        if not unlocked.any() or basis.shape[1] == dimension:
            return values[:wanted], best
        basis = vectors
        if basis.shape[1] + unlocked.sum() > room and room < dimension:
            basis, images = basis[:, :2 * wanted], images[:, :2 * wanted]
        corrections = _corrections(multiply, best, values[:wanted][unlocked], residuals[:, unlocked])
        added = _new_directions(basis, corrections)
        if not added.shape[1]:
            return values[:wanted], best
        basis, images = np.hstack([basis, added]), np.hstack([images, multiply(added)])


def _new_directions(basis: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to ``basis``."""
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
    for _ in range(2):  # once leaves rounding errors of the first subtraction
        columns = columns - basis @ (basis.T @ columns)
    left, sizes, _ = np.linalg.svd(columns, full_matrices=False)
    left = left[:, sizes > 1e-10][:, :basis.shape[0] - basis.shape[1]]
    return np.linalg.qr(left - basis @ (basis.T @ left))[0]


def _corrections(multiply: Callable[[np.ndarray], np.ndarray], best: np.ndarray, values: np.ndarray,
                 residuals: np.ndarray) -> np.ndarray:
    """Solve ``P (A - value) P t = -residual`` for each column by MINRES, with all columns in step.

    ``P`` projects out the vectors ``best``, so a correction holds only what they lack.
    """
    def project(columns):
        return columns - best @ (best.T @ columns)

    def apply(columns):
        return project(multiply(columns) - columns * values)

    def dots(a, b):
        return np.einsum("ij,ij->j", a, b)

    def shares(a, b):
        """Each column's ``a . b / b . b``; 0 for a column that is solved."""
        return dots(a, b) / np.where(dots(b, b) > 0, dots(b, b), np.inf)

    left = project(-residuals)
    goal = 0.01 * dots(left, left)
    solution = np.zeros_like(left)
    steps = [(left, apply(left))]
    for k in range(CORRECTION_STEPS):
        direction, image = steps[-1]
        step = shares(left, image)
        solution, left = solution + step * direction, left - step * image
        if k == CORRECTION_STEPS - 1 or (dots(left, left) <= goal).all():
            break
        following, following_image = image, apply(image)
        for direction, image in reversed(steps[-2:]):
            part = shares(following_image, image)
            following, following_image = following - part * direction, following_image - part * image
        steps = [steps[-1], (following, following_image)]
    return project(solution)
