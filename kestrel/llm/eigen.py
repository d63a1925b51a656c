"""Leading eigenpairs of a symmetric matrix that is only known by its products with vectors.

Block Jacobi-Davidson: the best approximations within a small search space are the Ritz pairs; each one
that is not exact yet asks a projected correction equation for the direction it lacks, and the
answers widen the space.  A few MINRES steps answer all equations side by side, so one product
with a block of vectors serves every pair.  Pairs that have converged are locked and no longer touched.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

#: Residual, relative to the largest eigenvalue, at which a pair is as exact as double precision allows.
EXACT = 1e-13
_TINY = np.finfo(float).tiny


def minres(product: Product, right: np.ndarray, tolerance: float, steps: int) -> np.ndarray:
    """Solve ``product(x) = right`` for each column, until all residuals fell to ``tolerance`` of the start."""
    size = np.linalg.norm(right, axis=0)
    x, before, w, w_before = (np.zeros_like(right) for _ in range(4))
    v, left, beta = right / np.maximum(size, _TINY), size.copy(), np.zeros_like(size)
    cosine, sine, bar, extra = -np.ones_like(size), np.zeros_like(size), np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        # Lanczos: the next direction, orthogonal to the last two
        y = product(v) - beta * before
        alpha = (v * y).sum(axis=0)
        y -= alpha * v
        beta = np.linalg.norm(y, axis=0)
        before, v = v, y / np.maximum(beta, _TINY)
        # one more plane rotation keeps the small system triangular
        delta, gamma_bar = cosine * bar + sine * alpha, sine * bar - cosine * alpha
        last, extra, bar = extra, sine * beta, -cosine * beta
        gamma = np.maximum(np.hypot(gamma_bar, beta), _TINY)
        cosine, sine = gamma_bar / gamma, beta / gamma
        w_before, w = w, (before - last * w_before - delta * w) / gamma
        x += cosine * left * w
        left = sine * left
        if (left <= tolerance * size).all():
            break
    return x


def _orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """A basis of what ``columns`` add to the orthonormal columns of ``against``."""
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), _TINY)
    for least in (1e-10, 0.5):
        columns = columns - against @ (against.T @ columns)
        left, sizes, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, sizes > least]
    return columns


def leading_pairs(product: Product, size: int, wanted: int, guard: int = 8, inner_steps: int = 3,
                  widest: int = 96, rounds: int = 500, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric positive semi-definite matrix, falling, and unit eigenvectors.

    ``product`` multiplies the matrix with a block of columns.  ``guard`` more pairs are followed along, so that close
    eigenvalues do not hide each other.  The search space has at most ``widest`` columns (at least three
    blocks); then it shrinks to its best ones.  Raises if the residuals do not reach double precision.
    """
    draw, wanted = np.random.default_rng(seed), min(wanted, size)
    block = min(size, wanted + guard)
    widest = max(widest, 3 * block)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    space = _orthonormal(draw.normal(size=(size, block)), locked)
    image = product(space)
    for _ in range(rounds):
        small = space.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        missing = wanted - len(values)
        residual = image[:, :missing] - space[:, :missing] * ritz[:missing]
        off = np.linalg.norm(residual, axis=0)
        complete = locked.shape[1] + space.shape[1] == size
        exact = complete | (off <= EXACT * max(ritz[0], *values[:1], _TINY))
        done = missing if exact.all() else int(exact.argmin())
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, ritz, residual = space[:, done:], image[:, done:], ritz[done:], residual[:, done:]
        if space.shape[1] + block > widest:
            space, image, ritz = space[:, :2 * block], image[:, :2 * block], ritz[:2 * block]
        open_pairs = np.flatnonzero(~exact[done:])
        near = np.hstack([locked, space[:, :missing - done]])
        outside = lambda columns: columns - near @ (near.T @ columns)
        shift = ritz[open_pairs]
        step = minres(lambda columns: outside(product(columns) - shift * columns), -outside(residual[:, open_pairs]), 0.1, inner_steps)
        known = np.hstack([locked, space])
        new = _orthonormal(step, known)
        if not new.shape[1]:
            new = _orthonormal(draw.normal(size=(size, 1)), known)
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    raise RuntimeError(f"{wanted - len(values)} eigenpairs did not reach double precision in {rounds} rounds")
