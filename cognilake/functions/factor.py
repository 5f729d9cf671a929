"""One-factor models with missing cells, fitted by full-information maximum likelihood from sums over users.

Model: x = nu + lambda f + e, f ~ N(0, 1), e ~ N(0, diag(psi)).  For a user with observed variables o, the factor
has mean m = sum(lambda (x - nu) / psi) / a and variance 1 / a given the data, with a = 1 + sum(lambda^2 / psi), both over o.
The EM update of a variable is the regression of its values on the factor, which needs six sums over the users who
have it.  ``expect`` computes those that depend on the parameters for any block of users, so blocks
can be added up wherever they lie; ``fit`` iterates on the sums alone.

All models are handled at once as matrices with a row per model and a column per variable of the pool.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

_LOG_2PI = math.log(2 * math.pi)
#: Columns of ``expect`` for a whole model: sums of the factor's mean and second moment, and the likelihood's data term.
MODEL_SUMS = 3


def totals(x: np.ndarray, seen: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums that no parameter changes: count, sum and sum of squares per variable; users with any variable per model."""
    return np.stack([seen.sum(0), x.sum(0), (x * x).sum(0)]), (seen @ members.T > 0).sum(0).astype(float)


def expect(x: np.ndarray, seen: np.ndarray, members: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Sums over a block of users, (models, 3 p + ``MODEL_SUMS``).

    ``x`` holds 0 and ``seen`` 0.0 where a cell is missing.  Per variable, over the users who have it: the factor's mean, its
    second moment, and its mean times the value.
    """
    nu, lam, psi = np.split(theta, 3, axis=1)
    weight = members * lam / psi
    a = 1.0 + seen @ (weight * lam).T
    raw = x @ weight.T - seen @ (weight * nu).T
    mean = raw / a
    second = mean * mean + 1.0 / a
    some = seen @ members.T > 0
    whole = [np.where(some, mean, 0.0).sum(0), np.where(some, second, 0.0).sum(0), (np.log(a) - raw * mean).sum(0)]
    return np.concatenate([mean.T @ seen, second.T @ seen, mean.T @ x, np.stack(whole, axis=1)], axis=1)


def _update(members, cells, users, floor, theta, sums):
    """One EM step with a free factor scale, which is then taken into the loadings (Liu, Rubin & Wu 1998).

    Returns the new parameters and the log-likelihood at the old ones.
    """
    p = members.shape[1]
    n, sx, sxx = cells
    f, ff, xf = sums[:, :p], sums[:, p:2 * p], sums[:, 2 * p:3 * p]
    nu, psi = theta[:, :p], theta[:, 2 * p:]
    squares = sxx - 2 * nu * sx + n * nu**2
    loglik = -0.5 * ((members * (n * (_LOG_2PI + np.log(psi)) + squares / psi)).sum(1) + sums[:, 3 * p + 2])
    with np.errstate(divide="ignore", invalid="ignore"):
        lam1 = (n * xf - sx * f) / (n * ff - f**2)
        nu1 = (sx - lam1 * f) / n
        psi1 = np.maximum((sxx - nu1 * sx - lam1 * xf) / n, floor)
        mean = sums[:, 3 * p] / users
        scale = np.sqrt(np.maximum(sums[:, 3 * p + 1] / users - mean**2, 1e-12))
        made = [nu1 + lam1 * mean[:, None], lam1 * scale[:, None], psi1]
    usable = members & (n > 0) & np.isfinite(lam1)
    return np.concatenate([np.where(usable, new, old) for new, old in zip(made, np.split(theta, 3, axis=1))], axis=1), loglik


def fit(members: np.ndarray, cells: np.ndarray, users: np.ndarray, sums_at: Callable[[np.ndarray, np.ndarray], np.ndarray],
        max_iter: int = 200, tol: float = 1e-5) -> dict:
    """Fit every model by EM, accelerated by SQUAREM (Varadhan & Roland 2008).

    ``members`` (models, variables) tells each model's variables, ``cells`` and ``users`` are ``totals`` over all users, and
    ``sums_at(models, theta)`` gives ``expect`` over all users for some of the models.  Each model stops when
    no parameter moves by more than ``tol`` in a step, or after ``max_iter`` cycles.  Loadings have a positive sum.
    """
    b, p = members.shape
    n = np.maximum(cells[0], 1)
    mean = cells[1] / n
    var = np.maximum(cells[2] / n - mean**2, 1e-6)
    floor = 1e-4 * var
    row = np.concatenate([mean, np.sqrt(0.5 * var), 0.5 * var])
    theta = np.where(np.tile(members, 3), row, np.repeat([0.0, 0.0, 1.0], p))
    lower = np.concatenate([np.full(2 * p, -np.inf), floor])
    done, cycles, loglik = np.zeros(b, bool), np.zeros(b, np.int64), np.full(b, np.nan)

    def step(models, at):
        return _update(members[models], cells, users[models], floor, at, sums_at(models, at))

    for _ in range(max_iter):
        active = np.flatnonzero(~done)
        if not len(active):
            break
        cycles[active] += 1
        start = theta[active]
        one, loglik[active] = step(active, start)
        r = one - start
        still = np.abs(r).max(1) < tol
        theta[active], done[active[still]] = one, True
        active, start, one, r = active[~still], start[~still], one[~still], r[~still]
        if not len(active):
            break
        two, before = step(active, one)
        v = two - one - r
        size = np.sqrt((v * v).sum(1))
        alpha = np.minimum(-np.sqrt((r * r).sum(1)) / np.where(size > 0, size, 1.0), -1.0)[:, None]
        jump = np.where(np.tile(members[active], 3), np.maximum(start - 2 * alpha * r + alpha**2 * v, lower), two)
        three, reached = step(active, jump)
        better = np.isfinite(reached) & (reached >= before)
        theta[active] = np.where(better[:, None], three, two)
        loglik[active] = np.where(better, reached, before)
    nu, lam, psi = np.split(theta, 3, axis=1)
    lam = np.where(lam.sum(1, keepdims=True) < 0, -lam, lam)
    return {"loading": lam, "intercept": nu, "uniqueness": psi, "loglik": loglik, "iterations": cycles, "converged": done,
            "users": users, "known": members & (cells[0] > 0), "at_bound": members & (psi <= floor)}


def scores(x: np.ndarray, seen: np.ndarray, members: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Regression factor score of each user on each model, and the number of its variables that the user has."""
    nu, lam, psi = np.split(theta, 3, axis=1)
    weight = members * lam / psi
    return (x @ weight.T - seen @ (weight * nu).T) / (1.0 + seen @ (weight * lam).T), seen @ members.T
