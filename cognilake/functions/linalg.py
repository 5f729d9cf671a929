"""Small dense numerics for p x p matrix finishes (run inside Spark tasks on one cohort's matrix).

NumPy only; the correlation matrix arrives already aggregated, so p is the number of variables
(tens to a few hundred), never the number of people.
"""

from __future__ import annotations

import math

import numpy as np


def chi2_upper(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution with a whole number of degrees of freedom.

    Each two degrees add one positive term to the tail of the first one or two, so the tail is a finite sum.
    """
    if x < 0 or df < 1:
        return float("nan")
    if x == 0:
        return 1.0
    half = x / 2.0
    powers = np.arange(df % 2 / 2.0, df / 2.0)
    terms = powers * math.log(half) - half - np.array([math.lgamma(k + 1) for k in powers])
    first = math.erfc(math.sqrt(half)) if df % 2 else 0.0
    return min(1.0, first + float(np.exp(terms).sum()))


def smc(r: np.ndarray) -> np.ndarray:
    """Squared multiple correlations, the usual starting communalities."""
    try:
        return 1 - 1 / np.diag(np.linalg.inv(r))
    except np.linalg.LinAlgError:
        return np.full(r.shape[0], 0.5)


def minres(r: np.ndarray, k: int, max_iter: int = 500, tol: float = 1e-9) -> tuple[np.ndarray, bool]:
    """Minimum-residual (unweighted least squares) loadings by iterated principal axes."""
    h2 = np.clip(smc(r), 0.005, 0.995)
    converged = False
    loadings = np.zeros((r.shape[0], k))
    for _ in range(max_iter):
        reduced = r.copy()
        np.fill_diagonal(reduced, h2)
        vals, vecs = np.linalg.eigh(reduced)
        order = np.argsort(vals)[::-1][:k]
        loadings = vecs[:, order] * np.sqrt(np.clip(vals[order], 0, None))
        new_h2 = np.clip((loadings ** 2).sum(axis=1), 0.0, 0.995)
        if np.max(np.abs(new_h2 - h2)) < tol:
            converged = True
            h2 = new_h2
            break
        h2 = new_h2
    return loadings, converged


def quartimax(a: np.ndarray, max_sweeps: int = 200, tol: float = 1e-10) -> np.ndarray:
    """Orthogonal rotation to the largest fourth powers of the loadings, turning factors in pairs."""
    lam = a.astype(float)
    for _ in range(max_sweeps):
        moved = 0.0
        for i in range(lam.shape[1]):
            for j in range(i + 1, lam.shape[1]):
                plane = lam[:, i] + 1j * lam[:, j]
                turn = np.angle(np.sum(plane ** 4)) / 4.0
                plane *= np.exp(-1j * turn)
                lam[:, i], lam[:, j] = plane.real, plane.imag
                moved = max(moved, abs(turn))
        if moved < tol:
            break
    return lam


def _best_mix(first: np.ndarray, second: np.ndarray, others: np.ndarray, phi: float) -> float:
    """How much of the second factor to add to the first so that squared loadings overlap least.

    The overlap is a polynomial of degree four in that amount, so its minimum is a root of a cubic.
    """
    length = np.polynomial.Polynomial([1.0, 2.0 * phi, 1.0])
    second_after = [np.polynomial.Polynomial([w @ second ** 2, -2.0 * (w @ (first * second)), w @ first ** 2])
                    for w in (first ** 2, others)]
    overlap = length * second_after[0] + length * float(others @ first ** 2) + second_after[1]
    roots = overlap.deriv().roots()
    real = np.append(roots.real[np.abs(roots.imag) < 1e-9], 0.0)
    return float(real[np.argmin(overlap(real))])


def oblimin(a: np.ndarray, max_sweeps: int = 2000, tol: float = 1e-8) -> tuple[np.ndarray, np.ndarray]:
    """Direct oblimin rotation with weight zero; returns pattern loadings and factor correlations.

    Factors turn in pairs (Jennrich and Sampson 1966): each turn moves one factor in the plane it spans
    with another, to the exact minimum there, until no turn changes anything.  The start is the best
    orthogonal position, as unrotated loadings may lie on a saddle.
    """
    lam, phi = quartimax(a), np.eye(a.shape[1])
    pairs = [(i, j) for i in range(a.shape[1]) for j in range(a.shape[1]) if i != j]
    for _ in range(max_sweeps):
        moved = 0.0
        for i, j in pairs:
            others = (lam ** 2).sum(axis=1) - lam[:, i] ** 2 - lam[:, j] ** 2
            mix = _best_mix(lam[:, i], lam[:, j], others, phi[i, j])
            size = math.sqrt(1.0 + 2.0 * mix * phi[i, j] + mix ** 2)
            lam[:, j] -= mix * lam[:, i]
            lam[:, i] *= size
            turned = (phi[i] + mix * phi[j]) / size
            phi[i], phi[:, i] = turned, turned
            phi[i, i] = 1.0
            moved = max(moved, abs(mix))
        if moved < tol:
            break
    return lam, phi


def orient_factors(lam: np.ndarray, phi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Make each factor's loadings sum positive and order factors by variance explained."""
    signs = np.where(lam.sum(axis=0) < 0, -1.0, 1.0)
    lam = lam * signs
    phi = phi * np.outer(signs, signs)
    order = np.argsort(-(lam ** 2).sum(axis=0), kind="stable")
    return lam[:, order], phi[np.ix_(order, order)]


def factor_solution(r: np.ndarray, k: int) -> dict:
    """Minres loadings rotated by oblimin (k > 1), with uniquenesses and factor correlations."""
    raw, converged = minres(r, k)
    lam, phi = oblimin(raw) if k > 1 else (raw, np.eye(1))
    lam, phi = orient_factors(lam, phi)
    communality = np.sum(lam * (lam @ phi), axis=1)
    return {"loadings": lam, "phi": phi, "communality": communality, "uniqueness": 1 - communality,
            "converged": converged, "unrotated": raw}


def fit_statistics(r: np.ndarray, loadings: np.ndarray, n: int) -> dict:
    """Likelihood-ratio statistic, BIC, sample-size-adjusted BIC and empirical BIC of a k-factor fit."""
    p, k = loadings.shape
    u2 = np.clip(1 - (loadings ** 2).sum(axis=1), 1e-6, None)
    model = loadings @ loadings.T + np.diag(u2)
    inv_model = np.linalg.inv(model)
    m = inv_model @ r
    sign, logdet = np.linalg.slogdet(m)
    objective = float(np.trace(m) - logdet - p) if sign > 0 else float("nan")
    stat = objective * (n - 1 - (2 * p + 5) / 6.0 - (2 * k) / 3.0)
    dof = p * (p - 1) / 2.0 - p * k + k * (k - 1) / 2.0
    resid = r - loadings @ loadings.T
    off = resid[np.triu_indices(p, 1)]
    e_chisq = float(np.sum(off ** 2) * n)
    return {"chisq": stat, "dof": dof, "bic": stat - dof * math.log(n),
            "sabic": stat - dof * math.log((n + 2) / 24.0), "ebic": e_chisq - dof * math.log(n)}


def velicer_map(r: np.ndarray, max_k: int) -> list[float]:
    """Velicer's minimum average partial: mean squared partial correlation after removing m components."""
    p = r.shape[0]
    vals, vecs = np.linalg.eigh(r)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    out = []
    for m in range(1, max_k + 1):
        a = vecs[:, :m] * np.sqrt(np.clip(vals[:m], 0, None))
        c = r - a @ a.T
        d = np.sqrt(np.clip(np.diag(c), 1e-12, None))
        partial = c / np.outer(d, d)
        out.append(float((np.sum(partial ** 2) - p) / (p * (p - 1))))
    return out


def complete_linkage(names: list[str], dist: np.ndarray, n_clusters: int) -> dict[str, str]:
    """Agglomerate by the largest member distance until ``n_clusters`` remain; label = smallest member name.

    Ties go to the pair of clusters whose labels are smallest in binary string order.
    """
    clusters = {name: [i] for i, name in enumerate(names)}
    while len(clusters) > max(n_clusters, 1):
        best = None
        labels = sorted(clusters, key=lambda s: s.encode("utf-8"))
        for ai, a in enumerate(labels):
            for b in labels[ai + 1:]:
                d = float(np.max(dist[np.ix_(clusters[a], clusters[b])]))
                key = (d, a.encode("utf-8"), b.encode("utf-8"))
                if best is None or key < best[0]:
                    best = (key, a, b)
        _, a, b = best
        merged = clusters.pop(a) + clusters.pop(b)
        label = min(a, b, key=lambda s: s.encode("utf-8"))
        clusters[label] = merged
    return {names[i]: label for label, members in clusters.items() for i in members}


def rising_splines(x: np.ndarray, pieces: int = 4, degree: int = 2) -> np.ndarray:
    """Columns that rise smoothly from 0 to 1 over the range of ``x``, the first being constant 1.

    Their sums with weights of at least 0 are the monotone splines with knots at the quantiles of ``x`` (Ramsay 1988).
    """
    if x.min() == x.max():
        return np.ones((len(x), 1))
    knots = np.quantile(x, np.linspace(0, 1, pieces + 1))
    knots = np.concatenate([[knots[0]] * degree, knots, [knots[-1]] * degree])
    at = np.minimum(np.searchsorted(knots, x, side="right"), np.searchsorted(knots, knots[-1])) - 1
    bumps = (np.arange(len(knots) - 1) == at[:, None]).astype(float)
    for k in range(1, degree + 1):
        width = knots[k:] - knots[:-k]
        part = np.divide(x[:, None] - knots[:-k], width, out=np.zeros((len(x), len(width))), where=width > 0)
        bumps = part[:, :-1] * bumps[:, :-1] + np.where(width[1:] > 0, 1 - part[:, 1:], 0) * bumps[:, 1:]
    return np.cumsum(bumps[:, ::-1], axis=1)[:, ::-1]


def _weights(basis: np.ndarray, y: np.ndarray, start: np.ndarray, sweeps: int = 500) -> np.ndarray:
    """Weights of at least 0 whose sum of ``basis`` columns is closest to ``y``, one weight at a time."""
    square, right, found = basis.T @ basis, basis.T @ y, start.copy()
    for _ in range(sweeps):
        before = found.copy()
        for j in np.flatnonzero(np.diag(square) > 0):
            found[j] = max(0.0, found[j] + (right[j] - square[j] @ found) / square[j, j])
        if np.abs(found - before).max() < 1e-12:
            break
    return found


def smacof_spline(delta: np.ndarray, ndim: int = 2, max_iter: int = 500, tol: float = 1e-8) -> tuple[np.ndarray, float]:
    """Multidimensional scaling with a monotone spline of the dissimilarities (SMACOF, Kruskal stress-1)."""
    n = delta.shape[0]
    iu = np.triu_indices(n, 1)
    # classical scaling start
    d2 = delta ** 2
    j = np.eye(n) - np.ones((n, n)) / n
    b = -0.5 * j @ d2 @ j
    vals, vecs = np.linalg.eigh(b)
    order = np.argsort(vals)[::-1][:ndim]
    x = vecs[:, order] * np.sqrt(np.clip(vals[order], 1e-9, None))
    basis = rising_splines(delta[iu])
    weights = np.full(basis.shape[1], delta[iu].mean() / basis.shape[1])
    stress_old = np.inf
    stress = np.nan
    for _ in range(max_iter):
        dist = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
        dv = dist[iu]
        weights = _weights(basis, dv, weights)
        dhat = basis @ weights
        scale = math.sqrt(len(dv) / max(np.sum(dhat ** 2), 1e-12))
        dhat *= scale
        stress = math.sqrt(np.sum((dv - dhat) ** 2) / max(np.sum(dv ** 2), 1e-12))
        dh = np.zeros((n, n))
        dh[iu] = dhat
        dh = dh + dh.T
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(dist > 0, dh / dist, 0.0)
        bmat = -ratio
        np.fill_diagonal(bmat, 0)
        np.fill_diagonal(bmat, -bmat.sum(axis=1))
        x = bmat @ x / n
        if abs(stress_old - stress) < tol:
            break
        stress_old = stress
    return x, float(stress)


def one_factor(r: np.ndarray, known: np.ndarray, cycles: int = 20000) -> np.ndarray:
    """Loadings l in [-1, 1] that minimise the squares of r - l l' over the ``known`` cells.

    With the others fixed, the best value of one loading is a regression through the origin, cut to its
    bounds.  Starts are the leading eigenvectors and each variable's own correlations, as the sum can have
    several minima; the best one is kept, with its loadings' sum positive.
    """
    values, vectors = np.linalg.eigh(r)
    starts = [vectors[:, -k] * np.sqrt(max(values[-k], 1e-6)) for k in range(1, min(4, len(r)) + 1)]
    starts += [np.where(np.arange(len(r)) == i, 1.0, r[i]) for i in range(len(r))]
    best, least = np.zeros(len(r)), (r[known] ** 2).sum()
    for start in starts:
        loads = np.clip(start, -1, 1)
        for _ in range(cycles):
            before = loads.copy()
            for i, row in enumerate(known):
                weight = (loads[row] ** 2).sum()
                if weight > 0:
                    loads[i] = np.clip(r[i, row] @ loads[row] / weight, -1, 1)
            if np.abs(loads - before).max() < 1e-12:
                break
        loss = ((r - np.outer(loads, loads))[known] ** 2).sum()
        if loss < least:
            best, least = loads, loss
    return best if best.sum() >= 0 else -best
