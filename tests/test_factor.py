import numpy as np
import pytest

from cognilake.functions import factor


def fit_rows(x, seen, members, **options):
    """Fit models to plain arrays."""
    x, seen = np.where(seen, x, 0.0), seen.astype(float)
    return factor.fit(members, *factor.totals(x, seen, members), lambda at, theta: factor.expect(x, seen, members[at], theta), **options)


def _rowwise_loglik(x, seen, nu, lam, psi):
    total = 0.0
    for row, o in zip(x, seen):
        cov = np.outer(lam[o], lam[o]) + np.diag(psi[o])
        d = row[o] - nu[o]
        total += -0.5 * (o.sum() * np.log(2 * np.pi) + np.linalg.slogdet(cov)[1] + d @ np.linalg.solve(cov, d))
    return total


def test_fiml_matches_rowwise_likelihood_and_is_a_maximum():
    rng = np.random.default_rng(3)
    n_users, k = 300, 5
    lam = rng.uniform(0.5, 0.9, k)
    psi = 1 - lam ** 2
    x = rng.normal(size=n_users)[:, None] * lam + rng.normal(size=(n_users, k)) * np.sqrt(psi) + 0.2
    seen = rng.random((n_users, k)) > 0.3
    seen[seen.sum(1) == 0, 0] = True
    res = {name: v[0] for name, v in fit_rows(x, seen, np.ones((1, k), bool), max_iter=2000, tol=1e-8).items()}
    assert res["converged"]
    best = _rowwise_loglik(x, seen, res["intercept"], res["loading"], res["uniqueness"])
    assert res["loglik"] == pytest.approx(best, rel=1e-9)
    for _ in range(10):
        e = rng.normal(scale=0.02, size=3 * k)
        moved = _rowwise_loglik(x, seen, res["intercept"] + e[:k], res["loading"] + e[k:2 * k],
                                np.maximum(res["uniqueness"] + e[2 * k:], 1e-3))
        assert moved <= best + 1e-6
    assert np.corrcoef(res["loading"], lam)[0, 1] > 0.5


def test_models_do_not_influence_each_other():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(80, 1)) * 0.7 + rng.normal(size=(80, 7)) * 0.7
    seen = rng.random(x.shape) > 0.2
    seen[:, 6] = False  # nobody has the last variable
    members = rng.random((9, 7)) > 0.4
    members[:, 0] = True
    together = fit_rows(x, seen, members)
    for k, own in enumerate(members):
        alone = fit_rows(x[:, own], seen[:, own], np.ones((1, own.sum()), bool))
        for name in ("loading", "intercept", "uniqueness"):
            assert together[name][k, own] == pytest.approx(alone[name][0], abs=1e-9)
        assert together["users"][k] == seen[:, own].any(1).sum()
        assert not together["known"][k, 6]
