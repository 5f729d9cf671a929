import numpy as np
import pandas as pd
import pytest

from cognilake.functions import linalg
from cognilake.functions.linalg import chi2_upper
from cognilake.operators.structure import (bartlett_test, bifactor_omega, factor_count, factor_loadings,
                                           pairwise_correlation, variable_map)


def test_pairwise_correlation_matches_pandas_pairwise_deletion(spark):
    rng = np.random.default_rng(7)
    n, names = 80, ["a", "b", "c", "d"]
    base = rng.normal(size=n)
    wide = pd.DataFrame({v: base * w + rng.normal(size=n) for v, w in zip(names, [1, 0.5, 0, -1])})
    wide = wide.mask(rng.random(wide.shape) < 0.25)
    wide["d"] = wide["d"].where(wide.index < 2)
    cells = [(u, v, float(wide.at[u, v])) for u in range(n) for v in names if not np.isnan(wide.at[u, v])]
    df = spark.createDataFrame(cells, "user_id long, variable string, score double")
    got = {(r.var_x, r.var_y): r for r in pairwise_correlation(df).collect()}
    expect = wide.corr(min_periods=3)
    for i, x in enumerate(names):
        for y in names[i + 1:]:
            both = wide[[x, y]].dropna()
            row = got[(x, y)]
            assert row.n == len(both)
            if np.isnan(expect.at[x, y]):
                assert row.r is None
            else:
                assert row.r == pytest.approx(expect.at[x, y])


def test_correlation_over_complete_rows_is_listwise_deletion(spark):
    rng = np.random.default_rng(8)
    wide = pd.DataFrame(rng.normal(size=(60, 4)), columns=list("abcd")).mask(rng.random((60, 4)) < 0.15)
    cells = [(c, u, v, float(wide.at[u, v])) for c in "xy" for u in range(60) for v in wide if not np.isnan(wide.at[u, v]) and (c == "x" or v != "a")]
    df = spark.createDataFrame(cells, "part string, user_id long, variable string, score double")
    for r in pairwise_correlation(df, cohort="part", complete=True).collect():
        rows = (wide if r.cohort == "x" else wide.drop(columns="a")).dropna()
        assert r.n == len(rows) < 60 and r.r == pytest.approx(rows.corr().at[r.var_x, r.var_y])


def test_factor_counts_that_tie_are_all_best(spark, monkeypatch):
    monkeypatch.setattr("cognilake.functions.linalg.velicer_map", lambda r, top: [0.5, 0.25, 0.25, 0.5, 0.75][:top])
    corr = _correlations(spark, list("abcd"), {(x, y): 0.4 for x in "abcd" for y in "abcd"}).toPandas()
    from cognilake.operators import structure
    monkeypatch.setattr(structure, "finish", lambda corr, fn, schema: fn(*structure._matrix(corr)))
    best = factor_count(corr)
    assert best[(best.criterion == "map") & best.is_best].k.tolist() == [2, 3]


def _correlations(spark, names, r, n=200):
    rows = [("all", x, y, n, r.get((x, y))) for i, x in enumerate(names) for y in names[i + 1:]]
    return spark.createDataFrame(rows, "cohort string, var_x string, var_y string, n long, r double")


def test_factor_fits_recover_planted_loadings_and_name_variables_left_out(spark):
    size = {"a": 0.9, "b": 0.8, "c": 0.7, "d": 0.9, "e": 0.8, "f": 0.7}
    r = {(x, y): size[x] * size[y] * (1.0 if (x in "abc") == (y in "abc") else 0.3) for x in size for y in size}
    corr = _correlations(spark, [*size, "g"], r)  # g correlates with nothing that is defined
    rows = factor_loadings(corr, 2).collect()
    assert [x.variable for x in rows if x.kind == "left_out"] == ["g"]
    found = {(x.variable, x.factor): x.value for x in rows if x.kind == "loading"}
    for name, expect in size.items():
        assert sorted(abs(found[name, f]) for f in (1, 2)) == pytest.approx([0, expect], abs=0.01)
    assert [abs(x.value) for x in rows if x.kind == "phi" and x.factor < x.factor2] == pytest.approx([0.3], abs=0.01)
    places = {x.variable: x.dim1 for x in variable_map(corr).collect()}
    assert places["g"] is None and None not in [places[v] for v in size]
    best = {x.criterion: x.k for x in factor_count(corr).collect() if x.is_best}
    assert best["bic"] == 2
    assert {"omega_h", "omega_t", "left_out"} <= {x.kind for x in bifactor_omega(corr, 2).collect()}


def test_fits_without_any_defined_correlation_only_name_the_variables(spark):
    corr = _correlations(spark, ["a", "b", "c"], {})
    assert {(x.kind, x.variable, x.value) for x in factor_loadings(corr, 2).collect()} == {("left_out", v, None) for v in "abc"}
    assert [x.dim1 for x in variable_map(corr).collect()] == [None] * 3


def test_sphericity_of_three_variables(spark):
    row = bartlett_test(_correlations(spark, ["a", "b", "c"], {("a", "b"): 0.56, ("a", "c"): 0.48, ("b", "c"): 0.42}, 100)).first()
    assert (row.df, row.n) == (3, 100) and row.chisq == pytest.approx(66.308565)
    # Known upper tails of the chi-square distribution.
    assert chi2_upper(3.841458820694124, 1) == pytest.approx(0.05)
    assert chi2_upper(5.991464547107979, 2) == pytest.approx(0.05)
    assert chi2_upper(7.814727903251179, 3) == pytest.approx(0.05)


def test_monotone_splines():
    x = np.sort(np.random.default_rng(2).random(200))
    basis = linalg.rising_splines(x)
    assert np.allclose(basis[:, 0], 1) and np.allclose(basis[0, 1:], 0) and np.allclose(basis[-1], 1)
    assert (np.diff(basis, axis=0) > -1e-12).all() and basis.shape[1] == 6
    # Any parabola that rises is such a spline.
    weights = linalg._weights(basis, 0.3 + x + 2 * x**2, np.ones(6), 20_000)
    assert np.allclose(basis @ weights, 0.3 + x + 2 * x**2, atol=1e-4)
    assert linalg.rising_splines(np.ones(5)).tolist() == [[1.0]] * 5


def test_map_recovers_distances_behind_a_smooth_transform():
    places = np.random.default_rng(3).normal(size=(15, 2))
    true = np.sqrt(((places[:, None] - places) ** 2).sum(-1))
    found, stress = linalg.smacof_spline(true**1.5 + 0.2 * (true > 0))
    distance = np.sqrt(((found[:, None] - found) ** 2).sum(-1))
    pairs = np.triu_indices(15, 1)
    assert stress < 0.02 and np.corrcoef(distance[pairs], true[pairs])[0, 1] > 0.995
