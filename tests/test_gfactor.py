import numpy as np
import pandas as pd
import pytest

from cognilake.functions import factor
from cognilake.operators import gfactor as G


def test_sample_sets_sizes_and_disjoint_halves(spark):
    names = spark.createDataFrame([(f"T{i:02d}.idx",) for i in range(77)], "game_index string")
    sets = G.sample_sets(names, seed=1).toPandas()
    assert len(sets) == 41000
    sizes = sets.groupby("idx_size")["num_vars"].first().tolist()
    assert sizes == [3, 7, 11, 15, 19, 22, 26, 30, 34, 38]
    counts = sets.groupby(["idx_size", "idx_rsmp", "id_pairs"]).size()
    assert len(counts) == 2000
    for (size, rsmp), part in sets.groupby(["idx_size", "idx_rsmp"]):
        one = set(part.loc[part.id_pairs == 1, "variable"])
        two = set(part.loc[part.id_pairs == 2, "variable"])
        assert not one & two
        assert len(one) == len(two) == part["num_vars"].iloc[0]
    again = G.sample_sets(names, seed=1).toPandas()
    pd.testing.assert_frame_equal(sets.sort_values(list(sets.columns)).reset_index(drop=True),
                                  again.sort_values(list(again.columns)).reset_index(drop=True))
    other = G.sample_sets(names, seed=2).toPandas()
    assert set(map(tuple, other.values)) != set(map(tuple, sets.values))


def test_standardize_gives_unit_scale_and_null_rules(spark):
    rows = [(u, "a", float(u)) for u in range(1, 6)] + [(9, "a", None)]
    rows += [(u, "flat", 2.0) for u in range(1, 4)] + [(1, "one", 5.0)]
    df = spark.createDataFrame(rows, "user_id long, game_index string, score_adj double")
    out = G.standardize(df).toPandas()
    a = out[out.game_index == "a"].dropna()
    assert a.z.mean() == pytest.approx(0.0, abs=1e-12)
    assert a.z.std(ddof=1) == pytest.approx(1.0)
    assert out[out.game_index != "a"].z.isna().all()
    assert out[(out.game_index == "a") & (out.user_id == 9)].z.isna().all()
    assert len(out) == len(rows)


def _synthetic(n_users=150, k=6, seed=5):
    rng = np.random.default_rng(seed)
    lam = rng.uniform(0.5, 0.9, k)
    x = rng.normal(size=n_users)[:, None] * lam + rng.normal(size=(n_users, k)) * np.sqrt(1 - lam ** 2)
    seen = rng.random((n_users, k)) > 0.2
    names = [f"V{j}" for j in range(k)]
    rows = [(u + 1, names[j], float(x[u, j])) for u in range(n_users) for j in range(k) if seen[u, j]]
    return x, seen, names, rows


@pytest.mark.parametrize("local_users", [1000, 0])
def test_fit_and_scores_match_direct_computation(spark, local_users):
    x, seen, names, rows = _synthetic()
    z = spark.createDataFrame(rows, "user_id long, game_index string, z double")
    sets = spark.createDataFrame(
        [(1, 3, 1, 1, v) for v in names[:3]] + [(1, 3, 1, 2, v) for v in names[3:]],
        "idx_size int, num_vars int, idx_rsmp int, id_pairs int, variable string")
    found = G.fit_sets(z.repartition(3), sets, local_users=local_users)
    fits, scores = found.toPandas(), G.factor_scores(z, found).toPandas()
    for pair, cols in ((1, [0, 1, 2]), (2, [3, 4, 5])):
        sub, o = x[:, cols], seen[:, cols]
        keep = o.any(1)
        values, there, members = np.where(o, sub, 0.0), o.astype(float), np.ones((1, 3), bool)
        res = factor.fit(members, *factor.totals(values, there, members), lambda at, theta: factor.expect(values, there, members[at], theta))
        res = {name: v[0] for name, v in res.items()}
        got = fits[fits.id_pairs == pair].sort_values("variable")
        assert got.loading.to_numpy() == pytest.approx(res["loading"], rel=1e-6)
        assert got.uniqueness.to_numpy() == pytest.approx(res["uniqueness"], rel=1e-6)
        lam, nu, psi = res["loading"], res["intercept"], res["uniqueness"]
        sc = scores[scores.id_pairs == pair].set_index("user_id").g
        for u in np.flatnonzero(keep)[:40]:
            ob = o[u]
            cov = np.outer(lam[ob], lam[ob]) + np.diag(psi[ob])
            expect = lam[ob] @ np.linalg.solve(cov, sub[u, ob] - nu[ob])
            assert sc[u + 1] == pytest.approx(expect, rel=1e-6, abs=1e-9)


def test_permutation_keeps_each_variables_values_and_users(spark):
    _, _, _, rows = _synthetic(n_users=60, k=3, seed=9)
    z = spark.createDataFrame(rows, "user_id long, game_index string, z double")
    perm = G.permute_within_variables(z, seed=4).toPandas()
    orig = pd.DataFrame(rows, columns=["user_id", "game_index", "z"])
    for v, part in orig.groupby("game_index"):
        got = perm[perm.game_index == v]
        assert sorted(got.z) == sorted(part.z)
        assert sorted(got.user_id) == sorted(part.user_id)
    merged = orig.merge(perm, on=["user_id", "game_index"])
    assert (merged.z_x != merged.z_y).mean() > 0.5


def test_half_agreement_and_validity_are_pearson_over_users_with_both(spark):
    rng = np.random.default_rng(1)
    rows = [(1, 1, u, *([float(v) if u % m else None for v, m in zip(rng.normal(size=3), (5, 7, 3))])) for u in range(30)]
    df = spark.createDataFrame(rows, "idx_size int, idx_rsmp int, user_id long, g1 double, g2 double, criterion double")
    p = pd.DataFrame(rows, columns=df.columns)
    got = G.half_agreement(df).collect()[0]
    both = p.dropna(subset=["g1", "g2"])
    assert got.n_users == len(both) < 30
    assert got.r == pytest.approx(np.corrcoef(both.g1, both.g2)[0, 1])
    for r in G.criterion_validity(df).collect():
        both = p.dropna(subset=[f"g{r.id_pairs}", "criterion"])
        assert r.n_users == len(both)
        assert r.r == pytest.approx(np.corrcoef(both[f"g{r.id_pairs}"], both.criterion)[0, 1])


def test_scores_of_users_without_a_half_and_criterion(spark):
    z = spark.createDataFrame([(u, v, float(np.sin(u * k))) for u in range(20) for k, v in enumerate("abcdef", 1) if u or k > 3],
                              "user_id long, game_index string, z double")
    sets = spark.createDataFrame([(1, 3, 1, 1 + k // 3, v) for k, v in enumerate("abcdef")],
                                 "idx_size int, num_vars int, idx_rsmp int, id_pairs int, variable string")
    fits = G.fit_sets(z, sets)
    rows = {r.user_id: r for r in G.paired_scores(z, fits, spark.createDataFrame([(0, 2.5)], "user_id long, criterion double")).collect()}
    assert len(rows) == 20 and (rows[0].g1, rows[0].n1, rows[0].n2, rows[0].criterion) == (None, 0, 3, 2.5)
    assert rows[1].criterion is None and rows[1].n1 == 3
    quality = G.fit_quality(fits).collect()
    assert [(r.num_vars, r.n_fits) for r in quality] == [(3, 2)] and 0 <= quality[0].share_at_bound <= 1
