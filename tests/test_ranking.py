import numpy as np
import pytest

from cognilake.operators.ranking import exact_quantiles, positions


def _rows():
    rows = [("a", float(v)) for v in [5, 1, 3, 3, 9, 2]]
    rows += [("b", 7.0), ("b", None), ("c", None)]
    rows += [("d", float(v % 17)) for v in range(300)]
    return rows


def test_exact_quantiles_match_linear_interpolation(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, x double")
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75, "top": 1.0}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", probs).collect()}
    assert set(got) == {"a", "b", "d"}
    for g in "abd":
        vals = np.array([x for k, x in rows if k == g and x is not None])
        assert got[g].n == len(vals)
        for name, p in probs.items():
            assert getattr(got[g], name) == pytest.approx(np.percentile(vals, 100 * p))


def test_positions_are_a_permutation_per_group(spark):
    df = spark.createDataFrame(_rows(), "g string, x double")
    out = positions(df, ["g"], "x", num_partitions=5).toPandas()
    for g, part in out.groupby("g"):
        assert sorted(part["i"]) == list(range(1, len(part) + 1))
        assert (part["n"] == len(part)).all()
        ordered = part.sort_values("i")["x"].to_numpy()
        assert (np.diff(ordered) >= 0).all()
