import itertools
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cognilake.operators.dimensions import dimension_agreement

CELLS = "user_id long, variable string, score double"


def plain(cells: pd.DataFrame, members: set) -> dict:
    """The same numbers from one wide table."""
    wide = cells.pivot(index="user_id", columns="variable", values="score")
    wide = wide.loc[:, wide.nunique() > 1]
    z = (wide - wide.mean()) / wide.std()
    dims = {}
    for name in {d for _, d in members}:
        own = [v for v, d in members if d == name and v in z]
        if own:
            dims[name] = z[own].dropna()
    out = {}
    for x, y in itertools.combinations_with_replacement(sorted(dims), 2):
        a, b = dims[x], dims[y]
        if x == y:
            k, total = a.shape[1], a.sum(axis=1).var()
            out[x, y] = len(a), k / (k - 1) * (1 - a.var().sum() / total) if k > 1 and len(a) > 1 and total > 0 else None
        else:
            both = pd.concat([a.mean(axis=1), b.mean(axis=1)], axis=1, join="inner")
            out[x, y] = len(both), np.corrcoef(both.T)[0, 1] if len(both) > 2 else None
    return out


def test_agreement_equals_a_wide_table(spark):
    draw = np.random.default_rng(4)
    ability = draw.normal(size=60)
    rows = [(u, v, float(ability[u] * 3 + draw.normal() * 5 + 10)) for u in range(60) for v in "abcde" if draw.random() < 0.85]
    rows += [(u, "flat", 0.1) for u in range(60)] + [(u, "few", float(u)) for u in range(70, 72)]
    members = {("a", "memory"), ("b", "memory"), ("c", "memory"), ("c", "speed"), ("d", "speed"), ("e", "alone"), ("flat", "alone"),
               ("few", "rare"), ("a", "rare"), ("flat", "gone"), ("unseen", "speed")}
    found = dimension_agreement(spark.createDataFrame(rows, CELLS), spark.createDataFrame([*members, ("a", None)], "variable string, dimension string"))
    wanted = plain(pd.DataFrame(rows, columns=["user_id", "variable", "score"]), members)
    found = {(r.dim_x, r.dim_y): (r.n_users, r.r) for r in found.collect()}
    assert found.keys() == wanted.keys() and found["rare", "rare"] == (0, None) and found["alone", "alone"][1] is None
    for key, (n, r) in wanted.items():
        assert found[key] == (n, None if r is None else pytest.approx(r))


def test_rescaling_changes_nothing(spark, data_dir):
    from cognilake.plans.structure import prepared_cells
    base = os.path.join(data_dir, "sf0.01")
    cells = prepared_cells(spark, base).select("user_id", "variable", "score").toPandas()
    members = {(v, d) for i, v in enumerate(sorted(cells.variable.unique())) for d in [f"d{i % 4}"]}
    table, groups = spark.createDataFrame(cells), spark.createDataFrame(sorted(members), "variable string, dimension string")
    a, b = ({(r.dim_x, r.dim_y): (r.n_users, r.r and round(r.r, 8)) for r in dimension_agreement(t, groups).collect()}
            for t in (table, table.withColumn("score", F.col("score") * 7 + 3)))
    assert a == b and len(a) == 10
