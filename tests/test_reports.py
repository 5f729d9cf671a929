import os

import pytest

from cognilake.operators.structure import factorability, general_loadings
from cognilake.plans import reliability, reports


def test_attrition_never_rises(spark, data_dir):
    rows = reports.battery_attrition(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    total = rows[rows.game_id.isna()].set_index("stage_no").sort_index()
    assert list(total.stage) == reports.STAGES and total.n_plays[1] > 0
    games = rows.dropna(subset=["game_id"])
    assert (games.groupby("stage_no").n_plays.sum() == total.n_plays).all()
    for _, g in rows.fillna({"game_id": -1}).groupby("game_id"):
        g = g.sort_values("stage_no")
        assert len(g) == len(reports.STAGES)
        assert g.n_plays.is_monotonic_decreasing and g.n_users.is_monotonic_decreasing


def test_stages_without_careless_shrink(spark, data_dir):
    rows = reliability.reliability_without_careless(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    wide = rows.pivot(index=["game_name_abbr", "index_name"], columns="stage", values="n")
    assert not wide.isna().any(axis=None)
    assert (wide["all"] >= wide.motivated).all() and (wide.motivated >= wide.no_outlier).all()
    assert (wide["all"] > wide.motivated).any()


def test_known_matrix(spark):
    corr = spark.createDataFrame([("all", "a", "b", 50, .56), ("all", "a", "c", 50, .48), ("all", "b", "c", 50, .42)],
                                 "cohort string, var_x string, var_y string, n long, r double")
    row = factorability(corr).first()
    assert row.msa == pytest.approx(0.671804, abs=1e-6) and row.df == 3 and row.n_low == 0
    loads = {r.variable: r.loading for r in general_loadings(corr).collect()}
    assert loads == pytest.approx({"a": .8, "b": .7, "c": .6}, abs=1e-6)
