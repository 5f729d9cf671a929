import json

import numpy as np
import pytest

from cognilake.functions import linalg
from cognilake.functions.payload import parse_payload, typed_trials
from cognilake.operators.scoring import SUBSET_SCORERS
from pyspark.sql import functions as F


def _score(spark, family, trials):
    # Made-up trials for the test.
    df = spark.createDataFrame([(json.dumps(trials),)], "d string").select(typed_trials(parse_payload("d")).alias("t"))
    return {r.index_name: r.score for r in df.select(F.inline(SUBSET_SCORERS[family](F.col("t")))).collect()}


def _speed_accuracy(trials):
    acc = np.array([t["acc"] == 1 for t in trials])
    rt = np.array([t["rt"] for t in trials], dtype=float)
    right, pc = rt[acc], acc.mean()
    return {"ies": right.mean() / pc, "rcs": acc.sum() / (rt.sum() / 1000),
            "lisas": right.mean() + right.std(ddof=1) / (~acc).std(ddof=1) * (1 - pc)}


def test_condition_indices_and_costs(spark):
    trials = [{"cond": c, "acc": a, "rt": rt} for c, a, rt in [
        ("con", 1, 400), ("con", 1, 500), ("con", 0, 450), ("inc", 1, 600), ("inc", 1, 900), ("inc", 0, 700),
        ("inc", -1, 650), (None, 1, 5000)]]
    got = _score(spark, "score_condition", trials)
    con, inc = (_speed_accuracy([t for t in trials if t["cond"] == c]) for c in ("con", "inc"))
    expect = {f"{k}_con": v for k, v in con.items()} | {f"{k}_inc": v for k, v in inc.items()}
    expect |= {"cong_eff_ies": inc["ies"] - con["ies"], "cong_eff_lisas": inc["lisas"] - con["lisas"],
               "cong_eff_rcs": con["rcs"] - inc["rcs"]}
    assert got == pytest.approx(expect)


def test_costs_without_a_condition_are_null(spark):
    got = _score(spark, "score_switch", [{"cond": "repeat", "acc": 1, "rt": 300}])
    assert {k for k in got if k.startswith("switch_cost_")} == {"switch_cost_ies", "switch_cost_rcs", "switch_cost_lisas"}
    assert got["switch_cost_ies"] is None and got["ies_repeat"] == 300


def test_stop_accuracy(spark):
    got = _score(spark, "score_stop_signal", [{"type": "go", "acc": 1}, {"type": "go", "acc": -1}, {"type": "go"}])
    assert got == {"pc_all": 0.5, "pc_go": 0.5, "pc_stop": None}


def test_one_factor_recovers_loadings():
    r = np.array([[0, .56, .48], [.56, 0, .42], [.48, .42, 0]])
    assert linalg.one_factor(r, ~np.eye(3, dtype=bool)) == pytest.approx([.8, .7, .6], abs=1e-6)
