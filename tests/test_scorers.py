"""Every scorer against plain Python on made-up trials, with missing fields, repeated sizes and plays without trials."""

import json
import math
from statistics import NormalDist, mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from cognilake.functions.payload import parse_payload, typed_trials
from cognilake.functions.stats import binomial_cutoff
from cognilake.operators import scoring


def share(trials, ok):
    return sum(map(ok, trials)) / len(trials) if trials else None


def average(values):
    return mean(values) if values else None


def per_condition(trials):
    out = {}
    for c in {t["cond"] for t in trials if t.get("cond")}:
        own = [t for t in trials if t.get("cond") == c]
        out[f"pc_{c}"] = share([t for t in own if t["acc"] is not None], lambda t: t["acc"] == 1)
        out[f"mrt_{c}"] = average([t["rt"] for t in own if t["acc"] == 1 and t["rt"] is not None])
    return out


def contrast(trials, prefix, hard, easy):
    own = per_condition(trials)
    minus = lambda a, b: None if own.get(a) is None or own.get(b) is None else own[a] - own[b]
    return {f"{prefix}_mrt": minus(f"mrt_{hard}", f"mrt_{easy}"), f"{prefix}_pc": minus(f"pc_{easy}", f"pc_{hard}")}


def detection(trials):
    known = [t for t in trials if t["acc"] is not None]
    signal, noise = [t for t in known if t.get("type") == "target"], [t for t in known if t.get("type") in ("nontarget", "lure")]
    hits, alarms = sum(t["acc"] == 1 for t in signal), sum(t["acc"] != 1 for t in noise)
    hit, alarm = (NormalDist().inv_cdf((k + 0.5) / (len(n) + 1)) for k, n in ((hits, signal), (alarms, noise)))
    return {"dprime": hit - alarm, "bias": -(hit + alarm) / 2, "commissions": alarms, "omissions": len(signal) - hits}


def span(trials):
    usable = [t for t in trials if t["level"] is not None and t["acc"] is not None]
    shares = {v: share([t for t in usable if t["level"] == v], lambda t: t["acc"] == 1) for v in {t["level"] for t in usable}}
    passed = [v for v, s in shares.items() if s == 1]
    return {"max_span": max(passed, default=None), "mean_span_pcu": average(list(shares.values())),
            "mean_span_anu": len(passed) / len(shares) if shares else None}


def staircase(trials):
    levels = [t["level"] for t in trials if t["level"] is not None]
    turns = [b for a, b, c in zip(levels, levels[1:], levels[2:]) if (b - a) * (c - b) < 0]
    return {"thresh_peak_valley": average(turns), "thresh_last_block": average(levels[-10:])}


def error(trials):
    e = [abs(t["err"]) for t in trials if t["err"] is not None]
    return {"mean_abs_err": average(e), "mean_ang_err": average([min(x % 360, 360 - x % 360) for x in e]),
            "mean_log_err": average([math.log1p(x) for x in e])}


def pattern_separation(trials):
    p = {k: share([t for t in trials if t.get("type") == k and t["resp"] is not None], lambda t: t["resp"] == "similar") for k in ("target", "lure", "foil")}
    return {**{f"p_sim_{k}": v for k, v in p.items()}, "bps_score": None if None in (p["lure"], p["foil"]) else p["lure"] - p["foil"]}


def capacity(trials):
    out = {}
    for s in {t["setsize"] for t in trials if t["setsize"] is not None}:
        hit, alarm = (share([t for t in trials if t["setsize"] == s and t.get("type") == k], lambda t: t["resp"] == "change") for k in ("change", "same"))
        out[f"k{s}"] = None if None in (hit, alarm) else s * (hit - alarm)
    return {**out, "k": average([v for v in out.values() if v is not None])}


def weber(trials):
    usable = [t for t in trials if t["a"] is not None and t["b"] is not None and t["a"] != t["b"] and t["acc"] is not None]

    def loglik(w):
        q = [0.5 * math.erfc(abs(t["a"] - t["b"]) / (w * math.hypot(t["a"], t["b"])) / math.sqrt(2)) for t in usable]
        return sum(math.log1p(-x) if t["acc"] == 1 else math.log(max(x, 1e-300)) for x, t in zip(q, usable))
    return {"w": max(range(1, 101), key=lambda k: (loglik(k / 100), -k)) / 100 if usable else None, "pc": share(usable, lambda t: t["acc"] == 1)}


EXPECTED = {
    "score_condition": lambda t: per_condition(t) | contrast(t, "cong_eff", "inc", "con"),
    "score_switch": lambda t: per_condition(t) | contrast(t, "switch_cost", "switch", "repeat"),
    "score_detection": detection, "score_span": span, "score_staircase": staircase, "score_error": error,
    "score_pattern_sep": pattern_separation, "score_capacity": capacity, "score_weber": weber,
}


def made_trials(seed):
    draw = np.random.default_rng(seed)
    pick = lambda *values: values[draw.integers(len(values))]
    return [{"acc": pick(1, 1, 1, 0, -1, None), "rt": pick(300, 450.5, 700, 812, None), "cond": pick("con", "inc", "repeat", "switch", None),
             "type": pick("target", "nontarget", "lure", "foil", "change", "same"), "resp": pick("similar", "change", "old", None),
             "level": pick(2, 3, 4, 5.5, None), "err": pick(0, -12.5, 190, 400, None), "setsize": pick(3, 5, 7, None),
             "a": pick(8, 12, 20, None), "b": pick(10, 12, 15, None)} for _ in range(seed * 12)]


@pytest.fixture(scope="module")
def plays(spark):
    rows = [(seed, json.dumps(made_trials(seed))) for seed in range(6)]
    return spark.createDataFrame(rows, "seed int, text string").select("seed", typed_trials(parse_payload("text")).alias("trials"))


@pytest.mark.parametrize("family", EXPECTED)
def test_scorer_equals_plain_python(plays, family):
    found = {}
    for r in plays.select("seed", F.inline(scoring.SCORERS[family](F.col("trials")))).collect():
        assert r.index_name not in found.setdefault(r.seed, {})
        found[r.seed][r.index_name] = r.score
    for seed in range(6):
        expected = EXPECTED[family](made_trials(seed))
        assert found.get(seed, {}) == {k: None if v is None else pytest.approx(v, rel=1e-6, abs=1e-6) for k, v in expected.items()}


def test_own_python_scorer_runs_beside_the_others(spark, plays):
    def medians(trials):
        assert len(trials) == 0 or {"rt", "acc"} <= set(trials.columns)
        rts = trials["rt"].dropna().tolist() if len(trials) else []
        return {"median_rt": median(rts) if rts else None}

    named = plays.select(F.col("seed").alias("session_id"), F.when(F.col("seed") % 2 == 1, "mine").when(F.col("seed") > 0, "score_error").alias("prep_fun_name"), "trials")
    rows = scoring.score_plays(named, scoring.SCORERS | {"mine": scoring.python_scorer(medians)}, ["session_id"]).collect()
    found = {r.session_id: r.score for r in rows if r.index_name == "median_rt"}
    assert found == {s: median(t["rt"] for t in made_trials(s) if t["rt"] is not None) for s in (1, 3, 5)}
    assert {r.session_id for r in rows if r.index_name == "mean_abs_err"} == {2, 4}


def test_binomial_cutoffs(spark):
    cases = [(80, 0.5, 47), (200, 0.5, 112), (144, 0.25, 45), (324, 0.5, 177), (0, 0.5, 0)]
    rows = spark.createDataFrame(cases, "n int, p double, k int").select("k", binomial_cutoff(F.col("n"), F.col("p"))).collect()
    assert all(r[0] == r[1] for r in rows)
