"""Per-play scorers: trial arrays to named indices.

Each scorer maps the typed trial array of one play to ``array<struct<index_name, score>>``
with Spark's higher-order array functions, so a play is scored inside the task that parsed
it: no trial rows are exploded or shuffled.  ``score_plays`` dispatches on the catalog's
scorer name and returns the long table ``(session_id, ..., index_name, score)``.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cognilake.functions.stats import arr_mean, arr_sd, arr_sum, normal_quantile, normal_upper, once, ratio

Scorer = Callable[[Column], Column]


def idx(name: str | Column, value: Column) -> Column:
    """One index as ``struct<index_name string, score double>``."""
    label = F.lit(name) if isinstance(name, str) else name
    return F.struct(label.alias("index_name"), value.cast("double").alias("score"))


def _count(trials: Column, pred: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(trials, pred))


def _values(trials: Column, pred: Callable[[Column], Column], field: str) -> Column:
    return F.transform(F.filter(trials, lambda t: pred(t) & t[field].isNotNull()), lambda t: t[field])


def _correct(t: Column) -> Column:
    return F.coalesce(t["acc"] == 1, F.lit(False))


def _true(t: Column) -> Column:
    return F.lit(True)


def _pc(trials: Column, pred: Callable[[Column], Column] = _true) -> Column:
    """Trials with acc 1 over trials with non-null acc (acc -1 is wrong)."""
    return ratio(_count(trials, lambda t: pred(t) & _correct(t)),
                 _count(trials, lambda t: pred(t) & t["acc"].isNotNull()))


def _mrt(trials: Column, pred: Callable[[Column], Column] = _true) -> Column:
    """Mean rt of correct trials with non-null rt."""
    return arr_mean(_values(trials, lambda t: pred(t) & _correct(t), "rt"))


# ---------------------------------------------------------------- families

def accuracy_indices(trials: Column) -> Column:
    """``nc`` correct trials and ``pc`` share correct."""
    nc = _count(trials, _correct)
    return F.array(idx("nc", nc), idx("pc", _pc(trials)))


def speed_indices(trials: Column) -> Column:
    """``mrt`` and ``rtsd`` (sample SD) of correct response times."""
    return once(_values(trials, _correct, "rt"), lambda rts: F.array(idx("mrt", arr_mean(rts)), idx("rtsd", arr_sd(rts))))


def speed_accuracy_indices(trials: Column) -> Column:
    """Inverse efficiency, rate correct score and LISAS (Vandierendonck 2017)."""
    known = F.filter(trials, lambda t: t["acc"].isNotNull())
    nc = _count(known, _correct)
    pc = ratio(nc, F.size(known))
    rts = _values(trials, _correct, "rt")
    mrt, s_rt = arr_mean(rts), arr_sd(rts)
    s_e = arr_sd(F.transform(known, lambda t: F.when(_correct(t), F.lit(0.0)).otherwise(F.lit(1.0))))
    rt_seconds = arr_sum(_values(trials, _true, "rt")) / 1000.0
    return F.array(idx("ies", F.try_divide(mrt, pc)),
                   idx("rcs", F.try_divide(nc.cast("double"), rt_seconds)),
                   idx("lisas", mrt + F.try_divide(s_rt, s_e) * (1 - pc)))


def _conditions(trials: Column) -> Column:
    return F.array_sort(F.array_distinct(F.filter(F.transform(trials, lambda t: t["cond"]),
                                                  lambda c: c.isNotNull())))


def condition_indices(trials: Column) -> Column:
    """``pc_<cond>`` and ``mrt_<cond>`` for every condition present in the play."""
    def per_cond(c: Column) -> Column:
        same = lambda t: F.coalesce(t["cond"] == c, F.lit(False))
        return F.array(idx(F.concat(F.lit("pc_"), c), _pc(trials, same)),
                       idx(F.concat(F.lit("mrt_"), c), _mrt(trials, same)))
    return F.flatten(F.transform(_conditions(trials), per_cond))


def _in_cond(name: str) -> Callable[[Column], Column]:
    return lambda t: F.coalesce(t["cond"] == name, F.lit(False))


def congruency_indices(trials: Column) -> Column:
    """Congruency effect: ``cong_eff_mrt`` = mrt(inc) - mrt(con), ``cong_eff_pc`` = pc(con) - pc(inc)."""
    con, inc = _in_cond("con"), _in_cond("inc")
    return F.array(idx("cong_eff_mrt", _mrt(trials, inc) - _mrt(trials, con)),
                   idx("cong_eff_pc", _pc(trials, con) - _pc(trials, inc)))


def switch_indices(trials: Column) -> Column:
    """Switch cost: ``switch_cost_mrt`` = mrt(switch) - mrt(repeat), ``switch_cost_pc`` = pc(repeat) - pc(switch)."""
    rep, sw = _in_cond("repeat"), _in_cond("switch")
    return F.array(idx("switch_cost_mrt", _mrt(trials, sw) - _mrt(trials, rep)),
                   idx("switch_cost_pc", _pc(trials, rep) - _pc(trials, sw)))


def _with_costs(indices: Column, prefix: str, hard: str, easy: str) -> Column:
    """Add what the ``hard`` condition costs against the ``easy`` one, positive when it is worse."""
    def costs(made: Column) -> Column:
        def of(name: str) -> Column:
            return F.get(F.filter(made, lambda s: s["index_name"] == name), 0)["score"]
        slower = [idx(prefix + name, of(f"{name}_{hard}") - of(f"{name}_{easy}")) for name in ("ies", "lisas")]
        return F.concat(made, F.array(*slower, idx(prefix + "rcs", of(f"rcs_{easy}") - of(f"rcs_{hard}"))))
    return once(indices, costs)


def condition_speed_accuracy_indices(trials: Column) -> Column:
    """``ies_<cond>``, ``rcs_<cond>`` and ``lisas_<cond>`` for every condition present in the play."""
    def per_cond(c: Column) -> Column:
        same = F.filter(trials, lambda t: F.coalesce(t["cond"] == c, F.lit(False)))
        return F.transform(speed_accuracy_indices(same),
                           lambda s: idx(F.concat(s["index_name"], F.lit("_"), c), s["score"]))
    return F.flatten(F.transform(_conditions(trials), per_cond))


def stop_accuracy_indices(trials: Column) -> Column:
    """Share correct over all trials, go trials and stop trials."""
    of_type = lambda kind: lambda t: F.coalesce(t["type"] == kind, F.lit(False))
    return F.array(idx("pc_all", _pc(trials)), idx("pc_go", _pc(trials, of_type("go"))),
                   idx("pc_stop", _pc(trials, of_type("stop"))))


def detection_indices(trials: Column) -> Column:
    """Signal detection with the log-linear correction (Hautus 1995)."""
    signal = lambda t: F.coalesce(t["type"] == "target", F.lit(False))
    noise = lambda t: F.coalesce(t["type"].isin("nontarget", "lure"), F.lit(False))
    counts = once(F.filter(trials, lambda t: t["acc"].isNotNull()), lambda known: F.struct(
        _count(known, signal).alias("signals"), _count(known, lambda t: signal(t) & (t["acc"] == 1)).alias("hits"),
        _count(known, noise).alias("noises"), _count(known, lambda t: noise(t) & (t["acc"] != 1)).alias("alarms")))

    def of(n: Column) -> Column:
        z = lambda count, total: once((n[count] + 0.5) / (n[total] + 1), normal_quantile)
        return once(F.struct(z("hits", "signals").alias("hit"), z("alarms", "noises").alias("alarm")), lambda q: F.array(
            idx("dprime", q["hit"] - q["alarm"]), idx("bias", -(q["hit"] + q["alarm"]) / 2),
            idx("commissions", n["alarms"]), idx("omissions", n["signals"] - n["hits"])))
    return once(counts, of)


def span_indices(trials: Column) -> Column:
    """Longest fully passed level and partial-/all-or-nothing credit (Conway et al. 2005)."""
    def per_level(usable: Column) -> Column:
        return F.transform(F.array_distinct(F.transform(usable, lambda t: t["level"])), lambda lv: F.struct(
            lv.alias("level"), ratio(_count(usable, lambda t: (t["level"] == lv) & (t["acc"] == 1)),
                                     _count(usable, lambda t: t["level"] == lv)).alias("share")))

    def of(shares: Column) -> Column:
        passed = F.filter(shares, lambda s: s["share"] == 1)
        return F.array(idx("max_span", F.array_max(F.transform(passed, lambda s: s["level"]))),
                       idx("mean_span_pcu", arr_mean(F.transform(shares, lambda s: s["share"]))),
                       idx("mean_span_anu", ratio(F.size(passed), F.size(shares))))
    return once(once(F.filter(trials, lambda t: t["level"].isNotNull() & t["acc"].isNotNull()), per_level), of)


def stop_signal_indices(trials: Column) -> Column:
    """Stop-signal reaction time by the integration method (Verbruggen et al. 2019)."""
    stop = lambda t: F.coalesce(t["type"] == "stop", F.lit(False))
    go = lambda t: F.coalesce(t["type"] == "go", F.lit(False))
    stops_known = F.filter(trials, lambda t: stop(t) & t["acc"].isNotNull())
    failed, stops = _count(stops_known, lambda t: t["acc"] != 1), F.size(stops_known)
    go_rt = F.array_sort(_values(trials, go, "rt"))
    n = F.size(go_rt)
    # ceil(failed / stops * n) in whole numbers, where a rounded share could land one place too far.
    pos = F.greatest(F.lit(1), F.ceil(F.try_divide((failed * n).cast("decimal(18,0)"), stops.cast("decimal(9,0)")))).cast("int")
    rt_nth = F.when((n > 0) & (stops > 0), F.element_at(go_rt, pos))
    mean_ssd = arr_mean(_values(trials, stop, "ssd"))
    return F.array(idx("mean_ssd", mean_ssd), idx("rt_nth", rt_nth), idx("ssrt", rt_nth - mean_ssd))


def staircase_indices(trials: Column, last_block: int = 10) -> Column:
    """Mean level at reversals and over the last block of an adaptive staircase (Levitt 1971)."""
    def of(levels: Column) -> Column:
        n = F.size(levels)
        turns = lambda x, i: (i > 0) & (i < n - 1) & ((x - F.get(levels, i - 1)) * (F.get(levels, i + 1) - x) < 0)
        tail = F.slice(levels, F.greatest(n - (last_block - 1), F.lit(1)), last_block)
        return F.array(idx("thresh_peak_valley", arr_mean(F.filter(levels, turns))), idx("thresh_last_block", arr_mean(tail)))
    return once(_values(trials, _true, "level"), of)


def error_indices(trials: Column) -> Column:
    """Mean absolute, angular (folded to 0..180 degrees) and logarithmic error."""
    e = F.transform(_values(trials, _true, "err"), lambda x: F.abs(x))
    ang = F.transform(e, lambda x: F.least(x % 360, 360 - x % 360))
    return F.array(idx("mean_abs_err", arr_mean(e)), idx("mean_ang_err", arr_mean(ang)),
                   idx("mean_log_err", arr_mean(F.transform(e, lambda x: F.log1p(x)))))


def pattern_separation_indices(trials: Column) -> Column:
    """Share of 'similar' answers per item type and lure-minus-foil (Stark et al. 2013)."""
    def p_sim(kind: str) -> Column:
        answered = lambda t: F.coalesce(t["type"] == kind, F.lit(False)) & t["resp"].isNotNull()
        return ratio(_count(trials, lambda t: answered(t) & (t["resp"] == "similar")), _count(trials, answered))
    lure, foil = p_sim("lure"), p_sim("foil")
    return F.array(idx("p_sim_target", p_sim("target")), idx("p_sim_lure", lure), idx("p_sim_foil", foil),
                   idx("bps_score", lure - foil))


def capacity_indices(trials: Column) -> Column:
    """Cowan's k = set size * (hit rate - false-alarm rate) per set size, and their mean."""
    sizes = F.array_sort(F.array_distinct(F.filter(F.transform(trials, lambda t: t["setsize"]),
                                                   lambda s: s.isNotNull())))

    def k_of(s: Column) -> Column:
        kind = lambda t, name: F.coalesce((t["setsize"] == s) & (t["type"] == name), F.lit(False))
        said_change = lambda t: F.coalesce(t["resp"] == "change", F.lit(False))
        hit = ratio(_count(trials, lambda t: kind(t, "change") & said_change(t)),
                    _count(trials, lambda t: kind(t, "change")))
        fa = ratio(_count(trials, lambda t: kind(t, "same") & said_change(t)),
                   _count(trials, lambda t: kind(t, "same")))
        return F.struct(F.concat(F.lit("k"), s.cast("string")).alias("index_name"),
                        (s * (hit - fa)).cast("double").alias("score"))
    def with_mean(per_size: Column) -> Column:
        known = F.filter(F.transform(per_size, lambda r: r["score"]), lambda k: k.isNotNull())
        return F.concat(per_size, F.array(idx("k", arr_mean(known))))
    return once(F.transform(sizes, k_of), with_mean)


def weber_indices(trials: Column, grid_steps: int = 100) -> Column:
    """Weber fraction by maximum likelihood over w = 0.01 .. 1.00 (Halberda et al. 2008), and ``pc``."""
    def of(usable: Column) -> Column:
        ratios = F.transform(usable, lambda t: F.struct(
            (F.abs(t["a"] - t["b"]) / F.sqrt(t["a"] * t["a"] + t["b"] * t["b"])).alias("x"), t["acc"].alias("acc")))

        def loglik(ratios: Column) -> Callable[[Column], Column]:
            def at(k: Column) -> Column:
                def add(s: Column, t: Column) -> Column:
                    return s + once(once(t["x"] * float(grid_steps) / k, normal_upper), lambda q: F.when(t["acc"] == 1, F.log1p(-q)).otherwise(
                        F.ln(F.greatest(q, F.lit(1e-300)))))
                return F.struct(F.aggregate(ratios, F.lit(0.0), add).alias("ll"), (-k).alias("neg_k"))
            return at

        best = once(ratios, lambda r: F.array_max(F.transform(F.sequence(F.lit(1), F.lit(grid_steps)), loglik(r))))
        w_hat = F.when(F.size(usable) > 0, -best["neg_k"] / float(grid_steps))
        return F.array(idx("w", w_hat), idx("pc", ratio(_count(usable, _correct), F.size(usable))))
    return once(F.filter(trials, lambda t: t["a"].isNotNull() & t["b"].isNotNull() & (t["a"] != t["b"])
                         & F.coalesce(t["acc"].isin(0, 1, -1), F.lit(False))), of)


def points_indices(trials: Column) -> Column:
    """``score_total`` (0 when no trial is scored) and ``mean_score``."""
    pts = _values(trials, _true, "score")
    return F.array(idx("score_total", arr_sum(pts)), idx("mean_score", arr_mean(pts)))


#: Scorer name in the game catalog -> index builder.  Condition and switch games also get
#: their contrast indices.
SCORERS: dict[str, Scorer] = {
    "score_accuracy": accuracy_indices,
    "score_speed": speed_indices,
    "score_speed_accuracy": speed_accuracy_indices,
    "score_condition": lambda t: F.concat(condition_indices(t), congruency_indices(t)),
    "score_switch": lambda t: F.concat(condition_indices(t), switch_indices(t)),
    "score_detection": detection_indices,
    "score_span": span_indices,
    "score_stop_signal": stop_signal_indices,
    "score_staircase": staircase_indices,
    "score_error": error_indices,
    "score_pattern_sep": pattern_separation_indices,
    "score_capacity": capacity_indices,
    "score_weber": weber_indices,
    "score_points": points_indices,
}

#: Scorer name -> further indices over subsets of the trials.
SUBSET_SCORERS: dict[str, Scorer] = {
    "score_condition": lambda t: _with_costs(condition_speed_accuracy_indices(t), "cong_eff_", "inc", "con"),
    "score_switch": lambda t: _with_costs(condition_speed_accuracy_indices(t), "switch_cost_", "switch", "repeat"),
    "score_stop_signal": stop_accuracy_indices,
}

def python_scorer(function: Callable[[pd.DataFrame], dict[str, float | None]]) -> Scorer:
    """A scorer for indices that array functions cannot state: ``function`` maps a play's trials to named scores.

    Each play is scored in the Arrow batch that it is in, so trials are not shuffled.  Plays of games with another scorer
    reach Python as nulls.
    """
    @F.pandas_udf("array<struct<index_name string, score double>>")
    def score(plays: pd.Series) -> pd.Series:
        return plays.map(lambda trials: None if trials is None else [
            {"index_name": name, "score": value} for name, value in function(pd.DataFrame(list(trials))).items()])

    score_play = lambda trials: score(trials)
    score_play.in_python = True
    return score_play


SCORE_KEYS = ["session_id", "user_id", "game_id"]


def dispatch(scorer_col: Column, trials: Column, scorers: dict[str, Scorer] | None = None) -> Column:
    """The index array of each play, chosen by its scorer name; null when the game has no scorer."""
    scorers = scorers or SCORERS
    expr = None
    for name, fn in scorers.items():
        # Spark runs Python on every row, whatever branch it stands in.
        own = F.when(scorer_col == name, trials) if getattr(fn, "in_python", False) else trials
        expr = (F.when(scorer_col == name, fn(own)) if expr is None
                else expr.when(scorer_col == name, fn(own)))
    return expr


def score_plays(plays: DataFrame, scorers: dict[str, Scorer] | None = None,
                keys: list[str] | None = None) -> DataFrame:
    """Long scores of plays that carry ``trials`` and ``prep_fun_name``; one row per play and index.

    Plays may still contain exact repeated rows; the result is deduplicated on
    ``(session_id, index_name)`` after scoring, when rows are narrow.
    """
    keys = keys or SCORE_KEYS
    indices = dispatch(F.col("prep_fun_name"), F.col("trials"), scorers)
    return (plays.select(*keys, F.inline(indices))
            .dropDuplicates(["session_id", "index_name"]))


def score_family(raw: DataFrame, games: DataFrame, families: list[str], scorer: Scorer) -> DataFrame:
    """Score all parseable plays of games whose scorer is in ``families`` with one index builder."""
    from cognilake.operators.plays import nonempty_plays
    fam = F.broadcast(games.where(F.col("prep_fun_name").isin(families)).select("game_id"))
    plays = nonempty_plays(raw.join(fam, "game_id", "left_semi"), keep=SCORE_KEYS)
    return (plays.select(*SCORE_KEYS, F.inline(scorer(F.col("trials"))))
            .dropDuplicates(["session_id", "index_name"]))
