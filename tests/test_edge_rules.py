"""Rules that only show on rare rows: missing parts, rounding, wide patterns and large tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cognilake.functions.payload import parse_payload
from cognilake.functions.stats import arr_sd, safe_corr
from cognilake.operators import clean, gfactor, scoring, structure
from cognilake.operators.ranking import positions

TRIALS = "trials array<struct<trial_no: int, rt: double, acc: int, type: string, ssd: double>>"


def test_positions_keep_every_row_with_extra_columns(spark):
    rows = spark.range(1_500_000).select((F.col("id") % 3).alias("g"), (F.col("id") % 10 * 1.0).alias("x"), F.col("id").alias("extra"))
    found = positions(rows, ["g"], "x")
    total, keys, extras, top = found.agg(F.count("*"), F.count_distinct("g", "i"), F.sum("extra"), F.max("i")).first()
    assert (total, keys, extras, top) == (1_500_000, 1_500_000, 1_499_999 * 750_000, 500_000)


def stop_signal(spark, trials):
    frame = spark.createDataFrame([(trials,)], TRIALS)
    return {r.index_name: r.score for r in frame.select(F.inline(scoring.stop_signal_indices(F.col("trials")))).collect()}


def test_stop_signal_without_stops_and_at_whole_positions(spark):
    go = [(i, float(i), 1, "go", None) for i in range(1, 101)]
    assert stop_signal(spark, go)["rt_nth"] is None
    stops = [(i, None, int(i > 11), "stop", 100.0) for i in range(1, 21)]
    assert stop_signal(spark, go + stops)["rt_nth"] == 55.0


@pytest.mark.parametrize("text, size", [('[{"a": 1}]', 1), ('\n [{"a": null}]\n', 1), ('[{"a": 1}] x', None), ("[{'a': 1}]", None),
                                        ('[{"a": NaN}]', None), ('[{"a": 1}], [{"a": 1}]', None), ('[{"a": 1}]]', None), ('[{"a": 1}]],[[{"end":""}]', None), ("[]", 0), ("[1]", None), ('{"a": 1}', None)])
def test_only_valid_payloads_parse(spark, text, size):
    parsed = spark.createDataFrame([(text,)], "game_data string").select(parse_payload()).first()[0]
    assert (None if parsed is None else len(parsed)) == size


def test_a_calibrated_game_without_trials_has_no_share(spark):
    rows = spark.createDataFrame([("g", 0, 0.5, "pc"), ("h", 80, 0.5, "pc")], "game_name string, num_trials int, chance double, target_index string")
    assert [(r.cutoff, r.cutoff_share) for r in clean.calibrated(rows).orderBy("game_name").collect()] == [(0, None), (47, 47 / 80)]
    pairs = spark.createDataFrame([(1, "g", "G", "pc", 0.5, 0.5)], "user_id long, game_name string, game_name_abbr string, index_name string, test double, retest double")
    flags = clean.motivation_flags(pairs, rows)
    assert flags.first().is_motivated is None and clean.motivation_summary(flags).count() == 1


def test_course_names_match_exactly(spark):
    names = [f"测评课程{c}" for c in "ABCDE"]
    rows = [(u, n + end, 100.0) for u, end in ((1, ""), (2, "\n"), (3, " ")) for n in names]
    done = clean.completers(spark.createDataFrame(rows, "user_id long, project_name string, project_progress double"))
    assert [r.user_id for r in done.collect()] == [1]


def test_one_pass_deviation_and_constant_correlation(spark):
    values = [1e9 + x for x in (1.0, 2.0, 4.0, 8.0)]
    frame = spark.createDataFrame([(values,), ([3.0],), ([],)], "a array<double>")
    found = [r[0] for r in frame.select(arr_sd(F.col("a"))).collect()]
    assert math.isclose(found[0], np.std(values, ddof=1), rel_tol=1e-7) and found[1:] == [None, None]
    pairs = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert pairs.agg(safe_corr("x", "y")).first()[0] is None
    assert math.isclose(pairs.agg(safe_corr("y", "y")).first()[0], 1.0)


def test_undefined_correlations_stay_undefined(spark):
    corr = spark.createDataFrame([("all", "a", "b", 9, None), ("all", "a", "c", 9, 0.5), ("all", "b", "c", 9, 0.1)],
                                 "cohort string, var_x string, var_y string, n long, r double")
    assert {(r.var_x, r.var_y): r.d for r in structure.dissimilarity(corr).collect()}["a", "b"] is None
    row = structure.bartlett_test(corr).first()
    assert (row.chisq, row.df, row.p_value) == (None, None, None)


def test_sampling_adequacy(spark):
    per, overall = structure.kmo_values(np.array([[1, .56, .48], [.56, 1, .42], [.48, .42, 1]]))
    assert math.isclose(overall, 0.671804, abs_tol=1e-6) and len(per) == 3
    assert structure.kmo_values(np.ones((3, 3))) is None
    wide = np.eye(400) * 0.1 + 0.9 * np.ones((400, 400))  # its determinant is too small for a double
    assert structure.kmo_values(wide) is not None


def test_sets_of_more_than_64_variables(spark):
    draw = np.random.default_rng(0)
    g, names = draw.normal(size=150), [f"v{i:03d}" for i in range(70)]
    cells = [(u, v, float(0.7 * g[u] + 0.7 * draw.normal())) for u in range(150) for v in names if draw.random() > 0.002]
    sets = spark.createDataFrame([(1, 70, 1, 1, v) for v in names], "idx_size int, num_vars int, idx_rsmp int, id_pairs int, variable string")
    fits = gfactor.fit_sets(spark.createDataFrame(cells, "user_id long, game_index string, z double"), sets).collect()
    assert len(fits) == 70 and all(0.4 < abs(r.loading) < 1.0 for r in fits)
