"""Age norms and shared studies against plain recomputations."""

import os
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cognilake.operators import meta as E
from cognilake.plans import cleaning, meta, reports


def test_birthdays(spark):
    cases = [(date(2012, 2, 29), date(2023, 2, 28), 10), (date(2012, 2, 29), date(2023, 3, 1), 11), (date(2012, 2, 29), date(2020, 2, 29), 8),
             (date(2012, 5, 4), date(2022, 5, 4), 10), (date(2022, 5, 5), date(2022, 5, 4), None), (None, date(2022, 5, 4), None)]
    found = spark.createDataFrame(cases, "born date, day date, age int").select("age", reports.completed_years(F.col("born"), F.col("day")))
    assert all(wanted == age for wanted, age in found.collect())


def test_percentiles_equal_plain_ones(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    found = reports.age_norms(spark, base).toPandas()
    rows = cleaning.indices_of_interest(spark, base).where("NOT is_outlier_iqr AND score_adj IS NOT NULL").toPandas()
    latest = rows.sort_values(["game_time", "session_id", "score_adj"]).groupby(["user_id", "game_index"]).tail(1)
    assert len(found) == len(latest) and not found.duplicated(["user_id", "game_index"]).any()
    both = found.merge(latest, on=["user_id", "game_index"], suffixes=("", "_plain"))
    assert len(both) == len(found) and (both.score_adj == both.score_adj_plain).all()
    known = found.dropna(subset=["age"])
    assert len(known) and found[found.age.isna()][["n_norm", "percentile"]].isna().all(axis=None)
    groups = known.groupby(["age", "game_index"]).score_adj
    n = groups.transform("size")
    assert (known.n_norm == n).all()
    assert np.allclose(known.percentile, 100 * (groups.rank(method="average") - 0.5) / n)


def test_shared_studies_equal_plain_sets(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    found = meta.shared_studies(spark, base).toPandas()
    studies = meta.label_occurrence(spark, base).toPandas().groupby("meta_name").study_id.agg(set)
    assert len(found) == meta.paradigm_correlation(spark, base).count()
    for r in found.itertuples():
        x, y = (studies.get(p, set()) for p in (r.para_x, r.para_y))
        assert (r.n_x, r.n_y, r.n_shared) == (len(x), len(y), len(x & y))
        assert pd.isna(r.overlap) if not x | y else r.overlap == pytest.approx(len(x & y) / len(x | y))
    full = found.dropna(subset=["overlap", "r_map"])
    line = np.polyfit(full.overlap, full.r_map, 1)
    assert np.allclose(full.excess, full.r_map - np.polyval(line, full.overlap)) and abs(full.excess.sum()) < 1e-9


def test_no_line_without_three_points_or_spread(spark):
    for points in ([(0.1, 0.2), (0.3, 0.4), (None, 0.5)], [(1 / 3, 0.2), (1 / 3, 0.4), (1 / 3, 0.5)]):
        found = E.beyond_line(spark.createDataFrame(points, "x double, y double"), "y", "x", "excess")
        assert [r.excess for r in found.collect()] == [None] * 3
