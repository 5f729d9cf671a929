import datetime as dt

import pandas as pd

from cognilake.operators.clean import curate_scores, upsert_curated
from cognilake.sources.tables import SCHEMAS


def _frame(df):
    return df.toPandas().sort_values(["session_id", "index_name"]).reset_index(drop=True)


def test_upsert_is_idempotent_and_order_free(spark):
    t = dt.datetime(2022, 5, 1)
    # Made-up deliveries: one repeated row, one NaN score, one game missing from the catalog.
    rows = [(1, 10, 5, "g", t, "pc", 0.5), (1, 10, 5, "g", t, "pc", 0.5), (1, 10, 5, "g", t, "mrt", float("nan")),
            (2, 11, 6, "h", t, "pc", 0.7), (3, 12, 99, "x", t, "pc", None)]
    scores = spark.createDataFrame(rows, SCHEMAS["index_scores"])
    games = spark.createDataFrame([(5, "g", "GA"), (6, "h", "HB")], "game_id long, game_name string, game_name_abbr string")
    empty = spark.createDataFrame([], curate_scores(scores, games).schema)
    once = upsert_curated(empty, scores, games)
    twice = upsert_curated(once, scores, games)
    part1 = scores.where("session_id <= 11")
    part2 = scores.where("session_id > 10")
    split = upsert_curated(upsert_curated(empty, part2, games), part1, games)
    expect = _frame(once)
    assert len(expect) == 4
    assert expect["score"].isna().sum() == 2
    assert expect.loc[expect.session_id == 12, "game_name_abbr"].isna().all()
    pd.testing.assert_frame_equal(_frame(twice), expect)
    pd.testing.assert_frame_equal(_frame(split), expect)
