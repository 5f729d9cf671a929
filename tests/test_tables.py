from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from cognilake.operators import tables
from cognilake.sources.measures import measure_file_name, read_measure_dir


def test_long_and_wide(spark):
    wide = spark.createDataFrame([(1, 0.5, None, 3.0), (2, None, 1.0, 2.0)], "id int, `a.b` double, `x``y` double, Id2 double")
    rows = {tuple(r) for r in tables.to_long(wide, ["id"]).collect()}
    assert rows == {(1, "a.b", 0.5), (1, "x`y", None), (1, "Id2", 3.0), (2, "a.b", None), (2, "x`y", 1.0), (2, "Id2", 2.0)}
    assert tables.to_long(wide, ["id"], keep_nulls=False).count() == 4


def test_best_by_keeps_ties_and_ignores_missing_values(spark):
    df = spark.createDataFrame([("bic", 1, 3.0), ("bic", 2, 1.0), ("bic", 3, 1.0), ("map", 1, float("nan")), ("map", 2, 5.0),
                                ("map", 3, None), (None, 1, 2.0)], "criterion string, k int, value double")
    assert {tuple(r) for r in tables.best_by(df, "criterion", "value").collect()} == {
        ("bic", 2, 1.0), ("bic", 3, 1.0), ("map", 2, 5.0), (None, 1, 2.0)}


def test_sort_by_given_levels(spark):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(["mid", None, "zz", "low", "aa", "high", "low"])], "v string, i int")
    rows = tables.sort_rows(df, "v", "i", levels={"v": ["low", "mid", "high"]}).collect()
    assert [(r.v, r.i) for r in rows] == [("low", 3), ("low", 6), ("mid", 0), ("high", 5), ("aa", 4), ("zz", 2), (None, 1)]


def test_nesting_and_exploding_gives_the_same_rows(spark):
    df = spark.createDataFrame([(i % 3, -i, f"r{i}", None) for i in range(20)] * 2, "g int, at int, name string, x double")
    nested = tables.nest(df, ["g"], ["at"])
    assert all([r.at for r in g.rows] == sorted(r.at for r in g.rows) for g in nested.collect())
    assert sorted(map(tuple, nested.selectExpr("g", "inline(rows)").select(*df.columns).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    with pytest.raises(ValueError, match="14 rows"):
        tables.nest(df, ["g"], ["at"], limit=13)


def test_function_per_group_reads_a_large_group_as_a_stream(spark):
    def spread(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, parts = 0, 0.0, 0
        for batch in batches:
            n, total, parts = n + len(batch), total + np.asarray(batch.column("x")).sum(), parts + 1
        yield pa.RecordBatch.from_pydict({"v": [key[0]], "n": [n], "mean": [total / n], "parts": [parts]})

    df = spark.range(200_000).selectExpr("if(id % 100 = 0, 'rare', 'common') AS v", "double(id) AS x")
    rows = {r.v: r for r in tables.apply_by_group(df, ["v"], spread, "v string, n long, mean double, parts long").collect()}
    assert (rows["rare"].n, rows["common"].n) == (2000, 198_000)
    assert rows["rare"].mean == pytest.approx(99_950) and rows["common"].parts > 1


def test_measures_are_named_after_plain_files_too(spark, tmp_path):
    for name in ("n back+.csv", measure_file_name("Go/No", "csv"), "notes.txt"):
        (tmp_path / name).write_text("1,0.5\n2,\n", encoding="utf-8")
    rows = read_measure_dir(spark, str(tmp_path), "voxel_num long, value double", ending="csv").collect()
    assert sorted((r.measure, r.voxel_num, r.value) for r in rows if r.value) == [("Go/No", 1, 0.5), ("n back+", 1, 0.5)]
    assert len(rows) == 4
