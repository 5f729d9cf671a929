import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cognilake.llm import neighbours

TABLE = "vec_id long, embedding array<float>, score int, RANK string"


def plain_nearest(rows, asks, k):
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    size = max({len(v) for _, v in good}, key=[len(v) for _, v in good].count)
    good = [(i, v / np.linalg.norm(v)) for i, v in good if len(v) == size]
    return {i: sorted((-round(float(v @ w), 12), j) for j, w in good if j != i)[:k] for i, v in good if asks(i)}


def found_by_query(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((-round(r.score, 12), r.vec_id))
    return out


@pytest.mark.parametrize("block", [16, 4096])
def test_visiting_all_cells_equals_brute_force(spark, block):
    draw = np.random.default_rng(3)
    rows = [(i, draw.integers(-3, 4, 6).astype(float).tolist()) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(200, 280)]  # a large group of copies
    rows += [(300, None), (301, [0.0] * 6), (302, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (303, [float("nan")] * 6), (304, [1.0]), (305, [])]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], TABLE)
    found = neighbours.nearest(table, F.col("vec_id") % 7 == 0, visited=1.0, centroids=4, block=block)
    assert found_by_query(found) == plain_nearest(rows, lambda i: i % 7 == 0, 5)


def test_recall_on_real_vectors(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet"))
    found = found_by_query(neighbours.nearest(table, F.col("vec_id") % 50 == 0))
    true = plain_nearest([(r.vec_id, r.embedding) for r in table.collect()], lambda i: i % 50 == 0, 5)
    assert found.keys() == true.keys()
    hits = sum(len({j for _, j in found[i]} & {j for _, j in true[i]}) for i in true)
    assert hits >= 0.9 * sum(map(len, true.values()))


def test_many_copies_do_not_end_the_search_early(spark):
    # A third of the rows are copies, in two lengths, of a vector that every query lies close to.
    draw = np.random.default_rng(4)
    others = draw.normal(size=(1200, 8))
    rows = [*others.tolist(), *([x * (1 + i % 2) for x in others[0].tolist()] for i in range(600))]
    rows += (others[0] + draw.normal(size=(20, 8)) / 4).tolist()
    table = spark.createDataFrame([(i, v, 1, "") for i, v in enumerate(rows)], TABLE)
    # With more neighbours asked for than there are copies, the result shows how many other vectors were ranked.
    found = found_by_query(neighbours.nearest(table, F.col("vec_id") >= 1800, neighbours=len(rows)))
    seen = [sum(j < 1200 or j >= 1800 for _, j in found[i]) for i in range(1800, 1820)]
    assert min(seen) >= neighbours.VISITED * 1219 - 1, seen


def test_small_tables_return_all_candidates(spark):
    draw = np.random.default_rng(6)
    for n in (2, 5, 6, 7, 10):
        rows = [(i, draw.normal(size=4).tolist()) for i in range(n)]
        table = spark.createDataFrame([(i, v, 1, "") for i, v in [*rows, *rows[:2]]], TABLE)  # two rows stand there twice
        found = found_by_query(neighbours.nearest(table, F.lit(True)))
        assert {i: len(f) for i, f in found.items()} == {i: min(n - 1, 5) for i in range(n)}


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [0.0, 1.0], 1, ""), (2, None, 1, "")], TABLE)
    assert found_by_query(neighbours.nearest(table, F.col("vec_id") == 0)) == {0: [(-0.0, 1)]}
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(table.where("vec_id = 2"), F.lit(True)).count() == 0
