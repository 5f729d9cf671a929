import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cognilake.llm import hard_negatives

TABLE = "vec_id long, embedding array<float>, label int, id string, SCORE int"


def plain_negatives(rows, asks):
    good = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows
            if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and len(v) == 6}
    out = set()
    for a, (label, v) in good.items():
        if asks(a):
            scores = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in good.items() if i != a)
            for p, positive in [s for s in scores if good[s[1]][0] == label][:5]:
                inside = [(-s, i) for s, i in scores if good[i][0] != label and 50 * -p <= 100 * -s <= 95 * -p]
                out |= {(a, positive, k + 1, i, -p, s) for k, (s, i) in enumerate(inside[:3])}
    return out


def made_rows(seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, 6))
    rows = [(i, (centres[draw.integers(6)] + draw.normal(size=6) / 4).tolist(), int(draw.integers(4))) for i in range(500)]
    rows += [(i, rows[3][1], i % 2) for i in range(500, 700)]  # a large group of copies
    return rows + [(700, None, 1), (701, [1.0] * 6, None), (702, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (703, [float("nan")] * 6, 1),
                   (704, [float("inf")] * 6, 1), (705, [1.0], 1), (706, [], 1), (707, [0.0] * 6, 1), (708, [0.5] * 6, 9)]


@pytest.mark.parametrize("shard, step", [(65_536, 16), (100, 64), (65_536, 8192)])
def test_equals_brute_force(spark, monkeypatch, shard, step):
    rows = made_rows(shard)
    table = spark.createDataFrame([(*r, "x", 1) for r in [*rows, rows[0], rows[7]]], TABLE).repartition(3)
    monkeypatch.setattr(hard_negatives, "STEP", step)
    found = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 7 == 0, centroids=5, shard=shard).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_negatives(rows, lambda i: i % 7 == 0)


def test_search_ends_early_once_certified():
    # Far from all others, a small group holds everything that the anchor asks for.
    draw = np.random.default_rng(1)
    vectors = np.floor(np.concatenate([draw.normal(size=(20_000, 4)) * 10, 1000 + draw.normal(size=(50, 4)) * 10]))
    books = [hard_negatives.codebook(vectors[-1000:, h], 8) for h in (slice(0, 2), slice(2, 4))]
    shard = hard_negatives.Shard(np.arange(len(vectors)), np.zeros(len(vectors), int), vectors, books)
    read = []
    cells = shard.cells
    shard.cells = lambda v: (read.append(c[2] - c[1]) or c for c in cells(v))
    found = shard.search(20_010, 0, vectors[20_010], True, [(-np.inf, np.inf)], 5)[0]
    scores = vectors @ vectors[20_010]
    scores[20_010] = -np.inf
    assert found == [(int(scores[i]), int(i)) for i in np.lexsort((np.arange(len(scores)), -scores))[:5]]
    assert sum(read) < len(vectors)


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1, "", 1), (1, [1.0, 0.5], 1, "", 1), (2, [0.75, 0.0], 2, "", 1)], TABLE)
    found = hard_negatives.mine(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 49152)]
    assert hard_negatives.mine(table.where("vec_id < 2"), F.lit(True)).count() == 0
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(table.withColumn("embedding", F.array(F.lit(float("nan")))), F.lit(True)).count() == 0
