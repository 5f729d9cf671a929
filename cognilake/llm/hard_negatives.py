"""Mine hard negatives for contrastive training: rows of another label that score almost as high as true partners.

Scores are inner products of vectors in whole numbers, so they are exact.  Rows are dealt over shards; in each, the two halves of the
vectors are quantised with a codebook of their own and a pair of centroids is a cell.  A row in a cell scores at
most the sum of two half scores: that of the half with the centroid, and the length of the half times the centroid's radius.  A heap
visits the cells in falling order of that sum.  An anchor is done with a shard once its windows are certified: each
has as many rows as asked for that no further cell can beat, or lies above all further cells.

The first search has one window per anchor, all scores of its own label, and finds the positives.  The second
has one window per positive, between two percentages of its score, over the rows of other labels.

Defined results for odd input: rows with a null id, label or vector, a component that is null, infinite, NaN or beyond
``LARGEST`` after scaling, or another length than most take no part; of rows that share an id, the one with the smallest label,
then vector, counts; equal scores are ordered by the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cognilake.llm.batches import share
from cognilake.session import cut_lineage

#: Vectors that the codebooks are fitted to, centroids per half, rows per shard, anchors per block, and rows scored between two looks at the windows.
SAMPLE, CENTROIDS, SHARD, BLOCK, STEP = 20_000, 16, 65_536, 2048, 8192
#: Largest component: sums of products of a few thousand of them are exact in double precision.
LARGEST = 1 << 20


def whole_vectors(vectors: pa.Array, dims: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector can take part, and ``floor(scale * x)`` of their components."""
    rows = np.flatnonzero(np.asarray(pc.fill_null(pc.list_value_length(vectors), -1)) == dims)
    values = pc.list_flatten(vectors.take(pa.array(rows))).to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
    values = np.floor(values * scale)
    good = (np.abs(values) <= LARGEST).all(1)
    return rows[good], values[good]


def codebook(points: np.ndarray, centroids: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``points`` by k-means from a fixed random start."""
    different = np.unique(points, axis=0)
    centres = different[np.random.default_rng(0).permutation(len(different))[:centroids]]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        held = np.bincount(nearest, minlength=len(centres))[:, None]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(held > 0, sums / np.maximum(held, 1), centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


class Shard:
    """Rows sorted by cell, with the radius of each half's centroids."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        self.half = vectors.shape[1] // 2
        codes, self.books, self.radii = [], books, []
        for part, book in zip(self.halves(vectors), books):
            nearest = _nearest(part, book)
            radius = np.full(len(book), -np.inf)  # a centroid without rows is never visited
            np.maximum.at(radius, nearest, np.linalg.norm(part - book[nearest], axis=1))
            codes.append(nearest)
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[..., :self.half], vectors[..., self.half:]

    def cells(self, vector: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Highest possible score, first row and end of the cells that have rows, in falling order of that score."""
        most = [book @ part + np.linalg.norm(part) * radius if len(part) else np.zeros(len(book))
                for part, book, radius in zip(self.halves(vector), self.books, self.radii)]
        ranks = [np.argsort(-m, kind="stable")[:np.count_nonzero(m > -np.inf)] for m in most]
        left, right = (m[r].tolist() for m, r in zip(most, ranks))
        cell = (ranks[0][:, None] * len(most[1]) + ranks[1]).tolist()
        starts, heap = self.starts, [(-left[0] - right[0], 0, 0)]
        while heap:
            least, i, j = heapq.heappop(heap)
            first, end = starts[cell[i][j]], starts[cell[i][j] + 1]
            if first < end:
                yield -least, first, end
            # Each pair is pushed once: down the first column, and to the right in every row.
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1] - right[0], i + 1, 0))
            if j + 1 < len(right):
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))

    def search(self, own: int, label: int, vector: np.ndarray, same: bool, windows: list[tuple[float, float]],
               wanted: int) -> list[list[tuple[int, int]]]:
        """``(score, id)`` of the best rows in each window of scores, among rows of the same label or of others."""
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(windows)
        spans, rows = [], 0
        ahead = self.cells(vector)
        following = next(ahead, None)
        while following:
            spans.append(slice(following[1], following[2]))
            rows += following[2] - following[1]
            following = next(ahead, None)
            if following and rows < STEP:
                continue
            scores = np.concatenate([self.vectors[s] @ vector for s in spans])
            ids, labels = (np.concatenate([x[s] for s in spans]) for x in (self.ids, self.labels))
            fits = ((labels == label) == same) & (ids != own) & (scores >= min(w[0] for w in windows))
            scores, ids = scores[fits], ids[fits]
            # Bounds are rounded while scores are whole numbers.
            bound, certain = following[0] + 0.5 if following else -np.inf, True
            for k, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                score, row = np.append(best[k][0], scores[inside]), np.append(best[k][1], ids[inside])
                first = np.lexsort((row, -score))[:wanted]
                best[k] = score[first], row[first]
                certain &= bound < low or len(first) == wanted and bound < score[first[-1]]
            if certain:
                break
            spans, rows = [], 0
        return [list(zip(s.astype(np.int64).tolist(), i.tolist())) for s, i in best]


def mine(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: float = 256,
         vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", centroids: int = CENTROIDS, shard: int = SHARD) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are its ``positives`` best other rows of the same label.  Each gets the ``negatives`` best rows
    of other labels that score between ``low`` and ``high`` percent of the positive's score.  Labels are whole numbers.
    """
    spark = table.sparkSession
    rows = table.select(F.col(vec_id).cast("long").alias("id"), F.struct(
        F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks")).alias("row"))
    rows = rows.where("id IS NOT NULL AND row.label IS NOT NULL AND size(row.vector) > 0")
    sizes = rows.groupBy(F.size("row.vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    dims = sizes.n

    def to_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, values = whole_vectors(batch.column("vector"), dims, scale)
            kept = batch.take(pa.array(good))
            vectors = pa.ListArray.from_arrays(pa.array(np.arange(len(good) + 1) * dims, pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([kept.column("id"), kept.column("label"), kept.column("asks"), vectors], ["id", "label", "asks", "vector"])

    usable = rows.select("id", "row.*").mapInArrow(to_whole, "id long, label long, asks boolean, vector array<double>")
    usable = cut_lineage(usable.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*"))
    count, anchors = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = count // shard + 1, anchors // BLOCK + 1
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    points = np.array(sample.flatten()).reshape(-1, dims)
    books = share(spark, [codebook(part, centroids) for part in (points[:, :dims // 2], points[:, dims // 2:])] if len(points) else [])
    dealt = usable.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(asking: DataFrame, same: bool, wanted: int) -> DataFrame:
        """Best rows of each of an anchor's ``windows`` (low, high) in each shard."""
        def meet(queries: pa.Table, own: pa.Table) -> pa.Table:
            found = []
            if len(queries) and len(own):
                matrix = lambda t: np.array(t["vector"].combine_chunks().flatten()).reshape(len(t), -1)
                entries = Shard(own["id"].to_numpy(), own["label"].to_numpy(), matrix(own), books())
                for anchor, label, vector, windows in zip(queries["id"].to_pylist(), queries["label"].to_pylist(), matrix(queries), queries["windows"].to_pylist()):
                    best = entries.search(anchor, label, vector, same, [(w["low"], w["high"]) for w in windows], wanted)
                    found += [(anchor, k, row, score) for k, window in enumerate(best) for score, row in window]
            columns = zip(*found) if found else [[]] * 4
            return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("id", "window", "row", "score"), columns)})

        asked = asking.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.pmod(F.hash("id"), F.lit(blocks)).alias("block"))
        met = asked.groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block")).applyInArrow(meet, "id long, window long, row long, score long")
        order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "row")
        return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)

    every = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    asking = usable.where("asks").select("id", "label", "vector")
    found = cut_lineage(search(asking.withColumn("windows", every), True, positives))
    # In whole numbers: low * positive <= 100 * negative <= high * positive.
    window = F.struct((low * F.col("score") / 100).alias("low"), (high * F.col("score") / 100).alias("high"), F.col("row").alias("positive"), "score")
    windows = found.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", window.alias("window"))))["window"].alias("windows"))
    asking = cut_lineage(asking.join(windows, "id"))
    close = search(asking, False, negatives).join(asking.select("id", F.posexplode("windows").alias("window", "own")), ["id", "window"])
    return close.select(F.col("id").alias("anchor_id"), F.col("own.positive").alias("positive_id"), "rank", F.col("row").alias("negative_id"),
                        F.col("own.score").alias("positive_score"), F.col("score").alias("negative_score"))
