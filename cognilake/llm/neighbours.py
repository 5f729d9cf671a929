"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are cut in two halves, each quantised with its own codebook; a pair of centroids is a cell.  Each
query walks the cells in the order of the summed distance of its halves to the two centroids, with a heap,
until the cells hold the share asked for both of all entries and of all different vectors, so a large group of
copies does not end the walk early.  The entries of those cells are then ranked by exact cosine on the original
vectors.

Entries and queries meet in blocks of bounded size: small cells share a block, a large one is split over
several, and many queries are dealt over several groups.  Each block returns its best entries per query.

Defined results for odd input: vectors that are null or zero, hold a null, an infinity or NaN, or have
another length than most take no part; of rows that share an id, one counts; equal scores are ordered by the smaller id; with fewer candidates
than asked for, all that were found return.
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

#: Vectors that the codebooks are fitted to, centroids per half, and rows per block of entries or queries.
SAMPLE, CENTROIDS, BLOCK = 20_000, 32, 4096
#: Share of the entries, and of the different vectors, whose cells a query visits; higher finds more true neighbours and costs more.
VISITED = 0.6
#: Scores computed at once.
SCORES = 1 << 21


def usable(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a finite vector of ``dims`` numbers that is not zero, and the vectors."""
    rows = np.flatnonzero(np.asarray(pc.fill_null(pc.list_value_length(vectors), -1)) == dims)
    values = pc.list_flatten(vectors.take(pa.array(rows))).to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
    good = np.isfinite(values).all(1) & (values != 0).any(1)
    return rows[good], values[good]


def directions(vectors: np.ndarray) -> np.ndarray:
    """A number per vector that is the same for vectors that point the same way."""
    unit = np.rint(vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * 1e6).astype(np.int64)
    return (unit * np.random.default_rng(1).integers(-1 << 63, (1 << 63) - 1, unit.shape[1])).sum(1)


def cosines(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Cosine of each query with each entry, summed in the same order for every pair, so copies score alike."""
    total = np.zeros((len(queries), len(entries)))
    sizes = [np.zeros(len(queries)), np.zeros(len(entries))]
    for q, e in zip(queries.T, entries.T):
        total += q[:, None] * e
        sizes[0] += q * q
        sizes[1] += e * e
    return total / (np.sqrt(sizes[0])[:, None] * np.sqrt(sizes[1]))


class MultiIndex:
    """Codebooks for the two halves of unit vectors."""

    def __init__(self, sample: np.ndarray, centroids: int, rounds: int = 12):
        draw, self.half = np.random.default_rng(0), sample.shape[1] // 2
        self.books = []
        for part in self.halves(sample):
            different = np.unique(part, axis=0)
            book = different[draw.choice(len(different), min(centroids, len(different)), replace=False)]
            for _ in range(rounds):
                nearest = self.distances(part, book).argmin(1)
                counts = np.bincount(nearest, minlength=len(book))
                sums = np.zeros_like(book)
                np.add.at(sums, nearest, part)
                book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
            self.books.append(book)

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return unit[:, :self.half], unit[:, self.half:]

    @staticmethod
    def distances(part: np.ndarray, book: np.ndarray) -> np.ndarray:
        return (part**2).sum(1)[:, None] - 2 * part @ book.T + (book**2).sum(1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Cell of each vector: its nearest centroid pair."""
        left, right = (self.distances(p, b).argmin(1) for p, b in zip(self.halves(vectors), self.books))
        return left * len(self.books[1]) + right

    def walk(self, vector: np.ndarray, counts: np.ndarray, share: float, least: int) -> list[int]:
        """Cells in order of summed distance until they hold ``share`` of each row of ``counts`` (kind, cell) and ``least`` entries."""
        left, right = (self.distances(p, b)[0] for p, b in zip(self.halves(vector[None]), self.books))
        rows, columns = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
        heap, visited = [(left[rows[0]] + right[columns[0]], 0, 0)], []
        held, wanted = np.zeros(len(counts), np.int64), share * counts.sum(1)
        while heap and ((held < wanted).any() or held[0] < least):
            _, i, j = heapq.heappop(heap)
            cell = int(rows[i]) * len(right) + int(columns[j])
            if counts[0, cell]:
                visited.append(cell)
                held += counts[:, cell]
            # Each pair is pushed once: down the first column, and to the right in every row.
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (left[rows[i + 1]] + right[columns[0]], i + 1, 0))
            if j + 1 < len(columns):
                heapq.heappush(heap, (left[rows[i]] + right[columns[j + 1]], i, j + 1))
        return visited


class Layout:
    """Blocks of entries: runs of small cells, or parts of a cell larger than a block."""

    def __init__(self, counts: np.ndarray, block: int):
        self.first, self.parts, used, held = np.zeros(len(counts), np.int64), np.ones(len(counts), np.int64), 0, 0
        for cell, count in enumerate(counts.tolist()):
            if held and held + count > block:
                used, held = used + 1, 0
            self.first[cell], self.parts[cell] = used, max(1, -(-count // block))
            if self.parts[cell] > 1:
                used, held = used + self.parts[cell], 0
            else:
                held += count

    def blocks(self, cells: list[int]) -> dict[int, list[int]]:
        """Blocks that hold the cells, each with those cells."""
        found: dict[int, list[int]] = {}
        for cell in cells:
            for part in range(self.parts[cell]):
                found.setdefault(int(self.first[cell]) + part, []).append(cell)
        return found


def best_of_block(queries: pa.Table, entries: pa.Table, neighbours: int) -> pa.Table:
    """The nearest entries of one block for each query, among the cells that the query visits."""
    order = np.argsort(entries["id"].to_numpy(), kind="stable")
    matrix = lambda table: np.array(table["vector"].combine_chunks().flatten()).reshape(len(table), -1)
    ids, cells, vectors = entries["id"].to_numpy()[order], entries["cell"].to_numpy()[order], matrix(entries)[order]
    own, asked, found = queries["id"].to_numpy(), matrix(queries), []
    lists = queries["cells"].combine_chunks()
    owner = np.repeat(np.arange(len(queries)), np.asarray(pc.list_value_length(lists)))
    names, place = np.unique(cells, return_inverse=True)
    seen = np.zeros((len(queries), len(names) + 1), bool)
    visited = np.asarray(pc.list_flatten(lists))
    at = np.searchsorted(names, visited)
    seen[owner, np.where(np.append(names, -1)[at] == visited, at, len(names))] = True
    step = max(1, SCORES // len(ids))
    for k in range(0, len(own), step):
        score = cosines(asked[k:k + step], vectors)
        score[~seen[k:k + step][:, place] | (own[k:k + step, None] == ids)] = -np.inf
        every = np.arange(len(score))
        for _ in range(min(neighbours, len(ids))):
            top = score.argmax(1)  # the first of equals has the smallest id
            value = score[every, top]
            real = value > -np.inf
            found.append((own[k:k + step][real], ids[top][real], value[real]))
            score[every, top] = -np.inf
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def nearest(table: DataFrame, is_query: Column, neighbours: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
            visited: float = VISITED, centroids: int = CENTROIDS, block: int = BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest rows found for each row that ``is_query`` selects."""
    rows = table.select(F.col(vec_id).cast("long").alias("id"), F.struct(
        F.coalesce(is_query, F.lit(False)).alias("asks"), F.col(vector).cast("array<double>").alias("vector")).alias("row"))
    rows = rows.where("id IS NOT NULL").groupBy("id").agg(F.max("row").alias("row")).select("id", "row.vector", "row.asks")
    sizes = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    nothing = table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if sizes is None:
        return nothing
    dims = sizes.n
    sample = usable(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks(), dims)[1]
    if not len(sample):
        return nothing
    index = MultiIndex(sample, centroids)
    shared = share(table.sparkSession, index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared()
        for batch in batches:
            good, values = usable(batch.column("vector"), dims)
            kept = batch.take(pa.array(good))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(own.cells(values), pa.int32()),
                                              pa.array(directions(values))], ["id", "vector", "asks", "cell", "direction"])

    placed = cut_lineage(rows.mapInArrow(place, "id long, vector array<double>, asks boolean, cell int, direction long"))
    counts, different, asking = np.zeros(centroids**2, np.int64), np.zeros(centroids**2, np.int64), 0
    ways = placed.groupBy("cell", "direction").agg(F.count("*").alias("n"), F.count_if("asks").alias("asks"))
    for r in ways.groupBy("cell").agg(F.sum("n").alias("n"), F.count("*").alias("ways"), F.sum("asks").alias("asks")).collect():
        counts[r.cell], different[r.cell], asking = r.n, r.ways, asking + r.asks
    entries = placed.drop("direction")
    layout, groups = Layout(counts, block), asking // block + 1
    planned = share(table.sparkSession, (index, layout, np.stack([counts, different])))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, own, _ = planned()
        for batch in batches:
            ids, cells = np.asarray(batch.column("id")), np.asarray(batch.column("cell"))
            part = ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            yield batch.append_column("block", pa.array(own.first[cells] + (part % own.parts[cells].astype(np.uint64)).astype(np.int64)))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, blocks, held = planned()
        for batch in batches:
            if len(batch):
                values = np.asarray(batch.column("vector").flatten()).reshape(len(batch), -1)
                to = [(row, b, c) for row, v in enumerate(values)
                      for b, c in blocks.blocks(own.walk(v, held, visited, neighbours + 1)).items()]
                row, at, cells = zip(*to)
                kept = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([kept.column("id"), kept.column("vector"), pa.array(at, pa.int64()),
                                                  pa.array(cells, pa.list_(pa.int32()))], ["id", "vector", "block", "cells"])

    dealt = entries.mapInArrow(deal, "id long, vector array<double>, asks boolean, cell int, block long")
    dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).groupBy("block", "part")
    asked = entries.where("asks").mapInArrow(visit, "id long, vector array<double>, block long, cells array<int>")
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).groupBy("block", "part")

    def meet(queries: pa.Table, own: pa.Table) -> pa.Table:
        if not len(queries) or not len(own):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return best_of_block(queries, own, neighbours)

    found = asked.cogroup(dealt).applyInArrow(meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours) \
        .select("query_id", "rank", "vec_id", "score")
