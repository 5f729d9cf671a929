"""Remove passages that occur more than once anywhere in the corpus, with suffix arrays over shards.

Equal passages must meet in one shard, though no task sees all texts.  Each window of the passage length
picks the piece of 32 bytes with the smallest hash inside it, its anchor; equal windows pick equal anchors.
Neighbouring windows with one anchor form a stretch of text.  Stretches whose anchor occurs once hold no
repeats and go no further.  Where all stretches of an anchor are equal, each of their windows is repeated.
Of the others, each different stretch is sent once to the shard of its anchor, with the number of its copies.  There induced sorting builds the suffix array, and the common prefixes of
neighbours, kept in text order, show which windows occur again.  The answers return to the texts, and the
covered bytes go.

An anchor with more stretches than a shard holds is torn over several shards; its windows then also meet
by hash.

Defined results for odd input: a null text is empty; texts shorter than a window lose nothing; equal rows
count as two texts; a row without id is treated like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cognilake.llm.batches import pieces, stored, stored_by, text_bytes
from cognilake.llm.suffixes import common_prefixes, induced_order
from cognilake.llm.words import RangeHasher

#: Bytes of an anchor, and of the stretches that one suffix array holds.
ANCHOR, SHARD_BYTES = 32, 2 << 20
_HIGH = np.uint64(0xFFFFFFFF00000000)


def stretches(data: np.ndarray, offsets: np.ndarray, hasher: RangeHasher, size: int) -> tuple[np.ndarray, ...]:
    """Row, first window, last window and anchor hash of each run of windows that share an anchor."""
    anchor = min(ANCHOR, size)
    wide = size - anchor + 1
    if len(data) < size:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    at = np.arange(len(data) - anchor + 1)
    hashes = hasher(at, at + anchor)
    least, span = (hashes & _HIGH) | at.astype(np.uint64), 1
    while 2 * span <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - (wide - span)], least[wide - span:])
    # Windows that leave their text count for none.
    row = np.searchsorted(offsets, np.arange(len(least)), side="right") - 1
    inside = np.flatnonzero(np.arange(len(least)) + size <= offsets[row + 1])
    chosen = (least[inside] & ~_HIGH).astype(np.int64)
    head = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(inside) != 1)])[:len(inside)])
    last = np.append(head[1:], len(inside)) - 1
    return row[inside[head]], inside[head], inside[last], hashes[chosen[head]].view(np.int64)


def _stretch_ids(hasher: RangeHasher, first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    return hasher(first, last + size).view(np.int64)


class Shard:
    """Stretches that share one suffix array."""

    def __init__(self, size: int):
        self.size, self.bytes = size, 0
        self.columns: list[list] = [[], [], [], []]

    def add(self, anchor: int, stretch: int, copies: int, text: bytes) -> None:
        for column, value in zip(self.columns, (anchor, stretch, copies, text)):
            column.append(value)
        self.bytes += len(text) + 1

    def solve(self, torn: set[int]) -> pa.RecordBatch:
        """Repeated window ranges of each stretch, and the hash of each window where an anchor is torn."""
        anchors, names, copies, texts = self.columns
        data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)  # no UTF-8 text holds this byte
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        order = induced_order(data, self.size)
        shared = common_prefixes(data, order, self.size)[order] >= self.size
        again = np.zeros(len(data) + 1, bool)
        again[order[shared]] = True
        again[order[np.flatnonzero(shared) - 1]] = True
        begins, ends = starts[:-1], starts[1:] - self.size
        again |= np.repeat(np.append(np.array(copies) > 1, False), np.append(np.diff(starts), 1))
        inside = np.zeros(len(data) + 2, np.int8)
        inside[begins] += 1
        inside[ends] -= 1
        again &= np.cumsum(inside[:-1]) > 0  # windows that leave their stretch count for none
        edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]))).reshape(-1, 2)
        ranges = _lists(begins, edges[:, 0], {"first": edges[:, 0], "last": edges[:, 1] - 1})
        spread = np.flatnonzero(np.isin(anchors, list(torn))) if torn else begins[:0]
        at = np.concatenate([np.arange(begins[k], ends[k]) for k in spread]) if len(spread) else begins[:0]
        hashes = RangeHasher(data)(at, at + self.size).view(np.int64) if len(at) else at
        return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), ranges, _lists(begins, at, {"window": at, "hash": hashes})],
                                          ["stretch", "ranges", "windows"])


def _lists(begins: np.ndarray, at: np.ndarray, values: dict[str, np.ndarray]) -> pa.ListArray:
    """One list per stretch of the values found at ``at``, with places counted from where the stretch begins."""
    owner = np.searchsorted(begins, at, side="right") - 1
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(begins)))])
    fields = [pa.array((v - begins[owner]).astype(np.int32) if k != "hash" else v) for k, v in values.items()]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, list(values)))


def _repeated_whole(sent: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """The answer for stretches of which every window is repeated."""
    at = np.arange(sent.num_rows)
    length = np.asarray(sent.column("length"))
    return pa.RecordBatch.from_arrays(
        [sent.column("stretch"), _lists(at, at, {"first": at, "last": at + length - size}),
         _lists(at, at[:0], {"window": at[:0], "hash": at[:0]})], ["stretch", "ranges", "windows"])


def _repeated_windows(sent: DataFrame, size: int, shard_bytes: int) -> DataFrame:
    """``(stretch, ranges)`` from rows ``(anchor, stretch, copies, length, body)``, one per different stretch.

    A null body stands for a stretch that is the only one of its anchor.
    """
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, torn, last = Shard(size), set(), None
        for batch in batches:
            sole = pc.is_null(batch.column("body"))
            yield _repeated_whole(batch.filter(sole), size)
            batch = batch.filter(pc.invert(sole))
            for anchor, stretch, copies, body in zip(*(batch.column(c).to_pylist() for c in ("anchor", "stretch", "copies", "body"))):
                if shard.bytes >= shard_bytes and (anchor != last or shard.bytes >= 2 * shard_bytes):
                    torn |= {anchor} & {last}
                    yield shard.solve(torn)
                    shard, torn = Shard(size), torn & {anchor}
                shard.add(anchor, stretch, copies, body)
                last = anchor
        if shard.bytes:
            yield shard.solve(torn)

    kind = "stretch long, ranges array<struct<first: int, last: int>>, windows array<struct<window: int, hash: long>>"
    solved = stored(sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(solve, kind))
    every = solved.select("stretch", F.explode("windows").alias("s")).select("stretch", "s.*")
    met = every.join(every.groupBy("hash").count().where("count > 1"), "hash")
    more = met.groupBy("stretch").agg(F.collect_list(F.struct(F.col("window").alias("first"), F.col("window").alias("last"))).alias("more"))
    return solved.join(more, "stretch", "left").select("stretch", F.concat("ranges", F.coalesce("more", F.array())).alias("ranges"))


def remove_repeats(docs: DataFrame, size: int = 200, doc_id: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Each text without the bytes that any repeated string of ``size`` bytes covers.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes), ``kept_sha256`` (digest of what is
    left) and ``kept``, the bytes left, or null where nothing was removed.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .withColumn("key", F.xxhash64("doc_id", "text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, offsets = text_bytes(piece.column("text"))
                row, *_, anchor = stretches(data, offsets, RangeHasher(data), size)
                order = np.lexsort((row, anchor))
                row, anchor = row[order], anchor[order]
                head = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(anchor) != 0)])[:len(row)])
                times = np.diff(np.append(head, len(row)))
                yield pa.RecordBatch.from_arrays([pa.array(anchor[head]), piece.column("key").take(pa.array(row[head])), pa.array(times)],
                                                 ["anchor", "key", "n"])

    long_enough = rows.where(F.octet_length("text") >= size)
    found = long_enough.select("key", "text").mapInArrow(anchors, "anchor long, key long, n long")
    common = found.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    lists = found.join(common, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))
    marked = stored_by(long_enough.join(lists, "key").select("key", "doc_id", "text", "anchors"), "key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, offsets = text_bytes(piece.column("text"))
                hasher = RangeHasher(data)
                row, first, last, anchor = stretches(data, offsets, hasher, size)
                lists = piece.column("anchors")
                owner = np.repeat(np.arange(len(piece)), np.diff(np.asarray(lists.offsets)))
                pairs = np.sort(_pair(owner, np.asarray(lists.flatten())))
                wanted = _pair(row, anchor)
                at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
                some = np.flatnonzero(pairs[at] == wanted) if len(pairs) else at[:0]
                names = _stretch_ids(hasher, first[some], last[some], size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[some]), pa.array(names), piece.column("key").take(pa.array(row[some])),
                     pa.array((first[some] - offsets[row[some]]).astype(np.int32)), pa.array((last[some] - first[some] + size).astype(np.int32))],
                    ["anchor", "stretch", "key", "start", "length"])

    places = stored(marked.select("key", "text", "anchors").mapInArrow(cut, "anchor long, stretch long, key long, start int, length int"))
    different = places.groupBy("anchor", "stretch").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "length")).alias("at"))
    same = Window.partitionBy("anchor")
    different = different.withColumn("alone", F.min("stretch").over(same) == F.max("stretch").over(same))
    wanted = different.groupBy("at.key").agg(
        F.collect_list(F.struct("anchor", "stretch", "copies", "at.start", "at.length", "alone")).alias("wanted"))
    texts = marked.select("key", F.encode("text", "UTF-8").alias("bytes"))
    sent = texts.join(wanted, "key").select("bytes", F.explode("wanted").alias("w")).select(
        "w.anchor", "w.stretch", "w.copies", "w.length",
        F.expr("CASE WHEN NOT w.alone THEN substring(bytes, w.start + 1, w.length) END").alias("body"))
    answers = _repeated_windows(sent, size, shard_bytes).where(F.size("ranges") > 0)
    spans = places.join(answers, "stretch").groupBy("key").agg(F.collect_set(F.struct("start", "ranges")).alias("found"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, offsets = text_bytes(piece.column("text"))
                found = piece.column("found")
                owner = np.repeat(offsets[:-1], np.asarray(found.value_lengths()))
                start, ranges = found.flatten().flatten()
                base = np.repeat(owner + np.asarray(start), np.asarray(ranges.value_lengths()))
                first, last = (np.asarray(x) for x in ranges.flatten().flatten())
                cover = np.bincount(base + first, minlength=len(data) + 1) - np.bincount(base + last + size, minlength=len(data) + 1)
                gone = np.cumsum(cover)[:-1] > 0
                head = gone & ~np.concatenate([[False], gone[:-1]])
                head[offsets[:-1]] = gone[offsets[:-1]]
                removed, runs = (np.add.reduceat(x.astype(np.int64), offsets[:-1]) for x in (gone, head))
                left = data[~gone].tobytes()
                bounds = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)]).tolist()
                kept = [left[a:b] for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(runs),
                     pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    changed = marked.join(spans, "key").select("doc_id", "text", "found").mapInArrow(
        drop, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    digests = rows.select("key", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("kept_sha256"))
    whole = digests.join(spans.select("key"), "key", "left_anti").select(
        "doc_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), "kept_sha256",
        F.lit(None).cast("binary").alias("kept"))
    return changed.unionAll(whole)


def _pair(row: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """One number for a row of the piece and an anchor."""
    return anchor.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + row.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
