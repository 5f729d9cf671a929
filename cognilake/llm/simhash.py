"""Near-duplicate documents by SimHash fingerprints that meet at the anchors of a covering code.

A fingerprint is cut into parts so that two fingerprints within the bit threshold differ little in at
least one part.  For each part, the words of a linear covering code are the anchors: every value lies
within one bit of an anchor, its home.  A fingerprint is sent to every anchor within the covering radius
plus the part's share of the threshold, so it meets each close fingerprint at that one's home.  There the
whole fingerprints are compared, and only the links that connect a new group leave the task.

Defined results for odd input: null and wordless texts have fingerprint zero and link like any other;
rows that repeat a doc_id or a text share a component; a row without doc_id gets a fingerprint and the
component of the others that link to it, or null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cognilake.llm.batches import annotate, text_bytes
from cognilake.llm.components import connected_components
from cognilake.llm.words import SPACED, lower, split_words
from cognilake.session import cut_lineage

BITS = 64
#: Check bits of the covering code; its covering radius is 1 for parts of at least 2 ** CHECKS - 1 bits.
CHECKS = 4
#: Pairs compared at once, and rows gathered before whole anchor groups are compared.
PAIRS, ROWS = 1 << 21, 1 << 17


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of the XXH64 hashes (seed 42) of every run of ``shingle`` words, one value per text."""
    data, offsets = text_bytes(texts)
    data = lower(data)
    starts, ends, rows = split_words(data, offsets, SPACED)
    out = np.zeros(len(texts), np.uint64)
    if not len(starts):
        return out
    # Words stand in one buffer with a single space behind each, so a shingle is a slice of it.
    kept = SPACED[data]
    behind = ends[ends < len(data)]
    space = behind[~SPACED[data[behind]]]
    kept[space] = True
    data[space] = 0x20
    place = np.concatenate([[0], np.cumsum(kept)])
    spaced, starts, ends = data[kept].tobytes(), place[starts], place[ends]
    counts = np.bincount(rows, minlength=len(texts))
    rank = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
    width = np.minimum(counts, shingle)[rows]
    first = np.flatnonzero(rank + width <= counts[rows])
    last = first + width[first] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(spaced[a:b], 42) for a, b in zip(starts[first].tolist(), ends[last].tolist())),
                         np.uint64, len(first))
    owner = rows[first]
    head = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    total = np.diff(np.append(head, len(owner)))
    for bit in range(BITS):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), head)
        out[owner[head]] |= (2 * ones > total).astype(np.uint64) << np.uint64(bit)
    return out


def _flips(bits: int, most: int) -> np.ndarray:
    """All masks over ``bits`` bits with at most ``most`` ones."""
    return np.array([sum(1 << b for b in some) for k in range(most + 1) for some in combinations(range(bits), k)], np.int64)


class Cover:
    """Anchors of one part of the fingerprint: the values whose check bits are all zero."""

    def __init__(self, shift: int, bits: int, threshold: int):
        self.shift, self.mask = shift, (1 << bits) - 1
        checks = min(CHECKS, (bits + 1).bit_length() - 1)
        self.column = np.arange(bits, dtype=np.int64) % ((1 << checks) - 1) + 1
        flips = _flips(bits, 1 + threshold)
        syndrome = self.syndrome(flips)
        #: For each syndrome, the flips that lead to the anchors in reach; the first leads home.
        self.ways = [flips[syndrome == s] for s in range(1 << checks)]

    def syndrome(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(values), np.int64)
        for bit, column in enumerate(self.column.tolist()):
            out ^= ((values >> bit) & 1) * column
        return out

    def anchors(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index, anchor and whether it is home, for every anchor in reach of each fingerprint."""
        part = ((prints >> np.uint64(self.shift)) & np.uint64(self.mask)).astype(np.int64)
        syndrome, found = self.syndrome(part), []
        for s, ways in enumerate(self.ways):
            own = np.flatnonzero(syndrome == s)
            found.append((np.repeat(own, len(ways)), (part[own, None] ^ ways).ravel(),
                          np.tile(np.arange(len(ways)) == 0, len(own))))
        return tuple(np.concatenate(x) for x in zip(*found))


def covers(max_bits: int) -> list[Cover]:
    """Cut the fingerprint so that one part of any close pair differs in at most one bit."""
    parts = max_bits // 2 + 1
    edges = np.linspace(0, BITS, parts + 1).astype(int).tolist()
    return [Cover(a, b - a, max_bits // parts) for a, b in zip(edges, edges[1:])]


def unite(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of each linked pair in ``label``, where a group carries its smallest index."""
    while len(i):
        a, b = label[i], label[j]
        live = a != b
        i, j, a, b = i[live], j[live], a[live], b[live]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def compare_anchors(key: np.ndarray, prints: np.ndarray, ids: np.ndarray, home: np.ndarray,
                    max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to the smallest id of its group, over whole anchor groups sorted by ``key``."""
    nodes, node = np.unique(ids, return_inverse=True)
    label = np.arange(len(nodes))
    head = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    size = np.diff(np.append(head, len(key)))
    group = np.repeat(np.arange(len(head)), size)
    hosts = np.flatnonzero(home)
    ends = np.cumsum(size[group[hosts]])
    at = 0
    while at < len(hosts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + PAIRS, side="right")))
        some, at = hosts[at:to], to
        count = size[group[some]]
        left = np.repeat(some, count)
        right = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(head[group[some]], count)
        close = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        unite(label, node[left[close]], node[right[close]])
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def link_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` between the ids of distinct fingerprints ``(fingerprint, id)`` that connect every
    pair within ``max_bits`` differing bits, directly or through other links."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = covers(max_bits)
        for batch in batches:
            values = np.asarray(batch.column("fingerprint")).view(np.uint64)
            ids = np.asarray(batch.column("id"))
            for number, cover in enumerate(parts):
                row, anchor, home = cover.anchors(values)
                for k in range(0, len(row), ROWS):
                    some = row[k:k + ROWS]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor[k:k + ROWS] * len(parts) + number), pa.array(values[some].view(np.int64)),
                         pa.array(ids[some]), pa.array(home[k:k + ROWS])], ["anchor", "fingerprint", "id", "home"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append([np.asarray(c) if c.type != pa.bool_() else c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows += len(batch)
            if rows >= ROWS:
                columns = [np.concatenate(c) for c in zip(*held)]
                whole = int(np.searchsorted(columns[0], columns[0][-1]))
                held, rows = [[c[whole:] for c in columns]], rows - whole
                if whole:
                    yield links([c[:whole] for c in columns])
        if rows:
            yield links([np.concatenate(c) for c in zip(*held)])

    def links(columns: list[np.ndarray]) -> pa.RecordBatch:
        key, values, ids, home = columns
        a, b = compare_anchors(key, values.view(np.uint64), ids, home, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    sent = prints.mapInArrow(spread, "anchor long, fingerprint long, id long, home boolean")
    return sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row: the smallest doc_id that links reach."""
    fields = T.StructType([T.StructField("fingerprint", T.LongType())])
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = annotate(rows, "text", lambda: lambda texts: [fingerprints(texts, shingle).view(np.int64)], fields, "made", keep=["doc_id"])
    rows = cut_lineage(rows.select("doc_id", "made.fingerprint"))
    # Copies share a fingerprint: one row stands for them from here on.
    distinct = cut_lineage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = connected_components(link_fingerprints(distinct.where("id IS NOT NULL"), max_bits))
    named = distinct.join(groups, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id, with its own columns.

    Of rows that repeat a doc_id one stays; rows without a doc_id stay, as nothing can name them.
    """
    groups = near_duplicates(docs.where(F.col(doc_id).isNotNull()), doc_id=doc_id, **options)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    named = docs.join(first, doc_id, "left_semi").dropDuplicates([doc_id])
    return named.unionAll(docs.where(F.col(doc_id).isNull()))
