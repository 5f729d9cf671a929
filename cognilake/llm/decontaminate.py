"""Find benchmark passages in training documents with suffix arrays and remove the affected documents.

Each task builds a suffix array over the words of its own documents (a shard).  Every suffix of the
benchmark items is binary-searched in it, word by word, which gives all places that repeat an item's
window verbatim.  Windows that follow each other on both sides join to the longest verbatim matches.
The benchmark is read in blocks of bounded size, each broadcast to the shards; documents never move.

Defined results for odd input: a null or empty text has no words and is clean; an item without words
matches nothing; an item shorter than the window must occur whole; repeated items count once; an item
without an id marks words but is not listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cognilake.llm.batches import annotate, free_name, share, text_bytes
from cognilake.llm.suffixes import suffix_array
from cognilake.llm.words import ALPHANUMERIC, RangeHasher, lower, split_words

#: Bytes of benchmark text that one broadcast block holds on average.
BLOCK_BYTES = 8 << 20

_MATCH = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("item_word", T.IntegerType()),
                       T.StructField("doc_word", T.IntegerType()), T.StructField("words", T.IntegerType())])
_FIELDS = T.StructType([T.StructField("n_words", T.LongType()),
                        T.StructField("hits", T.ArrayType(T.IntegerType())),
                        T.StructField("items", T.ArrayType(T.StringType())),
                        T.StructField("matches", T.ArrayType(_MATCH))])


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word of the texts, in order."""
    data, offsets = text_bytes(texts)
    data = lower(data)
    starts, ends, rows = split_words(data, offsets, ALPHANUMERIC)
    return (RangeHasher(data)(starts, ends) if len(starts) else np.zeros(0, np.uint64)), rows


class Items:
    """The words of one benchmark block, with the start and length of every window to look for."""

    def __init__(self, ids: list, texts: list, window: int):
        words, rows = hashed_words(pa.array(texts, pa.string()))
        self.ids, self.window = ids, window
        self.vocabulary, codes = np.unique(words, return_inverse=True)
        self.codes = codes.astype(np.int64) + 1
        counts = np.bincount(rows, minlength=len(ids))
        first = np.cumsum(counts) - counts
        place = np.arange(len(rows)) - first[rows]
        needed = np.minimum(counts, window)[rows]
        self.starts = np.flatnonzero(place + needed <= counts[rows])
        self.needed, self.rows, self.places = needed[self.starts], rows[self.starts], place[self.starts]
        self.shortest = int(self.needed.min(initial=window))
        self.common = np.zeros(1 << 16, bool)
        self.common[(self.vocabulary >> np.uint64(48)).astype(np.int64)] = True

    def encode(self, words: np.ndarray) -> np.ndarray:
        """Code of each word; 0 for words that no item has."""
        codes = np.zeros(len(words), np.int64)
        if len(self.vocabulary):
            maybe = np.flatnonzero(self.common[(words >> np.uint64(48)).astype(np.int64)])
            at = np.minimum(np.searchsorted(self.vocabulary, words[maybe]), len(self.vocabulary) - 1)
            codes[maybe] = np.where(self.vocabulary[at] == words[maybe], at + 1, 0)
        return codes

    def search(self, codes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Binary-search every item suffix; return those whose window occurs and their range in ``order``."""
        suffix = np.arange(len(self.starts))
        low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order))
        padded = np.concatenate([codes, np.zeros(self.window + 1, np.int64)])
        found = []
        for depth in range(self.window):
            wanted = self.codes[self.starts[suffix] + depth]
            bounds = []
            for last in (False, True):
                a, b = low.copy(), high.copy()
                while (live := a < b).any():
                    middle = (a + b) // 2
                    value = padded[order[np.minimum(middle, len(order) - 1)] + depth]
                    right = live & ((value <= wanted) if last else (value < wanted))
                    a = np.where(right, middle + 1, a)
                    b = np.where(live & ~right, middle, b)
                bounds.append(a)
            low, high = bounds
            done = (self.needed[suffix] == depth + 1) & (low < high)
            found.append((suffix[done], low[done], high[done]))
            more = (self.needed[suffix] > depth + 1) & (low < high)
            suffix, low, high = suffix[more], low[more], high[more]
        return tuple(np.concatenate(x) for x in zip(*found))


def _runs(codes: np.ndarray, rows: np.ndarray, least: int) -> np.ndarray:
    """Positions inside runs of at least ``least`` neighbouring words of a document that items know."""
    known = codes > 0
    new = known.copy()
    new[1:] &= ~(known[:-1] & (rows[1:] == rows[:-1]))
    positions = np.flatnonzero(known)
    run = np.cumsum(new)[positions] - 1
    return positions[np.bincount(run)[run] >= least] if len(positions) else positions


def search_shard(texts: pa.Array, items: Items) -> list:
    """Words, words hit, items and longest matches of each text of a shard."""
    words, rows = hashed_words(texts)
    n_words = np.bincount(rows, minlength=len(texts))
    hits, names, matches = ([[] for _ in range(len(texts))] for _ in range(3))
    codes = items.encode(words)
    kept = _runs(codes, rows, items.shortest) if len(items.starts) else codes[:0]
    if len(kept):
        # A zero between runs keeps a match from crossing words that were left out.
        gap = np.concatenate([[0], np.cumsum((np.diff(kept) != 1) | (rows[kept[1:]] != rows[kept[:-1]]))])
        slot = np.arange(len(kept)) + gap
        stream, word = np.zeros(slot[-1] + 1, np.int64), np.zeros(slot[-1] + 1, np.int64)
        stream[slot], word[slot] = codes[kept], kept
        order = suffix_array(stream, items.window)
        suffix, low, high = items.search(stream, order)
        if not len(suffix):
            return [n_words, hits, names, matches]
        count = high - low
        item = np.repeat(suffix, count)
        place = word[order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]]
        first = np.cumsum(n_words) - n_words
        # Windows on one diagonal, a word apart, are parts of one longer match.
        by = np.lexsort((place, place - items.places[item], items.rows[item]))
        item, place = item[by], place[by]
        row, source, start = rows[place], items.rows[item], items.places[item]
        joined = (np.diff(place) == 1) & (np.diff(start) == 1) & (np.diff(source) == 0) & (np.diff(row) == 0)
        head = np.flatnonzero(np.concatenate([[True], ~joined]))
        tail = np.append(head[1:], len(place)) - 1
        for r, s, i, p, e in zip(row[head].tolist(), source[head].tolist(), start[head].tolist(),
                                 place[head].tolist(), (place[tail] + items.needed[item[tail]]).tolist()):
            matches[r].append({"item_id": items.ids[s], "item_word": i, "doc_word": p - int(first[r]), "words": e - p})
        for r in np.unique(row).tolist():
            cover = np.zeros(n_words[r] + 1, np.int64)
            for match in matches[r]:
                cover[match["doc_word"]] += 1
                cover[match["doc_word"] + match["words"]] -= 1
            hits[r] = np.flatnonzero(np.cumsum(cover) > 0).tolist()
            names[r] = sorted({m["item_id"] for m in matches[r]} - {None})
    return [n_words, hits, names, matches]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", name: str = "leak", keep: list[str] | None = None,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add the struct ``name``: ``n_words``, ``hits`` (positions of words inside benchmark windows), ``items``
    and ``matches`` (the longest verbatim matches, with their place in item and document)."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.coalesce(F.col(item_text), F.lit("")).alias("t"))
    total = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = total // block_bytes + 1
    kept = docs.columns if keep is None else keep
    out, parts = docs.select(*dict.fromkeys([*kept, text])), []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("t"), F.lit(blocks)) == block).distinct().collect()
        shared = share(docs.sparkSession, Items([r.id for r in rows], [r.t for r in rows], window))
        parts.append(free_name(out, f"part{block}"))

        def work(shared=shared):
            items = shared()
            return lambda texts: search_shard(texts, items)

        last = block == blocks - 1
        out = annotate(out, text, work, _FIELDS, parts[-1],
                       keep=[*kept, *parts[:-1]] if last else None)
    if blocks == 1:
        return out.withColumnRenamed(parts[0], name)
    joined = {f: F.array_distinct(F.flatten(F.array(*(F.col(p)[f] for p in parts)))) for f in ("hits", "items", "matches")}
    merged = F.struct(F.col(parts[0])["n_words"].alias("n_words"), *(c.alias(f) for f, c in joined.items()))
    return out.select(*kept, merged.alias(name))


def contaminated(leak: str, share: int = 20) -> Column:
    """Whether at least one word in ``share`` lies inside benchmark windows."""
    hit = F.size(F.col(leak)["hits"])
    return (hit > 0) & (hit * share >= F.col(leak)["n_words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """Documents whose share of benchmark words stays below one in twenty, with their own columns."""
    name = free_name(docs, "leak")
    found = find_leaks(docs, benchmark, text=text, name=name, **options)
    return found.where(~contaminated(name)).select(*docs.columns)
