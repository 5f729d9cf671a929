"""Group spelling variants of the words of a corpus.

Two words are near when one insertion, deletion or replacement of a letter turns one into the other.  For every
word of the vocabulary the letters are dropped and replaced in turn, and each edit is looked up in blocked Bloom
filters of the vocabulary, one per word length.  Only edits that a filter lets through are written out and
joined with the vocabulary, which removes the filters' false positives.  A word that is much rarer than its most frequent
near word is a variant of it.

Filters have a bounded size: a length with many words has several, and when all filters together exceed ``PASS``
the vocabulary is read once for each part of them.

Words are runs of the letters A to Z and U+00C0 to U+00FF, of which A to Z are lower-cased.  Defined results for odd
input: a null text has no words; repeated rows count as often as they stand there; of equally frequent near words the first in
code-point order counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cognilake.llm.batches import pieces, share, stored, text_bytes
from cognilake.llm.words import lower, mix, split_words
from cognilake.session import cut_lineage

#: Words in one filter, and filters sent to the tasks at once (2 bytes a word).
SHARD, PASS = 1 << 20, 24
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_FILLED = np.arange(256) > 0


def letter_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts with A to Z lower-cased, and first byte, end and row of every run of letters."""
    data, offsets = text_bytes(texts)
    data = lower(data)
    # U+00C0 to U+00FF are the characters whose first byte is C3.
    lead = data == 0xC3
    letter = (data >= 97) & (data <= 122) | lead
    letter[1:] |= lead[:-1]
    return data, *split_words(np.where(letter, data, 0).astype(np.uint8), offsets, _FILLED)


def letter_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased runs of letters of all texts in order, and the number of letters of each."""
    data, starts, ends, _ = letter_spans(texts)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    places = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    runs = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(data[np.cumsum(edges[:-1]) > 0].tobytes()))
    second = np.concatenate([[0], np.cumsum(data == 0xC3)])
    return runs, ends - starts - (second[ends] - second[starts])


def count_words(docs: DataFrame, text: str = "text", letters: int = 6, least: int = 5) -> DataFrame:
    """``(word, n)``: words of at least ``letters`` letters that occur at least ``least`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                runs, size = letter_runs(piece.column("text"))
                found = pc.value_counts(runs.filter(pa.array(size >= letters)))
                yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, and their letters as a matrix of one byte per letter."""
    data, offsets = text_bytes(words)
    lead = data == 0xC3
    letters = np.concatenate([[0], np.cumsum(~lead)])[offsets]
    data = np.where(np.concatenate([[False], lead[:-1]]), data + 0x40, data).astype(np.uint8)[~lead]
    size = np.diff(letters)
    for n in np.unique(size[size > 0]):
        at = np.flatnonzero(size == n)
        yield at, data[letters[at][:, None] + np.arange(n)]


def _powers(n: int) -> np.ndarray:
    steps = np.full(n + 1, _BASE, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _hash(letters: np.ndarray) -> np.ndarray:
    return (_CODES[letters] * _powers(letters.shape[1])[:-1]).sum(1, dtype=np.uint64)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Five of the 64 bits of a word's block."""
    rest, bits = mix(hashes ^ np.uint64(_BASE)), np.zeros(len(hashes), np.uint64)
    for k in range(5):
        bits |= np.uint64(1) << (rest >> np.uint64(6 * k) & np.uint64(63))
    return bits


class Filter:
    """A Bloom filter in blocks of 64 bits for words of one length, and the letters that they have."""

    def __init__(self, letters: np.ndarray):
        self.letters = np.unique(letters)
        self.blocks = np.zeros(len(letters) // 4 + 1, np.uint64)
        hashes = mix(_hash(letters))
        np.bitwise_or.at(self.blocks, hashes % np.uint64(len(self.blocks)), _bits(hashes))

    @classmethod
    def of(cls, letters: bytes, blocks: bytes) -> Filter:
        made = cls.__new__(cls)
        made.letters, made.blocks = np.frombuffer(letters, np.uint8), np.frombuffer(blocks, np.uint64)
        return made

    def find(self, sums: np.ndarray) -> np.ndarray:
        """Places of the hash sums of words that may be in the filter."""
        hashes = mix(sums)
        wanted = _bits(hashes)
        return np.flatnonzero(self.blocks[hashes % np.uint64(len(self.blocks))] & wanted == wanted)


def near_words(words: np.ndarray, filters: dict[int, list[Filter]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``words`` and the edits of them that may be words.

    Each pair of words comes from one side only: from the longer word, or from the one whose replaced letter comes first.
    """
    count, size = words.shape
    powers, codes = _powers(size), _CODES[words]
    sums = np.concatenate([np.zeros((count, 1), np.uint64), np.cumsum(codes * powers[:-1], axis=1, dtype=np.uint64)], axis=1)
    back = np.uint64(pow(_BASE, -1, 2**64))
    for k in range(size):
        for own in filters.get(size, []):
            row, letter = np.nonzero(own.letters[None] > words[:, k, None])
            changed = sums[row, -1] + (_CODES[own.letters[letter]] - codes[row, k]) * powers[k]
            found = own.find(changed)
            made = words[row[found]]
            made[:, k] = own.letters[letter[found]]
            yield row[found], made
        if shorter := filters.get(size - 1, []):
            # Dropping either of two equal neighbours gives the same word.
            row = np.flatnonzero(words[:, k] != words[:, k - 1]) if k else np.arange(count)
            dropped = sums[row, k] + (sums[row, -1] - sums[row, k + 1]) * back
            for own in shorter:
                found = own.find(dropped)
                yield row[found], np.delete(words[row[found]], k, axis=1)


def near_pairs(vocabulary: DataFrame, shard: int = SHARD, at_once: int = PASS) -> DataFrame:
    """``(word, n, near, near_n)`` for every two near words of ``(word, n)``, in both directions."""
    spark, size = vocabulary.sparkSession, F.char_length("word").alias("size")
    lengths, filters = [], 0
    for r in vocabulary.groupBy(size).agg(F.count("*").alias("words")).orderBy("size").toLocalIterator():
        lengths.append((r.size, filters, r.words // shard + 1))
        filters += lengths[-1][2]
    dealt = vocabulary.select("word", size).join(F.broadcast(spark.createDataFrame(lengths, "size int, first int, parts int")), "size").select(
        "word", "size", (F.col("first") + F.pmod(F.xxhash64("word"), "parts")).alias("filter"))

    def build(own: pa.Table) -> pa.Table:
        made = Filter(next(_by_length(own["word"].combine_chunks()))[1])
        return pa.table({"size": own["size"][:1], "letters": [made.letters.tobytes()], "blocks": [made.blocks.tobytes()]})

    found = []
    for first in range(0, filters, at_once):
        chosen: dict[int, list[Filter]] = {}
        for r in dealt.where(F.col("filter").between(first, first + at_once - 1)).groupBy("filter").applyInArrow(
                build, "size int, letters binary, blocks binary").collect():
            chosen.setdefault(r["size"], []).append(Filter.of(r.letters, r.blocks))
        found.append(_probe(vocabulary, share(spark, chosen)))
    edits = found[0] if found else vocabulary.selectExpr("word", "n", "word AS near").limit(0)
    for more in found[1:]:
        edits = edits.unionAll(more)
    pairs = cut_lineage(edits.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
                        .select("word", "n", "near", "near_n"))
    return pairs.unionAll(pairs.selectExpr("near", "near_n", "word", "n"))


def _probe(vocabulary: DataFrame, filters: Callable[[], dict[int, list[Filter]]]) -> DataFrame:
    """``(word, n, near)``: the edits of each word that pass the filters."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = filters()
        for batch in batches:
            for piece in pieces(batch, "word"):
                for at, letters in _by_length(piece.column("word")):
                    for row, made in near_words(letters, chosen):
                        own = piece.take(pa.array(at[row]))
                        near = pa.array([m.tobytes().decode("latin-1") for m in made], pa.string())
                        yield pa.RecordBatch.from_arrays([own.column("word"), own.column("n"), near], ["word", "n", "near"])

    return vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")


def follow(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each word of ``(word, form)`` ends when forms are followed; they must not form a circle.

    Each pass doubles the steps taken, and only words that have not arrived take part in the next.
    """
    moving, arrived = forms.select("word", F.col("form").alias("root")), []
    while not moving.isEmpty():
        steps = moving
        for done in arrived:
            steps = steps.unionAll(done)
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = cut_lineage(moving.join(ahead, "root", "left").select("word", "root", "further"))
        arrived.append(moved.where("further IS NULL").select("word", "root"))
        moving = moved.where("further IS NOT NULL").select("word", F.col("further").alias("root"))
    for done in arrived:
        moving = moving.unionAll(done)
    return moving


def group_variants(docs: DataFrame, text: str = "text", letters: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word of at least ``letters`` letters and ``least`` occurrences.

    ``form`` is the word's most frequent near word if it occurs at least ``ratio`` (2 or more) times as often, else null;
    ``root`` is where forms lead to, the word itself if it has none.
    """
    vocabulary = stored(count_words(docs, text, letters, least))
    near = near_pairs(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    variant = -F.col("top.less") >= ratio * F.col("n")
    rows = cut_lineage(vocabulary.join(near, "word", "left").select(
        "word", F.when(variant, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(variant, -F.col("top.less")).alias("form_n")))
    roots = follow(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
