"""Score texts with a hidden Markov language model learned from the corpus.

Latent states follow each other and emit words, each word with its own probability in every state.  The first
model is fitted to how often frequent words follow each other in all texts.  Then expected counts are computed in
every partition and added up in Spark (Baum-Welch).  The scaled forward recursion gives the exact probability of
each whole text.

Word statistics follow the vocabulary, so they are never gathered in one place.  Texts lie in blocks, words in
shards.  A block sends each shard the expected counts of its words and gets back what the whole corpus knows
about them; only these lists move, while the texts stay where they are stored.

Smoothing adds one to every word count, spread over the states by their share of all tokens.  If states did
not matter, the score would thus equal the base score.

Defined results for odd input: a null or empty text is one end token; rows that are equal get equal
scores; a row without id counts as training text; without training texts every word is unknown.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cognilake.llm.batches import pieces, share, stored_by, text_bytes
from cognilake.llm.hmm import Chain
from cognilake.llm.words import SPACED, RangeHasher, lower, split_words

#: Latent states, most frequent words that are told apart while the states are refined, those of them whose
#: neighbours the first model is fitted to, and Baum-Welch passes over all training texts; the last counts every word.
STATES, FREQUENT, NEIGHBOURS, PASSES = 8, 1 << 16, 1 << 10, 2
#: Bytes of text in a block.
BLOCK_BYTES = 16 << 20
#: Stands for the end of a text among the word hashes.
END = 0

LISTS = "block long, shard long, words array<long>, n array<long>, states array<short>, sums array<double>"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, closed by ``END``, and the ``n + 1`` offsets of the texts."""
    data, offsets = text_bytes(texts)
    data = lower(data)
    starts, ends, rows = split_words(data, offsets, SPACED)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(texts)) + 1)])
    out = np.full(bounds[-1], END, np.uint64)
    if len(starts):
        out[np.arange(len(starts)) + rows] = np.maximum(RangeHasher(data)(starts, ends), 1)
    return out, bounds


def opening(offsets: np.ndarray) -> np.ndarray:
    """Marks the first token of each text."""
    marks = np.zeros(offsets[-1], bool)
    marks[offsets[:-1]] = True
    return marks


def places(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each word among the sorted ``known`` ones, or their number."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, len(known))


@dataclass
class FrequentWords:
    """A model that tells the frequent words apart; all others share the last row of ``emit``."""

    chain: Chain
    words: np.ndarray
    emit: np.ndarray

    def symbols(self, words: np.ndarray) -> np.ndarray:
        return places(self.words, words)

    def expected(self, symbols: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # A token's emissions count only relative to each other.
        relative = (self.emit / self.emit.max(1, keepdims=True)).astype(np.float32)
        return self.chain.expected(relative[symbols], opens)

    def counts(self, symbols: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """Expected starts, moves and emissions in one array."""
        starts, moves, likely = self.expected(symbols, opens)
        emits = np.stack([np.bincount(symbols, state, len(self.emit)) for state in likely.T], axis=1)
        return np.concatenate([starts, moves.ravel(), emits.ravel()])

    def estimate(self, counts: np.ndarray) -> "FrequentWords":
        k = len(self.chain.start)
        starts, moves, emits = np.split(counts, [k, k + k * k])
        emits = emits.reshape(-1, k) + 0.01
        return FrequentWords(Chain.estimate(starts, moves.reshape(k, k)), self.words, emits / emits.sum(0))


def classes(n: np.ndarray, size: int = NEIGHBOURS) -> np.ndarray:
    """A class for each of the ``size`` most frequent words; the last class is for the others and for unknown words."""
    top = np.sort(np.argsort(-n, kind="stable")[:size])
    found = np.full(len(n) + 1, len(top))
    found[top] = np.arange(len(top))
    return found


def follow_ups(kinds: np.ndarray, opens: np.ndarray, size: int) -> np.ndarray:
    """How often each of ``size`` classes (column) follows each other one, or opens a text (last row)."""
    before = np.where(opens, size, np.roll(kinds, 1))
    return np.bincount(before * size + kinds, minlength=(size + 1) * size).reshape(size + 1, size)


def first_model(words: np.ndarray, n: np.ndarray, follows: np.ndarray, states: int, steps: int = 100, seed: int = 1) -> FrequentWords:
    """Fit the states to neighbouring words, given how often each word occurs and each class follows another."""
    kinds, times, pairs = classes(n, follows.shape[1] - 1), follows.sum(0), follows[:-1]
    chain = Chain.lasting(states)
    joint = chain.start[:, None] * chain.move
    emit = (times + 0.1) * np.random.default_rng(seed).uniform(0.5, 1.5, (states, len(times)))
    emit /= emit.sum(1, keepdims=True)
    for _ in range(steps):
        ratio = pairs / (emit.T @ (joint @ emit))
        emits = emit * ((joint @ emit) @ ratio.T + (joint.T @ emit) @ ratio) + 0.01
        joint = joint * (emit @ ratio @ emit.T) + 0.1
        joint, emit = joint / joint.sum(), emits / emits.sum(1, keepdims=True)
    # Words of one class share its probability by their numbers.
    each = np.append(n, times[-1] - n[kinds[:-1] == len(times) - 1].sum()) + 0.1
    part = each / np.bincount(kinds, each, len(times))[kinds]
    return FrequentWords(Chain(joint.sum(1), joint / joint.sum(1, keepdims=True)), words, (emit[:, kinds] * part).T)


def _started(training: DataFrame, states: int) -> FrequentWords:
    """The first model, from word and neighbour counts over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, n = np.unique(tokens(piece.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    texts = training.select("text")
    found = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    words, n = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    if not len(words):
        words, n = np.array([END], np.uint64), np.zeros(1, np.int64)
    order = np.argsort(words)
    words, n = words[order], n[order]
    kinds = classes(n)
    size = int(kinds[-1]) + 1
    shared = share(training.sparkSession, (words, kinds))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, kinds), total = shared(), np.zeros((size + 1) * size, np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                seen, offsets = tokens(piece.column("text"))
                total += follow_ups(kinds[places(known, seen)], opening(offsets), size).ravel()
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total[cells])], ["cell", "n"])

    cells = texts.mapInArrow(follow, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    follows = np.zeros((size + 1) * size)
    follows[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return first_model(words, n, follows.reshape(size + 1, size), states)


def _refined(training: DataFrame, model: FrequentWords) -> FrequentWords:
    """The next model, from expected counts over all texts, added up across partitions."""
    shared = share(training.sparkSession, model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = shared(), 0.0
        for batch in batches:
            for piece in pieces(batch, "text"):
                words, offsets = tokens(piece.column("text"))
                total = total + own.counts(own.symbols(words), opening(offsets))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

    cells = training.select("text").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(model.chain.start) + model.chain.move.size + model.emit.size)
    total[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return model.estimate(total)


def _summed(words: np.ndarray, n: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words with their sums, and the place of each given word among them."""
    order = np.argsort(words, kind="stable")
    new = np.concatenate([[True], words[order][1:] != words[order][:-1]])[:len(words)]
    head, place = np.flatnonzero(new), np.empty(len(words), np.int64)
    place[order] = np.cumsum(new) - 1
    if not len(words):
        return words, n, states, place
    return words[order][head], np.add.reduceat(n[order], head), np.add.reduceat(states[order], head), place


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _shares(n: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Share of each state in a word's occurrences, as half-precision numbers in 16-bit integers."""
    return (states / np.maximum(n, 1)[:, None]).astype(np.float16).view(np.int16).ravel()


def _unpacked(table: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, their counts and the shares of their states from the lists of a table."""
    flat = lambda name, kind: np.concatenate([np.zeros(0, kind), *(c.flatten().to_numpy() for c in table[name].chunks)]).astype(kind)
    return flat("words", np.int64).view(np.uint64), flat("n", np.int64), flat("states", np.int16).view(np.float16).reshape(-1, k).astype(np.float32)


def _word_statistics(placed: DataFrame, model: FrequentWords, blocks: int) -> DataFrame:
    """What the corpus knows about the words of each block, as rows of ``LISTS``.

    Rows without a block hold ``sums``: different words, tokens per state, expected starts and moves.
    """
    shared, k = share(placed.sparkSession, model), len(model.chain.start)

    def count(table: pa.Table) -> pa.Table:
        own, sums, parts = shared(), np.zeros(k + k * k), []
        for batch in table.to_batches():
            for piece in pieces(batch, "text"):
                words, offsets = tokens(piece.column("text"))
                learned = ~np.repeat(piece.column("held_out").to_numpy(zero_copy_only=False), np.diff(offsets))
                likely = np.zeros((len(words), k), np.float32)
                starts, moves, likely[learned] = own.expected(own.symbols(words[learned]), opening(offsets)[learned])
                sums += np.concatenate([starts, moves.ravel()])
                parts.append(_summed(words, learned.astype(np.int64), likely)[:3])
        words, n, states, _ = _summed(*(np.concatenate(x) for x in zip(*parts)))
        shard = (words % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        words, n, states, shard = words[order], n[order], states[order], shard[order]
        head = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
        bounds = np.append(head, len(words))
        block = table["block"][0].as_py()
        # The block's sums travel with its first list.
        return pa.table([pa.array(np.full(len(head), block)), pa.array(shard[head]), _lists(words.view(np.int64), bounds), _lists(n, bounds),
                         _lists(_shares(n, states), bounds * k), pa.array([sums] + [None] * (len(head) - 1), pa.list_(pa.float64()))],
                        ["block", "shard", "words", "n", "states", "sums"])

    def answer(table: pa.Table) -> pa.Table:
        words, n, shares = _unpacked(table, k)
        different, total, states, place = _summed(words, n, shares * n[:, None].astype(float))
        packed = _shares(total, states).reshape(-1, k)
        known = packed.view(np.float16).astype(float) * total[:, None]
        sums = np.sum([np.zeros(k + k * k), *(s for s in table["sums"].to_pylist() if s)], axis=0)
        bounds = np.concatenate([[0], np.cumsum(table["words"].combine_chunks().value_lengths().to_numpy())])
        own = np.concatenate([[(total > 0).sum(), total.sum()], known.sum(0), sums])
        rows, shard = len(table), table["shard"][0].as_py()
        ends = np.append(bounds, bounds[-1])
        return pa.table([pa.array([*table["block"].to_pylist(), None], pa.int64()), pa.array(np.full(rows + 1, shard)),
                         _lists(words.view(np.int64), ends), _lists(total[place], ends), _lists(packed[place].ravel(), ends * k),
                         pa.array([None] * rows + [own], pa.list_(pa.float64()))], ["block", "shard", "words", "n", "states", "sums"])

    return placed.groupBy("block").applyInArrow(count, LISTS).groupBy("shard").applyInArrow(answer, LISTS)


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", states: int = STATES,
                passes: int = PASSES) -> DataFrame:
    """Score every text by a model of those that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``; scores are log10
    probabilities, ``base_score`` that of the smoothed single-word model.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = 1 + (rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // BLOCK_BYTES
    placed = stored_by(rows.withColumn("block", F.monotonically_increasing_id() % blocks), "block")
    training = placed.where("NOT held_out")
    model = _started(training, states)
    for _ in range(passes - 1):
        model = _refined(training, model)
    known = stored_by(_word_statistics(placed, model, blocks), "block")
    sums = np.zeros(2 + 2 * states + states**2)
    for r in known.where("block IS NULL").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        sums[r.pos] = r.n
    different, total, used, starts, moves = np.split(sums, np.cumsum([1, 1, states, states]))
    different, total = int(different[0]), int(total[0])
    usual = (used + 1) / (used + 1).sum()
    shared = share(docs.sparkSession, (Chain.estimate(starts, moves.reshape(states, states)), usual, used + (different + 1) * usual))

    def follow(table: pa.Table, lists: pa.Table) -> pa.Table:
        chain, usual, weight = shared()
        words, n, shares = _unpacked(lists, states)
        order = np.argsort(words)
        words, n = words[order], n[order]
        emit = (n[:, None] * shares[order] + usual) / weight
        most = emit.max(1)
        relative, most, single = (emit / most[:, None]).astype(np.float32), np.log10(most), np.log10(n + 1.0)
        made = []
        for batch in table.to_batches():
            for piece in pieces(batch, "text"):
                seen, offsets = tokens(piece.column("text"))
                at, first = np.searchsorted(words, seen), offsets[:-1]
                score = chain.log_scales(relative[at], opening(offsets)) / math.log(10) + most[at]
                sizes = np.diff(offsets)
                made.append(pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("held_out"), pa.array(sizes), pa.array(np.add.reduceat((n[at] > 0).astype(np.int64), first)),
                     pa.array(np.full(len(sizes), total)), pa.array(np.add.reduceat(single[at], first) - sizes * math.log10(total + different + 1)),
                     pa.array(np.add.reduceat(score, first))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.Table.from_batches(made)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return placed.groupBy("block").cogroup(known.where("block IS NOT NULL").groupBy("block")).applyInArrow(
        follow, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
