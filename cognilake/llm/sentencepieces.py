"""Encode text to SentencePiece ids and back with a Viterbi search over batches of words.

Text is cut wherever no piece of the vocabulary could cross, and each different word is encoded once per
batch.  All new words advance together: a trie finds the pieces that begin at each byte, and at each
position the best way to reach it is kept with a pointer back.

A unigram model scores a path by the sum of its pieces' scores.  In a BPE model the valid path is the one
that the merges would give; it is the only one on which each pair of neighbours stays apart when merged on
its own, so a pair scores zero if it does and minus infinity if not.  Either way the ids equal the
reference encoder's.

Defined results for odd input: null gives null, an empty text an empty list; characters outside the
vocabulary become byte pieces (or the unknown id, once per run, where the model has none).
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cognilake.llm.batches import annotate, share, text_bytes
from cognilake.llm.words import RangeHasher

SPACE = "▁"
#: Bytes of words searched at once, and slots of the table that remembers judged pairs.
SEARCHED, SLOTS = 1 << 17, 1 << 20
#: Words that a task keeps in memory with their ids; beyond that it starts afresh.
WORDS = 1 << 20
_CHAR_BYTES = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """Vocabulary of a SentencePiece model as arrays, and the encoder and decoder over it."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        form, kinds = model.normalizer_spec, model.SentencePiece
        if form.precompiled_charsmap or form.remove_extra_whitespaces or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that leave the text as it is are supported")
        if model.trainer_spec.model_type not in (1, 2) or any(p.type == kinds.USER_DEFINED for p in model.pieces):
            raise ValueError("only unigram and BPE models without user-defined pieces are supported")
        self.prefix, self.unigram = form.add_dummy_prefix, model.trainer_spec.model_type == 1
        self.scores = np.array([p.score for p in model.pieces])
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
        self.byte = np.full(256, -1)
        texts, plain = [], {}
        for i, p in enumerate(model.pieces):
            text = p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b""
            if p.type == kinds.BYTE:
                self.byte[int(p.piece[3:5], 16)] = i
                text = bytes([int(p.piece[3:5], 16)])
            elif p.type == kinds.NORMAL:
                plain[text.decode()] = i
            texts.append(model.trainer_spec.unk_surface.encode() if i == self.unknown else text)
        self.rare = min(self.scores[i] for i in plain.values()) - 10
        if not self.unigram:
            plain = self._merges(plain)
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([0, *map(len, texts)])
        self._grow({texts[i]: i for i in plain.values()})
        self._forget()
        self.joined = np.zeros((256, 256), bool)
        for text in plain:
            code = np.frombuffer(text.encode(), np.uint8)
            self.joined[code[:-1], code[1:]] = True

    def _grow(self, pieces: dict[bytes, int]) -> None:
        """A trie of the pieces.  The branches of each node lie in one array, shifted so that no two share a slot."""
        nodes, branches = {b"": 0}, []
        for text in pieces:
            for k in range(len(text)):
                if text[:k + 1] not in nodes:
                    nodes[text[:k + 1]] = len(nodes)
                    branches.append((nodes[text[:k]], text[k], nodes[text[:k + 1]]))
        node, code, child = np.array(branches).T
        self.piece = np.array([pieces.get(text, -1) for text in nodes])
        self.shift, size = np.zeros(len(nodes), np.int64), 4 * len(branches) + 256
        self.owner, self.child = np.full(size, -1), np.zeros(size, np.int64)
        # Nodes with many branches choose first; those that meet others draw again.
        many, draw = np.bincount(node)[node], np.random.default_rng(1)
        for n in np.unique(many)[::-1]:
            left = np.flatnonzero(many == n)
            while len(left):
                self.shift[node[left]] = draw.integers(0, size - 255, len(nodes))[node[left]]
                slot = self.shift[node[left]] + code[left]
                alone = np.zeros(len(left), bool)
                alone[np.unique(slot, return_index=True)[1]] = True
                done = ~np.isin(node[left], node[left][~alone | (self.owner[slot] >= 0)])
                self.owner[slot[done]], self.child[slot[done]] = node[left[done]], child[left[done]]
                left = left[~done]

    def _merges(self, plain: dict[str, int]) -> dict[str, int]:
        """For each merge, the parts it joins and its turn; pieces that merging never makes are left out."""
        turn = {text: n for n, text in enumerate(sorted((t for t in plain if len(t) > 1), key=lambda t: -self.scores[plain[t]]))}
        size = len(self.scores)
        self.turn, self.parts = np.full(size, -1), np.zeros((size, 2), np.int64)
        made, pairs = {t: i for t, i in plain.items() if len(t) == 1}, {}
        for text, when in turn.items():
            symbols = list(text)
            while len(symbols) > 2:
                near = [turn.get(a + b, size) for a, b in zip(symbols, symbols[1:])]
                at = near.index(min(near))
                if near[at] >= when:
                    break
                symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            if len(symbols) == 2 and all(s in plain for s in symbols):
                made[text] = plain[text]
                self.turn[plain[text]], self.parts[plain[text]] = when, [plain[s] for s in symbols]
        for text in turn:
            for k in range(1, len(text)):
                if text[:k] in plain and text[k:] in plain:
                    pairs[plain[text[:k]] * size + plain[text[k:]]] = turn[text]
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_turn = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.judged, self.verdict = np.full(SLOTS, -1), np.zeros(SLOTS, bool)
        return made

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the text of each pair of pieces gives that pair again; verdicts are remembered."""
        key = left * len(self.scores) + right
        slot = (key * 0x9E3779B1 >> 7) % SLOTS
        new = np.unique(key[self.judged[slot] != key])
        if len(new):
            verdict = self._judge(new // len(self.scores), new % len(self.scores))
            at = (new * 0x9E3779B1 >> 7) % SLOTS
            out = np.where(self.judged[slot] == key, self.verdict[slot],
                           verdict[np.minimum(np.searchsorted(new, key), len(new) - 1)])
            self.judged[at], self.verdict[at] = -1, False
            # Where two pairs share a slot, the last one written holds both fields.
            last = dict(zip(at.tolist(), range(len(at))))
            some = np.fromiter(last.values(), np.int64, len(last))
            self.judged[at[some]], self.verdict[at[some]] = new[some], verdict[some]
            return out
        return self.verdict[slot]

    def _judge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Undo the merges of both sides from the last to the first and look for an earlier one across."""
        out, live = np.ones(len(left), bool), np.arange(len(left))
        # Twice the turn at which one of the two is used up; a merge further right comes later than an equal one.
        limit = np.full(len(left), 2 * len(self.scores))
        left, right = left.copy(), right.copy()
        while len(live):
            a, b = left[live], right[live]
            key = a * len(self.scores) + b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            across = (self.pairs[at] == key) & (2 * self.pair_turn[at] < limit[live])
            out[live[across]] = False
            first = self.turn[a] > self.turn[b]
            later = np.maximum(self.turn[a], self.turn[b])
            limit[live] = 2 * later + ~first
            left[live] = np.where(first, self.parts[a, 1], a)
            right[live] = np.where(first, b, self.parts[b, 0])
            live = live[~across & (later >= 0)]
        return out

    def _ways(self, codes: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, ...]:
        """First byte, last byte and id of every piece found in the words, shorter ones first, and its score.

        ``rest`` tells how many bytes of the word are left at each place.
        """
        begin, node, width, size = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, _CHAR_BYTES[codes]
        unknown, found = size > 0, []
        while len(begin):
            slot = self.shift[node] + codes[begin + width]
            on = self.owner[slot] == node
            begin, node, width = begin[on], self.child[slot[on]], width + 1
            ids = self.piece[node]
            some = ids >= 0
            unknown[begin[some & (size[begin] == width)]] = False
            found.append((begin[some], begin[some] + width - 1, ids[some], self.scores[ids[some]]))
            more = rest[begin] > width
            begin, node = begin[more], node[more]
        lost = np.flatnonzero(unknown)
        for k in range(4):
            at = lost[size[lost] > k] + k
            ids = self.byte[codes[at]]
            found.insert(0, (at, at, np.where(ids < 0, self.unknown, ids), np.full(len(at), 0.0 if k else self.rare)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _search(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best ids of all words in a row, and how many each word has."""
        heads, total = np.cumsum(sizes) - sizes, int(sizes.sum())
        place = np.arange(total) - np.repeat(heads, sizes)
        begin, end, ids, gain = self._ways(data[np.repeat(starts, sizes) + place], np.repeat(sizes, sizes) - place)
        # The last slot stands for the place before any word.
        before = np.where(place[begin] > 0, begin - 1, total)
        best, piece, back = np.full(total + 1, -np.inf), np.full(total + 1, -1), np.full(total + 1, total)
        best[total] = 0
        step = place[end]
        order = np.argsort(step.astype(np.uint16) if place.max() < 1 << 16 else step, kind="stable")
        for now in np.split(order, np.cumsum(np.bincount(step))[:-1]):
            now = now[best[before[now]] > -np.inf]
            if self.unigram:
                value = best[before[now]] + gain[now]
                np.maximum.at(best, end[now], value)
                now = now[value == best[end[now]]]
            else:
                last = piece[before[now]]
                now = now[(last < 0) | self.apart(np.maximum(last, 0), ids[now])]
                best[end[now]] = 0
            # Of equal ways, the one with the longest last piece is written last.
            piece[end[now]], back[end[now]] = ids[now], before[now]
        used, at = np.zeros(total, bool), heads + sizes - 1
        while len(at):
            used[at] = True
            at = back[at]
            at = at[at < total]
        return piece[:-1][used], np.add.reduceat(used.astype(np.int64), heads)

    def _forget(self) -> None:
        """Empty the memory of words: the number of the last word seen in each slot, and the words' hashes, ids and where these end."""
        self.number, self.words = np.zeros(2 * WORDS, np.int32), np.zeros(1, np.uint64)
        self.word_ids, self.word_ends = np.zeros(0, np.int32), np.zeros(2, np.int64)

    def _recall(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number in memory of each word, after encoding those that are new."""
        if len(self.words) > WORDS:
            self._forget()
        slot = (keys % np.uint64(2 * WORDS)).astype(np.int64)
        number = self.number[slot]
        new = np.flatnonzero(self.words[number] != keys)
        _, first, word = np.unique(keys[new], return_index=True, return_inverse=True)
        order = np.argsort(sizes[new[first]], kind="stable")
        some, rank = new[first[order]], np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        number[new] = len(self.words) + rank[word]
        ends, at, ids, many = np.cumsum(sizes[some]), 0, [self.word_ids], [np.zeros(0, np.int64)]
        while at < len(some):
            last = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SEARCHED, side="right")))
            found, n = self._search(data, starts[some[at:last]], sizes[some[at:last]])
            ids.append(found.astype(np.int32))
            many.append(n)
            at = last
        self.number[slot[new]] = number[new]
        self.words = np.concatenate([self.words, keys[some]])
        self.word_ends = np.concatenate([self.word_ends, len(self.word_ids) + np.cumsum(np.concatenate(many))])
        self.word_ids = np.concatenate(ids)
        return number

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text."""
        plain = pc.replace_substring(texts, SPACE, " ")
        if self.prefix:
            plain = pc.if_else(pc.equal(plain, ""), plain, pc.binary_join_element_wise(pa.scalar("", plain.type), plain, pa.scalar(" ", plain.type)))
        data, offsets = text_bytes(plain)
        cut = np.ones(len(data) + 1, bool)
        if len(data):
            cut[1:-1] = ~self.joined[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
            cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, sizes = edges[:-1], np.diff(edges)
        number = self._recall(RangeHasher(data)(starts, edges[1:]), data, starts, sizes)
        begun = self.word_ends[number]
        many = self.word_ends[number + 1] - begun
        ends = np.concatenate([[0], np.cumsum(many)])
        ids = self.word_ids[np.arange(ends[-1]) + np.repeat(begun - ends[:-1], many)]
        bounds = ends[np.searchsorted(edges, offsets)]
        if self.byte[0] < 0 and len(ids):
            kept = np.ones(len(ids) + 1, bool)
            kept[1:-1] = (ids[1:] != self.unknown) | (ids[:-1] != self.unknown)
            kept[bounds] = True
            bounds = np.concatenate([[0], np.cumsum(kept[:-1])])[bounds]
            ids = ids[kept[:-1]]
        made = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
        return pc.if_else(pc.is_null(texts), pa.scalar(None, made.type), made) if texts.null_count else made

    def decode(self, lists: pa.Array) -> pa.Array:
        """Text of each list of ids; bytes that form no character become U+FFFD, ids outside the model an error."""
        filled = pc.fill_null(lists, pa.scalar([], lists.type))
        counts = np.asarray(pc.list_value_length(filled)).astype(np.int64)
        ids = np.asarray(pc.fill_null(pc.list_flatten(filled), self.unknown)).astype(np.int64)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.scores):
            raise ValueError("an id lies outside the vocabulary")
        size = self.ends[ids + 1] - self.ends[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        data = self.bytes[np.arange(ends[-1]) + np.repeat(self.ends[ids] - ends[:-1], size)]
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
        first, last = bounds[:-1].copy(), bounds[1:]
        if self.prefix and len(data):
            first += (first < last) & (data[np.minimum(first, len(data) - 1)] == 0x20)
            kept = np.ones(len(data), bool)
            kept[bounds[:-1][first > bounds[:-1]]] = False
            data = data[kept]
            bounds = np.concatenate([[0], np.cumsum(last - first)])
        raw = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data.tobytes())])
        try:
            made = raw.cast(pa.string())
        except pa.ArrowInvalid:
            made = pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string())
        return pc.if_else(pc.is_null(lists), pa.scalar(None, pa.string()), made) if lists.null_count else made


def encode(df: DataFrame, model: str | None = None, text: str = "text", name: str = "pieces", keep: list[str] | None = None) -> DataFrame:
    """Add the struct ``name`` with the list ``ids`` of the text's piece ids."""
    pieces = share(df.sparkSession, Pieces(model or default_model()))

    def work():
        own = pieces()
        return lambda texts: [own.encode(texts)]

    return annotate(df, text, work, T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))]), name, keep)


def decode(df: DataFrame, ids: str, model: str | None = None, name: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """Add the struct ``name`` with the ``text`` that the list column ``ids`` stands for."""
    pieces = share(df.sparkSession, Pieces(model or default_model()))

    def work():
        own = pieces()
        return lambda lists: [own.decode(lists)]

    return annotate(df, ids, work, T.StructType([T.StructField("text", T.StringType())]), name, keep)
