"""Turn texts into token pieces and pack them into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared lengths, which is
what attention within documents takes).  Pieces are placed from the longest to the shortest; each goes to the
sequence that has room for it in every respect and whose remaining room, as a weighted norm over the capacities, is
then smallest.  A capacity's weight is the share of it that the pieces need on average, and zero where
the token limit already implies it.

Pieces are dealt evenly over groups of bounded size that are packed side by side, so no task sees all of them and
each group leaves at most a few sequences with room.

Defined results for odd input: a null text is an empty one and consists of the end token; a piece that exceeds a
capacity by itself has a sequence of its own; a null length counts as 0; equal rows are packed once each.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cognilake.llm.batches import annotate, free_name, share, stored, text_bytes
from cognilake.llm.words import SPACED, split_words

#: Pieces packed together in one task, and words that a tokenizer keeps before it starts anew.
GROUP, KNOWN = 50_000, 1_000_000
#: Words of one run of letters and at most one punctuation mark, which is a part of its own.
PLAIN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[,.;:!?]?$"


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space.

    Such a tokenizer treats each word by itself, so a word is tokenised once and then looked up.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.model = Tokenizer.from_str(tokenizer)
        # Where words end in a token of their own kind, many can be tokenised in one go.
        mark = json.loads(tokenizer)["model"].get("end_of_word_suffix")
        self.last = np.zeros(self.model.get_vocab_size(), bool)
        self.last[[i for word, i in self.model.get_vocab().items() if mark and word.endswith(mark)]] = True
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.list_(pa.int32()))

    def look_up(self, words: pa.Array) -> pa.Array:
        """Places of the different ``words`` in ``self.ids``."""
        if len(self.words) > KNOWN:
            self.words, self.ids = self.words[:0], self.ids[:0]
        new = words.filter(pc.invert(pc.is_in(words, self.words)))
        plain = pc.match_substring_regex(new, PLAIN) if self.last.any() else pa.array(np.zeros(len(new), bool))
        simple, others = new.filter(plain), new.filter(pc.invert(plain))
        listed = simple.to_pylist()
        coded = self._encode([" ".join(listed[k:k + 256]) for k in range(0, len(listed), 256)])
        ids = np.fromiter(chain.from_iterable(coded), np.int32)
        parts = np.cumsum(1 + np.asarray(pc.match_substring_regex(simple, "[,.;:!?]$"), np.int64))
        edges = np.concatenate([[0], np.flatnonzero(self.last[ids])[parts - 1] + 1])
        self.words = pa.concat_arrays([self.words, simple, others])
        self.ids = pa.concat_arrays([self.ids, pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids)),
                                     pa.array(self._encode(others.to_pylist()), self.ids.type)])
        return pc.index_in(words, self.words)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [coded.ids for coded in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array, end: int) -> list:
        """The ids of each text and the token ``end``."""
        data, offsets = text_bytes(texts)
        starts, ends, row = split_words(data, offsets, SPACED)
        places = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(data[SPACED[data]].tobytes())).dictionary_encode()
        ids = self.look_up(words.dictionary).take(words.indices)
        # The end token stands after the last word of each text.
        known, after = pa.concat_arrays([self.ids, pa.array([[end]], self.ids.type)]), np.searchsorted(row, np.arange(len(texts)), side="right")
        order = np.insert(np.asarray(ids, np.int64), after, len(self.ids))
        found = known.take(pa.array(order))
        size = np.concatenate([[0], np.cumsum(found.value_lengths())])
        edges = np.concatenate([[0], size[after + np.arange(len(texts)) + 1]])
        return [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), found.flatten())]


@lru_cache(maxsize=1)
def worker_tokenizer(tokenizer: str) -> WordTokenizer:
    """The tokenizer of a Python worker, which keeps its known words from task to task."""
    return WordTokenizer(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end: int = 0, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) and ``token_piece``: ``piece`` (from 0), ``start`` and ``ids`` of each piece.

    ``tokenizer`` is the path of a tokenizer file that the driver can read.  Only texts of more than ``length`` tokens are cut.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = share(docs.sparkSession, file.read())
    fields = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))])
    name, kept = free_name(docs, "token_piece"), docs.columns if keep is None else keep
    coded = annotate(docs, text, lambda: partial(worker_tokenizer(model()).encode, end=end), fields, name, keep)
    ids = F.col(name)["ids"]
    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size(ids) - 1) / length).cast("int")), lambda i: F.struct(
        i.alias("piece"), (i * length).cast("long").alias("start"), F.slice(ids, i * length + 1, length).alias("ids")))
    return coded.select(*kept, F.explode(cut).alias(name))


def best_fit(sizes: np.ndarray, tokens: int, documents: int | None = None, cost: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; ``documents`` and ``cost`` are unlimited when None."""
    sizes = np.asarray(sizes, np.int64)
    limits = np.array([tokens, tokens if documents is None else documents, tokens**2 if cost is None else cost], float)
    demand = np.array([sizes.sum(), len(sizes), (sizes**2).sum()]) / limits
    binding = np.array([True, documents is not None and documents < tokens, cost is not None and cost < tokens**2])
    weights = np.where(binding, demand / max(demand[binding].max(initial=0), 1e-9), 0.0)
    order = np.argsort(-sizes, kind="stable")
    values, counts = np.unique(sizes, return_counts=True)
    at, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room, used, made, done = np.zeros((len(sizes), 3)), np.zeros(len(sizes), np.int64), 0, 0
    live = np.zeros(0, np.int64)
    for size, count in zip(values[::-1].tolist(), counts[::-1].tolist()):
        one = np.array([size, 1, size**2], float)
        needed = binding & (one > 0)
        fits = np.floor(room[live][:, needed] / one[needed]).min(1, initial=count).astype(np.int64)
        # A sequence just chosen has even less room left, so the next equal piece goes there too while it fits.
        norm = (weights * ((room[live] - one) / limits)**2).sum(1)
        chosen = np.argsort(np.where(fits > 0, norm, np.inf), kind="stable")
        chosen = chosen[:np.count_nonzero(fits)]
        filled = np.minimum(np.cumsum(fits[chosen]), count)
        share_of = np.diff(filled, prepend=0)
        bins, take = live[chosen][share_of > 0], share_of[share_of > 0]
        left = count - int(take.sum())
        if left:
            each = max(1, int(np.floor(limits[needed] / one[needed]).min(initial=left)))
            new = np.arange(made, made - (-left // each))
            room[new] = limits
            made += len(new)
            bins = np.concatenate([bins, new])
            take = np.concatenate([take, np.minimum(each, left - each * np.arange(len(new)))])
            live = np.concatenate([live, new])
        placed = order[done:done + count]
        nth = np.arange(count) - np.repeat(np.cumsum(take) - take, take)
        at[placed] = np.repeat(bins, take)
        offset[placed] = np.repeat(used[bins], take) + nth * size
        used[bins] += take * size
        room[bins] -= take[:, None] * one
        live = live[(room[live][:, binding] >= np.where(one > 0, [values[0], 1, values[0]**2], 0)[binding]).all(1)]
        done += count
    return at, offset


def pack(pieces: DataFrame, length: str, tokens: int, documents: int | None = None, cost: int | None = None, group: int = GROUP) -> DataFrame:
    """Add ``packed``: the ``sequence_id`` and ``offset`` of each row, whose number of tokens is the column ``length``.

    A sequence holds at most ``tokens`` tokens, ``documents`` rows and an attention cost of ``cost``.
    """
    key, name = free_name(pieces, "row"), free_name(pieces, "packed")
    rows = stored(pieces.withColumn(key, F.monotonically_increasing_id()))
    groups = rows.count() // group + 1
    sizes = rows.select(F.col(key).alias("row"), F.coalesce(F.col(length).cast("long"), F.lit(0)).alias("size"),
                        F.pmod(F.xxhash64(key), F.lit(groups)).alias("part"))

    def place(own: pa.Table) -> pa.Table:
        order = np.argsort(own["row"].to_numpy())
        at, offset = best_fit(own["size"].to_numpy()[order], tokens, documents, cost)
        return pa.table({"row": own["row"].to_numpy()[order], "sequence_id": at * groups + own["part"][0].as_py(), "offset": offset})

    placed = sizes.groupBy("part").applyInArrow(place, "row long, sequence_id long, offset long")
    placed = placed.select(F.col("row").alias(key), F.struct("sequence_id", "offset").alias(name))
    return rows.join(placed, key).select(*pieces.columns, name)


def sequences(packed: DataFrame, ids: str = "ids", place: str = "packed") -> DataFrame:
    """``(sequence_id, ids, starts)``: the tokens of each sequence and where its pieces start."""
    parts = F.array_sort(F.collect_list(F.struct(F.col(place)["offset"].alias("offset"), F.col(ids).alias("ids"))))
    return packed.groupBy(F.col(place)["sequence_id"].alias("sequence_id")).agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("starts"))
