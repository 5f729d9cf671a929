"""Identify the language of texts from what they say, what they declare and where they come from.

Evidence is combined by Bayes' rule.  The text gives a likelihood per language from its letter triples,
counted over all labelled documents.  The declared language counts as much as it proves right: its
likelihood comes from how often pages that read like each language declare it.  The prior is that of the
host, smoothed towards its address suffix, and that towards all rows; a row's own vote is taken out of it.
Counts per host are grouped in Spark and joined back, so any number of hosts works.  Every declared language
is learned, however rare; a language takes as much memory as it has different triples.

``und`` stands for text that no known language explains better than chance, or that has no letters.
Defined results for odd input: null and empty texts are ``und`` with confidence 1; a missing declaration,
host or suffix is a value like any other; without labelled texts every text with letters is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cognilake.llm.batches import annotate, pieces, share, stored, text_bytes
from cognilake.llm.words import lower

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Most frequent languages, whose triples are counted in arrays; those of the others are counted by sorting.
FREQUENT = 64
#: Weight of a triple: neighbours share letters, so they count less than independent proof would.
TRIPLE_WEIGHT = 0.3
#: Rows that the wider prior counts for, at each level.
PRIOR_ROWS = 10.0
_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


def triples(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the three bytes around each byte, and whether a letter is in their middle."""
    data = lower(data)
    code = np.zeros(len(data), np.uint32)
    code[1:-1] = data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:]
    real = _LETTER[data]
    real[:1] = real[-1:] = False
    return (code * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64), real


def subtag(declared: Column) -> Column:
    """The language part of a declaration such as ``en-US``; empty when there is none."""
    return F.lower(F.regexp_extract(F.coalesce(declared, F.lit("")), "^\\s*([A-Za-z]{2,8})", 1))


class TripleLogs:
    """Log-probability of each triple per language, a row at a time; the last row is chance."""

    def __init__(self, languages: int, cells: np.ndarray, counts: np.ndarray):
        order = np.argsort(cells)
        self.ends = np.searchsorted(cells[order], np.arange(languages + 1) * BUCKETS)
        self.buckets, self.counts = (cells[order] % BUCKETS).astype(np.uint16), counts[order].astype(np.float32)

    def __len__(self) -> int:
        return len(self.ends)

    def __getitem__(self, k: int) -> np.ndarray:
        if k >= len(self):
            raise IndexError(k)
        row = np.full(BUCKETS, 0.1, np.float32)
        if k < len(self) - 1:
            own = slice(self.ends[k], self.ends[k + 1])
            row[self.buckets[own]] += self.counts[own]
        return np.log(row / row.sum(dtype=np.float64)).astype(np.float32) * np.float32(TRIPLE_WEIGHT)


class TripleModel:
    """Scores texts by their triples, given as counts per cell: a language's number times ``BUCKETS`` plus the bucket."""

    def __init__(self, languages: list[str], cells: np.ndarray, counts: np.ndarray):
        self.languages = [*languages, UNKNOWN]
        self.logs = TripleLogs(len(languages), cells, counts)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood (text, language) and number of letters of each text."""
        data, offsets = text_bytes(texts)
        bucket, real = triples(data)
        full = np.diff(offsets) > 0
        real[offsets[:-1][full]] = real[offsets[1:][full] - 1] = False
        place = np.flatnonzero(real)
        at = np.searchsorted(place, offsets)
        bucket = bucket[place]
        out = np.empty((len(texts), len(self.languages)))
        for k, logs in enumerate(self.logs):
            sums = np.concatenate([[0.0], np.cumsum(logs[bucket], dtype=np.float64)])
            out[:, k] = sums[at[1:]] - sums[at[:-1]]
        letters = np.concatenate([[0], np.cumsum(_LETTER[lower(data)])])
        return out, letters[offsets[1:]] - letters[offsets[:-1]]


def train(labelled: DataFrame, text: str = "text", language: str = "lang") -> TripleModel:
    """Count letter triples per language over all labelled texts."""
    rows = labelled.select(subtag(F.col(language)).alias("language"), F.col(text).alias("text")) \
        .where(~F.col("language").isin("", UNKNOWN))
    languages = [r.language for r in rows.groupBy("language").count().orderBy(F.desc("count"), "language").collect()]
    code = {name: k for k, name in enumerate(languages)}

    def cells(places: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(places), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(x[k:k + (1 << 16)], pa.int64()) for x in (places, counts)], ["cell", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(min(len(languages), FREQUENT) * BUCKETS, np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, offsets = text_bytes(piece.column("text"))
                own = np.array([code[x] for x in piece.column("language").to_pylist()], np.int64)
                bucket, real = triples(data)
                found = (bucket + np.repeat(own, np.diff(offsets)) * BUCKETS)[real]
                frequent = found < len(total)
                total += np.bincount(found[frequent], minlength=len(total))
                yield from cells(*np.unique(found[~frequent], return_counts=True))
        some = np.flatnonzero(total)
        yield from cells(some, total[some])

    if not languages:
        return TripleModel([], np.zeros(0, np.int64), np.zeros(0))
    counted = rows.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return TripleModel(languages, counted["cell"].to_numpy(), counted["n"].to_numpy())


def _votes(rows: DataFrame, key: str) -> DataFrame:
    """How many rows of each key read like each language, as a map from the languages that occur."""
    return rows.groupBy(key, "best").agg(F.sum("count").alias("n")) \
        .groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("best", "n"))).alias("votes"))


def _blend(votes: Column, prior: Column, own: Column) -> Column:
    """Share of each language among the votes but one for ``own``, with the wider prior as ``PRIOR_ROWS`` further votes."""
    total = F.aggregate(F.map_values(votes), F.lit(0.0), lambda a, x: a + x) - F.when(own >= 0, 1).otherwise(0) + PRIOR_ROWS
    given = lambda k: F.coalesce(F.try_element_at(votes, k), F.lit(0)) - F.when(k == own, 1).otherwise(0)
    return F.transform(prior, lambda p, k: (given(k) + p * PRIOR_ROWS) / total)


def identify(df: DataFrame, model: TripleModel, text: str, declared: Column, host: Column, suffix: Column,
             keep: list[str]) -> DataFrame:
    """``df``'s columns ``keep`` and a struct ``language_id``: ``language``, its ``confidence`` from 0 to 1 and
    ``by_text``, the language that the text alone suggests."""
    names, size, shared = model.languages, len(model.languages), share(df.sparkSession, model)

    def work():
        own = shared()

        def judge(texts: pa.Array) -> list:
            scores, letters = own.score(texts)
            scores[letters == 0] = [*[-1e9] * (size - 1), 0.0]
            flat = pa.array(scores.ravel())
            return [pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * size), flat),
                    pa.array(scores.argmax(1).astype(np.int32) if len(texts) else [], pa.int32())]
        return judge

    fields = T.StructType([T.StructField("scores", T.ArrayType(T.DoubleType())), T.StructField("best", T.IntegerType())])
    place = F.create_map(*(F.lit(x) for k, name in enumerate([*names[:-1], "", UNKNOWN]) for x in (name, k)))
    said = F.coalesce(F.try_element_at(place, subtag(declared)), F.lit(size))
    packed = df.select(F.struct(*keep).alias("row"), F.col(text).alias("text"), said.alias("said"),
                       F.coalesce(host, F.lit("")).alias("host"), F.coalesce(suffix, F.lit("")).alias("suffix"))
    judged = annotate(packed, "text", work, fields, "seen", keep=["row", "said", "host", "suffix"])
    # The votes need the whole table first; this pass keeps only its small columns.
    small = packed.select("text", "said", "host", "suffix")
    counted = stored(annotate(small, "text", work, fields, "seen", keep=["said", "host", "suffix"])
                     .groupBy("said", "host", "suffix", F.col("seen.best").alias("best")).count())
    matrix = np.zeros((size + 1, size))
    for r in counted.groupBy("said", "best").agg(F.sum("count").alias("n")).collect():
        matrix[r.said, r.best] = r.n
    overall = (matrix.sum(0) + 1) / (matrix.sum() + size)
    usual = (matrix.sum(1, keepdims=True) + 1) / (matrix.sum() + size + 1)
    trust = np.log((matrix + PRIOR_ROWS * usual) / (matrix.sum(0) + PRIOR_ROWS))
    # Tables with a row per declaration or suffix are joined: written into the query they would outgrow it.
    proofs = df.sparkSession.createDataFrame(pa.table({"said": pa.array(range(size + 1), pa.int32()), "proof": pa.array(list(trust))}))
    widest = F.array(*(F.lit(float(v)) for v in overall))
    suffixes = stored(_votes(counted, "suffix").select("suffix", _blend(F.col("votes"), widest, F.lit(-1)).alias("wide")))
    hosts = stored(_votes(counted, "host").join(counted.groupBy("host").agg(F.min("suffix").alias("suffix")), "host"))
    prior = _blend(F.col("votes"), F.col("wide"), F.col("seen.best"))
    joined = judged.drop("suffix").join(hosts, "host").join(suffixes, "suffix").join(F.broadcast(proofs), "said") \
        .select("row", "seen", F.zip_with(F.zip_with("seen.scores", prior, lambda s, p: s + F.log(p)), "proof", lambda s, q: s + q).alias("total"))
    best = F.array_max("total")
    number = F.array_position("total", best).cast("int")
    return joined.select("row.*", F.struct(
        F.element_at(F.array(*map(F.lit, names)), number).alias("language"),
        (1 / F.aggregate("total", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("confidence"),
        F.element_at(F.array(*map(F.lit, names)), F.col("seen.best") + 1).alias("by_text")).alias("language_id"))


def visible_text(html: Column) -> Column:
    """The words of an HTML page without scripts, styles, comments, tags and character references."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")


def identify_pages(pages: DataFrame, model: TripleModel, keep: list[str], url: str = "url", html: str = "html") -> DataFrame:
    """Language of web pages, from their text, ``lang`` attribute, host and top-level domain."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.regexp_extract(F.coalesce(F.col(html), F.lit("")), r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([\w-]+)""", 1)
    rows = pages.select(F.struct(*keep).alias("row"), visible_text(F.col(html)).alias("text"), declared.alias("declared"), host.alias("host"))
    found = identify(rows, model, "text", F.col("declared"), F.col("host"), F.substring_index("host", ".", -1), ["row"])
    return found.select("row.*", "language_id")


def keep_identified(docs: DataFrame, text: str = "text", declared: str = "lang", host: str = "source",
                    languages: list[str] | None = None) -> DataFrame:
    """Documents in one of ``languages`` (default: all that the labelled documents teach), with their own columns."""
    model = train(docs, text, declared)
    wanted = model.languages[:-1] if languages is None else languages
    found = identify(docs.select(F.struct(*docs.columns).alias("doc")), model, f"doc.{text}", F.col(f"doc.{declared}"),
                     F.col(f"doc.{host}"), F.lit(""), ["doc"])
    return found.where(F.col("language_id.language").isin(wanted)).select("doc.*")
