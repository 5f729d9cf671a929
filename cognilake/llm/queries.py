"""Jobs ``(spark, folder) -> DataFrame`` over the text tables of a folder."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cognilake.llm import credentials, decontaminate, language, likelihood, neighbours, packing, personal, repeats, sentencepieces, simhash
from cognilake.llm.batches import annotate


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark words per document, with a digest of the items found and the verdict."""
    found = decontaminate.find_leaks(read(spark, base, "documents"), read(spark, base, "benchmark"), keep=["doc_id"])
    leak = F.col("leak")
    return found.select("doc_id", leak["n_words"].alias("n_words"), F.size(leak["hits"]).cast("long").alias("n_hit"),
                        F.size(leak["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort(leak["items"]), ","), 256).alias("items_sha256"),
                        decontaminate.contaminated("leak").alias("contaminated"), leak["matches"].alias("matches"))


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document its near-duplicate links reach."""
    found = simhash.near_duplicates(read(spark, base, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _in_order(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans sorted by start, then by the order of their kinds."""
    order = F.array(*(F.lit(k) for k in kinds))
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_sort(keyed)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the plain forms, and all spans."""
    found = personal.find_personal_data(read(spark, base, "documents"), keep=["doc_id"])
    plain, added = F.col("personal")["patterns"], F.col("personal")["added"]
    return found.select("doc_id", *(_count(plain, k).alias(f"n_{k}") for k in personal.KINDS),
                        F.sha2(_span_list(plain), 256).alias("base_sha256"),
                        _span_list(_in_order(F.concat(plain, added), personal.KINDS)).alias("spans"))


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every web page, learned from the labelled documents."""
    model = language.train(read(spark, base, "documents"))
    found = language.identify_pages(read(spark, base, "pages"), model, ["page_id", "url"])
    return found.select("page_id", "url", "language_id.*")


def sentence_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to."""
    coded = sentencepieces.encode(read(spark, base, "documents"), keep=["doc_id"]).select("doc_id", "pieces.ids")
    found = sentencepieces.decode(coded, "ids")
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "ids", "decoded.text")


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known forms, and all spans."""
    found = credentials.find_secrets(read(spark, base, "documents"), keep=["doc_id"])
    plain, added = F.col("secrets")["patterns"], F.col("secrets")["added"]
    return found.select("doc_id", *(_count(plain, k).alias(f"n_{k}") for k in credentials.KINDS[:3]),
                        F.sha2(_span_list(plain), 256).alias("base_sha256"),
                        _span_list(_in_order(F.concat(plain, added), credentials.KINDS)).alias("spans"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth vector."""
    return neighbours.nearest(read(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, neighbours=5)


def text_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document under a model that has not seen a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return likelihood.score_texts(read(spark, base, "documents"), held_out)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes that occur elsewhere too."""
    return repeats.remove_repeats(read(spark, base, "documents"), size=200).drop("kept")


def _ids_crc32(lists: pa.Array) -> list:
    """Checksum of each list of token ids as unsigned 32-bit numbers, lowest byte first."""
    ids, edges = lists.flatten().to_numpy().astype("<u4"), [0, *lists.value_lengths().to_numpy().cumsum().tolist()]
    return [pa.array([zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:])], pa.int64())]


def packed_documents(spark: SparkSession, base: str, tokenizer: str | None = None, length: int = 2048) -> DataFrame:
    """Where every document's tokens stand when all documents are packed into sequences of at most ``length`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read(spark, base, "documents"), tokenizer, length, keep=["doc_id"])
    pieces = pieces.select("doc_id", "token_piece.*").withColumn("length", F.size("ids").cast("long"))
    digest = T.StructType([T.StructField("crc32", T.LongType())])
    rows = annotate(pieces, "ids", lambda: _ids_crc32, digest, "ids_digest", keep=["doc_id", "piece", "start", "length"])
    packed = packing.pack(rows, "length", tokens=length)
    return packed.select("doc_id", "piece", "start", "length", F.col("ids_digest.crc32").alias("ids_crc32"), "packed.*")
