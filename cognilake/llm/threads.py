"""Rebuild conversations from messages that quote each other, and format them as chats without the quotes.

Each line's quote level is the number of ``>`` signs before it.  Quoted lines are normalised and hashed, and
each hash is looked up among the own lines of earlier messages of the thread; the latest one that has it is
the line's origin.  Only lines with an origin are quotes; others that start with the sign stay, as in program output.  A message answers the origin of most of its least nested quotes.  Messages then stand
in reply order: by the message that opened the exchange, the number of replies between, and their turn.

Defined results for odd input: equal rows are one message; a null text is an empty one; a message whose
quotes have no origin opens an exchange of its own, and so does one without quotes; messages without a
thread id form one thread; a null turn comes first.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cognilake.llm.batches import annotate
from cognilake.session import cut_lineage

#: Messages in one row of the formatted result; a longer conversation has several rows.
PART = 256
_LEVEL = re.compile(r"(?:\s*>)+ ?")
_PART = T.StructType([T.StructField("text", T.StringType()), T.StructField("quote", T.LongType())])
_QUOTE = T.StructType([T.StructField("level", T.IntegerType()), T.StructField("line", T.LongType())])


def _hash(line: str) -> int | None:
    """Hash of a line in lower case with single spaces; None for a line without letters or digits."""
    words = " ".join(line.lower().split())
    return xxhash.xxh64_intdigest(words) - 2**63 if any(map(str.isalnum, words)) else None


def parse(text: str | None) -> tuple[list[dict], list[int], list[dict]]:
    """The message in parts, the hashes of its own lines, and the hash and level of each quoted line.

    A part is a run of own lines, or a quoted line (with ``quote``, its hash) and the quoted lines without words after it.
    """
    parts, own, quotes = [], set(), []
    for line in (text or "").split("\n"):
        mark = _LEVEL.match(line)
        found = _hash(line[mark.end():] if mark else line)
        if mark and found is not None:
            quotes.append({"level": mark[0].count(">"), "line": found})
        elif not mark:
            own.add(found)
        if parts and (found is None and parts[-1]["quote"] is not None if mark else parts[-1]["quote"] is None):
            parts[-1]["text"] += "\n" + line
        else:
            parts.append({"text": line, "quote": found if mark else None})
    return parts, sorted(own - {None}), quotes


def link_replies(messages: DataFrame, thread: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(thread, number, parent, role, turn, text)``: messages without quotes and the number of the one each answers."""
    rows = messages.select(F.col(thread).alias("thread"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).distinct()
    order = Window.partitionBy("thread").orderBy("turn", "role", "text")
    fields = T.StructType([T.StructField("parts", T.ArrayType(_PART)), T.StructField("lines", T.ArrayType(T.LongType())),
                           T.StructField("quotes", T.ArrayType(_QUOTE))])
    numbered = rows.withColumn("number", F.row_number().over(order)).withColumn("id", F.xxhash64("thread"))
    parsed = cut_lineage(annotate(numbered, "text", lambda: lambda texts: [pa.array(c, k) for c, k in zip(
        zip(*map(parse, texts.to_pylist())), (pa.list_(pa.struct([("text", pa.string()), ("quote", pa.int64())])), pa.list_(pa.int64()), pa.list_(pa.struct([("level", pa.int32()), ("line", pa.int64())]))))],
        fields, "parsed", keep=["id", "thread", "number", "role", "turn"]).select("id", "thread", "number", "role", "turn", "parsed.*"))
    said = parsed.select("id", "number", F.explode("lines").alias("line"), F.lit(0).alias("level"))
    quoted = parsed.select("id", "number", F.explode("quotes").alias("q")).select("id", "number", F.col("q.line").alias("line"), F.col("q.level").alias("level"))
    earlier = Window.partitionBy("id", "line").orderBy("number").rangeBetween(Window.unboundedPreceding, -1)
    # A line that only ever stood behind quote marks was first said by the message that has it first.
    first = F.min("number").over(Window.partitionBy("id", "line"))
    origins = said.unionAll(quoted).withColumn("origin", F.coalesce(
        F.max(F.when(F.col("level") == 0, F.col("number"))).over(earlier), F.when(first < F.col("number"), first)))
    votes = origins.where("level > 0 AND origin IS NOT NULL").groupBy("id", "number", "level", "origin").agg(
        F.count("*").alias("count"), F.collect_set("line").alias("lines"))
    parents = votes.groupBy("id", "number").agg(F.max_by("origin", F.struct(-F.col("level"), "count", "origin")).alias("parent"),
                                                F.flatten(F.collect_list("lines")).alias("known"))
    own = F.filter("parts", lambda p: p["quote"].isNull() | ~F.array_contains(F.coalesce("known", F.array().cast("array<long>")), p["quote"]))
    text = F.regexp_replace(F.array_join(F.transform(own, lambda p: p["text"]), "\n"), r"\A\s+|\s+\z", "")
    return parsed.join(parents, ["id", "number"], "left").select("id", "thread", "number", "parent", "role", "turn", text.alias("text"))


def reply_order(linked: DataFrame) -> DataFrame:
    """Add each message's ``root``, its ``depth`` below it, and its ``position`` in the thread's reply order."""
    first = cut_lineage(linked.select("id", "number", F.coalesce("parent", "number").alias("root"),
                                      F.col("parent").isNotNull().cast("int").alias("depth"), F.col("parent").isNull().alias("top")))
    steps, climbing = first.where("top"), first.where("NOT top")
    while not climbing.isEmpty():
        # Each pass doubles the distance looked back, and only messages still below their root take part.
        above = steps.unionAll(climbing).select("id", F.col("number").alias("root"), F.col("root").alias("further"), F.col("depth").alias("more"), "top")
        moved = cut_lineage(climbing.drop("top").join(above, ["id", "root"]).select(
            "id", "number", F.col("further").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "top"))
        steps, climbing = steps.unionAll(moved.where("top")), moved.where("NOT top")
    steps = steps.drop("top")
    order = Window.partitionBy("id").orderBy("root", "depth", "number")
    return linked.join(steps, ["id", "number"]).withColumn("position", F.row_number().over(order))


def format_threads(messages: DataFrame, part: int = PART, **columns) -> DataFrame:
    """Conversations in reply order without quotes, ``part`` messages a row.

    Returns ``thread, part, messages`` (position, number, parent, depth, role, text) and ``chat``, the messages
    between role marks.
    """
    rows = reply_order(link_replies(messages, **columns))
    message = F.struct("position", "number", "parent", "depth", "role", "text")
    grouped = rows.groupBy("id", "thread", F.floor((F.col("position") - 1) / part).cast("int").alias("part")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    line = lambda m: F.concat(F.lit("<|"), F.coalesce(m["role"], F.lit("unknown")), F.lit("|>\n"), m["text"], F.lit("\n<|end|>\n"))
    return grouped.select("thread", "part", "messages", F.array_join(F.transform("messages", line), "").alias("chat"))
