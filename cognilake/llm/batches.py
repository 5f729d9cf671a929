"""Run NumPy over the text of Arrow batches, in pieces of bounded size, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cognilake.session import shared_dir

#: Bytes of text handled at once; a longer text is a piece of its own.
PIECE_BYTES = 2 << 20


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` (in either case) has the name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def share(spark: SparkSession, model: object) -> Callable[[], object]:
    """Broadcast a model of bounded size; the function returned gives it inside a task.

    It is sent with its code, so executors need no installed copy of this package.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(sent.value)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the ``n + 1`` offsets of its rows; a null is an empty text."""
    texts = pc.fill_null(texts, "")
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        texts, kind = texts.cast(pa.string()), np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice a batch so that each slice holds at most ``limit`` bytes of text (four for each item of a list), or one row."""
    column = batch.column(text)
    sizes = pc.multiply(pc.list_value_length(column).cast(pa.int64()), 4) if pa.types.is_list(column.type) else pc.binary_length(column)
    sizes = np.asarray(pc.fill_null(sizes, 0).cast(pa.int64()))
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def annotate(df: DataFrame, text: str, work: Callable[[], Callable[[pa.Array], list]], fields: T.StructType,
             name: str, keep: list[str] | None = None) -> DataFrame:
    """Return ``df``'s columns ``keep`` (default: all) and a struct column ``name`` computed from ``text``.

    ``work`` is called once per task and returns the function that turns a string array into one
    array per field.  Rows keep their order and number, so no join is needed to attach results.  A column
    that already has the name ``name``, in either case, is replaced.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() != name.lower()]
    source = df if text in kept else df.select(*kept, text)
    source = source if keep is None else source.select(*dict.fromkeys([*kept, text]))
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(name, fields)])
    kinds = [to_arrow_type(f.dataType) for f in fields]
    labels = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = work()
        for batch in batches:
            for piece in pieces(batch, text):
                made = [x if isinstance(x, pa.Array) and x.type == kind else pa.array(x, type=kind)
                        for x, kind in zip(function(piece.column(text)), kinds)]
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept),
                                                  pa.StructArray.from_arrays(made, labels)], [*kept, name])

    return source.mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so that its size is known to later joins."""
    path = f"{shared_dir(df.sparkSession)}/stored-{uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str) -> DataFrame:
    """Like ``stored``, in buckets of ``key``: later joins on it move only their other side, not these rows."""
    spark, name = df.sparkSession, f"stored_{uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, key).write.bucketBy(buckets, key)
     .saveAsTable(name, format="parquet", path=f"{shared_dir(spark)}/{name}", compression="zstd"))
    return spark.table(name)
