"""Continuous ingest of uploaded plays into the staged play table.

Plays are read as a file stream with the declared ``game_sessions`` schema and staged by the
same row-local parse as the batch job (``operators.plays.stage_plays``).  The sink is keyed by
session id: each micro-batch adds only plays that the table does not hold yet, so a repeat is
dropped and a late play kept however old it is.  A micro-batch has its own folder, named by the
stream and the batch number; a batch that runs again after a stop replaces just that folder.  With a
new checkpoint the stream reads all files again and finds its plays already stored.  No state
grows with the stream; a batch reads the table's session ids, so large batches pay off.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cognilake.operators.plays import stage_plays
from cognilake.session import shared_dir
from cognilake.sources.tables import SCHEMAS

STAGED_COLUMNS = ["session_id", "user_id", "game_id", "game_name", "game_version", "game_time", "n_trials",
                  "parse_status"]


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def _as_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads folders: a table stored as one file is read from its folder by name."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, None
    return hpath.getParent().toString(), hpath.getName()


def _add_new_plays(sink: str):
    """The batch writer: staged plays whose session id is in no other batch's folder."""
    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        fresh = stage_plays(batch)
        if _exists(spark, sink):
            held = read_staged(spark, sink, "stream", "batch").where(
                (F.col("stream") != stream) | (F.col("batch") != number))
            fresh = fresh.join(held.select("session_id"), "session_id", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{sink}/stream={stream}/batch={number}")
    return write


def start_stage_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       files_per_trigger: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Start staging plays from the files under ``source`` into the Parquet table ``sink``.

    One stream at a time may write to a sink.
    """
    reader = spark.readStream.schema(SCHEMAS["game_sessions"]).option("maxFilesPerTrigger", files_per_trigger)
    folder, name = _as_folder(spark, source)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    writer = (reader.parquet(folder).writeStream.foreachBatch(_add_new_plays(sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_staged(spark: SparkSession, sink: str, *more: str) -> DataFrame:
    """The staged play table written by the stream; ``more`` may name its folder columns."""
    schema = T.StructType([*[f for f in SCHEMAS["game_sessions"] if f.name in STAGED_COLUMNS],
                           T.StructField("n_trials", T.IntegerType()), T.StructField("parse_status", T.StringType()),
                           T.StructField("stream", T.StringType()), T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(sink).select(*STAGED_COLUMNS, *more)


def stage_all(spark: SparkSession, source: str, run_dir: str | None = None) -> DataFrame:
    """Consume every file now under ``source`` and return the staged table.

    ``run_dir`` holds the sink and the checkpoint; rerunning with the same folder resumes from
    the checkpoint.  By default a new folder under the session's shared folder is used.
    """
    run_dir = run_dir or f"{shared_dir(spark).rstrip('/')}/stage-stream-{uuid.uuid4().hex}"
    query = start_stage_stream(spark, source, f"{run_dir}/table", f"{run_dir}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_staged(spark, f"{run_dir}/table")
