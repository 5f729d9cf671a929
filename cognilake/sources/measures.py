"""Folders with one file per measure, and wide tables with one column per term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cognilake.operators.tables import to_long

_PLAIN = frozenset(b"abcdefghijklmnopqrstuvwxyz0123456789_-.")


def measure_file_name(measure: str, ending: str = "parquet") -> str:
    """File name of a measure: everything but small letters, digits and ``_-.`` is percent-encoded.

    Names that differ only in case or Unicode form thus stay apart on every file system.  A mark at the start is encoded
    too, as scans skip files that begin with a dot or an underscore.
    """
    text = measure.encode()
    return "".join(chr(b) if b in _PLAIN and (i or chr(b).isalnum()) else f"%{b:02X}" for i, b in enumerate(text)) + f".{ending}"


def _decoded(text: Column) -> Column:
    """Percent-decoded text, or the text itself where it is not percent-encoded; a plus sign stays."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def read_measure_dir(spark: SparkSession, folder: str, schema: T.StructType | str, measure: str = "measure", ending: str = "parquet",
                     **options) -> DataFrame:
    """All files ``*.ending`` of ``folder`` as one table, with the column ``measure`` taken from each file's name.

    One scan reads every file with the declared schema; nothing depends on how many there are.
    """
    reader = spark.read.schema(schema).options(pathGlobFilter=f"*.{ending}", **options)
    rows = reader.parquet(folder) if ending == "parquet" else reader.csv(folder)
    # The scan gives the name as part of a URI, which adds an encoding of its own.
    stem = F.substring(F.col("_metadata.file_name"), F.lit(1), F.length("_metadata.file_name") - len(ending) - 1)
    return rows.select(_decoded(_decoded(stem)).alias(measure), "*")


def read_wide_counts(spark: SparkSession, path: str, name: str = "term", value: str = "n", dtype: str = "int") -> DataFrame:
    """A headed text file with an id and one column per ``name`` in long form, without the blank cells.

    The names come from the header, so the file may gain columns or reorder them; the first column is the id.  All files of a
    folder must have the same header.
    """
    options = {"escape": '"', "maxColumns": 1_000_000, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    header = list(spark.read.options(**options).csv(path).first())
    places = ", ".join([f"c0 long, {', '.join(f'c{i} {dtype}' for i in range(1, len(header)))}"])
    rows = spark.read.schema(places).options(header=True, enforceSchema=True, **options).csv(path)
    long = to_long(rows, ["c0"], "place", value, keep_nulls=False)
    names = spark.createDataFrame([(f"c{i}", h) for i, h in enumerate(header)], "place string, label string")
    return long.join(F.broadcast(names), "place").select(F.col("c0").alias(header[0]), F.col("label").alias(name), value)
