"""Declared schemas and readers for the assessment tables.

Every table is read with an explicit schema, so a scan never infers types and the
Parquet reader can prune columns and push filters into the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()
_TS, _B, _I = T.TimestampNTZType(), T.BooleanType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "game_sessions": _schema(("session_id", _L), ("user_id", _L), ("course_name", _S), ("game_id", _L),
                             ("game_name", _S), ("game_version", _S), ("game_time", _TS),
                             ("game_duration", _L), ("game_data", _S)),
    "participants": _schema(("user_id", _L), ("user_name", _S), ("user_sex", _S), ("user_dob", T.DateType()),
                            ("school", _S), ("province", _S), ("city", _S), ("district", _S), ("grade", _S),
                            ("class", _S)),
    "progress": _schema(("user_id", _L), ("project_name", _S), ("project_progress", _D)),
    "index_scores": _schema(("user_id", _L), ("session_id", _L), ("game_id", _L), ("game_name", _S),
                            ("game_time", _TS), ("index_name", _S), ("score", _D)),
    "score_deliveries": _schema(("session_id", _L), ("index_name", _S), ("delivery_no", _I), ("user_id", _L),
                                ("game_id", _L), ("game_name", _S), ("game_time", _TS), ("score", _D)),
    "platform_scores": _schema(("user_id", _L), ("course_name", _S), ("game_id", _L), ("game_name", _S),
                               ("ability_id", _L), ("game_time", _TS), ("game_score_raw", _D),
                               ("game_score_std", _D)),
    "games": _schema(("game_id", _L), ("game_name", _S), ("game_name_abbr", _S), ("prep_fun_name", _S),
                     ("needs_keyboard", _B), ("right_is_keyboard", _B), ("payload_check", _S),
                     ("version_rule", _S), ("rule_start", _TS), ("rule_end", _TS), ("acc_fix_before", _TS),
                     ("consistency", _S), ("course_name", _S)),
    "index_rules": _schema(("game_name", _S), ("game_name_abbr", _S), ("index_name", _S), ("dimension", _S),
                           ("reversed", _S), ("check_result", _S)),
    "calibration": _schema(("game_name", _S), ("num_trials", _I), ("chance", _D), ("target_index", _S)),
    "abilities": _schema(("ability_id", _L), ("ab_type", _S), ("ab_name_first", _S), ("ab_name_second", _S)),
    "study_terms": _schema(("study_id", _L), ("term", _S), ("n", _I)),
    "term_labels": _schema(("term_name", _S), ("meta_name", _S)),
    "voxel_maps": _schema(("paradigm", _S), ("voxel_num", _L), ("value", _D)),
}

#: Catalog tables: fixed size whatever the data volume, so they are safe to broadcast.
CATALOG_TABLES = frozenset({"games", "index_rules", "calibration", "abilities", "term_labels"})


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table under ``base`` with its declared schema (``scan_table``)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, base).games``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


#: Stands for a quoted empty cell while a rule file is read, to tell it from a blank one.
_EMPTY = "\u0000empty"


def read_rules(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV rule file with its declared schema.

    Blank cells are missing, quoted empty ones are empty text; spaces, quotes and commas inside quotes stay, and a leading
    byte-order mark is ignored.
    """
    rows = (spark.read.options(header=True, encoding="UTF-8", nullValue="", emptyValue=_EMPTY, escape='"', multiLine=True,
                               ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST")
            .schema(schema).csv(path))
    return rows.select(*[F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name) if f.dataType == _S else F.col(f.name)
                         for f in schema])


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a source table over JDBC in ``num_partitions`` parallel range slices of ``partition_column``."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result table for later jobs, replacing only the partitions it writes (safe to rerun)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_stage``."""
    return spark.read.parquet(path)
