"""Session helpers: a tuned SparkSession for local runs and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: ANSI semantics, UTC wall clock, adaptive execution.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Scorers are built from thousands of small expressions; noting the caller of each takes most of that time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "cognilake", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Return a SparkSession with the library defaults (for tests, notebooks and local runs)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``; a cluster sets it to storage every executor can
    reach.  When unset, the caller must set it (tests use a fresh temporary folder).
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``spark.checkpoint.dir`` when set, else set it to ``fallback`` (a folder made by the caller)."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
    return checkpoint_dir(spark)


def stage_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Compute a per-group statistics table now and return it stored.

    Used for tables with one row per variable (or per variable and statistic), whose size is
    bounded by the catalog, not by the data.  Later steps join it back to the data; staging it
    keeps their plans linear instead of re-deriving the statistics inside every consumer.
    Up to ``max_rows`` rows become a local relation; a larger table never passes through the driver
    but is written to the shared checkpoint folder.
    """
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        return cut_lineage(df)
    return df.sparkSession.createDataFrame(rows, df.schema)


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables and stream checkpoints a job writes for itself.

    ``spark.checkpoint.dir`` when the session names one (a cluster must).  A local session
    without it gets a fresh temporary folder, set as its checkpoint folder.
    """
    if not spark.conf.get("spark.checkpoint.dir", None):
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        import tempfile
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="cognilake-"))
    return checkpoint_dir(spark)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder now and continue from the written copy.

    For intermediate tables that several later steps read: each reads the stored rows instead
    of recomputing (and re-planning) the steps behind them, and a lost executor costs a re-read,
    not a recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
