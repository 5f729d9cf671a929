"""Exact ordered positions and quantiles per group without gathering a group in one task.

A group (a variable) may hold a large share of all rows, so a window partitioned by the group
or an exact ``percentile`` aggregate would put the whole group in one task.  Instead rows are
range-partitioned on ``(group, value)``, so a large group spreads over many partitions, sorted
within each partition, and numbered with ``monotonically_increasing_id`` (partition id in the
upper bits, row index below).  The numbered rows are stored before they are read again, so counts and
rows always come from the same partitions.  A tiny table of per-(group, partition) counts, prefix-summed by a
window over partitions, turns local numbers into exact 1-based positions.  Equal values are
adjacent, so their positions form one block whatever their order among themselves; a tie-break
column lets a block of equal values spread over several partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cognilake.session import cut_lineage

_PID_SHIFT = 33


def positions(df: DataFrame, by: list[str], value: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``i`` (1-based position of ``value`` in ascending order within ``by``) and ``n`` (group size).

    Rows with a null ``value`` are dropped.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = cut_lineage(df.where(F.col(value).isNotNull())
                       .withColumn("_tie", F.xxhash64(F.monotonically_increasing_id()))
                       .repartitionByRange(parts, *by, value, "_tie").drop("_tie")
                       .sortWithinPartitions(*by, value)
                       .withColumn("_mid", F.monotonically_increasing_id())
                       .withColumn("_pid", F.shiftright(F.col("_mid"), _PID_SHIFT)))
    blocks = rows.groupBy(*by, "_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*by).orderBy("_pid")
    offsets = blocks.select(
        *by, "_pid", "_first",
        (F.sum("_cnt").over(w) - F.col("_cnt")).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy(*by)).alias("n"))
    return (rows.join(F.broadcast(offsets), [*by, "_pid"])
            .withColumn("i", F.col("_mid") - F.col("_first") + F.col("_before") + 1)
            .drop("_mid", "_pid", "_first", "_before"))


def exact_quantiles(df: DataFrame, by: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group with linear interpolation between order statistics.

    The quantile at p sits at position h = 1 + p(n - 1); it is x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h]),
    the definition of R's default (type 7) and Spark's ``percentile``.  The positioned rows are read
    once: only the (at most two per quantile) order statistics around each h survive the filter, and
    a grouped aggregate with map-side combine picks them out.
    Returns ``by`` columns, ``n`` and one column per entry of ``probs``.
    """
    pos = positions(df.select(*by, value), by, value)
    n, i, x = F.col("n"), F.col("i"), F.col(value)
    keep = F.lit(False)
    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        lo = F.floor(1 + F.lit(p) * (n - 1))
        keep = keep | (i == lo) | (i == lo + 1)
        aggs += [F.max(F.when(i == lo, x)).alias(f"_lo_{name}"), F.max(F.when(i == lo + 1, x)).alias(f"_hi_{name}")]
    picked = pos.where(keep).groupBy(*by).agg(*aggs)
    out = []
    for name, p in probs.items():
        h = 1 + F.lit(p) * (n - 1)
        frac = h - F.floor(h)
        x_lo, x_hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        out.append(F.when(frac == 0, x_lo).otherwise(x_lo + frac * (x_hi - x_lo)).alias(name))
    return picked.select(*by, "n", *out)
