"""Scores per ability dimension: do the task indices of a dimension belong together?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cognilake.operators.structure import pairwise_correlation
from cognilake.session import cut_lineage, stage_small

#: Variances of standardised scores below this are rounding errors.
NOISE = 1e-20


def dimension_agreement(cells: DataFrame, members: DataFrame) -> DataFrame:
    """Cronbach's alpha of each dimension and the correlation of every pair of dimensions.

    ``cells`` holds one score per ``user_id`` and ``variable``, ``members`` the variables of each ``dimension``.
    A user has a score in a dimension, the mean of the standardised cells, only with a cell in all its variables.
    Variables that do not vary drop out.  Returns ``dim_x, dim_y, n_users, r`` with ``dim_x <= dim_y``; ``r`` is
    alpha where both are the same, and null where it is undefined.
    """
    spread = cells.groupBy("variable").agg(F.avg("score").alias("mean"), F.stddev_samp("score").alias("sd"),
                                           (F.min("score") < F.max("score")).alias("varies")).where("varies")
    used = stage_small(spread.join(F.broadcast(members.select("variable", "dimension").dropna().distinct()), "variable"))
    sizes = used.groupBy("dimension").agg(F.count(F.lit(1)).alias("k"))
    z = (F.col("score") - F.col("mean")) / F.col("sd")
    # A user's cells in a dimension are at most its variables, a short list.
    scores = cut_lineage(
        cells.join(F.broadcast(used), "variable").groupBy("user_id", "dimension").agg(
            F.collect_list(F.struct("variable", z.alias("z"))).alias("items"), F.sum(z).alias("total"))
        .join(F.broadcast(sizes), "dimension").where(F.size("items") == F.col("k")))
    apart = (scores.select("dimension", F.inline("items")).groupBy("dimension", "variable").agg(F.var_samp("z").alias("v"))
             .groupBy("dimension").agg(F.sum("v").alias("apart")))
    whole = scores.groupBy("dimension").agg(F.count(F.lit(1)).alias("n"), F.first("k").alias("k"), F.var_samp("total").alias("together"))
    alpha = F.when((F.col("k") > 1) & (F.col("n") > 1) & (F.col("together") > NOISE),
                   F.col("k") / (F.col("k") - 1) * (1 - F.col("apart") / F.col("together")))
    same = whole.join(apart, "dimension").select(F.col("dimension").alias("dim_x"), F.col("dimension").alias("dim_y"), "n", alpha.alias("r"))
    pairs = pairwise_correlation(scores.withColumn("score", F.col("total") / F.col("k")), variable="dimension").select(
        F.col("var_x").alias("dim_x"), F.col("var_y").alias("dim_y"), "n", "r")
    names = sizes.select(F.sort_array(F.collect_set("dimension")).alias("names"))
    every = names.select(F.explode("names").alias("dim_x"), "names").select(
        "dim_x", F.explode(F.filter("names", lambda y: y >= F.col("dim_x"))).alias("dim_y"))
    return every.join(same.unionByName(pairs), ["dim_x", "dim_y"], "left").select(
        "dim_x", "dim_y", F.coalesce("n", F.lit(0)).cast("long").alias("n_users"), "r")
