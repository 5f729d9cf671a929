"""Checks of the hand-kept rule sheets against the scores that were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["game_name", "game_name_abbr", "index_name"]


def check_rules(index_rules: DataFrame, calibration: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per problem and key, with the number of users who have scores for it.

    Problems of index rules: ``duplicate`` keys, ``no_scores`` for a selected index, a selected index without a usable
    ``direction``, and delivered keys with ``no_rule``.  Problems of calibration rows that hold anything: a ``chance`` level or
    trial count that allows no cutoff, and ``no_target`` among the delivered scores.  Sheets and keys are
    small; the scores are only grouped.
    """
    delivered = pairs.groupBy(*KEYS).agg(F.count_distinct("user_id").alias("n_users"))
    by_index = pairs.groupBy("game_name", "index_name").agg(F.count_distinct("user_id").alias("n_users"))
    selected = F.col("dimension").isNotNull()
    rules = index_rules.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(selected).alias("selected"),
        F.bool_or(selected & ~F.coalesce(F.col("reversed").isin("t", "f"), F.lit(False))).alias("unclear"))
    found = rules.join(delivered, KEYS, "full")
    named = lambda **problems: F.array_compact(F.array(*[F.when(when, F.lit(name)) for name, when in problems.items()]))
    of_rules = found.select(F.explode(named(
        duplicate=F.col("n") > 1, no_rule=F.col("n").isNull(), no_scores=F.col("selected") & F.col("n_users").isNull(),
        direction=F.col("unclear"))).alias("problem"), *KEYS, "n_users")
    used = calibration.where(F.coalesce(F.col("num_trials").cast("string"), F.col("chance").cast("string"), "target_index").isNotNull())
    used = used.select("game_name", F.lit(None).cast("string").alias("game_name_abbr"), F.col("target_index").alias("index_name"),
                       F.coalesce((F.col("num_trials") >= 1) & (F.col("chance") > 0) & (F.col("chance") < 1), F.lit(False)).alias("usable"))
    of_levels = used.join(by_index, ["game_name", "index_name"], "left").select(F.explode(named(
        chance=~F.col("usable"), no_target=F.col("n_users").isNull())).alias("problem"), *KEYS, "n_users")
    return of_rules.unionByName(of_levels).distinct().withColumn("n_users", F.coalesce("n_users", F.lit(0)).cast("long"))
