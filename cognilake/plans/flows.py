"""Whole flows: raw plays to selected single-occasion scores, to test-retest pairs, and the structure report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cognilake.operators import clean as K
from cognilake.operators import cohort as C
from cognilake.operators import plays as P
from cognilake.operators import reliability as R
from cognilake.operators import scoring as S
from cognilake.operators import structure as M
from cognilake.operators import transform as X
from cognilake.plans import study
from cognilake.session import cut_lineage, stage_small
from cognilake.sources.tables import Tables

SCORE_KEYS = ["session_id", "user_id", "game_id", "game_name", "game_time"]
VAR = ["game_name_abbr", "index_name"]


def _valid_cohort_plays(t: Tables) -> DataFrame:
    plays = C.extract_sessions(t.game_sessions, t.participants, study.COHORT_RULES, study.BATTERY_COURSES)
    return P.validate_plays(plays, t.games, keep_trials=True).where(F.col("status") == "ok")


def battery_scores_2023(spark: SparkSession, base: str) -> DataFrame:
    """Cohort plays validated and scored, completers only, catalog attached, selected and oriented, IQR-flagged."""
    t = Tables(spark, base)
    scores = S.score_plays(_valid_cohort_plays(t), keys=SCORE_KEYS)
    return K.interest_indices(scores, t.games, t.index_rules, t.progress)


def battery_scores_2022(spark: SparkSession, base: str) -> DataFrame:
    """Test-retest pairs from full, odd and even trial halves, with each user's motivation flag per game.

    Plays are validated once; the three scorings differ only in which trials they see.  The
    motivation flag compares the full-play test score with the game's binomial chance cutoff.
    """
    t = Tables(spark, base)
    valid = _valid_cohort_plays(t)
    halves = {"full": F.col("trials"), "odd": P.half_trials(F.col("trials"), "odd"),
              "even": P.half_trials(F.col("trials"), "even")}
    pairs = None
    full_pairs = None
    for half, trials in halves.items():
        scored = S.score_plays(valid.withColumn("trials", trials), keys=SCORE_KEYS)
        paired = K.pair_attempts(scored, t.games)
        if half == "full":
            full_pairs = paired
        paired = paired.withColumn("half", F.lit(half))
        pairs = paired if pairs is None else pairs.unionByName(paired)
    flags = (K.motivation_flags(full_pairs, t.calibration)
             .groupBy("user_id", "game_name").agg(F.bool_and("is_motivated").alias("is_motivated")))
    return pairs.join(flags, ["user_id", "game_name"], "left").select(
        "user_id", "game_name", "game_name_abbr", "index_name", "half", "test", "retest", "is_motivated")


def _long(df: DataFrame, section: str, variable, item, value) -> DataFrame:
    return df.select(M.COHORT, F.lit(section).alias("section"), variable.cast("string").alias("variable"),
                     item.cast("string").alias("item"), value.cast("double").alias("value"))


def structure_report(spark: SparkSession, base: str, n_factors: int = 3, max_k: int = 20,
                     icc_below: float = 0.5) -> DataFrame:
    """Structure analysis per cohort (whole sample, target school, the rest), as one long table.

    Steps: pair attempts, select and orient target indices, drop robust test-retest outliers,
    transform skewed variables (effective variant), drop variables with ICC below ``icc_below``,
    split users into cohorts, then per cohort test factorability (KMO, Bartlett), compare factor
    counts and fit an oblimin factor solution.  Rows: ``(cohort, section, variable, item, value)``
    with sections 'reliability', 'kmo', 'bartlett', 'factor_count' and 'loading'.
    """
    t = Tables(spark, base)
    prepared = K.prepare_pairs(K.pair_attempts(t.index_scores, t.games), t.index_rules).where(
        F.col("user_id").isNotNull())
    outliers = R.robust_distance(prepared).where(F.col("is_outlier")).select("user_id", *VAR)
    kept = prepared.join(outliers, ["user_id", *VAR], "left_anti")
    pooled = cut_lineage(X.effective_variant(X.transform_pool(kept)))
    reliab = R.icc_agreement(pooled.where(F.col("test").isNotNull() & F.col("retest").isNotNull()))
    reliable = reliab.where(F.col("icc") >= icc_below).select(*VAR)
    cohorts = C.split_cohorts(t.participants, study.SITE_PHRASE, study.TARGET_SCHOOL).select("user_id", "cohort")
    cells = (pooled.join(F.broadcast(reliable), VAR, "left_semi").where(F.col("score").isNotNull())
             .select("user_id", F.concat("game_name_abbr", F.lit("."), "index_name").alias("variable"), "score")
             .join(cohorts, "user_id"))
    corr = stage_small(M.pairwise_correlation(cells, cohort="cohort"))
    rel = _long(reliab.withColumn(M.COHORT, F.lit("all")), "reliability",
                F.concat("game_name_abbr", F.lit("."), "index_name"), F.lit("icc"), F.col("icc"))
    kmo = _long(M.kmo(corr), "kmo", F.col("variable"), F.lit("msa"), F.col("msa"))
    bart = M.bartlett_test(corr)
    bart = bart.select(M.COHORT, F.inline(F.array(
        F.struct(F.lit("chisq").alias("item"), F.col("chisq").cast("double").alias("value")),
        F.struct(F.lit("df").alias("item"), F.col("df").cast("double").alias("value")),
        F.struct(F.lit("p_value").alias("item"), F.col("p_value").cast("double").alias("value")))))
    bart = _long(bart, "bartlett", F.lit(None), F.col("item"), F.col("value"))
    counts = _long(M.factor_count(corr, max_k=max_k).where("is_best"), "factor_count", F.lit(None),
                   F.col("criterion"), F.col("k"))
    loads = _long(M.factor_loadings(corr, n_factors).where(F.col("kind") == "loading"), "loading",
                  F.col("variable"), F.concat(F.lit("F"), F.col("factor").cast("string")), F.col("value"))
    return rel.unionByName(kmo).unionByName(bart).unionByName(counts).unionByName(loads)
