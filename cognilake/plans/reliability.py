"""Reliability jobs: robust outliers, test-retest ICC, split-half and alpha, and skew transforms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cognilake.functions.stats import safe_corr
from cognilake.operators import clean as K
from cognilake.operators import plays as P
from cognilake.operators import reliability as R
from cognilake.operators import scoring as S
from cognilake.operators import transform as X
from cognilake.plans.cleaning import CLEAN_INDICES_SQL
from cognilake.session import cut_lineage
from cognilake.sources.tables import Tables


def _pairs(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return K.pair_attempts(t.index_scores, t.games)


def flag_outliers_robust(spark, base):
    return R.robust_distance(_pairs(spark, base)).select("user_id", "game_name_abbr", "index_name", "d2",
                                                          "is_outlier")


def test_retest_reliability(spark, base):
    return R.test_retest(_pairs(spark, base))


def reliability_without_careless(spark, base):
    """Test-retest reliability of all pairs, without careless players, and without outliers among the rest.

    A pair is careless when the user's test score in that game does not beat guessing.  Every variable has a
    row per stage, also when the stage leaves no pair.
    """
    t = Tables(spark, base)
    pairs = cut_lineage(K.pair_attempts(t.index_scores, t.games))
    game = ["user_id", "game_name", "game_name_abbr"]
    careless = K.motivation_flags(pairs, t.calibration).where(~F.col("is_motivated")).select(*game).distinct()
    full = pairs.where(F.col("test").isNotNull() & F.col("retest").isNotNull())
    motivated = cut_lineage(full.join(careless, game, "left_anti"))
    inliers = R.robust_distance(motivated).where(~F.coalesce("is_outlier", F.lit(False)))
    stages = {"all": full, "motivated": motivated, "no_outlier": inliers}
    staged = reduce(DataFrame.unionByName, [rows.select(*R.VAR, "test", "retest", F.lit(stage).alias("stage"))
                                            for stage, rows in stages.items()])
    wanted = full.select(*R.VAR).distinct().withColumn("stage", F.explode(F.array(*map(F.lit, stages))))
    keys = [*R.VAR, "stage"]
    return wanted.join(R.icc_agreement(staged, keys), keys, "left").select(
        *keys, F.coalesce("n_obs", F.lit(0)).alias("n"), "icc", "r")


def reliability_by_half(spark, base):
    """Odd-even reliability per index of the test occasion, beside its test-retest intraclass correlation.

    Every valid play is parsed once and scored on all, odd and even trials.
    """
    t = Tables(spark, base)
    valid = P.validate_plays(t.game_sessions, t.games, keep_trials=True).where(F.col("status") == "ok")
    keys = ["session_id", "user_id", "game_id", "game_name", "game_time"]
    trials = F.col("trials")
    seen = {"full": trials} | {h: P.half_trials(trials, h) for h in ("odd", "even")}
    parts = F.array(*[F.struct(F.lit(h).alias("half"), part.alias("trials")) for h, part in seen.items()])
    scored = cut_lineage(valid.select(*keys, "prep_fun_name", F.inline(parts)).where(F.size("trials") > 0)
                         .select(*keys, "half", F.inline(S.dispatch(F.col("prep_fun_name"), trials))))
    full, odd, even = (K.pair_attempts(scored.where(F.col("half") == h).drop("half"), t.games)
                       for h in ("full", "odd", "even"))
    full = cut_lineage(full)
    both = odd.select(*K.PAIR_KEYS, F.col("test").alias("odd")).join(
        even.select(*K.PAIR_KEYS, F.col("test").alias("even")), K.PAIR_KEYS).dropna(subset=["odd", "even"])
    halves = both.groupBy(*R.VAR).agg(F.count(F.lit(1)).alias("n_half"), safe_corr("odd", "even").alias("r"))
    r = F.when(F.col("n_half") >= 3, F.col("r"))
    return (full.select(*R.VAR).distinct().join(halves, R.VAR, "left")
            .join(R.test_retest(full).select(*R.VAR, "n_obs", "icc"), R.VAR, "left")
            .select(*R.VAR, F.coalesce("n_half", F.lit(0)).alias("n_half"), r.alias("r_half"),
                    F.try_divide(2 * r, 1 + r).alias("reliability"), F.coalesce("n_obs", F.lit(0)).alias("n_obs"), "icc"))


def practice_effects(spark: SparkSession, base: str) -> DataFrame:
    """Gain from the first attempt at a game to each later one, per game and index."""
    return K.practice_gains(Tables(spark, base).index_scores)


def unreliable_indices(spark, base):
    return R.unreliable(R.test_retest(_pairs(spark, base)))


def split_half_reliability(spark, base):
    t = Tables(spark, base)
    return R.split_half(t.game_sessions, t.games)


def cronbach_alpha(spark, base):
    t = Tables(spark, base)
    return R.cronbach_alpha(t.game_sessions, t.games)


def transform_indices(spark, base):
    """Pooled original and transformed target indices, effective variant only."""
    t = Tables(spark, base)
    prepared = K.prepare_pairs(K.pair_attempts(t.index_scores, t.games), t.index_rules)
    return X.effective_variant(X.transform_pool(prepared))


def _robust_sql(pairs_sql: str) -> str:
    """SQL of pairs with both scores, their robust squared distance ``d2`` and outlier flag."""
    return f"""
WITH b AS (SELECT * FROM ({pairs_sql}) p WHERE test IS NOT NULL AND retest IS NOT NULL),
m1 AS (SELECT game_name_abbr, index_name, median(test) AS mt, median(retest) AS mr FROM b GROUP BY 1, 2),
s1 AS (SELECT game_name_abbr, index_name, 1.4826 * median(abs(test - mt)) AS st,
              1.4826 * median(abs(retest - mr)) AS sr
       FROM b JOIN m1 USING (game_name_abbr, index_name) GROUP BY 1, 2),
xy AS (SELECT b.*, (test - mt) / NULLIF(st, 0) + (retest - mr) / NULLIF(sr, 0) AS u,
              (test - mt) / NULLIF(st, 0) - (retest - mr) / NULLIF(sr, 0) AS w
       FROM b JOIN m1 USING (game_name_abbr, index_name) JOIN s1 USING (game_name_abbr, index_name)),
m2 AS (SELECT game_name_abbr, index_name, median(u) AS mu, median(w) AS mw FROM xy GROUP BY 1, 2),
s2 AS (SELECT game_name_abbr, index_name, 1.4826 * median(abs(u - mu)) AS su, 1.4826 * median(abs(w - mw)) AS sw
       FROM xy JOIN m2 USING (game_name_abbr, index_name) GROUP BY 1, 2),
d AS (SELECT xy.*, pow((u - mu) / NULLIF(su, 0), 2) + pow((w - mw) / NULLIF(sw, 0), 2) AS d2
      FROM xy JOIN m2 USING (game_name_abbr, index_name) JOIN s2 USING (game_name_abbr, index_name))
SELECT *, d2 > -2 * ln(0.001) AS is_outlier FROM d
"""


#: Reference SQL: robust distance and outlier flag of every complete test-retest pair.
FLAG_OUTLIERS_ROBUST_SQL = (
    f"SELECT user_id, game_name_abbr, index_name, d2, is_outlier FROM ({_robust_sql(CLEAN_INDICES_SQL)}) f")

#: Reference SQL: ICC(2,1) for absolute agreement and Pearson r per variable after robust screening.
TEST_RETEST_RELIABILITY_SQL = f"""
WITH k AS (SELECT * FROM ({_robust_sql(CLEAN_INDICES_SQL)}) f WHERE is_outlier IS NOT TRUE),
a AS (SELECT game_name_abbr, index_name, count(*) AS n_obs, covar_samp(test, retest) AS c,
             var_samp(test) AS vt, var_samp(retest) AS vr, avg(test - retest) AS md, var_samp(test - retest) AS vd
      FROM k GROUP BY 1, 2)
SELECT game_name_abbr, index_name, n_obs::BIGINT AS n_obs,
       CASE WHEN n_obs >= 2 AND vt + vr + md * md - vd / n_obs <> 0
            THEN 2 * c / (vt + vr + md * md - vd / n_obs) END AS icc,
       CASE WHEN n_obs >= 2 AND vt > 0 AND vr > 0 THEN c / sqrt(vt * vr) END AS r
FROM a
"""

#: Reference SQL: gains from a player's first attempt at a game to each later one, without outliers.
PRACTICE_EFFECTS_SQL = """
WITH s AS (SELECT DISTINCT user_id, session_id, game_id, game_time, index_name, CASE WHEN isnan(score) THEN NULL ELSE score END AS score
           FROM index_scores),
q AS (SELECT game_id, index_name, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.75) AS q3 FROM s GROUP BY 1, 2),
a AS (SELECT s.user_id, s.game_id, s.index_name,
             row_number() OVER (PARTITION BY user_id, s.game_id, s.index_name ORDER BY game_time, session_id) AS attempt_no,
             CASE WHEN score BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN score END AS score
      FROM s JOIN q ON s.game_id = q.game_id AND s.index_name = q.index_name),
g AS (SELECT b.game_id, b.index_name, b.attempt_no, b.score - a.score AS gain, a.score AS first
      FROM a b JOIN a ON a.user_id = b.user_id AND a.game_id = b.game_id AND a.index_name = b.index_name AND a.attempt_no = 1
      WHERE b.attempt_no > 1 AND b.score IS NOT NULL AND a.score IS NOT NULL)
SELECT game_id, index_name, attempt_no::INTEGER AS attempt_no, count(*) AS n_users, avg(gain) AS mean_gain, stddev_samp(gain) AS sd_gain,
       CASE WHEN count(*) >= 3 AND var_samp(gain) > 0 AND var_samp(first) > 0 THEN corr(gain, first) END AS r_first
FROM g GROUP BY 1, 2, 3
"""
