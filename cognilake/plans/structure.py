"""Correlation and factor-structure jobs over users' latest score per variable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cognilake.operators import clean as K
from cognilake.operators import cohort as C
from cognilake.operators import reliability as R
from cognilake.operators import structure as M
from cognilake.operators.describe import iqr_fences
from cognilake.operators.dimensions import dimension_agreement
from cognilake.operators.reliability import VAR
from cognilake.plans import study
from cognilake.session import cut_lineage, stage_small
from cognilake.sources.tables import Tables


def prepared_cells(spark: SparkSession, base: str) -> DataFrame:
    """Oriented test score per user and target index, without scores outside their variable's quartile fences."""
    t = Tables(spark, base)
    pairs = cut_lineage(K.pair_attempts(t.index_scores, t.games))
    tests = pairs.where(F.col("test").isNotNull())
    fences = stage_small(iqr_fences(tests.withColumn("x", F.col("test"))).select(*VAR, "lower", "upper"))
    return (K.prepare_pairs(pairs, t.index_rules).dropna(subset=["user_id", "score"])
            .join(F.broadcast(fences), VAR).where(F.col("test").between(F.col("lower"), F.col("upper")))
            .groupBy("user_id", *VAR).agg(F.max("score").alias("score"))
            .withColumn("variable", F.concat_ws(".", *VAR)))


def factorability_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Whether the prepared scores suit factor analysis, per cohort, with and without unreliable variables."""
    t = Tables(spark, base)
    cells = prepared_cells(spark, base)
    bad = stage_small(R.unreliable(R.test_retest(K.pair_attempts(t.index_scores, t.games))).select(
        *VAR, F.lit(True).alias("bad")))
    parts = C.split_cohorts(t.participants, study.SITE_PHRASE, study.TARGET_SCHOOL).where(
        F.col("cohort") != "all").select("user_id", F.col("cohort").alias("part"))
    screens = F.when(F.col("bad"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    cohorts = F.array_compact(F.array(F.lit("all"), F.col("part")))
    rows = (cells.join(F.broadcast(bad), VAR, "left").join(parts, "user_id", "left")
            .select("user_id", "variable", "score", F.explode(screens).alias("screened"), cohorts.alias("cohorts"))
            .select("user_id", "variable", "score", "screened", F.explode("cohorts").alias("cohort")))
    group = F.concat_ws(" ", "cohort", "screened")
    rows = cut_lineage(rows.select("user_id", "variable", "score", group.alias("part")))
    users = rows.groupBy("part", "user_id").agg(F.count(F.lit(1)).alias("k"))
    size = rows.groupBy("part").agg(F.count_distinct("variable").cast("int").alias("n_vars"))
    counts = users.join(F.broadcast(size), "part").groupBy("part").agg(
        F.count(F.lit(1)).alias("n_users"), F.first("n_vars").alias("n_vars"),
        F.count_if(F.col("k") == F.col("n_vars")).alias("n_complete"))
    tests = M.factorability(M.pairwise_correlation(rows, cohort="part")).withColumnRenamed(M.COHORT, "part")
    wanted = spark.range(1).select(F.explode(F.array(*map(F.lit, ["all", "target", "rest"]))).alias("cohort")).select(
        "cohort", F.explode(F.array(F.lit(False), F.lit(True))).alias("screened")).withColumn("part", group)
    return wanted.join(counts, "part", "left").join(tests, "part", "left").select(
        "cohort", "screened", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_users", "n_vars", "n_complete")],
        "min_eigenvalue", "chisq", "df", "p_value", "msa", "n_low")


def general_factor_loadings(spark: SparkSession, base: str) -> DataFrame:
    """How strongly each prepared task index loads on one common factor."""
    cells = cut_lineage(prepared_cells(spark, base))
    loads = M.general_loadings(M.pairwise_correlation(cells))
    variables = cells.select(*VAR, "variable").distinct()
    # A single variable has no correlations, so no loadings either, but it keeps its row.
    alone = variables.join(variables.agg(F.count(F.lit(1)).alias("n")).where("n = 1"), how="semi").select(
        *VAR, F.lit(0).alias("n_pairs"), F.lit(None).cast("double").alias("loading"))
    return variables.join(loads, "variable").select(*VAR, "n_pairs", "loading").unionByName(alone)


def dimension_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Reliability of each ability dimension's score and its correlation with the other dimensions."""
    rules = Tables(spark, base).index_rules.where(F.col("check_result").isin("target", "target-alt2"))
    return dimension_agreement(cut_lineage(prepared_cells(spark, base)), rules.select(F.concat_ws(".", *VAR).alias("variable"), "dimension"))


def score_cells(spark: SparkSession, base: str) -> DataFrame:
    """Latest valid score per user and variable (abbreviation.index)."""
    t = Tables(spark, base)
    return M.latest_cells(t.index_scores, t.games)


def _corr(spark: SparkSession, base: str) -> DataFrame:
    return M.pairwise_correlation(score_cells(spark, base))


def correlation_matrix(spark, base):
    return _corr(spark, base).select("var_x", "var_y", "n", "r")


def dissimilarity(spark, base):
    return M.dissimilarity(_corr(spark, base)).select("var_x", "var_y", "d")


def matrix_health(spark, base):
    return M.matrix_health(_corr(spark, base)).drop(M.COHORT)


def bartlett_test(spark, base):
    return M.bartlett_test(_corr(spark, base)).drop(M.COHORT)


def kmo(spark, base):
    return M.kmo(_corr(spark, base)).drop(M.COHORT)


def drop_low_adequacy(spark, base):
    cells = score_cells(spark, base)
    msa = M.kmo(M.pairwise_correlation(cells))
    return M.drop_low_adequacy(cells, msa).select("user_id", "variable", "score")


def factor_count(spark, base):
    return M.factor_count(_corr(spark, base))


def factor_loadings(spark, base, k: int = 3):
    return M.factor_loadings(_corr(spark, base), k)


def primary_loadings(spark, base, k: int = 3):
    return M.primary_loadings(M.factor_loadings(_corr(spark, base), k)).orderBy("factor", F.desc("loading"))


def bifactor_omega(spark, base, k: int = 3):
    return M.bifactor_omega(_corr(spark, base), k)


def cluster_variables(spark, base):
    return M.cluster_variables(_corr(spark, base)).drop(M.COHORT)


def variable_map(spark, base):
    return M.variable_map(_corr(spark, base))


#: Reference SQL: Pearson r and pair count for every pair of variables, pairwise deletion.
CORRELATION_MATRIX_SQL = """
WITH c AS (
  SELECT s.user_id, g.game_name_abbr || '.' || s.index_name AS variable, s.score, s.game_time, s.session_id
  FROM (SELECT DISTINCT * FROM index_scores) s JOIN games g ON s.game_id = g.game_id
  WHERE s.score IS NOT NULL AND NOT isnan(s.score)),
l AS (
  SELECT user_id, variable, score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, variable ORDER BY game_time DESC, session_id DESC) AS rn
    FROM c) WHERE rn = 1),
v AS (SELECT DISTINCT variable FROM l),
p AS (SELECT a.variable AS var_x, b.variable AS var_y FROM v a JOIN v b ON a.variable < b.variable),
m AS (
  SELECT a.variable AS var_x, b.variable AS var_y, COUNT(*) AS n,
         CASE WHEN COUNT(*) >= 3 AND var_samp(a.score) > 0 AND var_samp(b.score) > 0
              THEN corr(a.score, b.score) END AS r
  FROM l a JOIN l b ON a.user_id = b.user_id AND a.variable < b.variable
  GROUP BY 1, 2)
SELECT p.var_x, p.var_y, COALESCE(m.n, 0)::BIGINT AS n, m.r
FROM p LEFT JOIN m ON p.var_x = m.var_x AND p.var_y = m.var_y
"""
