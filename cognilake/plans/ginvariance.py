"""General-factor invariance jobs: holdout, standardisation, task sampling, FIML fits, scores and agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cognilake.operators import clean as K
from cognilake.operators import gfactor as G
from cognilake.session import cut_lineage
from cognilake.sources.tables import Tables


def _holdout(spark: SparkSession, base: str) -> DataFrame:
    """Held-out rows, written once: every later step (z-scores, sets, fits, scores) reads them."""
    t = Tables(spark, base)
    return cut_lineage(G.holdout_split(K.interest_indices(t.index_scores, t.games, t.index_rules, t.progress)))


def _pool_z(spark: SparkSession, base: str) -> DataFrame:
    return G.standardize(_holdout(spark, base).where(F.col("role") == "pool"))


def _sets(z: DataFrame, seed: int) -> DataFrame:
    return G.sample_sets(z.select("game_index").distinct(), seed=seed)


def holdout_criterion(spark: SparkSession, base: str) -> DataFrame:
    """Latest non-outlier score per user and variable, tagged 'criterion' or 'pool'."""
    return _holdout(spark, base)


def standardize_scores(spark: SparkSession, base: str) -> DataFrame:
    """Pool variables z-scored across users."""
    return _pool_z(spark, base)


def sample_tasks(spark: SparkSession, base: str, seed: int = 1) -> DataFrame:
    """Ten set sizes x 100 replicates x two disjoint halves of pool variables."""
    pool = _holdout(spark, base).where(F.col("role") == "pool").select("game_index").distinct()
    return G.sample_sets(pool, seed=seed)


def fit_g(spark: SparkSession, base: str, seed: int = 1) -> DataFrame:
    """One-factor FIML fit per sampled set: loading, intercept and uniqueness per variable."""
    z = _pool_z(spark, base)
    return G.fit_sets(z, _sets(z, seed))


def predict_g_score(spark: SparkSession, base: str, seed: int = 1) -> DataFrame:
    """General-factor score per user and fitted set."""
    z = _pool_z(spark, base)
    return G.factor_scores(z, G.fit_sets(z, _sets(z, seed)))


def g_agreement(spark: SparkSession, base: str, seed: int = 1) -> DataFrame:
    """Half-to-half correlation of general-factor scores per set size and replicate."""
    z = _pool_z(spark, base)
    return G.half_agreement(G.paired_scores(z, G.fit_sets(z, _sets(z, seed))))


def g_criterion_validity(spark: SparkSession, base: str, seed: int = 1) -> DataFrame:
    """Correlation of each fitted set's score with the held-out criterion task."""
    held = _holdout(spark, base)
    z = G.standardize(held.where(F.col("role") == "pool"))
    return G.criterion_validity(G.paired_scores(z, G.fit_sets(z, _sets(z, seed)), G.criterion_scores(held)))


def g_null_baseline(spark: SparkSession, base: str, seed: int = 1) -> DataFrame:
    """Half-to-half agreement on data with every variable permuted across the users who have it."""
    z = G.permute_within_variables(_pool_z(spark, base), seed=seed)
    return G.half_agreement(G.paired_scores(z, G.fit_sets(z, _sets(z, seed))))


def g_invariance_study(spark: SparkSession, base: str, seed: int = 1) -> DataFrame:
    """Per set size: agreement on observed and permuted data and criterion validity, as mean and SD."""
    held = _holdout(spark, base)
    z = G.standardize(held.where(F.col("role") == "pool"))
    sets = _sets(z, seed)
    scores = G.paired_scores(z, G.fit_sets(z, sets), G.criterion_scores(held))
    noise = G.permute_within_variables(z, seed=seed)
    null_scores = G.paired_scores(noise, G.fit_sets(noise, sets))
    return G.study_summary(G.half_agreement(scores), G.half_agreement(null_scores), G.criterion_validity(scores))


def g_fit_quality(spark: SparkSession, base: str, seed: int = 1) -> DataFrame:
    """Per set size: share of fits that converged, and of uniquenesses at their lower bound, where the model explains all of a variable."""
    z = _pool_z(spark, base)
    return G.fit_quality(G.fit_sets(z, _sets(z, seed)))
