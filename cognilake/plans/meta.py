"""Meta-analysis jobs: study-term labelling and paradigm brain-map structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cognilake.operators import describe as D
from cognilake.operators import meta as E
from cognilake.operators import structure as M
from cognilake.session import stage_small
from cognilake.sources.tables import Tables


def label_occurrence(spark, base):
    t = Tables(spark, base)
    return E.label_occurrence(t.study_terms, t.term_labels)


def label_support(spark, base):
    t = Tables(spark, base)
    return E.label_support(E.label_occurrence(t.study_terms, t.term_labels))


def align_voxel_maps(spark, base):
    return E.align_maps(Tables(spark, base).voxel_maps)


def nonzero_voxels(spark, base):
    return E.nonzero_voxels(Tables(spark, base).voxel_maps)


def _paradigm_corr(voxel_maps: DataFrame) -> DataFrame:
    cells = E.kept_cells(voxel_maps)
    corr = M.pairwise_correlation(cells, entity="voxel_num", variable="paradigm", value="value", least=2)
    return corr.select(M.COHORT, F.col("var_x").alias("para_x"), F.col("var_y").alias("para_y"), "n", "r")


def paradigm_correlation(spark, base):
    return _paradigm_corr(Tables(spark, base).voxel_maps).drop(M.COHORT)


def rank_fraction(spark, base):
    corr = _paradigm_corr(Tables(spark, base).voxel_maps)
    return D.rank_fraction(corr, "r").select("para_x", "para_y", "r2", "rank_fraction")


def shared_studies(spark: SparkSession, base: str) -> DataFrame:
    """Whether paradigms have similar brain maps only because their maps come from the same studies.

    ``excess`` is what a pair's correlation has beyond the line fitted on the share of common studies.
    """
    t = Tables(spark, base)
    corr = paradigm_correlation(spark, base).select("para_x", "para_y", F.col("r").alias("r_map"))
    pairs = stage_small(E.study_overlap(corr, E.label_occurrence(t.study_terms, t.term_labels)))
    return E.beyond_line(pairs, "r_map", "overlap", "excess")


def meta_analysis_report(spark: SparkSession, base: str, n_clusters: int = 3, k: int = 3) -> DataFrame:
    """Well-supported paradigms' maps: clusters, 2-D map, factor-count verdicts and loadings, as one long table.

    Rows are ``(section, paradigm, item, value)``; sections are 'support', 'cluster', 'map',
    'factor_count' and 'loading'.
    """
    t = Tables(spark, base)
    support = E.label_support(E.label_occurrence(t.study_terms, t.term_labels))
    maps = t.voxel_maps.join(support.select(F.col("meta_name").alias("paradigm")), "paradigm", "left_semi")
    corr = stage_small(_paradigm_corr(maps).withColumnRenamed("para_x", "var_x").withColumnRenamed("para_y", "var_y"))
    clusters = M.cluster_variables(corr, n_clusters).select(
        F.lit("cluster").alias("section"), F.col("variable").alias("paradigm"), F.col("cluster").alias("item"),
        F.col("size").cast("double").alias("value"))
    mds = M.variable_map(corr).select(F.lit("map").alias("section"), F.col("variable").alias("paradigm"),
                                      F.inline(F.array(F.struct(F.lit("dim1").alias("item"), F.col("dim1").alias("value")),
                                                       F.struct(F.lit("dim2").alias("item"), F.col("dim2").alias("value")),
                                                       F.struct(F.lit("stress").alias("item"),
                                                                F.col("stress").alias("value")))))
    counts = M.factor_count(corr, max_k=20).where("is_best").select(
        F.lit("factor_count").alias("section"), F.lit(None).cast("string").alias("paradigm"),
        F.col("criterion").alias("item"), F.col("k").cast("double").alias("value"))
    loads = M.factor_loadings(corr, k).where(F.col("kind") == "loading").select(
        F.lit("loading").alias("section"), F.col("variable").alias("paradigm"),
        F.concat(F.lit("F"), F.col("factor").cast("string")).alias("item"), "value")
    sup = support.join(maps.select(F.col("paradigm").alias("meta_name")).distinct(), "meta_name", "left_semi").select(
        F.lit("support").alias("section"), F.col("meta_name").alias("paradigm"), F.lit("n_studies").alias("item"),
        F.col("n_studies").cast("double").alias("value"))
    return sup.unionByName(clusters).unionByName(mds).unionByName(counts).unionByName(loads)


#: Reference SQL: study-paradigm pairs whose summed matched-term count exceeds one.
LABEL_OCCURRENCE_SQL = """
SELECT s.study_id, l.meta_name, SUM(s.n)::BIGINT AS n
FROM study_terms s JOIN (SELECT DISTINCT term_name, meta_name FROM term_labels) l ON s.term = l.term_name
GROUP BY s.study_id, l.meta_name
HAVING SUM(s.n) > 1
"""

#: Reference SQL: paradigms supported by more than sixteen distinct studies.
LABEL_SUPPORT_SQL = f"""
SELECT meta_name, COUNT(DISTINCT study_id)::BIGINT AS n_studies
FROM ({LABEL_OCCURRENCE_SQL}) o
GROUP BY meta_name
HAVING COUNT(DISTINCT study_id) > 16
"""

#: Reference SQL: every paradigm's value on the voxels of the first map (null where missing).
ALIGN_VOXEL_MAPS_SQL = """
WITH keys AS (SELECT DISTINCT voxel_num FROM voxel_maps
              WHERE paradigm = (SELECT min(paradigm) FROM voxel_maps)),
     paras AS (SELECT DISTINCT paradigm FROM voxel_maps),
     vals AS (SELECT paradigm, voxel_num, max(value) AS value FROM voxel_maps GROUP BY 1, 2)
SELECT k.voxel_num, p.paradigm, v.value
FROM keys k CROSS JOIN paras p LEFT JOIN vals v ON v.paradigm = p.paradigm AND v.voxel_num = k.voxel_num
"""
