"""Meta-analysis of published studies: term-to-paradigm labelling and alignment of paradigm brain maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cognilake.session import stage_small


def label_occurrence(study_terms: DataFrame, term_labels: DataFrame, above: int = 1) -> DataFrame:
    """Summed term counts per study and paradigm, kept when the sum exceeds ``above``.

    The label map is a fixed vocabulary, broadcast to the join; the per-study sum aggregates
    partially before its shuffle, so a very common term does not concentrate work.
    """
    labels = F.broadcast(term_labels.select("term_name", "meta_name").distinct())
    joined = study_terms.join(labels, study_terms["term"] == labels["term_name"])
    return (joined.groupBy("study_id", "meta_name").agg(F.sum("n").cast("long").alias("n"))
            .where(F.col("n") > above))


def label_support(occurrence: DataFrame, above: int = 16) -> DataFrame:
    """Paradigms supported by more than ``above`` distinct studies."""
    return (occurrence.groupBy("meta_name").agg(F.count_distinct("study_id").alias("n_studies"))
            .where(F.col("n_studies") > above))


def study_overlap(pairs: DataFrame, occurrence: DataFrame) -> DataFrame:
    """Add to pairs ``(para_x, para_y)`` how many studies each paradigm has, how many both, and their share of all.

    A study names few paradigms of a fixed list, so its own pairs are few; they are counted before they move.
    """
    named = occurrence.groupBy("study_id").agg(F.collect_set("meta_name").alias("names"))
    # A paradigm paired with itself counts its studies.
    both = (named.select(F.explode("names").alias("x"), "names")
            .select("x", F.explode(F.filter("names", lambda y: y >= F.col("x"))).alias("y"))
            .groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")))
    both = stage_small(both)
    single = both.where("x = y")
    found = (pairs.join(single.select(F.col("x").alias("para_x"), F.col("n").alias("n_x")), "para_x", "left")
             .join(single.select(F.col("x").alias("para_y"), F.col("n").alias("n_y")), "para_y", "left")
             .join(both.select(F.col("x").alias("para_x"), F.col("y").alias("para_y"), F.col("n").alias("n_shared")), ["para_x", "para_y"], "left")
             .fillna(0, ["n_x", "n_y", "n_shared"]))
    either = F.col("n_x") + F.col("n_y") - F.col("n_shared")
    return found.select("para_x", "para_y", "n_x", "n_y", "n_shared", F.try_divide("n_shared", either).alias("overlap"),
                        *[c for c in pairs.columns if c not in ("para_x", "para_y")])


def beyond_line(df: DataFrame, y: str, x: str, name: str) -> DataFrame:
    """Add the residual of ``y`` from its least-squares line on ``x``; null without three points or with constant ``x``."""
    full = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    line = full.select(F.when((F.count(F.lit(1)) >= 3) & (F.min(x) < F.max(x)),
                              F.struct(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("at_zero")))).scalar()
    return df.withColumn("_line", line).withColumn(name, F.col(y) - F.col("_line.at_zero") - F.col("_line.slope") * F.col(x)).drop("_line")


def _paradigm_list(voxel_maps: DataFrame) -> F.Column:
    """Sorted distinct paradigm names as a scalar subquery (one small value, computed once)."""
    return voxel_maps.select(F.sort_array(F.collect_set("paradigm"))).scalar()


def voxel_rows(voxel_maps: DataFrame) -> DataFrame:
    """One row per voxel with ``vals`` (paradigm -> value map) and whether the first map covers it.

    A voxel's map has at most one entry per paradigm, so the group is small however many
    voxels there are.
    """
    paradigms = _paradigm_list(voxel_maps)
    grouped = voxel_maps.groupBy("voxel_num").agg(
        F.map_from_entries(F.collect_list(F.struct("paradigm", "value"))).alias("vals"))
    return grouped.select("voxel_num", "vals", paradigms.alias("paradigms"),
                          F.map_contains_key("vals", F.get(paradigms, 0)).alias("in_first"))


def align_maps(voxel_maps: DataFrame) -> DataFrame:
    """Every paradigm's value on the voxels of the first map (smallest name); null where a map lacks a voxel."""
    rows = voxel_rows(voxel_maps).where("in_first")
    return rows.select("voxel_num", F.explode("paradigms").alias("paradigm"), "vals").select(
        "voxel_num", "paradigm", F.element_at("vals", F.col("paradigm")).alias("value"))


def nonzero_voxels(voxel_maps: DataFrame) -> DataFrame:
    """Aligned voxels with no missing value and a positive sum over paradigms."""
    rows = voxel_rows(voxel_maps).where("in_first")
    vals = F.transform("paradigms", lambda p: F.element_at("vals", p))
    return (rows.select("voxel_num", vals.alias("v"))
            .where(F.forall("v", lambda x: x.isNotNull()))
            .select("voxel_num", F.aggregate("v", F.lit(0.0), lambda s, x: s + x).alias("total"))
            .where(F.col("total") > 0))


def kept_cells(voxel_maps: DataFrame) -> DataFrame:
    """Long ``(voxel_num, paradigm, value)`` cells of the voxels kept by :func:`nonzero_voxels`."""
    return align_maps(voxel_maps).join(nonzero_voxels(voxel_maps).select("voxel_num"), "voxel_num", "left_semi")
