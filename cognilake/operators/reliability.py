"""Reliability: robust outlier screening of test-retest pairs, ICC, split-half and Cronbach's alpha."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cognilake.operators.plays import half_trials, nonempty_plays
from cognilake.operators.ranking import exact_quantiles
from cognilake.session import stage_small

VAR = ["game_name_abbr", "index_name"]
#: Consistency constant that makes the MAD estimate the SD of normal data.
MAD_SCALE = 1.4826


def median_mad(df: DataFrame, by: list[str], cols: list[str]) -> DataFrame:
    """Per group: ``med_<c>`` (median) and ``mad_<c>`` (1.4826 * median absolute deviation) of each column.

    Columns are stacked into one long frame so every column's median comes from the same
    distributed exact-quantile pass.  The medians and MADs (one row per group and column) are
    staged as small tables, so each pass reads the data once and later joins stay broadcast.
    """
    stacked = (df.select(*by, F.inline(F.array(*[F.struct(F.lit(c).alias("which"), F.col(c).cast("double").alias("v"))
                                                  for c in cols]))))
    keys = [*by, "which"]
    med = stage_small(exact_quantiles(stacked, keys, "v", {"med": 0.5}).drop("n"))
    dev = stacked.join(F.broadcast(med), keys).select(*keys, F.abs(F.col("v") - F.col("med")).alias("v"))
    mad = stage_small(exact_quantiles(dev, keys, "v", {"mad": 0.5}).drop("n"))
    both = med.join(mad, keys).withColumn("mad", F.col("mad") * MAD_SCALE)
    return (both.groupBy(*by).pivot("which", cols)
            .agg(F.first("med").alias("med"), F.first("mad").alias("mad"))
            .select(*by, *[F.col(f"{c}_med").alias(f"med_{c}") for c in cols],
                    *[F.col(f"{c}_mad").alias(f"mad_{c}") for c in cols]))


def robust_distance(pairs: DataFrame, by: list[str] = VAR, alpha: float = 0.001) -> DataFrame:
    """Robust squared distance of each (test, retest) pair and an outlier flag at ``d2 > -2 ln(alpha)``.

    One step of the orthogonalised Gnanadesikan-Kettenring estimator (Maronna & Zamar 2002):
    scale each axis by its median and MAD, rotate to the sum and difference, scale those the
    same way, and add the squares.  A zero MAD leaves the variable's distances null.
    """
    import math
    both = pairs.where(F.col("test").isNotNull() & F.col("retest").isNotNull())
    s1 = median_mad(both, by, ["test", "retest"])
    scaled = (both.join(F.broadcast(s1), by)
              .withColumn("x", F.try_divide(F.col("test") - F.col("med_test"), F.col("mad_test")))
              .withColumn("y", F.try_divide(F.col("retest") - F.col("med_retest"), F.col("mad_retest")))
              .withColumn("u", F.col("x") + F.col("y")).withColumn("w", F.col("x") - F.col("y")))
    s2 = median_mad(scaled.where(F.col("u").isNotNull()), by, ["u", "w"])
    d2 = (F.pow(F.try_divide(F.col("u") - F.col("med_u"), F.col("mad_u")), 2)
          + F.pow(F.try_divide(F.col("w") - F.col("med_w"), F.col("mad_w")), 2))
    out = scaled.join(F.broadcast(s2), by, "left").withColumn("d2", d2)
    return out.select("user_id", *by, "test", "retest", "d2",
                      (F.col("d2") > -2 * math.log(alpha)).alias("is_outlier"))


def icc_agreement(pairs: DataFrame, by: list[str] = VAR) -> DataFrame:
    """ICC(2,1) for absolute agreement (Shrout & Fleiss 1979) and Pearson r per group.

    With d = test - retest: icc = 2 cov / (var_test + var_retest + mean(d)^2 - var(d) / n).
    """
    d = F.col("test") - F.col("retest")
    agg = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_obs"), F.covar_samp("test", "retest").alias("cov"),
        F.var_samp("test").alias("vt"), F.var_samp("retest").alias("vr"),
        F.avg(d).alias("md"), F.var_samp(d).alias("vd"))
    ok = F.col("n_obs") >= 2
    icc = F.try_divide(2 * F.col("cov"), F.col("vt") + F.col("vr") + F.col("md") ** 2 - F.col("vd") / F.col("n_obs"))
    r = F.try_divide(F.col("cov"), F.sqrt(F.col("vt") * F.col("vr")))
    return agg.select(*by, "n_obs", F.when(ok, icc).alias("icc"), F.when(ok, r).alias("r"))


def test_retest(pairs: DataFrame, by: list[str] = VAR, alpha: float = 0.001) -> DataFrame:
    """Reliability per variable after removing pairs flagged by the robust distance (null flags stay)."""
    screened = robust_distance(pairs, by, alpha).where(~F.coalesce(F.col("is_outlier"), F.lit(False)))
    return icc_agreement(screened, by)


def unreliable(reliability: DataFrame, below: float = 0.5, by: list[str] = VAR) -> DataFrame:
    return reliability.where(F.col("icc") < below).select(*by, "icc")


def _pc(trials: F.Column) -> F.Column:
    known = F.filter(trials, lambda t: t["acc"].isNotNull())
    return F.try_divide(F.size(F.filter(known, lambda t: t["acc"] == 1)).cast("double"), F.size(known).cast("double"))


def split_half(raw: DataFrame, games: DataFrame, method: str = "prophecy") -> DataFrame:
    """Odd-even correlation of share correct per game, stepped up by Spearman-Brown 2r / (1 + r)."""
    chosen = F.broadcast(games.where(F.col("consistency") == method).select("game_id"))
    plays = nonempty_plays(raw.join(chosen, "game_id", "left_semi"), keep=["session_id", "game_id"])
    halves = (plays.select("session_id", "game_id", _pc(half_trials(F.col("trials"), "odd")).alias("po"),
                           _pc(half_trials(F.col("trials"), "even")).alias("pe"))
              .dropDuplicates(["session_id"])
              .where(F.col("po").isNotNull() & F.col("pe").isNotNull()))
    agg = halves.groupBy("game_id").agg(F.count(F.lit(1)).alias("n"), F.covar_samp("po", "pe").alias("c"),
                                        F.var_samp("po").alias("vo"), F.var_samp("pe").alias("ve"))
    r = F.when((F.col("n") >= 3) & (F.col("vo") > 0) & (F.col("ve") > 0),
               F.col("c") / F.sqrt(F.col("vo") * F.col("ve")))
    return agg.select("game_id", "n", r.alias("r"), F.try_divide(2 * r, 1 + r).alias("reliability"))


def cronbach_alpha(raw: DataFrame, games: DataFrame, method: str = "alpha") -> DataFrame:
    """Cronbach's alpha per game over trial positions 1..m, m the shortest payload of the game."""
    chosen = F.broadcast(games.where(F.col("consistency") == method).select("game_id"))
    plays = (nonempty_plays(raw.join(chosen, "game_id", "left_semi"), keep=["session_id", "game_id"])
             .select("session_id", "game_id",
                     F.transform("trials", lambda t: F.when(F.coalesce(t["acc"] == 1, F.lit(False)), 1.0)
                                 .otherwise(0.0)).alias("items"))
             .dropDuplicates(["session_id"]))
    m = plays.groupBy("game_id").agg(F.min(F.size("items")).alias("m"), F.count(F.lit(1)).alias("n_plays"))
    cut = (plays.join(F.broadcast(m), "game_id")
           .select("session_id", "game_id", "m", F.slice("items", 1, F.col("m")).alias("items")))
    totals = (cut.select("game_id", F.aggregate("items", F.lit(0.0), lambda s, x: s + x).alias("total"))
              .groupBy("game_id").agg(F.var_samp("total").alias("v_total")))
    item_var = (cut.select("game_id", F.posexplode("items").alias("pos", "item"))
                .groupBy("game_id", "pos").agg(F.var_samp("item").alias("v"))
                .groupBy("game_id").agg(F.sum("v").alias("v_items")))
    j = m.join(totals, "game_id").join(item_var, "game_id", "left")
    alpha = F.when((F.col("m") >= 2) & (F.col("n_plays") >= 2) & (F.col("v_total") > 0),
                   F.col("m") / (F.col("m") - 1) * (1 - F.col("v_items") / F.col("v_total")))
    return j.select("game_id", "n_plays", F.col("m").cast("int").alias("n_items"), alpha.alias("alpha"))
