"""Correlation and factor structure of score variables.

``pairwise_correlation`` is the step whose work grows with the data.  Cells are grouped per
person into one short vector (at most p values), then every partition folds its vectors into
masked Gram sums (n, sums, sums of squares and cross-products for each variable pair) with
NumPy in Arrow batches, and a ``groupBy`` over pair keys adds the per-partition sums.  No row
is emitted per person and pair, so cost is linear in the cells and quadratic only in p.

Everything after that works on one cohort's p x p matrix, finished in
``groupBy(cohort).applyInPandas``: cohorts run in parallel and no observation reaches the
driver.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cognilake.functions import linalg

COHORT = "cohort"
#: A matrix counts as positive definite for these tests when its smallest eigenvalue exceeds this.
POSITIVE = 1e-8

_GRAM_SCHEMA = T.StructType([
    T.StructField(COHORT, T.StringType()), T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("sx", T.DoubleType()), T.StructField("sy", T.DoubleType()),
    T.StructField("sxx", T.DoubleType()), T.StructField("syy", T.DoubleType()), T.StructField("sxy", T.DoubleType()),
])


def _gram_partition(batches):
    acc: dict[str, list] = {}
    for pdf in batches:
        for cohort, g in pdf.groupby(COHORT, sort=False):
            p = int(g["p"].iloc[0])
            if cohort not in acc:
                acc[cohort] = [np.zeros((p, p)) for _ in range(4)]
            rows = len(g)
            x, m = np.zeros((rows, p)), np.zeros((rows, p))
            cell = (np.repeat(np.arange(rows), g["idx"].map(len)), np.concatenate(list(g["idx"])).astype(np.int64))
            x[cell], m[cell] = np.concatenate(list(g["val"])), 1.0
            nn, sx, sxx, sxy = acc[cohort]
            nn += m.T @ m
            sx += x.T @ m
            sxx += (x * x).T @ m
            sxy += x.T @ x
    for cohort, (nn, sx, sxx, sxy) in acc.items():
        p = nn.shape[0]
        iu, ju = np.triu_indices(p, 1)
        yield pd.DataFrame({COHORT: cohort, "i": iu.astype("int32"), "j": ju.astype("int32"),
                            "n": nn[iu, ju].astype("int64"), "sx": sx[iu, ju], "sy": sx[ju, iu],
                            "sxx": sxx[iu, ju], "syy": sxx[ju, iu], "sxy": sxy[iu, ju]})


def pairwise_correlation(cells: DataFrame, entity: str = "user_id", variable: str = "variable",
                         value: str = "score", cohort: str | None = None, least: int = 3, complete: bool = False) -> DataFrame:
    """Pearson r and pair count for every pair of variables, with pairwise deletion of missing cells.

    ``cells`` holds at most one non-null value per (cohort, entity, variable).  Values are
    centred on their variable mean first so the sums stay well conditioned.  With ``complete``, only entities
    that have every variable of their cohort count.  Returns
    ``(cohort, var_x, var_y, n, r)`` with ``var_x < var_y``; r is null when n < ``least`` or a side
    has no variance.
    """
    c = cells.select((F.col(cohort).cast("string") if cohort else F.lit("all")).alias(COHORT),
                     F.col(entity).alias("_e"), F.col(variable).cast("string").alias("_v"),
                     F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    stats = c.groupBy(COHORT, "_v").agg(F.avg("_x").alias("_mean"))
    w = Window.partitionBy(COHORT).orderBy("_v")
    names = stats.select(COHORT, "_v", "_mean", (F.row_number().over(w) - 1).cast("int").alias("_idx"),
                         F.count(F.lit(1)).over(Window.partitionBy(COHORT)).cast("int").alias("p"))
    centred = c.join(F.broadcast(names), [COHORT, "_v"]).select(
        COHORT, "_e", "_idx", "p", (F.col("_x") - F.col("_mean")).alias("_x"))
    vectors = centred.groupBy(COHORT, "_e").agg(
        F.first("p").alias("p"), F.collect_list("_idx").alias("idx"), F.collect_list("_x").alias("val"))
    if complete:
        vectors = vectors.where(F.size("idx") == F.col("p"))
    partial = vectors.select(COHORT, "p", "idx", "val").mapInPandas(_gram_partition, _GRAM_SCHEMA)
    sums = partial.groupBy(COHORT, "i", "j").agg(*[F.sum(k).alias(k) for k in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    n = F.col("n")
    vx = F.col("sxx") - F.try_divide(F.col("sx") * F.col("sx"), n)
    vy = F.col("syy") - F.try_divide(F.col("sy") * F.col("sy"), n)
    cov = F.col("sxy") - F.try_divide(F.col("sx") * F.col("sy"), n)
    tol = 1e-12
    r = F.when((n >= least) & (vx > tol * F.col("sxx")) & (vy > tol * F.col("syy")) & (vx > 0) & (vy > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(vx * vy))))
    lookup = names.select(COHORT, "_v", "_idx")
    out = (sums.join(F.broadcast(lookup.withColumnRenamed("_v", "a").withColumnRenamed("_idx", "i")), [COHORT, "i"])
           .join(F.broadcast(lookup.withColumnRenamed("_v", "b").withColumnRenamed("_idx", "j")), [COHORT, "j"]))
    return out.select(COHORT, F.when(F.col("a") < F.col("b"), F.col("a")).otherwise(F.col("b")).alias("var_x"),
                      F.when(F.col("a") < F.col("b"), F.col("b")).otherwise(F.col("a")).alias("var_y"),
                      F.col("n").cast("long").alias("n"), r.alias("r"))


# ---------------------------------------------------------------- p x p finishes

def _matrix(pdf: pd.DataFrame) -> tuple[list[str], np.ndarray, np.ndarray, bool]:
    names = sorted(set(pdf["var_x"]) | set(pdf["var_y"]), key=lambda s: s.encode("utf-8"))
    pos = {v: k for k, v in enumerate(names)}
    p = len(names)
    r = np.eye(p)
    n = np.zeros((p, p))
    has_null = bool(pdf["r"].isna().any())
    for a, b, nn, rr in zip(pdf["var_x"], pdf["var_y"], pdf["n"], pdf["r"]):
        i, j = pos[a], pos[b]
        r[i, j] = r[j, i] = np.nan if pd.isna(rr) else rr
        n[i, j] = n[j, i] = nn
    return names, r, n, has_null


def finish(corr: DataFrame, fn, schema: str) -> DataFrame:
    """Apply a p x p function to each cohort's correlation rows (one small group per cohort)."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        cohort = pdf[COHORT].iloc[0]
        names, r, n, has_null = _matrix(pdf)
        out = fn(names, r, n, has_null)
        out.insert(0, COHORT, cohort)
        return out
    return corr.groupBy(COHORT).applyInPandas(run, f"{COHORT} string, {schema}")


def _health(names, r, n, has_null):
    if has_null:
        return pd.DataFrame({"p": [len(names)], "min_eigenvalue": [None], "positive_definite": [None]})
    ev = float(np.min(np.linalg.eigvalsh(r)))
    return pd.DataFrame({"p": [len(names)], "min_eigenvalue": [ev], "positive_definite": [ev > 0]})


def matrix_health(corr: DataFrame) -> DataFrame:
    """Smallest eigenvalue and positive definiteness of each cohort's correlation matrix."""
    return finish(corr, _health, "p int, min_eigenvalue double, positive_definite boolean")


def bartlett_stat(r: np.ndarray, n: float) -> tuple[float | None, int | None, float | None]:
    p = r.shape[0]
    df = p * (p - 1) // 2
    sign, logdet = np.linalg.slogdet(r)
    if sign <= 0 or not np.isfinite(logdet):
        return None, None, None
    chisq = -(n - 1 - (2 * p + 5) / 6.0) * logdet
    return float(chisq), df, linalg.chi2_upper(chisq, df)


def _bartlett(names, r, n, has_null):
    p = len(names)
    n_min = int(np.min(n[np.triu_indices(p, 1)])) if p > 1 else None
    chisq, df, pv = (None, None, None) if has_null or n_min is None else bartlett_stat(r, n_min)
    return pd.DataFrame({"p": [p], "n": [n_min], "chisq": [chisq], "df": [df], "p_value": [pv]})


def bartlett_test(corr: DataFrame) -> DataFrame:
    """Bartlett's test of sphericity; n is the smallest pair count."""
    return finish(corr, _bartlett, "p int, n long, chisq double, df int, p_value double")


def kmo_values(r: np.ndarray) -> tuple[np.ndarray, float] | None:
    size = np.abs(np.linalg.eigvalsh(r))
    if size.min() <= size.max() * len(r) * np.finfo(float).eps:
        return None  # singular to working precision, whatever the determinant's size
    s = np.linalg.inv(r)
    d = np.diag(s)
    off = ~np.eye(r.shape[0], dtype=bool)
    r2 = np.where(off, r ** 2, 0.0)
    a2 = np.where(off, s ** 2 / np.outer(d, d), 0.0)
    per = r2.sum(axis=0) / (r2.sum(axis=0) + a2.sum(axis=0))
    overall = r2.sum() / (r2.sum() + a2.sum())
    return per, float(overall)


def _kmo(names, r, n, has_null):
    res = None if has_null else kmo_values(r)
    if res is None:
        return pd.DataFrame({"variable": [*names, None], "msa": [None] * (len(names) + 1)})
    per, overall = res
    return pd.DataFrame({"variable": [*names, None], "msa": [*map(float, per), overall]})


def kmo(corr: DataFrame) -> DataFrame:
    """Kaiser-Meyer-Olkin sampling adequacy per variable and overall (variable null)."""
    return finish(corr, _kmo, "variable string, msa double")


def factorability(corr: DataFrame) -> DataFrame:
    """Smallest eigenvalue of each cohort's matrix and, where it is clearly positive, Bartlett's test and adequacy."""
    columns = ["min_eigenvalue", "chisq", "df", "p_value", "msa", "n_low"]

    def fn(names, r, n, has_null):
        least = None if has_null else float(np.linalg.eigvalsh(r).min())
        row = [least, None, None, None, None, None]
        if least is not None and least > POSITIVE:
            per, overall = kmo_values(r)
            row = [least, *bartlett_stat(r, n[np.triu_indices(len(r), 1)].min()), overall, int((per < 0.6).sum())]
        return pd.DataFrame([row], columns=columns, dtype=object)
    return finish(corr, fn, "min_eigenvalue double, chisq double, df int, p_value double, msa double, n_low int")


def general_loadings(corr: DataFrame, low: float = 0.6) -> DataFrame:
    """Loadings of one common factor that fit the defined correlations off the diagonal best, by least squares.

    Variables with a sampling adequacy below ``low`` are left out first where the matrix allows to tell.
    ``n_pairs`` counts a variable's defined correlations; without any, or with fewer than three variables,
    the loading is null.
    """
    def fn(names, r, n, has_null):
        kept = np.arange(len(r))
        if not has_null and np.linalg.eigvalsh(r).min() > POSITIVE:
            kept = np.flatnonzero(kmo_values(r)[0] >= low)
        r = r[np.ix_(kept, kept)]
        known = ~np.isnan(r) & ~np.eye(len(r), dtype=bool)
        pairs = known.sum(axis=1)
        loads = linalg.one_factor(np.where(known, r, 0.0), known) if len(r) >= 3 else np.full(len(r), np.nan)
        return pd.DataFrame({"variable": [names[i] for i in kept], "n_pairs": pairs,
                             "loading": pd.Series([None if k == 0 or np.isnan(v) else float(v)
                                                   for k, v in zip(pairs, loads)], dtype=object)})
    return finish(corr, fn, "variable string, n_pairs int, loading double")


def dissimilarity(corr: DataFrame) -> DataFrame:
    """Correlation distance sqrt(1 - r); null when r is null."""
    distance = F.when(F.col("r").isNotNull(), F.sqrt(F.greatest(F.lit(0.0), 1 - F.col("r"))))
    return corr.select(COHORT, "var_x", "var_y", distance.alias("d"))


def cluster_variables(corr: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Complete-linkage clusters on 1 - r (null r counts as 2), cut into ``n_clusters``."""
    def fn(names, r, n, has_null):
        dist = np.where(np.isnan(r), 2.0, 1.0 - r)
        np.fill_diagonal(dist, 0.0)
        labels = linalg.complete_linkage(names, dist, n_clusters)
        sizes = pd.Series(list(labels.values())).value_counts()
        return pd.DataFrame({"variable": names, "cluster": [labels[v] for v in names],
                             "size": [int(sizes[labels[v]]) for v in names]})
    return finish(corr, fn, "variable string, cluster string, size int")


def _defined(r: np.ndarray) -> np.ndarray:
    """Places of the variables left when those with the most undefined correlations go, until none is undefined."""
    kept = np.arange(len(r))
    while (gaps := np.isnan(r[np.ix_(kept, kept)]).sum(axis=0)).any():
        kept = np.delete(kept, np.argmax(gaps))
    return kept


def _fit(corr: DataFrame, fn, schema: str, least: int = 3, left_out: dict | None = None) -> DataFrame:
    """Apply ``fn`` to the variables of each cohort whose correlations are all defined.

    The others, or all if fewer than ``least`` remain, get a row with their name, the values of
    ``left_out`` and nulls, so that no correlation is made up and no variable disappears.
    """
    def run(names, r, n, has_null):
        kept = _defined(r)
        kept = kept if len(kept) >= least else kept[:0]
        columns = [c.split()[0] for c in schema.split(", ")]
        rest = sorted(set(range(len(names))) - set(kept.tolist()))
        made = fn([names[i] for i in kept], r[np.ix_(kept, kept)], n[np.ix_(kept, kept)]) if len(kept) else {}
        named = {"variable": [names[i] for i in rest]} | {c: [v] * len(rest) for c, v in (left_out or {}).items()}
        return pd.DataFrame({c: pd.Series([*made.get(c, []), *named.get(c, [None] * len(rest))], dtype=object)
                             for c in columns})
    return finish(corr, run, schema)


def factor_loadings(corr: DataFrame, k: int) -> DataFrame:
    """Minres loadings with oblimin rotation: one row per variable and factor, plus factor correlations.

    ``kind`` is 'loading' (variable, factor, value), 'uniqueness' (variable, value),
    'phi' (factor, factor2, value) or 'left_out' (variable), for variables with undefined correlations.
    """
    def fn(names, r, n):
        kk = max(1, min(k, len(names) - 1))
        sol = linalg.factor_solution(r, kk)
        rows = []
        for vi, v in enumerate(names):
            for f in range(kk):
                rows.append(("loading", v, f + 1, None, float(sol["loadings"][vi, f])))
            rows.append(("uniqueness", v, None, None, float(sol["uniqueness"][vi])))
        for f in range(kk):
            for g in range(kk):
                rows.append(("phi", None, f + 1, g + 1, float(sol["phi"][f, g])))
        out = pd.DataFrame(rows, columns=["kind", "variable", "factor", "factor2", "value"])
        out.insert(0, "n_factors", kk)
        out["converged"] = bool(sol["converged"])
        return out
    return _fit(corr, fn, "n_factors int, kind string, variable string, factor int, factor2 int, value double, "
                          "converged boolean", left_out={"kind": "left_out"})


def primary_loadings(loadings: DataFrame) -> DataFrame:
    """Each variable's largest absolute loading and its factor."""
    ld = loadings.where(F.col("kind") == "loading")
    best = ld.groupBy(COHORT, "variable").agg(
        F.max_by(F.struct("factor", "value"), F.abs("value")).alias("b"))
    return best.select(COHORT, "variable", F.col("b.factor").alias("factor"), F.col("b.value").alias("loading"))


def factor_count(corr: DataFrame, max_k: int = 20) -> DataFrame:
    """BIC, SABIC, eBIC and Velicer's MAP for 1..max_k factors, with the best count per criterion flagged.

    Variables with undefined correlations are left out and named in rows of criterion 'left_out'.
    """
    def fn(names, r, n):
        p = len(names)
        n_obs = int(np.min(n[np.triu_indices(p, 1)])) if p > 1 else 0
        top = max(1, min(max_k, p - 1))
        maps = linalg.velicer_map(r, top)
        rows = []
        for kk in range(1, top + 1):
            raw, _ = linalg.minres(r, kk)
            st = linalg.fit_statistics(r, raw, max(n_obs, 2))
            rows.append({"k": kk, "bic": st["bic"], "sabic": st["sabic"], "ebic": st["ebic"], "map": maps[kk - 1]})
        df = pd.DataFrame(rows)
        long = df.melt(id_vars="k", var_name="criterion", value_name="value")
        # Every count that reaches its criterion's minimum is a best one.
        return long.assign(is_best=long["value"] == long.groupby("criterion")["value"].transform("min"), variable=None)
    return _fit(corr, fn, "k int, criterion string, value double, is_best boolean, variable string",
                left_out={"criterion": "left_out", "is_best": False})


def bifactor_omega(corr: DataFrame, k: int = 3) -> DataFrame:
    """Schmid-Leiman general and group loadings; omega hierarchical and total as rows with variable null.

    Variables with undefined correlations are left out and named in rows of kind 'left_out'.
    """
    def fn(names, r, n):
        kk = max(2, min(k, len(names) - 1))
        sol = linalg.factor_solution(r, kk)
        lam, phi = sol["loadings"], sol["phi"]
        second, _ = linalg.minres(phi, 1) if kk >= 3 else (np.sqrt(np.abs(phi[0:1, 1:2])).repeat(kk, 0), True)
        gamma = np.clip(second[:, 0] * (1 if second[:, 0].sum() >= 0 else -1), -0.999, 0.999)
        general = lam @ gamma
        group = lam * np.sqrt(1 - gamma ** 2)
        u2 = 1 - general ** 2 - (group ** 2).sum(axis=1)
        vt = r.sum()
        omega_h = general.sum() ** 2 / vt
        omega_t = 1 - u2.sum() / vt
        rows = [("general", v, None, float(general[i])) for i, v in enumerate(names)]
        rows += [("group", v, f + 1, float(group[i, f])) for i, v in enumerate(names) for f in range(kk)]
        rows += [("omega_h", None, None, float(omega_h)), ("omega_t", None, None, float(omega_t))]
        return pd.DataFrame(rows, columns=["kind", "variable", "factor", "value"])
    return _fit(corr, fn, "kind string, variable string, factor int, value double", left_out={"kind": "left_out"})


def variable_map(corr: DataFrame, ndim: int = 2) -> DataFrame:
    """Map of correlation distance sqrt(1 - r) by multidimensional scaling with a monotone spline, with Kruskal stress.

    Variables with undefined correlations have no place on the map: their coordinates are null.
    """
    def fn(names, r, n):
        delta = np.sqrt(np.clip(1 - r, 0, None))
        np.fill_diagonal(delta, 0.0)
        x, stress = linalg.smacof_spline(delta, ndim)
        out = pd.DataFrame({"variable": names})
        for d in range(ndim):
            out[f"dim{d + 1}"] = x[:, d]
        out["stress"] = stress
        return out
    dims = ", ".join(f"dim{d + 1} double" for d in range(ndim))
    return _fit(corr, fn, f"variable string, {dims}, stress double")


def drop_low_adequacy(cells: DataFrame, msa: DataFrame, below: float = 0.6) -> DataFrame:
    """Remove cells of variables whose per-variable sampling adequacy is below ``below`` (null keeps)."""
    low = msa.where(F.col("variable").isNotNull() & (F.col("msa") < below)).select("variable")
    return cells.join(F.broadcast(low), "variable", "left_anti")


def latest_cells(scores: DataFrame, games: DataFrame) -> DataFrame:
    """Per user and variable (abbreviation.index), the latest valid score (ties to the larger session id).

    ``max_by`` over (time, session) aggregates partially on the map side; no window over a variable.
    """
    valid = scores.distinct().where(F.col("score").isNotNull() & ~F.isnan("score"))
    cells = valid.join(F.broadcast(games.select("game_id", "game_name_abbr")), "game_id").select(
        "user_id", F.concat("game_name_abbr", F.lit("."), "index_name").alias("variable"),
        "game_time", "session_id", "score")
    return (cells.groupBy("user_id", "variable")
            .agg(F.max_by("score", F.struct("game_time", "session_id")).alias("score")))


