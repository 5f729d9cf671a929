"""Stability of the general factor under task resampling.

From the selected, oriented single-occasion scores: hold out a criterion task, z-score the pool,
draw pairs of disjoint variable sets of growing size, fit a one-factor model to every set by
full-information maximum likelihood, score every user on every fitted model, and correlate the
two halves' scores (agreement) and each score with the criterion (validity).  A permuted copy
of the data, with each variable shuffled across the users who have it, gives the no-structure
baseline.

Scale: every step is a Spark aggregate or join keyed by user or by variable set.  The fits iterate on sums over
users (see ``cognilake.functions.factor``), which every partition adds up for its own users, so no set ever gathers its
users in one task.  The variable sets and their parameters are bounded by the variable catalog (sets x set size), not by the
data; only they pass through the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cognilake.functions import factor
from cognilake.functions.stats import safe_corr
from cognilake.operators.ranking import positions
from cognilake.session import cut_lineage

#: Abbreviation of the reasoning task held out as the criterion.
CRITERION_TASK = "MatLogic"
SET_KEYS = ["idx_size", "idx_rsmp", "id_pairs"]


def holdout_split(interest: DataFrame, criterion: str = CRITERION_TASK) -> DataFrame:
    """Drop outlier (or unflagged) scores, keep each user's latest attempt per variable, tag the criterion.

    The window is per user and variable: a group is one user's attempts, never large.
    """
    kept = interest.where(~F.coalesce(F.col("is_outlier_iqr"), F.lit(True)))
    w = Window.partitionBy("user_id", "game_index").orderBy(F.col("game_time").desc(), F.col("session_id").desc())
    latest = kept.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    role = F.when(F.col("game_name_abbr") == criterion, "criterion").otherwise("pool")
    return latest.select("user_id", "game_index", "score_adj", role.alias("role"))


def standardize(pool: DataFrame, by: str = "game_index", value: str = "score_adj") -> DataFrame:
    """z-score ``value`` per variable with the sample SD; null when the SD is 0 or undefined.

    The per-variable means and SDs (one row per variable) are broadcast back to the rows.
    """
    stats = pool.groupBy(by).agg(F.avg(value).alias("_m"), F.stddev_samp(value).alias("_s"),
                                 F.count(value).alias("_n"))
    ok = (F.col("_n") >= 2) & (F.col("_s") > 0)
    z = F.when(ok, (F.col(value) - F.col("_m")) / F.col("_s"))
    return pool.join(F.broadcast(stats), by).select("user_id", by, z.alias("z"))


def sample_sets(variables: DataFrame, n_sizes: int = 10, n_reps: int = 100, seed: int = 1,
                smallest: int = 3) -> DataFrame:
    """Two disjoint random variable sets per set size and replicate.

    With p variables, size k (1..n_sizes) draws ``smallest + (k - 1)(floor(p/2) - smallest)/(n_sizes - 1)``
    variables (rounded half to even) per half.  Each replicate orders the variables by a seeded
    hash and cuts the order into the two halves, so draws are reproducible and independent of
    partitioning.  The variable list is a catalog-sized table; the window runs per replicate over p rows.
    """
    v = variables.select(F.col(variables.columns[0]).cast("string").alias("variable")).distinct()
    v = v.withColumn("_p", F.count(F.lit(1)).over(Window.partitionBy()))
    steps = max(n_sizes - 1, 1)
    grid = (v.select("variable", "_p", F.explode(F.sequence(F.lit(1), F.lit(n_sizes))).alias("idx_size"))
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(n_reps))).alias("idx_rsmp")))
    half = F.floor(F.col("_p") / 2)
    raw = F.bround(F.lit(smallest) + (F.col("idx_size") - 1) * (half - smallest) / steps, 0)
    num_vars = F.greatest(F.least(raw, half), F.lit(1)).cast("int")
    key = F.xxhash64(F.lit(seed), F.col("idx_size"), F.col("idx_rsmp"), F.col("variable"))
    w = Window.partitionBy("idx_size", "idx_rsmp").orderBy(key, F.col("variable"))
    ranked = grid.withColumn("num_vars", num_vars).withColumn("_r", F.row_number().over(w))
    return (ranked.where(F.col("_r") <= 2 * F.col("num_vars"))
            .select(F.col("idx_size").cast("int"), "num_vars", F.col("idx_rsmp").cast("int"),
                    F.when(F.col("_r") <= F.col("num_vars"), 1).otherwise(2).cast("int").alias("id_pairs"),
                    "variable"))


def permute_within_variables(z: DataFrame, seed: int = 1) -> DataFrame:
    """Shuffle each variable's observed values across the users who have it.

    Users keep their missingness pattern, but any covariance between variables is destroyed.
    Values are matched by exact positions (range-partitioned, see ``positions``): the i-th value
    in user order goes to the i-th user in seeded-hash order, so no variable is gathered in one task.
    """
    obs = z.where(F.col("z").isNotNull())
    by_user = positions(obs.select("game_index", F.col("user_id").alias("_k"), "z"),
                        ["game_index"], "_k").select("game_index", "i", "z")
    shuffled = obs.select("game_index", "user_id",
                          F.xxhash64(F.lit(seed), "game_index", "user_id").alias("_h"))
    by_hash = positions(shuffled, ["game_index"], "_h").select("game_index", "i", "user_id")
    return by_hash.join(by_user, ["game_index", "i"]).select("user_id", "game_index", "z")


#: Users up to which fits run on a broadcast copy of their vectors, models fitted together there, and users per matrix.
LOCAL_USERS, MODELS, BATCH = 20_000, 50, 2048


def user_vectors(z: DataFrame, names: list[str]) -> DataFrame:
    """``(user_id, vec)``: each user's values in the order of ``names``, NaN where one is missing."""
    index = z.sparkSession.createDataFrame([(v, i) for i, v in enumerate(names)], "game_index string, _pos int")
    cells = z.where(F.col("z").isNotNull()).join(F.broadcast(index), "game_index")
    own = cells.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("_pos", "z"))).alias("_m"))
    return own.select("user_id", F.transform(F.sequence(F.lit(0), F.lit(len(names) - 1)),
                                             lambda i: F.coalesce(F.col("_m")[i], F.lit(float("nan")))).alias("vec"))


def _matrix(vectors: pa.Array, p: int) -> tuple[np.ndarray, np.ndarray]:
    """Values with 0 for missing cells, and 1 where a cell is there."""
    x = np.asarray(vectors.flatten()).reshape(len(vectors), p)
    seen = ~np.isnan(x)
    return np.where(seen, x, 0.0), seen.astype(float)


def _blocks(batches: Iterator[pa.RecordBatch], p: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for first in range(0, len(batch), BATCH):
            yield _matrix(batch.column("vec").slice(first, BATCH), p)


def _summed(users: DataFrame, work: Callable[[np.ndarray, np.ndarray], np.ndarray], p: int) -> DataFrame:
    """``(cell, value)``: ``work`` (a matrix) added up over all users.

    Each partition adds its users up first; then the partitions' cells are summed by their place in the matrix.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches, p):
            made = work(*block)
            total = made if total is None else total + made
        if total is not None:
            cell = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), pa.array(total.ravel()[cell])], ["cell", "value"])

    return users.select("vec").mapInArrow(fold, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))


def _dense(sums: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    found, out = sums.toArrow(), np.zeros(shape)
    out.ravel()[found["cell"].to_numpy()] = found["value"].to_numpy()
    return out


def fit_members(users: DataFrame, members: np.ndarray, max_iter: int = 200, local_users: int = LOCAL_USERS) -> dict:
    """Fit one model per row of ``members`` (models, variables) to ``user_vectors``; see ``factor.fit``.

    Up to ``local_users`` users are sent to all tasks, and each task fits some of the models.  With more, users stay
    where they are: every EM step sends out the parameters and adds up sums per model and variable in Spark, so no task's
    memory depends on the number of users.
    """
    spark, p = users.sparkSession, members.shape[1]
    if users.count() <= local_users:
        x, seen = _matrix(users.select("vec").toArrow()["vec"].combine_chunks(), p)
        sent = spark.sparkContext.broadcast((x, seen, members))

        def fit_some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            x, seen, members = sent.value
            for batch in batches:
                for first in batch.column("id").to_pylist():
                    own = members[first:first + MODELS]
                    made = factor.fit(own, *factor.totals(x, seen, own), lambda at, theta: factor.expect(x, seen, own[at], theta), max_iter)
                    yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([pickle.dumps(made)])], ["first", "fits"])

        parts = spark.range(0, len(members), MODELS, -(-len(members) // MODELS)).mapInArrow(fit_some, "first long, fits binary").collect()
        made = [pickle.loads(r.fits) for r in sorted(parts)]
        return {name: np.concatenate([m[name] for m in made]) for name in made[0]}

    fixed = _dense(_summed(users, lambda x, seen: _pad(*factor.totals(x, seen, members)), p), (4, max(p, len(members))))

    def sums_at(models: np.ndarray, theta: np.ndarray) -> np.ndarray:
        sent = spark.sparkContext.broadcast((members[models], theta))
        try:
            return _dense(_summed(users, lambda x, seen: factor.expect(x, seen, *sent.value), p), (len(models), 3 * p + factor.MODEL_SUMS))
        finally:
            sent.unpersist()

    return factor.fit(members, fixed[:3, :p], fixed[3, :len(members)], sums_at, max_iter)


def _pad(cells: np.ndarray, users: np.ndarray) -> np.ndarray:
    """Both of ``factor.totals`` in one matrix."""
    out = np.zeros((4, max(cells.shape[1], len(users))))
    out[:3, :cells.shape[1]], out[3, :len(users)] = cells, users
    return out


def fit_sets(z: DataFrame, sets: DataFrame, max_iter: int = 200, local_users: int = LOCAL_USERS) -> DataFrame:
    """One-factor fit per variable set: loading, intercept and uniqueness per set and variable.

    ``z``: ``(user_id, game_index, z)``; ``sets``: ``sample_sets`` output, whose size the variable catalog bounds.
    Variables of a set that no user has keep a null loading.
    """
    rows = sets.select(*SET_KEYS, "num_vars", "variable").toPandas()
    schema = ("idx_size int, idx_rsmp int, id_pairs int, num_vars int, variable string, loading double, intercept double, "
              "uniqueness double, at_bound boolean, n_users long, loglik double, iterations int, converged boolean")
    if rows.empty:
        return z.sparkSession.createDataFrame([], schema)
    rows["model"] = rows.groupby(SET_KEYS).ngroup()
    names, place = np.unique(rows["variable"].to_numpy(str), return_inverse=True)
    members = np.zeros((rows["model"].max() + 1, len(names)), bool)
    members[rows["model"], place] = True
    users = cut_lineage(user_vectors(z, names.tolist()))
    fits = fit_members(users, members, max_iter, local_users)
    cell = (rows["model"].to_numpy(), place)
    known = fits["known"][cell]
    for name in ("loading", "intercept", "uniqueness"):
        rows[name] = np.where(known, fits[name][cell], np.nan)
    rows["at_bound"] = known & fits["at_bound"][cell]
    for name in ("users", "loglik", "iterations", "converged"):
        rows[name] = fits[name][cell[0]]
    return z.sparkSession.createDataFrame(pa.Table.from_pandas(rows.drop(columns="model").rename(columns={"users": "n_users"}), preserve_index=False)).select(
        *[F.col(f.split()[0]).cast(f.split()[1]) for f in schema.split(", ")])


def fit_quality(fits: DataFrame) -> DataFrame:
    """Fits, share converged and share of uniquenesses at the lower bound of the estimation, per set size."""
    models = fits.groupBy("num_vars", *SET_KEYS).agg(F.first("converged").alias("converged"), F.count("loading").alias("n"),
                                                     F.count_if("at_bound").alias("low"))
    return models.groupBy("idx_size", "num_vars").agg(
        F.count(F.lit(1)).alias("n_fits"), F.avg(F.col("converged").cast("double")).alias("share_converged"),
        F.try_divide(F.sum("low").cast("double"), F.sum("n")).alias("share_at_bound"))


def paired_scores(z: DataFrame, fits: DataFrame, criterion: DataFrame | None = None) -> DataFrame:
    """Factor scores of every user on both halves of each draw: ``(idx_size, idx_rsmp, user_id, n1, g1, n2, g2, criterion)``.

    A score uses the variables that the user has and is null without any.  Users are scored where they lie, by matrix products
    with the fitted sets, and their ``criterion`` score is attached before, so that nothing is shuffled per user and set.
    """
    spark = z.sparkSession
    schema = "idx_size int, idx_rsmp int, user_id long, n1 long, g1 double, n2 long, g2 double, criterion double"
    rows = fits.where("loading IS NOT NULL").select(*SET_KEYS, "variable", "loading", "intercept", "uniqueness").toPandas()
    if rows.empty:
        return spark.createDataFrame([], schema)
    rows["draw"] = rows.groupby(SET_KEYS[:2]).ngroup()
    names, place = np.unique(rows["variable"].to_numpy(str), return_inverse=True)
    draws = rows.drop_duplicates("draw").sort_values("draw")[SET_KEYS[:2]].to_numpy(np.int32)
    p = len(names)
    members, theta = np.zeros((2 * len(draws), p), bool), np.repeat([[0.0, 0.0, 1.0]], p, axis=1).repeat(2 * len(draws), axis=0)
    model = 2 * rows["draw"].to_numpy() + rows["id_pairs"].to_numpy() - 1
    members[model, place] = True
    for k, name in enumerate(("intercept", "loading", "uniqueness")):
        theta[model, k * p + place] = rows[name]
    sent = spark.sparkContext.broadcast((members, theta, draws))
    users = user_vectors(z, names.tolist())
    own = users.withColumn("criterion", F.lit(None).cast("double")) if criterion is None else users.join(criterion, "user_id", "left")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, theta, draws = sent.value
        step = max(1, 100_000 // len(draws))
        for batch in batches:
            for first in range(0, len(batch), step):
                part = batch.slice(first, step)
                g, n = factor.scores(*_matrix(part.column("vec"), p), members, theta)
                halves = []
                for half in (0, 1):
                    count = n[:, half::2].ravel().astype(np.int64)
                    halves += [pa.array(count), pa.array(g[:, half::2].ravel(), mask=count == 0)]
                row, draw = np.repeat(np.arange(len(part)), len(draws)), np.tile(draws, (len(part), 1))
                yield pa.RecordBatch.from_arrays([pa.array(draw[:, 0]), pa.array(draw[:, 1]), part.column("user_id").take(pa.array(row)), *halves,
                                                  part.column("criterion").take(pa.array(row))],
                                                 ["idx_size", "idx_rsmp", "user_id", "n1", "g1", "n2", "g2", "criterion"])

    return own.select("user_id", "vec", "criterion").mapInArrow(score, schema)


def factor_scores(z: DataFrame, fits: DataFrame) -> DataFrame:
    """Regression factor score per user and fitted set, from the user's observed variables only."""
    half = lambda k: F.struct(F.lit(k).alias("id_pairs"), F.col(f"n{k}").alias("n_observed"), F.col(f"g{k}").alias("g"))
    return (paired_scores(z, fits).select("idx_size", "idx_rsmp", "user_id", F.inline(F.array(half(1), half(2))))
            .where(F.col("g").isNotNull()).select(*SET_KEYS, "user_id", "n_observed", "g"))


def half_agreement(pairs: DataFrame) -> DataFrame:
    """Correlation across users of the two halves' scores per set size and replicate (users scored on both)."""
    both = pairs.where(F.col("g1").isNotNull() & F.col("g2").isNotNull())
    return both.groupBy("idx_size", "idx_rsmp").agg(F.count(F.lit(1)).alias("n_users"), safe_corr("g1", "g2").alias("r"))


def criterion_scores(held: DataFrame) -> DataFrame:
    """``(user_id, criterion)`` of the held-out task."""
    return held.where((F.col("role") == "criterion") & F.col("score_adj").isNotNull()).select("user_id", F.col("score_adj").alias("criterion"))


def criterion_validity(pairs: DataFrame) -> DataFrame:
    """Correlation across users of each fitted set's score with the held-out criterion score."""
    half = lambda k: F.struct(F.lit(k).alias("id_pairs"), F.col(f"g{k}").alias("g"))
    rows = pairs.where("criterion IS NOT NULL").select("idx_size", "idx_rsmp", "criterion", F.inline(F.array(half(1), half(2))))
    return rows.where(F.col("g").isNotNull()).groupBy(*SET_KEYS).agg(F.count(F.lit(1)).alias("n_users"), safe_corr("g", "criterion").alias("r"))


def study_summary(agreement: DataFrame, null_agreement: DataFrame, validity: DataFrame) -> DataFrame:
    """Per set size: mean and SD of half agreement on real and permuted data and mean criterion validity."""
    def summarise(df: DataFrame, label: str, measure: str) -> DataFrame:
        return df.groupBy("idx_size").agg(F.count("r").alias("n_replicates"), F.avg("r").alias("mean_r"),
                                          F.stddev_samp("r").alias("sd_r")).select(
            F.lit(measure).alias("measure"), F.lit(label).alias("data"), "*")
    return (summarise(agreement, "observed", "agreement")
            .unionByName(summarise(null_agreement, "permuted", "agreement"))
            .unionByName(summarise(validity, "observed", "criterion_validity")))
