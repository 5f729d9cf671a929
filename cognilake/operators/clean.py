"""Cleaning of delivered index scores: catalog attach, attempt selection, pairing and selection rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cognilake.functions.stats import binomial_cutoff

#: Battery projects: five courses named with a letter A to E.
BATTERY_PROJECTS = r"\A测评课程[A-E]\z"
#: Parallel forms of one game carry an abbreviation ending in A or B.
FORM_SUFFIX = r"[AB]$"
PAIR_KEYS = ["user_id", "game_name", "game_name_abbr", "index_name"]


def nan_to_null(col: str) -> Column:
    return F.when(~F.isnan(F.col(col)), F.col(col))


def distinct_scores(index_scores: DataFrame) -> DataFrame:
    """Delivered scores with repeated rows once and NaN read as missing."""
    return index_scores.distinct().withColumn("score", nan_to_null("score"))


def catalog(games: DataFrame) -> DataFrame:
    """Game id to abbreviation; the catalog is a fixed-size table, broadcast to every join."""
    return F.broadcast(games.select("game_id", "game_name_abbr"))


def completers(progress: DataFrame, pattern: str = BATTERY_PROJECTS, n_projects: int = 5) -> DataFrame:
    """Users whose progress over distinct battery-project rows sums (null as 0) to exactly 100 * n."""
    return (progress.where(F.col("project_name").rlike(pattern)).distinct()
            .groupBy("user_id").agg(F.sum(F.coalesce("project_progress", F.lit(0.0))).alias("total"))
            .where(F.col("total") == 100.0 * n_projects).select("user_id"))


def pair_attempts(index_scores: DataFrame, games: DataFrame) -> DataFrame:
    """Test and retest score per user, game, abbreviation and index (``clean_indices``).

    Attempts are ranked per user, game and index by time (latest first, ties by the larger
    session id).  Parallel-form games keep their latest attempt, form A as test and form B as
    retest, and are merged under the name without the suffix; other games keep their latest two
    attempts, the earlier as test.  The window is partitioned by user, so a group is one user's
    attempts and never large.
    """
    scores = distinct_scores(index_scores).join(catalog(games), "game_id")
    w = Window.partitionBy("user_id", "game_name", "index_name").orderBy(
        F.col("game_time").desc(), F.col("session_id").desc())
    is_form = F.coalesce(F.col("game_name_abbr").rlike(FORM_SUFFIX), F.lit(False))
    ranked = (scores.withColumn("rn", F.row_number().over(w))
              .withColumn("n_att", F.count(F.lit(1)).over(Window.partitionBy("user_id", "game_name", "index_name")))
              .where(F.when(is_form, F.col("rn") == 1).otherwise(F.col("rn") <= 2)))
    occasion = (F.when(is_form, F.when(F.col("game_name_abbr").endswith("A"), "test").otherwise("retest"))
                .when(F.col("rn") == F.least(F.col("n_att"), F.lit(2)), "test").otherwise("retest"))
    merged = ranked.select(
        "user_id",
        F.when(is_form, F.regexp_replace("game_name", FORM_SUFFIX, "")).otherwise(F.col("game_name")).alias("game_name"),
        F.regexp_replace("game_name_abbr", FORM_SUFFIX, "").alias("game_name_abbr"),
        "index_name", occasion.alias("occasion"), "score")
    return (merged.groupBy(*PAIR_KEYS)
            .agg(F.max(F.when(F.col("occasion") == "test", F.col("score"))).alias("test"),
                 F.max(F.when(F.col("occasion") == "retest", F.col("score"))).alias("retest")))


def single_occasion(index_scores: DataFrame, games: DataFrame, progress: DataFrame) -> DataFrame:
    """All attempts of battery completers with the catalog abbreviation, form suffix removed (``clean_indices_single``)."""
    done = completers(progress)
    scores = distinct_scores(index_scores.join(done, "user_id", "left_semi"))
    return (scores.join(catalog(games), "game_id", "left")
            .select("user_id", "session_id", "game_id", "game_name",
                    F.regexp_replace("game_name_abbr", FORM_SUFFIX, "").alias("game_name_abbr"),
                    "game_time", "index_name", "score"))


def curate_scores(index_scores: DataFrame, games: DataFrame) -> DataFrame:
    """One row per play and index with the catalog abbreviation (null when the game is unknown)."""
    return (distinct_scores(index_scores).join(catalog(games), "game_id", "left")
            .select("session_id", "index_name", "user_id", "game_id", "game_name", "game_name_abbr",
                    "game_time", "score")
            .dropDuplicates(["session_id", "index_name"]))


def practice_gains(index_scores: DataFrame) -> DataFrame:
    """How scores change from a player's first attempt at a game to each later one, per game, index and attempt.

    Attempts are numbered by time.  Missing scores and outliers keep their number but give no gain.  The windows hold one
    player's attempts at a game.
    """
    from cognilake.functions.stats import safe_corr
    own = Window.partitionBy("user_id", "game_id", "index_name")
    scores = flag_iqr(distinct_scores(index_scores), ["game_id", "index_name"], "score").withColumn(
        "score", F.when(~F.col("is_outlier_iqr"), F.col("score")))
    numbered = scores.withColumn("attempt_no", F.row_number().over(own.orderBy("game_time", "session_id")))
    first = F.max(F.when(F.col("attempt_no") == 1, F.col("score"))).over(own)
    gains = numbered.select("game_id", "index_name", "attempt_no", first.alias("first"), (F.col("score") - first).alias("gain"))
    n = F.count(F.lit(1))
    return gains.where("attempt_no > 1 AND gain IS NOT NULL").groupBy("game_id", "index_name", "attempt_no").agg(
        n.alias("n_users"), F.avg("gain").alias("mean_gain"), F.stddev_samp("gain").alias("sd_gain"),
        F.when(n >= 3, safe_corr("gain", "first")).alias("r_first"))


CURATED_KEYS = ["session_id", "index_name"]


def upsert_curated(current: DataFrame, incoming: DataFrame, games: DataFrame) -> DataFrame:
    """Merge a delivery of index scores into a curated table keyed by (session_id, index_name).

    Incoming rows replace current rows with the same key; other current rows stay.  Because a
    key's repeated rows are exact copies, merging the same delivery again, or its parts in any
    order, gives the same table.  The join is a left anti join on the key: a shuffle of both
    sides by key, no broadcast of either.
    """
    fresh = curate_scores(incoming, games)
    kept = current.join(fresh.select(*CURATED_KEYS), CURATED_KEYS, "left_anti")
    return kept.unionByName(fresh.select(*current.columns))


def merge_deliveries(current: DataFrame, deliveries: DataFrame, games: DataFrame) -> DataFrame:
    """Merge numbered deliveries into a curated table that carries ``delivery_no`` (null: the first delivery).

    Each key keeps the whole row of its newest delivery, whatever the order of arrival, so merging a
    delivery again, late or in parts gives the same table.
    """
    fresh = deliveries.withColumn("score", nan_to_null("score")).join(catalog(games), "game_id", "left")
    values = [c for c in current.columns if c not in CURATED_KEYS]
    newest = F.max_by(F.struct(*values), F.coalesce("delivery_no", F.lit(0)))
    return (current.unionByName(fresh.select(*current.columns)).groupBy(*CURATED_KEYS).agg(newest.alias("row"))
            .select(*CURATED_KEYS, "row.*").select(*current.columns))


def orient(score: Column, reversed_flag: Column) -> Column:
    """Negate scores where lower is better: 't' negates, 'f' keeps, anything else gives null."""
    return F.when(reversed_flag == "t", -score).when(reversed_flag == "f", score)


def selected_rules(index_rules: DataFrame) -> DataFrame:
    """Index rules that name a dimension, repeated rows once (``index_selection``)."""
    return (index_rules.where(F.col("dimension").isNotNull()).distinct()
            .select("game_name", "game_name_abbr", "index_name", "dimension",
                    F.when(F.col("reversed") == "t", True).when(F.col("reversed") == "f", False)
                    .alias("reversed"),
                    "check_result",
                    F.concat(F.col("game_name_abbr"), F.lit("."), F.col("index_name")).alias("game_index")))


def variable_labels(index_rules: DataFrame) -> DataFrame:
    """Short label per selected index: the abbreviation alone when its game has one selected index."""
    keys = index_rules.where(F.col("dimension").isNotNull()).select("game_name_abbr", "index_name").distinct()
    counts = keys.groupBy("game_name_abbr").agg(F.count(F.lit(1)).alias("k"))
    return (keys.join(counts, "game_name_abbr")
            .select("game_name_abbr", "index_name",
                    F.when(F.col("k") == 1, F.col("game_name_abbr"))
                    .otherwise(F.concat(F.col("game_name_abbr"), F.lit("."), F.col("index_name"))).alias("variable")))


def prepare_pairs(pairs: DataFrame, index_rules: DataFrame, keep: tuple[str, ...] = ("target", "target-alt2")) -> DataFrame:
    """Attach selection rules to test-retest pairs, keep the listed check results and orient the test score.

    Equivalent to a full outer join followed by a filter on the rule side: pairs meet the
    (small, broadcast) kept rules by an inner join, and kept rules that no pair reaches add one
    row with null user and scores.  The big side is never shuffled for the outer join.
    """
    keys = ["game_name", "game_name_abbr", "index_name"]
    rules = index_rules.where(F.col("check_result").isin(*keep)).distinct()
    matched = pairs.join(F.broadcast(rules), keys)
    seen = pairs.select(*keys).distinct()
    unmatched = (rules.join(seen, keys, "left_anti")
                 .select("*", F.lit(None).cast("long").alias("user_id"), F.lit(None).cast("double").alias("test"),
                         F.lit(None).cast("double").alias("retest")))
    cols = ["user_id", "game_name", "game_name_abbr", "index_name", "dimension", "reversed"]
    both = matched.select(*cols, "test", "retest").unionByName(unmatched.select(*cols, "test", "retest"))
    return both.select(*cols, orient(F.col("test"), F.col("reversed")).alias("score"), "test", "retest")


def select_and_orient(single: DataFrame, index_rules: DataFrame) -> DataFrame:
    """Join single-occasion scores to the selected indices and orient them (higher is better)."""
    rules = (index_rules.where(F.col("dimension").isNotNull()).distinct()
             .select("game_name", "game_name_abbr", "index_name", "dimension", "reversed",
                     F.concat(F.col("game_name_abbr"), F.lit("."), F.col("index_name")).alias("game_index")))
    return (single.join(F.broadcast(rules), ["game_name", "game_name_abbr", "index_name"])
            .withColumn("score_adj", orient(F.col("score"), F.col("reversed"))))


def flag_iqr(df: DataFrame, by: list[str], value: str, k: float = 1.5, flag: str = "is_outlier_iqr") -> DataFrame:
    """Flag values outside [Q1 - k IQR, Q3 + k IQR] of their group (exact quartiles); null value gives null."""
    from cognilake.operators.ranking import exact_quantiles
    q = exact_quantiles(df, by, value, {"q1": 0.25, "q3": 0.75}).drop("n")
    iqr = F.col("q3") - F.col("q1")
    out = df.join(F.broadcast(q), by, "left")  # one row per group of the catalog
    x = F.col(value)
    return (out.withColumn(flag, F.when(x.isNotNull(), (x < F.col("q1") - k * iqr) | (x > F.col("q3") + k * iqr)))
            .drop("q1", "q3"))


def interest_indices(index_scores: DataFrame, games: DataFrame, index_rules: DataFrame,
                     progress: DataFrame) -> DataFrame:
    """Selected, oriented scores of completers with IQR outlier flags per variable (``indices_of_interest``)."""
    joined = select_and_orient(single_occasion(index_scores, games, progress), index_rules)
    flagged = flag_iqr(joined, ["game_index"], "score")
    return flagged.select("user_id", "session_id", "game_name", "game_name_abbr", "index_name", "dimension",
                          "game_index", "game_time", "score", "score_adj", "is_outlier_iqr")


def calibrated(calibration: DataFrame, level: float = 0.95) -> DataFrame:
    """Calibration rows with the binomial cutoff a guessing player exceeds with probability at most 1 - level."""
    cal = calibration.where(F.col("num_trials").isNotNull() & F.col("chance").isNotNull())
    cutoff = binomial_cutoff(F.col("num_trials"), F.col("chance"), level)
    return cal.select("game_name", "num_trials", "chance", "target_index", cutoff.alias("cutoff"),
                      F.try_divide(cutoff.cast("double"), F.col("num_trials").cast("double")).alias("cutoff_share"))


def motivation_flags(pairs: DataFrame, calibration: DataFrame, level: float = 0.95) -> DataFrame:
    """Whether each user's test score beats guessing on the game's calibrated index (``check_responses``)."""
    cal = F.broadcast(calibrated(calibration, level).withColumnRenamed("target_index", "index_name"))
    j = pairs.join(cal, ["game_name", "index_name"]).dropna(subset=["test", "retest", "num_trials", "chance"])
    motivated = F.when(F.col("index_name").startswith("nc"), F.col("test") > F.col("cutoff")).otherwise(
        F.col("test") > F.col("cutoff_share"))
    return j.select("user_id", "game_name", "game_name_abbr", "index_name", motivated.alias("is_motivated"))


def motivation_summary(flags: DataFrame) -> DataFrame:
    """Count and share of motivated and unmotivated users per game."""
    counts = flags.groupBy("game_name", "is_motivated").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("game_name")))
