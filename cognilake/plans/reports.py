"""Reports for schools and for the study's record: ability means, and what each exclusion step leaves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cognilake.operators import clean as K
from cognilake.operators import cohort as C
from cognilake.operators import plays as P
from cognilake.operators.ranking import positions
from cognilake.plans import study
from cognilake.plans.cleaning import indices_of_interest
from cognilake.session import cut_lineage
from cognilake.sources.tables import Tables

#: Exclusion steps of the single-occasion battery, in order.
STAGES = ["extracted", "valid", "scored", "completer", "selected", "kept"]


def ability_report(spark: SparkSession, base: str) -> DataFrame:
    """Mean standard score per school and ability area, each pupil weighing the same."""
    t = Tables(spark, base)
    scores = t.platform_scores.distinct().where(F.col("game_score_std").isNotNull() & ~F.isnan("game_score_std"))
    areas = F.broadcast(t.abilities.select("ability_id", "ab_type", "ab_name_first"))
    per_user = (scores.join(areas, "ability_id", "left").groupBy("user_id", "ab_type", "ab_name_first")
                .agg(F.avg("game_score_std").alias("score")))
    schools = (C.split_cohorts(t.participants, study.SITE_PHRASE, study.TARGET_SCHOOL)
               .where(F.col("cohort") == "all").select("user_id", F.col("clean_school").alias("school")))
    return (per_user.join(schools, "user_id", "left").groupBy("school", "ab_type", "ab_name_first")
            .agg(F.count(F.lit(1)).alias("n_users"), F.avg("score").alias("mean"), F.stddev_samp("score").alias("sd")))


def battery_attrition(spark: SparkSession, base: str) -> DataFrame:
    """Plays and users left per game, and over all games (null), after each exclusion step.

    Each play gets the number of steps it passes in a row.  Counts are summed per user and game first, so
    users are counted without a distinct over plays.
    """
    t = Tables(spark, base)
    plays = C.extract_sessions(t.game_sessions, t.participants, study.COHORT_RULES, study.BATTERY_COURSES).select(
        "session_id", "user_id", "game_id")
    valid = P.validate_plays(t.game_sessions, t.games).where(F.col("status") == "ok").select(
        "session_id", F.lit(True).alias("valid"))
    scored = (t.index_scores.where(F.col("score").isNotNull() & ~F.isnan("score")).select("session_id").distinct()
              .withColumn("scored", F.lit(True)))
    done = K.completers(t.progress, study.BATTERY_COURSES).withColumn("completer", F.lit(True))
    chosen = indices_of_interest(spark, base).groupBy("session_id").agg(
        F.lit(True).alias("selected"), F.bool_or(~F.col("is_outlier_iqr")).alias("kept"))
    steps = (plays.join(valid, "session_id", "left").join(scored, "session_id", "left")
             .join(chosen, "session_id", "left").join(done, "user_id", "left"))
    passed, depth = F.lit(True), F.lit(1)
    for stage in STAGES[1:]:
        passed = passed & F.coalesce(stage, F.lit(False))
        depth = depth + passed.cast("int")
    numbers = range(1, len(STAGES) + 1)
    per_user = cut_lineage(steps.select("game_id", "user_id", depth.alias("depth")).groupBy("game_id", "user_id").agg(
        F.max("depth").alias("depth"), *[F.count_if(F.col("depth") >= k).alias(f"n{k}") for k in numbers]))
    overall = per_user.groupBy("user_id").agg(F.max("depth").alias("depth"), *[F.sum(f"n{k}").alias(f"n{k}") for k in numbers])
    totals = [c for k in numbers for c in (F.coalesce(F.sum(f"n{k}"), F.lit(0)).alias(f"n{k}"),
                                           F.count_if(F.col("depth") >= k).alias(f"u{k}"))]
    both = per_user.groupBy("game_id").agg(*totals).unionByName(
        overall.agg(*totals).withColumn("game_id", F.lit(None).cast("long")))
    rows = F.array(*[F.struct(F.lit(k).alias("stage_no"), F.lit(STAGES[k - 1]).alias("stage"),
                              F.col(f"n{k}").alias("n_plays"), F.col(f"u{k}").alias("n_users")) for k in numbers])
    return both.select("game_id", F.inline(rows))


def completed_years(born: Column, day: Column) -> Column:
    """Age on a day; who is born on 29 February turns a year older on 1 March in other years."""
    month_day = lambda d: F.month(d) * 100 + F.dayofmonth(d)
    years = F.year(day) - F.year(born) - (month_day(day) < month_day(born)).cast("int")
    return F.when(born <= day, years)


def age_norms(spark: SparkSession, base: str) -> DataFrame:
    """Percentile of each pupil's latest task scores among pupils of the same age.

    Equal scores share the middle of the places they take.  Places come from range-partitioned rows, so a large
    age group is not sorted in one task.  Pupils of unknown age keep their rows, without a percentile.
    """
    t, key = Tables(spark, base), ["user_id", "game_index"]
    chosen = indices_of_interest(spark, base).where(~F.col("is_outlier_iqr") & F.col("score_adj").isNotNull())
    latest = chosen.groupBy(*key).agg(F.max(F.struct("game_time", "session_id", "score_adj")).alias("last")).select(*key, "last.*")
    born = (t.participants.where(F.col("user_dob") != F.lit(study.UNKNOWN_BIRTHDAY).cast("date"))
            .groupBy("user_id").agg(F.min("user_dob").alias("born")))
    # Adding zero turns a negative zero, as reversing leaves it, into the zero it equals.
    scores = cut_lineage(latest.join(born, "user_id", "left").select(
        *key, (F.col("score_adj") + F.lit(0.0)).alias("score_adj"), completed_years(F.col("born"), F.to_date("game_time")).alias("age")))
    group = ["age", "game_index", "score_adj"]
    places = positions(scores.where("age IS NOT NULL").select(*group), group[:2], "score_adj").groupBy(*group).agg(
        F.first("n").alias("n_norm"), ((F.min("i") + F.max("i") - 1) / 2).alias("place"))
    return scores.join(places, group, "left").select(*key, "score_adj", "age", "n_norm", (100 * F.col("place") / F.col("n_norm")).alias("percentile"))


#: Reference SQL: user means per ability area, summarised per school.
ABILITY_REPORT_SQL = """
WITH s AS (SELECT DISTINCT * FROM platform_scores WHERE game_score_std IS NOT NULL AND NOT isnan(game_score_std)),
u AS (SELECT s.user_id, a.ab_type, a.ab_name_first, avg(s.game_score_std) AS score
      FROM s LEFT JOIN abilities a ON s.ability_id = a.ability_id GROUP BY 1, 2, 3),
p AS (SELECT DISTINCT user_id, replace(school, '(测评点)', '') AS school FROM participants)
SELECT p.school, ab_type, ab_name_first, count(*) AS n_users, avg(score) AS mean, stddev_samp(score) AS sd
FROM u LEFT JOIN p ON u.user_id = p.user_id GROUP BY 1, 2, 3
"""
