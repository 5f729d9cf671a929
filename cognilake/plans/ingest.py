"""Jobs over raw plays: staging, validation, trial tables and payload profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cognilake.operators import cohort as C
from cognilake.operators import plays as P
from cognilake.operators.clean import completers
from cognilake.plans import study
from cognilake.sources.tables import Tables, write_stage


STAGED_COLUMNS = ["session_id", "user_id", "game_id", "game_name", "game_version", "game_time", "n_trials",
                  "parse_status"]


def ingest_sessions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stage one row per distinct play with its parse outcome and trial count.

    The staged plays are written under ``out`` (default: a new folder under the session's shared
    folder) partitioned by game, with missing or invalid payloads in a quarantine table; the
    result is read back from what was written.
    """
    import uuid
    from cognilake.session import shared_dir
    out = out or f"{shared_dir(spark).rstrip('/')}/staged-plays-{uuid.uuid4().hex}"
    staged = P.stage_plays(Tables(spark, base).game_sessions)
    P.write_staged_plays(staged, out)
    plays = spark.read.schema(staged.schema).parquet(f"{out}/plays").select(*STAGED_COLUMNS)
    held = spark.read.schema(staged.schema).parquet(f"{out}/quarantine").select(*STAGED_COLUMNS)
    return plays.unionByName(held)


def validate_sessions(spark: SparkSession, base: str, out: str | None = None, predicates: dict | None = None) -> DataFrame:
    """Validity status of every play under its game's version, device and payload rules.

    All plays are written under ``out`` (default: a new folder under the session's shared folder), one
    partition per status: valid plays in ``status=ok`` with repaired trials, so scoring need not parse them
    again, and rejected ones beside them with their reason.  ``predicates`` are further checks of the caller's own, see
    ``validate_plays``.  The result is read back from there.
    """
    import uuid
    from cognilake.session import shared_dir
    out = out or f"{shared_dir(spark).rstrip('/')}/validated-plays-{uuid.uuid4().hex}"
    t = Tables(spark, base)
    plays = P.validate_plays(t.game_sessions, t.games, keep_trials=True, predicates=predicates)
    write_stage(plays, out, ["status"])
    return spark.read.schema(plays.schema).parquet(out).select("session_id", "game_id", "status", "n_repaired")


def explode_trials(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per trial of every parseable play."""
    return P.explode_trials(Tables(spark, base).game_sessions)


def split_half_trials(spark: SparkSession, base: str) -> DataFrame:
    """Odd and even halves of each play with their size and share correct."""
    return P.split_halves(Tables(spark, base).game_sessions)


def payload_key_profile(spark: SparkSession, base: str) -> DataFrame:
    """Trial keys per game and the share of plays carrying each."""
    return P.payload_key_profile(Tables(spark, base).game_sessions)


def fast_responders(spark: SparkSession, base: str, max_rt: float = 2000.0) -> DataFrame:
    """Users whose mean response time over all their trials is below ``max_rt`` ms.

    Per-play sums are computed row-locally from the trial array, deduplicated per play, and
    then summed per user: the shuffle carries two numbers per play, not trials.
    """
    plays = P.nonempty_plays(Tables(spark, base).game_sessions, keep=["session_id", "user_id"])
    rts = F.transform(F.filter("trials", lambda t: t["rt"].isNotNull()), lambda t: t["rt"])
    per_play = (plays.select("session_id", "user_id", F.aggregate(rts, F.lit(0.0), lambda s, x: s + x).alias("s"),
                             F.size(rts).alias("k"))
                .dropDuplicates(["session_id"]))
    per_user = per_play.groupBy("user_id").agg(F.sum("s").alias("s"), F.sum("k").cast("long").alias("n_trials"))
    return (per_user.where(F.col("n_trials") > 0)
            .select("user_id", (F.col("s") / F.col("n_trials")).alias("mean_rt"), "n_trials")
            .where(F.col("mean_rt") < max_rt))


# ---------------------------------------------------------------- source extracts

def cohort_members(spark: SparkSession, base: str) -> DataFrame:
    """Users meeting the study's cohort rules."""
    return C.cohort_members(Tables(spark, base).participants, study.COHORT_RULES)


def extract_sessions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return C.extract_sessions(t.game_sessions, t.participants, study.COHORT_RULES, study.BATTERY_COURSES)


def extract_users(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return C.extract_users(t.participants, t.progress, study.COHORT_RULES, study.BATTERY_COURSES)


def extract_games(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return C.extract_games(t.game_sessions, t.participants, study.COHORT_RULES, study.BATTERY_COURSES)


def extract_progress(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return C.extract_progress(t.progress, t.participants, study.COHORT_RULES)


def extract_scores(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return C.extract_scores(t.platform_scores, t.participants, study.COHORT_RULES, study.BATTERY_COURSES)


def extract_abilities(spark: SparkSession, base: str) -> DataFrame:
    """The ability catalog as stored."""
    return Tables(spark, base).abilities.select("ability_id", "ab_type", "ab_name_first", "ab_name_second")


def users_completed(spark: SparkSession, base: str) -> DataFrame:
    """Users who finished all five battery projects."""
    return completers(Tables(spark, base).progress, study.BATTERY_COURSES, 5)


def split_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Whole sample, target school and the rest."""
    return C.split_cohorts(Tables(spark, base).participants, study.SITE_PHRASE, study.TARGET_SCHOOL)


#: Reference SQL: users whose distinct battery-project progress rows sum to exactly 500.
USERS_COMPLETED_SQL = """
SELECT user_id
FROM (SELECT DISTINCT user_id, project_name, project_progress FROM progress
      WHERE regexp_matches(project_name, '^测评课程[A-E]$'))
GROUP BY user_id
HAVING SUM(COALESCE(project_progress, 0)) = 500
"""

#: Reference SQL: the ability catalog as stored.
EXTRACT_ABILITIES_SQL = "SELECT ability_id, ab_type, ab_name_first, ab_name_second FROM abilities"


def stream_ingest_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Stage every play by streaming the plays table through the deduplicating stream."""
    from cognilake.sources.tables import table_path
    from cognilake.streaming.ingest import stage_all
    return stage_all(spark, table_path(base, "game_sessions"))

#: Reference SQL: the study cohort's user ids (school list and grade pattern of ``study``).
COHORT_IDS_SQL = """
SELECT user_id FROM participants
WHERE school IN ('青山实验学校', '明湖第二中学', '北岭师大附中(测评点)') AND regexp_matches(grade, '2.+级')
"""

#: Reference SQL: cohort members with their school and grade.
COHORT_MEMBERS_SQL = """
SELECT DISTINCT user_id, school, grade FROM participants
WHERE school IN ('青山实验学校', '明湖第二中学', '北岭师大附中(测评点)') AND regexp_matches(grade, '2.+级')
"""

#: Reference SQL: distinct demographics of cohort users enrolled in a battery project.
EXTRACT_USERS_SQL = f"""
SELECT DISTINCT * FROM participants
WHERE user_id IN ({COHORT_IDS_SQL})
  AND user_id IN (SELECT user_id FROM progress WHERE regexp_matches(project_name, '^测评课程[A-E]$'))
"""

#: Reference SQL: games the cohort played in the battery courses.
EXTRACT_GAMES_SQL = f"""
SELECT DISTINCT game_id FROM game_sessions
WHERE regexp_matches(course_name, '^测评课程[A-E]$') AND user_id IN ({COHORT_IDS_SQL})
"""

#: Reference SQL: every progress row of cohort users, repeats kept.
EXTRACT_PROGRESS_SQL = f"""
SELECT user_id, project_name, project_progress FROM progress WHERE user_id IN ({COHORT_IDS_SQL})
"""

#: Reference SQL: whole sample, target school and the rest after removing the site phrase.
SPLIT_COHORTS_SQL = """
WITH u AS (SELECT DISTINCT user_id, replace(school, '(测评点)', '') AS clean_school FROM participants)
SELECT user_id, 'all' AS cohort, clean_school FROM u
UNION ALL SELECT user_id, 'target', clean_school FROM u WHERE clean_school = '北岭师大附中'
UNION ALL SELECT user_id, 'rest', clean_school FROM u WHERE clean_school IS NOT NULL AND clean_school <> '北岭师大附中'
"""


def _trial_field(name: str, kind: str) -> str:
    text = (f"json_extract_string(tr, '$.\"' || list_filter(json_keys(tr), lambda k: lower(k) = '{name}')[1]"
            f" || '\"')")
    if kind == "double":
        return f"TRY_CAST({text} AS DOUBLE) AS {name}"
    if kind == "int":
        number = f"TRY_CAST({text} AS DOUBLE)"
        return f"CASE WHEN {number} = floor({number}) THEN TRY_CAST({number} AS INTEGER) END AS {name}"
    return f"{text} AS {name}"


#: Reference SQL: one typed row per trial of every play whose payload is a non-empty array of objects.
EXPLODE_TRIALS_SQL = f"""
WITH p AS (SELECT DISTINCT session_id, game_data FROM game_sessions
           WHERE json_valid(game_data) AND json_type(game_data) = 'ARRAY' AND json_array_length(game_data) > 0),
t AS (SELECT session_id, json_extract(game_data, '$[*]') AS arr FROM p),
e AS (SELECT session_id, i AS trial_no, arr[i] AS tr FROM t, LATERAL (SELECT unnest(range(1, len(t.arr) + 1)) AS i)),
ok AS (SELECT session_id FROM e GROUP BY session_id HAVING bool_and(json_type(tr) = 'OBJECT'))
SELECT e.session_id, trial_no::INTEGER AS trial_no, {_trial_field('rt', 'double')}, {_trial_field('acc', 'int')},
       {_trial_field('resp', 'text')}, {_trial_field('cresp', 'text')}, {_trial_field('device', 'text')},
       {_trial_field('cond', 'text')}, {_trial_field('type', 'text')}
FROM e JOIN ok ON e.session_id = ok.session_id
"""
