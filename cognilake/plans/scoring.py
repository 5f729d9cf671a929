"""Jobs that score plays into named indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cognilake.operators import plays as P
from cognilake.operators import scoring as S
from cognilake.sources.tables import Tables


def score_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Every valid play scored by its game's scorer (accuracy repaired where the catalog asks)."""
    t = Tables(spark, base)
    valid = P.validate_plays(t.game_sessions, t.games, keep_trials=True).where(F.col("status") == "ok")
    return S.score_plays(valid, keys=["session_id", "user_id", "game_id", "game_name", "game_time"])


def _family(spark: SparkSession, base: str, families: list[str], scorer) -> DataFrame:
    t = Tables(spark, base)
    return S.score_family(t.game_sessions, t.games, families, scorer)


def score_accuracy(spark, base):
    return _family(spark, base, ["score_accuracy"], S.accuracy_indices)


def score_speed(spark, base):
    return _family(spark, base, ["score_speed"], S.speed_indices)


def score_speed_accuracy(spark, base):
    return _family(spark, base, ["score_speed_accuracy"], S.speed_accuracy_indices)


def score_by_condition(spark, base):
    return _family(spark, base, ["score_condition", "score_switch"], S.condition_indices)


def score_contrast(spark, base):
    t = Tables(spark, base)
    con = S.score_family(t.game_sessions, t.games, ["score_condition"], S.congruency_indices)
    sw = S.score_family(t.game_sessions, t.games, ["score_switch"], S.switch_indices)
    return con.unionByName(sw)


def score_detection(spark, base):
    return _family(spark, base, ["score_detection"], S.detection_indices)


def score_span(spark, base):
    return _family(spark, base, ["score_span"], S.span_indices)


def score_stop_signal(spark, base):
    return _family(spark, base, ["score_stop_signal"], S.stop_signal_indices)


def score_staircase(spark, base):
    return _family(spark, base, ["score_staircase"], S.staircase_indices)


def score_error(spark, base):
    return _family(spark, base, ["score_error"], S.error_indices)


def score_pattern_separation(spark, base):
    return _family(spark, base, ["score_pattern_sep"], S.pattern_separation_indices)


def score_capacity(spark, base):
    return _family(spark, base, ["score_capacity"], S.capacity_indices)


def score_weber(spark, base):
    return _family(spark, base, ["score_weber"], S.weber_indices)


def score_points(spark, base):
    return _family(spark, base, ["score_points"], S.points_indices)


def score_subset_indices(spark, base):
    """Speed-accuracy indices per condition with their costs, and accuracy on go and stop trials, in one scan."""
    t = Tables(spark, base)
    scorers = t.games.where(F.col("prep_fun_name").isin(*S.SUBSET_SCORERS)).select("game_id", "prep_fun_name")
    plays = P.nonempty_plays(t.game_sessions.join(F.broadcast(scorers), "game_id"), [*S.SCORE_KEYS, "prep_fun_name"])
    return S.score_plays(plays, S.SUBSET_SCORERS)


def _trial_fields_sql(family: str, fields: list[str]) -> str:
    """SQL of numeric trial fields (``v_<field>``) per trial of every parseable play of a scorer family.

    Keys match without regard to case; numeric strings are read as numbers.
    """
    cols = ",\n       ".join(
        f"TRY_CAST(json_extract_string(tr, '$.\"' || list_filter(json_keys(tr), lambda k: lower(k) = '{f}')[1]"
        f" || '\"') AS DOUBLE) AS v_{f}" for f in fields)
    return f"""
WITH p AS (
  SELECT DISTINCT s.session_id, s.user_id, s.game_id, s.game_data
  FROM game_sessions s JOIN games g ON s.game_id = g.game_id
  WHERE g.prep_fun_name = '{family}'
    AND json_valid(s.game_data) AND json_type(s.game_data) = 'ARRAY' AND json_array_length(s.game_data) > 0),
t AS (SELECT session_id, user_id, game_id, unnest(json_extract(game_data, '$[*]')) AS tr FROM p),
ok AS (SELECT session_id FROM t GROUP BY session_id HAVING bool_and(json_type(tr) = 'OBJECT'))
SELECT t.session_id, user_id, game_id,
       {cols}
FROM t JOIN ok ON t.session_id = ok.session_id
"""


#: Reference SQL: count and share of correct trials per play of accuracy-scored games.
SCORE_ACCURACY_SQL = f"""
WITH b AS (SELECT session_id, user_id, game_id, count(*) FILTER (WHERE v_acc = 1) AS nc, count(v_acc) AS n_known
           FROM ({_trial_fields_sql('score_accuracy', ['acc'])}) a GROUP BY 1, 2, 3)
SELECT session_id, user_id, game_id, 'nc' AS index_name, nc::DOUBLE AS score FROM b
UNION ALL
SELECT session_id, user_id, game_id, 'pc', CASE WHEN n_known > 0 THEN nc / n_known END FROM b
"""

#: Reference SQL: total and mean points per play of point-scored games.
SCORE_POINTS_SQL = f"""
WITH b AS (SELECT session_id, user_id, game_id, COALESCE(sum(v_score), 0) AS total, avg(v_score) AS mean
           FROM ({_trial_fields_sql('score_points', ['score'])}) a GROUP BY 1, 2, 3)
SELECT session_id, user_id, game_id, 'score_total' AS index_name, total::DOUBLE AS score FROM b
UNION ALL
SELECT session_id, user_id, game_id, 'mean_score', mean FROM b
"""

#: Reference SQL: mean and sample SD of correct response times per play of speed-scored games.
SCORE_SPEED_SQL = f"""
WITH b AS (SELECT session_id, user_id, game_id,
                  avg(v_rt) FILTER (WHERE v_acc = 1) AS mrt, stddev_samp(v_rt) FILTER (WHERE v_acc = 1) AS rtsd
           FROM ({_trial_fields_sql('score_speed', ['acc', 'rt'])}) a GROUP BY 1, 2, 3)
SELECT session_id, user_id, game_id, 'mrt' AS index_name, mrt AS score FROM b
UNION ALL
SELECT session_id, user_id, game_id, 'rtsd', rtsd FROM b
"""
