"""Jobs that clean delivered index scores and attach selection and calibration rules."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cognilake.operators import clean as K
from cognilake.session import shared_dir
from cognilake.sources.tables import Tables, write_stage


def clean_indices(spark: SparkSession, base: str) -> DataFrame:
    """Test and retest score per user, merged game, abbreviation and index."""
    t = Tables(spark, base)
    return K.pair_attempts(t.index_scores, t.games)


def clean_indices_single(spark: SparkSession, base: str) -> DataFrame:
    """All attempts of battery completers with the catalog abbreviation."""
    t = Tables(spark, base)
    return K.single_occasion(t.index_scores, t.games, t.progress)


def curate_index_scores(spark: SparkSession, base: str) -> DataFrame:
    """Curated score table, one row per play and index: the delivered scores upserted into an empty table."""
    t = Tables(spark, base)
    empty = spark.createDataFrame([], K.curate_scores(t.index_scores, t.games).schema)
    return K.upsert_curated(empty, t.index_scores, t.games)


def curate_index_scores_merge(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Store the curated first delivery, merge the later deliveries into it and store the result beside it.

    The tables lie under ``out`` (default: a new folder under the session's shared folder) as ``first`` and
    ``merged``.  If ``first`` is there already, it is written again with the same rows, so a stopped run
    can simply be repeated.
    """
    out = out or f"{shared_dir(spark).rstrip('/')}/curated-scores-{uuid.uuid4().hex}"
    t = Tables(spark, base)
    first = K.curate_scores(t.index_scores, t.games).select(
        "session_id", "index_name", F.lit(None).cast("int").alias("delivery_no"), "user_id", "game_id", "game_name",
        "game_name_abbr", "game_time", "score")
    write_stage(first, f"{out}/first")
    stored = spark.read.schema(first.schema).parquet(f"{out}/first")
    write_stage(K.merge_deliveries(stored, t.score_deliveries, t.games), f"{out}/merged")
    return spark.read.schema(first.schema).parquet(f"{out}/merged")


def prepare_indices(spark: SparkSession, base: str) -> DataFrame:
    """Test-retest pairs with their selection rule, target indices only, oriented."""
    t = Tables(spark, base)
    return K.prepare_pairs(K.pair_attempts(t.index_scores, t.games), t.index_rules)


def indices_of_interest(spark: SparkSession, base: str) -> DataFrame:
    """Selected, oriented scores of completers with IQR outlier flags."""
    t = Tables(spark, base)
    return K.interest_indices(t.index_scores, t.games, t.index_rules, t.progress)


def index_selection(spark: SparkSession, base: str) -> DataFrame:
    return K.selected_rules(Tables(spark, base).index_rules)


def variable_names(spark: SparkSession, base: str) -> DataFrame:
    return K.variable_labels(Tables(spark, base).index_rules)


def binomial_cutoff(spark: SparkSession, base: str) -> DataFrame:
    """Chance-level cutoff per calibrated game."""
    return K.calibrated(Tables(spark, base).calibration)


def check_responses(spark: SparkSession, base: str) -> DataFrame:
    """Whether each user's test score beats guessing."""
    t = Tables(spark, base)
    return K.motivation_flags(K.pair_attempts(t.index_scores, t.games), t.calibration)


def motivation_summary(spark: SparkSession, base: str) -> DataFrame:
    return K.motivation_summary(check_responses(spark, base))


def wide_scores(spark: SparkSession, base: str) -> DataFrame:
    """User-by-variable matrix of oriented test scores of the selected indices, one column per variable.

    The column list comes from the selection rules (a fixed catalog), so the pivot needs no
    pass over the data to discover it.
    """
    t = Tables(spark, base)
    labels = K.variable_labels(t.index_rules)
    rules = t.index_rules.where(F.col("dimension").isNotNull()).select(
        "game_name", "game_name_abbr", "index_name", "reversed").dropDuplicates(["game_name", "game_name_abbr",
                                                                                 "index_name"])
    pairs = K.pair_attempts(t.index_scores, t.games)
    cells = (pairs.join(F.broadcast(rules), ["game_name", "game_name_abbr", "index_name"])
             .join(F.broadcast(labels), ["game_name_abbr", "index_name"])
             .select("user_id", "variable", K.orient(F.col("test"), F.col("reversed")).alias("score")))
    names = sorted(r.variable for r in labels.select("variable").distinct().collect())
    return cells.groupBy("user_id").pivot("variable", names).agg(F.first("score"))


#: Reference SQL: the abbreviation alone when a game has one selected index, else abbreviation.index.
VARIABLE_NAMES_SQL = """
WITH k AS (SELECT DISTINCT game_name_abbr, index_name FROM index_rules WHERE dimension IS NOT NULL)
SELECT game_name_abbr, index_name,
       CASE WHEN COUNT(*) OVER (PARTITION BY game_name_abbr) = 1 THEN game_name_abbr
            ELSE game_name_abbr || '.' || index_name END AS variable
FROM k
"""

#: Reference SQL: one curated row per play and index, NaN as null, catalog abbreviation attached.
CURATE_INDEX_SCORES_SQL = """
SELECT DISTINCT s.session_id, s.index_name, s.user_id, s.game_id, s.game_name, g.game_name_abbr, s.game_time,
       CASE WHEN isnan(s.score) THEN NULL ELSE s.score END AS score
FROM index_scores s LEFT JOIN games g ON s.game_id = g.game_id
"""

#: Reference SQL: the row of the newest delivery per play and index, else the curated first one.
CURATE_INDEX_SCORES_MERGE_SQL = """
WITH a AS (SELECT session_id, index_name, NULL::INTEGER AS delivery_no, user_id, game_id, game_name, game_time, score
           FROM index_scores
           UNION ALL SELECT session_id, index_name, delivery_no, user_id, game_id, game_name, game_time, score
           FROM score_deliveries),
n AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY session_id, index_name
                                                 ORDER BY delivery_no DESC NULLS LAST) = 1)
SELECT n.session_id, n.index_name, n.delivery_no, n.user_id, n.game_id, n.game_name, g.game_name_abbr, n.game_time,
       CASE WHEN isnan(n.score) THEN NULL ELSE n.score END AS score
FROM n LEFT JOIN games g ON n.game_id = g.game_id
"""

#: Reference SQL: every attempt of battery completers, form suffix removed from the abbreviation.
CLEAN_INDICES_SINGLE_SQL = """
WITH done AS (
  SELECT user_id FROM (SELECT DISTINCT user_id, project_name, project_progress FROM progress
                       WHERE regexp_matches(project_name, '^测评课程[A-E]$'))
  GROUP BY user_id HAVING SUM(COALESCE(project_progress, 0)) = 500)
SELECT DISTINCT s.user_id, s.session_id, s.game_id, s.game_name,
       regexp_replace(g.game_name_abbr, '[AB]$', '') AS game_name_abbr, s.game_time, s.index_name,
       CASE WHEN isnan(s.score) THEN NULL ELSE s.score END AS score
FROM index_scores s JOIN done d ON s.user_id = d.user_id LEFT JOIN games g ON s.game_id = g.game_id
"""

#: Reference SQL: selected index rules with their direction and variable key.
INDEX_SELECTION_SQL = """
SELECT DISTINCT game_name, game_name_abbr, index_name, dimension,
       CASE reversed WHEN 't' THEN true WHEN 'f' THEN false END AS reversed, check_result,
       game_name_abbr || '.' || index_name AS game_index
FROM index_rules WHERE dimension IS NOT NULL
"""

#: Reference SQL: test and retest per user, game and index from the latest attempts, forms merged.
CLEAN_INDICES_SQL = """
WITH s AS (
  SELECT DISTINCT x.user_id, x.session_id, x.game_name, x.game_time, x.index_name,
         CASE WHEN isnan(x.score) THEN NULL ELSE x.score END AS score, g.game_name_abbr
  FROM index_scores x JOIN games g ON x.game_id = g.game_id),
r AS (
  SELECT *, COALESCE(regexp_matches(game_name_abbr, '[AB]$'), false) AS is_form,
         row_number() OVER (PARTITION BY user_id, game_name, index_name
                            ORDER BY game_time DESC, session_id DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, game_name, index_name) AS n_att
  FROM s),
k AS (
  SELECT user_id,
         CASE WHEN is_form THEN regexp_replace(game_name, '[AB]$', '') ELSE game_name END AS game_name,
         regexp_replace(game_name_abbr, '[AB]$', '') AS game_name_abbr, index_name, score,
         CASE WHEN is_form THEN (CASE WHEN game_name_abbr LIKE '%A' THEN 'test' ELSE 'retest' END)
              WHEN rn = least(n_att, 2) THEN 'test' ELSE 'retest' END AS occasion
  FROM r WHERE (is_form AND rn = 1) OR (NOT is_form AND rn <= 2))
SELECT user_id, game_name, game_name_abbr, index_name,
       max(CASE WHEN occasion = 'test' THEN score END) AS test,
       max(CASE WHEN occasion = 'retest' THEN score END) AS retest
FROM k GROUP BY 1, 2, 3, 4
"""
