"""Cohort rules and the source extracts of the study cohort."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_predicate(rule: dict) -> Column:
    """One cohort rule as a predicate; a null field fails the rule."""
    col = F.col(rule["field"])
    op = rule["operator"].lower()
    if op == "in":
        pred = col.isin(*rule["values"])
    elif op == "regexp":
        pred = reduce(lambda a, b: a | b, [col.rlike(v) for v in rule["values"]])
    else:
        raise ValueError(f"unknown cohort operator {rule['operator']!r}")
    return F.coalesce(pred, F.lit(False))


def cohort_filter(df: DataFrame, rules: list[dict]) -> DataFrame:
    """Rows meeting every rule (rules combined with AND)."""
    return df.where(reduce(lambda a, b: a & b, [rule_predicate(r) for r in rules]))


def cohort_members(participants: DataFrame, rules: list[dict]) -> DataFrame:
    """One row per user having a participants row that meets every rule."""
    return (cohort_filter(participants, rules).select("user_id", "school", "grade")
            .dropDuplicates(["user_id"]))


def _cohort_ids(participants: DataFrame, rules: list[dict]) -> DataFrame:
    return cohort_filter(participants, rules).select("user_id").distinct()


def extract_sessions(sessions: DataFrame, participants: DataFrame, rules: list[dict], courses: str) -> DataFrame:
    """Distinct plays of cohort users in the battery courses, payload included."""
    return (sessions.where(F.col("course_name").rlike(courses))
            .join(_cohort_ids(participants, rules), "user_id", "left_semi")
            .dropDuplicates(["session_id"]))


def extract_users(participants: DataFrame, progress: DataFrame, rules: list[dict], courses: str) -> DataFrame:
    """Distinct demographics of cohort users with a progress row in a battery project."""
    enrolled = progress.where(F.col("project_name").rlike(courses)).select("user_id").distinct()
    return cohort_filter(participants, rules).join(enrolled, "user_id", "left_semi").distinct()


def extract_games(sessions: DataFrame, participants: DataFrame, rules: list[dict], courses: str) -> DataFrame:
    """Distinct games played by cohort users in the battery courses."""
    return (sessions.where(F.col("course_name").rlike(courses)).select("user_id", "game_id")
            .join(_cohort_ids(participants, rules), "user_id", "left_semi").select("game_id").distinct())


def extract_progress(progress: DataFrame, participants: DataFrame, rules: list[dict]) -> DataFrame:
    """Every progress row of cohort users, repeats kept."""
    return progress.join(_cohort_ids(participants, rules), "user_id", "left_semi")


def extract_scores(platform_scores: DataFrame, participants: DataFrame, rules: list[dict], courses: str) -> DataFrame:
    """Distinct platform ability scores of cohort users in the battery courses."""
    return (platform_scores.where(F.col("course_name").rlike(courses))
            .join(_cohort_ids(participants, rules), "user_id", "left_semi").distinct())


def split_cohorts(participants: DataFrame, phrase: str, target_school: str) -> DataFrame:
    """Cohort labels per user: 'all' for everyone, 'target' for one school, 'rest' for other known schools."""
    users = participants.distinct()
    clean = F.replace(F.col("school"), F.lit(phrase), F.lit(""))
    labels = F.array(F.lit("all"), F.when(clean == target_school, F.lit("target"))
                     .when(clean.isNotNull(), F.lit("rest")))
    return (users.select("user_id", clean.alias("clean_school"), F.explode(labels).alias("cohort"))
            .where(F.col("cohort").isNotNull()).select("user_id", "cohort", "clean_school")
            .dropDuplicates(["user_id", "cohort"]))
