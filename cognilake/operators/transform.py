"""Skew transforms of score variables and pooling of original and transformed variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cognilake.operators.clean import orient
from cognilake.operators.describe import summary_stats

VAR = ["game_name_abbr", "index_name"]

#: Transform forms: the five shapes used for skewed scores.  ``mx`` is the occasion's maximum.
FORMS = {
    "neg_log10_one_minus": lambda x, mx: -F.log10(1 - x),
    "log10": lambda x, mx: F.log10(x),
    "sqrt": lambda x, mx: F.sqrt(x),
    "neg_sqrt_max_minus": lambda x, mx: -F.sqrt(mx - x),
    "neg_log10_max_plus_one_minus": lambda x, mx: -F.log10(mx + 1 - x),
}

#: A rule is (index-name pattern, form), or (index-name pattern, form, pattern of the game's name) where only some games follow it.
Rule = tuple[str, str] | tuple[str, str, str]

#: Default rules for this battery, first match wins:
#: times and errors are right-skewed (log), counts are Poisson-like (square root), shares
#: bounded by 1 pile up at the top (reflected square root).
DEFAULT_RULES = [
    (r"^(mrt|rtsd|ies|lisas|ssrt|rt_nth|mean_ssd|thresh_|mean_.*err|w$)", "log10"),
    (r"^(nc|commissions|omissions|score_total|max_span)", "sqrt"),
    (r"^(pc|p_sim_|mean_span_|prop_perfect|rcs)", "neg_sqrt_max_minus"),
    (r"^(mean_score|k\d*$|dprime|bps_score)", "neg_log10_max_plus_one_minus"),
]


def _domain_ok(form: str, x: Column, mx: Column) -> Column:
    if form == "neg_log10_one_minus":
        return x < 1
    if form == "log10":
        return x > 0
    if form == "sqrt":
        return x >= 0
    if form == "neg_sqrt_max_minus":
        return mx - x >= 0
    return mx + 1 - x > 0


def apply_form(rule_form: Column, x: Column, mx: Column) -> Column:
    """Apply the named form; values outside its domain become null."""
    out = None
    for name, fn in FORMS.items():
        val = F.when(_domain_ok(name, x, mx), fn(x, mx))
        out = F.when(rule_form == name, val) if out is None else out.when(rule_form == name, val)
    return out.otherwise(x)


def rule_form(game_name: Column, index_name: Column, rules: list[Rule]) -> Column:
    """Form of the first rule that matches; null without one."""
    forms = []
    for pattern, form, *games in rules:
        matches = index_name.rlike(pattern)
        for game in games:
            matches = matches & game_name.rlike(game)
        forms.append(F.when(matches, F.lit(form)))
    return F.coalesce(*forms, F.lit(None).cast("string"))


def transform_pool(prepared: DataFrame, rules: list[Rule] | None = None,
                   threshold: float = 0.5) -> DataFrame:
    """Original rows plus transformed rows of variables whose |skew| of test exceeds ``threshold``.

    The maximum is taken per variable and occasion; the score is re-oriented after the
    transform.  ``index_type`` is 'orig' or 'trans'; ``need_trans`` marks skewed variables that
    have a rule.  The statistics have one row per variable, so the scores are never shuffled to them.
    """
    rules = rules or DEFAULT_RULES
    rows = prepared.where(F.col("user_id").isNotNull())
    stats = summary_stats(rows.select(*VAR, F.col("test").alias("x")).where("x is not null"))
    need = stats.select(*VAR, (F.abs(F.col("skew")) > threshold).alias("need_trans"))
    maxes = rows.groupBy(*VAR).agg(F.max("test").alias("max_test"), F.max("retest").alias("max_retest"))
    base = (rows.join(F.broadcast(need), VAR, "left").join(F.broadcast(maxes), VAR)
            .withColumn("form", rule_form(F.col("game_name"), F.col("index_name"), rules))
            .withColumn("need_trans", F.coalesce("need_trans", F.lit(False)) & F.col("form").isNotNull()))
    cols = ["user_id", "game_name", "game_name_abbr", "index_name", "dimension", "reversed", "need_trans"]
    orig = base.select(*cols, F.lit("orig").alias("index_type"), "test", "retest")
    trans = base.where("need_trans").select(
        *cols, F.lit("trans").alias("index_type"),
        apply_form(F.col("form"), F.col("test"), F.col("max_test")).alias("test"),
        apply_form(F.col("form"), F.col("retest"), F.col("max_retest")).alias("retest"))
    pooled = orig.unionByName(trans)
    return pooled.withColumn("score", orient(F.col("test"), F.col("reversed")))


def effective_variant(pooled: DataFrame) -> DataFrame:
    """Transformed rows where a transform was needed, else the originals."""
    return pooled.where(~F.col("need_trans") | (F.col("index_type") == "trans"))
