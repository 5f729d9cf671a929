"""Play-level operators: staging, validation, trial explosion and payload profiling.

Design: a raw play row carries its whole trial payload, so parsing, validation and
per-play statistics are row-local expressions evaluated in the scan stage.  Repeated
upload rows are exact copies, so they give identical derived rows; the copies are removed
*after* the row has been narrowed (``dropDuplicates`` on the key of the narrow result),
which keeps the large payload text out of every shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cognilake.functions.payload import parse_status, payload_array, trial_keys, typed_trials

PLAY_COLUMNS = ["session_id", "user_id", "game_id", "game_name", "game_version", "game_time"]


def _parsed(raw: DataFrame, keep: list[str]) -> DataFrame:
    """The kept columns, the payload text and its parse (``_parsed``), parsed once per row.

    Later projections reference ``_parsed`` several times; exploded from an array of one element, it is not
    re-evaluated for each reference.
    """
    return raw.select(*[F.col(c) for c in dict.fromkeys([*keep, "game_data"])],
                      F.explode(payload_array("game_data")).alias("_parsed"))


def with_trials(raw: DataFrame, keep: list[str] | None = None, keys: bool = False, fields: list[str] | None = None) -> DataFrame:
    """Row-local parse: adds ``parse_status``, ``trials`` (typed, null unless parseable) and optionally ``keys``."""
    keep = keep or PLAY_COLUMNS
    staged = _parsed(raw, keep)
    parsed = F.col("_parsed")
    cols = [F.col(c) for c in keep]
    cols += [parse_status(F.col("game_data"), parsed).alias("parse_status"),
             typed_trials(parsed, fields).alias("trials")]
    if keys:
        cols.append(trial_keys(parsed).alias("keys"))
    return staged.select(*cols)


def nonempty_plays(raw: DataFrame, keep: list[str] | None = None, keys: bool = False, fields: list[str] | None = None) -> DataFrame:
    """Plays whose payload is a non-empty JSON array of objects (not yet deduplicated)."""
    return with_trials(raw, keep, keys, fields).where(F.col("parse_status") == "ok").drop("parse_status")


def stage_plays(raw: DataFrame) -> DataFrame:
    """One row per distinct play with its parse outcome and trial count (``ingest_sessions``)."""
    parsed = F.col("_parsed")
    status = parse_status(F.col("game_data"), parsed)
    return (_parsed(raw, PLAY_COLUMNS).select(*PLAY_COLUMNS,
                       F.when(status == "ok", F.size(parsed)).cast("int").alias("n_trials"),
                       status.alias("parse_status"))
            .dropDuplicates(["session_id"]))


QUARANTINED = ("missing", "invalid")


def write_staged_plays(staged: DataFrame, folder: str) -> None:
    """Write staged plays under ``folder``: usable ones to ``plays/`` partitioned by game, plays
    with a missing or invalid payload to ``quarantine/``.  Rerunning replaces the same partitions,
    so a stopped run can simply be run again."""
    from cognilake.sources.tables import write_stage
    bad = F.col("parse_status").isin(*QUARANTINED)
    write_stage(staged.where(~bad), f"{folder}/plays", ["game_id"])
    write_stage(staged.where(bad), f"{folder}/quarantine", ["parse_status"])


def explode_trials(raw: DataFrame) -> DataFrame:
    """One typed row per trial of every parseable play, with its 1-based position."""
    fields = ["rt", "acc", "resp", "cresp", "device", "cond", "type"]
    plays = nonempty_plays(raw, keep=["session_id"], fields=fields).dropDuplicates(["session_id"])
    return plays.select("session_id", F.inline("trials")).select("session_id", "trial_no", *fields)


def _pc(trials: Column) -> Column:
    known = F.filter(trials, lambda t: t["acc"].isNotNull())
    return F.try_divide(F.size(F.filter(known, lambda t: t["acc"] == 1)).cast("double"),
                        F.size(known).cast("double"))


def half_trials(trials: Column, half: str) -> Column:
    """Trials at odd (1, 3, ...) or even (2, 4, ...) 1-based positions."""
    rem = 1 if half == "odd" else 0
    return F.filter(trials, lambda t: t["trial_no"] % 2 == rem)


def split_halves(raw: DataFrame) -> DataFrame:
    """Odd and even halves of each play with their size and share correct (``split_half_trials``)."""
    plays = nonempty_plays(raw, keep=["session_id"], fields=["acc"])
    halves = F.array(*[
        F.struct(F.lit(h).alias("half"), F.size(half_trials(F.col("trials"), h)).alias("n_trials"),
                 _pc(half_trials(F.col("trials"), h)).alias("pc"))
        for h in ("odd", "even")])
    return (plays.select("session_id", F.inline(halves))
            .dropDuplicates(["session_id", "half"]))


def payload_key_profile(raw: DataFrame) -> DataFrame:
    """Per game and lower-cased trial key: plays carrying the key and their share of the game's plays."""
    plays = (nonempty_plays(raw, keep=["session_id", "game_id"], keys=True)
             .select("session_id", "game_id", "keys")
             .dropDuplicates(["session_id"]))
    per_key = (plays.select("game_id", F.explode("keys").alias("key"))
               .groupBy("game_id", "key").agg(F.count(F.lit(1)).alias("n_plays")))
    per_game = plays.groupBy("game_id").agg(F.count(F.lit(1)).alias("n_game"))
    return (per_key.join(per_game, "game_id")
            .select("game_id", "key", "n_plays", (F.col("n_plays") / F.col("n_game")).alias("share")))


# ---------------------------------------------------------------- validation

def version_major(version: Column) -> Column:
    """First integer of the first ``d.d.d`` pattern; null when there is none."""
    text = F.regexp_extract(version, r"(\d+)\.\d+\.\d+", 1)
    return F.when(text != "", text.try_cast("long"))


def repaired_acc(t: Column) -> Column:
    """1 when every comma token of ``cresp`` occurs among the tokens of ``resp``, else 0."""
    resp_tokens = F.split(F.coalesce(t["resp"], F.lit("")), ",")
    ok = F.forall(F.split(t["cresp"], ","), lambda tok: F.array_contains(resp_tokens, tok))
    return F.when(t["cresp"].isNull(), t["acc"]).when(ok, F.lit(1)).otherwise(F.lit(0))


def repair_trials(trials: Column) -> Column:
    return F.transform(trials, lambda t: t.withField("acc", repaired_acc(t)))


def _version_ok(rule: Column, game_time: Column, start: Column, end: Column, major: Column,
                max_major: Column) -> Column:
    return (F.when(rule == "exempt", F.lit(True))
            .when(rule == "blackout", F.coalesce(game_time < start, F.lit(False))
                  | F.coalesce(game_time > end, F.lit(False)))
            .when(rule == "after", F.coalesce(game_time > start, F.lit(False)))
            .when(rule == "latest_major", F.coalesce(major == max_major, F.lit(False)))
            .otherwise(F.lit(True)))


def _used_mouse(trials: Column, keys: Column, right_is_keyboard: Column) -> Column:
    def mouse(t: Column) -> Column:
        typed_right = F.coalesce(right_is_keyboard, F.lit(False)) & F.coalesce(t["resp"] == "right", F.lit(False))
        return F.coalesce(F.array_contains(F.split(t["device"], "-"), "mouse"), F.lit(False)) & ~typed_right
    return ~F.array_contains(keys, "device") | F.exists(trials, mouse)


def _payload_ok(check: Column, trials: Column, keys: Column) -> Column:
    key = F.lower(F.regexp_extract(check, r"^has:(.*)$", 1))
    return (F.when(check.isNull(), F.lit(True))
            .when(check.startswith("has:"), F.array_contains(keys, key))
            .when(check == "status_digit",
                  F.exists(trials, lambda t: F.coalesce(t["status"].rlike("[0-9]"), F.lit(False))))
            .when(check == "type_lure", F.exists(trials, lambda t: F.coalesce(t["type"] == "lure", F.lit(False))))
            .otherwise(F.lit(True)))


def validate_plays(raw: DataFrame, games: DataFrame, keep_trials: bool = False,
                   predicates: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Status of every distinct play under its game's version, device and payload rules.

    ``status`` is the first failing check ('unparsed', 'version', 'device', 'payload') or 'ok'.  ``predicates`` adds
    checks of the caller's own after these: each maps a play's trial array to whether it passes (null fails), and its
    key is the status of plays that do not.
    ``n_repaired`` counts trials whose accuracy changes under the catalog's repair rule.  The
    highest major version per game has a row per catalog game and is broadcast, so plays stay where
    they are.  With ``keep_trials`` the repaired typed trials,
    user and time are kept for writing valid plays.
    """
    plays = with_trials(raw, keys=True).withColumn("major", version_major(F.col("game_version")))
    latest = raw.groupBy("game_id").agg(F.max(version_major(F.col("game_version"))).alias("max_major"))
    rules = F.broadcast(games.select("game_id", "needs_keyboard", "right_is_keyboard", "payload_check",
                                     "version_rule", "rule_start", "rule_end", "acc_fix_before",
                                     "prep_fun_name"))
    j = plays.join(rules, "game_id", "left").join(F.broadcast(latest), "game_id", "left")
    trials, keys = F.col("trials"), F.col("keys")
    version_ok = _version_ok(F.col("version_rule"), F.col("game_time"), F.col("rule_start"),
                             F.col("rule_end"), F.col("major"), F.col("max_major"))
    device_bad = F.coalesce(F.col("needs_keyboard"), F.lit(False)) & _used_mouse(trials, keys,
                                                                                 F.col("right_is_keyboard"))
    status = (F.when(F.col("parse_status") != "ok", F.lit("unparsed"))
              .when(~version_ok, F.lit("version"))
              .when(device_bad, F.lit("device"))
              .when(~_payload_ok(F.col("payload_check"), trials, keys), F.lit("payload")))
    for name, passes in (predicates or {}).items():
        status = status.when(~F.coalesce(passes(trials), F.lit(False)), F.lit(name))
    status = status.otherwise(F.lit("ok"))
    repair = F.col("game_time") < F.col("acc_fix_before")
    changed = F.filter(trials, lambda t: ~(t["acc"].eqNullSafe(repaired_acc(t))))
    n_repaired = F.when(repair & trials.isNotNull(), F.size(changed)).cast("int")
    out = [F.col("session_id"), F.col("game_id"), status.alias("status"), n_repaired.alias("n_repaired")]
    if keep_trials:
        out += [F.col("user_id"), F.col("game_name"), F.col("game_time"), F.col("prep_fun_name"),
                F.when(F.coalesce(repair, F.lit(False)), repair_trials(trials)).otherwise(trials).alias("trials")]
    return j.select(*out).dropDuplicates(["session_id"])
