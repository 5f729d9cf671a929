import os

from pyspark.sql import functions as F

from cognilake.operators.plays import validate_plays
from cognilake.plans.ingest import validate_sessions

PLAYS = "session_id long, user_id long, game_id long, game_name string, game_version string, game_time timestamp_ntz, game_data string"
GAMES = ("game_id long, needs_keyboard boolean, right_is_keyboard boolean, payload_check string, version_rule string, "
         "rule_start timestamp_ntz, rule_end timestamp_ntz, acc_fix_before timestamp_ntz, prep_fun_name string")


def test_every_rule_rejects_with_its_reason(spark):
    # Made-up plays: one game per rule.
    plays = [(1, 1, "2.0.0", '[{"acc": 1}]'), (2, 1, "1.9.0", '[{"acc": 1}]'), (3, 1, "2.1.0", "[{"), (4, 2, "1.0.0", '[{"device": "mouse"}]'),
             (5, 2, "1.0.0", '[{"device": "keyboard"}]'), (6, 2, "1.0.0", '[{"Device": "mouse", "resp": "right"}]'), (7, 3, None, '[{"acc": 1}]'),
             (8, 3, None, '[{"MinMove": 1}]'), (9, 4, "x", '[{"acc": 0, "resp": "a,b", "cresp": "b"}, {"acc": 1, "resp": "a", "cresp": "b"}]')]
    time = F.to_timestamp_ntz(F.lit("2022-06-01 00:00:00"))
    raw = spark.createDataFrame([(s, 1, g, "g", v, None, d) for s, g, v, d in plays + plays[:1]], PLAYS).withColumn("game_time", time)
    rules = [(1, False, False, None, "latest_major"), (2, True, True, None, "exempt"), (3, False, False, "has:minmove", "exempt"), (4, False, False, None, "exempt")]
    games = spark.createDataFrame([(*r, None, None, None, "score_accuracy") for r in rules], GAMES)
    games = games.withColumn("acc_fix_before", F.when(F.col("game_id") == 4, F.to_timestamp_ntz(F.lit("2023-01-01 00:00:00"))))
    found = {r.session_id: r for r in validate_plays(raw, games, keep_trials=True).collect()}
    assert {k: r.status for k, r in found.items()} == {1: "ok", 2: "version", 3: "unparsed", 4: "device", 5: "ok", 6: "ok", 7: "payload", 8: "ok", 9: "ok"}
    assert found[9].n_repaired == 2 and [t.acc for t in found[9].trials] == [1, 0]


def test_own_predicate_rejects_and_quarantines_plays(spark, small_dir, tmp_path):
    known = {r.session_id: r.status for r in validate_sessions(spark, small_dir, str(tmp_path / "plain")).collect()}
    enough = {"short": lambda trials: F.size(trials) >= 60, "no_rt": lambda trials: F.exists(trials, lambda t: t["rt"].isNotNull())}
    out = str(tmp_path / "own")
    rows = validate_sessions(spark, small_dir, out, predicates=enough).collect()
    trials = {r.session_id: r.trials for r in spark.read.parquet(out).collect()}
    for r in rows:
        own = "short" if len(trials[r.session_id] or []) < 60 else "ok" if any(t.rt is not None for t in trials[r.session_id]) else "no_rt"
        assert r.status == (own if known[r.session_id] == "ok" else known[r.session_id])
    assert "status=short" in os.listdir(out)


def test_valid_and_rejected_plays_are_written(spark, small_dir, tmp_path):
    out = str(tmp_path / "plays")
    first = validate_sessions(spark, small_dir, out).groupBy("status").count().collect()
    again = validate_sessions(spark, small_dir, out).groupBy("status").count().collect()
    assert sorted(first) == sorted(again)
    assert {f"status={r.status}" for r in first} <= set(os.listdir(out))
    assert spark.read.parquet(out).where("status = 'ok' AND trials IS NULL").count() == 0
