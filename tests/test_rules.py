from cognilake.operators.rules import check_rules


def test_every_problem_is_found_once(spark):
    rules = spark.createDataFrame([
        ("g", "G", "ok", "d", "t"), ("g", "G", "twice", "d", "f"), ("g", "G", "twice", None, None), ("g", "G", "unclear", "d", "yes"),
        ("g", "G", "gone", "d", "t"), ("g", "G", "unused", None, None)], "game_name string, game_name_abbr string, index_name string, dimension string, reversed string")
    levels = spark.createDataFrame([("g", 80, 0.5, "ok"), ("h", None, None, None), ("i", 0, 0.5, "ok"), ("j", 80, None, None)],
                                   "game_name string, num_trials int, chance double, target_index string")
    pairs = spark.createDataFrame([(u, "g", "G", i) for i in ("ok", "twice", "unclear", "new") for u in range(3)],
                                  "user_id long, game_name string, game_name_abbr string, index_name string")
    rows = [tuple(r) for r in check_rules(rules, levels, pairs).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == {
        ("duplicate", "g", "G", "twice", 3), ("direction", "g", "G", "unclear", 3), ("no_scores", "g", "G", "gone", 0), ("no_rule", "g", "G", "new", 3),
        ("chance", "i", None, "ok", 0), ("no_target", "i", None, "ok", 0), ("chance", "j", None, None, 0), ("no_target", "j", None, None, 0)}
