import math

import pytest

from cognilake.operators.transform import effective_variant, transform_pool

PREPARED = ("user_id long, game_name string, game_name_abbr string, index_name string, dimension string, reversed string, "
            "test double, retest double")


def test_rules_can_name_the_game(spark):
    values = [1.0, 1.0, 2.0, 1.0, 100.0, -5.0]
    rows = [(u, g, g[:1], "mrt", "speed", "t", v, v * 2) for g in ("Alpha", "Beta", "Gamma") for u, v in enumerate(values)]
    rules = [("^mrt$", "sqrt", "^Alpha$"), ("^mrt$", "log10", "^(Alpha|Beta)$")]
    pooled = effective_variant(transform_pool(spark.createDataFrame(rows, PREPARED), rules))
    found = {(r.game_name, r.user_id): r for r in pooled.collect()}
    assert len(found) == len(rows)
    for (game, user), r in found.items():
        own = {"Alpha": math.sqrt, "Beta": math.log10, "Gamma": float}[game]
        outside = values[user] < 0 and game != "Gamma"  # no root or logarithm
        assert r.test == (None if outside else pytest.approx(own(values[user])))
        assert r.retest == (None if outside else pytest.approx(own(values[user] * 2)))
        assert r.score == (None if outside else pytest.approx(-own(values[user])))
        assert r.index_type == ("orig" if game == "Gamma" else "trans")
