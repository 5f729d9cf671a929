import datetime as dt
import tempfile

from cognilake.operators.plays import stage_plays, write_staged_plays
from cognilake.sources.tables import SCHEMAS


def test_staged_plays_split_and_rerun_safely(spark):
    # Made-up plays for the test: ids, names and payloads are invented.
    rows = [(1, 7, "c", 11, "g", "1.0", dt.datetime(2022, 5, 1), 60, '[{"rt": 1}]'),
            (1, 7, "c", 11, "g", "1.0", dt.datetime(2022, 5, 1), 60, '[{"rt": 1}]'),
            (2, 7, "c", 12, "g", "1.0", dt.datetime(2022, 5, 2), 60, None),
            (3, 8, "c", 12, "g", "1.0", dt.datetime(2022, 5, 3), 60, '[{"rt": 1}'),
            (4, 8, "c", 11, "g", "1.0", dt.datetime(2022, 5, 4), 60, "[]")]
    staged = stage_plays(spark.createDataFrame(rows, SCHEMAS["game_sessions"]))
    out = tempfile.mkdtemp(prefix="staged-")
    for _ in range(2):
        write_staged_plays(staged, out)
    plays = spark.read.parquet(f"{out}/plays").toPandas()
    held = spark.read.parquet(f"{out}/quarantine").toPandas()
    assert sorted(plays.session_id) == [1, 4]
    assert sorted(held.session_id) == [2, 3]
    assert sorted(held.parse_status) == ["invalid", "missing"]
