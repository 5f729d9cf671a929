import datetime as dt
import os
import tempfile

from cognilake.sources.tables import SCHEMAS
from cognilake.streaming.ingest import read_staged, stage_all, start_stage_stream


def _plays(spark, rows):
    # Made-up plays for the test: ids, names and payloads are invented.
    full = [(sid, 7, "course", 11, "game", "1.0", dt.datetime(2022, 5, day), 60, data) for sid, day, data in rows]
    return spark.createDataFrame(full, SCHEMAS["game_sessions"])


def test_stream_restart_keeps_late_plays_once(spark):
    src = tempfile.mkdtemp(prefix="plays-")
    run = tempfile.mkdtemp(prefix="stage-run-")
    _plays(spark, [(1, 10, '[{"rt": 1}]'), (2, 11, "[]")]).write.mode("append").parquet(src)
    first = stage_all(spark, src, run).toPandas()
    assert sorted(first.session_id) == [1, 2]
    _plays(spark, [(1, 10, '[{"rt": 1}]'), (3, 2, '[{"RT": 5}, {"rt": 6}]'), (4, 12, None), (5, 12, "[{")]) \
        .write.mode("append").parquet(src)
    second = stage_all(spark, src, run).toPandas().set_index("session_id")
    assert sorted(second.index) == [1, 2, 3, 4, 5]
    assert second.loc[3, "n_trials"] == 2 and second.loc[3, "parse_status"] == "ok"
    assert second.loc[2, "parse_status"] == "empty"
    assert second.loc[4, "parse_status"] == "missing"
    assert second.loc[5, "parse_status"] == "invalid"


def test_lost_checkpoint_adds_nothing(spark):
    src, run = tempfile.mkdtemp(prefix="plays-"), tempfile.mkdtemp(prefix="stage-run-")
    for sid in (1, 2, 3):
        _plays(spark, [(sid, 10, "[]"), (sid, 10, "[]")]).coalesce(1).write.mode("append").parquet(src)
    for checkpoint in ("first", "first", "new"):
        start_stage_stream(spark, src, f"{run}/table", f"{run}/{checkpoint}", files_per_trigger=1).awaitTermination()
        assert sorted(r.session_id for r in read_staged(spark, f"{run}/table").collect()) == [1, 2, 3]
