"""Changes of a clean table that add rows to stored days instead of rewriting them. All events are made up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from eventlake.contract import CLEAN_SCHEMA
from eventlake.plans import jobs
from eventlake.sources import clean_table
from eventlake.sources.clean_table import read_clean, write_clean, write_clean_days
from eventlake.sources.jsonl import number_lines
from eventlake.streaming import metrics


def _events(spark, *rows):
    made = []
    for event_id, day, hour in rows:
        at = dt.datetime(2026, 2, day, hour, tzinfo=dt.timezone.utc)
        made.append((event_id, "login", f"{at:%Y-%m-%dT%H:%M:%SZ}", at, at.date(), 1, "s", "web", 1, "{}"))
    return spark.createDataFrame(made, CLEAN_SCHEMA)


def _stored(spark, path):
    return sorted((r.event_id, r.event_date.day, int(r.event_time[11:13])) for r in read_clean(spark, path).collect())


def test_a_late_row_does_not_rewrite_its_day(spark, scratch):
    path = os.path.join(scratch, "clean")
    jobs.upsert_clean(spark, path, _events(spark, *[(f"e{i}", 5, 10) for i in range(50)]))
    assert jobs.upsert_clean(spark, path, _events(spark, ("late", 5, 9)))["inserted"] == 1
    assert spark.read.parquet(path).count() == 51  # no second copy of the stored rows
    result = jobs.upsert_clean(spark, path, _events(spark, ("e1", 4, 8), ("e2", 6, 8), ("late", 5, 9)))
    assert result == {"inserted": 0, "replaced": 1, "days": [dt.date(2026, 2, 4), dt.date(2026, 2, 5)]}
    expected = {(f"e{i}", 5, 10) for i in range(50) if i != 1} | {("late", 5, 9), ("e1", 4, 8)}
    assert _stored(spark, path) == sorted(expected)


def test_an_id_stored_twice_is_repaired(spark, scratch):
    path = os.path.join(scratch, "clean")
    write_clean(_events(spark, ("a", 5, 10), ("a", 5, 10), ("a", 6, 1), ("b", 5, 10)), path)
    assert jobs.upsert_clean(spark, path, _events(spark, ("a", 5, 11)))["replaced"] == 1
    assert _stored(spark, path) == [("a", 5, 10), ("b", 5, 10)]


def test_ids_that_share_a_short_hash_are_no_copies(spark, scratch):
    path, old, new = os.path.join(scratch, "clean"), "e43243", "e109599"
    assert spark.range(1).select(F.hash(F.lit(old)) == F.hash(F.lit(new))).first()[0]
    jobs.upsert_clean(spark, path, _events(spark, (old, 5, 10)))
    batch = _events(spark, (new, 6, 10)).withColumn(clean_table.CHANGE, F.lit(0).cast("long"))
    assert jobs._repeated_versions(clean_table.read_versions(spark, path), batch) is None  # no stored day is read
    assert jobs.upsert_clean(spark, path, batch)["inserted"] == 1
    assert _stored(spark, path) == [(new, 6, 10), (old, 5, 10)]


def test_a_read_looks_at_the_log_once(spark, scratch, monkeypatch):
    path, looks, read_log = os.path.join(scratch, "clean"), [], clean_table._read_log
    jobs.upsert_clean(spark, path, _events(spark, ("a", 5, 10)))
    monkeypatch.setattr(clean_table, "_read_log", lambda *args: looks.append(args) or read_log(*args))
    assert _stored(spark, path) == [("a", 5, 10)]
    assert len(looks) == 1


def test_crowded_and_emptied_days(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "clean")
    monkeypatch.setattr(clean_table, "_MAX_ADDED", 2)
    for hour in (9, 8, 7, 6, 5):
        jobs.upsert_clean(spark, path, _events(spark, ("a", 5, hour), (f"b{hour}", 5, hour)))
    kept = [("a", 5, 5)] + [(f"b{hour}", 5, hour) for hour in (5, 6, 7, 8, 9)]
    assert _stored(spark, path) == kept
    write_clean_days(read_clean(spark, path).where("false"), path, [dt.date(2026, 2, 5)])
    assert _stored(spark, path) == []
    jobs.upsert_clean(spark, path, _events(spark, ("c", 5, 1)))
    assert _stored(spark, path) == [("c", 5, 1)]


def test_numbering_sends_offsets_not_lines(spark, capsys):
    lines = spark.createDataFrame([("event_date=2026-02-05/a", 0, 7, "x")], "source_file string, _block long, _pos long, line string")
    number_lines(lines).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan


def test_sessions_follow_an_event_to_another_user(spark, scratch, monkeypatch):
    state, out = os.path.join(scratch, "clean"), os.path.join(scratch, "sessions")
    looked_up = []
    monkeypatch.setattr(metrics, "clean_table_exists", lambda *args: looked_up.append(args) or len(looked_up) > 1)

    def batch(user, hour):
        return _events(spark, ("a", 5, hour)).withColumns({"user_id": F.lit(user).cast("long"), "properties": F.lit("{}")})

    metrics.session_windows_batch(spark, batch(1, 9), state, out)
    metrics.session_windows_batch(spark, batch(2, 8), state, out)
    assert [(r.user_id, r.events) for r in metrics.read_session_windows(spark, scratch).collect()] == [(2, 1)]
    monkeypatch.setattr(metrics, "USER_BUCKETS", 1)  # every bucket is touched, so no stored id needs a look
    metrics.session_windows_batch(spark, batch(3, 7), os.path.join(scratch, "c2"), os.path.join(scratch, "s2"))
    assert len(looked_up) == 2
