"""Replaying repaired rejects and erasing users, on small rows made up for the tests."""

from __future__ import annotations

import os
from datetime import date

import pytest

from eventlake.contract import CLEAN_COLUMNS
from eventlake.operators.repair import repair_rejects
from eventlake.operators.users import weekly_growth_accounting
from eventlake.plans import jobs, reports
from eventlake.plans.inputs import history, landed
from eventlake.sources.clean_table import read_clean
from eventlake.sources.tables import read_table

RAW = "event_id string, event_name string, event_time string, user_id long, session_id string, platform string, schema_version long, properties string"


def _raw(spark, *rows):
    full = [(i, "login", t, u, s, "web", 1, "{}") for i, t, u, s in rows]
    return spark.createDataFrame(full, RAW)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-02-03T10:00:00.987Z", "2026-02-03T10:00:00Z"),
        ("2026-02-03T10:00:00+05:30", "2026-02-03T04:30:00Z"),
        ("2026-02-03T00:10:00.5+0100", "2026-02-02T23:10:00Z"),
        ("2026-02-03T10:00:00+01", "2026-02-03T10:00:00+01"),  # already readable: kept
        ("2026-02-30T10:00:00.1Z", "2026-02-30T10:00:00.1Z"),
        ("2026-02-03 10:00:00Z", "2026-02-03 10:00:00Z"),
        ("2026-02-03T10:00:00Z:30", "2026-02-03T10:00:00Z:30"),
        ("2026-02-03T10:00:00.Z", "2026-02-03T10:00:00.Z"),
        (None, None),
    ],
)
def test_time_repair(spark, text, expected):
    assert repair_rejects(_raw(spark, ("a", text, 1, "s"))).first()["event_time"] == expected


def test_user_repair(spark):
    t = "2026-02-03T10:00:00Z"
    keys = ["sess-12-2026-02-03-1", "sess-x-1", "sess-99999999999999999999-1", " sess-5-1", None, "sess-007-1"]
    rows = repair_rejects(_raw(spark, *[(str(i), t, None, k) for i, k in enumerate(keys)], ("6", t, 3, "sess-4-1"))).collect()
    assert {r["event_id"]: r["user_id"] for r in rows} == {"0": 12, "1": None, "2": None, "3": None, "4": None, "5": 7, "6": 3}


def test_replay_job_adds_only_recovered_rows(spark, tiny_dir, scratch):
    table, quarantine, left = (os.path.join(scratch, n) for n in ("clean", "quarantine", "left"))
    jobs.upsert_clean(spark, table, reports.merge_into_history(spark, tiny_dir))
    before = {tuple(r) for r in read_clean(spark, table).collect()}
    reports.quarantine_rejects(spark, tiny_dir).write.parquet(quarantine)
    expected = {tuple(r) for r in reports.replay_quarantine(spark, tiny_dir).select(*CLEAN_COLUMNS).collect()}
    counts = jobs.replay_quarantine(spark, spark.read.parquet(quarantine), table, left)
    assert expected and counts["recovered"] == len(expected)
    assert {tuple(r) for r in read_clean(spark, table).collect()} == before | expected
    remaining = spark.read.parquet(left)
    assert 0 < remaining.count() == counts["remaining"] < spark.read.parquet(quarantine).count()
    assert remaining.exceptAll(spark.read.parquet(quarantine).select(remaining.columns)).drop("reasons").exceptAll(
        spark.read.parquet(quarantine).drop("reasons")
    ).count() == 0
    again = jobs.replay_quarantine(spark, spark.read.parquet(quarantine), table, left)
    assert again == {"recovered": 0, "remaining": counts["remaining"]}


def test_erasure_job_removes_exactly_the_named_rows(spark, tiny_dir, scratch):
    paths = [os.path.join(scratch, n) for n in ("clean", "events", "lines", "receipts")]
    tables = [history(spark, tiny_dir), landed(spark, tiny_dir), read_table(spark, tiny_dir, "event_lines")]
    requests = tables[0].where("user_id % 10 = 7").select("user_id")
    ids = {r[0] for r in requests.distinct().collect()}
    for _ in range(2):  # a rerun ends in the same tables
        jobs.erase_users(requests, *tables, *paths)
        for source, path in zip(tables, paths, strict=False):
            stored = (read_clean(spark, path) if path == paths[0] else spark.read.parquet(path)).select(source.columns)

            def named(row):
                if "line" in row:
                    return any(f"sess-{u}-" in row["line"] or f'"user_id":{u},' in row["line"].replace(" ", "") for u in ids)
                return row["user_id"] in ids or any((row["session_id"] or "").startswith(f"sess-{u}-") for u in ids)

            kept = sorted((repr(r) for r in source.collect() if not named(r.asDict())))
            assert sorted(repr(r) for r in stored.collect()) == kept
    assert {r["user_id"] for r in spark.read.parquet(paths[3]).collect()} == ids


def test_weekly_growth_fills_empty_weeks(spark):
    days = [(1, date(2026, 1, 5)), (2, date(2026, 1, 11)), (1, date(2026, 1, 12)), (1, date(2026, 2, 2)), (3, date(2026, 2, 8))]
    rows = weekly_growth_accounting(spark.createDataFrame(days, "user_id long, event_date date")).orderBy("week_start").collect()
    assert [tuple(r) for r in rows] == [
        (date(2026, 1, 5), 2, 2, 0, 0, 0),
        (date(2026, 1, 12), 1, 0, 1, 0, 1),
        (date(2026, 1, 19), 0, 0, 0, 0, 1),
        (date(2026, 1, 26), 0, 0, 0, 0, 0),
        (date(2026, 2, 2), 2, 1, 0, 1, 0),
    ]
