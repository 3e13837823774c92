"""Payload text must be exactly one JSON value; rewritten days hold exactly their rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventlake.contract import CLEAN_SCHEMA
from eventlake.functions.jsontext import canonical_json
from eventlake.operators.ordering import number_within
from eventlake.operators.payload import illegal_feature_actions
from eventlake.operators.schema import infer_json_schema
from eventlake.plans import jobs
from eventlake.sources import clean_table
from eventlake.sources.clean_table import read_clean
from eventlake.sources.jsonl import parse_lines
from eventlake.streaming import metrics

# Deliberately damaged payloads, made up for this test.
DAMAGED = ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1', '{"a":1,}']


def event(event_id, when, user=1):
    at = dt.datetime.strptime(when, "%Y-%m-%dT%H:%M:%SZ")
    values = {"event_id": event_id, "event_name": "login", "event_time": when, "event_ts": at, "event_date": at.date(), "user_id": user, "session_id": "s", "platform": "web", "schema_version": 1, "properties_json": None}
    return tuple(values[f.name] for f in CLEAN_SCHEMA.fields)


def test_text_after_the_value_is_not_json(spark):
    texts = [*DAMAGED, ' {"b":1,"a":{"d":1,"c":[]}} ', "[1]"]
    frame = spark.createDataFrame([(t,) for t in texts], "line string")
    assert [r[0] for r in frame.select(canonical_json("line")).collect()] == [None] * len(DAMAGED) + ['{"a":{"c":[],"d":1},"b":1}', None]
    damaged = frame.limit(len(DAMAGED))
    assert parse_lines(damaged).where(F.col("_corrupt_record") == F.col("line")).count() == len(DAMAGED)
    assert infer_json_schema(damaged).count() == 0


def test_schema_of_deep_objects_repeated_keys_and_large_numbers(spark):
    deep = '{"k":' * 40 + "true" + "}" * 40
    lines = [deep, '{"x":1,"x":2,"y":12345678901234567890123,"z":1.0}']
    found = {r.field: r.type for r in infer_json_schema(spark.createDataFrame([(x,) for x in lines], "line string")).collect()}
    assert found.pop(".".join(["k"] * 40)) == "boolean"
    assert {k: v for k, v in found.items() if v != "struct"} == {"x": "bigint", "y": "double", "z": "double"}


@pytest.mark.parametrize("partitions", [4, 8, 200])
def test_upsert_moves_an_event_out_of_its_only_day(spark, scratch, partitions):
    path, before = os.path.join(scratch, "clean"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        jobs.upsert_clean(spark, path, spark.createDataFrame([event("a", "2026-02-05T00:00:30Z"), event("b", "2026-02-04T10:00:00Z")], CLEAN_SCHEMA))
        jobs.upsert_clean(spark, path, spark.createDataFrame([event("a", "2026-02-04T23:59:30Z")], CLEAN_SCHEMA))
        assert sorted((r.event_id, r.event_date.day) for r in read_clean(spark, path).collect()) == [("a", 4), ("b", 4)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def raw(spark, rows):
    columns = "event_id string, event_name string, event_time string, user_id long, session_id string, platform string, schema_version long, properties string, received_at timestamp"
    return spark.createDataFrame([(i, "login", t, u, "s", "web", 1, "{}", None) for i, t, u in rows], columns)


def test_live_figures_follow_an_event_to_its_new_day_and_user(spark, scratch):
    first, second = raw(spark, [("a", "2026-02-05T00:00:30Z", 1)]), raw(spark, [("a", "2026-02-04T23:59:30Z", 3)])
    for batch in (first, second):
        metrics.daily_active_users_batch(spark, batch, f"{scratch}/a/clean", f"{scratch}/a/dau")
        metrics.session_windows_batch(spark, batch, f"{scratch}/b/clean", f"{scratch}/b/sessions")
    assert [tuple(r) for r in metrics.read_daily_active_users(spark, f"{scratch}/a").collect()] == [(dt.date(2026, 2, 4), 1, 1)]
    assert [r.user_id for r in metrics.read_session_windows(spark, f"{scratch}/b").collect()] == [3]


def test_rows_without_a_receipt_time_are_cleaned_last(spark, scratch):
    done = jobs.incremental_clean(spark, raw(spark, [("a", "2026-02-05T00:00:30Z", 1)]), f"{scratch}/clean", f"{scratch}/log")
    assert done == [{"batch": "unknown", "inserted": 1, "replaced": 0}]


def test_positions_within_a_null_group(spark):
    frame = spark.createDataFrame([(None, 2), (None, 1), ("x", 5)], "g string, v int")
    assert sorted((str(r.g), r.v, r.seq) for r in number_within(frame, "g", ["v"]).collect()) == [("None", 1, 1), ("None", 2, 2), ("x", 5, 1)]


def test_feature_actions_outside_the_legal_pairs(spark):
    pairs = spark.createDataFrame([("search", "view"), ("notes", "create")], "feature_name string, action string")
    payloads = ['{"action":"view","feature_name":"search"}', '{"action":"create","feature_name":"search"}', '{"feature_name":"notes"}', None]
    base = spark.createDataFrame([event(str(i), "2026-02-05T00:00:30Z") for i in range(5)], CLEAN_SCHEMA)
    texts = F.create_map(*[F.lit(x) for i, p in enumerate(payloads) for x in (str(i), p)])
    rows = base.withColumn("event_name", F.when(F.col("event_id") == "4", "login").otherwise("feature_use")).withColumn("properties_json", texts[F.col("event_id")])
    found = {r.event_id: (r.feature_name, r.action) for r in illegal_feature_actions(rows, pairs).collect()}
    assert found == {"1": ("search", "create"), "2": ("notes", None), "3": (None, None)}


def test_readers_never_see_half_a_change(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "clean")
    first = [event("a", "2026-02-05T00:00:30Z"), event("b", "2026-02-05T10:00:00Z"), event("c", "2026-02-06T10:00:00Z")]
    jobs.upsert_clean(spark, path, spark.createDataFrame(first, CLEAN_SCHEMA))
    before = read_clean(spark, path)

    def stop(*args):
        raise RuntimeError("stopped")

    batch = spark.createDataFrame([event("d", "2026-02-05T12:00:00Z"), event("c", "2026-02-04T10:00:00Z")], CLEAN_SCHEMA)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(clean_table, "_written", stop)  # all files are written, the log is not
        jobs.upsert_clean(spark, path, batch)
    assert sorted((r.event_id, r.event_date.day) for r in read_clean(spark, path).collect()) == [("a", 5), ("b", 5), ("c", 6)]
    assert jobs.upsert_clean(spark, path, batch)["inserted"] == 1
    assert sorted((r.event_id, r.event_date.day) for r in read_clean(spark, path).collect()) == [("a", 5), ("b", 5), ("c", 4), ("d", 5)]
    assert sorted(r.event_id for r in before.collect()) == ["a", "b", "c"]  # a reader keeps the version it started with

    jobs.upsert_clean(spark, path, spark.createDataFrame([event("e", "2026-02-06T12:00:00Z")], CLEAN_SCHEMA))
    clean_table.write_clean(read_clean(spark, path).where("event_id <> 'c'"), path)
    assert sorted((r.event_id, r.event_date.day) for r in read_clean(spark, path).collect()) == [("a", 5), ("b", 5), ("d", 5), ("e", 6)]
    clean_table.write_clean(read_clean(spark, path).where("false"), path)
    assert read_clean(spark, path).count() == 0 and clean_table.clean_table_exists(spark, path)


def test_plain_files_are_read_but_not_changed(spark, scratch):
    rows = spark.createDataFrame([event("a", "2026-02-05T00:00:30Z")], CLEAN_SCHEMA)
    rows.write.partitionBy("event_date").parquet(f"{scratch}/plain")
    assert [r.event_id for r in read_clean(spark, f"{scratch}/plain").collect()] == ["a"]
    with pytest.raises(ValueError, match="plain Parquet"):
        jobs.upsert_clean(spark, f"{scratch}/plain", spark.createDataFrame([event("b", "2026-02-05T00:00:30Z")], CLEAN_SCHEMA))


def test_live_hours_are_refreshed_when_an_event_moves(spark, scratch):
    for number, when in enumerate(["2026-02-05T00:30:00Z", "2026-02-04T23:30:00Z"]):
        batch = raw(spark, [("a", when, 1)]).withColumn("received_at", F.timestamp_seconds(F.lit(1770300000 + number)))
        metrics.hourly_counts_batch(spark, batch, number, scratch)
    hours = metrics.read_hourly_counts(spark, scratch).select(F.unix_seconds("window_start"), "events").collect()
    assert [tuple(r) for r in hours] == [(1770246000, 1)]
