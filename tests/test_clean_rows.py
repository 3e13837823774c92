"""Cleaning rules on hand-made rows, including the odd cases the contract names."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from eventlake.contract import ENVELOPE_SCHEMA
from eventlake.functions.jsontext import canonical_json
from eventlake.functions.timefmt import parse_event_time
from eventlake.operators.clean import clean
from eventlake.operators.quality import quarantine_rejects, rule_violation_counts, stage_counts

BASE = dict(
    event_name="login", event_time="2026-03-04T10:00:00Z", user_id=7, session_id="s1", platform="ios",
    schema_version=1, properties='{"success":true}',
)


def _row(event_id, **change):
    r = dict(BASE, event_id=event_id)
    r.update(change)
    return tuple(r[f.name] for f in ENVELOPE_SCHEMA.fields)


EDGE_ROWS = [
    _row("e01"),
    _row("e01"),
    _row("e02", event_name=" LOGIN ", platform=" WEB "),
    _row("e03", user_id=None),
    _row("e04", event_time="2026-13-99T99:99:99Z"),
    _row(""),
    _row("  "),
    _row("e05", session_id="  "),
    _row("e06", schema_version=2),
    _row("e07", schema_version=None),
    _row("e08", event_name="page_view"),
    _row("e09", platform="\tweb"),
    _row("e10", properties=None),
    _row("e11", properties="{}"),
    _row("e12", event_time="2026-03-05T00:10:00Z"),
    _row("e13", event_time="2026-03-04T10:00:00+00:00"),
    _row("e14", event_time="2026-03-04T10:00:00.250Z"),
    _row(" e01"),
    _row("e03"),
    _row("e02", event_time="2026-03-04T11:00:00Z"),
    _row("e15", properties='{"z":1,"a":{"b":"é"}}'),
    _row(None),
]


def test_edge_rows(spark):
    raw = spark.createDataFrame(EDGE_ROWS, ENVELOPE_SCHEMA)
    out = {r["event_id"]: r for r in clean(raw).collect()}
    assert sorted(out) == sorted([" e01", "e01", "e02", "e03", "e10", "e11", "e12", "e15"])
    assert out["e02"]["event_name"] == "login" and out["e02"]["platform"] == "web"
    assert out["e02"]["event_time"] == "2026-03-04T10:00:00Z"
    assert out["e10"]["properties_json"] is None
    assert out["e11"]["properties_json"] == "{}"
    assert out["e12"]["event_date"] == datetime.date(2026, 3, 5)
    assert out["e15"]["properties_json"] == '{"a":{"b":"é"},"z":1}'
    counts = stage_counts(raw).first().asDict()
    assert counts == {"raw_rows": 22, "valid_rows": 10, "rejected_rows": 12, "output_rows": 8}


def test_quarantine_and_rule_counts(spark):
    raw = spark.createDataFrame(EDGE_ROWS, ENVELOPE_SCHEMA)
    q = {(r["event_id"], r["event_time"]): r["reasons"] for r in quarantine_rejects(raw).collect()}
    assert q[("e03", "2026-03-04T10:00:00Z")] == ["user_id"]
    assert q[("e07", "2026-03-04T10:00:00Z")] == ["schema_version"]
    assert q[("e09", "2026-03-04T10:00:00Z")] == ["platform"]
    assert q[(None, "2026-03-04T10:00:00Z")] == ["event_id"]
    assert len(q) == 12
    counts = dict(rule_violation_counts(raw).collect())
    assert counts["event_time"] == 3 and counts["event_id"] == 3 and counts["session_id"] == 1
    assert set(counts) == {"event_id", "event_time", "user_id", "session_id", "schema_version", "event_name", "platform"}


def test_parse_event_time_forms(spark):
    cases = {
        "2026-02-01T00:17:12Z": datetime.datetime(2026, 2, 1, 0, 17, 12),
        "2026-02-01T00:17:12+02": datetime.datetime(2026, 1, 31, 22, 17, 12),
        "2026-02-01T00:17:12-0530": datetime.datetime(2026, 2, 1, 5, 47, 12),
        "2026-02-01T00:17:12z": None,
        "2026-02-01t00:17:12Z": None,
        "2026-02-01T00:17:12+00:00": None,
        "2026-02-01T00:17:12.250Z": None,
        "2026-02-30T00:00:00Z": None,
        "2026-13-99T99:99:99Z": None,
        " 2026-02-01T00:17:12Z": None,
        "2026-02-01T00:17:12": None,
        "2026-2-01T00:17:12Z": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_event_time("t").alias("ts")).collect()}
    assert got == cases


def test_canonical_json(spark):
    cases = {
        '{"b":1,"a":{"d":[3,{"z":1,"y":2}],"c":null}}': '{"a":{"c":null,"d":[3,{"y":2,"z":1}]},"b":1}',
        '{"a":1,"a":2}': None,
        '{"a":{"b":1,"b":2}}': None,
        "[1,2]": None,
        '"text"': None,
        "not json": None,
        "{}": "{}",
        ' {"s":"éé 数 \\u00e9"} ': '{"s":"éé 数 é"}',
        '{"x":9.99,"n":-5}': '{"n":-5,"x":9.99}',
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r["p"]: r["j"] for r in df.select("p", canonical_json("p").alias("j")).collect()}
    assert got == cases
    again = df.select(canonical_json("p").alias("j")).where(F.col("j").isNotNull())
    assert again.where(canonical_json("j") != F.col("j")).count() == 0
