"""JSON Lines reading and schema inference against a plain-Python restatement."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

from eventlake.plans import reports

STRINGS = ("event_id", "event_name", "event_time", "session_id", "platform")
INTEGERS = ("user_id", "schema_version")


class _Obj(list):
    pass


def _dump(o):
    if isinstance(o, _Obj):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(x) for k, x in o) + "}"
    if isinstance(o, list):
        return "[" + ",".join(_dump(x) for x in o) + "]"
    return json.dumps(o, ensure_ascii=False)


def _reject(name):
    raise ValueError(name)


def _expected_scan(folder):
    out = {}
    for r in pq.read_table(f"{folder}/event_lines.parquet").to_pylist():
        line = r["line"]
        try:
            o = json.loads(line, object_pairs_hook=_Obj, parse_constant=_reject)
        except ValueError:
            o = None
        vals = dict.fromkeys(STRINGS + INTEGERS + ("properties",))
        corrupt = None
        if not isinstance(o, _Obj):
            corrupt = line
        else:
            fields = dict(o)
            for k in vals:
                x = fields.get(k)
                if x is None:
                    continue
                if k in STRINGS and isinstance(x, str):
                    vals[k] = x
                elif k in INTEGERS and isinstance(x, int) and not isinstance(x, bool) and -(2**63) <= x < 2**63:
                    vals[k] = x
                elif k == "properties" and isinstance(x, _Obj):
                    vals[k] = _dump(x)
                else:
                    corrupt = line
        out[r["line_id"]] = (
            r["event_date"], vals["event_id"], vals["event_name"], vals["event_time"], vals["user_id"],
            vals["session_id"], vals["platform"], vals["schema_version"], vals["properties"], corrupt,
        )
    return out


def _kind(x):
    if isinstance(x, bool):
        return "boolean"
    if isinstance(x, int):
        return "bigint"
    if isinstance(x, float):
        return "double"
    if isinstance(x, str):
        return "string"
    if isinstance(x, dict):
        return "struct"
    return "array"


def _expected_schema(folder):
    kinds = {}

    def walk(o, prefix, ancestors):
        for k, x in o.items():
            path = k if prefix is None else f"{prefix}.{k}"
            if x is not None:
                kinds.setdefault(path, [set(), ancestors])[0].add(_kind(x))
            if isinstance(x, dict):
                walk(x, path, ancestors + [path])

    for r in pq.read_table(f"{folder}/event_lines.parquet").to_pylist():
        try:
            o = json.loads(r["line"], parse_constant=_reject)
        except ValueError:
            continue
        if isinstance(o, dict):
            walk(o, None, [])

    def merge(s):
        if len(s) == 1:
            return next(iter(s))
        return "double" if s == {"bigint", "double"} else "string"

    types = {p: merge(v[0]) for p, v in kinds.items()}
    return sorted(
        (p, t) for p, t in types.items() if not any(types.get(a) in ("string", "array") for a in kinds[p][1])
    )


def test_scan_jsonl_matches_python(spark, small_dir):
    got = {r[0]: tuple(r[1:]) for r in reports.scan_jsonl(spark, small_dir).collect()}
    assert got == _expected_scan(small_dir)


def test_scan_jsonl_on_odd_rows(spark, odd_dir):
    got = {r[0]: tuple(r[1:]) for r in reports.scan_jsonl(spark, odd_dir).collect()}
    assert got == _expected_scan(odd_dir)


def test_infer_schema_matches_python(spark, small_dir):
    assert sorted(tuple(r) for r in reports.infer_schema(spark, small_dir).collect()) == _expected_schema(small_dir)


def test_clean_all_sources_laws(spark, small_dir):
    both = reports.clean_all_sources(spark, small_dir)
    ids = both.select("event_id")
    assert ids.count() == ids.distinct().count()
    landed_ids = reports.clean_events(spark, small_dir).select("event_id")
    lines_ids = reports.clean_events_jsonl(spark, small_dir).select("event_id")
    assert ids.exceptAll(landed_ids.union(lines_ids).distinct()).count() == 0


def test_read_jsonl_numbers_lines_across_blocks(spark, scratch):
    import os

    from eventlake.sources.jsonl import read_jsonl

    day = os.path.join(scratch, "event_date=2026-02-01")
    os.makedirs(day)
    lines = [f'{{"n":{i},"pad":"{"x" * (i % 50)}"}}' for i in range(2000)]
    with open(os.path.join(day, "events.jsonl"), "w") as f:
        f.write("\n".join(lines) + "\n")
    with open(os.path.join(day, "retry-001.jsonl"), "w") as f:
        f.write("\n".join(lines[:7]) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_jsonl(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 2007
    assert all(r["line"] == lines[r["line_no"] - 1] for r in rows)
    assert {r["file_name"] for r in rows} == {"events.jsonl", "retry-001.jsonl"}
    assert {r["event_date"].isoformat() for r in rows} == {"2026-02-01"}
