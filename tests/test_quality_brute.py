"""Quality and audit reports against plain-Python restatements."""

from __future__ import annotations

import collections
import json

import pyarrow.parquet as pq

from eventlake.contract import CLEAN_COLUMNS
from eventlake.plans import reports
from tests.brute import canonical, naive_utc, norm, parse_ts, survivors, valid_rows

LANDED = ("event_id", "event_name", "event_time", "user_id", "session_id", "platform", "schema_version", "properties",
          "event_date", "received_at")


def _landed(d):
    rows = pq.read_table(f"{d}/app_events.parquet").to_pylist()
    for r in rows:
        r["received_at"] = naive_utc(r["received_at"])
    return rows


def _history(d):
    rows = pq.read_table(f"{d}/clean_history.parquet").select(list(CLEAN_COLUMNS)).to_pylist()
    return [tuple(naive_utc(r[c]) for c in CLEAN_COLUMNS) for r in rows]


def _is_valid(r):
    return bool(valid_rows([r]))


def test_daily_quality_report(spark, small_dir):
    per = collections.defaultdict(lambda: {"raw": 0, "valid": 0, "rows": set(), "misfiled": 0})
    for r in _landed(small_dir):
        p = per[r["event_date"]]
        p["raw"] += 1
        p["rows"].add(tuple(r[c] for c in LANDED))
        if _is_valid(r):
            p["valid"] += 1
            if parse_ts(r["event_time"]).date() != r["event_date"]:
                p["misfiled"] += 1
    exp = {d: (p["raw"], p["valid"], p["raw"] - p["valid"], p["raw"] - len(p["rows"]), p["misfiled"])
           for d, p in per.items()}
    got = {r[0]: tuple(r[1:]) for r in reports.daily_quality_report(spark, small_dir).collect()}
    assert got == exp


def test_duplicate_report(spark, small_dir):
    groups = collections.defaultdict(list)
    for r in _landed(small_dir):
        v = valid_rows([r])
        if v:
            groups[r["event_id"]].append((v[0], r["event_date"], r["received_at"]))
    exp = {}
    for eid, copies in groups.items():
        if len(copies) >= 2:
            exp[eid] = (len(copies), len({c[0][1:] for c in copies}), len({c[1] for c in copies}),
                        min(c[2] for c in copies), max(c[2] for c in copies))
    got = {r[0]: tuple(naive_utc(x) for x in r[1:]) for r in reports.duplicate_report(spark, small_dir).collect()}
    assert got == exp


def test_audit_clean_contract(spark, small_dir):
    hist = _history(small_dir)
    ids = collections.Counter(h[0] for h in hist)
    counts = collections.Counter()
    for h in hist:
        eid, name, etime, ts, day, uid, sid, plat, ver, pj = h
        counts["duplicate_event_id"] += ids[eid] > 1
        counts["blank_event_id"] += eid is None or eid.strip(" ") == ""
        counts["blank_session_id"] += sid is None or sid.strip(" ") == ""
        counts["null_user_id"] += uid is None
        counts["bad_event_name"] += name not in ("signup", "login", "feature_use", "purchase", "logout")
        counts["bad_platform"] += plat not in ("web", "ios", "android")
        counts["bad_schema_version"] += ver != 1
        counts["event_ts_mismatch"] += ts is None or parse_ts(etime) != ts
        counts["event_date_mismatch"] += ts is None or day != ts.date()
        counts["properties_not_canonical"] += pj is not None and canonical(pj) != pj
    got = dict(reports.audit_clean_contract(spark, small_dir).collect())
    assert len(got) == 10
    assert got == {k: counts.get(k, 0) for k in got}


def test_history_conflicts(spark, small_dir):
    hist = {h[0]: h for h in _history(small_dir)}
    new = survivors(valid_rows(_landed(small_dir)))
    exp = {}
    for eid, n in new.items():
        if eid not in hist:
            continue
        h = hist[eid]
        differs = [CLEAN_COLUMNS[i] for i in range(1, 10) if h[i] != n[i]]
        if not differs:
            winner = "same"
        else:
            winner = "history" if survivors([h, n])[eid] == h else "new"
        exp[eid] = (h[3], n[3], differs, winner)
    got = {r[0]: (naive_utc(r[1]), naive_utc(r[2]), list(r[3]), r[4]) for r in reports.history_conflicts(spark, small_dir).collect()}
    assert got == exp


def _kind(x):
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "boolean"
    if isinstance(x, (int, float)):
        return "number"
    if isinstance(x, str):
        return "string"
    if isinstance(x, dict):
        return "object"
    return "array"


def test_payload_key_profile(spark, small_dir):
    documented = {"signup": {"method"}, "login": {"success"},
                  "feature_use": {"feature_name", "action", "duration_ms", "object_type", "object_id"},
                  "purchase": {"amount", "currency", "plan"}, "logout": set()}
    prof = collections.defaultdict(lambda: [0, set()])
    for row in survivors(valid_rows(_landed(small_dir))).values():
        if row[9] is None:
            continue
        for k, v in json.loads(row[9]).items():
            p = prof[(row[1], k)]
            p[0] += 1
            p[1].add(_kind(v))
    exp = {key: (p[0], sorted(p[1]), key[1] in documented.get(key[0], set())) for key, p in prof.items()}
    got = {(r[0], r[1]): (r[2], list(r[3]), r[4]) for r in reports.payload_key_profile(spark, small_dir).collect()}
    assert got == exp


def test_late_arrivals_and_parse(spark, small_dir):
    texts = {r["event_time"] for r in _landed(small_dir) if r["event_time"] is not None}
    got = {r[0]: naive_utc(r[1]) for r in reports.parse_event_time(spark, small_dir).collect()}
    assert got == {t: parse_ts(t) for t in texts}
    assert norm("  Web ") == "web"
