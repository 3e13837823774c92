"""Reports without reference SQL: laws, brute-force restatements and bounds."""

from __future__ import annotations

import collections
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventlake.operators import sessions, users
from eventlake.plans import reports
from tests.brute import naive_utc


def _collect(df):
    return [tuple(naive_utc(x) for x in r) for r in df.collect()]


def test_rolling_active_law(spark, small_dir):
    for r in reports.rolling_active_users(spark, small_dir).collect():
        assert r["dau"] <= r["wau"] <= r["mau"]


def test_approx_daily_active_users_within_five_percent(spark, small_dir):
    exact = {r["event_date"]: r["dau"] for r in reports.daily_active_users(spark, small_dir).collect()}
    for r in reports.approx_daily_active_users(spark, small_dir).collect():
        assert abs(r["dau_estimate"] - exact[r["event_date"]]) <= 0.05 * exact[r["event_date"]]


def test_heavy_users_bounds(spark, small_dir):
    c = reports.merge_into_history(spark, small_dir)
    n = c.count()
    exact = dict(c.groupBy("user_id").count().collect())
    got = dict(reports.approx_heavy_users(spark, small_dir).collect())
    for u, cnt in exact.items():
        if cnt > 0.01 * n:
            assert u in got
        if cnt < 0.005 * n:
            assert u not in got
    for u, est in got.items():
        assert abs(est - exact[u]) <= 0.001 * n


def test_payload_fields_brute_force(spark, small_dir):
    got = {r[0]: r for r in reports.extract_payload_fields(spark, small_dir).collect()}
    documented = {"method", "success", "feature_name", "action", "duration_ms", "object_type", "object_id", "amount", "currency", "plan"}
    for r in reports.clean_events(spark, small_dir).select("event_id", "properties_json").collect():
        row = got[r[0]]
        if r[1] is None:
            assert row["extra_keys"] is None
            continue
        obj = json.loads(r[1])
        assert row["extra_keys"] == sorted(k for k in obj if k not in documented)
        for k in ("method", "feature_name", "action", "object_type", "object_id", "currency", "plan"):
            assert row[k] == (obj[k] if isinstance(obj.get(k), str) else None)
        assert row["success"] == (obj["success"] if isinstance(obj.get("success"), bool) else None)
        d = obj.get("duration_ms")
        assert row["duration_ms"] == (d if isinstance(d, int) and not isinstance(d, bool) else None)


def test_pack_properties_brute_force(spark, small_dir):
    methods, feats = ["email", "google", "apple"], ["search", "profile", "settings", "checkout", "notifications", "recommendations", "notes"]
    actions, amounts, plans = ["view", "click", "create", "update", "delete", "refresh"], [9.99, 19.99, 29.99, 49.99], ["basic", "pro", "team"]
    names = {"view": "login", "click": "feature_use", "error": "logout"}
    got = dict(reports.pack_properties(spark, small_dir).collect())
    for r in pq.read_table(f"{small_dir}/events.parquet").to_pylist():
        k = json.loads(r["props"]).get("k")
        name = names.get(r["event_type"], r["event_type"])
        if name == "signup":
            obj = {"method": methods[k % 3]}
        elif name == "login":
            obj = {"success": True}
        elif name == "feature_use":
            f = feats[k % 7]
            obj = {"feature_name": f, "action": actions[(k // 7) % 6], "duration_ms": 200 + 119 * k}
            if f in ("notes", "profile"):
                t = "note" if f == "notes" else "profile_item"
                obj.update(object_type=t, object_id=f"{t}_{1000 + r['event_id'] % 9000}")
        elif name == "purchase":
            obj = {"amount": amounts[k % 4], "currency": "USD", "plan": plans[k % 3]}
        else:
            obj = {}
        assert got[f"evt-{r['event_id']}"] == json.dumps(obj, sort_keys=True, separators=(",", ":"))


def test_session_reports_agree(spark, small_dir):
    c = reports.merge_into_history(spark, small_dir)
    summary = sessions.session_summary(c)
    hist = dict(((r[0], r[1]), r[2]) for r in sessions.events_per_session_histogram(summary).collect())
    assert sum(hist.values()) == summary.count()
    funnel = sessions.session_funnel(c).agg(F.sum("sessions")).first()[0]
    assert funnel == summary.count()
    shapes = sessions.session_shapes(c)
    bad = shapes.where(F.col("conforms") & ~F.col("shape").rlike("^LF{1,8}P?O$")).count()
    assert bad == 0


def test_first_purchase_and_conversion(spark, small_dir):
    c = reports.merge_into_history(spark, small_dir)
    fs = users.first_signup(c)
    conv = users.signup_to_purchase_conversion(c, fs).collect()
    assert all(0 <= r["purchasers_7d"] <= r["signups"] for r in conv)
    assert sum(r["signups"] for r in conv) == fs.count()
    fp = users.user_first_purchase(c, fs)
    buyers = c.where(F.col("event_name") == "purchase").select("user_id").distinct().count()
    assert fp.count() == buyers
