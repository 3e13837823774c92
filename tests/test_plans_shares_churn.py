"""Plan history, pseudonymised events and churn scores."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import zlib

import pytest
from pyspark.sql import functions as F

from eventlake.operators.churn import churn_scores
from eventlake.operators.pseudonyms import pseudonymise_events
from eventlake.operators.subscriptions import plan_history
from eventlake.plans import jobs

AT = dt.datetime(2026, 2, 23, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    """Clean events from (event_id, name, ISO time, user, session, payload)."""
    df = spark.createDataFrame(rows, "event_id string, event_name string, event_ts string, user_id long, session_id string, properties_json string")
    ts = F.to_timestamp("event_ts")
    return df.withColumns({"event_ts": ts, "event_date": F.to_date(ts), "platform": F.lit("web")})


def test_plan_history_keeps_changes_only(spark, scratch):
    rows = [
        ("a", "purchase", "2026-02-01 10:00:00", 1, "s", '{"plan":"basic"}'),
        ("b", "purchase", "2026-02-03 10:00:00", 1, "s", '{"plan":"basic"}'),
        ("c", "purchase", "2026-02-05 10:00:00", 1, "s", '{"plan":"pro"}'),
        ("d", "purchase", "2026-02-05 10:00:00", 1, "s", '{"plan":"team"}'),
        ("e", "purchase", "2026-02-06 10:00:00", 1, "s", '{"amount":1}'),
        ("f", "login", "2026-02-06 10:00:00", 2, "s", '{"plan":"pro"}'),
    ]
    jobs.write_plan_history(_events(spark, rows), scratch + "/plans")
    got = [(r.plan, r.valid_from.day, r.valid_to and r.valid_to.day) for r in spark.read.parquet(scratch + "/plans").orderBy("valid_from").collect()]
    assert got == [("basic", 1, 5), ("team", 5, None)]
    assert plan_history(_events(spark, rows).where("false")).count() == 0


@pytest.mark.parametrize("secret", [b"0123456789abcdef", b"\xff\x80" * 32, b"a longer secret " * 9], ids=["short", "block", "long"])
def test_pseudonyms_are_keyed_hashes(spark, secret):
    rows = [
        ("a", "feature_use", "2026-02-01 10:00:00", 1, "1", '{"action":"view","feature_name":"search","query":"my name"}'),
        ("b", "purchase", "2026-02-01 10:00:00", 1, "é", '{"amount":1E400,"currency":null,"plan":{"b":1,"c":[1.5]},"query":"x"}'),
        ("c", "logout", "2026-02-01 10:00:00", 2, None, '{"query":"x"}'),
        ("d", "login", "2026-02-01 10:00:00", None, "1", None),
        ("e", "login", "2026-02-01 10:00:00", 2, "1", "[1]"),
    ]
    shared = pseudonymise_events(_events(spark, rows), secret)
    got = {r["event_id"]: r for r in shared.collect()}

    def key(kind, value):
        return None if value is None else hmac.new(secret, f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()

    for event_id, _, _, user, session, _ in rows:
        assert got[event_id]["user_key"] == key("user", user)
        assert got[event_id]["session_key"] == key("session", session)
    assert [got[e]["properties_json"] for e in "abcde"] == [
        '{"action":"view","feature_name":"search"}', '{"amount":1E400,"currency":null,"plan":{"b":1,"c":[1.5]}}', "{}", None, None,
    ]
    plan = shared._jdf.queryExecution().toString()
    assert secret.decode("latin-1") not in plan and secret.hex() not in plan.lower()


def test_a_short_secret_is_refused(spark):
    with pytest.raises(ValueError):
        pseudonymise_events(_events(spark, [("a", "login", "2026-02-01 10:00:00", 1, "s", "{}")]), b"short")


def test_churn_scores_rank_lost_users_first(spark):
    # Made-up habits: even users come daily, odd ones on one day in twelve.
    rows = [
        (f"{user}-{day}", "login", str(AT.date() - dt.timedelta(days=day)) + " 12:00:00", user, "s", "{}")
        for user in range(200) for day in range(-6, 36) if user % 2 == 0 or zlib.crc32(f"{user} {day}".encode()) % 12 == 0
    ]
    events = _events(spark, rows)
    scores, error = churn_scores(events, AT)
    found = {r["user_id"]: r["churn_probability"] for r in scores.collect()}
    assert len(found) > 150 and all(0 <= p <= 1 for p in found.values())
    assert max(p for u, p in found.items() if u % 2 == 0) < min(p for u, p in found.items() if u % 2)
    assert error.users > 0 and error.ranked_right > 0.8 and error.squared_error < error.constant_error

    past, _ = churn_scores(events.where(F.col("event_ts") < F.lit(AT)), AT)
    again = {r["user_id"]: r["churn_probability"] for r in past.collect()}
    assert again.keys() == found.keys() and all(abs(again[u] - found[u]) < 5e-4 for u in found)


def test_churn_scores_without_a_past(spark):
    events = _events(spark, [("a", "login", "2026-02-20 10:00:00", 1, "s", "{}")])
    assert [tuple(r) for r in churn_scores(events, AT)[0].collect()] == [(1, 0.5)]
    assert churn_scores(events.where("false"), AT)[0].count() == 0
