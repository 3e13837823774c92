"""Results do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

import pytest

from eventlake.plans import reports

TIME_SENSITIVE = (
    "clean_events",
    "parse_event_time",
    "hourly_event_counts",
    "to_envelope",
    "renumber_sessions",
    "signup_methods_daily",
    "session_funnel",
    "late_arrivals",
    "export_raw_jsonl",
    "retention_by_cohort",
)


def _rows(spark, name, folder):
    return sorted(map(repr, getattr(reports, name)(spark, folder).collect()))


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_time_zone_and_ansi_independent(spark, tiny_dir, name):
    base = _rows(spark, name, tiny_dir)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert _rows(spark, name, tiny_dir) == base
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert _rows(spark, name, tiny_dir) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.ansi.enabled", "true")
