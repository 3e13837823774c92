"""Named queries over a folder of tables: each takes ``(spark, data_dir)``.

Every function reads the tables it needs from ``data_dir`` and returns a
lazy DataFrame; nothing is collected. Queries over "the clean table" use the
snapshot merged with the landed batch (:func:`eventlake.plans.inputs.merged`).
"""

from __future__ import annotations

import datetime
import functools
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.jsontext import with_canonical_json
from eventlake.functions.timefmt import parse_event_time as parse_time_text
from eventlake.functions.timefmt import utc_hour_start
from eventlake.operators import (
    approx,
    churn,
    completeness,
    envelope,
    erasure,
    experiments,
    faults,
    payload,
    pseudonyms,
    quality,
    sessions,
    subscriptions,
    users,
)
from eventlake.operators.clean import clean, keep_survivor, valid_clean_rows
from eventlake.operators.merge import history_conflicts as _history_conflicts
from eventlake.operators.repair import repair_rejects
from eventlake.operators.schema import infer_json_schema
from eventlake.plans import jobs
from eventlake.plans.inputs import cleaned_landed, history, landed, merged, parsed_lines
from eventlake.plans.workspace import work_folder
from eventlake.sources.clean_table import read_clean
from eventlake.sources.jsonl import lines_by_day
from eventlake.sources.tables import read_table

# The day range rebuilt by :func:`reclean_day_range`.
RECLEAN_FIRST_DAY = datetime.date(2026, 2, 10)
RECLEAN_LAST_DAY = datetime.date(2026, 2, 12)

# The instant from which :func:`churn_scores` looks ahead.
CHURN_FROM = datetime.datetime(2026, 2, 23, tzinfo=datetime.timezone.utc)


# --- cleaning and raw-zone quality -------------------------------------------------


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed envelopes -> clean table: normalised, validated, one row per event id."""
    return cleaned_landed(spark, data_dir)


def clean_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, valid, rejected and output row counts of the cleaning job."""
    return quality.stage_counts(landed(spark, data_dir))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows with the rules they broke."""
    return quality.quarantine_rejects(landed(spark, data_dir))


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events recovered from repaired rejects whose id the merged clean table lacks."""
    raw = landed(spark, data_dir)
    recovered = clean(repair_rejects(quality.quarantine_rejects(raw)))
    # Every id of the merged table is in the snapshot or among the valid rows.
    stored = history(spark, data_dir).select("event_id").unionByName(valid_clean_rows(raw).select("event_id"))
    return recovered.join(stored, "event_id", "left_anti")


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing each contract rule."""
    return quality.rule_violation_counts(landed(spark, data_dir))


def rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per landing folder."""
    return quality.rows_per_day(landed(spark, data_dir))


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing folder: raw, valid, rejected, repeated and misfiled rows."""
    return quality.daily_quality_report(landed(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late valid events land, per UTC event day."""
    return quality.late_arrivals(landed(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids with several valid copies and whether the copies disagree."""
    return quality.duplicate_report(landed(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event-time text and the instant it parses to (or NULL)."""
    texts = landed(spark, data_dir).select("event_time").where(F.col("event_time").isNotNull()).distinct()
    return texts.select("event_time", parse_time_text("event_time").alias("event_ts"))


def properties_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct payload text and its canonical JSON form (or NULL)."""
    texts = landed(spark, data_dir).select("properties").where(F.col("properties").isNotNull()).distinct()
    return with_canonical_json(texts, "properties", "properties_json")


def audit_clean_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each clean-zone promise in the earlier clean snapshot."""
    return quality.audit_clean_contract(history(spark, data_dir))


def missing_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an event type falls short of its usual volume on a platform."""
    return completeness.missing_data_report(merged(spark, data_dir))


def daily_figures_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of each day's active users and events after they were first reported."""
    return completeness.daily_figures_restated(landed(spark, data_dir))


def history_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events already present in the earlier snapshot: differences and winner."""
    return _history_conflicts(history(spark, data_dir), cleaned_landed(spark, data_dir))


def merge_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean snapshot after upserting the landed batch by event id."""
    return merged(spark, data_dir)


# --- JSON Lines channel -----------------------------------------------------------


def scan_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded JSON Lines parsed into the envelope, malformed lines kept as corrupt records."""
    return parsed_lines(spark, data_dir).select(
        "line_id", "event_date", "event_id", "event_name", "event_time", "user_id", "session_id", "platform",
        "schema_version", "properties", "_corrupt_record",
    )


def clean_events_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job fed by the uploaded JSON Lines."""
    return clean(parsed_lines(spark, data_dir))


def clean_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both producer channels cleaned into one table, survivors chosen across both."""
    a = valid_clean_rows(landed(spark, data_dir))
    b = valid_clean_rows(parsed_lines(spark, data_dir))
    return keep_survivor(a.unionByName(b))


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field paths and types actually present in the uploaded JSON Lines."""
    return infer_json_schema(read_table(spark, data_dir, "event_lines").select("line"))


def incremental_clean_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the arrival-ordered incremental cleaning job and return the final table.

    The job writes its clean table and commit log in a new folder under the
    session's checkpoint folder.
    """
    work = work_folder(spark, "incremental")
    table = os.path.join(work, "clean")
    jobs.incremental_clean(spark, landed(spark, data_dir), table, os.path.join(work, "commits"))
    return read_clean(spark, table)


# --- envelope, faults and export ---------------------------------------------------


def to_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic ``events`` table mapped onto the app-event envelope."""
    return envelope.to_envelope(read_table(spark, data_dir, "events"))


def pack_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload objects built for the generic ``events`` table."""
    return envelope.pack_properties(read_table(spark, data_dir, "events"))


def renumber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable per-user, per-day session keys for the earlier clean snapshot."""
    return envelope.renumber_sessions(history(spark, data_dir))


def build_faulty_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable dirty raw table made from the earlier clean snapshot."""
    return faults.build_faulty_raw(history(spark, data_dir))


def export_raw_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON Lines files (day, line number, line) that export the clean snapshot."""
    return lines_by_day(history(spark, data_dir))


def reclean_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of 2026-02-10..2026-02-12, survivors chosen over all landed rows."""
    rows = cleaned_landed(spark, data_dir)
    return rows.where(F.col("event_date").between(F.lit(RECLEAN_FIRST_DAY), F.lit(RECLEAN_LAST_DAY)))


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts of an erasure: rows naming each requested user in the clean and raw tables.

    The folder holds no request list; the users whose id ends in 7 stand in for it.
    """
    snapshot = history(spark, data_dir)
    requests = snapshot.where(F.col("user_id").cast("string").endswith("7")).select("user_id")
    lines = read_table(spark, data_dir, "event_lines")
    return erasure.erasure_receipts(requests, snapshot, landed(spark, data_dir), lines)


@functools.cache
def _session_secret() -> bytes:
    return secrets.token_bytes(32)


def pseudonymise_events(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """The merged clean table for readers who must not learn who the users are.

    Without a ``secret`` the keys come from a random one that lasts as long as this
    Python process, so they match no keys of other runs.
    """
    return pseudonyms.pseudonymise_events(merged(spark, data_dir), secret or _session_secret())


# --- payload ------------------------------------------------------------------------


def extract_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payload columns of each clean landed event."""
    return payload.extract_payload_fields(cleaned_landed(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload keys per event name with their JSON types and whether documented."""
    return payload.payload_key_profile(cleaned_landed(spark, data_dir))


def feature_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload.feature_usage_daily(merged(spark, data_dir))


def purchase_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload.purchase_revenue_daily(merged(spark, data_dir))


def login_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload.login_failure_rate(merged(spark, data_dir))


def object_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload.object_activity(merged(spark, data_dir))


def feature_adoption_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's active users who used each feature."""
    return payload.feature_adoption_daily(merged(spark, data_dir))


def feature_usage_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses and users of each feature by the plan held at the time."""
    return subscriptions.feature_usage_by_plan(merged(spark, data_dir))


def check_feature_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-use events whose feature/action pair is not legal."""
    return payload.illegal_feature_actions(merged(spark, data_dir), read_table(spark, data_dir, "feature_actions"))


# --- users and activity ---------------------------------------------------------------


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.daily_active_users(merged(spark, data_dir))


def platform_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.platform_mix_by_day(merged(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.rolling_active_users(merged(spark, data_dir))


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and users per UTC hour and event name."""
    return (
        merged(spark, data_dir)
        .groupBy(utc_hour_start("event_ts").alias("window_start"), "event_name")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )


def first_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.first_signup(merged(spark, data_dir))


def signup_methods_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.signup_methods_daily(users.first_signup(merged(spark, data_dir)))


def signup_to_purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    c = merged(spark, data_dir)
    return users.signup_to_purchase_conversion(c, users.first_signup(c))


def retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    c = merged(spark, data_dir)
    return users.retention_by_cohort(c, users.first_signup(c))


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, resurrected and churned users of each week."""
    return users.weekly_growth_accounting(merged(spark, data_dir))


def experiment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of exposed users who purchase, per experiment and arm."""
    return experiments.experiment_conversion(merged(spark, data_dir))


def weekly_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-N retention of users grouped by the week of their first signup."""
    c = merged(spark, data_dir)
    return users.weekly_retention_by_cohort(c, users.first_signup(c))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_activity_profile(merged(spark, data_dir))


def user_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    c = merged(spark, data_dir)
    return users.user_first_purchase(c, users.first_signup(c))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recently active user's risk of staying away in the week from 2026-02-23."""
    return churn.churn_scores(merged(spark, data_dir), CHURN_FROM)[0]


def top_users_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.top_users_by_events(merged(spark, data_dir))


# --- sessions -------------------------------------------------------------------------


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_summary(merged(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_funnel(merged(spark, data_dir))


def session_funnel_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_funnel_by_platform(merged(spark, data_dir))


def events_per_session_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.events_per_session_histogram(sessions.session_summary(merged(spark, data_dir)))


def check_session_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_shapes(merged(spark, data_dir))


def session_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_integrity(merged(spark, data_dir))


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sessionize_by_gap(merged(spark, data_dir))


def feature_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.feature_transitions(merged(spark, data_dir))


# --- approximate and sampled ------------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(merged(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles(merged(spark, data_dir))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_session_duration_quantiles(sessions.session_summary(merged(spark, data_dir)))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_users(merged(spark, data_dir))


def sample_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    s = approx.sample_by_key(merged(spark, data_dir))
    return s.select("event_id", "event_date", "user_id", "event_name")
