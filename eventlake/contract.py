"""Event contract v1: the envelope, its allowed values and the clean table.

Everything that decides whether a raw event is acceptable lives here, so the
batch job, the streaming job and the audits all apply the same rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Allowed event names and platforms of contract v1.
EVENT_NAMES = ("signup", "login", "feature_use", "purchase", "logout")
PLATFORMS = ("web", "ios", "android")

# Payload keys documented per event name (other keys are allowed but flagged).
DOCUMENTED_PAYLOAD_KEYS = {
    "signup": ("method",),
    "login": ("success",),
    "feature_use": ("feature_name", "action", "duration_ms", "object_type", "object_id"),
    "purchase": ("amount", "currency", "plan"),
    "logout": (),
}

# The one accepted event-time text form: date, 'T', time, then Z, +-HH or +-HHMM.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)$"
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"

# Envelope fields in contract order.
ENVELOPE_FIELDS = (
    "event_id",
    "event_name",
    "event_time",
    "user_id",
    "session_id",
    "platform",
    "schema_version",
    "properties",
)

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("schema_version", T.LongType()),
        T.StructField("properties", T.StringType()),
    ]
)

# Clean-zone columns, in table order.
CLEAN_COLUMNS = (
    "event_id",
    "event_name",
    "event_time",
    "event_ts",
    "event_date",
    "user_id",
    "session_id",
    "platform",
    "schema_version",
    "properties_json",
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("schema_version", T.LongType()),
        T.StructField("properties_json", T.StringType()),
    ]
)

# Rules in reporting order; each is named by the field it checks.
RULE_NAMES = (
    "event_id",
    "event_time",
    "user_id",
    "session_id",
    "schema_version",
    "event_name",
    "platform",
)


@dataclass(frozen=True)
class Contract:
    """A versioned event contract: allowed values and the accepted time form."""

    version: int = 1
    event_names: tuple[str, ...] = EVENT_NAMES
    platforms: tuple[str, ...] = PLATFORMS
    time_regex: str = EVENT_TIME_REGEX
    time_pattern: str = EVENT_TIME_PATTERN
    documented_keys: dict = field(default_factory=lambda: dict(DOCUMENTED_PAYLOAD_KEYS))


V1 = Contract()
