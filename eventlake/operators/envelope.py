"""Mapping existing event tables onto the raw envelope, and payload building."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.envelope import pick, session_key
from eventlake.functions.jsontext import exact_json, member_integer
from eventlake.functions.timefmt import iso_utc, iso_utc_wall, utc_date
from eventlake.operators.ordering import number_within

# Generic event types renamed to contract event names; others pass unchanged.
EVENT_TYPE_NAMES = {"view": "login", "click": "feature_use", "error": "logout"}

# Payload value lists, indexed from 0.
SIGNUP_METHODS = ("email", "google", "apple")
FEATURES = ("search", "profile", "settings", "checkout", "notifications", "recommendations", "notes")
ACTIONS = ("view", "click", "create", "update", "delete", "refresh")
AMOUNTS = (9.99, 19.99, 29.99, 49.99)
PLANS = ("basic", "pro", "team")
# Features whose events name the object they touch.
OBJECT_TYPES = {"notes": "note", "profile": "profile_item"}


def _wall_day(ts_col, is_ntz: bool):
    return F.to_date(ts_col) if is_ntz else utc_date(ts_col)


def to_envelope(events: DataFrame, platform_buckets=(12, 17, 20)) -> DataFrame:
    """Map a generic table (event_id, ts, user_id, event_type) onto the envelope, version 1.

    ``ts`` is taken as UTC (a ``timestamp_ntz`` as UTC wall clock). The
    platform is derived from ``user_id mod 20`` (sign of user_id kept):
    below 12 web, below 17 ios, otherwise android. NULL inputs give NULL
    outputs.
    """
    is_ntz = isinstance(events.schema["ts"].dataType, T.TimestampNTZType)
    name = mapped_event_name("event_type")
    rem = F.col("user_id") % F.lit(platform_buckets[2])
    platform = (
        F.when(rem < platform_buckets[0], F.lit("web"))
        .when(rem < platform_buckets[1], F.lit("ios"))
        .when(rem.isNotNull(), F.lit("android"))
    )
    event_time = iso_utc_wall(F.col("ts")) if is_ntz else iso_utc(F.col("ts"))
    return events.select(
        F.concat(F.lit("evt-"), F.col("event_id").cast("string")).alias("event_id"),
        name.alias("event_name"),
        event_time.alias("event_time"),
        F.col("user_id").cast("long").alias("user_id"),
        session_key("user_id", _wall_day(F.col("ts"), is_ntz), F.lit(1)).alias("session_id"),
        platform.alias("platform"),
        F.lit(1).cast("long").alias("schema_version"),
    )


def pack_properties(events: DataFrame) -> DataFrame:
    """Build each event's payload JSON (sorted keys) from ``props.k`` and the event id.

    Input columns: event_id (source key n), event_type, props (JSON text
    holding integer ``k``). Fields computed from NULL are omitted.
    """
    base = events.select(
        F.concat(F.lit("evt-"), F.col("event_id").cast("string")).alias("event_id"),
        F.col("event_id").alias("_n"),
        member_integer(exact_json("props"), "k").alias("_k"),
        mapped_event_name("event_type").alias("_name"),
    )
    return base.select("event_id", properties_column("_name", "_k", "_n").alias("properties"))


def mapped_event_name(event_type: str):
    """Contract event name for a generic event type."""
    name = F.col(event_type)
    for src, dst in EVENT_TYPE_NAMES.items():
        name = F.when(F.col(event_type) == src, F.lit(dst)).otherwise(name)
    return name


def properties_column(name: str, k: str, n: str):
    """The payload object for event ``name`` as compact JSON with sorted keys."""
    kk, nn = F.col(k), F.col(n)
    feature = pick(FEATURES, F.pmod(kk, F.lit(len(FEATURES))))
    obj_type = F.lit(None).cast("string")
    for feat, typ in OBJECT_TYPES.items():
        obj_type = F.when(feature == feat, F.lit(typ)).otherwise(obj_type)
    obj_id = F.concat(obj_type, F.lit("_"), (F.lit(1000) + F.pmod(nn, F.lit(9000))).cast("string"))
    signup = F.struct(pick(SIGNUP_METHODS, F.pmod(kk, F.lit(3))).alias("method"))
    login = F.struct(F.lit(True).alias("success"))
    feature_use = F.struct(
        pick(ACTIONS, F.pmod(F.floor(kk / F.lit(7)), F.lit(len(ACTIONS)))).alias("action"),
        (F.lit(200) + F.lit(119) * kk).cast("long").alias("duration_ms"),
        feature.alias("feature_name"),
        obj_id.alias("object_id"),
        obj_type.alias("object_type"),
    )
    purchase = F.struct(
        pick(AMOUNTS, F.pmod(kk, F.lit(4))).alias("amount"),
        F.lit("USD").alias("currency"),
        pick(PLANS, F.pmod(kk, F.lit(3))).alias("plan"),
    )
    c = F.col(name)
    return (
        F.when(c == "signup", F.to_json(signup))
        .when(c == "login", F.to_json(login))
        .when(c == "feature_use", F.to_json(feature_use))
        .when(c == "purchase", F.to_json(purchase))
        .otherwise(F.lit("{}"))
    )


def renumber_sessions(events: DataFrame) -> DataFrame:
    """Readable session keys: per user and UTC start day, sessions numbered by start time.

    Works on distinct (user, session) pairs, and numbers them with
    :func:`eventlake.operators.ordering.number_within`, so even an account
    with a huge number of sessions per day is numbered across many tasks.
    """
    pairs = events.groupBy("user_id", "session_id").agg(F.min("event_ts").alias("start_ts"))
    pairs = pairs.withColumn("_day", utc_date("start_ts"))
    out = number_within(pairs, ["user_id", "_day"], ["start_ts", "session_id"], "idx")
    return out.select(
        "user_id", "session_id", "start_ts", "idx", session_key("user_id", "_day", "idx").alias("session_key")
    )
