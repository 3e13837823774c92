"""Typed access to event payloads and the payload-driven reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.contract import DOCUMENTED_PAYLOAD_KEYS
from eventlake.functions.jsontext import (
    json_kind,
    member_boolean,
    member_integer,
    member_number,
    member_string,
    payload_variant,
)

STRING_KEYS = ("method", "feature_name", "action", "object_type", "object_id", "currency", "plan")
ALL_DOCUMENTED = tuple(sorted({k for keys in DOCUMENTED_PAYLOAD_KEYS.values() for k in keys}))

PAYLOAD_FIELD_COLUMNS = (
    "method",
    "success",
    "feature_name",
    "action",
    "duration_ms",
    "object_type",
    "object_id",
    "amount",
    "currency",
    "plan",
)


def payload_field_columns(properties_json: str = "properties_json", parsed=None) -> dict:
    """The documented payload keys as typed columns (NULL when absent or mistyped).

    ``parsed`` is an already parsed payload variant column; without it each
    key parses ``properties_json`` again.
    """
    v = parsed if parsed is not None else payload_variant(properties_json)
    cols = {k: member_string(v, k) for k in STRING_KEYS}
    cols["success"] = member_boolean(v, "success")
    cols["duration_ms"] = member_integer(v, "duration_ms")
    cols["amount"] = member_number(v, "amount")
    return cols


def with_payload_fields(events: DataFrame, keys=PAYLOAD_FIELD_COLUMNS) -> DataFrame:
    """Add the requested payload keys of ``properties_json`` as typed columns.

    The payload is parsed once into a helper column that the key extractions
    share, then dropped.
    """
    parsed = events.withColumn("_payload", payload_variant("properties_json"))
    cols = payload_field_columns(parsed=F.col("_payload"))
    return parsed.withColumns({k: cols[k] for k in keys}).drop("_payload")


def extract_payload_fields(events: DataFrame) -> DataFrame:
    """One row per event: its name, the documented payload keys typed, and the others.

    ``extra_keys`` lists the undocumented top-level keys sorted by code point,
    empty when there are none and NULL when there is no payload.
    """
    documented = F.array(*[F.lit(k) for k in ALL_DOCUMENTED])
    keys = F.json_object_keys("properties_json")
    extra = F.array_sort(F.filter(keys, lambda k: ~F.array_contains(documented, k)))
    out = with_payload_fields(events).withColumn("extra_keys", extra)
    return out.select("event_id", "event_name", *PAYLOAD_FIELD_COLUMNS, "extra_keys")


def payload_key_profile(events: DataFrame, documented: dict = DOCUMENTED_PAYLOAD_KEYS) -> DataFrame:
    """Per event name and top-level payload key: events carrying it and its JSON types.

    ``expected`` flags keys that the contract documents for that event name.
    Keys come from exploding each payload variant laterally, so the work is
    one pass over the events plus one aggregation.
    """
    spark = events.sparkSession
    base = events.where(F.col("properties_json").isNotNull()).select(
        "event_name", payload_variant("properties_json").alias("v")
    )
    exploded = base.lateralJoin(spark.tvf.variant_explode(F.col("v").outer())).select(
        "event_name", F.col("key"), json_kind(F.col("value")).alias("json_type")
    )
    pairs = [(name, key) for name, keys in documented.items() for key in keys]
    expected_df = spark.createDataFrame(pairs, "event_name string, key string").withColumn("expected", F.lit(True))
    prof = exploded.groupBy("event_name", "key").agg(
        F.count(F.lit(1)).alias("events"),
        F.array_sort(F.collect_set("json_type")).alias("json_types"),
    )
    return (
        prof.join(F.broadcast(expected_df), ["event_name", "key"], "left")
        .select("event_name", "key", "events", "json_types", F.coalesce("expected", F.lit(False)).alias("expected"))
    )


def feature_usage_daily(events: DataFrame) -> DataFrame:
    """Uses, users and time spent per day, feature and action (NULLs form groups)."""
    fu = with_payload_fields(events.where(F.col("event_name") == "feature_use"), ("feature_name", "action", "duration_ms"))
    return fu.groupBy("event_date", "feature_name", "action").agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_distinct("user_id").alias("users"),
        F.sum("duration_ms").alias("total_duration_ms"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    )


def purchase_revenue_daily(events: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per day, plan and currency (never mixing currencies)."""
    p = with_payload_fields(events.where(F.col("event_name") == "purchase"), ("plan", "currency", "amount"))
    return p.groupBy("event_date", "plan", "currency").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("amount").alias("revenue"),
    )


def login_failure_rate(events: DataFrame) -> DataFrame:
    """Logins and failed logins (payload ``success`` is JSON false) per day and platform."""
    lg = with_payload_fields(events.where(F.col("event_name") == "login"), ("success",))
    agg = lg.groupBy("event_date", "platform").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_if(F.col("success") == F.lit(False)).alias("failed"),
    )
    return agg.withColumn("failure_rate", F.col("failed") / F.col("logins"))


def object_activity(events: DataFrame) -> DataFrame:
    """Per touched object (notes, profile items): events, users, actions, first and last touch."""
    fu = with_payload_fields(
        events.where(F.col("event_name") == "feature_use"), ("object_id", "object_type", "action")
    ).where(F.col("object_id").isNotNull())
    return fu.groupBy("object_id").agg(
        F.min("object_type").alias("object_type"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.array_sort(F.collect_set("action")).alias("actions"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def illegal_feature_actions(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Feature-use events whose (feature_name, action) is not a legal pair.

    ``pairs`` is the table of legal pairs. A NULL feature or action never matches
    and is reported.
    """
    fu = with_payload_fields(events.where(F.col("event_name") == "feature_use"), ("feature_name", "action"))
    legal = pairs.select("feature_name", "action").distinct()
    cond = (fu["feature_name"] == legal["feature_name"]) & (fu["action"] == legal["action"])
    return fu.join(legal, cond, "left_anti").select("event_id", "event_ts", "user_id", "feature_name", "action")


def feature_adoption_daily(events: DataFrame) -> DataFrame:
    """Per day and feature: distinct users of the feature, the day's active users, and their ratio."""
    dau = events.groupBy("event_date").agg(F.count_distinct("user_id").alias("dau"))
    fu = with_payload_fields(events.where(F.col("event_name") == "feature_use"), ("feature_name",)).where(
        F.col("feature_name").isNotNull()
    )
    users = fu.groupBy("event_date", "feature_name").agg(F.count_distinct("user_id").alias("users"))
    return users.join(dau, "event_date").select(
        "event_date", "feature_name", "users", "dau", (F.col("users") / F.col("dau")).alias("adoption")
    )
