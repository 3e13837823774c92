"""Which plan a user held when: the plan history and reports by the plan of the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.timefmt import utc_bucket
from eventlake.operators.payload import with_payload_fields


def plan_history(events: DataFrame) -> DataFrame:
    """``user_id, plan, valid_from, valid_to``: the spans during which each user held one plan.

    A plan starts with a purchase that names it and lasts until the next purchase
    of another plan (``valid_to`` is excluded, and NULL for the current plan). Among
    purchases of one instant, the largest event_id counts.
    """
    bought = with_payload_fields(events.where(F.col("event_name") == "purchase"), ("plan",)).where("plan IS NOT NULL")
    plans = bought.groupBy("user_id", "event_ts").agg(F.max_by("plan", "event_id").alias("plan"))
    in_order = Window.partitionBy("user_id").orderBy("event_ts")
    changes = plans.withColumn("_before", F.lag("plan").over(in_order)).where(~F.col("plan").eqNullSafe(F.col("_before")))
    return changes.select("user_id", "plan", F.col("event_ts").alias("valid_from"), F.lead("event_ts").over(in_order).alias("valid_to"))


def feature_usage_by_plan(events: DataFrame) -> DataFrame:
    """Uses and users of each feature, by the plan that the user held at the time of use.

    ``plan_users`` counts the users with any event under the plan, and ``adoption``
    is the share of them who used the feature. A plan of NULL stands for events
    before a user's first purchase; a feature of NULL for uses that name none.

    Events meet the purchases of their own hour first and are counted there. Only
    these counts, at most a few for each hour, are then put in order for each user,
    so a very busy user does not fill one task with events.
    """
    read = F.col("event_name").isin("purchase", "feature_use")
    slim = events.select("user_id", "event_id", "event_ts", "event_name", F.when(read, F.col("properties_json")).alias("properties_json"))
    fields = with_payload_fields(slim, ("plan", "feature_name"))
    used = F.col("event_name") == "feature_use"
    bought = F.when((F.col("event_name") == "purchase") & F.col("plan").isNotNull(), F.struct("event_ts", "event_id", "plan"))
    hourly = fields.select(
        "user_id", utc_bucket("event_ts", 3600).alias("hour"), "event_ts", bought.alias("bought"),
        used.alias("used"), F.when(used, F.col("feature_name")).alias("feature_name"),
    )
    # The largest purchase so far is the latest one, ties included.
    so_far = Window.partitionBy("user_id", "hour").orderBy("event_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (
        hourly.withColumn("held", F.max("bought").over(so_far))
        .groupBy("user_id", "hour", F.col("held").isNotNull().alias("known"), F.col("held.plan").alias("plan"), "used", "feature_name")
        .agg(F.count(F.lit(1)).alias("uses"), F.max("bought").alias("latest"))
    )
    earlier = Window.partitionBy("user_id").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    carried = counted.withColumn("carried", F.max("latest").over(earlier))
    per_user = carried.groupBy(
        F.when(F.col("known"), F.col("plan")).otherwise(F.col("carried.plan")).alias("plan"), "user_id", "used", "feature_name"
    ).agg(F.sum("uses").alias("uses"))

    # Each row counts once for its plan as a whole and, if it is a use, for its feature.
    whole = F.struct(F.lit(True).alias("whole"), F.lit(None).cast("string").alias("feature_name"), F.lit(0).cast("long").alias("uses"))
    own = F.struct(F.lit(False).alias("whole"), "feature_name", "uses")
    counts = per_user.select("plan", "user_id", F.inline(F.when(F.col("used"), F.array(whole, own)).otherwise(F.array(whole))))
    totals = counts.groupBy("plan", "whole", "feature_name").agg(F.sum("uses").alias("uses"), F.count_distinct("user_id").alias("users"))
    plan_users = F.max(F.when(F.col("whole"), F.col("users"))).over(Window.partitionBy("plan"))
    return (
        totals.withColumn("plan_users", plan_users)
        .where(~F.col("whole"))
        .select("plan", "feature_name", "uses", "users", "plan_users", (F.col("users") / F.col("plan_users")).alias("adoption"))
    )
