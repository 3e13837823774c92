"""Product experiments: which arm a user saw first and whether the user then bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.jsontext import member, member_string, payload_variant


def experiment_conversion(events: DataFrame) -> DataFrame:
    """Users and buyers per experiment and arm, by each user's first exposure.

    An exposure is an event whose payload holds ``experiment`` with a text
    ``id`` and ``arm``. A user converts with a purchase at or after the first
    exposure, so the user's last purchase decides. Exposures and purchases are
    reduced in one aggregation per user and experiment; purchases outside any
    experiment sit in the group without an id.
    """
    experiment = member(payload_variant("properties_json"), "experiment")
    seen = events.select(
        "user_id", "event_id", "event_ts", "event_name",
        member_string(experiment, "id").alias("id"), member_string(experiment, "arm").alias("arm"),
    )
    exposed = F.col("id").isNotNull() & F.col("arm").isNotNull()
    purchase = F.col("event_name") == "purchase"
    per = (
        seen.where(exposed | purchase)
        .groupBy("user_id", F.when(exposed, F.col("id")).alias("experiment_id"))
        .agg(
            F.min_by(F.struct("event_ts", "arm"), F.struct("event_ts", "event_id")).alias("first"),
            F.max(F.when(purchase, F.col("event_ts"))).alias("bought"),
        )
    )
    last_purchase = F.max("bought").over(Window.partitionBy("user_id"))
    users = per.withColumn("last_purchase", last_purchase).where("experiment_id IS NOT NULL")
    out = users.groupBy("experiment_id", F.col("first.arm").alias("arm")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("last_purchase") >= F.col("first.event_ts")).alias("converted"),
    )
    return out.withColumn("rate", F.col("converted") / F.col("users"))
