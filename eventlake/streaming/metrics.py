"""Live metrics maintained by Structured Streaming micro-batches.

Each job keeps its own clean table as deduplication state and, after
upserting a micro-batch, recomputes only the days, users or hours that the
batch touched, replacing those partitions of its output table. Outputs
therefore equal the batch reports over everything received so far, and
late events update figures already written.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.contract import V1, Contract
from eventlake.functions.timefmt import utc_date, utc_hour_start
from eventlake.operators.clean import (
    is_valid,
    keep_survivor,
    select_clean,
    split_repeated,
    standardize,
    valid_clean_rows,
    with_event_date,
    with_properties_json,
)
from eventlake.operators.sessions import sessionize_by_gap
from eventlake.plans.jobs import upsert_clean
from eventlake.plans.workspace import checkpointed
from eventlake.sources.clean_table import clean_table_exists, missing_path, read_clean, read_current, replace_partitions
from eventlake.streaming.clean_stream import write_batch_table

USER_BUCKETS = 64
# Up to this many receipt instants of a micro-batch are sent to every task with their watermarks.
MAX_SENT_INSTANTS = 500_000


def _start(source: DataFrame, apply, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- daily active users --------------------------------------------------------------


def daily_active_users_batch(spark: SparkSession, batch: DataFrame, state_path: str, out_path: str,
                             contract: Contract = V1) -> None:
    """Upsert a micro-batch and refresh the day figures it changed."""
    result = upsert_clean(spark, state_path, valid_clean_rows(batch, contract))
    if not result["days"]:
        return
    events = read_clean(spark, state_path).where(F.col("event_date").isin(result["days"]))
    figures = events.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("dau"), F.count(F.lit(1)).alias("events")
    )
    replace_partitions(figures, out_path, "event_date", result["days"])


def start_daily_active_users(spark: SparkSession, source: DataFrame, work_path: str, checkpoint_path: str,
                             available_now: bool = True) -> StreamingQuery:
    state, out = os.path.join(work_path, "clean"), os.path.join(work_path, "dau")

    def apply(batch: DataFrame, batch_id: int) -> None:
        daily_active_users_batch(spark, batch, state, out)

    return _start(source, apply, checkpoint_path, available_now)


def read_daily_active_users(spark: SparkSession, work_path: str) -> DataFrame:
    return read_current(spark, os.path.join(work_path, "dau"), "event_date").select("event_date", "dau", "events")


# --- inferred sessions -----------------------------------------------------------------


def _user_bucket(col: str = "user_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(USER_BUCKETS)).cast("int")


def session_windows_batch(spark: SparkSession, batch: DataFrame, state_path: str, out_path: str,
                          gap_seconds: int = 1800, contract: Contract = V1) -> None:
    """Upsert a micro-batch and re-infer the sessions of the user buckets it touched.

    Sessions of a user can merge or split when a late event arrives, so the
    whole user is re-sessionized; users are grouped into hash buckets that
    form the output partitions. The users that stored copies of the batch's
    events belong to are refreshed too, since an event may change hands.
    """
    new_rows = valid_clean_rows(batch, contract).transform(checkpointed)
    buckets = {r[0] for r in new_rows.select(_user_bucket()).distinct().collect()}
    if len(buckets) < USER_BUCKETS and clean_table_exists(spark, state_path):
        # A hash shared by two ids only refreshes one more bucket.
        key = F.hash("event_id").alias("_key")
        stored = read_clean(spark, state_path).select(key, _user_bucket().alias("user_bucket"))
        copies = stored.join(new_rows.select(key), "_key", "left_semi")
        buckets |= {r[0] for r in copies.select("user_bucket").distinct().collect()}
    result = upsert_clean(spark, state_path, new_rows)
    if not result["days"]:
        return
    events = read_clean(spark, state_path).where(_user_bucket().isin(sorted(buckets)))
    sessions = sessionize_by_gap(events, gap_seconds).withColumn("user_bucket", _user_bucket())
    replace_partitions(sessions, out_path, "user_bucket", buckets)


def start_session_windows(spark: SparkSession, source: DataFrame, work_path: str, checkpoint_path: str,
                          available_now: bool = True) -> StreamingQuery:
    state, out = os.path.join(work_path, "clean"), os.path.join(work_path, "sessions")

    def apply(batch: DataFrame, batch_id: int) -> None:
        session_windows_batch(spark, batch, state, out)

    return _start(source, apply, checkpoint_path, available_now)


def read_session_windows(spark: SparkSession, work_path: str) -> DataFrame:
    return read_current(spark, os.path.join(work_path, "sessions"), "user_bucket").drop("user_bucket")


# --- hourly counts with an event-time watermark ------------------------------------------


def watermark_rows(valid: DataFrame, prior_max_us, delay_seconds: int = 86400,
                   bucket_seconds: int = 3600) -> DataFrame:
    """Per valid row, the watermark from rows received strictly earlier, and lateness.

    ``prior_max_us`` is the latest event_ts of earlier micro-batches in
    epoch microseconds (or None). Rows received at the same instant do not
    see each other. The running maximum is built from per-instant maxima:
    inside each receipt-time bucket by a window over its instants, and
    across buckets by a prefix maximum over one row per bucket. The maxima are
    computed once, here, so ``valid`` is read once for them and once for the result.
    """
    instants = valid.groupBy("received_at").agg(F.max(F.unix_micros("event_ts")).alias("_max_at")).withColumn(
        "_rb", F.floor(F.unix_micros("received_at") / F.lit(bucket_seconds * 1_000_000)).cast("long")
    ).transform(checkpointed)
    in_bucket = Window.partitionBy("_rb").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    buckets = instants.groupBy("_rb").agg(F.max("_max_at").alias("_bucket_max"))
    before = Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    prior_buckets = buckets.select("_rb", F.max("_bucket_max").over(before).alias("_max_earlier_buckets"))
    earlier = (
        instants.withColumn("_max_in_bucket", F.max("_max_at").over(in_bucket))
        .join(prior_buckets, "_rb")
        .select("received_at", F.greatest("_max_in_bucket", "_max_earlier_buckets").alias("_max_before"))
    )
    if instants.count() <= MAX_SENT_INSTANTS:  # the rows themselves then need no shuffle
        earlier = F.broadcast(earlier)
    seen = F.col("_max_before")
    if prior_max_us is not None:
        seen = F.greatest(seen, F.lit(prior_max_us).cast("long"))
    out = valid.join(earlier, "received_at").withColumn(
        "watermark", F.timestamp_micros(seen - F.lit(delay_seconds * 1_000_000))
    )
    return out.withColumn("_late", F.coalesce(F.col("event_ts") < F.col("watermark"), F.lit(False)))


def _clean_shaped(valid: DataFrame) -> DataFrame:
    return select_clean(with_properties_json(with_event_date(valid)))


def hourly_counts_batch(spark: SparkSession, batch: DataFrame, batch_id: int, work_path: str,
                        delay_seconds: int = 86400, contract: Contract = V1) -> None:
    """Drop late rows of a micro-batch, upsert the rest, refresh touched hours.

    The running maximum event time is stored per batch id beside the state,
    so a replayed batch reuses the watermark it saw the first time. The valid rows
    are parsed once and stored; every later step reads them from there.
    """
    marks = os.path.join(work_path, "max_event_us")
    prior = _prior_max(spark, marks, batch_id)
    valid = standardize(batch, contract).where(is_valid(contract)).transform(checkpointed)
    flagged = watermark_rows(valid, prior, delay_seconds)
    late = flagged.where("_late").select("event_id", "event_ts", "received_at", "watermark")
    write_batch_table(late, os.path.join(work_path, "late"), batch_id)
    top = valid.agg(F.max(F.unix_micros("event_ts"))).first()[0]
    new_max = max([x for x in (prior, top) if x is not None], default=None)
    spark.createDataFrame([(new_max,)], "max_event_us long").write.mode("overwrite").parquet(
        os.path.join(marks, f"batch_id={batch_id}")
    )
    single, repeated = split_repeated(flagged.where(~F.col("_late")))
    kept = keep_survivor(_clean_shaped(repeated))
    if single is not None:
        kept = _clean_shaped(single).unionByName(kept)
    result = upsert_clean(spark, os.path.join(work_path, "kept"), kept, one_per_id=True)
    if result["days"]:
        events = read_clean(spark, os.path.join(work_path, "kept")).where(F.col("event_date").isin(result["days"]))
        counts = events.groupBy(utc_hour_start("event_ts").alias("window_start"), "event_name").agg(
            F.count(F.lit(1)).alias("events")
        ).withColumn("window_date", utc_date("window_start"))
        replace_partitions(counts, os.path.join(work_path, "hourly"), "window_date", result["days"])
    _emit_closed_windows(spark, work_path, batch_id, new_max, delay_seconds)


def _emit_closed_windows(spark: SparkSession, work_path: str, batch_id: int, max_event_us, delay_seconds: int) -> None:
    """Append, once, the hour windows whose end the watermark has now passed.

    Rows older than the watermark are dropped, so a closed window's count is
    final. Windows already emitted by earlier batches are skipped; a replayed
    batch rewrites only its own ``batch_id`` partition.
    """
    if max_event_us is None or not _exists(spark, os.path.join(work_path, "hourly")):
        return
    watermark_us = max_event_us - delay_seconds * 1_000_000
    hourly = read_current(spark, os.path.join(work_path, "hourly"), "window_date").select("window_start", "event_name", "events")
    closed = hourly.where(F.unix_micros("window_start") + F.lit(3600 * 1_000_000) <= F.lit(watermark_us))
    emitted_path = os.path.join(work_path, "emitted")
    try:
        earlier = spark.read.schema("window_start timestamp, event_name string, events long, batch_id long").parquet(
            emitted_path
        ).where(F.col("batch_id") < batch_id)
        closed = closed.join(earlier.select("window_start", "event_name"), ["window_start", "event_name"], "left_anti")
    except AnalysisException as exc:
        if not missing_path(exc):
            raise
    write_batch_table(closed.transform(checkpointed), emitted_path, batch_id)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
    except AnalysisException as exc:
        if missing_path(exc):
            return False
        raise
    return True


def _prior_max(spark: SparkSession, marks: str, batch_id: int):
    """Latest event time (epoch microseconds) stored by earlier batches, or None."""
    try:
        marks_df = spark.read.schema("max_event_us long, batch_id long").parquet(marks)
        return marks_df.where(F.col("batch_id") < batch_id).agg(F.max("max_event_us")).first()[0]
    except AnalysisException as exc:
        if missing_path(exc):
            return None
        raise


def start_hourly_counts(spark: SparkSession, source: DataFrame, work_path: str, checkpoint_path: str,
                        available_now: bool = True) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        hourly_counts_batch(spark, batch, batch_id, work_path)

    return _start(source, apply, checkpoint_path, available_now)


def read_hourly_counts(spark: SparkSession, work_path: str) -> DataFrame:
    """Hourly counts: windows sharing a UTC day were refreshed together."""
    return read_current(spark, os.path.join(work_path, "hourly"), "window_date").select("window_start", "event_name", "events")


def read_emitted_windows(spark: SparkSession, work_path: str) -> DataFrame:
    """Hour windows in the order the watermark closed them, each exactly once."""
    return spark.read.parquet(os.path.join(work_path, "emitted")).select("window_start", "event_name", "events", "batch_id")


def read_late_drops(spark: SparkSession, work_path: str) -> DataFrame:
    return spark.read.parquet(os.path.join(work_path, "late")).select("event_id", "event_ts", "received_at", "watermark")

