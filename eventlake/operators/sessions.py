"""Session reports: summaries, funnels, shapes, integrity, inferred sessions, paths.

Order-dependent steps (gaps between events, consecutive features) are
computed inside fixed UTC time buckets first and stitched at bucket level,
so one very active user or session is spread over many tasks instead of
being sorted whole in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.timefmt import utc_bucket, utc_date
from eventlake.operators.payload import with_payload_fields

DEFAULT_BUCKET_SECONDS = 3600


def _first_of(value: str):
    """The value of the earliest row by (event_ts, event_id)."""
    return F.min_by(F.col(value), F.struct("event_ts", "event_id"))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: user, first platform, start, end, duration and counts."""
    s = events.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        _first_of("platform").alias("platform"),
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "feature_use").alias("feature_uses"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
        F.max(F.col("event_name") == "signup").alias("has_signup"),
    )
    return s.select(
        "session_id",
        "user_id",
        "platform",
        "start_ts",
        "end_ts",
        (F.unix_seconds("end_ts") - F.unix_seconds("start_ts")).alias("duration_s"),
        "events",
        "feature_uses",
        "purchases",
        "has_signup",
    )


def _session_steps(events: DataFrame) -> DataFrame:
    """One row per session: start day, first platform and which steps it reached."""
    return events.groupBy("session_id").agg(
        utc_date(F.min("event_ts")).alias("start_date"),
        _first_of("platform").alias("platform"),
        F.max(F.col("event_name") == "login").alias("l"),
        F.max(F.col("event_name") == "feature_use").alias("f"),
        F.max(F.col("event_name") == "purchase").alias("p"),
        F.max(F.col("event_name") == "logout").alias("o"),
    )


def _funnel(steps: DataFrame, *keys: str) -> DataFrame:
    return steps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("l").alias("with_login"),
        F.count_if("f").alias("with_feature_use"),
        F.count_if("p").alias("with_purchase"),
        F.count_if("o").alias("with_logout"),
        F.count_if(F.col("l") & F.col("f") & F.col("o")).alias("completed"),
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """Per start day, sessions reaching login, feature use, purchase and logout."""
    return _funnel(_session_steps(events), "start_date")


def session_funnel_by_platform(events: DataFrame) -> DataFrame:
    """The session funnel per start day and platform of each session's first event."""
    return _funnel(_session_steps(events), "start_date", "platform")


def events_per_session_histogram(summary: DataFrame) -> DataFrame:
    """Number of sessions per platform and session size."""
    return summary.groupBy("platform", "events").agg(F.count(F.lit(1)).alias("sessions"))


def session_integrity(events: DataFrame) -> DataFrame:
    """Session keys shared by several users, platforms or UTC days."""
    s = events.groupBy("session_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("platform").alias("platforms"),
        F.count_distinct("event_date").alias("days"),
        F.count(F.lit(1)).alias("events"),
    )
    return s.where((F.col("users") > 1) | (F.col("platforms") > 1) | (F.col("days") > 1))


SHAPE_LETTERS = {"login": "L", "feature_use": "F", "purchase": "P", "logout": "O"}
SHAPE_PATTERN = r"^LF{1,8}P?O$"


def session_shapes(events: DataFrame, pattern: str = SHAPE_PATTERN) -> DataFrame:
    """Per session, its event letters in time order and whether they match ``pattern``.

    Signups are ignored. The letters are gathered per session and hour
    bucket, ordered, then joined across buckets, so the sort work is split.
    """
    letter = F.lit(None).cast("string")
    for name, ch in reversed(list(SHAPE_LETTERS.items())):
        letter = F.when(F.col("event_name") == name, F.lit(ch)).otherwise(letter)
    ev = events.where(F.col("event_name") != "signup").select(
        "session_id", "event_ts", "event_id", letter.alias("letter"), utc_bucket("event_ts", DEFAULT_BUCKET_SECONDS).alias("b")
    )
    parts = ev.groupBy("session_id", "b").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("event_ts", "event_id", "letter"))), lambda x: x["letter"]),
            "",
        ).alias("part"),
        F.count(F.lit(1)).alias("n"),
    )
    shapes = parts.groupBy("session_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("b", "part"))), lambda x: x["part"]), ""
        ).alias("shape"),
        F.sum("n").alias("n_events"),
    )
    return shapes.select(
        "session_id", "n_events", "shape", F.coalesce(F.col("shape").rlike(pattern), F.lit(False)).alias("conforms")
    )


def sessionize_by_gap(
    events: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Infer sessions per user from inactivity gaps longer than ``gap_seconds``.

    Events are ordered by (event_ts, event_id). Gaps are first found inside
    (user, time bucket) partitions, giving local segments; segments are then
    ordered per user and merged across bucket borders. Per-user sorting thus
    touches segments, not events.
    """
    ev = events.select(
        "user_id", "event_ts", "event_id", "session_id", utc_bucket("event_ts", bucket_seconds).alias("b")
    )
    w = Window.partitionBy("user_id", "b").orderBy("event_ts", "event_id")
    gap = F.unix_seconds("event_ts") - F.unix_seconds(F.lag("event_ts").over(w))
    local = ev.withColumn("gap_start", F.coalesce((gap > gap_seconds).cast("int"), F.lit(0))).withColumn(
        "seg", F.sum("gap_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    pairs = local.groupBy("user_id", "b", "seg", "session_id").agg(
        F.min("event_ts").alias("s"), F.max("event_ts").alias("t"), F.count(F.lit(1)).alias("n")
    )
    segs = pairs.groupBy("user_id", "b", "seg").agg(F.min("s").alias("s"), F.max("t").alias("t"), F.sum("n").alias("n"))
    w2 = Window.partitionBy("user_id").orderBy("b", "seg")
    prev_t = F.lag("t").over(w2)
    starts = prev_t.isNull() | (F.col("seg") > 0) | ((F.unix_seconds("s") - F.unix_seconds(prev_t)) > gap_seconds)
    numbered = segs.withColumn("starts", starts.cast("long")).withColumn(
        "session_no", F.sum("starts").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    labelled = pairs.join(numbered.select("user_id", "b", "seg", "session_no"), ["user_id", "b", "seg"])
    out = labelled.groupBy("user_id", "session_no").agg(
        F.min("s").alias("start_ts"),
        F.max("t").alias("end_ts"),
        F.sum("n").cast("long").alias("events"),
        F.count_distinct("session_id").alias("source_sessions"),
    )
    return out.select(
        "user_id", F.col("session_no").cast("long").alias("session_no"), "start_ts", "end_ts", "events",
        "source_sessions",
    )


def feature_transitions(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Counts of one feature directly followed by another within a session.

    Only feature-use events take part; other events are skipped, not breaks.
    Consecutive pairs are found within (session, time bucket) partitions; the
    pair crossing each bucket border links the last feature of one non-empty
    bucket to the first of the next.
    """
    fu = with_payload_fields(events.where(F.col("event_name") == "feature_use"), ("feature_name",)).select(
        "session_id", "event_ts", "event_id", "feature_name", utc_bucket("event_ts", bucket_seconds).alias("b")
    )
    w = Window.partitionBy("session_id", "b").orderBy("event_ts", "event_id")
    inner = (
        fu.withColumn("prev_id", F.lag("event_id").over(w))
        .withColumn("from_feature", F.lag("feature_name").over(w))
        .where(F.col("prev_id").isNotNull())
        .select("session_id", "from_feature", F.col("feature_name").alias("to_feature"))
    )
    order = F.struct("event_ts", "event_id")
    edges = fu.groupBy("session_id", "b").agg(
        F.min_by("feature_name", order).alias("first_f"), F.max_by("feature_name", order).alias("last_f")
    )
    w2 = Window.partitionBy("session_id").orderBy("b")
    border = (
        edges.withColumn("prev_b", F.lag("b").over(w2))
        .withColumn("from_feature", F.lag("last_f").over(w2))
        .where(F.col("prev_b").isNotNull())
        .select("session_id", "from_feature", F.col("first_f").alias("to_feature"))
    )
    return inner.unionByName(border).groupBy("from_feature", "to_feature").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("session_id").alias("sessions")
    )
