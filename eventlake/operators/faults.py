"""Fault and retry injection: a repeatable dirty raw table from a clean one.

Every draw is a hash of (seed, purpose, original event id), so the same rows
are damaged and copied on every run and under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.hashing import below_rate, md5_draw
from eventlake.operators.ordering import number_within

BAD_EVENT_TIME = "2026-13-99T99:99:99Z"
PADDED_PLATFORM = " WEB "
RAW_COLUMNS = (
    "event_id", "event_name", "event_time", "user_id", "session_id", "platform", "schema_version", "properties",
    "event_date",
)


def inject_faults(clean: DataFrame, seed: int = 42, rate: float = 0.01) -> DataFrame:
    """Raw envelopes from clean rows, a ``rate`` share of them given one of five faults.

    Kinds (by ``h(kind) mod 5``): 0 NULL user, 1 impossible time, 2 padded
    upper-case platform, 3 upper-case event name, 4 empty event id. The
    row's original id is kept in ``_key`` for later draws.
    """
    key = F.col("event_id")
    hit = below_rate(md5_draw(seed, "fault", key), rate)
    kind = F.when(hit, F.pmod(md5_draw(seed, "kind", key), F.lit(5)))
    return clean.select(
        F.col("event_id").alias("_key"),
        F.when(kind == 4, F.lit("")).otherwise(F.col("event_id")).alias("event_id"),
        F.when(kind == 3, F.upper("event_name")).otherwise(F.col("event_name")).alias("event_name"),
        F.when(kind == 1, F.lit(BAD_EVENT_TIME)).otherwise(F.col("event_time")).alias("event_time"),
        F.when(kind == 0, F.lit(None).cast("long")).otherwise(F.col("user_id")).alias("user_id"),
        "session_id",
        F.when(kind == 2, F.lit(PADDED_PLATFORM)).otherwise(F.col("platform")).alias("platform"),
        "schema_version",
        F.col("properties_json").alias("properties"),
        "event_date",
    )


def inject_retries(raw: DataFrame, seed: int = 42, rate: float = 0.01) -> DataFrame:
    """Append ``floor(n * rate)`` exact copies per day: the rows with smallest ``h(retry)``.

    Only days, hashes and keys are ranked, spread over many tasks
    (:func:`eventlake.operators.ordering.number_within`); the chosen keys are then
    joined back to their rows.
    """
    drawn = raw.select("event_date", md5_draw(seed, "retry", F.col("_key")).alias("_h"), "_key")
    per_day = drawn.groupBy("event_date").agg(F.floor(F.count(F.lit(1)) * F.lit(rate)).cast("long").alias("_k"))
    ranked = number_within(drawn, "event_date", ["_h", "_key"], "_r")
    chosen = ranked.join(per_day, "event_date").where(F.col("_r") <= F.col("_k")).select("event_date", "_key")
    copies = raw.join(chosen, ["event_date", "_key"], "left_semi")
    return raw.select(*RAW_COLUMNS).unionByName(copies.select(*RAW_COLUMNS))


def build_faulty_raw(clean: DataFrame, seed: int = 42, fault_rate: float = 0.01, retry_rate: float = 0.01) -> DataFrame:
    """Faults first, then retry copies of the damaged rows, in the raw envelope."""
    return inject_retries(inject_faults(clean, seed, fault_rate), seed, retry_rate)
