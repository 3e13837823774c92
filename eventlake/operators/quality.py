"""Data-quality reports on raw landed events and on an existing clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.contract import RULE_NAMES, V1, Contract
from eventlake.functions.jsontext import canonical_json
from eventlake.functions.timefmt import parse_event_time, seconds_between, utc_date
from eventlake.operators.clean import (
    failed_rules,
    is_valid,
    non_blank,
    one_of,
    rule_columns,
    standardize,
    strip_spaces_lower,
)


def _checked(raw: DataFrame, contract: Contract) -> DataFrame:
    """Raw rows with normalised copies of the checked fields under private names."""
    return raw.withColumns(
        {
            "_event_name": strip_spaces_lower("event_name"),
            "_platform": strip_spaces_lower("platform"),
            "_event_ts": parse_event_time("event_time", contract),
        }
    )


# Where the checked copies of the normalised fields live during a report.
_PRIVATE = {"event_name": "_event_name", "platform": "_platform", "event_ts": "_event_ts"}


def quarantine_rejects(raw: DataFrame, contract: Contract = V1) -> DataFrame:
    """Every raw row that fails a rule, unchanged, with the failed rule names in order."""
    out = _checked(raw, contract).withColumn("reasons", failed_rules(contract, **_PRIVATE))
    return out.where(F.size("reasons") > 0).select(*raw.columns, "reasons")


def valid_flag(raw: DataFrame, contract: Contract = V1) -> DataFrame:
    """Raw rows with a boolean ``_valid`` and the parsed ``_event_ts``."""
    return _checked(raw, contract).withColumn("_valid", is_valid(contract, **_PRIVATE))


def rule_violation_counts(raw: DataFrame, contract: Contract = V1) -> DataFrame:
    """Rows failing each rule (all rules listed, zero included), in one pass."""
    rules = rule_columns(contract, **_PRIVATE)
    agg = _checked(raw, contract).agg(*[F.count_if(~rules[n]).alias(n) for n in RULE_NAMES])
    pairs = ", ".join(f"'{n}', `{n}`" for n in RULE_NAMES)
    return agg.selectExpr(f"stack({len(RULE_NAMES)}, {pairs}) as (rule, rows_failed)")


def stage_counts(raw: DataFrame, contract: Contract = V1) -> DataFrame:
    """Raw, valid, rejected and output (distinct valid ids) row counts in one pass."""
    v = valid_flag(raw, contract)
    agg = v.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("_valid").alias("valid_rows"),
        F.count_distinct(F.when(F.col("_valid"), F.col("event_id"))).alias("output_rows"),
    )
    return agg.select(
        "raw_rows", "valid_rows", (F.col("raw_rows") - F.col("valid_rows")).alias("rejected_rows"), "output_rows"
    )


def rows_per_day(raw: DataFrame, day: str = "event_date") -> DataFrame:
    """Rows landed per day folder, copies and bad rows included."""
    return raw.groupBy(day).agg(F.count(F.lit(1)).alias("rows"))


def daily_quality_report(raw: DataFrame, contract: Contract = V1) -> DataFrame:
    """Per landing folder: raw, valid, rejected, repeated and misfiled rows.

    Identical rows are first collapsed with their multiplicity (a map-side
    combined aggregation over all columns); the per-folder figures are then
    summed from that much smaller set.
    """
    cols = raw.columns
    grouped = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    v = valid_flag(grouped, contract)
    misfiled = F.col("_valid") & (utc_date("_event_ts") != F.col("event_date"))
    out = v.groupBy("event_date").agg(
        F.sum("_copies").alias("raw_rows"),
        F.sum(F.when(F.col("_valid"), F.col("_copies")).otherwise(0)).alias("valid_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(misfiled, F.col("_copies")).otherwise(0)).alias("misfiled_rows"),
    )
    return out.select(
        "event_date",
        F.col("raw_rows").cast("long").alias("raw_rows"),
        F.col("valid_rows").cast("long").alias("valid_rows"),
        (F.col("raw_rows") - F.col("valid_rows")).cast("long").alias("rejected_rows"),
        (F.col("raw_rows") - F.col("_distinct")).cast("long").alias("repeat_rows"),
        F.col("misfiled_rows").cast("long").alias("misfiled_rows"),
    )


def late_arrivals(raw: DataFrame, contract: Contract = V1) -> DataFrame:
    """Per UTC event day of valid rows: other-folder rows, day-late rows, worst delay."""
    v = standardize(raw, contract).where(is_valid(contract))
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_ts")
    return v.groupBy(utc_date("event_ts").alias("event_day")).agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_if(F.col("event_date") != utc_date("event_ts")).alias("other_folder_rows"),
        F.count_if(delay_us >= F.lit(86400 * 1_000_000)).alias("late_rows"),
        F.max(seconds_between("received_at", "event_ts")).alias("max_delay_s"),
    )


def duplicate_report(raw: DataFrame, contract: Contract = V1) -> DataFrame:
    """Event ids with two or more valid copies: copies, distinct versions, folders, receipt span.

    Repeated ids are found from the ids alone. Payloads are parsed, and the
    distinct counts taken, only for the rows of those ids.
    """
    std = standardize(raw, contract).where(is_valid(contract))
    repeated = std.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("event_id")
    clean_shape = std.join(repeated, "event_id", "left_semi").withColumns(
        {"_clean_date": utc_date("event_ts"), "_pj": canonical_json("properties")}
    )
    version = F.struct(
        "event_name", "event_time", "event_ts", "_clean_date", "user_id", "session_id", "platform",
        "schema_version", "_pj",
    )
    return clean_shape.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("versions"),
        F.count_distinct("event_date").alias("folders"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


AUDIT_CHECKS = (
    "duplicate_event_id",
    "blank_event_id",
    "blank_session_id",
    "null_user_id",
    "bad_event_name",
    "bad_platform",
    "bad_schema_version",
    "event_ts_mismatch",
    "event_date_mismatch",
    "properties_not_canonical",
)


def audit_clean_contract(clean: DataFrame, contract: Contract = V1) -> DataFrame:
    """Violations of each clean-zone promise; all ten checks always reported.

    Duplicate ids are counted from per-id counts (one aggregation); every
    other check is a row predicate summed in a single pass.
    """
    fails = {
        "blank_event_id": ~non_blank("event_id"),
        "blank_session_id": ~non_blank("session_id"),
        "null_user_id": F.col("user_id").isNull(),
        "bad_event_name": ~one_of("event_name", contract.event_names),
        "bad_platform": ~one_of("platform", contract.platforms),
        "bad_schema_version": ~F.coalesce(F.col("schema_version") == contract.version, F.lit(False)),
        "event_ts_mismatch": ~F.coalesce(F.col("event_ts") == parse_event_time("event_time", contract), F.lit(False)),
        "event_date_mismatch": ~F.coalesce(F.col("event_date") == utc_date("event_ts"), F.lit(False)),
        "properties_not_canonical": F.col("properties_json").isNotNull()
        & ~F.coalesce(F.col("properties_json") == canonical_json("properties_json"), F.lit(False)),
    }
    per_id = clean.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(c).alias(k) for k, c in fails.items()]
    )
    agg = per_id.agg(
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("duplicate_event_id"),
        *[F.sum(k).alias(k) for k in fails],
    )
    pairs = ", ".join(f"'{n}', cast(coalesce(`{n}`, 0) as bigint)" for n in AUDIT_CHECKS)
    return agg.selectExpr(f"stack({len(AUDIT_CHECKS)}, {pairs}) as (check_name, violations)")
