"""Batch jobs that write tables: full clean, upsert, incremental, re-clean, export.

Jobs take input DataFrames or paths and output paths from the caller; they
start Spark actions and return small dictionaries of counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.contract import CLEAN_COLUMNS, V1, Contract
from eventlake.functions.timefmt import utc_date
from eventlake.operators.churn import ChurnError, churn_scores
from eventlake.operators.clean import SURVIVOR_ORDER, clean, keep_survivor, select_clean, valid_clean_rows
from eventlake.operators.erasure import erasure_receipts, events_without_users, lines_without_users
from eventlake.operators.pseudonyms import pseudonymise_events
from eventlake.operators.quality import quarantine_rejects, valid_flag
from eventlake.operators.repair import repair_rejects
from eventlake.operators.subscriptions import plan_history
from eventlake.plans.workspace import checkpointed
from eventlake.sources.clean_table import (
    CHANGE,
    by_day,
    clean_table_exists,
    commit_rows,
    missing_path,
    read_clean,
    read_versions,
    stage_rows,
    staged_rows,
    write_clean,
    write_clean_days,
)

# Up to this many hashed ids that a batch shares with its table are sent to every task.
MAX_SENT_KEYS = 500_000


def run_clean(raw: DataFrame, dst: str, contract: Contract = V1, quarantine_dst: str | None = None) -> dict:
    """Clean ``raw`` envelopes into a new clean table at ``dst``; return stage counts.

    The raw, valid and output counts are observed while the table is
    written, so the input is read once for all of them. The write replaces
    the whole table; rerunning after a failure gives the same table.
    Rejected rows go to ``quarantine_dst`` when given.
    """
    raw_obs, valid_obs, out_obs = Observation("raw"), Observation("valid"), Observation("output")
    counted = raw.observe(raw_obs, F.count(F.lit(1)).alias("n"))
    flagged = valid_flag(counted, contract)
    valid = flagged.where("_valid").observe(valid_obs, F.count(F.lit(1)).alias("n"))
    rows = valid_clean_rows(valid.drop(*[c for c in valid.columns if c.startswith("_")]), contract)
    out = keep_survivor(rows).observe(out_obs, F.count(F.lit(1)).alias("n"))
    write_clean(out, dst)
    counts = {"raw_rows": raw_obs.get["n"], "valid_rows": valid_obs.get["n"], "output_rows": out_obs.get["n"]}
    counts["rejected_rows"] = counts["raw_rows"] - counts["valid_rows"]
    if quarantine_dst is not None:
        quarantine_rejects(raw, contract).write.mode("overwrite").parquet(quarantine_dst)
    return counts


def run_clean_sources(sources: dict[str, DataFrame], dst: str, contract: Contract = V1) -> dict[str, dict]:
    """Clean several raw envelope sources into one clean table at ``dst``.

    Valid rows of all sources compete under one survivor rule (a source
    name breaks only complete ties). Raw and valid counts are observed per
    source on the way in, output counts per source on the winners, all
    during the single write that replaces the whole table.
    """
    tagged, observations = None, {}
    for name, raw in sources.items():
        raw_obs, valid_obs = Observation(f"{name}_raw"), Observation(f"{name}_valid")
        counted = raw.observe(raw_obs, F.count(F.lit(1)).alias("n"))
        rows = valid_clean_rows(counted, contract).observe(valid_obs, F.count(F.lit(1)).alias("n"))
        rows = rows.withColumn("_source", F.lit(name))
        tagged = rows if tagged is None else tagged.unionByName(rows)
        observations[name] = (raw_obs, valid_obs)
    w = Window.partitionBy("event_id").orderBy(*[F.col(c).asc_nulls_last() for c in SURVIVOR_ORDER], F.col("_source"))
    winners = tagged.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
    out_obs = Observation("output")
    winners = winners.observe(out_obs, *[F.count_if(F.col("_source") == n).alias(n) for n in sources])
    write_clean(winners, dst)
    report = {}
    for name, (raw_obs, valid_obs) in observations.items():
        report[name] = {
            "raw_rows": raw_obs.get["n"],
            "valid_rows": valid_obs.get["n"],
            "output_rows": out_obs.get[name],
        }
    return report


def upsert_clean(spark: SparkSession, table_path: str, new_rows: DataFrame, one_per_id: bool = False) -> dict:
    """Upsert clean-shaped ``new_rows`` into the clean table at ``table_path``.

    Per event_id the survivor over the stored version(s) and the new copies
    wins. New rows are added to their days and replaced ones struck out, so stored days
    are not rewritten; readers see the whole change at once, and an id stored more than once is repaired.
    Re-applying the same rows changes nothing. ``one_per_id`` says that ``new_rows`` repeat no id,
    which saves choosing among them. Returns inserted and replaced
    id counts and the days that gained or lost a row.
    """
    new_rows = select_clean(new_rows)
    stored = read_versions(spark, table_path)
    try:
        change = stage_rows(new_rows if one_per_id else keep_survivor(new_rows), table_path)
        new = staged_rows(spark, table_path, change)
        gained = {r["event_date"]: r["n"] for r in new.groupBy("event_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    except AnalysisException as exc:
        if not missing_path(exc):
            raise
        gained = {}
    if not gained:
        return {"inserted": 0, "replaced": 0, "days": []}
    inserted, replaced, days, gone, again = sum(gained.values()), 0, set(), None, None
    ranked = None if stored is None else _repeated_versions(stored, new)
    if ranked is not None:
        first, struck = F.col("_rank") == 1, (F.col("_rank") > 1) | (F.col("_stored") > 0) & (F.col("_n_stored") > 1)
        is_new = F.col("_stored") == 0
        per_day = ranked.groupBy("event_date").agg(
            F.count_if(is_new).alias("met"),
            F.count_if(is_new & ~first).alias("lost"),
            F.count_if(first & (is_new | (F.col("_n_stored") > 1))).alias("replaced"),
            F.count_if(~is_new & struck).alias("struck"),
        ).collect()
        for r in per_day:
            inserted, replaced = inserted - r["met"], replaced + r["replaced"]
            if r["lost"]:
                gained[r["event_date"]] -= r["lost"]
            if r["struck"]:
                days.add(r["event_date"])
        gone, again = ranked.where(struck), ranked.where(first & ~is_new & struck)
    days |= {day for day, n in gained.items() if n}
    if days:
        commit_rows(spark, table_path, change, gone, again)
    return {"inserted": inserted, "replaced": replaced, "days": sorted(days)}


def _repeated_versions(stored: DataFrame, new: DataFrame) -> DataFrame | None:
    """All versions of the ids that are both in ``stored`` and in ``new``, ranked per id; None without such ids.

    Ids first meet as hashes, so that little of each stored row is shuffled; full
    rows are then read only from the days and changes that hold a copy. The hashes have
    64 bits: shorter ones of different ids soon meet in every day of a large table.
    """
    key = F.xxhash64("event_id").alias("_key")
    met = checkpointed(
        stored.select("event_date", CHANGE, key).join(new.select(key).hint("shuffle_hash"), "_key", "left_semi").distinct()
    )
    hit = met.groupBy("event_date", CHANGE).agg(F.count(F.lit(1)).alias("n")).collect()
    if not hit:
        return None
    days, changes = {r["event_date"] for r in hit}, {r[CHANGE] for r in hit}
    keys = met.select("_key").distinct()
    keys = F.broadcast(keys) if sum(r["n"] for r in hit) <= MAX_SENT_KEYS else keys
    old = stored.where(F.col("event_date").isin(days) & F.col(CHANGE).isin(changes)).withColumn("_stored", F.lit(1))
    versions = old.unionByName(new.withColumn("_stored", F.lit(0))).withColumn("_key", key).join(keys, "_key", "left_semi")
    w = Window.partitionBy("event_id")
    order = [F.col(c).asc_nulls_last() for c in SURVIVOR_ORDER] + [F.col("_stored").desc()]
    ranked = versions.withColumns(
        {"_n_stored": F.sum("_stored").over(w), "_n": F.count(F.lit(1)).over(w), "_rank": F.row_number().over(w.orderBy(*order))}
    )
    return checkpointed(ranked.where((F.col("_n_stored") > 0) & (F.col("_n") > F.col("_n_stored"))))


def merge_batch(spark: SparkSession, table_path: str, raw_batch: DataFrame, contract: Contract = V1) -> dict:
    """Upsert the valid rows of a raw envelope batch into a clean table."""
    return upsert_clean(spark, table_path, valid_clean_rows(raw_batch, contract))


def _committed_batches(spark: SparkSession, log_path: str) -> set[str]:
    try:
        rows = spark.read.schema("batch string").json(log_path).collect()
    except AnalysisException as exc:
        if missing_path(exc):
            return set()
        raise
    return {r["batch"] for r in rows}


def _commit(spark: SparkSession, log_path: str, batch: str, counts: dict) -> None:
    row = [(batch, int(counts["inserted"]), int(counts["replaced"]))]

    spark.createDataFrame(row, "batch string, inserted long, replaced long").coalesce(1).write.mode("append").json(log_path)


def _utc_midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def incremental_clean(
    spark: SparkSession, raw: DataFrame, table_path: str, log_path: str, contract: Contract = V1
) -> list[dict]:
    """Clean ``raw`` batch by batch in arrival order (UTC day of ``received_at``).

    After each batch is merged into the clean table its name is appended to
    the commit log at ``log_path``. A restarted job skips committed batches
    and resumes at the first uncommitted one; since merging is idempotent, a
    batch interrupted after its table write but before its commit is simply
    applied again with no effect. Each batch is a range of ``received_at``, which
    the scan can prune; rows without a receipt time form the last batch,
    ``unknown``. Returns one count record per batch run.
    """
    arrival = F.col("received_at")
    days = {r[0] for r in raw.select(utc_date("received_at")).distinct().collect()}
    batches = {d.isoformat(): (arrival >= _utc_midnight(d)) & (arrival < _utc_midnight(d + dt.timedelta(days=1))) for d in sorted(days - {None})}
    if None in days:
        batches["unknown"] = arrival.isNull()
    done = _committed_batches(spark, log_path)
    report = []
    for b, rows in batches.items():
        if b in done:
            continue
        counts = merge_batch(spark, table_path, raw.where(rows), contract)
        _commit(spark, log_path, b, counts)
        report.append({"batch": b, "inserted": counts["inserted"], "replaced": counts["replaced"]})
    return report


def reclean_days(
    spark: SparkSession, raw: DataFrame, table_path: str, first_day: dt.date, last_day: dt.date, contract: Contract = V1
) -> DataFrame:
    """Rebuild the clean table's days ``first_day..last_day`` from all of ``raw``.

    Duplicates are resolved over the whole raw input, so a copy filed in
    another folder or timed outside the range still competes. Only the
    partitions inside the range are replaced; a day in the range that no
    longer has any row is emptied. Returns
    the rows of the range as stored afterwards.
    """
    in_range_rows = F.col("event_date").between(F.lit(first_day), F.lit(last_day))
    days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    rows = keep_survivor(valid_clean_rows(raw, contract)).where(in_range_rows)
    write_clean_days(rows, table_path, days)
    return read_clean(spark, table_path).where(in_range_rows)


def replay_quarantine(
    spark: SparkSession, quarantine: DataFrame, table_path: str, remaining_dst: str, contract: Contract = V1
) -> dict:
    """Add repairable quarantined rows to the clean table and keep the others quarantined.

    Only ids that the table lacks are added; its other rows stay unchanged.
    Rows that still fail a rule are written to ``remaining_dst`` as they were
    landed, with the rules that they still break. ``quarantine`` must not read
    from that folder, so a rerun after a stop ends in the same tables.
    """
    landed = quarantine.drop("reasons")
    recovered = clean(repair_rejects(landed, contract), contract)
    if clean_table_exists(spark, table_path):
        recovered = recovered.join(read_clean(spark, table_path).select("event_id"), "event_id", "left_anti")
    counts = upsert_clean(spark, table_path, recovered)
    original = F.struct(*landed.columns)
    still = quarantine_rejects(repair_rejects(landed.withColumn("_landed", original), contract), contract)
    remaining = Observation("remaining")
    (
        still.select("_landed.*", "reasons")
        .observe(remaining, F.count(F.lit(1)).alias("n"))
        .write.mode("overwrite").parquet(remaining_dst)
    )
    return {"recovered": counts["inserted"], "remaining": remaining.get["n"]}


def erase_users(
    requests: DataFrame,
    clean_table: DataFrame,
    events: DataFrame,
    lines: DataFrame,
    clean_dst: str,
    events_dst: str,
    lines_dst: str,
    receipts_dst: str,
) -> None:
    """Write the clean table and both raw channels without the requested users' rows.

    All other rows are copied unchanged. The new tables go to folders of their
    own and the inputs stay as they are until the caller retires them, so a
    rerun after a stop completes the same erasure. Receipts are written last:
    a complete receipts folder means a complete erasure.
    """
    write_clean(events_without_users(clean_table, requests), clean_dst)
    for rows, dst in ((events_without_users(events, requests), events_dst), (lines_without_users(lines, requests), lines_dst)):
        by_day(rows).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("event_date").parquet(dst)
    erasure_receipts(requests, clean_table, events, lines).write.mode("overwrite").parquet(receipts_dst)


def write_plan_history(events: DataFrame, dst: str) -> None:
    """Write which plan each user held when, as a table that other jobs can join."""
    plan_history(events).write.mode("overwrite").parquet(dst)


def share_events(events: DataFrame, secret: bytes, dst: str) -> None:
    """Write a pseudonymised copy of clean ``events``, by day, to a folder of its own.

    The folder can be opened to readers who may not see the clean table. The
    secret is written nowhere; with the same one, later copies have the same keys.
    """
    rows = by_day(pseudonymise_events(events, secret))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("event_date").parquet(dst)


def score_churn(events: DataFrame, at: dt.datetime, dst: str) -> ChurnError:
    """Write each recently active user's churn probability; return the error on users not learned from."""
    scores, error = churn_scores(events, at)
    scores.write.mode("overwrite").parquet(dst)
    return error
