"""Jobs that write tables: full clean, upsert, incremental, re-clean, export."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from eventlake.contract import CLEAN_COLUMNS
from eventlake.operators.clean import clean
from eventlake.plans import jobs, reports
from eventlake.plans.inputs import history, landed
from eventlake.sources.clean_table import read_clean
from eventlake.sources.jsonl import parse_lines, read_jsonl, write_jsonl_by_day


def _same(a, b) -> bool:
    a, b = a.select(*CLEAN_COLUMNS), b.select(*CLEAN_COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_run_clean_writes_table_and_counts(spark, tiny_dir, scratch):
    dst = os.path.join(scratch, "clean")
    counts = jobs.run_clean(landed(spark, tiny_dir), dst, quarantine_dst=os.path.join(scratch, "quarantine"))
    expected = reports.clean_stage_counts(spark, tiny_dir).first().asDict()
    assert counts == expected
    table = read_clean(spark, dst)
    assert _same(table, reports.clean_events(spark, tiny_dir))
    assert set(os.listdir(dst)) >= {"event_date=2026-02-01"}
    q = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert q.count() == counts["rejected_rows"]
    # A rerun replaces the table with the same content.
    snapshot = sorted(tuple(r) for r in table.collect())
    jobs.run_clean(landed(spark, tiny_dir), dst)
    assert sorted(tuple(r) for r in read_clean(spark, dst).collect()) == snapshot


def test_upsert_equals_merge_and_is_idempotent(spark, tiny_dir, scratch):
    dst = os.path.join(scratch, "clean")
    jobs.upsert_clean(spark, dst, history(spark, tiny_dir))
    batch = landed(spark, tiny_dir)
    first = jobs.merge_batch(spark, dst, batch)
    assert first["inserted"] > 0
    assert _same(read_clean(spark, dst), reports.merge_into_history(spark, tiny_dir))
    again = jobs.merge_batch(spark, dst, batch)
    assert again == {"inserted": 0, "replaced": 0, "days": []}


def test_upsert_split_batches_in_any_order(spark, tiny_dir, scratch):
    dst = os.path.join(scratch, "clean")
    jobs.upsert_clean(spark, dst, history(spark, tiny_dir))
    batch = landed(spark, tiny_dir)
    halves = [batch.where(F.hash("event_id", "received_at") % 2 == 0), batch.where(F.hash("event_id", "received_at") % 2 != 0)]
    for part in reversed(halves):
        jobs.merge_batch(spark, dst, part)
    assert _same(read_clean(spark, dst), reports.merge_into_history(spark, tiny_dir))


def test_incremental_resumes_without_repeating(spark, tiny_dir, scratch):
    dst, log = os.path.join(scratch, "clean"), os.path.join(scratch, "commits")
    raw = landed(spark, tiny_dir)
    first_days = raw.where(F.col("received_at") < F.lit(datetime.datetime(2026, 2, 10)))
    done = jobs.incremental_clean(spark, first_days, dst, log)
    assert done and all(r["batch"] < "2026-02-10" for r in done)
    rest = jobs.incremental_clean(spark, raw, dst, log)
    assert {r["batch"] for r in rest}.isdisjoint({r["batch"] for r in done})
    assert _same(read_clean(spark, dst), clean(raw))
    assert jobs.incremental_clean(spark, raw, dst, log) == []


def test_reclean_day_range_touches_only_the_range(spark, tiny_dir, scratch):
    dst = os.path.join(scratch, "clean")
    jobs.run_clean(landed(spark, tiny_dir), dst)
    before = {d: sorted(os.listdir(os.path.join(dst, d))) for d in os.listdir(dst) if d.startswith("event_date=")}
    first, last = datetime.date(2026, 2, 10), datetime.date(2026, 2, 12)
    rows = jobs.reclean_days(spark, landed(spark, tiny_dir), dst, first, last)
    assert _same(rows, reports.reclean_day_range(spark, tiny_dir))
    after = {d: sorted(os.listdir(os.path.join(dst, d))) for d in os.listdir(dst) if d.startswith("event_date=")}
    for d, files in before.items():
        day = datetime.date.fromisoformat(d.split("=")[1])
        if not (first <= day <= last):
            assert after[d] == files


def test_export_round_trip(spark, tiny_dir, scratch):
    out = os.path.join(scratch, "raw")
    write_jsonl_by_day(history(spark, tiny_dir), out)
    days = [d for d in os.listdir(out) if d.startswith("event_date=")]
    for d in days:
        files = [f for f in os.listdir(os.path.join(out, d)) if not f.startswith((".", "_"))]
        assert len(files) == 1
    lines = read_jsonl(spark, out)
    assert _same(clean(parse_lines(lines)), history(spark, tiny_dir))
    numbered = reports.export_raw_jsonl(spark, tiny_dir)
    written = lines.groupBy("event_date").count().collect()
    per_day = dict(numbered.groupBy("event_date").agg(F.max("line_no")).collect())
    assert all(per_day[r["event_date"]] == r["count"] for r in written)


def test_reclean_empties_a_day_that_lost_all_rows(spark, tiny_dir, scratch):
    dst = os.path.join(scratch, "clean")
    raw = landed(spark, tiny_dir)
    jobs.run_clean(raw, dst)
    day = datetime.date(2026, 2, 11)
    assert read_clean(spark, dst).where(F.col("event_date") == day).count() > 0
    # The same landed rows without any event timed on that day.
    without = raw.where(~F.col("event_time").startswith("2026-02-11") | F.col("event_time").isNull())
    first, last = datetime.date(2026, 2, 10), datetime.date(2026, 2, 12)
    rows = jobs.reclean_days(spark, without, dst, first, last)
    assert rows.where(F.col("event_date") == day).count() == 0
    # The rows of the version before stay on disk, but no reader finds the day.
    assert day not in {r[0] for r in read_clean(spark, dst).select("event_date").distinct().collect()}
    assert read_clean(spark, dst).where(F.col("event_date") == datetime.date(2026, 2, 20)).count() > 0


def _land_lines(spark, folder, out):
    """Write event_lines back as day-folder JSON Lines files."""
    from eventlake.sources.tables import read_table

    lines = read_table(spark, folder, "event_lines")
    (
        lines.repartition("event_date", "file_name")
        .sortWithinPartitions("event_date", "file_name", "line_no")
        .select("event_date", "line")
        .write.partitionBy("event_date")
        .text(out)
    )


def test_jsonl_job_counts_malformed_lines(spark, tiny_dir, scratch):
    raw_dir, dst = os.path.join(scratch, "raw"), os.path.join(scratch, "clean")
    _land_lines(spark, tiny_dir, raw_dir)
    counts = jobs.run_clean(parse_lines(read_jsonl(spark, raw_dir)), dst)
    n_lines = spark.read.parquet(f"{tiny_dir}/event_lines.parquet").count()
    assert counts["raw_rows"] == n_lines
    assert _same(read_clean(spark, dst), reports.clean_events_jsonl(spark, tiny_dir))


def test_clean_all_sources_job(spark, tiny_dir, scratch):
    from eventlake.plans.inputs import parsed_lines

    dst = os.path.join(scratch, "clean")
    report = jobs.run_clean_sources(
        {"envelopes": landed(spark, tiny_dir), "lines": parsed_lines(spark, tiny_dir)}, dst
    )
    table = read_clean(spark, dst)
    assert _same(table, reports.clean_all_sources(spark, tiny_dir))
    assert report["envelopes"]["output_rows"] + report["lines"]["output_rows"] == table.count()
    assert report["envelopes"]["raw_rows"] == landed(spark, tiny_dir).count()
    assert report["lines"]["raw_rows"] == spark.read.parquet(f"{tiny_dir}/event_lines.parquet").count()


def test_upsert_rewrites_only_changed_days(spark, tiny_dir, scratch):
    dst = os.path.join(scratch, "clean")
    jobs.upsert_clean(spark, dst, history(spark, tiny_dir))

    def listing():
        return {d: sorted(os.listdir(os.path.join(dst, d))) for d in os.listdir(dst) if d.startswith("event_date=")}

    before = listing()
    result = jobs.merge_batch(spark, dst, landed(spark, tiny_dir).where(F.col("event_time").startswith("2026-02-02")))
    changed = {f"event_date={d.isoformat()}" for d in result["days"]}
    after = listing()
    assert changed
    for d, files in before.items():
        if d not in changed:
            assert after[d] == files


def test_export_line_numbers_equal_per_day_ranking(spark, small_dir):
    from pyspark.sql import Window

    from eventlake.sources.jsonl import envelope_line, lines_by_day

    h = history(spark, small_dir)
    got = lines_by_day(h)
    w = Window.partitionBy("event_date").orderBy("event_time", "event_id")
    exp = h.select("event_date", F.row_number().over(w).cast("long").alias("line_no"), envelope_line().alias("line"))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
