"""Command line for the batch jobs and reports.

Run it as ``python -m eventlake ...`` where PySpark is configured, or on a
cluster as ``spark-submit --py-files eventlake.zip eventlake/__main__.py ...``.
Examples::

    python -m eventlake clean --source landed/app_events --dest clean/events \\
        --quarantine clean/quarantine
    python -m eventlake clean --jsonl raw/events --dest clean/events
    python -m eventlake merge --source landed/batch --dest clean/events
    python -m eventlake incremental --source landed/app_events --dest clean/events \\
        --log clean/_commits
    python -m eventlake reclean --source landed/app_events --dest clean/events \\
        --first 2026-02-10 --last 2026-02-12
    python -m eventlake export --source clean/events --dest raw/export
    python -m eventlake report daily_active_users --tables /data/tables --dest out/dau
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from eventlake.plans import jobs, reports
from eventlake.sources.clean_table import read_clean
from eventlake.sources.jsonl import parse_lines, read_jsonl, write_jsonl_by_day


def _raw(spark: SparkSession, args):
    if getattr(args, "jsonl", None):
        return parse_lines(read_jsonl(spark, args.jsonl))
    return spark.read.parquet(args.source)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="eventlake", description="Batch jobs and reports for app event logs.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("clean", "merge", "incremental", "reclean"):
        p = sub.add_parser(name)
        src = p.add_mutually_exclusive_group(required=True)
        src.add_argument("--source", help="Parquet table of raw envelopes")
        src.add_argument("--jsonl", help="folder of event_date=YYYY-MM-DD JSON Lines files")
        p.add_argument("--dest", required=True, help="clean table folder")
        if name == "clean":
            p.add_argument("--quarantine", help="folder for rejected rows")
        if name == "incremental":
            p.add_argument("--log", required=True, help="commit log folder")
        if name == "reclean":
            p.add_argument("--first", required=True, type=dt.date.fromisoformat)
            p.add_argument("--last", required=True, type=dt.date.fromisoformat)
    p = sub.add_parser("export")
    p.add_argument("--source", required=True, help="clean table folder")
    p.add_argument("--dest", required=True, help="JSON Lines output folder")
    p = sub.add_parser("report")
    p.add_argument("name", help="report name, e.g. daily_active_users")
    p.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    p.add_argument("--dest", required=True, help="Parquet output folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"eventlake-{args.command}").getOrCreate()
    if args.command == "clean":
        result = jobs.run_clean(_raw(spark, args), args.dest, quarantine_dst=args.quarantine)
    elif args.command == "merge":
        result = jobs.merge_batch(spark, args.dest, _raw(spark, args))
        result["days"] = [d.isoformat() for d in result["days"]]
    elif args.command == "incremental":
        result = jobs.incremental_clean(spark, _raw(spark, args), args.dest, args.log)
    elif args.command == "reclean":
        result = {"rows": jobs.reclean_days(spark, _raw(spark, args), args.dest, args.first, args.last).count()}
    elif args.command == "export":
        write_jsonl_by_day(read_clean(spark, args.source), args.dest)
        result = {"written": args.dest}
    else:
        report = getattr(reports, args.name, None)
        if report is None or args.name.startswith("_"):
            parser.error(f"unknown report: {args.name}")
        report(spark, args.tables).write.mode("overwrite").parquet(args.dest)
        result = {"written": args.dest}
    print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()
