"""The command line runs the jobs and writes reports."""

from __future__ import annotations

import json
import os

from eventlake.__main__ import main
from eventlake.plans import reports
from eventlake.sources.clean_table import read_clean


def test_clean_and_report_from_the_command_line(spark, tiny_dir, scratch, capsys):
    dest = os.path.join(scratch, "clean")
    main(["clean", "--source", f"{tiny_dir}/app_events.parquet", "--dest", dest])
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts == reports.clean_stage_counts(spark, tiny_dir).first().asDict()
    assert read_clean(spark, dest).count() == counts["output_rows"]
    out = os.path.join(scratch, "dau")
    main(["report", "daily_active_users", "--tables", tiny_dir, "--dest", out])
    got = spark.read.parquet(out)
    exp = reports.daily_active_users(spark, tiny_dir)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
