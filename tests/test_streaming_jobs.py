"""Streaming cleaning across a restart: nothing lost, nothing applied twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventlake.contract import CLEAN_COLUMNS
from eventlake.functions.timefmt import utc_date
from eventlake.plans import reports
from eventlake.plans.inputs import landed
from eventlake.sources.clean_table import read_clean
from eventlake.streaming.clean_stream import landed_stream, read_quarantine, start_clean_stream


def _land(raw, path, days):
    for day in days:
        raw.where(F.col("_arrival") == F.lit(day)).drop("_arrival").coalesce(1).write.mode("append").parquet(path)


def test_clean_stream_restarts_from_checkpoint(spark, tiny_dir, scratch):
    raw = landed(spark, tiny_dir).withColumn("_arrival", utc_date("received_at"))
    days = sorted(r[0] for r in raw.select("_arrival").distinct().collect())
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "clean")
    quarantine, ckpt = os.path.join(scratch, "quarantine"), os.path.join(scratch, "checkpoint")
    half = len(days) // 2
    _land(raw, landing, days[:half])
    start_clean_stream(spark, landed_stream(spark, landing, 3), table, ckpt, quarantine).awaitTermination()
    first = read_clean(spark, table).count()
    _land(raw, landing, days[half:])
    start_clean_stream(spark, landed_stream(spark, landing, 3), table, ckpt, quarantine).awaitTermination()
    final = read_clean(spark, table).select(*CLEAN_COLUMNS)
    expected = reports.clean_events(spark, tiny_dir)
    assert 0 < first < final.count()
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0
    q = read_quarantine(spark, quarantine)
    exp_q = reports.quarantine_rejects(spark, tiny_dir)
    assert q.exceptAll(exp_q).count() == 0 and exp_q.exceptAll(q).count() == 0
