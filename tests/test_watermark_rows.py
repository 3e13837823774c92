"""Watermarks of a micro-batch. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlake.operators import clean
from eventlake.streaming import metrics
from eventlake.streaming.clean_stream import LANDED_SCHEMA


def _rows(spark):
    """One row a minute; every tenth is two days older than the others."""
    minute = F.col("id") * 60
    return spark.range(200).select(
        F.col("id"),
        F.timestamp_seconds(F.lit(1_770_000_000) + minute).alias("received_at"),
        F.timestamp_seconds(F.lit(1_770_000_000) + minute - F.when(F.col("id") % 10 == 5, 172_800).otherwise(0)).alias("event_ts"),
    )


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_rows_are_read_once_after_the_maxima(spark, capsys):
    assert _plan(metrics.watermark_rows(_rows(spark), None), capsys).count("Range (") == 1


def test_rows_are_not_shuffled_for_few_instants(spark, capsys, monkeypatch):
    monkeypatch.setattr(metrics, "MAX_SENT_INSTANTS", 200)
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = metrics.watermark_rows(_rows(spark), None)
        assert "BroadcastHashJoin [received_at" in _plan(sent, capsys)
        monkeypatch.setattr(metrics, "MAX_SENT_INSTANTS", 199)
        shuffled = metrics.watermark_rows(_rows(spark), None)
        assert "BroadcastHashJoin [received_at" not in _plan(shuffled, capsys)
        late = sorted(r.id for r in sent.where("_late").collect())
        assert late == list(range(5, 200, 10))
        assert sorted(sent.collect()) == sorted(shuffled.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def _batch(spark, reads, *events):
    """Raw logins of (id, day, hour, day of receipt); every row read adds one to ``reads``."""
    rows = [
        (i, "login", f"2026-02-{day:02}T{hour:02}:00:00Z", 1, "s", "web", 1, "{}", dt.date(2026, 2, day), dt.datetime(2026, 2, received, 23))
        for i, day, hour, received in events
    ]

    def read(row):
        reads.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(read), LANDED_SCHEMA)


@pytest.mark.parametrize("most_sent", [0, 10])
def test_a_batch_is_read_once(spark, scratch, monkeypatch, most_sent):
    monkeypatch.setattr(clean, "MAX_SENT_REPEATED", most_sent)
    reads = spark.sparkContext.accumulator(0)
    batch = _batch(spark, reads, ("a", 5, 10, 5), ("a", 5, 9, 5), ("b", 5, 10, 5), ("c", 9, 10, 9), ("late", 6, 1, 10), ("b", 5, 8, 10))
    metrics.hourly_counts_batch(spark, batch, 0, scratch)
    assert reads.value == 6
    counts = {(r.window_start.day, r.window_start.hour): r.events for r in metrics.read_hourly_counts(spark, scratch).collect()}
    assert counts == {(5, 9): 1, (5, 10): 1, (9, 10): 1}
    assert sorted(r.event_id for r in metrics.read_late_drops(spark, scratch).collect()) == ["b", "late"]


def test_only_rows_of_repeated_ids_are_split_off(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), (None, 4), (None, 5), ("c", 6)], "event_id string, n int")
    single, repeated = clean.split_repeated(rows)
    assert sorted(r.n for r in single.collect()) == [2, 6]
    assert sorted(r.n for r in repeated.collect()) == [1, 3, 4, 5]
