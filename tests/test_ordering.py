"""Positions within groups for a hot group that spans many tasks."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlake.operators.ordering import number_within


def test_number_within_matches_row_number(spark):
    # One hot group holds most rows; ties on the value are broken by the key.
    rows = [("hot", i % 37, f"k{i:05d}") for i in range(3000)]
    rows += [("small", i, f"s{i}") for i in range(5)] + [("one", 0, "x")]
    df = spark.createDataFrame(rows, "g string, v int, key string")
    got = number_within(df, "g", ["v", "key"], "pos")
    w = Window.partitionBy("g").orderBy("v", "key")
    exp = df.withColumn("pos", F.row_number().over(w).cast("long"))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    parts = df.repartitionByRange(spark.sparkContext.defaultParallelism, "g", "v", "key")
    assert parts.where(F.col("g") == "hot").select(F.spark_partition_id()).distinct().count() > 1
