"""Exact positions within groups without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.plans.workspace import checkpointed


def number_within(df: DataFrame, group, order: list[str], name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based position of each row in its ``group`` by ``order``.

    ``group`` is a column name or a list of them.

    Rows are range-partitioned and sorted on (group, order), so a large group
    spans many tasks. Each (partition, group) run is counted; a prefix sum
    over those few counts gives every run's first position, and the read
    position inside the run gives the rest. The tagged rows are materialised
    once in the session's checkpoint folder, because range bounds are
    sampled per execution. ``order`` must make positions unique (end it with
    a key). Rows with a null group form a group of their own.
    """
    groups = [group] if isinstance(group, str) else list(group)
    keys = [*groups, *order]
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    tagged = checkpointed(tagged)
    runs = tagged.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    same = F.col("_part") == F.col("_in_part")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    offsets = offsets.withColumnsRenamed({"_part": "_in_part"} | {g: f"_of_{g}" for g in groups})
    out = tagged.join(offsets, same).withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("long")
    )
    return out.drop("_part", "_in_part", "_pos", "_first", "_offset", *[f"_of_{g}" for g in groups])
