"""Scratch folders for jobs, placed in the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the session's ``spark.checkpoint.dir``.

    The checkpoint folder is the shared, fault-tolerant location the cluster
    names for lineage cuts; jobs that need scratch tables use it too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    return os.path.join(root, f"eventlake-{name}-{uuid.uuid4().hex[:12]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder named by ``spark.checkpoint.dir``.

    The folder is read from the session; when the context has no checkpoint
    folder yet it is set from that setting.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        root = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)
