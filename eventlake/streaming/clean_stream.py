"""Continuous cleaning: landed raw files -> clean table, deduplicated over the whole stream.

Each micro-batch is upserted into the clean table with the batch survivor
rule, so the table after any prefix of the stream equals the batch cleaning
job over that prefix. Progress lives in the streaming checkpoint; every
write is keyed by the micro-batch id or idempotent, so a batch replayed
after a restart changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlake.contract import V1, Contract
from eventlake.operators.clean import valid_clean_rows
from eventlake.operators.quality import quarantine_rejects
from eventlake.plans.jobs import upsert_clean

LANDED_SCHEMA = (
    "event_id string, event_name string, event_time string, user_id bigint, session_id string, "
    "platform string, schema_version bigint, properties string, event_date date, received_at timestamp"
)


def landed_stream(spark: SparkSession, path: str, files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """Stream the raw envelope files landing under ``path``, oldest file first."""
    return (
        spark.readStream.format(fmt)
        .schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .load(path)
    )


def write_batch_table(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``path/batch_id=<id>`` (replay-safe)."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def clean_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str,
                quarantine_path: str | None, contract: Contract = V1) -> dict:
    """Apply one micro-batch: quarantine its rejects, upsert its valid rows.

    The landed files are read once for each; that costs less than caching them.
    """
    if quarantine_path is not None:
        write_batch_table(quarantine_rejects(batch, contract), quarantine_path, batch_id)
    return upsert_clean(spark, table_path, valid_clean_rows(batch, contract))


def start_clean_stream(
    spark: SparkSession,
    source: DataFrame,
    table_path: str,
    checkpoint_path: str,
    quarantine_path: str | None = None,
    available_now: bool = True,
    contract: Contract = V1,
) -> StreamingQuery:
    """Start the continuous cleaning job on a streaming raw-envelope ``source``.

    With ``available_now`` the query processes everything present and stops
    (an incremental batch run); otherwise it keeps polling for new files.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        clean_batch(spark, batch, batch_id, table_path, quarantine_path, contract)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantine table written by the stream, without its batch column."""
    return spark.read.parquet(quarantine_path).drop("batch_id")
