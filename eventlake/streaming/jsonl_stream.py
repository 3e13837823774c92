"""Continuous ingest of JSON Lines files landing in ``event_date=YYYY-MM-DD`` folders.

Each new file is read once, in full, as numbered lines; lines are parsed
with the declared-type rules and the valid ones upserted into the clean
table. Lines that are not one JSON object go to a quarantine table with their
file and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlake.contract import V1, Contract
from eventlake.operators.clean import valid_clean_rows
from eventlake.plans.jobs import upsert_clean
from eventlake.plans.workspace import checkpointed
from eventlake.sources.jsonl import number_lines, parse_lines, text_lines, with_read_position
from eventlake.streaming.clean_stream import write_batch_table


def jsonl_file_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of newly landed files, tagged with file, block and read position, oldest file first.

    A file never spans two micro-batches, so lines are numbered per batch
    with :func:`eventlake.sources.jsonl.number_lines`.
    """
    files = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(path)
    )
    return text_lines(files)


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str,
                 contract: Contract = V1) -> dict:
    """Number, parse and quarantine one micro-batch of lines, then upsert its valid rows."""
    batch = with_read_position(batch).persist()
    try:
        parsed = parse_lines(number_lines(batch), "line", is_object="_object").transform(checkpointed)
        bad = parsed.where("not _object").select("source_file", "line_no", "line")
        write_batch_table(bad, quarantine_path, batch_id)
        return upsert_clean(spark, table_path, valid_clean_rows(parsed, contract))
    finally:
        batch.unpersist()


def start_jsonl_ingest(spark: SparkSession, source: DataFrame, table_path: str, quarantine_path: str,
                       checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, table_path, quarantine_path)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
