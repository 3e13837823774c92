"""The shared inputs of the named queries, built lazily from a folder of tables.

A folder holds the landed tables ``app_events`` and ``event_lines``, an
earlier clean snapshot ``clean_history`` and the lookup ``feature_actions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.contract import CLEAN_COLUMNS
from eventlake.operators.clean import clean, valid_clean_rows
from eventlake.operators.merge import merge_clean
from eventlake.sources.jsonl import parse_lines
from eventlake.sources.tables import read_table

LANDED_COLUMNS = (
    "event_id",
    "event_name",
    "event_time",
    "user_id",
    "session_id",
    "platform",
    "schema_version",
    "properties",
    "event_date",
    "received_at",
)


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed envelopes (``app_events``) with their folder day and receipt time."""
    return read_table(spark, data_dir, "app_events").select(*LANDED_COLUMNS)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier clean snapshot (``clean_history``) in clean-table column order."""
    return read_table(spark, data_dir, "clean_history").select(*CLEAN_COLUMNS)


def cleaned_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table built from the landed envelopes alone."""
    return clean(landed(spark, data_dir))


def merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table after upserting the landed batch into the earlier snapshot.

    History rows and the valid new rows compete together under the survivor
    rule, in a single shuffle on ``event_id``.
    """
    return merge_clean(history(spark, data_dir), valid_clean_rows(landed(spark, data_dir)))


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded JSON Lines (``event_lines``) parsed into the raw envelope."""
    lines = read_table(spark, data_dir, "event_lines").select("line_id", "event_date", "file_name", "line_no", "line")
    return parse_lines(lines, "line")
