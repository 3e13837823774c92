"""The clean zone on disk: Parquet partitioned by ``event_date``, changed day by day.

Every partition has two slots. A rewritten day goes to the slot that nobody reads. Rows
that are added to a day go to new files beside the current ones, and a small row names
each stored row that they replace. Either way nothing counts until the table's log lists
the change, for all days at once. A reader therefore sees each change completely or not at
all, and a stopped write leaves the table as it was. The rows of the version
before stay on disk until the day is rewritten.

Read such tables with :func:`read_clean` or :func:`read_current`: a plain Parquet reader
sees the rows of all versions.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from eventlake.contract import CLEAN_COLUMNS, CLEAN_SCHEMA

_SLOT, _GONE = "table_slot", "table_gone"
CHANGE = "table_change"
_LOG = "change long, value string, slot int, added boolean, gone long"
_VERSION_SCHEMA = StructType(
    [*CLEAN_SCHEMA.fields, StructField(CHANGE, LongType()), StructField(_GONE, LongType()), StructField(_SLOT, IntegerType())]
)
# A day is rewritten as a whole by the next change once this many were added to it.
_MAX_ADDED = 32
# Up to this many names of replaced rows are sent to every task that reads the table.
_MAX_SENT = 500_000


def by_day(df: DataFrame) -> DataFrame:
    """Group rows of a day together before a day-partitioned write.

    Without it every task writes one small file per day it holds (tasks x
    days files). The rebalance hint lets adaptive execution cut partitions
    to its advisory size and split a large day over several tasks, so files
    stay few and large without funnelling a day through one task.
    """
    return df.hint("rebalance", "event_date")


def write_clean(df: DataFrame, path: str, compact: bool = True) -> None:
    """Replace the whole clean table at ``path`` with ``df``, partitioned by day.

    Days absent from ``df`` disappear, so a full rebuild never leaves stale
    partitions behind. ``compact`` groups each day's rows before writing
    (:func:`by_day`), at the cost of one more shuffle.
    """
    out = df.select(*CLEAN_COLUMNS)
    replace_partitions(by_day(out) if compact else out, path, "event_date", None)


def write_clean_days(df: DataFrame, path: str, days: Iterable[dt.date]) -> None:
    """Make the clean table's ``days`` hold exactly the rows of ``df``, also days that have none left."""
    replace_partitions(by_day(df.select(*CLEAN_COLUMNS)), path, "event_date", days)


def replace_partitions(df: DataFrame, path: str, column: str, values: Iterable | None) -> None:
    """Make the partitions ``values`` of the table at ``path`` hold exactly the rows of ``df``, in one step.

    ``values`` are those of ``column`` (None: all there are); ``df`` holds rows of no
    others and may read the partitions it replaces. One writer at a time may change a table.
    """
    spark = df.sparkSession
    log = _writable_log(spark, path)
    slots, change = _slots(log), _next_change(log)

    second = [value for value, slot in slots.items() if slot == 0]
    spare = F.when(F.col(column).cast("string").isin(second), 1).otherwise(0)
    (
        df.withColumns({_SLOT: spare, CHANGE: F.lit(change).cast("long")})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column, _SLOT)
        .parquet(path)
    )
    written = {value: slot for _, value, slot in _written(spark, path, column, change)}
    gone = (slots.keys() if values is None else {str(v) for v in values}) - written.keys()
    _append_log(spark, path, [(change, value, slot, False, 0) for value, slot in (written | dict.fromkeys(gone, -1)).items()])


def stage_rows(df: DataFrame, path: str) -> int:
    """Write clean rows beside the current ones of their days; return the number of the change.

    Readers see them after :func:`commit_rows`. Rows of a change that is never
    committed stay unread on disk until their day is rewritten.
    """
    log = _writable_log(df.sparkSession, path)
    change = _next_change(log)
    _add_files(by_day(df.select(*CLEAN_COLUMNS)).withColumn(_GONE, F.lit(None).cast("long")), path, log, change)
    return change


def staged_rows(spark: SparkSession, path: str, change: int) -> DataFrame:
    """The rows that :func:`stage_rows` wrote, with the number of their change."""
    return spark.read.schema(_VERSION_SCHEMA).parquet(path).where(F.col(CHANGE) == change).select(*CLEAN_COLUMNS, CHANGE)


def commit_rows(spark: SparkSession, path: str, change: int, gone: DataFrame | None = None, again: DataFrame | None = None) -> None:
    """Make the rows of ``change`` current and those that ``gone`` names not, in one step.

    ``gone`` holds the day, id and change of each replaced row, stored or new; all rows of that id in
    that change and day go. ``again`` holds clean rows to store anew after that.
    """
    log, changes, named = _read_log(spark, path), [change], {}
    if gone is not None:
        names = gone.select("event_date", "event_id", F.col(CHANGE).alias(_GONE)).distinct()
        rows = names if again is None else names.unionByName(again.select(*CLEAN_COLUMNS), allowMissingColumns=True)
        changes.append(change + 1)
        _add_files(by_day(rows), path, log, change + 1)
        named = {str(r["event_date"]): r["n"] for r in names.groupBy("event_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    _append_log(
        spark, path,
        [
            (number, value, slot, True, named.get(value, 0) if number > change else 0)
            for number, value, slot in _written(spark, path, "event_date", *changes)
        ],
    )
    crowded = [dt.date.fromisoformat(r["value"]) for r in log if r["slot"] >= 0 and len(r["added"]) >= _MAX_ADDED]
    if crowded:
        write_clean_days(read_clean(spark, path).where(F.col("event_date").isin(crowded)), path, crowded)


def _add_files(rows: DataFrame, path: str, log: list, change: int) -> None:
    second = [value for value, slot in _slots(log).items() if slot == 1]
    current = F.when(F.col("event_date").cast("string").isin(second), 1).otherwise(0)
    rows = rows.withColumns({_SLOT: current, CHANGE: F.lit(change).cast("long")})
    rows.write.mode("append").partitionBy("event_date", _SLOT).parquet(path)


def read_current(spark: SparkSession, path: str, column: str) -> DataFrame:
    """The current rows of a table written by :func:`replace_partitions`; of plain Parquet files all rows."""
    log, rows = _read_log(spark, path), spark.read.parquet(path)
    return rows.where(_in_current_slot(log, column)).drop(_SLOT, CHANGE) if log else rows


def _in_current_slot(log: list, column: str):
    current = F.lit(False)
    for slot in (0, 1):
        values = [value for value, s in _slots(log).items() if s == slot]
        current = current | ((F.col(_SLOT) == slot) & F.col(column).cast("string").isin(values))
    return current


def read_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of a clean table, each with the number of the change that wrote it; None before its first change."""
    log = _read_log(spark, path)
    return _versions(spark, path, log) if log else None


def _versions(spark: SparkSession, path: str, log: list) -> DataFrame:
    changes = {r["base"] for r in log if r["base"] is not None} | {c for r in log for c in r["added"]}
    rows = spark.read.schema(_VERSION_SCHEMA).parquet(path)
    rows = rows.where(_in_current_slot(log, "event_date")).where(F.col(CHANGE).isin(sorted(changes)))
    for r in log:
        if r["base_slot"] == -1 and r["slot"] >= 0:  # emptied, then filled again beside its old files
            rows = rows.where((F.col("event_date") != dt.date.fromisoformat(r["value"])) | (F.col(CHANGE) > r["base"]))
    n_gone = sum(r["gone"] for r in log)
    found = rows.where(F.col(_GONE).isNull()).select(*CLEAN_COLUMNS, CHANGE)
    if not n_gone:
        return found
    gone = rows.where(F.col(_GONE).isNotNull()).select("event_date", "event_id", F.col(_GONE).alias(CHANGE))
    gone = F.broadcast(gone) if n_gone <= _MAX_SENT else gone
    return found.join(gone, ["event_date", "event_id", CHANGE], "left_anti")


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean table in table column order, with the declared schema."""
    rows = read_versions(spark, path)
    if rows is None:
        rows = spark.read.schema(CLEAN_SCHEMA).parquet(path)
    return rows.select(*CLEAN_COLUMNS)


def _log_path(path: str) -> str:
    return f"{path.rstrip('/')}_changes"


def _read_log(spark: SparkSession, path: str) -> list:
    """Per partition value its slot, its last rewrite and the changes added since."""
    try:
        log = spark.read.schema(_LOG).json(_log_path(path))
    except AnalysisException as exc:
        if missing_path(exc):
            return []
        raise
    added = F.coalesce("added", F.lit(False))
    rewrite = F.when(~added, F.col("change"))
    found = log.groupBy("value").agg(
        F.max("change").alias("change"),
        F.max_by("slot", "change").alias("slot"),
        F.max(rewrite).alias("base"),
        F.max_by("slot", rewrite).alias("base_slot"),
        F.collect_list(F.when(added, F.struct("change", "gone"))).alias("_added"),
    )
    since = F.filter("_added", lambda a: a["change"] > F.coalesce("base", F.lit(0)))
    return found.select(
        "value", "change", "slot", "base", "base_slot",
        F.transform(since, lambda a: a["change"]).alias("added"),
        F.aggregate(since, F.lit(0).cast("long"), lambda n, a: n + a["gone"]).alias("gone"),
    ).collect()


def _writable_log(spark: SparkSession, path: str) -> list:
    log = _read_log(spark, path)
    if not log and _plain_table_exists(spark, path):
        raise ValueError(f"{path} holds plain Parquet files; write this table to a new folder")
    return log


def _append_log(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    if rows:
        spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").json(_log_path(path))


def _next_change(log: list) -> int:
    """A number above all earlier ones, also above those of changes that were never logged."""
    return max(time.time_ns(), 2 + max((r["change"] for r in log), default=0))


def _slots(log: list) -> dict[str, int]:
    """The current slot of each partition value that has rows."""
    return {r["value"]: r["slot"] for r in log if r["slot"] >= 0}


def _written(spark: SparkSession, path: str, column: str, *changes: int) -> list[tuple[int, str, int]]:
    """Each of ``changes`` with the partition values, and their slots, that hold rows of it."""
    try:
        rows = spark.read.schema(f"{CHANGE} long, {column} string, {_SLOT} int").parquet(path)
    except AnalysisException as exc:
        if missing_path(exc):
            return []
        raise
    return [tuple(r) for r in rows.where(F.col(CHANGE).isin(*changes)).select(CHANGE, column, _SLOT).distinct().collect()]


def missing_path(exc: Exception) -> bool:
    """True when ``exc`` is Spark's error for a path that does not exist."""
    return isinstance(exc, AnalysisException) and exc.getCondition() == "PATH_NOT_FOUND"


def _plain_table_exists(spark: SparkSession, path: str) -> bool:
    try:
        return _SLOT not in spark.read.parquet(path).columns
    except AnalysisException as exc:
        if missing_path(exc) or exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return False
        raise


def clean_table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable clean table."""
    return bool(_read_log(spark, path)) or _plain_table_exists(spark, path)
