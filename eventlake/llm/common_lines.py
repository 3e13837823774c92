"""Removing lines that many documents share: menus, cookie notices, signatures.

How many documents hold a line is kept in levelled runs, each sorted by the line's
hash, so a corpus can grow batch by batch. A new batch is merged against the
runs: lines already known as common drop out, the others form a run of their own.
When a level has gathered enough runs, they are merged into one run of the next
level, so a hash is rewritten only a logarithmic number of times.

Everything is a built-in Spark expression; texts never reach a Python worker.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import lowered, other_columns
from eventlake.plans.workspace import work_folder
from eventlake.sources.clean_table import missing_path

_SPACE = " \t\n\x0b\f\r"

# What common_lines_removed() in queries.py returns.
REFERENCE_SQL = """
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), common AS (
  SELECT key AS found FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(found) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE found IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common ON key = found
GROUP BY doc_id
"""


class LineRuns:
    """In how many documents each line hash was seen, as sorted runs below ``folder``.

    The folder may hold runs of earlier sessions. A run counts only once the
    log names it, so an interrupted batch can be added again; a batch that
    the log already names is skipped. Runs merged into a later one are no longer
    read and may be deleted by the folder's owner.

    ``fanout`` is the number of runs of a level that are merged into the next.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 10, fanout: int = 4):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout
        log = self._read_log()
        merged = {run for row in log for run in row["merged"]}
        self.batches = {row["batch"] for row in log}
        self.levels = {row["run"]: row["level"] for row in log if row["run"] not in merged}

    def add(self, batch: str, lines: DataFrame) -> None:
        """Count the documents of a new batch; ``lines`` holds ``line`` (a hash, once) and ``n_docs``."""
        if batch in self.batches:
            return
        if self.levels:
            known = self._read(list(self.levels)).where(F.col("n_docs") >= self.min_docs).select("line")
            lines = lines.join(known.hint("merge"), "line", "left_anti")
        self._write(lines, 0, batch, [])
        while full := self._full_level():
            self._merge(full)

    def common(self) -> DataFrame:
        """The hashes of lines that at least ``min_docs`` documents hold."""
        if len(self.levels) > 1:
            self._merge(list(self.levels))
        return self._read(list(self.levels)).where(F.col("n_docs") >= self.min_docs).select("line")

    def _full_level(self) -> list[str]:
        by_level: dict[int, list[str]] = {}
        for run, level in self.levels.items():
            by_level.setdefault(level, []).append(run)
        return next((runs for runs in by_level.values() if len(runs) >= self.fanout), [])

    def _merge(self, runs: list[str]) -> None:
        counts = self._read(runs).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))
        self._write(counts, 1 + max(self.levels[r] for r in runs), None, runs)

    def _read(self, runs: list[str]) -> DataFrame:
        return self.spark.read.schema("line long, n_docs long").parquet(*(os.path.join(self.folder, r) for r in runs))

    def _write(self, counts: DataFrame, level: int, batch: str | None, merged: list[str]) -> None:
        run = f"run-{uuid.uuid4().hex[:12]}"
        counts.repartition("line").sortWithinPartitions("line").write.parquet(os.path.join(self.folder, run))
        row = self.spark.createDataFrame([(run, level, batch, merged)], self._LOG)
        row.coalesce(1).write.mode("append").json(os.path.join(self.folder, "log"))
        self.levels = {r: at for r, at in self.levels.items() if r not in merged} | {run: level}
        self.batches.add(batch)

    _LOG = "run string, level int, batch string, merged array<string>"

    def _read_log(self) -> list:
        try:
            return self.spark.read.schema(self._LOG).json(os.path.join(self.folder, "log")).collect()
        except AnalysisException as exc:
            if missing_path(exc):
                return []
            raise


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """``line`` without white space at its ends and with A to Z in lower case."""
    key = F.btrim(line, F.lit(_SPACE))
    # lower() changes the same letters of ASCII text, and is faster.
    return F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(lowered(key))


def _line_hash(line: Column, min_chars: int) -> Column:
    key = line_key(line)
    return F.when(F.char_length(key) >= min_chars, F.xxhash64(key))


def without_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4, text: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, one row per input row.

    Lines are compared by :func:`line_key`; shorter ones than ``min_chars`` code
    points always stay. The kept lines are joined by newlines. The columns of
    ``docs`` are followed by ``n_lines`` (before dropping) and ``n_dropped``; input
    columns of these names are replaced.

    Every row is a document of its own, also one that repeats another row or has
    no id. A null text counts as empty: one empty line. An empty table gives
    an empty result.

    The hashes of the lines (never the lines) are counted in ``batches`` parts, as
    :class:`LineRuns` does for a growing corpus; the number changes no result.
    Texts are shuffled once, to meet the positions of their common lines.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "lines")
    content = F.col(text)
    hashed = docs.select(
        F.xxhash64(content).alias("doc"), F.transform(split_lines(content), lambda line: _line_hash(line, min_chars)).alias("lines")
    )
    # Copies of a text meet here; from now on they are one row.
    texts = hashed.groupBy("doc").agg(F.first("lines").alias("lines"), F.count(F.lit(1)).alias("copies"))
    part = F.pmod("doc", F.lit(batches)).cast("int").alias("part")
    texts.select(part, "*").write.partitionBy("part").parquet(f"{folder}/texts")
    texts = spark.read.schema("doc long, lines array<long>, copies long, part int").parquet(f"{folder}/texts")

    runs = LineRuns(spark, f"{folder}/runs", min_docs, fanout=2)
    for number in range(batches):
        lines = texts.where(F.col("part") == number).select(F.explode(F.array_distinct("lines")).alias("line"), "copies")
        runs.add(str(number), lines.where("line is not null").groupBy("line").agg(F.sum("copies").alias("n_docs")))

    placed = texts.select("doc", F.posexplode("lines").alias("at", "line")).where("line is not null")
    dropped = placed.join(runs.common(), "line", "left_semi").groupBy("doc").agg(F.collect_list("at").alias("dropped"))

    columns = other_columns(docs, "n_lines", "n_dropped")
    rows = docs.select(F.struct(*columns).alias("row"), F.col(text).alias("text"), F.xxhash64(content).alias("doc"))
    rows = rows.join(dropped, "doc", "left").withColumn("lines", split_lines(F.col("text")))
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(every, "dropped"), lambda at: F.get("lines", at))
    shorter = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    fields = [shorter.alias(c) if c == text else F.col("row")[c].alias(c) for c in columns]
    n_dropped = F.coalesce(F.array_size("dropped"), F.lit(0))
    return rows.select(*fields, F.size("lines").cast("long").alias("n_lines"), n_dropped.cast("long").alias("n_dropped"))

