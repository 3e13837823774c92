"""Privacy erasure: which users a stored row names, rows left without them, receipts.

Rows name users in two ways: by ``user_id`` and by the producer's session key
``sess-<user_id>-...``. Uploaded lines are searched as text, so malformed lines
are found too. Ids are compared as exact decimal text (``007`` is not user 7).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SESSION_USER = r"^sess-(-?[0-9]+)-"
_LINE_SESSION_USER = r"sess-(-?[0-9]+)-"
_LINE_USER_FIELD = r'"user_id"\s*:\s*"?(-?[0-9]+)'


def users_of_event() -> Column:
    """The users an envelope or clean row names, as an array of distinct texts."""
    by_session = F.nullif(F.regexp_extract("session_id", _SESSION_USER, 1), F.lit(""))
    return F.array_distinct(F.array_compact(F.array(F.col("user_id").cast("string"), by_session)))


def users_of_line(line: str = "line") -> Column:
    """The users a JSON Lines text names anywhere, as an array of distinct texts."""
    found = [F.regexp_extract_all(line, F.lit(p), F.lit(1)) for p in (_LINE_SESSION_USER, _LINE_USER_FIELD)]
    return F.array_distinct(F.coalesce(F.concat(*found), F.array().cast("array<string>")))


def _requested(requests: DataFrame) -> DataFrame:
    return requests.where("user_id IS NOT NULL").select("user_id").distinct()


def erasure_receipts(requests: DataFrame, history: DataFrame, events: DataFrame, lines: DataFrame) -> DataFrame:
    """Per requested user, the rows that name the user in each of the three tables.

    Repeated rows count each time; a row naming two requested users counts for
    both. Users without any row get zeros.
    """
    named = {
        "history_rows": history.select(F.explode(users_of_event()).alias("_user")),
        "event_rows": events.select(F.explode(users_of_event()).alias("_user")),
        "line_rows": lines.select(F.explode(users_of_line()).alias("_user")),
    }
    mentions = None
    for table, rows in named.items():
        rows = rows.withColumn("_table", F.lit(table))
        mentions = rows if mentions is None else mentions.unionByName(rows)
    counts = mentions.groupBy("_user").agg(*[F.count_if(F.col("_table") == t).alias(t) for t in named])
    wanted = _requested(requests).withColumn("_user", F.col("user_id").cast("string"))
    return wanted.join(counts, "_user", "left").select(
        "user_id", *[F.coalesce(t, F.lit(0)).cast("long").alias(t) for t in named]
    )


def events_without_users(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Envelope or clean rows that name no requested user, unchanged, repeats included."""
    gone = _requested(requests).select(F.col("user_id").cast("string").alias("_gone"))
    by_session = F.regexp_extract("session_id", _SESSION_USER, 1)
    left = events.join(gone, F.col("user_id").cast("string") == F.col("_gone"), "left_anti")
    return left.join(gone, by_session == F.col("_gone"), "left_anti")


def lines_without_users(lines: DataFrame, requests: DataFrame, key: str = "line_id") -> DataFrame:
    """Uploaded lines that name no requested user; ``key`` identifies a line."""
    gone = _requested(requests).select(F.col("user_id").cast("string").alias("_user"))
    hit = lines.select(key, F.explode(users_of_line()).alias("_user")).join(gone, "_user", "left_semi")
    return lines.join(hit.select(key), key, "left_anti")
