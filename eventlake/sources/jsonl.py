"""JSON Lines: reading raw lines into the envelope, and writing day folders.

A line is parsed once, by Spark's JSON reader: that tells whether it is one JSON object
and gives the envelope fields as variants, whose types are then checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.contract import ENVELOPE_FIELDS
from eventlake.functions.jsontext import (
    INTEGER_TYPES,
    exact_json,
    has_huge_number,
    member,
    quote_huge_numbers,
    unquote_huge_numbers,
    utf8_pairs,
    variant_type,
)
from eventlake.operators.ordering import number_within

STRING_FIELDS = ("event_id", "event_name", "event_time", "session_id", "platform")
INTEGER_FIELDS = ("user_id", "schema_version")
SCALAR_FIELDS = tuple(f for f in ENVELOPE_FIELDS if f != "properties")

PARSED_SCHEMA = T.StructType(
    [T.StructField(f, T.LongType() if f in INTEGER_FIELDS else T.StringType()) for f in ENVELOPE_FIELDS]
    + [T.StructField("_corrupt_record", T.StringType())]
)

# The reader's own name for the object that closes the list around a line.
_END = "\ue000end\ue000"
_LISTED = T.ArrayType(
    T.StructType(
        [T.StructField(f, T.VariantType()) for f in SCALAR_FIELDS]
        + [T.StructField("properties", T.StringType()), T.StructField(_END, T.IntegerType())]
    )
)
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _listed(line: Column) -> Column:
    """The envelope fields of a line and a closing object, as a list of two.

    Spark's reader ignores what follows the first value. Here the closing object is
    the second element exactly when the line is one value.
    """
    return F.from_json(F.concat(F.lit("["), line, F.lit(f',{{"{_END}":1}}]')), _LISTED, _STRICT)


def _holds_object(line: Column, name: str) -> Column:
    """Whether a field that came out empty is an object that repeats a key, which no variant can hold."""
    return line.rlike(rf'"{name}"\s*:\s*\{{') & F.coalesce(F.get_json_object(line, f"$.{name}").startswith("{"), F.lit(False))


def _is_string(line: Column, name: str) -> Column:
    """Whether a field whose text starts like an object is a string; only lines that look so are parsed again."""
    kind = variant_type(member(exact_json(line), name))
    return line.rlike(rf'"{name}"\s*:\s*"(\{{|\\u007[bB])') & F.coalesce(kind == "STRING", F.lit(False))


def parse_lines(lines: DataFrame, line: str = "line", is_object: str | None = None) -> DataFrame:
    """Parse one JSON object per line into the envelope with declared types.

    String fields take JSON strings, ``user_id`` and ``schema_version`` JSON
    integers that fit 64 bits, ``properties`` the compact text of an object, its
    keys as the producer wrote them. Any other value makes that field NULL and puts
    the whole line into ``_corrupt_record``; a line that is not one JSON object
    has every field NULL and is itself the corrupt record. Of a repeated key the
    last value counts. Other columns are carried over; ``is_object`` names one that
    tells whether the line is one JSON object.

    No line stops the job. Objects nested more than 1,000 levels deep count as
    malformed, unless only a field that the envelope lacks is so deep. Half of a surrogate pair
    has no UTF-8 form and becomes ``?``.
    """
    text = F.col(line)
    # A string may hold what looks like a huge number; quoting it there breaks the line.
    careful = F.coalesce(_listed(quote_huge_numbers(text)), _listed(text))
    parsed = lines.withColumn("_listed", F.when(has_huge_number(text), careful).otherwise(_listed(text)))
    whole = (F.size("_listed") == 2) & F.get("_listed", F.lit(1))[_END].isNotNull()
    parsed = parsed.withColumn("_fields", F.when(whole, F.get("_listed", F.lit(0))))
    parsed = parsed.withColumns({f"_type_{name}": variant_type(F.col("_fields")[name]) for name in SCALAR_FIELDS})

    cols, wrong = {}, []
    for name in SCALAR_FIELDS:
        value, kind = F.col("_fields")[name], F.col(f"_type_{name}")
        ok = kind == "STRING" if name in STRING_FIELDS else kind.isin(*INTEGER_TYPES)
        cols[name] = F.when(ok, F.try_variant_get(value, "$", "string" if name in STRING_FIELDS else "bigint"))
        wrong.append(F.when(kind.isNull(), _holds_object(text, name)).otherwise(~ok & (kind != "VOID")))
    payload = F.col("_fields")["properties"]
    ok = payload.startswith("{") & ~_is_string(text, "properties")
    payload_text = F.when(payload.contains("\ue000"), unquote_huge_numbers(payload)).otherwise(payload)
    cols["properties"] = F.when(ok, utf8_pairs(payload_text))
    wrong.append(payload.isNotNull() & ~ok)
    any_wrong = F.greatest(*[F.coalesce(w, F.lit(False)) for w in wrong])
    found = F.col("_fields").isNotNull()
    cols["_corrupt_record"] = F.when(~found | any_wrong, text)
    if is_object:
        cols[is_object] = found
    return parsed.withColumns(cols).drop("_listed", "_fields", *[f"_type_{name}" for name in SCALAR_FIELDS])


def text_lines(text: DataFrame) -> DataFrame:
    """Tag each line of a text-source DataFrame with its file and file block."""
    return text.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def with_read_position(lines: DataFrame) -> DataFrame:
    """Add ``_pos``, increasing in read order within each scan partition.

    Evaluate the result once (persist it) before numbering, so positions
    stay the same for every consumer.
    """
    return lines.withColumn("_pos", F.monotonically_increasing_id())


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` (from 1 within each file), ``event_date`` and ``file_name``.

    ``lines`` carries ``source_file``, ``_block`` and ``_pos`` (see
    :func:`text_lines` and :func:`with_read_position`).

    A large file is read as several blocks in parallel. Lines are numbered
    within their block by read position, then shifted by the number of
    lines in the file's earlier blocks (a prefix sum over per-block counts),
    so no task ever holds more than one block.
    """
    in_block = Window.partitionBy("source_file", "_block").orderBy("_pos")
    ranked = lines.withColumn("_k", F.row_number().over(in_block))
    per_block = lines.groupBy("source_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per file block; without the hint Spark may send the lines to every task instead.
    offsets = F.broadcast(offsets.select("source_file", "_block", "_offset"))
    numbered = ranked.join(offsets, ["source_file", "_block"])
    return numbered.select(
        "source_file",
        F.regexp_extract("source_file", r"event_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).cast("date").alias("event_date"),
        F.element_at(F.split("source_file", "/"), -1).alias("file_name"),
        (F.col("_offset") + F.col("_k")).cast("long").alias("line_no"),
        "line",
    )


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines text under ``path`` (``event_date=YYYY-MM-DD`` folders).

    Returns one row per physical line with its file, folder day, file name
    and line number, ready for :func:`parse_lines`. No schema inference runs.
    """
    text = spark.read.format("text").option("recursiveFileLookup", "true").load(path)
    return number_lines(with_read_position(text_lines(text)))


def envelope_line(properties_json: str = "properties_json") -> Column:
    """One compact JSON line per row, envelope keys in contract order.

    ``properties`` is the object text held in ``properties_json``, inserted
    verbatim (its keys as there), or an explicit null. The other fields are
    written by ``to_json`` with explicit nulls.
    """
    head = F.to_json(
        F.struct(*[F.col(f) for f in ENVELOPE_FIELDS if f != "properties"]), {"ignoreNullFields": "false"}
    )
    body = F.substring(head, 1, F.length(head) - 1)
    return F.concat(body, F.lit(',"properties":'), F.coalesce(F.col(properties_json), F.lit("null")), F.lit("}"))


def lines_by_day(events: DataFrame, day: str = "event_date", properties_json: str = "properties_json") -> DataFrame:
    """The JSON Lines file content per day: (day, line_no, line).

    ``events`` holds each ``event_id`` once, as a clean table does. Lines are numbered
    per day by ``event_time`` then ``event_id`` (byte order) with
    :func:`eventlake.operators.ordering.number_within`, so a large day is numbered
    across many tasks. Only these keys are sorted and stored on the way; the
    lines meet their numbers afterwards. Needs the session's checkpoint folder.
    """
    keys = events.select(F.col(day).alias("event_date"), "event_time", "event_id")
    numbered = number_within(keys, "event_date", ["event_time", "event_id"], "line_no").select("event_id", "line_no")
    lines = events.select(F.col(day).alias("event_date"), "event_id", envelope_line(properties_json).alias("line"))
    return lines.join(numbered, "event_id").select("event_date", "line_no", "line")


def write_jsonl_by_day(events: DataFrame, path: str, properties_json: str = "properties_json") -> None:
    """Write one JSON Lines file per ``event_date=YYYY-MM-DD`` folder, sorted by time.

    Only the days present in ``events`` are replaced (dynamic overwrite).
    Each day is routed to a single task and sorted there, so its folder
    holds one file in line order.
    """
    out = events.select("event_date", "event_time", "event_id", envelope_line(properties_json).alias("line"))
    (
        out.repartition("event_date")
        .sortWithinPartitions("event_date", "event_time", "event_id")
        .select("event_date", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .text(path)
    )
