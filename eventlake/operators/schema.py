"""Reporting the schema that raw JSON Lines actually carry."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.plans.workspace import checkpointed


def _find_fields():
    """Build the task function; it is shipped by value and needs only the standard library there."""

    class Pairs(list):
        """A JSON object as (key, value) pairs, repeats kept."""

    def reject(name: str):
        raise ValueError(f"not JSON: {name}")

    def integer(digits: str) -> int | float:
        return int(digits) if len(digits) <= 20 else float(digits)

    def kind(value) -> str:
        if isinstance(value, bool):
            return "boolean"
        if isinstance(value, int):
            return "bigint" if -(2**63) <= value < 2**63 else "double"
        return {float: "double", str: "string", Pairs: "struct", list: "array"}[type(value)]

    def add(tree: dict, line: Pairs) -> None:
        """Merge a line into the tree: the kinds seen of each key, and the keys inside."""
        open_ = [(tree, line)]
        while open_:
            fields, pairs = open_.pop()
            for key, value in pairs:
                if value is not None:
                    kinds, inside = fields.setdefault(key, (set(), {}))
                    kinds.add(kind(value))
                    if isinstance(value, Pairs):
                        open_.append((inside, value))

    def rows(tree: dict) -> Iterator[tuple[str, list[str]]]:
        """The path and kinds of every field, in pieces short enough for one batch."""
        open_ = [("", tree)]
        while open_:
            above, fields = open_.pop()
            for key, (kinds, inside) in fields.items():
                path = above + key.encode(errors="replace").decode()
                yield path, sorted(kinds)
                if inside:
                    open_.append((f"{path}.", inside))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree: dict = {}
        for batch in batches:
            for line in batch.column(0).to_pylist():
                try:
                    value = json.loads(line or "", object_pairs_hook=Pairs, parse_constant=reject, parse_int=integer)
                except (ValueError, RecursionError):
                    continue
                if isinstance(value, Pairs):
                    add(tree, value)
        found = rows(tree)
        while part := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*part), schema.types)], schema=schema)

    schema = pa.schema([("path", pa.string()), ("kinds", pa.list_(pa.string()))])
    return scan


def infer_json_schema(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per field path with a non-null value, typed by the narrowest cover.

    Every line that is one JSON object counts, also one that repeats a key, at
    any depth that Python's parser reads (some thousand levels). Integers
    beyond 64 bits and all numbers with a fraction are doubles; only integers
    and doubles widen (to double), any other mix is string. Paths under a
    string- or array-typed path are dropped. Half of a surrogate pair has no UTF-8
    form and becomes ``?``.

    Each task merges its lines into one tree of fields and reports every field once.
    The merged fields go to the checkpoint folder, so the lines are read once.
    """
    seen = lines.select(line).mapInArrow(_find_fields(), "path string, kinds array<string>")
    kinds = seen.groupBy("path").agg(F.array_distinct(F.flatten(F.collect_set("kinds"))).alias("kinds"))
    n = F.size("kinds")
    typed = checkpointed(
        kinds.select(
            "path",
            F.when(n == 1, F.col("kinds")[0])
            .when((n == 2) & F.array_contains("kinds", "bigint") & F.array_contains("kinds", "double"), F.lit("double"))
            .otherwise(F.lit("string"))
            .alias("type"),
            ((n > 1) & F.array_contains("kinds", "struct")).alias("mixed"),
        )
    )
    # Only a field that is an object in some lines and something else in others can hide fields.
    mixed = typed.where("mixed").select(F.col("path").alias("above"))
    sizes = [r[0] for r in mixed.select(F.length("above")).distinct().collect()]
    if sizes:
        above = F.explode(F.array(*[F.when(F.substring("path", size + 1, 1) == ".", F.substring("path", 1, size)) for size in sorted(sizes)]))
        hidden = typed.select("path", above.alias("above")).join(mixed, "above", "left_semi").select("path")
        typed = typed.join(hidden, "path", "left_anti")
    return typed.select(F.col("path").alias("field"), "type")
