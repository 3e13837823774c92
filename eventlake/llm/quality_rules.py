"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs reject whole sources (code uses many symbols, German long
words). Here every measured ratio of a document is compared with what is usual
for its language and source: quartiles come from KLL sketches, which combine
across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventlake.llm.common import numbered, rolling_hashes, text_slices, unused_name, word_hashes
from eventlake.plans.workspace import checkpointed

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The bounds of a language count in those of its sources like this many documents.
LANGUAGE_WEIGHT = 6

# Up to this many sources, their bounds (some 100 bytes each) go to every executor; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


@dataclass(frozen=True)
class Rule:
    """Reject when ``ratio`` lies beyond the quartiles by more than ``spread`` times their distance plus ``margin``."""

    name: str
    ratio: str
    margin: float
    spread: float = 3.0
    low: bool = False


# Repeated words have a fixed limit in judged(). Bounds below it, or on the share of
# repeated lines, would reject mostly documents that are labelled good.
RULES = (
    Rule("symbols", "n_symbols / n_words", margin=0.2),
    Rule("word_length", "word_chars / n_words", margin=1.5, low=True),
)


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """Words covered by a run of ``window`` words that occurs again in the same list."""
    hashes = rolling_hashes(word_hashes(words), window)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    starts = order[np.r_[same, False] | np.r_[False, same]]
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure_text(text: bytes | None) -> tuple[int, ...]:
    """The values of :data:`MEASURES` for one UTF-8 text."""
    text = text or b""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), len(joined.decode()), symbols, len(lines) - len(set(lines)), repeated_words(words)


def measured(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all), followed by :data:`MEASURES`."""
    keep = [c for c in (keep or docs.columns) if c.lower() not in MEASURES]
    source = unused_name(docs, "_text")
    schema = StructType([docs.schema[c] for c in keep] + [StructField(m, LongType()) for m in MEASURES])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, source, 1 << 20):
            found = np.array([measure_text(t) for t in part.column(source).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *(pa.array(c) for c in found.T)], schema.names)

    return docs.select(*keep, F.col(text).cast("binary").alias(source)).mapInArrow(scan, schema)


def thresholds(rows: DataFrame, lang: str, source: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bounds ``<rule>_low`` and ``<rule>_high`` for each ``_lang, _source`` of measured ``rows``.

    They are means of two bounds: those of the source, weighted by its documents, and
    those of its whole language, weighted like :data:`LANGUAGE_WEIGHT` documents. So
    a document alone in its source is judged mostly by its language, and the more
    a source holds, the more it sets what is usual there.
    """
    ratios = [F.expr(r.ratio).alias(r.name) for r in rules]
    sketches = [F.kll_sketch_agg_double(r.name, F.lit(2048)).alias(r.name) for r in rules]
    slim = rows.select(F.col(lang).alias("_lang"), F.col(source).alias("_source"), *ratios)
    # One pass sketches the sources and the languages.
    both = slim.groupingSets([["_lang", "_source"], ["_lang"]], "_lang", "_source").agg(
        F.grouping("_source").alias("_whole"), F.count(F.lit(1)).alias("_n"), *sketches
    )
    bounds = {}
    for r in rules:
        q1, q3 = (F.kll_sketch_get_quantile_double(r.name, F.lit(q)) for q in (0.25, 0.75))
        reach = r.spread * (q3 - q1) + r.margin
        bounds |= {f"{r.name}_low": q1 - reach if r.low else F.lit(None).cast("double"), f"{r.name}_high": q3 + reach}
    both = checkpointed(both.select("_lang", "_source", "_whole", "_n", *[b.alias(name) for name, b in bounds.items()]))
    language = both.where("_whole = 1").select(F.col("_lang").alias("_of"), *[F.col(b).alias(f"_{b}") for b in bounds])
    mean = {b: (F.col("_n") * F.col(b) + LANGUAGE_WEIGHT * F.col(f"_{b}")) / (F.col("_n") + LANGUAGE_WEIGHT) for b in bounds}
    sources = both.where("_whole = 0").join(language, F.col("_lang").eqNullSafe(F.col("_of")))
    return sources.select("_lang", "_source", *[m.alias(b) for b, m in mean.items()])


def judged(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", keep: list[str] | None = None,
           rules: tuple[Rule, ...] = RULES, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``; one row per input row.

    ``base_failed`` marks documents of fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` percent repeated words. Bounds are learned from
    all other documents, which are ``kept`` when every rule's ratio lies within the
    bounds of their language and source.

    A null text has no words and fails. Null languages and sources form groups
    of their own. Repeated rows are judged alike. Columns of ``docs`` named like
    an added one are replaced. ``keep`` names the input columns to return.
    """
    added = (*MEASURES, "base_failed", "kept")
    inner = numbered([c for c in (keep or docs.columns) if c.lower() not in added])
    group = [F.col(lang).alias("_lang"), F.col(source).alias("_source")]
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    usual = measured(docs.select(F.col(text).alias("text"), *group), "text", ["_lang", "_source"]).where(~failed)
    bounds = checkpointed(thresholds(usual, "_lang", "_source", rules))
    named = bounds.select(F.col("_lang").alias("_l"), F.col("_source").alias("_s"), *bounds.columns[2:])
    if bounds.count() <= BROADCAST_SOURCES:
        named = F.broadcast(named)

    given = docs.select(*[F.col(c).alias(n) for c, n in inner.items()], F.col(text).alias("text"), *group)
    rows = measured(given, "text", [*inner.values(), "_lang", "_source"]).withColumn("base_failed", failed)
    rows = rows.join(named, F.col("_lang").eqNullSafe(F.col("_l")) & F.col("_source").eqNullSafe(F.col("_s")), "left")
    kept = ~F.col("base_failed")
    for r in rules:
        for beyond in (F.expr(r.ratio) < F.col(f"{r.name}_low"), F.expr(r.ratio) > F.col(f"{r.name}_high")):
            kept = kept & F.when(F.col("base_failed"), False).otherwise(~F.coalesce(beyond, F.lit(False)))
    return rows.select(*[F.col(n).alias(c) for c, n in inner.items()], *MEASURES, "base_failed", kept.alias("kept"))
