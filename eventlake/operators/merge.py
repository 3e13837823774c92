"""Combining clean tables: survivor-rule merges and conflict audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.contract import CLEAN_COLUMNS
from eventlake.operators.clean import SURVIVOR_ORDER, keep_survivor, select_clean


def merge_clean(*tables: DataFrame) -> DataFrame:
    """One clean table from several: per event_id the survivor over all copies.

    Inputs are clean-shaped frames (an existing clean table, the valid rows of
    a new batch, ...). The result does not depend on input order or on how a
    batch was split, because the survivor rule is a total order.
    """
    out = None
    for t in tables:
        t = select_clean(t)
        out = t if out is None else out.unionByName(t)
    return keep_survivor(out)


def survivor_key(prefix: str) -> Column:
    """A sortable struct ranking a clean row under the survivor rule (NULLs last)."""
    parts = []
    for c in SURVIVOR_ORDER:
        col = F.col(f"{prefix}{c}")
        parts += [col.isNull().alias(f"{c}_null"), col.alias(c)]
    return F.struct(*parts)


def history_conflicts(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Ids already in ``history`` that arrive again, what differs and which copy wins.

    ``new_rows`` is the clean output of a new batch (one row per id).
    ``differs`` names the differing columns in clean order (NULLs equal);
    ``winner`` is ``same``, ``history`` or ``new`` by the survivor rule.
    """
    h = history.select(*[F.col(c).alias(f"h_{c}") for c in CLEAN_COLUMNS])
    n = new_rows.select(*[F.col(c).alias(f"n_{c}") for c in CLEAN_COLUMNS])
    j = h.join(n, F.col("h_event_id") == F.col("n_event_id"))
    others = [c for c in CLEAN_COLUMNS if c != "event_id"]
    flags = [F.when(~F.col(f"h_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in others]
    differs = F.filter(F.array(*flags), lambda x: x.isNotNull())
    winner = (
        F.when(F.size(differs) == 0, F.lit("same"))
        .when(survivor_key("h_") <= survivor_key("n_"), F.lit("history"))
        .otherwise(F.lit("new"))
    )
    return j.select(
        F.col("h_event_id").alias("event_id"),
        F.col("h_event_ts").alias("history_ts"),
        F.col("n_event_ts").alias("new_ts"),
        differs.alias("differs"),
        winner.alias("winner"),
    )
