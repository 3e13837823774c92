"""Repeatable pseudo-random draws keyed on data, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_draw(seed: int, purpose: str, key) -> Column:
    """First eight hex digits of ``md5('<seed>:<purpose>:<key>')`` as a bigint.

    The value lies in ``[0, 2**32)``; comparing it with ``rate * 2**32`` keeps
    a fraction ``rate`` of keys, the same ones on every run and partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{purpose}:"), k)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def below_rate(draw: Column, rate: float) -> Column:
    """True when a :func:`md5_draw` value falls under ``rate`` of its range."""
    return draw < F.lit(rate * float(2**32))
