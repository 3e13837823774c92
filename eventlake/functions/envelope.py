"""Column builders for the raw event envelope."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def session_key(user, day, index) -> Column:
    """``sess-<user>-<YYYY-MM-DD>-<index>``; NULL when any part is NULL."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x

    return F.concat(
        F.lit("sess-"), c(user).cast("string"), F.lit("-"), F.date_format(c(day), "yyyy-MM-dd"), F.lit("-"),
        c(index).cast("string"),
    )


def pick(values, index) -> Column:
    """``values[index]`` for a literal list (index from 0), NULL when out of range or NULL."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.try_element_at(arr, (index + F.lit(1)).cast("int"))
