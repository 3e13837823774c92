"""Repairs of rejected events whose user or time the row itself still tells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.contract import V1, Contract
from eventlake.functions.timefmt import iso_utc, parse_event_time

_SESSION_USER = r"^sess-([0-9]+)-"

# Date and time, optional fraction, then Z, +-HH, +-HHMM or +-HH:MM.
_LOOSE_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2})(?::?([0-9]{2}))?\z"


def user_from_session(session_id: str = "session_id") -> Column:
    """The user number in a producer session key, NULL without one that fits a bigint."""
    return F.regexp_extract(session_id, _SESSION_USER, 1).try_cast("bigint")


def repaired_time(event_time: str = "event_time", contract: Contract = V1) -> Column:
    """Loosely written time text as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC, else NULL."""
    strict = F.regexp_replace(event_time, _LOOSE_TIME, "$1$2$3")
    return F.when(F.col(event_time).rlike(_LOOSE_TIME), iso_utc(parse_event_time(strict, contract)))


def repair_rejects(rejects: DataFrame, contract: Contract = V1) -> DataFrame:
    """Rejected envelopes with a missing user and an unreadable time filled in where possible.

    A field that passes its rule is left as it is, and so is one that cannot
    be repaired. All other columns stay unchanged.
    """
    bad_time = parse_event_time("event_time", contract).isNull()
    return rejects.withColumns(
        {
            "user_id": F.coalesce("user_id", user_from_session()),
            "event_time": F.when(bad_time, F.coalesce(repaired_time("event_time", contract), "event_time")).otherwise(
                F.col("event_time")
            ),
        }
    )
