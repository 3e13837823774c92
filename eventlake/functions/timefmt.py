"""Time parsing and UTC calendar helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.contract import V1, Contract


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text, contract: Contract = V1) -> Column:
    """Parse event-time text into an instant, or NULL for anything off-format.

    Only ``YYYY-MM-DDTHH:MM:SS`` followed by ``Z``, ``+-HH`` or ``+-HHMM`` is
    accepted. The regex rejects the forms Spark's lenient parser would take
    (lower-case ``z`` or ``t``); ``try_to_timestamp`` then rejects impossible
    calendar values without raising, even under ANSI mode.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit(contract.time_pattern))
    return F.when(t.rlike(contract.time_regex), parsed)


def utc_date(ts) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def utc_hour_start(ts) -> Column:
    """The instant truncated to the start of its UTC hour."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(secs / F.lit(3600)) * F.lit(3600))


def utc_bucket(ts, seconds: int) -> Column:
    """Index of the fixed-width UTC time bucket holding the instant."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(seconds)).cast("long")


def iso_utc(ts) -> Column:
    """Render an instant as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC, truncated to seconds.

    The wall clock is built from epoch seconds so the result does not depend
    on the session time zone or on daylight-saving gaps.
    """
    wall = F.timestamp_add("SECOND", F.unix_seconds(_col(ts)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return iso_utc_wall(wall)


def iso_utc_wall(wall_ntz) -> Column:
    """Render a UTC wall-clock ``timestamp_ntz`` as ``YYYY-MM-DDTHH:MM:SSZ``."""
    secs_wall = F.date_trunc("second", _col(wall_ntz).cast("timestamp_ntz")).cast("timestamp_ntz")
    text = F.substring(secs_wall.cast("string"), 1, 19)
    return F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z"))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (may be negative)."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("long")
