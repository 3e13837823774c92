"""Named queries against their reference SQL, evaluated by DuckDB on the same tables."""

from __future__ import annotations

import datetime

import duckdb
import pytest

from eventlake.plans import reports
from eventlake.plans.reports_sql import REFERENCE_SQL

VIEWS = ("app_events", "clean_history", "feature_actions", "event_lines", "events")


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, duck, folder, name):
    expected = _rows(duck.sql(REFERENCE_SQL[name]).fetchall())
    got = _rows(tuple(r) for r in getattr(reports, name)(spark, folder).collect())
    assert got == expected
