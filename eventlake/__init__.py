"""eventlake: clean and analyse application event logs with PySpark.

The library turns raw landed app events (typed envelopes or JSON Lines text)
into a clean, deduplicated, day-partitioned event table and offers the
quality audits and product analytics that data teams run on top of it.

Layout:

* ``contract``    - the event contract v1: fields, allowed values, rules.
* ``functions``   - ``Column`` builders (time parsing, JSON, hashing, envelope).
* ``operators``   - ``DataFrame -> DataFrame`` steps (cleaning, quality,
  sessions, users, payload analytics, approximate statistics).
* ``sources``     - readers and writers (Parquet tables, JSON Lines folders).
* ``plans``       - whole jobs (clean, merge, incremental, re-clean, export)
  and the named queries over a folder of tables.
* ``streaming``   - Structured Streaming versions of the cleaning job and the
  live metrics.
"""

__version__ = "0.1.0"
