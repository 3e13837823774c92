"""The cleaning job and the merged table against a brute-force restatement."""

from __future__ import annotations

import pyarrow.parquet as pq

from eventlake.contract import CLEAN_COLUMNS
from eventlake.plans import reports
from tests.brute import naive_utc, survivors, valid_rows


def _landed(d):
    return pq.read_table(f"{d}/app_events.parquet").to_pylist()


def _got(df):
    return {r[0]: tuple(naive_utc(x) for x in r) for r in df.collect()}


def test_clean_events_matches_brute_force(spark, small_dir):
    exp = survivors(valid_rows(_landed(small_dir)))
    got = _got(reports.clean_events(spark, small_dir))
    assert got == exp


def test_clean_events_on_odd_rows(spark, odd_dir):
    exp = survivors(valid_rows(_landed(odd_dir)))
    assert _got(reports.clean_events(spark, odd_dir)) == exp


def test_merge_into_history_on_odd_rows(spark, odd_dir):
    hist = pq.read_table(f"{odd_dir}/clean_history.parquet").select(list(CLEAN_COLUMNS)).to_pylist()
    hist_rows = [tuple(naive_utc(r[c]) for c in CLEAN_COLUMNS) for r in hist]
    exp = survivors(hist_rows + valid_rows(_landed(odd_dir)))
    assert _got(reports.merge_into_history(spark, odd_dir)) == exp


def test_merge_into_history_matches_brute_force(spark, small_dir):
    hist = pq.read_table(f"{small_dir}/clean_history.parquet").select(list(CLEAN_COLUMNS)).to_pylist()
    hist_rows = [tuple(naive_utc(r[c]) for c in CLEAN_COLUMNS) for r in hist]
    exp = survivors(hist_rows + valid_rows(_landed(small_dir)))
    assert _got(reports.merge_into_history(spark, small_dir)) == exp


def test_stage_count_law(spark, small_dir):
    c = reports.clean_stage_counts(spark, small_dir).first()
    assert c["raw_rows"] >= c["valid_rows"] >= c["output_rows"]
    assert c["output_rows"] == reports.clean_events(spark, small_dir).count()


def test_clean_does_not_depend_on_partitioning(spark, small_dir):
    from eventlake.operators.clean import clean
    from eventlake.plans.inputs import landed

    raw = landed(spark, small_dir)
    a = clean(raw.repartition(3)).exceptAll(clean(raw.repartition(11))).count()
    assert a == 0
