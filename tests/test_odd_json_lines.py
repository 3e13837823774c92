"""JSON texts that parsers stumble over: no line stops a job, and each has a defined result."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from eventlake.functions.jsontext import canonical_json, with_canonical_json
from eventlake.operators.clean import clean
from eventlake.operators.schema import infer_json_schema
from eventlake.sources.jsonl import parse_lines

# Every line below is made up for this test, many of them damaged on purpose.
DEEP = 3000
GOOD = '{"event_id":"e1","event_name":"login","event_time":"2026-02-01T00:00:00Z","user_id":7,"session_id":"s","platform":"web","schema_version":1,"properties":%s}'

# line -> event_id, user_id, properties, whether the whole line is kept as corrupt, whether it is one object
LINES = {
    '{"event_id":"a\\ud800"}': ("a?", None, None, False, True),
    '{"event_id":"a","properties":{"k\\ud800":"\\ude00"}}': ("a", None, '{"k?":"?"}', False, True),
    '{"event_id":"😀","properties":{"b":"😀\\ud83d\\ude00\\\\ud83d\\n\\"","a":1}}': ("😀", None, '{"b":"😀😀\\\\ud83d\\n\\"","a":1}', False, True),
    '{"event_id":"a","properties":{"z":1,"a":2,"z":3}}': ("a", None, '{"z":1,"a":2,"z":3}', False, True),
    '{"event_id":"a","event_id":"b","user_id":1,"user_id":null}': ("b", None, None, False, True),
    '{"event_id":{"k":1,"k":2},"user_id":5}': (None, 5, None, True, True),
    '{"user_id":5,"properties":"{\\"a\\":1}"}': (None, 5, None, True, True),
    '{"user_id":5,"properties":[1]}': (None, 5, None, True, True),
    '{"user_id":"5"}': (None, None, None, True, True),
    '{"user_id":5.0}': (None, None, None, True, True),
    '{"user_id":12345678901234567890123,"event_id":"x"}': ("x", None, None, True, True),
    '{"event_id":"a","properties":{"n":1E400,"t":"x: 1E400"}}': ("a", None, '{"n":1E400,"t":"x: 1E400"}', False, True),
    '{"event_id":"a: 1E400,"}': ("a: 1E400,", None, None, False, True),
    '{"event_id":"a"} x': (None, None, None, True, False),
    '{"event_id":"a"},{"event_id":"b"}': (None, None, None, True, False),
    "{'event_id':'a'}": (None, None, None, True, False),
    '{"user_id":NaN}': (None, None, None, True, False),
    "null": (None, None, None, True, False),
    "": (None, None, None, True, False),
    "{}": (None, None, None, False, True),
    '{"event_id":"a","x":' + "[" * DEEP + "]" * DEEP + "}": (None, None, None, True, False),
    '{"event_id":"a","properties":' + '{"k":' * DEEP + "1" + "}" * DEEP + "}": (None, None, None, True, False),
}


def test_every_line_has_a_result(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    parsed = parse_lines(lines, is_object="whole")
    got = {r.line: (r.event_id, r.user_id, r.properties, r._corrupt_record == r.line, r.whole) for r in parsed.collect()}
    assert got == LINES


def test_lines_are_parsed_once_and_without_python(spark, capsys):
    lines = spark.createDataFrame([(GOOD % '{"a":"😀"}',)], "line string")
    parse_lines(lines).explain("formatted")
    plan = capsys.readouterr().out
    assert "EvalPython" not in plan and "Union" not in plan


def test_odd_lines_do_not_stop_cleaning(spark):
    lines = spark.createDataFrame([(x,) for x in [*LINES, GOOD % '{"b":1e5,"a":"\\ud83d\\ude00"}']], "line string")
    rows = clean(parse_lines(lines)).collect()
    assert [(r.event_id, r.properties_json) for r in rows] == [("e1", '{"a":"😀","b":100000}')]


def test_schema_of_odd_lines(spark):
    deep = '{"k":' * DEEP + "true" + "}" * DEEP
    lines = [deep, "[" * 200_000, '{"a\\ud800":1}', '{"m":{"x":{"y":1}},"n.o":2,"mm":{"x":1}}', '{"m":"text"}', '{"m":[{"z":1}]}', '{"i":' + "9" * 5000 + "}"]
    found = {r.field: r.type for r in infer_json_schema(spark.createDataFrame([(x,) for x in lines], "line string").repartition(3)).collect()}
    assert found.pop(".".join(["k"] * DEEP)) == "boolean"
    others = {k: v for k, v in found.items() if not set(k) <= set("k.")}
    assert len(found) - len(others) == DEEP - 1
    assert others == {"a?": "bigint", "m": "string", "n.o": "bigint", "mm": "struct", "mm.x": "bigint", "i": "double"}


@pytest.mark.parametrize(
    "text, want",
    [
        ('{"😀":1,"Ａ":2,"a":3}', '{"a":3,"Ａ":2,"😀":1}'),
        ('{"\\ud83d\\ude00":1,"\\uff21":"\\\\\\ud83d\\ude00"}', '{"Ａ":"\\\\😀","😀":1}'),
        ('{"b":[-2.5e+999,1E400],"a":"x: 1E400,"}', None),
        ('{"a":[-2.5e+999,1E400]}', '{"a":[-2.5E999,1E400]}'),
        ('{"c":1e5,"b":1.5e3,"a":2.50,"d":1.0}', '{"a":2.5,"b":1500,"c":100000,"d":1}'),
        ('{"a":"half \\ud800"}', '{"a":"half ?"}'),
        ('{"a":1e5,"a":2}', None),
        ("[1e5]", None),
    ],
)
def test_canonical_payloads(spark, text, want):
    frame = with_canonical_json(spark.createDataFrame([(text,)], "p string").withColumn("one", canonical_json("p")), "p", "two")
    row = frame.withColumn("again", canonical_json("one")).first()
    if '"a":"x: 1E400,"' in text:  # a string that looks like a number keeps its text
        assert json.loads(row.one)["a"] == "x: 1E400,"
    else:
        assert row.one == want
    assert row.two == row.one == row.again


def test_canonical_order_is_by_code_point(spark):
    keys = ["a", "Z", "é", "퟿", "", "Ａ", "�", "😀", "😁", "\U0010ffff", "a😀", "aＡ", "😀a"]
    text = json.dumps({k: 1 for k in keys}, ensure_ascii=False)
    for written in (text, json.dumps(json.loads(text))):
        out = spark.createDataFrame([(written,)], "p string").select(canonical_json(F.col("p"))).first()[0]
        assert list(json.loads(out)) == sorted(keys)
