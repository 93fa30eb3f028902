"""Message decoders against Python's json and csv modules, on the odd and the small tables."""

import json

import pytest
from pyspark.sql import functions as F

import brute as B
from streamtally.operators import messages as M
from streamtally.sources.topics import read_topic


@pytest.fixture(params=["odd", "small"])
def tables(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


def test_csv_lines(spark, tables):
    rows = M.csv_attempt_lines(read_topic(spark, tables, "evo_csv_topic")).collect()
    names = ["event", "species", "chosen_evolution", "chosen_action", "is_valid", "message", "author", "ts", "event_id"]
    for r in rows:
        st, f = B.csv_line(r.value)
        assert r.status == st
        if st == "ok":
            assert [r[n] for n in names] == f


def test_csv_quoting_edges(spark):
    # made-up lines for the test
    lines = ['a,"b,c",d', '"x""y",z', 'ab"c,d', '"open, to end', '"q"tail,next', 'a,b', ',,,', '"",""',
             'a,"multi\nline",b', 'bare\nbreak,x', 'one\r\n', '  ', 'x,"y\r"\r']
    df = spark.createDataFrame([(l.encode(),) for l in lines], "value binary")
    got = M.csv_attempt_lines(df).collect()
    names = ["event", "species", "chosen_evolution", "chosen_action", "is_valid", "message", "author", "ts", "event_id"]
    for line, r in zip(lines, got):
        st, f = B.csv_line(line.encode())
        assert r.status == st, line
        if st == "ok":
            assert [r[n] for n in names] == f, line


def test_json_attempts(spark, tables):
    rows = M.json_attempt_objects(read_topic(spark, tables, "evo_json_topic")).collect()
    for r in rows:
        s, _ = B.text(r.value)
        o = B.strict_object(s) if s is not None else None
        if o is None or not (o.get("chosen_evolution", "") is None or isinstance(o.get("chosen_evolution", ""), str)):
            assert r.status == "rejected"
        elif o.get("event") != "evolution_attempt":
            assert r.status == "other_event"
        else:
            assert r.status == "ok"
            assert r.label == B.label(str(o.get("chosen_evolution", "")))
            assert r.success == bool(o.get("is_valid", False))


def test_json_strictness(spark):
    # made-up payloads for the test
    cases = ['{"event": "evolution_attempt"}', '{"event": "evolution_attempt"} trailing', "{'event': 'x'}",
             '{"event": "evolution_attempt", "is_valid": NaN}', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1}]',
             '{"a":1}, {"b":2}', '[1]', '"s"', '42', '{bad', ' {"a": 1} ', '{"a":{"b":1}',
             '{"event":"evolution_attempt","is_valid":false,"is_valid":true}', '{"a":[1,2]} ]x', '']
    df = spark.createDataFrame([(c.encode(),) for c in cases], "value binary")
    from streamtally.functions import json_values as J
    got = J.with_object(df.withColumn("t", F.col("value").cast("string")), "t", "o").collect()
    for c, r in zip(cases, got):
        assert (r.o is not None) == (B.strict_object(c) is not None), c


def test_json_truthiness(spark):
    # made-up flags for the test
    vals = ['"false"', "2", "[0]", "0", '""', "[]", "{}", "null", "0.0", "true", "false", '{"a":1}', "2.5", '"x"']
    payloads = ['{"event":"evolution_attempt","is_valid":%s}' % v for v in vals] + ['{"event":"evolution_attempt"}']
    df = spark.createDataFrame([(p.encode(),) for p in payloads], "value binary")
    got = [r.success for r in M.json_attempt_objects(df).collect()]
    assert got == [bool(json.loads(p).get("is_valid", False)) for p in payloads]


def test_chat_and_smoker(spark, tables):
    for r in M.chat_messages(read_topic(spark, tables, "chat_topic")).collect():
        s, reason = B.text(r.value)
        if reason:
            assert r.status == reason
            continue
        o = B.strict_object(s)
        if o is None:
            assert r.status == "bad_json"
            continue
        a = o.get("author", "unknown")
        if a is None or isinstance(a, str) or (isinstance(a, int) and not isinstance(a, bool)):
            assert r.status == "ok" and r.author == (a if a is None or isinstance(a, str) else str(a))
        else:
            assert r.status == "bad_author"
    for r in M.smoker_readings(read_topic(spark, tables, "smoker_topic")).collect():
        s, reason = B.text(r.value)
        o = B.strict_object(s) if s is not None else None
        if reason:
            assert r.status == reason
        elif o is None:
            assert r.status == "bad_json"
        elif o.get("temperature") is None or o.get("timestamp") is None:
            assert r.status == "missing_field"
        elif isinstance(o["temperature"], bool) or not isinstance(o["temperature"], (int, float)):
            assert r.status == "bad_temperature"
        else:
            assert r.status == "ok" and r.temperature == float(o["temperature"])
