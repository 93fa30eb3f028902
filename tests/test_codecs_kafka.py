"""Encoders round-trip through the decoders and Python's parsers; Kafka options are well formed."""

import csv
import json

import pytest
from pyspark.sql import functions as F

from streamtally.functions import csv_fields as C
from streamtally.functions.codecs import encode_csv, encode_json
from streamtally.plans.files import topic_envelope
from streamtally.sources import kafka as K

# made-up records for the test, with quoting hazards
ROWS = [("a,b", 'say "hi"', None, "multi\nline", True), ("", "plain", "ß ✨", "tab\there", False),
        (None, None, None, None, None)]
SCHEMA = "a string, b string, c string, d string, e boolean"


def test_csv_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    cols = [F.col(c) for c in "abcde"]
    out = df.select(encode_csv(cols).alias("v"))
    back = out.select(C.split_fields(F.col("v").cast("string")).alias("f")).collect()
    for row, enc, dec in zip(ROWS, out.collect(), back):
        text = bytes(enc.v).decode("utf-8")
        expect = ["" if x is None else str(x).lower() if isinstance(x, bool) else str(x) for x in row]
        assert next(csv.reader([text])) == expect
        assert dec.f == expect


def test_json_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = df.select(encode_json([F.col(c) for c in "abcde"]).alias("v")).collect()
    for row, enc in zip(ROWS, out):
        assert json.loads(bytes(enc.v).decode("utf-8")) == dict(zip("abcde", row))


def test_kafka_options():
    o = K.source_options(" evo_attempts_csv ", max_offsets_per_trigger=200)
    assert o["subscribe"] == "evo_attempts_csv" and o["startingOffsets"] == "earliest"
    assert o["maxOffsetsPerTrigger"] == "200" and o["kafka.bootstrap.servers"] == K.DEFAULT_BROKER
    with pytest.raises(ValueError):
        K.source_options("  ")
    with pytest.raises(ValueError):
        K.sink_options("")
    assert K.sink_options("t", "b:1") == {"kafka.bootstrap.servers": "b:1", "topic": "t"}


def test_kafka_records(spark):
    df = spark.createDataFrame([("k1", "v1"), (None, "v2")], "k string, v string")
    rec = K.to_kafka_records(df, F.col("v"), F.col("k")).collect()
    assert [(r.key, bytes(r.value)) for r in rec] == [(bytearray(b"k1"), b"v1"), (None, b"v2")]
    custom = K.to_kafka_records(df, F.col("v"), encode=lambda c: F.encode(F.upper(c), "UTF-8")).collect()
    assert [bytes(r.value) for r in custom] == [b"V1", b"V2"]


def test_published_offsets_follow_files_longer_than_a_stretch(spark):
    rows = [(file, i, f"{file}{i}".encode()) for file in "ab" for i in range(5)]
    topic = topic_envelope(spark.createDataFrame(rows, "file string, element long, value binary"), "t", None, 1, ["file", "element"], stretch=2)
    assert [bytes(r.value) for r in topic.orderBy("offset").collect()] == [value for _, _, value in rows]
