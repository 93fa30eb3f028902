"""Values at the edges: case folding of every character, very long event ids, and streams in more batches."""

import sys

from pyspark.sql import functions as F

import brute as B
from streamtally.sources.files import read_rules_csv
from streamtally.functions.json_values import double_text
from streamtally.functions.text import match_key
from streamtally.plans import attempts, draws, streams
from streamtally.sources.topics import read_topic


def test_match_key_folds_every_character(spark):
    chars = [chr(i) for i in range(0x21, sys.maxunicode + 1) if chr(i).casefold() != chr(i) or chr(i) in "ıſς"]
    rows = spark.createDataFrame([(c, f"x{c}x".casefold()) for c in chars], "c string, folded string")
    wrong = rows.where(match_key(F.concat(F.lit("x"), F.col("c"), F.lit("x"))) != F.col("folded")).collect()
    assert [(r.c, r.folded) for r in wrong] == []


def test_event_ids_too_long_for_a_number_are_ignored(spark, small_dir, scratch):
    topic = read_topic(spark, small_dir, "evo_csv_topic").where("partition = 0").orderBy("offset").limit(20)
    # A made-up line with an id of 25 digits after the last real one.
    line = F.encode(F.lit("evolution_attempt,Morvik,Tarn,jump,True,m,a,2026-03-02T00:00:00+00:00," + "9" * 25), "UTF-8")
    last = topic.orderBy(F.desc("offset")).limit(1).withColumn("value", line).withColumn("offset", F.lit(10**6).cast("long"))
    topic.unionByName(last).write.parquet(f"{scratch}/evo_csv_topic.parquet")
    assert all(r.end_offset < 10**6 for r in attempts.event_id_restarts(spark, scratch).collect())


def test_more_batches_lose_no_windows(spark, small_dir):
    counted = [streams.attempts_per_minute_stream(spark, small_dir, n).agg(F.sum("attempts")).first()[0] for n in (4, 12)]
    # Only events that arrive hours late, about one in a hundred, may depend on where the batches end.
    assert counted[1] >= 0.97 * counted[0]


def test_numbers_keep_their_shortest_text(spark):
    numbers = [0.0, -0.0, 1.0, 1.5, -2.25, 1e3, 1234567.5, 1e7, 12345678.9, 123456789012345.6, 1e15, 1e16, 1.25e16, -3e22, 1e100,
               0.1, 0.001, 0.00125, 0.0001, -0.000123, 1e-5, 1.5e-7, 1e-300, 1.7976931348623157e308]
    rows = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", double_text(F.col("x")).alias("t")).collect()
    assert [r.t for r in rows] == [repr(r.x) for r in rows]


def test_labels_are_seen_under_one_key(spark, odd_dir):
    got = {r.evolution_key: r for r in draws.label_first_seen(spark, odd_dir).collect()}
    keys = {kind: {(x["label"] or "").strip().casefold() for x in rows}
            for kind, rows in (("csv", B.csv_attempts(odd_dir)), ("json", B.json_attempts(odd_dir)))}
    assert set(got) == keys["csv"] | keys["json"]
    assert {k for k, r in got.items() if r.csv_first_ts} == keys["csv"]
    assert {k for k, r in got.items() if r.json_first_ts} == keys["json"]
    assert all(r.csv_first_ts is None or r.csv_first_ts <= r.csv_last_ts for r in got.values())
    rules = {(r.evolution).strip().casefold() for r in draws.read_rules(spark, odd_dir).collect() if r.evolution is not None}
    assert {k for k, r in got.items() if r.known} == set(got) & rules


def test_rules_file_with_line_breaks_in_quotes(spark, scratch):
    # A rules file made up for the test.
    with open(f"{scratch}/rules.csv", "w", newline="") as f:
        f.write('evolution,correct_action\r\n"Two\nlines","Say ""hi"",\r\nthen go"\r\n\r\nPlain,6" ruler\nLast,')
    got = [tuple(r) for r in read_rules_csv(spark, f"{scratch}/rules.csv").orderBy("line_no").collect()]
    assert got == [(2, "Two\nlines", 'Say "hi",\r\nthen go'), (3, None, None), (4, "Plain", '6" ruler'), (5, "Last", None)]
