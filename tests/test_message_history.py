"""Word trends, reading delays, message formats and converted attempts against row-by-row Python versions."""

import json
import math
import unicodedata
from collections import defaultdict
from datetime import timedelta, timezone

import pytest

import brute as B
from streamtally.functions.csv_fields import ATTEMPT_FIELDS
from streamtally.plans import attempts, publish, topics

JSON_TABLES = ["evo_json_topic", "chat_topic", "smoker_topic"]


def day_of(row):
    return row["timestamp"].astimezone(timezone.utc).date()


def objects(tables_dir, table):
    for r in B.once(B.load(tables_dir, table)):
        s, _ = B.text(r["value"])
        o = B.strict_object(s) if s is not None else None
        if o is not None:
            yield r, o


def words_of(text):
    lone = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text.lower())
    return set(lone.split())


@pytest.mark.parametrize("stretch", [100_000, 7])
def test_read_delays(spark, odd_dir, stretch, scratch):
    commits = B.load(odd_dir, "consumer_commits")
    marks = defaultdict(list)
    for c in commits:
        if c["next_offset"] is not None:
            marks[c["group_id"], c["topic"], c["partition"]].append((c["next_offset"], c["committed_at"]))
    delays = defaultdict(list)
    for r in B.once([r for t in ["evo_csv_topic", *JSON_TABLES] for r in B.load(odd_dir, t)]):
        for group in {c["group_id"] for c in commits if c["topic"] == r["topic"]}:
            read = min((at for n, at in marks[group, r["topic"], r["partition"]] if n > r["offset"]), default=None)
            delays[group, r["topic"], day_of(r)].append(None if read is None else (read - r["timestamp"]) / timedelta(seconds=1))
    want = {}
    for key, all_delays in delays.items():
        read = sorted(x for x in all_delays if x is not None)
        p95 = read[math.ceil(len(read) * 95 / 100) - 1] if read else None
        want[key] = (len(all_delays), len(all_delays) - len(read), p95, read[-1] if read else None)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in topics.consumer_read_delay(spark, odd_dir, stretch, scratch).collect()}
    assert got == want


def json_type(x):
    kinds = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object"}
    return kinds.get(type(x), "number")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_message_fields(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    want = {}
    for table in JSON_TABLES:
        rows = list(objects(tables, table))
        for field in {k for _, o in rows for k in o}:
            for r, o in rows:
                key = (r["topic"], field, json_type(o[field]) if field in o else "missing")
                n, first, last = want.get(key, (0, r["timestamp"], r["timestamp"]))
                want[key] = (n + 1, min(first, r["timestamp"]), max(last, r["timestamp"]))
    got = topics.json_message_fields(spark, tables, scratch).collect()
    assert len(got) == len(want)
    utc = lambda t: t.astimezone(timezone.utc)
    assert {tuple(r)[:3]: (r.messages, utc(r.first_ts), utc(r.last_ts)) for r in got} == {k: (n, utc(a), utc(b)) for k, (n, a, b) in want.items()}


def test_converted_attempts(spark, odd_dir, scratch):
    want = {}
    for a in B.csv_attempts(odd_dir):
        o = {k: v for k, v in zip(ATTEMPT_FIELDS, a["fields"]) if v is not None} | {"is_valid": a["success"]}
        number = o.get("event_id", "").strip()
        digits = number.removeprefix("-")
        if digits.isascii() and digits.isdigit() and len(digits) <= 18:
            o["event_id"] = int(number)
        want[a["partition"], a["offset"]] = o
    got = publish.attempts_csv_to_json(spark, odd_dir, scratch).collect()
    assert len(got) == len(want)
    assert {(r.partition, r.offset): json.loads(r.value) for r in got} == want
    n_rejected = spark.read.parquet(f"{scratch}/quarantine").count()
    assert n_rejected + len(got) == len(B.once(B.load(odd_dir, "evo_csv_topic")))
    # The JSON consumer counts the converted messages as the CSV consumer counts the lines.
    spark.read.parquet(f"{scratch}/topic").write.parquet(f"{scratch}/evo_json_topic.parquet")
    board = {(r.label, r.attempts, r.successes, r.rank) for r in attempts.json_board(spark, scratch).collect()}
    named = B.board([a for a in B.csv_attempts(odd_dir) if a["fields"][0] == "evolution_attempt"])
    assert board == {(r["label"], r["attempts"], r["successes"], r["rank"]) for r in named}


def test_read_delay_sorts_numbers_only(spark, odd_dir, scratch):
    """Every record is sorted once for each group, so names of groups and topics must stay out of the rows."""
    topics.consumer_read_delay(spark, odd_dir, out_dir=scratch)
    assert not [f.name for f in spark.read.parquet(f"{scratch}/delays").schema if f.dataType.typeName() == "string"]
