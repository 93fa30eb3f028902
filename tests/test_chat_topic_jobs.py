"""Chat and whole-topic jobs against row-by-row Python versions."""

from collections import Counter, defaultdict
from datetime import timezone

import pytest
from pyspark.sql import functions as F

import brute as B
from streamtally.plans import topics as T


TABLES = ["evo_csv_topic", "evo_json_topic", "chat_topic", "smoker_topic"]


def test_offsets_copies_throughput(spark, odd_dir):
    allrows = [r for t in TABLES for r in B.load(odd_dir, t)]
    keys = Counter((r["topic"], r["partition"], r["offset"]) for r in allrows)
    red = {(r.topic, r.partition, r.offset): r.copies for r in T.redelivered_offsets(spark, odd_dir).collect()}
    assert red == {k: v for k, v in keys.items() if v > 1}
    ranges = {(r.topic, r.partition): r for r in T.partition_offset_ranges(spark, odd_dir).collect()}
    parts = defaultdict(list)
    for r in allrows:
        parts[(r["topic"], r["partition"])].append(r)
    for k, rs in parts.items():
        offs = {r["offset"] for r in rs}
        g = ranges[k]
        assert (g.min_offset, g.max_offset, g.records, g.copies) == (min(offs), max(offs), len(offs), len(rs) - len(offs))
        assert g.missing_offsets == max(offs) - min(offs) + 1 - len(offs)
    uniq = B.once(allrows)
    mins = Counter()
    byt = Counter()
    for r in uniq:
        m = (r["topic"], r["timestamp"].astimezone(timezone.utc).replace(second=0, microsecond=0))
        mins[m] += 1
        byt[m] += len(r["value"]) if r["value"] is not None else 0
    got = {(r.topic, r.minute.replace(tzinfo=timezone.utc)): (r.records, r.value_bytes, r.is_peak)
           for r in T.topic_throughput_minutes(spark, odd_dir).collect()}
    peak = defaultdict(int)
    for (t, _), n in mins.items():
        peak[t] = max(peak[t], n)
    assert got == {k: (n, byt[k], n == peak[k[0]]) for k, n in mins.items()}


def test_decode_and_ingest(spark, odd_dir, scratch):
    got = T.decode_topic_text(spark, odd_dir, out_dir=scratch).collect()
    uniq = B.once([r for t in TABLES for r in B.load(odd_dir, t)])
    assert len(got) == len(uniq)
    exp = {(r["topic"], r["partition"], r["offset"]): B.text(r["value"]) for r in uniq}
    for r in got:
        assert (r.text, r.reject_reason) == exp[(r.topic, r.partition, r.offset)]
    t1 = T.topic_dump_ingest(spark, odd_dir, out_dir=scratch).collect()
    t2 = T.topic_dump_ingest(spark, odd_dir, out_dir=scratch).collect()
    assert len(t1) == len(uniq) and sorted(map(tuple, t1)) == sorted(map(tuple, t2))


def test_ingest_rejects_bad_envelope(spark, odd_dir, scratch):
    from streamtally.sources.topics import EnvelopeError, read_topic
    df = read_topic(spark, odd_dir, "chat_topic").drop("timestampType")
    with pytest.raises(EnvelopeError):
        T.ingest_topics([df], f"{scratch}/bad")
    raw = read_topic(spark, odd_dir, "chat_topic")
    df2 = raw.withColumn("offset", raw["offset"].cast("int"))
    with pytest.raises(EnvelopeError):
        T.ingest_topics([df2], f"{scratch}/bad2")


def test_reject_report(spark, odd_dir):
    got = {(r.topic, r.reason): r.records for r in T.reject_quarantine_report(spark, odd_dir).collect()}
    want = Counter()
    for r in B.once(B.load(odd_dir, "evo_csv_topic")):
        st, _ = B.csv_line(r["value"])
        if st != "ok":
            want[(r["topic"], st)] += 1
    for r in B.once(B.load(odd_dir, "chat_topic")):
        s, reason = B.text(r["value"])
        o = B.strict_object(s) if s is not None else None
        if reason:
            want[(r["topic"], reason)] += 1
        elif o is None:
            want[(r["topic"], "bad_json")] += 1
        else:
            a = o.get("author", "unknown")
            if not (a is None or isinstance(a, str) or (isinstance(a, int) and not isinstance(a, bool))):
                want[(r["topic"], "bad_author")] += 1
    for key in [k for k in got if k[0] in ("evo_attempts_csv", "chat_messages")]:
        assert got[key] == want[key]
    assert {k for k in got if k[0] in ("evo_attempts_csv", "chat_messages")} == set(want)


def test_custom_codec(spark, odd_dir):
    got = T.custom_codec_decode(spark, odd_dir).collect()
    uniq = {(r["topic"], r["partition"], r["offset"]): r["value"] for t in TABLES for r in B.load(odd_dir, t)}
    for r in got:
        v = uniq[(r.topic, r.partition, r.offset)]
        assert r.text == (None if v is None else bytes(v).decode("utf-8", errors="replace"))
    one = spark.createDataFrame([(b"caf\xe9",)], "value binary")
    assert T.decode_with(one, T.latin1_codec).first().text == "café"
    assert T.decode_with(one, lambda c: F.decode(c, "ISO-8859-1"), python=False).first().text == "café"
    assert T.decode_with(one, lambda b: b.decode("latin-1").upper(), python=True).first().text == "CAFÉ"
    broken = T.decode_with(one, lambda b: b.decode("ascii"), python=True).first()
    assert broken.text is None and broken.error.startswith("UnicodeDecodeError")
    assert T.decode_with(one.withColumn("value", F.lit(None).cast("binary")), lambda b: b.decode("ascii"), python=True).first()[-2:] == (None, None)
    assert T.decode_with(one, lambda c: F.lit(None).cast("string"), python=False).first().error == "no text"
