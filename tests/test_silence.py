"""Silence alerts against a plain Python version, with batches in any order, repeated records and restarts."""

from collections import defaultdict
from datetime import timedelta, timezone

from pyspark.sql import functions as F

import brute as B
from streamtally.plans.streams import smoker_silence_alerts
from streamtally.sources.topics import ENVELOPE, read_topic
from streamtally.streaming.silence import silence_alerts, silences_so_far

LIMIT = timedelta(minutes=10)


def plain(rows):
    seen, out = defaultdict(set), set()
    for r in rows:
        seen[None if r["key"] is None else bytes(r["key"]).decode()].add(r["timestamp"].astimezone(timezone.utc))
    latest = max(max(x) for x in seen.values())
    for device, times in seen.items():
        times = sorted(times)
        out |= {(device, a, b) for a, b in zip(times, times[1:]) if b - a > LIMIT}
        if latest - times[-1] > LIMIT:
            out.add((device, times[-1], None))
    return out


def found(rows):
    utc = lambda t: t and t.astimezone(timezone.utc)
    rows = [(r[0], utc(r[1]), utc(r[2])) for r in rows.select(*rows.columns[:3]).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_stored_readings(spark, odd_dir):
    want = plain(B.load(odd_dir, "smoker_topic"))
    assert want and found(smoker_silence_alerts(spark, odd_dir)) == want


def test_restarts_and_mixed_batches(spark, odd_dir, scratch):
    # The topic arrives in parts without any order, one of them twice; the stream stops after each.
    rows = read_topic(spark, odd_dir, "smoker_topic").select(*ENVELOPE.names).withColumn("_part", F.pmod(F.hash("offset"), F.lit(3)))
    for part in (0, 2, 0, 1):
        rows.where(F.col("_part") == part).drop("_part").coalesce(2).write.mode("append").parquet(f"{scratch}/topic")
        silence_alerts(spark, f"{scratch}/topic", f"{scratch}/run")
    want = plain(B.load(odd_dir, "smoker_topic"))
    assert found(silences_so_far(spark, f"{scratch}/run")) == want
    assert want <= found(spark.read.parquet(f"{scratch}/run/alerts"))


def test_an_alert_comes_during_the_silence(spark, scratch):
    # Invented devices: one stops after a minute and comes back after an hour, while the other goes on.
    start = 1_772_000_000
    topic = lambda key, minute: spark.createDataFrame([(key, start + 60 * minute)], "key string, t long").select(
        F.col("key").cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.lit(minute).cast("long").alias("offset"), F.timestamp_seconds("t").alias("timestamp"), F.lit(0).alias("timestampType"))
    alerts = []
    for step in ([("a", 0), ("a", 1), ("b", 0), ("b", 9)], [("b", 18)], [("a", 60)]):
        for key, minute in step:
            topic(key, minute).write.mode("append").parquet(f"{scratch}/topic")
        silence_alerts(spark, f"{scratch}/topic", f"{scratch}/run", files_per_batch=100)
        alerts.append({(r.device, int(r.silent_since.timestamp() - start) // 60, r.resumed_at and int(r.resumed_at.timestamp() - start) // 60)
                       for r in spark.read.parquet(f"{scratch}/run/alerts").where(F.col("batch_id") == len(alerts)).collect()})
    assert alerts == [set(), {("a", 1, None)}, {("a", 1, 60), ("b", 18, None)}]
