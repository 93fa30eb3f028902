"""Learned models: held-out quality and the forward-looking target against a brute-force scan."""

from pyspark.sql import functions as F

import brute as B
from streamtally.plans import models as M
from streamtally.plans.readings import kept


def test_attempt_outcome_model_beats_chance(spark, odd_dir):
    scored = M.attempt_outcome_model(spark, odd_dir).cache()
    assert scored.count() > 100
    assert M.auc(scored, "success") > 0.8


def test_stall_onset_model_beats_chance(spark, odd_dir):
    scored = M.stall_onset_model(spark, odd_dir).cache()
    assert scored.count() > 100
    assert M.auc(scored, "stall_follows") > 0.7


def test_stall_onset_model_trains_on_stored_features(spark, scratch):
    """Training reads its rows many times; the topic must not be decoded each time."""
    # made-up readings: the temperature stands still now and then
    value = F.to_json(F.struct(F.lit("2026-03-02T00:00:00").alias("timestamp"), F.expr("id + if(id % 40 < 20, id % 7, -(id % 40))").cast("double").alias("temperature")))
    rows = spark.range(1500).select(
        F.encode(F.lit("s1"), "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"), F.lit("smoker_readings").alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"), F.lit(0).alias("timestampType"))
    rows.write.parquet(f"{scratch}/smoker_topic.parquet")
    scored = M.stall_onset_model(spark, scratch, out_dir=f"{scratch}/out")
    assert scored.count() > 100
    assert all(f"{scratch}/out/features/" in f for f in scored.inputFiles())


def test_stall_onset_target(spark, odd_dir):
    rows = B.kept_readings(odd_dir)
    want = {}
    for s, items in B.series(rows).items():
        temps = [r["temperature"] for r in items]
        alerts = [i >= 4 and max(temps[i - 4:i + 1]) - min(temps[i - 4:i + 1]) <= 0.2 for i in range(len(temps))]
        for i, r in enumerate(items):
            want[(r["partition"], r["offset"])] = float(any(alerts[i + 1:i + 11]))
    for bucket in (100_000, 6):
        got = {(r.partition, r.offset): r.label_y
               for r in M.stall_onset_features(kept(spark, odd_dir), bucket_size=bucket).collect()}
        assert got == want
