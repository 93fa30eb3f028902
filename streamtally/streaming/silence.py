"""Alerts for devices that stop sending while their topic goes on.

All that has to be known of a device is when it was there: the spans of time in which no two records are further apart
than the limit. Spans can be joined in any order and as often as one likes, so late and repeated records, the size of the
batches and restarts make no difference. A device that never pauses is a single span, however many records it sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.timefmt import epoch_bucket
from streamtally.streaming.jobs import _batch_path, _finish, _start, _store, topic_stream


def joined_spans(spans: DataFrame, minutes: int) -> DataFrame:
    """``spans`` (device, first, last) of which those at most ``minutes`` apart have become one."""
    before = Window.partitionBy("device").orderBy("first", "last")
    reach = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.unix_micros("first") - F.unix_micros(reach) > minutes * 60_000_000, F.lit(True))
    numbered = spans.withColumn("_new", new.cast("int")).withColumn("_span", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("device", "_span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_span")


def silences(spans: DataFrame, minutes: int) -> DataFrame:
    """The pauses between a device's spans, and the one after its last span if the topic has gone on for longer than ``minutes``."""
    latest = spans.agg(F.max("last").alias("latest"))
    resumed = F.min("first").over(Window.partitionBy("device").orderBy("first").rowsBetween(1, 1))
    pauses = spans.withColumn("resumed_at", resumed).join(F.broadcast(latest))
    lasting = F.unix_micros("latest") - F.unix_micros("last") > minutes * 60_000_000
    return pauses.where(F.col("resumed_at").isNotNull() | lasting).select("device", F.col("last").alias("silent_since"), "resumed_at")


def silence_alerts(spark: SparkSession, source: str | DataFrame, out: str, files_per_batch: int = 1, minutes: int = 10, trigger: str | None = None):
    """Watch a topic for keys without a record for more than ``minutes``, by the broker's time.

    Each batch stores all silences so far (``out/silences``), and in ``out/alerts`` those that it has begun, ended or
    changed. The time that counts is that of the latest record of any device, so an alert doesn't wait for the silent one.
    """
    stream = topic_stream(spark, source, files_per_batch).select(F.col("key").cast("string").alias("device"), "timestamp")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Records of one interval as long as the limit belong to one span.
        spans = batch.groupBy("device", epoch_bucket(F.col("timestamp"), minutes * 60).alias("_part")).agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).drop("_part")
        if batch_id > 0:
            spans = spans.unionByName(batch.sparkSession.read.parquet(_batch_path(f"{out}/spans", batch_id - 1)))
        found = _store(silences(_store(joined_spans(spans, minutes), f"{out}/spans", batch_id), minutes), f"{out}/silences", batch_id)
        if batch_id > 0:
            found = found.exceptAll(batch.sparkSession.read.parquet(_batch_path(f"{out}/silences", batch_id - 1)))
        _store(found, f"{out}/alerts", batch_id)

    return _finish([_start(stream.writeStream.foreachBatch(write), f"{out}/checkpoints/silences", trigger)], trigger)


def silences_so_far(spark: SparkSession, out: str) -> DataFrame:
    """All silences as of the last batch."""
    stored = spark.read.parquet(f"{out}/silences")
    last = spark.read.parquet(f"{out}/spans").agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == last).drop("batch_id")
