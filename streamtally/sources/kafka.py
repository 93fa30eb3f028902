"""Kafka topics as Spark sources and sinks, with caller-supplied value codecs.

Reading and writing Kafka needs the ``spark-sql-kafka`` package on the
classpath; option building is separate so it can be checked without a
broker. Records keep the Kafka source layout (key, value, topic, partition,
offset, timestamp, timestampType), the same layout the stored dumps and the
topic folders use, so every decoder and job runs on either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BROKER = "localhost:9092"


def source_options(topic: str, bootstrap_servers: str = DEFAULT_BROKER, starting_offsets: str = "earliest",
                   max_offsets_per_trigger: int | None = None, group_id: str | None = None) -> dict[str, str]:
    """Options of a Kafka source subscribed to one topic, from the earliest offset by default.

    A blank topic is an error. ``max_offsets_per_trigger`` bounds a
    micro-batch (the consumers poll 100 or 200 records at a time).
    """
    if not topic or not topic.strip():
        raise ValueError("a topic name is required")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic.strip(),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if group_id:
        opts["groupIdPrefix"] = group_id
    return opts


def sink_options(topic: str, bootstrap_servers: str = DEFAULT_BROKER) -> dict[str, str]:
    if not topic or not topic.strip():
        raise ValueError("a topic name is required")
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic.strip()}


def read_kafka_stream(spark: SparkSession, topic: str, **options) -> DataFrame:
    """A streaming DataFrame over one Kafka topic, in the source layout."""
    return spark.readStream.format("kafka").options(**source_options(topic, **options)).load()


def to_kafka_records(df: DataFrame, value: Column, key: Column | None = None,
                     encode: Callable[[Column], Column] | None = None) -> DataFrame:
    """Rows ready for the Kafka sink: ``key`` and ``value`` as bytes.

    ``encode`` turns the value column into bytes; the default encodes text
    as UTF-8. Keys route one series to one partition, which keeps its order.
    """
    enc = encode or (lambda c: F.encode(c.cast("string"), "UTF-8"))
    k = F.encode(key.cast("string"), "UTF-8") if key is not None else F.lit(None).cast("binary")
    return df.select(k.alias("key"), enc(value).alias("value"))


def write_kafka(records: DataFrame, topic: str, bootstrap_servers: str = DEFAULT_BROKER) -> None:
    """Publish a batch of (key, value) records to a topic."""
    records.write.format("kafka").options(**sink_options(topic, bootstrap_servers)).save()
