"""Topic dumps in the Kafka source layout: loading, envelope checks, redelivery and text decoding."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The columns a Kafka source hands a consumer.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RECORD_KEY = ("topic", "partition", "offset")

# Stored dump tables and the topic each one holds.
TOPIC_TABLES = {
    "evo_csv_topic": "evo_attempts_csv",
    "evo_json_topic": "evo_attempts_json",
    "chat_topic": "chat_messages",
    "smoker_topic": "smoker_readings",
}


class EnvelopeError(ValueError):
    """A topic table lacks an envelope column or holds it with another type."""


def check_envelope(df: DataFrame, name: str = "input") -> DataFrame:
    """Fail unless ``df`` has every envelope column with its exact type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in ENVELOPE.fields:
        if f.name not in have:
            raise EnvelopeError(f"{name}: missing column {f.name!r}")
        if have[f.name] != f.dataType:
            raise EnvelopeError(
                f"{name}: column {f.name!r} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}"
            )
    return df


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has task slots.

    Decoding is CPU work per message; a small dump stored as one row group
    would otherwise decode in one task. Large dumps scan into many splits and
    pass through unchanged, without a shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def read_topic(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one stored topic dump, check its envelope and spread a small scan over the task slots."""
    return spread(check_envelope(spark.read.parquet(table_path(tables_dir, table)), table))


def read_topics(spark: SparkSession, tables_dir: str, tables: Iterable[str] = tuple(TOPIC_TABLES)) -> DataFrame:
    """Several topic dumps as one envelope table (the ``topic`` column tells them apart)."""
    out = None
    for t in tables:
        df = read_topic(spark, tables_dir, t).select(*[f.name for f in ENVELOPE.fields])
        out = df if out is None else out.unionByName(df)
    return out


def once_per_record(df: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset); redelivered copies are identical.

    Rows sharing a record key are copies, so a distinct over the projected
    columns keeps one per key. It plans as a hash aggregate with map-side
    partial aggregation (``dropDuplicates`` keeps a first() per column,
    which for strings falls back to a sort-based aggregate). Project to the
    needed columns first so the exchange moves narrow rows.
    """
    if any(isinstance(f.dataType, (T.MapType, T.VariantType)) for f in df.schema.fields):
        return df.dropDuplicates(list(RECORD_KEY))
    return df.distinct()


def text_reject_reason(value: Column) -> Column:
    """'null_value', 'bad_utf8' or null when the value decodes."""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(value.cast("string")), F.lit("bad_utf8"))
    )


def decode_text(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``text`` and ``reject_reason``: exactly one of them is null."""
    v = F.col(value_col)
    return df.withColumn("reject_reason", text_reject_reason(v)).withColumn(
        "text", F.when(F.col("reject_reason").isNull(), v.cast("string"))
    )
