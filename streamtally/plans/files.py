"""Producer jobs over input files: rules CSV loading, temperature CSV publishing, message array publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.timefmt import iso_micros_naive
from streamtally.operators.ordered import dense_sequence
from streamtally.session import configure
from streamtally.sources import files as FS
from streamtally.sources.sinks import write_and_read, write_table
from streamtally.functions import json_values as J


def rules_file_load(spark: SparkSession, paths: str | Sequence[str], out_dir: str) -> DataFrame:
    """Load rules CSV files (all fields as text), keep the first line per evolution label and write the table.

    Raises ``MissingColumnError`` when a file lacks the evolution or correct_action column.
    """
    rules = FS.first_line_per_value(FS.read_rules_csv(spark, paths))
    return write_and_read(spark, rules, f"{out_dir}/rules")


def topic_envelope(messages: DataFrame, topic: str, key: str | None, partitions: int, order: Sequence[str],
                   stretch: int = 100_000) -> DataFrame:
    """Messages in the Kafka source layout, spread over ``partitions`` by key, offsets gap-free per partition.

    Offsets follow ``order``. Its last column is a number; a task numbers ``stretch`` values of it in one file at a time.
    """
    k = F.col(key) if key else F.lit(None).cast("string")
    part = F.pmod(F.xxhash64(k), F.lit(partitions)).cast("int") if key else F.lit(0)
    d = messages.withColumn("partition", part)
    d = dense_sequence(d, ["partition"], list(order), [*map(F.col, order[:-1]), F.floor(F.col(order[-1]) / F.lit(stretch))], "offset")
    return d.select(F.encode(k, "UTF-8").alias("key"), "value", F.lit(topic).alias("topic"), "partition",
                    "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def readings_file_publish(spark: SparkSession, paths: str | Sequence[str], out_dir: str, partitions: int = 3) -> DataFrame:
    """Read temperature CSV files, restamp each accepted row with the publish time and publish it as JSON.

    Rows without a temperature are dropped, unparsable ones go to
    ``out_dir/quarantine``; messages are keyed by smoker (the file name) and
    written to ``out_dir/topic``. Returns smoker, line_no, temperature, value.
    """
    configure(spark)
    rows = FS.read_temperature_csvs(spark, paths)
    write_table(rows.where(F.col("status") == "bad_number"), f"{out_dir}/quarantine")
    ok = rows.where(F.col("status") == "ok")
    msg = F.to_json(F.struct(iso_micros_naive(F.current_timestamp()).alias("timestamp"),
                             F.col("temperature").alias("temperature")))
    out = ok.select(F.col("source").alias("smoker"), F.col("line_no").cast("long"), "temperature",
                    F.encode(msg, "UTF-8").alias("value"))
    published = write_and_read(spark, out, f"{out_dir}/published")
    write_table(topic_envelope(published, "smoker_readings", "smoker", partitions, ["smoker", "line_no"]), f"{out_dir}/topic")
    return published


def messages_file_publish(spark: SparkSession, paths: str | Sequence[str], out_dir: str) -> DataFrame:
    """Read JSON array files and publish each element as one JSON message.

    A file that is not one JSON array fails the job. Returns file, element,
    message and author (strings, null when missing or not a string) and the
    message value; the messages are also written to ``out_dir/topic``.
    """
    items = FS.read_json_array_files(spark, paths)
    items = J.with_fields(items, "item", ["message", "author"])
    out = items.select(
        F.element_at(F.split("file", "/"), -1).alias("file"), "element",
        F.when(F.col("_k_message") == "string", J.as_string(F.col("_f_message"))).alias("message"),
        F.when(F.col("_k_author") == "string", J.as_string(F.col("_f_author"))).alias("author"),
        F.encode(F.to_json(F.col("item")), "UTF-8").alias("value"),
    )
    published = write_and_read(spark, out, f"{out_dir}/published")
    write_table(topic_envelope(published, "chat_messages", None, 1, ["file", "element"]), f"{out_dir}/topic")
    return published
