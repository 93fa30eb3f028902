"""Jobs over all four topic dumps: decoding, completeness, redelivery, throughput and ingest."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions import csv_fields as C
from streamtally.functions.text import is_blank
from streamtally.functions.timefmt import utc_day, utc_floor
from streamtally.operators.messages import chat_messages, json_attempt_reason, message_fields, smoker_readings
from streamtally.operators.ordered import running_totals
from streamtally.session import configure, new_run_dir
from streamtally.sources.sinks import write_and_read, write_table
from streamtally.sources.topics import (
    ENVELOPE, RECORD_KEY, TOPIC_TABLES, check_envelope, decode_text, once_per_record, read_topic, read_topics,
    table_path,
    text_reject_reason,
)


def decode_topic_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict UTF-8 text of every distinct record of the four topics, or a reject reason.

    Writes the decoded records and a quarantine of the rejected ones; returns the records.
    """
    configure(spark)
    out = out_dir or new_run_dir(spark, "decode_topic_text")
    rec = once_per_record(decode_text(read_topics(spark, tables_dir)).select(*RECORD_KEY, "text", "reject_reason"))
    records = write_and_read(spark, rec, f"{out}/records")
    write_table(records.where(F.col("reject_reason").isNotNull()), f"{out}/quarantine")
    return records


def partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offsets held, holes, redelivered copies and first and last arrival."""
    t = read_topics(spark, tables_dir)
    agg = t.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("records"),
        F.count(F.lit(1)).alias("_rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return agg.select(
        "topic", "partition", "min_offset", "max_offset", "records",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        (F.col("_rows") - F.col("records")).alias("copies"),
        "first_ts", "last_ts",
    )


CONSUMER_LAG_REPORT_SQL = """
with records as (
    select topic, "partition", "offset", "timestamp" from evo_csv_topic union all
    select topic, "partition", "offset", "timestamp" from evo_json_topic union all
    select topic, "partition", "offset", "timestamp" from chat_topic union all
    select topic, "partition", "offset", "timestamp" from smoker_topic),
ranges as (select topic, "partition", min("offset") lowest, max("offset") highest from records group by all),
latest as (
    select group_id, topic, "partition", next_offset from consumer_commits
    qualify row_number() over (partition by group_id, topic, "partition" order by committed_at desc, commit_id desc) = 1),
starts as (
    select g.group_id, r.*, l.next_offset, coalesce(l.next_offset, r.lowest) as first_unread
    from (select distinct group_id, topic from consumer_commits) g join ranges r using (topic)
    left join latest l on l.group_id = g.group_id and l.topic = r.topic and l."partition" = r."partition")
select s.group_id, s.topic, s."partition", s.next_offset, s.highest as highest_offset, s.highest + 1 - s.first_unread as lag,
    (select min("timestamp") from records x
     where x.topic = s.topic and x."partition" = s."partition" and x."offset" >= s.first_unread) as oldest_unread_ts
from starts s
"""


def oldest_from(records: DataFrame, starts: DataFrame, stretch: int = 100_000) -> DataFrame:
    """``starts`` (topic, partition, start) with ``oldest_ts``: the earliest arrival among the records from that offset on.

    Offsets are cut into stretches. The earliest arrival of each is handed down from the last stretch to the first, so
    only the records of a start's own stretch are compared with it, however many starts there are.
    """
    place = ["topic", "partition", "stretch"]
    records = records.select("topic", "partition", "offset", "timestamp", F.floor(F.col("offset") / stretch).alias("stretch"))
    starts = starts.select("topic", "partition", "start", F.floor(F.col("start") / stretch).alias("stretch")).distinct()
    own = records.join(starts, place).where(F.col("offset") >= F.col("start")).groupBy(*place, "start").agg(F.min("timestamp").alias("own"))
    earliest = records.groupBy(*place).agg(F.min("timestamp").alias("ts"))
    earliest = earliest.unionByName(starts.select(*place, F.lit(None).cast("timestamp").alias("ts"))).groupBy(*place).agg(F.min("ts").alias("ts"))
    later = Window.partitionBy("topic", "partition").orderBy(F.col("stretch").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = earliest.select(*place, F.min("ts").over(later).alias("after"))
    return starts.join(own, [*place, "start"], "left").join(after, place).select("topic", "partition", "start", F.least("own", "after").alias("oldest_ts"))


def consumer_lag_report(spark: SparkSession, tables_dir: str, stretch: int = 100_000) -> DataFrame:
    """How far each consumer group is behind on every partition of its topics, and since when its oldest unread record waits.

    A group's latest commit counts, even if an earlier one was further on. Without a commit it reads from the start.
    """
    records = read_topics(spark, tables_dir)
    ranges = records.groupBy("topic", "partition").agg(F.min("offset").alias("lowest"), F.max("offset").alias("highest_offset"))
    commits = spark.read.parquet(table_path(tables_dir, "consumer_commits"))
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("next_offset", F.struct("committed_at", "commit_id")).alias("next_offset"))
    every = commits.select("group_id", "topic").distinct().join(ranges, "topic")
    same = every.group_id.eqNullSafe(latest.group_id) & (every.topic == latest.topic) & (every.partition == latest.partition)
    starts = every.join(latest, same, "left").select(
        every["*"], "next_offset", F.coalesce("next_offset", "lowest").alias("start"))
    oldest = oldest_from(records, starts, stretch).withColumnRenamed("oldest_ts", "oldest_unread_ts")
    return starts.join(oldest, ["topic", "partition", "start"], "left").select(
        "group_id", "topic", "partition", "next_offset", "highest_offset",
        (F.col("highest_offset") + 1 - F.col("start")).alias("lag"), "oldest_unread_ts")


def consumer_read_delay(spark: SparkSession, tables_dir: str, stretch: int = 100_000, out_dir: str | None = None) -> DataFrame:
    """How long the records of each topic and day waited until each consumer group had read them.

    A record is read at the earliest commit beyond its offset. Percentiles are exact: equal delays are counted first.
    """
    configure(spark)
    out = out_dir or new_run_dir(spark, "consumer_read_delay")
    records = once_per_record(read_topics(spark, tables_dir).select(*RECORD_KEY, "timestamp"))
    commits = spark.read.parquet(table_path(tables_dir, "consumer_commits"))
    # A number stands for a group and its topic, as every record is sorted once for each group.
    readers = commits.select("group_id", "topic").distinct().withColumn("reader", F.monotonically_increasing_id())
    readers = F.broadcast(write_and_read(spark, readers, f"{out}/readers"))
    marks = commits.where("next_offset is not null").join(readers, ["group_id", "topic"]).select(
        "reader", "partition", (F.col("next_offset") - 1).alias("offset"), "committed_at")
    both = records.join(readers, "topic").select("reader", "partition", "offset", "timestamp").unionByName(marks, allowMissingColumns=True)
    # From the last offset back to the first, so that all commits beyond a record come before it.
    read = running_totals(both, ["reader", "partition"], [-F.col("offset"), F.col("timestamp").isNotNull()], [-F.floor(F.col("offset") / stretch)],
                          {"read_at": ("min", "committed_at")}).where("timestamp is not null")
    micros = F.unix_micros("read_at") - F.unix_micros("timestamp")
    day = ["reader", "day"]
    delays = read.groupBy("reader", utc_day(F.col("timestamp")).alias("day"), micros.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    delays = write_and_read(spark, delays, f"{out}/delays")
    sums = delays.groupBy(*day).agg(F.sum("n").alias("records"), F.sum(F.when(F.col("delay").isNull(), F.col("n")).otherwise(0)).alias("unread"),
                                    (F.max("delay") / 1e6).alias("max_delay_s"))
    upto = running_totals(delays.where("delay is not null"), day, ["delay"], [F.floor(F.col("delay") / 1_000_000)], {"upto": ("sum", "n")})
    p95 = upto.join(sums, day).where("upto * 100 >= (records - unread) * 95").groupBy(*day).agg((F.min("delay") / 1e6).alias("p95_delay_s"))
    return sums.join(p95, day, "left").join(readers, "reader").select("group_id", "topic", "day", "records", "unread", "p95_delay_s", "max_delay_s")


def json_message_fields(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which fields and value types the messages of the JSON topics have, how many messages, and from when to when.

    Messages are counted by their set of fields and types first; all that follows works on these few shapes. The type
    ``missing`` is for messages without a field that others of the topic have.
    """
    configure(spark)
    rows = message_fields(read_topics(spark, tables_dir, ("evo_json_topic", "chat_topic", "smoker_topic"))).select(*RECORD_KEY, "timestamp", "fields")
    shapes = once_per_record(rows).where("fields is not null").groupBy("topic", "fields").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    # The shapes of a topic by their first and by their last message.
    orders = {"first": F.col("first_ts").asc(), "last": F.col("last_ts").desc()}
    numbers = {f"{k}_no": F.row_number().over(Window.partitionBy("topic").orderBy(o, "fields")) for k, o in orders.items()}
    shapes = write_and_read(spark, shapes.withColumns(numbers), (out_dir or new_run_dir(spark, "json_message_fields")) + "/shapes")
    seen = shapes.select("*", F.explode("fields").alias("f")).select("*", "f.*")
    present = seen.groupBy("topic", "field", "type").agg(F.sum("messages").alias("messages"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    # Where the numbers of a field's shapes first leave a gap stands the first shape without the field.
    place = {f"{k}_place": F.row_number().over(Window.partitionBy("topic", "field").orderBy(f"{k}_no")) for k in orders}
    gaps = [(F.count_if(F.col(f"{k}_no") == F.col(f"{k}_place")) + 1).alias(f"{k}_no") for k in orders]
    lacking = seen.withColumns(place).groupBy("topic", "field").agg(F.sum("messages").alias("having"), *gaps)
    lacking = lacking.join(shapes.groupBy("topic").agg(F.sum("messages").alias("all")), "topic").where(F.col("having") < F.col("all"))
    for k in orders:
        lacking = lacking.join(shapes.select("topic", f"{k}_no", f"{k}_ts"), ["topic", f"{k}_no"])
    missing = lacking.select("topic", "field", F.lit("missing").alias("type"), (F.col("all") - F.col("having")).alias("messages"), "first_ts", "last_ts")
    return present.unionByName(missing)


def redelivered_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records present more than once in the dumps, with their number of copies."""
    t = read_topics(spark, tables_dir)
    agg = t.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("timestamp"))
    return agg.where(F.col("copies") > 1)


def topic_throughput_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and value bytes per topic per UTC minute, flagging each topic's busiest minute(s)."""
    t = once_per_record(read_topics(spark, tables_dir).select(
        *RECORD_KEY, utc_floor(F.col("timestamp"), 60).alias("minute"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes")))
    agg = t.groupBy("topic", "minute").agg(
        F.count(F.lit(1)).alias("records"), F.sum("bytes").cast("long").alias("value_bytes"))
    # one row per minute of the topic's span: bounded by the time span, not by the records
    peak = F.max("records").over(Window.partitionBy("topic"))
    return agg.withColumn("is_peak", F.col("records") == peak)


def _csv_reason(df: DataFrame) -> DataFrame:
    line = C.strip_line_end(F.col("value").cast("string"))
    d = df.withColumn("_r", text_reject_reason(F.col("value")))
    reason = (
        F.when(F.col("_r").isNotNull(), F.col("_r"))
        .when(is_blank(line), F.lit("blank"))
        .when(C.has_bare_newline(line), F.lit("newline"))
    )
    return d.withColumn("reason", reason).drop("_r")


def _chat_reason(df: DataFrame) -> DataFrame:
    return chat_messages(df).withColumn("reason", F.when(F.col("status") != "ok", F.col("status")))


def _smoker_reason(df: DataFrame) -> DataFrame:
    return smoker_readings(df).withColumn("reason", F.when(F.col("status") != "ok", F.col("status")))


_REASONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "evo_csv_topic": _csv_reason,
    "evo_json_topic": json_attempt_reason,
    "chat_topic": _chat_reason,
    "smoker_topic": _smoker_reason,
}


def reject_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and reason, the records the consumers would reject or skip and when the first arrived."""
    configure(spark)
    parts = []
    for table, reasons in _REASONS.items():
        r = reasons(read_topic(spark, tables_dir, table)).select(*RECORD_KEY, "timestamp", "reason")
        parts.append(r)
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    once = once_per_record(allr).where(F.col("reason").isNotNull())
    return once.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_offset_ts"))


# Offsets of a partition that one task writes.
STRETCH = 1_000_000
INGEST_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "day"]


def ingest_topics(dumps: list[DataFrame], target: str) -> None:
    """Write topic dumps into one clean table at ``target``, partitioned by topic and UTC day.

    Every input must carry the source envelope with its exact types;
    redelivered copies are written once. A busy day is written by several tasks, each with a stretch of a partition. The target is replaced as a whole,
    so a retry or a second run over the same input leaves the same table.
    """
    checked = [check_envelope(d, f"input {i}").select(*[f.name for f in ENVELOPE.fields]) for i, d in enumerate(dumps)]
    allr = checked[0]
    for d in checked[1:]:
        allr = allr.unionByName(d)
    clean = once_per_record(allr.drop("timestampType")).withColumn("day", utc_day(F.col("timestamp")))
    write_table(clean.repartition("topic", "day", "partition", F.floor(F.col("offset") / STRETCH)), target, partition_by=["topic", "day"])


def topic_dump_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the four stored dumps into one message table and return it."""
    target = (out_dir or new_run_dir(spark, "topic_dump_ingest")) + "/messages"
    ingest_topics([read_topic(spark, tables_dir, t) for t in TOPIC_TABLES], target)
    return spark.read.parquet(target).select(*INGEST_COLUMNS)


def latin1_codec(value: Column) -> Column:
    """A JVM-side deserializer: bytes as ISO-8859-1 text (every byte sequence decodes)."""
    return F.decode(value, "ISO-8859-1")


def decode_with(df: DataFrame, codec: Callable[[Column], Column] | Callable[[bytes], str],
                python: bool | None = None) -> DataFrame:
    """Decode ``value`` with a caller-supplied deserializer into ``text``, and tell in ``error`` why a value gave none.

    ``codec`` is either a ``Column -> Column`` builder, which stays in the
    JVM, or a plain Python ``bytes -> str`` function, which runs in Arrow
    batches through a pandas UDF. A null value gives a null text and no error. ``python`` says which it is; by default a codec whose
    first parameter is annotated ``Column`` is a builder.
    """
    if python is None:
        import inspect

        params = list(inspect.signature(codec).parameters.values())
        python = not (params and params[0].annotation in (Column, "Column"))
    if not python:
        none = F.col("value").isNotNull() & F.col("text").isNull()
        return df.withColumn("text", codec(F.col("value"))).withColumn("error", F.when(none, "no text"))

    def decode(values: pd.Series) -> pd.DataFrame:
        def one(b: bytes | None) -> tuple[str | None, str | None]:
            try:
                return None if b is None else codec(bytes(b)), None
            except Exception as e:
                return None, f"{type(e).__name__}: {e}"
        return pd.DataFrame([one(b) for b in values], columns=["text", "error"], dtype=object)

    decoded = df.withColumn("_decoded", F.pandas_udf(decode, "text string, error string")(F.col("value")))
    return decoded.select(*df.columns, "_decoded.*")


def python_utf8_replace(b: bytes) -> str:
    """A Python deserializer: UTF-8 with invalid bytes replaced by U+FFFD."""
    return b.decode("utf-8", errors="replace")


def custom_codec_decode(spark: SparkSession, tables_dir: str,
                        codec: Callable = python_utf8_replace) -> DataFrame:
    """Decode every distinct record of the four topics with a caller-supplied deserializer."""
    t = once_per_record(read_topics(spark, tables_dir).select(*RECORD_KEY, "value"))
    return decode_with(t, codec).select(*RECORD_KEY, "text")


_ALL_TOPICS_SQL = """(
  SELECT * FROM evo_csv_topic UNION ALL SELECT * FROM evo_json_topic
  UNION ALL SELECT * FROM chat_topic UNION ALL SELECT * FROM smoker_topic)"""

# Reference SQL (DuckDB, tables as views by name) for jobs whose rules SQL states exactly.
PARTITION_OFFSET_RANGES_SQL = f"""
SELECT topic, "partition",
       min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) - count(DISTINCT "offset") AS copies,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM {_ALL_TOPICS_SQL} t
GROUP BY topic, "partition"
"""

REDELIVERED_OFFSETS_SQL = f"""
SELECT topic, "partition", "offset", count(*) AS copies, min("timestamp") AS "timestamp"
FROM {_ALL_TOPICS_SQL} t
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
"""

DECODE_TOPIC_TEXT_SQL = f"""
SELECT topic, "partition", "offset",
       try(decode(value)) AS text,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN try(decode(value)) IS NULL THEN 'bad_utf8' END AS reject_reason
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM {_ALL_TOPICS_SQL} t) d
"""
