"""The producers: validate draws and publish them as attempt messages; replay stored tables.

Rules are loaded and deduplicated once per job. Event ids number all draws
0, 1, 2, ... in draw_id order without gaps. Messages go to a topic folder in
the Kafka source layout (key, value, topic, partition, offset, timestamp,
timestampType), so consumers read published and dumped topics alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.codecs import encode_csv, encode_json, python_bool_text
from streamtally.functions.csv_fields import ATTEMPT_FIELDS
from streamtally.functions.text import py_strip
from streamtally.functions.timefmt import iso_seconds_utc
from streamtally.operators.messages import csv_attempts
from streamtally.operators.rules import first_rule_per_key, validate
from streamtally.plans.draws import read_draws, read_rules, with_sequence
from streamtally.session import configure, new_run_dir
from streamtally.sources.sinks import write_and_read, write_table
from streamtally.sources.topics import RECORD_KEY, once_per_record, read_topic
from streamtally.streaming.replay import number_rows, write_ordered_ranges

ATTEMPT_EVENT = "evolution_attempt"
AUTHOR = "Evolution Validator"
# Outcome lines for a failed attempt; one is picked per draw from a hash of its id.
FAILURE_LINES = (
    "%s looks around, unchanged.",
    "%s shakes its head.",
    "%s wanders off.",
    "%s tries again later.",
)


def outcome_message(species: Column, evolution: Column, ok: Column, draw_id: Column) -> Column:
    """Success names the evolution; a failure gets one line from the list, chosen by a hash of the draw id."""
    pick = F.pmod(F.xxhash64(draw_id), F.lit(len(FAILURE_LINES))).cast("int") + 1
    line = F.element_at(F.array(*[F.lit(x) for x in FAILURE_LINES]), pick)
    return F.when(ok, F.format_string("Your %s begins to shimmer into %s!", species, evolution)).otherwise(
        F.replace(line, F.lit("%s"), species))


def load_rules_once(rules: DataFrame) -> DataFrame:
    """The first rule per key, computed and cached once for the whole job."""
    first = first_rule_per_key(rules).cache()
    first.count()
    return first


def checked_events(draws: DataFrame, first_rules: DataFrame, with_ids: bool = True) -> DataFrame:
    """Draws checked against the first rule per key, as attempt events with the nine message fields."""
    v = validate(draws, first_rules, "chosen_evolution", "chosen_action")
    v = v.withColumn("expected_action", F.when(F.col("rule_line").isNotNull(), F.coalesce(F.col("expected_action"), F.lit(""))))
    if with_ids:
        v = with_sequence(v, out="event_id")
    species = F.coalesce(F.col("species"), F.lit(""))
    evo = F.coalesce(F.col("chosen_evolution"), F.lit(""))
    return v.withColumns({
        "message": outcome_message(species, evo, F.col("is_valid"), F.col("draw_id")),
        "author": F.lit(AUTHOR),
        "ts": iso_seconds_utc(F.coalesce(F.col("drawn_at"), F.current_timestamp())),
    })


def csv_message(events: DataFrame) -> Column:
    """The nine-field headerless CSV attempt line."""
    return encode_csv([F.lit(ATTEMPT_EVENT), F.col("species"), F.col("chosen_evolution"), F.col("chosen_action"),
                       python_bool_text(F.col("is_valid")), F.col("message"), F.col("author"), F.col("ts"),
                       F.col("event_id")])


def json_message(events: DataFrame) -> Column:
    """The nine-key JSON attempt object."""
    return encode_json([
        F.lit(ATTEMPT_EVENT).alias("event"), F.col("species").alias("species"),
        F.col("chosen_evolution").alias("chosen_evolution"), F.col("chosen_action").alias("chosen_action"),
        F.col("is_valid").alias("is_valid"), F.col("message").alias("message"), F.col("author").alias("author"),
        F.col("ts").alias("ts"), F.col("event_id").alias("event_id"),
    ])


def envelope(messages: DataFrame, topic: str) -> DataFrame:
    """Messages in the Kafka source layout: unkeyed, one partition, offset = event id."""
    return messages.select(
        F.lit(None).cast("binary").alias("key"), F.col("value"), F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"), F.col("event_id").cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def _publish(spark: SparkSession, tables_dir: str, out_dir: str | None, job: str, topic: str, encode) -> DataFrame:
    configure(spark)
    out = out_dir or new_run_dir(spark, job)
    first = load_rules_once(read_rules(spark, tables_dir))
    events = checked_events(read_draws(spark, tables_dir), first)
    msgs = events.select("draw_id", "event_id", "expected_action", "is_valid", encode(events).alias("value"))
    written = f"{out}/published"
    write_table(msgs, written)
    published = spark.read.parquet(written)
    write_table(envelope(published, topic), f"{out}/topic")
    return published


def attempts_publish_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every draw and publish it as a headerless nine-field CSV message with a gap-free event id."""
    return _publish(spark, tables_dir, out_dir, "attempts_publish_csv", "evo_attempts_csv", csv_message)


def attempts_publish_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every draw and publish it as a nine-key JSON message with a gap-free event id."""
    return _publish(spark, tables_dir, out_dir, "attempts_publish_json", "evo_attempts_json", json_message)


REPLAY_COLUMNS = ["offset", "pass", "draw_id", "species", "chosen_evolution", "chosen_action", "drawn_at"]


def replay_draws(spark: SparkSession, draws: DataFrame, folder: str, work_dir: str, passes: int = 3,
                 ranges_per_pass: int = 4) -> int:
    """Write ``passes`` copies of the draws in draw_id order with continuous offsets into ``folder``.

    offset = pass * n + seq. Each pass is a copy of the numbered table with
    its offsets shifted (an explode over the pass numbers), and the folder's
    ranges follow offset order. Returns the number of files in each range.
    """
    numbered = with_sequence(draws, out="seq")
    n = draws.count()
    passes_col = F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("pass")
    copies = numbered.select("*", passes_col).withColumn(
        "offset", F.col("pass").cast("long") * F.lit(n) + F.col("seq")).select(*REPLAY_COLUMNS)
    copies = copies.withColumn("pass", F.col("pass").cast("int"))
    return write_ordered_ranges(spark, copies, "offset", folder, work_dir, passes * ranges_per_pass)


def replay_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None, passes: int = 3) -> DataFrame:
    """Backfill a topic folder from the draws (three passes) and read it back as a stream.

    The stream takes one range per micro-batch; the rows it delivers
    are written by a file sink, which records each batch once.
    """
    configure(spark)
    out = out_dir or new_run_dir(spark, "replay_backfill")
    draws = read_draws(spark, tables_dir)
    files = replay_draws(spark, draws, f"{out}/topic", f"{out}/work", passes)
    schema = spark.read.parquet(f"{out}/topic").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(f"{out}/topic")
    q = (stream.writeStream.format("parquet").option("path", f"{out}/delivered")
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out}/delivered").select(*REPLAY_COLUMNS)


def converted_message(lines: DataFrame) -> Column:
    """The JSON form of a CSV attempt line: only the fields that the line has, with a success flag in any case."""
    stripped = py_strip("event_id")
    number = F.when(stripped.rlike(r"^-?[0-9]{1,18}\z"), stripped.cast("long"))
    fields = {x: F.col(x) for x in ATTEMPT_FIELDS} | {"is_valid": F.col("success"), "event_id": F.when(number.isNull(), F.col("event_id"))}
    # An event id is a number or a text; the one that it isn't is null and leaves no key.
    return F.encode(F.to_json(F.struct(*[c.alias(x) for x, c in fields.items()], number.alias("event_id"))), "UTF-8")


def attempts_csv_to_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert the stored CSV attempts to JSON messages, so that the JSON consumer can count them too.

    Partition, offset and time stay. Writes the messages as a topic folder and a quarantine of the lines that can't be split.
    """
    configure(spark)
    out = out_dir or new_run_dir(spark, "attempts_csv_to_json")
    lines = csv_attempts(read_topic(spark, tables_dir, "evo_csv_topic"))
    rejected = F.when(F.col("status") != "ok", F.col("value")).alias("rejected")
    lines = write_and_read(spark, once_per_record(lines.select(*RECORD_KEY, "timestamp", "status", "success", *ATTEMPT_FIELDS, rejected)), f"{out}/lines")
    write_table(lines.where("status != 'ok'").select("partition", "offset", F.col("status").alias("reason"), F.col("rejected").alias("value")), f"{out}/quarantine")
    messages = lines.where("status = 'ok'").select(
        F.lit(None).cast("binary").alias("key"), converted_message(lines).alias("value"), F.lit("evo_attempts_json").alias("topic"),
        "partition", "offset", "timestamp", F.lit(0).alias("timestampType"))
    return write_and_read(spark, messages, f"{out}/topic").select("partition", "offset", "timestamp", "value")
