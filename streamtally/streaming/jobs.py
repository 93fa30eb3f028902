"""Checkpointed streaming versions of the consumers and the validating producer.

Each job reads a topic in the Kafka source layout, either a stream that the
caller opened (for example on a Kafka topic) or a folder as a file stream
(``files_per_batch`` files per micro-batch). It keeps its offsets and state in
a checkpoint below its output folder and can be stopped and started again:
a restart resumes from the checkpoint, never from zero. ``trigger`` is
``None`` for a run over what is available now, or a processing-time
interval such as "15 seconds" for a live job. Per-batch outputs written by
``foreachBatch`` are replaced whole per batch id, so a replayed batch
leaves the same files.

Messages are decoded once. The leaderboards and the stall detector store each
micro-batch's records and derive the rest from them. For message counts, a first query
decodes each micro-batch into narrow records (``out/records``, a file sink that
commits each batch exactly once), and the result and quarantine queries stream
from that folder. A reader of a file-sink folder sees whole committed batches only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.numbers import rate_pct
from streamtally.functions.timefmt import ISO_OFFSET_OR_NAIVE, parse_utc
from streamtally.operators import leaderboard as L
from streamtally.operators.messages import chat_messages, csv_attempts, json_attempt_objects, smoker_readings
from streamtally.operators.stalls import rolling_range, stall_flag
from streamtally.session import configure
from streamtally.sources.topics import ENVELOPE, RECORD_KEY
from streamtally.streaming.seen import once_per_position


def topic_stream(spark: SparkSession, source: str | DataFrame, files_per_batch: int = 1) -> DataFrame:
    """A topic as a stream of envelope rows: its folder, or a stream that is open already, as ``read_kafka_stream`` gives."""
    configure(spark)
    if isinstance(source, DataFrame):
        return source
    return spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def once_per_offset(stream: DataFrame) -> DataFrame:
    """Records of a topic stream without those that were delivered before."""
    return once_per_position(stream, [F.col("topic"), F.col("partition")], F.col("offset"))


def open_topic_folder(spark: SparkSession, folder: str) -> str:
    """Make sure that ``folder`` can be read as a topic before anything was published to it."""
    spark.createDataFrame([], ENVELOPE).write.mode("append").parquet(folder)
    return folder


def _start(writer, checkpoint: str, trigger: str | None):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.start()


def _finish(queries, trigger: str | None):
    if trigger is None:
        for q in queries:
            q.awaitTermination()
    return queries


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _store(rows: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write the rows of a batch under its id, in place of those of an earlier try, and read them back."""
    path = _batch_path(root, batch_id)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _decode_stage(decoded: DataFrame, out: str, trigger: str | None):
    """Start the query writing decoded records to ``out/records``; returns it and the records stream opener."""
    rows = once_per_offset(decoded)
    q = _start(rows.writeStream.format("parquet").option("path", f"{out}/records"), f"{out}/checkpoints/records", trigger)
    schema = decoded.schema

    def records(spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(schema).parquet(f"{out}/records")
    return q, records


def _run_after(first, trigger: str | None) -> None:
    """On a run over available data, the decode query finishes before its readers start."""
    if trigger is None:
        first.awaitTermination()


def _latest_per_key(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The row of each key from the highest batch id it appears in."""
    changes = spark.read.parquet(root)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


# ------------------------------------------------------------------ message counts

def author_counts_stream(spark: SparkSession, source: str | DataFrame, out: str, files_per_batch: int = 1,
                         trigger: str | None = None):
    """Running message counts per author; each batch writes the authors whose counts changed.

    Redelivered records are dropped against the decode query's checkpointed
    state; rejected records are appended to ``out/quarantine``.
    """
    s = chat_messages(topic_stream(spark, source, files_per_batch)).select(
        *RECORD_KEY, "timestamp", "status", "author", F.when(F.col("status") != "ok", F.col("value")).alias("value"))
    q0, records = _decode_stage(s, out, trigger)
    _run_after(q0, trigger)
    once = records(spark)
    counts = once.where(F.col("status") == "ok").groupBy("author").agg(F.count(F.lit(1)).alias("messages"))

    def write_changes(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(_batch_path(f"{out}/changes", batch_id))

    q1 = _start(counts.writeStream.outputMode("update").foreachBatch(write_changes), f"{out}/checkpoints/counts", trigger)
    rejected = once.where(F.col("status") != "ok").withColumnRenamed("status", "reason").drop("author")
    q2 = _start(rejected.writeStream.format("parquet").option("path", f"{out}/quarantine"),
                f"{out}/checkpoints/quarantine", trigger)
    return _finish([q0, q1, q2], trigger)


def author_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """Final counts: each author's value from the last batch that changed it."""
    return _latest_per_key(spark, f"{out}/changes", ["author"]).select("author", "messages")


# ------------------------------------------------------------------ stall detection

READING = ("smoker", "partition", "offset", "reading_ts", "temperature")


def smoker_stalls_stream(spark: SparkSession, source: str | DataFrame, out: str, files_per_batch: int = 1,
                         size: int = 5, threshold: float = 0.2, trigger: str | None = None):
    """Stall alerts per smoker; the windows of a batch go on where those of the batch before ended.

    Each batch stores the last offset of every topic partition (``out/positions``)
    and the last ``size - 1`` readings of every series (``out/tails``) for the next.
    Readings up to the stored offset, and second copies, were delivered before:
    they go to ``out/late`` and take no place in a window. Alerts go to
    ``out/alerts`` and rejected readings to ``out/quarantine``.
    """
    s = smoker_readings(topic_stream(spark, source, files_per_batch))
    rejected = ~F.col("status").isin("ok", "missing_field")
    s = s.select(*RECORD_KEY, "timestamp", "status", "smoker", "reading_ts", "temperature",
                 F.when(rejected, F.col("value")).alias("value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        records = _store(batch, f"{out}/records", batch_id)
        _store(records.where(rejected).select(*RECORD_KEY, "smoker", "timestamp", F.col("status").alias("reason"), "value"),
               f"{out}/quarantine", batch_id)
        kept = records.where(F.col("status") == "ok").groupBy(*READING).agg(F.count(F.lit(1)).alias("copies"))
        positions = records.groupBy("partition").agg(F.max("offset").alias("last_offset"))
        before, tails = positions.limit(0), kept.select(*READING).limit(0)
        if batch_id > 0:
            before, tails = (batch.sparkSession.read.parquet(_batch_path(f"{out}/{x}", batch_id - 1)) for x in ("positions", "tails"))
        _store(before.unionByName(positions).groupBy("partition").agg(F.max("last_offset").alias("last_offset")),
               f"{out}/positions", batch_id)

        kept = kept.join(before, "partition", "left").withColumn("new", F.coalesce(F.col("offset") > F.col("last_offset"), F.lit(True)))
        late = kept.withColumn("copies", F.col("copies") - F.col("new").cast("long")).where("copies > 0")
        _store(late.select(*READING, "copies"), f"{out}/late", batch_id)
        # Earlier readings stand before the first partition.
        series = tails.unionByName(kept.where("new").select(*READING))
        alerts = rolling_range(series, size).where(stall_flag(size, threshold) & (F.col("partition") >= 0))
        _store(alerts.select(*READING, "window_range"), f"{out}/alerts", batch_id)
        latest = Window.partitionBy("smoker").orderBy(F.col("partition").desc(), F.col("offset").desc())
        ends = series.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") < size)
        _store(ends.withColumns({"partition": F.lit(-1), "offset": -F.col("_n").cast("long")}).drop("_n"), f"{out}/tails", batch_id)

    q = _start(s.writeStream.foreachBatch(write), f"{out}/checkpoints/stalls", trigger)
    return _finish([q], trigger)


def smoker_stalls_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/alerts").select(*READING, "window_range")


# ------------------------------------------------------------------ leaderboards

def _csv_counted(stream: DataFrame) -> DataFrame:
    return csv_attempts(stream).select(*RECORD_KEY, "timestamp", "status", "label", "success", "value")


def _add_to_totals(records: DataFrame, out: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Add a batch's accepted attempts to the totals of the batch before; returns the new totals and the batch's own.

    Both are stored under the batch id, so that a batch that runs again starts from the same totals.
    """
    spark = records.sparkSession
    own, totals = _batch_path(f"{out}/changes", batch_id), _batch_path(f"{out}/totals", batch_id)
    records.where(F.col("status") == "ok").groupBy("label").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("success").alias("successes")).write.mode("overwrite").parquet(own)
    changes = together = spark.read.parquet(own)
    if batch_id > 0:
        before = spark.read.parquet(_batch_path(f"{out}/totals", batch_id - 1))
        together = before.unionByName(changes).groupBy("label").agg(
            F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes"))
    together.write.mode("overwrite").parquet(totals)
    return spark.read.parquet(totals), changes


def _write_report(board: DataFrame, out: str, batch_id: int, bars: bool) -> None:
    """Write the ranked board, the overall line and the report text of one batch under its id."""
    spark = board.sparkSession
    board = board.withColumn("success_rate_pct", rate_pct(F.col("successes"), F.col("attempts")))
    ranked = L.rank_board(board)
    ranked = L.with_bars(ranked) if bars else L.with_best_worst(ranked)
    ranked.write.mode("overwrite").parquet(_batch_path(f"{out}/boards", batch_id))
    written = spark.read.parquet(_batch_path(f"{out}/boards", batch_id))
    L.overall_from_board(written).write.mode("overwrite").parquet(_batch_path(f"{out}/overall", batch_id))
    overall = spark.read.parquet(_batch_path(f"{out}/overall", batch_id))
    if bars:
        lines = L.report_lines(written, overall)
    else:
        from streamtally.plans.attempts import json_report_lines
        lines = json_report_lines(written, overall)
    lines.coalesce(1).write.mode("overwrite").parquet(_batch_path(f"{out}/reports", batch_id))


def leaderboard_stream(spark: SparkSession, source: str | DataFrame, out: str, kind: str = "csv", files_per_batch: int = 1,
                       trigger: str | None = None):
    """The cumulative success leaderboard of a CSV or JSON attempt topic.

    Every batch writes the whole report over all records so far under its
    batch id: the ranked board (with bars for CSV, best and worst for JSON),
    the overall line and the report text. Its rejected records go to
    ``out/quarantine``.
    """
    raw = topic_stream(spark, source, files_per_batch)
    bad = ["null_value", "bad_utf8", "newline"] if kind == "csv" else ["rejected"]
    decoded = csv_attempts(raw) if kind == "csv" else json_attempt_objects(raw)
    s = decoded.select(*RECORD_KEY, "timestamp", "status", "label", "success",
                       F.when(F.col("status").isin(*bad), F.col("value")).alias("value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        path = _batch_path(f"{out}/records", batch_id)
        batch.write.mode("overwrite").parquet(path)  # decoded once for all that follows
        records = batch.sparkSession.read.parquet(path)
        rejected = records.where(F.col("status").isin(*bad)).select(*RECORD_KEY, "timestamp", F.col("status").alias("reason"), "value")
        rejected.write.mode("overwrite").parquet(_batch_path(f"{out}/quarantine", batch_id))
        totals, _ = _add_to_totals(records, out, batch_id)
        _write_report(totals, out, batch_id, kind == "csv")

    q = _start(once_per_offset(s).writeStream.foreachBatch(write), f"{out}/checkpoints/board", trigger)
    return _finish([q], trigger)


def leaderboard_result(spark: SparkSession, out: str) -> DataFrame:
    """The board of the latest batch."""
    boards = spark.read.parquet(f"{out}/boards")
    last = boards.agg(F.max("batch_id")).first()[0]
    return boards.where(F.col("batch_id") == last).select("label", "attempts", "successes", "success_rate_pct", "rank")


def leaderboard_updates_stream(spark: SparkSession, source: str | DataFrame, out: str, files_per_batch: int = 1,
                               trigger: str | None = None):
    """Per batch, the CSV labels whose totals changed, with their new totals and ranks.

    The totals after each batch are kept per batch id; a batch adds its own
    to those before, ranks them and writes the changed rows.
    """
    s = once_per_offset(_csv_counted(topic_stream(spark, source, files_per_batch)))

    def write(batch: DataFrame, batch_id: int) -> None:
        totals, changes = _add_to_totals(batch, out, batch_id)
        changed = L.rank_board(totals).join(changes.select("label"), "label").withColumn(
            "success_rate_pct", rate_pct(F.col("successes"), F.col("attempts")))
        changed.write.mode("overwrite").parquet(_batch_path(f"{out}/updates", batch_id))

    q = _start(s.writeStream.foreachBatch(write), f"{out}/checkpoints/updates", trigger)
    return _finish([q], trigger)


def leaderboard_updates_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/updates").select(
        "batch_id", "label", "attempts", "successes", "success_rate_pct", "rank")


# ------------------------------------------------------------------ producer and consumer linked by a topic

def live_producer(spark: SparkSession, draws: str | DataFrame, rules: DataFrame, target: str | Callable[[DataFrame], None], out: str,
                  files_per_batch: int = 1, trigger: str | None = None, topic: str = "evo_attempts_csv"):
    """Check streamed draws and publish them to ``target``: a topic folder, or a function that sends (key, value) rows to a broker.

    A topic is only ever added to. A batch that was cut off is sent again after a restart, with the same event ids,
    and ``live_board`` counts each event id once.
    """
    from streamtally.plans.publish import envelope

    def send(messages: DataFrame) -> None:
        rows = envelope(messages, topic).withColumn("value", F.encode("value", "UTF-8"))
        if callable(target):
            target(rows.select("key", "value"))
        else:
            rows.write.mode("append").parquet(target)

    return publish_stream(spark, draws, rules, out, files_per_batch, trigger, send)


def live_board(spark: SparkSession, source: str | DataFrame, out: str, files_per_batch: int = 1, trigger: str | None = None):
    """The cumulative board of an attempt topic that a ``live_producer`` fills, from its earliest record on.

    Knows nothing of the producer but the topic, and keeps its own checkpoint. Messages are told apart by their event
    id, since one that was sent twice has two offsets on a broker. Each batch writes the board under its batch id.
    """
    attempts = csv_attempts(topic_stream(spark, source, files_per_batch)).select(
        *RECORD_KEY, "status", "label", "success", F.col("event_id").try_cast("long").alias("event_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        totals, _ = _add_to_totals(_store(batch, f"{out}/records", batch_id), out, batch_id)
        _store(L.rank_board(totals.withColumn("success_rate_pct", rate_pct(F.col("successes"), F.col("attempts")))), f"{out}/boards", batch_id)

    # Lines without an event id come from elsewhere; their offset, as a negative number, tells them apart.
    foreign = F.when(F.col("event_id").isNull(), F.col("partition"))
    once = once_per_position(attempts, [F.col("topic"), foreign], F.coalesce("event_id", -1 - F.col("offset")))
    return _finish([_start(once.writeStream.foreachBatch(write), f"{out}/checkpoints/board", trigger)], trigger)


# ------------------------------------------------------------------ report log

def report_log(spark: SparkSession, source: str | DataFrame, out: str, kind: str = "csv", files_per_batch: int = 1, trigger: str | None = "15 seconds"):
    """Log the periodic reports of a CSV or JSON attempt board, each with the offsets it covers.

    Every batch makes one report, so ``trigger`` sets how often reports come while data arrives. A report holds the
    five best labels (and the last one for JSON), the totals of the whole board, and per partition the offset after the
    last record it covers: the board over all records below them gives the report again. Its number is one more than
    that of the batch, which the checkpoint continues after a restart; a batch that runs again writes the same report.
    """
    decode = csv_attempts if kind == "csv" else json_attempt_objects
    records = once_per_offset(decode(topic_stream(spark, source, files_per_batch)).select(*RECORD_KEY, "status", "label", "success"))

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = _store(batch, f"{out}/records", batch_id)
        totals, _ = _add_to_totals(stored, out, batch_id)
        read = stored.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
        if batch_id > 0:
            read = read.unionByName(spark.read.parquet(_batch_path(f"{out}/positions", batch_id - 1)))
        read = _store(read.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset")), f"{out}/positions", batch_id)
        covers = read.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("partition", "next_offset"))).alias("next_offsets"))
        whole = totals.agg(F.sum("attempts").alias("total"), F.sum("successes").alias("success"), F.count("*").cast("int").alias("labels"))
        listed = L.top_k(totals)
        if kind == "json":
            worst = totals.orderBy("successes", "attempts", F.col("label").desc()).limit(1).crossJoin(whole.select(F.col("labels").alias("rank")))
            listed = listed.unionByName(worst.where("rank > 5"))
        report = covers.crossJoin(whole).crossJoin(listed).withColumn("success_rate_pct", rate_pct(F.col("successes"), F.col("attempts")))
        _store(report.select("topic", F.lit(batch_id + 1).cast("long").alias("report_no"), "next_offsets", "rank", "label", "attempts", "successes",
                             "success_rate_pct", "total", "success"), f"{out}/log", batch_id)

    return _finish([_start(records.writeStream.foreachBatch(write), f"{out}/checkpoints/log", trigger)], trigger)


def report_log_result(spark: SparkSession, out: str) -> DataFrame:
    """All reports so far, one row for each listed rank."""
    return spark.read.parquet(f"{out}/log").drop("batch_id")


# ------------------------------------------------------------------ deduplication, windows

def dedupe_stream(spark: SparkSession, source: str | DataFrame, out: str, files_per_batch: int = 1, trigger: str | None = None):
    """Pass each (topic, partition, offset) downstream once, across batches and restarts."""
    s = once_per_offset(topic_stream(spark, source, files_per_batch).select(*RECORD_KEY, "value", "timestamp"))
    q = _start(s.writeStream.format("parquet").option("path", f"{out}/records"),
               f"{out}/checkpoints/records", trigger)
    return _finish([q], trigger)


def dedupe_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/records").select(*RECORD_KEY, "value", "timestamp")


def attempts_per_minute(spark: SparkSession, source: str | DataFrame, out: str, files_per_batch: int = 1,
                        delay: str = "10 minutes", ahead: str = "1 hour", trigger: str | None = None):
    """CSV attempts per label in one-minute windows of their own event time.

    An event dated more than ``ahead`` after its arrival has a wrong date. It would push the watermark there and make
    all that follows late, so such events go to ``out/quarantine`` before the watermark sees them.

    Events without a readable time are skipped. The watermark trails the
    latest event time by ``delay``; a window is written once the watermark
    passes its end, and events older than the watermark are dropped.
    Redelivered copies are dropped within the same watermark.
    """
    raw = csv_attempts(topic_stream(spark, source, files_per_batch))
    events = raw.select(*RECORD_KEY, "timestamp", "status", "label", parse_utc(F.col("ts"), ISO_OFFSET_OR_NAIVE).alias("event_ts"))
    wrong = F.col("event_ts") > F.col("timestamp") + F.expr(f"interval {ahead}")
    # Filters on the event time stay above a watermark. Below it they would repeat the whole decoding each time they name a column.
    dated = events.withWatermark("event_ts", delay)
    quarantine = _start(dated.where(wrong).drop("status").writeStream.format("parquet").option("path", f"{out}/quarantine"),
                        f"{out}/checkpoints/quarantine", trigger)
    right = events.withColumn("event_ts", F.when(~wrong, F.col("event_ts"))).drop("timestamp").withWatermark("event_ts", delay)
    once = right.where(F.col("event_ts").isNotNull()).dropDuplicatesWithinWatermark(list(RECORD_KEY))
    counts = once.where(F.col("status") == "ok").groupBy(F.window("event_ts", "1 minute"), "label").agg(
        F.count(F.lit(1)).alias("attempts"))
    rows = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "label", "attempts")
    q = _start(rows.writeStream.outputMode("append").format("parquet").option("path", f"{out}/windows"),
               f"{out}/checkpoints/windows", trigger)
    return _finish([q, quarantine], trigger)


def attempts_per_minute_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/windows")


# ------------------------------------------------------------------ producer

def publish_stream(spark: SparkSession, source: str | DataFrame, rules: DataFrame, out: str, files_per_batch: int = 1,
                   trigger: str | None = None, send: Callable[[DataFrame], None] | None = None):
    """Validate streamed draws against rules loaded once and append them to the attempt topic folder.

    Each batch writes its messages and its row count under its batch id
    (replaced whole on a replay), so every draw is published once. Event ids
    continue from the counts of earlier batches. ``send`` gets the stored
    messages of each batch, for example to write them to Kafka with
    ``write_kafka``; a batch that runs again is sent again.
    """
    from streamtally.plans.draws import with_sequence
    from streamtally.plans.publish import checked_events, csv_message, load_rules_once

    first = load_rules_once(rules)  # the rules are read once, when the job starts
    draws = source if isinstance(source, DataFrame) else spark.readStream.schema(
        spark.read.parquet(source).schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    topic, counts = f"{out}/topic", f"{out}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        try:
            before = spark_.read.parquet(counts).where(F.col("batch_id") < batch_id).agg(F.sum("n")).first()[0] or 0
        except Exception as e:
            if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
                raise
            before = 0
        ev = checked_events(batch, first, with_ids=False)
        ev = with_sequence(ev, out="event_id").withColumn("event_id", F.col("event_id") + F.lit(before))
        msgs = ev.select("draw_id", "event_id", "expected_action", "is_valid", csv_message(ev).alias("value"))
        stored = _store(msgs, topic, batch_id)
        if send is not None:
            send(stored)
        spark_.createDataFrame([(stored.count(),)], "n long").write.mode("overwrite").parquet(_batch_path(counts, batch_id))

    q = _start(draws.writeStream.foreachBatch(write), f"{out}/checkpoints/publish", trigger)
    return _finish([q], trigger)


def publish_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/topic").select("draw_id", "expected_action", "is_valid", "value")
