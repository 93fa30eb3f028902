"""Smoker reading jobs: decoding, rolling ranges, stall alerts, episodes and summaries.

A reading is kept when its message is a strict JSON object with a non-null
timestamp and a JSON-number temperature. Missing or null fields drop a
reading, anything else rejects it; neither takes a window slot. A series is
one message key (the smoker serial; a null key is one series) in
(partition, offset) order. Redelivered records count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.timefmt import ISO_NAIVE_OPT_OFFSET, parse_utc
from streamtally.operators.messages import smoker_readings
from streamtally.operators.ordered import running_totals, with_halo
from streamtally.operators.stalls import rolling_range, series_buckets, stall_flag
from streamtally.session import configure, new_run_dir
from streamtally.sources.sinks import write_and_read, write_table
from streamtally.sources.topics import RECORD_KEY, once_per_record, read_topic

TABLE = "smoker_topic"
WINDOW = 5
THRESHOLD = 0.2
# Threshold stated in the project's documentation, compared with the code's 0.2.
DOCUMENTED_THRESHOLD = 2.0
BUCKET = 100_000


def reading_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reading record with its status and typed fields."""
    configure(spark)
    r = smoker_readings(read_topic(spark, tables_dir, TABLE))
    cols = ["smoker", "partition", "offset", "status", "reading_ts", "temperature"]
    return once_per_record(r.select("topic", *cols)).select(*cols)


def reading_records_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the readings topic, write all records and a quarantine of the non-ok ones; return the records."""
    out = out_dir or new_run_dir(spark, "reading_records")
    records = write_and_read(spark, reading_records(spark, tables_dir), f"{out}/records")
    write_table(records.where(F.col("status") != "ok"), f"{out}/quarantine")
    return records


def kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept readings once per record: smoker, partition, offset, reading_ts, temperature."""
    configure(spark)
    r = smoker_readings(read_topic(spark, tables_dir, TABLE))
    cols = ["smoker", "partition", "offset", "reading_ts", "temperature"]
    once = once_per_record(r.select("topic", "status", *cols))
    return once.where(F.col("status") == "ok").select(*cols)


def reading_rolling_range(spark: SparkSession, tables_dir: str, bucket_size: int = BUCKET) -> DataFrame:
    """Count, min, max and range of each kept reading's last five kept readings."""
    r = rolling_range(kept(spark, tables_dir), WINDOW, bucket_size=bucket_size)
    return r.select("smoker", "partition", "offset", "temperature", "window_count",
                    "window_min", "window_max", "window_range")


def stall_alerts(readings: DataFrame, size: int = WINDOW, threshold: float = THRESHOLD,
                 bucket_size: int = BUCKET) -> DataFrame:
    """Readings whose full window spans at most ``threshold`` degrees."""
    r = rolling_range(readings, size, bucket_size=bucket_size)
    return r.where(stall_flag(size, threshold)).select(
        "smoker", "partition", "offset", "reading_ts", "temperature", "window_range"
    )


def smoker_stalls_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        bucket_size: int = BUCKET) -> DataFrame:
    """Stall alerts over the stored readings topic.

    Decodes the topic once into a narrow record table (the raw value kept for
    rejected readings only), then writes the alerts and a quarantine of
    rejected readings (with reason) and returns the alerts.
    """
    out = out_dir or new_run_dir(spark, "smoker_stalls_batch")
    configure(spark)
    r = smoker_readings(read_topic(spark, tables_dir, TABLE))
    rejected = ~F.col("status").isin("ok", "missing_field")
    rec = once_per_record(r.select(*RECORD_KEY, "timestamp", "status", "smoker", "reading_ts", "temperature",
                                   F.when(rejected, F.col("value")).alias("value")))
    records = write_and_read(spark, rec, f"{out}/records")
    kept_rows = records.where(F.col("status") == "ok").select("smoker", "partition", "offset", "reading_ts", "temperature")
    alerts = write_and_read(spark, stall_alerts(kept_rows, bucket_size=bucket_size), f"{out}/alerts")
    bad = records.where(~F.col("status").isin("ok", "missing_field"))
    write_table(bad.select(*RECORD_KEY, "smoker", "timestamp", F.col("status").alias("reason"), "value"),
                f"{out}/quarantine")
    return alerts


def smoker_window_state(spark: SparkSession, tables_dir: str, keep: int = WINDOW - 1) -> DataFrame:
    """Each series' detection state: last kept readings (oldest first), last position and count.

    The last readings come from a per-series top-k, which Spark limits within
    each task before the exchange, so a long series sends only k rows.
    """
    r = kept(spark, tables_dir)
    latest = Window.partitionBy("smoker").orderBy(F.col("partition").desc(), F.col("offset").desc())
    tail = r.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") <= keep)
    state = tail.groupBy("smoker").agg(
        F.max_by(F.struct("partition", "offset"), F.struct("partition", "offset")).alias("last"),
        F.sort_array(F.collect_list(F.struct("partition", "offset", "temperature"))).alias("_tail"),
    )
    counts = r.groupBy("smoker").agg(F.count(F.lit(1)).alias("kept"))
    return state.join(counts, state["smoker"].eqNullSafe(counts["smoker"])).select(
        state["smoker"],
        F.col("last.partition").alias("last_partition"),
        F.col("last.offset").alias("last_offset"),
        "kept",
        F.transform("_tail", lambda x: x["temperature"]).alias("last_readings"),
    )


def stall_episodes(spark: SparkSession, tables_dir: str, bucket_size: int = BUCKET) -> DataFrame:
    """Runs of consecutive alerting readings per series, merged into episodes."""
    r = rolling_range(kept(spark, tables_dir), WINDOW, bucket_size=bucket_size, look_back=WINDOW)
    alerting = r.withColumn("alert", stall_flag(WINDOW, THRESHOLD)).withColumn(
        "prev_alert", stall_flag(WINDOW, THRESHOLD, "prev")).where("alert")
    starts = alerting.withColumn("starts", F.when(~F.col("prev_alert"), F.lit(1)))
    ep = running_totals(starts, ["smoker"], ["partition", "offset"], series_buckets(bucket_size),
                        {"episode": ("count", F.col("starts"))})
    first = F.struct("partition", "offset")
    agg = ep.groupBy("smoker", "episode").agg(
        F.min_by("partition", first).alias("partition"),
        F.min_by("offset", first).alias("start_offset"),
        F.max_by("offset", first).alias("end_offset"),
        F.count(F.lit(1)).alias("alerts"),
        F.min_by("reading_ts", first).alias("start_ts"),
        F.max_by("reading_ts", first).alias("end_ts"),
    )
    return agg.drop("episode")


def smoker_stall_summary(spark: SparkSession, tables_dir: str, bucket_size: int = BUCKET) -> DataFrame:
    """Per series: records, kept, dropped, rejected, alerts and the first alerting offset."""
    configure(spark)
    rec = once_per_record(smoker_readings(read_topic(spark, tables_dir, TABLE)).select(*RECORD_KEY, "smoker", "status"))
    counts = rec.groupBy("smoker").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == "ok").alias("kept"),
        F.count_if(F.col("status") == "missing_field").alias("dropped"),
        F.count_if(~F.col("status").isin("ok", "missing_field")).alias("rejected"),
    )
    alerts = stall_alerts(kept(spark, tables_dir), bucket_size=bucket_size).groupBy("smoker").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("offset").alias("first_alert_offset"))
    j = counts.join(alerts, counts["smoker"].eqNullSafe(alerts["smoker"]), "left")
    return j.select(counts["smoker"], "records", "kept", "dropped", "rejected",
                    F.coalesce(F.col("alerts"), F.lit(0)).alias("alerts"), "first_alert_offset")


def stall_threshold_compare(spark: SparkSession, tables_dir: str, bucket_size: int = BUCKET) -> DataFrame:
    """Per series, alerts at the code's 0.2-degree threshold against the documented 2.0 degrees."""
    r = rolling_range(kept(spark, tables_dir), WINDOW, bucket_size=bucket_size)
    return r.groupBy("smoker").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(stall_flag(WINDOW, THRESHOLD)).alias("alerts_0_2"),
        F.count_if(stall_flag(WINDOW, DOCUMENTED_THRESHOLD)).alias("alerts_2_0"),
    )


def late_readings(spark: SparkSession, tables_dir: str, bucket_size: int = BUCKET) -> DataFrame:
    """Readings that arrived after a reading taken later in the same series.

    The latest reading time before each reading is a running maximum over
    offset buckets, so no series is handled by one task.
    """
    r = kept(spark, tables_dir).withColumn("reading_time", parse_utc(F.col("reading_ts"), ISO_NAIVE_OPT_OFFSET))
    prior = running_totals(r, ["smoker"], ["partition", "offset"], series_buckets(bucket_size),
                           {"max_prior_time": ("max", F.col("reading_time"))}, inclusive=False)
    late = prior.where(F.col("reading_time").isNotNull() & (F.col("max_prior_time") > F.col("reading_time")))
    behind = (F.unix_micros("max_prior_time") - F.unix_micros("reading_time")) / F.lit(1e6)
    return late.select("smoker", "partition", "offset", "reading_time", "max_prior_time", behind.alias("behind_s"))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per series median and 95th percentile from a mergeable quantile summary.

    ``percentile_approx`` returns kept values whose rank error is at most
    n / accuracy; partial summaries merge across tasks, so a long series is
    aggregated in parallel.
    """
    r = kept(spark, tables_dir)
    agg = r.groupBy("smoker").agg(
        F.count(F.lit(1)).alias("kept"),
        F.percentile_approx("temperature", [0.5, 0.95], accuracy).alias("q"),
    )
    return agg.select("smoker", "kept", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


# The holding band of a smoke, in degrees: readings inside it count as holding.
HOLDING_BAND = (150.0, 170.0)


def smoker_band_minutes(spark: SparkSession, tables_dir: str, band_width: float = 10.0,
                        bucket_size: int = BUCKET) -> DataFrame:
    """Minutes each smoker spends per temperature band, and inside the holding band.

    A kept reading holds its temperature until the next kept reading of its
    series; the gap between their reading times (when both parse and the
    next is later) is credited to the reading's band. The next reading
    comes from the same bucketed halo as the windows, over the reversed order.
    """
    from streamtally.operators.ordered import with_halo

    r = kept(spark, tables_dir).withColumn("reading_time", parse_utc(F.col("reading_ts"), ISO_NAIVE_OPT_OFFSET))
    rev = r.select("smoker", "partition", "offset", "temperature", "reading_time",
                   (-F.col("partition")).alias("_np"), (-F.col("offset")).alias("_no"))
    rows, part = with_halo(rev, ["smoker"], ["_np", "_no"], [F.col("_np"), F.floor(F.col("_no") / F.lit(bucket_size))], 1)
    nxt = F.lag("reading_time", 1).over(Window.partitionBy(*part).orderBy("_np", "_no"))
    held = rows.withColumn("next_time", nxt).where(~F.col("_halo"))
    gap = (F.unix_micros("next_time") - F.unix_micros("reading_time")) / F.lit(60e6)
    lo, hi = HOLDING_BAND
    held = held.select(
        "smoker",
        (F.floor(F.col("temperature") / F.lit(band_width)) * F.lit(band_width)).alias("band_start"),
        F.when(gap > 0, gap).alias("minutes"),
        F.col("temperature").between(lo, hi).alias("holding"),
    )
    return held.groupBy("smoker", "band_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("minutes"),
        F.coalesce(F.sum(F.when(F.col("holding"), F.col("minutes"))), F.lit(0.0)).alias("holding_minutes"),
    )


# A cook ends when its smoker sends nothing for longer than this.
COOK_GAP = "60 minutes"
# Temperatures at which a flat reading means that the food stalls, not that the smoker is still warming up.
FOOD_STALL = (150.0, 170.0)


def cooks(readings: DataFrame, gap: str = COOK_GAP, size: int = WINDOW, threshold: float = THRESHOLD,
          food: tuple[float, float] = FOOD_STALL, period: str = "day") -> DataFrame:
    """Each smoker's readings (smoker, timestamp, partition, offset, temperature) cut into cooks and summed up.

    A cook starts where more than ``gap`` has passed since the smoker's reading before. A reading alerts when it and
    the ``size - 1`` before it in the same cook differ by at most ``threshold``; it is a food alert when all of them
    also lie within ``food``, ends included.

    Series are cut by ``period``, a unit of ``date_trunc``. Each piece gets copies of the readings just before it, and the
    cooks begun in earlier pieces are added to its own, so no task holds a whole series however long a cook is.
    """
    order = ["timestamp", "partition", "offset"]
    rows, part = with_halo(readings, ["smoker"], order, [F.date_trunc(period, "timestamp")], size)
    series = Window.partitionBy(*part).orderBy(*order)
    last = series.rowsBetween(1 - size, 0)
    before = F.lag("timestamp").over(series)
    rows = rows.withColumn("_starts", F.coalesce(F.col("timestamp") > before + F.expr(f"interval {gap}"), F.lit(True)))
    # The window is in one cook when none of its readings but the first starts one.
    whole = (F.count("temperature").over(last) == size) & (F.sum(F.col("_starts").cast("int")).over(series.rowsBetween(2 - size, 0)) == 0)
    low, high = F.min("temperature").over(last), F.max("temperature").over(last)
    alert = whole & (high - low <= threshold)
    rows = rows.withColumns({"_alert": alert, "_food": alert & (low >= food[0]) & (high <= food[1])}).where(~F.col("_halo")).drop(*part, "_halo")
    numbered = running_totals(rows, ["smoker"], order, [F.date_trunc(period, "timestamp")], {"_cook": ("sum", F.col("_starts").cast("long"))})
    return numbered.groupBy("smoker", "_cook").agg(
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"), F.count("*").alias("readings"), F.max("temperature").alias("peak_temperature"),
        F.count_if("_alert").alias("alerts"), F.count_if("_food").alias("food_alerts"), F.min(F.when(F.col("_food"), F.col("timestamp"))).alias("first_food_alert_ts")).drop("_cook")


def cook_summary(spark: SparkSession, tables_dir: str, period: str = "day") -> DataFrame:
    """Every cook of every smoker: its duration, peak temperature, stall alerts, and when the food first stalled."""
    configure(spark)
    r = smoker_readings(read_topic(spark, tables_dir, TABLE)).select(*RECORD_KEY, "timestamp", "status", "smoker", "temperature")
    return cooks(once_per_record(r).where("status = 'ok'").drop("topic", "status"), period=period)
