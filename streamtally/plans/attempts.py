"""Leaderboard jobs over the CSV and JSON attempt topics.

Each public function takes a Spark session and the folder holding the topic
dumps and returns a DataFrame. Counted attempts follow the consumers: the
CSV consumer counts every non-blank line that splits into fields (it never
checks the event field) and reads the success flag from its spelling; the
JSON consumer keeps strict JSON objects whose event is 'evolution_attempt'
and reads the flag by Python truthiness. Redelivered records count once.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.numbers import rate_pct
from streamtally.functions.text import normalize_label, parse_flag, py_strip
from streamtally.functions.timefmt import ISO_OFFSET_OR_NAIVE, epoch_bucket, parse_utc, utc_day, utc_floor
from streamtally.operators import leaderboard as L
from streamtally.operators.messages import csv_attempt_lines, csv_attempts, json_attempt_objects
from streamtally.operators.ordered import running_totals, with_halo
from streamtally.session import configure, new_run_dir
from streamtally.sources.sinks import write_and_read, write_table
from streamtally.sources.topics import RECORD_KEY, once_per_record, read_topic

CSV_TABLE, JSON_TABLE = "evo_csv_topic", "evo_json_topic"
CSV_TOPIC, JSON_TOPIC = "evo_attempts_csv", "evo_attempts_json"
BOARD_COLUMNS = ["label", "attempts", "successes", "success_rate_pct", "rank"]


def counted_csv(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    """Counted CSV attempt lines, once per record, with the requested columns."""
    configure(spark)
    lines = csv_attempts(read_topic(spark, tables_dir, CSV_TABLE))
    once = once_per_record(lines.select(*RECORD_KEY, "status", *cols))
    return once.where(F.col("status") == "ok").drop("status")


def counted_json(spark: SparkSession, tables_dir: str, *cols) -> DataFrame:
    """Counted JSON attempt objects, once per record, with the requested columns."""
    configure(spark)
    objs = json_attempt_objects(read_topic(spark, tables_dir, JSON_TABLE))
    once = once_per_record(objs.select(*RECORD_KEY, "status", *cols))
    return once.where(F.col("status") == "ok").drop("status")


def csv_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked CSV board with top-five bar lengths."""
    board = L.success_rollup(counted_csv(spark, tables_dir, "label", "success"))
    return L.with_bars(L.rank_board(board)).select(*BOARD_COLUMNS, "bar_len")


def json_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked JSON board with best and worst flags."""
    board = L.success_rollup(counted_json(spark, tables_dir, "label", "success"))
    return L.with_best_worst(L.rank_board(board)).select(*BOARD_COLUMNS, "is_best", "is_worst")


def csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct CSV record with status, label and success; the raw value is kept for rejected lines only."""
    configure(spark)
    lines = csv_attempts(read_topic(spark, tables_dir, CSV_TABLE))
    rejected = F.col("status").isin("null_value", "bad_utf8", "newline")
    return once_per_record(lines.select(*RECORD_KEY, "timestamp", "status", "label", "success",
                                        F.when(rejected, F.col("value")).alias("value")))


def csv_leaderboard_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The CSV leaderboard consumer's final report as a batch job.

    Decodes the topic once into a narrow record table, then writes the ranked
    board (with top-five bar lengths), the overall line, the report text and
    a quarantine of rejected lines below ``out_dir`` (a new folder under the
    shared root by default) and returns the board.
    """
    out = out_dir or new_run_dir(spark, "csv_leaderboard_report")
    records = write_and_read(spark, csv_records(spark, tables_dir), f"{out}/records")
    counted = records.where(F.col("status") == "ok")
    board = L.with_bars(L.rank_board(L.success_rollup(counted))).select(*BOARD_COLUMNS, "bar_len")
    board = write_and_read(spark, board, f"{out}/board")
    overall = write_and_read(spark, L.overall_from_board(board), f"{out}/overall")
    write_table(L.report_lines(board, overall).coalesce(1), f"{out}/report")
    quarantine = records.where(F.col("status").isin("null_value", "bad_utf8", "newline"))
    write_table(quarantine.select(*RECORD_KEY, "timestamp", F.col("status").alias("reason"), "value"),
                f"{out}/quarantine")
    return board


def json_report_lines(board: DataFrame, overall: DataFrame, k: int = 5) -> DataFrame:
    """Overall line, best and worst lines, then the top-k lines, as the JSON consumer logs them."""
    def who(flag: str, title: str):
        row = board.where(F.col(flag))
        return row.select(F.format_string(
            f"{title}%s  (successes=%d, attempts=%d, rate=%s%%)",
            F.col("label"), F.col("successes"), F.col("attempts"), F.col("success_rate_pct").cast("string"),
        ).alias("text"))
    base = L.report_lines(board, overall, k=k, bars=False)
    best = who("is_best", "First on the board: ").select(F.lit(1.5).alias("o"), "text")
    worst = who("is_worst", "Last on the board: ").select(F.lit(1.6).alias("o"), "text")
    lines = base.select(F.col("line_no").cast("double").alias("o"), "text").unionByName(best).unionByName(worst)
    return lines.select(F.row_number().over(Window.orderBy("o")).cast("int").alias("line_no"), "text")


def json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct JSON attempt record with status, label and success; the raw value is kept for rejected ones."""
    configure(spark)
    objs = json_attempt_objects(read_topic(spark, tables_dir, JSON_TABLE))
    return once_per_record(objs.select(*RECORD_KEY, "timestamp", "status", "label", "success",
                                       F.when(F.col("status") == "rejected", F.col("value")).alias("value")))


def json_leaderboard_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The JSON leaderboard consumer's final report as a batch job.

    Decodes the topic once, then writes the ranked board (with best and
    worst flags), the overall line, the report text and a quarantine of
    rejected records; returns the board.
    """
    out = out_dir or new_run_dir(spark, "json_leaderboard_report")
    records = write_and_read(spark, json_records(spark, tables_dir), f"{out}/records")
    counted = records.where(F.col("status") == "ok")
    board = L.with_best_worst(L.rank_board(L.success_rollup(counted))).select(*BOARD_COLUMNS, "is_best", "is_worst")
    board = write_and_read(spark, board, f"{out}/board")
    overall = write_and_read(spark, L.overall_from_board(board), f"{out}/overall")
    write_table(json_report_lines(board, overall).coalesce(1), f"{out}/report")
    quarantine = records.where(F.col("status") == "rejected")
    write_table(quarantine.select(*RECORD_KEY, "timestamp", F.col("status").alias("reason"), "value"),
                f"{out}/quarantine")
    return board


def leaderboard_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV report as text lines: overall totals, ranked top five and the top-five bar chart."""
    board = csv_board(spark, tables_dir)
    return L.report_lines(board, L.overall_from_board(board))


def overall_attempt_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overall line of both consumers, one row per attempt topic (always both)."""
    csv = L.overall_stats(counted_csv(spark, tables_dir, "success")).select(F.lit(CSV_TOPIC).alias("topic"), "*")
    js = L.overall_stats(counted_json(spark, tables_dir, "success")).select(F.lit(JSON_TOPIC).alias("topic"), "*")
    return csv.unionByName(js)


def combined_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One board over both topics; an attempt in both topics counts twice."""
    csv = counted_csv(spark, tables_dir, "label", "success").withColumn("from_csv", F.lit(True))
    js = counted_json(spark, tables_dir, "label", "success").withColumn("from_csv", F.lit(False))
    agg = csv.unionByName(js).groupBy("label").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("success").alias("successes"),
        F.count_if("from_csv").alias("csv_attempts"),
        F.count_if(~F.col("from_csv")).alias("json_attempts"),
    )
    board = agg.withColumn("success_rate_pct", rate_pct(F.col("successes"), F.col("attempts")))
    return L.rank_board(board).select(
        "label", "attempts", "successes", "csv_attempts", "json_attempts", "success_rate_pct", "rank"
    )


def label_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How raw evolution spellings of both topics fold into labels, with counts per spelling."""
    csv = counted_csv(spark, tables_dir, F.coalesce(F.col("chosen_evolution"), F.lit("")).alias("raw"))
    js = counted_json(spark, tables_dir, F.col("raw_label").alias("raw"))
    both = csv.unionByName(js)
    return both.groupBy("topic", "raw").agg(F.count(F.lit(1)).alias("attempts")).select(
        "topic", "raw", normalize_label(F.col("raw")).alias("label"), "attempts"
    )


def flag_spelling_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw spelling of the CSV success flag, its count and how the consumer reads it."""
    lines = counted_csv(spark, tables_dir, F.col("is_valid").alias("is_valid_text"))
    agg = lines.groupBy("is_valid_text").agg(F.count(F.lit(1)).alias("lines"))
    return agg.withColumn("read_as", parse_flag(F.col("is_valid_text")))


def hourly_success_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall totals and percentages of the CSV topic per UTC hour of arrival."""
    lines = counted_csv(spark, tables_dir, utc_floor(F.col("timestamp"), 3600).alias("hour"), "success")
    return L.overall_stats(lines, by=["hour"])


def daily_leaderboard_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of arrival, the five best labels of that day's own board."""
    lines = counted_csv(spark, tables_dir, utc_day(F.col("timestamp")).alias("day"), "label", "success")
    board = L.success_rollup(lines, by=["day"])
    return L.top_k(board, 5, by=["day"]).select(
        "day", "rank", "label", "attempts", "successes", "success_rate_pct"
    )


def leaderboard_by_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One board per species (the raw species field, null as empty)."""
    lines = counted_csv(spark, tables_dir, F.coalesce(F.col("species"), F.lit("")).alias("species"), "label", "success")
    board = L.success_rollup(lines, by=["species"])
    return L.rank_board(board, by=["species"]).select(
        "species", "label", "attempts", "successes", "success_rate_pct", "rank"
    )


def attempt_event_lateness(spark: SparkSession, tables_dir: str, late_after_s: float = 60.0) -> DataFrame:
    """How late each counted CSV attempt reached the broker after its own event time."""
    lines = counted_csv(spark, tables_dir, "timestamp", "ts")
    event_ts = parse_utc(F.col("ts"), ISO_OFFSET_OR_NAIVE)
    lateness = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_ts"))) / F.lit(1e6)
    return lines.select("partition", "offset", event_ts.alias("event_ts"), "timestamp").select(
        "partition", "offset", "event_ts", lateness.alias("lateness_s")
    ).withColumn("is_late", F.col("lateness_s") > F.lit(late_after_s))


def csv_attempt_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct CSV record split into its nine text fields, with a status."""
    configure(spark)
    lines = csv_attempt_lines(read_topic(spark, tables_dir, CSV_TABLE))
    cols = ["event", "species", "chosen_evolution", "chosen_action", "is_valid", "message", "author", "ts", "event_id"]
    return once_per_record(lines.select(*RECORD_KEY, "status", *cols)).drop("topic")


def json_attempt_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct JSON record as a projected attempt (label, success, ts) with a status."""
    configure(spark)
    objs = json_attempt_objects(read_topic(spark, tables_dir, JSON_TABLE))
    return once_per_record(objs.select(*RECORD_KEY, "status", "label", "success", "ts")).drop("topic")


def event_id_restarts(spark: SparkSession, tables_dir: str, bucket_size: int = 100_000) -> DataFrame:
    """Producer runs per partition from the event counter: a run restarts where the id does not grow.

    Lines whose event_id is not a decimal integer are ignored. Each line needs
    the previous line of its partition; the partition is split into offset
    buckets and each bucket receives the last line before it.
    """
    lines = counted_csv(spark, tables_dir, py_strip(F.col("event_id")).alias("eid_text"))
    lines = lines.where(F.col("eid_text").rlike(r"^-?[0-9]+\z")).select(
        "partition", "offset", F.col("eid_text").try_cast("long").alias("eid")
    ).where(F.col("eid").isNotNull())
    rows, part = with_halo(lines, ["partition"], ["offset"], [F.floor(F.col("offset") / bucket_size)], 1)
    w = Window.partitionBy(*part).orderBy("offset")
    prev = F.lag("eid").over(w)
    flagged = rows.withColumn("_prev", prev).where(~F.col("_halo")).select(
        "partition", "offset", "eid",
        (F.col("_prev").isNull() | (F.col("eid") <= F.col("_prev"))).alias("starts"),
        F.coalesce(F.try_subtract("eid", "_prev") > 1, F.lit(True)).alias("jump"),
    )
    # run id = number of run starts at or before the line (a running count per partition)
    runs = running_totals(
        flagged, ["partition"], ["offset"], [F.floor(F.col("offset") / bucket_size)],
        {"run": ("count", F.when(F.col("starts"), F.lit(1)))},
    )
    agg = runs.groupBy("partition", "run").agg(
        F.min("offset").alias("start_offset"),
        F.max("offset").alias("end_offset"),
        F.min_by("eid", "offset").alias("first_event_id"),
        F.max_by("eid", "offset").alias("last_event_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("jump") & ~F.col("starts")).alias("gaps"),
    )
    return agg.drop("run")


def approx_heavy_labels(spark: SparkSession, tables_dir: str, min_share: float = 0.01,
                        max_items: int = 10_000) -> DataFrame:
    """Labels holding at least ``min_share`` of counted CSV lines, from a frequent-items sketch.

    One pass builds a bounded sketch per task (``approx_top_k`` tracks at most
    ``max_items`` labels) and merges them. A label is reported when its
    estimated share reaches three quarters of ``min_share``; the sketch error
    (about 3.5 / max_items of all lines) stays far below the quarter margin.
    """
    lines = counted_csv(spark, tables_dir, "label")
    k = max(1, int(2.0 / min_share))
    agg = lines.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(label, {k}, {max_items})").alias("top"))
    items = agg.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("label"), (F.col("t.count") / F.col("n")).alias("share_estimate")
    )
    return items.where(F.col("share_estimate") >= F.lit(0.75 * min_share))


def _leading(rows: Iterable[tuple[int, int, str]], k: int) -> list[tuple[int, int, str]]:
    """The first ``k`` of a board from (successes, attempts, label); of a label that comes twice, its higher totals count."""
    latest: dict[str, tuple[int, int]] = {}
    for successes, attempts, label in rows:
        latest[label] = max(latest.get(label, (0, 0)), (successes, attempts))
    return sorted(((s, a, label) for label, (s, a) in latest.items()), key=lambda r: (-r[0], -r[1], r[2]))[:k]


def board_changes(per_tick: DataFrame, k: int = 5, stretch: int = 5760) -> DataFrame:
    """The first ``k`` of the cumulative board wherever it changes, from attempts ``a`` and successes ``s`` per tick and label.

    Gives tick, next_tick (null for the last), rank, label, attempts, successes, total and success, for ticks with attempts only.

    Totals never fall, so the leaders after a tick are among those before it and the labels that the tick changed, of
    which the best ``k`` are enough. Ticks are cut into stretches: each finds its own leaders, a pass over these few rows
    per stretch hands them on to the next, and then every stretch goes through its ticks by itself.
    """
    at = F.floor(F.col("tick") / stretch)
    sums = running_totals(per_tick, ["label"], ["tick"], [at], {"attempts": ("sum", "a"), "successes": ("sum", "s")})
    in_tick = Window.partitionBy("tick")
    sums = sums.withColumns({"total": F.sum("a").over(in_tick), "success": F.sum("s").over(in_tick)})
    changed = L.top_k(sums, k, by=["tick"]).select(at.alias("stretch"), "tick", "label", "attempts", "successes", "total", "success").checkpoint()

    ticks = changed.select("stretch", "tick", "total", "success").distinct().groupBy("stretch").agg(
        F.min("tick").alias("tick"), F.sum("total").alias("total"), F.sum("success").alias("success"))
    ends = changed.groupBy("stretch", "label").agg(F.max(F.struct("successes", "attempts")).alias("n")).select("stretch", "label", "n.*")
    ends = L.top_k(ends, k, by=["stretch"]).drop("rank").join(ticks, "stretch")
    columns = ["stretch", "tick", "label", "attempts", "successes", "total", "success", "following"]

    def hand_on(rows: pd.DataFrame) -> pd.DataFrame:
        """What each stretch starts with: leaders and totals so far, and the first tick of the stretch after it (-1: none)."""
        out, leaders, total, success = [], [], 0, 0
        stretches = [own for _, own in rows.groupby("stretch")]
        firsts = [int(own["tick"].iloc[0]) for own in stretches]
        for own, following in zip(stretches, [*firsts[1:], -1]):
            out += [(int(own["stretch"].iloc[0]), -1, label, a, s, total, success, following) for s, a, label in leaders or [(0, 0, None)]]
            leaders = _leading([*leaders, *zip(own["successes"], own["attempts"], own["label"])], k)
            total, success = total + int(own["total"].iloc[0]), success + int(own["success"].iloc[0])
        return pd.DataFrame(out, columns=columns, dtype=object)

    def go_through(rows: pd.DataFrame) -> pd.DataFrame:
        start = rows[rows["tick"] == -1]
        total, success, following = (int(start[c].iloc[0]) for c in ("total", "success", "following"))
        leaders = [(s, a, label) for s, a, label in zip(start["successes"], start["attempts"], start["label"]) if label is not None]
        ticks = [(tick, own) for tick, own in rows[rows["tick"] != -1].groupby("tick")]
        out = []
        for (tick, own), after in zip(ticks, [*(tick for tick, _ in ticks[1:]), None if following == -1 else following]):
            leaders = _leading([*leaders, *zip(own["successes"], own["attempts"], own["label"])], k)
            total, success = total + int(own["total"].iloc[0]), success + int(own["success"].iloc[0])
            out += [(tick, after, i + 1, label, a, s, total, success) for i, (s, a, label) in enumerate(leaders)]
        return pd.DataFrame(out, columns=["tick", "next_tick", "rank", "label", "attempts", "successes", "total", "success"], dtype=object)

    starts = ends.groupBy().applyInPandas(hand_on, "stretch long, tick long, label string, attempts long, successes long, total long, success long, following long")
    return changed.withColumn("following", F.lit(-1).cast("long")).select(*columns).unionByName(starts).groupBy("stretch").applyInPandas(
        go_through, "tick long, next_tick long, rank int, label string, attempts long, successes long, total long, success long")


def leaderboard_snapshots(spark: SparkSession, tables_dir: str, tick_seconds: int = 15, k: int = 5, stretch: int = 5760) -> DataFrame:
    """The cumulative top five and totals at the end of every tick, idle ticks included.

    The board is worked out where it changes and then held until the next change.
    """
    lines = counted_csv(spark, tables_dir, epoch_bucket(F.col("timestamp"), tick_seconds).alias("tick"), "label", "success")
    per_tick = lines.groupBy("tick", "label").agg(F.count("*").alias("a"), F.count_if("success").alias("s"))
    held = F.sequence("tick", F.coalesce(F.col("next_tick") - 1, "tick"))
    return board_changes(per_tick, k, stretch).withColumn("tick", F.explode(held)).select(
        F.timestamp_micros((F.col("tick") + 1) * F.lit(tick_seconds * 1_000_000)).alias("tick_end"),
        "rank", "label", "attempts", "successes", rate_pct(F.col("successes"), F.col("attempts")).alias("success_rate_pct"), "total", "success")
