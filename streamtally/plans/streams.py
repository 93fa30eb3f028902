"""Stream jobs over the stored topics: each stages a topic as an ordered file stream and runs the job.

The staged folder, checkpoints and outputs live in one run folder below the
shared root. The functions return the final result of the stream, read from
what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.plans.draws import read_draws, read_rules, with_sequence
from streamtally.session import configure, new_run_dir
from streamtally.sources.topics import read_topic
from streamtally.streaming import jobs as J
from streamtally.streaming import silence
from streamtally.streaming.replay import stage_topic, write_ordered_ranges

STAGE_RANGES = 4
# ranges per micro-batch when a stored dump is replayed as a stream
RANGES_PER_BATCH = 2


def _staged(spark: SparkSession, tables_dir: str, table: str, out: str, ranges: int = STAGE_RANGES,
            by_arrival: bool = False) -> tuple[str, int]:
    """The folder of the staged topic, and the number of files that a micro-batch takes."""
    configure(spark)
    folder = f"{out}/source"
    files = stage_topic(spark, read_topic(spark, tables_dir, table), folder, f"{out}/staging", ranges, by_arrival=by_arrival)
    return folder, RANGES_PER_BATCH * files


def author_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message counts per author as a checkpointed stream over the message topic."""
    out = new_run_dir(spark, "author_counts_stream")
    source, files = _staged(spark, tables_dir, "chat_topic", out)
    J.author_counts_stream(spark, source, out, files)
    return J.author_counts_result(spark, out)


def smoker_stalls_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stall alerts as a checkpointed stream over the readings topic."""
    out = new_run_dir(spark, "smoker_stalls_stream")
    source, files = _staged(spark, tables_dir, "smoker_topic", out)
    J.smoker_stalls_stream(spark, source, out, files)
    return J.smoker_stalls_result(spark, out)


def csv_leaderboard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV leaderboard as a checkpointed stream with a report per batch; returns the final board."""
    out = new_run_dir(spark, "csv_leaderboard_stream")
    source, files = _staged(spark, tables_dir, "evo_csv_topic", out)
    J.leaderboard_stream(spark, source, out, "csv", files)
    return J.leaderboard_result(spark, out)


def json_leaderboard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON leaderboard as a checkpointed stream with a report per batch; returns the final board."""
    out = new_run_dir(spark, "json_leaderboard_stream")
    source, files = _staged(spark, tables_dir, "evo_json_topic", out)
    J.leaderboard_stream(spark, source, out, "json", files)
    return J.leaderboard_result(spark, out)


def stream_leaderboard_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the CSV labels whose totals changed and their new ranks."""
    out = new_run_dir(spark, "stream_leaderboard_updates")
    source, files = _staged(spark, tables_dir, "evo_csv_topic", out)
    J.leaderboard_updates_stream(spark, source, out, files)
    return J.leaderboard_updates_result(spark, out)


def stream_dedupe_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV attempt topic with redelivered copies dropped as it streams."""
    out = new_run_dir(spark, "stream_dedupe_redelivered")
    source, files = _staged(spark, tables_dir, "evo_csv_topic", out)
    J.dedupe_stream(spark, source, out, files)
    return J.dedupe_result(spark, out)


def attempts_per_minute_stream(spark: SparkSession, tables_dir: str, ranges: int = STAGE_RANGES) -> DataFrame:
    """CSV attempts per label in one-minute event-time windows, closed by watermark."""
    out = new_run_dir(spark, "attempts_per_minute_stream")
    source, files = _staged(spark, tables_dir, "evo_csv_topic", out, ranges, by_arrival=True)
    J.attempts_per_minute(spark, source, out, files)
    return J.attempts_per_minute_result(spark, out)


def attempts_publish_stream(spark: SparkSession, tables_dir: str, ranges: int = STAGE_RANGES) -> DataFrame:
    """The validating producer over draws streamed in draw_id order; each draw is published once."""
    configure(spark)
    out = new_run_dir(spark, "attempts_publish_stream")
    draws = with_sequence(read_draws(spark, tables_dir), out="_seq")
    files = write_ordered_ranges(spark, draws, "_seq", f"{out}/source", f"{out}/staging", ranges)
    J.publish_stream(spark, f"{out}/source", read_rules(spark, tables_dir), out, RANGES_PER_BATCH * files)
    return J.publish_result(spark, out)


def attempts_live_board(spark: SparkSession, tables_dir: str, ranges: int = STAGE_RANGES) -> DataFrame:
    """Draws checked and published to an attempt topic by one stream, and counted from that topic by another."""
    configure(spark)
    out = new_run_dir(spark, "attempts_live_board")
    draws = with_sequence(read_draws(spark, tables_dir), out="_seq")
    files = write_ordered_ranges(spark, draws, "_seq", f"{out}/draws", f"{out}/staging", ranges)
    topic = J.open_topic_folder(spark, f"{out}/topic")
    J.live_producer(spark, f"{out}/draws", read_rules(spark, tables_dir), topic, f"{out}/producer", RANGES_PER_BATCH * files)
    J.live_board(spark, topic, f"{out}/consumer", files_per_batch=1000)
    return J.leaderboard_result(spark, f"{out}/consumer")


def leaderboard_report_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports of the CSV and the JSON board while their topics are read, each with the offsets it covers."""
    logs = []
    for kind in ("csv", "json"):
        out = new_run_dir(spark, f"leaderboard_report_log_{kind}")
        source, files = _staged(spark, tables_dir, f"evo_{kind}_topic", out)
        J.report_log(spark, source, out, kind, files, trigger=None)
        logs.append(J.report_log_result(spark, out))
    return logs[0].unionByName(logs[1])


def smoker_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each smoker stopped sending for more than ten minutes, and when it came back."""
    out = new_run_dir(spark, "smoker_silence_alerts")
    source, files = _staged(spark, tables_dir, "smoker_topic", out, by_arrival=True)
    silence.silence_alerts(spark, source, out, files)
    return silence.silences_so_far(spark, out).withColumnRenamed("device", "smoker")
