"""Replaying stored tables as ordered file streams (backfill).

The file stream source takes files in modification-time order. A stored
table is numbered with a gap-free offset, written once partitioned by
offset range, and then each range is copied into the stream folder by its
own job, one after the other. A range has as many files as its rows need,
each written by a task of its own, and all ranges have the same number of
files. A stream that takes whole ranges, by ``maxFilesPerTrigger``, delivers
the rows range by range, in offset order, across batches and restarts.

Live deployments read Kafka, whose partitions are ordered by offset
natively; this path replays dumps and backfills.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.ordered import dense_sequence


def number_rows(df: DataFrame, order: Sequence[str], buckets: Sequence[Column], out: str = "offset") -> DataFrame:
    """Gap-free 0-based ``out`` over the whole table in ``order`` (buckets must follow the order)."""
    return dense_sequence(df, [], list(order), list(buckets), out)


def write_ordered_ranges(spark: SparkSession, numbered: DataFrame, offset_col: str, folder: str,
                         work_dir: str, ranges: int, rows_per_file: int = 250_000, files_per_range: int = 128) -> int:
    """Add ``numbered`` to ``folder`` in ``ranges`` steps of ascending ``offset_col``, which must have no gaps.

    A large table takes more steps, so that no range has more than ``files_per_range`` files and micro-batches stay bounded.
    Returns the number of files that every range has. ``work_dir`` holds the
    intermediate copy partitioned by range.
    """
    stats = numbered.agg(F.min(offset_col).alias("lo"), F.max(offset_col).alias("hi")).first()
    if stats["lo"] is None:
        return 1
    span = stats["hi"] - stats["lo"] + 1
    ranges = max(1, min(max(ranges, math.ceil(span / rows_per_file / files_per_range)), span))
    files = math.ceil(span / ranges / rows_per_file)
    number = F.expr(f"(`{offset_col}` - {stats['lo']}) * {ranges * files} div {span}")
    staged = f"{work_dir}/by_range"
    placed = numbered.withColumn("_file", number).withColumn("_range", F.expr(f"cast(_file div {files} as int)"))
    placed.repartition("_file").write.mode("overwrite").partitionBy("_range").parquet(staged)
    for r in range(ranges):
        part = spark.read.parquet(staged).where(F.col("_range") == r)
        part = part.repartitionById(files, F.expr(f"cast(_file % {files} as int)")).sortWithinPartitions(offset_col)
        part.drop("_range", "_file").write.mode("append").parquet(folder)
    return files


def stage_topic(spark: SparkSession, topic: DataFrame, folder: str, work_dir: str, ranges: int = 6,
                bucket_size: int = 100_000, by_arrival: bool = False, rows_per_file: int = 250_000) -> int:
    """Append a topic dump to ``folder`` as ranges in (partition, offset) order, copies included; returns the files per range.

    With ``by_arrival`` all partitions advance together in order of arrival, as they do for a live
    reader. Jobs with a watermark need that: else one partition's last events close the windows of the next.
    """
    if by_arrival:
        numbered = number_rows(topic, ["timestamp", "partition", "offset"], [F.date_trunc("hour", "timestamp")], "_seq")
    else:
        numbered = number_rows(topic, ["partition", "offset"],
                               [F.col("partition"), F.floor(F.col("offset") / F.lit(bucket_size))], "_seq")
    return write_ordered_ranges(spark, numbered, "_seq", folder, work_dir, ranges, rows_per_file)
