"""Count-based sliding windows over sensor series and stall detection.

A series is ordered by (partition, offset). Windows reach ``size - 1`` kept
readings back, so each series is cut into offset buckets and every bucket
receives copies of the readings just before it (see ``with_halo``); no task
ever holds a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.ordered import with_halo

SERIES_ORDER = ("partition", "offset")


def series_buckets(bucket_size: int):
    return [F.col("partition"), F.floor(F.col("offset") / F.lit(bucket_size))]


def rolling_range(readings: DataFrame, size: int = 5, by: Sequence[str] = ("smoker",),
                  value: str = "temperature", bucket_size: int = 100_000, look_back: int | None = None) -> DataFrame:
    """Add window_count, window_min, window_max and window_range over each reading and the
    ``size - 1`` readings before it in its series.

    With ``look_back`` (> size) the same pass also gives ``prev_*`` columns: the window of
    the reading just before, which episode detection needs.
    """
    k = max(size - 1, (look_back or 0))
    rows, part = with_halo(readings, list(by), list(SERIES_ORDER), series_buckets(bucket_size), k)
    order = [F.col(c) for c in SERIES_ORDER]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(-(size - 1), 0)
    cols = {
        "window_count": F.count(F.col(value)).over(w).cast("int"),
        "window_min": F.min(value).over(w),
        "window_max": F.max(value).over(w),
    }
    if look_back:
        wp = Window.partitionBy(*part).orderBy(*order).rowsBetween(-size, -1)
        cols.update({
            "prev_count": F.count(F.col(value)).over(wp).cast("int"),
            "prev_min": F.min(value).over(wp),
            "prev_max": F.max(value).over(wp),
        })
    out = rows.withColumns(cols).where(~F.col("_halo"))
    out = out.withColumn("window_range", F.col("window_max") - F.col("window_min"))
    return out.drop("_halo", *part)


def stall_flag(size: int, threshold: float, prefix: str = "window"):
    """A full window whose range is at most ``threshold`` (raw doubles, no epsilon)."""
    return (F.col(f"{prefix}_count") == size) & (
        (F.col(f"{prefix}_max") - F.col(f"{prefix}_min")) <= F.lit(threshold)
    )
