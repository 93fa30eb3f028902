"""UTC calendar buckets and ISO-8601 text, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` since the Unix epoch."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-long interval holding ``ts``, counted from the Unix epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


# Broker-style ISO text: seconds with '+00:00', or naive with an optional fraction.
ISO_OFFSET_OR_NAIVE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\+00:00|(\.\d{1,6})?)\z"
# Naive ISO text with optional fraction and optional '+00:00'.
ISO_NAIVE_OPT_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(\+00:00)?\z"


def parse_utc(text: Column, shape: str = ISO_OFFSET_OR_NAIVE) -> Column:
    """Parse ISO text matching ``shape`` as a UTC timestamp; anything else (or an impossible date) is null."""
    bare = F.regexp_replace(text, r"\+00:00\z", "")
    parsed = F.try_to_timestamp(F.concat(bare, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"))
    return F.when(text.rlike(shape), parsed)


def iso_seconds_utc(ts: Column) -> Column:
    """``datetime.isoformat(timespec='seconds')`` of an aware UTC time: 2026-03-02T00:31:07+00:00."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'+00:00'")


def iso_micros_naive(ts: Column) -> Column:
    """``datetime.isoformat()`` of a naive UTC time with microseconds: 2026-03-02T21:50:00.652166."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
