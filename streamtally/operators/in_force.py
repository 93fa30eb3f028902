"""Joining events with the line of a history that was in force at their time.

A line is in force from its own time until the next line of its key starts. Events of one popular key would all
meet in one task, so keys are cut by time: every line is copied into each period it reaches into, and an event
looks only at the lines of its key and period. A period holds the lines that start in it and the one
that was in force when it began, so the copies grow with keys and periods, never with events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity(lines: DataFrame, key: str, start: str, order: str) -> DataFrame:
    """One line per ``key`` and ``start``, the one with the smallest ``order``, with ``until``: the start of the next one.

    Lines without a key or a start never apply and are left out. The last line of a key has a null ``until``.
    """
    first = lines.where(F.col(key).isNotNull() & F.col(start).isNotNull()).groupBy(key, start).agg(F.min_by(F.struct("*"), F.col(order)).alias("line"))
    return first.select("line.*", F.lead(start).over(Window.partitionBy(key).orderBy(start)).alias("until"))


def join_in_force(events: DataFrame, lines: DataFrame, key: str, at: str, start: str, period: str = "day") -> DataFrame:
    """``events`` with the columns of the one line of ``validity`` that has their ``key`` and was in force at ``at``.

    All are null where no line was in force or ``at`` is null. Every event stays once. ``period`` is the unit of
    ``date_trunc`` by which keys are cut.
    """
    span = events.agg(F.min(at).alias("first"), F.max(at).alias("last")).first()
    within = lines.where((F.col(start) <= F.lit(span["last"])) & F.coalesce(F.col("until") > F.lit(span["first"]), F.lit(True)))
    reach = F.sequence(F.date_trunc(period, F.greatest(start, F.lit(span["first"]))), F.date_trunc(period, F.least("until", F.lit(span["last"]))),
                       F.expr(f"interval 1 {period}"))
    pieces = within.select(F.col(key).alias("_key"), F.explode(reach).alias("_period"), *[c for c in lines.columns if c != key])
    same = (F.col(key) == F.col("_key")) & (F.date_trunc(period, F.col(at)) == F.col("_period"))
    applies = (F.col(at) >= F.col(start)) & F.coalesce(F.col(at) < F.col("until"), F.lit(True))
    return events.join(pieces, same & applies, "left").drop("_key", "_period", "until")
