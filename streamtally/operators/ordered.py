"""Order-dependent operators that never put a whole group in one task.

A plain ``Window.partitionBy(series).orderBy(...)`` sends every row of a
series to one task; a series holding a third of all rows would then run
alone. These operators split each group into *buckets* of its order (for
example ``offset div 100000`` within a topic partition, or one minute of
time) and stitch the buckets together through small per-bucket tables:

* ``running_totals`` adds prefix aggregates (count, sum, max, min): totals per
  bucket are summed over earlier buckets with a window over the small
  bucket table, then added to the running value inside the bucket.
* ``with_halo`` copies the last ``k`` rows before each bucket into it, so a
  frame reaching ``k`` rows back can be evaluated per bucket.
* ``dense_sequence`` numbers rows 0, 1, 2, ... in order, as a running count.
* ``number_rows`` does the same where no bucket is known beforehand: Spark cuts
  the rows into ranges of like size.

Null group keys form their own group. Each heavy exchange is on the group
keys plus the bucket, so a hot key spreads over as many tasks as it has
buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AGGS = {
    "count": (lambda c: F.count(c), lambda c: F.sum(c)),
    "sum": (lambda c: F.sum(c), lambda c: F.sum(c)),
    "max": (lambda c: F.max(c), lambda c: F.max(c)),
    "min": (lambda c: F.min(c), lambda c: F.min(c)),
}


def _null_safe_keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace each group column by a (is-null flag, non-null value) pair usable in equi-joins."""
    keys: list[str] = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, c in enumerate(by):
        zero = F.lit({T.StringType: "", T.DateType: "1970-01-01"}.get(type(types[c]), 0)).cast(types[c])
        df = df.withColumn(f"_kn{i}", F.col(c).isNull()).withColumn(f"_kv{i}", F.coalesce(F.col(c), zero))
        keys += [f"_kn{i}", f"_kv{i}"]
    return df, keys


def _with_buckets(df: DataFrame, buckets: Sequence[Column]) -> tuple[DataFrame, list[str]]:
    names = [f"_b{i}" for i in range(len(buckets))]
    return df.withColumns(dict(zip(names, buckets))), names


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                   buckets: Sequence[Column], aggs: Mapping[str, tuple[str, Column | str]],
                   inclusive: bool = True) -> DataFrame:
    """Prefix aggregates in ``order`` within each ``by`` group.

    ``aggs`` maps an output name to (kind, column), kind one of count, sum,
    max and min. With ``inclusive`` the current row counts, otherwise only
    rows before it. ``buckets`` must be non-decreasing along ``order``
    within a group. A prefix without rows gives 0 for count and null otherwise.

    One window pass per bucket gives both the running values and the bucket
    totals, so the input is exchanged once; the small table of bucket totals
    is summed over earlier buckets and joined back on the bucket.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    d, keys = _null_safe_keys(df, by)
    d, bcols = _with_buckets(d, buckets)
    part = keys + bcols
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    whole = Window.partitionBy(*part)
    cols = {}
    for name, (kind, c) in aggs.items():
        c = F.col(c) if isinstance(c, str) else c
        cols[f"_l_{name}"] = _AGGS[kind][0](c).over(inside)
        cols[f"_t_{name}"] = _AGGS[kind][0](c).over(whole)
    local = d.withColumns(cols)
    totals = local.groupBy(*part).agg(*[F.first(f"_t_{name}").alias(f"_t_{name}") for name in aggs])
    before = Window.partitionBy(*keys).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(
        *part, *[_AGGS[kind][1](F.col(f"_t_{name}")).over(before).alias(f"_p_{name}")
                 for name, (kind, _) in aggs.items()]
    )
    joined = local.drop(*[f"_t_{n}" for n in aggs]).join(prior, on=part, how="left")
    out = {}
    for name, (kind, _) in aggs.items():
        lv, pv = F.col(f"_l_{name}"), F.col(f"_p_{name}")
        if kind == "count":
            out[name] = F.coalesce(lv, F.lit(0)) + F.coalesce(pv, F.lit(0))
        elif kind == "sum":
            out[name] = F.when(lv.isNull() & pv.isNull(), F.lit(None)).otherwise(
                F.coalesce(lv, F.lit(0)) + F.coalesce(pv, F.lit(0)))
        elif kind == "max":
            out[name] = F.greatest(lv, pv)
        else:
            out[name] = F.least(lv, pv)
    drop = part + [f"_l_{n}" for n in aggs] + [f"_p_{n}" for n in aggs]
    return joined.withColumns(out).drop(*drop)


def dense_sequence(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                   buckets: Sequence[Column], out: str = "seq") -> DataFrame:
    """0-based position of each row in ``order`` within its ``by`` group, without gaps."""
    res = running_totals(df, by, order, buckets, {out: ("count", F.lit(1))}, inclusive=False)
    return res.withColumn(out, F.col(out).cast("long"))


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], out: str = "seq") -> DataFrame:
    """``dense_sequence`` over ranges that Spark samples from the rows, so outlying or crowded values don't matter.

    The ranges are written to the checkpoint folder first: a range keeps its number when a task runs again.
    Rows that are equal in ``by`` and ``order`` stay in one range.
    """
    ranges = df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    return dense_sequence(ranges, by, order, [F.col("_range")], out).drop("_range")


def with_halo(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
              buckets: Sequence[Column], k: int) -> tuple[DataFrame, list[str]]:
    """Copy the ``k`` rows preceding each bucket (in ``order``, within ``by``) into it.

    Returns the rows plus copies and the partition columns to window over.
    Copies carry ``_halo = true`` and their original columns; evaluate
    frames reaching at most ``k`` rows back over
    ``Window.partitionBy(*part).orderBy(*order)`` and then drop the copies.
    Each non-empty bucket holds at least one row, so the tails of the
    ``k`` previous non-empty buckets always cover the ``k`` rows needed.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    d, keys = _null_safe_keys(df, by)
    d, bcols = _with_buckets(d, buckets)
    part = keys + bcols
    cols = [c for c in d.columns if c not in part]
    last_first = Window.partitionBy(*part).orderBy(*[c.desc() for c in order_cols])
    tails = (
        d.withColumn("_rn", F.row_number().over(last_first))
        .where(F.col("_rn") <= k)
        .groupBy(*part)
        .agg(F.collect_list(F.struct(F.col("_rn"), *[F.col(c) for c in cols])).alias("_tail"))
    )
    prev_buckets = Window.partitionBy(*keys).orderBy(*bcols).rowsBetween(-k, -1)
    halo = tails.select(*part, F.collect_list("_tail").over(prev_buckets).alias("_prev"))
    # at most k rows from each of the k previous buckets; the frames pick the last k
    halo = halo.select(*part, F.explode(F.flatten(F.col("_prev"))).alias("r"))
    halo = halo.select(*part, "r.*").drop("_rn").withColumn("_halo", F.lit(True))
    rows = d.withColumn("_halo", F.lit(False))
    return rows.unionByName(halo.select(*rows.columns)), part
