"""Mixing documents of many sources to target weights.

Weights are given at every level of a tree, for example domain, language and
source. A budget of tokens is handed down from the root: each node's children
get shares by their weights, but none more than it can supply. What a child
leaves over goes to its siblings; only what all of them together cannot use is
missing from the node's own share, and thus goes to the node's siblings in turn.

A leaf reads its documents in epochs, each in an order of its own that the seed
fixes. It takes whole epochs and then a prefix of the next one, until its tokens
are used up. The prefix is found as the hash value at which it ends, by sums
over ranges of hash values, so no task ever sorts a whole leaf.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.batches import stored

RANGES_LOG2 = 12
SPACES = r"\x20\x09-\x0D"


def count_tokens(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    dots = F.regexp_replace(text, rf"[{SPACES}]*+[^{SPACES}]++(?:[{SPACES}]++\z)?", ".")
    return F.when(_has_tokens(text), F.length(dots)).otherwise(0).cast("long")


def _has_tokens(text: Column) -> Column:
    return F.coalesce(text.rlike(f"[^{SPACES}]"), F.lit(False))


def _weight(levels: list[str], depth: int, weights: dict[str, float]) -> Column:
    """The weight of the value at this level, 1 where none is given."""
    pairs = [F.lit(x) for k, v in weights.items() for x in (k, float(v))]
    return F.coalesce(F.create_map(*pairs)[F.col(levels[depth])], F.lit(1.0)) if pairs else F.lit(1.0)


def allocate(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float, epochs: int) -> DataFrame:
    """``levels``, ``supply`` and ``quota`` of every leaf; ``leaves`` has ``levels`` and ``supply`` in tokens.

    A leaf can give its supply ``epochs`` times. Weights are relative among siblings.
    """
    nodes = leaves.withColumn("quota", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        above, path = levels[:depth], levels[: depth + 1]
        own = nodes.groupBy(*path).agg((F.sum("supply") * float(epochs)).alias("most"), F.first("quota").alias("given"))
        own = own.withColumn("weight", _weight(levels, depth, weights.get(level, {})))
        # Children fill up in the order of supply by weight. Those before the first that the rest of the budget can't fill get all they have.
        siblings = Window.partitionBy(*(above or [F.lit(0)]))
        order = siblings.orderBy(F.try_divide("most", "weight").asc_nulls_last(), *path)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        rate = F.greatest(F.lit(0.0), F.try_divide(F.col("given") - F.coalesce(F.sum("most").over(before), F.lit(0.0)), F.sum("weight").over(rest)))
        own = own.withColumn("rate", rate).withColumn("short", F.col("most") < F.col("rate") * F.col("weight"))
        level_rate = F.min(F.when(~F.coalesce("short", F.lit(False)), F.struct(F.try_divide("most", "weight").alias("at"), F.col("rate").alias("rate")))).over(siblings)["rate"]
        own = own.withColumn("share", F.when(F.col("short"), F.col("most")).otherwise(F.least("most", F.coalesce(level_rate, F.lit(0.0)) * F.col("weight"))))
        nodes = _join(nodes.drop("quota"), own.select(*path, F.col("share").alias("quota")), path)
    return nodes


def _join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join on columns that may be null."""
    right = right.select(*[F.col(c).alias(f"_{c}") if c in on else F.col(c) for c in right.columns])
    return left.join(right, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on])).drop(*[f"_{c}" for c in on])


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], budget: float | None = None,
                epochs: int = 4, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, each with ``_epoch`` (from 0), ``_order`` in it and ``_tokens``.

    ``levels`` names the levels of the tree from the root and says how to compute them from a row.
    ``weights`` holds weights by level and value. ``budget`` is in tokens; without one it is the size of
    ``docs``. The last document of a prefix is taken whole. Equal ids stand at the same place, so their rows
    are taken together. Rows without tokens are never taken. Null values are nodes of their own with weight 1.
    """
    names = [f"_level_{k}" for k in levels]
    placed = docs.where(_has_tokens(F.col(text))).select("*", *[c.cast("string").alias(n) for n, c in zip(names, levels.values())],
                                                         F.col(doc_id).alias("_id"), count_tokens(F.col(text)).alias("_tokens"))
    narrow = placed.select(*names, "_id", "_tokens").checkpoint()
    leaves = narrow.groupBy(*names).agg(F.sum("_tokens").alias("supply"))
    budget = budget if budget is not None else leaves.agg(F.coalesce(F.sum("supply"), F.lit(0))).first()[0]
    quotas = allocate(leaves, names, {f"_level_{k}": v for k, v in weights.items()}, budget, epochs)
    quotas = quotas.select(*names, F.floor(F.col("quota") / F.col("supply")).cast("int").alias("_whole"), F.expr("quota - floor(quota / supply) * supply").alias("_rest")).checkpoint()

    def place(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, F.col("_id"))

    # The prefix of the last epoch ends within one range of hash values; only this range is summed row by row.
    last = _join(narrow, quotas, names).withColumn("_order", place(F.col("_whole")))
    ranges = last.withColumn("_range", F.shiftright("_order", 64 - RANGES_LOG2)).groupBy(*names, "_range").agg(F.sum("_tokens").alias("n"), F.first("_rest").alias("_rest"))
    earlier = F.coalesce(F.sum("n").over(Window.partitionBy(*names).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = ranges.withColumn("before", earlier).where("before < _rest and before + n >= _rest").select(*names, "_range", "before")
    within = _join(last.withColumn("_range", F.shiftright("_order", 64 - RANGES_LOG2)), ends, [*names, "_range"])
    sums = F.coalesce(F.sum("_tokens").over(Window.partitionBy(*names).orderBy("_order").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = within.withColumn("sum", F.col("before") + sums).where("sum < _rest").groupBy(*names).agg(F.max("_order").alias("_cut"))
    limits = quotas.join(cuts.select(*[F.col(n).alias(f"_{n}") for n in names], "_cut"),
                         reduce(Column.__and__, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names]), "left").select(*names, "_whole", "_cut")
    limits = stored(limits)
    taken = _join(placed, limits, names)
    taken = taken.withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.col("_whole")))).withColumn("_order", place(F.col("_epoch")))
    return taken.where("_epoch < _whole or _order <= _cut").select(*docs.columns, "_epoch", "_order", "_tokens")
