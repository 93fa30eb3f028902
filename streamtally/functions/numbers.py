"""Percentages and rounding with the tie rules the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div_mod(num: Column, den: Column) -> tuple[Column, Column]:
    """Exact floor division of non-negative longs: a double estimate, then one correction."""
    q0 = F.floor(F.try_divide(num.cast("double"), den.cast("double"))).cast("long")
    r0 = num - q0 * den
    q = F.when(r0 < 0, q0 - 1).when(r0 >= den, q0 + 1).otherwise(q0)
    r = F.when(r0 < 0, r0 + den).when(r0 >= den, r0 - den).otherwise(r0)
    return q, r


def rate_pct(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` to one decimal, exact ties to even; 0.0 when ``whole`` is 0.

    Rounds the exact quotient in integer arithmetic, so 1/16 gives 6.2 and
    3/16 gives 18.8, independent of how the quotient would round as a double.
    """
    part = part.cast("long")
    whole = whole.cast("long")
    num = part * F.lit(1000)
    q, r = _floor_div_mod(num, whole)
    up = (r * 2 > whole) | ((r * 2 == whole) & (q % 2 == 1))
    tenths = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(whole > 0, tenths / F.lit(10.0)).otherwise(F.lit(0.0))


def round1_binary(x: Column) -> Column:
    """Python's ``round(x, 1)`` on a double in [0, 1000): the exact binary value decides, ties to even.

    ``format_number`` rounds half-even on the exact binary expansion, unlike
    ``bround`` (which rounds the shortest decimal form) and ``%.1f``.
    """
    return F.format_number(x, 1).cast("double")


def overall_pcts(success: Column, total: Column) -> tuple[Column, Column]:
    """(success_pct, fail_pct) as the overall report line computes them.

    success_pct rounds ``success * 100.0 / total``; fail_pct rounds 100 minus
    the unrounded quotient. Both are 0.0 when ``total`` is 0.
    """
    quotient = F.try_divide(success.cast("double") * F.lit(100.0), total.cast("double"))
    ok = total > 0
    s = F.when(ok, round1_binary(quotient)).otherwise(F.lit(0.0))
    f = F.when(ok, round1_binary(F.lit(100.0) - quotient)).otherwise(F.lit(0.0))
    return s, f


def bar_length(value: Column, top: Column, width: int = 40) -> Column:
    """``round(value / top * width)`` half to even; 0 when ``top`` is 0."""
    scaled = F.rint(F.try_divide(value.cast("double"), top.cast("double")) * F.lit(float(width)))
    return F.when(top > 0, scaled.cast("int")).otherwise(F.lit(0))
