"""Text helpers with Python string semantics, built from Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode White_Space plus the
# information separators U+001C..U+001F.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spellings of the CSV success flag that read as true after strip and lower-case.
TRUE_FLAG_SPELLINGS = ("1", "true", "t", "yes", "y")


CHEROKEE_SMALL = "".join(map(chr, [*range(0x13F8, 0x13FE), *range(0xAB70, 0xABC0)]))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: Column | str) -> Column:
    """``str.strip()``: remove Python white space from both ends."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or only Python white space."""
    return py_strip(c) == F.lit("")


def normalize_label(c: Column | str) -> Column:
    """Leaderboard label: null as empty, stripped, lower-cased, first character upper-cased."""
    low = F.lower(py_strip(F.coalesce(_col(c), F.lit(""))))
    return F.concat(F.upper(F.substring(low, 1, 1)), F.substring(low, 2, 1 << 30))


def match_key(c: Column | str) -> Column:
    """Rule match key: null as empty, stripped, full Unicode case folding.

    Upper- then lower-casing folds most characters as ``str.casefold`` does
    (``ß`` becomes ``ss``); capital sharp s and final sigma need their own
    replacements. The inner ``replace`` also keeps the optimizer from
    collapsing ``lower(upper(x))`` into ``lower(x)``. The dotless i folds to
    itself, so a private character stands for it meanwhile, and Cherokee
    folds to its capitals.
    """
    kept = F.replace(py_strip(F.coalesce(_col(c), F.lit(""))), F.lit("ı"), F.lit("\ue131"))
    low = F.lower(F.replace(F.upper(kept), F.lit("ẞ"), F.lit("SS")))
    low = F.replace(F.replace(low, F.lit("ß"), F.lit("ss")), F.lit("ς"), F.lit("σ"))
    return F.translate(low, "\ue131" + CHEROKEE_SMALL, "ı" + CHEROKEE_SMALL.upper())


def parse_flag(c: Column | str) -> Column:
    """CSV success flag: true for 1, true, t, yes, y after strip and lower-case; else false."""
    return F.coalesce(F.lower(py_strip(_col(c))).isin(*TRUE_FLAG_SPELLINGS), F.lit(False))


def redact(c: Column | str, pairs: Iterable[tuple[Column | str, str]]) -> Column:
    """Literal, case-sensitive replacements applied in the given order.

    ``pairs`` holds (search column, replacement); a null or empty search skips its step.
    """
    out = _col(c)
    for search, repl in pairs:
        s = _col(search)
        out = F.when(F.coalesce(F.length(s), F.lit(0)) > 0, F.replace(out, s, F.lit(repl))).otherwise(out)
    return out


def left_just(c: Column, width: int) -> Column:
    """Python ``f"{x:<width}"``: pad on the right, never truncate."""
    s = c.cast("string")
    return F.concat(s, F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.length(s))))


def right_just(c: Column, width: int) -> Column:
    """Python ``f"{x:>width}"``: pad on the left, never truncate."""
    s = c.cast("string")
    return F.concat(F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.length(s))), s)


def one_decimal(c: Column) -> Column:
    """Python ``f"{x:.1f}"`` for values that are already rounded to one decimal."""
    return F.format_string("%.1f", c)
