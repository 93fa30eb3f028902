"""Message encoders: records to JSON or CSV text, and text to UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_json(cols: Sequence[Column]) -> Column:
    """One JSON object per row, null fields kept as JSON null, as UTF-8 bytes.

    Non-ASCII text stays raw rather than escaped; compare parsed values.
    """
    return F.encode(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), "UTF-8")


def csv_field(c: Column) -> Column:
    """Minimal quoting: a field holding a comma, quote, CR or LF is quoted, its quotes doubled; null is empty."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    return F.when(s.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(s)


def python_bool_text(c: Column) -> Column:
    """Booleans spelled True and False."""
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))


def encode_csv(cols: Sequence[Column]) -> Column:
    """One headerless CSV line per row in the given column order, no line end, as UTF-8 bytes."""
    return F.encode(F.concat_ws(",", *[csv_field(c) for c in cols]), "UTF-8")
