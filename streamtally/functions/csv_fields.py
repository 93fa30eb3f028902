"""One CSV record per message, split the way Python's ``csv`` reader splits a line.

Comma separated; a field that starts with ``"`` is quoted, ``""`` inside it
is a quote, and text after the closing quote is kept literally up to the
next comma; quotes inside an unquoted field are literal. An unterminated
quoted field runs to the end. Nothing is trimmed, an empty field is ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field with the comma before it; the line gets a leading comma so no match is empty.
_FIELD = r'(?s),("(?:[^"]|"")*+(?:"[^,]*)?|[^,]*)'
# Quoted sections that start a field: removed to find line breaks outside quotes.
_QUOTED_SECTION = r'(?s)(?:^|(?<=,))"(?:[^"]|"")*+(?:"|\z)'

ATTEMPT_FIELDS = (
    "event", "species", "chosen_evolution", "chosen_action", "is_valid",
    "message", "author", "ts", "event_id",
)


def strip_line_end(text: Column) -> Column:
    """Drop trailing CR and LF characters."""
    return F.regexp_replace(text, r"[\r\n]+\z", "")


def has_bare_newline(line: Column) -> Column:
    """True when CR or LF occurs outside quoted fields."""
    return F.regexp_replace(line, _QUOTED_SECTION, "").rlike(r"[\r\n]")


def split_fields(line: Column) -> Column:
    """``array<string>`` of the record's fields with quoting removed."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)

    def unquote(tok: Column) -> Column:
        # possessive: an escaped quote is never taken for the closing one
        inner = F.regexp_extract(tok, r'(?s)^"((?:[^"]|"")*+)', 1)
        tail = F.regexp_extract(tok, r'(?s)^"(?:[^"]|"")*+"(.*)$', 1)
        return F.when(tok.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)).otherwise(tok)

    return F.transform(tokens, unquote)


def positional(fields: Column, names=ATTEMPT_FIELDS) -> list[Column]:
    """Named columns for the first ``len(names)`` fields; missing ones are null, extras ignored."""
    return [F.try_element_at(fields, F.lit(i + 1)).alias(n) for i, n in enumerate(names)]
