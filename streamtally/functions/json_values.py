"""Strict JSON objects and Python-style readings of their values, as Spark expressions.

``try_parse_json`` already rejects single quotes, ``NaN``, ``Infinity``,
leading zeros, raw control characters and trailing commas, and with
``spark.sql.variant.allowDuplicateKeys`` a repeated key keeps its last value.
It does ignore text after the first complete value, so a message ``s`` is
accepted only when both ``[s]`` and ``{"k": s}`` parse: junk after the
object would have to start with ``]`` to pass the first wrapper and with
``}`` to pass the second, and a ``,`` continuation cannot be valid in both.
The second parse only runs for text containing ``]``, the one way junk can
slip past the first wrapper alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_object(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the variant of column ``text`` when it is exactly one JSON object, else null.

    The wrapper parse is its own projection so it runs once per row.
    """
    t = F.col(text)
    d = df.withColumn("_wrapped", F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))))
    w = F.col("_wrapped")
    no_close_trick = (~F.contains(t, F.lit("]"))) | F.try_parse_json(
        F.concat(F.lit('{"k":'), t, F.lit("}"))
    ).isNotNull()
    ok = w.isNotNull() & F.variant_get(w, "$[1]", "variant").isNull() & t.rlike(r"^[ \t\n\r]*\{") & no_close_trick
    return d.withColumn(out, F.when(ok, F.variant_get(w, "$[0]", "variant"))).drop("_wrapped")


def with_fields(df: DataFrame, obj: str, names, text: str | None = None) -> DataFrame:
    """Add ``_f_<name>`` (the field's variant) and ``_k_<name>`` (its JSON kind) for each name.

    Each step is a separate projection, so a field is extracted and typed once. A variant holds long integers as
    decimals or doubles, which fractions may be too. With the ``text`` of the object, ``_n_<name>`` gives such numbers
    as they were written, and their kind follows from that; it is null for all other values.
    """
    d = df.withColumns({f"_f_{n}": field(F.col(obj), n) for n in names})
    d = d.withColumns({f"_t_{n}": F.schema_of_variant(F.col(f"_f_{n}")) for n in names})
    d = d.withColumns({f"_k_{n}": kind_of(F.col(f"_f_{n}"), F.col(f"_t_{n}")) for n in names})
    if text is not None:
        written = {n: F.from_json(F.col(text), f"`{n}` string")[n] for n in names}
        d = d.withColumns({f"_n_{n}": F.when(F.col(f"_t_{n}").rlike("^(DECIMAL|DOUBLE)"), w) for n, w in written.items()})
        whole = {n: F.when(F.col(f"_n_{n}").rlike("^-?[0-9]+$"), F.lit("integer")).otherwise(F.lit("number")) for n in names}
        d = d.withColumns({f"_k_{n}": F.when(F.col(f"_n_{n}").isNull(), F.col(f"_k_{n}")).otherwise(w) for n, w in whole.items()})
    return d.drop(*[f"_t_{n}" for n in names])


def field(obj: Column, name: str) -> Column:
    """Top-level field of a JSON object variant: SQL null when missing, variant null for JSON null."""
    return F.variant_get(obj, f"$.{name}", "variant")


# Leading word of a variant type name and the JSON kind it stands for.
_KIND_OF_TYPE = {
    "VOID": "null", "STRING": "string", "BOOLEAN": "boolean",
    "TINYINT": "integer", "SMALLINT": "integer", "INT": "integer", "BIGINT": "integer",
    "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number",
    "ARRAY": "array", "OBJECT": "object", "": "other",
}


def kind_of(value: Column, t: Column) -> Column:
    """A coarse JSON type from the variant type name ``t`` (``schema_of_variant``):
    missing (``t`` null), null, string, integer, number, boolean, array or object.

    ``t`` is referenced once, so the expression stays small when the
    optimizer inlines it. Integers too long for a BIGINT arrive as scale-0
    decimals of 19 or more digits and count as integers.
    """
    big_int = F.regexp_replace(t, r"^DECIMAL\((19|[2-9][0-9]|1[0-9]{2}),0\)$", "BIGINT")
    word = F.regexp_extract(big_int, r"^(VOID|STRING|BOOLEAN|TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT|ARRAY|OBJECT)\b", 1)
    kinds = F.create_map(*[F.lit(x) for kv in _KIND_OF_TYPE.items() for x in kv])
    return F.coalesce(F.element_at(kinds, word), F.lit("missing"))


def as_string(value: Column) -> Column:
    """A string field's text (null unless the variant holds a string)."""
    return F.try_variant_get(value, "$", "string")


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def compact_text(value: Column) -> Column:
    """Compact JSON text of a variant value."""
    return F.to_json(value)


def truthy(value: Column, k: Column) -> Column:
    """Python ``bool(obj.get(name, False))``: false for missing, null, false, 0, "", [] and {}.

    ``k`` is the value's kind (see ``with_fields``).
    """
    return (
        F.when(k.isin("missing", "null"), F.lit(False))
        .when(k == "boolean", F.try_variant_get(value, "$", "boolean"))
        .when(k == "string", F.length(as_string(value)) > 0)
        .when(k.isin("integer", "number"), as_double(value) != 0.0)
        .when(k == "array", compact_text(value) != "[]")
        .when(k == "object", compact_text(value) != "{}")
        .otherwise(F.lit(True))
    )


def double_text(number: Column) -> Column:
    """Shortest decimal text of a double: plain from 0.0001 to below 1e16, else with an exponent of two digits or more.

    Doubles below 1e-321, which hold hardly a digit, may show one digit more than they need.
    """
    short = number.cast("string")  # 1.5, 1.5E7 or 1.5E-4
    digits = F.regexp_replace(F.regexp_extract(short, r"^-?([0-9.]+)", 1), r"\.0$", "")
    power = F.regexp_extract(short, r"E(-?[0-9]+)$", 1).try_cast("int")
    bare = F.replace(digits, F.lit("."), F.lit(""))
    padded = F.when(F.length(bare) > power, bare).otherwise(F.rpad(bare, power + 1, F.lit("0")))
    rest = F.substring(padded, power + 2, F.lit(400))
    plain = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    exponent = F.concat(F.when(power < 0, "e-").otherwise("e+"), F.when(F.abs(power) < 10, "0").otherwise(""), F.abs(power).cast("string"))
    text = (F.when(power.between(0, 15), plain)
            .when(power.between(-4, -1), F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), bare))
            .otherwise(F.concat(digits, exponent)))
    return F.when(power.isNull(), short).otherwise(F.concat(F.when(short.startswith("-"), "-").otherwise(""), text))


def integer_text(value: Column, written: Column) -> Column:
    """Decimal text of an integer of any length; ``written`` is the number as written, if the variant can't tell (see ``with_fields``)."""
    return F.coalesce(written, compact_text(value))


def python_text(value: Column, k: Column, written: Column, missing: str = "") -> Column:
    """``str(obj.get(name, missing))`` for scalar JSON values; compact JSON for arrays and objects.

    ``k`` is the value's kind and ``written`` a long number as written (see ``with_fields``).
    """
    b = F.try_variant_get(value, "$", "boolean")
    return (
        F.when(k == "missing", F.lit(missing))
        .when(k == "null", F.lit("None"))
        .when(k == "string", as_string(value))
        .when(k == "boolean", F.when(b, F.lit("True")).otherwise(F.lit("False")))
        .when(k == "number", double_text(F.coalesce(written.try_cast("double"), as_double(value))))
        .when(k == "integer", integer_text(value, written))
        .otherwise(compact_text(value))
    )
