"""Producer input files: the rules CSV, temperature CSVs and JSON-array message files.

Files are read whole (one row per file) so every record keeps its number
or array position; a file is the unit of work, and the records of all
files are then processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions import csv_fields as C
from streamtally.functions import json_values as J
from streamtally.session import configure


class MissingColumnError(ValueError):
    """A CSV file lacks a column the job requires."""


class MalformedFileError(ValueError):
    """An input file is not what the job reads (for example not one JSON array)."""


# One CSV record with the line break before it; line breaks within quoted fields belong to the record.
_FIELD = r'(?:"(?:[^"]|"")*+(?:"[^,\n]*+)?|[^,\n]*+)'
_RECORD = rf"(?s)\n({_FIELD}(?:,{_FIELD})*+)"


def _lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per CSV record: file, line_no (records counted from 1) and text without its line end."""
    files = spark.read.text(paths, wholetext=True).select(
        F.input_file_name().alias("file"), F.col("value").alias("content"))
    body = F.regexp_replace(F.col("content"), r"\r?\n\z", "")
    records = F.regexp_extract_all(F.concat(F.lit("\n"), body), F.lit(_RECORD), 1)
    return files.select("file", F.posexplode(records).alias("i", "text")).select(
        "file", (F.col("i") + 1).cast("long").alias("line_no"), F.regexp_replace("text", r"\r\z", "").alias("text"))


def csv_records(spark: SparkSession, paths: str | Sequence[str], required: Sequence[str]) -> DataFrame:
    """Data lines of header CSV files as (file, line_no, fields map by header name).

    Each file's own header names its columns. ``required`` columns must be
    in the header of every file, else ``MissingColumnError``.
    """
    lines = _lines(spark, paths)
    heads = lines.where(F.col("line_no") == 1).select("file", C.split_fields(F.col("text")).alias("header"))
    missing = heads.where(~F.forall(F.array(*[F.lit(c) for c in required]), lambda c: F.array_contains(F.col("header"), c)))
    bad = missing.select("file").limit(1).collect()
    if bad:
        raise MissingColumnError(f"{bad[0]['file']}: header lacks one of {list(required)}")
    data = lines.where(F.col("line_no") > 1).join(heads, "file")
    fields = C.split_fields(F.col("text"))
    return data.select("file", "line_no", F.map_from_arrays(
        F.slice(F.col("header"), 1, F.size(fields)), F.slice(fields, 1, F.size(F.col("header")))).alias("f"))


def empty_as_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def read_rules_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The rules CSV as text: line_no, evolution, correct_action (empty fields are null).

    Fails with ``MissingColumnError`` when either column is missing.
    """
    r = csv_records(spark, paths, ["evolution", "correct_action"])
    return r.select("line_no", empty_as_null(F.col("f")["evolution"]).alias("evolution"),
                    empty_as_null(F.col("f")["correct_action"]).alias("correct_action"))


def first_line_per_value(rules: DataFrame) -> DataFrame:
    """Keep the first line per raw evolution value (exact and case-sensitive; null is one value)."""
    first = rules.groupBy("evolution").agg(F.min_by(F.struct("line_no", "correct_action"), F.col("line_no")).alias("r"))
    return first.select(F.col("r.line_no").alias("line_no"), "evolution", F.col("r.correct_action").alias("correct_action"))


# A finite decimal number as text (sign, digits with an optional point, optional exponent).
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def file_stem(path: Column) -> Column:
    """File name without folder and extension."""
    return F.regexp_extract(path, r"([^/]+?)(\.[^./]*)?$", 1)


def read_temperature_csvs(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Rows of temperature CSV files with a status.

    Columns: source (file stem), line_no, timestamp and temperature text,
    temperature (double) and status: 'ok', 'empty' (no temperature; dropped)
    or 'bad_number' (not a finite decimal number; rejected). Files without a
    temperature column give no rows.
    """
    lines = _lines(spark, paths)
    heads = lines.where(F.col("line_no") == 1).select("file", C.split_fields(F.col("text")).alias("header"))
    heads = heads.where(F.array_contains("header", "temperature"))
    data = lines.where(F.col("line_no") > 1).join(heads, "file")
    fields = C.split_fields(F.col("text"))
    pos_t = F.array_position(F.col("header"), "temperature")
    pos_ts = F.array_position(F.col("header"), "timestamp")
    d = data.select(
        file_stem(F.col("file")).alias("source"), "line_no",
        F.when(pos_ts > 0, F.try_element_at(fields, pos_ts.cast("int"))).alias("timestamp_text"),
        F.try_element_at(fields, pos_t.cast("int")).alias("temperature_text"),
    )
    t = F.trim(F.col("temperature_text"))
    num = F.when(t.rlike(DECIMAL_NUMBER), t.cast("double"))
    finite = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    status = (F.when(F.coalesce(F.col("temperature_text"), F.lit("")) == "", F.lit("empty"))
              .when(finite, F.lit("ok")).otherwise(F.lit("bad_number")))
    return d.withColumn("status", status).withColumn("temperature", F.when(F.col("status") == "ok", num))


def read_json_array_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Elements of files that each hold one JSON array: file, element (0-based), item (variant).

    A file that is not exactly one valid JSON array raises ``MalformedFileError``.
    """
    configure(spark)
    files = spark.read.text(paths, wholetext=True).select(
        F.input_file_name().alias("file"), F.col("value").alias("content"))
    # the object-wrapper check of json_values applies to arrays too: wrap the array in an object
    wrapped = J.with_object(files.withColumn("_t", F.concat(F.lit('{"a":'), F.col("content"), F.lit("}"))), "_t", "_o")
    arr = F.variant_get(F.col("_o"), "$.a", "variant")
    ok = F.col("_o").isNotNull() & F.col("content").rlike(r"^[ \t\n\r]*\[") & F.col("content").rlike(r"\][ \t\n\r]*$")
    checked = wrapped.select("file", F.when(ok, arr).alias("arr"))
    bad = checked.where(F.col("arr").isNull()).select("file").limit(1).collect()
    if bad:
        raise MalformedFileError(f"{bad[0]['file']}: not one JSON array")
    items = checked.select("file", F.posexplode(F.try_variant_get(F.col("arr"), "$", "array<variant>")).alias("element", "item"))
    return items.withColumn("element", F.col("element").cast("long"))
