"""Decoders for the four message formats, each tagging every record with a status.

All work is column expressions: no Python runs per message. Decoders keep
the envelope columns they are given, so callers project first and then
deduplicate narrow rows. Select records by ``status`` only after that
deduplication: the aggregate stops the optimizer from pushing the filter
into (and so repeating) the decoding expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions import csv_fields as C
from streamtally.functions import json_values as J
from streamtally.functions.text import is_blank, normalize_label, parse_flag
from streamtally.sources.topics import text_reject_reason

ATTEMPT_EVENT = "evolution_attempt"


def _text(df: DataFrame) -> DataFrame:
    v = F.col("value")
    return df.withColumn("_reason", text_reject_reason(v)).withColumn(
        "_text", F.when(F.col("_reason").isNull(), v.cast("string"))
    )


# ---------------------------------------------------------------- CSV attempts

def csv_attempt_lines(df: DataFrame) -> DataFrame:
    """CSV attempt messages split into nine text fields.

    Adds ``status`` ('null_value', 'bad_utf8', 'blank', 'newline' or 'ok') and
    the nine positional fields, null unless ok. Trailing CR/LF is stripped
    first; a CR or LF left outside quotes cannot be one record.
    """
    d = _text(df).withColumn("_line", C.strip_line_end(F.col("_text")))
    status = (
        F.when(F.col("_reason").isNotNull(), F.col("_reason"))
        .when(is_blank(F.col("_line")), F.lit("blank"))
        .when(C.has_bare_newline(F.col("_line")), F.lit("newline"))
        .otherwise(F.lit("ok"))
    )
    d = d.withColumn("status", status)
    d = d.withColumn("_fields", F.when(F.col("status") == "ok", C.split_fields(F.col("_line"))))
    d = d.select("*", *C.positional(F.col("_fields")))
    return d.drop("_reason", "_text", "_line", "_fields")


def csv_attempts(df: DataFrame) -> DataFrame:
    """CSV attempt lines with ``label`` and ``success`` added (null unless the status is ok).

    Counted attempts are the ok lines; the event field is not checked. Filter
    on ``status`` after deduplicating: a filter placed earlier is pushed into
    the decoding expressions and repeats them.
    """
    lines = csv_attempt_lines(df)
    ok = F.col("status") == "ok"
    return lines.withColumn("label", F.when(ok, normalize_label(F.col("chosen_evolution")))).withColumn(
        "success", F.when(ok, parse_flag(F.col("is_valid")))
    )


# --------------------------------------------------------------- JSON attempts

def _objects(df: DataFrame, names) -> DataFrame:
    """Text, strict object and typed fields, each in its own projection."""
    d = J.with_object(_text(df), "_text", "_obj")
    return J.with_fields(d, "_obj", names, "_text")


def _drop_work(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def json_attempt_objects(df: DataFrame) -> DataFrame:
    """JSON attempt messages as projected attempts.

    ``status``: 'rejected' (null, bad UTF-8, not one strict JSON object, or a
    chosen_evolution that is neither missing, null nor a string),
    'other_event' (event missing or not exactly 'evolution_attempt'), else
    'ok'. ``raw_label`` is chosen_evolution as the consumer reads it
    (missing: empty, null: 'None'); ``label``, ``success`` and ``ts`` follow;
    all are null unless ok. ``evolution`` and ``action`` hold the raw
    chosen_evolution and chosen_action when they are strings.
    """
    d = _objects(df, ["chosen_evolution", "chosen_action", "event", "is_valid", "ts"])
    evo_kind = F.col("_k_chosen_evolution")
    status = (
        F.when(F.col("_obj").isNull(), F.lit("rejected"))
        .when(~evo_kind.isin("missing", "null", "string"), F.lit("rejected"))
        .when(F.coalesce(J.as_string(F.col("_f_event")) == F.lit(ATTEMPT_EVENT), F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("other_event"))
    )
    d = d.withColumn("status", status)
    ok = F.col("status") == "ok"
    raw = (F.when(evo_kind == "missing", F.lit("")).when(evo_kind == "null", F.lit("None"))
           .otherwise(J.as_string(F.col("_f_chosen_evolution"))))
    d = d.withColumns({
        "raw_label": F.when(ok, raw),
        "success": F.when(ok, J.truthy(F.col("_f_is_valid"), F.col("_k_is_valid"))),
        "ts": F.when(ok, J.python_text(F.col("_f_ts"), F.col("_k_ts"), F.col("_n_ts"))),
        "evolution": F.when(evo_kind == "string", J.as_string(F.col("_f_chosen_evolution"))),
        "action_kind": F.col("_k_chosen_action"),
        "action": F.when(F.col("_k_chosen_action") == "string", J.as_string(F.col("_f_chosen_action"))),
    })
    d = d.withColumn("label", F.when(F.col("raw_label").isNotNull(), normalize_label(F.col("raw_label"))))
    return _drop_work(d)


def json_attempt_reason(df: DataFrame) -> DataFrame:
    """Reject reason of each JSON attempt record, as the quarantine report orders them."""
    d = _objects(df, ["event", "chosen_evolution"])
    event_ok = F.coalesce(J.as_string(F.col("_f_event")) == F.lit(ATTEMPT_EVENT), F.lit(False))
    reason = (
        F.when(F.col("_reason").isNotNull(), F.col("_reason"))
        .when(F.col("_obj").isNull(), F.lit("bad_json"))
        .when(~event_ok, F.lit("other_event"))
        .when(~F.col("_k_chosen_evolution").isin("missing", "null", "string"), F.lit("bad_label"))
    )
    return _drop_work(d.withColumn("reason", reason))


# ------------------------------------------------------------- chat messages

def chat_messages(df: DataFrame) -> DataFrame:
    """Chat messages with the count consumer's reading of ``author``.

    ``status``: the text reason, 'bad_json', 'bad_author' (boolean, fraction,
    array or object author) or 'ok'. ``author``: missing is 'unknown', JSON
    null is a null author, a string is kept as is, an integer becomes its
    decimal text. ``message`` is the message field when it is a string.
    """
    d = _objects(df, ["author", "message"])
    ak = F.col("_k_author")
    status = (
        F.when(F.col("_reason").isNotNull(), F.col("_reason"))
        .when(F.col("_obj").isNull(), F.lit("bad_json"))
        .when(~ak.isin("missing", "null", "string", "integer"), F.lit("bad_author"))
        .otherwise(F.lit("ok"))
    )
    d = d.withColumn("status", status)
    ok = F.col("status") == "ok"
    a = F.col("_f_author")
    author = (
        F.when(ak == "missing", F.lit("unknown"))
        .when(ak == "string", J.as_string(a))
        .when(ak == "integer", J.integer_text(a, F.col("_n_author")))
    )
    d = d.withColumns({
        "author": F.when(ok, author),
        "message": F.when(ok & (F.col("_k_message") == "string"), J.as_string(F.col("_f_message"))),
    })
    return _drop_work(d)


def message_texts(df: DataFrame) -> DataFrame:
    """The ``message`` of every strict JSON object where it is a string, else null, whoever the author is."""
    d = _objects(df, ["message"])
    return _drop_work(d.withColumn("message", J.as_string(F.col("_f_message"))))


def message_fields(df: DataFrame) -> DataFrame:
    """``fields``: the name and JSON type of each top-level field of a message, by name; null unless it is one strict JSON object."""
    d = J.with_object(_text(df), "_text", "_obj")
    d = d.withColumn("_entries", F.map_entries(F.variant_get("_obj", "$", "map<string,variant>")))
    fields = F.transform("_entries", lambda e: F.struct(e["key"].alias("field"), J.kind_of(e["value"], F.schema_of_variant(e["value"])).alias("type")))
    number = lambda f: F.struct(f["field"].alias("field"), F.when(f["type"] == "integer", "number").otherwise(f["type"]).alias("type"))
    return _drop_work(d.withColumn("fields", F.array_sort(F.transform(fields, number))))


# ----------------------------------------------------------- smoker readings

def smoker_readings(df: DataFrame) -> DataFrame:
    """Smoker readings with a status and typed fields.

    ``smoker`` is the message key as UTF-8 text. ``status``: the text reason,
    'bad_json', 'missing_field' (temperature or timestamp missing or null),
    'bad_temperature' (not a JSON number) or 'ok'. ``reading_ts`` is the
    timestamp string as sent (compact JSON for other types), ``temperature``
    the number as a double; both null unless ok.
    """
    d = _objects(df, ["temperature", "timestamp"])
    tk, tsk = F.col("_k_temperature"), F.col("_k_timestamp")
    status = (
        F.when(F.col("_reason").isNotNull(), F.col("_reason"))
        .when(F.col("_obj").isNull(), F.lit("bad_json"))
        .when(tk.isin("missing", "null") | tsk.isin("missing", "null"), F.lit("missing_field"))
        .when(~tk.isin("integer", "number"), F.lit("bad_temperature"))
        .otherwise(F.lit("ok"))
    )
    d = d.withColumn("status", status)
    ok = F.col("status") == "ok"
    ts = F.col("_f_timestamp")
    d = d.withColumns({
        "smoker": F.col("key").cast("string"),
        "reading_ts": F.when(ok, F.when(tsk == "string", J.as_string(ts)).otherwise(J.compact_text(ts))),
        "temperature": F.when(ok, J.as_double(F.col("_f_temperature"))),
    })
    return _drop_work(d)
