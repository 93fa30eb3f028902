"""Personal data in texts: fixed forms first, then whatever stands where such data usually stands.

Addresses, IP numbers, cards and phone numbers of fixed form are the seeds. The
words before and after them are the patterns. Tokens with digits, an ``@`` or
an ``(at)`` that no fixed form covers are candidates. Patterns and instances
score each other in turns: a pattern is as good for a kind as the instances
found with it, an instance as good as its best pattern. So what is found leads
to new patterns, and these to more instances. Candidates that end up with a high
score for a kind that their form allows are personal data wherever they stand.

All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.batches import row_key

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive forms that match the same text without trying again. An address starts where its run of characters starts, or where the last address ended.
FORMS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for the form to be worth looking for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": "+"}
#: What may stand for an ``@``.
AT = r"[(\[][aA][tT][)\]]"
#: A token with a digit, an ``@`` or an ``(at)``, and the purely numeric tokens that follow it.
CANDIDATE = (rf"(?<![^\x20\x09-\x0D])(?:[^\x20\x09-\x0D0-9@(\[]|(?!{AT})[(\[])*+(?:[0-9@]|{AT})[^\x20\x09-\x0D]*+"
             r"(?:(?<![.,;:!?])\x20[0-9().-]++(?![^\x20\x09-\x0D,;:!?]))*+")
#: Punctuation around a candidate. A bracket stays if it holds the first digits of a number.
OPENING = r"^(?:[\x22\x27<\[{]|\((?![0-9\x20]+\)[^.,;:!?]))+"
CLOSING = r"[\x22\x27>\]}).,;:!?]+$"
SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"
CONTEXT = 40


def _valid(kind: str, value: str) -> str:
    """SQL for whether a match of the form is one of its kind."""
    digits = f"regexp_replace({value}, '[^0-9]', '')"
    if kind == "ip":
        return f"forall(split({value}, '[.]'), part -> length(ltrim('0', part)) <= 3 and cast(concat('0', right(part, 3)) as int) <= 255)"
    if kind == "phone":
        return f"length({digits}) between 9 and 15"
    if kind == "card":  # Luhn: from the right, every second digit counts double, less 9 if that has two digits
        digit = f"cast(substring(reverse({digits}), i, 1) as int)"
        luhn = f"aggregate(sequence(1, length({digits})), 0, (sum, i) -> sum + if(i % 2 = 1, {digit}, 2 * {digit} - if({digit} > 4, 9, 0))) % 10 = 0"
        return f"if(length({digits}) between 12 and 19, {luhn}, false)"
    return "true"


def _find(text: str, kind: str, form: str) -> Column:
    """The valid matches of ``form``, with positions in code points: the texts between matches tell where they are."""
    form = f"r'{form}'"
    matches = f"zip_with(regexp_extract_all({text}, {form}, 0), split({text}, {form}, -1), (value, gap) -> struct(value, gap))"
    span = f"struct('{kind}' as kind, at.pos + length(x.gap) as start, at.pos + length(x.gap) + length(x.value) as end, x.value as value)"
    return F.expr(f"""aggregate(filter({matches}, x -> x.value is not null), struct(0 as pos, cast(array() as {SPAN}) as found),
        (at, x) -> struct(at.pos + length(x.gap) + length(x.value) as pos,
                          if({_valid(kind, "x.value")}, concat(at.found, cast(array({span}) as {SPAN})), at.found) as found)).found""")


def fixed_spans(text: str = "text") -> Column:
    """All spans of fixed form in the column ``text`` (not null), kind by kind."""
    found = []
    for kind in KINDS:
        hint = F.col(text).contains(HINTS[kind]) if len(HINTS[kind]) == 1 else F.col(text).rlike(HINTS[kind])
        found.append(F.when(hint, _find(text, kind, FORMS[kind])).otherwise(F.array().cast(SPAN)))
    return F.concat(*found)


def _sorted(spans: str) -> str:
    """SQL that sorts spans by start, then in the order of the kinds."""
    rank = f"array_position(array({', '.join(repr(k) for k in KINDS)}), s.kind)"
    return f"transform(array_sort(transform({spans}, s -> struct(s.start as start, cast({rank} as int) as rank, s.end as end, s.kind as kind))), s -> struct(s.kind, s.start, s.end))"


def spans_as_text(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def _score(edges: DataFrame, rounds: int, least: float) -> DataFrame:
    """``instance``, ``kind`` of candidates that reach ``least``.

    ``edges`` has ``pattern``, ``instance``, ``kind`` (null for candidates), the kinds that the instance's form
    ``allows`` and the number ``n`` of times they were seen together.
    """
    total = edges.groupBy("pattern").agg(F.sum("n").alias("total")).checkpoint()
    seeds = edges.where("kind is not null").groupBy("pattern", "kind").agg(F.sum("n").cast("double").alias("good")).checkpoint()
    open_edges = edges.where("kind is null and size(allows) > 0").select("pattern", "instance", "allows", "n").checkpoint()
    good, instances = seeds, None
    for _ in range(rounds):
        # Two unseen failures are added, so that patterns seen a few times don't count for much.
        patterns = good.join(total, "pattern").select("pattern", "kind", (F.col("good") / (F.col("total") + 2)).alias("score")).where("score >= 0.5")
        instances = open_edges.join(patterns, "pattern").where("array_contains(allows, kind)").groupBy("instance", "kind").agg(F.max("score").alias("score")).checkpoint()
        gained = open_edges.join(instances, "instance").groupBy("pattern", "kind").agg(F.sum(F.col("n") * F.col("score")).alias("good"))
        good = seeds.unionByName(gained).groupBy("pattern", "kind").agg(F.sum("good").alias("good"))
    return instances.where(F.col("score") >= least).select("instance", "kind")


def find_private_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rounds: int = 3, least: float = 0.8) -> DataFrame:
    """``doc_id``, ``key``, ``base`` (spans of fixed form) and ``spans`` (all) for every row of ``docs``.

    Spans are ``kind``, ``start`` and ``end`` in code points, end exclusive, in order. ``key`` identifies
    the id with its text; repeated rows share it. A null text has no spans.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    hinted = F.col("text").rlike(f"[0-9@]|{AT}")
    found = rows.select("doc_id", row_key("doc_id", "text").alias("key"), "text", F.when(hinted, fixed_spans()).otherwise(F.array().cast(SPAN)).alias("base"))
    free = F.when(hinted, _find("text", "candidate", CANDIDATE)).otherwise(F.array().cast(SPAN))
    trimmed = F.expr(f"""transform(free, c -> struct(c.kind, c.start + length(regexp_extract(c.value, r'{OPENING}', 0)) as start,
        c.end - length(regexp_extract(c.value, r'{CLOSING}', 0)) as end, regexp_replace(regexp_replace(c.value, r'{OPENING}', ''), r'{CLOSING}', '') as value))""")
    found = found.withColumn("free", free).withColumn("free", trimmed).withColumn("free", F.expr("filter(free, c -> not exists(base, b -> b.start < c.end and c.start < b.end))"))
    around = F.expr(f"""transform(concat(base, free), s -> struct(s.kind, s.start, s.end, lower(s.value) as value,
        regexp_extract(lower(substring(text, greatest(1, s.start - {CONTEXT - 1}), least(s.start, {CONTEXT}))), r'([^\\x20\\x09-\\x0D]+)[\\x20\\x09-\\x0D]*$', 1) as before,
        regexp_extract(lower(substring(text, s.end + 1, {CONTEXT})), r'^[\\x20\\x09-\\x0D.,;:!?)]*([^\\x20\\x09-\\x0D]+)', 1) as after))""")
    found = found.select("doc_id", "key", F.expr(_sorted("base")).alias("base"), around.alias("around")).checkpoint()

    seen = found.select("key", F.explode("around").alias("s")).select("key", "s.*")
    seen = seen.withColumn("kind", F.when(F.col("kind") != "candidate", F.col("kind")))
    patterns = F.filter(F.array(F.concat(F.lit("< "), F.col("before")), F.concat(F.lit("> "), F.col("after"))), lambda p: F.length(p) > 2)
    n = F.length(F.regexp_replace("value", "[^0-9]", ""))
    allowed = {"email": F.col("value").rlike(rf"@|[^\x20]{AT}[^\x20]"), "ip": F.col("value").rlike(r"^[0-9a-f]*[.:][0-9a-f.:]+$"),
               "card": n.between(12, 19), "phone": n.between(7, 15) & F.col("value").rlike(r"^[0-9().\x20-]+$")}
    seen = seen.withColumn("allows", F.array_compact(F.array(*[F.when(c, F.lit(k)) for k, c in allowed.items()]))).withColumn("instance", F.xxhash64("value"))
    edges = seen.select("instance", "kind", "allows", F.explode(patterns).alias("pattern")).groupBy("pattern", "instance", "kind", "allows").agg(F.count("*").alias("n"))
    good = _score(edges, rounds, least)
    new = seen.where("kind is null and size(allows) > 0").join(good.withColumnRenamed("kind", "found_kind"), "instance")
    new = new.groupBy("key").agg(F.collect_set(F.struct(F.col("found_kind").alias("kind"), "start", "end")).alias("new"))
    whole = found.select("doc_id", "key", "base").join(new, "key", "left")
    everything = F.when(F.col("new").isNull(), F.col("base")).otherwise(F.expr(_sorted("concat(base, new)")))
    return whole.select("doc_id", "key", "base", everything.alias("spans"))


def redact(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each span of ``found`` replaced by its kind in brackets; overlapping spans leave no rest."""
    spans = found.where("size(spans) > 0").select("key", "spans").dropDuplicates(["key"])
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), row_key(doc_id, text).alias("key")).join(spans, "key", "left")
    changed = F.expr("""aggregate(spans, struct(0 as pos, '' as done), (at, s) -> if(s.end <= at.pos, at, struct(s.end as pos,
        concat(at.done, substring(text, at.pos + 1, greatest(0, s.start - at.pos)), '[', upper(s.kind), ']') as done)),
        at -> concat(at.done, substring(text, at.pos + 1)))""")
    hidden = F.when(F.col("spans").isNull(), F.col("text")).otherwise(changed)
    return rows.select(*[hidden.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
