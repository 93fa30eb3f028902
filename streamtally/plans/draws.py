"""Jobs over the rules table and the attempt draws clients submit.

Labels and actions are compared by match key: null as empty, stripped of
white space, fully case-folded (so ß and ss match). The first line per key
wins. Draw arrival order is draw_id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.numbers import rate_pct
from streamtally.functions.text import match_key, py_strip
from streamtally.operators.in_force import join_in_force, validity
from streamtally.operators.messages import csv_attempts, json_attempt_objects
from streamtally.operators.ordered import number_rows
from streamtally.operators.rules import first_rule_per_key, validate
from streamtally.session import configure
from streamtally.sources.topics import RECORD_KEY, once_per_record, read_topic, table_path

RULES, RULE_HISTORY, DRAWS = "evo_rules", "evo_rule_history", "evo_draws"

# Wrong actions the simulator mixes into the draws, alongside the rules' correct actions.
EXTRA_ACTIONS = (
    "Tossed a capture orb",
    "Shared a sweet fig",
    "Dozed in the sun",
    "Strolled by the river",
    "Spun in circles ✨",
)


def read_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, RULES))


def read_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, DRAWS))


def checked_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every draw with its evolution key, rule line, expected action and validity."""
    configure(spark)
    rules = first_rule_per_key(read_rules(spark, tables_dir))
    return validate(read_draws(spark, tables_dir), rules, "chosen_evolution", "chosen_action")


def attempt_rule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each draw checked against the rules: expected action, rule line used and validity."""
    return checked_draws(spark, tables_dir).select(
        "draw_id", "evolution_key", "rule_line", "expected_action", "is_valid")


def check_in_force(draws: DataFrame, history: DataFrame, period: str = "day") -> DataFrame:
    """Each draw checked against the rule line that was in force when it was drawn.

    Gives draw_id, rule_line, effective_from, expected_action and is_valid. A line replaces the earlier ones of its
    evolution from ``effective_from`` on; of lines that start together, the first counts. A line with a blank
    action withdraws the rule. The verdict is null for draws without a time, and lines added later change no
    draw from before their start.
    """
    lines = history.where("evolution is not null").select(
        match_key(F.col("evolution")).alias("evolution_key"), "effective_from", F.col("line_no").alias("rule_line"), F.col("correct_action").alias("expected_action"))
    d = draws.select("draw_id", "drawn_at", match_key(F.col("chosen_evolution")).alias("evolution_key"), match_key(F.col("chosen_action")).alias("_action"))
    found = join_in_force(d, validity(lines, "evolution_key", "effective_from", "rule_line"), "evolution_key", "drawn_at", "effective_from", period)
    wanted = match_key(F.col("expected_action"))
    valid = F.col("rule_line").isNotNull() & (wanted != "") & (wanted == F.col("_action"))
    return found.select("draw_id", "rule_line", "effective_from", "expected_action", F.when(F.col("drawn_at").isNotNull(), valid).alias("is_valid"))


def attempt_check_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every draw checked against the rules in force at its time, so that later rule changes leave old verdicts alone."""
    configure(spark)
    return check_in_force(read_draws(spark, tables_dir), spark.read.parquet(table_path(tables_dir, RULE_HISTORY)))


def learned_rules(attempts: DataFrame, rules: DataFrame) -> DataFrame:
    """The action that makes each evolution succeed, from ``attempts`` (evolution_key, action_key, success), beside the rules'.

    Attempts are added up by evolution and action first, which spreads a popular evolution over its actions' partial
    counts; only those sums meet by evolution. Of actions with equally many successes, the first in code-point order counts.
    """
    pairs = attempts.groupBy("evolution_key", "action_key").agg(F.count("*").alias("attempts"), F.count_if("success").alias("successes"))
    best = F.min(F.struct((-F.col("successes")).alias("n"), "action_key"))
    keys = pairs.groupBy("evolution_key").agg(F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes"), best.alias("best")).where("successes > 0")
    known = first_rule_per_key(rules).select("evolution_key", match_key(F.col("expected_action")).alias("rule_action_key"))
    return keys.join(known, "evolution_key", "left").select(
        "evolution_key", "attempts", "successes", F.col("best.action_key").alias("action_key"), (-F.col("best.n")).alias("action_successes"),
        "rule_action_key", F.coalesce(F.col("rule_action_key") == F.col("best.action_key"), F.lit(False)).alias("agrees"))


def rules_from_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules as the attempts of both topics show them, and where the rules table says otherwise."""
    configure(spark)
    csv = csv_attempts(read_topic(spark, tables_dir, "evo_csv_topic")).where("status = 'ok'").withColumn("evolution", F.col("chosen_evolution")).withColumn("action", F.col("chosen_action"))
    json = json_attempt_objects(read_topic(spark, tables_dir, "evo_json_topic")).where("status = 'ok' and action_kind in ('missing', 'null', 'string')")
    keys = [match_key(F.col(c)).alias(f"{c}_key") for c in ("evolution", "action")]
    attempts = csv.select(*RECORD_KEY, *keys, "success").unionByName(json.select(*RECORD_KEY, *keys, "success"))
    return learned_rules(once_per_record(attempts), read_rules(spark, tables_dir))


def unknown_label_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws whose evolution has no rule, grouped by match key, with spellings and first draw."""
    configure(spark)
    known = read_rules(spark, tables_dir).where(F.col("evolution").isNotNull()).select(
        match_key(F.col("evolution")).alias("evolution_key")).distinct()
    d = read_draws(spark, tables_dir).withColumn("evolution_key", match_key(F.col("chosen_evolution")))
    unknown = d.join(known, "evolution_key", "left_anti")
    return unknown.groupBy("evolution_key").agg(
        F.count(F.lit(1)).alias("draws"),
        (F.count_distinct("chosen_evolution")
         + F.max(F.when(F.col("chosen_evolution").isNull(), F.lit(1)).otherwise(F.lit(0)))).alias("spellings"),
        F.min("draw_id").alias("first_draw_id"),
    )


def label_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per evolution key, when it first and last arrived on each attempt topic, and whether a rule knows it."""
    configure(spark)
    known = read_rules(spark, tables_dir).where(F.col("evolution").isNotNull()).select(
        match_key(F.col("evolution")).alias("evolution_key"), F.lit(True).alias("known")).distinct()
    seen = None
    for name, table, read, text in (("csv", "evo_csv_topic", csv_attempts, "chosen_evolution"),
                                    ("json", "evo_json_topic", json_attempt_objects, "raw_label")):
        rows = read(read_topic(spark, tables_dir, table)).where("status = 'ok'").select(
            match_key(F.col(text)).alias("evolution_key"), F.lit(name).alias("kind"), "timestamp")
        seen = rows if seen is None else seen.unionByName(rows)
    times = {f"{name}_{end}_ts": at(F.when(F.col("kind") == name, F.col("timestamp")))
             for name in ("csv", "json") for end, at in (("first", F.min), ("last", F.max))}
    keys = seen.groupBy("evolution_key").agg(*[c.alias(name) for name, c in times.items()])
    return keys.join(known, "evolution_key", "left").select("evolution_key", *times, F.coalesce("known", F.lit(False)).alias("known"))


def action_success_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per action match key: how often draws tried it and how often it was the valid action."""
    d = checked_draws(spark, tables_dir).withColumn("action_key", match_key(F.col("chosen_action")))
    agg = d.groupBy("action_key").agg(F.count(F.lit(1)).alias("attempts"), F.count_if("is_valid").alias("valid"))
    agg = agg.withColumn("valid_pct", rate_pct(F.col("valid"), F.col("attempts")))
    ranked = number_rows(agg, [], [F.col("valid").desc(), F.col("attempts").desc(), F.col("action_key")], "rank")
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("int"))


def rules_as_loaded(rules: DataFrame) -> DataFrame:
    """The first line per raw evolution value (exact and case-sensitive; null is one value)."""
    first = rules.groupBy("evolution").agg(
        F.min_by(F.struct("line_no", "correct_action"), F.col("line_no")).alias("r"))
    return first.select(F.col("r.line_no").alias("line_no"), "evolution", F.col("r.correct_action").alias("correct_action"))


def action_pool(spark: SparkSession, tables_dir: str, extra=EXTRA_ACTIONS) -> DataFrame:
    """Distinct actions the simulator draws from: the loaded rules' actions and the extra list."""
    loaded = rules_as_loaded(read_rules(spark, tables_dir)).select(F.col("correct_action").alias("action"))
    extras = spark.createDataFrame([(a,) for a in extra], "action string")
    return loaded.unionByName(extras).where(F.col("action").isNotNull()).distinct()


def rule_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per evolution match key: lines, distinct actions, the winning line and conflict flags."""
    r = read_rules(spark, tables_dir).select(
        F.when(F.col("evolution").isNotNull(), match_key(F.col("evolution"))).alias("evolution_key"),
        "line_no", "correct_action", match_key(F.col("correct_action")).alias("action_key"),
    )
    agg = r.groupBy("evolution_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("action_key").alias("distinct_actions"),
        F.min("line_no").alias("first_line"),
        F.min_by("correct_action", "line_no").alias("kept_action"),
    )
    return agg.withColumns({
        "conflicting": F.col("distinct_actions") > 1,
        "blank_action": F.coalesce(py_strip(F.col("kept_action")), F.lit("")) == F.lit(""),
    })


def with_sequence(draws: DataFrame, out: str = "seq") -> DataFrame:
    """Gap-free 0-based number of each draw in draw_id order, over all draws."""
    return number_rows(draws, [], ["draw_id"], out)


def draw_sequence_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every draw with its gap-free arrival number."""
    return with_sequence(read_draws(spark, tables_dir).select("draw_id")).select("draw_id", "seq")


def validity_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON attempts whose claimed success disagrees with a fresh check against the rules."""
    from streamtally.plans.attempts import counted_json

    a = counted_json(spark, tables_dir, "success", "evolution", "action", "action_kind")
    a = a.where(F.col("action_kind").isin("missing", "null", "string"))
    # missing or null evolution reads as empty for the check
    a = a.withColumn("evo", F.coalesce(F.col("evolution"), F.lit(""))).withColumn(
        "act", F.coalesce(F.col("action"), F.lit("")))
    rules = first_rule_per_key(read_rules(spark, tables_dir))
    v = validate(a, rules, "evo", "act")
    out = v.where(F.col("success") != F.col("is_valid"))
    return out.select("partition", "offset", "evolution_key", match_key(F.col("act")).alias("action_key"),
                      F.col("success").alias("claimed"), F.col("is_valid").alias("checked"))


# Reference SQL (DuckDB, tables as views by name) for jobs whose rules SQL states exactly.
DRAW_SEQUENCE_IDS_SQL = """
SELECT draw_id, row_number() OVER (ORDER BY draw_id) - 1 AS seq
FROM evo_draws
"""

ACTION_POOL_SQL = """
WITH loaded AS (
  SELECT correct_action,
         row_number() OVER (PARTITION BY evolution ORDER BY line_no) AS rn
  FROM evo_rules
)
SELECT DISTINCT action FROM (
  SELECT correct_action AS action FROM loaded WHERE rn = 1
  UNION ALL
  SELECT * FROM (VALUES ('Tossed a capture orb'), ('Shared a sweet fig'), ('Dozed in the sun'),
                        ('Strolled by the river'), ('Spun in circles ✨')) AS extra(action)
) WHERE action IS NOT NULL
"""


def validity_drift_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of arrival: JSON attempts, claimed and re-checked successes and how often they disagree.

    A day whose disagreement share rises points at a producer checking
    against stale rules.
    """
    from streamtally.functions.timefmt import utc_day
    from streamtally.plans.attempts import counted_json

    a = counted_json(spark, tables_dir, "success", "evolution", "action", "action_kind",
                     utc_day(F.col("timestamp")).alias("day"))
    a = a.where(F.col("action_kind").isin("missing", "null", "string")).withColumns({
        "evo": F.coalesce(F.col("evolution"), F.lit("")), "act": F.coalesce(F.col("action"), F.lit(""))})
    v = validate(a, first_rule_per_key(read_rules(spark, tables_dir)), "evo", "act")
    agg = v.groupBy("day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("success").alias("claimed"),
        F.count_if("is_valid").alias("checked"),
        F.count_if(F.col("success") != F.col("is_valid")).alias("disagreements"),
    )
    return agg.withColumn("disagreement_pct", rate_pct(F.col("disagreements"), F.col("attempts")))
