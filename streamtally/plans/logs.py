"""Log record jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import redact
from streamtally.sources.topics import table_path


def redacted_message() -> Column:
    """The message with the record's user name, home and working directory replaced, then every backslash.

    The order matters: once the user name is replaced, a home path holding
    it no longer matches. A null or empty value skips its step.
    """
    pairs = [(F.col("os_user"), "USER"), (F.col("home_dir"), "~"), (F.col("work_dir"), "PROJECT_ROOT"),
             (F.lit("\\"), "/")]
    return redact(F.col("message"), pairs)


def redact_messages(logs: DataFrame) -> DataFrame:
    """Each record's message without user names and personal folders."""
    return logs.select("record_id", redacted_message().alias("message"))


def redact_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redact_messages(spark.read.parquet(table_path(tables_dir, "app_log")))


def fault_patterns(logs: DataFrame) -> DataFrame:
    """Warnings and errors by logger, level and pattern: how many there are, on how many hosts, since when and until when.

    The pattern is the redacted message with a # for every run of digits, so that messages about different users,
    folders, offsets or times fall together.
    """
    faults = logs.where(F.col("level").isin("WARNING", "ERROR"))
    pattern = F.regexp_replace(redacted_message(), "[0-9]+", "#")
    return faults.groupBy("logger_name", "level", pattern.alias("pattern")).agg(
        F.count("*").alias("records"), F.count_distinct("host").alias("hosts"), F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))


def log_fault_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which faults recur in the logs, where and since when."""
    return fault_patterns(spark.read.parquet(table_path(tables_dir, "app_log")))


# Reference SQL (DuckDB): the same replacements in the same order, skipping null or empty values.
REDACT_LOG_MESSAGES_SQL = """
WITH u AS (
  SELECT record_id, home_dir, work_dir,
         CASE WHEN coalesce(os_user, '') = '' THEN message ELSE replace(message, os_user, 'USER') END AS m
  FROM app_log
), h AS (
  SELECT record_id, work_dir,
         CASE WHEN coalesce(home_dir, '') = '' THEN m ELSE replace(m, home_dir, '~') END AS m
  FROM u
), w AS (
  SELECT record_id,
         CASE WHEN coalesce(work_dir, '') = '' THEN m ELSE replace(m, work_dir, 'PROJECT_ROOT') END AS m
  FROM h
)
SELECT record_id, replace(m, '\\', '/') AS message FROM w
"""

# Reference SQL (DuckDB): redacted messages with their digits masked, grouped.
LOG_FAULT_PATTERNS_SQL = f"""
SELECT logger_name, level, regexp_replace(r.message, '[0-9]+', '#', 'g') AS pattern, count(*) AS records,
       count(DISTINCT host) AS hosts, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM app_log JOIN ({REDACT_LOG_MESSAGES_SQL}) r USING (record_id)
WHERE level IN ('WARNING', 'ERROR')
GROUP BY ALL
"""
