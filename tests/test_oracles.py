"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import datetime

import duckdb
import pytest

from streamtally.plans import draws, logs, topics

TABLES = ["evo_csv_topic", "evo_json_topic", "chat_topic", "smoker_topic", "evo_rules", "evo_draws", "app_log", "consumer_commits"]

CASES = [
    ("draw_sequence_ids", draws.DRAW_SEQUENCE_IDS_SQL, draws.draw_sequence_ids),
    ("action_pool", draws.ACTION_POOL_SQL, draws.action_pool),
    ("partition_offset_ranges", topics.PARTITION_OFFSET_RANGES_SQL, topics.partition_offset_ranges),
    ("redelivered_offsets", topics.REDELIVERED_OFFSETS_SQL, topics.redelivered_offsets),
    ("consumer_lag_report", topics.CONSUMER_LAG_REPORT_SQL, topics.consumer_lag_report),
    ("consumer_lag_report_in_stretches", topics.CONSUMER_LAG_REPORT_SQL, lambda spark, tables: topics.consumer_lag_report(spark, tables, stretch=50)),
    ("decode_topic_text", topics.DECODE_TOPIC_TEXT_SQL, topics.decode_topic_text),
    ("redact_log_messages", logs.REDACT_LOG_MESSAGES_SQL, logs.redact_log_messages),
    ("log_fault_patterns", logs.LOG_FAULT_PATTERNS_SQL, logs.log_fault_patterns),
]


def norm(v):
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_matches_sql(spark, odd_dir, small_dir, name, sql, job, which):
    tables = odd_dir if which == "odd" else small_dir
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    want = sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(norm(v) for v in r) for r in job(spark, tables).collect()), key=repr)
    assert got == want
