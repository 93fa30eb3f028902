"""Physical plans: JVM-side expressions, pruned scans and no whole-series windows."""

import re

import pytest

from streamtally.plans import attempts as A
from streamtally.plans import topics as T


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(A.csv_board(spark, small_dir))
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        cols = {c.split(":")[0] for c in schema.split(",")}
        assert cols <= {"value", "topic", "partition", "offset", "timestamp"}
        assert "key" not in cols and "timestampType" not in cols
