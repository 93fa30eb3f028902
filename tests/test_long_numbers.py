"""Numbers of any length in JSON messages keep their kind and digits."""

import pytest
from pyspark.sql import functions as F

from streamtally.operators.messages import chat_messages, json_attempt_objects

LONG = "1" * 39
# (JSON number, text as an author or null where a fraction is refused, text as a time)
NUMBERS = [("7", "7", "7"), ("-12345678901234567890", "-12345678901234567890", "-12345678901234567890"), (LONG, LONG, LONG), ("9" * 400, "9" * 400, "9" * 400),
           ("1234567890123456789012.0", None, "1.2345678901234568e+21"), ("12345678901234567890e2", None, repr(12345678901234567890e2)), ("1.0", None, "1.0"), ("2.50", None, "2.5"),
           ("0.1", None, "0.1"), ("5e3", None, "5000.0")]


@pytest.mark.parametrize("name", ["author", "ts"])
def test_numbers_of_any_length(spark, name):
    # The key stands twice and within another value too: only the last one at the top counts.
    rows = [(i, f'{{"{name}": 3, "event": "evolution_attempt", "x": {{"{name}": 4.5}}, "{name}": {n}}}') for i, (n, *_) in enumerate(NUMBERS)]
    records = spark.createDataFrame(rows, "i int, text string").withColumn("value", F.encode("text", "UTF-8"))
    if name == "author":
        found = chat_messages(records).select("i", "author", F.col("status") == "ok")
        want = [(i, author, author is not None) for i, (_, author, _) in enumerate(NUMBERS)]
    else:
        found = json_attempt_objects(records).select("i", "ts", F.col("status") == "ok")
        want = [(i, ts, True) for i, (*_, ts) in enumerate(NUMBERS)]
    assert sorted(map(tuple, found.collect())) == want
