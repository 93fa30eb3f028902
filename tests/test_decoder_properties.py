"""Randomized agreement of the decoders with Python's csv and json modules."""

import json
import random

from pyspark.sql import functions as F

import brute as B
from streamtally.functions import json_values as J
from streamtally.operators import messages as M

CSV_NAMES = ["event", "species", "chosen_evolution", "chosen_action", "is_valid", "message", "author", "ts", "event_id"]


def random_csv_line(rng: random.Random) -> str:
    # made-up lines for the test, built from characters that stress quoting
    alphabet = ['a', 'b', ',', '"', ' ', '\t', 'ß', '\r', '\n', 'x', '"', ',']
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14)))


def test_csv_lines_agree_with_python(spark):
    rng = random.Random(11)
    lines = [random_csv_line(rng) for _ in range(1500)]
    df = spark.createDataFrame([(l.encode(),) for l in lines], "value binary")
    got = M.csv_attempt_lines(df).select("value", "status", *CSV_NAMES).collect()
    for r in got:
        st, fields = B.csv_line(r.value)
        assert r.status == st, bytes(r.value)
        if st == "ok":
            assert [r[n] for n in CSV_NAMES] == fields, bytes(r.value)


def random_json_text(rng: random.Random, depth: int = 0) -> str:
    # made-up payloads for the test: mostly valid JSON, with the kinds of damage producers make
    def value(d):
        k = rng.randint(0, 7 if d < 2 else 4)
        if k == 0:
            return json.dumps(rng.choice(["x", "", "é", "a\"b", "\\"]))
        if k == 1:
            return rng.choice(["0", "-1", "2.5", "1e3", "10", "01", "NaN", "Infinity", "-0.0"])
        if k == 2:
            return rng.choice(["true", "false", "null"])
        if k == 3:
            return "'single'"
        if k == 4:
            return json.dumps(rng.choice([12345678901234567890, 7]))
        if k == 5:
            return "[" + ",".join(value(d + 1) for _ in range(rng.randint(0, 3))) + "]"
        return obj(d + 1)

    def obj(d):
        keys = [rng.choice(["a", "b", "author", "is_valid"]) for _ in range(rng.randint(0, 4))]
        return "{" + ",".join(f'"{k}":{value(d)}' for k in keys) + "}"

    text = obj(depth)
    damage = rng.randint(0, 9)
    if damage == 0:
        text += rng.choice([" trailing", "}", "]", ",{}", " ", "\n"])
    elif damage == 1:
        text = text[: rng.randint(0, len(text))]
    elif damage == 2:
        text = rng.choice(["[1]", "\"s\"", "42", "", " {} ", "{,}"])
    return text


def test_strict_objects_agree_with_python(spark):
    rng = random.Random(5)
    texts = [random_json_text(rng) for _ in range(1500)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = J.with_object(df, "t", "o").select("t", F.to_json("o").alias("o")).collect()
    for r in got:
        want = B.strict_object(r.t)
        assert (r.o is not None) == (want is not None), r.t
        if want is not None:
            assert json.loads(r.o) == want, r.t
