"""Scalar helpers against Python's own string and rounding rules."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from streamtally.functions.numbers import bar_length, overall_pcts, rate_pct, round1_binary
from streamtally.functions.text import match_key, normalize_label, parse_flag, py_strip, redact

TEXTS = ["\tmr. MIME ", None, "", " Straße", "STRASSE", "ΣΑΣ", "ẞig", "\x1cMorvik\x1f", "\u3000x\u2003",
         "İstanbul", "ß", "ǆemal", " YES ", "t", "1", "on", "2", "y", "True", "FALSE"]


def test_strip_label_key_flag(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "s string")
    got = df.select("s", py_strip("s").alias("st"), normalize_label("s").alias("lab"),
                    match_key("s").alias("key"), parse_flag("s").alias("flag")).collect()
    for r in got:
        s = r.s
        assert r.st == (s.strip() if s is not None else None)
        low = (s or "").strip().lower()
        if not low.startswith("ß"):  # Python capitalises a leading ß as 'Ss', Spark as 'SS'
            assert r.lab == low[:1].upper() + low[1:]
        assert r.key == (s or "").strip().casefold()
        assert r.flag == (s is not None and s.strip().lower() in {"1", "true", "t", "yes", "y"})


def test_match_key_folds_sharp_s_and_sigma(spark):
    df = spark.createDataFrame([(" Straße",), ("STRASSE",), ("ΟΔΟΣ",), ("οδος",)], "s string")
    keys = [r.k for r in df.select(match_key("s").alias("k")).collect()]
    assert keys[0] == keys[1] == "strasse"
    assert keys[2] == keys[3] == "οδοσ"


def test_rate_pct_exact_ties_to_even(spark):
    pairs = [(p, w) for w in range(0, 60) for p in range(0, w + 1)] + [(3, 2000), (1, 16), (3, 16), (1, 8)]
    df = spark.createDataFrame(pairs, "p long, w long")
    for r in df.select("p", "w", rate_pct(F.col("p"), F.col("w")).alias("r")).collect():
        exp = 0.0 if r.w == 0 else float(round(Fraction(r.p * 100, r.w), 1))
        assert r.r == exp, (r.p, r.w)


def test_overall_pcts_follow_python_round(spark):
    pairs = [(s, t) for t in range(0, 80) for s in range(0, t + 1)] + [(3, 2000), (1, 16), (3, 16)]
    df = spark.createDataFrame(pairs, "s long, t long")
    sp, fp = overall_pcts(F.col("s"), F.col("t"))
    for r in df.select("s", "t", sp.alias("sp"), fp.alias("fp")).collect():
        q = r.s * 100.0 / r.t if r.t else 0.0
        assert r.sp == (round(q, 1) if r.t else 0.0)
        assert r.fp == (round(100.0 - q, 1) if r.t else 0.0)


@pytest.mark.parametrize("x", [0.15, 6.25, 0.05, 99.95, 18.75, 12.345, 100.0, 0.0])
def test_round1_binary(spark, x):
    got = spark.range(1).select(round1_binary(F.lit(x)).alias("r")).first().r
    assert got == round(x, 1)


def test_bar_length(spark):
    df = spark.createDataFrame([(1, 16), (0, 0), (2, 2), (1, 2), (3, 8)], "v long, m long")
    got = [r.b for r in df.select(bar_length(F.col("v"), F.col("m")).alias("b")).collect()]
    assert got == [int(round(1 / 16 * 40)), 0, 40, 20, int(round(3 / 8 * 40))]


def test_redact_order_and_skips(spark):
    # made-up user names and paths for the test
    rows = [("alice", "/home/alice", "/home/alice/proj", "C:\\Users\\alice\\x /home/alice/proj {a}"),
            (None, "", None, "nothing\\here"), ("bob", None, "/w", "bob at /w and /w")]
    df = spark.createDataFrame(rows, "u string, h string, w string, m string")
    pairs = [(F.col("u"), "USER"), (F.col("h"), "~"), (F.col("w"), "PROJECT_ROOT"), (F.lit("\\"), "/")]
    got = [r.m for r in df.select(redact(F.col("m"), pairs).alias("m")).collect()]
    exp = []
    for u, h, w, m in rows:
        for s, rep in ((u, "USER"), (h, "~"), (w, "PROJECT_ROOT"), ("\\", "/")):
            if s:
                m = m.replace(s, rep)
        exp.append(m)
    assert got == exp
