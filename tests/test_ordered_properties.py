"""The bucketed ordered operators against plain scans, with a hot key and a null key."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamtally.operators.ordered import dense_sequence, running_totals, with_halo


def rows(seed: int, n: int = 3000):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        r = rng.random()
        key = "hot" if r < 0.34 else (None if r < 0.40 else f"k{rng.randint(0, 40)}")
        out.append((key, rng.randint(0, 3), i * 7 + rng.randint(0, 6), rng.choice([None, rng.uniform(-5, 5)])))
    return out


@pytest.mark.parametrize("seed,width", [(1, 5), (2, 97), (3, 100_000)])
def test_running_totals_and_sequence(spark, seed, width):
    data = rows(seed)
    df = spark.createDataFrame(data, "k string, p int, o long, v double")
    buckets = [F.col("p"), F.floor(F.col("o") / F.lit(width))]
    got = running_totals(df, ["k"], ["p", "o"], buckets, {
        "n": ("count", F.lit(1)), "s": ("sum", F.col("v")), "mx": ("max", F.col("v")), "mn": ("min", F.col("v"))})
    got = {(r.k, r.p, r.o): (r.n, r.s, r.mx, r.mn) for r in got.collect()}
    seq = {(r.k, r.p, r.o): r.seq for r in dense_sequence(df, ["k"], ["p", "o"], buckets).collect()}
    state = defaultdict(lambda: [0, None, None, None])
    for k, p, o, v in sorted(data, key=lambda x: (x[1], x[2])):
        st = state[k]
        assert seq[(k, p, o)] == st[0]
        st[0] += 1
        if v is not None:
            st[1] = v if st[1] is None else st[1] + v
            st[2] = v if st[2] is None else max(st[2], v)
            st[3] = v if st[3] is None else min(st[3], v)
        n, s, mx, mn = got[(k, p, o)]
        assert n == st[0] and mx == st[2] and mn == st[3]
        assert (s is None and st[1] is None) or abs(s - st[1]) < 1e-9


@pytest.mark.parametrize("seed,width,k", [(4, 3, 4), (5, 50, 2), (6, 100_000, 4)])
def test_halo_windows(spark, seed, width, k):
    data = rows(seed)
    df = spark.createDataFrame(data, "k string, p int, o long, v double")
    allrows, part = with_halo(df, ["k"], ["p", "o"], [F.col("p"), F.floor(F.col("o") / F.lit(width))], k)
    w = Window.partitionBy(*part).orderBy("p", "o").rowsBetween(-k, 0)
    got = allrows.withColumns({"c": F.count(F.lit(1)).over(w), "mx": F.max("v").over(w)}).where(~F.col("_halo"))
    got = {(r.k, r.p, r.o): (r.c, r.mx) for r in got.collect()}
    by = defaultdict(list)
    for k_, p, o, v in sorted(data, key=lambda x: (x[1], x[2])):
        by[k_].append((p, o, v))
    for key, items in by.items():
        for i, (p, o, v) in enumerate(items):
            window = items[max(0, i - k): i + 1]
            vals = [x[2] for x in window if x[2] is not None]
            assert got[(key, p, o)] == (len(window), max(vals) if vals else None)
