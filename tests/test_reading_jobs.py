"""Smoker jobs against row-by-row Python versions; tiny buckets exercise the stitching."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

import brute as B
from streamtally.plans import readings as R


@pytest.mark.parametrize("bucket", [100_000, 3])
def test_rolling_and_stalls(spark, odd_dir, bucket, scratch):
    kept = B.kept_readings(odd_dir)
    exp = {}
    for r, w in B.windows(kept):
        exp[(r["partition"], r["offset"])] = (r["smoker"], len(w), min(w), max(w), max(w) - min(w))
    got = {(r.partition, r.offset): (r.smoker, r.window_count, r.window_min, r.window_max, r.window_range)
           for r in R.reading_rolling_range(spark, odd_dir, bucket_size=bucket).collect()}
    assert got == exp
    alerts = {k for k, v in exp.items() if v[1] == 5 and v[3] - v[2] <= 0.2}
    got = R.smoker_stalls_batch(spark, odd_dir, out_dir=scratch, bucket_size=bucket).collect()
    assert {(r.partition, r.offset) for r in got} == alerts
    cmp = {r.smoker: (r.kept, r.alerts_0_2, r.alerts_2_0) for r in R.stall_threshold_compare(spark, odd_dir, bucket_size=bucket).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for (p, o), v in exp.items():
        want[v[0]][0] += 1
        want[v[0]][1] += v[1] == 5 and v[3] - v[2] <= 0.2
        want[v[0]][2] += v[1] == 5 and v[3] - v[2] <= 2.0
    assert cmp == {k: tuple(v) for k, v in want.items()}


def test_episodes_summary_state(spark, odd_dir):
    kept = B.kept_readings(odd_dir)
    flags = defaultdict(list)
    for r, w in B.windows(kept):
        flags[r["smoker"]].append((r, len(w) == 5 and max(w) - min(w) <= 0.2))
    eps = set()
    for s, items in flags.items():
        cur = None
        for r, a in items:
            if a:
                if cur is None:
                    cur = [r, r, 0]
                cur[1] = r
                cur[2] += 1
            elif cur:
                eps.add((s, cur[0]["partition"], cur[0]["offset"], cur[1]["offset"], cur[2], cur[0]["reading_ts"], cur[1]["reading_ts"]))
                cur = None
        if cur:
            eps.add((s, cur[0]["partition"], cur[0]["offset"], cur[1]["offset"], cur[2], cur[0]["reading_ts"], cur[1]["reading_ts"]))
    for bucket in (100_000, 4):
        got = {tuple(r) for r in R.stall_episodes(spark, odd_dir, bucket_size=bucket).select(
            "smoker", "partition", "start_offset", "end_offset", "alerts", "start_ts", "end_ts").collect()}
        assert got == eps
    state = {r.smoker: (r.last_partition, r.last_offset, r.kept, list(r.last_readings))
             for r in R.smoker_window_state(spark, odd_dir).collect()}
    for s, rows in B.series(kept).items():
        assert state[s] == (rows[-1]["partition"], rows[-1]["offset"], len(rows), [x["temperature"] for x in rows[-4:]])
    summ = {r.smoker: r.asDict() for r in R.smoker_stall_summary(spark, odd_dir).collect()}
    for s, items in flags.items():
        al = [r["offset"] for r, a in items if a]
        assert summ[s]["kept"] == len(items) and summ[s]["alerts"] == len(al)
        assert summ[s]["first_alert_offset"] == (min(al) if al else None)
        assert summ[s]["records"] == summ[s]["kept"] + summ[s]["dropped"] + summ[s]["rejected"]


def _parse(ts):
    import re
    if not isinstance(ts, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(\+00:00)?", ts):
        return None
    try:
        return datetime.fromisoformat(ts.replace("+00:00", "")).replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def test_late_readings(spark, odd_dir):
    kept = B.kept_readings(odd_dir)
    want = set()
    for s, rows in B.series(kept).items():
        mx = None
        for r in rows:
            t = _parse(r["reading_ts"])
            if t is not None and mx is not None and mx > t:
                want.add((r["partition"], r["offset"], (mx - t).total_seconds()))
            if t is not None:
                mx = t if mx is None else max(mx, t)
    for bucket in (100_000, 5):
        got = {(r.partition, r.offset, r.behind_s) for r in R.late_readings(spark, odd_dir, bucket_size=bucket).collect()}
        assert got == want


def test_quantile_ranks(spark, odd_dir):
    kept = B.kept_readings(odd_dir)
    for r in R.approx_temperature_quantiles(spark, odd_dir).collect():
        vals = sorted(x["temperature"] for x in kept if x["smoker"] == r.smoker)
        n = len(vals)
        assert r.kept == n and r.p50 <= r.p95
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - (0.01 * n + 1) <= q * n <= hi + (0.01 * n + 1)


@pytest.mark.parametrize("bucket", [100_000, 3])
def test_band_minutes(spark, odd_dir, bucket):
    import math
    kept = B.kept_readings(odd_dir)
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for s, rows in B.series(kept).items():
        for i, r in enumerate(rows):
            band = math.floor(r["temperature"] / 10.0) * 10.0
            w = want[(s, band)]
            w[0] += 1
            t, n = _parse(r["reading_ts"]), _parse(rows[i + 1]["reading_ts"]) if i + 1 < len(rows) else None
            if t is not None and n is not None and n > t:
                m = (n - t).total_seconds() / 60.0
                w[1] += m
                w[2] += m if 150.0 <= r["temperature"] <= 170.0 else 0.0
    got = {(r.smoker, r.band_start): (r.readings, r.minutes, r.holding_minutes)
           for r in R.smoker_band_minutes(spark, odd_dir, bucket_size=bucket).collect()}
    assert set(got) == set(want)
    for k, (n, m, h) in want.items():
        assert got[k][0] == n and abs(got[k][1] - m) < 1e-6 and abs(got[k][2] - h) < 1e-6


def plain_cooks(readings, size=5, threshold=0.2):
    """(smoker, start, end, readings, peak, alerts, food alerts, first food alert) of each cook, reading by reading."""
    out, by = [], defaultdict(list)
    for r in sorted(readings, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        by[r["smoker"]].append(r)
    for smoker, rows in by.items():
        groups = []
        for r in rows:
            if not groups or r["timestamp"] - groups[-1][-1]["timestamp"] > timedelta(minutes=60):
                groups.append([])
            groups[-1].append(r)
        for g in groups:
            t = [r["temperature"] for r in g]
            alerts = [i for i in range(size - 1, len(g)) if max(t[i - size + 1:i + 1]) - min(t[i - size + 1:i + 1]) <= threshold]
            food = [i for i in alerts if all(150 <= x <= 170 for x in t[i - size + 1:i + 1])]
            out.append((smoker, g[0]["timestamp"].timestamp(), g[-1]["timestamp"].timestamp(), len(g), max(t), len(alerts), len(food), g[food[0]]["timestamp"].timestamp() if food else None))
    return sorted(out, key=repr)


def found_cooks(frame):
    return sorted([tuple(v.timestamp() if isinstance(v, datetime) else v for v in r) for r in frame.collect()], key=repr)


@pytest.mark.parametrize("period", ["day", "minute"])
def test_cooks(spark, odd_dir, period):
    want = plain_cooks(B.kept_readings(odd_dir))
    assert found_cooks(R.cook_summary(spark, odd_dir, period)) == want
    assert sum(c[5] for c in want) > 0


@pytest.mark.parametrize("period", ["week", "hour", "minute"])
def test_cooks_of_made_up_series(spark, period):
    # Readings made up for the test: flat stretches, gaps of exactly an hour and just over, equal times on two partitions.
    rng = random.Random(4)
    rows, at = [], datetime(2026, 3, 2, 22, tzinfo=timezone.utc)
    for i in range(400):
        at += timedelta(seconds=rng.choice([0, 0, 20, 600, 3600, 3601]))
        rows.append({"smoker": rng.choice(["a", "a", None]), "timestamp": at, "partition": i % 2, "offset": i, "temperature": rng.choice([150.0, 150.1, 170.0, 170.1])})
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], "smoker string, timestamp timestamp, partition int, offset long, temperature double")
    want = plain_cooks(rows, threshold=0.15)
    assert found_cooks(R.cooks(frame, threshold=0.15, period=period)) == want
    assert sum(c[5] for c in want) > sum(c[6] for c in want) > 0
    assert R.cooks(frame.where("false")).collect() == []
