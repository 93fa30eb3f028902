"""Attempt-topic jobs against row-by-row Python versions on the odd tables."""

import random
from collections import Counter, defaultdict
from datetime import timezone

import pytest
from pyspark.sql import functions as F

import brute as B
from streamtally.plans import attempts as A


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_csv_board(spark, odd_dir, scratch):
    exp = B.board(B.csv_attempts(odd_dir))
    got = A.csv_leaderboard_report(spark, odd_dir, out_dir=scratch)
    cols = ["label", "attempts", "successes", "success_rate_pct", "rank"]
    assert rows(got, *cols) == sorted(tuple(r[c] for c in cols) for r in exp)
    top = max(r["successes"] for r in exp[:5])
    bars = {r.label: r.bar_len for r in got.collect()}
    for r in exp:
        want = (0 if top == 0 else int(round(r["successes"] / top * 40))) if r["rank"] <= 5 else None
        assert bars[r["label"]] == want
    # the job also wrote the overall line, the report and the quarantine
    ov = spark.read.parquet(f"{scratch}/overall").first()
    att = B.csv_attempts(odd_dir)
    assert ov.asDict() == B.overall(len(att), sum(a["success"] for a in att))
    q = spark.read.parquet(f"{scratch}/quarantine")
    exp_q = Counter(B.csv_line(r["value"])[0] for r in B.once(B.load(odd_dir, "evo_csv_topic")))
    assert dict(Counter(r.reason for r in q.collect())) == {k: v for k, v in exp_q.items()
                                                              if k in ("null_value", "bad_utf8", "newline")}


def test_json_board(spark, odd_dir, scratch):
    exp = B.board(B.json_attempts(odd_dir))
    got = A.json_leaderboard_report(spark, odd_dir, out_dir=scratch)
    cols = ["label", "attempts", "successes", "success_rate_pct", "rank"]
    assert rows(got, *cols) == sorted(tuple(r[c] for c in cols) for r in exp)
    flags = {r.label: (r.is_best, r.is_worst) for r in got.collect()}
    assert flags[exp[0]["label"]][0] and flags[exp[-1]["label"]][1]
    assert sum(b for b, _ in flags.values()) == 1 and sum(w for _, w in flags.values()) == 1


def test_report_text(spark, odd_dir):
    exp_board = B.board(B.csv_attempts(odd_dir))
    att = B.csv_attempts(odd_dir)
    ov = B.overall(len(att), sum(a["success"] for a in att))
    lines = [f"Overall: total={ov['total']}  success={ov['success']} ({ov['success_pct']}%)  "
             f"fail={ov['fail']} ({ov['fail_pct']}%)"]
    top5 = exp_board[:5]
    for r in top5:
        lines.append(f"- {r['label']:<9}  attempts={r['attempts']:<4}  successes={r['successes']:<4}  "
                     f"rate={r['success_rate_pct']:>5.1f}%")
    lines += ["", "Top-5 Successes (ASCII bars)"]
    mx = max(r["successes"] for r in top5)
    for r in top5:
        bar = "█" * (0 if mx == 0 else int(round(r["successes"] / mx * 40)))
        lines.append(f"{r['label']:<9} | {bar:<40} | {r['successes']} ({r['success_rate_pct']:.1f}%)")
    got = sorted(A.leaderboard_report_text(spark, odd_dir).collect())
    assert [r.line_no for r in got] == list(range(1, len(lines) + 1))
    assert [r.text for r in got] == lines


def test_overall_and_combined(spark, odd_dir):
    csv, js = B.csv_attempts(odd_dir), B.json_attempts(odd_dir)
    got = {r.topic: r.asDict() for r in A.overall_attempt_stats(spark, odd_dir).collect()}
    assert {k: v for k, v in got["evo_attempts_csv"].items() if k != "topic"} == B.overall(len(csv), sum(a["success"] for a in csv))
    assert {k: v for k, v in got["evo_attempts_json"].items() if k != "topic"} == B.overall(len(js), sum(a["success"] for a in js))
    comb = {r.label: r for r in A.combined_leaderboard(spark, odd_dir).collect()}
    exp = B.board(csv + js)
    for r in exp:
        g = comb[r["label"]]
        assert (g.attempts, g.successes, g.success_rate_pct, g.rank) == (r["attempts"], r["successes"], r["success_rate_pct"], r["rank"])
        assert g.csv_attempts + g.json_attempts == g.attempts
    assert len(comb) == len(exp)


def test_spellings_flags_species_days(spark, odd_dir):
    csv, js = B.csv_attempts(odd_dir), B.json_attempts(odd_dir)
    exp = Counter([("evo_attempts_csv", a["fields"][2] or "") for a in csv] + [("evo_attempts_json", a["raw"]) for a in js])
    got = {(r.topic, r.raw): (r.label, r.attempts) for r in A.label_spellings(spark, odd_dir).collect()}
    assert got == {k: (B.label(k[1]), v) for k, v in exp.items()}
    flags = {r.is_valid_text: (r.lines, r.read_as) for r in A.flag_spelling_audit(spark, odd_dir).collect()}
    assert flags == {k: (v, B.flag(k)) for k, v in Counter(a["fields"][4] for a in csv).items()}
    per = defaultdict(list)
    for a in csv:
        per[a["fields"][1] or ""].append(a)
    got = {(r.species, r.label): (r.attempts, r.successes, r.rank) for r in A.leaderboard_by_species(spark, odd_dir).collect()}
    want = {}
    for sp, items in per.items():
        for r in B.board(items):
            want[(sp, r["label"])] = (r["attempts"], r["successes"], r["rank"])
    assert got == want
    days = defaultdict(list)
    for a in csv:
        days[a["timestamp"].astimezone(timezone.utc).date()].append(a)
    got = {(r.day, r.rank): (r.label, r.attempts, r.successes) for r in A.daily_leaderboard_top5(spark, odd_dir).collect()}
    want = {}
    for d, items in days.items():
        for r in B.board(items)[:5]:
            want[(d, r["rank"])] = (r["label"], r["attempts"], r["successes"])
    assert got == want


def test_hourly(spark, odd_dir):
    csv = B.csv_attempts(odd_dir)
    hours = defaultdict(list)
    for a in csv:
        hours[a["timestamp"].astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)].append(a)
    got = {r.hour.replace(tzinfo=timezone.utc): r.asDict() for r in A.hourly_success_rates(spark, odd_dir).collect()}
    assert set(got) == set(hours)
    for h, items in hours.items():
        g = {k: v for k, v in got[h].items() if k != "hour"}
        assert g == B.overall(len(items), sum(a["success"] for a in items))


def test_event_id_runs(spark, odd_dir):
    csv = B.csv_attempts(odd_dir)
    by_part = defaultdict(list)
    for a in csv:
        e = (a["fields"][8] or "").strip()
        if e.lstrip("-").isdigit() and e.count("-") <= 1 and (not e.startswith("-") or len(e) > 1):
            by_part[a["partition"]].append((a["offset"], int(e)))
    want = set()
    for p, items in by_part.items():
        items.sort()
        run = None
        for off, eid in items:
            if run is None or eid <= run["last"]:
                if run:
                    want.add((p, run["start"], run["end"], run["first"], run["last"], run["lines"], run["gaps"]))
                run = {"start": off, "end": off, "first": eid, "last": eid, "lines": 1, "gaps": 0}
            else:
                run["gaps"] += 1 if eid - run["last"] > 1 else 0
                run.update(end=off, last=eid, lines=run["lines"] + 1)
        want.add((p, run["start"], run["end"], run["first"], run["last"], run["lines"], run["gaps"]))
    for bucket in (100_000, 7):
        got = {tuple(r) for r in A.event_id_restarts(spark, odd_dir, bucket_size=bucket).select(
            "partition", "start_offset", "end_offset", "first_event_id", "last_event_id", "lines", "gaps").collect()}
        assert got == want


def test_heavy_labels(spark, odd_dir):
    csv = B.csv_attempts(odd_dir)
    n = len(csv)
    share = {k: v / n for k, v in Counter(a["label"] for a in csv).items()}
    got = {r.label: r.share_estimate for r in A.approx_heavy_labels(spark, odd_dir).collect()}
    for lab, s in share.items():
        if s >= 0.01:
            assert lab in got
        if s < 0.005:
            assert lab not in got
    for lab, est in got.items():
        assert abs(est - share[lab]) <= 0.0025


def test_snapshots_small_ticks(spark, small_dir):
    csv = B.csv_attempts(small_dir)
    tick = 3600
    ticks = sorted({int(a["timestamp"].timestamp() // tick) for a in csv})
    got = defaultdict(dict)
    for r in A.leaderboard_snapshots(spark, small_dir, tick_seconds=tick).collect():
        got[int(r.tick_end.replace(tzinfo=timezone.utc).timestamp()) // tick - 1][r.rank] = (
            r.label, r.attempts, r.successes, r.total, r.success)
    assert sorted(got) == list(range(ticks[0], ticks[-1] + 1))
    for t in range(ticks[0], ticks[-1] + 1):
        seen = [a for a in csv if a["timestamp"].timestamp() // tick <= t]
        b = B.board(seen)[:5]
        tot, suc = len(seen), sum(a["success"] for a in seen)
        assert got[t] == {r["rank"]: (r["label"], r["attempts"], r["successes"], tot, suc) for r in b}


@pytest.mark.parametrize("stretch", [5760, 7, 1])
def test_board_changes_with_late_leaders(spark, stretch):
    # Attempts made up for the test: every label leads at some time, the final leaders only near the end.
    rng = random.Random(3)
    events = [(tick, f"L{rng.randint(tick // 10, tick // 10 + 6)}", rng.random() < 0.5) for tick in range(100, 200) if tick % 7 for _ in range(rng.randint(0, tick // 20))]
    frame = spark.createDataFrame(events, "tick long, label string, success boolean").groupBy("tick", "label").agg(F.count("*").alias("a"), F.count_if("success").alias("s"))
    want = set()
    ticks = sorted({t for t, *_ in events})
    for tick, after in zip(ticks, [*ticks[1:], None]):
        seen = [{"label": x, "success": ok} for t, x, ok in events if t <= tick]
        totals = len(seen), sum(a["success"] for a in seen)
        want |= {(tick, after, r["rank"], r["label"], r["attempts"], r["successes"], *totals) for r in B.board(seen)[:5]}
    assert set(map(tuple, A.board_changes(frame, stretch=stretch).collect())) == want
    assert A.board_changes(frame.where("false")).collect() == []
