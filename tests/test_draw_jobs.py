"""Rules and draws jobs against row-by-row Python versions."""

from collections import Counter, defaultdict

import brute as B
from streamtally.plans import draws as D


def first_rules(tables):
    best = {}
    for r in B.load(tables, "evo_rules"):
        if r["evolution"] is None:
            continue
        k = B.match_key(r["evolution"])
        if k not in best or r["line_no"] < best[k]["line_no"]:
            best[k] = r
    return best


def check(rules, evo, act):
    r = rules.get(B.match_key(evo))
    if r is None:
        return None, False
    ek = B.match_key(r["correct_action"])
    return r, ek != "" and ek == B.match_key(act)


def test_rule_check_and_rollups(spark, odd_dir):
    rules = first_rules(odd_dir)
    draws = B.load(odd_dir, "evo_draws")
    got = {r.draw_id: (r.evolution_key, r.rule_line, r.expected_action, r.is_valid)
           for r in D.attempt_rule_check(spark, odd_dir).collect()}
    assert len(got) == len(draws)
    for d in draws:
        r, ok = check(rules, d["chosen_evolution"], d["chosen_action"])
        assert got[d["draw_id"]] == (B.match_key(d["chosen_evolution"]), r and r["line_no"], r and r["correct_action"], ok)
    agg = defaultdict(lambda: [0, 0])
    for d in draws:
        k = B.match_key(d["chosen_action"])
        agg[k][0] += 1
        agg[k][1] += check(rules, d["chosen_evolution"], d["chosen_action"])[1]
    order = sorted(agg, key=lambda k: (-agg[k][1], -agg[k][0], k.encode()))
    got = {r.action_key: (r.attempts, r.valid, r.valid_pct, r.rank) for r in D.action_success_rollup(spark, odd_dir).collect()}
    assert got == {k: (agg[k][0], agg[k][1], B.rate_pct(agg[k][1], agg[k][0]), order.index(k) + 1) for k in agg}
    known = {B.match_key(r["evolution"]) for r in B.load(odd_dir, "evo_rules") if r["evolution"] is not None}
    unk = defaultdict(list)
    for d in draws:
        k = B.match_key(d["chosen_evolution"])
        if k not in known:
            unk[k].append(d)
    got = {r.evolution_key: (r.draws, r.spellings, r.first_draw_id) for r in D.unknown_label_attempts(spark, odd_dir).collect()}
    assert got == {k: (len(v), len({d["chosen_evolution"] for d in v}), min(d["draw_id"] for d in v)) for k, v in unk.items()}


def test_pool_and_audit(spark, odd_dir):
    rows = B.load(odd_dir, "evo_rules")
    first = {}
    for r in sorted(rows, key=lambda r: r["line_no"]):
        first.setdefault(r["evolution"], r)
    want = {r["correct_action"] for r in first.values() if r["correct_action"] is not None} | set(D.EXTRA_ACTIONS)
    assert {r.action for r in D.action_pool(spark, odd_dir).collect()} == want
    groups = defaultdict(list)
    for r in rows:
        groups[None if r["evolution"] is None else B.match_key(r["evolution"])].append(r)
    got = {r.evolution_key: r for r in D.rule_table_audit(spark, odd_dir).collect()}
    for k, rs in groups.items():
        g = got[k]
        f = min(rs, key=lambda r: r["line_no"])
        acts = {B.match_key(r["correct_action"]) for r in rs}
        assert (g.lines, g.distinct_actions, g.first_line, g.kept_action) == (len(rs), len(acts), f["line_no"], f["correct_action"])
        assert g.conflicting == (len(acts) > 1)
        assert g.blank_action == ((f["correct_action"] or "").strip() == "")


def test_sequence(spark, odd_dir):
    from streamtally.plans.draws import read_draws, with_sequence
    ids = sorted(d["draw_id"] for d in B.load(odd_dir, "evo_draws"))
    draws = read_draws(spark, odd_dir).select("draw_id")
    outlier = spark.createDataFrame([(-(2**62),)], "draw_id long")
    for rows, want in ((draws, ids), (draws.unionByName(outlier), [-(2**62), *ids])):
        assert {r.draw_id: r.seq for r in with_sequence(rows).collect()} == {d: i for i, d in enumerate(want)}


def test_validity_disagreement(spark, odd_dir):
    rules = first_rules(odd_dir)
    want = set()
    for a in B.json_attempts(odd_dir):
        o = a["obj"]
        evo, act = o.get("chosen_evolution"), o.get("chosen_action")
        if not (act is None or isinstance(act, str)):
            continue
        _, ok = check(rules, evo or "", act or "")
        if ok != a["success"]:
            want.add((a["partition"], a["offset"], B.match_key(evo), B.match_key(act), a["success"], ok))
    got = {tuple(r) for r in D.validity_disagreement(spark, odd_dir).collect()}
    assert got == want


def test_redact(spark, odd_dir):
    from streamtally.plans.logs import redact_log_messages
    got = {r.record_id: r.message for r in redact_log_messages(spark, odd_dir).collect()}
    for r in B.load(odd_dir, "app_log"):
        m = r["message"]
        for s, rep in ((r["os_user"], "USER"), (r["home_dir"], "~"), (r["work_dir"], "PROJECT_ROOT"), ("\\", "/")):
            if s:
                m = m.replace(s, rep)
        assert got[r["record_id"]] == m
        assert "\\" not in got[r["record_id"]]


def test_validity_drift_daily(spark, odd_dir):
    from datetime import timezone
    rules = first_rules(odd_dir)
    days = defaultdict(lambda: [0, 0, 0, 0])
    for a in B.json_attempts(odd_dir):
        o = a["obj"]
        act = o.get("chosen_action")
        if not (act is None or isinstance(act, str)):
            continue
        _, ok = check(rules, o.get("chosen_evolution") or "", act or "")
        d = days[a["timestamp"].astimezone(timezone.utc).date()]
        d[0] += 1
        d[1] += a["success"]
        d[2] += ok
        d[3] += ok != a["success"]
    got = {r.day: (r.attempts, r.claimed, r.checked, r.disagreements, r.disagreement_pct)
           for r in D.validity_drift_daily(spark, odd_dir).collect()}
    assert got == {k: (v[0], v[1], v[2], v[3], B.rate_pct(v[3], v[0])) for k, v in days.items()}


def test_publish_messages(spark, odd_dir, scratch):
    import csv
    import json
    from streamtally.plans.publish import attempts_publish_csv, attempts_publish_json
    rules = first_rules(odd_dir)
    draws = {d["draw_id"]: d for d in B.load(odd_dir, "evo_draws")}
    order = sorted(draws)
    for fmt, job in (("csv", attempts_publish_csv), ("json", attempts_publish_json)):
        got = job(spark, odd_dir, out_dir=f"{scratch}/{fmt}").collect()
        assert sorted(r.event_id for r in got) == list(range(len(draws)))
        for r in got:
            d = draws[r.draw_id]
            rule, ok = check(rules, d["chosen_evolution"], d["chosen_action"])
            assert r.event_id == order.index(r.draw_id)
            assert r.is_valid == ok
            assert r.expected_action == (None if rule is None else (rule["correct_action"] or ""))
            text = bytes(r.value).decode("utf-8")
            if fmt == "csv":
                f = next(csv.reader([text]))
                assert len(f) == 9 and "\n" not in text.rstrip("\n") or "\n" in (d["chosen_action"] or "")
                assert f[0] == "evolution_attempt" and f[2] == (d["chosen_evolution"] or "")
                assert f[3] == (d["chosen_action"] or "") and f[4] == ("True" if ok else "False")
                assert f[8] == str(r.event_id)
            else:
                o = json.loads(text)
                assert set(o) == {"event", "species", "chosen_evolution", "chosen_action", "is_valid",
                                  "message", "author", "ts", "event_id"}
                assert o["chosen_action"] == d["chosen_action"] and o["is_valid"] is ok
                assert o["event_id"] == r.event_id
    assert spark.read.parquet(f"{scratch}/csv/topic").count() == len(draws)
