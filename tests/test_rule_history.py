"""Rules in force and learned rules against row-by-row Python versions."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

import brute as B
from streamtally.plans import draws as D


def in_force(history, draw):
    lines = [r for r in history if r["evolution"] is not None and r["effective_from"] is not None and draw["drawn_at"] is not None
             and B.match_key(r["evolution"]) == B.match_key(draw["chosen_evolution"]) and r["effective_from"] <= draw["drawn_at"]]
    line = min(lines, key=lambda r: (-r["effective_from"].timestamp(), r["line_no"]), default=None)
    if draw["drawn_at"] is None:
        return None, None, None, None
    if line is None:
        return None, None, None, False
    wanted = B.match_key(line["correct_action"])
    return line["line_no"], line["effective_from"], line["correct_action"], wanted != "" and wanted == B.match_key(draw["chosen_action"])


def checked(rows):
    return {r.draw_id: (r.rule_line, r.effective_from and r.effective_from.timestamp(), r.expected_action, r.is_valid) for r in rows}


def expected(history, draws):
    found = {d["draw_id"]: in_force(history, d) for d in draws}
    return {k: (n, at and at.timestamp(), action, ok) for k, (n, at, action, ok) in found.items()}


def test_rules_in_force(spark, odd_dir):
    history, draws = B.load(odd_dir, "evo_rule_history"), B.load(odd_dir, "evo_draws")
    want = expected(history, draws)
    assert checked(D.attempt_check_in_force(spark, odd_dir).collect()) == want
    assert {v[3] for v in want.values()} == {True, False, None}


@pytest.mark.parametrize("period", ["hour", "month"])
def test_rules_replaced_withdrawn_and_tied(spark, period):
    # Rules and draws made up for the test.
    t = datetime(2026, 3, 2, 12)
    hour = timedelta(hours=1)
    history = [(1, "Ash", "run", t), (2, " ash ", "swim", t), (3, "ASH", "", t + 30 * hour), (4, "ash", "fly", t + 31 * hour), (5, "ash", "fly", t + 31 * hour),
               (6, None, "run", t), (7, "Elm", "run", None), (8, "oak", "rest", t + 900 * hour), (9, "", "nap", t - 900 * hour)]
    draws = [(i, t + hours * hour if hours is not None else None, evolution, action) for i, (hours, evolution, action) in enumerate(
        [(-1, "ash", "run"), (0, "ash", "RUN"), (0, "Ash", "swim"), (30, "ash", ""), (30.5, "ash", "run"), (31, "ASH", "fly"), (800, "ash", "fly"),
         (None, "ash", "fly"), (5, "elm", "run"), (5, "oak", "rest"), (5, None, "nap"), (5, "fir", None)])]
    names = (["line_no", "evolution", "correct_action", "effective_from"], ["draw_id", "drawn_at", "chosen_evolution", "chosen_action"])
    history, draws = ([dict(zip(n, r)) for r in rows] for n, rows in zip(names, (history, draws)))
    frames = (spark.createDataFrame([tuple(d.values()) for d in draws], "draw_id long, drawn_at timestamp, chosen_evolution string, chosen_action string"),
              spark.createDataFrame([tuple(h.values()) for h in history], "line_no long, evolution string, correct_action string, effective_from timestamp"))
    assert checked(D.check_in_force(*frames, period).collect()) == expected(history, draws)
    assert D.check_in_force(frames[0].where("false"), frames[1]).collect() == []
    assert {v for _, *v in map(tuple, D.check_in_force(frames[0], frames[1].where("false")).select("draw_id", "is_valid").collect()) for v in v} == {False, None}


def test_rules_learned_from_attempts(spark, odd_dir):
    tried, won = Counter(), defaultdict(Counter)
    attempts = [(a["fields"][2], a["fields"][3], a["success"]) for a in B.csv_attempts(odd_dir)]
    attempts += [(a["obj"].get("chosen_evolution"), a["obj"].get("chosen_action"), a["success"]) for a in B.json_attempts(odd_dir)]
    for evolution, action, success in attempts:
        if action is None or isinstance(action, str):
            key = B.match_key(evolution)
            tried[key] += 1
            won[key][B.match_key(action)] += success
    rules = {}
    for r in sorted(B.load(odd_dir, "evo_rules"), key=lambda r: -r["line_no"]):
        if r["evolution"] is not None:
            rules[B.match_key(r["evolution"])] = B.match_key(r["correct_action"])
    want = set()
    for key, actions in won.items():
        if sum(actions.values()):
            best = min(actions, key=lambda a: (-actions[a], a.encode()))
            want.add((key, tried[key], sum(actions.values()), best, actions[best], rules.get(key), rules.get(key) == best))
    assert set(map(tuple, D.rules_from_attempts(spark, odd_dir).collect())) == want
