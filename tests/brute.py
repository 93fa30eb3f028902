"""Plain-Python versions of the jobs, row by row, used as the expected results in tests."""

from __future__ import annotations

import csv
import json
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq


def load(tables_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()


def once(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def text(value):
    if value is None:
        return None, "null_value"
    try:
        return bytes(value).decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "bad_utf8"


def _no_constants(x):
    raise ValueError(x)


def strict_object(s):
    try:
        o = json.loads(s, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None
    return o if isinstance(o, dict) else None


def csv_line(value):
    """(status, fields) for a CSV attempt message."""
    s, reason = text(value)
    if reason:
        return reason, None
    line = s.rstrip("\r\n")
    if not line.strip():
        return "blank", None
    try:
        fields = next(csv.reader([line]))
    except csv.Error:
        return "newline", None
    return "ok", (fields + [None] * 9)[:9]


def label(raw) -> str:
    s = (raw or "").strip().lower()
    return s[:1].upper() + s[1:]


def match_key(s) -> str:
    return (s or "").strip().casefold()


def flag(s) -> bool:
    return s is not None and s.strip().lower() in {"1", "true", "t", "yes", "y"}


def rate_pct(part: int, whole: int) -> float:
    if whole == 0:
        return 0.0
    return round(Fraction(part * 100, whole), 1).__float__()


def overall(total: int, success: int) -> dict:
    q = success * 100.0 / total if total else 0.0
    return {
        "total": total, "success": success, "fail": total - success,
        "success_pct": round(q, 1) if total else 0.0,
        "fail_pct": round(100.0 - q, 1) if total else 0.0,
    }


def csv_attempts(tables_dir: str) -> list[dict]:
    out = []
    for r in once(load(tables_dir, "evo_csv_topic")):
        st, f = csv_line(r["value"])
        if st == "ok":
            out.append({**r, "fields": f, "label": label(f[2]), "success": flag(f[4])})
    return out


def truthy(o: dict, key: str) -> bool:
    return bool(o.get(key, False))


def json_attempts(tables_dir: str) -> list[dict]:
    out = []
    for r in once(load(tables_dir, "evo_json_topic")):
        s, reason = text(r["value"])
        o = strict_object(s) if s is not None else None
        if o is None:
            continue
        ce = o.get("chosen_evolution", "")
        if not (ce is None or isinstance(ce, str)):
            continue
        if o.get("event") != "evolution_attempt":
            continue
        out.append({**r, "obj": o, "raw": str(ce), "label": label(str(ce)), "success": truthy(o, "is_valid")})
    return out


def board(attempts: list[dict]) -> list[dict]:
    agg = defaultdict(lambda: [0, 0])
    for a in attempts:
        agg[a["label"]][0] += 1
        agg[a["label"]][1] += 1 if a["success"] else 0
    rows = [{"label": k, "attempts": v[0], "successes": v[1], "success_rate_pct": rate_pct(v[1], v[0])}
            for k, v in agg.items()]
    rows.sort(key=lambda r: (-r["successes"], -r["attempts"], r["label"].encode("utf-8")))
    for i, r in enumerate(rows):
        r["rank"] = i + 1
    return rows


def chat_accepted(tables_dir: str) -> list[dict]:
    out = []
    for r in once(load(tables_dir, "chat_topic")):
        s, reason = text(r["value"])
        o = strict_object(s) if s is not None else None
        if o is None:
            continue
        a = o.get("author", "unknown")
        if a is None or isinstance(a, str):
            author = a
        elif isinstance(a, int) and not isinstance(a, bool):
            author = str(a)
        else:
            continue
        m = o.get("message")
        out.append({**r, "author": author, "message": m if isinstance(m, str) else None})
    return out


def kept_readings(tables_dir: str) -> list[dict]:
    out = []
    for r in once(load(tables_dir, "smoker_topic")):
        s, reason = text(r["value"])
        o = strict_object(s) if s is not None else None
        if o is None or o.get("temperature") is None or o.get("timestamp") is None:
            continue
        t = o["temperature"]
        if isinstance(t, bool) or not isinstance(t, (int, float)):
            continue
        ts = o["timestamp"]
        out.append({**r, "smoker": None if r["key"] is None else bytes(r["key"]).decode("utf-8"),
                    "temperature": float(t),
                    "reading_ts": ts if isinstance(ts, str) else json.dumps(ts, separators=(",", ":"))})
    out.sort(key=lambda r: (r["partition"], r["offset"]))
    return out


def series(readings: list[dict]) -> dict:
    by = defaultdict(list)
    for r in readings:
        by[r["smoker"]].append(r)
    return by


def windows(readings: list[dict], size: int = 5):
    """Yield (reading, window values) for every kept reading, in series order."""
    for _, rows in series(readings).items():
        for i, r in enumerate(rows):
            yield r, [x["temperature"] for x in rows[max(0, i - size + 1): i + 1]]


def counter(items) -> Counter:
    return Counter(items)
