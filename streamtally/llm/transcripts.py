"""Chat transcripts as plain text, parsed into turns with roles.

Each line of a transcript is in a state: the first or a later line of a role's
turn. A hidden Markov model tells how states follow each other and how they
look: which speaker marker a line starts with, whether an empty line stands
before it, how long it is and how it ends. Viterbi's algorithm recovers the most
likely states, so turns are found even where markers are missing. The turns are
then written in one canonical form.

The model is counted from labelled transcripts by Spark. It has a number for
each role, marker and feature; rare markers, such as the names of people, are
counted as one. A marker is taken off a turn where the counts say that such
markers open turns rather than stand within them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.batches import slices

#: An optional time, then a name or a heading, then a colon or a bracket; or quote signs.
MARKER = re.compile(r"\s{0,8}(?:\[[\d:. -]{1,20}\]\s?)?(?:(?:#{1,6}\s?|\*\*|<\|?|\[)?([^\W\d_][\w.'-]*+)(?:\s?\*\*)?(?::(?:\*\*)?|\|?>|\])(?:\s|$)|(>)\s)")
ONCE = ("start", "next")


def line_features(line: str, after_gap: bool) -> tuple[str, str]:
    """The speaker marker of a line in lower case (empty without one), and how the line looks otherwise."""
    found = MARKER.match(line)
    size = min(3, len(line) // 60)
    return (found[1] or found[2]).lower() if found else "", f"{int(after_gap)}{size}{line.rstrip()[-1:] if line.rstrip()[-1:] in '?.:' else ''}"


def _lines(text: str) -> list[tuple[str, bool]]:
    """The lines that hold something, and whether an empty one stands before each."""
    lines = text.split("\n")
    return [(x, i > 0 and not lines[i - 1].strip()) for i, x in enumerate(lines) if x.strip()]


@dataclass(frozen=True)
class TurnModel:
    """Logarithms of chances; the last marker and the last look stand for all that are not listed together."""

    roles: list[str]
    follow: np.ndarray
    markers: dict[str, int]
    marker: np.ndarray
    looks: dict[str, int]
    look: np.ndarray

    def opens_turn(self, marker: str, state: int) -> bool:
        """Whether a marker at the start of this state's role is more likely than within its turns."""
        own = self.marker[self.markers.get(marker, len(self.markers))]
        return bool(own[state - state % 2] > own[state - state % 2 + 1])

    def states(self, lines: list[tuple[str, bool]]) -> list[int]:
        """The most likely state of each line: twice the role's number, plus one for later lines of a turn."""
        if not lines or not self.roles:
            return [0] * len(lines)
        seen = [line_features(*x) for x in lines]
        chances = (self.marker[[self.markers.get(m, len(self.markers)) for m, _ in seen]]
                   + self.look[[self.looks.get(x, len(self.looks)) for _, x in seen]])
        best, back = self.follow[-1] + chances[0], []
        for own in chances[1:]:
            ways = best[:, None] + self.follow[:-1]
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + own
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def fit_turn_model(transcripts: DataFrame, text: str = "text", turns: str = "turns", most_markers: int = 1000) -> TurnModel:
    """Count the model from transcripts whose ``turns`` (array of role and number of lines with text) are known.

    Transcripts with a null text or null turns are left out. The ``most_markers`` most frequent markers are told
    apart, and all others count as one.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames):
            seen: dict[tuple, int] = defaultdict(int)
            for t, known in zip(part["text"], part["turns"]):
                states = [(x["role"], ONCE[i > 0]) for x in known for i in range(x["lines"])]
                before = ("", "")
                for state, line in zip(states, _lines(t)):
                    marker, look = line_features(*line)
                    seen[("follow", *state, *before)] += 1
                    seen[("marker", *state, marker, "")] += 1
                    seen[("look", *state, look, "")] += 1
                    before = state
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["kind", "role", "place", "value", "other", "n"])

    rows = transcripts.select(F.col(text).alias("text"), F.col(turns).alias("turns")).where("text is not null and turns is not null")
    counts = rows.mapInPandas(count, "kind string, role string, place string, value string, other string, n long")
    counts = counts.where("role is not null").groupBy("kind", "role", "place", "value", "other").agg(F.sum("n").alias("n")).checkpoint()
    common = counts.where("kind = 'marker'").groupBy("value").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "value").limit(most_markers)
    markers = {r["value"]: i for i, r in enumerate(common.collect())}
    told_apart = counts.join(F.broadcast(common.select(F.col("value").alias("_common"))), F.col("value") == F.col("_common"), "left")
    value = F.when((F.col("kind") != "marker") | F.col("_common").isNotNull(), F.col("value"))
    known = told_apart.groupBy("kind", "role", "place", value.alias("value"), "other").agg(F.sum("n").alias("n")).collect()
    roles = sorted({r["role"] for r in known})
    looks = {x: i for i, x in enumerate(sorted({r["value"] for r in known if r["kind"] == "look"}))}
    state = {(role, place): 2 * i + j for i, role in enumerate(roles) for j, place in enumerate(ONCE)}
    size = len(state)
    tables = {"follow": np.full((size + 1, size), 0.1), "marker": np.full((len(markers) + 1, size), 0.1), "look": np.full((len(looks) + 1, size), 0.1)}
    for r in known:
        row = state.get((r["value"], r["other"]), size) if r["kind"] == "follow" else looks[r["value"]] if r["kind"] == "look" else markers.get(r["value"], len(markers))
        tables[r["kind"]][row, state[r["role"], r["place"]]] += r["n"]
    if size:
        # A later line belongs to the turn that is open.
        for (a, _), i in state.items():
            for (b, place), j in state.items():
                if place == "next" and a != b:
                    tables["follow"][i, j] = 1e-9
        tables["follow"][-1, 1::2] = 1e-9
    follow = np.log(tables["follow"] / np.maximum(tables["follow"].sum(axis=1, keepdims=True), 1e-9))
    seen = [np.log(tables[k] / np.maximum(tables[k].sum(axis=0), 1e-9)) for k in ("marker", "look")]
    return TurnModel(roles, follow, markers, seen[0], looks, seen[1])


def parse_transcripts(transcripts: DataFrame, model: TurnModel, conv_id: str = "conv_id", text: str = "text") -> DataFrame:
    """``conv_id``, ``roles``, ``turns`` (texts without markers) and ``chat`` for every transcript.

    ``chat`` has each turn as ``<|role|>``, its text and ``<|end|>``, a line each. Null and empty transcripts
    have no turns and an empty ``chat``. Repeated ids stay apart.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for part in slices(frames):
            rows = []
            for t in part["text"]:
                roles, turns = [], []
                lines = _lines(t)
                for state, (line, _) in zip(model.states(lines), lines):
                    if state % 2 == 0 or not turns:
                        roles.append(model.roles[state // 2] if model.roles else "unknown")
                        found = MARKER.match(line)
                        marked = found and model.roles and model.opens_turn((found[1] or found[2]).lower(), state)
                        turns.append([line[found.end():] if marked else line])
                    else:
                        turns[-1].append(line)
                texts = ["\n".join(x).strip() for x in turns]
                rows.append((roles, texts, "\n".join(f"<|{r}|>\n{x}\n<|end|>" for r, x in zip(roles, texts))))
            yield pd.DataFrame(rows, columns=["roles", "turns", "chat"]).assign(conv_id=part["conv_id"].to_numpy())[["conv_id", "roles", "turns", "chat"]]

    rows = transcripts.select(F.col(conv_id).alias("conv_id"), F.col(text).alias("text"))
    return rows.mapInPandas(parse, f"conv_id {transcripts.schema[conv_id].dataType.simpleString()}, roles array<string>, turns array<string>, chat string")
