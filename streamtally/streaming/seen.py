"""Dropping records that were delivered before, with a state that stays small.

Topics deliver a record again after a restart. Remembering every position costs a row of state for each record, for
ever. Positions arrive almost without gaps, though, so the positions seen so far are a few intervals. Each key of the
state holds those of one stretch of a partition: a stretch that arrived whole is a single interval. The state thus grows
with the gaps, and a busy partition spreads over as many tasks as it has stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Positions that share a key of the state.
STRETCH = 100_000


def covered(positions: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether each position lies in one of the intervals ``first`` to ``last`` (ascending and apart)."""
    if not len(first):
        return np.zeros(len(positions), dtype=bool)
    at = np.searchsorted(first, positions, side="right") - 1
    return (at >= 0) & (positions <= last[at])


def merged(positions: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The intervals together with further positions; intervals that touch become one."""
    first, last = np.concatenate([first, positions]), np.concatenate([last, positions])
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    starts = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1] + 1])[:len(first)])
    return first[starts], reach[np.append(starts[1:], len(first)) - 1] if len(first) else reach


def once_per_position(stream: DataFrame, by: list[Column], position: Column, stretch: int = STRETCH) -> DataFrame:
    """The rows of ``stream`` whose ``position`` hasn't come before within ``by``, across batches and restarts.

    Positions are whole numbers and never null. Of several rows with one position, one stays.
    """
    names = stream.columns

    def keep_new(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, last = (np.array(x, dtype=np.int64) for x in (state.get if state.exists else ([], [])))
        for frame in frames:
            frame = frame.drop_duplicates("_position")
            frame = frame[~covered(frame["_position"].to_numpy(), first, last)]
            first, last = merged(frame["_position"].to_numpy(), first, last)
            yield frame[names]
        state.update((first.tolist(), last.tolist()))

    keys = [c.alias(f"_by{i}") for i, c in enumerate(by)]
    rows = stream.select("*", *keys, position.cast("long").alias("_position")).withColumn("_stretch", F.floor(F.col("_position") / stretch))
    return rows.groupBy(*[f"_by{i}" for i in range(len(by))], "_stretch").applyInPandasWithState(
        keep_new, stream.schema, "first array<long>, last array<long>", "append", GroupStateTimeout.NoTimeout)
