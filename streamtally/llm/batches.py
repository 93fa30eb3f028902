"""Helpers for functions that Spark runs over Arrow batches of texts."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.session import new_run_dir


def row_key(doc_id: str, text: str) -> Column:
    """A number for an id together with its text, to join results back to rows whose ids may repeat."""
    return F.xxhash64(F.col(doc_id), F.coalesce(F.col(text), F.lit("")))


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read back, so that Spark knows their size when it plans a join."""
    path = new_run_dir(rows.sparkSession, "stored")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def release_memory() -> None:
    """Give memory back to the system that the task no longer uses.

    Spark keeps Python workers for later tasks, and freed memory would stay with them beside that of the next job.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim is not None:
        trim(0)


def slices(frames: Iterator[pd.DataFrame], text: str = "text", chars: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """Cut each batch into runs of rows with about ``chars`` characters, so that arrays over them stay small.

    Null texts become empty. A longer text makes a run of its own.
    """
    for frame in frames:
        frame[text] = frame[text].fillna("")
        ends = np.cumsum(frame[text].str.len().to_numpy(dtype=np.int64)) // chars
        for _, part in frame.groupby(ends, sort=False):
            yield part


def code_points(texts: list[str]) -> np.ndarray:
    """The code points of all texts, one after another."""
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Where each of the runs of these lengths starts."""
    return np.cumsum(lengths) - lengths


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys over all 64-bit values (the finalizer of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
