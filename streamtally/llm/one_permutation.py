"""Document fingerprints by one-permutation MinHash with packed low-order bits.

All shingle hashes of a text are dealt once into bins; each bin keeps its
smallest hash. Empty bins borrow the value of a full bin, chosen by a hash of
the bin's number and the try (optimal densification). A fingerprint packs the
lowest bits of every bin. Unrelated bins agree by chance, which the estimate of
the likeness corrects.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.batches import code_points, mix, run_starts, slices

BINS_LOG2 = 9
BINS = 1 << BINS_LOG2
BITS = 4
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``words`` words, and the index of its text; shorter texts have one run of all words."""
    points = code_points([t + " " for t in texts])
    inside = ~((points == 32) | ((points >= 9) & (points <= 13)))
    at = np.flatnonzero(inside)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    lengths = np.diff(starts, append=len(at))
    powers = np.concatenate([[np.uint64(1)], np.full(lengths.max(), _ODD)]).cumprod(dtype=np.uint64)
    place = np.arange(len(at)) - np.repeat(starts, lengths)
    word = mix(np.add.reduceat((points[at].astype(np.uint64) + np.uint64(1)) * powers[place], starts))
    of = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), at[starts], side="right")
    n = len(word)
    total = np.zeros(n, np.uint64)
    for j in range(words):
        total[: n - j] = total[: n - j] * _ODD + np.where(of[j:] == of[: n - j], word[j:], np.uint64(0))
        total[n - j:] *= _ODD
    first = np.diff(of, prepend=-1) > 0
    last = np.zeros(n, bool)
    last[: max(0, n - words + 1)] = of[words - 1:] == of[: max(0, n - words + 1)]
    return mix(total[first | last]), of[first | last]


def _densify(bins: np.ndarray) -> None:
    """Fill the empty bins of every row that has a full one."""
    full = bins != EMPTY
    single = full.sum(axis=1) == 1
    bins[single] = bins[single].min(axis=1, keepdims=True)
    full[single] = True
    row, column = np.nonzero(~full & full.any(axis=1, keepdims=True))
    source, tries = bins.copy(), 0
    while len(row):
        tries += 1
        other = (mix(column.astype(np.uint64) * np.uint64(1 << 32) + np.uint64(tries)) & np.uint64(BINS - 1)).astype(np.int64)
        hit = full[row, other]
        bins[row[hit], column[hit]] = source[row[hit], other[hit]]
        row, column = row[~hit], column[~hit]


def fingerprints(texts: list[str], words: int = 5) -> np.ndarray:
    """The low-order bits of all bins, a row of small numbers for each text; 255 throughout for a text without words."""
    hashes, of = shingles(texts, words)
    bins = np.full((len(texts), BINS), EMPTY)
    np.minimum.at(bins.reshape(-1), of * BINS + (hashes >> np.uint64(64 - BINS_LOG2)).astype(np.int64), hashes & np.uint64((1 << (64 - BINS_LOG2)) - 1))
    _densify(bins)
    return np.where(bins == EMPTY, np.uint64(255), bins & np.uint64((1 << BITS) - 1)).astype(np.uint8)


def packed(prints: np.ndarray) -> list[str]:
    """Two bins to a byte, in hexadecimal; empty for a text without words."""
    return ["" if x[0] == 255 else ((x[::2] << BITS) | x[1::2]).tobytes().hex() for x in prints]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles, 0 to 1, row by row. Texts without words are like each other only."""
    chance = 1 / (1 << BITS)
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def edited(text: str, other: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``other``."""
    n = len(text) // 4
    return text[: len(text) - n] + other[:n]


def _in_order_with_next(docs: DataFrame) -> DataFrame:
    """Rows in ranges of ``key``, each range in one partition and ending with a copy of the row that follows it.

    Ranges are found from the ids alone; the texts move once. After the last range comes the first row.
    There are as many ranges as the session has shuffle partitions.
    """
    spark = docs.sparkSession
    keys = docs.select("key").repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "key").groupBy(F.spark_partition_id().alias("range")).agg(F.min("key").alias("low"))
    lows = np.array(sorted(r["low"] for r in keys.collect()), dtype=np.int64)
    shared = spark.sparkContext.broadcast(lows)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, key.to_numpy(), side="right") - 1)

    @F.pandas_udf("boolean")
    def opens_range(key: pd.Series) -> pd.Series:
        return pd.Series(np.isin(key.to_numpy(), shared.value))

    n = max(1, len(lows))
    placed = docs.withColumn("range", range_of("key")).withColumn("opens", opens_range("key"))
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("copy"))
    before = F.struct(((F.col("range") + n - 1) % n).cast("int").alias("range"), F.lit(True).alias("copy"))
    dealt = placed.withColumn("to", F.explode(F.when(F.col("opens"), F.array(own, before)).otherwise(F.array(own))))
    dealt = dealt.select("to.*", "key", "doc_id", "text").repartition(n, "range")
    return dealt.sortWithinPartitions("range", "copy", "key", F.length("text"), F.xxhash64("text"))


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how like they are.

    The edited form has the last quarter of the text replaced by the start of the next document, in order of
    the whole-number ``doc_id``; after the last comes the first. Null ids come first; among equal ids, shorter texts do. A null text is
    empty. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited text and to the next document).
    """
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(key.alias("key"), F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        texts = part["text"].tolist()
        changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
        own, new = fingerprints(texts, words), fingerprints(changed, words)
        out = pd.DataFrame({
            "doc_id": part["doc_id"].iloc[:-1], "n_chars": [len(t) for t in texts[:-1]],
            "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in changed],
            "fingerprint": packed(own[:-1]), "edited_fingerprint": packed(new),
            "near_edited": likeness(own[:-1], new), "near_next": likeness(own[:-1], own[1:])})
        return out[~part["copy"].to_numpy()[:-1]]

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for part in slices(frames):
            part = part if last is None else pd.concat([last, part])
            if len(part) > 1:
                yield compare(part)
            last = part.iloc[-1:]

    kind = docs.schema[doc_id].dataType.simpleString()
    return _in_order_with_next(rows).mapInPandas(pairs, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                                                 "edited_fingerprint string, near_edited double, near_next double")
