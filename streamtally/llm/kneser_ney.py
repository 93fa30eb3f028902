"""Text quality by an interpolated modified Kneser-Ney model of word 3-grams, and by how much a text repeats itself.

The model is trained on trusted documents. All its counts stay rows of tables
that grow with the text: the probability of every word comes from joins of these
tables on the 3-gram, its contexts and its shorter endings, and is summed up per
document. One trusted document in five is not counted: the model knows the
others by heart, so only texts new to it tell what is usual.

A word repeated over and over can be as probable as good text, so the 3-grams
that a text has more than once count as well. Each language has its own limits,
quantiles of its trusted documents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.batches import code_points, mix, run_starts, slices

ORDER = 3
#: A word that the model has never seen is one of so many.
VOCABULARY = 1 << 20
#: Scripts that put no spaces between words; each of their characters is a word.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0xABFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
SPACE, LETTER, DIGIT, SIGN, LONE = range(5)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    groups = {"L": LETTER, "M": LETTER, "N": DIGIT, "Z": SPACE, "C": SPACE}
    kinds = np.array([groups.get(unicodedata.category(chr(i))[0], SIGN) for i in range(0x110000)], dtype=np.int8)
    for first, last in UNSPACED:
        part = kinds[first : last + 1]
        part[part == LETTER] = LONE
    return kinds


def three_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word the two words before it, packed, and the word itself; and the number of words of each text.

    Runs of letters, of digits and of other signs are words, known by a hash of 32 bits. Numbers of as many
    digits are alike. Two zeros stand before a text.
    """
    points = code_points([t + "\n" for t in texts])
    kind = _kinds()[points]
    first = (kind != SPACE) & ((kind != np.concatenate([[SPACE], kind[:-1]])) | (kind == LONE))
    starts, of = np.flatnonzero(first), np.cumsum(first) - 1
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    n_words = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int32), n_words
    inside = np.flatnonzero(kind != SPACE)
    place = inside - starts[of[inside]]
    chars = mix(np.where(kind[inside] == DIGIT, 48, points[inside]).astype(np.uint64) + np.uint64(1) + (place.astype(np.uint64) << np.uint64(21)))
    words = mix(np.add.reduceat(chars, np.searchsorted(inside, starts))) >> np.uint64(32)
    # Two zeros in front of each text.
    at = np.arange(len(words)) + 2 * (np.repeat(np.arange(len(texts)), n_words) + 1)
    padded = np.zeros(len(words) + 2 * len(texts), dtype=np.uint64)
    padded[at] = words
    return (padded[at - 2] << np.uint64(32) | padded[at - 1]).view(np.int64), words.astype(np.uint32).view(np.int32), n_words


def _before(words: int) -> Column:
    """The last ``words`` words of a packed context."""
    return F.col("before").bitwiseAND(F.lit([0, (1 << 32) - 1, -1][words]).cast("long"))


def _discounts(counts: DataFrame) -> list[float]:
    """What to take off counts of 1, 2 and 3 or more, from the numbers of counts of 1 to 4."""
    seen = {r["n"]: r["grams"] for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("grams")).collect()}
    n = [seen.get(i, 0) or 1 for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(i + 0.9, max(0.1, i + 1 - (i + 2) * y * n[i + 1] / n[i])) for i in range(3)]


def gram_scores(grams: DataFrame, trusted: DataFrame) -> DataFrame:
    """``grams`` with ``score``, the natural logarithm of the probability of ``word`` after ``before``.

    ``trusted`` has ``before``, ``word`` and their count ``n``. Shorter endings are counted by the different words
    before them, and each order is interpolated with the next shorter one, the shortest with equal chances.
    """
    levels, counts = [], trusted
    for size in range(ORDER, 0, -1):
        levels.append((size, counts))
        counts = counts.select(_before(max(size - 2, 0)).alias("before"), "word").groupBy("before", "word").agg(F.count("*").alias("n"))
    scored = grams.withColumn("_p", F.lit(1.0 / VOCABULARY))
    for size, counts in reversed(levels):
        one, two, more = _discounts(counts)
        off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        around = counts.groupBy(F.col("before").alias("_context")).agg(F.sum("n").alias("_total"), F.sum(off).alias("_held"))
        known = counts.select(F.col("before").alias("_context"), "word", (F.col("n") - off).alias("_left"))
        if size == 1:  # all words have the same, empty context
            known, around = known.drop("_context"), F.broadcast(around)
        scored = scored.withColumn("_context", _before(size - 1)).join(known, ["word"] if size == 1 else ["_context", "word"], "left").join(around, "_context", "left")
        p = (F.coalesce("_left", F.lit(0.0)) + F.col("_held") * F.col("_p")) / F.col("_total")
        scored = scored.select(*grams.columns, F.coalesce(p, F.col("_p")).alias("_p"))
    return scored.select(*grams.columns, F.log("_p").alias("score"))


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in slices(frames, chars=4_000_000):
        before, word, _ = three_grams(part["text"].tolist())
        yield pd.DataFrame({"before": before, "word": word})


def _list_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The different 3-grams of each text and how often it has them."""
    for part in slices(frames):
        before, word, n_words = three_grams(part["text"].tolist())
        of = np.repeat(np.arange(len(part)), n_words)
        order = np.lexsort((word, before, of))
        before, word, of = before[order], word[order], of[order]
        new = np.ones(len(of), bool)
        new[1:] = (before[1:] != before[:-1]) | (word[1:] != word[:-1]) | (of[1:] != of[:-1])
        firsts = np.flatnonzero(new)
        times = np.diff(firsts, append=len(of)).astype(np.int32)
        ends = np.cumsum(np.bincount(of[firsts], minlength=len(part)))[:-1]
        lists = {k: np.split(v, ends) for k, v in (("before", before[firsts]), ("word", word[firsts]), ("times", times))}
        yield part[["doc_id", "lang"]].assign(words=n_words, **lists)


def score_quality(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  quantile: float = 0.99, margin: float = 1.1, prior: int = 40) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` per word and ``kept`` for every row of ``docs``.

    ``trusted`` holds the ids of the documents to learn from. A document is kept if its perplexity, and its number of
    words per different 3-gram, are at most ``margin`` times the ``quantile`` of the trusted documents of its language
    that the model has not counted; a language without any is held to that of all. ``prior`` words of average text are
    added to each document, so that a few odd words don't condemn a short text. A text without words has no
    perplexity and is not kept. Without trusted documents all other texts are kept.
    """
    ids = trusted.select(F.col(trusted.columns[0]).alias("doc_id")).where("doc_id is not null").distinct()
    ids = ids.withColumn("counted", F.crc32(F.concat(F.lit("counted"), F.col("doc_id").cast("string"))) % 5 != 0)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = rows.join(ids.where("counted"), "doc_id", "left_semi").select("text").mapInPandas(_count, "before long, word int").groupBy("before", "word").agg(F.count("*").alias("n")).checkpoint()

    kind = docs.schema[doc_id].dataType.simpleString()
    listed = rows.mapInPandas(_list_grams, f"doc_id {kind}, lang string, words long, before array<long>, word array<int>, times array<int>")
    listed = listed.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    grams = listed.select("row", F.explode(F.arrays_zip("before", "word", "times")).alias("g")).select("row", "g.*")
    scores = gram_scores(grams, counts).groupBy("row").agg(F.sum(F.col("score") * F.col("times")).alias("score"))
    sums = listed.select("row", "doc_id", "lang", "words", F.size("before").alias("different")).join(scores, "row", "left").join(ids, "doc_id", "left").checkpoint()

    # Texts that are counted tell what is usual only if there are no others.
    known = sums.where("counted is not null and words > 0")
    fresh = known.where("not counted")
    known = known if fresh.isEmpty() else fresh
    usual = known.agg(F.sum("score") / F.sum("words")).first()[0] or 0.0
    judged = lambda x: x.withColumns({"perplexity": F.when(F.col("words") > 0, F.exp(-(F.col("score") + prior * usual) / (F.col("words") + prior))),
                                      "repeats": (F.col("words") + prior) / (F.col("different") + prior)})
    most = [(F.percentile_approx(c, quantile, 10_000) * margin).alias(f"most_{c}") for c in ("perplexity", "repeats")]
    limits = judged(known).where("lang is not null").groupBy("lang").agg(*most)
    overall = judged(known).agg(*most).first()
    fits = [F.col(c) <= F.coalesce(f"most_{c}", F.lit(overall[f"most_{c}"] or float("inf"))) for c in ("perplexity", "repeats")]
    return judged(sums).join(limits, "lang", "left").select("doc_id", "lang", "perplexity", F.coalesce(fits[0] & fits[1], F.lit(False)).alias("kept"))
