"""Language identification with one bit-sliced Bloom filter for all languages.

Every language has a Bloom filter of its character trigrams. The filters are
stored sliced: slot ``i`` holds one bit per language, so looking up a trigram
reads one word per hash function and the AND of the words names all languages
that contain it. A document's language is the one whose bit is set most often,
after the share expected from false positives is taken off.

The trigram counts come from all training documents. The filter has a fixed
number of slots, which bounds what is sent to the driver and to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.batches import code_points, mix, release_memory, run_starts, slices

UNKNOWN = "und"
WORD_BITS = 62


@dataclass(frozen=True)
class LanguageFilter:
    """``masks[w, i]`` holds the bits of languages ``62 w`` to ``62 w + 61`` in slot ``i``."""

    languages: list[str]
    masks: np.ndarray
    hashes: int

    @cached_property
    def false_positives(self) -> np.ndarray:
        """Chance that a trigram which a language lacks is found in its filter."""
        return np.array([((self.masks[i // WORD_BITS] >> (i % WORD_BITS)) & 1).mean() ** self.hashes
                         for i in range(len(self.languages))])


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed trigrams of letters and word ends in lower case, and the index of the text each is from.

    Anything but a letter counts as a word end. Trigrams with a word end in the middle are left out,
    except around a single letter.
    """
    padded = [f" {t.lower()} " for t in texts]
    points = code_points(padded).astype(np.int64)
    points[~_letters()[points]] = 0
    of = np.repeat(np.arange(len(padded)), [len(t) for t in padded])
    grams = (points[:-2] << 42) | (points[1:-1] << 21) | points[2:]
    use = (points[1:-1] > 0) & (of[:-2] == of[2:])
    return grams[use], of[:-2][use]


def _slots(grams: np.ndarray, hashes: int, slots: int) -> np.ndarray:
    """One row of slot numbers per hash function."""
    first = mix(grams.astype(np.uint64))
    step = mix(first) | np.uint64(1)
    return np.stack([((first + np.uint64(k) * step) % np.uint64(slots)).astype(np.int64) for k in range(hashes)])


def _count_trigrams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in slices(frames, chars=2_000_000):
        for lang, own in part.groupby("lang"):
            grams, n = np.unique(trigrams(own["text"].tolist())[0], return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})
    release_memory()


def fit_language_filter(docs: DataFrame, text: str = "text", lang: str = "lang", slots: int = 1 << 20,
                        hashes: int = 2, least_share: float = 0.3) -> LanguageFilter:
    """Learn the filter from all rows of ``docs`` that have a text and a language.

    A language contains a trigram if the trigram is at least ``least_share`` times as frequent there as in
    the language where it is most frequent; stray foreign passages thus don't fill the filters of large
    languages. Without training rows the filter has no languages.

    The filter has ``slots`` slots, or more where a language has so many trigrams that they would fill over a quarter of them.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = rows.mapInPandas(_count_trigrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    by_language = counts.groupBy("lang").agg(F.sum("n").alias("n"), F.count("*").alias("grams")).collect()
    totals = {r["lang"]: r["n"] for r in by_language}
    slots = max([slots, *(1 << (4 * hashes * r["grams"]).bit_length() for r in by_language if 4 * hashes * r["grams"] > slots)])
    languages = sorted(totals, key=lambda x: (-totals[x], x))
    words = max(1, -(-len(languages) // WORD_BITS))
    masks = np.zeros((words, slots), dtype=np.int64)
    if languages:
        known = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])
        total = F.create_map(*[F.lit(x) for name in languages for x in (name, totals[name])])
        rates = counts.select("gram", known[F.col("lang")].alias("i"), (F.col("n") / total[F.col("lang")]).alias("rate"))
        best = F.max("rate").over(Window.partitionBy("gram"))
        held = rates.withColumn("best", best).where(F.col("rate") >= least_share * F.col("best"))

        def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                at = _slots(frame["gram"].to_numpy(), hashes, slots)
                i = frame["i"].to_numpy().astype(np.int64)
                yield pd.DataFrame({"slot": at.ravel(), "word": np.tile(i // WORD_BITS, hashes),
                                    "mask": np.tile(np.int64(1) << (i % WORD_BITS), hashes)})

        filled = (held.select("gram", "i").mapInPandas(place, "slot long, word long, mask long")
                  .groupBy("slot", "word").agg(F.bit_or("mask").alias("mask")).toPandas())
        masks[filled["word"].to_numpy(dtype=np.int64), filled["slot"].to_numpy(dtype=np.int64)] = filled["mask"].to_numpy(dtype=np.int64)
    return LanguageFilter(languages, masks, hashes)


def identify_languages(docs: DataFrame, model: LanguageFilter, text: str = "text", out: str = "language") -> DataFrame:
    """``docs`` with a struct column ``out``: ``lang_pred``, ``score`` and ``coverage`` of each text.

    ``coverage`` is the corrected share of the text's trigrams that the language contains, ``score`` its part
    of the coverage of all languages. A text that is null or has no letter is ``und`` with zeros, and so is
    every text if the model has no languages. Ties go to the language with more training text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str]) -> pd.DataFrame:
        model = shared.value
        wrong = model.false_positives
        grams, of = trigrams(texts)
        n = np.bincount(of, minlength=len(texts))
        share = np.zeros((len(model.languages) or 1, len(texts)))
        if len(grams) and model.languages:
            at = _slots(grams, model.hashes, model.masks.shape[1])
            full = n > 0
            starts = run_starts(n)[full]
            for word, masks in enumerate(model.masks):
                found = masks[at[0]]
                for row in at[1:]:
                    found &= masks[row]
                for i in range(word * WORD_BITS, min(len(model.languages), (word + 1) * WORD_BITS)):
                    hits = np.add.reduceat((found >> (i % WORD_BITS)) & 1, starts)
                    share[i, full] = np.clip((hits / n[full] - wrong[i]) / (1 - min(wrong[i], 0.999)), 0, 1)
        top, everything = share.max(axis=0), share.sum(axis=0)
        names = np.array(model.languages or [UNKNOWN], dtype=object)[share.argmax(axis=0)]
        names[n == 0] = UNKNOWN
        return pd.DataFrame({"lang_pred": names, "score": np.divide(top, everything, out=np.zeros_like(top), where=everything > 0), "coverage": top})

    @F.pandas_udf("lang_pred string, score double, coverage double")
    def language(column: pd.Series) -> pd.DataFrame:
        parts = [predict(part["text"].tolist()) for part in slices(iter([column.to_frame("text")]))]
        release_memory()
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang_pred": [], "score": [], "coverage": []})

    # Else a filter on the language would have it worked out twice.
    return docs.withColumn(out, language.asNondeterministic()(F.col(text)))
