"""Spelling variants: words of a corpus that differ by one letter, and the frequent form behind each rare one.

One inserted letter raises the number of one letter, one deleted letter lowers it, and a replaced letter does both.
So the letters are dealt into groups, and a word is filed in a trie by how many of its letters fall into the first
group, the second and so on. A word looks for its neighbours by going down the trie depth first with a budget of one
surplus and one deficit; branches that would cost more are never entered. The words in the leaves it reaches are
then compared letter by letter.

The upper levels of the trie spread the words over tasks, each of which holds the branches below one node.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.batches import code_points, run_starts, slices, stored

#: Letter groups, the levels of the trie.
GROUPS = 12
#: Upper levels that can spread words over tasks.
UPPER = 6
#: Words of a node that are no longer split by further levels.
LEAF = 64
#: Words that go down the trie together.
ASKING = 10_000


def latin_words(text: str) -> list[str]:
    """The runs of Latin letters in ``text``, with A to Z in lower case."""
    return re.findall("[a-zÀ-ÿ]+", text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs in all texts, with A to Z in lower case; null texts have none."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames, chars=4_000_000):
            yield pd.DataFrame(Counter(latin_words(" ".join(part["text"]))).items(), columns=["word", "n"], dtype=object)

    return docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[str], groups: int = GROUPS) -> np.ndarray:
    """How many letters of each word (column) fall into each group (row); a letter's group is its code point modulo ``groups``.

    Counts end at 100: words that differ by one letter still differ by one at most.
    """
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    cells = code_points(words) % groups * len(words) + np.repeat(np.arange(len(words)), lengths)
    return np.minimum(np.bincount(cells, minlength=len(words) * groups), 100).astype(np.int8).reshape(groups, -1)


def word_ends(words: list[str], letters: int) -> np.ndarray:
    """Hashes of the first and of the last ``letters`` letters of each word."""
    return np.array([[hash(w[:letters]) for w in words], [hash(w[len(w) - letters:]) for w in words]], dtype=np.int64)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[i + 1:] == (b[i + 1:] if len(a) == len(b) else b[i:])


def search_trie(filed: np.ndarray, asked: np.ndarray, filed_ends: np.ndarray, asked_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (filed word, asking word) whose letter counts differ by at most one surplus and one deficit and that share an end.

    Columns are words; those of ``filed`` must be sorted by their rows from the first to the last. All asking words go down
    the trie together, each with what is left of its budget.
    """
    one = np.ones(asked.shape[1], dtype=np.int8)
    pairs = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))]
    nodes = [(0, filed.shape[1], 0, np.arange(asked.shape[1]), one, one)]
    while nodes:
        low, high, level, words, surplus, deficit = nodes.pop()
        if high - low <= LEAF or level == len(filed):
            # Few words share an end, so only those are compared on the levels below.
            row, word = np.nonzero((filed_ends[0, low:high, None] == asked_ends[0, words]) | (filed_ends[1, low:high, None] == asked_ends[1, words]))
            more = filed[level:, row + low] - asked[level:, words[word]]
            fits = (np.maximum(more, 0).sum(axis=0) <= surplus[word]) & (np.maximum(-more, 0).sum(axis=0) <= deficit[word])
            pairs.append((row[fits] + low, words[word[fits]]))
            continue
        counts, own = filed[level, low:high], asked[level, words]
        edges = [0, *(np.flatnonzero(np.diff(counts)) + 1).tolist(), high - low]
        for a, b in zip(edges, edges[1:]):
            more = counts[a] - own
            go = np.flatnonzero((more <= surplus) & (-more <= deficit))
            if len(go):
                more = more[go]
                nodes.append((low + a, low + b, level + 1, words[go], surplus[go] - np.maximum(more, 0), deficit[go] - np.maximum(-more, 0)))
    return tuple(np.concatenate(side) for side in zip(*pairs))


def near_words(words: DataFrame, shard: int = 15_000) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for every word and each of its near words, from distinct ``word`` with ``n``.

    The fewest upper levels below which no node has more than four times ``shard`` words decide which words meet. A node
    with more than ``shard`` words is dealt to several tasks, whatever its size. Each pair is looked up once: of two words below
    different nodes, the one whose count is larger at the first difference visits the other.
    """

    def filed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(counts=list(letter_counts(frame["word"].tolist())[:UPPER].T.astype(np.int32)))

    levels = [f"c{i}" for i in range(UPPER)]
    words = stored(words.select("word", "n").mapInPandas(filed, "word string, n long, counts array<int>"))
    sizes = words.select("word", *[F.col("counts")[i].alias(c) for i, c in enumerate(levels)]).rollup(*levels).agg(
        F.grouping_id().alias("id"), F.count("*").alias("n"), F.min(F.length("word")).alias("shortest"))
    largest = {r["id"]: r for r in sizes.groupBy("id").agg(F.max("n").alias("n"), F.min("shortest").alias("shortest")).collect()}
    if not largest:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))
    depth = next((d for d in range(UPPER) if largest[(1 << (UPPER - d)) - 1]["n"] <= 4 * shard), UPPER)
    # A changed letter lies in one half of a word and leaves the other as it was.
    end = min(3, largest[0]["shortest"] // 2)

    home = F.slice("counts", 1, depth)
    steps = [[0] * depth] + [[-(i == down) + (i == up) for i in range(depth)] for down in range(depth) for up in [None, *range(down + 1, depth)]]
    visits = F.array(*[F.array(*[F.lit(x) for x in s]).cast("array<int>") for s in steps])
    parts = stored(words.groupBy(home.alias("node")).count().select("node", F.ceil(F.col("count") / shard).cast("int").alias("parts")))
    residents = words.join(parts, home == F.col("node")).select("node", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"), F.lit(True).alias("resident"), "word", "n")
    visitors = words.select("word", "n", F.explode(F.transform(visits, lambda s: F.zip_with(home, s, lambda a, b: a + b))).alias("node"))
    visitors = visitors.join(parts, "node").select("node", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("resident"), "word", "n")

    def meet(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        own, guests = frame[frame["resident"]], frame[~frame["resident"]]
        a, b = own["word"].to_numpy(), guests["word"].to_numpy()
        order = np.lexsort(letter_counts(a.tolist())[::-1])
        a = a[order]
        counts, ends, letters = letter_counts(a.tolist()), word_ends(a, end), letter_counts(a.tolist(), 32)
        rows, words = [], []
        for k in range(0, len(b), ASKING):
            some = b[k:k + ASKING]
            asked = letter_counts(some.tolist())
            i, j = search_trie(counts, asked, ends, word_ends(some, end))
            likely = np.abs(letters[:, i] - letter_counts(some.tolist(), 32)[:, j]).sum(0) <= 2
            i, j = i[likely], j[likely]
            at_home = (asked[:depth] == np.array(key[0], dtype=np.int64)[:, None]).all(axis=0)
            near = np.array([one_edit_apart(v, w) and (v < w or not h) for v, w, h in zip(a[i], some[j], at_home[j])], dtype=bool)
            rows.append(order[i[near]])
            words.append(j[near] + k)
        own, guests = (f[["word", "n"]].iloc[np.concatenate([np.empty(0, dtype=np.int64), *found])] for f, found in ((own, rows), (guests, words)))
        both = [np.concatenate([x[c], y[c]]) for x, y in ((own, guests), (guests, own)) for c in ("word", "n")]
        return pd.DataFrame(dict(zip(("word", "n", "near", "near_n"), both)))

    return residents.union(visitors).groupBy("node", "part").applyInPandas(meet, "word string, n long, near string, near_n long")


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for distinct ``word`` that occur ``n`` times each.

    The form of a word is the most frequent word one letter away (at equal numbers the first in code-point order), if
    it is at least ``ratio`` times as frequent; otherwise null, as ``form_n``. ``root`` is reached by going from form
    to form, and is the word itself without one. ``n_near`` is the number of words one letter away. Null words are left out.
    """
    words = words.where("word is not null").checkpoint()
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("is_form", -F.col("best.n") >= ratio * F.col("n"))
    found = found.select("word", F.when(F.col("is_form"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         F.when(F.col("is_form"), -F.col("best.n")).alias("form_n")).checkpoint()
    # Each turn doubles the steps that a root is away, until no root has a form.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
