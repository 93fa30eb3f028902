"""Spelling variants against a comparison of all words, on words built here."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamtally.llm.spelling_trie import count_words, group_spellings, near_words, one_edit_apart


def plain_spellings(words, ratio=10):
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= ratio * words[w] else None
    def root(w):
        return w if form[w] is None else root(form[w])
    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def one_edit(a, b):
    """By making every word that one deletion or replacement can give."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_words(seed, letters="aeinoérst", n=500):
    rng = random.Random(seed)
    words = Counter()
    for _ in range(n // 5):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(3, 9)))
        words[word] += rng.choice([2, 30, 500, 500])
        for _ in range(min(4, len(word) - 1)):
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", rng.choice(letters), word[i] + rng.choice(letters)]) + word[i + 1:]
            words[word] += rng.choice([1, 3, 30])
    return words


def test_one_edit():
    rng = random.Random(2)
    words = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 5))) for _ in range(300)]
    assert all(one_edit_apart(a, b) == one_edit(a, b) for a in words for b in words)


@pytest.mark.parametrize("shard", [100_000, 60, 2])
def test_near_words_agree_with_all_pairs(spark, shard):
    words = {w: n for w, n in made_words(shard, n=1500).items() if len(w) >= (0 if shard == 60 else 6)}
    found = near_words(spark.createDataFrame(list(words.items()), "word string, n long"), shard).collect()
    expected = sorted((w, words[w], v, words[v]) for w in words for v in words if one_edit(w, v))
    assert sorted(map(tuple, found)) == expected


def test_forms_and_roots(spark):
    words = made_words(7)
    words |= {"chainedaa": 1, "chaineda": 10, "chained": 100, "chainet": 1000, "x" * 30_000: 50, "x" * 29_999: 2}
    found = group_spellings(spark.createDataFrame(list(words.items()), "word string, n long").withColumn("near", F.lit("own"))).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == {w: (f, r, n, k, m) for w, (f, r, n, k, m) in plain_spellings(words).items()}
    assert {r["word"]: r["root"] for r in found}["chainedaa"] == "chainet"


def test_words_of_odd_texts(spark):
    texts = ["The the ÉTÉ été", None, "", "12 !? ퟿", "don't\nDON", "Straße İx"]
    counted = count_words(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r["word"]: r["n"] for r in counted.collect()} == {"the": 2, "ÉtÉ": 1, "été": 1, "don": 2, "t": 1, "straße": 1, "x": 1}
    empty = spark.createDataFrame([], "word string, n long")
    assert group_spellings(empty).collect() == []
    assert group_spellings(spark.createDataFrame([(None, 3), ("", 2), ("a", 20)], "word string, n long")).orderBy("word").collect() == [("", "a", "a", 2, 1, 20), ("a", None, "a", 20, 1, None)]
