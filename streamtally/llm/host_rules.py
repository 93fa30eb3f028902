"""Quality rules on texts, and verdicts on the hosts whose texts keep failing them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.batches import slices

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
#: Documents that the prior counts for if hosts don't differ beyond chance.
MOST_WEIGHT = 1e6


def text_counts(text: str) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, words in three-word windows that occur twice or more, and lines with a word.

    Words are runs of anything but the six ASCII spaces. A line counts as repeated if it has a word and
    equals an earlier line.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines))


def count_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and the counts of ``text_counts`` for every row; a null text counts as empty."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames):
            counts = pd.DataFrame([text_counts(t) for t in part["text"]], columns=COUNTS)
            yield pd.concat([part[["doc_id", "host"]].reset_index(drop=True), counts], axis=1)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).cast("string").alias("host"), F.col(text).alias("text"))
    kinds = ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInPandas(count, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, host string, {kinds}")


def host_rates(rows: DataFrame, failed: str = "failed") -> DataFrame:
    """``host``, ``fail_rate``: each host's share of failed rows, shrunk towards the share over all hosts.

    The prior is a beta distribution with the mean and the variance that the hosts' own shares have beyond
    chance (by moments), so hosts with few documents are judged by what is usual. Null hosts are left out.
    """
    hosts = rows.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col(failed).cast("long")).alias("k"))
    x = hosts.agg(F.count("*").alias("hosts"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("k"), F.lit(0)).alias("k"),
                  F.sum(F.col("k") * F.col("k") / F.col("n")).alias("k2"), F.sum(F.col("n").cast("double") * F.col("n")).alias("n2")).first()
    mean = x["k"] / x["n"] if x["n"] else 0.0
    weight = MOST_WEIGHT
    if x["hosts"] > 1 and 0 < mean < 1:
        # The squared distances of the hosts' shares from the mean, less those that chance alone explains.
        spread = (x["k2"] - mean * x["k"] - mean * (1 - mean) * (x["hosts"] - 1)) / (x["n"] - x["n2"] / x["n"])
        weight = min(MOST_WEIGHT, max(1.0, mean * (1 - mean) / spread - 1)) if spread > 0 else MOST_WEIGHT
    return hosts.select("host", ((F.col("k") + mean * weight) / (F.col("n") + weight)).alias("fail_rate"))


def apply_host_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", least_words: int = 50,
                     most_repeated: float = 0.5, most_symbols: float = 0.1, most_dup_lines: float = 0.3, most_failed: float = 0.5) -> DataFrame:
    """The counts of every document, ``base_failed`` and ``kept``.

    A document fails outright (``base_failed``) if it has under ``least_words`` words or if over
    ``most_repeated`` of them lie in repeated windows. For its host it also counts as a failure if over
    ``most_symbols`` of its characters are symbols or over ``most_dup_lines`` of its lines with a
    word repeat earlier ones. All documents of a host whose shrunk share of failures exceeds ``most_failed`` are dropped.
    Documents without a host are judged on their own. Repeated rows stay and count each time.
    """
    counts = count_texts(docs, doc_id, text, host)
    base = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    noisy = (F.col("n_symbols") > most_symbols * F.col("word_chars")) | (F.col("n_dup_lines") > most_dup_lines * F.col("n_lines"))
    judged = counts.withColumn("base_failed", base).withColumn("failed", F.col("base_failed") | noisy).checkpoint()
    rated = judged.join(host_rates(judged), "host", "left")
    kept = ~F.col("base_failed") & (F.coalesce("fail_rate", F.lit(0.0)) <= most_failed)
    return rated.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "fail_rate")
