"""SimHash fingerprints of documents and the groups that near-equal fingerprints form.

Fingerprints are embedded as counts of set bits per two-bit segment. The
Manhattan distance of two such vectors never exceeds the Hamming distance of
the fingerprints, so fingerprints within ``d`` bits lie within ``d`` of each
other in this grid. Cutting the vector into ``g`` parts, any such pair agrees
in at least ``g - d`` parts: these parts are the grid cells in which
neighbours are looked up. Only fingerprints that share a cell go on.

They are verified exactly without comparing pairs: two fingerprints differ in
at most ``d`` bits if and only if some value lies within ``d / 2`` bits of both.
Each fingerprint names the values around it, and all that meet at a value are
linked to the smallest of them. The rows grow with the fingerprints, never with
the square of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.batches import row_key, run_starts, slices
from streamtally.llm.components import connected_components

BITS = 64
#: Parts of the grid in which neighbours must agree. With four, hardly any unrelated fingerprints share a cell before there are hundreds of millions.
MATCHING_PARTS = 4


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 with seed 42 of each run of ``words`` words in ASCII lower case; of all words if they are fewer."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if len(found) > words:
        runs = map(b" ".join, zip(*(found[i:] for i in range(words))))
        return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64, len(found) - words + 1)
    return np.array([xxhash.xxh64_intdigest(b" ".join(found), 42)] if found else [], dtype=np.uint64)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """For each array of hashes, the bits that are set in over half of it; no hashes give 0.

    Eight sums run side by side in the bytes of a 64-bit number, over pieces of at most 255 hashes.
    """
    sizes = np.array([len(h) for h in hashes], dtype=np.int64)
    out = np.zeros(len(hashes), dtype=np.uint64)
    if not sizes.sum():
        return out
    pieces = -(-sizes // 255)
    of = np.repeat(np.arange(len(hashes)), pieces)
    starts = run_starts(sizes)[of] + 255 * (np.arange(len(of)) - run_starts(pieces)[of])
    full = sizes > 0
    flat = np.concatenate(hashes)
    for shift in range(8):
        lanes = np.add.reduceat((flat >> np.uint64(shift)) & np.uint64(0x0101010101010101), starts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), run_starts(pieces)[full], axis=0)
        for byte in range(8):
            out[full] |= (2 * counts[:, byte] > sizes[full]).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def simhash(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``doc_id``, ``key`` and the 64-bit ``fingerprint`` (as a signed long) of every text; 0 without words or text.

    ``key`` identifies the id with its text (see ``row_key``).
    """

    def fingerprints(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames):
            bits = majority_bits([shingle_hashes(t, words) for t in part["text"]])
            yield part[["doc_id", "key"]].assign(fingerprint=bits.view(np.int64))

    rows = docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(fingerprints, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, key long, fingerprint long")


def _cells(distance: int, parts: int) -> F.Column:
    """The grid cells of ``fingerprint``: its segment counts in all choices of ``parts - distance`` parts."""
    even = 0x5555555555555555
    first, second = F.expr(f"fingerprint & {even}L"), F.expr(f"shiftrightunsigned(fingerprint, 1) & {even}L")
    ones = F.shiftleft(first.bitwiseAND(second), 1).bitwiseOR(first.bitwiseXOR(second))  # the sums of two bits each
    edges = [2 * round(i * BITS / 2 / parts) for i in range(parts + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    chosen = combinations(range(parts), parts - distance)
    return F.array(*[F.xxhash64(F.lit(i), ones.bitwiseAND(F.lit(signed(sum(masks[p] for p in c))))) for i, c in enumerate(chosen)])


def _around(distance: int) -> F.Column:
    """Values within half the distance of ``fingerprint``, rounded up; ``inner`` tells those within half, rounded down."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    flips = [(n, signed(sum(1 << b for b in bits))) for n in range(-(-distance // 2) + 1) for bits in combinations(range(BITS), n)]
    return F.transform(F.array(*[F.struct(F.lit(n <= distance // 2).alias("inner"), F.lit(x).alias("flip")) for n, x in flips]),
                       lambda x: F.struct(x["inner"].alias("inner"), F.col("fingerprint").bitwiseXOR(x["flip"]).alias("value")))


def link_fingerprints(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """``a``, ``b``: links between distinct fingerprints that join all within ``distance`` bits of each other.

    Every link is between fingerprints at most ``distance`` bits apart, and any two such fingerprints are
    connected through links.
    """
    distinct = fingerprints.select("fingerprint").distinct()
    cells = distinct.select("fingerprint", F.explode(_cells(distance, distance + MATCHING_PARTS)).alias("cell"))
    shared = cells.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high")
    # Spark takes exploded rows for as small as the rows they come from and would broadcast them, so both joins merge.
    near = cells.hint("merge").join(shared.select("cell"), "cell").select("fingerprint").distinct()
    around = near.select("fingerprint", F.explode(_around(distance)).alias("x")).select("fingerprint", "x.*")
    centre = around.groupBy("value").agg(F.min(F.when(F.col("inner"), F.col("fingerprint"))).alias("centre"),
                                         F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    centre = centre.where("centre is not null and low < high").select("value", "centre")
    met = around.hint("merge").join(centre, "value").where("fingerprint != centre")
    links = met.select(F.col("fingerprint").alias("a"), F.col("centre").alias("b")).distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``key``, ``fingerprint`` (16 hexadecimal digits), ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over fingerprints ``distance`` or fewer
    bits apart. Equal fingerprints are always linked, those of empty and null texts too. Repeated rows stay
    repeated. Rows with a null id keep it and take the smallest id of their group, null if there is none.
    """
    prints, ids = _groups(docs, doc_id, text, words, distance)
    return prints.join(ids, "fingerprint").select("doc_id", "key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """One row of ``docs`` from each group of near copies, the one with the smallest id."""
    prints, ids = _groups(docs, doc_id, text, words, distance)
    first = prints.join(ids, "fingerprint").groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key"))
    rows = docs.select(F.struct("*").alias("row"), row_key(doc_id, text).alias("key"))
    return rows.join(first.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def _groups(docs: DataFrame, doc_id: str, text: str, words: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of each row, and of each fingerprint the ``root`` of its group and the group's smallest id."""
    prints = simhash(docs, doc_id, text, words).checkpoint()
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(link_fingerprints(prints, distance)).select(F.col("node").alias("fingerprint"), "root")
    linked = groups.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    of_root = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints, linked.join(of_root, "root").select("fingerprint", "root", "component_id")
