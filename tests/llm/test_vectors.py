"""Vector compression and near copies of vectors against plain versions, on vectors built here."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.llm.vector_codes import compress_vectors
from streamtally.llm.vector_links import BLOCK, link_vectors, local_roots, table_sizes

KINDS = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts, entries, rounds):
    """Codes, distances and codebooks by complete searches in Python's whole numbers."""
    rows = sorted((i, [math.floor(4096 * x) for x in v]) for i, v, _ in rows)
    width = len(rows[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in rows]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    for turn in range(rounds + 1):
        near = [[min((sum((a - b) ** 2 for a, b in zip(v[p], e)), k) for k, e in enumerate(books[p])) for p in range(parts)] for v in cut]
        if turn == rounds:
            return {i: ([k for _, k in n], [d for d, _ in n]) for (i, _), n in zip(rows, near)}, books
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v[p] for v, n in zip(cut, near) if n[p][1] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]


@pytest.mark.parametrize("grain", [1.0, 0.0003])
def test_codes_agree_with_complete_searches(spark, grain):
    # With the finer grain, components take few values and many distances are equal.
    rng = random.Random(3)
    rows = [(i, [rng.choice([-2, -1, 0, 1, 2]) * grain * (1 if grain < 1 else rng.random()) for _ in range(8)], i % 3) for i in range(400)]
    rows = [(i, np.float32(v).tolist(), label) for i, v, label in rows]
    coded, books = compress_vectors(spark.createDataFrame(rows, KINDS).repartition(5), parts=4, entries=6, rounds=5)
    expected, expected_books = plain_codes(rows, 4, 6, 5)
    assert {r["vec_id"]: (r["code"], r["distance"]) for r in coded.collect()} == expected
    assert books.tolist() == expected_books


def test_codes_of_odd_rows(spark):
    good = [0.5, -0.25, 1.0, 0.0]
    rows = [(1, good, 1), (2, None, 1), (3, [0.5, None, 1.0, 0.0], 1), (4, [float("nan")] * 4, 1), (5, [float("inf")] * 4, None), (6, [], 2), (7, [1.0] * 8, 2), (8, good, None), (1, good, 1)]
    frame = spark.createDataFrame(rows, KINDS).withColumns({"x": F.lit("own"), "code": F.lit("own")})
    coded, books = compress_vectors(frame, parts=2)
    assert sorted((r["vec_id"], sum(r["distance"])) for r in coded.collect()) == [(1, 0), (1, 0), (8, 0)]
    assert books.shape == (2, 3, 2)
    coded, books = compress_vectors(frame.where("false"))
    assert coded.collect() == [] and books.size == 0
    with pytest.raises(ValueError):
        compress_vectors(frame, parts=3)


def plain_links(rows, cosine=0.98):
    """Links and components by comparing all pairs."""
    fit = [(i, np.array(v, dtype=float), label) for i, v, label in rows
           if i is not None and label is not None and v is not None and None not in v and np.isfinite(np.array(v, dtype=float)).all() and np.any(v)]
    root, links = list(range(len(fit))), [0] * len(fit)
    for a in range(len(fit)):
        for b in range(a):
            (_, x, of_x), (_, y, of_y) = fit[a], fit[b]
            if of_x == of_y and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine:
                links[a] += 1
                links[b] += 1
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    least = {r: min(fit[k][0] for k in range(len(fit)) if root[k] == r) for r in set(root)}
    found = [(i, links[k], least[root[k]]) for k, (i, _, _) in enumerate(fit)]
    return sorted(found + [(i, 0, i) for i, *_ in rows if i not in {f[0] for f in fit}], key=str)


def grouped_vectors(groups, size, noise, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = rng.standard_normal(32)
        for _ in range(rng.integers(1, size)):
            rows.append((len(rows), (centre + noise * rng.standard_normal(32)).astype(np.float32).tolist(), g % 3))
    return rows


def test_links_agree_with_all_pairs(spark):
    rows = grouped_vectors(40, 20, 0.13)
    rows += [(1000 + i, rows[0][1], rows[0][2]) for i in range(5)] + [(2000, rows[0][1], 7), (2001, [2 * x for x in rows[0][1]], rows[0][2])]
    found = [(r["vec_id"], r["n_links"], r["component_id"]) for r in link_vectors(spark.createDataFrame(rows, KINDS)).collect()]
    assert sorted(found, key=str) == plain_links(rows)


def test_crowded_cells_are_compared_in_blocks(spark):
    rows = grouped_vectors(1, 2, 0) + grouped_vectors(1, BLOCK * 4, 0.1, seed=9)
    rows = [(i, v, 1) for i, (_, v, _) in enumerate(rows)]
    assert len(rows) > 2 * BLOCK
    x = np.array([v for _, v, _ in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.98
    found = sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in link_vectors(spark.createDataFrame(rows, KINDS)).collect())
    assert [n for _, n, _ in found] == (near.sum(1) - 1).tolist()
    roots = local_roots(near)
    assert [c for *_, c in found] == roots.tolist()


def test_links_of_odd_rows(spark):
    v = [0.5, -0.25, 1.0, 0.0]
    rows = [(1, v, 1), (2, None, 1), (3, [0.5, None, 1.0, 0.0], 1), (4, [float("nan")] * 4, 1), (5, [0.0] * 4, 1), (6, [], 1), (7, v, None),
            (8, [0.5, -0.25, 1.0, -0.0], 1), (9, [3e38, -1.5e38, 3e38, 0.0], 1), (10, [3e38, -1.5e38, 2.9e38, 0.0], 1), (11, v + v, 1)]
    frame = spark.createDataFrame(rows, KINDS).withColumns({c: F.lit("own") for c in ("node", "same", "vector", "copies", "cell")})
    found = sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in link_vectors(frame).collect())
    assert found == sorted(plain_links(rows))
    repeated = frame.where("vec_id = 1").union(frame.where("vec_id = 1")).union(frame.where("vec_id = 1").withColumn("vec_id", F.lit(None).cast("long")))
    assert sorted(map(tuple, link_vectors(repeated).collect()), key=str) == [(1, 1, 1, True), (1, 1, 1, True), (None, 0, None, True)]
    assert link_vectors(frame.where("false")).collect() == []


def test_tables_miss_as_few_pairs_as_asked():
    for n in (10, 10_000, 10**9):
        planes, tables = table_sizes(n, 0.98, 1e-5)
        assert (1 - (1 - math.acos(0.98) / math.pi) ** planes) ** tables <= 1e-5
