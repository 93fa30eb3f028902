"""Vector compression: every vector is cut into parts, and each part is stored as the number of a codebook entry.

The codebooks are fitted by Lloyd's rounds in whole numbers, so results don't depend on the order of the rows.
Each part keeps the number of its entry and the exact squared distance to it. Entries that stay where they were
need no second look: a part whose own entry stayed is compared with the moved entries alone, and only a part
whose own entry moved looks at the whole codebook again. Late rounds move few entries and cost little.

A round is one pass over the stored vectors. Each task adds up its parts by entry while it writes them and leaves
the sums in one more row, so the new entries come from as many small rows as there were tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.batches import stored


def nearest_entries(x: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the entry of ``book`` nearest to each row of ``x`` and the squared distance; ties go to the lower number.

    ``code`` and ``distance`` hold the same for the book before the entries marked in ``moved`` changed.
    """
    code, distance = code.copy(), distance.copy()

    def search(rows: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entries, part = book[among], x[rows]
        far = (part * part).sum(1)[:, None] - 2 * part @ entries.T + (entries * entries).sum(1)
        best = far.argmin(1)
        return among[best], far[np.arange(len(rows)), best]

    lost = moved[code]
    again = np.flatnonzero(lost)
    code[again], distance[again] = search(again, np.arange(len(book)))
    if moved.any():
        rest = np.flatnonzero(~lost)
        rival, far = search(rest, np.flatnonzero(moved))
        wins = (far < distance[rest]) | ((far == distance[rest]) & (rival < code[rest]))
        code[rest[wins]], distance[rest[wins]] = rival[wins], far[wins]
    return code, distance


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``rows`` with codes and distances for ``books``, stored, with one more row per task that holds sums and counts by entry."""
    parts, entries, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, schema = np.zeros((parts, entries, width + 1), dtype=np.int64), None
        for batch in batches:
            schema = schema or pa.schema([(f.name, pa.list_(pa.int64()) if pa.types.is_list(f.type) else f.type) for f in batch.schema])
            x = _matrix(batch["x"], parts * width)
            if len(x) and 4 * parts * width * max(float(x.max()), -float(x.min())) ** 2 >= 2**63:
                raise ValueError("a vector has components so large that squared distances don't fit into a long")
            x = x.reshape(-1, parts, width)
            code, distance = _matrix(batch["code"], parts).copy(), _matrix(batch["distance"], parts).copy()
            for p in range(parts):
                code[:, p], distance[:, p] = nearest_entries(x[:, p], books[p], moved[p], code[:, p], distance[:, p])
                uses = (code[:, p] == np.arange(entries)[:, None]).astype(np.int64)
                sums[p, :, :width] += uses @ x[:, p]
                sums[p, :, width] += uses.sum(1)
            new = {"x": _lists(x.reshape(len(x), -1)), "code": _lists(code), "distance": _lists(distance), "sums": pa.nulls(len(x), pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_arrays([new.get(f.name, batch[f.name]) for f in schema], schema=schema)
        if schema is not None:
            yield pa.RecordBatch.from_arrays([_lists(sums.reshape(1, -1)) if f.name == "sums" else pa.nulls(1, f.type) for f in schema], schema=schema)

    return stored(rows.mapInArrow(assign, ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)))


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` and ``distance`` of every vector, and the codebooks (part, entry, position).

    A component ``x`` counts as the whole number ``floor(scale * x)``. ``code`` holds the entry of each part,
    ``distance`` the squared distance to it. The codebooks start as the vectors with the smallest ids; each round
    then puts every entry at the mean of its parts, rounded down. Entries that no part uses stay.

    Null vectors and those with null or non-finite components are left out, and so are vectors whose length
    differs from that of the first one. Repeated rows count each. Without vectors there are no entries.
    """
    whole = F.expr("forall(v, c -> c is not null and abs(c) < double('infinity'))")
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("v")).where(F.col("v").isNotNull() & whole & (F.size("v") > 0))
    rows = rows.withColumn("x", F.transform("v", lambda c: F.floor(c.cast("double") * scale))).drop("v")
    first = [r["x"] for r in rows.orderBy(F.col("vec_id").isNull(), "vec_id", "x").limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    blank = lambda kind: F.array_repeat(F.lit(0).cast(kind), parts)
    rows = rows.where(F.size("x") == length).withColumns({"code": blank("long"), "distance": blank("long"), "sums": F.lit(None).cast("array<long>")})
    books = np.array([x for x in first if len(x) == length], dtype=np.int64).reshape(-1, parts, length // parts).swapaxes(0, 1)
    if first:
        moved = np.ones(books.shape[:2], dtype=bool)
        for _ in range(rounds):
            rows = _assigned(rows.where("sums is null"), books, moved)
            totals = rows.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
            totals = np.array([n for _, n in totals], dtype=np.int64).reshape(*books.shape[:2], -1)
            means = np.where(totals[:, :, -1:] > 0, totals[:, :, :-1] // np.maximum(totals[:, :, -1:], 1), books)
            books, moved = means, (means != books).any(axis=2)
        rows = _assigned(rows.where("sums is null"), books, moved).where("sums is null")
    return rows.select("vec_id", "label", "code", "distance"), books
