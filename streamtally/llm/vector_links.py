"""Near copies among embeddings: pairs of vectors with one label and a cosine of at least a threshold.

Random hyperplanes cut the space in several tables. The sides on which a vector lies make its cell in a table, and
near vectors share a cell in at least one table with all but a stated chance. Both the number of planes and the
number of tables follow from the size of the largest label, so that cells stay small while the table grows.

Equal vectors are one vector with a number of copies. Cells are compared twice. The first time only the sides
travel, which is little data, and vectors that differ on too many sides to be near are left out. The second time
the remaining ones bring their components, and the exact cosine decides. A pair that meets in several tables counts
in the first of them. Pairs never leave a task: it returns how many links each vector has, and one link from
each vector to the smallest one of its local group. A crowded cell is cut into blocks, and each pair of blocks
is compared by its own task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.batches import stored
from streamtally.llm.components import connected_components

#: Vectors of one cell that are compared at once.
BLOCK = 1024
#: Rows of cells that one call of a comparison gets.
PACK = 20_000


def table_sizes(vectors: int, cosine: float, missed: float) -> tuple[int, int]:
    """Planes per table and tables, so that unrelated vectors leave cells small and at most ``missed`` of the pairs at ``cosine`` share none."""
    planes = max(8, math.ceil(math.log2(max(vectors, 1) / 64)))
    together = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log(1 - together))


def _with_sides(rows: DataFrame, planes: int, tables: int, seed: int) -> DataFrame:
    """``rows`` with ``sides``: for each table a number whose bits tell the side of each plane."""

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals, weights = {}, 1 << np.arange(planes, dtype=np.int64)
        for batch in batches:
            vectors = batch["vector"].to_numpy(zero_copy_only=False)
            lengths = np.array([len(v) for v in vectors], dtype=np.int64)
            found = np.zeros((len(vectors), tables), dtype=np.int64)
            for n in np.unique(lengths).tolist():
                if n not in normals:
                    normals[n] = np.random.default_rng([seed, n]).standard_normal((n, tables * planes))
                of = lengths == n
                positive = np.stack(vectors[of]).astype(np.float64) @ normals[n] > 0
                found[of] = positive.reshape(-1, tables, planes) @ weights
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * tables, found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "sides"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(sides, f"{fields}, sides array<long>")


def _compare(rows: DataFrame, values: str, near: Callable[[np.ndarray, np.ndarray], np.ndarray], report: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """What ``report`` makes of the links inside every cell.

    ``rows`` have a ``table``, a ``cell``, the blocks ``low`` and ``high`` that meet, the own ``block`` and ``sides``.
    Only pairs whose first common table is this one count, of which ``near`` tells the links from their ``values``.
    """

    def links(table: int, sides: np.ndarray, own: np.ndarray, block: np.ndarray | None) -> np.ndarray:
        out = np.zeros((len(own), len(own)), dtype=bool)
        for i in range(0, len(own), 128):
            first = sides[i:i + 128, None, table] == sides[:, table]
            for t in range(table):
                first &= sides[i:i + 128, None, t] != sides[:, t]
            if block is not None:
                first &= block[i:i + 128, None] != block
            first[np.arange(len(first)), np.arange(i, i + len(first))] = False  # no vector is its own copy
            if first.any():
                out[i:i + 128] = first & near(own[i:i + 128], own)
        return out

    def compare(pack: pd.DataFrame) -> pd.DataFrame:
        pack = pack.drop_duplicates(["cell", "low", "high", "node", "same"]).sort_values(["length", "cell", "low", "high"], ignore_index=True)
        starts = np.flatnonzero(pack[["length", "cell", "low", "high"]].diff().fillna(1).any(axis=1))
        sides, table, block = np.stack(pack["sides"].to_numpy()), pack["table"].to_numpy(), pack["block"].to_numpy()
        across = (pack["low"] != pack["high"]).to_numpy()
        found = []
        for a, b in zip(starts, [*starts[1:], len(pack)]):
            if b - a > 1:
                linked = links(table[a], sides[a:b], np.stack(pack[values].to_numpy()[a:b]), block[a:b] if across[a] else None)
                if linked.any():
                    found.append(report(pack.iloc[a:b], linked))
        return pd.concat(found) if found else pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])

    return rows.groupBy("pack").applyInPandas(compare, schema)


def local_roots(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected to."""
    root = np.arange(len(links))
    while True:
        least = np.minimum(root, np.where(links, root, len(links)).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 cosine: float = 0.98, missed: float = 1e-5, seed: int = 7) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``n_links`` counts the other rows with the same label and a cosine of at least ``cosine``, ``component_id`` is
    the smallest id that can be reached over such links, and ``kept`` marks the rows that are their own smallest.
    Ids are whole numbers. Repeated rows count each.

    Rows with a null id, label or vector, with null or non-finite components, or with nothing but zeros link with nothing,
    and neither do vectors of different lengths.
    """
    same = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    rows = vectors.select(F.col(vec_id).cast("long").alias("node"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    fit = F.expr("node is not null and label is not null and vector is not null and exists(vector, c -> c != 0)"
                 " and forall(vector, c -> c is not null and abs(c) < double('infinity'))")
    fit_rows = rows.where(fit)
    largest = fit_rows.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    planes, tables = table_sizes(largest, cosine, missed)

    distinct = fit_rows.groupBy("label", "vector").agg(F.min("node").alias("node"), F.count("*").alias("copies"))
    distinct = stored(_with_sides(distinct.withColumn("same", F.xxhash64("label", "vector")), planes, tables, seed))
    cells = distinct.select("node", "same", "sides", F.posexplode("sides").alias("table", "side"), F.size("vector").alias("length"), "label")
    cells = cells.select("node", "same", "sides", "table", "length", F.xxhash64("label", "length", "table", "side").alias("cell"))
    crowded = stored(cells.groupBy("cell").count().where(F.col("count") > BLOCK).select("cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    cells = cells.join(crowded, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cells = cells.withColumn("block", F.pmod(F.xxhash64("node", "same"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    packs = max(1, distinct.count() * tables // PACK)
    meeting = F.xxhash64("cell", "low", "high")
    cells = cells.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    cells = cells.withColumn("pack", F.when(F.col("blocks") > 1, meeting).otherwise(F.pmod("cell", F.lit(packs)))).drop("blocks", "other")

    # Sides on which vectors at the threshold differ: their mean and six standard deviations.
    apart, sides = math.acos(cosine) / math.pi, planes * tables
    most = apart * sides + 6 * math.sqrt(apart * (1 - apart) * sides)

    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return sum(np.bitwise_count(a[:, None, t] ^ b[:, t]).astype(np.int32) for t in range(tables)) <= most

    def with_partner(cell: pd.DataFrame, links: np.ndarray) -> pd.DataFrame:
        return cell.loc[links.any(axis=1), ["node", "same", "table", "cell", "low", "high", "block", "length", "pack"]]

    paired = _compare(cells, "sides", alike, with_partner, "node long, same long, table int, cell long, low int, high int, block int, length int, pack long")

    def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = (x.astype(np.float64) for x in (a, b))
        a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))  # squares of large components stay finite
        return a @ b.T / np.linalg.norm(a, axis=1)[:, None] / np.linalg.norm(b, axis=1) >= cosine

    def counted(cell: pd.DataFrame, links: np.ndarray) -> pd.DataFrame:
        links |= links.T
        found = pd.DataFrame({"node": cell["node"].to_numpy(), "same": cell["same"].to_numpy(), "links": links @ cell["copies"].to_numpy(),
                              "root": cell["node"].to_numpy()[local_roots(links)]})
        return found[found["links"] > 0]

    met = paired.join(distinct, ["node", "same"])
    linked = _compare(met, "vector", cosines, counted, "node long, same long, links long, root long").checkpoint()
    roots = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    number = linked.groupBy("node", "same").agg(F.sum("links").alias("links"))
    found = distinct.join(number, ["node", "same"], "left").join(roots, "node", "left").select(
        F.struct("label", same.alias("vector")).alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
    linked = fit_rows.select("node", F.struct("label", same.alias("vector")).alias("same")).join(found, "same").select("node", "n_links", "root")
    alone = rows.where(~F.coalesce(fit, F.lit(False))).select("node", F.lit(0).cast("long").alias("n_links"), F.col("node").alias("root"))
    return linked.union(alone).toDF("vec_id", "n_links", "component_id").withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
