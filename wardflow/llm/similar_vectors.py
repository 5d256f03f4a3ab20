"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned on a sample turns vectors into balanced binary codes: it is improved in turns, codes for
the rotation, then the rotation for the codes. Codes are cut into substrings, each the key of
one hash table. Vectors that share a key in some table are compared by the cosine of the original
vectors in double precision. Several rotations give as many substrings as the wanted recall needs.

How many tables that takes is worked out on the sample, from the angles that pairs at the threshold keep
once the mean is subtracted: they grow if all vectors share a direction. Few vectors are compared in one table.

A pair that meets in several tables counts in the first one only. Each bucket reports how many links
a vector has there and its component in the bucket, not the pairs, so the output stays linear
in the input. Equal vectors are compared once, whatever their number, and a bucket too large for one task is dealt
over pairs of blocks.

Vectors that are null, empty, zero, or hold null or non-finite components link with nothing. Vectors of
different lengths never link with each other. Rows that repeat an id are returned each; rows without an id have no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.llm.near_duplicates import whole_runs
from wardflow.llm.work import block_of, stored, tiles

SAMPLE_ROWS = 20_000
BUCKET_ROWS = 256
BLOCK_ROWS = 2_000
MISSED = 0.003
MOST_TABLES = 2_000


@dataclass
class Codes:
    """Rotations from centred vectors to codes, and the substrings used as table keys."""

    mean: np.ndarray
    rotations: np.ndarray
    width: int
    tables: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Key of each vector in each table."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        bits = (unit - self.mean) @ self.rotations > 0
        bits = bits[:, : self.width * self.tables].reshape(len(vectors), self.tables, self.width)
        return bits @ (1 << np.arange(self.width))


def quantise(sample: np.ndarray, rotation: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Improve a rotation until the rotated sample lies close to the corners of a cube."""
    for _ in range(rounds):
        corners = np.where(sample @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(sample.T @ corners)
        rotation = left @ right
    return rotation


def kept_angles(unit: np.ndarray, mean: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """Angle between each sampled vector and one at ``cosine`` to it, seen from the mean."""
    aside = rng.standard_normal(unit.shape)
    aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    near = cosine * unit + np.sqrt(1 - cosine**2) * aside / np.where(length, length, 1)
    a, b = unit - mean, near - mean
    products = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
    return np.arccos(np.clip((a * b).sum(axis=1) / np.where(products, products, 1), -1, 1))


def fit_codes(sample: np.ndarray, rows: int, cosine: float) -> Codes:
    """Codes for ``rows`` vectors, with as many tables as keep the expected share of missed pairs below ``MISSED``."""
    size = sample.shape[1]
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    mean = unit.mean(axis=0)
    if rows <= BUCKET_ROWS:
        return Codes(mean, np.zeros((size, 0)), 0, 1)
    width = max(4, ceil(log2(rows / BUCKET_ROWS)))
    rng = np.random.default_rng(11)
    shared = np.clip(1 - 1.15 * kept_angles(unit, mean, cosine, rng) / np.pi, 0.05, 1) ** width
    tables = 1
    while ((1 - shared) ** tables).mean() > MISSED and tables < MOST_TABLES:
        tables += 1 + tables // 50
    turns = []
    for _ in range(ceil(width * tables / size)):
        start, _ = np.linalg.qr(rng.standard_normal((size, size)))
        turns.append(quantise(unit - mean, start))
    return Codes(mean, np.concatenate(turns, axis=1), width, tables)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _keys(codes: Codes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = codes.keys(_matrix(batch.column("vector"))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(keys), pa.list_(pa.int32()))], [*batch.schema.names, "keys"]
                )

    return run


def _links(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "run", target=4_000):
            run_key, ids, copies = (table[c].to_numpy() for c in ("run", "id", "copies"))
            vectors, keys, block = _matrix(table["vector"]), _matrix(table["keys"]), table["block"].to_numpy()
            norms = np.linalg.norm(vectors, axis=1)
            found = []
            bounds = np.append(np.flatnonzero(np.append(True, run_key[1:] != run_key[:-1])), len(ids))
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start < 2:
                    continue
                rows = np.arange(start, end)
                blocks = np.unique(block[rows])
                # A tile of two blocks compares one with the other; each block has a tile of its own.
                tile, number = int(table["tile"][int(start)].as_py()), int(table["number"][int(start)].as_py())
                if tile // 65536 == tile % 65536:
                    left = right = rows
                elif len(blocks) < 2:
                    continue
                else:
                    left, right = rows[block[rows] == blocks[0]], rows[block[rows] == blocks[1]]
                near = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right]) >= cosine
                near &= left[:, None] != right[None, :]
                i, j = np.nonzero(near)
                if not len(i):
                    continue
                i, j = left[i], right[j]
                fresh = np.ones(len(i), dtype=bool)
                for earlier in range(number):
                    fresh &= keys[i, earlier] != keys[j, earlier]
                if left is not right:
                    i, j, fresh = np.append(i, j), np.append(j, i), np.append(fresh, fresh)
                links = np.bincount((i - start)[fresh], weights=copies[j][fresh], minlength=end - start)
                least = ids[rows].copy()
                while True:
                    lower = least.copy()
                    np.minimum.at(lower, i - start, least[j - start])
                    if (lower == least).all():
                        break
                    least = lower
                linked = np.unique(i - start)
                found.append((ids[rows][linked], least[linked], links[linked].astype(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b", "links"])

    return run


def similar_vectors(
    embeddings: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """One row per vector: ``id``, ``n_links`` (others at ``cosine`` or more), ``component`` (smallest id reachable) and ``kept``."""
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    classes = stored(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    sizes = classes.groupBy(F.size("vector").alias("size")).count().where("count > 1").orderBy("size").collect()
    everything = rows.join(classes.withColumnRenamed("id", "first"), "vector", "left")
    if not sizes:
        return _result(everything.withColumns({"links": F.lit(0), "component": F.lit(None).cast("long")}))
    found = [_links_of(classes.where(F.size("vector") == size), count, cosine) for size, count in sizes]
    found = stored(reduce(DataFrame.union, found), "vector-links")
    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    components = connected_components(found).withColumnRenamed("node", "first")
    return _result(everything.join(links, "first", "left").join(components, "first", "left"))


def _links_of(same: DataFrame, count: int, cosine: float) -> DataFrame:
    """Number of links of each vector in each table, and its component there, among ``count`` different vectors of one length."""
    sample = same.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    codes = fit_codes(_matrix(sample["vector"]), count, cosine)
    schema = same.select("id", "copies", "vector", F.array(F.lit(0)).alias("keys")).schema
    keyed = same.select("id", "copies", "vector").mapInArrow(_keys(codes), schema)
    entries = keyed.select("*", F.posexplode("keys").alias("number", "key"))
    full = entries.groupBy("number", "key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    placed = entries.join(F.broadcast(full) if codes.width <= 12 else full, ["number", "key"])
    placed = placed.withColumn("block", block_of(F.col("id"), blocks))
    placed = placed.withColumn("tile", F.explode(tiles(F.col("block"), blocks)))
    placed = placed.withColumn("run", F.xxhash64("number", "key", "tile")).drop("n", "key")
    return placed.repartition("run").sortWithinPartitions("run").mapInArrow(_links(cosine), "a long, b long, links long")


def _result(rows: DataFrame) -> DataFrame:
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    others = F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0)))
    return rows.select(
        "id", F.coalesce(others, F.lit(0)).cast("long").alias("n_links"), component.alias("component")
    ).withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(False)))
