"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a
threshold. The work runs in four steps:

1. *Sketch.* Each text gets its shingle set, a MinHash signature and band keys. Texts with
   equal sets form a class, and only one document of a class goes on.
2. *Candidates.* Documents that share a band key are compared by signature, a batch of
   hashes at a time. A pair is dropped as soon as the posterior chance that its similarity
   reaches the threshold falls below the chosen miss probability.
3. *Verification.* Surviving candidates are gathered in groups. Members of a group that share a band key
   are compared on their full shingle sets, so a long chain costs no more than its links.
4. *Components.* Confirmed links are joined into components.

Within a band or group, two rows already joined through others are not compared again.
Components need no more than that, so a group of thousands of similar documents takes about as many
comparisons as it has members, and emits fewer links than members. A group too large for
one task is dealt over pairs of blocks, so no pair is lost.

Null or blank texts have an empty set and no links. Rows that repeat an id are all
returned, with the component of the id. Rows without an id have no component and are not kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.components import connected_components
from wardflow.llm.textbytes import U64, mix, shingle_sets, slices
from wardflow.llm.work import block_of, stored, tiles

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BATCH_HASHES = 32
MISS_PROBABILITY = 1e-6
BLOCK_ROWS = 20_000
BLOCK_BYTES = 16 << 20
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64) * U64(2) + U64(1)

SKETCH = "id long, n_bytes long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"


def signatures(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash signature (32-bit values) of each non-empty set of sorted shingle hashes."""
    out = np.empty((len(offsets) - 1, HASHES), dtype=np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat((found * _MULTIPLIERS[k]) >> U64(32), offsets[:-1])
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    keys = np.zeros((len(values), BANDS), dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys ^ values[:, k::ROWS] ^ (np.arange(BANDS, dtype=np.uint64) << U64(40)))
    return keys


def least_matches(threshold: float, miss: float) -> dict[int, int]:
    """By number of compared hashes, the matches a pair needs to stay a candidate.

    With a flat prior, m matches in n hashes leave a Beta(m + 1, n - m + 1) posterior for the
    similarity. Its mass above the threshold equals the chance of at most m successes
    in n + 1 trials at the threshold. A signature keeps 8 bits of each hash, so chance
    matches only ever keep a pair.
    """
    needed = {}
    for n in range(BATCH_HASHES, HASHES + 1, BATCH_HASHES):
        mass, m = 0.0, -1
        while mass < miss:
            m += 1
            mass += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed[n] = m
    return needed


def may_be_similar(signature: np.ndarray, needed: dict[int, int]) -> Callable:
    """A test on row pairs that compares signatures in batches and drops pairs on the way."""

    def test(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        alive, matches = np.arange(len(i)), np.zeros(len(i), dtype=np.int32)
        for n, least in needed.items():
            part = slice(n - BATCH_HASHES, n)
            matches = matches + (signature[i[alive], part] == signature[j[alive], part]).sum(axis=1)
            stay = matches >= least
            alive, matches = alive[stay], matches[stay]
        passed = np.zeros(len(i), dtype=bool)
        passed[alive] = True
        return passed

    return test


def joined_runs(keys: Iterable[np.ndarray], test: Callable, chunk: int = 1 << 18) -> np.ndarray:
    """The first row of each row's component, from tests on rows that share a key.

    ``keys`` holds one or more arrays with a value for each row. For each array in turn, rows with equal
    values are tested at distance 1, 2, ... of each other, unless others have joined them. Runs
    of equal values that are joined throughout are left early.
    """
    parent = np.zeros(0, np.int64)
    for key in keys:
        n = len(key)
        parent = parent if len(parent) else np.arange(n)
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if n else order
        size = np.diff(np.append(first, n))
        last = np.repeat(first + size, size)
        left, distance = np.arange(n), 1
        while len(left := left[left + distance < last[left]]):
            for at in range(0, len(left), chunk):
                i, j = order[left[at : at + chunk]], order[left[at : at + chunk] + distance]
                open_ = parent[i] != parent[j]
                i, j = i[open_], j[open_]
                if len(i):
                    passed = test(i, j)
                    i, j = i[passed], j[passed]
                for a, b in zip(i.tolist(), j.tolist()):
                    while parent[a] != a:
                        a = parent[a]
                    while parent[b] != b:
                        b = parent[b]
                    parent[max(a, b)] = min(a, b)
                if len(i):
                    while (up := parent[parent] != parent).any():
                        parent[up] = parent[parent[up]]
            if distance & (distance - 1) == 0:
                apart = np.add.reduceat(parent[order] != np.repeat(parent[order[first]], size), first) > 0
                left = left[np.repeat(apart, size)[left]]
            distance += 1
    return parent


def joined_in_bands(run: np.ndarray, bands: np.ndarray, test: Callable) -> np.ndarray:
    """Components within each run from tests on rows that share a band key, each pair tested once at most."""
    tested = 0

    def fresh(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        passed = ~(bands[i, :tested] == bands[j, :tested]).any(axis=1)
        passed[passed] = test(i[passed], j[passed])
        return passed

    def keys() -> Iterator[np.ndarray]:
        nonlocal tested
        for tested in range(bands.shape[1]):
            yield mix(run.view(np.uint64) ^ bands[:, tested])

    return joined_runs(keys(), fresh)


def whole_runs(batches: Iterator[pa.RecordBatch], key: str, target: int = 20_000) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no run of equal keys is cut."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < target:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held, rows = [batch.slice(cut)], batch.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)


def _links(ids: np.ndarray, parent: np.ndarray) -> pa.RecordBatch:
    linked = parent != np.arange(len(parent))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[parent[linked]])], ["a", "b"])


def _sketch(shingle_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                found, offsets = shingle_sets(texts, shingle_words)
                sizes = np.diff(offsets)
                full = np.flatnonzero(sizes)
                set_a, set_b = np.zeros((2, texts.count), dtype=np.uint64)
                signature: list = [None] * texts.count
                bands: list = [None] * texts.count
                if len(full):
                    starts = offsets[:-1][full]
                    set_a[full] = np.add.reduceat(found, starts)
                    set_b[full] = np.add.reduceat(mix(found ^ U64(0x5851F42D4C957F2D)), starts)
                    values = signatures(found, np.append(starts, len(found)))
                    keys = band_keys(values)
                    small = values.astype(np.uint8)
                    for at, row in enumerate(full):
                        signature[row], bands[row] = small[at].tobytes(), keys[at].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(texts.first_row, texts.count),
                        pa.array(np.diff(texts.offsets)),
                        pa.array(sizes),
                        pa.array(set_a.view(np.int64)),
                        pa.array(set_b.view(np.int64)),
                        pa.array(signature, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["id", "n_bytes", "n_shingles", "set_a", "set_b", "signature", "bands"],
                )

    return run


def _candidates(needed: dict[int, int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "run"):
            signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
            parent = joined_runs([table["run"].to_numpy()], may_be_similar(signature, needed))
            yield _links(table["id"].to_numpy(), parent)

    return run


def _confirmed(shingle_words: int, percent: int, needed: dict[int, int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "run", target=2_000):
            sets: list[np.ndarray] = []
            values, keys = [], []
            for texts in slices(table["text"].combine_chunks() if table["text"].num_chunks != 1 else table["text"].chunk(0)):
                found, offsets = shingle_sets(texts, shingle_words)
                sets += np.split(found, offsets[1:-1])
                signature = signatures(found, offsets)
                values.append(signature.astype(np.uint8))
                keys.append(band_keys(signature))
            sizes = np.array([len(s) for s in sets])
            likely, bands = may_be_similar(np.concatenate(values), needed), np.concatenate(keys)

            def similar(i: np.ndarray, j: np.ndarray) -> np.ndarray:
                small, large = np.minimum(sizes[i], sizes[j]), np.maximum(sizes[i], sizes[j])
                passed = 100 * small >= percent * large
                passed[passed] = likely(i[passed], j[passed])
                for at in np.flatnonzero(passed):
                    a, b = sets[i[at]], sets[j[at]]
                    place = np.searchsorted(b, a)
                    place[place == len(b)] = 0
                    common = int((b[place] == a).sum())
                    passed[at] = 100 * common >= percent * (len(a) + len(b) - common)
                return passed

            yield _links(table["id"].to_numpy(), joined_in_bands(table["run"].to_numpy(), bands, similar))

    return run


def _runs(rows: DataFrame, *keys: str) -> DataFrame:
    """One 64-bit ``run`` for each key and tile, its rows together and sorted within a partition."""
    rows = rows.withColumn("run", F.xxhash64(*keys, "tile"))
    return rows.repartition("run").sortWithinPartitions("run", "id")


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``component`` and ``kept``.

    ``component`` is the smallest id reachable through links, ``kept`` tells whether the
    document is that one. Documents are linked if 100 * |intersection| >= percent * |union|.
    """
    needed = least_matches(percent / 100, miss_probability)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketch = stored(texts.mapInArrow(_sketch(shingle_words), SKETCH), "near-duplicate-sketch")
    set_key = ["n_shingles", "set_a", "set_b"]
    classes = sketch.where("n_shingles > 0 and id is not null").groupBy(*set_key).agg(F.min("id").alias("first"))
    members = sketch.select("id", *set_key).join(classes, set_key, "left")

    firsts = sketch.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    banded = firsts.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    banded = banded.join(shared, "band").select(
        "id", "band", F.explode(tiles(block_of(F.col("id"), blocks), blocks)).alias("tile")
    )
    banded = banded.join(sketch.select("id", "signature"), "id")
    candidates = _runs(banded, "band").select("run", "id", "signature")
    candidates = candidates.mapInArrow(_candidates(needed), "a long, b long")
    groups = connected_components(candidates)
    groups = groups.union(groups.select("component", "component").distinct())

    sized = groups.join(sketch.select(F.col("id").alias("node"), "n_bytes"), "node")
    totals = sized.groupBy("component").agg(F.sum("n_bytes").alias("total"))
    blocks = F.ceil((F.col("total") + 1) / BLOCK_BYTES)
    placed = groups.join(totals, "component").select(
        F.col("node").alias("id"), "component", F.explode(tiles(block_of(F.col("node"), blocks), blocks)).alias("tile")
    )
    grouped = texts.join(placed, "id")
    links = _runs(grouped, "component").select("run", "id", "text")
    links = links.mapInArrow(_confirmed(shingle_words, percent, needed), "a long, b long")
    found = connected_components(links)

    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return (
        members.join(found.withColumnRenamed("node", "first"), "first", "left")
        .select("id", "n_shingles", component.alias("component"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(False)))
    )
