"""Prefix trie of conversations: which openings are shared, by how many, and what storing them once would save.

Conversations are sorted by their turns. Those that start with the same turns then lie next to each other, and
the number of turns that neighbours share (their LCP) tells where such an interval ends. For each prefix of
each conversation, a sparse table of range minima over the LCPs is searched in both directions for the
first neighbour that shares less. Each prefix finds its interval by itself, without a stack or the trie's other nodes.

The order is dealt over ranges, one task each. A range also gets the last conversation before it and the first one
after it. All figures of a node are sums over its conversations, so a node that lies in several ranges is put
together from parts; only such nodes are shuffled. A turn is known by two 64-bit hashes and its length.

Null roles and texts count as empty. Turns are taken in order of their number, null first; equal numbers in a fixed order.
Turns without a conversation id are left out. Copies of a turn in one conversation are turns of their own.
Other columns are ignored. An empty table has no nodes, not even a root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.near_duplicates import whole_runs
from wardflow.llm.passages import run_sums
from wardflow.llm.textbytes import range_hashes
from wardflow.llm.work import stored

SMALLEST_RANGE = 2_000
NO_ENDS = sha256(b"").hexdigest()
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, key_a long, key_b long, above_a long, above_b long, ending string, range int"
)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class RangeMinima:
    """Sparse table: the minimum of every run whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def within(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Minimum over each ``low..high``, both included."""
        level = np.frexp(high - low + 1)[1] - 1
        result = np.empty(len(low), dtype=self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            result[at] = np.minimum(self.levels[k][low[at]], self.levels[k][high[at] + 1 - (1 << k)])
        return result

    def leftmost(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest position from which all values up to ``at``, the first excluded, are ``least`` or more."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            begin = at + 1 - (1 << k)
            at = np.where((begin > 0) & (self.levels[k][np.maximum(begin, 0)] >= least), begin - 1, at)
        return at

    def rightmost(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The largest position up to which all values after ``at`` are ``least`` or more."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            row = self.levels[k]
            at = np.where((at + 1 < len(row)) & (row[np.minimum(at + 1, len(row) - 1)] >= least), at + (1 << k), at)
        return at


def shared_turns(sizes: np.ndarray, offsets: np.ndarray, *hashes: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it; -1 for the first."""
    least = np.minimum(sizes[1:], sizes[:-1])
    row = np.repeat(np.arange(1, len(sizes)), least)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(least) - least, least)
    differs = np.zeros(len(row), dtype=bool)
    for values in hashes:
        differs |= values[offsets[row] + turn] != values[offsets[row - 1] + turn]
    shared = np.append(-1, least)
    np.minimum.at(shared, row[differs], turn[differs])
    return shared


def _range_nodes(number: int, rows: pa.Table) -> pa.RecordBatch:
    """The trie's nodes in one range of sorted conversations; nodes that go on outside it are marked by keys."""
    ids, guard = rows["id"].to_numpy(), rows["guard"].to_numpy()
    turns = rows["turns"].combine_chunks()
    turns = turns.chunk(0) if isinstance(turns, pa.ChunkedArray) else turns
    sizes = turns.value_lengths().to_numpy().astype(np.int64)
    a, b, chars = (turns.flatten().field(k).to_numpy() for k in range(3))
    offsets = np.append(0, np.cumsum(sizes))
    shared = shared_turns(sizes, offsets, a, b)
    own = np.flatnonzero(guard == 0)
    first, end = own[0], own[-1] + 1

    # Every prefix of every conversation, and the first conversation here that has it.
    count = sizes[first:end] + 1
    place = np.append(0, np.cumsum(count))
    row = np.repeat(np.arange(first, end), count)
    depth = np.arange(len(row)) - place[row - first]
    minima = RangeMinima(shared)
    left = minima.leftmost(row, depth)
    inside = np.maximum(left, first)
    node = np.flatnonzero(inside == row)
    begins, low, depth = left[node] == row[node], row[node], depth[node]
    right = minima.rightmost(low, depth)
    high = np.minimum(right, end - 1)
    is_open = ~begins | (right >= end)

    # Sums over a node's conversations. Text that a conversation shares with the one before it is stored there.
    length = np.append(0, np.cumsum(chars))
    total = length[offsets[1:]] - length[offsets[:-1]]
    fresh = length[offsets[1:]] - length[offsets[:-1] + np.maximum(shared, 0)]
    leaf = np.append(shared[1:] < sizes[:-1], True)
    totals, freshes, leaves = (np.append(0, np.cumsum(x)) for x in (total, fresh, leaf))
    above = length[offsets[low] + np.maximum(depth - 1, 0)] - length[offsets[low]]
    members = high - low + 1
    all_text = totals[high + 1] - totals[low] - members * above
    text_once = freshes[high + 1] - freshes[low + 1] + np.where(begins, total[low] - above, fresh[low])

    numbers = np.full(len(row), -1)
    numbers[node] = np.arange(len(node))
    parent = numbers[place[inside[node - 1] - first] + depth - 1]
    below = depth > 0
    children = np.bincount(parent[below & begins], minlength=len(node))
    smallest = RangeMinima(ids).within(low, high)
    sums = [run_sums(x.view(np.uint64)) for x in (a, b)]
    keys = [range_hashes(s, offsets[low], offsets[low] + depth).view(np.int64) for s in sums]
    parent_open = below & is_open[parent]

    ends, ending = np.full(len(node), NO_ENDS, dtype=object), np.full(len(node), None, dtype=object)
    same = (shared[first + 1 : end] == sizes[first : end - 1]) & (sizes[first + 1 : end] == sizes[first : end - 1])
    last = np.flatnonzero(np.append(~same, True)) + first
    for k in np.flatnonzero(sizes[low] == depth):
        joined = ",".join(map(str, ids[low[k] : last[np.searchsorted(last, low[k])] + 1].tolist()))
        if is_open[k]:
            ending[k] = joined
        else:
            ends[k] = sha256(joined.encode()).hexdigest()

    columns = [
        smallest, depth, pa.array(smallest[parent], mask=~below | parent_open), members, children,
        leaves[high + 1] - leaves[low], all_text - text_once, pa.array(ends, pa.string()),
        *(pa.array(k, mask=~is_open) for k in keys), *(pa.array(k[parent], mask=~parent_open) for k in keys),
        pa.array(ending, pa.string()), np.full(len(node), number, np.int32),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in NODE.split(", ")])


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_runs(batches, "range", target=1):
        ranges = table["range"].to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(ranges)) + 1), len(ranges)]
        for low, high in zip(bounds[:-1], bounds[1:]):
            yield _range_nodes(int(ranges[low]), table.slice(low, high - low))


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each node over its parts in order, which are read as a stream."""
    keys = ["key_a", "key_b", "depth"]
    parts = (r for batch in batches for r in batch.to_pylist())
    for key, rows in groupby(parts, key=lambda r: tuple(r[k] for k in keys)):
        digest, comma = sha256(), b""
        for r in rows:
            digest.update(comma + r["ending"].encode())
            comma = b","
        yield pa.RecordBatch.from_pylist([dict(zip(keys, key)) | {"ends": digest.hexdigest()}])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns: how many conversations start with it, and what lies below.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` may add ids without any turn.
    A node is named by the smallest id among its conversations and its ``depth``. ``saved_tokens`` is the
    text, in characters, that need not be stored again in the node's subtree. ``ends_sha256`` is the hash
    of the ids, in order, of the conversations that end at the node.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("turn"), role, text).alias("b"),
        F.length(text).cast("long").alias("chars"),
    )
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("id"), turn.alias("turn"))
    if conversations is not None:
        every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("id"))
        rows = rows.unionByName(every, allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t.a.alias("a"), t.b.alias("b"), t.chars.alias("chars")))
    sequences = stored(rows.groupBy("id").agg(ordered.alias("turns")), "conversations")

    count = sequences.count()
    ranges = max(1, ceil(count / max(SMALLEST_RANGE, isqrt(count))))
    ranged = sequences.repartitionByRange(ranges, "turns", "id").withColumn("range", F.spark_partition_id())
    ranged = stored(ranged, "conversation-ranges")
    row, order = F.struct("turns", "id"), Window.orderBy("range")  # one row for each range
    edges = ranged.groupBy("range").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    edges = edges.select("range", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    parts = ranged.select("range", F.lit(0).alias("guard"), "turns", "id")
    for name, guard in (("before", -1), ("after", 1)):
        parts = parts.union(edges.where(F.col(name).isNotNull()).select("range", F.lit(guard), f"{name}.turns", f"{name}.id"))
    parts = parts.repartition("range").sortWithinPartitions("range", "guard", "turns", "id")
    nodes = stored(parts.mapInArrow(_nodes, NODE), "trie-parts")

    key = ["key_a", "key_b", "depth"]
    cut = nodes.where("key_a is not null")
    hashes = cut.where("ending is not null").select(*key, "range", "ending").repartition(*key)
    hashes = hashes.sortWithinPartitions(*key, "range").mapInArrow(_hash_in_order, "key_a long, key_b long, depth long, ends string")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = cut.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.first("above_a").alias("above_a"), F.first("above_b").alias("above_b"),
        *(F.sum(c).alias(c) for c in sums),
    )
    merged = stored(merged.join(hashes, key, "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS))), "merged-nodes")

    known = [c for c in RESULT if c != "parent_conv_id"]
    above = ["above_a", "above_b"]
    every = nodes.where("key_a is null").select(*known, *above, "parent_conv_id")
    every = every.union(merged.select(*known, *above, F.lit(None).cast("long")))
    parents = merged.select(
        F.col("key_a").alias("above_a"), F.col("key_b").alias("above_b"), (F.col("depth") + 1).alias("depth"),
        F.col("conv_id").alias("merged_parent"),
    )
    every = every.join(parents, [*above, "depth"], "left")
    return every.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "merged_parent")).select(*RESULT)
