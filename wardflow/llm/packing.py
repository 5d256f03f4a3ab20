"""Pack documents into training sequences of fixed capacity by conflict-constrained best fit.

A sequence takes pieces until it is full. Two rules keep it varied: no two documents of one duplicate
cluster share a sequence, and each source supplies at most ``per_source`` of its documents.

Each open sequence (bin) carries two bitmaps, one bit per cluster and ``per_source`` bits per source. Bins
are ordered by the room they have left. A piece goes to the bin with the least sufficient room; if that
bin's bitmaps conflict with the piece, the search goes on to the next larger one until a bin is
compatible. If none is, a new bin opens.

Only ids, lengths, sources and cluster keys are packed, never texts. Documents are dealt by hash over
shards of about ``SHARD_ROWS`` documents, each packed on its own, so no source or cluster, however large, meets in
one task. A document longer than a sequence is cut; its full pieces fill sequences of their own.

Null or non-positive lengths take no room and get one piece of length 0. A null source or cluster
conflicts with nothing. Rows that repeat an id are packed as separate documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 4096
PIECE = "id long, piece int, begin long, length long, sequence string, position long"


class Bins:
    """Open bins ordered by the room left, with the bitmaps of what they hold."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.rooms: list[tuple[int, int]] = []
        self.sources: list[int] = []
        self.clusters: list[int] = []
        self.source_bits: dict = {}
        self.cluster_bits: dict = {}

    def _masks(self, source, cluster) -> tuple[int, int]:
        slots = (1 << self.per_source) - 1
        place = None if source is None else self.source_bits.setdefault(source, len(self.source_bits))
        mark = None if cluster is None else self.cluster_bits.setdefault(cluster, len(self.cluster_bits))
        return 0 if place is None else slots << (place * self.per_source), 0 if mark is None else 1 << mark

    def place(self, length: int, source=None, cluster=None) -> tuple[int, int]:
        """Bin number and position of a piece put into the tightest compatible bin."""
        slots, mark = self._masks(source, cluster)
        at = bisect_left(self.rooms, (length, -1))
        while at < len(self.rooms):
            room, number = self.rooms[at]
            if not self.clusters[number] & mark and (not slots or self.sources[number] & slots != slots):
                del self.rooms[at]
                break
            at += 1
        else:
            room, number = self.capacity, len(self.sources)
            self.sources.append(0)
            self.clusters.append(0)
        free = slots & ~self.sources[number]
        self.sources[number] |= free & -free
        self.clusters[number] |= mark
        if room > length:
            insort(self.rooms, (room - length, number))
        return number, self.capacity - room


def whole_numbers(values: Iterable[int | None]) -> pd.Series:
    """A column of exact whole numbers and gaps."""
    return pd.Series(pd.array(list(values), dtype="Int64"))


def _pack(capacity: int, per_source: int):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        bins = Bins(capacity, per_source)
        number, rows = shard["shard"].iloc[0], []
        # Ids come as text: a column of numbers with gaps would lose the last digits of long ones.
        shard["id"] = whole_numbers(None if pd.isna(x) else int(x) for x in shard["id"])
        shared = shard["cluster"].duplicated(keep=False) & shard["cluster"].notna()
        order = shard.assign(rest=shard["length"] % capacity, shared=shared)
        order = order.sort_values(["rest", "id", "cluster"], ascending=[False, True, True], kind="stable")
        for doc in order.itertuples():
            doc_id = None if pd.isna(doc.id) else int(doc.id)
            full, rest = divmod(int(doc.length), capacity)
            for piece in range(full):
                at, _ = bins.place(capacity)
                rows.append((doc_id, piece, piece * capacity, capacity, f"{number}-{at}", 0))
            if rest or not full:
                source = None if pd.isna(doc.source) else doc.source
                at, position = bins.place(rest, source, doc.cluster if doc.shared else None)
                rows.append((doc_id, full, full * capacity, rest, f"{number}-{at}", position))
        out = pd.DataFrame(rows, columns=["id", "piece", "begin", "length", "sequence", "position"])
        return out.assign(id=whole_numbers(r[0] for r in rows))

    return run


def pack(
    documents: DataFrame,
    length: Column,
    cluster: Column,
    capacity: int,
    per_source: int = 4,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """One row per piece: ``id``, ``piece``, ``begin`` and ``length`` in the document, ``sequence`` and ``position`` in it.

    ``length`` and ``cluster`` are expressions over ``documents``: the room a document needs, and a
    value that duplicates share.
    """
    rows = documents.select(
        F.col(id_column).cast("long").cast("string").alias("id"),
        F.greatest(F.coalesce(length.cast("long"), F.lit(0)), F.lit(0)).alias("length"),
        F.col(source_column).cast("string").alias("source"),
        cluster.alias("cluster"),
    )
    shards = max(1, -(-documents.count() // SHARD_ROWS))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64(F.col("id").cast("long"), "length", F.lit("shard")), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(_pack(capacity, per_source), PIECE)
