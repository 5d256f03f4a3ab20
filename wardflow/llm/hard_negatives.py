"""Hard negatives for contrastive training: items of another class that score almost as high as true matches.

Every anchor is scored against all rows, but few scores are computed in full. A vector is cut into segments, and each
segment's mean and deviation are stored. For two vectors, the products of means plus or minus the products of
deviations, times the segment length, bound the inner product from both sides. Rows whose bounds rule
them out for all anchors of a block, and anchors ruled out for all rows, drop out; the rest is bounded again by
finer segments, and only what remains is scored exactly. The scores to beat rise while a task reads its rows.

Anchors are taken in blocks of bounded size, which are sent to all tasks; each block scans the stored rows twice, for
the best matches and then for the negatives that these allow. Vectors are never shuffled again, and a task
returns only the best few rows of each anchor.

Scores are whole numbers: components are first rounded down to multiples of 1 / ``scale`` and counted in these.
Rows with a null id or label, a null vector, or a null or non-finite component take no part. Shorter vectors count as
padded with zeros. Rows that share the anchor's id are never its matches. An anchor repeated in full counts once.
Vectors so large that scores could exceed 2^53 are an error. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.work import stored
from wardflow.session import new_work_dir

SEGMENTS = (4, 16)
ANCHORS_AT_ONCE = 16_384
TILE = (512, 4_096)  # anchors and rows compared at once
SCORED = "anchor int, slot int, id long, score long"
RESULT = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)


def matrix(column: pa.Array, size: int | None = None) -> np.ndarray:
    """A list column as rows of doubles, padded with zeros to ``size``."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    size = size or int(lengths.max(initial=0))
    result = np.zeros((len(lengths), size))
    row = np.repeat(np.arange(len(lengths)), lengths)
    result[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return result


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Means and deviations of each vector's segments, coarse ones first, so scaled that products need no factor."""
    parts = []
    for count in SEGMENTS:
        cut = vectors.reshape(len(vectors), count, -1)
        parts += [cut.mean(axis=2), cut.std(axis=2)]
    return np.hstack([p * np.sqrt(vectors.shape[1] / p.shape[1]) for p in parts])


def _summarise(scale: int, size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.floor(matrix(batch.column("vector"), size) * scale)
            lists = (pa.array(list(x), pa.list_(pa.float64())) for x in (vectors, summaries(vectors)))
            norms = pa.array(np.linalg.norm(vectors, axis=1), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *lists, norms], ["id", "label", "vector", "summary", "norm"])

    return run


@dataclass
class Rows:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    summary: np.ndarray
    norm: float

    @classmethod
    def read(cls, table: pa.RecordBatch | pa.Table) -> Rows:
        table = pa.Table.from_batches([table]) if isinstance(table, pa.RecordBatch) else table
        order = np.argsort(table["id"].to_numpy(), kind="stable")
        lists = []
        for name in ("vector", "summary"):
            column = table[name].combine_chunks()
            column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
            lists.append(matrix(column)[order])
        return cls(*(table[c].to_numpy()[order] for c in ("id", "label")), *lists, float(table["norm"].to_numpy().max(initial=0)))

    def part(self, chosen) -> Rows:
        return Rows(self.ids[chosen], self.labels[chosen], self.vectors[chosen], self.summary[chosen], self.norm)


@dataclass
class Wanted:
    """What an anchor looks for, in one or more slots: the best ``count`` scores from ``floor`` to ``ceiling``."""

    same_label: bool
    floor: np.ndarray
    ceiling: np.ndarray
    count: int


class Best:
    """The best rows found so far for each anchor and slot."""

    def __init__(self, anchors: Rows, wanted: Wanted):
        self.anchors, self.wanted = anchors, wanted
        shape = (*wanted.floor.shape, wanted.count)
        self.scores, self.ids = np.full(shape, -np.inf), np.full(shape, np.iinfo(np.int64).max)

    def add(self, rows: Rows) -> None:
        for low in range(0, len(self.anchors.ids), TILE[0]):
            self._compare(np.arange(low, min(low + TILE[0], len(self.anchors.ids))), rows)

    def _compare(self, at: np.ndarray, rows: Rows) -> None:
        wanted, anchors = self.wanted, self.anchors
        needed = np.maximum(wanted.floor[at], self.scores[at, :, -1])
        least, most = needed.min(axis=1), wanted.ceiling[at].max(axis=1)
        slack = 0.5 + 1e-12 * anchors.norm * rows.norm  # scores are whole numbers
        open_pairs = (anchors.labels[at][:, None] == rows.labels) == wanted.same_label
        open_pairs &= anchors.ids[at][:, None] != rows.ids
        begin = 0
        for count in SEGMENTS:
            means, deviations = slice(begin, begin + count), slice(begin + count, begin + 2 * count)
            begin += 2 * count
            middle = anchors.summary[at, means] @ rows.summary[:, means].T
            around = anchors.summary[at, deviations] @ rows.summary[:, deviations].T + slack
            open_pairs &= (middle + around >= least[:, None]) & (middle - around <= most[:, None])
            left, right = open_pairs.any(axis=1), open_pairs.any(axis=0)
            at, rows, needed, least, most = at[left], rows.part(right), needed[left], least[left], most[left]
            open_pairs = open_pairs[np.ix_(left, right)]
            if not len(at):
                return
        scores = np.where(open_pairs, anchors.vectors[at] @ rows.vectors.T, -np.inf)
        for slot in range(needed.shape[1]):
            self._keep(at, slot, np.where((scores >= needed[:, [slot]]) & (scores <= wanted.ceiling[at, slot][:, None]), scores, -np.inf), rows.ids)

    def _keep(self, at: np.ndarray, slot: int, scores: np.ndarray, ids: np.ndarray) -> None:
        count = self.wanted.count
        if scores.shape[1] > count:
            last = np.partition(scores, scores.shape[1] - count, axis=1)[:, [scores.shape[1] - count]]
            scores = np.where(scores >= last, scores, -np.inf)
        i, j = np.nonzero(scores > -np.inf)
        if not len(i):
            return
        owner = np.append(np.repeat(np.arange(len(at)), count), i)
        score = np.append(self.scores[at, slot].ravel(), scores[i, j])
        known = np.append(self.ids[at, slot].ravel(), ids[j])
        order = np.lexsort((known, -score, owner))
        sizes = np.bincount(owner)
        rank = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order = order[rank < count]
        self.scores[at, slot] = score[order].reshape(-1, count)
        self.ids[at, slot] = known[order].reshape(-1, count)

    def batch(self) -> pa.RecordBatch:
        anchor, slot, rank = np.nonzero(self.scores > -np.inf)
        columns = anchor.astype(np.int32), slot.astype(np.int32), self.ids[anchor, slot, rank], self.scores[anchor, slot, rank].astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "slot", "id", "score"])


def _scan(anchors: Rows, wanted: Wanted) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(anchors, wanted)
        for batch in batches:
            for low in range(0, batch.num_rows, TILE[1]):
                best.add(Rows.read(batch.slice(low, TILE[1])))
        yield best.batch()

    return run


def best_rows(rows: DataFrame, anchors: Rows, wanted: Wanted) -> DataFrame:
    """The wanted rows of each anchor and slot, ranked by score, then id."""
    found = rows.mapInArrow(_scan(anchors, wanted), SCORED)
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted.count)


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label: the best rows of other labels.

    A negative scores no more than the positive and at least ``percent`` percent of it. ``is_anchor`` is a
    condition on the columns of ``embeddings``. An anchor without a match, and a match without a
    negative, give no row. Equal scores are ranked by the smaller id.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite)
    usable = usable.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    spark = embeddings.sparkSession
    count, longest, wanted = usable.agg(F.count("*"), F.max(F.size("vector")), F.count_if("is_anchor")).first()
    if not wanted:
        return spark.createDataFrame([], RESULT)
    size = max(1, ceil(longest / SEGMENTS[-1])) * SEGMENTS[-1]
    in_part = min(max(TILE[1], count // 256), 250_000)
    schema = "id long, label long, vector array<double>, summary array<double>, norm double"
    dealt = usable.repartition(ceil(count / in_part), "id")
    rows = stored(dealt.select("id", "label", "vector").mapInArrow(_summarise(scale, size), schema), "summarised-vectors")
    if rows.agg(F.max("norm")).first()[0] ** 2 >= 2**53:
        raise ValueError("vectors are too large for exact scores; choose a smaller scale")

    blocks = ceil(wanted / ANCHORS_AT_ONCE)
    block = F.pmod(F.xxhash64(F.lit("block"), "id"), F.lit(blocks))
    anchors = stored(usable.where("is_anchor").select("id", block.alias("block")).distinct(), "anchors")
    result = new_work_dir(spark, "hard-negatives")
    for number in range(blocks):
        chosen = rows.join(anchors.where(F.col("block") == number), "id", "left_semi").distinct()
        _mine(rows, Rows.read(chosen.toArrow()), positives, negatives, percent).write.mode("append").parquet(result)
    return spark.read.schema(RESULT).parquet(result)


def _mine(rows: DataFrame, anchors: Rows, positives: int, negatives: int, percent: int) -> DataFrame:
    """The hard negatives of one block of anchors; the driver sees the block and its best matches, no more."""
    shape = (len(anchors.ids), 1)
    matches = best_rows(rows, anchors, Wanted(True, np.full(shape, -np.inf), np.full(shape, np.inf), positives)).toArrow()
    anchor, slot = matches["anchor"].to_numpy(), matches["rank"].to_numpy() - 1
    ids, scores = np.zeros((len(anchors.ids), positives), np.int64), np.full((len(anchors.ids), positives), -1, np.int64)
    ids[anchor, slot], scores[anchor, slot] = matches["id"].to_numpy(), matches["score"].to_numpy()
    # Below a negative score nothing qualifies: the floor would lie above it.
    floor = np.where(scores < 0, np.inf, -(-percent * scores // 100))
    found = best_rows(rows, anchors, Wanted(False, floor, scores.astype(np.float64), negatives))
    asked = pa.table(
        {
            "anchor": anchor, "slot": slot.astype(np.int32), "anchor_id": anchors.ids[anchor],
            "positive_id": ids[anchor, slot], "positive_score": scores[anchor, slot],
        }
    )
    named = found.join(rows.sparkSession.createDataFrame(asked), ["anchor", "slot"])
    return named.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
