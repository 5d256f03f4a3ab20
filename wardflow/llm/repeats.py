"""Exact removal of long byte strings that occur more than once in a corpus.

A byte goes if some string of ``length`` bytes covers it that also starts elsewhere, in
another document or in the same one.

Comparing every position of a corpus would shuffle many times its size. Instead each
document is cut at *anchors*: of all half-length strings inside a window of ``length`` bytes, the one
with the smallest hash. Equal windows choose the same anchor, so only windows with a
repeated anchor can repeat. An anchor and the consecutive windows that chose it form a
*segment*; there is about one for every quarter window of text.

* Segments equal in all bytes repeat as a whole; counting their hashes settles them.
* Segments that share an anchor but differ (the two ends of a shared passage) are compared
  window by window, each distinct segment once, with its own bytes only.

Counts are combined before each shuffle. An anchor with very many distinct surroundings is
dealt out by the position of the anchor in the window, as windows that differ in it are never equal.

Null counts as an empty text. Rows that repeat an id are separate documents, and each is
returned; equal texts of ``length`` bytes or more are removed entirely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.near_duplicates import whole_runs
from wardflow.llm.textbytes import U64, Texts, mix, range_hashes, slices
from wardflow.llm.work import stored

SEGMENT = "id long, text_key long, start int, windows int, lead int, anchor long, segment long"
SEGMENTS_IN_TASK = 20_000


def window_anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start of each window, its anchor's position, and for every byte the prefix sums and short-string hashes."""
    short = length // 2
    prefix = texts.prefix()
    size = len(texts.data) - short + 1
    if size <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), prefix, np.zeros(0, np.uint64)
    places = np.arange(size)
    hashes = range_hashes(prefix, places, places + short)
    least, where, width, span = hashes, places, 1, length - short + 1
    while width < span:
        step = min(width, span - width)
        smaller = least[step:] < least[: len(least) - step]
        where = np.where(smaller, where[step:], where[: len(where) - step])
        least = hashes[where]
        width += step
    sizes = np.diff(texts.offsets) - length + 1
    rows = np.flatnonzero(sizes > 0)
    counts = sizes[rows]
    starts = np.arange(counts.sum()) + np.repeat(texts.offsets[:-1][rows] - np.cumsum(counts) + counts, counts)
    return starts, where[starts], prefix, hashes


def _segments(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                starts, anchors, prefix, hashes = window_anchors(texts, length)
                if not len(starts):
                    continue
                fresh = np.append(True, (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1))
                first = np.flatnonzero(fresh)
                lows, windows = starts[first], np.diff(np.append(first, len(starts)))
                at = anchors[first]
                whole = range_hashes(prefix, lows, lows + windows + length - 1)
                rows = np.searchsorted(texts.offsets, lows, side="right") - 1
                lead = at - lows
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(rows + texts.first_row)),
                        batch.column("text_key").take(pa.array(rows + texts.first_row)),
                        pa.array((lows - texts.offsets[rows]).astype(np.int32)),
                        pa.array(windows.astype(np.int32)),
                        pa.array(lead.astype(np.int32)),
                        pa.array(hashes[at].view(np.int64)),
                        pa.array(mix(whole ^ (lead.astype(np.uint64) << U64(32)) ^ windows.astype(np.uint64)).view(np.int64)),
                    ],
                    ["id", "text_key", "start", "windows", "lead", "anchor", "segment"],
                )

    return run


def _equal_windows(length: int) -> Callable:
    """Of segments that share an anchor, the ranges of windows that occur in more than one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "run", target=5_000):
            column = table["bytes"].combine_chunks()
            column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
            keys, lead = table["run"].to_numpy().view(np.uint64), table["lead"].to_numpy()
            owners, offsets, seen = [], [], []
            for texts in slices(column, 1 << 30):
                sizes = np.diff(texts.offsets) - length + 1
                owner = np.repeat(np.arange(texts.count), sizes)
                offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                at = texts.offsets[owner] + offset
                owner = owner + texts.first_row
                distance = (lead[owner] - offset).astype(np.uint64)
                hashes = range_hashes(texts.prefix(), at, at + length)
                owners.append(owner)
                offsets.append(offset)
                seen.append(mix(hashes ^ mix(keys[owner] + distance)))
            owner, offset, hashes = (np.concatenate(x) for x in (owners, offsets, seen))
            _, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
            again = np.flatnonzero((count[place] > 1) & table["single"].to_numpy(zero_copy_only=False)[owner])
            owner, offset = owner[again], offset[again]
            cut = np.append(True, (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)) if len(owner) else []
            first = np.flatnonzero(cut)
            rows = pa.array(owner[first])
            begin = table["start"].to_numpy()[owner[first]] + offset[first]
            end = begin + np.diff(np.append(first, len(owner))) + length - 1
            yield pa.RecordBatch.from_arrays(
                [
                    table["id"].take(rows).combine_chunks(),
                    table["text_key"].take(rows).combine_chunks(),
                    pa.array(begin.astype(np.int32)),
                    pa.array(end.astype(np.int32)),
                ],
                ["id", "text_key", "begin", "end"],
            )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
            raw = text.as_py() or b""
            parts, at, gone, n = [], 0, 0, 0
            begin = end = -1
            for r in sorted((r["begin"], r["end"]) for r in ranges or ()):
                if r[0] > end:
                    if n:
                        parts.append(raw[at:begin])
                        at, gone = end, gone + end - begin
                    (begin, end), n = r, n + 1
                else:
                    end = max(end, r[1])
            if n:
                parts.append(raw[at:begin])
                at, gone = end, gone + end - begin
            parts.append(raw[at:])
            kept.append(b"".join(parts))
            removed.append(gone)
            spans.append(n)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(spans, pa.int64()),
                pa.array(kept, pa.binary()),
            ],
            ["id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def without_repeats(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400
) -> DataFrame:
    """One row per document: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes, ``kept``."""
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("text_key"), "text")
    segments = stored(texts.mapInArrow(_segments(length), SEGMENT), "repeat-segments")

    anchors = segments.groupBy("anchor").agg(
        F.count("*").alias("uses"), (F.min("segment") != F.max("segment")).alias("mixed")
    )
    # Counts are written before they are joined: Spark then splits the rows of an anchor that is everywhere.
    anchors = stored(anchors.where("uses > 1"), "anchor-counts")
    again = stored(segments.join(anchors, "anchor"), "repeated-anchors")
    document = ["id", "text_key"]
    whole = again.where("not mixed").select(*document, "start", "windows")

    place = F.struct("id", "text_key", "start", "windows", "lead")
    distinct = again.where("mixed").groupBy("anchor", "segment").agg(F.count("*").alias("n"), F.min(place).alias("at"))
    copied = again.where("mixed").join(distinct.where("n > 1"), ["anchor", "segment"])
    whole = whole.union(copied.select(*document, "start", "windows")).select(
        *document, F.col("start").alias("begin"), (F.col("start") + F.col("windows") + length - 1).alias("end")
    )

    crowds = distinct.groupBy("anchor").agg(F.ceil(F.count("*") / SEGMENTS_IN_TASK).cast("int").alias("parts"))
    unsettled = distinct.select("anchor", (F.col("n") == 1).alias("single"), "at.*").join(crowds, "anchor")
    unsettled = _by_lead(unsettled, length)
    compared = (
        texts.join(unsettled, (texts.text_key == unsettled.key) & texts.id.eqNullSafe(unsettled.owner))
        .select(
            *document, "run", "single", "start", "lead",
            F.expr(f"substring(text, start + 1, windows + {length - 1})").alias("bytes"),
        )
        .repartition("run")
        .sortWithinPartitions("run")
        .mapInArrow(_equal_windows(length), "id long, text_key long, begin int, end int")
    )
    ranges = whole.union(compared).groupBy(F.col("id").alias("owner"), F.col("text_key").alias("key"))
    ranges = ranges.agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    marked = texts.join(ranges, (texts.text_key == ranges.key) & texts.id.eqNullSafe(ranges.owner), "left")
    return marked.select("id", "text", "ranges").mapInArrow(
        _cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _by_lead(segments: DataFrame, length: int) -> DataFrame:
    """Cut the segments of crowded anchors into parts by the anchor's distance from the window's start.

    A window at distance d from its anchor goes to part ``d * parts div (length / 2 + 1)``. All bounds are
    whole-number divisions: a rounded one would leave out the window at a part's edge.
    """
    span = length - length // 2 + 1
    lowest = F.col("lead") - F.col("windows") + 1
    cut = segments.withColumn("parts", F.least("parts", F.lit(span)).cast("long")).withColumn("lowest", lowest)
    cut = cut.withColumn("part", F.expr(f"explode(sequence(lowest * parts div {span}, lead * parts div {span}))"))
    high = F.least("lead", F.expr(f"((part + 1) * {span} + parts - 1) div parts - 1"))
    low = F.greatest("lowest", F.expr(f"(part * {span} + parts - 1) div parts"))
    return cut.select(
        F.col("id").alias("owner"), F.col("text_key").alias("key"), "single",
        F.xxhash64("anchor", "part").alias("run"),
        (F.col("start") + F.col("lead") - high).cast("int").alias("start"),
        (high - low + 1).cast("int").alias("windows"),
        high.cast("int").alias("lead"),
    ).where("windows > 0")
