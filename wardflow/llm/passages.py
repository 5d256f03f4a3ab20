"""Exact removal of long word passages that occur more than once, by compressed full-text indexes.

A word goes if some run of ``length`` words covers it that also starts elsewhere, in another
document or in the same one.

Documents are dealt over many small indexes so that equal runs always meet in one. Of all short
word runs inside a window of ``length`` words, the one with the smallest hash is the window's *anchor*; equal
windows have equal anchors. The consecutive windows of a document that share an anchor form a *segment*, and
the segments of an anchor go to one index. Anchors that occur once cannot lie in a repeat and go nowhere.

Each index is an FM-index: the Burrows-Wheeler transform of its segments in a wavelet tree of packed bits. Segments
are streamed against it. Backward search extends a match to the left, word by word, for as long as it
occurs twice; the lengths reached are the matching statistics, and matches of ``length`` words or more are reported.

Equal segments are counted before they are shuffled and indexed once or twice, whatever their number. The
segments of an anchor with very many different surroundings are cut into single windows, counted in the same way.

Null counts as an empty text. Rows that repeat an id, or have none, are separate documents, and each is
returned. Documents shorter than ``length`` words are kept whole. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.near_duplicates import whole_runs
from wardflow.llm.textbytes import BASE, U64, Texts, mix, range_hashes, slices, word_ranges
from wardflow.llm.work import stored

SEGMENT = "id long, text_key long, start int, windows int, anchor long, segment long"
PIECE = "anchor long, segment long, offset int, piece long, copies int, words array<long>"
CROWDED = 5_000  # different segments of one anchor
INDEXED = 10_000  # pieces in one index


# --- segments --------------------------------------------------------------------------


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word as it stands, and where each text's words begin (one more offset at the end)."""
    starts, stops = word_ranges(texts)
    return range_hashes(texts.prefix(), starts, stops), np.searchsorted(starts, texts.offsets)


def run_sums(words: np.ndarray) -> np.ndarray:
    """Prefix sums that give ``range_hashes`` the hash of any run of words."""
    powers = np.full(len(words), BASE, dtype=np.uint64)
    powers[:1] = 1
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * np.cumprod(powers, dtype=np.uint64), out=sums[1:])
    return sums


def smallest_within(values: np.ndarray, span: int) -> np.ndarray:
    """Position of the smallest of every ``span`` consecutive values, the first one of equals."""
    where, width = np.arange(len(values)), 1
    while width < span:
        step = min(width, span - width)
        left, right = where[: len(where) - step], where[step:]
        where = np.where(values[right] < values[left], right, left)
        width += step
    return where


def _segments(length: int) -> Callable:
    short = max(1, length // 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                words, offsets = word_hashes(texts)
                sizes = np.maximum(np.diff(offsets) - length + 1, 0)
                if not sizes.any():
                    continue
                sums, places = run_sums(words), np.arange(len(words) - short + 1)
                short_runs = range_hashes(sums, places, places + short)
                row = np.repeat(np.arange(texts.count), sizes)
                starts = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[row]
                anchors = smallest_within(short_runs, length - short + 1)[starts]
                fresh = np.append(True, (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]))
                first = np.flatnonzero(fresh)
                lows, windows, at = starts[first], np.diff(np.append(first, len(row))), anchors[first]
                whole = range_hashes(sums, lows, lows + windows + length - 1)
                shape = ((at - lows).astype(np.uint64) << U64(32)) ^ windows.astype(np.uint64)
                owner = pa.array(row[first] + texts.first_row)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(owner),
                        batch.column("text_key").take(owner),
                        pa.array((lows - offsets[row[first]]).astype(np.int32)),
                        pa.array(windows.astype(np.int32)),
                        pa.array(short_runs[at].view(np.int64)),
                        pa.array(mix(whole ^ mix(shape)).view(np.int64)),
                    ],
                    ["id", "text_key", "start", "windows", "anchor", "segment"],
                )

    return run


def _pieces(length: int) -> Callable:
    """The words of the wanted segments of each text; those of crowded anchors as single windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            for texts in slices(batch.column("text")):
                words, offsets = word_hashes(texts)
                part = wanted.slice(texts.first_row, texts.count)
                row = np.repeat(np.arange(texts.count), part.value_lengths().to_numpy())
                part = part.flatten()
                anchor, segment, start, windows, copies, crowded = (
                    part.field(k).to_numpy(zero_copy_only=False) for k in range(6)
                )
                start = start + offsets[row]
                number = np.where(crowded, windows, 1)
                owner = np.repeat(np.arange(len(start)), number)
                offset = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
                begin = start[owner] + offset
                size = np.where(crowded, length, windows + length - 1)[owner]
                # A single window is known by its own words, so that equal ones count as copies.
                key = range_hashes(run_sums(words), begin, begin + size).view(np.int64)
                bounds = np.append(0, np.cumsum(size))
                taken = np.arange(bounds[-1]) + np.repeat(begin - bounds[:-1], size)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor[owner]),
                        pa.array(segment[owner]),
                        pa.array(np.where(crowded[owner], offset, -1).astype(np.int32)),
                        pa.array(np.where(crowded[owner], key, segment[owner])),
                        pa.array(copies[owner].astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(words[taken].view(np.int64))),
                    ],
                    ["anchor", "segment", "offset", "piece", "copies", "words"],
                )

    return run


# --- index -----------------------------------------------------------------------------


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; 0 ends a piece, and no two ends are equal."""
    size, ends = len(symbols), symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, ends.sum() + symbols)
    width = 1
    while True:
        following = np.zeros(size, dtype=np.int64)
        following[: max(0, size - width)] = rank[width:] + 1
        key = rank * (2 * size + 2) + following
        order = np.argsort(key, kind="stable")
        ranked = np.append(0, np.cumsum(np.diff(key[order]) != 0))
        rank = np.empty(size, dtype=np.int64)
        rank[order] = ranked
        if ranked[-1] == size - 1:
            return order
        width *= 2


class PassageIndex:
    """FM-index over pieces of text, each a run of symbols from 1 up that ends with a 0."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        last = symbols[suffix_order(symbols) - 1]
        highest = int(symbols.max())
        self.levels = []
        for shift in reversed(range(max(1, highest.bit_length()))):
            bits = (last >> shift & 1).astype(bool)
            packed = np.zeros(self.size // 64 + 1, dtype=np.uint64)
            packed.view(np.uint8)[: (self.size + 7) // 8] = np.packbits(bits, bitorder="little")
            ones = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.levels.append((shift, packed, ones, self.size - ones[-1]))
            last = np.concatenate([last[~bits], last[bits]])
        every = np.arange(highest + 1)
        smaller = np.append(0, np.cumsum(np.bincount(symbols, minlength=highest + 1)))[:-1]
        self.base = smaller - self._descend(every, np.zeros(highest + 1, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Take places through the levels of the tree, each along the bits of its symbol."""
        for shift, packed, ones, zeros in self.levels:
            word = place >> 6
            below = packed[word] & ((U64(1) << (place & 63).astype(np.uint64)) - U64(1))
            rank = ones[word] + np.bitwise_count(below)
            place = np.where(symbols >> shift & 1, zeros + rank, place - rank)
        return place

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes for matches made longer by one symbol each, on their left."""
        both = self._descend(np.tile(symbols, 2), np.append(low, high)).reshape(2, -1)
        return tuple(both + self.base[symbols])


def repeated_windows(index: PassageIndex, text: np.ndarray, begin: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """Start positions in ``text`` of all windows of the pieces ``begin:end`` that the index holds twice or more."""
    found = []
    # The longest repeated end of each piece settles all windows inside it.
    at, low, high = end.copy(), np.zeros(len(end), np.int64), np.full(len(end), index.size)
    going = np.arange(len(end))
    while len(going):
        low, high = index.extend(text[at[going] - 1], low, high)
        more = high - low > 1
        going, low, high = going[more], low[more], high[more]
        at[going] -= 1
        more = at[going] > begin[going]
        going, low, high = going[more], low[more], high[more]
    settled = np.maximum(end - length + 1 - at, 0)
    found.append(np.repeat(end - length + 1 - settled, settled) + np.arange(settled.sum()) - np.repeat(np.cumsum(settled) - settled, settled))

    # The others are searched from their right end. What stops a match rules out every window around it.
    limit = np.minimum(at, end - length + 1)
    start = begin[begin < limit]
    limit = limit[begin < limit]
    at, low, high = start + length, np.zeros(len(start), np.int64), np.full(len(start), index.size)
    while len(start):
        at = at - 1
        low, high = index.extend(text[at], low, high)
        stopped = high - low < 2
        whole = ~stopped & (at == start)
        found.append(start[whole])
        done = stopped | whole
        start = np.where(done, at + 1, start)
        at = np.where(done, start + length, at)
        low, high = np.where(done, 0, low), np.where(done, index.size, high)
        more = start < limit
        start, limit, at, low, high = start[more], limit[more], at[more], low[more], high[more]
    return np.sort(np.concatenate(found))


def _search(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "shard", target=INDEXED):
            column = table["words"].combine_chunks()
            column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
            sizes = column.value_lengths().to_numpy().astype(np.int64)
            _, symbols = np.unique(column.flatten().to_numpy(), return_inverse=True)
            ends = np.cumsum(sizes + 1) - 1
            text = np.zeros(ends[-1] + 1, dtype=np.int64)
            inside = np.ones(len(text), dtype=bool)
            inside[ends] = False
            text[inside] = symbols + 1
            copied = np.repeat(table["copies"].to_numpy() > 1, sizes + 1)
            found = repeated_windows(PassageIndex(np.append(text, text[copied])), text, ends - sizes, ends, length)
            if not len(found):
                continue
            piece = np.searchsorted(ends, found)
            first = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(piece) != 0)))
            begin = found[first] - (ends - sizes)[piece[first]]
            rows = pa.array(piece[first])
            yield pa.RecordBatch.from_arrays(
                [
                    table["anchor"].take(rows).combine_chunks(),
                    table["piece"].take(rows).combine_chunks(),
                    pa.array(begin.astype(np.int32)),
                    pa.array((begin + np.diff(np.append(first, len(found))) + length - 1).astype(np.int32)),
                ],
                ["anchor", "segment", "begin", "end"],
            )

    return run


# --- documents -------------------------------------------------------------------------


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
            words = (text.as_py() or b"").split()  # at the same bytes as word_ranges
            parts, at = [], 0
            for begin, end in sorted((r["begin"], r["end"]) for r in ranges or ()):
                parts += words[at:begin]
                at = max(at, end)
            parts += words[at:]
            counts.append(len(words))
            removed.append(len(words) - len(parts))
            kept.append(b" ".join(parts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
            ["id", "n_words", "n_removed", "kept"],
        )


def without_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 35
) -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``n_removed`` and the remaining words joined by spaces, ``kept``."""
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    texts = texts.select("id", F.xxhash64("text").alias("text_key"), "text")
    segments = stored(texts.mapInArrow(_segments(length), SEGMENT), "passage-segments")

    # Counts are written before they are joined: Spark then splits the rows of an anchor that is everywhere.
    anchors = stored(segments.groupBy("anchor").count().where("count > 1").select("anchor"), "passage-anchors")
    again = stored(segments.join(anchors, "anchor"), "repeated-anchors")
    place = F.struct("id", "text_key", "start", "windows")
    distinct = again.groupBy("anchor", "segment").agg(F.count("*").alias("n"), F.min(place).alias("at"))
    distinct = stored(distinct, "distinct-segments")
    crowds = distinct.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor", F.lit(True).alias("crowded"))
    wanted = distinct.join(crowds, "anchor", "left").groupBy(
        F.col("at.id").alias("owner"), F.col("at.text_key").alias("key")
    )
    wanted = wanted.agg(
        F.collect_list(
            F.struct(
                "anchor", "segment", "at.start", "at.windows", F.least("n", F.lit(2)).cast("int").alias("copies"),
                F.coalesce("crowded", F.lit(False)).alias("crowded"),
            )
        ).alias("wanted")
    )
    pieces = texts.join(wanted, (texts.text_key == wanted.key) & texts.id.eqNullSafe(wanted.owner))
    pieces = stored(pieces.select("text", "wanted").mapInArrow(_pieces(length), PIECE), "passage-pieces")

    windows = pieces.where("offset >= 0")
    merged = windows.groupBy("anchor", "piece").agg(F.sum("copies").cast("int").alias("copies"), F.first("words").alias("words"))
    indexed = pieces.where("offset < 0").select("anchor", "piece", "copies", "words", F.xxhash64("anchor").alias("shard"))
    indexed = indexed.union(merged.select("*", F.xxhash64("anchor", "piece").alias("shard")))
    found = indexed.repartition("shard").sortWithinPartitions("shard")
    found = stored(found.mapInArrow(_search(length), "anchor long, segment long, begin int, end int"), "passage-matches")

    cut = windows.select("anchor", "segment", "offset", "piece").join(again, ["anchor", "segment"])
    cut = cut.select("anchor", F.col("piece").alias("segment"), "id", "text_key", (F.col("start") + F.col("offset")).alias("start"))
    members = again.select("anchor", "segment", "id", "text_key", "start").union(cut)
    ranges = members.join(found, ["anchor", "segment"]).groupBy(F.col("id").alias("owner"), F.col("text_key").alias("key"))
    span = F.struct((F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))
    ranges = ranges.agg(F.collect_set(span).alias("ranges"))
    marked = texts.join(ranges, (texts.text_key == ranges.key) & texts.id.eqNullSafe(ranges.owner), "left")
    rows = marked.select("id", "text", "ranges").mapInArrow(_cut, "id long, n_words long, n_removed long, kept binary")
    return rows.withColumn("kept", F.col("kept").cast("string"))
