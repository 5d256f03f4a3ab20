"""SentencePiece encoding by a streaming Viterbi search, and decoding.

The search finds the segmentation with the highest sum of piece scores. It keeps only a window of
positions that some piece can still reach. As soon as all surviving paths pass through one boundary,
the pieces before it are final and their ids are committed, so memory does not grow with the text.

Spaces become "▁" and only begin pieces in common vocabularies. Every such word start is a
boundary that all paths share, so all words of a window are searched side by side with array operations, and
their ids are committed before the next window is read. A word longer than a window is streamed on its own, as
is every text if the vocabulary has pieces that run across word starts.

Piece scores have to be log probabilities. Vocabularies of merges store the order of the merges instead, which
cannot be added up: two early merges would always beat the later one that joins them. As merges are made by
descending frequency, their order is turned into log probabilities by the law that ties a word's frequency to
its rank.

Characters outside the vocabulary become byte pieces, or the unknown piece if there are none. Null counts as an empty text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardflow.llm.textbytes import SLICE_BYTES, Texts, slices

SPACE = "▁"
WINDOW = SLICE_BYTES // 16
RANK_SHIFT = 10.0  # flattens the frequencies of the first ranks
_CROSSING = re.compile(f"[^{SPACE}]{SPACE}")


class Vocabulary:
    """Pieces with their scores; small enough to send to every task."""

    def __init__(self, pieces: list[str], scores: list[float], special: set[int], byte_ids: dict[int, int], unknown: int):
        self.pieces, self.byte_ids, self.unknown = pieces, byte_ids, unknown
        self.special = special
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special and i not in byte_ids.values()}
        self.scores = {p: scores[i] for p, i in self.ids.items()}
        self.starts = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        self.longest = max(map(len, self.ids), default=1)
        self.missing_score = min(self.scores.values(), default=0.0) - 10.0
        self.by_word = not any(_CROSSING.search(p) for p in self.ids)

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a .model file."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = range(model.get_piece_size())
        byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in size if model.is_byte(i)}
        special = {i for i in size if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        scores = [model.get_score(i) for i in size]
        if all(score.is_integer() for score in scores):
            scores = log_probabilities(scores)
        return cls([model.id_to_piece(i) for i in size], scores, special, byte_ids, model.unk_id())


def log_probabilities(merge_scores: list[float]) -> list[float]:
    """Log probabilities of pieces whose scores are their merge ranks, counted down from 0."""
    weights = [1 / (RANK_SHIFT - score) for score in merge_scores]
    total = sum(weights)
    return [math.log(weight / total) for weight in weights]


def committed(text: str, vocabulary: Vocabulary) -> Iterator[int]:
    """Ids of the best segmentation of ``text``, each as soon as it is final."""
    starts, scores, missing = vocabulary.starts, vocabulary.scores, vocabulary.missing_score
    best, back, origin, reach, n = {0: 0.0}, {}, 0, 0, len(text)
    for at in range(n):
        if at == reach or at - origin >= 8 * vocabulary.longest:
            meet = at if at == reach else _meeting(back, at, reach)
            if meet > origin:
                yield from _ids(text, back, origin, meet, vocabulary)
                for old in range(origin, meet):
                    best.pop(old, None)
                    back.pop(old + 1, None) if old + 1 <= meet else None
                origin = meet
        here = best[at]
        end = at + 1
        piece = text[at:end]
        if piece not in scores:
            reach = max(reach, end)
            if end not in best or here + missing > best[end]:
                best[end], back[end] = here + missing, at
        while piece in starts:
            score = scores.get(piece)
            if score is not None:
                reach = max(reach, end)
                if end not in best or here + score > best[end]:
                    best[end], back[end] = here + score, at
            if end == n:
                break
            end += 1
            piece = text[at:end]
    yield from _ids(text, back, origin, n, vocabulary)


def _meeting(back: dict[int, int], at: int, reach: int) -> int:
    """The last boundary that the paths to every open position share."""
    ends = {end for end in range(at, reach + 1) if end in back}
    while len(ends) > 1:
        last = max(ends)
        ends.remove(last)
        ends.add(back[last])
        if min(ends) not in back:
            return min(ends)
    return ends.pop()


def _ids(text: str, back: dict[int, int], start: int, end: int, vocabulary: Vocabulary) -> list[int]:
    parts = []
    while end > start:
        parts.append(text[back[end] : end])
        end = back[end]
    ids = []
    for part in reversed(parts):
        found = vocabulary.ids.get(part)
        if found is not None:
            ids.append(found)
        elif vocabulary.byte_ids:
            ids += [vocabulary.byte_ids[b] for b in part.encode()]
        else:
            ids.append(vocabulary.unknown)
    return ids


class Trie:
    """All pieces as a table of byte transitions, to walk many positions at once."""

    def __init__(self, vocabulary: Vocabulary):
        pieces = {p.encode(): i for p, i in vocabulary.ids.items()}
        nodes = {b"": 0}
        for piece in pieces:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        self.step = np.zeros((len(nodes), 256), dtype=np.int32)
        self.piece = np.full(len(nodes), -1, dtype=np.int32)
        self.score = np.full(len(nodes), -np.inf)
        for prefix, node in nodes.items():
            if prefix:
                self.step[nodes[prefix[:-1]], prefix[-1]] = node
            if prefix in pieces:
                self.piece[node] = pieces[prefix]
                self.score[node] = vocabulary.scores[prefix.decode()]


def _matches(data: np.ndarray, first: np.ndarray, limit: np.ndarray, trie: Trie) -> tuple[np.ndarray, ...]:
    """Begin, end and trie node of every piece found from the positions ``first``, none beyond its ``limit``."""
    begins, ends, nodes = [], [], []
    at, node, depth = first, np.zeros(len(first), dtype=np.int32), 0
    while len(at):
        node = trie.step[node, data[at + depth]]
        depth += 1
        walking = node > 0
        at, node, limit = at[walking], node[walking], limit[walking]
        hit = trie.piece[node] >= 0
        begins.append(at[hit])
        ends.append(at[hit] + depth)
        nodes.append(node[hit])
        more = at + depth < limit
        at, node, limit = at[more], node[more], limit[more]
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (begins, ends, nodes))


def encode_words(texts: Texts, vocabulary: Vocabulary, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
    """Ids of many texts and where each text's begin (one more offset at the end).

    ``texts`` have their spaces replaced already. All paths share the boundaries before words, so the
    search advances through all words side by side, one character of each at a time.
    """
    data, offsets = texts.data, texts.offsets
    size = len(data)
    if not size:
        return np.zeros(0, np.int32), np.zeros(texts.count + 1, np.int64)
    leads = np.append((data & 0xC0) != 0x80, True)
    mark = np.zeros(size, dtype=bool)
    mark[:-2] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
    after_mark = np.zeros(size, dtype=bool)
    after_mark[3:] = mark[:-3]
    word = mark & ~after_mark
    word[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(word)
    ends = np.append(starts[1:], size)
    first = np.flatnonzero(leads[:-1])
    of_word = np.cumsum(word)[first] - 1
    begin, end, node = _matches(data, first, ends[of_word], trie)

    following = np.append(first[1:], size)
    whole = np.zeros(size + 1, dtype=bool)
    next_lead = np.zeros(size + 1, dtype=np.int64)
    next_lead[first] = following
    whole[begin[end == next_lead[begin]]] = True
    unknown = ~whole[first]
    begin = np.concatenate([begin, first[unknown]])
    end = np.concatenate([end, following[unknown]])
    score = np.concatenate([trie.score[node], np.full(unknown.sum(), vocabulary.missing_score)])
    piece = np.concatenate([trie.piece[node], np.full(unknown.sum(), -1, dtype=np.int32)])

    # Short keys are sorted in linear time.
    distance = begin - starts[np.cumsum(word)[begin] - 1]
    distance = distance.astype(np.int16 if distance.max() < 2**15 else np.int64)
    order = np.argsort(distance, kind="stable")
    begin, end, score, piece = begin[order], end[order] - 1, score[order], piece[order]
    steps = np.flatnonzero(np.diff(distance[order], prepend=-1, append=-1))
    # A boundary is kept at the byte before it, which belongs to one word only.
    best = np.full(size, -np.inf)
    back, chosen = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int32)
    for low, high in zip(steps[:-1], steps[1:]):
        b, e, reached = begin[low:high], end[low:high], score[low:high]
        if low:
            reached = reached + best[b - 1]
            better = np.flatnonzero(reached > best[e])
            b, e, reached = b[better], e[better], reached[better]
            chosen[e] = piece[low:high][better]
        else:
            chosen[e] = piece[:high]
        best[e], back[e] = reached, b

    on_path, at, floor = np.zeros(size, dtype=bool), ends - 1, starts
    while len(at):
        on_path[at] = True
        at = back[at]
        going = at > floor
        at, floor = at[going] - 1, floor[going]
    last = np.flatnonzero(on_path)
    ids, width = chosen[last], np.ones(len(last), dtype=np.int64)
    missing = np.flatnonzero(ids < 0)
    if len(missing) and vocabulary.byte_ids:
        width[missing] = last[missing] + 1 - back[last[missing]]
    place = np.cumsum(width) - width
    out = np.repeat(ids, width)
    if len(missing):
        if vocabulary.byte_ids:
            of_byte = np.array([vocabulary.byte_ids[b] for b in range(256)], dtype=np.int32)
            source = np.repeat(last + 1 - width, width) + np.arange(len(out)) - np.repeat(place, width)
            spelled = np.repeat(ids < 0, width)
            out[spelled] = of_byte[data[source[spelled]]]
        else:
            out[out < 0] = vocabulary.unknown
    return out, np.append(place, len(out))[np.searchsorted(last, offsets)]


def windows(text: str, size: int = WINDOW) -> Iterator[str]:
    """``text`` in parts of at most ``size`` characters that end before a word; a longer word is a part of its own."""
    at = 0
    while len(text) - at > size:
        cut = text.rfind(SPACE, at + 1, at + size + 1)
        while cut > at and text[cut - 1] == SPACE:
            cut -= 1
        if cut <= at:
            following = _CROSSING.search(text, at + size)
            cut = following.start() + 1 if following else len(text)
        yield text[at:cut]
        at = cut
    yield text[at:]


def encode_texts(texts: list[str], vocabulary: Vocabulary, trie: Trie | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of some texts and where each text's begin, like ``encode_words``, with a search of bounded memory.

    Texts that fit in one window together are searched at once, others window by window.
    """

    def search(part: list[str]) -> tuple[np.ndarray, np.ndarray]:
        (joined,) = slices(pa.array(part, pa.large_string()), 1 << 40)
        return encode_words(joined, vocabulary, trie)

    if trie and sum(map(len, texts)) <= 2 * WINDOW:
        return search(texts)
    found, counts = [np.zeros(0, np.int32)], []
    for text in texts:
        before = len(found)
        for part in windows(text) if trie else [text]:
            if trie and len(part) <= WINDOW:
                found.append(search([part])[0])
            else:
                found.append(np.fromiter(committed(part, vocabulary), np.int32))
        counts.append(sum(map(len, found[before:])))
    return np.concatenate(found), np.cumsum([0, *counts])


class Decoder:
    """Texts of id sequences; byte pieces in a row are joined before they are read as UTF-8."""

    def __init__(self, vocabulary: Vocabulary):
        of_byte = {i: bytes([b]) for b, i in vocabulary.byte_ids.items()}
        self.parts = [
            of_byte.get(i) or (b"" if i in vocabulary.special else p.replace(SPACE, " ").encode())
            for i, p in enumerate(vocabulary.pieces)
        ]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.parts.__getitem__, ids)).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


def _runs_of_texts(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    for run in slices(column, WINDOW):
        yield run.first_row, [t or "" for t in column.slice(run.first_row, run.count).to_pylist()]


def encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``id``, ``ids`` and ``exact`` (whether decoding them gives the text back) for each row (``id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, decoder = Trie(vocabulary) if vocabulary.by_word else None, Decoder(vocabulary)
        for batch in batches:
            for start, texts in _runs_of_texts(batch.column("text")):
                marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
                ids, offsets = encode_texts(marked, vocabulary, trie)
                exact = [decoder.decode(ids[a:b].tolist()) == t for a, b, t in zip(offsets, offsets[1:], texts)]
                column = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, len(texts)), column, pa.array(exact)], ["id", "ids", "exact"]
                )

    return texts.select("id", "text").mapInArrow(run, "id long, ids array<int>, exact boolean")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``id`` and ``text`` for each row (``id``, ``ids``); null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(vocabulary)
        for batch in batches:
            texts = [None if ids is None else decoder.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    return encoded.select("id", "ids").mapInArrow(run, "id long, text string")
