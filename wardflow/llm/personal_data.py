"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

Patterns find e-mail and IP addresses, payment cards and phone numbers in their full form. The same
number often returns in another form ("+1 (551) 555-0100", later "555 0100") that no safe pattern can
claim. So all number-like and address-like tokens of a text become nodes of a random field. Neighbours
in the text share a transition potential, and tokens that are alike (the same last seven digits,
the same address but for case) share a skip potential however far apart they are. Pattern matches keep their
label; loopy message passing decides the others.

The potentials are trained piece by piece on the corpus: each is the smoothed log frequency of the
labels that the patterns give to such a token, pair of neighbours or pair of like tokens. The skip potential
is at least so strong that a token like a match is always personal, however often it returns and
whatever else the corpus holds; shape and neighbours choose its kind if it is like matches of several kinds.

Null counts as an empty text and has no spans. Every row is returned, repeated ids included.
Spans are code points, end exclusive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "none")
NONE = len(KINDS)
MISSED = 0.02  # chance that a number-like token is personal though no pattern takes it
ROUNDS = 12

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins; saying so avoids a retry at every digit.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,3}[0-9]){6,}")
_ADDRESS = re.compile(r"(?<!\S)[^\s@]+@\S+")
_PERSONAL = re.compile(r"[0-9@]")
_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each sign "@" with the longest local part before it, so the cost stays linear in the text."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            last = found.end()
            yield start, last
        else:
            last = at + 1
        at = text.find("@", last)


def pattern_spans(text: str) -> list[Span]:
    """(kind number, start, end) of every full-form match, ordered by kind and start."""
    spans: list[Span] = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGITS.sub("", m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


class Field:
    """The tokens of one text: spans, labels by pattern (NONE if no pattern matched), shapes and like pairs."""

    def __init__(self, text: str, spans: list[Span]):
        taken = sorted((start, end, kind) for kind, start, end in spans)
        nodes, at = list(taken), 0
        for m in sorted([*_NUMBER.finditer(text), *_ADDRESS.finditer(text)], key=lambda m: m.start()):
            while at < len(taken) and taken[at][1] <= m.start():
                at += 1
            if at == len(taken) or taken[at][0] >= m.end():
                nodes.append((*m.span(), NONE))
        nodes.sort()
        self.spans = [(start, end) for start, end, _ in nodes]
        self.labels = np.array([kind for *_, kind in nodes], dtype=np.int64)
        self.shapes, self.pairs, groups = [], [], {}
        for k, (start, end) in enumerate(self.spans):
            token = text[start:end]
            digits = _DIGITS.sub("", token)
            address = "@" in token
            self.shapes.append("@" if address else str(min(len(digits), 20)))
            alike = token.lower().rstrip(".,;:!?)") if address else digits[-7:] if len(digits) >= 7 else None
            if alike is not None:
                groups.setdefault(alike, []).append(k)
        for group in groups.values():
            matched = [k for k in group if self.labels[k] != NONE]
            others = [k for k in group if self.labels[k] == NONE]
            self.pairs += zip(matched, matched[1:])
            # Each of the others hangs on the matches alone: in a chain, many of them would outvote one match.
            first = {self.labels[k]: k for k in reversed(matched)}
            self.pairs += [(m, k) for k in others for m in first.values()] if matched else zip(others, others[1:])

    def undecided(self) -> bool:
        """Whether an unmatched token is alike to others; else no label can change."""
        return any((self.labels[a] == NONE) or (self.labels[b] == NONE) for a, b in self.pairs)


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            if text and _PERSONAL.search(text):
                field = Field(text, pattern_spans(text))
                labels = field.labels.tolist()
                counts.update(("shape " + s, y, y) for s, y in zip(field.shapes, labels))
                counts.update(("next", a, b) for a, b in zip(labels, labels[1:]))
                counts.update(("alike", labels[a], labels[b]) for a, b in field.pairs)
    factor, a, b = zip(*counts) if counts else ((), (), ())
    yield pa.RecordBatch.from_arrays(
        [pa.array(factor, pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(list(counts.values()), pa.int64())],
        ["factor", "a", "b", "n"],
    )


def train(documents: DataFrame) -> dict[str, np.ndarray]:
    """Log potentials by factor, from the label counts of all documents (``text``)."""
    counts = documents.select("text").mapInArrow(_evidence, "factor string, a int, b int, n long")
    tables: dict[str, np.ndarray] = {}
    for row in counts.groupBy("factor", "a", "b").agg(F.sum("n").alias("n")).collect():
        tables.setdefault(row["factor"], np.zeros((len(LABELS), len(LABELS))))[row["a"], row["b"]] += row["n"]
    potentials = {}
    for factor in {"next", "alike", *tables}:
        table = tables.get(factor, np.zeros((len(LABELS), len(LABELS))))
        if factor.startswith("shape"):
            potentials[factor] = unmatched(table.diagonal()[:NONE])
        elif factor == "next":
            joint = (table + table.T + 1) / (table + table.T + 1).sum()
            potentials[factor] = np.log(joint / np.outer(joint.sum(0), joint.sum(1))) / 4
        else:
            same = (table.diagonal()[:NONE].sum() + 99) / (table[:NONE, :NONE].sum() + 100)
            potentials[factor] = np.where(np.eye(len(LABELS), dtype=bool), np.log(same), np.log((1 - same) / NONE))
    # All that can speak against a match: the shape of the token like it, and two neighbours.
    shapes = [unmatched(np.zeros(NONE)), *(p for factor, p in potentials.items() if factor.startswith("shape"))]
    against = max(np.ptp(p) for p in shapes) + 2 * np.ptp(potentials["next"])
    alike = potentials["alike"]
    potentials["alike"] = np.where(np.eye(len(LABELS), dtype=bool), alike, np.minimum(alike, alike.max() - against - 1))
    return potentials


def unmatched(found: np.ndarray) -> np.ndarray:
    """Log potential of each label for a token that no pattern took, given the matches of its shape by kind."""
    return np.log(np.append(MISSED * (found + 1) / (found.sum() + NONE), 1 - MISSED))


def decide(field: Field, potentials: dict[str, np.ndarray]) -> np.ndarray:
    """Labels after loopy sum-product message passing; pattern labels are observed."""
    n, default = len(field.labels), unmatched(np.zeros(NONE))
    local = np.array([potentials.get("shape " + s, default) for s in field.shapes])
    seen = field.labels != NONE
    local[seen] = -np.inf
    local[seen, field.labels[seen]] = 0.0
    edges = [(k, k + 1) for k in range(n - 1)] + field.pairs
    a, b = np.array(edges).T
    tables = np.array([potentials["next"]] * (n - 1) + [potentials["alike"]] * len(field.pairs))
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(edges))
    message = np.zeros((len(source), len(LABELS)))
    for _ in range(ROUNDS):
        belief = local.copy()
        np.add.at(belief, target, message)
        out = (belief[source] - message[back])[:, :, None] + tables
        top = out.max(axis=1)
        fresh = top + np.log(np.exp(out - top[:, None]).sum(axis=1))
        fresh -= fresh.max(axis=1, keepdims=True)
        done, message = np.abs(fresh - message).max() < 1e-6, (fresh + message) / 2
        if done:
            break
    belief = local.copy()
    np.add.at(belief, target, message)
    return belief.argmax(axis=1)


def all_spans(text: str, potentials: dict[str, np.ndarray]) -> tuple[list[Span], list[Span]]:
    """Pattern matches alone, and together with the tokens that the field adds."""
    if not text or not _PERSONAL.search(text):
        return [], []
    base = pattern_spans(text)
    field = Field(text, base) if base else None
    if not field or not field.undecided():
        return base, base
    labels = decide(field, potentials)
    added = [(int(y), *s) for y, s, was in zip(labels, field.spans, field.labels) if was == NONE and y != NONE]
    return base, sorted(base + added)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _find(potentials: dict[str, np.ndarray], mask: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base_text, span_text, clean = [], [], [], []
            for text in batch.column("text").to_pylist():
                base, spans = all_spans(text, potentials)
                found = Counter(kind for kind, *_ in base)
                counts.append([found[k] for k in range(NONE)])
                base_text.append(written(base))
                span_text.append(written(spans))
                clean.append(masked(text, spans) if mask and spans else text if mask else None)
            columns = [pa.array(c, pa.int64()) for c in np.array(counts, dtype=np.int64).reshape(-1, NONE).T]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *columns, pa.array(base_text, pa.string()), pa.array(span_text, pa.string()), pa.array(clean, pa.string())],
                ["id", *(f"n_{k}" for k in KINDS), "base", "spans", "masked"],
            )

    return run


def personal_data(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", mask: bool = True
) -> DataFrame:
    """Per document: ``id``, pattern matches by kind (``n_email`` ...), ``base`` and all ``spans`` as text.

    ``base`` and ``spans`` list kind:start:end, by kind, then start. ``masked`` is the text with all
    spans replaced (null if ``mask`` is off or the text is null).
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string, masked string"
    return texts.mapInArrow(_find(train(texts), mask), schema)
