"""Main text of web pages by gradient-boosted trees over the elements of a page.

A page is read into a tree of block elements. Each element is described by its tag, the words in its
``class``, ``id`` and ``role``, its depth, its place among its siblings, and the density of text, links and
sentences below it. Boosted trees give the chance that the element is main text.

The elements are then decided together. An element is *main*, *boilerplate* or *mixed* (it holds both).
Boilerplate holds only boilerplate, and main text may enclose boilerplate but nothing mixed. The labelling of the
whole tree with the highest total log chance wins, so an element can never contradict those around it.

Text comes out in page order, one line for each block, with white space collapsed and character references decoded.
Null or empty pages, and pages without main text, give an empty text. Every row is returned.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.layouts import Layouts

LAYOUT_PAGES = 500
TREES, DEPTH = 20, 4
MIXED = np.log(0.3)
PAGES_AT_ONCE = 200

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"'/]|/(?!>)|\"[^\"]*\"|'[^']*')*+/>"
    r"|<(script|style|noscript|template|svg|iframe|title|select|textarea)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:class|id|role|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[a-z]+|[01]")
_SENTENCE = re.compile(r"[.!?](?:\s|$)")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr button".split()
)
VOID = frozenset("area base col embed head hr link meta param source track".split())
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
MAIN_TAGS = frozenset(("article", "main"))
SIDE_TAGS = frozenset("nav aside header footer form menu dialog fieldset".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
MAIN_WORDS = frozenset("article body content entry main post story text".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie copyright discussion footer header"
    " login menu nav navbar navigation newsletter notice pager pagination popup promo related replies search share sidebar signup"
    " social sponsor sponsored subscribe widget".split()
)


class Element:
    __slots__ = ("tag", "parent", "depth", "place", "children", "blocks", "main_words", "side_words", "mark", "length", "linked", "sentences", "size")

    def __init__(self, tag: str, parent: int, depth: int, place: int, names: list[str]):
        self.tag, self.parent, self.depth, self.place, self.children = tag, parent, depth, place, 0
        self.blocks: list[int] = []
        self.main_words, self.side_words = len(MAIN_WORDS.intersection(names)), len(SIDE_WORDS.intersection(names))
        self.mark = next((int(n) for n in names if n in ("0", "1")), None)
        self.length = self.linked = self.sentences = 0
        self.size = 1


def read_page(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Block elements in page order (parents first), and the text blocks with the element each lies in."""
    elements, blocks = [Element("html", -1, 0, 0, [])], []
    stack, parts, in_link, linked, at = [0], [], False, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            at_top = stack[-1]
            if elements[at_top].tag in ("html", "body"):  # loose text is a paragraph of its own
                elements.append(Element("p", at_top, elements[at_top].depth + 1, elements[at_top].children, []))
                elements[at_top].children += 1
                at_top = len(elements) - 1
            own = elements[at_top]
            own.length += len(text)
            own.linked += min(linked, len(text))
            own.sentences += len(_SENTENCE.findall(text))
            blocks.append((at_top, text))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
            if in_link:
                linked += token.start() - at
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag, closing = tag.lower(), bool(token[2])
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        if tag in VOID:
            continue
        if closing:
            if any(elements[k].tag == tag for k in stack[1:]):
                while elements[stack.pop()].tag != tag:
                    pass
            continue
        if elements[stack[-1]].tag in CLOSES.get(tag, ()) or (elements[stack[-1]].tag == "p" and len(stack) > 1):
            stack.pop()
        parent = elements[stack[-1]]
        names = [w for m in _NAMES.findall(token[4]) for w in _WORDS.findall(m.lower())] if token[4] else []
        elements.append(Element(tag, stack[-1], parent.depth + 1, parent.children, names))
        parent.children += 1
        stack.append(len(elements) - 1)
    parts.append(page[at:])
    end_block()
    return elements, blocks


def features(elements: list[Element]) -> np.ndarray:
    """One row of features for each element; adds the text counts of every subtree to its root."""
    for e in reversed(elements[1:]):
        parent = elements[e.parent]
        parent.length += e.length
        parent.linked += e.linked
        parent.sentences += e.sentences
        parent.size += e.size
    whole, above, before = max(elements[0].length, 1), [(0, 0)], 0
    rows = [[0.0] * 17]
    for e in elements[1:]:
        main, side = above[e.parent]
        own_main = e.main_words + 2 * (e.tag in MAIN_TAGS)
        own_side = e.side_words + 2 * (e.tag in SIDE_TAGS)
        above.append((main + own_main, side + own_side))
        parent = elements[e.parent]
        length = max(e.length, 1)
        rows.append(
            [
                own_main, own_side, main, side, e.tag == "p", e.tag in HEADINGS, e.tag in ("li", "ul", "ol"), min(e.depth, 20),
                e.place / max(parent.children, 1), min(parent.children, 50), np.log1p(e.length), e.linked / length, e.length / e.size,
                100 * e.sentences / length, e.length / whole, e.length / max(parent.length, 1), parent.linked / max(parent.length, 1),
            ]
        )
    return np.array(rows, dtype=np.float64)


class Trees:
    """A fitted ensemble as plain arrays, small enough to send to every task."""

    def __init__(self, model):
        self.weights = list(model.treeWeights)
        self.trees = [self._parsed(tree.toDebugString.splitlines()[1:]) for tree in model.trees]

    @staticmethod
    def _parsed(lines: list[str]) -> list[tuple]:
        nodes: list[tuple] = []
        rest = iter(line.strip() for line in lines if line.strip())

        def node() -> int:
            line, number = next(rest), len(nodes)
            nodes.append(())
            if line.startswith("Predict"):
                nodes[number] = (-1, float(line.split(":")[1]), 0, 0)
            else:
                feature, limit = re.search(r"feature (\d+) <= ([-\d.eE]+)", line).groups()
                left = node()
                next(rest)
                nodes[number] = (int(feature), float(limit), left, node())
            return number

        node()
        return nodes

    def log_chances(self, rows: np.ndarray) -> np.ndarray:
        """Log chance of boilerplate and of main text for each row."""
        margin = np.zeros(len(rows))
        for weight, nodes in zip(self.weights, self.trees):
            stack = [(0, np.arange(len(rows)))]
            while stack:
                number, at = stack.pop()
                feature, value, left, right = nodes[number]
                if feature < 0:
                    margin[at] += weight * value
                else:
                    low = rows[at, feature] <= value
                    stack += [(left, at[low]), (right, at[~low])]
        return np.stack([-np.logaddexp(0, 2 * margin), -np.logaddexp(0, -2 * margin)], axis=1)


def chosen(elements: list[Element], chances: np.ndarray) -> list[bool]:
    """Whether each element is main text in the best consistent labelling of the tree."""
    best = [[b, m, MIXED] for b, m in chances.tolist()]
    for k in range(len(elements) - 1, 0, -1):
        side, main, mixed = best[k]
        up = best[elements[k].parent]
        up[0] += side
        up[1] += max(side, main)
        up[2] += max(side, main, mixed)
    states = [2]
    for k in range(1, len(elements)):
        allowed = states[elements[k].parent]
        options = best[k][: allowed + 1]
        states.append(options.index(max(options)))
    return [s == 1 for s in states]


def train(spark: SparkSession, pages: int = LAYOUT_PAGES) -> Trees:
    """Fit the trees on ``pages`` invented layouts; elements that hold both kinds of text are left out."""
    layouts, rows = Layouts(seed=5), []
    for _ in range(pages):
        elements, _ = read_page(layouts.page())
        values = features(elements)
        marks, held = [None], [set() for _ in elements]
        for e in elements[1:]:
            marks.append(marks[e.parent] if e.mark is None else e.mark)
        for k in range(len(elements) - 1, 0, -1):
            held[k].add(marks[k])
            held[elements[k].parent] |= held[k]
        for k in range(1, len(elements)):
            if marks[k] is not None and (held[k] == {marks[k]} or marks[k] == 1) and elements[k].length:
                rows.append((float(marks[k]), Vectors.dense(values[k])))
    table = spark.createDataFrame(rows, ["label", "features"]).coalesce(1).cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=3).fit(table)
    table.unpersist()
    return Trees(model)


def main_texts(pages: list[str | None], trees: Trees) -> list[str]:
    read = [read_page(page or "") for page in pages]
    rows = [features(elements) for elements, _ in read]
    chances = np.split(trees.log_chances(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1]) if rows else []
    texts = []
    for (elements, blocks), chance in zip(read, chances):
        main = chosen(elements, chance)
        texts.append("\n".join(text for k, text in blocks if main[k]))
    return texts


def page_texts(pages: DataFrame, trees: Trees, html_column: str = "html") -> DataFrame:
    """``pages`` with the column ``main_text`` in place of the markup."""
    kept = [c for c in pages.columns if c != html_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                texts = main_texts(part.column(html_column).to_pylist(), trees)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "main_text"])

    schema = pages.select(*kept, F.lit("").alias("main_text")).schema
    return pages.mapInArrow(run, schema)
