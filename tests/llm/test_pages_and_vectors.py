"""Page, archive and vector operators on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from wardflow.llm.components import connected_components
from wardflow.llm.layouts import Layouts
from wardflow.llm.page_text import main_texts, page_texts, read_page, train
from wardflow.llm.similar_vectors import similar_vectors
from wardflow.llm.warc import read_archives, write_archives
from wardflow.session import new_work_dir


def test_components_of_long_paths_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (161, 160), (160, 161)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 160)} | {161: 160}
    assert dict(rows) == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_archives_give_every_payload_back(spark):
    long_id = 2**53 + 1
    pages = [(None, "u", "no id"), (long_id, "u", "long"), (long_id + 1, "u", "long"), (1, "http://a.example/x y", "same\r\n\r\nWARC/1.1"), (2, None, "same\r\n\r\nWARC/1.1"), (3, "u", None), (4, "u", ""), (5, "u", "é漢")]
    path = new_work_dir(spark, "test-archives")
    write_archives(spark.createDataFrame(pages, "id long, url string, payload string"), path, "2024-06-01T00:00:00Z")
    rows = {r["id"]: r for r in read_archives(spark, path).collect()}
    for key, _, payload in pages:
        row, data = rows[key], (payload or "").encode()
        full = rows[row["refers_to"]] if row["record_type"] == "revisit" else row
        assert bytes(full["payload"]) == data
        assert (row["size"], row["digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert {k: r["refers_to"] for k, r in rows.items()} == {
        None: None, long_id: long_id + 1, long_id + 1: None, 1: 2, 2: None, 3: 4, 4: None, 5: None,
    }


@pytest.fixture(scope="module")
def trees(spark):
    return train(spark)


def test_page_texts_on_held_out_layouts(trees):
    layouts, right = Layouts(seed=77), 0
    for _ in range(200):
        page = layouts.page()
        elements, blocks = read_page(page)
        marks = [None]
        for e in elements[1:]:
            marks.append(marks[e.parent] if e.mark is None else e.mark)
        right += main_texts([page], trees)[0] == "\n".join(t for k, t in blocks if marks[k] == 1)
    assert right >= 190


def test_page_texts_of_odd_pages(spark, trees):
    page = "<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>Some <b>bold</b>\n text here.<br><p>More text.<script>var t='</p>'</script></article>"
    pages = [(1, None), (2, ""), (3, page), (4, "<<<p"), (5, "<script>" * 2000), (6, "<div>" * 3000)]
    frame = spark.createDataFrame([(k, h, "x") for k, h in pages], "page_id long, html string, text string")
    rows = {r["page_id"]: r["main_text"] for r in page_texts(frame, trees).collect()}
    assert rows[3] == "A & B\nSome bold text here.\nMore text."
    assert rows[1] == rows[2] == rows[5] == rows[6] == ""


TEXT = "The council met on Monday. It agreed on a new plan for the old harbour, and the work begins in spring."


@pytest.mark.parametrize(
    "page, expected",
    [
        (f"<html><head><title>T</title><meta charset=utf-8><body><article><p>{TEXT}</article>", TEXT),
        (f"<html><body><article><svg class=i /><p>{TEXT}</p><svg><path d=x /></svg><p>{TEXT}</p></article></body>", f"{TEXT}\n{TEXT}"),
        (f"<body>{TEXT} <b>{TEXT}</b></body>", f"{TEXT} {TEXT}"),
        (
            f"<nav><a href=/>Home</a></nav><article><h1>Harbour</h1><p>{TEXT}</p><h2>Sources</h2><ul>"
            "<li><a href=/1>Minutes of the council, March session</a></li><li><a href=/2>A history of the old harbour</a> by R. Lee</li></ul></article>",
            f"Harbour\n{TEXT}\nSources\nMinutes of the council, March session\nA history of the old harbour by R. Lee",
        ),
    ],
)
def test_page_texts_written_by_hand(trees, page, expected):
    assert main_texts([page], trees) == [expected]


def test_similar_vectors_of_several_lengths_and_with_a_common_direction(spark):
    rng = np.random.default_rng(8)
    rows, pairs = [], 0
    for size, count in ((24, 3), (32, 1500)):
        base = rng.standard_normal((count, size)) / np.sqrt(size) + 1.2 / np.sqrt(size)
        base /= np.linalg.norm(base, axis=1)[:, None]
        aside = rng.standard_normal((count, size))
        aside -= (aside * base).sum(1)[:, None] * base
        near = 0.95 * base + np.sqrt(1 - 0.95**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
        unit = np.concatenate([base, near]).astype(np.float32)
        exact = unit.astype(np.float64) / np.linalg.norm(unit.astype(np.float64), axis=1)[:, None]
        pairs += (exact @ exact.T >= 0.9).sum() - len(exact)
        rows += [(len(rows) + k, v.tolist()) for k, v in enumerate(unit)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert 0.97 * pairs <= sum(r["n_links"] for r in found) <= pairs
    assert all(r["n_links"] for r in found if r["id"] < 6)


def test_similar_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 16))
    near = np.repeat(centres, 20, axis=0) + 0.12 * rng.standard_normal((600, 16))
    good = np.concatenate([near, near[:5], near[:1] * 2]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows = [(k, v.tolist()) for k, v in enumerate(good)] + [(1000 + k, v) for k, v in enumerate(odd)]
    found = {r["id"]: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = good.astype(np.float64) / np.linalg.norm(good.astype(np.float64), axis=1)[:, None]
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    got = np.array([found[k]["n_links"] for k in range(len(good))])
    assert (got <= links.sum(1)).all() and got.sum() >= 0.98 * links.sum()
    assert all(found[k]["n_links"] == 0 and found[k]["component"] == k for k in range(1000, 1006))
