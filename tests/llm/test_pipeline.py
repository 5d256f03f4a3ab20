"""The corpus pipeline and its stages on documents made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from wardflow.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id int, row_id string"


def words(seed, count=150):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(count))


PASSAGE = words(1, 60)
TEXTS = [
    (1, words(2)), (2, words(2)), (3, words(2) + " more"),  # copies
    (4, f"{words(4)} {PASSAGE} {words(5)}"), (5, f"{words(6)} {PASSAGE} {words(7)}"), (6, PASSAGE),
    (7, f"{words(8)} write to ann@example.org {words(9)}"),
    (8, words(10)), (8, words(11)), (None, words(12)), (None, f"{words(13)} {PASSAGE}"), (9, ""), (10, None),
    (11, words(14)), (11, words(14)),  # a row given twice
]


@pytest.fixture(scope="module")
def folder(spark):
    path = new_work_dir(spark, "test-pipeline")
    rows = [(i, t, "en", "web", len(t or ""), 1, "x") for i, t in TEXTS]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def run(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    if stage != "packing":
        assert result.columns == docs.columns
    return result


def texts(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=repr)


def test_without_labels_every_row_stays(spark, folder):
    assert texts(run(spark, folder, "quality")) == sorted(TEXTS, key=repr)


def test_one_of_each_group_of_near_copies_stays(spark, folder):
    expected = [(i, t) for k, (i, t) in enumerate(TEXTS) if i not in (2, 3) and k != len(TEXTS) - 1]
    assert texts(run(spark, folder, "near copies")) == sorted(expected, key=repr)


def test_passages_are_cut_from_the_right_rows(spark, folder):
    found = texts(run(spark, folder, "repeated passages"))
    assert not any(PASSAGE in (t or "") for _, t in found)
    assert [t for i, t in found if i == 8] == sorted([words(10), words(11)])
    assert {i for i, _ in found} >= {4, 5, 7, 8, 9, 10, None} and not {1, 2, 6, 11} & {i for i, _ in found}
    assert sum(i is None for i, _ in found) == 2


def test_personal_data_is_masked(spark, folder):
    found = texts(run(spark, folder, "personal data"))
    assert len(found) == len(TEXTS) and [t for i, t in found if i == 7] == [f"{words(8)} write to [email] {words(9)}"]


def test_all_stages(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} >= {4, 5, 7, 9, 10}
    assert all(r["position"] + r["length"] <= 8192 for r in packed)


def test_empty_tables(spark):
    path = new_work_dir(spark, "test-pipeline")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0


def test_pages_become_packed_sequences(spark):
    path = new_work_dir(spark, "test-pages")
    article = "<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{}.</p></article><footer>Imprint</footer>"
    pages = [(k, f"http://Site.example/{k}", article.format(words(k // 2))) for k in range(6)] + [(6, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    packed = {r["doc_id"]: r for r in corpus_pipeline.page_corpus(spark, path).collect()}
    assert sorted(packed) == [0, 2, 4]  # every second page repeats the one before it
    assert packed[0]["length"] == len(f"Title\n{words(0)}.") + 1
