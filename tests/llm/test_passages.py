"""Removal of repeated word passages against a count of every window, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from wardflow.llm import passages
from wardflow.llm.passages import PassageIndex, repeated_windows, without_repeated_passages

SCHEMA = "doc_id long, text string, id int, anchor string, words string"  # the last three clash with working names


def without_counted_windows(texts, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    result = []
    for w in words:
        gone = set()
        for i in range(len(w) - length + 1):
            if counts[tuple(w[i : i + length])] > 1:
                gone.update(range(i, i + length))
        result.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return result


def corpus(seed):
    rng = random.Random(seed)
    prose = lambda n: [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(n)]
    shared = [prose(n) for n in (5, 9, 12, 30, 80)]
    texts = [None, "", " \n\t", "one", "x " * 90, "é漢字 ü " * 12, "a b c d e f g h i", "a b c d e f g h i"]
    for _ in range(60):
        parts = [prose(rng.randint(0, 25))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randint(0, 6)
            parts += [passage[cut:] if rng.random() < 0.4 else passage, prose(rng.randint(0, 12))]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    return texts


@pytest.mark.parametrize("length, crowded", [(9, 5_000), (9, 2), (4, 3)])
def test_equals_a_count_of_all_windows(spark, monkeypatch, length, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    texts = corpus(length)
    rows = spark.createDataFrame([(k, t, 1, "x", "y") for k, t in enumerate(texts)], SCHEMA)
    found = {r["id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in without_repeated_passages(rows, length=length).collect()}
    assert found == dict(enumerate(without_counted_windows(texts, length)))


def test_rows_without_or_with_repeated_ids_are_kept_apart(spark):
    passage = " ".join(f"w{k}" for k in range(10))
    texts = [(None, passage), (None, f"start {passage}"), (7, passage), (7, passage), (7, "short")]
    rows = spark.createDataFrame([(*r, 1, "x", "y") for r in texts], SCHEMA)
    found = without_repeated_passages(rows, length=8).collect()
    assert sorted((r["id"] or 0, r["n_words"], r["kept"]) for r in found) == [
        (0, 10, ""), (0, 11, "start"), (7, 1, "short"), (7, 10, ""), (7, 10, ""),
    ]


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_index_counts_like_a_scan():
    rng = np.random.default_rng(3)
    pieces = [rng.integers(1, 5, rng.integers(4, 40)) for _ in range(30)]
    text = np.concatenate([np.append(p, 0) for p in pieces])
    ends = np.flatnonzero(text == 0)
    begins = np.append(0, ends[:-1] + 1)
    windows = [i for b, e in zip(begins, ends) for i in range(b, e - 4 + 1)]
    counts = Counter(tuple(text[i : i + 4]) for i in windows)
    expected = [i for i in windows if counts[tuple(text[i : i + 4])] > 1]
    assert repeated_windows(PassageIndex(text), text, begins, ends, 4).tolist() == expected
