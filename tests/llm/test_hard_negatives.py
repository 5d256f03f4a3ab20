"""Hard negatives against all pairs, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm import hard_negatives as module
from wardflow.llm.hard_negatives import hard_negatives, summaries

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string"  # the last two clash


def all_pairs(rows, scale, wanted=5, percent=80):
    usable = [
        (i, [math.floor(scale * x) for x in v], label)
        for i, v, label in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    result = []
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        scored = [(-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in usable if i != anchor]
        matches = sorted((s, i) for s, i, other in scored if other == label)[:wanted]
        for score, match in matches:
            near = sorted((s, i) for s, i, other in scored if other != label and percent * -score <= 100 * -s <= 100 * -score)
            result += [(anchor, match, rank + 1, i, -score, -s) for rank, (s, i) in enumerate(near[:wanted])]
    return sorted(result)


def mined(spark, rows, **options):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0, **options).collect())


def vectors(count, size, seed):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((4, size))
    return [(k, (centres[k % 4] + 0.7 * rng.standard_normal(size)).astype(np.float32).tolist(), int(rng.integers(0, 5))) for k in range(count)]


@pytest.mark.parametrize("size, scale, at_once", [(24, 256, 16_384), (5, 2, 7)])
def test_equals_all_pairs(spark, monkeypatch, size, scale, at_once):
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", at_once)
    monkeypatch.setattr(module, "TILE", (8, 32))
    rows = vectors(300, size, seed=size)
    rows += [(1000 + k, rows[0][1], k % 3) for k in range(40)]  # many equal vectors
    rows += [
        (2000, None, 1), (2010, rows[3][1], None), (2020, [float("nan")] * size, 1), (2030, [None] * size, 1),
        (2040, [0.0] * size, 2), (2050, [float("inf")] * size, 1), (2060, [], 3), (2070, rows[5][1][:3], 3),
    ]
    expected = all_pairs(rows, scale)
    assert len(expected) > 100
    assert mined(spark, rows, scale=scale) == expected


def test_nothing_to_mine(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, [1.0], 1), (2, [1.0], 2)]) == []
    assert mined(spark, [(10, [1.0], 1), (11, [1.0], 1)]) == []


def test_scores_that_are_not_exact_are_refused(spark):
    with pytest.raises(ValueError, match="too large"):
        mined(spark, [(10, [1e8], 1), (11, [1.0], 1)])


def test_summaries_bound_the_inner_product():
    a, b = np.random.default_rng(5).standard_normal((2, 50, 32))
    scores, begin = a @ b.T, 0
    for count in module.SEGMENTS:
        (x, y), means = (summaries(v)[:, begin : begin + 2 * count] for v in (a, b)), slice(0, count)
        middle, around = x[:, means] @ y[:, means].T, x[:, count:] @ y[:, count:].T
        assert (np.abs(scores - middle) <= around + 1e-9).all()
        begin += 2 * count
