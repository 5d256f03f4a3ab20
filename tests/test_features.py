"""Preparation of model features and the release gate, on small rows made up for the tests."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F
from wardflow.plans import modeling
from wardflow.schemas import CATEGORICAL_FEATURES, KEY, LABEL, NUMERIC_FEATURES, TRIAGE_FEATURES

SCHEMA = ", ".join(
    [f"{c} string" for c in KEY + CATEGORICAL_FEATURES] + [f"{c} double" for c in NUMERIC_FEATURES] + [f"{LABEL} int"]
)


def triage(spark, rows):
    """Rows of (patient, arrival mode, age, acuity); all other features are null."""
    other = [None] * (len(NUMERIC_FEATURES) - 1)
    cells = [(p, f"E{k}", mode, None, None, age, *other, acuity) for k, (p, mode, age, acuity) in enumerate(rows)]
    assert NUMERIC_FEATURES[0] == "age" and CATEGORICAL_FEATURES[0] == "arrival_mode"
    return spark.createDataFrame(cells, SCHEMA)


def test_missing_features_take_the_median_and_the_most_frequent_value(spark):
    rows = [("a", "Walk-in", 1.0, 1), ("b", "Police", 2.0, 2), ("c", "Walk-in", 3.0, 2), ("d", "Police", 10.0, 3), ("e", None, None, 3)]
    df = triage(spark, rows)
    fills = modeling.fit_imputer(df)
    assert fills[0]["age"] == 2.5 and fills[0]["spo2"] is None
    assert fills[1] == {"arrival_mode": "Police", "arrival_day": None, "sex": None}
    filled = {r["patient_id"]: r for r in modeling.impute(df, *fills).collect()}
    assert (filled["e"]["age"], filled["e"]["arrival_mode"]) == (2.5, "Police")
    assert (filled["a"]["age"], filled["a"]["arrival_mode"]) == (1.0, "Walk-in")


def test_categories_become_slots_by_frequency(spark):
    df = triage(spark, [("a", "x", 1.0, 1), ("b", "y", 3.0, 1), ("c", "y", 5.0, 1), ("d", "w", 7.0, 1)])
    model = modeling.FeatureModel({}, {}, modeling.fit_categories(df))
    assert model.categories["arrival_mode"] == ["y", "w", "x"]
    unseen = df.union(triage(spark, [("z", "new", 2.0, 1)]))
    slots = {r["patient_id"]: r["features"] for r in modeling.encode(unseen, model).collect()}
    n = len(NUMERIC_FEATURES)
    assert {p: f[n:] for p, f in slots.items()} == {
        "a": [0, 0, 1], "b": [1, 0, 0], "c": [1, 0, 0], "d": [0, 1, 0], "z": [0, 0, 0],
    }
    assert slots["b"][0] == 3.0 and slots["b"][1:n] == [None] * (n - 1)
    model.means, model.stds = modeling.fit_scaling(df)
    scaled = [r["features"][0] for r in modeling.encode(df, model, scale=True).collect()]
    assert statistics.mean(scaled) == pytest.approx(0) and statistics.stdev(scaled) == pytest.approx(1)


def test_many_categories_need_no_larger_plan(spark):
    df = triage(spark, [("a", "m70000", 1.0, 1), ("b", "unseen", 3.0, 1), ("c", None, 5.0, 1)])
    none = dict.fromkeys(NUMERIC_FEATURES)
    model = modeling.FeatureModel(none, dict.fromkeys(CATEGORICAL_FEATURES), dict.fromkeys(CATEGORICAL_FEATURES, []))
    model.categories = model.categories | {"arrival_mode": [f"m{k}" for k in range(100_000)], "sex": ["F", "M"]}
    vectors = {r["patient_id"]: r["vector"] for r in modeling.featurize(df, model).collect()}
    n = len(NUMERIC_FEATURES)
    assert {v.size for v in vectors.values()} == {n + 100_002}
    filled = {p: {int(i): x for i, x in zip(v.indices, v.values) if x} for p, v in vectors.items()}
    assert filled == {"a": {0: 1.0, n + 70_000: 1.0}, "b": {0: 3.0}, "c": {0: 5.0}}
    assert [len(r["features"]) for r in modeling.encode(df, model).collect()] == [n + 100_002] * 3


def test_sample_holds_the_lowest_hashes(spark):
    rows = [(f"P{k}", "x", float(k), 1 if k % 5 else None) for k in range(50)] + [(None, "x", 1.0, 1)]
    df = triage(spark, rows)
    hashes = {r[0]: r[1] for r in df.select("patient_id", F.xxhash64(*KEY)).collect()}
    labelled = sorted((hashes[p], p) for p, _, _, acuity in rows if p and acuity)
    for n, capped in ((10, True), (40, False), (100, False)):
        found = modeling.stable_sample(df, n).collect()
        assert [(r["sample_hash"], r["patient_id"]) for r in found] == labelled[:n]
        assert {r["capped"] for r in found} == {capped}
        assert set(TRIAGE_FEATURES) < set(found[0].asDict())


@pytest.mark.parametrize(
    "scores, passed",
    [
        ((0.60, 0.20, 0.25, 0.20), True),
        ((0.25, 0.70, 0.25, 0.20), False),
        ((0.60, 0.19, 0.25, 0.20), False),
        ((float("nan"), 0.7, 0.25, 0.2), False),
        ((float("inf"), 0.7, 0.25, 0.2), False),
        ((None, 0.7, 0.25, 0.2), False),
    ],
)
def test_both_forms_of_the_baseline_gate_agree(spark, scores, passed):
    schema = "f1_macro double, balanced_accuracy double"
    candidate, baseline = spark.createDataFrame([scores[:2]], schema), spark.createDataFrame([scores[2:]], schema)
    assert modeling.baseline_gate(candidate, baseline).first()["passed"] is passed
    assert modeling.passes_baseline(*scores) is passed
