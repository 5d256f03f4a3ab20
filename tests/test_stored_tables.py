"""Insert-only tables: created when missing, never changed, never given a key twice."""

from __future__ import annotations

import pytest

from wardflow import jobs

KEYS = ["patient_id", "encounter_id"]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stored_predictions_cover_every_current_encounter(spark, sf001):
    stored = jobs.merge_insert_only(spark, sf001)
    given = spark.read.parquet(f"{sf001}/triage_predictions.parquet").select(stored.columns)
    assert given.exceptAll(stored).isEmpty()
    current = jobs.patient_360(spark, sf001).where("encounter_id is not null")
    assert current.join(stored, KEYS, "left_anti").isEmpty()
    assert stored.count() == stored.select(*KEYS).distinct().count()
