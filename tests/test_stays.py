"""Worked cases for stays, beds, history and stored snapshots; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardflow.functions.text import trim_spaces
from wardflow.operators.history import scd2_history
from wardflow.plans.stays import bed_occupancy_timeline, encounter_length_of_stay

SCHEMA = (
    "event_id string, patient_id string, encounter_id string, event_ts timestamp, event_type string,"
    " department string, bed_id string, source string"
)


def at(hour: float) -> dt.datetime:
    return dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def history(spark, rows):
    return scd2_history(spark.createDataFrame([(f"e{k}", *r, "s") for k, r in enumerate(rows)], SCHEMA))


def test_length_of_stay_and_its_distribution(spark):
    rows = []
    for k, hours in enumerate((1, 2, 3, 10)):
        rows += [(f"p{k}", "e", at(0), "A01_ADMIT", "Emergency", "ED-1"), (f"p{k}", "e", at(hours), "A03_DISCHARGE", None, None)]
    rows += [("open", "e", at(0), "A01_ADMIT", "ICU", "ED-1"), ("late", "e", at(5), "A03_DISCHARGE", "ICU", None)]
    found = {r["patient_id"]: r for r in encounter_length_of_stay(history(spark, rows)).collect()}
    assert {p: r["stay_hours"] for p, r in found.items()} == {"p0": 1, "p1": 2, "p2": 3, "p3": 10}
    one = found["p0"]
    assert (one["department_stays"], one["department_mean_hours"], one["department_median_hours"]) == (4, 4.0, 2.5)
    assert one["department_p90_hours"] == pytest.approx(7.9)


def test_beds_count_in_every_hour_they_are_held(spark):
    rows = [
        ("a", "e", at(10 + 1 / 3), "A01_ADMIT", "ICU", "ED-1"), ("a", "e", at(12), "A03_DISCHARGE", "ICU", None),
        ("b", "e", at(11.5), "A01_ADMIT", "ICU", "ED-1"), ("b", "e", at(13.5), "A03_DISCHARGE", None, None),
        ("c", "e", at(13), "A01_ADMIT", "ICU", "ED-99"), ("c", "e", at(13.1), "A03_DISCHARGE", None, None),
        ("d", "e", at(1), "A01_ADMIT", "ICU", "XX-1"),
    ]
    pools = spark.createDataFrame([("Emergency", "ED", 5), ("Quiet", "QU", 2)], "department string, bed_prefix string, capacity int")
    found = bed_occupancy_timeline(history(spark, rows), pools).collect()
    hours = {(r["event_hour"].astimezone(dt.timezone.utc).hour, r["department"]): r["beds_occupied"] for r in found}
    assert hours == {(h, d): n if d == "Emergency" else 0 for h, n in ((10, 1), (11, 1), (12, 1), (13, 2)) for d in ("Emergency", "Quiet")}


def test_only_spaces_are_trimmed(spark):
    frame = spark.createDataFrame([("  pain \n",), ("\t x ",)], "t string")
    assert [r[0] for r in frame.select(trim_spaces(F.col("t"))).collect()] == ["pain \n", "\t x"]
