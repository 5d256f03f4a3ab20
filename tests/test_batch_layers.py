"""The silver and gold jobs agree with their SQL statements on small folders."""

from __future__ import annotations

import pytest

from tests.frames import assert_same_rows, duck, rows_of_spark, rows_of_sql
from wardflow import jobs
from wardflow.plans import sql_checks

CASES = [
    ("silver_triage", sql_checks.SILVER_TRIAGE),
    ("triage_quarantine", sql_checks.TRIAGE_QUARANTINE),
    ("silver_vitals", sql_checks.SILVER_VITALS),
    ("silver_adt", sql_checks.SILVER_ADT),
    ("silver_complaints", sql_checks.SILVER_COMPLAINTS),
    ("triage_training", sql_checks.TRIAGE_TRAINING),
    ("patient_location_history", sql_checks.PATIENT_LOCATION_HISTORY),
    ("latest_vitals_per_encounter", sql_checks.LATEST_VITALS_PER_ENCOUNTER),
    ("current_location", sql_checks.CURRENT_LOCATION),
    ("open_beds", sql_checks.OPEN_BEDS),
    ("patient_360", sql_checks.PATIENT_360),
    ("live_alerts", sql_checks.LIVE_ALERTS),
    ("command_center", sql_checks.COMMAND_CENTER),
    ("department_hourly", sql_checks.DEPARTMENT_HOURLY),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder, name, sql):
    root = request.getfixturevalue(folder)
    actual = rows_of_spark(getattr(jobs, name)(spark, root))
    expected = rows_of_sql(duck(root), sql)
    assert_same_rows(actual, expected)


def test_approximate_hourly_flow_is_within_bounds(spark, sf01):
    exact = {(r[0], r[1], r[2]): (r[3], r[4]) for r in jobs.department_hourly(spark, sf01).collect()}
    approx = {(r[0], r[1], r[2]): (r[3], r[4]) for r in jobs.department_hourly_approx(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for key, (events, patients) in exact.items():
        a_events, a_patients = approx[key]
        assert a_events == events
        bound = 1 if patients <= 20 else 0.05 * patients
        assert abs(a_patients - patients) <= bound, key


def test_hourly_admissions_fail_without_admissions(spark):
    from wardflow.plans.dashboard import hourly_admissions

    empty = spark.createDataFrame([], "event_hour timestamp, department string, event_type string, event_count bigint")
    with pytest.raises(ValueError):
        hourly_admissions(empty)
