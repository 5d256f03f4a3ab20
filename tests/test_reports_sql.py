"""Dashboard, prediction, text and audit jobs agree with their SQL statements."""

from __future__ import annotations

import pytest

from tests.frames import assert_same_rows, duck, rows_of_spark, rows_of_sql
from wardflow import jobs
from wardflow.plans import sql_checks

NAMES = [
    "kpi_card", "department_census", "department_ranking", "department_headcount", "triage_mix",
    "prediction_distribution", "alert_activity", "alert_trend", "latest_alerts", "flow_by_hour", "flow_pivot",
    "hourly_admissions", "admissions_forecast", "executive_summary", "unscored_encounters", "model_quality",
    "predictions_current", "complaint_keyword_groups", "complaint_categories", "audit_label_range",
    "audit_grain_profile", "audit_missing_department", "audit_bed_conflicts", "audit_vitals_lineage",
    "audit_freshness", "audit_adt_sequence", "audit_feed_contract", "audit_bed_overlaps",
    "audit_prediction_coverage", "majority_baseline",
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    actual = rows_of_spark(getattr(jobs, name)(spark, root))
    expected = rows_of_sql(duck(root), getattr(sql_checks, name.upper()))
    assert_same_rows(actual, expected)
