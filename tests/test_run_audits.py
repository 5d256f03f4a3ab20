"""Run audits report what is missing, and a run fails only on errors."""

from __future__ import annotations

import os

import pytest

from wardflow import jobs
from wardflow.plans import audits
from wardflow.session import new_work_dir


def test_missing_feed_is_a_finding(spark, sf001):
    root = new_work_dir(spark, "test-assets")
    for table in ("triage_events", "vitals_events", "adt_events"):
        spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).write.parquet(f"{root}/{table}.parquet")
    found = {(r["layer"], r["asset"]): r for r in jobs.audit_assets(spark, root).collect()}
    missing = {k for k, r in found.items() if not r["present"]}
    assert len(found) == 17 and missing == {
        ("bronze", "chief_complaints"), ("silver", "chief_complaints"), ("gold", "patient_360"),
        ("gold", "hospital_command_center"), ("gold", "live_alerts"), ("gold", "triage_predictions"), ("gold", "policy_chunks"),
    }
    assert found["silver", "adt"]["passed"] and not found["gold", "patient_360"]["passed"]


def test_only_errors_fail_a_run(spark):
    schema = "check_name string, severity string, violations long"
    report = spark.createDataFrame([("keys", "error", 0), ("beds", "warning", 3)], schema)
    assert len(audits.enforce(report)) == 2
    with pytest.raises(audits.RunFailed, match="growth"):
        audits.enforce(report.union(spark.createDataFrame([("growth", "error", 1)], schema)))
