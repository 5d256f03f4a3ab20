"""Corrections, drift, moves into intensive care and the forecast's past errors against plain versions."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tests.frames import assert_same_rows, rows_of_spark
from wardflow import jobs
from wardflow.plans.corrections import feed_corrections
from wardflow.plans.dashboard import forecast_backtest
from wardflow.plans.drift import feature_drift
from wardflow.plans.modeling import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wardflow.schemas import VITALS


def at(day, hour=0.0):
    return dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def test_corrections_compare_silver_with_the_newest_delivery(spark):
    def reading(event, heart, landed, file, fall=None, ts=at(4, 6.25)):
        return (event, "p", "e", ts, heart, 97, 120, 80, 38.5, 16, fall, "s", file, landed)

    rows = [  # made up for the test
        reading("a", 72, at(5), "f1"), reading("a", 75, at(6), "f2", True),  # corrected
        reading("b", 72, at(5), "f1"), reading("b", 75, at(6), "f2"), reading("b", 72, at(7), "f3"),  # taken back
        reading("c", 72, at(5), "f1"), reading("c", 99, at(5), "f1"),  # copies within one file
        reading("d", 72, at(5), "f1"), reading("d", 72, at(6), "f2", ts=at(1)),  # a late row still corrects
    ]
    schema = VITALS.simpleString()[7:-1].replace(":", " ") + ", landing_file string, landed_ts timestamp"
    found = rows_of_spark(feed_corrections("vitals", spark.createDataFrame(rows, schema)))
    landed = at(6).replace(tzinfo=None)
    assert_same_rows(found, [
        ("vitals", "a", "heart_rate", "72", "75", landed),
        ("vitals", "a", "fall_detected", None, "true", landed),
        ("vitals", "d", "event_ts", "2024-03-04T06:15:00.000000Z", "2024-03-01T00:00:00.000000Z", landed),
    ])


def test_drift_equals_plain_distributions(spark, sf001):
    silver = jobs.silver_triage(spark, sf001)
    rows = silver.select("event_ts", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES).toPandas()
    rows["week"] = rows["event_ts"].dt.floor("D") - pd.to_timedelta(rows["event_ts"].dt.weekday, unit="D")
    expected = []
    for week in sorted(rows["week"].unique())[1:]:
        now, before = rows[rows["week"] == week], rows[rows["week"] < week]
        for feature in [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]:
            a, b = (part[feature].dropna() for part in (now, before))
            values = sorted(set(a) | set(b))
            if not len(a) or not len(b):
                distance = None
            elif feature in NUMERIC_FEATURES:
                distance = max(abs((a <= v).mean() - (b <= v).mean()) for v in values)
            else:
                distance = sum(abs((a == v).mean() - (b == v).mean()) for v in values) / 2
            expected.append((pd.Timestamp(week).date(), feature, len(now), 1 - len(a) / len(now), distance))
    found = rows_of_spark(feature_drift(silver))
    assert {r[:3] for r in found} == {r[:3] for r in expected}
    by_key = {r[:2]: r for r in expected}
    assert all(r[3:] == pytest.approx(by_key[r[:2]][3:]) for r in found)


def test_moves_into_intensive_care(spark, sf001):
    history = jobs.patient_location_history(spark, sf001).toPandas().sort_values("__START_AT")
    vitals = jobs.silver_vitals(spark, sf001).toPandas()
    vitals["flag"] = vitals["operational_alert_flag"].map(lambda x: None if pd.isna(x) else bool(x))
    expected = []
    for key, versions in history.groupby(["patient_id", "encounter_id"]):
        previous = None
        for v in versions.itertuples():
            start = v[versions.columns.get_loc("__START_AT") + 1]
            if v.department == "ICU" and v.event_type != "A03_DISCHARGE" and previous != "ICU":
                seen = vitals[(vitals["patient_id"] == key[0]) & (vitals["encounter_id"] == key[1]) & (vitals["event_ts"] <= start)]
                alerts = seen[seen["flag"].eq(True)]
                first = alerts["event_ts"].min() if len(alerts) else None
                last = seen.sort_values(["event_ts", "event_id"])["flag"].iloc[-1] if len(seen) else None
                lead = None if first is None else round((start - first).total_seconds() / 60, 9)
                expected.append((*key, start.to_pydatetime(), previous, len(seen), len(alerts), first and first.to_pydatetime(), lead, last))
            previous = v.department
    assert expected
    assert_same_rows(rows_of_spark(jobs.icu_move_alerts(spark, sf001)), expected)


def test_past_errors_of_the_forecast(spark):
    table = spark.createDataFrame([(at(1, 10), 4), (at(1, 12), 2)], "ts timestamp, admissions long")
    found = rows_of_spark(forecast_backtest(table))
    assert found == [(1, 1, 4.0, 4.0), (2, 1, 2.0, 2.0)] + [(k, 0, None, None) for k in range(3, 13)]
