"""Small hand-built cases for the exact rules of each operator.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wardflow.functions.text import keyword_group
from wardflow.operators.dedup import dedup_first_arrival
from wardflow.operators.history import scd2_history
from wardflow.operators.intervals import overlapping_pair_counts
from wardflow.plans import dashboard, gold, modeling, silver
from wardflow.plans.audits import audit_adt_sequence, audit_unique_keys
from wardflow.schemas import ADT, TRIAGE, VITALS

UTC = dt.timezone.utc


def ts(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def triage_row(event_id, acuity, age, systolic=120, heart=80, patient="p1", enc="e1", when=None):
    base = dict.fromkeys(TRIAGE.fieldNames())
    base.update(event_id=event_id, patient_id=patient, encounter_id=enc, event_ts=when or ts(1), age=age,
                triage_acuity=acuity, systolic_bp=systolic, heart_rate=heart, diastolic_bp=70)
    return tuple(base[c] for c in TRIAGE.fieldNames())


def test_triage_validation_and_shock_index(spark):
    rows = [
        triage_row("a", 3, 0, systolic=0),
        triage_row("b", 3, 120, systolic=None),
        triage_row("c", 3, 121),
        triage_row("d", 9, None),
        triage_row("e", 2, 50, systolic=100, heart=120),
    ]
    df = spark.createDataFrame(rows, TRIAGE)
    kept = {r["event_id"]: r for r in silver.triage_rows(df).collect()}
    assert set(kept) == {"a", "b", "e"}
    assert kept["a"]["shock_index"] is None and kept["b"]["shock_index"] is None
    assert kept["e"]["shock_index"] == pytest.approx(1.2)
    reasons = {r["event_id"]: r["rejection_reason"] for r in silver.quarantine_rows(df).collect()}
    assert reasons == {"c": "invalid_age", "d": "invalid_triage_acuity"}


def test_alert_flag_is_strict_and_three_valued(spark):
    cols = VITALS.fieldNames()

    def row(eid, fall):
        base = dict.fromkeys(cols)
        base.update(event_id=eid, patient_id="p", encounter_id="e", event_ts=ts(1), spo2=90, heart_rate=130,
                    systolic_bp=85, temperature_c=39.5, fall_detected=fall)
        return tuple(base[c] for c in cols)

    out = {r["event_id"]: r["operational_alert_flag"] for r in silver.vitals_rows(
        spark.createDataFrame([row("x", False), row("y", None), row("z", True)], VITALS)).collect()}
    assert out == {"x": False, "y": None, "z": True}


def test_first_arrival_and_late_rule(spark):
    schema = "event_id string, patient_id string, event_ts timestamp, v int, landing_file string, landed_ts timestamp"
    rows = [
        ("a", "p", ts(10), 1, "f1", ts(10, 2)),
        ("b", "p", ts(9), 1, "f2", ts(11, 2)),        # at or before Jan 9 00:00: late
        ("c", "p", ts(9, 12), 1, "f2", ts(11, 2)),    # after the watermark: kept
        ("a", "p", ts(10), 2, "f2", ts(11, 2)),       # corrected copy never replaces the first
        ("d", "p", ts(1), 1, "f1", ts(10, 2)),        # first batch: nothing is late
    ]
    out = {r["event_id"]: r["v"] for r in dedup_first_arrival(spark.createDataFrame(rows, schema)).collect()}
    assert out == {"a": 1, "c": 1, "d": 1}


def adt(eid, when, typ, dept="Emergency", bed="ED-001", patient="p1", enc="e1"):
    return (eid, patient, enc, when, typ, dept, bed, "UPSERT", "src")


def test_history_versions_split_by_late_event(spark):
    rows = [adt("1", ts(1, 8), "A01_ADMIT"), adt("3", ts(1, 14), "A03_DISCHARGE", bed=None),
            adt("2", ts(1, 10), "A02_TRANSFER", dept="ICU", bed="ICU-002")]
    hist = scd2_history(spark.createDataFrame(rows, ADT)).orderBy("__START_AT").collect()
    assert [(r["__START_AT"].hour, r["__END_AT"].hour if r["__END_AT"] else None) for r in hist] == [
        (8, 10), (10, 14), (14, None)]


def test_history_same_instant_keeps_greatest_event_id(spark):
    rows = [adt("1", ts(1, 8), "A01_ADMIT"), adt("5", ts(1, 9), "A02_TRANSFER"), adt("7", ts(1, 9), "A03_DISCHARGE")]
    hist = scd2_history(spark.createDataFrame(rows, ADT)).orderBy("__START_AT").collect()
    assert [r["event_id"] for r in hist] == ["1", "7"]


def test_open_beds_rank_first_filter_second(spark):
    rows = [
        adt("1", ts(30, 10), "A01_ADMIT", bed="ED-001", patient="p1"),
        adt("2", ts(30, 10), "A01_ADMIT", bed="ED-002", patient="p2"),
        adt("3", ts(30, 12), "A03_DISCHARGE", bed=None, patient="p2"),
        adt("4", ts(20, 10), "A01_ADMIT", bed="MED-005", patient="p3"),
        adt("5", ts(30, 9), "A01_ADMIT", bed="ED-003", patient="p4"),
        adt("6", ts(30, 11), "A02_TRANSFER", dept="ICU", bed="ICU-002", patient="p4"),
    ]
    beds = {r["bed"] for r in gold.open_beds(spark.createDataFrame(rows, ADT), ts(31), 48).collect()}
    assert beds == {"ED-001", "ICU-002"}


def test_later_normal_reading_clears_alert(spark):
    vit = silver.vitals_rows(spark.createDataFrame(
        [("v1", "p1", "e1", ts(1, 8), 150, 95, 120, 80, 37.0, 16, False, "s"),
         ("v2", "p1", "e1", ts(1, 9), 80, 97, 120, 80, 37.0, 16, False, "s")], VITALS))
    assert gold.live_alerts(vit.where("event_id = 'v1'"), spark.createDataFrame(
        [("p1", "e1", True)], "patient_id string, encounter_id string, is_currently_admitted boolean")).count() == 1
    p360 = spark.createDataFrame([("p1", "e1", True)], "patient_id string, encounter_id string, is_currently_admitted boolean")
    assert gold.live_alerts(vit, p360).count() == 0


def test_patient_360_uses_current_encounter_only(spark):
    tri = spark.createDataFrame([triage_row("t1", 3, 40, when=ts(1)), triage_row("t2", 2, 40, enc="e2", when=ts(2))], TRIAGE)
    s_tri = silver.triage_rows(tri)
    vit = silver.vitals_rows(spark.createDataFrame(
        [("v1", "p1", "e1", ts(3), 140, 95, 120, 80, 37.0, 16, False, "s"),
         ("v2", "p1", "e2", ts(2, 1), 88, 95, 120, 80, 37.0, 16, False, "s")], VITALS))
    empty_c = spark.createDataFrame([], "event_id string, patient_id string, encounter_id string, event_ts timestamp, chief_complaint_clean string")
    hist = scd2_history(spark.createDataFrame([adt("a", ts(2), "A01_ADMIT", enc="e2")], ADT))
    rows = gold.patient_360(s_tri, vit, empty_c, hist).collect()
    assert len(rows) == 1 and rows[0]["encounter_id"] == "e2" and rows[0]["latest_heart_rate"] == 88
    assert rows[0]["is_currently_admitted"] is True


def test_forecast_mean_of_present_hours(spark):
    adm = spark.createDataFrame([(ts(1, 10), 4), (ts(1, 15), 2)], "ts timestamp, admissions bigint")
    out = dashboard.admissions_forecast(adm).collect()
    assert len(out) == 12 and out[0]["forecast_hour"].hour == 16 and out[-1]["forecast_hour"].hour == 3
    assert {r["estimated_admissions_per_hour"] for r in out} == {3.0}


def test_forecast_fails_on_empty_input(spark):
    adm = spark.createDataFrame([], "ts timestamp, admissions bigint")
    with pytest.raises(Exception):
        dashboard.admissions_forecast(adm).collect()


@pytest.mark.parametrize("bad", [0, 31, True, "7", 1.5])
def test_dashboard_parameters_are_checked(spark, bad):
    alerts = spark.createDataFrame([], "event_ts timestamp, source string, fall_detected boolean")
    with pytest.raises(ValueError):
        dashboard.alert_activity(alerts, "2024-06-01T00:00:00Z", lookback_days=bad)
    with pytest.raises(ValueError):
        dashboard.alert_activity(alerts, "2024-06-01T00:00:00Z", limit=501 if bad == 31 else bad)


def test_keyword_rules_first_match_and_substrings(spark):
    df = spark.createDataFrame([("chest pain and cough",), ("rainfall",), ("nothing",), ("DIZZY",)], "t string")
    got = [r[0] for r in df.select(keyword_group(F.col("t"))).collect()]
    assert got == ["Cardiac-related keyword", "Injury keyword", "Other keyword", "Neurological keyword"]


def test_unique_key_audit(spark):
    df = spark.createDataFrame([("p1", "e1"), ("p1", "e2"), ("p2", "e1"), ("p2", "e1"), (None, "e9")],
                               "patient_id string, encounter_id string")
    row = audit_unique_keys({"t": (df, ["patient_id", "encounter_id"])}).first()
    assert (row["duplicate_keys"], row["null_keys"], row["passed"]) == (1, 1, False)


def test_adt_sequence_audit(spark):
    rows = [adt("1", ts(1, 8), "A01_ADMIT", enc="ok"), adt("2", ts(1, 9), "A02_TRANSFER", enc="ok"),
            adt("3", ts(1, 10), "A03_DISCHARGE", enc="ok"),
            adt("4", ts(1, 8), "A02_TRANSFER", enc="late-admit"), adt("5", ts(1, 9), "A01_ADMIT", enc="late-admit"),
            adt("6", ts(1, 8), "A01_ADMIT", enc="bad"), adt("7", ts(1, 9), "A03_DISCHARGE", enc="bad"),
            adt("8", ts(1, 10), "A02_TRANSFER", enc="bad")]
    out = {r["encounter_id"]: (r["event_id"], r["violation"]) for r in audit_adt_sequence(spark.createDataFrame(rows, ADT)).collect()}
    assert out == {"late-admit": ("4", "not_admit_first"), "bad": ("7", "bad_transition")}


def test_overlap_counts_match_brute_force(spark):
    rng = random.Random(7)
    stays = []
    for bed in ["b1", "b2", "b3"]:
        for _ in range(40):
            start = ts(1) + dt.timedelta(hours=rng.randint(0, 24 * 6))
            end = None if rng.random() < 0.1 else start + dt.timedelta(hours=rng.randint(1, 60))
            stays.append((bed, start, end))
    stays += [("b4", ts(2), ts(3)), ("b4", ts(3), ts(4))]  # touching stays do not overlap
    df = spark.createDataFrame(stays, "bed_id string, s timestamp, e timestamp")
    got = {r["bed_id"]: (r["overlapping_pairs"], r["stays"]) for r in overlapping_pair_counts(df, "bed_id", "s", "e").collect()}
    far = dt.datetime.max.replace(tzinfo=UTC)
    for bed in {s[0] for s in stays}:
        mine = [s for s in stays if s[0] == bed]
        pairs = sum(1 for i in range(len(mine)) for j in range(i + 1, len(mine))
                    if mine[i][1] < (mine[j][2] or far) and mine[j][1] < (mine[i][2] or far))
        assert got[bed] == (pairs, len(mine))


def test_metrics_worked_case(spark):
    df = spark.createDataFrame([(f"p{i}", t, p) for i, (t, p) in enumerate(zip([0, 0, 1, 1, 1, 0], [0, 0, 1, 1, 0, 1]))],
                               "patient_id string, actual_triage_acuity int, predicted_triage_acuity int")
    row = modeling.classification_metrics(df).first()
    assert row["f1_macro"] == pytest.approx(2 / 3) and row["balanced_accuracy"] == pytest.approx(2 / 3)
    assert row["rows"] == 6 and row["patients"] == 6


def test_baseline_and_champion_gates():
    assert modeling.passes_baseline(0.60, 0.70, 0.25, 0.20)
    assert modeling.passes_baseline(0.60, 0.20, 0.25, 0.20)
    assert not modeling.passes_baseline(0.25, 0.70, 0.25, 0.20)
    assert not modeling.passes_baseline(0.60, 0.19, 0.25, 0.20)
    assert not modeling.passes_baseline(float("nan"), 0.7, 0.25, 0.2)
    assert not modeling.passes_baseline(float("inf"), 0.7, 0.25, 0.2)
    champ = {"f1_macro": 0.5, "balanced_accuracy": 0.6}
    assert modeling.champion_wins({"f1_macro": 0.5, "balanced_accuracy": 0.6}, champ)
    assert modeling.champion_wins({"f1_macro": 0.6, "balanced_accuracy": 0.7}, champ)
    assert not modeling.champion_wins({"f1_macro": 0.49, "balanced_accuracy": 0.9}, champ)
    assert not modeling.champion_wins({"f1_macro": 0.9, "balanced_accuracy": 0.59}, champ)
    assert modeling.champion_wins(champ, None)


def test_group_split_is_disjoint_and_repeatable(spark):
    rows = [(f"p{i}", f"e{j}", 1 + (i + j) % 5) for i in range(200) for j in range(4)]
    df = spark.createDataFrame(rows, "patient_id string, encounter_id string, triage_acuity int")
    a = modeling.group_split(df, {"train": 0.6, "validation": 0.2, "test": 0.2})
    per_patient = a.groupBy("patient_id").agg(F.countDistinct("split").alias("n"))
    assert per_patient.where("n > 1").count() == 0 and a.count() == 800
    b = modeling.group_split(df.where("patient_id != 'p0'"), {"train": 0.6, "validation": 0.2, "test": 0.2})
    moved = a.join(b, ["patient_id", "encounter_id"]).where(a.split != b.split).count()
    assert moved == 0


def test_readiness_rejects_one_class(spark):
    rows = [(f"p{i}", "e", 3) for i in range(20)]
    split = modeling.group_split(spark.createDataFrame(rows, "patient_id string, encounter_id string, triage_acuity int"))
    assert modeling.training_readiness(split, 10, 5).first()["ready"] is False
