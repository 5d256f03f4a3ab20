"""Outcomes of deliveries, recovered triage events, readmissions, releases and alert episodes."""

from __future__ import annotations

import pytest

from tests.test_stays import at, history
from wardflow.plans.deliveries import feed_reconciliation, replay_into, triage_backfill
from wardflow.plans.layers import Layers
from wardflow.plans.stays import readmissions
from wardflow.schemas import TRIAGE
from wardflow.session import new_work_dir


def triage(spark, rows):
    """Landed triage rows from (event id, patient, event hour, acuity, run, landing hour); made up for the tests."""
    names = [f.name for f in TRIAGE.fields]
    full = []
    for event, patient, hour, acuity, run, landed in rows:
        row = dict.fromkeys(names) | {"event_id": event, "patient_id": patient, "encounter_id": "e", "event_ts": at(hour), "age": 40, "triage_acuity": acuity}
        full.append((*row.values(), f"landing/triage/batch_{run}_0000.json", at(landed)))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRIAGE.fields)
    return spark.createDataFrame(full, f"{kinds}, landing_file string, landed_ts timestamp")


DELIVERED = [
    ("a", "p", 1, 3, "r1", 2), ("a", "p", 1, 3, "r1", 2),   # one kept, one duplicate
    ("b", "p", 1, 9, "r1", 2), ("b", "p", 60, 2, "r2", 61),  # an invalid first copy hides a valid one
    (None, "p", 1, 3, "r1", 2), ("c", None, 1, 3, "r2", 61),  # incomplete
    ("d", "p", 50, 3, "r1", 2),                               # moves the watermark to hour 26
    ("e", "p", 26, 4, "r2", 61), ("f", "p", 5, 0, "r2", 61),  # late; the second one is invalid too
    ("g", "p", 3, 4, "r2", 61), ("g", "p", 55, 5, "r2", 62),  # a late copy does not hide one on time
]


def test_every_delivered_row_has_one_outcome(spark):
    found = {tuple(r)[1:3]: r["rows"] for r in feed_reconciliation({"triage": triage(spark, DELIVERED)}).collect()}
    assert found == {
        ("r1", "accepted"): 2, ("r1", "duplicate"): 1, ("r1", "rejected"): 1, ("r1", "missing_key"): 1,
        ("r2", "missing_key"): 1, ("r2", "late"): 3, ("r2", "duplicate"): 1, ("r2", "accepted"): 1,
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outcomes_add_up(spark, request, folder):
    root = request.getfixturevalue(folder)
    lay = Layers(spark, root)
    found = feed_reconciliation({f: lay.landed(f) for f in ("triage", "vitals", "adt", "chief_complaints")}).collect()
    silver = {"triage": lay.silver_triage, "vitals": lay.silver_vitals, "adt": lay.silver_adt, "chief_complaints": lay.silver_complaints}
    for feed, table in silver.items():
        assert sum(r["rows"] for r in found if r["feed"] == feed) == lay.landed(feed).count()
        assert sum(r["rows"] for r in found if r["feed"] == feed and r["outcome"] == "accepted") == table.count()


def test_lost_triage_events_come_back_once(spark):
    bronze = triage(spark, DELIVERED).where("event_id is not null and patient_id is not null")
    lost = triage_backfill(bronze)
    assert {(r["event_id"], r["triage_acuity"], r["lost_reason"]) for r in lost.collect()} == {("b", 2, "rejected"), ("e", 4, "late")}
    table = f"{new_work_dir(spark, 'test-backfill')}/silver"
    lost.drop("lost_reason").where("event_id = 'e'").write.parquet(table)
    assert [r["event_id"] for r in replay_into(table, lost).collect()] == ["b"]
    assert replay_into(table, lost).count() == 0 and spark.read.parquet(table).count() == 2


def test_next_admission_after_discharge(spark):
    def stay(patient, encounter, begin, end):
        return [(patient, encounter, at(begin), "A01_ADMIT", "ICU", "ED-1"), (patient, encounter, at(end), "A03_DISCHARGE", "ICU", None)]

    rows = stay("p", "1", 0, 10) + stay("p", "2", 10, 20) + stay("p", "4", 740, 745) + stay("q", "1", 0, 1) + stay("r", "1", 0, 5)
    rows += [("p", "3", at(740), "A01_ADMIT", "ICU", "ED-1"), ("r", "2", at(726), "A01_ADMIT", "ICU", "ED-1")]
    found = {(r["patient_id"], r["encounter_id"]): (r["next_encounter_id"], r["readmitted_30d"]) for r in readmissions(history(spark, rows)).collect()}
    assert found == {
        ("p", "1"): ("3", False), ("p", "2"): ("3", True), ("p", "4"): (None, False), ("q", "1"): (None, False), ("r", "1"): ("2", False),
    }


def plain_episodes(readings):
    """The same episodes by one pass over each encounter's sorted readings."""
    found, encounters = set(), {}
    for r in readings:
        encounters.setdefault((r["patient_id"], r["encounter_id"]), []).append(r)
    for key, rows in encounters.items():
        rows.sort(key=lambda r: (r["event_ts"], r["event_id"]))
        episode = []
        for r in [*rows, None]:
            if r is not None and r["operational_alert_flag"]:
                episode.append(r)
            elif episode:
                falls = sum(bool(e["fall_detected"]) for e in episode)
                found.add((*key, episode[0]["event_id"], episode[0]["event_ts"], episode[-1]["event_ts"], r and r["event_ts"], len(episode), falls))
                episode = []
    return found
