"""Gold layer: patient snapshot, alerts, command-center row and hourly flow.

Every cross-feed join matches on both ``patient_id`` and ``encounter_id``: an encounter
id alone is not unique across patients. Inputs are reduced to one row per key before
they are joined, and the joins reuse the key partitioning of those reductions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.clinical import DISCHARGE
from wardflow.functions.time import hour_floor, parse_instant
from wardflow.operators.history import scd2_history
from wardflow.operators.latest import latest_per_key
from wardflow.schemas import KEY

VITAL_READING_COLS = [
    "heart_rate",
    "spo2",
    "systolic_bp",
    "diastolic_bp",
    "temperature_c",
    "respiratory_rate",
    "fall_detected",
]


def location_history(silver_adt: DataFrame) -> DataFrame:
    """Versioned patient locations from silver ADT events."""
    return scd2_history(silver_adt)


def current_location(history: DataFrame) -> DataFrame:
    """Each encounter's open version, renamed to ``current_*``."""
    open_versions = history.where(F.col("__END_AT").isNull())
    latest = latest_per_key(open_versions, KEY, [F.col("__START_AT").desc(), F.col("event_id").desc()])
    return latest.select(
        *KEY,
        F.col("department").alias("current_department"),
        F.col("bed_id").alias("current_bed_id"),
        F.col("event_type").alias("current_adt_event"),
        F.col("event_ts").alias("location_event_ts"),
    )


def latest_vitals(silver_vitals: DataFrame) -> DataFrame:
    """Latest reading of each patient encounter."""
    latest = latest_per_key(silver_vitals, KEY)
    return latest.select(
        *KEY, "event_id", "event_ts", *VITAL_READING_COLS[:-1], "fall_detected", "operational_alert_flag", "source"
    )


def open_beds(silver_adt: DataFrame, as_of: str | Column, hours: int = 48) -> DataFrame:
    """Beds held by encounters whose latest event is recent, has a bed and is no discharge.

    All events are ranked first and filtered second, so an encounter discharged since
    never holds a bed through an earlier event.
    """
    cutoff = (parse_instant(as_of) if isinstance(as_of, str) else as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    latest = latest_per_key(silver_adt, KEY)
    held = latest.where(
        (F.col("event_type") != DISCHARGE) & F.col("bed_id").isNotNull() & (F.col("event_ts") >= cutoff)
    )
    return held.select(F.col("bed_id").alias("bed")).distinct()


def patient_360(
    silver_triage: DataFrame,
    silver_vitals: DataFrame,
    silver_complaints: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """One row per triaged patient: current encounter's triage, vitals, complaint, location."""
    current = latest_per_key(silver_triage, ["patient_id"]).select(
        *KEY,
        F.col("event_ts").alias("triage_ts"),
        "age",
        "sex",
        "arrival_mode",
        "triage_acuity",
        "pain_score",
        "num_prior_visits",
        "shock_index",
    )
    vitals = latest_vitals(silver_vitals).select(
        *KEY,
        F.col("event_ts").alias("latest_vital_ts"),
        F.col("heart_rate").alias("latest_heart_rate"),
        F.col("spo2").alias("latest_spo2"),
        F.col("systolic_bp").alias("latest_systolic_bp"),
        F.col("diastolic_bp").alias("latest_diastolic_bp"),
        F.col("temperature_c").alias("latest_temperature_c"),
        F.col("operational_alert_flag").alias("latest_operational_alert_flag"),
    )
    complaint = latest_per_key(silver_complaints, KEY).select(*KEY, "chief_complaint_clean")
    location = current_location(history).select(
        *KEY,
        F.col("encounter_id").alias("location_encounter_id"),
        "current_department",
        "current_bed_id",
        "current_adt_event",
        "location_event_ts",
    )
    joined = current.join(vitals, KEY, "left").join(complaint, KEY, "left").join(location, KEY, "left")
    return joined.withColumn(
        "is_currently_admitted", F.coalesce(F.col("current_adt_event") != DISCHARGE, F.lit(False))
    )


def live_alerts(silver_vitals: DataFrame, p360: DataFrame) -> DataFrame:
    """Latest reading of each admitted patient's current encounter, when it is flagged.

    The reading is chosen before the flag is tested, so a later normal reading clears
    an alert. The snapshot side has one row per patient, hence per key.
    """
    admitted = p360.where(F.col("is_currently_admitted")).select(*KEY)
    latest = latest_vitals(silver_vitals)
    alerts = latest.join(admitted, KEY, "left_semi").where(F.col("operational_alert_flag"))
    return alerts.select(*KEY, "event_ts", *VITAL_READING_COLS, "operational_alert_flag", "source")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def command_center(p360: DataFrame, as_of: str | Column) -> DataFrame:
    """One-row snapshot over admitted patients; sums of 0/1, so null on an empty input."""
    admitted = F.col("is_currently_admitted")
    snapshot = parse_instant(as_of) if isinstance(as_of, str) else as_of
    return p360.agg(
        _count_if(admitted).alias("active_patients"),
        _count_if(admitted & (F.col("current_department") == "Emergency")).alias("ed_patients"),
        _count_if(admitted & (F.col("current_department") == "ICU")).alias("icu_patients"),
        _count_if(admitted & F.coalesce(F.col("latest_operational_alert_flag"), F.lit(False))).alias(
            "operational_alert_patients"
        ),
        F.avg(F.when(admitted, F.col("triage_acuity"))).alias("avg_triage_acuity_active"),
    ).withColumn("snapshot_ts", snapshot)


def department_hourly(silver_adt: DataFrame, approximate: bool = False) -> DataFrame:
    """Events and distinct patients per UTC hour, department and event type.

    ``approximate=True`` replaces the exact distinct count (which shuffles every
    (group, patient) pair) with a HyperLogLog sketch merged map-side. A sketch of 2**14 registers has a standard
    error of 0.8%, which keeps every group within 5%.
    """
    patients = (
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", 14)) if approximate else F.countDistinct("patient_id")
    ).cast("bigint")
    return (
        silver_adt.groupBy(hour_floor(F.col("event_ts")).alias("event_hour"), "department", "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"), patients.alias("patient_count"))
        .orderBy("event_hour", "department", "event_type")
    )
