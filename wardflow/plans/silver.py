"""Silver layer: validated, deduplicated event tables and the triage quarantine.

Each ``*_rows`` function is a pure projection/filter that works on batch and streaming
DataFrames alike; it runs after the ingest gate and first-arrival dedup. The batch
builders at the bottom recompute a silver table from the landed feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.clinical import (
    ADT_TYPES,
    VALID_ACUITY,
    VALID_AGE,
    operational_alert,
    pulse_pressure,
    shock_index,
)
from wardflow.functions.text import clean_complaint, trim_spaces
from wardflow.functions.time import utc_date, utc_hour
from wardflow.operators.dedup import dedup_first_arrival
from wardflow.operators.quality import gate_ids
from wardflow.schemas import ADT, COMPLAINTS, KEY, TRIAGE, TRIAGE_FEATURES, VITALS
from wardflow.sources.tables import read_feed

TRIAGE_COLS = TRIAGE.fieldNames()
VITALS_COLS = VITALS.fieldNames()
ADT_COLS = ADT.fieldNames()
COMPLAINT_COLS = COMPLAINTS.fieldNames()


def _valid_triage() -> F.Column:
    acuity = F.col("triage_acuity").between(*VALID_ACUITY)
    age = F.col("age").between(*VALID_AGE)
    return F.coalesce(acuity & age, F.lit(False))


# What a deduplicated row of each feed must satisfy to enter its silver table.
ACCEPTED: dict[str, Callable[[], F.Column]] = {
    "triage": _valid_triage,
    "vitals": lambda: F.col("patient_id").isNotNull() & F.col("encounter_id").isNotNull(),
    "adt": lambda: F.coalesce(F.col("event_type").isin(ADT_TYPES), F.lit(False)),
    "chief_complaints": lambda: F.coalesce(F.length(trim_spaces(F.col("chief_complaint_raw"))) > 0, F.lit(False)),
}


def triage_rows(deduped: DataFrame) -> DataFrame:
    """Accepted triage events with shock index, pulse pressure, arrival date and hour."""
    return deduped.where(ACCEPTED["triage"]()).select(
        *TRIAGE_COLS,
        shock_index(F.col("heart_rate"), F.col("systolic_bp")).alias("shock_index"),
        pulse_pressure(F.col("systolic_bp"), F.col("diastolic_bp")).alias("pulse_pressure"),
        utc_date(F.col("event_ts")).alias("arrival_date"),
        utc_hour(F.col("event_ts")).alias("arrival_hour_event"),
        F.lit("accepted").alias("data_quality_status"),
    )


def rejection_reason() -> F.Column:
    """The first rule a triage row breaks, in review order."""
    acuity, age = F.col("triage_acuity"), F.col("age")
    return (
        F.when(F.col("event_id").isNull(), "missing_event_id")
        .when(F.col("patient_id").isNull(), "missing_patient_id")
        .when(F.col("event_ts").isNull(), "missing_event_ts")
        .when(acuity.isNull(), "missing_triage_acuity")
        .when(~acuity.between(*VALID_ACUITY), "invalid_triage_acuity")
        .when(age.isNull(), "missing_age")
        .when(~age.between(*VALID_AGE), "invalid_age")
        .otherwise("unknown")
    )


def quarantine_rows(bronze: DataFrame) -> DataFrame:
    """Every invalid delivered triage row (copies included) with its rejection reason."""
    return bronze.where(~_valid_triage()).select(*TRIAGE_COLS, rejection_reason().alias("rejection_reason"))


def vitals_rows(deduped: DataFrame) -> DataFrame:
    """Readings with both ids, the operational alert flag and the reading date."""
    flag = operational_alert(
        F.col("spo2"), F.col("heart_rate"), F.col("systolic_bp"), F.col("temperature_c"), F.col("fall_detected")
    )
    return deduped.where(ACCEPTED["vitals"]()).select(
        *VITALS_COLS,
        flag.alias("operational_alert_flag"),
        utc_date(F.col("event_ts")).alias("vital_date"),
    )


def adt_rows(deduped: DataFrame) -> DataFrame:
    """Admit, transfer and discharge events (exact, case-sensitive types) with their date."""
    return deduped.where(ACCEPTED["adt"]()).select(
        *ADT_COLS, utc_date(F.col("event_ts")).alias("event_date")
    )


def complaint_rows(deduped: DataFrame) -> DataFrame:
    """Non-blank complaints with the space-trimmed, lower-cased text."""
    return deduped.where(ACCEPTED["chief_complaints"]()).select(
        *COMPLAINT_COLS, clean_complaint(F.col("chief_complaint_raw")).alias("chief_complaint_clean")
    )


def training_rows(silver_triage: DataFrame) -> DataFrame:
    """Classifier training rows: keys, the fifteen features, the label and source."""
    return silver_triage.where(F.col("triage_acuity").isNotNull()).select(
        *KEY, *TRIAGE_FEATURES, "triage_acuity", "source"
    )


# --- batch builders over a folder of landed tables -------------------------------------


def bronze(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Gated rows of a landed feed with the landing columns (the batch bronze table)."""
    return gate_ids(read_feed(spark, root, feed))


def deduped(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return dedup_first_arrival(bronze(spark, root, feed))


def silver_triage(spark: SparkSession, root: str) -> DataFrame:
    return triage_rows(deduped(spark, root, "triage"))


def silver_vitals(spark: SparkSession, root: str) -> DataFrame:
    return vitals_rows(deduped(spark, root, "vitals"))


def silver_adt(spark: SparkSession, root: str) -> DataFrame:
    return adt_rows(deduped(spark, root, "adt"))


def silver_complaints(spark: SparkSession, root: str) -> DataFrame:
    return complaint_rows(deduped(spark, root, "chief_complaints"))


def triage_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_rows(bronze(spark, root, "triage"))
