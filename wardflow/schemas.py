"""Fixed schemas of the four event feeds and of the tables derived from them.

Every feed row starts with the event identity (event_id, patient_id, encounter_id,
event_ts), continues with its own fields and ends with ``source``. The landed tables
also carry ``landing_file`` and ``landed_ts`` (where and when the row arrived).
Ingest schemas are fixed and all-nullable: unknown fields are ignored and a mistyped
field reads as null.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["patient_id", "encounter_id"]

IDENTITY = [
    T.StructField("event_id", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("encounter_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
]
SOURCE = [T.StructField("source", T.StringType())]


def _feed(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType(IDENTITY + [T.StructField(n, t) for n, t in fields] + SOURCE)


TRIAGE_FIELDS = [
    ("arrival_mode", T.StringType()),
    ("arrival_hour", T.IntegerType()),
    ("arrival_day", T.StringType()),
    ("age", T.IntegerType()),
    ("sex", T.StringType()),
    ("systolic_bp", T.IntegerType()),
    ("diastolic_bp", T.IntegerType()),
    ("heart_rate", T.IntegerType()),
    ("respiratory_rate", T.IntegerType()),
    ("temperature_c", T.DoubleType()),
    ("spo2", T.IntegerType()),
    ("gcs_total", T.IntegerType()),
    ("pain_score", T.IntegerType()),
    ("num_prior_visits", T.IntegerType()),
    ("triage_acuity", T.IntegerType()),
]
VITALS_FIELDS = [
    ("heart_rate", T.IntegerType()),
    ("spo2", T.IntegerType()),
    ("systolic_bp", T.IntegerType()),
    ("diastolic_bp", T.IntegerType()),
    ("temperature_c", T.DoubleType()),
    ("respiratory_rate", T.IntegerType()),
    ("fall_detected", T.BooleanType()),
]
ADT_FIELDS = [
    ("event_type", T.StringType()),
    ("department", T.StringType()),
    ("bed_id", T.StringType()),
    ("operation", T.StringType()),
]
COMPLAINT_FIELDS = [("chief_complaint_raw", T.StringType())]

TRIAGE = _feed(TRIAGE_FIELDS)
VITALS = _feed(VITALS_FIELDS)
ADT = _feed(ADT_FIELDS)
COMPLAINTS = _feed(COMPLAINT_FIELDS)

# Feed name (as used in landing folders and manifests) -> (landed table, schema).
FEEDS = {
    "triage": ("triage_events", TRIAGE),
    "vitals": ("vitals_events", VITALS),
    "adt": ("adt_events", ADT),
    "chief_complaints": ("complaint_events", COMPLAINTS),
}

LANDING_COLUMNS = ["landing_file", "landed_ts"]
INGEST_COLUMNS = ["_source_file", "_ingest_ts"]

# Triage features used by the acuity classifier, in model order.
NUMERIC_FEATURES = [
    "age",
    "systolic_bp",
    "diastolic_bp",
    "heart_rate",
    "respiratory_rate",
    "temperature_c",
    "spo2",
    "gcs_total",
    "pain_score",
    "num_prior_visits",
    "arrival_hour",
    "shock_index",
]
CATEGORICAL_FEATURES = ["arrival_mode", "arrival_day", "sex"]

# The fifteen triage features as stored with training rows and predictions.
TRIAGE_FEATURES = [
    "arrival_mode",
    "arrival_hour",
    "arrival_day",
    "age",
    "sex",
    "systolic_bp",
    "diastolic_bp",
    "heart_rate",
    "respiratory_rate",
    "temperature_c",
    "spo2",
    "gcs_total",
    "pain_score",
    "num_prior_visits",
    "shock_index",
]
LABEL = "triage_acuity"

PREDICTION_COLUMNS = KEY + TRIAGE_FEATURES + ["predicted_triage_acuity"]
CHUNK_COLUMNS = ["chunk_id", "document_id", "title", "text", "source"]
