"""Plain SQL statements of what the batch jobs compute, for cross-checking them.

Each constant is a standalone query over the landed tables registered as views under
their own names (``triage_events``, ``vitals_events``, ...). The SQL is written for an
embedded analytical engine such as DuckDB and uses only UTC-explicit time arithmetic,
so its answers do not depend on a session time zone. Tests run these statements on
small folders and compare them with the Spark jobs of the same name.
"""

from __future__ import annotations

_FEED_COLUMNS = {
    "triage_events": [
        "event_id", "patient_id", "encounter_id", "event_ts", "arrival_mode", "arrival_hour",
        "arrival_day", "age", "sex", "systolic_bp", "diastolic_bp", "heart_rate",
        "respiratory_rate", "temperature_c", "spo2", "gcs_total", "pain_score",
        "num_prior_visits", "triage_acuity", "source",
    ],
    "vitals_events": [
        "event_id", "patient_id", "encounter_id", "event_ts", "heart_rate", "spo2", "systolic_bp",
        "diastolic_bp", "temperature_c", "respiratory_rate", "fall_detected", "source",
    ],
    "adt_events": [
        "event_id", "patient_id", "encounter_id", "event_ts", "event_type", "department",
        "bed_id", "operation", "source",
    ],
    "complaint_events": [
        "event_id", "patient_id", "encounter_id", "event_ts", "chief_complaint_raw", "source",
    ],
}


def _cols(table: str, prefix: str = "") -> str:
    return ", ".join(prefix + c for c in _FEED_COLUMNS[table])


def _gated(table: str) -> str:
    return (
        f"SELECT * FROM {table} "
        "WHERE event_id IS NOT NULL AND patient_id IS NOT NULL AND event_ts IS NOT NULL"
    )


def _deduped(table: str) -> str:
    """First arrival per event_id among the rows that are not late against earlier landing batches."""
    others = [c for c in _FEED_COLUMNS[table] if c != "event_id"]
    order = ", ".join(f"g.{c} ASC NULLS FIRST" for c in others)
    return f"""
    (SELECT {_cols(table)} FROM (
        SELECT g.*, row_number() OVER (PARTITION BY g.event_id
                                       ORDER BY g.landed_ts, g.landing_file, {order}) AS arrival
        FROM ({_gated(table)}) g
        JOIN (SELECT landed_ts,
                     max(batch_max) OVER (ORDER BY landed_ts
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       - INTERVAL 1 DAY AS late_at
              FROM (SELECT landed_ts, max(event_ts) AS batch_max
                    FROM ({_gated(table)}) GROUP BY landed_ts)) m
          ON g.landed_ts = m.landed_ts
        WHERE m.late_at IS NULL OR g.event_ts > m.late_at
    ) WHERE arrival = 1)
    """


def _utc_date(col: str) -> str:
    return f"CAST(({col} AT TIME ZONE 'UTC') AS DATE)"


def _hour_floor(col: str) -> str:
    return f"to_timestamp(floor(epoch({col}) / 3600) * 3600)"


_VALID_TRIAGE = "(triage_acuity BETWEEN 1 AND 5 AND age BETWEEN 0 AND 120)"

SILVER_TRIAGE = f"""
SELECT {_cols('triage_events')},
       CASE WHEN systolic_bp > 0 THEN CAST(heart_rate AS DOUBLE) / systolic_bp END AS shock_index,
       systolic_bp - diastolic_bp AS pulse_pressure,
       {_utc_date('event_ts')} AS arrival_date,
       CAST(hour(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS arrival_hour_event,
       'accepted' AS data_quality_status
FROM {_deduped('triage_events')}
WHERE coalesce({_VALID_TRIAGE}, false)
"""

TRIAGE_QUARANTINE = f"""
SELECT {_cols('triage_events')},
       CASE WHEN event_id IS NULL THEN 'missing_event_id'
            WHEN patient_id IS NULL THEN 'missing_patient_id'
            WHEN event_ts IS NULL THEN 'missing_event_ts'
            WHEN triage_acuity IS NULL THEN 'missing_triage_acuity'
            WHEN triage_acuity NOT BETWEEN 1 AND 5 THEN 'invalid_triage_acuity'
            WHEN age IS NULL THEN 'missing_age'
            WHEN age NOT BETWEEN 0 AND 120 THEN 'invalid_age'
            ELSE 'unknown' END AS rejection_reason
FROM ({_gated('triage_events')})
WHERE NOT coalesce({_VALID_TRIAGE}, false)
"""

SILVER_VITALS = f"""
SELECT {_cols('vitals_events')},
       (spo2 < 90 OR heart_rate > 130 OR heart_rate < 45 OR systolic_bp < 85
        OR temperature_c > 39.5 OR fall_detected) AS operational_alert_flag,
       {_utc_date('event_ts')} AS vital_date
FROM {_deduped('vitals_events')}
WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL
"""

SILVER_ADT = f"""
SELECT {_cols('adt_events')}, {_utc_date('event_ts')} AS event_date
FROM {_deduped('adt_events')}
WHERE event_type IN ('A01_ADMIT', 'A02_TRANSFER', 'A03_DISCHARGE')
"""

_TRIM_SPACES = "regexp_replace(chief_complaint_raw, '^ +| +$', '', 'g')"

SILVER_COMPLAINTS = f"""
SELECT {_cols('complaint_events')}, lower({_TRIM_SPACES}) AS chief_complaint_clean
FROM {_deduped('complaint_events')}
WHERE length({_TRIM_SPACES}) > 0
"""

_FEATURES = (
    "arrival_mode, arrival_hour, arrival_day, age, sex, systolic_bp, diastolic_bp, heart_rate, "
    "respiratory_rate, temperature_c, spo2, gcs_total, pain_score, num_prior_visits, shock_index"
)

TRIAGE_TRAINING = f"""
SELECT patient_id, encounter_id, {_FEATURES}, triage_acuity, source
FROM ({SILVER_TRIAGE}) WHERE triage_acuity IS NOT NULL
"""

PATIENT_LOCATION_HISTORY = f"""
SELECT event_id, patient_id, encounter_id, event_ts, event_type, department, bed_id, source,
       event_ts AS __START_AT,
       lead(event_ts) OVER (PARTITION BY patient_id, encounter_id ORDER BY event_ts) AS __END_AT
FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, encounter_id, event_ts
                                 ORDER BY event_id DESC) AS tie
    FROM ({SILVER_ADT}) WHERE encounter_id IS NOT NULL
) WHERE tie = 1
"""

LATEST_VITALS_PER_ENCOUNTER = f"""
SELECT patient_id, encounter_id, event_id, event_ts, heart_rate, spo2, systolic_bp, diastolic_bp,
       temperature_c, respiratory_rate, fall_detected, operational_alert_flag, source
FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, encounter_id
                                 ORDER BY event_ts DESC, event_id DESC) AS rn
    FROM ({SILVER_VITALS})
) WHERE rn = 1
"""

CURRENT_LOCATION = f"""
SELECT patient_id, encounter_id, department AS current_department, bed_id AS current_bed_id,
       event_type AS current_adt_event, event_ts AS location_event_ts
FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, encounter_id
                                 ORDER BY __START_AT DESC, event_id DESC) AS rn
    FROM ({PATIENT_LOCATION_HISTORY}) WHERE __END_AT IS NULL
) WHERE rn = 1
"""

OPEN_BEDS = f"""
SELECT DISTINCT bed_id AS bed FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, encounter_id
                                 ORDER BY event_ts DESC, event_id DESC) AS rn
    FROM ({SILVER_ADT})
) WHERE rn = 1 AND event_type <> 'A03_DISCHARGE' AND bed_id IS NOT NULL
  AND event_ts >= TIMESTAMPTZ '2024-05-31 00:00:00+00' - INTERVAL 48 HOUR
"""

PATIENT_360 = f"""
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY event_ts DESC, event_id DESC) AS rn
        FROM ({SILVER_TRIAGE})
    ) WHERE rn = 1
), vit AS ({LATEST_VITALS_PER_ENCOUNTER}),
comp AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY patient_id, encounter_id
                                     ORDER BY event_ts DESC, event_id DESC) AS rn
        FROM ({SILVER_COMPLAINTS})
    ) WHERE rn = 1
), loc AS ({CURRENT_LOCATION})
SELECT cur.patient_id, cur.encounter_id, cur.event_ts AS triage_ts, cur.age, cur.sex,
       cur.arrival_mode, cur.triage_acuity, cur.pain_score, cur.num_prior_visits, cur.shock_index,
       vit.event_ts AS latest_vital_ts, vit.heart_rate AS latest_heart_rate, vit.spo2 AS latest_spo2,
       vit.systolic_bp AS latest_systolic_bp, vit.diastolic_bp AS latest_diastolic_bp,
       vit.temperature_c AS latest_temperature_c,
       vit.operational_alert_flag AS latest_operational_alert_flag,
       comp.chief_complaint_clean,
       loc.encounter_id AS location_encounter_id, loc.current_department, loc.current_bed_id,
       loc.current_adt_event, loc.location_event_ts,
       coalesce(loc.current_adt_event <> 'A03_DISCHARGE', false) AS is_currently_admitted
FROM cur
LEFT JOIN vit ON cur.patient_id = vit.patient_id AND cur.encounter_id = vit.encounter_id
LEFT JOIN comp ON cur.patient_id = comp.patient_id AND cur.encounter_id = comp.encounter_id
LEFT JOIN loc ON cur.patient_id = loc.patient_id AND cur.encounter_id = loc.encounter_id
"""

LIVE_ALERTS = f"""
SELECT v.patient_id, v.encounter_id, v.event_ts, v.heart_rate, v.spo2, v.systolic_bp,
       v.diastolic_bp, v.temperature_c, v.respiratory_rate, v.fall_detected,
       v.operational_alert_flag, v.source
FROM ({LATEST_VITALS_PER_ENCOUNTER}) v
JOIN ({PATIENT_360}) p ON v.patient_id = p.patient_id AND v.encounter_id = p.encounter_id
WHERE p.is_currently_admitted AND v.operational_alert_flag
"""

COMMAND_CENTER = f"""
SELECT CAST(sum(CASE WHEN is_currently_admitted THEN 1 ELSE 0 END) AS BIGINT) AS active_patients,
       CAST(sum(CASE WHEN is_currently_admitted AND current_department = 'Emergency' THEN 1 ELSE 0 END) AS BIGINT) AS ed_patients,
       CAST(sum(CASE WHEN is_currently_admitted AND current_department = 'ICU' THEN 1 ELSE 0 END) AS BIGINT) AS icu_patients,
       CAST(sum(CASE WHEN is_currently_admitted AND latest_operational_alert_flag THEN 1 ELSE 0 END) AS BIGINT) AS operational_alert_patients,
       avg(CASE WHEN is_currently_admitted THEN triage_acuity END) AS avg_triage_acuity_active,
       TIMESTAMPTZ '2024-06-01 00:00:00+00' AS snapshot_ts
FROM ({PATIENT_360})
"""

DEPARTMENT_HOURLY = f"""
SELECT {_hour_floor('event_ts')} AS event_hour, department, event_type,
       count(*) AS event_count, count(DISTINCT patient_id) AS patient_count
FROM ({SILVER_ADT})
GROUP BY ALL
ORDER BY event_hour, department NULLS FIRST, event_type
"""


def _round2(expr: str) -> str:
    """Half-up rounding of the decimal value to two places."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), 2) AS DOUBLE)"


_ADMITTED = f"(SELECT * FROM ({PATIENT_360}) WHERE is_currently_admitted)"

KPI_CARD = f"""
SELECT active_patients, ed_patients, icu_patients, operational_alert_patients,
       {_round2('avg_triage_acuity_active')} AS avg_triage_acuity_active, snapshot_ts
FROM ({COMMAND_CENTER})
"""

DEPARTMENT_CENSUS = f"""
SELECT coalesce(current_department, 'Unknown') AS department, count(*) AS patient_count,
       count(*) FILTER (WHERE latest_operational_alert_flag) AS operational_alert_count
FROM {_ADMITTED} GROUP BY 1 ORDER BY patient_count DESC, department
"""

DEPARTMENT_RANKING = f"""
SELECT current_department, count(*) AS patients FROM {_ADMITTED}
GROUP BY 1 ORDER BY patients DESC, current_department NULLS LAST
"""

DEPARTMENT_HEADCOUNT = f"""
SELECT count(*) AS ed_patients FROM {_ADMITTED} WHERE current_department = 'Emergency'
"""

TRIAGE_MIX = f"""
SELECT triage_acuity, count(*) AS patients FROM ({PATIENT_360}) GROUP BY 1 ORDER BY 1
"""

PREDICTION_DISTRIBUTION = """
SELECT predicted_triage_acuity, count(*) AS predictions FROM triage_predictions GROUP BY 1 ORDER BY 1
"""

ALERT_ACTIVITY = f"""
SELECT {_hour_floor('event_ts')} AS alert_hour, source, count(*) AS alert_records,
       count(*) FILTER (WHERE fall_detected) AS fall_flag_records
FROM ({LIVE_ALERTS})
WHERE event_ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 7 DAY
GROUP BY 1, 2 ORDER BY alert_hour DESC, source LIMIT 100
"""

ALERT_TREND = f"""
SELECT alert_hour, sum(alert_records) AS alert_records, sum(fall_flag_records) AS fall_flag_records
FROM ({ALERT_ACTIVITY}) GROUP BY 1 ORDER BY 1 DESC
"""

LATEST_ALERTS = f"""
SELECT patient_id, event_ts, heart_rate, spo2, systolic_bp, temperature_c
FROM ({LIVE_ALERTS}) ORDER BY event_ts DESC, patient_id, encounter_id LIMIT 50
"""

FLOW_BY_HOUR = f"""
SELECT event_hour, event_type, sum(event_count) AS events FROM ({DEPARTMENT_HOURLY})
GROUP BY 1, 2 ORDER BY 1, 2
"""

FLOW_PIVOT = f"""
SELECT event_hour,
       coalesce(sum(events) FILTER (WHERE event_type = 'A01_ADMIT'), 0) AS A01_ADMIT,
       coalesce(sum(events) FILTER (WHERE event_type = 'A02_TRANSFER'), 0) AS A02_TRANSFER,
       coalesce(sum(events) FILTER (WHERE event_type = 'A03_DISCHARGE'), 0) AS A03_DISCHARGE
FROM ({FLOW_BY_HOUR}) GROUP BY 1 ORDER BY 1
"""

HOURLY_ADMISSIONS = f"""
SELECT event_hour AS ts, sum(event_count) AS admissions FROM ({DEPARTMENT_HOURLY})
WHERE event_type = 'A01_ADMIT' GROUP BY 1 ORDER BY 1
"""

ADMISSIONS_FORECAST = f"""
WITH adm AS ({HOURLY_ADMISSIONS}),
est AS (
    SELECT max(ts) AS anchor, {_round2('avg(admissions)')} AS estimate FROM adm
    WHERE ts >= (SELECT max(ts) FROM adm) - INTERVAL 5 HOUR
)
SELECT anchor + step * INTERVAL 1 HOUR AS forecast_hour, estimate AS estimated_admissions_per_hour,
       '6-hour observed moving-average baseline (synthetic demo)' AS method
FROM est, range(1, 13) AS r(step) ORDER BY 1
"""

EXECUTIVE_SUMMARY = f"""
SELECT count(*) AS patient_360_rows,
       count(*) FILTER (WHERE is_currently_admitted) AS active_patients,
       count(*) FILTER (WHERE is_currently_admitted AND current_department = 'ICU') AS icu_patients,
       {_round2('avg(triage_acuity) FILTER (WHERE is_currently_admitted)')} AS avg_active_triage_acuity
FROM ({PATIENT_360})
"""

UNSCORED_ENCOUNTERS = f"""
SELECT DISTINCT p.patient_id, p.encounter_id FROM ({PATIENT_360}) p
WHERE NOT EXISTS (SELECT 1 FROM triage_predictions t
                  WHERE t.patient_id = p.patient_id AND t.encounter_id = p.encounter_id)
"""

MODEL_QUALITY = f"""
SELECT p.patient_id, p.predicted_triage_acuity, t.triage_acuity AS actual_triage_acuity,
       CAST(p.predicted_triage_acuity = t.triage_acuity AS INTEGER) AS correct
FROM triage_predictions p JOIN ({TRIAGE_TRAINING}) t
  ON p.patient_id = t.patient_id AND p.encounter_id = t.encounter_id
"""

PREDICTIONS_CURRENT = f"""
SELECT p.patient_id, p.encounter_id, p.predicted_triage_acuity, c.triage_acuity AS actual_triage_acuity,
       CAST(p.predicted_triage_acuity = c.triage_acuity AS INTEGER) AS correct
FROM triage_predictions p JOIN ({PATIENT_360}) c
  ON p.patient_id = c.patient_id AND p.encounter_id = c.encounter_id
"""

_KEYWORD_GROUP = """CASE
    WHEN regexp_matches(lower(chief_complaint_clean), 'chest|palpitation') THEN 'Cardiac-related keyword'
    WHEN regexp_matches(lower(chief_complaint_clean), 'cough|breath') THEN 'Respiratory keyword'
    WHEN regexp_matches(lower(chief_complaint_clean), 'abdominal|vomit|nausea') THEN 'Digestive keyword'
    WHEN regexp_matches(lower(chief_complaint_clean), 'headache|dizz') THEN 'Neurological keyword'
    WHEN regexp_matches(lower(chief_complaint_clean), 'injury|laceration|fall') THEN 'Injury keyword'
    ELSE 'Other keyword' END"""

COMPLAINT_KEYWORD_GROUPS = f"""
SELECT {_KEYWORD_GROUP} AS keyword_group, count(*) AS complaint_records
FROM ({SILVER_COMPLAINTS}) GROUP BY 1 ORDER BY complaint_records DESC, keyword_group
"""

COMPLAINT_CATEGORIES = f"""
SELECT chief_complaint_clean,
       CASE {_KEYWORD_GROUP}
           WHEN 'Cardiac-related keyword' THEN 'cardiac' WHEN 'Respiratory keyword' THEN 'respiratory'
           WHEN 'Digestive keyword' THEN 'gastrointestinal' WHEN 'Neurological keyword' THEN 'neurological'
           WHEN 'Injury keyword' THEN 'trauma' ELSE 'general' END AS clinical_category
FROM (SELECT DISTINCT chief_complaint_clean FROM ({SILVER_COMPLAINTS}))
"""

AUDIT_LABEL_RANGE = f"""
SELECT 'silver_triage' AS asset, 'triage_acuity' AS column_name,
       count(*) FILTER (WHERE triage_acuity IS NULL OR triage_acuity NOT BETWEEN 1 AND 5) AS violations,
       count(*) FILTER (WHERE triage_acuity IS NULL OR triage_acuity NOT BETWEEN 1 AND 5) = 0 AS passed
FROM ({SILVER_TRIAGE})
UNION ALL
SELECT 'triage_predictions', 'predicted_triage_acuity',
       count(*) FILTER (WHERE predicted_triage_acuity IS NULL OR predicted_triage_acuity NOT BETWEEN 1 AND 5),
       count(*) FILTER (WHERE predicted_triage_acuity IS NULL OR predicted_triage_acuity NOT BETWEEN 1 AND 5) = 0
FROM triage_predictions
"""

AUDIT_GRAIN_PROFILE = f"""
SELECT 'silver_triage' AS asset, count(*) AS rows, count(DISTINCT patient_id) AS patients,
       count(DISTINCT (patient_id, encounter_id)) FILTER (WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL) AS encounters,
       true AS passed
FROM ({SILVER_TRIAGE})
UNION ALL
SELECT 'patient_360', count(*), count(DISTINCT patient_id),
       count(DISTINCT (patient_id, encounter_id)) FILTER (WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL),
       count(*) = count(DISTINCT patient_id)
FROM ({PATIENT_360})
UNION ALL
SELECT 'triage_predictions', count(*), count(DISTINCT patient_id),
       count(DISTINCT (patient_id, encounter_id)) FILTER (WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL),
       true
FROM triage_predictions
"""

AUDIT_MISSING_DEPARTMENT = f"""
SELECT count(*) AS missing_department FROM {_ADMITTED} WHERE current_department IS NULL
"""

AUDIT_BED_CONFLICTS = f"""
SELECT current_department, current_bed_id, count(DISTINCT patient_id) AS patients
FROM {_ADMITTED} WHERE current_bed_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT patient_id) > 1
"""

AUDIT_VITALS_LINEAGE = f"""
WITH checked AS (SELECT * FROM ({PATIENT_360}) WHERE latest_vital_ts IS NOT NULL),
v AS ({SILVER_VITALS})
SELECT count(*) AS checked,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM v WHERE v.patient_id = checked.patient_id AND v.encounter_id = checked.encounter_id
             AND v.event_ts = checked.latest_vital_ts)) AS violations,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM v WHERE v.patient_id = checked.patient_id AND v.encounter_id = checked.encounter_id
             AND v.event_ts = checked.latest_vital_ts)) = 0 AS passed
FROM checked
"""

AUDIT_FRESHNESS = f"""
SELECT count(*) AS row_count, max(snapshot_ts) AS latest_ts,
       (epoch(TIMESTAMPTZ '2024-06-01 06:00:00+00') - epoch(max(snapshot_ts))) / 3600.0 AS age_hours,
       coalesce(count(*) = 1 AND max(snapshot_ts) IS NOT NULL
                AND (epoch(TIMESTAMPTZ '2024-06-01 06:00:00+00') - epoch(max(snapshot_ts))) / 3600.0 BETWEEN -1 AND 36,
                false) AS passed
FROM ({COMMAND_CENTER})
"""

AUDIT_ADT_SEQUENCE = f"""
WITH ordered AS (
    SELECT patient_id, encounter_id, event_id, event_type,
           row_number() OVER (PARTITION BY patient_id, encounter_id ORDER BY event_ts, event_id) AS pos,
           count(*) OVER (PARTITION BY patient_id, encounter_id) AS n
    FROM ({SILVER_ADT}) WHERE encounter_id IS NOT NULL
), breaks AS (
    SELECT *, CASE WHEN pos = 1 AND event_type <> 'A01_ADMIT' THEN 'not_admit_first'
                   WHEN pos > 1 AND NOT (event_type = 'A02_TRANSFER' OR (event_type = 'A03_DISCHARGE' AND pos = n))
                   THEN 'bad_transition' END AS violation
    FROM ordered
)
SELECT patient_id, encounter_id, arg_min(event_id, pos) AS event_id, arg_min(violation, pos) AS violation
FROM breaks WHERE violation IS NOT NULL GROUP BY 1, 2
"""

_GATED_FEEDS = {
    "triage": "triage_events",
    "vitals": "vitals_events",
    "adt": "adt_events",
    "chief_complaints": "complaint_events",
}

AUDIT_FEED_CONTRACT = "\nUNION ALL\n".join(
    f"SELECT 'future_event' AS check_name, '{feed}' AS feed, "
    f"count(*) FILTER (WHERE event_ts > TIMESTAMPTZ '2024-06-01 00:00:00+00') AS violations, "
    f"count(*) FILTER (WHERE event_ts > TIMESTAMPTZ '2024-06-01 00:00:00+00') = 0 AS passed FROM ({_gated(t)})"
    for feed, t in _GATED_FEEDS.items()
) + f"""
UNION ALL
SELECT 'bed_outside_pool', 'adt', count(*) FILTER (WHERE NOT ok), count(*) FILTER (WHERE NOT ok) = 0
FROM (
    SELECT coalesce(EXISTS (
        SELECT 1 FROM bed_pools b
        WHERE regexp_matches(a.bed_id, '^' || b.bed_prefix || '-[0-9]+$')
          AND regexp_extract(a.bed_id, '^(.+)-([0-9]+)$', 1) = b.bed_prefix
          AND TRY_CAST(regexp_extract(a.bed_id, '^(.+)-([0-9]+)$', 2) AS DECIMAL(38, 0)) BETWEEN 1 AND b.capacity
    ), false) AS ok
    FROM ({_gated('adt_events')}) a WHERE a.bed_id IS NOT NULL
)
"""

AUDIT_BED_OVERLAPS = f"""
WITH stays AS (
    SELECT row_number() OVER () AS id, bed_id, __START_AT AS s, __END_AT AS e
    FROM ({PATIENT_LOCATION_HISTORY}) WHERE bed_id IS NOT NULL
), pairs AS (
    SELECT a.bed_id, count(*) AS overlapping_pairs FROM stays a JOIN stays b
      ON a.bed_id = b.bed_id AND a.id < b.id
     AND a.s < coalesce(b.e, TIMESTAMPTZ '9999-12-31 00:00:00+00')
     AND b.s < coalesce(a.e, TIMESTAMPTZ '9999-12-31 00:00:00+00')
    GROUP BY 1
)
SELECT p.bed_id, p.overlapping_pairs, (SELECT count(*) FROM stays s WHERE s.bed_id = p.bed_id) AS stays
FROM pairs p
"""

AUDIT_PREDICTION_COVERAGE = f"""
SELECT (SELECT count(*) FROM ({PATIENT_360})) AS current_encounters,
       (SELECT count(*) FROM ({UNSCORED_ENCOUNTERS})) AS unscored,
       (SELECT count(*) FROM ({UNSCORED_ENCOUNTERS})) = 0 AS passed
"""

MAJORITY_BASELINE = f"""
SELECT triage_acuity AS predicted_triage_acuity, n AS label_rows, total AS train_rows FROM (
    SELECT triage_acuity, count(*) AS n, sum(count(*)) OVER () AS total
    FROM ({TRIAGE_TRAINING}) GROUP BY 1
) ORDER BY n DESC, triage_acuity LIMIT 1
"""
