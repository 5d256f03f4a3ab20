"""Dashboard and question-answer queries over the gold tables.

They read small serving tables (one row per patient, per alert or per hour), so every
query is an aggregate followed by an ordered, bounded read. Top-k reads use
``orderBy().limit()``, which Spark plans as a take-ordered (no full sort).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.clinical import ADMIT, ADT_TYPES
from wardflow.functions.time import hour_floor, parse_instant

LOOKBACK_DAYS = (1, 30)
GROUP_LIMIT = (1, 500)
FORECAST_METHOD = "6-hour observed moving-average baseline (synthetic demo)"


def bounded_int(value, name: str, lo: int, hi: int) -> int:
    """A whole number within [lo, hi]; booleans, text and fractions are rejected."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be an integer in {lo}..{hi}, got {value!r}")
    if not lo <= value <= hi:
        raise ValueError(f"{name} must be in {lo}..{hi}, got {value}")
    return value


def _instant(value: str | datetime | Column) -> Column:
    return value if isinstance(value, Column) else parse_instant(value)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1)).cast("bigint")


def round_half_up(col: Column, digits: int = 2) -> Column:
    """Round half up on the decimal value, as displayed (1.005 becomes 1.01)."""
    return F.round(col, digits)


def kpi_card(command_center: DataFrame) -> DataFrame:
    """The newest snapshot with the mean admitted acuity rounded to two places."""
    newest = command_center.orderBy(F.col("snapshot_ts").desc_nulls_last()).limit(1)
    return newest.select(
        "active_patients",
        "ed_patients",
        "icu_patients",
        "operational_alert_patients",
        round_half_up(F.col("avg_triage_acuity_active")).alias("avg_triage_acuity_active"),
        "snapshot_ts",
    )


def _admitted(p360: DataFrame) -> DataFrame:
    return p360.where(F.col("is_currently_admitted"))


def department_census(p360: DataFrame, limit: int | None = None) -> DataFrame:
    """Admitted and alerted patients per department; a missing department is 'Unknown'."""
    out = (
        _admitted(p360)
        .groupBy(F.coalesce(F.col("current_department"), F.lit("Unknown")).alias("department"))
        .agg(
            F.count(F.lit(1)).alias("patient_count"),
            _count_if(F.col("latest_operational_alert_flag")).alias("operational_alert_count"),
        )
        .orderBy(F.col("patient_count").desc(), F.col("department").asc())
    )
    return out.limit(bounded_int(limit, "limit", 1, 10**9)) if limit is not None else out


def department_ranking(p360: DataFrame) -> DataFrame:
    """Departments by admitted patients, most first; a null department stays null."""
    return (
        _admitted(p360)
        .groupBy("current_department")
        .agg(F.count(F.lit(1)).alias("patients"))
        .orderBy(F.col("patients").desc(), F.col("current_department").asc_nulls_last())
    )


def department_headcount(p360: DataFrame, department: str = "Emergency") -> DataFrame:
    """Admitted patients currently in one department (exact, case-sensitive); 0 if none."""
    cond = F.col("is_currently_admitted") & (F.col("current_department") == F.lit(department))
    return p360.agg(_count_if(cond).alias("ed_patients"))


def triage_mix(p360: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Patients per acuity level (discharged included), optionally per extra columns."""
    keys = [*by, "triage_acuity"]
    return p360.groupBy(*keys).agg(F.count(F.lit(1)).alias("patients")).orderBy(*keys)


def prediction_distribution(predictions: DataFrame) -> DataFrame:
    """Stored predictions per predicted class."""
    return (
        predictions.groupBy("predicted_triage_acuity")
        .agg(F.count(F.lit(1)).alias("predictions"))
        .orderBy("predicted_triage_acuity")
    )


def alert_activity(
    alerts: DataFrame,
    as_of: str | datetime | Column | None = None,
    lookback_days: int | None = 7,
    limit: int = 100,
) -> DataFrame:
    """Alert and fall counts per hour and source, newest hours first, ``limit`` groups."""
    limit = bounded_int(limit, "limit", *GROUP_LIMIT)
    rows = alerts
    if lookback_days is not None:
        days = bounded_int(lookback_days, "lookback_days", *LOOKBACK_DAYS)
        if as_of is None:
            raise ValueError("a lookback needs an as_of instant")
        rows = rows.where(F.col("event_ts") >= _instant(as_of) - F.expr(f"INTERVAL {days} DAYS"))
    return (
        rows.groupBy(hour_floor(F.col("event_ts")).alias("alert_hour"), "source")
        .agg(
            F.count(F.lit(1)).alias("alert_records"),
            _count_if(F.col("fall_detected")).alias("fall_flag_records"),
        )
        .orderBy(F.col("alert_hour").desc(), F.col("source").asc())
        .limit(limit)
    )


def alert_trend(activity: DataFrame) -> DataFrame:
    """Sums of the returned alert-activity groups per hour, over sources."""
    return (
        activity.groupBy("alert_hour")
        .agg(
            F.sum("alert_records").cast("bigint").alias("alert_records"),
            F.sum("fall_flag_records").cast("bigint").alias("fall_flag_records"),
        )
        .orderBy(F.col("alert_hour").desc())
    )


def latest_alerts(alerts: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest alerts; ties by patient then encounter."""
    return (
        alerts.orderBy(F.col("event_ts").desc(), F.col("patient_id").asc(), F.col("encounter_id").asc())
        .limit(int(n))
        .select("patient_id", "event_ts", "heart_rate", "spo2", "systolic_bp", "temperature_c")
    )


def flow_by_hour(
    hourly: DataFrame,
    as_of: str | datetime | Column | None = None,
    lookback_days: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Events per hour and type over departments; bounded form is newest first."""
    rows = hourly
    if lookback_days is not None:
        days = bounded_int(lookback_days, "lookback_days", *LOOKBACK_DAYS)
        if as_of is None:
            raise ValueError("a lookback needs an as_of instant")
        rows = rows.where(F.col("event_hour") >= _instant(as_of) - F.expr(f"INTERVAL {days} DAYS"))
    flow = rows.groupBy("event_hour", "event_type").agg(F.sum("event_count").cast("bigint").alias("events"))
    if limit is None and lookback_days is None:
        return flow.orderBy("event_hour", "event_type")
    flow = flow.orderBy(F.col("event_hour").desc(), F.col("event_type").asc())
    return flow.limit(bounded_int(limit, "limit", *GROUP_LIMIT)) if limit is not None else flow


def flow_pivot(flow: DataFrame, event_types: Sequence[str] = ADT_TYPES) -> DataFrame:
    """One column per event type (listed up front, so no extra pass), missing cells 0."""
    pivoted = flow.groupBy("event_hour").pivot("event_type", list(event_types)).agg(F.sum("events"))
    return pivoted.select(
        "event_hour", *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(t) for t in event_types]
    ).orderBy("event_hour")


def hourly_admissions(hourly: DataFrame, last: int | None = None, require: bool = True) -> DataFrame:
    """Admissions per hour; hours without admissions are absent. Empty input is an error."""
    adm = (
        hourly.where(F.col("event_type") == ADMIT)
        .groupBy(F.col("event_hour").alias("ts"))
        .agg(F.sum("event_count").cast("bigint").alias("admissions"))
    )
    if require and adm.isEmpty():
        raise ValueError("no admissions to report")
    if last is not None:
        return adm.orderBy(F.col("ts").desc()).limit(int(last))
    return adm.orderBy("ts")


def admissions_forecast(admissions: DataFrame, window: int = 6, horizon: int = 12) -> DataFrame:
    """Flat forecast: the mean of the admissions observed in the last ``window`` hours.

    The anchor is the latest observed hour (not the clock); hours without admissions are
    absent, so they do not pull the mean down. The anchor is a scalar subquery, so the
    only rows that move are the few inside the window.
    """
    anchor = admissions.select(F.max("ts")).scalar()
    recent = admissions.where(F.col("ts") >= anchor - F.expr(f"INTERVAL {int(window) - 1} HOURS"))
    estimate = recent.agg(
        F.max("ts").alias("anchor"), round_half_up(F.avg("admissions")).alias("estimate")
    )
    guarded = F.when(F.col("anchor").isNull(), F.raise_error(F.lit("no admissions to forecast from")))
    steps = estimate.select(
        guarded.otherwise(F.col("anchor")).alias("anchor"),
        "estimate",
        F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("step"),
    )
    return steps.select(
        (F.col("anchor") + F.make_dt_interval(hours=F.col("step"))).alias("forecast_hour"),
        F.col("estimate").cast("double").alias("estimated_admissions_per_hour"),
        F.lit(FORECAST_METHOD).alias("method"),
    ).orderBy("forecast_hour")


def forecast_backtest(admissions: DataFrame, window: int = 6, horizon: int = 12) -> DataFrame:
    """How wrong ``admissions_forecast`` would have been, had it been made at every past hour.

    One row for each number of hours ahead. Forecasts for hours after the last observed one cannot be judged and are
    left out; an hour without admissions counts as 0. There is one row per hour here, whatever the number of patients.
    """
    hour = F.unix_seconds("ts") / 3600
    recent = Window.orderBy(hour).rangeBetween(1 - window, 0)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("hours_ahead")
    forecasts = admissions.select("ts", round_half_up(F.avg("admissions").over(recent)).cast("double").alias("estimate"))
    forecasts = forecasts.select("estimate", ahead, "ts").withColumn("ts", F.col("ts") + F.make_dt_interval(hours=F.col("hours_ahead")))
    judged = forecasts.where(F.col("ts") <= admissions.select(F.max("ts")).scalar()).join(admissions, "ts", "left")
    error = F.col("estimate") - F.coalesce("admissions", F.lit(0))
    errors = judged.groupBy("hours_ahead").agg(
        F.count("*").alias("forecasts"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_absolute_error")
    )
    every = admissions.sparkSession.range(1, horizon + 1).select(F.col("id").cast("int").alias("hours_ahead"))
    return every.join(errors, "hours_ahead", "left").fillna(0, ["forecasts"]).orderBy("hours_ahead")


def executive_summary(p360: DataFrame) -> DataFrame:
    """All triaged patients, admitted and ICU patients, rounded mean admitted acuity."""
    admitted = F.col("is_currently_admitted")
    return p360.agg(
        F.count(F.lit(1)).alias("patient_360_rows"),
        _count_if(admitted).alias("active_patients"),
        _count_if(admitted & (F.col("current_department") == "ICU")).alias("icu_patients"),
        round_half_up(F.avg(F.when(admitted, F.col("triage_acuity")))).alias("avg_active_triage_acuity"),
    )


def asset_row_counts(assets: dict[str, DataFrame]) -> DataFrame:
    """One (asset, rows) line per table, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("asset"), "rows")
        for name, df in assets.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
