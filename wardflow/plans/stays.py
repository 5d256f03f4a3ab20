"""Lengths of stay and bed occupancy, both from the patient location history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.clinical import DISCHARGE
from wardflow.functions.time import hour_floor
from wardflow.schemas import KEY

STALE_AFTER = "INTERVAL 48 HOURS"


def _encounters(history: DataFrame) -> DataFrame:
    """Each encounter's admission, its last event and what that was."""
    last = F.max_by(F.struct("event_type", "department"), "__START_AT")
    return history.groupBy(*KEY).agg(
        F.min(F.when(F.col("event_type") == "A01_ADMIT", F.col("__START_AT"))).alias("admit_ts"),
        F.max("__START_AT").alias("discharge_ts"),
        last.alias("_last"),
    )


COMPLETE = "admit_ts is not null and _last.event_type = 'A03_DISCHARGE'"


def encounter_length_of_stay(history: DataFrame) -> DataFrame:
    """Duration of every completed encounter beside the durations in its department.

    An encounter is complete if it was admitted and its last version is a discharge.
    """
    stays = _encounters(history).where(COMPLETE)
    micros = F.unix_micros("discharge_ts") - F.unix_micros("admit_ts")
    stays = stays.select(*KEY, F.col("_last.department"), "admit_ts", "discharge_ts", (micros / 3.6e9).alias("stay_hours"))
    of_department = stays.groupBy(F.col("department").alias("_department")).agg(
        F.count("*").alias("department_stays"),
        F.mean("stay_hours").alias("department_mean_hours"),
        F.percentile("stay_hours", 0.5).alias("department_median_hours"),
        F.percentile("stay_hours", 0.9).alias("department_p90_hours"),
    )
    # One row for each department.
    joined = stays.join(F.broadcast(of_department), F.col("department").eqNullSafe(F.col("_department")))
    return joined.drop("_department")


def readmissions(history: DataFrame, days: int = 30) -> DataFrame:
    """For every completed stay, the patient's next admission and whether it came within ``days``.

    Admissions at the instant of the discharge or before it are no return; of admissions at one
    instant the smallest encounter id counts.
    """
    encounters = _encounters(history)
    admission = F.struct(F.col("admit_ts").alias("ts"), F.struct("encounter_id", "admit_ts").alias("next"), F.lit(None).alias("stay"))
    discharge = F.struct(
        F.col("discharge_ts").alias("ts"), F.lit(None).alias("next"),
        F.struct("encounter_id", "_last.department", "discharge_ts").alias("stay"),
    )
    turns = encounters.where("admit_ts is not null").select(
        "patient_id", F.inline(F.array_compact(F.array(admission, F.when(F.expr(COMPLETE), discharge))))
    )
    # Backwards in time, so that the frame only grows; a discharge comes before admissions at its instant.
    later = Window.partitionBy("patient_id").orderBy(
        F.desc("ts"), F.col("stay").isNull(), F.desc("next.encounter_id")
    ).rowsBetween(Window.unboundedPreceding, -1)
    found = turns.withColumn("next", F.last("next", ignorenulls=True).over(later)).where("stay is not null")
    soon = F.col("next.admit_ts") <= F.col("stay.discharge_ts") + F.expr(f"INTERVAL {24 * days} HOURS")
    return found.select(
        "patient_id", "stay.*", F.col("next.encounter_id").alias("next_encounter_id"),
        F.col("next.admit_ts").alias("next_admit_ts"), F.coalesce(soon, F.lit(False)).alias("readmitted_30d"),
    )


def bed_occupancy_timeline(history: DataFrame, bed_pools: DataFrame) -> DataFrame:
    """Distinct beds held in each UTC hour and department, with the department's capacity.

    Hours come from counts of beds taken and given back, not from one row per bed and hour. Where
    stays in one bed overlap, a later one counts only for the hours the earlier ones leave free.
    A stay without an end holds its bed for 48 hours.
    """
    end = F.coalesce("__END_AT", F.col("__START_AT") + F.expr(STALE_AFTER))
    held = history.where("bed_id is not null and event_type <> 'A03_DISCHARGE'").select(
        "bed_id", F.substring_index("bed_id", "-", 1).alias("bed_prefix"), F.col("__START_AT").alias("begin"), end.alias("end")
    )
    pools = F.broadcast(bed_pools.select("bed_prefix", "department", "capacity"))
    hour = F.expr("INTERVAL 1 HOUR")
    held = held.where("end > begin").join(pools, "bed_prefix").select(
        "bed_id", "department", hour_floor(F.col("begin")).alias("first"),
        (hour_floor(F.col("end") - F.expr("INTERVAL 1 MICROSECOND")) + hour).alias("after"),
    )
    earlier = Window.partitionBy("bed_id").orderBy("first", "after").rowsBetween(Window.unboundedPreceding, -1)
    free = held.withColumn("first", F.greatest("first", F.max("after").over(earlier))).where("first < after")
    changes = free.select("department", F.explode(F.array(
        F.struct(F.col("first").alias("event_hour"), F.lit(1).alias("change")), F.struct(F.col("after").alias("event_hour"), F.lit(-1).alias("change"))
    )).alias("c")).groupBy("department", "c.event_hour").agg(F.sum("c.change").alias("change"))
    span = changes.agg(F.min("event_hour").alias("first"), (F.max("event_hour") - hour).alias("last")).where("first is not null")
    hours = span.withColumn("event_hour", F.explode(F.sequence("first", "last", hour)))
    departments = bed_pools.select(F.struct("department", "capacity").alias("pool")).agg(F.collect_list("pool").alias("pools"))
    # One row with the few departments goes to every hour.
    spine = hours.withColumn("_one", F.lit(1)).join(F.broadcast(departments.withColumn("_one", F.lit(1))), "_one")
    spine = spine.select("event_hour", F.inline("pools"))
    so_far = Window.partitionBy("department").orderBy("event_hour")
    return spine.join(changes, ["event_hour", "department"], "left").select(
        "event_hour", "department", F.sum(F.coalesce("change", F.lit(0))).over(so_far).cast("bigint").alias("beds_occupied"), "capacity"
    )


def icu_move_alerts(history: DataFrame, silver_vitals: DataFrame) -> DataFrame:
    """For every move into intensive care, the encounter's readings up to then and the first alert among them.

    A move is a version in the ICU, other than a discharge, that follows one elsewhere or none. Readings are reduced to one
    row per move before anything else is joined.
    """
    before = F.lag("department").over(Window.partitionBy(*KEY).orderBy("__START_AT"))
    moves = history.withColumn("from_department", before).where(
        (F.col("department") == "ICU") & (F.col("event_type") != DISCHARGE) & ~F.col("from_department").eqNullSafe("ICU")
    )
    moves = moves.select(*KEY, F.col("__START_AT").alias("moved_ts"), "from_department")
    alert = F.coalesce("operational_alert_flag", F.lit(False))
    readings = silver_vitals.select(*KEY, "event_ts", "event_id", "operational_alert_flag")
    seen = readings.join(moves.select(*KEY, "moved_ts"), KEY).where("event_ts <= moved_ts").groupBy(*KEY, "moved_ts").agg(
        F.count("*").alias("readings"), F.count_if(alert).alias("alerts"),
        F.min(F.when(alert, F.col("event_ts"))).alias("first_alert_ts"),
        F.max(F.struct("event_ts", "event_id", "operational_alert_flag")).alias("latest"),
    )
    lead = (F.unix_micros("moved_ts") - F.unix_micros("first_alert_ts")) / 60_000_000
    return moves.join(seen, [*KEY, "moved_ts"], "left").select(
        *KEY, "moved_ts", "from_department",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("readings", "alerts")),
        "first_alert_ts", lead.alias("lead_minutes"), F.col("latest.operational_alert_flag").alias("last_flag"),
    )
