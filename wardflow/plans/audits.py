"""Data audits. Each returns its findings as a small DataFrame; only the run validator
decides whether a run fails, and it does so after every check has run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.clinical import ADMIT, DISCHARGE, TRANSFER
from wardflow.functions.ids import run_prefix_candidates
from wardflow.functions.time import parse_instant
from wardflow.operators.intervals import overlapping_pair_counts
from wardflow.plans.predictions import unscored_encounters
from wardflow.schemas import KEY

MAY_BE_EMPTY = {"triage_quarantine", "live_alerts"}


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1)).cast("bigint")


def _side_by_side(**tables: DataFrame) -> DataFrame:
    """One row with the row count of each table as a column, from one union aggregate."""
    names = list(tables)
    parts = [
        df.select(*[F.lit(1 if n == name else 0).alias(n) for n in names]) for name, df in tables.items()
    ]
    return _union(parts).agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def audit_assets(assets: Mapping[tuple[str, str], DataFrame | None]) -> DataFrame:
    """Each required table exists and holds a row; a missing table is a finding.

    ``assets`` maps (layer, asset) to the table, or to None when it does not exist.
    The row probe is ``limit(1)``, so no table is scanned in full.
    """
    parts = []
    for (layer, asset), df in assets.items():
        may_be_empty = F.lit(asset in MAY_BE_EMPTY)
        if df is None:
            parts.append(
                df_missing_row(layer, asset)
            )
            continue
        probe = df.limit(1).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            probe.select(
                F.lit(layer).alias("layer"),
                F.lit(asset).alias("asset"),
                F.lit(True).alias("present"),
                (F.col("_n") > 0).alias("has_rows"),
                ((F.col("_n") > 0) | may_be_empty).alias("passed"),
            )
        )
    return _union(parts)


def df_missing_row(layer: str, asset: str) -> DataFrame:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(
        [(layer, asset, False, False, False)], "layer string, asset string, present boolean, has_rows boolean, passed boolean"
    )


def audit_label_range(columns: Mapping[str, tuple[DataFrame, str]], lo: int = 1, hi: int = 5) -> DataFrame:
    """Null or out-of-range label values per (asset, column)."""
    parts = []
    for asset, (df, column) in columns.items():
        bad = F.col(column).isNull() | ~F.col(column).between(lo, hi)
        parts.append(
            df.agg(_count_if(bad).alias("violations")).select(
                F.lit(asset).alias("asset"),
                F.lit(column).alias("column_name"),
                "violations",
                (F.col("violations") == 0).alias("passed"),
            )
        )
    return _union(parts)


def audit_grain_profile(assets: Mapping[str, DataFrame], one_per_patient: Sequence[str] = ("patient_360",)) -> DataFrame:
    """Rows against distinct patients and (patient, encounter) pairs per table."""
    parts = []
    for asset, df in assets.items():
        stats = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("patient_id").alias("patients"),
            F.countDistinct("patient_id", "encounter_id").alias("encounters"),
        )
        passed = (F.col("rows") == F.col("patients")) if asset in one_per_patient else F.lit(True)
        parts.append(
            stats.select(
                F.lit(asset).alias("asset"),
                F.col("rows").cast("bigint").alias("rows"),
                F.col("patients").cast("bigint").alias("patients"),
                F.col("encounters").cast("bigint").alias("encounters"),
                passed.alias("passed"),
            )
        )
    return _union(parts)


def audit_unique_keys(assets: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Distinct non-null keys on several rows, and rows with a null key part, per table."""
    parts = []
    for asset, (df, keys) in assets.items():
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(any_null.cast("int")).alias("_null"))
        stats = grouped.agg(
            _count_if((F.col("_n") > 1) & (F.col("_null") == 0)).alias("duplicate_keys"),
            F.coalesce(F.sum(F.when(F.col("_null") == 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        )
        parts.append(
            stats.select(
                F.lit(asset).alias("asset"),
                "duplicate_keys",
                "null_keys",
                ((F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0)).alias("passed"),
            )
        )
    return _union(parts)


def audit_prediction_coverage(p360: DataFrame, predictions: DataFrame | None) -> DataFrame:
    """Every current encounter has its own prediction (an earlier encounter's does not count)."""
    stats = _side_by_side(
        current_encounters=p360, unscored=unscored_encounters(p360, predictions)
    )
    return stats.withColumn("passed", F.col("unscored") == 0)


def audit_bed_conflicts(p360: DataFrame) -> DataFrame:
    """Department/bed pairs held by more than one admitted patient (a warning)."""
    held = p360.where(F.col("is_currently_admitted") & F.col("current_bed_id").isNotNull())
    return (
        held.groupBy("current_department", "current_bed_id")
        .agg(F.countDistinct("patient_id").cast("bigint").alias("patients"))
        .where(F.col("patients") > 1)
    )


def audit_freshness(snapshot: DataFrame, as_of: str | datetime, max_hours: float = 36) -> DataFrame:
    """Exactly one snapshot, present, at most ``max_hours`` old and at most 1 h ahead."""
    now = parse_instant(as_of)
    stats = snapshot.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"), F.max("snapshot_ts").alias("latest_ts"))
    age = (F.unix_micros(now) - F.unix_micros(F.col("latest_ts"))).cast("double") / 3.6e9
    passed = (
        (F.col("row_count") == 1)
        & F.col("latest_ts").isNotNull()
        & (F.col("age_hours") <= float(max_hours))
        & (F.col("age_hours") >= -1.0)
    )
    return stats.withColumn("age_hours", age).withColumn("passed", F.coalesce(passed, F.lit(False)))


def _rows_by_run(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows tagged with each run whose patient-id prefix they carry (equi-join on run id)."""
    tagged = rows.select("*", F.explode(run_prefix_candidates(F.col("patient_id"))).alias("run_id"))
    return tagged.join(runs.select("run_id").distinct(), "run_id", "left_semi")


def audit_manifest(manifests: DataFrame, triage: DataFrame) -> DataFrame:
    """Patient count matches the run; feed counts are present and plausible."""
    patients = (
        _rows_by_run(triage.select("patient_id").where(F.col("patient_id").isNotNull()), manifests)
        .groupBy("run_id")
        .agg(F.countDistinct("patient_id").alias("expected_patients"))
    )
    m = manifests.join(patients, "run_id", "left").withColumn(
        "expected_patients", F.coalesce(F.col("expected_patients"), F.lit(0)).cast("bigint")
    )
    n = F.col("num_patients")
    counts = [F.col(f"rows.{f}") for f in ("triage", "vitals", "adt", "chief_complaints")]
    invalid = reduce(lambda a, b: a | b, [c.isNull() | (c < n) for c in counts])
    failure = (
        F.when(n.isNull() | (n != F.col("expected_patients")), "patients_mismatch")
        .when(F.col("rows").isNull(), "missing_counts")
        .when(invalid, "invalid_count")
        .when((F.col("rows.triage") != n) | (F.col("rows.chief_complaints") != n), "not_one_per_patient")
    )
    return m.select("run_id", "expected_patients", failure.alias("failure")).withColumn(
        "passed", F.col("failure").isNull()
    )


# Manifest count each audited asset is held to: a feed count, or the run's patients.
RUN_ASSET_EXPECTATION = {
    "bronze_triage": "triage",
    "bronze_vitals": "vitals",
    "bronze_adt": "adt",
    "bronze_chief_complaints": "chief_complaints",
    "silver_triage": "triage",
    "silver_vitals": "vitals",
    "silver_adt": "adt",
    "silver_chief_complaints": "chief_complaints",
    "gold_patient_360": None,
    "triage_predictions": None,
}


def audit_run_inserts(manifests: DataFrame, assets: Mapping[str, DataFrame]) -> DataFrame:
    """Per run and asset, rows and patients with the run's id prefix against the manifest."""
    runs = manifests.where(F.col("rows").isNotNull())
    rows = _union([df.select(F.lit(name).alias("asset"), "patient_id") for name, df in assets.items()])
    # Rows are counted per patient first: only one row each is matched to runs.
    patients = rows.where(F.col("patient_id").isNotNull()).groupBy("asset", "patient_id").agg(F.count("*").alias("_n"))
    counted = (
        _rows_by_run(patients, runs)
        .groupBy("run_id", "asset")
        .agg(F.sum("_n").alias("_rows"), F.count("*").alias("_patients"))
    )
    grid = runs.select(
        "run_id", "num_patients", "rows", F.explode(F.array(*[F.lit(a) for a in assets])).alias("asset")
    )
    expected = F.col("num_patients")
    for asset, feed in RUN_ASSET_EXPECTATION.items():
        if feed is not None:
            expected = F.when(F.col("asset") == asset, F.col(f"rows.{feed}")).otherwise(expected)
    out = grid.join(counted, ["run_id", "asset"], "left").select(
        "run_id",
        "asset",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("_patients"), F.lit(0)).cast("bigint").alias("patients"),
        expected.cast("bigint").alias("expected_rows"),
        F.col("num_patients").cast("bigint").alias("expected_patients"),
    )
    passed = (F.col("rows") == F.col("expected_rows")) & (F.col("patients") == F.col("expected_patients"))
    return out.withColumn("passed", F.coalesce(passed, F.lit(False)))


def audit_vitals_lineage(p360: DataFrame, silver_vitals: DataFrame) -> DataFrame:
    """Every latest vital timestamp exists among the same encounter's readings."""
    checked = p360.where(F.col("latest_vital_ts").isNotNull()).select(*KEY, F.col("latest_vital_ts").alias("event_ts"))
    missing = checked.join(silver_vitals.select(*KEY, "event_ts"), [*KEY, "event_ts"], "left_anti")
    stats = _side_by_side(checked=checked, violations=missing)
    return stats.withColumn("passed", F.col("violations") == 0)


def audit_missing_department(p360: DataFrame) -> DataFrame:
    return p360.agg(
        _count_if(F.col("is_currently_admitted") & F.col("current_department").isNull()).alias("missing_department")
    )


def audit_bed_overlaps(history: DataFrame) -> DataFrame:
    """Beds whose stays overlap in time, with the number of overlapping stay pairs."""
    stays = history.where(F.col("bed_id").isNotNull())
    counts = overlapping_pair_counts(stays, "bed_id", "__START_AT", "__END_AT")
    return counts.where(F.col("overlapping_pairs") > 0)


def audit_adt_sequence(silver_adt: DataFrame) -> DataFrame:
    """Encounters whose events do not run admit, transfers, then at most a final discharge."""
    events = silver_adt.where(F.col("encounter_id").isNotNull())
    w = Window.partitionBy(*KEY).orderBy("event_ts", "event_id")
    ranked = events.select(
        *KEY,
        "event_id",
        "event_type",
        F.row_number().over(w).alias("_pos"),
        F.lead("event_id").over(w).isNull().alias("_last"),
    )
    typ = F.col("event_type")
    breaks = (
        F.when((F.col("_pos") == 1) & (typ != ADMIT), "not_admit_first")
        .when(
            (F.col("_pos") > 1)
            & ~((typ == TRANSFER) | ((typ == DISCHARGE) & F.col("_last"))),
            "bad_transition",
        )
    )
    flagged = ranked.withColumn("violation", breaks).where(F.col("violation").isNotNull())
    first = flagged.groupBy(*KEY).agg(F.min_by(F.struct("event_id", "violation"), F.col("_pos")).alias("_b"))
    return first.select(*KEY, F.col("_b.event_id").alias("event_id"), F.col("_b.violation").alias("violation"))


def audit_feed_contract(feeds: Mapping[str, DataFrame], bed_pools: DataFrame, as_of: str | datetime) -> DataFrame:
    """No future-dated events in any feed; every ADT bed id inside a known pool."""
    now = parse_instant(as_of)
    parts = [
        df.agg(_count_if(F.col("event_ts") > now).alias("violations")).select(
            F.lit("future_event").alias("check_name"), F.lit(feed).alias("feed"), "violations"
        )
        for feed, df in feeds.items()
    ]
    beds = feeds["adt"].where(F.col("bed_id").isNotNull()).select(
        F.regexp_extract("bed_id", r"^(.+)-([0-9]+)\z", 1).alias("bed_prefix"),
        F.regexp_extract("bed_id", r"^(.+)-([0-9]+)\z", 2).alias("_num"),
    )
    # bed_pools has one row per department: a fixed, small lookup.
    pools = F.broadcast(bed_pools.select("bed_prefix", "capacity"))
    checked = beds.join(pools, "bed_prefix", "left")
    number = F.expr("try_cast(_num AS DECIMAL(38, 0))")
    inside = (F.col("_num") != "") & F.col("capacity").isNotNull() & (number >= 1) & (number <= F.col("capacity"))
    parts.append(
        checked.agg(_count_if(~F.coalesce(inside, F.lit(False))).alias("violations")).select(
            F.lit("bed_outside_pool").alias("check_name"), F.lit("adt").alias("feed"), "violations"
        )
    )
    return _union(parts).withColumn("passed", F.col("violations") == 0)


def run_findings(
    assets: Mapping[tuple[str, str], DataFrame | None], manifests: DataFrame, deliveries: DataFrame, checked_at: str
) -> dict[str, tuple[str, DataFrame]]:
    """Severity and findings of every audit of a run, over the same tables that ``audit_assets`` takes.

    ``deliveries`` are the delivered triage rows, to which the manifests are held.
    """
    s_triage, p360 = assets["silver", "triage"], assets["gold", "patient_360"]
    stored = assets["gold", "triage_predictions"]
    predictions = s_triage.select(*KEY, F.lit(None).cast("int").alias("predicted_triage_acuity")).limit(0) if stored is None else stored
    tables = {"silver_triage": s_triage, "patient_360": p360, "triage_predictions": predictions}
    ranges = {"silver_triage": (s_triage, "triage_acuity"), "triage_predictions": (predictions, "predicted_triage_acuity")}
    keys = {"triage_predictions": KEY, "patient_360": ["patient_id"], "silver_triage": ["event_id"]}
    of_runs = {f"{layer}_{name}": df for (layer, name), df in assets.items() if f"{layer}_{name}" in RUN_ASSET_EXPECTATION}
    return {
        "audit_assets": ("error", audit_assets(assets)),
        "audit_label_range": ("error", audit_label_range(ranges)),
        "audit_grain_profile": ("error", audit_grain_profile(tables)),
        "audit_unique_keys": ("error", audit_unique_keys({name: (tables[name], key) for name, key in keys.items()})),
        "audit_prediction_coverage": ("error", audit_prediction_coverage(p360, stored)),
        "audit_freshness": ("error", audit_freshness(assets["gold", "hospital_command_center"], checked_at, max_hours=36)),
        "audit_manifest": ("error", audit_manifest(manifests, deliveries)),
        "audit_run_inserts": ("error", audit_run_inserts(manifests, {**of_runs, "triage_predictions": predictions})),
        "audit_bed_conflicts": ("warning", audit_bed_conflicts(p360)),
    }


def validate_run(findings: Mapping[str, tuple[str, DataFrame]]) -> DataFrame:
    """One row per check (check_name, severity, violations) and whether the run fails.

    ``findings`` maps a check name to (severity, its findings). An error check's
    violations are its rows with ``passed`` false; a warning's are its rows. Every
    check is evaluated in the same job, so a failing one never hides another.
    """
    parts = []
    for name, (severity, df) in findings.items():
        bad = df.where(~F.col("passed")) if severity == "error" else df
        parts.append(
            bad.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
                F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "violations"
            )
        )
    report = _union(parts)
    failed = F.max(F.when(F.col("severity") == "error", F.col("violations") > 0)).over(Window.partitionBy())
    return report.withColumn("run_failed", F.coalesce(failed, F.lit(False)))


class RunFailed(RuntimeError):
    """At least one error check found violations."""


def enforce(report: DataFrame) -> list:
    """Collect the (one row per check) report and raise if any error check failed."""
    rows = report.collect()
    failing = [r["check_name"] for r in rows if r["severity"] == "error" and r["violations"] > 0]
    if failing:
        raise RunFailed(f"checks with errors: {', '.join(failing)}")
    return rows


def audit_growth(before: DataFrame, after: DataFrame, manifests: DataFrame) -> DataFrame:
    """Patient 360 grew by exactly the latest run's declared patient count.

    ``before`` and ``after`` are the snapshots without and with the latest run; the
    latest run is the manifest with the greatest run id.
    """
    latest = manifests.select(F.max_by(F.struct("run_id", "num_patients"), F.col("run_id")).alias("_m"))
    parts = [
        before.select(F.lit(1).alias("_b"), F.lit(0).alias("_a"), F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("bigint").alias("_exp")),
        after.select(F.lit(0).alias("_b"), F.lit(1).alias("_a"), F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("bigint").alias("_exp")),
        latest.select(F.lit(0).alias("_b"), F.lit(0).alias("_a"), F.col("_m.run_id").alias("run_id"), F.col("_m.num_patients").cast("bigint").alias("_exp")),
    ]
    stats = _union(parts).agg(
        F.max("run_id").alias("run_id"),
        F.sum("_b").cast("bigint").alias("before_rows"),
        F.sum("_a").cast("bigint").alias("after_rows"),
        F.max("_exp").alias("expected_growth"),
    )
    passed = (F.col("after_rows") - F.col("before_rows")) == F.col("expected_growth")
    return stats.withColumn("passed", F.coalesce(passed, F.lit(False)))
