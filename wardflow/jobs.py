"""Entry points: one function per job, each taking ``(spark, root)``.

``root`` is a folder holding the landed tables as ``<name>.parquet`` datasets. Each
function returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.ids import run_of_landing_file
from wardflow.operators import merge
from wardflow.operators.chunking import chunk_documents as chunk_documents_of
from wardflow.plans import audits, corrections, dashboard, deliveries, drift, gold, modeling, predictions, text
from wardflow.plans import release as release_flow
from wardflow.plans import stays, views
from wardflow.plans.layers import OPEN_BEDS_AS_OF, SNAPSHOT_AS_OF, Layers
from wardflow.schemas import CHUNK_COLUMNS, FEEDS, KEY, PREDICTION_COLUMNS
from wardflow.sources import landing as landing_io
from wardflow.sources.snapshots import SnapshotTable
from wardflow.session import new_work_dir
from wardflow.sources.tables import read_feed, read_table, table_exists
from wardflow.streaming import daily, refresh
from wardflow.streaming.layers import Warehouse, run_all


# --- silver ----------------------------------------------------------------------------


def silver_triage(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver_triage


def triage_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).triage_quarantine


def silver_vitals(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver_vitals


def silver_adt(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver_adt


def silver_complaints(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).silver_complaints


def triage_training(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).triage_training


# --- history and gold ------------------------------------------------------------------


def patient_location_history(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).location_history


def encounter_length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    return stays.encounter_length_of_stay(Layers(spark, root).location_history)


def bed_occupancy_timeline(spark: SparkSession, root: str) -> DataFrame:
    return stays.bed_occupancy_timeline(Layers(spark, root).location_history, read_table(spark, root, "bed_pools"))


def readmissions(spark: SparkSession, root: str) -> DataFrame:
    return stays.readmissions(Layers(spark, root).location_history)


def icu_move_alerts(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return stays.icu_move_alerts(lay.location_history, lay.silver_vitals)


def event_corrections(spark: SparkSession, root: str) -> DataFrame:
    return corrections.event_corrections({feed: read_feed(spark, root, feed) for feed in FEEDS})


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.feature_drift(Layers(spark, root).silver_triage)


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.feed_reconciliation({feed: read_feed(spark, root, feed) for feed in FEEDS})


def triage_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Store silver triage, append the events it lost, and return those."""
    lay = Layers(spark, root)
    table = f"{new_work_dir(spark, 'triage-backfill')}/silver_triage"
    lay.silver_triage.write.parquet(table)
    return deliveries.replay_into(table, deliveries.triage_backfill(lay.bronze("triage")))


def latest_vitals_per_encounter(spark: SparkSession, root: str) -> DataFrame:
    return gold.latest_vitals(Layers(spark, root).silver_vitals)


def current_location(spark: SparkSession, root: str) -> DataFrame:
    return gold.current_location(Layers(spark, root).location_history)


def open_beds(spark: SparkSession, root: str) -> DataFrame:
    return gold.open_beds(Layers(spark, root).silver_adt, OPEN_BEDS_AS_OF, hours=48)


def patient_360(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).patient_360


def live_alerts(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).live_alerts


def command_center(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).command_center


def department_hourly(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).department_hourly


def department_hourly_approx(spark: SparkSession, root: str) -> DataFrame:
    return gold.department_hourly(Layers(spark, root).silver_adt, approximate=True)


# --- dashboard -------------------------------------------------------------------------


def kpi_card(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.kpi_card(Layers(spark, root).command_center)


def department_census(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.department_census(Layers(spark, root).patient_360)


def department_ranking(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.department_ranking(Layers(spark, root).patient_360)


def department_headcount(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.department_headcount(Layers(spark, root).patient_360, "Emergency")


def triage_mix(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.triage_mix(Layers(spark, root).patient_360)


def prediction_distribution(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.prediction_distribution(Layers(spark, root).predictions)


def alert_activity(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.alert_activity(Layers(spark, root).live_alerts, SNAPSHOT_AS_OF, lookback_days=7, limit=100)


def alert_trend(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.alert_trend(alert_activity(spark, root))


def latest_alerts(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.latest_alerts(Layers(spark, root).live_alerts, 50)


def flow_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.flow_by_hour(Layers(spark, root).department_hourly)


def flow_pivot(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.flow_pivot(flow_by_hour(spark, root))


def hourly_admissions(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.hourly_admissions(Layers(spark, root).department_hourly)


def admissions_forecast(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.admissions_forecast(hourly_admissions(spark, root), window=6, horizon=12)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.forecast_backtest(hourly_admissions(spark, root), window=6, horizon=12)


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.executive_summary(Layers(spark, root).patient_360)


def asset_row_counts(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return dashboard.asset_row_counts(
        {
            "bronze_triage": lay.bronze("triage"),
            "bronze_vitals": lay.bronze("vitals"),
            "bronze_adt": lay.bronze("adt"),
            "silver_triage": lay.silver_triage,
            "silver_vitals": lay.silver_vitals,
            "gold_patient_360": lay.patient_360,
            "gold_live_alerts": lay.live_alerts,
        }
    )


# --- predictions -----------------------------------------------------------------------


def unscored_encounters(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    stored = lay.predictions if table_exists(spark, root, "triage_predictions") else None
    return predictions.unscored_encounters(lay.patient_360, stored)


def model_quality(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return predictions.model_quality(lay.predictions, lay.triage_training)


def release_quality(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return predictions.release_quality(lay.predictions, lay.table("prediction_scorings"), lay.triage_training)


def predictions_current(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return predictions.predictions_current(lay.predictions, lay.patient_360)


def _predictions_table(spark: SparkSession, root: str) -> str:
    """Path of a predictions table that can grow, holding the delivered predictions if there are any."""
    path = f"{new_work_dir(spark, 'predictions')}/triage_predictions"
    if table_exists(spark, root, "triage_predictions"):
        read_table(spark, root, "triage_predictions").select(*PREDICTION_COLUMNS).write.parquet(path)
    return path


def merge_insert_only(spark: SparkSession, root: str) -> DataFrame:
    """Store heart-rate rule predictions of the encounters that have no stored prediction yet."""
    source = predictions.rule_predictions(Layers(spark, root).silver_triage)
    return merge.insert_unseen(_predictions_table(spark, root), source, KEY)


# --- text ------------------------------------------------------------------------------


def complaint_keyword_groups(spark: SparkSession, root: str) -> DataFrame:
    return text.complaint_keyword_groups(Layers(spark, root).silver_complaints)


def complaint_categories(spark: SparkSession, root: str) -> DataFrame:
    table = f"{new_work_dir(spark, 'complaints')}/categories"
    return text.store_categories(table, Layers(spark, root).silver_complaints)


def chunk_documents(spark: SparkSession, root: str) -> DataFrame:
    return text.policy_chunks(read_table(spark, root, "policy_documents"))


def _chunk_target_and_source(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    docs = read_table(spark, root, "policy_documents")
    target = chunk_documents_of(text.earliest_revisions(docs))
    source = text.policy_chunks(docs)
    return target, source


def merge_upsert_changed(spark: SparkSession, root: str) -> DataFrame:
    """Store the chunks of first revisions, then upsert those of the latest ones into the next snapshot."""
    target, source = _chunk_target_and_source(spark, root)
    store = SnapshotTable(spark, new_work_dir(spark, "chunk-snapshots"), CHUNK_COLUMNS)
    store.commit(target)
    store.commit(merge.merge_upsert_changed(store.current(), source, ["chunk_id"]))
    return store.current()


def change_feed(spark: SparkSession, root: str) -> DataFrame:
    target, source = _chunk_target_and_source(spark, root)
    return merge.change_feed(target, source, ["chunk_id"])


# --- audits ----------------------------------------------------------------------------

FRESHNESS_AS_OF = "2024-06-01T06:00:00Z"
FEED_CONTRACT_AS_OF = "2024-06-01T00:00:00Z"


def _stored_predictions(spark: SparkSession, root: str) -> DataFrame | None:
    return read_table(spark, root, "triage_predictions") if table_exists(spark, root, "triage_predictions") else None


def _assets(spark: SparkSession, root: str, lay: Layers) -> dict[tuple[str, str], DataFrame | None]:
    """The tables of a run by layer and name; None for one whose feeds are missing."""
    landed = {feed for feed, (table, _) in FEEDS.items() if table_exists(spark, root, table)}

    def layer(name: str, *feeds: str) -> DataFrame | None:
        return getattr(lay, name) if landed.issuperset(feeds) else None

    docs = read_table(spark, root, "policy_documents") if table_exists(spark, root, "policy_documents") else None
    return {("bronze", feed): lay.bronze(feed) if feed in landed else None for feed in FEEDS} | {
        ("silver", "triage"): layer("silver_triage", "triage"),
        ("silver", "triage_quarantine"): layer("triage_quarantine", "triage"),
        ("silver", "vitals"): layer("silver_vitals", "vitals"),
        ("silver", "adt"): layer("silver_adt", "adt"),
        ("silver", "chief_complaints"): layer("silver_complaints", "chief_complaints"),
        ("silver", "patient_location_history"): layer("location_history", "adt"),
        ("gold", "patient_360"): layer("patient_360", *FEEDS),
        ("gold", "hospital_command_center"): layer("command_center", *FEEDS),
        ("gold", "department_hourly"): layer("department_hourly", "adt"),
        ("gold", "live_alerts"): layer("live_alerts", *FEEDS),
        ("gold", "triage_training"): layer("triage_training", "triage"),
        ("gold", "triage_predictions"): _stored_predictions(spark, root),
        ("gold", "policy_chunks"): text.policy_chunks(docs) if docs is not None else None,
    }


def audit_assets(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_assets(_assets(spark, root, Layers(spark, root)))


def audit_label_range(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return audits.audit_label_range(
        {
            "silver_triage": (lay.silver_triage, "triage_acuity"),
            "triage_predictions": (lay.predictions, "predicted_triage_acuity"),
        }
    )


def audit_grain_profile(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return audits.audit_grain_profile(
        {"silver_triage": lay.silver_triage, "patient_360": lay.patient_360, "triage_predictions": lay.predictions}
    )


def audit_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return audits.audit_unique_keys(
        {
            "triage_predictions": (lay.predictions, KEY),
            "patient_360": (lay.patient_360, ["patient_id"]),
            "silver_triage": (lay.silver_triage, ["event_id"]),
        }
    )


def audit_prediction_coverage(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return audits.audit_prediction_coverage(lay.patient_360, _stored_predictions(spark, root))


def audit_bed_conflicts(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return audits.audit_bed_conflicts(lay.patient_360)


def audit_freshness(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return audits.audit_freshness(lay.command_center, FRESHNESS_AS_OF, max_hours=36)


def audit_manifest(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_manifest(read_table(spark, root, "run_manifests"), read_table(spark, root, "triage_events"))


def _run_assets(lay: Layers) -> dict[str, DataFrame]:
    return {
        "bronze_triage": lay.bronze("triage"),
        "bronze_vitals": lay.bronze("vitals"),
        "bronze_adt": lay.bronze("adt"),
        "bronze_chief_complaints": lay.bronze("chief_complaints"),
        "silver_triage": lay.silver_triage,
        "silver_vitals": lay.silver_vitals,
        "silver_adt": lay.silver_adt,
        "silver_chief_complaints": lay.silver_complaints,
        "gold_patient_360": lay.patient_360,
        "triage_predictions": lay.predictions,
    }


def audit_run_inserts(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return audits.audit_run_inserts(lay.table("run_manifests"), _run_assets(lay))


def _latest_run_landed(spark: SparkSession, root: str) -> Column:
    """When the latest run's first file landed."""
    latest_run = read_table(spark, root, "run_manifests").select(F.max("run_id")).scalar()
    lay = Layers(spark, root)
    arrivals = [lay.landed(feed).select("landing_file", "landed_ts") for feed in FEEDS]
    landed = arrivals[0]
    for part in arrivals[1:]:
        landed = landed.unionByName(part)
    return landed.where(run_of_landing_file(F.col("landing_file")) == latest_run).select(F.min("landed_ts")).scalar()


def _before_latest_run(spark: SparkSession, root: str) -> Layers:
    """The layers as they were before the latest run's first file landed."""
    return Layers(spark, root, landed_before=_latest_run_landed(spark, root))


def audit_growth(spark: SparkSession, root: str) -> DataFrame:
    """Patient 360 before the latest run's first file against after all files."""
    before = _before_latest_run(spark, root).patient_360
    return audits.audit_growth(before, Layers(spark, root).patient_360, read_table(spark, root, "run_manifests"))


def audit_vitals_lineage(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return audits.audit_vitals_lineage(lay.patient_360, lay.silver_vitals)


def audit_missing_department(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_missing_department(Layers(spark, root).patient_360)


def audit_bed_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_bed_overlaps(Layers(spark, root).location_history)


def audit_adt_sequence(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_adt_sequence(Layers(spark, root).silver_adt)


def audit_feed_contract(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    feeds = {feed: lay.bronze(feed) for feed in FEEDS}
    return audits.audit_feed_contract(feeds, lay.table("bed_pools"), FEED_CONTRACT_AS_OF)


def validate_run(spark: SparkSession, root: str) -> DataFrame:
    """Every audit in one report. The daily job runs the same audits over its stored tables and fails on errors.

    The silver and gold tables the audits share are written once, so each audit
    reads the columns it needs instead of recomputing the dedup and snapshot plans.
    """
    assets = _assets(spark, root, Layers(spark, root, materialized=True))
    manifests, triage = (read_table(spark, root, t) for t in ("run_manifests", "triage_events"))
    return audits.validate_run(audits.run_findings(assets, manifests, triage, FRESHNESS_AS_OF))


# --- acuity model ----------------------------------------------------------------------


def stable_sample(spark: SparkSession, root: str) -> DataFrame:
    return modeling.stable_sample(Layers(spark, root).triage_training, 4000)


def group_split(spark: SparkSession, root: str) -> DataFrame:
    return modeling.group_split(Layers(spark, root).triage_training, {"train": 0.75, "test": 0.25})


def training_readiness(spark: SparkSession, root: str) -> DataFrame:
    return modeling.training_readiness(group_split(spark, root), 100, 10)


def impute_features(spark: SparkSession, root: str) -> DataFrame:
    training = Layers(spark, root).triage_training
    medians, modes = modeling.fit_imputer(training)
    return modeling.impute(training, medians, modes)


def encode_features(spark: SparkSession, root: str) -> DataFrame:
    imputed = impute_features(spark, root)
    model = modeling.FeatureModel({}, {}, modeling.fit_categories(imputed))
    return modeling.encode(imputed, model, scale=False)


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    return modeling.majority_baseline(Layers(spark, root).triage_training)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return modeling.classification_metrics(model_quality(spark, root))


def baseline_gate(spark: SparkSession, root: str) -> DataFrame:
    """Stored predictions against the majority class on the same scored rows."""
    lay = Layers(spark, root)
    rows = predictions.model_quality(lay.predictions, lay.triage_training)
    majority = modeling.majority_baseline(lay.triage_training).select("predicted_triage_acuity").scalar()
    baseline_rows = rows.withColumn("predicted_triage_acuity", majority)
    return modeling.baseline_gate(
        modeling.classification_metrics(rows), modeling.classification_metrics(baseline_rows)
    )


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    split = group_split(spark, root)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return modeling.held_out_predictions(modeling.train_forest(train), test)


def train_triage_model(spark: SparkSession, root: str) -> DataFrame:
    """The daily training job; a model that passes the baseline gate is saved as a version."""
    run = release_flow.TrainingRun(Layers(spark, root).triage_training)
    if run.passed:
        release_flow.Registry(spark, new_work_dir(spark, "registry")).save(run.trained)
    return run.report(spark)


def _two_releases(spark: SparkSession, root: str) -> release_flow.Registry:
    """A fresh registry after two releases, the first from the data before the latest run.

    The second model is gated against the first on its own holdout. The split seed is fixed, so patients
    never change sides and the champion was never trained on that holdout.
    """
    registry = release_flow.Registry(spark, new_work_dir(spark, "registry"))
    for lay in (_before_latest_run(spark, root), Layers(spark, root)):
        release_flow.release(spark, lay.triage_training, registry, seed=42)
    return registry


def release_triage_model(spark: SparkSession, root: str) -> DataFrame:
    return _two_releases(spark, root).releases().orderBy("decided_ts", "version")


def champion_gate(spark: SparkSession, root: str) -> DataFrame:
    releases = _two_releases(spark, root).releases()
    return releases.select(
        "version", "f1_macro", "balanced_accuracy", "champion_version", "champion_f1_macro",
        "champion_balanced_accuracy", "promoted",
    ).orderBy("version")


def score_new_encounters(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    registry = release_flow.Registry(spark, new_work_dir(spark, "registry"))
    outcome = release_flow.release(spark, lay.triage_training, registry)
    if not outcome["promoted"]:
        raise release_flow.ScoringError("the trained model was not approved")
    table = _predictions_table(spark, root)
    return release_flow.score_new_encounters(registry, lay.silver_triage, lay.patient_360, table)


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    rows = modeling.compare_models(Layers(spark, root).triage_training)
    return spark.createDataFrame(rows, modeling.COMPARISON_SCHEMA)


# --- landing, streams and refresh ------------------------------------------------------


def land_run_batches(spark: SparkSession, root: str) -> DataFrame:
    """Land every feed's batches into a fresh landing folder; one row per batch."""
    landing = new_work_dir(spark, "landing")
    return landing_io.land_run_batches({f: read_feed(spark, root, f) for f in FEEDS}, landing)


def run_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Count each run's patients and rows and write its manifest once, after the data."""
    feeds = {f: read_feed(spark, root, f) for f in FEEDS}
    landing = new_work_dir(spark, "landing")
    landing_io.land_run_batches(feeds, landing)
    landing_io.write_run_manifests(landing_io.run_manifest(feeds), landing)
    return landing_io.read_manifests(spark, landing)


def _bronze_ingest(spark: SparkSession, root: str, feed: str) -> DataFrame:
    work = new_work_dir(spark, f"bronze-{feed}")
    landing_io.land_run_batches({feed: read_feed(spark, root, feed)}, f"{work}/landing")
    wh = Warehouse(spark, f"{work}/warehouse", f"{work}/landing")
    run_all([wh.start_bronze(feed)])
    _, schema = FEEDS[feed]
    return wh.read(f"bronze_{feed}").select(*schema.fieldNames(), "_source_file", "_ingest_ts")


def bronze_triage_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _bronze_ingest(spark, root, "triage")


def bronze_vitals_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _bronze_ingest(spark, root, "vitals")


def bronze_adt_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _bronze_ingest(spark, root, "adt")


def bronze_complaints_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _bronze_ingest(spark, root, "chief_complaints")


def _landed(spark: SparkSession, root: str, feeds: Sequence[str], each_landing: bool = False) -> Warehouse:
    """A new warehouse beside a landing folder in which every batch of ``feeds`` waits."""
    work = new_work_dir(spark, "warehouse")
    wh = Warehouse(spark, f"{work}/warehouse", f"{work}/landing", each_landing)
    landing_io.land_run_batches({f: read_feed(spark, root, f) for f in feeds}, wh.landing)
    return wh


def _dedup_stream(spark: SparkSession, root: str, bounded: bool) -> DataFrame:
    wh = _landed(spark, root, ["vitals"], each_landing=True)
    wh.advance(["vitals"], refine=partial(wh.start_dedup, bounded=bounded))
    return wh.read(f"dedup_{'bounded_' if bounded else ''}vitals")


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """Streaming first-arrival dedup of vitals, one micro-batch per landing."""
    return _dedup_stream(spark, root, bounded=False)


def dedup_events_bounded(spark: SparkSession, root: str) -> DataFrame:
    return _dedup_stream(spark, root, bounded=True)


def patient_location_history_stream(spark: SparkSession, root: str) -> DataFrame:
    """The location history, brought up to date after each landing."""
    wh = _landed(spark, root, ["adt"], each_landing=True)
    wh.advance(["adt"], derive={"adt": [wh.start_history]})
    return wh.history()


def department_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """The hourly department flow, brought up to date after each landing."""
    wh = _landed(spark, root, ["adt"], each_landing=True)
    wh.advance(["adt"], derive={"adt": [wh.start_hourly]})
    return wh.department_hourly()


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Alert episodes kept up to date from the stream of bedside readings."""
    wh = _landed(spark, root, ["vitals"])
    wh.advance(["vitals"], derive={"vitals": [wh.start_episodes]})
    return wh.episodes()


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One refresh of an empty warehouse over every landing of ``root``."""
    return refresh.daily_refresh(_landed(spark, root, list(FEEDS)), SNAPSHOT_AS_OF)


def always_on_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The hospital snapshot after each landing, from a refresh that runs while the files of ``root`` land."""
    work = new_work_dir(spark, "always-on")
    wh = Warehouse(spark, f"{work}/warehouse", f"{work}/landing")
    running = refresh.start_always_on(wh, every="1 second")
    try:
        refresh.replay_landings(spark, root, wh.landing)
        running.processAllAvailable()
    finally:
        running.stop()
    return refresh.snapshots(wh)


def daily_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily job for the newest landing run, in a warehouse that holds everything landed before it."""
    work = new_work_dir(spark, "daily-job")
    wh = Warehouse(spark, f"{work}/warehouse", f"{work}/landing")
    cutoff = _latest_run_landed(spark, root)
    feeds = {feed: read_feed(spark, root, feed) for feed in FEEDS}
    earlier = {feed: rows.where(F.col("landed_ts") < cutoff) for feed, rows in feeds.items()}
    latest = {feed: rows.where(F.col("landed_ts") >= cutoff) for feed, rows in feeds.items()}
    policies = read_table(spark, root, "policy_documents")

    landing_io.land_run_batches(earlier, wh.landing)
    landing_io.seal_finished_runs(earlier, latest, wh.landing)
    refresh.daily_refresh(wh, SNAPSHOT_AS_OF)
    daily.apply_revisions(wh, policies.where(F.col("published_ts") < cutoff))
    if table_exists(spark, root, "triage_predictions"):
        read_table(spark, root, "triage_predictions").select(*PREDICTION_COLUMNS).write.parquet(wh.path(daily.PREDICTIONS))

    landing_io.land_run_batches(latest, wh.landing, continue_open_runs=True)
    job = daily.DailyJob(wh, policies, read_table(spark, root, "run_manifests"), SNAPSHOT_AS_OF, FRESHNESS_AS_OF)
    return job.run(fail_on_errors=False)


def policy_chunk_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply every policy revision in publication order to a chunk table kept as snapshots."""
    store = SnapshotTable(spark, new_work_dir(spark, "policy-chunks"), CHUNK_COLUMNS)
    store.commit(*text.upsert_policy_chunks(store.current(), read_table(spark, root, "policy_documents")))
    return store.current()


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Write each layer table once, then publish the per-layer views over them."""
    lay = Layers(spark, root, materialized=True)
    work = new_work_dir(spark, "views")
    tables = {f"{layer}_{name}": df for (layer, name), df in _assets(spark, root, lay).items() if name != "policy_chunks"}
    predictions_stored = tables["gold_triage_predictions"] is not None
    paths = {name: f"{work}/{name}" for name, df in tables.items() if df is not None}
    for name, path in paths.items():
        tables[name].write.parquet(path)
    if predictions_stored:
        paths |= views.prediction_queries(*(paths[f"gold_{t}"] for t in ("triage_predictions", "triage_training", "patient_360")))
    return views.publish_views(spark, paths, location=work)
