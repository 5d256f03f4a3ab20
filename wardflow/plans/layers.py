"""Lazy access to every layer derived from one folder of landed tables.

``Layers`` builds each silver and gold DataFrame once per instance, so a job that
needs several of them shares one logical plan for each (Spark reuses identical
exchanges inside a query). Nothing is collected or cached here; every property is a
lazy DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.dedup import dedup_first_arrival
from wardflow.operators.quality import gate_ids
from wardflow.plans import gold, silver
from wardflow.session import stored_once
from wardflow.sources.tables import read_feed, read_table

# Reporting instants used by the operational snapshot and dashboard defaults.
SNAPSHOT_AS_OF = "2024-06-01T00:00:00Z"
OPEN_BEDS_AS_OF = "2024-05-31T00:00:00Z"


class Layers:
    """Layers over the feed rows landed so far, or only those landed before a cutoff."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        snapshot_as_of: str = SNAPSHOT_AS_OF,
        landed_before: Column | None = None,
        materialized: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.snapshot_as_of = snapshot_as_of
        self.landed_before = landed_before
        self.materialized = materialized

    def _keep(self, df: DataFrame) -> DataFrame:
        """Write shared layers once when this instance serves a multi-pass job."""
        return stored_once(df, "layer") if self.materialized else df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def landed(self, feed: str) -> DataFrame:
        rows = read_feed(self.spark, self.root, feed)
        if self.landed_before is not None:
            rows = rows.where(F.col("landed_ts") < self.landed_before)
        return rows

    def bronze(self, feed: str) -> DataFrame:
        """Gated feed rows with their landing columns."""
        return gate_ids(self.landed(feed))

    def deduped(self, feed: str) -> DataFrame:
        return dedup_first_arrival(self.bronze(feed))

    @cached_property
    def silver_triage(self) -> DataFrame:
        return self._keep(silver.triage_rows(self.deduped("triage")))

    @cached_property
    def triage_quarantine(self) -> DataFrame:
        return silver.quarantine_rows(self.bronze("triage"))

    @cached_property
    def silver_vitals(self) -> DataFrame:
        return self._keep(silver.vitals_rows(self.deduped("vitals")))

    @cached_property
    def silver_adt(self) -> DataFrame:
        return self._keep(silver.adt_rows(self.deduped("adt")))

    @cached_property
    def silver_complaints(self) -> DataFrame:
        return self._keep(silver.complaint_rows(self.deduped("chief_complaints")))

    @cached_property
    def triage_training(self) -> DataFrame:
        return silver.training_rows(self.silver_triage)

    @cached_property
    def location_history(self) -> DataFrame:
        return self._keep(gold.location_history(self.silver_adt))

    @cached_property
    def patient_360(self) -> DataFrame:
        return self._keep(gold.patient_360(self.silver_triage, self.silver_vitals, self.silver_complaints, self.location_history))

    @cached_property
    def live_alerts(self) -> DataFrame:
        return self._keep(gold.live_alerts(self.silver_vitals, self.patient_360))

    @cached_property
    def command_center(self) -> DataFrame:
        return gold.command_center(self.patient_360, self.snapshot_as_of)

    @cached_property
    def department_hourly(self) -> DataFrame:
        return gold.department_hourly(self.silver_adt)

    @cached_property
    def predictions(self) -> DataFrame:
        return self.table("triage_predictions")
