"""Versioned (SCD type 2) history from change events.

Every event of a key opens a version valid over ``[__START_AT, __END_AT)``, ending
where the key's next version starts; the last version stays open (``__END_AT`` null).
When several events of a key share one timestamp only the greatest ``event_id`` becomes
a version. A null attribute overwrites the earlier value, and a discharge is an
ordinary version.

Both facts come from one window per key ordered by the timestamp, with two frames
(same-instant peers, and everything strictly later), so the plan has one shuffle and
one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.schemas import KEY

HISTORY_COLUMNS = [
    "event_id",
    "patient_id",
    "encounter_id",
    "event_ts",
    "event_type",
    "department",
    "bed_id",
    "source",
]


def scd2_history(
    events: DataFrame,
    keys: Sequence[str] = KEY,
    sequence_by: str = "event_ts",
    tiebreak: str = "event_id",
    columns: Sequence[str] = HISTORY_COLUMNS,
) -> DataFrame:
    """One row per version: ``columns`` plus ``__START_AT`` and ``__END_AT``."""
    rows = events.where(F.col("encounter_id").isNotNull()).withColumn(
        "_seq", F.unix_micros(F.col(sequence_by))
    )
    by_time = Window.partitionBy(*keys).orderBy("_seq")
    peers = by_time.rangeBetween(Window.currentRow, Window.currentRow)
    # Backwards in time the later rows form a growing frame, which costs one step a row.
    later = Window.partitionBy(*keys).orderBy(F.desc("_seq")).rangeBetween(Window.unboundedPreceding, -1)
    versions = rows.select(
        *columns,
        F.max(tiebreak).over(peers).alias("_winner"),
        F.min("_seq").over(later).alias("_next"),
    ).where(F.col(tiebreak) == F.col("_winner"))
    return versions.select(
        *columns,
        F.col(sequence_by).alias("__START_AT"),
        F.timestamp_micros(F.col("_next")).alias("__END_AT"),
    )
