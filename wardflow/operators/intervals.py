"""Count overlapping interval pairs per group without enumerating the pairs.

For stays [s, e) of one group (a null end is open), two different stays overlap
unless one ends at or before the other starts. So

    overlapping pairs = n (n - 1) / 2  -  #{(a, b) : a.end <= b.start}

and the subtracted count is a merge of end and start instants. It is computed per
(group, day) bucket, so a group with a huge number of stays (a bed used for years)
spreads over many small window partitions instead of one:

* pairs whose end and start fall on different days come from per-day counts and a
  running sum over days (one row per group and day);
* pairs inside one day come from a running count of ends over that day's instants,
  ends before starts at equal instants (``a.end <= b.start`` is not an overlap).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.time import day_index


def overlapping_pair_counts(stays: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """One row per group: ``overlapping_pairs`` and ``stays`` (all groups with stays)."""
    base = stays.select(F.col(group).alias("_g"), F.col(start).alias("_s"), F.col(end).alias("_e"))
    totals = base.groupBy("_g").agg(F.count(F.lit(1)).alias("stays"))

    ends = base.where(F.col("_e").isNotNull()).select("_g", F.col("_e").alias("_t"), F.lit(0).alias("_kind"))
    starts = base.select("_g", F.col("_s").alias("_t"), F.lit(1).alias("_kind"))
    marks = ends.unionByName(starts).withColumn("_day", day_index(F.col("_t")))

    # Ends on earlier days than a start: per-day counts, running sum over days.
    per_day = marks.groupBy("_g", "_day").agg(
        F.count(F.when(F.col("_kind") == 0, 1)).alias("_ends"),
        F.count(F.when(F.col("_kind") == 1, 1)).alias("_starts"),
    )
    days = Window.partitionBy("_g").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    cross_day = per_day.select(
        "_g", (F.col("_starts") * F.coalesce(F.sum("_ends").over(days), F.lit(0))).alias("_before")
    )

    # Ends on the same day at or before a start: running count inside the day.
    within = Window.partitionBy("_g", "_day").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    same_day = marks.select(
        "_g",
        "_kind",
        F.coalesce(F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).over(within), F.lit(0)).alias("_ends_before"),
    ).where(F.col("_kind") == 1).select("_g", F.col("_ends_before").alias("_before"))

    apart = cross_day.unionByName(same_day).groupBy("_g").agg(F.sum("_before").alias("_apart"))
    return totals.join(apart, "_g", "left").select(
        F.col("_g").alias(group),
        (F.col("stays") * (F.col("stays") - 1) / 2 - F.coalesce(F.col("_apart"), F.lit(0))).cast("bigint").alias(
            "overlapping_pairs"
        ),
        F.col("stays").cast("bigint").alias("stays"),
    )
