"""Values that a later delivery corrected after silver had kept the event's first copy."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators.dedup import first_arrival, mark_late
from wardflow.operators.quality import gate_ids
from wardflow.plans.silver import ACCEPTED
from wardflow.schemas import FEEDS


def as_text(value: Column, kind: T.DataType) -> Column:
    """A value as text; timestamps as UTC instants with microseconds, whatever the session's time zone."""
    if not isinstance(kind, T.TimestampType):
        return value.cast("string")
    return F.date_format(F.to_utc_timestamp(value, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def newest_delivery(gated: DataFrame) -> DataFrame:
    """The row of each event that landed last; copies within one file are told apart by their values."""
    values = [F.col(c).asc_nulls_first() for c in gated.columns if c not in ("event_id", "landed_ts", "landing_file")]
    last = Window.partitionBy("event_id").orderBy(F.desc("landed_ts"), F.desc("landing_file"), *values)
    return gated.withColumn("_rank", F.row_number().over(last)).where("_rank = 1").drop("_rank")


def feed_corrections(feed: str, delivered: DataFrame) -> DataFrame:
    """One row per corrected value of a feed: what silver holds, and what the newest delivery says.

    ``delivered`` has the feed columns, ``landing_file`` and ``landed_ts``. The newest delivery counts however late it
    came and whether it is valid or not. A correction that was taken back later gives no row.
    """
    _, schema = FEEDS[feed]
    gated = gate_ids(delivered)
    kept = first_arrival(mark_late(gated).where("not _late").drop("_late")).where(ACCEPTED[feed]())
    old, new = kept.alias("old"), newest_delivery(gated).alias("new")
    pairs = old.join(new, F.col("old.event_id") == F.col("new.event_id")).where("old.landing_file <> new.landing_file")
    fields = [
        F.struct(
            F.lit(f.name).alias("field"),
            as_text(F.col(f"old.{f.name}"), f.dataType).alias("old_value"),
            as_text(F.col(f"new.{f.name}"), f.dataType).alias("new_value"),
            F.col(f"old.{f.name}").eqNullSafe(F.col(f"new.{f.name}")).alias("same"),
        )
        for f in schema.fields
        if f.name != "event_id"
    ]
    values = pairs.select(F.lit(feed).alias("feed"), "old.event_id", F.explode(F.array(*fields)).alias("v"), "new.landed_ts")
    return values.where("not v.same").select(
        "feed", "event_id", "v.field", "v.old_value", "v.new_value", F.col("landed_ts").alias("corrected_ts")
    )


def event_corrections(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """The corrections of all feeds, for review before they are replayed."""
    return reduce(DataFrame.union, [feed_corrections(feed, rows) for feed, rows in feeds.items()])
