"""First-arrival deduplication of events with a one-day lateness allowance.

Semantics, for rows that passed the ingest gate and arrive in landing batches (one batch
per distinct ``landed_ts``):

* the watermark of a batch is the greatest ``event_ts`` seen in earlier batches minus
  the allowed delay; a row is late if its ``event_ts`` is at or before that watermark
  (nothing in the first batch is late);
* late rows are dropped first and do not count as seen;
* each ``event_id`` is represented by the first arrival among its other rows (earliest
  ``landed_ts``, then smallest ``landing_file``); a later copy never replaces it, even when corrected.

The streaming form uses Spark's own event-time watermark and state store. The batch
form recomputes the same answer from the landed tables: the watermark of each landing
batch comes from a small per-batch aggregate, and the first arrival from a top-1 window
per ``event_id`` (Spark applies the limit before the shuffle, so repeated copies are
thinned map-side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_DELAY = "1 day"
_LATE_AT = "_late_at_or_before"


def landing_watermarks(gated: DataFrame, delay: str = DEFAULT_DELAY, newest_before: Column | None = None) -> DataFrame:
    """One row per landing batch (``landed_ts``) with the watermark its rows are held to.

    ``newest_before`` is the greatest ``event_ts`` of landings that came before all of ``gated``.

    The result has one row per distinct ``landed_ts``: its size follows the number of
    landing batches (a few per daily run), not the number of events.
    """
    per_batch = gated.groupBy("landed_ts").agg(F.max("event_ts").alias("_batch_max"))
    earlier = Window.orderBy("landed_ts").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max("_batch_max").over(earlier)
    if newest_before is not None:
        newest = F.greatest(newest, newest_before)
    return per_batch.select(
        "landed_ts",
        (newest - F.expr(f"INTERVAL {delay}")).alias(_LATE_AT),
    )


def mark_late(gated: DataFrame, delay: str = DEFAULT_DELAY, newest_before: Column | None = None) -> DataFrame:
    """``gated`` with ``_late``: whether the row came after its landing's watermark had passed it."""
    marks = landing_watermarks(gated, delay, newest_before)
    # One row per landing batch: bounded by the number of batches, safe to broadcast.
    marked = gated.join(F.broadcast(marks), "landed_ts", "left")
    late = F.coalesce(F.col("event_ts") <= F.col(_LATE_AT), F.lit(False))
    return marked.select(*gated.columns, late.alias("_late"))


def dedup_first_arrival(
    gated: DataFrame,
    key: str = "event_id",
    delay: str = DEFAULT_DELAY,
    output: list[str] | None = None,
) -> DataFrame:
    """Batch first-arrival dedup with the lateness rule; input must carry landing columns.

    ``output`` names the columns to keep (default: all input columns but the landing ones).
    """
    cols = output or [c for c in gated.columns if c not in ("landing_file", "landed_ts")]
    return first_arrival(mark_late(gated, delay).where("not _late").drop("_late"), key).select(*cols)


def first_arrival(gated: DataFrame, key: str = "event_id") -> DataFrame:
    """The row of each ``key`` that landed first; copies within one file are told apart by their values."""
    return gated.withColumn("_arrival", _arrival(gated, key)).where("_arrival = 1").drop("_arrival")


def _arrival(gated: DataFrame, *keys: str) -> Column:
    """The place of a row, from 1, among the rows with its ``keys``, in the order in which they landed."""
    others = [c for c in gated.columns if c not in (*keys, "landed_ts", "landing_file")]
    order = Window.partitionBy(*keys).orderBy("landed_ts", "landing_file", *[F.col(c).asc_nulls_first() for c in others])
    return F.row_number().over(order)


def mark_arrivals(gated: DataFrame, key: str = "event_id", newest_before: Column | None = None) -> DataFrame:
    """``gated`` with ``_late``, and ``_first``: whether the row is the first of its ``key`` that was on time.

    A stream that reads only rows marked ``_first`` may take any number of these landings in one micro-batch.
    """
    marked = mark_late(gated, newest_before=newest_before)
    return marked.withColumn("_first", ~F.col("_late") & (_arrival(marked, key, "_late") == 1))


def dedup_stream(
    stream: DataFrame, key: str = "event_id", delay: str | None = DEFAULT_DELAY, bounded: bool = False
) -> DataFrame:
    """Streaming dedup: Spark's watermark drops late rows, its state store keeps seen ids.

    ``bounded=False`` keeps every id forever (an id seen once is suppressed for good);
    ``bounded=True`` only suppresses copies while the first is within the watermark, so
    state is evicted and stays bounded. Without a ``delay`` no row is late: for rows whose
    lateness was judged before.
    """
    marked = stream.withWatermark("event_ts", delay) if delay else stream
    if bounded:
        return marked.dropDuplicatesWithinWatermark([key])
    return marked.dropDuplicates([key])


def dedup_events(df: DataFrame, key: str = "event_id", delay: str = DEFAULT_DELAY, bounded: bool = False) -> DataFrame:
    """Dispatch on the plan kind: state-store dedup for streams, recomputation for batches."""
    if df.isStreaming:
        return dedup_stream(df, key, delay, bounded)
    return dedup_first_arrival(df, key, delay)
