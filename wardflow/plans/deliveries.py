"""What became of delivered feed rows, and triage events worth a second chance."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.ids import run_of_landing_file
from wardflow.operators.dedup import dedup_first_arrival, first_arrival, mark_late
from wardflow.operators.quality import gate_ids
from wardflow.plans.silver import ACCEPTED, triage_rows
from wardflow.session import materialize


def feed_reconciliation(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Delivered rows of each feed and landing run by outcome.

    ``missing_key`` rows fail the ingest gate, ``late`` ones the watermark; of the others one copy of
    each event id is ``accepted`` or, for its values, ``rejected``, and the rest are ``duplicate``.
    ``feeds`` maps feed names to landed rows.
    """
    run = run_of_landing_file(F.col("landing_file")).alias("run_id")
    rows = F.count("*").alias("rows")
    parts = []
    for feed, delivered in feeds.items():
        gated = gate_ids(delivered)
        every = delivered.groupBy(run).agg(rows).withColumn("outcome", F.lit("missing_key"))
        # On-time rows count as duplicates until the copies that were kept are taken off.
        timed = mark_late(gated).groupBy(run, F.when(F.col("_late"), "late").otherwise("duplicate").alias("outcome")).agg(rows)
        value = F.when(ACCEPTED[feed](), "accepted").otherwise("rejected").alias("outcome")
        kept = dedup_first_arrival(gated, output=gated.columns).groupBy(run, value).agg(rows)
        counts = every.select("run_id", "outcome", "rows")
        counts = counts.unionByName(_moved(timed, "missing_key")).unionByName(_moved(kept, "duplicate"))
        parts.append(counts.select(F.lit(feed).alias("feed"), "run_id", "outcome", "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("feed", "run_id", "outcome").agg(F.sum("rows").alias("rows")).where("rows > 0")


def _moved(counts: DataFrame, source: str) -> DataFrame:
    """``counts`` and the same numbers taken off the outcome ``source``."""
    gain = F.struct("outcome", "rows")
    loss = F.struct(F.lit(source).alias("outcome"), (-F.col("rows")).alias("rows"))
    return counts.select("run_id", F.inline(F.array(gain, loss)))


def triage_backfill(bronze: DataFrame) -> DataFrame:
    """Valid triage events that silver triage lost, one row per event id, as silver rows with ``lost_reason``.

    An event is lost as ``rejected`` if an invalid copy came first, and as ``late`` if no copy was on
    time. Its earliest valid delivery counts. ``bronze`` holds gated rows with their landing columns.
    """
    valid = triage_rows(first_arrival(bronze.where(ACCEPTED["triage"]())))
    kept = dedup_first_arrival(bronze).select("event_id", ACCEPTED["triage"]().alias("_accepted"))
    lost = valid.join(kept, "event_id", "left").where("_accepted is null or not _accepted")
    reason = F.when(F.col("_accepted").isNull(), "late").otherwise("rejected").alias("lost_reason")
    return lost.select(*valid.columns, reason)


def replay_into(table: str, lost: DataFrame) -> DataFrame:
    """Append to the Parquet ``table`` the rows of ``lost`` whose event id it does not hold, and return these rows."""
    stored = lost.sparkSession.read.parquet(table)
    missing = materialize(lost.join(stored.select("event_id"), "event_id", "left_anti").select(lost.columns))
    missing.select(stored.columns).write.mode("append").parquet(table)
    return missing
