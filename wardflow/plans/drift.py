"""How far the features of the acuity model have moved from earlier data, week by week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.time import utc_date
from wardflow.plans.modeling import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def week_start(ts: Column) -> Column:
    """Monday of the instant's week in UTC."""
    return F.date_sub(utc_date(ts), F.weekday(utc_date(ts)))


def feature_drift(silver_triage: DataFrame) -> DataFrame:
    """Distance of each feature's distribution in a week from that in all earlier weeks together.

    For numbers it is the largest difference of the cumulative shares, for text half the sum of the differences of the
    shares; 0 for equal distributions, 1 for disjoint ones, null if either side has no value. The first
    week has nothing before it and gives no row. Rows are first counted by feature, week and value; what
    follows depends on the number of different values, not of rows.
    """
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    features = [F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c).cast("double"), number).alias("number"), text.alias("text")) for c in NUMERIC_FEATURES]
    features += [F.struct(F.lit(c).alias("feature"), number.alias("number"), F.col(c).alias("text")) for c in CATEGORICAL_FEATURES]
    rows = silver_triage.select(week_start(F.col("event_ts")).alias("week"), F.explode(F.array(*features)).alias("f"))
    counts = rows.groupBy("week", "f.feature", "f.number", "f.text").agg(F.count("*").alias("n"))
    missing = F.col("number").isNull() & F.col("text").isNull()
    weeks = counts.groupBy("week", "feature").agg(F.sum("n").alias("rows"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("missing"))

    # Each count serves its own week and, as earlier data, every later one.
    last = counts.select(F.max("week")).scalar()
    later = F.explode(F.sequence("week", last, F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    spread = counts.where(~missing).select("feature", "number", "text", "n", "week", later)
    now = F.when(F.col("week") == F.col("week_start"), F.col("n")).otherwise(0)
    key = ["week_start", "feature"]
    sides = spread.groupBy(*key, "number", "text").agg(F.sum(now).alias("now"), F.sum(F.col("n") - now).alias("before"))
    group = Window.partitionBy(*key)
    so_far = group.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def share(side: str, window) -> Column:
        return F.try_divide(F.sum(side).over(window), F.sum(side).over(group))

    shares = sides.select(
        *key, F.col("text").isNull().alias("numeric"),
        F.abs(share("now", so_far) - share("before", so_far)).alias("cumulative"),
        F.abs(F.try_divide(F.col("now"), F.sum("now").over(group)) - F.try_divide(F.col("before"), F.sum("before").over(group))).alias("single"),
    )
    distance = F.when(F.first("numeric"), F.max("cumulative")).otherwise(F.sum("single") / 2)
    distances = shares.groupBy(*key).agg(distance.alias("distance"))
    first = counts.select(F.min("week")).scalar()
    return (
        weeks.withColumnRenamed("week", "week_start").where(F.col("week_start") > first).join(distances, key, "left")
        .select(*key, "rows", (F.col("missing") / F.col("rows")).alias("missing_share"), "distance")
    )
