"""Latest row per key.

Written as ``row_number() == 1`` over a window so that Spark plans a partial top-1
(``WindowGroupLimit``) before the shuffle: however many rows one key holds (a long-stay
patient can hold a tenth of all readings), each map task sends at most one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """The first row per key by ``order`` (default: latest event_ts, then greatest event_id)."""
    order = list(order or [F.col("event_ts").desc(), F.col("event_id").desc()])
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
