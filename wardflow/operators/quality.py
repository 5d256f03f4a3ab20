"""Row expectations: keep rows for which every named rule holds.

A rule that evaluates to NULL drops the row, as a failed rule does. The number of rows
each rule rejects is collected with ``DataFrame.observe``, which works for batch and
streaming plans alike and costs no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# The ingest gate: a delivered row needs an event id, a patient id and an event time.
ID_RULES: dict[str, str] = {
    "valid_event_id": "event_id IS NOT NULL",
    "valid_patient_id": "patient_id IS NOT NULL",
    "valid_event_ts": "event_ts IS NOT NULL",
}


def _as_column(rule: str | Column) -> Column:
    return F.expr(rule) if isinstance(rule, str) else rule


def rule_counters(rules: Mapping[str, str | Column]) -> list[Column]:
    """One counter per rule of the rows it rejects, plus the total of rows seen."""
    counters = [F.count(F.lit(1)).alias("rows_seen")]
    for name, rule in rules.items():
        passed = F.coalesce(_as_column(rule), F.lit(False))
        counters.append(F.sum(F.when(passed, 0).otherwise(1)).alias(f"dropped_{name}"))
    return counters


def expect_or_drop(
    df: DataFrame,
    rules: Mapping[str, str | Column],
    observation: Observation | str | None = None,
) -> DataFrame:
    """Keep rows where every rule is true; count rejects per rule if an observation is given.

    ``observation`` is an ``Observation`` (batch) or a metric name (streaming, read from
    ``StreamingQuery.lastProgress['observedMetrics']``).
    """
    if observation is not None:
        df = df.observe(observation, *rule_counters(rules))
    keep = None
    for rule in rules.values():
        cond = F.coalesce(_as_column(rule), F.lit(False))
        keep = cond if keep is None else keep & cond
    return df.where(keep) if keep is not None else df


def gate_ids(df: DataFrame, observation: Observation | str | None = None) -> DataFrame:
    """The ingest gate on event id, patient id and event time."""
    return expect_or_drop(df, ID_RULES, observation)
