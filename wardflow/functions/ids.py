"""Identifier helpers: run ids embedded in patient ids and landing file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_prefix_candidates(patient_id: Column) -> Column:
    """Every run id that ``patient_id`` starts with as ``'P' + run_id + '-'``.

    A run id may itself contain hyphens, so each hyphen of the id after the leading
    'P' ends one candidate. Matching runs by equality on these few candidates is the
    same as testing every run's prefix, without comparing every row with every run.
    """
    body = F.when(patient_id.startswith("P"), F.substring(patient_id, 2, 1 << 30))
    parts = F.split(body, "-", -1)
    n = F.size(parts) - 1
    return F.when(
        n > 0,
        F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.array_join(F.slice(parts, 1, i), "-")),
    ).otherwise(F.array().cast("array<string>"))


def run_of_landing_file(landing_file: Column) -> Column:
    """The run id inside ``.../batch_<run_id>_<nnnn>.json``: between 'batch_' and the last '_'."""
    return F.regexp_extract(landing_file, r"batch_(.*)_[^_/]*$", 1)
