"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two comparable columns ``a`` and ``b``; order, repeats, self links and
    nulls do not matter. The result has one row (``node``, ``component``) for each node
    with a link to another one.

    Alternates the large-star and small-star steps: every node hands its larger, then its
    smaller neighbours to the smallest node it knows. The link count never grows, and the
    number of passes grows with the logarithm of the longest path. Minima are combined
    before each shuffle, so a node with very many links stays cheap.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        large = large.where("hi <> lo").distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = materialize(small.union(least.select("hi", F.col("m").alias("lo"))).distinct())
        before, state = state, _state(edges)
        if before == state:
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links; equal states mean that a pass changed nothing."""
    return tuple(
        edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.bit_xor(F.hash("lo", "hi"))).first()
    )
