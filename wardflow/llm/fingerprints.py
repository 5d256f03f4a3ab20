"""Document fingerprints that add up: homomorphic hashes of a text's multiset of paragraphs.

Every paragraph (a line of the text) is hashed to a wide vector, and a document's fingerprint is the sum of
its paragraphs' vectors modulo 2**32 in every lane. So the order of paragraphs does not matter,
and a paragraph is inserted or deleted by adding or subtracting its own fingerprint
(:func:`combined`), without the rest of the text.

A vector has two parts. Eight *identity* lanes hash the paragraph as a whole: fingerprints are equal when the
multisets of paragraphs are. The *likeness* lanes count, bit by bit, the hashes of the paragraph's word
pairs; the angle between two such counts estimates how many word pairs two documents share
(:func:`likeness`).

Everything is DataFrame expressions. Two lanes share one 64-bit number, which halves the sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.work import stored

IDENTITY_LANES = 8
HASHES = 1
LOW_BITS = (1 << 32) - 1
EVEN_BITS = (1 << 32) + 1  # the lowest bit of either half


def _pairs(text: Column) -> Column:
    """Hash of each word and its successor, paragraph by paragraph."""

    def of(paragraph: Column) -> Column:
        words = F.split(paragraph, " ")
        return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))

    return F.flatten(F.transform(F.split(text, "\n"), of))


def _identity(text: Column) -> list[Column]:
    paragraphs, low = F.split(text, "\n"), F.lit(LOW_BITS)

    def lane(k: int) -> Column:
        def add(total: Column, paragraph: Column) -> Column:
            return (total + F.xxhash64(F.lit(k), paragraph).bitwiseAND(low)).bitwiseAND(low)

        return F.aggregate(paragraphs, F.lit(0).cast("long"), add)

    return [lane(k) for k in range(IDENTITY_LANES)]


def fingerprints(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (array of lane values) of each text; null counts as empty.

    ``keys`` must be unique. If ``texts`` is already partitioned by some of them, nothing is shuffled.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    pairs = texts.select(*keys, F.explode(_pairs(text)).alias("pair"))
    sums = []
    for k in range(HASHES):
        hashed = F.col("pair") if k == 0 else F.xxhash64(F.lit(k), "pair")
        sums += [
            F.sum(F.shiftrightunsigned(hashed, bit).bitwiseAND(F.lit(EVEN_BITS))).alias(f"s{k}_{bit}") for bit in range(32)
        ]
    counts = pairs.groupBy(*keys).agg(F.count("*").alias("size"), *sums)
    low = F.lit(LOW_BITS)
    halves = [F.col(f"s{k}_{bit}") for k in range(HASHES) for bit in range(32)]
    lanes = [half.bitwiseAND(low) for half in halves] + [F.shiftrightunsigned(half, 32) for half in halves]
    counts = counts.select(*keys, F.array("size", *lanes).alias("counts"))
    whole = texts.select(*keys, F.array(*_identity(text)).alias("identity"))
    return whole.join(counts, keys).select(*keys, F.concat("identity", "counts").alias("fingerprint"))


def combined(a: Column, b: Column, remove: bool = False) -> Column:
    """Fingerprint of a document with the paragraphs of both, or of ``a`` without those of ``b``."""
    sign = -1 if remove else 1
    return F.zip_with(a, b, lambda x, y: (x + sign * y).bitwiseAND(F.lit(LOW_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine (0 to 1) between the word-pair counts of two fingerprints; 1 if they are equal."""

    def centred(v: Column) -> Column:
        size = F.element_at(v, IDENTITY_LANES + 1)
        lanes = F.slice(v, IDENTITY_LANES + 2, 64 * HASHES)
        return F.transform(lanes, lambda x: (2 * x - size).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    x, y = centred(a), centred(b)
    norm = F.sqrt(dot(x, x) * dot(y, y))
    cosine = F.when(norm > 0, dot(x, y) / norm).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)))


def written(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal text, eight digits a lane."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def compared_fingerprints(versions: DataFrame, order: DataFrame) -> DataFrame:
    """Fingerprints of two versions of each document, and how alike they and the next document's are.

    ``versions`` has a unique ``id``, ``text`` and ``edited`` (null counts as empty) and any further columns, which are kept;
    ``order`` names the ``next_id`` of each ``id``.
    """
    facts = versions.drop("text", "edited")
    # If the versions are partitioned by id already, the joins shuffle nothing.
    own = fingerprints(versions.select("id", "text"), ["id"]).withColumnRenamed("fingerprint", "own")
    edited = fingerprints(versions.select("id", F.col("edited").alias("text")), ["id"]).withColumnRenamed("fingerprint", "edited")
    known = stored(facts.join(own, "id").join(edited, "id").join(order, "id"), "fingerprints")
    following = known.select(F.col("id").alias("next_id"), F.col("own").alias("following"))
    return known.join(following, "next_id").select(
        *facts.columns,
        written(F.col("own")).alias("fingerprint"), written(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
