"""Quality selection by importance resampling.

Two generative models over hashed words, word pairs and stems are fitted: one on documents labelled
as wanted, one on the raw corpus. A document's log importance weight is the difference of its log
probabilities under the two. Adding Gumbel noise and keeping the k largest sums draws k
documents without replacement in proportion to their weights.

The raw model counts every document. The wanted model counts a sample of labelled documents bounded by
``sample_rows``, so that sample can be broadcast and no text is ever shuffled. The noise is a
hash of the id, so a rerun or a retried task draws the same documents.

Null or blank texts have weight 0 (a ratio of 1). Rows that repeat an id are scored one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.textbytes import U64, Texts, mix, range_hashes, shingles, slices, word_ranges
from wardflow.llm.work import stored

BUCKETS = 1 << 18
STEM_BYTES = 6
SAMPLE_ROWS = 50_000
PSEUDO_COUNT = 0.5
CLEAR_DEVIATIONS = 4.0


def ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every word, word pair and stem (the first bytes of a longer word)."""
    starts, stops = word_ranges(texts)
    prefix, offsets = texts.prefix(), np.searchsorted(starts, texts.offsets)
    found = range_hashes(prefix, starts, stops)
    pairs, pair_owner = shingles(found, offsets, 2)
    owner = np.repeat(np.arange(texts.count), np.diff(offsets))
    longer = stops - starts > STEM_BYTES
    stems = range_hashes(prefix, starts[longer], starts[longer] + STEM_BYTES)
    grams = np.concatenate([found, mix(pairs), mix(stems ^ U64(0x2545F4914F6CDD1D))])
    return (grams % U64(BUCKETS)).astype(np.int64), np.concatenate([owner, pair_owner, owner[longer]])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, wanted = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        marked = batch.column("wanted").to_numpy(zero_copy_only=False).astype(bool)
        for texts in slices(batch.column("text")):
            buckets, owner = ngram_buckets(texts)
            raw += np.bincount(buckets, minlength=BUCKETS)
            wanted += np.bincount(buckets[marked[owner + texts.first_row]], minlength=BUCKETS)
    at = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(raw[at]), pa.array(wanted[at])], ["bucket", "raw", "wanted"])


def log_ratios(documents: DataFrame, wanted: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Log probability ratio (wanted to raw) of each n-gram bucket.

    ``documents`` has ``id`` and ``text``; ``wanted`` has the ids of wanted documents, of which the
    ``sample_rows`` with the smallest hashes are used. A bucket whose
    count in the sample is within ``CLEAR_DEVIATIONS`` standard deviations of what the raw model
    predicts has equal probability under both models, else the noise of rare n-grams would
    outweigh the rest of a long text.
    """
    sample = wanted.select("id").where("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    marked = documents.join(F.broadcast(sample.withColumn("wanted", F.lit(True))), "id", "left")
    marked = marked.select("text", F.coalesce("wanted", F.lit(False)).alias("wanted"))
    counts = marked.mapInArrow(_counts, "bucket long, raw long, wanted long")
    rows = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("wanted").alias("wanted")).toPandas()
    expected, seen = np.zeros((2, BUCKETS))
    expected[rows["bucket"]] = rows["raw"] * (rows["wanted"].sum() / max(rows["raw"].sum(), 1))
    seen[rows["bucket"]] = rows["wanted"]
    clear = np.abs(seen - expected) > CLEAR_DEVIATIONS * np.sqrt(expected + 1)
    return np.where(clear, np.log(seen + PSEUDO_COUNT) - np.log(expected + PSEUDO_COUNT), 0.0)


def _weigh(ratios: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [np.zeros(0)]
            for texts in slices(batch.column("text")):
                buckets, owner = ngram_buckets(texts)
                weights.append(np.bincount(owner, weights=ratios[buckets], minlength=texts.count))
            weight = np.concatenate(weights)
            ids = batch.column("id").fill_null(0).to_numpy().view(np.uint64)
            chance = ((mix(ids + U64(0x632BE59BD9B4E019)) >> U64(11)).astype(np.float64) + 0.5) / 2.0**53
            key = weight - np.log(-np.log(chance))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(weight), pa.array(key)], ["id", "log_weight", "draw"]
            )

    return run


def importance_weights(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``id``, ``log_weight`` and ``draw`` (the weight plus Gumbel noise) of every document."""
    return documents.select("id", "text").mapInArrow(_weigh(ratios), "id long, log_weight double, draw double")


def top_draws(weights: DataFrame, k: int, bins: int = 1024) -> DataFrame:
    """Mark the ``k`` rows with the largest draws (ties: the smallest ids) as ``kept``.

    The k-th largest draw is found by counting rows in bins and cutting the bin that holds it
    again, so no sort of the whole table is needed and only bin counts reach the caller.
    ``weights`` is read several times; store it first.
    """
    low, high, total = weights.agg(F.min("draw"), F.max("draw"), F.count("*")).first()
    if k >= total or not total:
        return weights.withColumn("kept", F.lit(True))
    if k <= 0:
        return weights.withColumn("kept", F.lit(False))
    above = 0
    while high > low:
        width = (high - low) / bins
        place = F.least(F.floor((F.col("draw") - low) / width), F.lit(bins - 1)).alias("bin")
        inside = weights.where(F.col("draw").between(low, high))
        found = inside.groupBy(place).agg(F.count("*").alias("n"), F.min("draw").alias("lo"), F.max("draw").alias("hi"))
        for row in sorted(found.collect(), key=lambda r: -r["bin"]):
            if above + row["n"] >= k:
                low, high = row["lo"], row["hi"]
                break
            above += row["n"]
    same = weights.where(F.col("draw") == low).select("id").orderBy(F.col("id").asc_nulls_last()).limit(k - above)
    last = same.agg(F.max("id")).first()[0]
    tie = F.col("draw") == low
    return weights.withColumn("kept", (F.col("draw") > low) | (tie & F.coalesce(F.col("id") <= F.lit(last), F.lit(last is None))))


def select_by_quality(documents: DataFrame, wanted: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``id``, ``log_weight``, ``draw`` and ``kept`` of every document.

    ``documents`` has ``id`` and ``text``; ``wanted`` and ``unwanted`` have ids of labelled
    documents. As many documents are drawn as have at least the weight that best tells the two labels apart;
    without labels of both kinds everything is kept.
    """
    weights = stored(importance_weights(documents, log_ratios(documents, wanted)), "importance-weights")
    labels = wanted.select("id", F.lit(1).alias("good")).union(unwanted.select("id", F.lit(0)))
    level = F.floor(F.greatest(F.lit(-200.0), F.least(F.lit(200.0), "log_weight")) * 4).alias("level")
    counts = weights.join(labels, "id").groupBy(level).agg(
        F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")
    )
    levels = counts.orderBy("level").toPandas()
    good, bad = levels["good"].sum(), levels["bad"].sum()
    if not good or not bad:
        return weights.withColumn("kept", F.lit(True))
    lost = levels["good"].cumsum().shift(fill_value=0) / good
    caught = levels["bad"].cumsum().shift(fill_value=0) / bad
    cut = float(levels["level"][(caught - lost).idxmax()]) / 4
    return top_draws(weights, weights.where(F.col("log_weight") >= cut).count())
