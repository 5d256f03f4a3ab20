"""From raw documents to packed training sequences, in five stages.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` over the documents that the stage before it kept;
``sf_dir`` is the folder that holds the tables. :func:`run` applies them in order, and writes each
result to the shared checkpoint folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.near_duplicates import near_duplicates
from wardflow.llm.personal_data import personal_data
from wardflow.llm.queries import main_text_of_pages, pack_documents, quality_labels
from wardflow.llm.repeats import without_repeats
from wardflow.llm.resampling import select_by_quality
from wardflow.llm.work import stored
from wardflow.sources.tables import read_table

REPEATED_BYTES = 200  # about forty words


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row_id``: the document's id, or a hash of id and text where ids are missing or repeated.

    Only rows that are equal in both then share it, so no row can get the decision or the text of another.
    """
    ids = docs.groupBy(F.col("doc_id").alias("_seen_id")).count().where("count > 1 or _seen_id is null")
    ids = stored(ids.select("_seen_id", F.lit(True).alias("_seen_again")), "repeated-ids")
    if ids.isEmpty():
        return docs.withColumns({"_row_id": F.col("doc_id"), "_seen_again": F.lit(None).cast("boolean")})
    joined = docs.join(ids, docs["doc_id"].eqNullSafe(ids["_seen_id"]), "left")
    own = F.when(F.col("_seen_again"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    return joined.withColumn("_row_id", own).drop("_seen_id")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a draw weighted by quality selects; equal rows stay or go together.

    Labels of ids that occur more than once do not count.
    """
    rows = with_row_ids(docs)
    labels = quality_labels(read_table(spark, sf_dir, "labels"))
    chosen = select_by_quality(rows.select(F.col("_row_id").alias("id"), "text"), *labels).where("kept")
    return rows.join(chosen.select(F.col("id").alias("_row_id")), "_row_id", "left_semi").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id. Of equal rows one stays."""
    rows = with_row_ids(docs)
    kept = near_duplicates(rows, id_column="_row_id", shingle_words=5, percent=80).where("kept")
    rows = rows.join(kept.select(F.col("id").alias("_row_id")), "_row_id", "left_semi")
    again = rows.where("_seen_again").dropDuplicates(["_row_id"])
    return rows.where("_seen_again is null").union(again).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur in more than one place; a document with nothing else in it goes."""
    rows = with_row_ids(docs)
    cut = without_repeats(rows, id_column="_row_id", length=REPEATED_BYTES).where("n_removed > 0")
    # A cut may split a character; what is left of it is no valid text.
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    return _with_new_text(rows, cut.select(F.col("id").alias("_row_id"), text.alias("_new_text"))).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, payment cards and phone numbers by their kind in brackets."""
    rows = with_row_ids(docs)
    found = personal_data(rows, id_column="_row_id").where("spans <> ''")
    return _with_new_text(rows, found.select(F.col("id").alias("_row_id"), F.col("masked").alias("_new_text"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document, or each piece of a long one, to a training sequence."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


def _with_new_text(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """``rows`` with the texts of ``changed`` (``_row_id``, ``_new_text``) and their lengths in place of the old ones.

    A document whose new text is blank goes; one that was blank before and has no new text stays.
    """
    # Equal rows have equal new texts under one id; more than one of them would multiply the rows.
    joined = rows.join(changed.dropDuplicates(["_row_id"]), "_row_id", "left")
    new = F.col("_new_text")
    joined = joined.where(new.isNull() | new.rlike(r"\S"))
    length = F.when(new.isNull(), F.col("n_chars")).otherwise(F.length(new).cast("long"))
    return joined.withColumn("n_chars", length).withColumn("text", F.coalesce(new, "text")).select(rows.columns)


STAGES = [
    ("quality", keep_quality),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents of ``sf_dir``."""
    return run_stages(spark, read_table(spark, sf_dir, "documents"), sf_dir, STAGES)


def run_stages(spark: SparkSession, docs: DataFrame, sf_dir: str, stages: list[tuple]) -> DataFrame:
    """``docs`` after all ``stages``, each written before the next one reads it."""
    for name, stage in stages:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def page_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the main text of all web pages; ``doc_id`` is the page's id and the host its source.

    Pages have no quality labels, so they enter at the second stage. Pages without main text go.
    """
    pages = main_text_of_pages(spark, sf_dir).where("n_chars > 0")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1))
    docs = pages.select(F.col("page_id").alias("doc_id"), "text", F.lit(None).cast("string").alias("lang"), host.alias("source"), "n_chars")
    return run_stages(spark, stored(docs, "page-texts"), sf_dir, STAGES[1:])
