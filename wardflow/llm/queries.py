"""Corpus jobs over the tables of one folder, one function ``(spark, root) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.near_duplicates import near_duplicates
from wardflow.llm.packing import pack
from wardflow.llm.page_text import page_texts
from wardflow.llm.page_text import train as train_extractor
from wardflow.llm.passages import without_repeated_passages
from wardflow.llm.personal_data import personal_data
from wardflow.llm.pieces import Vocabulary, encode
from wardflow.llm.repeats import without_repeats
from wardflow.llm.resampling import select_by_quality
from wardflow.llm.similar_vectors import similar_vectors
from wardflow.llm.warc import read_archives, write_archives
from wardflow.session import new_work_dir
from wardflow.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle_words=2, percent=80)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept"
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that occur more than once."""
    cut = without_repeats(read_table(spark, root, "documents"), length=400)
    return cut.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def documents_without_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the runs of 35 words that occur more than once."""
    cut = without_repeated_passages(read_table(spark, root, "documents"), length=35)
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_by_quality(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of every document under labelled good text, and which ones a weighted draw keeps."""
    documents = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    chosen = select_by_quality(documents, *quality_labels(read_table(spark, root, "labels")))
    return chosen.withColumnRenamed("id", "doc_id")


def quality_labels(labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids of documents labelled as good and harmless, and of those labelled otherwise."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    ids = labels.where("quality is not null").select(F.col("doc_id").alias("id"), good.alias("good"))
    return ids.where("good").select("id"), ids.where("not good").select("id")


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds e-mail or IP addresses, payment cards or phone numbers."""
    found = personal_data(read_table(spark, root, "documents"), mask=False)
    counts = ["n_email", "n_ip", "n_card", "n_phone"]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes in training sequences of 8,192 bytes; texts equal but for case and spacing count as copies."""
    return pack_documents(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Sequences of 8,192 bytes, with one more byte after each document for its end mark."""
    words = F.regexp_replace(F.lower(F.trim("text")), r"\s+", " ")
    cluster = F.when(F.length("text") > 0, F.xxhash64(words))
    return pack(documents, F.octet_length("text") + 1, cluster, capacity=8192)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives, each distinct payload once, and the records read back."""
    pages = read_table(spark, root, "pages")
    pages = pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    path = new_work_dir(spark, "archives")
    write_archives(pages, path, date="2024-06-01T00:00:00Z")
    records = read_archives(spark, path)
    return records.select(
        F.col("id").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", "refers_to",
    )


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more between neighbours."""
    found = similar_vectors(read_table(spark, root, "embeddings"), cosine=0.9)
    return found.withColumnsRenamed({"id": "vec_id", "component": "component_id"})


def encoded_documents(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document. The vocabulary defaults to the one in the folder TOKENIZER_DIR names."""
    vocabulary = Vocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return encode(texts, vocabulary).withColumnRenamed("id", "doc_id")


def main_text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    texts = page_texts(pages, train_extractor(spark))
    return texts.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
