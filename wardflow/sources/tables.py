"""Read the landed tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.schemas import FEEDS, LANDING_COLUMNS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A landed feed with its fixed columns in schema order, then the landing columns.

    Columns are cast to the feed schema so a table written with wider or narrower
    types still reads with the declared ones.
    """
    table, schema = FEEDS[feed]
    df = read_table(spark, root, table)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols, *LANDING_COLUMNS)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether the table's dataset exists under ``root`` (a metadata probe, no scan)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if it was never written."""
    return spark.read.parquet(path) if path_exists(spark, path) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def set_arrival_order(spark: SparkSession, folders: Sequence[str]) -> bool:
    """Date the files of each folder after those of the folder before; False if the store doesn't keep such dates.

    A file stream takes files by date, and files written by one job have dates in no order.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    now, kept = time.time_ns() // 1_000_000, True
    for i, folder in enumerate(folders):
        path = hadoop.Path(folder)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for file in [f.getPath() for f in fs.listStatus(path)] or [path]:
            fs.setTimes(file, now + i, -1)
            kept = kept and fs.getFileStatus(file).getModificationTime() == now + i
    return kept


def create_folder(spark: SparkSession, path: str) -> None:
    """Make the folder unless it exists; a stream can only follow one that does."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
