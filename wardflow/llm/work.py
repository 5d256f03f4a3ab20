"""Intermediate tables and splitting of hot groups, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Later steps that read it several times do not repeat the work behind it, and a lost
    executor costs only the tasks that ran there.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tiles(block: Column, blocks: Column) -> Column:
    """The pairs of blocks that a row of ``block`` takes part in.

    A group too large for one task is dealt over ``blocks`` blocks. Each unordered pair of
    blocks is one tile, so every two rows of the group meet in some tile, and no task gets
    more than two blocks.
    """
    return F.transform(
        F.sequence(F.lit(0), blocks.cast("int") - 1),
        lambda other: F.least(block, other) * 65536 + F.greatest(block, other),
    )


def block_of(key: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), key), blocks).cast("int")
