"""Row order, ordered exports and appends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_seq(df: DataFrame, name: str = "seq") -> DataFrame:
    """Add each row's position in its input files as a sortable struct.

    (file path, block start, increasing id) orders rows as stored, without a
    global ``row_number`` that would pull every row into one task.  Works on
    file scans (it reads the ``_metadata`` column).
    """
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"),
                                        F.col("_metadata.file_block_start").alias("block"),
                                        F.monotonically_increasing_id().alias("row")))


def sorted_vessel_types(types: DataFrame) -> DataFrame:
    return types.orderBy("code")


def head(df: DataFrame, n: int, order: str = "seq") -> DataFrame:
    """The first ``n`` rows in input order (exactly ``n`` when there are enough)."""
    return df.orderBy(order).limit(n)


def sorted_by_imo(df: DataFrame) -> DataFrame:
    return df.orderBy("imo")


def union_listings(*dfs: DataFrame) -> DataFrame:
    """Append page results by column name, keeping repeats; missing fields become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
