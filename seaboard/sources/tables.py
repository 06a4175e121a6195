"""Reading the stored Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seaboard.schemas import table_schema


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below folder ``root`` with its declared schema."""
    return spark.read.schema(table_schema(name)).parquet(table_path(root, name))


def read_pages(spark: SparkSession, root: str, name: str = "listing_pages") -> DataFrame:
    """Stored page fetches (``page_id, url, ..., html``) of one page table."""
    return read_table(spark, root, name)
