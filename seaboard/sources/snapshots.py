"""Saved tables: partitioned snapshots and versioned keyed tables.

A keyed table is a folder of complete versions ``v<version>-b<batch>``; a
version is visible once Spark has written its ``_SUCCESS`` marker.  An
upsert reads the newest version, combines it with a batch and writes the
next version, so a failed write never damages the visible table.

A stream's accepted rows are appended to partitioned tables, each row once;
tables derived from them are replaced partition by partition.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

_VERSION = re.compile(r"^v(\d{10})-b(-?\d+)$")


def write_snapshot(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Save ``df`` as Parquet (optionally partitioned by ``by``) and read it back."""
    writer = df.write.mode("errorifexists")
    if by:
        writer = writer.partitionBy(by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def hadoop_path(spark: SparkSession, path: str):
    """The path's file system, the path for it, and the virtual machine that holds both."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _versions(spark: SparkSession, path: str, complete_only: bool = True) -> list[tuple[int, int, str]]:
    fs, p, jvm = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and (not complete_only or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            found.append((int(m.group(1)), int(m.group(2)), status.getPath().toString()))
    return sorted(found)


def read_keyed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest visible version of a keyed table (empty if none yet)."""
    v = _versions(spark, path)
    if not v:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(v[-1][2])


def commit_keyed(df: DataFrame, path: str, batch_id: int = -1) -> DataFrame:
    """Write ``df`` as the next version of the keyed table at ``path``."""
    spark = df.sparkSession
    # Number past every version folder, including one left half-written by a failed commit.
    v = _versions(spark, path, complete_only=False)
    version = v[-1][0] + 1 if v else 1
    target = f"{path.rstrip('/')}/v{version:010d}-b{batch_id}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def upsert_keyed(batch: DataFrame, path: str, schema: StructType, combine) -> DataFrame:
    """Combine the newest version with ``batch`` and commit the result.

    ``combine(current, batch)`` returns the new table; it must be idempotent
    for replays.
    """
    return commit_keyed(combine(read_keyed(batch.sparkSession, path, schema), batch), path)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = hadoop_path(spark, path)
    return fs.exists(p)


def _part_folder(base: str, part_col: str, value) -> str:
    return f"{base.rstrip('/')}/{part_col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def read_partitions(spark: SparkSession, path: str, schema: StructType, part_col: str | None = None,
                    values: list | None = None) -> DataFrame:
    """Rows of a partitioned table, or of the given partitions only; empty where nothing is saved yet.

    With ``values`` only those folders are listed, so the cost does not grow
    with the age of the table.
    """
    folders = [path] if values is None else [_part_folder(path, part_col, v) for v in values]
    folders = [f for f in folders if _exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def _overwrite_partitions(df: DataFrame, path: str, *part_cols: str) -> None:
    # The rebalance hint merges small partitions' rows into few files and gives a busy partition several writers.
    (df.hint("rebalance", *part_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*part_cols).parquet(path))


def append_batch(rows: DataFrame, path: str, part_col: str, batch_id: int, touched: list | None = None) -> DataFrame:
    """Append the rows of a stream's micro-batch and return them as saved.

    Each batch writes folders of its own, so a replayed batch replaces just
    what it wrote before, with the same rows.
    """
    numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    _overwrite_partitions(numbered, path, part_col, "batch_id")
    return (read_partitions(rows.sparkSession, path, numbered.schema, part_col, touched)
            .where(F.col("batch_id") == batch_id))


def append_new(batch: DataFrame, path: str, keys: list[str], part_col: str, batch_id: int, at: str) -> DataFrame:
    """Append those rows of a micro-batch whose keys are not saved yet, and return them.

    Copies of a row must agree in ``part_col`` and in the time ``at``: only
    the partitions and the span of time that the batch touches are searched
    for earlier copies, however long ago those came.  Rows arrive about in
    order of that time, so Parquet's statistics rule out most earlier files.
    """
    batch = batch.dropDuplicates(keys).persist()
    spans = batch.groupBy(part_col).agg(F.min(at).alias("low"), F.max(at).alias("high")).persist()
    touched = [r[0] for r in spans.select(part_col).collect()]
    low, high = spans.agg(F.min("low"), F.max("high")).first()
    spans.unpersist()
    schema = StructType([*batch.schema, StructField("batch_id", LongType())])
    earlier = (read_partitions(batch.sparkSession, path, schema, part_col, touched)
               .where((F.col("batch_id") < batch_id) & F.col(at).between(F.lit(low), F.lit(high))).select(*keys))
    saved = append_batch(batch.join(earlier, keys, "left_anti"), path, part_col, batch_id, touched)
    batch.unpersist()
    return saved


def replace_partitions(rows: DataFrame, path: str, part_col: str, touched: list) -> None:
    """Replace the ``touched`` partitions of a derived table by ``rows``; those without rows become empty.

    The rows must follow from other saved tables alone, so that repeating
    the call after a failure mends the table.
    """
    part = rows.schema[part_col]
    # A partition is only replaced if something is written to it: each gets one marker row.
    markers = (rows.sparkSession.createDataFrame([(v,) for v in touched], StructType([part]))
               .withColumn("_marker", F.lit(True)))
    _overwrite_partitions(rows.withColumn("_marker", F.lit(False)).unionByName(markers, allowMissingColumns=True),
                          path, part_col)


def read_replaced(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a table kept by ``replace_partitions``."""
    marked = StructType([*(StructField(f.name, f.dataType) for f in schema), StructField("_marker", BooleanType())])
    return read_partitions(spark, path, marked).where(~F.col("_marker")).drop("_marker")
