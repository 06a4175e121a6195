"""Session-level helpers: where jobs keep the tables they write.

Jobs that save tables (snapshots, CSV exports, stream checkpoints) write
below the shared folder named by ``spark.checkpoint.dir``.  The setting is
read from the session; on a cluster it must name storage every executor
can reach, and a job fails when it is missing.  Only a local-mode session
without the setting gets a private temporary folder.  Each call takes a fresh run folder, so runs never overwrite or
remove each other's files.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, from ``spark.checkpoint.dir``."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        # A single-machine session has no other executors to share with.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="seaboard-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder shared by all executors"
        )
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared folder."""
    return os.path.join(shared_dir(spark), "seaboard", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    Cuts the lineage of an expensive intermediate (for example the output of
    page extraction) so that later stages and retries after a lost executor
    read the saved table instead of recomputing it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


class arrow_batch_rows:
    """Cap the rows per Arrow batch while a block runs (large page texts per batch)."""

    def __init__(self, spark: SparkSession, rows: int):
        self.spark, self.rows, self.old = spark, rows, None

    def __enter__(self):
        self.old = self.spark.conf.get(ARROW_BATCH_CONF, None)
        current = int(self.old) if self.old and int(self.old) > 0 else self.rows
        self.spark.conf.set(ARROW_BATCH_CONF, str(min(current, self.rows)))
        return self

    def __exit__(self, *exc):
        if self.old is None:
            self.spark.conf.unset(ARROW_BATCH_CONF)
        else:
            self.spark.conf.set(ARROW_BATCH_CONF, self.old)
        return False
