"""Keyed tables that a stream keeps up to date at a cost that follows its batches, not the table.

A table is a folder of runs ``r<first>-<last>-<id>``, each holding the folded
rows of some successive micro-batches.  A batch adds a run of its own; then the
last two runs are merged as long as the earlier is not much larger.  So there
are only a few runs at any time, and a row is written again only when the rows
that came after it are about as many as those it stood with.  A run counts once
Spark has written its ``_SUCCESS`` marker and no longer run covers it; so a
failed merge or a replayed batch leaves the table as it was.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seaboard.sources.snapshots import hadoop_path

_RUN = re.compile(r"^r(\d+)-(\d+)-[0-9a-f]+$")
LARGER = 2
"""The earlier of two runs is merged into one with the later unless it is more than so many times as large."""


def _runs(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
    """Runs that make up the table, in order: first batch, last batch and folder."""
    fs, folder, jvm = hadoop_path(spark, path)
    found = []
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        name = _RUN.match(status.getPath().getName())
        if name and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(name[1]), int(name[2]), status.getPath().toString()))
    out = []
    for run in sorted(found, key=lambda r: (r[0], -r[1], r[2])):
        if not out or run[1] > out[-1][1]:
            out.append(run)
    return out


def _size(spark: SparkSession, path: str) -> int:
    fs, folder, _ = hadoop_path(spark, path)
    return fs.getContentSummary(folder).getLength()


def read_runs(spark: SparkSession, path: str, schema: StructType, fold: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The table, its runs folded together; empty if there are none yet."""
    runs = [spark.read.schema(schema).parquet(run) for *_, run in _runs(spark, path)]
    return reduce(fold, runs) if runs else spark.createDataFrame([], schema)


class RunWriter:
    """Adds a stream's micro-batches to the table at ``path``.

    ``fold`` joins two tables into one, whatever their order.  Runs that this
    writer wrote and has merged since are removed with the next batch.
    """

    def __init__(self, path: str, fold: Callable[[DataFrame, DataFrame], DataFrame]):
        self.path, self.fold = path.rstrip("/"), fold
        self.own: set[str] = set()
        self.merged: list[str] = []

    def _write(self, rows: DataFrame, first: int, last: int) -> str:
        run = f"{self.path}/r{first}-{last}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(run)
        self.own.add(run.rsplit("/", 1)[1])
        return run

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch, already folded in itself; one that the table holds already is a replay and changes nothing."""
        spark = batch.sparkSession
        runs = _runs(spark, self.path)
        if runs and runs[-1][1] >= batch_id:
            return
        while self.merged:
            fs, old, _ = hadoop_path(spark, f"{self.path}/{self.merged.pop()}")
            fs.delete(old, True)
        runs.append((batch_id, batch_id, self._write(batch, batch_id, batch_id)))
        while len(runs) > 1 and _size(spark, runs[-2][2]) <= LARGER * _size(spark, runs[-1][2]):
            (first, _, a), (_, _, b) = runs[-2:]
            both = self.fold(*(spark.read.schema(batch.schema).parquet(run) for run in (a, b)))
            runs[-2:] = [(first, batch_id, self._write(both, first, batch_id))]
            self.merged += {run.rsplit("/", 1)[1] for run in (a, b)} & self.own
