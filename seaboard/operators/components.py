"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaboard.session import materialize, run_dir


def _save(df: DataFrame) -> DataFrame:
    return materialize(df, run_dir(df.sparkSession, "components"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it is connected to.

    ``links`` has two long columns ``a`` and ``b``; the result has ``node``
    and ``root`` and a row for every node with a link to another node, the
    roots left out.  Each round hangs neighbours of a node below the smallest
    of them, first the larger ones, then the smaller ones, so that a
    component shrinks to a star within a few rounds whatever its shape.  Only
    minima are gathered per node, never its neighbours.
    """
    edges = _save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _digest(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = (both.join(lowest, "a").where("b > a and b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = _save(edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(lowest).distinct())
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
