"""Bounded training samples and held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, n: int) -> Column:
    """One of ``n`` folds, by the CRC-32 of the key as text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % n


def sample(df: DataFrame, rows: int, key: str = "doc_id", among: DataFrame | None = None) -> DataFrame:
    """``rows`` rows of ``df``, or all if it has fewer, chosen by a hash of ``key``.

    With ``among``, a table of keys, only rows with these keys are chosen.
    Only keys are ordered; the texts of the chosen rows are read afterwards.
    The broadcast side has ``rows`` rows at most.
    """
    chosen = (df if among is None else among).select(key).orderBy(F.xxhash64(key), key).limit(rows)
    return df.join(F.broadcast(chosen), key, "left_semi")


def sample_each(df: DataFrame, group: str, rows: int, *keys: str) -> DataFrame:
    """About ``rows`` rows for each value of ``group``, or all if it has fewer, chosen by a hash of ``keys``.

    Every value but null keeps a row at least.  The broadcast side has one row for each value.
    """
    dealt = df.withColumn("_turn", F.pmod(F.xxhash64(*keys), F.lit(1 << 40)))
    sizes = dealt.groupBy(group).agg(F.count("*").alias("_size"), F.min("_turn").alias("_first"))
    return (dealt.join(F.broadcast(sizes), group).where(F.col("_turn") <= F.greatest("_first", F.lit(rows * float(1 << 40)) / F.col("_size")))
            .select(*df.columns))


class Adam:
    """Adam steps on a dictionary of numpy arrays."""

    def __init__(self, weights: dict, rate: float):
        self.weights, self.rate, self.t = weights, rate, 0
        self.state = {k: (0 * w, 0 * w) for k, w in weights.items()}

    def step(self, gradients: dict) -> None:
        self.t += 1
        for k, g in gradients.items():
            m, v = self.state[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            self.weights[k] -= self.rate * (m / (1 - 0.9**self.t)) / ((v / (1 - 0.999**self.t)) ** 0.5 + 1e-8)
