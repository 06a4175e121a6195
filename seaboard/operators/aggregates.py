"""Keyed latest-value folds, whole-table statistics and measure profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = [0.25, 0.5, 0.75]


def latest_per_key(df: DataFrame, key: str, order: str, columns: Sequence[str],
                   last_order_alias: str | None = None) -> DataFrame:
    """One row per key holding, for each column, its last non-null value by ``order``.

    The fold works column by column, so a result row may mix values from
    several input rows.  ``max_by`` with a null ordering for null values is
    a partial (map-side) aggregate, so a hot key is collapsed before the
    shuffle.
    """
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns]
    if last_order_alias:
        aggs.insert(0, F.max(order).alias(last_order_alias))
    return df.groupBy(key).agg(*aggs)


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: mean and sample standard deviation of each column, nulls skipped."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    return df.agg(*aggs)


def with_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics frame to every row (broadcast, no shuffle)."""
    return df.crossJoin(F.broadcast(stats))


def _profile_aggs(value: Column, approx: bool, accuracy: int) -> list[Column]:
    if approx:
        quart = F.percentile_approx(value, QUARTILES, accuracy)
    else:
        quart = F.percentile(value, F.array(*[F.lit(q) for q in QUARTILES]))
    return [
        F.count(value).alias("count"), F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
        quart.alias("_q"), F.max(value).alias("max"),
    ]


_PROFILE_COLUMNS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def _quartile_columns() -> list[Column]:
    return [F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])]


def describe_segments(df: DataFrame, measures: Sequence[str], segments: Sequence[str],
                      by: str = "segment", approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each measure per segment.

    Always one row per (segment, measure) of the given lists; an empty
    segment has count 0 and nulls elsewhere.  Exact quartiles interpolate
    linearly between order statistics; the exact aggregate keeps one counter
    per distinct value of a group, so it is bounded by the measure's domain
    rather than by the row count.  ``approx`` uses a quantile sketch instead.
    """
    long = df.select(by, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("_m")).select(by, "_m.measure", "_m.value")
    stats = (long.groupBy(by, "measure").agg(*_profile_aggs(F.col("value"), approx, accuracy))
             .select(by, "measure", "count", "mean", "std", "min", *_quartile_columns(), "max"))
    spark = df.sparkSession
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in segments])).alias(by)).select(
        by, F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure"))
    return (grid.join(F.broadcast(stats), [by, "measure"], "left")
            .select(by, "measure", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    *[F.col(c).cast("double").alias(c) for c in _PROFILE_COLUMNS[1:]]))


def describe_column(df: DataFrame, col: str, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """The same profile for one column over the whole frame: always one row."""
    value = F.col(col).cast("double")
    return (df.agg(*_profile_aggs(value, approx, accuracy))
            .select(F.col("count").cast("bigint"), "mean", "std", "min", *_quartile_columns(), "max"))


def tonnage_share(df: DataFrame, min_length: int = 250, min_gt: int = 80000) -> DataFrame:
    """Share of total gross tonnage held by rows with ``length > min_length`` and ``gt > min_gt``."""
    large = (F.col("length") > min_length) & (F.col("gt") > min_gt)
    return (df.agg(F.coalesce(F.sum(F.when(large, F.col("gt"))), F.lit(0)).cast("bigint").alias("large_gt"),
                   F.sum("gt").cast("bigint").alias("total_gt"))
            .withColumn("share", F.try_divide(F.col("large_gt").cast("double"), F.col("total_gt").cast("double"))))


def gt_class(gt: Column, threshold: int = 120000) -> Column:
    """'below_<t>' or 'from_<t>'; null stays null."""
    return (F.when(gt < threshold, F.lit(f"below_{threshold}"))
            .when(gt >= threshold, F.lit(f"from_{threshold}")))
