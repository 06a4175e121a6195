"""Quality of the position feed per receiver and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seaboard.functions.geo import utc_day
from seaboard.functions.payloads import position_quality_columns
from seaboard.plans.positions import DECODED_POSITIONS_CTE, position_lines_table
from seaboard.session import materialize, run_dir

GROUP = ["source", "day"]


def _holding_middle(counts: DataFrame, by: list[str], value: str) -> DataFrame:
    """Rows of ``counts`` (``lines`` per ``value``) that hold a middle rank, ``low`` or ``high``, of their group."""
    before = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("lines").over(before), F.lit(0))
    return (counts.withColumn("below", below)
            .where(F.col("low").between(F.col("below") + 1, F.col("below") + F.col("lines"))
                   | F.col("high").between(F.col("below") + 1, F.col("below") + F.col("lines"))))


def position_feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Volume, repeats, faults and delay of each receiver's lines per UTC day of arrival.

    The median delay is exact: whole seconds are counted first, and only the
    seconds that hold the middle lines are then looked at in detail, so no
    task sorts all lines of a busy receiver.
    """
    keep = ["line_id", "source", "received_at", "reported_at"]
    lines = (position_quality_columns(position_lines_table(spark, root), keep)
             .groupBy(*keep, "decodes", "no_position").agg(F.count(F.lit(1)).alias("copies"))
             .withColumn("day", utc_day(F.col("received_at")))
             .withColumn("delay", F.unix_micros("received_at") - F.unix_micros("reported_at")))
    delays = materialize(
        lines.groupBy(*GROUP, "delay")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("copies") - 1).alias("repeats"),
             F.count_if(~F.col("decodes")).alias("rejects"), F.count_if("no_position").alias("no_position"))
        .withColumn("second", F.floor(F.col("delay") / 1_000_000)), run_dir(spark, "feed_health"))
    totals = delays.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("lines", "repeats", "rejects", "no_position")],
                                        (F.max("delay") / 1_000_000).alias("max_delay_s"))
    ranks = totals.select(F.col("source").alias("_source"), F.col("day").alias("_day"),
                          F.expr("(lines + 1) div 2").alias("low"), F.expr("lines div 2 + 1").alias("high"))
    same_group = F.col("source").eqNullSafe(F.col("_source")) & (F.col("day") == F.col("_day"))
    seconds = _holding_middle(delays.groupBy(*GROUP, "second").agg(F.sum("lines").alias("lines")).join(ranks, same_group),
                              GROUP, "second")
    # Ranks within the second.
    chosen = seconds.select("_source", "_day", F.col("second").alias("_second"),
                            (F.col("low") - F.col("below")).alias("low"), (F.col("high") - F.col("below")).alias("high"))
    middle = _holding_middle(delays.join(chosen, same_group & (F.col("second") == F.col("_second"))),
                             [*GROUP, "second"], "delay")
    # The middle two lines may share a delay or lie in different seconds: their mean is that of the least and greatest.
    median = (middle.groupBy("_source", "_day")
              .agg(((F.min("delay") + F.max("delay")) / 2_000_000).alias("median_delay_s")))
    return (totals.join(median, same_group)
            .select(*GROUP, "lines", "repeats", "rejects", "no_position", "median_delay_s", "max_delay_s"))


POSITION_FEED_HEALTH_SQL = f"""WITH {DECODED_POSITIONS_CTE},
lines AS (
  SELECT line_id, source, CAST(received_at AS DATE) AS day, count(*) AS copies, bool_and(coalesce(ok, false)) AS ok,
         (epoch_us(any_value(received_at)) - epoch_us(any_value(reported_at))) AS delay
  FROM checked GROUP BY ALL),
beyond AS (SELECT line_id FROM positions WHERE NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180))
SELECT source, day, CAST(count(*) AS BIGINT) AS lines, CAST(sum(copies - 1) AS BIGINT) AS repeats,
       CAST(count(*) FILTER (NOT ok) AS BIGINT) AS rejects,
       CAST(count(*) FILTER (line_id IN (SELECT line_id FROM beyond)) AS BIGINT) AS no_position,
       median(delay) / 1e6 AS median_delay_s, max(delay) / 1e6 AS max_delay_s
FROM lines GROUP BY ALL"""
