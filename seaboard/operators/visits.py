"""Visits (port calls): runs of a vessel's reports inside a zone, split at long gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaboard.functions.geo import utc_day

_HOUR_US = 3_600_000_000


def zone_visits(snapshot: DataFrame, gap_hours: float = 6.0) -> DataFrame:
    """One row per visit of a vessel to a zone: a run of reports no more than ``gap_hours`` apart.

    Ordering windows never span a vessel's whole history: reports are cut
    into UTC-day buckets per (zone, vessel); the gap to the previous report
    comes from inside the bucket or, for a bucket's first report, from the
    last report of the previous bucket; visit numbers are the starts before
    the bucket (a running sum over the small bucket table) plus those inside
    it.  A vessel that sends a large share of all lines is therefore spread
    over as many tasks as it has days.
    """
    gap = F.lit(int(gap_hours * _HOUR_US))
    s = snapshot.select("zone_id", "zone", "mmsi", "line_id", "reported_at",
                        utc_day(F.col("reported_at")).alias("day"), F.unix_micros("reported_at").alias("t"))
    in_bucket = Window.partitionBy("zone_id", "mmsi", "day").orderBy("t", "line_id")
    s = s.withColumn("_prev", F.lag("t").over(in_bucket))
    buckets = s.groupBy("zone_id", "mmsi", "day").agg(F.max("t").alias("_last"))
    across = Window.partitionBy("zone_id", "mmsi").orderBy("day")
    buckets = buckets.withColumn("_prev_bucket", F.lag("_last").over(across))
    s = s.join(buckets.select("zone_id", "mmsi", "day", "_prev_bucket"), ["zone_id", "mmsi", "day"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket"))
    s = s.withColumn("_start", (prev.isNull() | ((F.col("t") - prev) > gap)).cast("int"))
    starts = (s.groupBy("zone_id", "mmsi", "day").agg(F.sum("_start").alias("_n"))
              .withColumn("_offset", F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                                                F.lit(0))))
    s = (s.join(starts.select("zone_id", "mmsi", "day", "_offset"), ["zone_id", "mmsi", "day"])
         .withColumn("visit", F.col("_offset") + F.sum("_start").over(
             in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    visits = (s.groupBy("zone_id", "zone", "mmsi", "visit")
              .agg(F.min("reported_at").alias("arrived_at"), F.max("reported_at").alias("departed_at"),
                   F.count(F.lit(1)).alias("reports")))
    dwell = (F.unix_micros("departed_at") - F.unix_micros("arrived_at")) / F.lit(float(_HOUR_US))
    return visits.select("zone_id", "zone", "mmsi", F.col("visit").cast("bigint").alias("visit"),
                         "arrived_at", "departed_at", "reports", dwell.alias("dwell_hours"))
