"""Signs of hidden cargo moves: tankers that fall silent, and tankers that meet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seaboard.functions.geo import EARTH_RADIUS_KM, great_circle_km, utc_day
from seaboard.operators.sequences import with_next, with_previous
from seaboard.operators.zones import positions_in_zones
from seaboard.plans.positions import DECODED_POSITIONS_CTE, tracking_boxes, valid_positions
from seaboard.plans.vessel_info import PARSED_VESSEL_INFO_CTE
from seaboard.plans.voyages import linked_messages, tankers
from seaboard.session import materialize, run_dir

_HOUR_US = 3_600_000_000


def _save(df: DataFrame, job: str) -> DataFrame:
    return materialize(df, run_dir(df.sparkSession, job))


def _with_draught(periods: DataFrame, messages: DataFrame, time: str, name: str, before: bool) -> DataFrame:
    """Add the draught of the last message up to ``time``, or of the first from then on.

    The next message after a time is looked up one microsecond early, so that
    one at that very time counts; looking back is the same with time reversed.
    """
    way = -1 if before else 1
    asked = periods.withColumn("at", F.timestamp_micros(way * F.unix_micros(time) - 1))
    said = messages.select("mmsi", F.timestamp_micros(way * F.unix_micros("reported_at")).alias("at"), (way * F.col("msg_id")).alias("order"), "draught_m")
    return with_next(asked, said, ["mmsi"], "at").withColumn(name, F.col("next.draught_m")).drop("at", "next")


def tanker_dark_periods(spark: SparkSession, root: str, min_hours: float = 72.0) -> DataFrame:
    """Periods of at least ``min_hours`` without a position of an oil or LNG carrier, with place and draught before and after.

    A carrier that is still silent at the end of the feed has no place or
    draught after its period.
    """
    messages = linked_messages(spark, root, "reported_at", "draught_m", "ship_type")
    carriers = _save(tankers(messages).select("mmsi"), "tankers")
    positions = _save(valid_positions(spark, root).select("mmsi", "line_id", "reported_at", "lat", "lon"), "track")
    end = F.lit(positions.agg(F.max(F.unix_micros("reported_at"))).first()[0]).cast("bigint")
    track = positions.join(carriers, "mmsi", "left_semi")
    measured = messages.where("reported_at is not null and draught_m is not null")

    place = ["line_id", "reported_at", "lat", "lon"]
    hours = lambda until: (until - F.unix_micros("previous.reported_at")) / F.lit(float(_HOUR_US))
    steps = (with_previous(track, "mmsi", ["reported_at", "line_id"], place).where("previous.line_id <> line_id")
             .withColumn("hours", hours(F.unix_micros("reported_at"))))
    last = (track.groupBy("mmsi").agg(F.max_by(F.struct(*place), F.struct("reported_at", "line_id")).alias("previous"))
            .withColumn("hours", hours(end)))
    before = ["previous.line_id", "mmsi", F.col("previous.reported_at").alias("from_time"), F.col("previous.lat").alias("from_lat"), F.col("previous.lon").alias("from_lon")]
    ended = steps.where(F.col("hours") >= min_hours).select(
        *before, F.col("reported_at").alias("to_time"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), "hours",
        great_circle_km(F.col("previous.lat"), F.col("previous.lon"), F.col("lat"), F.col("lon")).alias("km"))
    ended = _with_draught(_save(ended, "silences"), measured, "to_time", "draught_after", before=False)
    silent = last.where(F.col("hours") >= min_hours).select(*before, "hours")
    periods = _save(ended.unionByName(silent, allowMissingColumns=True), "silences")
    return _with_draught(periods, measured, "from_time", "draught_before", before=True).select(
        "line_id", "mmsi", "from_time", "from_lat", "from_lon", "to_time", "to_lat", "to_lon", "hours", "km", "draught_before", "draught_after")


def close_reports(track: DataFrame, km: float, minutes: float) -> DataFrame:
    """For two vessels and each report of either that is close to one of the other: the least distance, and first and last time.

    Two reports are close up to ``km`` and ``minutes`` apart, and their time
    is the later one.  ``track`` has a row per report.  Places are cut into
    cubes through the globe and time into slots, so neither the poles nor
    longitude 180 need care; a report looks up every cube and slot that it
    can reach.
    """
    reach = int(minutes * 60_000_000)
    lat, lon, t = F.radians("lat"), F.radians("lon"), F.unix_micros("reported_at")
    axes = {"_x": (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon), km, 4 * km), "_y": (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon), km, 4 * km),
            "_z": (EARTH_RADIUS_KM * F.sin(lat), km, 4 * km), "_t": (t, reach, 2 * reach)}
    cell = lambda at, size: F.floor(at / F.lit(float(size))).cast("bigint")
    report = F.struct(*track.columns)
    here = track.select(report.alias("b"), *[cell(at, size).alias(k) for k, (at, _, size) in axes.items()])
    ranges = track.select(report.alias("a"), *[F.sequence(cell(at - r, size), cell(at + r, size)).alias(k) for k, (at, r, size) in axes.items()])
    around = reduce(lambda df, k: df.withColumn(k, F.explode(k)), axes, ranges)
    pairs = (around.join(here, list(axes)).where((F.col("a.mmsi") < F.col("b.mmsi")) & (F.abs(F.unix_micros("a.reported_at") - F.unix_micros("b.reported_at")) <= reach))
             .select("a", "b", F.greatest("a.reported_at", "b.reported_at").alias("at"), great_circle_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")).alias("km"))
             .where(F.col("km") <= km))
    return (pairs.select(F.col("a.mmsi").alias("mmsi_a"), F.col("b.mmsi").alias("mmsi_b"), "at", "km", F.explode(F.array("a", "b")).alias("r"))
            .groupBy("mmsi_a", "mmsi_b", "r.line_id")
            .agg(F.first("r").alias("report"), F.min("km").alias("km"), F.min("at").alias("first"), F.max("at").alias("last")))


def tanker_meetings(spark: SparkSession, root: str, km: float = 2.0, minutes: float = 60.0, apart_hours: float = 24.0) -> DataFrame:
    """Where and when two oil or LNG carriers were close enough for a transfer of cargo from ship to ship.

    A meeting ends when the two were not close for over ``apart_hours``, at
    least a day.  So no day holds parts of two meetings of the same vessels,
    and only their days are put in order, never all their reports.
    """
    if apart_hours < 24:
        raise ValueError("apart_hours must be 24 or more")
    carriers = _save(tankers(linked_messages(spark, root, "reported_at", "ship_type")).select("mmsi"), "tankers")
    track = (valid_positions(spark, root).select("mmsi", "line_id", "reported_at", "lat", "lon", "speed")
             .join(carriers, "mmsi", "left_semi").dropDuplicates(["line_id"]))
    close = _save(close_reports(_save(track, "track"), km, minutes).withColumn("day", utc_day(F.col("first"))), "close_reports")

    pair = ["mmsi_a", "mmsi_b"]
    in_order = Window.partitionBy(*pair).orderBy("day")
    days = close.groupBy(*pair, "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first") - F.unix_micros(before) <= int(apart_hours * _HOUR_US)
    days = days.withColumn("_new", F.when(~F.coalesce(apart, F.lit(False)), F.col("first")))
    days = days.select(*pair, "day", F.last("_new", ignorenulls=True).over(in_order).alias("started_at"))
    met = close.join(days, [*pair, "day"])

    key = [*pair, "started_at"]
    place = F.min_by("report", F.struct("report.reported_at", "report.line_id"))
    meetings = met.groupBy(*key).agg(F.max("last").alias("ended_at"), place.alias("_at"), F.count(F.lit(1)).alias("reports"),
                                     F.min("km").alias("min_km"), F.max("report.speed").alias("max_speed_kn"))
    zones = (positions_in_zones(met.select(*key, "report.lat", "report.lon"), tracking_boxes(spark, root))
             .groupBy(*key).agg(F.sort_array(F.collect_set("zone_id")).alias("zone_ids")))
    return meetings.join(zones, key, "left").select(
        *key, "ended_at", "_at.lat", "_at.lon", "reports", "min_km", "max_speed_kn", F.coalesce("zone_ids", F.array().cast("array<bigint>")).alias("zone_ids"))


# Reference SQL (DuckDB).
def _km(a: str, b: str) -> str:
    half = lambda c: f"pow(sin(radians({b}.{c} - {a}.{c}) / 2), 2)"
    return f"2 * {EARTH_RADIUS_KM} * asin(sqrt({half('lat')} + cos(radians({a}.lat)) * cos(radians({b}.lat)) * {half('lon')}))"


_TRACK_CTE = f"""{DECODED_POSITIONS_CTE}, {PARSED_VESSEL_INFO_CTE},
valid AS (SELECT * FROM positions WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
carriers AS (
  SELECT link_mmsi AS mmsi FROM (
    SELECT *, row_number() OVER (PARTITION BY link_mmsi ORDER BY reported_at DESC NULLS LAST, msg_id DESC) AS rn FROM linked)
  WHERE rn = 1 AND (contains(ship_type, 'Oil') OR contains(ship_type, 'LNG'))),
track AS (SELECT * FROM valid WHERE mmsi IN (SELECT mmsi FROM carriers))"""

TANKER_DARK_PERIODS_SQL = f"""WITH {_TRACK_CTE},
steps AS (
  SELECT line_id, mmsi, reported_at, lat, lon, lead(struct_pack(reported_at, lat, lon)) OVER (PARTITION BY mmsi ORDER BY reported_at, line_id) AS n
  FROM track),
periods AS (
  SELECT s.*, (epoch_us(coalesce(n.reported_at, (SELECT max(reported_at) FROM valid))) - epoch_us(reported_at)) / 3600000000.0 AS hours FROM steps s),
measured AS (SELECT * FROM linked WHERE reported_at IS NOT NULL AND draught_m IS NOT NULL)
SELECT line_id, mmsi, reported_at AS from_time, lat AS from_lat, lon AS from_lon, n.reported_at AS to_time, n.lat AS to_lat, n.lon AS to_lon,
       hours, {_km('p', 'n')} AS km,
       (SELECT arg_max(draught_m, (m.reported_at, msg_id)) FROM measured m WHERE m.link_mmsi = p.mmsi AND m.reported_at <= p.reported_at) AS draught_before,
       (SELECT arg_min(draught_m, (m.reported_at, msg_id)) FROM measured m WHERE m.link_mmsi = p.mmsi AND m.reported_at >= p.n.reported_at) AS draught_after
FROM periods p WHERE hours >= 72"""

TANKER_MEETINGS_SQL = f"""WITH {_TRACK_CTE},
pairs AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.line_id AS line_a, b.line_id AS line_b, greatest(a.reported_at, b.reported_at) AS close_at, {_km('a', 'b')} AS km
  FROM track a JOIN track b ON a.mmsi < b.mmsi AND b.reported_at BETWEEN a.reported_at - INTERVAL 1 HOUR AND a.reported_at + INTERVAL 1 HOUR
  WHERE {_km('a', 'b')} <= 2),
marked AS (
  SELECT *, coalesce(close_at - lag(close_at) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY close_at) <= INTERVAL 24 HOUR, false) AS goes_on FROM pairs),
met AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY mmsi_a, mmsi_b ORDER BY close_at, goes_on ROWS UNBOUNDED PRECEDING) AS meeting FROM marked),
times AS (SELECT mmsi_a, mmsi_b, meeting, min(close_at) AS started_at, max(close_at) AS ended_at, min(km) AS min_km FROM met GROUP BY ALL),
reports AS (SELECT DISTINCT mmsi_a, mmsi_b, meeting, unnest([line_a, line_b]) AS line_id FROM met),
places AS (
  SELECT mmsi_a, mmsi_b, meeting, arg_min(t.lat, (t.reported_at, t.line_id)) AS lat, arg_min(t.lon, (t.reported_at, t.line_id)) AS lon,
         CAST(count(*) AS BIGINT) AS reports, max(t.speed) AS max_speed_kn
  FROM reports JOIN track t USING (line_id) GROUP BY ALL),
zones AS (SELECT mmsi_a, mmsi_b, meeting, list_sort(list(DISTINCT s.zone_id)) AS zone_ids FROM reports JOIN snapshot s USING (line_id) GROUP BY ALL)
SELECT mmsi_a, mmsi_b, started_at, ended_at, lat, lon, reports, min_km, max_speed_kn, coalesce(zone_ids, []) AS zone_ids
FROM times JOIN places USING (mmsi_a, mmsi_b, meeting) LEFT JOIN zones USING (mmsi_a, mmsi_b, meeting)"""
