"""Jobs over the AIS position feed and the tracking zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaboard.functions.geo import utc_day
from seaboard.functions.payloads import decode_position_columns, is_missing_position, reject_position_columns
from seaboard.operators.visits import zone_visits
from seaboard.operators.zones import positions_in_zones, zone_boxes, zone_map_urls as _map_urls, zones_named
from seaboard.session import materialize, run_dir
from seaboard.sources.tables import read_table

POSITION_COLUMNS = ["line_id", "source", "reported_at", "received_at", "lat", "lon", "course", "speed",
                    "heading_raw", "mmsi", "name", "status_raw"]
SNAPSHOT_COLUMNS = ["zone_id", "zone", "line_id", "mmsi", "name", "reported_at", "lat", "lon", "course", "speed"]


_KEEP = ["line_id", "source", "reported_at", "received_at"]


def decode_positions(lines: DataFrame) -> DataFrame:
    """Decoded positions of the lines that parse (copies not yet removed)."""
    return decode_position_columns(lines, _KEEP).select(*POSITION_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not decode, with their field count (copies not yet removed)."""
    return reject_position_columns(lines, ["line_id", "received_at"])


def matched_positions(positions: DataFrame, boxes: DataFrame) -> DataFrame:
    """Decoded positions with each zone they lie in (copies not yet removed)."""
    return positions_in_zones(positions.filter(~is_missing_position(F.col("lat"), F.col("lon"))), boxes)


def match_zones(positions: DataFrame, boxes: DataFrame) -> DataFrame:
    """Zone snapshot rows of decoded positions: one per (line_id, zone_id)."""
    return matched_positions(positions, boxes).select(*SNAPSHOT_COLUMNS).dropDuplicates(["line_id", "zone_id"])


def position_lines_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "position_lines")


def tracking_boxes(spark: SparkSession, root: str) -> DataFrame:
    return zone_boxes(read_table(spark, root, "port_zones"))


def parse_position_lines(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed positions, one per distinct line_id whose line parses.

    Lines that do not parse are saved to the ``quarantine`` folder (a new run
    folder by default) for inspection and repair.
    """
    lines = position_lines_table(spark, root)
    rejected_lines(lines).dropDuplicates(["line_id"]).write.parquet(quarantine or run_dir(spark, "position_rejects"))
    return decode_positions(lines).dropDuplicates(["line_id"]).select(*POSITION_COLUMNS)


def position_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines that cannot be decoded, kept byte for byte with their field count."""
    return rejected_lines(position_lines_table(spark, root)).dropDuplicates(["line_id"])


def tracking_zone_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's corners normalised to min/max longitude and latitude."""
    return tracking_boxes(spark, root)


def zone_map_urls(spark: SparkSession, root: str, zoom: int = 9) -> DataFrame:
    """One bounding-box map request URL per zone."""
    return _map_urls(tracking_boxes(spark, root), zoom=zoom)


def zone_snapshot(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Every decoded position matched to the zones (all, or those of the given names) whose box contains it."""
    boxes = zones_named(tracking_boxes(spark, root), names)
    return match_zones(decode_positions(position_lines_table(spark, root)), boxes)


def _per_zone_vessel(snapshot: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate per (keys, mmsi) so a hot vessel collapses map-side."""
    return snapshot.groupBy(*keys, "mmsi").agg(F.count(F.lit(1)).alias("_n"),
                                              F.min("reported_at").alias("_first"),
                                              F.max("reported_at").alias("_last"))


def zone_vessel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reports and distinct vessels per zone over the whole period (all zones)."""
    boxes = tracking_boxes(spark, root)
    snap = match_zones(decode_positions(position_lines_table(spark, root)), boxes)
    per_zone = (_per_zone_vessel(snap, "zone_id").groupBy("zone_id")
                .agg(F.sum("_n").alias("reports"), F.count(F.lit(1)).alias("vessels"),
                     F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen")))
    return (boxes.select("zone_id", "zone").join(per_zone, "zone_id", "left")
            .select("zone_id", "zone", F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
                    F.coalesce("vessels", F.lit(0)).cast("bigint").alias("vessels"),
                    "first_seen", "last_seen"))


def zone_daily_presence(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vessels and reports per zone and UTC day."""
    snap = zone_snapshot(spark, root).withColumn("day", utc_day(F.col("reported_at")))
    return (_per_zone_vessel(snap, "zone_id", "zone", "day").groupBy("zone_id", "zone", "day")
            .agg(F.count(F.lit(1)).alias("vessels"), F.sum("_n").cast("bigint").alias("reports")))


def approx_zone_vessel_counts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact reports and a sketch estimate of distinct vessels per zone (all zones)."""
    boxes = tracking_boxes(spark, root)
    snap = match_zones(decode_positions(position_lines_table(spark, root)), boxes)
    per_zone = snap.groupBy("zone_id").agg(F.count(F.lit(1)).alias("reports"),
                                           F.approx_count_distinct("mmsi", rsd).alias("est"))
    return (boxes.select("zone_id", "zone").join(per_zone, "zone_id", "left")
            .select("zone_id", "zone", F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
                    F.coalesce("est", F.lit(0)).cast("double").alias("vessels_estimate")))


def in_range(positions: DataFrame) -> DataFrame:
    """Positions whose latitude and longitude exist."""
    return positions.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))


def valid_positions(spark: SparkSession, root: str) -> DataFrame:
    """Decoded positions at places that exist (copies kept)."""
    return in_range(decode_positions(position_lines_table(spark, root)))


def latest_valid_positions(positions: DataFrame) -> DataFrame:
    """Each vessel's most recent in-range position (ties: larger line_id)."""
    valid = in_range(positions)
    latest = F.max_by(F.struct("line_id", "reported_at", "lat", "lon", "course", "speed", "name"),
                      F.struct("reported_at", "line_id"))
    return valid.groupBy("mmsi").agg(latest.alias("_l")).select("mmsi", "_l.*")


def latest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each vessel's most recent valid decoded position."""
    return latest_valid_positions(decode_positions(position_lines_table(spark, root)))


def latest_in_zones(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Latest positions with each zone (of all, or of the given names) that they lie in."""
    return positions_in_zones(latest_positions(spark, root), zones_named(tracking_boxes(spark, root), names))


def latest_zone_presence(spark: SparkSession, root: str) -> DataFrame:
    """Vessels whose latest known position lies inside each zone."""
    return (latest_in_zones(spark, root)
            .select("zone_id", "zone", "mmsi", "reported_at", "lat", "lon", "name"))


# Reference SQL (DuckDB) for the position jobs.
DECODED_POSITIONS_CTE = r"""
split_lines AS (
  SELECT line_id, source, reported_at, received_at, line,
         string_split(regexp_replace(line, '[\r\n]+$', ''), chr(9)) AS f
  FROM position_lines),
checked AS (
  SELECT *, len(f) = 8
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS BIGINT) IS NOT NULL AS ok
  FROM split_lines),
positions AS (
  SELECT DISTINCT line_id, source, reported_at, received_at,
    CAST(f[1] AS BIGINT)::DOUBLE / 600000.0::DOUBLE AS lat, CAST(f[2] AS BIGINT)::DOUBLE / 600000.0::DOUBLE AS lon,
    CAST(f[3] AS BIGINT)::DOUBLE / 10.0::DOUBLE AS course, CAST(f[4] AS BIGINT)::DOUBLE / 10.0::DOUBLE AS speed,
    f[5] AS heading_raw, CAST(f[6] AS BIGINT) AS mmsi, f[7] AS name, f[8] AS status_raw
  FROM checked WHERE ok),
boxes AS (
  SELECT zone_id, zone, least(x1, x2) AS min_lon, least(y1, y2) AS min_lat,
         greatest(x1, x2) AS max_lon, greatest(y1, y2) AS max_lat
  FROM port_zones),
snapshot AS (
  SELECT DISTINCT b.zone_id, b.zone, p.line_id, p.mmsi, p.name, p.reported_at, p.lat, p.lon, p.course, p.speed
  FROM positions p JOIN boxes b
    ON p.lon BETWEEN b.min_lon AND b.max_lon AND p.lat BETWEEN b.min_lat AND b.max_lat
  WHERE NOT (p.lat = 91 OR p.lon = 181))"""

PARSE_POSITION_LINES_SQL = f"WITH {DECODED_POSITIONS_CTE} SELECT * FROM positions"

POSITION_LINE_REJECTS_SQL = f"""WITH {DECODED_POSITIONS_CTE}
SELECT DISTINCT line_id, received_at, line, CAST(len(f) AS BIGINT) AS fields FROM checked WHERE NOT ok"""

TRACKING_ZONE_BOXES_SQL = f"WITH {DECODED_POSITIONS_CTE} SELECT * FROM boxes"

ZONE_SNAPSHOT_SQL = f"WITH {DECODED_POSITIONS_CTE} SELECT * FROM snapshot"

ZONE_VESSEL_COUNTS_SQL = f"""WITH {DECODED_POSITIONS_CTE}
SELECT b.zone_id, b.zone, CAST(count(s.line_id) AS BIGINT) AS reports, CAST(count(DISTINCT s.mmsi) AS BIGINT) AS vessels,
       min(s.reported_at) AS first_seen, max(s.reported_at) AS last_seen
FROM boxes b LEFT JOIN snapshot s ON s.zone_id = b.zone_id GROUP BY b.zone_id, b.zone"""

ZONE_DAILY_PRESENCE_SQL = f"""WITH {DECODED_POSITIONS_CTE}
SELECT zone_id, zone, CAST(reported_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(DISTINCT mmsi) AS BIGINT) AS vessels, CAST(count(*) AS BIGINT) AS reports
FROM snapshot GROUP BY ALL"""

LATEST_POSITIONS_SQL = f"""WITH {DECODED_POSITIONS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY reported_at DESC, line_id DESC) AS rn
           FROM positions WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
SELECT mmsi, line_id, reported_at, lat, lon, course, speed, name FROM ranked WHERE rn = 1"""

LATEST_ZONE_PRESENCE_SQL = f"""WITH {DECODED_POSITIONS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY reported_at DESC, line_id DESC) AS rn
           FROM positions WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
SELECT b.zone_id, b.zone, r.mmsi, r.reported_at, r.lat, r.lon, r.name
FROM ranked r JOIN boxes b ON r.lon BETWEEN b.min_lon AND b.max_lon AND r.lat BETWEEN b.min_lat AND b.max_lat
WHERE r.rn = 1"""

ZONE_MAP_URLS_SQL = f"""WITH {DECODED_POSITIONS_CTE}
SELECT zone_id, zone, 'https://map.example/map/get_data_json/sw_x:' || regexp_replace(CAST(min_lon AS VARCHAR), '\\.0$', '')
  || '/sw_y:' || regexp_replace(CAST(min_lat AS VARCHAR), '\\.0$', '')
  || '/ne_x:' || regexp_replace(CAST(max_lon AS VARCHAR), '\\.0$', '')
  || '/ne_y:' || regexp_replace(CAST(max_lat AS VARCHAR), '\\.0$', '') || '/zoom:9/station:0' AS url
FROM boxes"""


def port_calls(spark: SparkSession, root: str, gap_hours: float = 6.0) -> DataFrame:
    """Visits of each vessel to each tracking zone: arrival, departure, reports and dwell hours."""
    # Visits are found in several passes over the reports, so the feed is decoded once and its matches are saved.
    reports = zone_snapshot(spark, root).select("zone_id", "zone", "mmsi", "line_id", "reported_at")
    return zone_visits(materialize(reports, run_dir(spark, "port_calls")), gap_hours)


PORT_CALLS_SQL = f"""WITH {DECODED_POSITIONS_CTE},
gaps AS (
  SELECT *, lag(reported_at) OVER (PARTITION BY zone_id, mmsi ORDER BY reported_at, line_id) AS prev FROM snapshot),
flagged AS (
  SELECT *, CASE WHEN prev IS NULL OR reported_at - prev > INTERVAL 6 HOUR THEN 1 ELSE 0 END AS start FROM gaps),
numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY zone_id, mmsi ORDER BY reported_at, line_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM flagged)
SELECT zone_id, zone, mmsi, CAST(visit AS BIGINT) AS visit, min(reported_at) AS arrived_at,
       max(reported_at) AS departed_at, CAST(count(*) AS BIGINT) AS reports,
       (epoch_us(max(reported_at)) - epoch_us(min(reported_at))) / 3600000000.0 AS dwell_hours
FROM numbered GROUP BY zone_id, zone, mmsi, visit"""
