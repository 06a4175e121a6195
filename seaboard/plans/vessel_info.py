"""Jobs over the vessel-info JSON messages, and their links to positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaboard.functions.payloads import (
    decode_vessel_info_columns, epoch_text_to_timestamp, reject_vessel_info_columns, report_time,
)
from seaboard.functions.text import PLACEHOLDERS, is_digits, strip_text
from seaboard.operators.selection import oil_lng_segments
from seaboard.plans.positions import (
    DECODED_POSITIONS_CTE, decode_positions, latest_in_zones, match_zones, port_calls, position_lines_table, tracking_boxes,
)
from seaboard.plans.registry import WS
from seaboard.session import run_dir
from seaboard.sources.tables import read_table

VESSEL_INFO_COLUMNS = [
    "msg_id", "received_at", "imo", "name", "ship_type", "destination", "eta_text", "reported_at",
    "report_time", "speed_kn", "course_deg", "draught_m", "year", "gt", "gt_tons", "site_id", "pn",
    "direct_link", "sar", "ff", "vo",
]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed vessel-info rows of the payloads that are one JSON object (copies kept)."""
    return (decode_vessel_info_columns(messages, ["msg_id", "received_at"])
            .withColumns({
                "reported_at": epoch_text_to_timestamp(F.col("t")),
                "report_time": report_time(F.col("timestamp")),
                "gt_tons": F.when(is_digits(F.col("gt")), F.col("gt").try_cast("bigint")),
            })
            .select(*VESSEL_INFO_COLUMNS))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Payloads that are not exactly one JSON object, unchanged (copies kept)."""
    return reject_vessel_info_columns(messages, ["msg_id", "received_at"])


def messages_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vessel_info")


def parsed_messages(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per distinct msg_id whose payload is a JSON object."""
    return decode_messages(messages_table(spark, root)).dropDuplicates(["msg_id"])


def parse_vessel_info(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """One typed row per distinct msg_id whose payload is a JSON object.

    Payloads that are not one JSON object are saved to the ``quarantine``
    folder (a new run folder by default).
    """
    (rejected_messages(messages_table(spark, root)).dropDuplicates(["msg_id"])
     .write.parquet(quarantine or run_dir(spark, "vessel_info_rejects")))
    return parsed_messages(spark, root)


def vessel_info_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose payload is not one JSON object, such as truncated ones."""
    return rejected_messages(messages_table(spark, root)).dropDuplicates(["msg_id"])


def recency():
    """Ordering of messages: later reported_at first, missing times last, then larger msg_id."""
    return F.struct(F.col("reported_at").isNotNull(), F.col("reported_at"), F.col("msg_id"))


def latest_info_per_imo(info: DataFrame) -> DataFrame:
    """The most recent message per IMO (imo not null, '' or '0')."""
    cols = ["msg_id", "reported_at", "name", "ship_type", "destination", "eta_text", "speed_kn",
            "course_deg", "draught_m", "gt_tons"]
    return (info.filter(F.col("imo").isNotNull() & ~F.col("imo").isin("", "0"))
            .groupBy("imo").agg(F.max_by(F.struct(*cols), recency()).alias("_l"))
            .select("imo", "_l.*"))


def latest_vessel_info(spark: SparkSession, root: str) -> DataFrame:
    """Most recent vessel-info message per IMO number."""
    return latest_info_per_imo(parsed_messages(spark, root))


def with_identity(info: DataFrame) -> DataFrame:
    """Messages whose ``pn`` names an IMO and an MMSI ('imo-mmsi-hash'), with both split out."""
    parts = F.split(F.col("pn"), "-", -1)
    first, second = F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(2))
    ok = (F.size(parts) >= 3) & is_digits(first) & is_digits(second) & (first != "0")
    return (info.filter(F.coalesce(ok, F.lit(False)))
            .withColumns({"link_imo": first, "link_mmsi": second.try_cast("bigint")})
            .filter(F.col("link_mmsi").isNotNull()))


def mmsi_imo_links(spark: SparkSession, root: str) -> DataFrame:
    """MMSI to IMO links read from the identity field of vessel-info messages."""
    return (with_identity(parsed_messages(spark, root))
            .groupBy(F.col("link_mmsi").alias("mmsi"), F.col("link_imo").alias("imo"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("reported_at").alias("first_seen"),
                 F.max("reported_at").alias("last_seen")))


def vessel_types_by_mmsi(info: DataFrame) -> DataFrame:
    """Ship type of the most recent linked message per MMSI."""
    return (with_identity(info).groupBy(F.col("link_mmsi").alias("mmsi"))
            .agg(F.max_by(F.col("ship_type"), recency()).alias("ship_type")))


def tankers_in_zones(spark: SparkSession, root: str) -> DataFrame:
    """Oil and LNG carriers present in each zone, typed by their latest vessel-info message.

    Vessel types are one row per MMSI (bounded by the fleet), joined to the
    zone snapshot by a shuffle on mmsi after the snapshot is pre-aggregated
    per (zone, mmsi), so the hot shuttle vessel is a single row per zone.
    """
    types = (vessel_types_by_mmsi(parsed_messages(spark, root))
             .select("mmsi", F.explode(oil_lng_segments()).alias("segment")))
    snap = match_zones(decode_positions(position_lines_table(spark, root)), tracking_boxes(spark, root))
    per_vessel = snap.groupBy("zone_id", "zone", "mmsi").agg(F.count(F.lit(1)).alias("_n"))
    return (per_vessel.join(types, "mmsi").groupBy("zone_id", "zone", "segment")
            .agg(F.count(F.lit(1)).alias("vessels"), F.sum("_n").cast("bigint").alias("reports")))


def zone_ship_map(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """The ships now in the tracking zones (all, or those of the given names), each with what its latest message says.

    A name that no zone has is an error.
    """
    told = F.struct(F.col("link_imo").alias("imo"), "ship_type", "destination", "eta_text", "draught_m", F.col("reported_at").alias("message_at"))
    messages = (with_identity(parsed_messages(spark, root)).groupBy(F.col("link_mmsi").alias("mmsi"))
                .agg(F.max_by(told, recency()).alias("told")).select("mmsi", "told.*"))
    ships = latest_in_zones(spark, root, names).select("zone_id", "mmsi", "zone", F.col("reported_at").alias("position_at"),
                                                       "lat", "lon", "course", "speed", "name")
    return ships.join(messages, "mmsi", "left").select("zone_id", *[c for c in ships.columns if c != "zone_id"], *messages.columns[1:])


def destinations_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Vessels and tankers by latest reported destination."""
    latest = latest_vessel_info(spark, root).withColumn("destination", strip_text("destination"))
    d = F.col("destination")
    kept = latest.filter(d.isNotNull() & (d != "") & ~F.upper(d).isin(PLACEHOLDERS))
    tanker = F.col("ship_type").contains("Oil") | F.col("ship_type").contains("LNG")
    return kept.groupBy("destination").agg(F.count("imo").alias("vessels"),
                                            F.count(F.when(tanker, F.lit(1))).alias("tankers"))


# Reference SQL (DuckDB) for the vessel-info jobs.
def _text(key: str, out: str) -> str:
    return (f"CASE WHEN json_type(payload, '$.\"{key}\"') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN json_extract_string(payload, '$.\"{key}\"') END AS {out}")


def _typed(key: str, kinds: str, cast: str, out: str) -> str:
    return (f"CASE WHEN json_type(payload, '$.\"{key}\"') IN ({kinds}) "
            f"THEN CAST(json_extract(payload, '$.\"{key}\"') AS {cast}) END AS {out}")


PARSED_VESSEL_INFO_CTE = f"""
objects AS (SELECT DISTINCT msg_id, received_at, payload FROM vessel_info
            WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
fields AS (
  SELECT msg_id, received_at, {_text('imo', 'imo')}, {_text('name', 'name')}, {_text('type', 'ship_type')},
    {_text('dest', 'destination')}, {_text('etastamp', 'eta_text')}, {_text('t', 't')},
    {_text('timestamp', 'ts_text')},
    {_typed('ship_speed', "'DOUBLE', 'BIGINT', 'UBIGINT'", 'DOUBLE', 'speed_kn')},
    {_typed('ship_course', "'DOUBLE', 'BIGINT', 'UBIGINT'", 'DOUBLE', 'course_deg')},
    {_typed('draught', "'DOUBLE', 'BIGINT', 'UBIGINT'", 'DOUBLE', 'draught_m')},
    {_text('year', 'year')}, {_text('gt', 'gt')}, {_text('__id', 'site_id')}, {_text('pn', 'pn')},
    {_text('direct_link', 'direct_link')},
    {_typed('sar', "'BOOLEAN'", 'BOOLEAN', 'sar')}, {_typed('ff', "'BOOLEAN'", 'BOOLEAN', 'ff')},
    {_typed('vo', "'BIGINT', 'UBIGINT'", 'BIGINT', 'vo')}
  FROM objects),
info AS (
  SELECT msg_id, received_at, imo, name, ship_type, destination, eta_text,
    CASE WHEN regexp_full_match(t, '[0-9]+') THEN to_timestamp(CAST(t AS BIGINT)) END AS reported_at,
    CASE WHEN ends_with(ts_text, ' UTC') THEN try_strptime(ts_text, '%b %-d, %Y %H:%M UTC') END AS report_time,
    speed_kn, course_deg, draught_m, year, gt,
    CASE WHEN regexp_full_match(gt, '[0-9]+') THEN TRY_CAST(gt AS BIGINT) END AS gt_tons,
    site_id, pn, direct_link, sar, ff, vo
  FROM fields),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY imo ORDER BY reported_at DESC NULLS LAST, msg_id DESC) AS rn
    FROM info WHERE imo IS NOT NULL AND imo NOT IN ('', '0')) WHERE rn = 1),
links AS (
  SELECT *, string_split(pn, '-') AS parts FROM info),
linked AS (
  SELECT *, parts[1] AS link_imo, CAST(parts[2] AS BIGINT) AS link_mmsi FROM links
  WHERE len(parts) >= 3 AND regexp_full_match(parts[1], '[0-9]+') AND regexp_full_match(parts[2], '[0-9]+')
    AND parts[1] <> '0' AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL)"""

PARSE_VESSEL_INFO_SQL = f"WITH {PARSED_VESSEL_INFO_CTE} SELECT * FROM info"

VESSEL_INFO_REJECTS_SQL = """SELECT DISTINCT msg_id, received_at, payload FROM vessel_info
WHERE NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END"""

LATEST_VESSEL_INFO_SQL = f"""WITH {PARSED_VESSEL_INFO_CTE}
SELECT imo, msg_id, reported_at, name, ship_type, destination, eta_text, speed_kn, course_deg, draught_m, gt_tons
FROM latest"""

MMSI_IMO_LINKS_SQL = f"""WITH {PARSED_VESSEL_INFO_CTE}
SELECT link_mmsi AS mmsi, link_imo AS imo, CAST(count(DISTINCT msg_id) AS BIGINT) AS messages,
       min(reported_at) AS first_seen, max(reported_at) AS last_seen
FROM linked GROUP BY ALL"""

DESTINATIONS_BY_PORT_SQL = f"""WITH {PARSED_VESSEL_INFO_CTE},
d AS (SELECT *, regexp_replace(destination, '^{WS}+|{WS}+$', '', 'g') AS dest FROM latest)
SELECT dest AS destination, CAST(count(imo) AS BIGINT) AS vessels,
       CAST(count(*) FILTER (WHERE contains(ship_type, 'Oil') OR contains(ship_type, 'LNG')) AS BIGINT) AS tankers
FROM d WHERE dest IS NOT NULL AND dest <> '' AND upper(dest) NOT IN ('N/A', 'PREMIUM USERS ONLY')
GROUP BY dest"""

TANKERS_IN_ZONES_SQL = f"""WITH {PARSED_VESSEL_INFO_CTE}, {DECODED_POSITIONS_CTE},
typed AS (
  SELECT link_mmsi AS mmsi, ship_type FROM (
    SELECT *, row_number() OVER (PARTITION BY link_mmsi ORDER BY reported_at DESC NULLS LAST, msg_id DESC) AS rn
    FROM linked) WHERE rn = 1),
seg AS (SELECT mmsi, 'oil' AS segment FROM typed WHERE contains(ship_type, 'Oil')
        UNION ALL SELECT mmsi, 'lng' FROM typed WHERE contains(ship_type, 'LNG'))
SELECT s.zone_id, s.zone, g.segment, CAST(count(DISTINCT s.mmsi) AS BIGINT) AS vessels, CAST(count(*) AS BIGINT) AS reports
FROM snapshot s JOIN seg g ON g.mmsi = s.mmsi GROUP BY ALL"""


ZONE_SHIP_MAP_SQL = f"""WITH {PARSED_VESSEL_INFO_CTE}, {DECODED_POSITIONS_CTE},
told AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link_mmsi ORDER BY reported_at DESC NULLS LAST, msg_id DESC) AS rn FROM linked)
  WHERE rn = 1),
latest_positions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY reported_at DESC, line_id DESC) AS rn
    FROM positions WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) WHERE rn = 1)
SELECT b.zone_id, p.mmsi, b.zone, p.reported_at AS position_at, p.lat, p.lon, p.course, p.speed, p.name,
       t.link_imo AS imo, t.ship_type, t.destination, t.eta_text, t.draught_m, t.reported_at AS message_at
FROM latest_positions p JOIN boxes b ON p.lon BETWEEN b.min_lon AND b.max_lon AND p.lat BETWEEN b.min_lat AND b.max_lat
LEFT JOIN told t ON t.link_mmsi = p.mmsi"""


def zone_dwell_by_segment(spark: SparkSession, root: str, gap_hours: float = 6.0) -> DataFrame:
    """Dwell time of oil and LNG carriers' port calls per tracking zone and segment.

    Visits come from ``port_calls``; vessels are typed by their latest linked
    vessel-info message.  Dwell hours are continuous, so the quartiles come
    from a quantile sketch (rank error about 0.01%) rather than an exact
    per-value count; visits, vessels, mean and max are exact.
    """
    types = (vessel_types_by_mmsi(parsed_messages(spark, root))
             .select("mmsi", F.explode(oil_lng_segments()).alias("segment")))
    calls = port_calls(spark, root, gap_hours).join(types, "mmsi")
    q = F.percentile_approx("dwell_hours", [0.25, 0.5, 0.75], 10000)
    return (calls.groupBy("zone_id", "zone", "segment")
            .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("mmsi").alias("vessels"),
                 F.avg("dwell_hours").alias("mean_hours"), q.alias("_q"), F.max("dwell_hours").alias("max_hours"))
            .select("zone_id", "zone", "segment", "visits", "vessels", "mean_hours",
                    F.col("_q")[0].alias("p25_hours"), F.col("_q")[1].alias("p50_hours"),
                    F.col("_q")[2].alias("p75_hours"), "max_hours"))
