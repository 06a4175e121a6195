"""What ships do between the tracking zones: announced and actual arrivals, trade flows, cargo transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seaboard.functions.geo import utc_day
from seaboard.functions.payloads import eta_near
from seaboard.functions.text import strip_text
from seaboard.operators.selection import oil_lng_segments
from seaboard.operators.sequences import with_next, with_previous
from seaboard.operators.zones import in_box, positions_in_zones
from seaboard.plans.capacity import tanker_barrel_capacity
from seaboard.plans.details import CLEANED_DETAILS_CTE
from seaboard.plans.positions import DECODED_POSITIONS_CTE, decode_positions, match_zones, position_lines_table, tracking_boxes
from seaboard.plans.registry import WS
from seaboard.plans.vessel_info import PARSED_VESSEL_INFO_CTE, parsed_messages, recency, with_identity
from seaboard.session import materialize, run_dir
from seaboard.sources.tables import read_table

_HOUR_US = 3_600_000_000


def _save(df: DataFrame, job: str) -> DataFrame:
    return materialize(df, run_dir(df.sparkSession, job))


def linked_messages(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Messages whose identity names a vessel, saved: ``msg_id``, ``mmsi``, ``imo`` and the given columns."""
    linked = with_identity(parsed_messages(spark, root))
    return _save(linked.select("msg_id", F.col("link_mmsi").alias("mmsi"), F.col("link_imo").alias("imo"), *columns), "messages")


def tankers(messages: DataFrame, *columns: str) -> DataFrame:
    """Oil and LNG carriers by their latest message: ``mmsi``, ``imo``, ``segments`` and the given columns of that message."""
    latest = F.max_by(F.struct("imo", oil_lng_segments().alias("segments"), *columns), recency()).alias("latest")
    return messages.groupBy("mmsi").agg(latest).select("mmsi", "latest.*").where(F.size("segments") > 0)


def named_zones(spark: SparkSession, root: str) -> DataFrame:
    """The names by which messages refer to tracking zones, stripped and in capitals, each once for a zone."""
    details = read_table(spark, root, "zone_details").select("zone_id", "kind", F.explode("destinations").alias("name"))
    names = details.select("zone_id", "kind", F.upper(strip_text("name")).alias("named")).where("named <> ''").distinct()
    return names.join(read_table(spark, root, "port_zones").select("zone_id", "zone"), "zone_id")


def _bound_for(messages: DataFrame, zones: DataFrame) -> DataFrame:
    """Messages with each zone that their destination names."""
    return messages.withColumn("named", F.upper(strip_text("destination"))).join(zones, "named").drop("named")


def zone_entries(spark: SparkSession, root: str) -> DataFrame:
    """Times at which vessels enter tracking zones: positions inside a zone whose preceding position lies outside, or which have none."""
    valid = (decode_positions(position_lines_table(spark, root)).where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
             .select("mmsi", "reported_at", "line_id", "lat", "lon"))
    # A repeated delivery follows its own copy, so it enters nothing and need not be removed.
    track = with_previous(_save(valid, "track"), "mmsi", ["reported_at", "line_id"], ["lat", "lon"])
    stayed = F.coalesce(in_box("previous.lon", "previous.lat"), F.lit(False))
    return positions_in_zones(track, tracking_boxes(spark, root)).where(~stayed).select("zone_id", "mmsi", "reported_at")


def destination_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """For each reported destination that names a tracking zone: whether and when the vessel next enters that zone."""
    return _arrivals(spark, root).drop("eta_text")


def _arrivals(spark: SparkSession, root: str) -> DataFrame:
    messages = linked_messages(spark, root, "destination", "reported_at", "eta_text").where("reported_at is not null").drop("imo")
    bound = _save(_bound_for(messages, named_zones(spark, root)), "destinations")
    entries = _save(zone_entries(spark, root).join(bound.select("mmsi", "zone_id").distinct(), ["mmsi", "zone_id"], "left_semi"), "entries")
    found = with_next(bound, entries, ["mmsi", "zone_id"], "reported_at")
    return found.select("msg_id", "zone_id", "zone", "kind", "mmsi", "destination", "reported_at",
                        F.col("next").isNotNull().alias("arrived"), F.col("next.reported_at").alias("arrived_at"), "eta_text")


def eta_reliability(spark: SparkSession, root: str) -> DataFrame:
    """How far reported ETAs can be trusted: arrivals and error per tracking zone and days ahead.

    The median keeps one counter per distinct error of a zone and lead, in hours with fractions.
    """
    hours = lambda a, b: (F.unix_micros(a) - F.unix_micros(b)) / F.lit(float(_HOUR_US))
    forecasts = _arrivals(spark, root).withColumn("eta", eta_near(F.col("eta_text"), F.col("reported_at"))).where("eta is not null")
    error = hours("arrived_at", "eta")
    return (forecasts.groupBy("zone_id", F.floor(hours("eta", "reported_at") / 24).cast("bigint").alias("lead_days"), "zone", "kind")
            .agg(F.count(F.lit(1)).alias("forecasts"), F.count("arrived_at").alias("arrived"), F.median(error).alias("median_error_h"),
                 (F.count(F.when(error.between(-24, 24), 1)) / F.count(F.lit(1))).alias("within_day")))


def cargo_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Where oil and LNG carriers probably loaded or discharged: draught changes with the zones visited in between.

    Two successive messages bound an interval.  Each report inside a zone
    looks up the first message after it, and so its interval, however long
    that is; only reports at the very time of a message also belong to the
    interval that ends there.
    """
    linked = linked_messages(spark, root, "reported_at", "draught_m", "ship_type")
    carriers = _save(tankers(linked).select("mmsi"), "tankers")
    measured = linked.where("reported_at is not null and draught_m is not null").join(carriers, "mmsi", "left_semi")
    steps = _save(with_previous(measured, "mmsi", ["reported_at", "msg_id"], ["reported_at", "draught_m"])
                  .select("mmsi", "reported_at", "msg_id", "draught_m", "previous"), "draughts")
    inside = match_zones(decode_positions(position_lines_table(spark, root)), tracking_boxes(spark, root)).select("mmsi", "reported_at", "zone_id", "zone")
    inside = _save(inside.join(carriers, "mmsi", "left_semi"), "reports")

    between = with_next(inside, steps, ["mmsi"], "reported_at").select("mmsi", "zone_id", "zone", "next.*")
    at_end = inside.join(steps, ["mmsi", "reported_at"]).select(between.columns)
    changed = F.col("draught_m") != F.col("previous.draught_m")
    keys = ["msg_id", "zone_id", "zone", "mmsi", F.when(F.col("draught_m") > F.col("previous.draught_m"), "load").otherwise("discharge").alias("transfer"),
            F.col("previous.draught_m").alias("draught_before"), F.col("draught_m").alias("draught_after"),
            F.col("previous.reported_at").alias("from_time"), F.col("reported_at").alias("to_time")]
    return between.union(at_end).where(changed).groupBy(*keys).agg(F.count(F.lit(1)).alias("reports"))


def tanker_trade_flows(spark: SparkSession, root: str) -> DataFrame:
    """Oil and LNG trade between tracking zones: voyages, vessels, travel time and capacity per origin, destination and month.

    A voyage leads from each zone that a vessel's report lies in, but not its
    next report in any zone, to each zone of which the reverse holds.
    """
    carriers = tankers(linked_messages(spark, root, "reported_at", "ship_type")).join(tanker_barrel_capacity(spark, root).select("imo", "barrels"), "imo", "left")
    carriers = _save(carriers.select("mmsi", "segments", "barrels"), "tankers")
    inside = match_zones(decode_positions(position_lines_table(spark, root)), tracking_boxes(spark, root))
    stops = (inside.join(carriers, "mmsi", "left_semi").groupBy("mmsi", "reported_at", "line_id")
             .agg(F.collect_set("zone_id").alias("zones")))  # zones that overlap at one place
    moves = with_previous(_save(stops, "stops"), "mmsi", ["reported_at", "line_id"], ["reported_at", "zones"])
    voyages = (moves.withColumn("to_zone_id", F.explode(F.array_except("zones", "previous.zones")))
               .withColumn("from_zone_id", F.explode(F.array_except("previous.zones", "zones"))))
    per_vessel = (voyages.groupBy("from_zone_id", "to_zone_id", F.trunc(utc_day(F.col("reported_at")), "month").alias("month"), "mmsi")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(F.unix_micros("reported_at") - F.unix_micros("previous.reported_at")).alias("us")))
    flows = (per_vessel.join(carriers, "mmsi").withColumn("segment", F.explode("segments"))
             .groupBy("from_zone_id", "to_zone_id", "segment", "month")
             .agg(F.sum("n").alias("voyages"), F.count(F.lit(1)).alias("vessels"), (F.sum("us") / F.sum("n") / _HOUR_US).alias("mean_hours"),
                  F.sum(F.col("n") * F.col("barrels")).alias("barrels")))
    names = read_table(spark, root, "port_zones")
    return (flows.join(names.select(F.col("zone_id").alias("from_zone_id"), F.col("zone").alias("from_zone")), "from_zone_id")
            .join(names.select(F.col("zone_id").alias("to_zone_id"), F.col("zone").alias("to_zone")), "to_zone_id")
            .select("from_zone_id", "to_zone_id", "segment", "month", "from_zone", "to_zone", "voyages", "vessels", "mean_hours", "barrels"))


def expected_tanker_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Oil and LNG carriers, and their capacity, due in each tracking zone per day, by latest reported destination and ETA."""
    carriers = tankers(linked_messages(spark, root, "reported_at", "ship_type", "destination", "eta_text"), "reported_at", "destination", "eta_text")
    due = _bound_for(carriers, named_zones(spark, root)).withColumn("due_on", utc_day(eta_near(F.col("eta_text"), F.col("reported_at"))))
    return (due.join(tanker_barrel_capacity(spark, root).select("imo", "barrels"), "imo", "left").withColumn("segment", F.explode("segments"))
            .groupBy("zone_id", "due_on", "segment", "zone", "kind")
            .agg(F.count(F.lit(1)).alias("vessels"), F.sum("barrels").alias("barrels")))


def cargo_afloat(spark: SparkSession, root: str) -> DataFrame:
    """Barrels on board of oil and LNG carriers per day, by their draughts between the least and the greatest reported.

    Every vessel counts from its first message on, with the latest value of
    each day.  Only changes from one of its days to the next are summed, so no
    vessel is repeated for days without a message.
    """
    linked = linked_messages(spark, root, "reported_at", "draught_m", "ship_type")
    measured = linked.where("reported_at is not null and draught_m is not null").withColumn("day", utc_day(F.col("reported_at")))
    ranges = measured.groupBy("mmsi").agg(F.min("draught_m").alias("least"), F.max("draught_m").alias("greatest")).where("least < greatest")
    barrels = tanker_barrel_capacity(spark, root).select("imo", "barrels").where("barrels is not null")
    carriers = tankers(linked).join(barrels, "imo").join(ranges, "mmsi")
    daily = measured.groupBy("mmsi", "day").agg(F.max_by("draught_m", F.struct("reported_at", "msg_id")).alias("draught_m")).join(carriers, "mmsi")
    # Fixed-point numbers, as sums of changes would gather rounding errors.
    daily = daily.withColumn("cargo", (F.col("barrels") * (F.col("draught_m") - F.col("least")) / (F.col("greatest") - F.col("least"))).cast("decimal(28,12)"))
    before = F.lag("cargo").over(Window.partitionBy("mmsi").orderBy("day"))
    changes = _save(daily.select("day", "segments", before.isNull().cast("int").alias("new"), (F.col("cargo") - F.coalesce(before, F.lit(0))).alias("more")), "cargo")
    known = changes.select("day").distinct().withColumn("segment", F.explode(F.array(F.lit("oil"), F.lit("lng"))))
    steps = changes.withColumn("segment", F.explode("segments")).groupBy("segment", "day").agg(F.sum("new").alias("new"), F.sum("more").alias("more"))
    so_far = Window.partitionBy("segment").orderBy("day")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    return known.join(steps, ["segment", "day"], "left").select("segment", "day", total("new").cast("bigint").alias("vessels"), total("more").cast("double").alias("barrels"))


# Reference SQL (DuckDB) for the voyage jobs.
_TANKERS_CTE = f"""{PARSED_VESSEL_INFO_CTE}, {CLEANED_DETAILS_CTE},
typing AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY link_mmsi ORDER BY reported_at DESC NULLS LAST, msg_id DESC) AS rn FROM linked)
  WHERE rn = 1),
tankers AS (
  SELECT t.link_mmsi AS mmsi, s.segment, t.reported_at, t.destination, t.eta_text, c.deadweight * 1.0 / 0.85 * 6.28981 AS barrels
  FROM typing t JOIN (VALUES ('oil', 'Oil'), ('lng', 'LNG')) s(segment, word) ON contains(t.ship_type, s.word)
  LEFT JOIN cleaned c ON c.imo = t.link_imo)"""

_NAMED_ZONES_CTE = f"""
named_zones AS (
  SELECT DISTINCT p.zone_id, p.zone, d.kind, upper(regexp_replace(d.name, '^{WS}+|{WS}+$', '', 'g')) AS named
  FROM (SELECT zone_id, kind, unnest(destinations) AS name FROM zone_details) d JOIN port_zones p ON p.zone_id = d.zone_id)"""


def _names_zone(message: str) -> str:
    return f"n.named <> '' AND n.named = upper(regexp_replace({message}.destination, '^{WS}+|{WS}+$', '', 'g'))"


def _eta(message: str) -> str:
    tries = ", ".join(f"try_strptime({message}.eta_text || ' ' || (year({message}.reported_at AT TIME ZONE 'UTC') + {k}), '%b %-d, %H:%M %Y')" for k in (-1, 0, 1))
    return (f"list_sort(list_transform(list_filter([{tries}], lambda tried: tried IS NOT NULL), "
            f"lambda tried: {{'off': abs(epoch_us(tried) - epoch_us({message}.reported_at)), 'eta': tried}}))[1].eta")


_ARRIVALS_CTE = f"""{DECODED_POSITIONS_CTE}, {PARSED_VESSEL_INFO_CTE}, {_NAMED_ZONES_CTE},
track AS (
  SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM positions WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  WINDOW w AS (PARTITION BY mmsi ORDER BY reported_at, line_id)),
entries AS (
  SELECT b.zone_id, t.mmsi, t.reported_at
  FROM track t JOIN boxes b ON t.lon BETWEEN b.min_lon AND b.max_lon AND t.lat BETWEEN b.min_lat AND b.max_lat
  WHERE NOT coalesce(lon0 BETWEEN b.min_lon AND b.max_lon AND lat0 BETWEEN b.min_lat AND b.max_lat, false)),
bound AS (
  SELECT m.msg_id, n.zone_id, n.zone, n.kind, m.link_mmsi AS mmsi, m.destination, m.reported_at, m.eta_text
  FROM linked m JOIN named_zones n ON {_names_zone('m')} WHERE m.reported_at IS NOT NULL),
arrivals AS (
  SELECT b.*, e.reported_at AS arrived_at
  FROM bound b ASOF LEFT JOIN entries e ON e.mmsi = b.mmsi AND e.zone_id = b.zone_id AND b.reported_at < e.reported_at)"""

DESTINATION_ARRIVALS_SQL = f"""WITH {_ARRIVALS_CTE}
SELECT msg_id, zone_id, zone, kind, mmsi, destination, reported_at, arrived_at IS NOT NULL AS arrived, arrived_at FROM arrivals"""

ETA_RELIABILITY_SQL = f"""WITH {_ARRIVALS_CTE},
forecasts AS (SELECT *, {_eta('a')} AS eta FROM arrivals a),
errors AS (
  SELECT *, CAST(floor((epoch_us(eta) - epoch_us(reported_at)) / 86400000000.0) AS BIGINT) AS lead_days,
         (epoch_us(arrived_at) - epoch_us(eta)) / 3600000000.0 AS error FROM forecasts WHERE eta IS NOT NULL)
SELECT zone_id, lead_days, zone, kind, CAST(count(*) AS BIGINT) AS forecasts, CAST(count(arrived_at) AS BIGINT) AS arrived,
       median(error) AS median_error_h, count(*) FILTER (WHERE error BETWEEN -24 AND 24) / count(*) AS within_day
FROM errors GROUP BY ALL"""

CARGO_TRANSFERS_SQL = f"""WITH {DECODED_POSITIONS_CTE}, {_TANKERS_CTE},
steps AS (
  SELECT msg_id, link_mmsi AS mmsi, reported_at, draught_m, lag(reported_at) OVER w AS from_time, lag(draught_m) OVER w AS draught_before
  FROM linked WHERE reported_at IS NOT NULL AND draught_m IS NOT NULL AND link_mmsi IN (SELECT mmsi FROM tankers)
  WINDOW w AS (PARTITION BY link_mmsi ORDER BY reported_at, msg_id))
SELECT m.msg_id, s.zone_id, s.zone, m.mmsi, CASE WHEN draught_m > draught_before THEN 'load' ELSE 'discharge' END AS transfer,
       draught_before, draught_m AS draught_after, from_time, m.reported_at AS to_time, CAST(count(*) AS BIGINT) AS reports
FROM steps m JOIN snapshot s ON s.mmsi = m.mmsi AND s.reported_at BETWEEN m.from_time AND m.reported_at
WHERE draught_m <> draught_before GROUP BY ALL"""

TANKER_TRADE_FLOWS_SQL = f"""WITH {DECODED_POSITIONS_CTE}, {_TANKERS_CTE},
stops AS (SELECT mmsi, reported_at, line_id, list(zone_id) AS zones FROM snapshot GROUP BY ALL),
moves AS (
  SELECT *, lag(zones) OVER w AS zones0, lag(reported_at) OVER w AS from_time
  FROM stops WINDOW w AS (PARTITION BY mmsi ORDER BY reported_at, line_id)),
departures AS (SELECT *, unnest(list_filter(zones0, lambda z: NOT list_contains(zones, z))) AS from_zone_id FROM moves),
voyages AS (SELECT *, unnest(list_filter(zones, lambda z: NOT list_contains(zones0, z))) AS to_zone_id FROM departures)
SELECT v.from_zone_id, v.to_zone_id, t.segment, CAST(date_trunc('month', v.reported_at AT TIME ZONE 'UTC') AS DATE) AS month,
       f.zone AS from_zone, z.zone AS to_zone, CAST(count(*) AS BIGINT) AS voyages, CAST(count(DISTINCT v.mmsi) AS BIGINT) AS vessels,
       avg((epoch_us(v.reported_at) - epoch_us(v.from_time)) / 3600000000.0) AS mean_hours, sum(t.barrels) AS barrels
FROM voyages v JOIN tankers t ON t.mmsi = v.mmsi JOIN port_zones f ON f.zone_id = v.from_zone_id JOIN port_zones z ON z.zone_id = v.to_zone_id
GROUP BY ALL"""

EXPECTED_TANKER_ARRIVALS_SQL = f"""WITH {_TANKERS_CTE}, {_NAMED_ZONES_CTE}
SELECT n.zone_id, CAST({_eta('t')} AS DATE) AS due_on, t.segment, n.zone, n.kind, CAST(count(*) AS BIGINT) AS vessels, sum(t.barrels) AS barrels
FROM tankers t JOIN named_zones n ON {_names_zone('t')} GROUP BY ALL"""

CARGO_AFLOAT_SQL = f"""WITH {_TANKERS_CTE},
measured AS (
  SELECT link_mmsi AS mmsi, msg_id, reported_at, draught_m, CAST(reported_at AT TIME ZONE 'UTC' AS DATE) AS day,
         min(draught_m) OVER w AS least, max(draught_m) OVER w AS greatest
  FROM linked WHERE reported_at IS NOT NULL AND draught_m IS NOT NULL WINDOW w AS (PARTITION BY link_mmsi)),
cargo AS (
  SELECT m.*, t.segment, t.barrels * (draught_m - least) / (greatest - least) AS cargo
  FROM measured m JOIN tankers t ON t.mmsi = m.mmsi WHERE least < greatest AND t.barrels IS NOT NULL),
grid AS (SELECT segment, day FROM (SELECT DISTINCT day FROM cargo), (VALUES ('oil'), ('lng')) s(segment)),
on_board AS (
  SELECT g.segment, g.day, c.mmsi, arg_max(c.cargo, (c.reported_at, c.msg_id)) AS cargo
  FROM grid g JOIN cargo c ON c.segment = g.segment AND c.day <= g.day GROUP BY ALL)
SELECT g.segment, g.day, CAST(count(l.mmsi) AS BIGINT) AS vessels, coalesce(sum(l.cargo), 0.0::DOUBLE) AS barrels
FROM grid g LEFT JOIN on_board l ON l.segment = g.segment AND l.day = g.day GROUP BY g.segment, g.day"""
