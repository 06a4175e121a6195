"""Deadweight fits and cargo-capacity estimates over the cleaned fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaboard.functions.geo import utc_day
from seaboard.functions.measures import CARGO_GRADES, dwt_to_barrels, tonnes_to_barrels
from seaboard.operators.aggregates import with_stats
from seaboard.operators.selection import oil_lng_segments
from seaboard.plans.details import CLEANED_DETAILS_CTE, cleaned_details
from seaboard.plans.positions import (
    DECODED_POSITIONS_CTE, decode_positions, matched_positions, position_lines_table, tracking_boxes,
)
from seaboard.plans.vessel_info import PARSED_VESSEL_INFO_CTE, parsed_messages, recency, with_identity
from seaboard.session import run_dir
from seaboard.sources.tables import read_table


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return cleaned_details(read_table(spark, root, "detail_rows"), work=run_dir(spark, "cleaned_details"))


def fit_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares of ``y = intercept + slope * x``: one row (n, slope, intercept, r2).

    Computed from single-pass moments, so it is one partial aggregate.
    With fewer than two distinct ``x`` the line is undefined (nulls); ``r2``
    is also null when all ``y`` are equal.
    """
    train = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    m = train.agg(F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("cxy"),
                  F.var_pop(x).alias("vx"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
                  F.corr(x, y).alias("r"), F.min(x).alias("x0"), F.max(x).alias("x1"),
                  F.min(y).alias("y0"), F.max(y).alias("y1"))
    defined = F.col("x0") < F.col("x1")
    slope = F.when(defined, F.col("cxy") / F.col("vx"))
    return m.select(
        "n", slope.alias("slope"),
        F.when(defined, F.col("my") - F.col("cxy") / F.col("vx") * F.col("mx")).alias("intercept"),
        F.when(defined & (F.col("y0") < F.col("y1")), F.col("r") * F.col("r")).alias("r2"))


def deadweight_from_gt_fit(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line fit of deadweight on gross tonnage over the cleaned fleet."""
    return fit_line(_cleaned(spark, root), "gross_tonnage", "deadweight")


def deadweight_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned vessels with missing deadweight filled from the fitted line."""
    cleaned = _cleaned(spark, root)
    fit = fit_line(cleaned, "gross_tonnage", "deadweight").select("slope", "intercept")
    estimate = F.col("intercept") + F.col("slope") * F.col("gross_tonnage")
    return (with_stats(cleaned, fit)
            .select("imo", "gross_tonnage", "deadweight",
                    F.coalesce(F.col("deadweight"), estimate).alias("deadweight_filled"),
                    (F.col("deadweight").isNull() & estimate.isNotNull()).alias("estimated")))


def tanker_barrel_capacity(spark: SparkSession, root: str, density: float = 0.85,
                           cargo_fraction: float = 1.0) -> DataFrame:
    """Oil cargo capacity in barrels from deadweight, density and cargo fraction."""
    dw = F.col("deadweight")
    return (_cleaned(spark, root).filter(dw.isNotNull())
            .select("imo", "deadweight", (dw * F.lit(cargo_fraction)).alias("cargo_tonnes"),
                    dwt_to_barrels(dw, density, cargo_fraction).alias("barrels")))


def barrels_by_cargo_grade(spark: SparkSession, root: str, cargo_fraction: float = 0.8) -> DataFrame:
    """Cargo capacity in barrels for a light and a heavy grade, per cleaned vessel."""
    grades = F.array(*[F.struct(F.lit(g).alias("grade"), F.lit(f).alias("factor")) for g, f in CARGO_GRADES])
    dw = F.col("deadweight")
    return (_cleaned(spark, root).filter(dw.isNotNull())
            .select("imo", (dw * F.lit(cargo_fraction)).alias("cargo_tonnes"), F.explode(grades).alias("_g"))
            .select("imo", "_g.grade", F.col("_g.factor").cast("double").alias("factor"), "cargo_tonnes",
                    tonnes_to_barrels(F.col("cargo_tonnes"), F.col("_g.factor")).alias("barrels")))


# Reference SQL (DuckDB) for the capacity jobs, over the cleaned-details CTE.

_FIT = """fit AS (
  SELECT count(*) AS n, covar_pop(deadweight, gross_tonnage) AS cxy, var_pop(gross_tonnage) AS vx,
         avg(gross_tonnage) AS mx, avg(deadweight) AS my, corr(deadweight, gross_tonnage) AS r,
         min(gross_tonnage) < max(gross_tonnage) AS defined, min(deadweight) < max(deadweight) AS varied
  FROM cleaned WHERE gross_tonnage IS NOT NULL AND deadweight IS NOT NULL),
line AS (
  SELECT CAST(n AS BIGINT) AS n, CASE WHEN defined THEN cxy / vx END AS slope,
         CASE WHEN defined THEN my - cxy / vx * mx END AS intercept,
         CASE WHEN defined AND varied THEN r * r END AS r2
  FROM fit)"""

DEADWEIGHT_FROM_GT_FIT_SQL = f"WITH {CLEANED_DETAILS_CTE},\n{_FIT}\nSELECT * FROM line"

DEADWEIGHT_ESTIMATES_SQL = f"""WITH {CLEANED_DETAILS_CTE},
{_FIT}
SELECT imo, gross_tonnage, deadweight,
  coalesce(deadweight, intercept + slope * gross_tonnage) AS deadweight_filled,
  deadweight IS NULL AND (intercept + slope * gross_tonnage) IS NOT NULL AS estimated
FROM cleaned, line"""

TANKER_BARREL_CAPACITY_SQL = f"""WITH {CLEANED_DETAILS_CTE}
SELECT imo, deadweight, deadweight * 1.0 AS cargo_tonnes, deadweight * 1.0 / 0.85 * 6.28981 AS barrels
FROM cleaned WHERE deadweight IS NOT NULL"""

BARRELS_BY_CARGO_GRADE_SQL = f"""WITH {CLEANED_DETAILS_CTE}
SELECT imo, g.grade, g.factor, deadweight * 0.8 AS cargo_tonnes, deadweight * 0.8 / g.factor AS barrels
FROM cleaned, (VALUES ('gasoline', 0.11::DOUBLE), ('fuel_oil', 0.16::DOUBLE)) g(grade, factor)
WHERE deadweight IS NOT NULL"""


def zone_cargo_capacity(spark: SparkSession, root: str, density: float = 0.85,
                        cargo_fraction: float = 1.0) -> DataFrame:
    """Tanker cargo capacity present in each tracking zone per UTC day.

    A vessel seen in a zone on a day counts once.  Its type and IMO come from
    its latest linked vessel-info message; its deadweight from the cleaned
    detail table.  Each side is one row per vessel before the joins, so the
    per-day presence rows are the only large input.
    """
    vessels = (with_identity(parsed_messages(spark, root)).groupBy(F.col("link_mmsi").alias("mmsi"))
               .agg(F.max_by(F.struct(F.col("link_imo").alias("imo"), "ship_type"), recency()).alias("v"))
               .select("mmsi", "v.imo", "v.ship_type")
               .filter(F.size(oil_lng_segments()) > 0))
    deadweight = _cleaned(spark, root).select("imo", "deadweight")
    presence = (matched_positions(decode_positions(position_lines_table(spark, root)), tracking_boxes(spark, root))
                .select("zone_id", "zone", "mmsi", utc_day(F.col("reported_at")).alias("day")).distinct())
    tankers = vessels.join(deadweight, "imo", "left")
    barrels = dwt_to_barrels(F.col("deadweight"), density, cargo_fraction)
    return (presence.join(tankers, "mmsi").groupBy("zone_id", "zone", "day")
            .agg(F.count(F.lit(1)).alias("tankers"), F.count("deadweight").alias("tankers_with_deadweight"),
                 F.sum("deadweight").alias("deadweight_tonnes"), F.sum(barrels).alias("barrels")))

ZONE_CARGO_CAPACITY_SQL = f"""WITH {DECODED_POSITIONS_CTE}, {PARSED_VESSEL_INFO_CTE}, {CLEANED_DETAILS_CTE},
vessels AS (
  SELECT mmsi, imo FROM (
    SELECT link_mmsi AS mmsi, link_imo AS imo, ship_type,
           row_number() OVER (PARTITION BY link_mmsi ORDER BY reported_at DESC NULLS LAST, msg_id DESC) AS rn
    FROM linked)
  WHERE rn = 1 AND (contains(ship_type, 'Oil') OR contains(ship_type, 'LNG'))),
presence AS (SELECT DISTINCT zone_id, zone, mmsi, CAST(reported_at AT TIME ZONE 'UTC' AS DATE) AS day FROM snapshot)
SELECT p.zone_id, p.zone, p.day, CAST(count(*) AS BIGINT) AS tankers,
       CAST(count(c.deadweight) AS BIGINT) AS tankers_with_deadweight, sum(c.deadweight) AS deadweight_tonnes,
       sum(c.deadweight * 1.0 / 0.85 * 6.28981) AS barrels
FROM presence p JOIN vessels v ON v.mmsi = p.mmsi LEFT JOIN cleaned c ON c.imo = v.imo
GROUP BY p.zone_id, p.zone, p.day"""
