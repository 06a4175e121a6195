"""Jobs over the registry export: typing, segmentation and fleet profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaboard.functions.text import is_digits, strip_text
from seaboard.operators.aggregates import describe_column, describe_segments, gt_class, tonnage_share
from seaboard.operators.selection import (
    enrichment_candidates, large_vessels, segment_oil_lng, split_lng, type_registry,
)
from seaboard.session import run_dir
from seaboard.sources.csv_io import registry_csv_roundtrip as _csv_roundtrip
from seaboard.sources.snapshots import write_snapshot
from seaboard.sources.tables import read_table

PROFILE_MEASURES = ["gt", "length", "width"]
PROFILE_SEGMENTS = ["oil", "lng"]


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return type_registry(read_table(spark, root, "registry_rows"))


def registry_imo_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Every registry row typed, its IMO taken from the detail link where the export has none."""
    given = strip_text("imo")
    link = strip_text(F.substring_index("ship_details_url_path", "/", -1))
    source = F.when(given != "", "given").when(is_digits(link), "link").otherwise("none")
    return (type_registry(read_table(spark, root, "registry_rows"), skip_empty_imo=False)
            .withColumn("imo_source", source)
            .withColumn("imo", F.when(F.col("imo_source") == "given", given).when(F.col("imo_source") == "link", link))
            .select("seq", "imo", "imo_source", "name", "ship_type", "flag", "built", "gt", "length", "width",
                    "ship_details_url_path"))


def registry_typed(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows with an IMO, gross tonnage and size parsed to numbers."""
    return _typed(spark, root)


def large_tanker_segments(spark: SparkSession, root: str) -> DataFrame:
    """Large oil and LNG carriers, one row per vessel row and segment."""
    return (segment_oil_lng(large_vessels(_typed(spark, root)))
            .select("seq", "segment", "imo", "name", "ship_type", "gt", "length", "width"))


def fleet_profile(spark: SparkSession, root: str, approx: bool = False) -> DataFrame:
    """Profile of gt, length and width of large carriers per segment (six rows)."""
    return profile_of(_typed(spark, root), approx)


def profile_of(typed: DataFrame, approx: bool = False) -> DataFrame:
    """The fleet profile of typed registry rows."""
    return describe_segments(segment_oil_lng(large_vessels(typed)), PROFILE_MEASURES, PROFILE_SEGMENTS, approx=approx)


def approx_fleet_profile(spark: SparkSession, root: str) -> DataFrame:
    """The fleet profile with sketch-based quartiles (rank error well under 1%)."""
    return fleet_profile(spark, root, approx=True)


def large_vessel_width_profile(spark: SparkSession, root: str) -> DataFrame:
    """Width profile of every large vessel, whatever its type (one row)."""
    return describe_column(large_vessels(_typed(spark, root)), "width")


def large_vessel_gt_share(spark: SparkSession, root: str, min_length: int = 250,
                          min_gt: int = 80000) -> DataFrame:
    """Share of registry gross tonnage held by long, heavy vessels."""
    return tonnage_share(_typed(spark, root), min_length, min_gt)


def gt_class_counts(spark: SparkSession, root: str, threshold: int = 120000) -> DataFrame:
    """Rows and summed gross tonnage per gross-tonnage class (null class included)."""
    return (_typed(spark, root).groupBy(gt_class(F.col("gt"), threshold).alias("gt_class"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("gt").cast("bigint").alias("gt_sum")))


def select_candidates(registry: DataFrame) -> DataFrame:
    """Typed enrichment candidates with their 'lng' / 'oil' segment."""
    return split_lng(enrichment_candidates(type_registry(registry)))


def save_candidate_parts(candidates: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Save the 'oil' and the 'lng' candidates as two tables (``<out>/oil``, ``<out>/lng``)."""
    oil = write_snapshot(candidates.filter(F.col("segment") == "oil"), f"{out}/oil")
    lng = write_snapshot(candidates.filter(F.col("segment") == "lng"), f"{out}/lng")
    return oil, lng


def enrichment_selection(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Enrichment candidates split into an LNG part and an everything-else 'oil' part.

    The two parts are saved as two tables; the result is both, read back.
    """
    out = out or run_dir(spark, "enrichment_selection")
    oil, lng = save_candidate_parts(select_candidates(read_table(spark, root, "registry_rows")), out)
    return oil.unionByName(lng)


def registry_csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Registry rows exported to CSV with header and read back as text."""
    out = out or run_dir(spark, "registry_csv")
    return _csv_roundtrip(read_table(spark, root, "registry_rows"), out)


# Reference SQL (DuckDB) for the registry jobs.  WS is one Unicode white-space
# character; the typed-registry CTE mirrors the parsing rules above.
WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

TYPED_REGISTRY_CTE = rf"""
stripped AS (
  SELECT *, regexp_replace(imo, '^{WS}+|{WS}+$', '', 'g') AS s_imo,
            regexp_replace(gt, '^{WS}+|{WS}+$', '', 'g') AS s_gt,
            regexp_replace(size, '^{WS}+|{WS}+$', '', 'g') AS s_size
  FROM registry_rows),
parsed AS (
  SELECT seq, imo, name, ship_type, flag, built, ship_details_url_path,
    CASE WHEN regexp_full_match(s_gt, '[0-9]+ t') THEN TRY_CAST(regexp_extract(s_gt, '^([0-9]+) t$', 1) AS BIGINT) END AS gt,
    CASE WHEN regexp_matches(s_size, '^[0-9]+{WS}x{WS}[0-9]+') THEN TRY_CAST(regexp_extract(s_size, '^([0-9]+){WS}x{WS}([0-9]+)', 1) AS BIGINT) END AS l0,
    CASE WHEN regexp_matches(s_size, '^[0-9]+{WS}x{WS}[0-9]+') THEN TRY_CAST(regexp_extract(s_size, '^([0-9]+){WS}x{WS}([0-9]+)', 2) AS BIGINT) END AS w0
  FROM stripped WHERE s_imo <> ''),
typed AS (
  SELECT seq, imo, name, ship_type, flag, built, gt,
    CASE WHEN l0 IS NOT NULL AND w0 IS NOT NULL THEN l0 END AS length,
    CASE WHEN l0 IS NOT NULL AND w0 IS NOT NULL THEN w0 END AS width,
    ship_details_url_path
  FROM parsed)"""

REGISTRY_IMO_RECOVERY_SQL = rf"""
WITH texts AS (
  SELECT *, coalesce(regexp_replace(imo, '^{WS}+|{WS}+$', '', 'g'), '') AS given,
    regexp_replace(regexp_extract(ship_details_url_path, '[^/]*$'), '^{WS}+|{WS}+$', '', 'g') AS link,
    regexp_replace(gt, '^{WS}+|{WS}+$', '', 'g') AS s_gt, regexp_replace(size, '^{WS}+|{WS}+$', '', 'g') AS s_size
  FROM registry_rows),
numbers AS (
  SELECT *, regexp_extract(s_size, '^([0-9]+){WS}x{WS}([0-9]+)', ['l', 'w']) AS lw FROM texts)
SELECT seq,
  CASE WHEN given <> '' THEN given WHEN regexp_full_match(link, '[0-9]+') THEN link END AS imo,
  CASE WHEN given <> '' THEN 'given' WHEN regexp_full_match(link, '[0-9]+') THEN 'link' ELSE 'none' END AS imo_source,
  name, ship_type, flag, built,
  CASE WHEN regexp_full_match(s_gt, '[0-9]+ t') THEN TRY_CAST(left(s_gt, -2) AS BIGINT) END AS gt,
  TRY_CAST(lw.l AS BIGINT) AS length, TRY_CAST(lw.w AS BIGINT) AS width, ship_details_url_path
FROM numbers"""

REGISTRY_TYPED_SQL = f"WITH {TYPED_REGISTRY_CTE} SELECT * FROM typed"

LARGE_TANKER_SEGMENTS_SQL = f"""WITH {TYPED_REGISTRY_CTE},
large AS (SELECT * FROM typed WHERE length < 400 AND gt > 80000)
SELECT seq, 'oil' AS segment, imo, name, ship_type, gt, length, width FROM large WHERE contains(ship_type, 'Oil')
UNION ALL
SELECT seq, 'lng' AS segment, imo, name, ship_type, gt, length, width FROM large WHERE contains(ship_type, 'LNG')"""

FLEET_PROFILE_SQL = f"""WITH {TYPED_REGISTRY_CTE},
large AS (SELECT * FROM typed WHERE length < 400 AND gt > 80000),
seg AS (SELECT 'oil' AS segment, * FROM large WHERE contains(ship_type, 'Oil')
        UNION ALL SELECT 'lng' AS segment, * FROM large WHERE contains(ship_type, 'LNG')),
m AS (SELECT segment, 'gt' AS measure, CAST(gt AS DOUBLE) AS v FROM seg
      UNION ALL SELECT segment, 'length', CAST(length AS DOUBLE) FROM seg
      UNION ALL SELECT segment, 'width', CAST(width AS DOUBLE) FROM seg),
agg AS (SELECT segment, measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn,
          quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS mx
        FROM m GROUP BY segment, measure),
grid AS (SELECT segment, measure FROM (VALUES ('oil'), ('lng')) s(segment), (VALUES ('gt'), ('length'), ('width')) q(measure))
SELECT g.segment, g.measure, CAST(coalesce(a.n, 0) AS BIGINT) AS count, a.mean, a.std, a.mn AS min,
       a.p25, a.p50, a.p75, a.mx AS max
FROM grid g LEFT JOIN agg a ON a.segment = g.segment AND a.measure = g.measure"""

LARGE_VESSEL_WIDTH_PROFILE_SQL = f"""WITH {TYPED_REGISTRY_CTE},
large AS (SELECT CAST(width AS DOUBLE) AS v FROM typed WHERE length < 400 AND gt > 80000)
SELECT CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM large"""

LARGE_VESSEL_GT_SHARE_SQL = f"""WITH {TYPED_REGISTRY_CTE},
s AS (SELECT CAST(coalesce(sum(CASE WHEN length > 250 AND gt > 80000 THEN gt END), 0) AS BIGINT) AS large_gt,
             CAST(sum(gt) AS BIGINT) AS total_gt FROM typed)
SELECT large_gt, total_gt, CASE WHEN total_gt <> 0 THEN CAST(large_gt AS DOUBLE) / total_gt END AS share FROM s"""

GT_CLASS_COUNTS_SQL = f"""WITH {TYPED_REGISTRY_CTE}
SELECT CASE WHEN gt < 120000 THEN 'below_120000' WHEN gt >= 120000 THEN 'from_120000' END AS gt_class,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum(gt) AS BIGINT) AS gt_sum
FROM typed GROUP BY 1"""

ENRICHMENT_SELECTION_SQL = f"""WITH {TYPED_REGISTRY_CTE}
SELECT *, CASE WHEN contains(ship_type, 'LNG') THEN 'lng' ELSE 'oil' END AS segment
FROM typed WHERE coalesce(length > 200, false) OR coalesce(gt > 60000, false)"""

REGISTRY_CSV_ROUNDTRIP_SQL = """SELECT seq, coalesce(imo, '') AS imo, coalesce(name, '') AS name,
  coalesce(ship_type, '') AS ship_type, coalesce(flag, '') AS flag, coalesce(built, '') AS built,
  coalesce(gt, '') AS gt, coalesce(size, '') AS size, coalesce(ship_details_url_path, '') AS ship_details_url_path
FROM registry_rows"""
