"""Jobs over the detail export: row cleaning, per-IMO folding, outlier cuts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaboard.functions.text import strip_text
from seaboard.operators import cleaning
from seaboard.operators.aggregates import latest_per_key
from seaboard.operators.details_state import (
    STATE_SCHEMA, detail_state, merge_states, state_view,
)
from seaboard.operators.selection import oil_lng_segments, type_registry
from seaboard.plans.registry import TYPED_REGISTRY_CTE, WS
from seaboard.schemas import DETAIL_TEXT_COLUMNS
from seaboard.session import materialize, run_dir
from seaboard.sources.snapshots import read_keyed, upsert_keyed, write_snapshot
from seaboard.sources.tables import read_table


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detail_rows")


def details_row_cleaning(spark: SparkSession, root: str, decimal_course: bool = False) -> DataFrame:
    """Detail rows with an IMO and a flag equal to the owner, units cut off."""
    return cleaning.clean_detail_rows(_rows(spark, root), decimal_course)


def latest_per_imo(spark: SparkSession, root: str) -> DataFrame:
    """Per IMO, each column's last non-null value in seq order."""
    rows = _rows(spark, root).filter(F.col("imo").isNotNull())
    return latest_per_key(rows, "imo", "seq", DETAIL_TEXT_COLUMNS, last_order_alias="last_seq")


def cleaned_details(detail_rows: DataFrame, spread: str = "width", work: str | None = None,
                    decimal_course: bool = False) -> DataFrame:
    """Per-IMO numeric detail records left after the width and length cuts.

    With ``work``, the per-IMO records (one row per vessel) are saved there
    first, so the statistics and both cuts read that table instead of
    folding the snapshot rows again.  ``decimal_course`` reads a course such
    as '132.2° / 12.7 kn' as (132.2, 12.7) instead of the default (132, 2).
    """
    records = saved_records(detail_rows, work, decimal_course)
    kept = cleaning.drop_width_outliers(records)
    return cleaning.drop_length_outliers(kept, spread=spread)


def saved_records(detail_rows: DataFrame, work: str | None = None, decimal_course: bool = False) -> DataFrame:
    """The per-IMO numeric records, saved below ``work`` when given."""
    records = cleaning.detail_records(detail_rows, decimal_course)
    return materialize(records, os.path.join(work, "records")) if work else records


def clean_details(spark: SparkSession, root: str, out: str | None = None,
                  spread: str = "width", decimal_course: bool = False) -> DataFrame:
    """Cleaned per-IMO records, saved as a snapshot ordered by imo and read back."""
    out = out or run_dir(spark, "clean_details")
    cleaned = cleaned_details(_rows(spark, root), spread, work=os.path.join(out, "work"),
                              decimal_course=decimal_course)
    return write_snapshot(cleaned.orderBy("imo"), os.path.join(out, "cleaned"))


def width_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Per-IMO records removed by the width cut, with threshold and reason."""
    return cleaning.width_outliers(saved_records(_rows(spark, root), run_dir(spark, "width_outliers")))


def length_outliers(spark: SparkSession, root: str, spread: str = "width") -> DataFrame:
    """Per-IMO records removed by the length cut that follows the width cut."""
    records = saved_records(_rows(spark, root), run_dir(spark, "length_outliers"))
    return cleaning.length_outliers(cleaning.drop_width_outliers(records), spread=spread)


def flag_owner_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose flag differs from the owner country, and whether only white space differs."""
    owner, flag = F.col("ship_country_owner"), F.col("flag")
    return (_rows(spark, root)
            .filter(F.coalesce(F.col("imo") != "", F.lit(True)) & ~owner.eqNullSafe(flag))
            .select("seq", "imo", "ship_country_owner", "flag",
                    F.coalesce(strip_text(owner) == strip_text(flag), F.lit(False)).alias("same_when_stripped")))


def fleet_by_flag(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned fleet per flag: vessels, total gross tonnage, total deadweight."""
    return (cleaned_details(_rows(spark, root), work=run_dir(spark, "fleet_by_flag")).groupBy("flag")
            .agg(F.count("imo").alias("vessels"), F.sum("gross_tonnage").alias("gt_total"),
                 F.sum("deadweight").alias("dwt_total")))


def merge_detail_batch(spark: SparkSession, root: str, cutoff: int | None = None,
                       table: str | None = None) -> DataFrame:
    """Upsert the rows with ``seq >= cutoff`` into the saved per-IMO table of the older rows.

    The saved table is built from the rows before the cutoff, then the batch
    is merged into it; merging is idempotent, so a replayed batch leaves it
    unchanged.  Without a cutoff the median seq is used.
    """
    rows = _rows(spark, root)
    if cutoff is None:
        cutoff = rows.agg(F.percentile_approx("seq", 0.5)).first()[0]
    table = table or run_dir(spark, "latest_details")
    upsert_keyed(detail_state(rows.filter(F.col("seq") < cutoff)), table, STATE_SCHEMA, merge_states)
    upsert_keyed(detail_state(rows.filter(F.col("seq") >= cutoff)), table, STATE_SCHEMA, merge_states)
    return state_view(read_keyed(spark, table, STATE_SCHEMA))


# Reference SQL (DuckDB) for the detail jobs; WS (from the registry SQL) is one Unicode white-space character.
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _unit(col: str, unit: str) -> str:
    return f"CASE WHEN ends_with({col}, ' {unit}') THEN left({col}, length({col}) - 2) END AS {col}"


def _num(col: str) -> str:
    s = f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"
    return f"CASE WHEN regexp_matches({s}, '{_NUM}') THEN TRY_CAST({s} AS DOUBLE) END AS {col}"


CLEANED_DETAIL_ROWS_CTE = rf"""
cleaned_rows AS (
  SELECT seq, imo, ship_country_owner, flag, nullif(built, '') AS built,
    {_unit('current_draught', 'm')}, {_unit('draught', 'm')}, {_unit('deadweight', 't')},
    {_unit('gross_tonnage', 't')}, {_unit('net_tonnage', 't')},
    CASE WHEN regexp_matches(course_speed, '^[0-9]+\W+[0-9.]+') THEN regexp_extract(course_speed, '^([0-9]+)\W+([0-9.]+)', 1) END AS course,
    CASE WHEN regexp_matches(course_speed, '^[0-9]+\W+[0-9.]+') THEN regexp_extract(course_speed, '^([0-9]+)\W+([0-9.]+)', 2) END AS speed,
    CASE WHEN regexp_matches(size, '^[0-9]+{WS}x{WS}[0-9]+') THEN regexp_extract(size, '^([0-9]+){WS}x{WS}([0-9]+)', 1) END AS length,
    CASE WHEN regexp_matches(size, '^[0-9]+{WS}x{WS}[0-9]+') THEN regexp_extract(size, '^([0-9]+){WS}x{WS}([0-9]+)', 2) END AS width,
    destination, last_report_ts
  FROM detail_rows
  WHERE (imo IS NULL OR imo <> '') AND ship_country_owner IS NOT DISTINCT FROM flag)"""

_CLEAN_COLS = ["ship_country_owner", "flag", "built", "current_draught", "draught", "deadweight",
               "gross_tonnage", "net_tonnage", "course", "speed", "length", "width",
               "destination", "last_report_ts"]
_MEASURES = ["current_draught", "draught", "deadweight", "gross_tonnage", "net_tonnage",
             "course", "speed", "length", "width"]

DETAIL_RECORDS_CTE = CLEANED_DETAIL_ROWS_CTE + ",\nfolded AS (SELECT imo, " + ", ".join(
    f"arg_max({c}, CASE WHEN {c} IS NOT NULL THEN seq END) AS {c}" for c in _CLEAN_COLS
) + " FROM cleaned_rows WHERE imo IS NOT NULL GROUP BY imo),\nrecords AS (SELECT imo, " + ", ".join(
    _num(c) if c in _MEASURES else c for c in _CLEAN_COLS) + " FROM folded)"

CLEANED_DETAILS_CTE = DETAIL_RECORDS_CTE + """,
w_stats AS (SELECT avg(width) + 6 * stddev_samp(width) AS threshold FROM records),
kept_width AS (SELECT r.* FROM records r, w_stats s WHERE r.width < s.threshold),
l_stats AS (SELECT avg(length) + 6 * stddev_samp(width) AS threshold FROM kept_width),
cleaned AS (SELECT k.* FROM kept_width k, l_stats s WHERE k.length < s.threshold)"""

DETAILS_ROW_CLEANING_SQL = f"WITH {CLEANED_DETAIL_ROWS_CTE} SELECT * FROM cleaned_rows"

LATEST_PER_IMO_SQL = "SELECT imo, max(seq) AS last_seq, " + ", ".join(
    f"arg_max({c}, CASE WHEN {c} IS NOT NULL THEN seq END) AS {c}" for c in DETAIL_TEXT_COLUMNS
) + " FROM detail_rows WHERE imo IS NOT NULL GROUP BY imo"

MERGE_DETAIL_BATCH_SQL = LATEST_PER_IMO_SQL

CLEAN_DETAILS_SQL = f"WITH {CLEANED_DETAILS_CTE} SELECT * FROM cleaned"

WIDTH_OUTLIERS_SQL = f"""WITH {DETAIL_RECORDS_CTE},
w_stats AS (SELECT avg(width) + 6 * stddev_samp(width) AS threshold FROM records)
SELECT imo, width, length, threshold,
  CASE WHEN width IS NULL THEN 'null_width' WHEN threshold IS NULL THEN 'no_threshold' ELSE 'wide' END AS reason
FROM records, w_stats WHERE NOT coalesce(width < threshold, false)"""

LENGTH_OUTLIERS_SQL = f"""WITH {DETAIL_RECORDS_CTE},
w_stats AS (SELECT avg(width) + 6 * stddev_samp(width) AS threshold FROM records),
kept_width AS (SELECT r.* FROM records r, w_stats s WHERE r.width < s.threshold),
l_stats AS (SELECT avg(length) + 6 * stddev_samp(width) AS threshold FROM kept_width)
SELECT imo, width, length, threshold,
  CASE WHEN length IS NULL THEN 'null_length' WHEN threshold IS NULL THEN 'no_threshold' ELSE 'long' END AS reason
FROM kept_width, l_stats WHERE NOT coalesce(length < threshold, false)"""

FLAG_OWNER_MISMATCH_SQL = f"""SELECT seq, imo, ship_country_owner, flag,
  coalesce(regexp_replace(ship_country_owner, '^{WS}+|{WS}+$', '', 'g')
           = regexp_replace(flag, '^{WS}+|{WS}+$', '', 'g'), false) AS same_when_stripped
FROM detail_rows WHERE (imo IS NULL OR imo <> '') AND ship_country_owner IS DISTINCT FROM flag"""

FLEET_BY_FLAG_SQL = f"""WITH {CLEANED_DETAILS_CTE}
SELECT flag, CAST(count(imo) AS BIGINT) AS vessels, sum(gross_tonnage) AS gt_total, sum(deadweight) AS dwt_total
FROM cleaned GROUP BY flag"""


def fleet_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned vessels per build decade and segment, with their total gross tonnage and deadweight.

    The segment comes from the registry's ship type of the same IMO (latest
    registry row per stripped IMO): 'oil', 'lng' (a vessel may be both) or
    'other' for any other or unknown type.  Build years that are not four
    digits give a null decade.
    """
    types = (type_registry(read_table(spark, root, "registry_rows")).withColumn("imo", strip_text("imo"))
             .groupBy("imo").agg(F.max_by("ship_type", "seq").alias("ship_type")))
    cleaned = cleaned_details(_rows(spark, root), work=run_dir(spark, "fleet_age_profile"))
    segments = F.when(F.size(oil_lng_segments()) > 0, oil_lng_segments()).otherwise(F.array(F.lit("other")))
    built = F.col("built")
    decade = F.when(built.rlike(r"^[0-9]{4}\z"), (F.floor(built.cast("int") / 10) * 10).cast("bigint"))
    return (cleaned.join(types, "imo", "left")
            .select("imo", "gross_tonnage", "deadweight", decade.alias("decade"), F.explode(segments).alias("segment"))
            .groupBy("segment", "decade")
            .agg(F.count(F.lit(1)).alias("vessels"), F.sum("gross_tonnage").alias("gt_total"),
                 F.sum("deadweight").alias("dwt_total")))


FLEET_AGE_PROFILE_SQL = f"""WITH {TYPED_REGISTRY_CTE}, {CLEANED_DETAILS_CTE},
types AS (SELECT regexp_replace(imo, '^{WS}+|{WS}+$', '', 'g') AS key, arg_max(ship_type, seq) AS ship_type
          FROM typed GROUP BY 1),
joined AS (SELECT c.*, t.ship_type FROM cleaned c LEFT JOIN types t ON t.key = c.imo),
seg AS (SELECT *, 'oil' AS segment FROM joined WHERE contains(ship_type, 'Oil')
        UNION ALL SELECT *, 'lng' FROM joined WHERE contains(ship_type, 'LNG')
        UNION ALL SELECT *, 'other' FROM joined
          WHERE NOT coalesce(contains(ship_type, 'Oil') OR contains(ship_type, 'LNG'), false))
SELECT segment, CASE WHEN regexp_full_match(built, '[0-9]{{4}}') THEN CAST(floor(CAST(built AS INT) / 10) * 10 AS BIGINT) END AS decade,
       CAST(count(*) AS BIGINT) AS vessels, sum(gross_tonnage) AS gt_total, sum(deadweight) AS dwt_total
FROM seg GROUP BY ALL"""
