"""Re-flagging: how flag and owner country of each vessel changed over its detail snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seaboard.functions.payloads import report_time
from seaboard.functions.text import PLACEHOLDERS, strip_text
from seaboard.plans.registry import WS
from seaboard.session import materialize, run_dir
from seaboard.sources.tables import read_table

STRETCH = 1_000_000
"""Snapshot rows are put in order within stretches of so many successive ``seq``."""


def _known(text: str) -> Column:
    """The stripped text, null if it tells nothing."""
    stripped = strip_text(text)
    return F.when((stripped != "") & ~F.upper(stripped).isin(PLACEHOLDERS), stripped)


def vessel_flag_history(spark: SparkSession, root: str, stretch: int = STRETCH) -> DataFrame:
    """One row per vessel and period of the same flag and owner country; an unknown value leaves the last known one.

    No window spans all rows of a vessel: what was known, and which period
    ran, when a stretch began comes from a table with a row per vessel and
    stretch.
    """
    rows = read_table(spark, root, "detail_rows").select(
        strip_text("imo").alias("imo"), "seq", F.floor(F.col("seq") / stretch).alias("stretch"), _known("flag").alias("flag"),
        _known("ship_country_owner").alias("owner_country"), report_time(F.col("last_report_ts")).alias("report")).where("imo <> ''")
    values, part = ["flag", "owner_country"], ["imo", "stretch"]
    inside = Window.partitionBy(*part).orderBy("seq")
    earlier = Window.partitionBy("imo").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)

    # Both values after each row, and before it.
    ends = rows.groupBy(*part).agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), F.col("seq"))).alias(v) for v in values])
    begins = ends.select(*part, F.count(F.lit(1)).over(earlier).alias("_stretches"),
                         *[F.last(v, ignorenulls=True).over(earlier).alias(f"_{v}") for v in values])
    now = rows.join(begins, part).withColumns({v: F.coalesce(F.last(v, ignorenulls=True).over(inside), f"_{v}") for v in values})
    row = F.row_number().over(inside)
    same = [F.when(row == 1, F.col(f"_{v}")).otherwise(F.lag(v).over(inside)).eqNullSafe(F.col(v)) for v in values]
    starts = ((row == 1) & (F.col("_stretches") == 0)) | ~(same[0] & same[1])
    now = materialize(now.withColumn("_start", F.when(starts, F.col("seq"))).select(*part, "seq", *values, "report", "_start"), run_dir(spark, "flag_history"))

    running = now.groupBy(*part).agg(F.max("_start").alias("_start")).select(*part, F.max("_start").over(earlier).alias("_running"))
    from_seq = F.coalesce(F.max("_start").over(inside), "_running")
    periods = (now.join(running, part).withColumn("from_seq", from_seq).groupBy("imo", "from_seq")
               .agg(F.max("seq").alias("to_seq"), *[F.first(v).alias(v) for v in values], F.count(F.lit(1)).alias("snapshots"),
                    F.min("report").alias("first_report"), F.max("report").alias("last_report")))
    latest = now.groupBy("imo").agg(F.max("_start").alias("_latest"))
    return periods.join(latest, "imo").withColumn("is_current", F.col("from_seq") == F.col("_latest")).drop("_latest")


# Reference SQL (DuckDB).
def _known_sql(column: str) -> str:
    stripped = f"regexp_replace({column}, '^{WS}+|{WS}+$', '', 'g')"
    return f"CASE WHEN upper({stripped}) NOT IN ('', 'N/A', 'PREMIUM USERS ONLY') THEN {stripped} END"


VESSEL_FLAG_HISTORY_SQL = f"""WITH told AS (
  SELECT regexp_replace(imo, '^{WS}+|{WS}+$', '', 'g') AS imo, seq, {_known_sql('flag')} AS flag, {_known_sql('ship_country_owner')} AS owner_country,
         CASE WHEN ends_with(last_report_ts, ' UTC') THEN try_strptime(last_report_ts, '%b %-d, %Y %H:%M UTC') END AS report
  FROM detail_rows),
filled AS (
  SELECT imo, seq, report, last_value(flag IGNORE NULLS) OVER w AS flag, last_value(owner_country IGNORE NULLS) OVER w AS owner_country
  FROM told WHERE imo <> '' WINDOW w AS (PARTITION BY imo ORDER BY seq ROWS UNBOUNDED PRECEDING)),
marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(flag) OVER w IS DISTINCT FROM flag OR lag(owner_country) OVER w IS DISTINCT FROM owner_country AS starts
  FROM filled WINDOW w AS (PARTITION BY imo ORDER BY seq)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY imo ORDER BY seq ROWS UNBOUNDED PRECEDING) AS period FROM marked)
SELECT imo, min(seq) AS from_seq, max(seq) AS to_seq, any_value(flag) AS flag, any_value(owner_country) AS owner_country, CAST(count(*) AS BIGINT) AS snapshots,
       min(report) AS first_report, max(report) AS last_report, period = max(period) OVER (PARTITION BY imo) AS is_current
FROM numbered GROUP BY imo, period"""
