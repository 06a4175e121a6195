"""Per-row cleaning of detail snapshots and the outlier cuts of the per-IMO table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaboard.functions.text import empty_to_null, parse_course_speed, parse_size, to_number, unit_value
from seaboard.operators.aggregates import latest_per_key, with_stats
from seaboard.operators.selection import flag_matches_owner, require_imo
from seaboard.schemas import DETAIL_MEASURES

CLEAN_TEXT_COLUMNS = [
    "ship_country_owner", "flag", "built", "current_draught", "draught", "deadweight",
    "gross_tonnage", "net_tonnage", "course", "speed", "length", "width",
    "destination", "last_report_ts",
]


def clean_detail_rows(df: DataFrame, decimal_course: bool = False) -> DataFrame:
    """Drop rows without IMO (raw test) or whose flag differs from the owner; cut units.

    Values stay text: draughts keep the text before a final ' m', tonnages
    before a final ' t' (else null); course and speed come from the leading
    pattern of ``course_speed``; length and width from the raw ``size``.
    """
    course, speed = parse_course_speed("course_speed", decimal_course=decimal_course)
    length, width = parse_size("size", strip=False, as_text=True)
    return (flag_matches_owner(require_imo(df, strip=False))
            .select("seq", "imo", "ship_country_owner", "flag",
                    empty_to_null("built").alias("built"),
                    unit_value("current_draught", "m").alias("current_draught"),
                    unit_value("draught", "m").alias("draught"),
                    unit_value("deadweight", "t").alias("deadweight"),
                    unit_value("gross_tonnage", "t").alias("gross_tonnage"),
                    unit_value("net_tonnage", "t").alias("net_tonnage"),
                    course.alias("course"), speed.alias("speed"),
                    length.alias("length"), width.alias("width"),
                    "destination", "last_report_ts"))


def to_numeric(df: DataFrame, cols=DETAIL_MEASURES) -> DataFrame:
    """Turn the measure columns into doubles; unparsable text becomes null."""
    return df.withColumns({c: to_number(c) for c in cols})


def detail_records(df: DataFrame, decimal_course: bool = False) -> DataFrame:
    """Cleaned rows folded to one latest record per IMO, measures as numbers.

    The fold runs on the text values before the numeric conversion, so a bad
    latest value does not let an older good one through.
    """
    rows = clean_detail_rows(df, decimal_course).filter(F.col("imo").isNotNull())
    latest = latest_per_key(rows, "imo", "seq", CLEAN_TEXT_COLUMNS)
    return to_numeric(latest).select("imo", *CLEAN_TEXT_COLUMNS)


def width_threshold(df: DataFrame, k: float = 6.0) -> DataFrame:
    """One row: ``threshold = mean(width) + k * std(width)``."""
    return df.agg((F.avg("width") + F.lit(k) * F.stddev_samp("width")).alias("threshold"))


def length_threshold(df: DataFrame, k: float = 6.0, spread: str = "width") -> DataFrame:
    """One row: ``threshold = mean(length) + k * std(spread)``."""
    return df.agg((F.avg("length") + F.lit(k) * F.stddev_samp(spread)).alias("threshold"))


def drop_width_outliers(df: DataFrame, k: float = 6.0) -> DataFrame:
    """Keep ``width < mean(width) + k * std(width)``; a null comparison drops the row."""
    return (with_stats(df, width_threshold(df, k))
            .filter(F.col("width") < F.col("threshold")).drop("threshold"))


def drop_length_outliers(df: DataFrame, k: float = 6.0, spread: str = "width") -> DataFrame:
    """Keep ``length < mean(length) + k * std(spread)``, statistics over ``df``."""
    return (with_stats(df, length_threshold(df, k, spread))
            .filter(F.col("length") < F.col("threshold")).drop("threshold"))


def width_outliers(df: DataFrame, k: float = 6.0) -> DataFrame:
    """Records the width cut removes, with the threshold and the reason."""
    t = with_stats(df, width_threshold(df, k))
    return (t.filter(~F.coalesce(F.col("width") < F.col("threshold"), F.lit(False)))
            .select("imo", "width", "length", "threshold",
                    F.when(F.col("width").isNull(), "null_width")
                    .when(F.col("threshold").isNull(), "no_threshold")
                    .otherwise("wide").alias("reason")))


def length_outliers(df: DataFrame, k: float = 6.0, spread: str = "width") -> DataFrame:
    """Records the length cut removes, with the threshold and the reason."""
    t = with_stats(df, length_threshold(df, k, spread))
    return (t.filter(~F.coalesce(F.col("length") < F.col("threshold"), F.lit(False)))
            .select("imo", "width", "length", "threshold",
                    F.when(F.col("length").isNull(), "null_length")
                    .when(F.col("threshold").isNull(), "no_threshold")
                    .otherwise("long").alias("reason")))
