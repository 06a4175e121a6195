"""Row filters, segmentations and the canonical typing of registry rows.

All comparisons are strict and a comparison with a missing value does not
hold; text matching is case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaboard.functions.text import parse_gt, parse_size, strip_text


def require_imo(df: DataFrame, strip: bool = True, enabled: bool = True, col: str = "imo") -> DataFrame:
    """Drop rows whose IMO is empty.

    The registry reading tests the value stripped of Unicode white space (a
    two-space IMO is dropped); the detail reading tests the raw value and
    keeps a two-space IMO.  The registry reading drops a null IMO; the raw
    reading keeps it (the per-IMO fold drops it later).
    """
    if not enabled:
        return df
    if strip:
        return df.filter(strip_text(col) != "")
    return df.filter(F.coalesce(F.col(col) != "", F.lit(True)))


def flag_matches_owner(df: DataFrame) -> DataFrame:
    """Keep rows whose owner country equals the flag, untrimmed; null equals only null."""
    return df.filter(F.col("ship_country_owner").eqNullSafe(F.col("flag")))


def type_registry(df: DataFrame, skip_empty_imo: bool = True) -> DataFrame:
    """Registry rows with ``gt``, ``length`` and ``width`` parsed to numbers.

    Rows without an IMO are dropped unless ``skip_empty_imo`` is off; other
    text columns keep their raw values.
    """
    length, width = parse_size("size")
    return (require_imo(df, enabled=skip_empty_imo)
            .select("seq", "imo", "name", "ship_type", "flag", "built",
                    parse_gt("gt").alias("gt"), length.alias("length"), width.alias("width"),
                    "ship_details_url_path"))


def large_vessels(df: DataFrame, max_length: int = 400, min_gt: int = 80000) -> DataFrame:
    """``length < max_length`` and ``gt > min_gt``, both present."""
    return df.filter((F.col("length") < max_length) & (F.col("gt") > min_gt))


def enrichment_candidates(df: DataFrame, min_length: int = 200, min_gt: int = 60000) -> DataFrame:
    """``length > min_length`` or ``gt > min_gt``; one side may be missing."""
    return df.filter(F.coalesce(F.col("length") > min_length, F.lit(False))
                     | F.coalesce(F.col("gt") > min_gt, F.lit(False)))


def oil_lng_segments(type_col: str = "ship_type"):
    """Array of the segments a ship type belongs to: 'oil' (contains 'Oil') and/or 'lng'."""
    t = F.col(type_col)
    return F.array_compact(F.array(F.when(t.contains("Oil"), F.lit("oil")),
                                   F.when(t.contains("LNG"), F.lit("lng"))))


def segment_oil_lng(df: DataFrame, type_col: str = "ship_type") -> DataFrame:
    """One row per row and segment; a row may be in both segments or in neither."""
    return df.withColumn("segment", F.explode(oil_lng_segments(type_col)))


def split_lng(df: DataFrame, type_col: str = "ship_type") -> DataFrame:
    """'lng' if the type contains 'LNG', otherwise 'oil' (null type included): a true partition."""
    t = F.col(type_col)
    return df.withColumn("segment", F.when(t.contains("LNG"), F.lit("lng")).otherwise(F.lit("oil")))


def has_detail_page(path_col: str = "ship_details_url_path"):
    """Condition: the details path starts with '/vessels'."""
    return F.coalesce(F.col(path_col).startswith("/vessels"), F.lit(False))


# Field names of each input shape mapped to the canonical vocabulary.
CANONICAL_NAMES = {
    "listing": {
        "imo": "imo", "name": "name", "type": "ship_type", "country": "flag", "year-built": "built",
        "gross-tons": "gross_tons", "dead-weight-tons": "deadweight_tons", "length_meters": "length_m",
        "width_meters": "width_m",
    },
    "registry": {
        "IMO": "imo", "Ship type": "ship_type", "Flag": "flag", "Built": "built", "GT": "gross_tons",
        "DW": "deadweight_tons", "NT": "net_tons", "ship_details_url_path": "details_path",
        "Length": "length_m", "Width": "width_m", "Draught": "draught_m", "Current draught": "current_draught_m",
        "ship_country_owner": "owner_country",
    },
    "details": {
        "IMO": "imo", "ship_country_owner": "owner_country", "Flag": "flag", "Built": "built",
        "Gross Tonnage": "gross_tons", "Deadweight": "deadweight_tons", "Net Tonnage": "net_tons",
        "Draught": "draught_m", "Current draught": "current_draught_m", "Course": "course_deg",
        "Speed": "speed_kn", "Length": "length_m", "Width": "width_m",
    },
}
# Raw fields consumed by parsing; they do not survive the canonical form.
CONSUMED_FIELDS = ["Size", "GT", "Course/Speed", "Crude (bbl)"]


def to_canonical(df: DataFrame, shape: str) -> DataFrame:
    """One select: known fields renamed to the canonical vocabulary, consumed raw fields dropped.

    Done in a single projection because Spark resolves names case-insensitively
    by default, so ``IMO`` and ``imo`` would collide in step-by-step renames.
    Columns of other names pass through unchanged.
    """
    names = CANONICAL_NAMES[shape]
    # In the registry shape GT is already the parsed gross tonnage, not a raw field.
    consumed = [c for c in CONSUMED_FIELDS if not (shape == "registry" and c == "GT")]
    cols = [F.col(f"`{c}`").alias(names.get(c, c)) for c in df.columns if c not in consumed]
    return df.select(*cols)
