"""The full refresh: listing crawl, detail enrichment and detail cleaning into one per-IMO table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaboard.functions.text import strip_text, to_number
from seaboard.operators.extract import listing_rows_of
from seaboard.operators.selection import type_registry
from seaboard.plans.detail_pages import enrich, extracted_detail_pages, records_of, with_page_url
from seaboard.plans.details import cleaned_details
from seaboard.plans.listings import cut_series, extracted_listing_pages
from seaboard.plans.registry import select_candidates
from seaboard.session import run_dir
from seaboard.sources.snapshots import write_snapshot
from seaboard.sources.tables import read_table

REFRESH_COLUMNS = [
    "imo", "name", "ship_type", "flag", "built", "gross_tons", "deadweight_tons", "net_tons",
    "length_m", "width_m", "draught_m", "current_draught_m", "last_report_ts",
    "in_listing", "in_registry", "enriched", "cleaned",
]


def refresh_table(listing: DataFrame, registry: DataFrame, enriched: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Combine the four per-IMO views; cleaned details win over enriched, registry and listing values."""
    joined = (registry.join(listing, "imo", "full").join(enriched, "imo", "full").join(cleaned, "imo", "full"))

    def pick(*cols):
        return F.coalesce(*[F.col(c) for c in cols])

    return joined.select(
        "imo",
        pick("r_name", "l_name").alias("name"),
        pick("r_ship_type", "l_ship_type").alias("ship_type"),
        pick("c_flag", "r_flag", "l_country").alias("flag"),
        pick("c_built", "r_built", "l_year_built").alias("built"),
        pick("c_gross_tonnage", "r_gt", "l_gross_tons").alias("gross_tons"),
        pick("c_deadweight", "e_dw", "l_deadweight_tons").alias("deadweight_tons"),
        pick("c_net_tonnage", "e_nt").alias("net_tons"),
        pick("c_length", "r_length", "l_length_m").alias("length_m"),
        pick("c_width", "r_width", "l_width_m").alias("width_m"),
        pick("c_draught", "e_draught_m").alias("draught_m"),
        pick("c_current_draught", "e_current_draught_m").alias("current_draught_m"),
        pick("c_last_report_ts", "e_last_report_ts").alias("last_report_ts"),
        F.col("l_seen").isNotNull().alias("in_listing"), F.col("r_seen").isNotNull().alias("in_registry"),
        F.col("e_seen").isNotNull().alias("enriched"), F.col("c_seen").isNotNull().alias("cleaned"))


def _prefixed(df: DataFrame, prefix: str, key: str = "imo") -> DataFrame:
    return df.select(key, *[F.col(c).alias(f"{prefix}{c}") for c in df.columns if c != key],
                     F.lit(True).alias(f"{prefix}seen"))


def full_registry_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One refreshed row per IMO from the listing crawl, the enriched registry and the cleaned details.

    Every source is first reduced to one row per IMO (latest fetch, latest
    seq), so the joins are one-to-one.  The result is saved ordered by imo.
    """
    out = out or run_dir(spark, "full_registry_refresh")
    listing_pages = extracted_listing_pages(spark, root, os.path.join(out, "listing_extract"))
    listing = (listing_rows_of(cut_series(listing_pages)).filter(F.col("imo") != "")
               .groupBy("imo").agg(F.max_by(F.struct("name", "ship_type", "country", "year_built", "gross_tons",
                                                     "deadweight_tons", "length_m", "width_m"),
                                            F.struct("fetched_at", "page_id", "row_pos")).alias("l"))
               .select("imo", "l.*").withColumn("year_built", F.col("year_built").cast("string"))
               .withColumns({c: F.col(c).cast("double") for c in
                             ["gross_tons", "deadweight_tons", "length_m", "width_m"]}))
    candidates = select_candidates(read_table(spark, root, "registry_rows"))
    registry = (type_registry(read_table(spark, root, "registry_rows")).withColumn("imo", strip_text("imo")).filter(F.col("imo") != "").groupBy("imo")
                .agg(F.max_by(F.struct("name", "ship_type", "flag", "built", "gt", "length", "width"),
                              F.col("seq")).alias("r"))
                .select("imo", "r.*")
                .withColumns({c: F.col(c).cast("double") for c in ["gt", "length", "width"]}))
    oil = candidates.filter(F.col("segment") == "oil")
    records = records_of(extracted_detail_pages(spark, root, os.path.join(out, "detail_extract"), with_page_url(oil)))
    enriched = (enrich(oil, records)
                .withColumn("imo", strip_text("imo")).groupBy("imo")
                .agg(F.max_by(F.struct("nt", "dw", "draught_m", "current_draught_m", "last_report_ts"),
                              F.col("seq")).alias("e"))
                .select("imo", to_number("e.nt").alias("nt"), to_number("e.dw").alias("dw"),
                        to_number("e.draught_m").alias("draught_m"),
                        to_number("e.current_draught_m").alias("current_draught_m"),
                        F.col("e.last_report_ts").alias("last_report_ts")))
    cleaned = cleaned_details(read_table(spark, root, "detail_rows"), work=os.path.join(out, "details")).select(
        "imo", "flag", "built", "gross_tonnage", "deadweight", "net_tonnage", "length", "width", "draught",
        "current_draught", "last_report_ts")
    # Ids that differ by white space only are one vessel; the record under the clean id counts.
    cleaned = (cleaned.withColumn("key", strip_text("imo")).filter(F.col("key") != "").groupBy("key")
               .agg(F.max_by(F.struct(*cleaned.columns[1:]), F.struct(F.col("imo") == F.col("key"), "imo")).alias("c"))
               .select(F.col("key").alias("imo"), "c.*"))
    table = refresh_table(_prefixed(listing, "l_"), _prefixed(registry, "r_"), _prefixed(enriched, "e_"),
                          _prefixed(cleaned, "c_"))
    return write_snapshot(table.orderBy("imo"), os.path.join(out, "vessels"))
