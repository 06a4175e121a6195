"""Jobs over stored vessel detail pages: attributes, per-page records and registry enrichment."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seaboard.functions.geo import utc_day
from seaboard.functions.text import strip_unit, unit_value
from seaboard.operators.crawl import detail_urls as _detail_urls
from seaboard.operators.extract import extract_detail_pages, fold_attributes, report_time_of
from seaboard.operators.selection import has_detail_page
from seaboard.plans.registry import save_candidate_parts, select_candidates
from seaboard.schemas import table_schema
from seaboard.session import arrow_batch_rows, materialize, run_dir
from seaboard.sources.csv_io import write_details
from seaboard.sources.snapshots import read_partitions
from seaboard.sources.tables import read_table

PAGES_PER_BATCH = 256
SITE = "https://registry.example"
# Page labels consumed by enrichment (turned into typed columns or not kept).
CONSUMED_LABELS = ["Deadweight", "Net Tonnage", "Gross Tonnage", "Crude (bbl)", "Size", "Draught",
                   "Current draught"]
ENRICHED_COLUMNS = ["seq", "imo", "name", "ship_type", "flag", "built", "gt", "length", "width",
                    "ship_details_url_path", "nt", "dw", "draught_m", "current_draught_m", "last_report_ts",
                    "attrs"]


def extracted_once(pages: DataFrame, kept: str) -> DataFrame:
    """Extraction of ``pages``, one row per distinct page_id, from the table that is kept in the folder ``kept``.

    Only pages that the table lacks are parsed, and then added to it; copies
    must agree in fetched_at, whose UTC day tells where to look.  Rows show up
    in whole files, so a run that was stopped leaves the rest to the next one.
    """
    spark = pages.sparkSession
    pages = pages.withColumn("fetched_day", utc_day(F.col("fetched_at")))
    days = [r[0] for r in pages.select("fetched_day").distinct().collect()]
    empty = extract_detail_pages(spark.createDataFrame([], table_schema("detail_pages"))).schema
    schema = StructType([*empty, pages.schema["fetched_day"]])

    def saved() -> DataFrame:
        return read_partitions(spark, kept, schema, "fetched_day", days)

    fresh = pages.join(saved().select("page_id"), "page_id", "left_anti").dropDuplicates(["page_id"])
    with arrow_batch_rows(spark, PAGES_PER_BATCH):
        (extract_detail_pages(fresh).withColumn("fetched_day", utc_day(F.col("fetched_at")))
         .write.mode("append").partitionBy("fetched_day").parquet(kept))
    return saved().join(pages.select("page_id"), "page_id", "left_semi").drop("fetched_day")


def extracted_detail_pages(spark: SparkSession, root: str, out: str | None = None,
                           needed: DataFrame | None = None, kept: str | None = None) -> DataFrame:
    """Extraction of the stored detail fetches, one row per distinct page_id, saved and read back.

    With ``needed``, a table with a ``url`` column, only those pages are parsed.
    ``kept`` names a folder that holds extracted pages from one run to the
    next; then only pages that it lacks are parsed.
    """
    pages = read_table(spark, root, "detail_pages")
    if needed is not None:
        pages = pages.join(needed.select("url"), "url", "left_semi").select(*pages.columns)
    if kept is not None:
        return extracted_once(pages, kept)
    out = out or run_dir(spark, "detail_extract")
    with arrow_batch_rows(spark, PAGES_PER_BATCH):
        return materialize(extract_detail_pages(pages).dropDuplicates(["page_id"]), out)


def records_of(extracted: DataFrame) -> DataFrame:
    """One record per page: folded attribute map and report time (empty for unusable pages)."""
    ok = F.col("status") == "ok"
    empty = F.create_map().cast("map<string,string>")
    return extracted.select("page_id", "url", "fetched_at",
                            F.when(ok, fold_attributes(F.col("attrs"))).otherwise(empty).alias("attrs"),
                            F.when(ok, report_time_of(F.col("attrs"))).alias("last_report_ts"))


def detail_page_status(spark: SparkSession, root: str) -> DataFrame:
    """Usable ('ok') or the missing attribute block of each stored detail page."""
    return extracted_detail_pages(spark, root).select("page_id", "url", "fetched_at", "status", "has_report_time")


def detail_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Long attribute table (label/value pairs and report time) of the usable detail pages."""
    return (extracted_detail_pages(spark, root).filter(F.col("status") == "ok")
            .select("page_id", F.explode("attrs").alias("a"))
            .select("page_id", "a.section", "a.pos", "a.label", "a.value", "a.style"))


def detail_records(spark: SparkSession, root: str) -> DataFrame:
    """Each detail page's attributes folded into one record; master data overrides AIS data."""
    return records_of(extracted_detail_pages(spark, root))


def oil_candidates(spark: SparkSession, root: str, head: int | None = None) -> DataFrame:
    """Non-LNG enrichment candidates, optionally only the first ``head`` rows by seq."""
    oil = select_candidates(read_table(spark, root, "registry_rows")).filter(F.col("segment") == "oil")
    return oil.orderBy("seq").limit(head) if head is not None else oil


def detail_urls(spark: SparkSession, root: str, head: int | None = None, site: str = SITE) -> DataFrame:
    """Detail-page URLs to fetch for the non-LNG enrichment candidates."""
    return _detail_urls(oil_candidates(spark, root, head), site).select("seq", "imo", "url")


def latest_record_per_url(records: DataFrame) -> DataFrame:
    """The latest fetch of each URL (ties: larger page_id)."""
    return (records.groupBy("url")
            .agg(F.max_by(F.struct("attrs", "last_report_ts", "fetched_at", "page_id"), F.struct("fetched_at", "page_id")).alias("r"))
            .select("url", "r.*"))


def with_page_url(vessels: DataFrame, site: str = SITE) -> DataFrame:
    """Vessels with the address of their detail page, null where they have none."""
    return vessels.withColumn("url", F.when(has_detail_page(), F.concat(F.lit(site), F.col("ship_details_url_path"))))


def enrich(vessels: DataFrame, records: DataFrame, site: str = SITE) -> DataFrame:
    """Left join of vessels to the latest record of their detail page, one row per vessel.

    The page side is reduced to one row per URL before the join, so the join
    cannot multiply vessel rows.
    """
    return with_page_values(with_page_url(vessels, site).join(latest_record_per_url(records), "url", "left"))


def with_page_values(joined: DataFrame, *more: str) -> DataFrame:
    """The enriched columns of vessels beside the ``attrs`` and ``last_report_ts`` of their page, and the columns ``more``."""
    attrs = F.coalesce(F.col("attrs"), F.create_map().cast("map<string,string>"))

    def label(name: str):
        return attrs.getItem(name)

    return joined.select(
        "seq", "imo", "name", "ship_type", "flag", "built", "gt", "length", "width", "ship_details_url_path",
        strip_unit(label("Net Tonnage"), "t").alias("nt"),
        strip_unit(label("Deadweight"), "t").alias("dw"),
        unit_value(label("Draught"), "m").alias("draught_m"),
        unit_value(label("Current draught"), "m").alias("current_draught_m"),
        "last_report_ts",
        F.map_filter(attrs, lambda k, v: ~k.isin(CONSUMED_LABELS)).alias("attrs"), *more)


def enrich_registry(spark: SparkSession, root: str, head: int | None = None, out: str | None = None,
                    site: str = SITE, kept: str | None = None) -> DataFrame:
    """Non-LNG enrichment candidates with their detail-page attributes.

    Writes, below ``out``: the oil and the lng candidates (two Parquet
    tables), the enriched table (Parquet) and its CSV export.  Returns the
    enriched rows.  Pages whose extraction the folder ``kept`` holds from an
    earlier run are not parsed again.
    """
    out = out or run_dir(spark, "enrich_registry")
    oil, _ = save_candidate_parts(select_candidates(read_table(spark, root, "registry_rows")),
                                  os.path.join(out, "candidates"))
    if head is not None:
        oil = oil.orderBy("seq").limit(head)
    records = records_of(extracted_detail_pages(spark, root, os.path.join(out, "extracted"), with_page_url(oil, site), kept))
    enriched = materialize(enrich(oil, records, site), os.path.join(out, "enriched"))
    write_details(enriched, os.path.join(out, "csv"))
    return enriched


def resume_detail_crawl(spark: SparkSession, root: str, site: str = SITE) -> DataFrame:
    """Detail URLs that selected vessels need but that have no usable stored fetch."""
    needed = _detail_urls(oil_candidates(spark, root), site).select("seq", "url")
    covered = extracted_detail_pages(spark, root, needed=needed).filter(F.col("status") == "ok").select("url").distinct()
    return (needed.join(covered, "url", "left_anti").groupBy("url")
            .agg(F.min("seq").alias("first_seq"), F.count_distinct("seq").alias("vessels")))
