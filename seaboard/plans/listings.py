"""Jobs over stored listing-page and index-page fetches: extraction, series cutting, crawl planning."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaboard.functions.text import strip_text
from seaboard.operators.crawl import listing_url, listing_urls as plan_listing_urls
from seaboard.operators.extract import (
    extract_index_pages, extract_listing_pages, listing_rows_of, pagination_of, url_number, vessel_types_of,
)
from seaboard.operators.selection import type_registry
from seaboard.session import arrow_batch_rows, materialize, run_dir
from seaboard.sources.csv_io import write_details, write_listings
from seaboard.sources.tables import read_table

# Pages per Arrow batch during extraction (pages can carry large inline scripts).
PAGES_PER_BATCH = 256
SITE = "https://registry.example"

LISTING_COLUMNS = ["crawl_id", "type_code", "page", "row_pos", "imo", "name", "ship_type", "country",
                   "year_built", "gross_tons", "deadweight_tons", "length_m", "width_m"]


def extracted_listing_pages(spark: SparkSession, root: str, out: str | None = None,
                            type_codes: Iterable[int] | None = None) -> DataFrame:
    """Extraction of every stored listing fetch, or of those of the given type codes, saved and read back.

    One row per distinct page_id.
    """
    out = out or run_dir(spark, "listing_extract")
    pages = read_table(spark, root, "listing_pages")
    if type_codes is not None:
        pages = pages.where(url_number(F.col("url"), "type").isin(*set(type_codes)))
    with arrow_batch_rows(spark, PAGES_PER_BATCH):
        return materialize(extract_listing_pages(pages).dropDuplicates(["page_id"]), out)


def listing_page_status(spark: SparkSession, root: str) -> DataFrame:
    """Usable ('ok') or the structural fault of each stored listing page."""
    return extracted_listing_pages(spark, root).select(
        "page_id", "crawl_id", "url", "type_code", "page", "fetched_at", "status")


def listing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every result row of every usable listing page."""
    return listing_rows_of(extracted_listing_pages(spark, root)).drop("fetched_at", "href")


def listing_pagination(spark: SparkSession, root: str, page_max: int | None = None) -> DataFrame:
    """Stated last page of each usable listing page and whether it completes its series."""
    return pagination_of(extracted_listing_pages(spark, root), page_max).select(
        "page_id", "crawl_id", "type_code", "page", "stated_last", "completed")


def chosen_fetches(extracted: DataFrame) -> DataFrame:
    """Per (crawl_id, url) the latest usable fetch (ties: larger page_id)."""
    ok = extracted.filter((F.col("status") == "ok") & F.col("type_code").isNotNull() & F.col("page").isNotNull())
    chosen = (ok.groupBy("crawl_id", "url")
              .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")))
    return ok.join(chosen.select("page_id"), "page_id", "left_semi")


def cut_series(extracted: DataFrame, page_start: int = 1, page_max: int | None = None) -> DataFrame:
    """Chosen fetches of each series (crawl_id, type_code) from ``page_start`` up to its first completed page."""
    if page_start <= 0:
        raise ValueError(f"page_start must be positive, got {page_start}")
    pages = pagination_of(chosen_fetches(extracted), page_max).filter(F.col("page") >= page_start)
    # The series' first completed page is a partial aggregate (one row per series), joined back.
    last = (pages.groupBy("crawl_id", "type_code")
            .agg(F.min(F.when(F.col("completed"), F.col("page"))).alias("_last")))
    kept = (pages.join(last, ["crawl_id", "type_code"])
            .filter(F.col("_last").isNull() | (F.col("page") <= F.col("_last"))))
    return extracted.join(kept.select("page_id"), "page_id", "left_semi")


def registry_rows_of(extracted: DataFrame, page_start: int = 1, page_max: int | None = None) -> DataFrame:
    return listing_rows_of(cut_series(extracted, page_start, page_max)).select(*LISTING_COLUMNS)


def refetch_queue(extracted: DataFrame) -> DataFrame:
    """(crawl_id, url) groups whose fetches are all unusable, with the latest status."""
    return (extracted.groupBy("crawl_id", "url")
            .agg(F.count(F.lit(1)).alias("bad_fetches"), F.max("fetched_at").alias("last_fetched_at"),
                 F.max_by("status", F.struct("fetched_at", "page_id")).alias("last_status"),
                 F.max((F.col("status") == "ok").cast("int")).alias("_ok"))
            .filter(F.col("_ok") == 0).drop("_ok"))


def build_registry(spark: SparkSession, root: str, page_start: int = 1, page_max: int | None = None,
                   out: str | None = None) -> DataFrame:
    """Listing crawls to typed registry rows, one CSV folder per type code.

    Writes, below ``out``: the extraction, the refetch queue of unusable
    pages, the typed rows (Parquet) and ``csv/type_code=<code>/``.
    Returns the typed rows.
    """
    out = out or run_dir(spark, "build_registry")
    extracted = extracted_listing_pages(spark, root, os.path.join(out, "extracted"))
    refetch_queue(extracted).write.parquet(os.path.join(out, "refetch_queue"))
    rows = materialize(registry_rows_of(extracted, page_start, page_max), os.path.join(out, "rows"))
    write_listings(rows, os.path.join(out, "csv"))
    return rows


def registry_from_listings(spark: SparkSession, root: str, type_codes: Iterable[int] | None = None,
                           out: str | None = None) -> DataFrame:
    """The crawls of the given vessel-type codes (default all) as one registry with a row per vessel.

    A code counts once however often it is given.  Each vessel has the values
    of its latest listing, in the form of a registry export, and the codes it
    is listed under.  The registry is also saved as CSV with header, below
    ``out``, so that the jobs on registry exports can read it.
    """
    out = out or run_dir(spark, "registry_from_listings")
    rows = listing_rows_of(cut_series(extracted_listing_pages(spark, root, os.path.join(out, "extracted"), type_codes)))
    size = F.concat(F.col("length_m").cast("string"), F.lit(" x "), F.col("width_m").cast("string"), F.lit(" m"))
    vessel = F.struct("name", "ship_type", F.col("country").alias("flag"), F.col("year_built").cast("string").alias("built"),
                      F.concat(F.col("gross_tons").cast("string"), F.lit(" t")).alias("gt"), size.alias("size"),
                      F.col("href").alias("ship_details_url_path"))
    merged = (rows.where(strip_text("imo") != "").groupBy("imo")
              .agg(F.max_by(vessel, F.struct("fetched_at", "page_id", "row_pos")).alias("v"),
                   F.sort_array(F.collect_set("type_code")).alias("type_codes"))
              .select("imo", "v.*", "type_codes"))
    saved = materialize(merged, os.path.join(out, "rows"))
    write_details(saved, os.path.join(out, "csv"))
    return saved


def listing_duplicate_imos(spark: SparkSession, root: str) -> DataFrame:
    """IMO numbers listed more than once within one crawl."""
    rows = registry_rows_of(extracted_listing_pages(spark, root))
    return (rows.groupBy("crawl_id", "imo")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("page").alias("first_page"),
                 F.max("page").alias("last_page"))
            .filter(F.col("rows") >= 2))


def listing_refetch_queue(spark: SparkSession, root: str) -> DataFrame:
    """Listing URLs per crawl whose stored fetches are all unusable."""
    return refetch_queue(extracted_listing_pages(spark, root))


def resume_listing_crawl(spark: SparkSession, root: str, site: str = SITE) -> DataFrame:
    """Next page to fetch for every unfinished series, reusing all usable stored pages."""
    return resume_points(extracted_listing_pages(spark, root), site)


def resume_points(extracted: DataFrame, site: str = SITE) -> DataFrame:
    """Per unfinished series (crawl_id, type_code): the first page without a usable fetch.

    A series is finished when some completed page has usable fetches for
    every page from 1 up to it.
    """
    series = extracted.filter(F.col("type_code").isNotNull()).select("crawl_id", "type_code").distinct()
    usable = (pagination_of(chosen_fetches(extracted)).filter(F.col("page") >= 1)
              .select("crawl_id", "type_code", "page", "completed"))
    # The first page without a usable fetch is page 1 or the page after a usable one,
    # whichever is smallest among those not usable themselves: an anti-join and a minimum.
    candidates = (usable.select("crawl_id", "type_code", (F.col("page") + 1).alias("page"))
                  .unionByName(series.select("crawl_id", "type_code", F.lit(1).cast("bigint").alias("page"))))
    nxt = (candidates.join(usable, ["crawl_id", "type_code", "page"], "left_anti")
           .groupBy("crawl_id", "type_code").agg(F.min("page").alias("next_page")))
    done = (usable.join(nxt, ["crawl_id", "type_code"])
            .filter(F.col("completed") & (F.col("page") < F.col("next_page")))
            .select("crawl_id", "type_code").distinct())
    return (series.join(nxt, ["crawl_id", "type_code"], "left")
            .join(done, ["crawl_id", "type_code"], "left_anti")
            .select("crawl_id", "type_code", F.coalesce("next_page", F.lit(1)).cast("bigint").alias("next_page"))
            .withColumn("url", listing_url(F.col("type_code"), F.col("next_page"), site)))


def extracted_index_pages(spark: SparkSession, root: str) -> DataFrame:
    pages = read_table(spark, root, "index_pages")
    with arrow_batch_rows(spark, PAGES_PER_BATCH):
        return materialize(extract_index_pages(pages), run_dir(spark, "index_extract"))


def list_vessel_types(spark: SparkSession, root: str) -> DataFrame:
    """Type codes and names from the latest usable index page, ordered by code."""
    return vessel_types_of(extracted_index_pages(spark, root)).orderBy("code")


def listing_urls(spark: SparkSession, root: str, page_start: int = 1, page_max: int | None = None,
                 site: str = SITE) -> DataFrame:
    """Listing-page URLs for every known type code, up to its last known page."""
    if page_start <= 0:
        raise ValueError(f"page_start must be positive, got {page_start}")
    codes = vessel_types_of(extracted_index_pages(spark, root)).select(F.col("code").alias("type_code"))
    known = (pagination_of(extracted_listing_pages(spark, root)).filter(F.col("type_code").isNotNull())
             .groupBy("type_code").agg(F.max_by("stated_last", F.struct("fetched_at", "page_id")).alias("last")))
    return plan_listing_urls(codes.join(known, "type_code", "left"), site, page_start, page_max, last_col="last")


def registry_listing_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Registry gross tonnage and size against each vessel's latest listing values."""
    typed = type_registry(read_table(spark, root, "registry_rows")).withColumn("_key", strip_text("imo"))
    reg = (typed.groupBy("_key").agg(F.max_by(F.struct("gt", "length", "width"), F.col("seq")).alias("r"))
           .select(F.col("_key").alias("imo"), F.col("r.gt").alias("registry_gt"),
                   F.col("r.length").alias("registry_length"), F.col("r.width").alias("registry_width")))
    lst = (listing_rows_of(extracted_listing_pages(spark, root)).filter(F.col("imo") != "")
           .groupBy("imo").agg(F.max_by(F.struct("gross_tons", "length_m", "width_m"),
                                        F.struct("fetched_at", "page_id", "row_pos")).alias("l"))
           .select("imo", F.col("l.gross_tons").alias("listing_gt"), F.col("l.length_m").alias("listing_length"),
                   F.col("l.width_m").alias("listing_width")))

    def differs(a, b):
        return F.coalesce(F.col(a) != F.col(b), F.lit(False))

    return (reg.join(lst, "imo")
            .select("imo", "registry_gt", "listing_gt", "registry_length", "listing_length",
                    "registry_width", "listing_width", differs("registry_gt", "listing_gt").alias("gt_differs"),
                    (differs("registry_length", "listing_length") | differs("registry_width", "listing_width"))
                    .alias("size_differs")))


def flag_changes(spark: SparkSession, root: str) -> DataFrame:
    """Vessels whose flag differs between their latest listing row, registry row and detail snapshot.

    Each source is reduced to one flag per IMO first: the listing row of the
    latest-fetched page (ties: larger page_id, then row_pos), the registry row
    with the greatest seq (IMO stripped of white space), and the latest
    non-null detail flag by seq.  Flags are compared stripped of white space;
    a vessel is listed when at least two sources give different flags.
    """
    listing = (listing_rows_of(extracted_listing_pages(spark, root)).filter(F.col("imo") != "")
               .groupBy("imo").agg(F.max_by("country", F.struct("fetched_at", "page_id", "row_pos"))
                                   .alias("listing_flag")))
    reg = (type_registry(read_table(spark, root, "registry_rows")).withColumn("imo", strip_text("imo"))
           .groupBy("imo").agg(F.max_by("flag", "seq").alias("registry_flag")))
    detail = (read_table(spark, root, "detail_rows").filter(F.col("imo").isNotNull())
              .withColumn("imo", strip_text("imo")).filter(F.col("imo") != "")
              .groupBy("imo").agg(F.max_by("flag", F.when(F.col("flag").isNotNull(), F.col("seq")))
                                  .alias("detail_flag")))
    flags = F.array_distinct(F.array_compact(F.array(*[strip_text(c) for c in
                                                       ("listing_flag", "registry_flag", "detail_flag")])))
    return (listing.join(reg, "imo", "full").join(detail, "imo", "full")
            .withColumn("flags", F.size(flags).cast("bigint"))
            .filter(F.col("flags") >= 2)
            .select("imo", "listing_flag", "registry_flag", "detail_flag", "flags"))
