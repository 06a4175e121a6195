"""Crawl planning: tables of URLs to fetch (nothing is fetched here)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaboard.operators.selection import has_detail_page


def listing_url(type_code: Column, page: Column, site: str) -> Column:
    """``<site>/vessels?type=<code>&page=<n>`` with plain decimal numbers."""
    return F.concat(F.lit(f"{site}/vessels?type="), type_code.cast("string"), F.lit("&page="), page.cast("string"))


def listing_urls(types: DataFrame, site: str, page_start: int = 1, page_max: int | None = None,
                 last_col: str | None = None) -> DataFrame:
    """One URL per type code and page from ``page_start`` to its last known page."""
    if page_start <= 0:
        raise ValueError(f"page_start must be positive, got {page_start}")
    start = F.lit(page_start).cast("bigint")
    last = F.coalesce(F.col(last_col).cast("bigint"), start) if last_col else start
    top = F.greatest(start, last if page_max is None else F.least(last, F.lit(page_max).cast("bigint")))
    return (types.select(F.col("type_code"), F.explode(F.sequence(start, top)).alias("page"))
            .withColumn("url", listing_url(F.col("type_code"), F.col("page"), site)))


def detail_urls(vessels: DataFrame, site: str, path_col: str = "ship_details_url_path") -> DataFrame:
    """Site URL + details path for the rows whose path starts with '/vessels'."""
    return (vessels.filter(has_detail_page(path_col))
            .withColumn("url", F.concat(F.lit(site), F.col(path_col))))
