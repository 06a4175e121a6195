"""Streaming jobs over the position feed, vessel-info messages, detail rows, listing pages and detail pages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from seaboard.operators.details_state import STATE_SCHEMA, detail_state, merge_states, state_view
from seaboard.operators.extract import extract_listing_pages
from seaboard.plans.detail_pages import (
    ENRICHED_COLUMNS, SITE, extracted_once, latest_record_per_url, oil_candidates, records_of, with_page_url, with_page_values,
)
from seaboard.plans.listings import LISTING_COLUMNS, PAGES_PER_BATCH, refetch_queue, registry_rows_of
from seaboard.plans.positions import (
    DECODED_POSITIONS_CTE, SNAPSHOT_COLUMNS, decode_positions, match_zones, matched_positions,
)
from seaboard.plans.vessel_info import decode_messages, rejected_messages
from seaboard.schemas import table_schema
from seaboard.operators.zones import zone_boxes
from seaboard.session import arrow_batch_rows, run_dir
from seaboard.functions.geo import utc_day
from seaboard.sources.runs import RunWriter, read_runs
from seaboard.sources.snapshots import (
    append_batch, append_new, read_partitions, read_replaced, replace_partitions,
)
from seaboard.sources.tables import read_table
from seaboard.streaming.sources import run_to_end, table_stream

SNAPSHOT_KEYS = ["line_id", "zone_id"]


def _by_day(df: DataFrame) -> DataFrame:
    """Copies of a line or message share received_at, so its UTC day tells where to look for earlier ones."""
    return df.withColumn("received_day", utc_day(F.col("received_at")))


def _saved(spark: SparkSession, path: str, example: DataFrame) -> DataFrame:
    return read_partitions(spark, path, example.schema)


def _no_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], table_schema(table))


# --- positions -----------------------------------------------------------------------------

def _new_matches(lines: DataFrame, boxes: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Save the zone matches of lines that were not delivered before, and return them."""
    found = _by_day(matched_positions(decode_positions(lines), boxes)).select(*SNAPSHOT_COLUMNS, "received_at", "received_day")
    return append_new(found, path, SNAPSHOT_KEYS, "received_day", batch_id, "received_at")


def zone_snapshot_stream(spark: SparkSession, root: str, out: str | None = None,
                         source: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Positions matched to zones as lines arrive; the saved table equals the batch snapshot.

    No line is dropped for lateness: repeats are found by looking up the
    saved matches of the days a micro-batch touches.
    """
    out = out or run_dir(spark, "zone_snapshot_stream")
    boxes = zone_boxes(read_table(spark, root, "port_zones"))
    sink = os.path.join(out, "snapshot")
    lines = table_stream(spark, source or root, "position_lines", files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        _new_matches(batch, boxes, sink, batch_id)

    run_to_end(lines.writeStream.foreachBatch(write), os.path.join(out, "_checkpoint"))
    return _saved(spark, sink, match_zones(decode_positions(_no_rows(spark, "position_lines")), boxes))


ARRIVAL_SCHEMA = StructType([StructField("zone_id", LongType()), StructField("zone", StringType()),
                             StructField("mmsi", LongType()), StructField("first_reported_at", TimestampType()),
                             StructField("first_line_id", LongType())])


def _earliest(df: DataFrame) -> DataFrame:
    return (df.groupBy("zone_id", "zone", "mmsi")
            .agg(F.min(F.struct("first_reported_at", "first_line_id")).alias("_f"))
            .select("zone_id", "zone", "mmsi", "_f.first_reported_at", "_f.first_line_id"))


def _earlier(a: DataFrame, b: DataFrame) -> DataFrame:
    return _earliest(a.unionByName(b))


def zone_first_arrivals_stream(spark: SparkSession, root: str, out: str | None = None,
                               source: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """First report of each vessel inside each zone, kept up to date as lines arrive.

    The arrivals table is keyed by (zone_id, mmsi); each micro-batch merges
    its earliest matches with a minimum, so late rows with an earlier
    report time replace the earlier choice and repeats change nothing.
    """
    out = out or run_dir(spark, "zone_first_arrivals")
    boxes = zone_boxes(read_table(spark, root, "port_zones"))
    table = os.path.join(out, "arrivals")
    arrivals = RunWriter(table, _earlier)

    def merge(batch: DataFrame, batch_id: int) -> None:
        found = (matched_positions(decode_positions(batch), boxes)
                 .select("zone_id", "zone", "mmsi", F.col("reported_at").alias("first_reported_at"),
                         F.col("line_id").alias("first_line_id")))
        arrivals.add(_earliest(found), batch_id)

    lines = table_stream(spark, source or root, "position_lines", files_per_trigger)
    run_to_end(lines.writeStream.foreachBatch(merge), os.path.join(out, "_checkpoint"))
    return read_runs(spark, table, ARRIVAL_SCHEMA, _earlier)


COUNTS_SCHEMA = StructType([StructField("zone_id", LongType()), StructField("zone", StringType()),
                            StructField("window_start", TimestampType()), StructField("reports", LongType()),
                            StructField("vessels", LongType()), StructField("day", DateType())])


def zone_hourly_counts_stream(spark: SparkSession, root: str, out: str | None = None,
                              source: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Per-zone counts of reports and distinct vessels per UTC hour of report time.

    Each micro-batch saves its new matches and, per (zone, hour, vessel),
    their number.  The results of the UTC days it touches are then counted
    afresh from those numbers.  No row is dropped for lateness.
    """
    out = out or run_dir(spark, "zone_hourly_counts")
    boxes = zone_boxes(read_table(spark, root, "port_zones"))
    matches, per_vessel, counts = (os.path.join(out, name) for name in ("matches", "per_vessel", "counts"))
    keys = ["zone_id", "zone", "window_start", "mmsi", "day"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        hourly = (_new_matches(batch, boxes, matches, batch_id)
                  .withColumn("window_start", F.window("reported_at", "1 hour").start)
                  .withColumn("day", utc_day(F.col("window_start")))
                  .groupBy(*keys).agg(F.count(F.lit(1)).alias("reports")))
        hourly = hourly.persist()
        touched = [r[0] for r in hourly.select("day").distinct().collect()]
        added = append_batch(hourly, per_vessel, "day", batch_id, touched)
        hourly.unpersist()
        vessels = (read_partitions(batch.sparkSession, per_vessel, added.schema, "day", touched)
                   .groupBy(*keys).agg(F.sum("reports").alias("reports")))
        fresh = (vessels.groupBy("zone_id", "zone", "window_start", "day")
                 .agg(F.sum("reports").alias("reports"), F.count(F.lit(1)).alias("vessels")))
        replace_partitions(fresh.select(*COUNTS_SCHEMA.names), counts, "day", touched)

    lines = table_stream(spark, source or root, "position_lines", files_per_trigger)
    run_to_end(lines.writeStream.foreachBatch(merge), os.path.join(out, "_checkpoint"))
    return read_replaced(spark, counts, COUNTS_SCHEMA).drop("day")


# --- vessel info ---------------------------------------------------------------------------

def vessel_info_stream(spark: SparkSession, root: str, out: str | None = None,
                       source: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Typed vessel-info rows as messages arrive, each once; unparsable payloads go to a quarantine table."""
    out = out or run_dir(spark, "vessel_info_stream")
    parsed, rejects = os.path.join(out, "parsed"), os.path.join(out, "rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(_by_day(decode_messages(batch)), parsed, ["msg_id"], "received_day", batch_id, "received_at")
        append_new(_by_day(rejected_messages(batch)), rejects, ["msg_id"], "received_day", batch_id, "received_at")

    messages = table_stream(spark, source or root, "vessel_info", files_per_trigger)
    run_to_end(messages.writeStream.foreachBatch(write), os.path.join(out, "_checkpoint"))
    return _saved(spark, parsed, decode_messages(_no_rows(spark, "vessel_info")))


# --- detail rows ---------------------------------------------------------------------------

def latest_details_stream(spark: SparkSession, root: str, out: str | None = None,
                          source: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The per-IMO latest-value table, upserted with every micro-batch of detail rows."""
    out = out or run_dir(spark, "latest_details_stream")
    table = os.path.join(out, "latest")
    latest = RunWriter(table, merge_states)

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest.add(detail_state(batch), batch_id)

    rows = table_stream(spark, source or root, "detail_rows", files_per_trigger)
    run_to_end(rows.writeStream.foreachBatch(merge), os.path.join(out, "_checkpoint"))
    return state_view(read_runs(spark, table, STATE_SCHEMA, merge_states))


# --- listing pages -------------------------------------------------------------------------

def listing_pages_stream(spark: SparkSession, root: str, out: str | None = None,
                         source: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The listing registry, rebuilt incrementally as listing-page fetches arrive.

    Each micro-batch extracts its pages and saves those not seen before; the
    registry rows and the refetch queue of the crawls it touches then follow
    from all saved fetches of those crawls.
    """
    out = out or run_dir(spark, "listing_pages_stream")
    fetches, registry, refetch = (os.path.join(out, name) for name in ("fetches", "registry", "refetch"))
    rows_schema = registry_rows_of(extract_listing_pages(_no_rows(spark, "listing_pages"))).schema

    def merge(batch: DataFrame, batch_id: int) -> None:
        with arrow_batch_rows(batch.sparkSession, PAGES_PER_BATCH):
            added = append_new(extract_listing_pages(batch), fetches, ["page_id"], "crawl_id", batch_id, "fetched_at")
        touched = [r[0] for r in added.select("crawl_id").distinct().collect()]
        known = read_partitions(batch.sparkSession, fetches, added.schema, "crawl_id", touched)
        replace_partitions(registry_rows_of(known), registry, "crawl_id", touched)
        replace_partitions(refetch_queue(known), refetch, "crawl_id", touched)

    pages = table_stream(spark, source or root, "listing_pages", files_per_trigger)
    run_to_end(pages.writeStream.foreachBatch(merge), os.path.join(out, "_checkpoint"))
    return read_replaced(spark, registry, rows_schema).select(*LISTING_COLUMNS)


def refetch_queue_of(spark: SparkSession, out: str) -> DataFrame:
    """Listing pages without a usable fetch so far, as ``listing_pages_stream`` keeps them in ``out``."""
    schema = refetch_queue(extract_listing_pages(_no_rows(spark, "listing_pages"))).schema
    return read_replaced(spark, os.path.join(out, "refetch"), schema)


# --- detail pages --------------------------------------------------------------------------

def _later_fetch(a: DataFrame, b: DataFrame) -> DataFrame:
    """Of two enriched rows of a vessel, that with the values of the later fetch; rows without a page come first."""
    latest = F.max_by(F.struct(*a.columns), F.struct("fetched_at", "page_id")).alias("_l")
    return a.unionByName(b).groupBy(F.col("seq").alias("_seq")).agg(latest).select("_l.*")


def enriched_registry_stream(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                             files_per_trigger: int | None = None, site: str = SITE) -> DataFrame:
    """The enriched registry, kept up to date as detail pages arrive; each stored page is parsed once.

    The table starts with every chosen vessel without page values.  A
    micro-batch adds rows for the vessels whose pages it brings, and the
    latest fetch of each counts, in whatever order they arrive.  Extracted
    pages stay in ``out`` for later runs.
    """
    out = out or run_dir(spark, "enriched_registry")
    extracted, table = os.path.join(out, "extracted"), os.path.join(out, "enriched")
    vessels = with_page_url(oil_candidates(spark, root), site)
    enriched = RunWriter(table, _later_fetch)
    no_page = {"attrs": F.lit(None).cast("map<string,string>"), "last_report_ts": F.lit(None).cast("string"),
               "fetched_at": F.lit(None).cast("timestamp"), "page_id": F.lit(None).cast("bigint")}
    start = with_page_values(vessels.withColumns(no_page), "fetched_at", "page_id")
    enriched.add(start, 0)

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_record_per_url(records_of(extracted_once(batch, extracted)))
        enriched.add(with_page_values(vessels.join(latest, "url"), "fetched_at", "page_id"), batch_id + 1)

    pages = table_stream(spark, source or root, "detail_pages", files_per_trigger)
    run_to_end(pages.writeStream.foreachBatch(merge), os.path.join(out, "_checkpoint"))
    return read_runs(spark, table, start.schema, _later_fetch).select(*ENRICHED_COLUMNS)


# Reference SQL (DuckDB) for the final state of the position streams.
ZONE_FIRST_ARRIVALS_STREAM_SQL = f"""WITH {DECODED_POSITIONS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY zone_id, mmsi ORDER BY reported_at, line_id) AS rn
           FROM snapshot)
SELECT zone_id, zone, mmsi, reported_at AS first_reported_at, line_id AS first_line_id FROM ranked WHERE rn = 1"""

ZONE_HOURLY_COUNTS_STREAM_SQL = f"""WITH {DECODED_POSITIONS_CTE}
SELECT zone_id, zone, date_trunc('hour', reported_at) AS window_start, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(DISTINCT mmsi) AS BIGINT) AS vessels
FROM snapshot GROUP BY ALL"""
