"""Declared schemas of the stored tables and of the canonical record shapes.

Tables are always read with these schemas, never inferred, so that a job's
column types do not depend on the data that happens to be present.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_SCHEMAS: dict[str, str] = {
    "listing_pages": "page_id BIGINT, url STRING, crawl_id BIGINT, fetched_at TIMESTAMP, html STRING",
    "index_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP, html STRING",
    "detail_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP, html STRING",
    "registry_rows": (
        "seq BIGINT, imo STRING, name STRING, ship_type STRING, flag STRING, built STRING, "
        "gt STRING, size STRING, ship_details_url_path STRING"
    ),
    "detail_rows": (
        "seq BIGINT, imo STRING, ship_country_owner STRING, flag STRING, built STRING, "
        "current_draught STRING, draught STRING, deadweight STRING, gross_tonnage STRING, "
        "net_tonnage STRING, course_speed STRING, size STRING, gt STRING, crude_bbl STRING, "
        "destination STRING, last_report_ts STRING"
    ),
    "position_lines": (
        "line_id BIGINT, source STRING, reported_at TIMESTAMP, received_at TIMESTAMP, line STRING"
    ),
    "vessel_info": "msg_id BIGINT, received_at TIMESTAMP, payload STRING",
    "port_zones": "zone_id BIGINT, zone STRING, x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE",
    "zone_details": "zone_id BIGINT, kind STRING, destinations ARRAY<STRING>",
}

# Text columns of a detail snapshot row, in table order (everything but seq and imo).
DETAIL_TEXT_COLUMNS = [
    "ship_country_owner", "flag", "built", "current_draught", "draught", "deadweight",
    "gross_tonnage", "net_tonnage", "course_speed", "size", "gt", "crude_bbl",
    "destination", "last_report_ts",
]

# Measures that clean_details turns into numbers.
DETAIL_MEASURES = [
    "current_draught", "draught", "deadweight", "gross_tonnage", "net_tonnage",
    "course", "speed", "length", "width",
]


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])
