"""Tracking zones and the range join of positions to zone boxes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaboard.functions.geo import coord_text, normalize_bbox

# Zones are cut into grid cells of this size (degrees); positions are matched by cell.
GRID_CELL_DEG = 0.5
# Up to this many cells (some 20 MB) are broadcast to every task.
MAX_BROADCAST_CELLS = 200_000

BOX_COLUMNS = ["zone_id", "zone", "min_lon", "min_lat", "max_lon", "max_lat"]


def zones_named(zones: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """The zones of the given names, matched exactly, or all for None; a name that no zone has is an error."""
    if names is None:
        return zones
    chosen = zones.where(F.col("zone").isin(*names))
    unknown = sorted(set(names) - {r.zone for r in chosen.select("zone").distinct().collect()})
    if unknown:
        raise KeyError(f"unknown tracking zone(s): {unknown}")
    return chosen


def zone_boxes(zones: DataFrame) -> DataFrame:
    """Corners in any order -> min/max longitude and latitude; names kept as given."""
    min_lon, min_lat, max_lon, max_lat = normalize_bbox(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    return zones.select("zone_id", "zone", min_lon.alias("min_lon"), min_lat.alias("min_lat"),
                        max_lon.alias("max_lon"), max_lat.alias("max_lat"))


def in_box(lon: str = "lon", lat: str = "lat") -> Column:
    """Whether a place lies in the row's box, edges inclusive."""
    return (F.col(lon).between(F.col("min_lon"), F.col("max_lon"))
            & F.col(lat).between(F.col("min_lat"), F.col("max_lat")))


def _cell(c, size: float):
    return F.floor(c / F.lit(size)).cast("bigint")


def positions_in_zones(positions: DataFrame, boxes: DataFrame, max_broadcast: int = MAX_BROADCAST_CELLS,
                       cell: float = GRID_CELL_DEG) -> DataFrame:
    """Every (position, zone) pair with the position inside the box, edges inclusive.

    Each position looks up its own grid cell, so it is compared with the
    zones near it only.  While the cells are few enough, they are broadcast
    and the positions are never shuffled; adaptive execution splits busy
    cells otherwise.
    """
    boxes = boxes.select(*BOX_COLUMNS)
    columns = F.sequence(_cell(F.col("min_lon"), cell), _cell(F.col("max_lon"), cell))
    rows = F.sequence(_cell(F.col("min_lat"), cell), _cell(F.col("max_lat"), cell))
    size = boxes.agg(F.sum(F.size(columns).cast("bigint") * F.size(rows))).first()[0] or 0
    cells = boxes.withColumn("_cx", F.explode(columns)).withColumn("_cy", F.explode(rows))
    keyed = positions.withColumns({"_cx": _cell(F.col("lon"), cell), "_cy": _cell(F.col("lat"), cell)})
    return (keyed.join(F.broadcast(cells) if size <= max_broadcast else cells, ["_cx", "_cy"])
            .filter(in_box()).drop("_cx", "_cy"))


def zone_map_urls(boxes: DataFrame, base: str = "https://map.example", zoom: int = 9) -> DataFrame:
    """One bounding-box map request URL per zone, corners south-west then north-east."""
    url = F.concat(F.lit(f"{base}/map/get_data_json/sw_x:"), coord_text(F.col("min_lon")),
                   F.lit("/sw_y:"), coord_text(F.col("min_lat")),
                   F.lit("/ne_x:"), coord_text(F.col("max_lon")),
                   F.lit("/ne_y:"), coord_text(F.col("max_lat")),
                   F.lit(f"/zoom:{zoom}/station:0"))
    return boxes.select("zone_id", "zone", url.alias("url"))
