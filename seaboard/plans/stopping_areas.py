"""Areas where vessels lie still, as proposals for tracking zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaboard.operators.components import components
from seaboard.plans.positions import DECODED_POSITIONS_CTE, tracking_boxes, valid_positions
from seaboard.session import materialize, run_dir

CELLS_PER_DEGREE = 8
_ROW = 4096
"""Numbers of a cell and of its northern neighbour differ by this, which is more than a row has cells."""


def stopping_areas(spark: SparkSession, root: str, max_speed: float = 1.0, factor: float = 2.0) -> DataFrame:
    """Connected areas of busy cells, with the tracking zones that touch them.

    A cell is busy if at least ``factor`` times as many vessels as in the mean
    cell were slower than ``max_speed`` there.  Cells are numbered from the
    south-west, so the least number of an area names its southernmost cell.
    """
    step = lambda c: F.floor(F.col(c) * CELLS_PER_DEGREE).cast("bigint")
    still = (valid_positions(spark, root).where(F.col("speed") < max_speed)
             .select("line_id", "mmsi", (step("lat") * _ROW + step("lon") + _ROW // 2).alias("cell")).dropDuplicates(["line_id"]))
    visits = materialize(still.groupBy("cell", "mmsi").agg(F.count(F.lit(1)).alias("reports")), run_dir(spark, "stopping_visits"))
    per_cell = visits.groupBy("cell").agg(F.count(F.lit(1)).alias("vessels"))
    mean = per_cell.agg(F.avg("vessels")).first()[0] or 0.0
    busy = materialize(per_cell.where(F.col("vessels") >= factor * mean).select("cell"), run_dir(spark, "busy_cells"))

    beside = F.explode(F.array(*[F.col("cell") + d for d in (1, _ROW - 1, _ROW, _ROW + 1)]))
    links = busy.select(F.col("cell").alias("a"), beside.alias("b")).join(busy.select(F.col("cell").alias("b")), "b", "left_semi")
    areas = (busy.join(components(links).select(F.col("node").alias("cell"), F.col("root").alias("area")), "cell", "left")
             .select("cell", F.coalesce("area", "cell").alias("area"), F.floor(F.col("cell") / _ROW).alias("row"), (F.pmod("cell", F.lit(_ROW)) - _ROW // 2).alias("column")))
    areas = materialize(areas, run_dir(spark, "stopping_cells"))

    degrees = lambda c: c / F.lit(float(CELLS_PER_DEGREE))
    shapes = areas.groupBy("area").agg(
        degrees(F.min("column")).alias("min_lon"), degrees(F.min("row")).alias("min_lat"), degrees(F.max("column") + 1).alias("max_lon"),
        degrees(F.max("row") + 1).alias("max_lat"), F.count(F.lit(1)).alias("cells"))
    counts = (visits.join(areas, "cell").groupBy("area", "mmsi").agg(F.sum("reports").alias("reports"))
              .groupBy("area").agg(F.count(F.lit(1)).alias("vessels"), F.sum("reports").alias("reports")))
    # Zones look up the rows of cells that they reach; squares that only touch a zone at an edge count.
    edge = lambda c, end: F.ceil(F.col(c) * CELLS_PER_DEGREE) - 1 if end == "low" else F.floor(F.col(c) * CELLS_PER_DEGREE)
    zones = tracking_boxes(spark, root).select("zone_id", F.explode(F.sequence(edge("min_lat", "low"), edge("max_lat", "high"))).alias("row"),
                                               edge("min_lon", "low").alias("west"), edge("max_lon", "high").alias("east"))
    touching = (areas.join(zones, "row").where(F.col("column").between(F.col("west"), F.col("east")))
                .groupBy("area").agg(F.sort_array(F.collect_set("zone_id")).alias("zone_ids")))
    return shapes.join(counts, "area").join(touching, "area", "left").select(
        degrees(F.floor(F.col("area") / _ROW)).alias("cell_lat"), degrees(F.pmod("area", F.lit(_ROW)) - _ROW // 2).alias("cell_lon"),
        "min_lon", "min_lat", "max_lon", "max_lat", "cells", "vessels", "reports", F.coalesce("zone_ids", F.array().cast("array<bigint>")).alias("zone_ids"))


# Reference SQL (DuckDB).
STOPPING_AREAS_SQL = f"""WITH RECURSIVE {DECODED_POSITIONS_CTE},
still AS (
  SELECT line_id, mmsi, CAST(floor(lat * 8) AS BIGINT) AS y, CAST(floor(lon * 8) AS BIGINT) AS x
  FROM positions WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND speed < 1),
per_cell AS (SELECT y, x, count(DISTINCT mmsi) AS vessels FROM still GROUP BY ALL),
busy AS (SELECT y, x FROM per_cell WHERE vessels >= 2 * (SELECT avg(vessels) FROM per_cell)),
reached AS (
  SELECT y, x, y AS y0, x AS x0 FROM busy
  UNION
  SELECT b.y, b.x, r.y0, r.x0 FROM reached r JOIN busy b ON abs(b.y - r.y) <= 1 AND abs(b.x - r.x) <= 1),
areas AS (SELECT y, x, min((y0, x0)) AS area FROM reached GROUP BY ALL),
shapes AS (SELECT area, min(x) / 8 AS min_lon, min(y) / 8 AS min_lat, (max(x) + 1) / 8 AS max_lon, (max(y) + 1) / 8 AS max_lat, count(*) AS cells FROM areas GROUP BY ALL),
counts AS (SELECT area, count(DISTINCT mmsi) AS vessels, count(DISTINCT line_id) AS reports FROM still JOIN areas USING (y, x) GROUP BY ALL),
touching AS (
  SELECT area, list_sort(list(DISTINCT zone_id)) AS zone_ids
  FROM areas JOIN boxes ON x / 8 <= max_lon AND (x + 1) / 8 >= min_lon AND y / 8 <= max_lat AND (y + 1) / 8 >= min_lat GROUP BY ALL)
SELECT area[1] / 8 AS cell_lat, area[2] / 8 AS cell_lon, min_lon, min_lat, max_lon, max_lat, cells, vessels, reports, coalesce(zone_ids, []) AS zone_ids
FROM shapes JOIN counts USING (area) LEFT JOIN touching USING (area)"""
