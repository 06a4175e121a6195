"""Physical-plan checks: Python runs only in page extraction, the zone join is a
broadcast that never shuffles positions, and scans read only the needed columns."""

from __future__ import annotations

import os

from seaboard.plans import details, positions, registry, vessel_info


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_outside_page_extraction(spark, sf):
    for df in (registry.fleet_profile(spark, sf), details.cleaned_details(
            spark.read.parquet(os.path.join(sf, "detail_rows.parquet"))),
               positions.zone_vessel_counts(spark, sf), vessel_info.tankers_in_zones(spark, sf)):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_zone_join_is_broadcast(spark, sf):
    text = plan(positions.zone_snapshot(spark, sf))
    assert "BroadcastHashJoin" in text and "BroadcastNestedLoopJoin" not in text


def test_grid_join_matches_broadcast_join(spark, sf):
    from seaboard.operators.zones import positions_in_zones, zone_boxes
    from seaboard.sources.tables import read_table

    pos = positions.decode_positions(read_table(spark, sf, "position_lines"))
    boxes = zone_boxes(read_table(spark, sf, "port_zones"))
    small = positions_in_zones(pos, boxes).select("line_id", "zone_id")
    grid = positions_in_zones(pos, boxes, max_broadcast=0).select("line_id", "zone_id")
    assert sorted(small.collect()) == sorted(grid.collect())


def test_registry_scan_reads_only_needed_columns(spark, sf):
    text = registry.large_vessel_gt_share(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<imo:string,gt:string,size:string>" in text


def test_each_line_and_payload_is_parsed_once(spark, sf):
    from seaboard.plans.vessel_info import decode_messages
    from seaboard.sources.tables import read_table

    lines = plan(positions.decode_positions(read_table(spark, sf, "position_lines")))
    assert lines.count("split(") == 1
    messages = plan(decode_messages(read_table(spark, sf, "vessel_info")))
    assert messages.count("from_json(") == 1
    assert messages.count("parseJson") == 1
