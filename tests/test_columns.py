"""Edge cases of the column functions and row filters, with small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seaboard.functions import text
from seaboard.functions.geo import coord_text, normalize_bbox
from seaboard.functions.measures import dwt_to_barrels, tonnes_to_barrels
from seaboard.operators import aggregates, cleaning, selection


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_unit_value_needs_the_suffix(spark):
    assert one_col(spark, ["12.2 m", "12.2m", "12.2", None], lambda c: text.unit_value(c, "m")) == \
        ["12.2", None, None, None]


def test_strip_unit_keeps_text_without_suffix(spark):
    assert one_col(spark, ["500 t", "500", ""], lambda c: text.strip_unit(c, "t")) == ["500", "500", ""]


def test_parse_gt(spark):
    values = [" 85000 t ", "85,000 t", "N/A", "", "85000", " 85000 t"]
    assert one_col(spark, values, text.parse_gt) == [85000, None, None, None, None, 85000]


def test_parse_size_both_or_neither(spark):
    values = ["333 x 60 m", "333x60", "333 x 60.5 m", "333.5 x 60 m", " 274 x 48 m ", None]
    lengths = one_col(spark, values, lambda c: text.parse_size(c)[0])
    widths = one_col(spark, values, lambda c: text.parse_size(c)[1])
    assert lengths == [333, None, 333, None, 274, None]
    assert widths == [60, None, 60, None, 48, None]


def test_course_speed_reads_a_decimal_course_like_the_source(spark):
    values = ["132° / 12.7 kn", "132.2° / 12.7 kn", "", "-"]
    assert one_col(spark, values, lambda c: text.parse_course_speed(c)[0]) == ["132", "132", None, None]
    assert one_col(spark, values, lambda c: text.parse_course_speed(c)[1]) == ["12.7", "2", None, None]
    fixed = one_col(spark, values[:2], lambda c: text.parse_course_speed(c, decimal_course=True)[0])
    assert fixed == ["132", "132.2"]


def test_grouped_int_and_dimensions(spark):
    assert one_col(spark, ["156,914", "-", "-5", "1.5", " 2015 "], text.parse_grouped_int) == \
        [156914, None, None, None, 2015]
    values = ["333 / 60", "333 / -", "333", "1 / 2 / 3"]
    assert one_col(spark, values, lambda c: text.parse_dimensions(c)[0]) == [333, 333, None, None]
    assert one_col(spark, values, lambda c: text.parse_dimensions(c)[1]) == [60, None, None, None]


def test_placeholders_labels_and_numbers(spark):
    assert one_col(spark, ["Premium users only", "n/a", "N/A ", "x"], text.blank_placeholders) == \
        ["", "", "N/A ", "x"]
    assert one_col(spark, ["Flag:", "A:b:"], text.clean_label) == ["Flag", "Ab"]
    assert one_col(spark, ["12.2", " 7 ", "1d", "NaN", "1,234", ""], text.to_number) == \
        [12.2, 7.0, None, None, None, None]


def test_large_vessels_and_candidates(spark):
    df = spark.createDataFrame([(400, 90000), (399, 80000), (399, 80001), (None, 90000)], "length long, gt long")
    assert selection.large_vessels(df).collect() == [(399, 80001)]
    df2 = spark.createDataFrame([(None, 60001), (201, None), (None, None), (200, 60000)], "length long, gt long")
    assert sorted(selection.enrichment_candidates(df2).collect(), key=str) == sorted([(None, 60001), (201, None)], key=str)


def test_segments(spark):
    df = spark.createDataFrame([("LNG/Oil Carrier",), ("oil barge",), ("Bulk Carrier",), (None,)], "ship_type string")
    both = selection.segment_oil_lng(df).collect()
    assert sorted(r.segment for r in both) == ["lng", "oil"]
    split = {r.ship_type: r.segment for r in selection.split_lng(df).collect()}
    assert split == {"LNG/Oil Carrier": "lng", "oil barge": "oil", "Bulk Carrier": "oil", None: "oil"}


def test_latest_per_key_mixes_rows_and_keeps_empty_text(spark):
    df = spark.createDataFrame([(1, "A", "2001", "X"), (2, "A", None, "")], "seq long, imo string, built string, flag string")
    (row,) = aggregates.latest_per_key(df, "imo", "seq", ["built", "flag"], "last_seq").collect()
    assert (row.built, row.flag, row.last_seq) == ("2001", "", 2)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "width double")
    (row,) = aggregates.describe_column(df, "width").collect()
    assert (row.p25, row.p50, row.p75) == (1.75, 2.5, 4.75)
    assert row["count"] == 4


def test_profile_of_nothing(spark):
    df = spark.createDataFrame([], "width double")
    (row,) = aggregates.describe_column(df, "width").collect()
    assert row["count"] == 0 and row.mean is None and row.std is None


def test_width_cut_needs_two_widths(spark):
    one = spark.createDataFrame([("1", 10.0, 100.0)], "imo string, width double, length double")
    assert cleaning.drop_width_outliers(one).count() == 0
    same = spark.createDataFrame([(str(i), 10.0, 100.0) for i in range(5)], "imo string, width double, length double")
    assert cleaning.drop_width_outliers(same).count() == 0
    reasons = {r.imo: r.reason for r in cleaning.width_outliers(one).collect()}
    assert reasons == {"1": "no_threshold"}


def test_bbox_ignores_corner_order(spark):
    df = spark.createDataFrame([(-95.45, 29.83, -93.60, 28.70), (-93.60, 28.70, -95.45, 29.83)],
                               "x1 double, y1 double, x2 double, y2 double")
    boxes = {tuple(r) for r in df.select(*normalize_bbox(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))).collect()}
    assert boxes == {(-95.45, 28.70, -93.60, 29.83)}


def test_coordinate_text(spark):
    assert one_col(spark, [-94.0, -95.45, 18.0, 0.5], coord_text, "double") == ["-94", "-95.45", "18", "0.5"]


def test_barrel_conversions(spark):
    df = spark.createDataFrame([(20000.0,)], "dwt double")
    (row,) = df.select(dwt_to_barrels(F.col("dwt")).alias("b"),
                       dwt_to_barrels(F.col("dwt"), density=0).alias("z"),
                       tonnes_to_barrels(F.col("dwt") * 0.8, F.lit(0.16)).alias("fo"),
                       tonnes_to_barrels(F.col("dwt") * 0.8, F.lit(0.11)).alias("gas")).collect()
    assert row.b == pytest.approx(147995.53, abs=0.01)
    assert row.z is None
    assert row.fo == pytest.approx(100000.0)
    assert row.gas == pytest.approx(145454.5, abs=0.1)


def test_decimal_course_option_reaches_the_job(spark, sf):
    from seaboard.plans import details

    default = {r.seq: r for r in details.details_row_cleaning(spark, sf).collect()}
    fixed = {r.seq: r for r in details.details_row_cleaning(spark, sf, decimal_course=True).collect()}
    assert default.keys() == fixed.keys()
    for seq, r in fixed.items():
        if r.course is not None and "." in r.course:
            assert default[seq].course == r.course.split(".")[0]


def test_chosen_zones_and_map_urls(spark):
    from seaboard.operators.zones import zone_boxes, zone_map_urls, zones_named

    zones = spark.createDataFrame([(1, "Gulf", -94.0, 18.0, -89.0, 23.0), (2, " Gulf", -94.0, 18.0, -89.0, 23.0), (3, "Bay", -95.45, 29.83, -93.6, 28.7)],
                                  "zone_id long, zone string, x1 double, y1 double, x2 double, y2 double")
    with pytest.raises(KeyError, match="Atlantis"):
        zones_named(zones, ["Gulf", "Atlantis"])
    (row,) = zone_map_urls(zone_boxes(zones_named(zones, ["Gulf", "Gulf"]))).collect()
    assert row.url == "https://map.example/map/get_data_json/sw_x:-94/sw_y:18/ne_x:-89/ne_y:23/zoom:9/station:0"
    bay = zone_boxes(zones_named(zones, ["Bay"])).first()
    assert (bay.min_lon, bay.min_lat, bay.max_lon, bay.max_lat) == (-95.45, 28.70, -93.60, 29.83)
