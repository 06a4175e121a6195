"""Decoding of a vessel-info message and a position line with known values."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seaboard.plans.positions import decode_positions, rejected_lines
from seaboard.plans.vessel_info import decode_messages, rejected_messages, with_identity

# A made-up vessel; the values below are worked out from its message and line.
MESSAGE = ('{"pn":"9000017-244000001-0f1e2d3c","imo":"9000017","name":"TEST HERON","type":"Oil Products Tanker","gt":"51200",'
           '"year":2008,"t":"1700000000","timestamp":"Nov 14, 2023 22:13 UTC","dest":"PORT ALPHA","etastamp":"Nov 16, 05:30",'
           '"ship_speed":9.8,"ship_course":271.0,"draught":8.4,"sar":false,"ff":true,"vo":2,"__id":"42",'
           '"direct_link":"\\/vessels\\/TEST-HERON"}')


def test_vessel_info_message(spark):
    df = spark.createDataFrame(
        [(1, datetime(2016, 9, 10, 9), MESSAGE), (2, datetime(2016, 9, 10, 9), MESSAGE[:120]),
         (3, datetime(2016, 9, 10, 9), '{"imo": true, "ship_speed": "12.7", "vo": 1.5, "gt": "34,830"}'),
         (4, datetime(2016, 9, 10, 9), "[1, 2]"), (5, datetime(2016, 9, 10, 9), "")],
        "msg_id bigint, received_at timestamp, payload string")
    got = {r.msg_id: r for r in decode_messages(df).collect()}
    assert sorted(got) == [1, 3]
    m = got[1]
    assert m.reported_at == datetime(2023, 11, 14, 22, 13, 20)
    assert m.report_time == datetime(2023, 11, 14, 22, 13)
    assert (m.gt_tons, m.year, m.site_id, m.eta_text) == (51200, "2008", "42", "Nov 16, 05:30")
    assert m.direct_link == "/vessels/TEST-HERON"
    assert (m.speed_kn, m.course_deg, m.draught_m, m.sar, m.ff, m.vo) == (9.8, 271.0, 8.4, False, True, 2)
    odd = got[3]
    assert (odd.imo, odd.speed_kn, odd.vo, odd.gt_tons) == (None, None, None, None)
    assert sorted(r.msg_id for r in rejected_messages(df).collect()) == [2, 4, 5]
    (link,) = with_identity(decode_messages(df)).select("link_imo", "link_mmsi").collect()
    assert tuple(link) == ("9000017", 244000001)


@pytest.mark.parametrize("payload", ["{'imo':'1'}", '{"imo":"1"} {"imo":"2"}', '{"imo":"1"} x}', '{"imo":"1"},{"imo":"2"}', '{"imo":'])
def test_more_or_less_than_one_object_is_rejected(spark, payload):
    df = spark.createDataFrame([(1, datetime(2023, 1, 1), payload)], "msg_id bigint, received_at timestamp, payload string")
    assert decode_messages(df).count() == 0 and rejected_messages(df).count() == 1


@pytest.mark.parametrize("payload,gt,imo,speed", [
    ('{"gt":34830.50,"imo":1e3,"ship_speed":1e400}', "34830.50", "1e3", None),
    ('{"old":{"gt":7.0},"gt": 12345678901234567890123,"imo":-0.0,"ship_speed":12}', "12345678901234567890123", "-0.0", 12.0),
    ('{"gt":"1","gt":"2","imo":"\\"gt\\":5","ship_speed":1.5}', "2", '"gt":5', 1.5),
    ('{"gt":1,"gt":2.50}', "2.50", None, None),
])
def test_numbers_keep_their_text_and_keys_may_repeat(spark, payload, gt, imo, speed):
    df = spark.createDataFrame([(1, datetime(2023, 1, 1), payload)], "msg_id bigint, received_at timestamp, payload string")
    (m,) = decode_messages(df).collect()
    assert (m.gt, m.imo, m.speed_kn) == (gt, imo, speed)
    assert rejected_messages(df).count() == 0


def test_odd_values_give_null(spark):
    payload = '{"t":"1473496265000000","gt":"34830\\n","ship_speed":"NaN","draught":"Infinity"}'
    df = spark.createDataFrame([(1, datetime(2023, 1, 1), payload)], "msg_id bigint, received_at timestamp, payload string")
    (m,) = decode_messages(df).collect()
    assert (m.reported_at, m.gt_tons, m.speed_kn, m.draught_m) == (None, None, None, None)


def test_position_line(spark):
    line = "31170000\t-2430000\t2710\t98\t268\t244000001\tTEST HERON\t1"
    df = spark.createDataFrame(
        [(1, "rx-01", datetime(2016, 9, 10), datetime(2016, 9, 10), line + "\r\n"),
         (2, "rx-01", datetime(2016, 9, 10), datetime(2016, 9, 10), line + "\textra"),
         (3, "rx-01", datetime(2016, 9, 10), datetime(2016, 9, 10), line.replace("2710", "NaN")),
         (4, "rx-01", datetime(2016, 9, 10), datetime(2016, 9, 10), ""),
         (5, "rx-01", datetime(2016, 9, 10), datetime(2016, 9, 10), line.replace("2710", "2710\n"))],
        "line_id bigint, source string, reported_at timestamp, received_at timestamp, line string")
    (p,) = decode_positions(df).collect()
    assert p.lat == pytest.approx(51.95, abs=1e-6) and p.lon == pytest.approx(-4.05, abs=1e-6)
    assert (p.course, p.speed, p.mmsi, p.name, p.heading_raw, p.status_raw) == \
        (271.0, 9.8, 244000001, "TEST HERON", "268", "1")
    rejects = {r.line_id: r.fields for r in rejected_lines(df).collect()}
    assert rejects == {2: 9, 3: 8, 4: 1, 5: 8}
    assert decode_positions(df).select(F.col("lat") > 0).first()[0]


def test_parse_jobs_quarantine_what_does_not_parse(spark, sf, tmp_path):
    from seaboard.plans import positions, vessel_info

    vessel_info.parse_vessel_info(spark, sf, quarantine=str(tmp_path / "vi")).count()
    positions.parse_position_lines(spark, sf, quarantine=str(tmp_path / "pl")).count()
    assert spark.read.parquet(str(tmp_path / "vi")).count() == vessel_info.vessel_info_rejects(spark, sf).count()
    assert spark.read.parquet(str(tmp_path / "pl")).count() == positions.position_line_rejects(spark, sf).count()
