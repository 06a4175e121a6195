"""Visits against a plain sequential computation over small reports built here."""

from __future__ import annotations

from datetime import datetime, timedelta

from seaboard.operators.visits import zone_visits
from seaboard.plans import positions


def brute_force(rows, gap_hours):
    out = {}
    for key in sorted({(z, m) for z, m, _, _ in rows}):
        times = sorted((t, lid) for z, m, lid, t in rows if (z, m) == key)
        visit, last = 0, None
        for t, lid in times:
            if last is None or (t - last) > timedelta(hours=gap_hours):
                visit += 1
                out[(*key, visit)] = [t, t, 0]
            out[(*key, visit)][1] = t
            out[(*key, visit)][2] += 1
            last = t
    return {k: (v[0], v[1], v[2]) for k, v in out.items()}


def test_visits_match_sequential_rule(spark):
    base = datetime(2026, 1, 1, 20)
    offsets = [0, 1, 2, 3.5, 5, 11.5, 12, 30, 30, 31, 47.9, 48.1, 60]
    rows = [(1, 7, i, base + timedelta(hours=h)) for i, h in enumerate(offsets)]
    rows += [(1, 8, 100 + i, base + timedelta(hours=h * 7)) for i, h in enumerate(range(6))]
    rows += [(2, 7, 200, base)]
    df = spark.createDataFrame([(z, f"Z{z}", m, lid, t) for z, m, lid, t in rows],
                               "zone_id bigint, zone string, mmsi bigint, line_id bigint, reported_at timestamp")
    got = {(r.zone_id, r.mmsi, r.visit): (r.arrived_at, r.departed_at, r.reports)
           for r in zone_visits(df, gap_hours=6).collect()}
    assert got == brute_force(rows, 6)


def test_port_calls_cover_every_snapshot_row(spark, sf):
    calls = positions.port_calls(spark, sf)
    total = calls.groupBy().sum("reports").first()[0]
    assert total == positions.zone_snapshot(spark, sf).count()
    assert calls.filter("dwell_hours < 0").count() == 0


def test_zone_dwell_by_segment_matches_port_calls(spark, sf01):
    from seaboard.plans import vessel_info

    calls = positions.port_calls(spark, sf01).collect()
    types = {r.mmsi: r.ship_type for r in vessel_info.vessel_types_by_mmsi(vessel_info.parsed_messages(spark, sf01)).collect()}
    groups: dict = {}
    for c in calls:
        t = types.get(c.mmsi) or ""
        for seg, word in (("oil", "Oil"), ("lng", "LNG")):
            if word in t:
                groups.setdefault((c.zone_id, seg), []).append(c)
    got = {(r.zone_id, r.segment): r for r in vessel_info.zone_dwell_by_segment(spark, sf01).collect()}
    assert set(got) == set(groups)
    for key, visits in groups.items():
        r = got[key]
        hours = sorted(v.dwell_hours for v in visits)
        assert r.visits == len(visits) and r.vessels == len({v.mmsi for v in visits})
        assert abs(r.mean_hours - sum(hours) / len(hours)) < 1e-9 and r.max_hours == hours[-1]
        for q, got_q in ((0.25, r.p25_hours), (0.5, r.p50_hours), (0.75, r.p75_hours)):
            assert got_q in hours
            assert sum(h < got_q for h in hours) / len(hours) <= q + 0.01
            assert sum(h <= got_q for h in hours) / len(hours) >= q - 0.01
