"""Voyage jobs over small made-up tracks and messages, against plain loops; and the vessel sequences they build on."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta, timezone
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from seaboard.functions.payloads import eta_near
from seaboard.operators.sequences import with_next, with_previous
from seaboard.plans import listings, registry, vessel_info, voyages
from seaboard.schemas import TABLE_SCHEMAS

START = datetime(2025, 12, 28, tzinfo=timezone.utc)
# Made-up zones: 2 overlaps 1, and 4 lies apart.
ZONES = {1: (0, 0, 10, 10), 2: (5, 5, 15, 15), 3: (20, 0, 30, 10), 4: (-50, -50, -40, -40)}
NAMES = {1: ["Alpha ", "ALPHA ROADS"], 2: ["alpha", ""], 3: ["Beta"], 4: None}
TYPES = {100: "Crude Oil Tanker", 200: "LNG Tanker", 300: "LNG/Oil Carrier", 400: "Bulk Carrier"}


def _tables(spark, root: str, seed: int) -> tuple[list, list]:
    """Write the tables; vessel 100 reports by the minute, the others with gaps of days."""
    rng = random.Random(seed)
    places = [(2, 2), (7, 7), (12, 12), (10, 10), (25, 5), (16, 16), (91 * 2, 91), (-60, 0)]
    track, messages = [], []
    for mmsi in TYPES:
        at = START
        for _ in range(300 if mmsi == 100 else 60):
            at += timedelta(minutes=rng.choice([0, 1, 1, 30]) if mmsi == 100 else rng.choice([0, 60, 3000]))
            lon, lat = rng.choice(places)
            track.append((len(track), mmsi, at, min(lon, 181), lat))
    for k in range(240):
        mmsi = rng.choice(list(TYPES))
        at = rng.choice([t for _, m, t, *_ in track if m == mmsi]) + timedelta(minutes=rng.choice([0, 0, 7, 900]))
        messages.append({"msg_id": k, "mmsi": mmsi, "at": at, "draught": rng.choice([8.0, 8.0, 9.5, 12.1, None]), "dest": rng.choice([" alpha", "BETA", "Gamma", "", None]),
                         "eta": rng.choice(["Jan 2, 05:00", "Dec 30, 23:30", "soon"])})
    # Rows delivered twice.
    lines = [(i, "rx", at, at, "\t".join(map(str, [lat * 600000, lon * 600000, 0, 0, 511, mmsi, "N", 1]))) for i, mmsi, at, lon, lat in track] * 2
    said = [(m["msg_id"], m["at"], json.dumps({"pn": f"9{m['mmsi']}-{m['mmsi']}-x", "t": str(int(m["at"].timestamp())), "type": TYPES[m["mmsi"]], "dest": m["dest"],
                                                "etastamp": m["eta"], "draught": m["draught"]})) for m in messages] * 2
    weights = [(k, f"9{m}", "X", "X", "2000", None, None, f"{w} t", None, None, None, f"{100 + k} x {20 + k} m", None, None, None, None) for k, (m, w) in enumerate({100: 1000, 300: 3000, 400: 5}.items())]
    tables = {"position_lines": lines, "vessel_info": said, "detail_rows": weights, "port_zones": [(z, f"Z{z}", *map(float, box)) for z, box in ZONES.items()],
              "zone_details": [(z, "port", names) for z, names in NAMES.items()]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    return track, messages


def _zones_at(lon: float, lat: float) -> set[int]:
    return {z for z, (a, b, c, d) in ZONES.items() if a <= lon <= c and b <= lat <= d}


def _tracks(track: list) -> dict[int, list]:
    return {mmsi: sorted((at, i, lon, lat) for i, m, at, lon, lat in track if m == mmsi and lat <= 90) for mmsi in TYPES}


@pytest.mark.parametrize("seed", [1, 2])
def test_voyage_jobs_match_plain_loops(spark, tmp_path, seed):
    track, messages = _tables(spark, str(tmp_path), seed)
    tracks, root = _tracks(track), str(tmp_path)

    expected = set()
    for m in messages:
        for zone, names in NAMES.items():
            if m["dest"] and m["dest"].strip().upper() in {n.strip().upper() for n in names or []}:
                inside = [(at, zone in _zones_at(lon, lat)) for at, _, lon, lat in tracks[m["mmsi"]]]
                entries = [at for (at, now), before in zip(inside, [False, *(x for _, x in inside)], strict=False) if now and not before]
                expected.add((m["msg_id"], zone, min((at for at in entries if at > m["at"]), default=None)))
    got = voyages.destination_arrivals(spark, root).select("msg_id", "zone_id", F.unix_seconds("arrived_at")).collect()
    assert {tuple(r) for r in got} == {(m, z, at and int(at.timestamp())) for m, z, at in expected} and len(got) == len(expected)
    assert {x[2] is None for x in expected} == {True, False}

    transfers = {}
    for mmsi, kind in TYPES.items():
        steps = sorted((m["at"], m["msg_id"], m["draught"]) for m in messages if m["mmsi"] == mmsi and m["draught"])
        for (start, _, before), (end, msg, after) in pairwise(steps):
            for at, _, lon, lat in tracks[mmsi]:
                for zone in _zones_at(lon, lat):
                    if "Bulk" not in kind and before != after and start <= at <= end:
                        key = msg, zone, "load" if after > before else "discharge"
                        transfers[key] = transfers.get(key, 0) + 1
    got = voyages.cargo_transfers(spark, root).collect()
    assert {(r.msg_id, r.zone_id, r.transfer): r.reports for r in got} == transfers and len(got) == len(transfers)

    flows = {}
    for mmsi, kind in TYPES.items():
        stops = [(at, _zones_at(lon, lat)) for at, _, lon, lat in tracks[mmsi] if _zones_at(lon, lat)]
        for (_, a), (at, b) in pairwise(stops):
            for segment in [s for s, word in (("oil", "Oil"), ("lng", "LNG")) if word in kind]:
                for x in a - b:
                    for y in b - a:
                        flow = flows.setdefault((x, y, segment, at.strftime("%Y-%m-01")), [0, set(), 0])
                        flow[0] += 1
                        flow[1].add(mmsi)
                        flow[2] += {100: 1000, 300: 3000}.get(mmsi, 0) / 0.85 * 6.28981
    got = {(r.from_zone_id, r.to_zone_id, r.segment, str(r.month)): (r.voyages, r.vessels, r.barrels or 0) for r in voyages.tanker_trade_flows(spark, root).collect()}
    assert got == {k: (n, len(v), pytest.approx(b)) for k, (n, v, b) in flows.items()}


def test_expected_arrivals_take_the_latest_destination(spark, tmp_path):
    _, messages = _tables(spark, str(tmp_path), 3)
    expected = {}
    for mmsi, kind in TYPES.items():
        last = max((m for m in messages if m["mmsi"] == mmsi), key=lambda m: (m["at"], m["msg_id"]))
        due = {"Jan 2, 05:00": "2026-01-02", "Dec 30, 23:30": "2025-12-30"}.get(last["eta"], "None")
        for zone in {" alpha": [1, 2], "BETA": [3]}.get(last["dest"], []):
            for segment in [s for s, word in (("oil", "Oil"), ("lng", "LNG")) if word in kind]:
                expected[zone, due, segment] = expected.get((zone, due, segment), 0) + 1
    got = {(r.zone_id, str(r.due_on), r.segment): r.vessels for r in voyages.expected_tanker_arrivals(spark, str(tmp_path)).collect()}
    assert got == expected


@pytest.mark.parametrize("text,reported,expected", [
    ("Jan 1, 00:00", "2025-12-31 23:00", "2026-01-01 00:00"), ("Dec 31, 23:59", "2026-01-01 00:00", "2025-12-31 23:59"),
    ("Jul 2, 12:00", "2026-01-01 00:00", "2025-07-02 12:00"), ("Feb 29, 12:00", "2025-03-01 00:00", "2024-02-29 12:00"),
    ("Feb 29, 12:00", "2026-03-01 00:00", None), ("Sep 31, 07:00", "2026-09-01 00:00", None), ("N/A", "2026-09-01 00:00", None), (None, "2026-09-01 00:00", None),
])
def test_dates_without_a_year(spark, text, reported, expected):
    df = spark.createDataFrame([(text, reported)], "text string, at string")
    assert df.select(F.date_format(eta_near(F.col("text"), F.to_timestamp("at")), "yyyy-MM-dd HH:mm")).first()[0] == expected


def test_neighbours_across_days(spark):
    rng = random.Random(5)
    rows = [(k, START + timedelta(hours=rng.choice([0, 1, 2, 3, 200]) * h), i) for k in "ab" for i, h in enumerate(range(40))]
    df = spark.createDataFrame(rows, "key string, at timestamp, i int")
    previous = {(r.key, r.i): r.previous and r.previous.i for r in with_previous(df, "key", ["at", "i"], ["i"]).collect()}
    ordered = {k: sorted((at, i) for key, at, i in rows if key == k) for k in "ab"}
    assert previous == {(k, i): before for k, row in ordered.items() for (_, i), before in zip(row, [None, *(i for _, i in row)], strict=False)}
    asked = [(k, START + timedelta(hours=h), "kept") for k in "abc" for h in range(-30, 8000, 97)] + [(k, at, "same time") for k, at, _ in rows]
    found = with_next(spark.createDataFrame(asked, "key string, at timestamp, next_day string"), df, ["key"], "at").collect()
    want = lambda k, at: next((i for t, i in ordered.get(k, []) if t > at), None)
    assert len(found) == len(asked)
    assert all((r.next and r.next.i) == want(r.key, r.at.replace(tzinfo=timezone.utc)) for r in found)


def test_ship_map_of_chosen_zones(spark, sf):
    everywhere = vessel_info.zone_ship_map(spark, sf)
    zones = sorted({r.zone for r in everywhere.select("zone").collect()})
    chosen = vessel_info.zone_ship_map(spark, sf, [zones[0], zones[0]])
    assert sorted(map(str, chosen.collect())) == sorted(map(str, everywhere.where(F.col("zone") == zones[0]).collect()))
    with pytest.raises(KeyError):
        vessel_info.zone_ship_map(spark, sf, [zones[0], "Nowhere"])


def test_registry_of_chosen_type_codes(spark, sf01, tmp_path):
    rows = [r for r in listings.build_registry(spark, sf01).collect() if r.imo.strip()]
    codes = sorted({r.type_code for r in rows})[:2]
    merged = listings.registry_from_listings(spark, sf01, [*codes, *codes], out=str(tmp_path / "out"))
    listed = {}
    for r in rows:
        if r.type_code in codes:
            listed.setdefault(r.imo, set()).add(r.type_code)
    assert {r.imo: r.type_codes for r in merged.collect()} == {imo: sorted(c) for imo, c in listed.items()}
    # The export reads back with the numbers of a listing row of the vessel.
    numbers = {(r.imo, r.gross_tons, r.length_m if r.width_m else None) for r in rows}
    export = spark.read.option("header", True).csv(str(tmp_path / "out/csv")).withColumn("seq", F.monotonically_increasing_id())
    typed = registry.type_registry(export).collect()
    assert len(typed) == len(listed) and {(r.imo, r.gt, r.length) for r in typed} <= numbers
