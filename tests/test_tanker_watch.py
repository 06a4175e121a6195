"""Silences, meetings, stopping areas and flags over small made-up tables, against the reference SQL."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from seaboard.plans import flag_history, stopping_areas, tanker_watch
from seaboard.schemas import TABLE_SCHEMAS
from tests.oracle import assert_same

START = datetime(2025, 12, 28, tzinfo=timezone.utc)
TYPES = {100: "Crude Oil Tanker", 200: "LNG Tanker", 300: "LNG/Oil Carrier", 400: "Bulk Carrier"}


def _write(spark, root: str, **tables: list) -> None:
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))


@pytest.fixture()
def crowded(spark, tmp_path) -> str:
    """Ships within a few kilometres of each other on both sides of longitude 180, some near the pole; every line comes twice."""
    rng = random.Random(7)
    lines, messages = [], []
    for mmsi, kind in TYPES.items():
        at = START
        for _ in range(150):
            at += timedelta(minutes=rng.choice([0, 20, 45, 60, 60, 1380, 1500, 4400]))
            lat, lon = rng.choice([(0, 180), (0, -180), (0, 179.99), (0.1, -179.99), (0.01, 179.985), (89.99, 0), (89.995, 170), (0.126, 179.8)])
            lines.append((len(lines), "rx", at, at, "\t".join(map(str, [round(lat * 600000), round(lon * 600000), 0, rng.choice([0, 5, 10, 120]), 511, mmsi, "N", 1]))))
            if rng.random() < 0.3:
                said = at + timedelta(minutes=rng.choice([0, 0, 30]))
                messages.append((len(messages), said, json.dumps({"pn": f"9{mmsi}-{mmsi}-x", "t": str(int(said.timestamp())), "type": kind, "draught": rng.choice([8.0, 9.5, 12.1, None])})))
    # Ships that lie still alone, so that the crowded cells stand out.
    lines += [(1000 + k, "rx", START, START, f"{(k - 20) * 1200000}\t{k * 1800000}\t0\t0\t511\t{1000 + k}\tN\t1") for k in range(40)]
    # Made-up zones: one ends at the edge of a cell, one holds longitude 180, and one lies apart.
    zones = [(1, "A", 179.0, -1.0, 179.75, 1.0), (2, "B", 179.9, 0.0, 180.0, 0.005), (3, "C", 10.0, 10.0, 11.0, 11.0)]
    _write(spark, str(tmp_path), position_lines=lines * 2, vessel_info=messages * 2, port_zones=zones)
    return str(tmp_path)


@pytest.mark.parametrize("module,job", [(tanker_watch, "tanker_dark_periods"), (tanker_watch, "tanker_meetings"), (stopping_areas, "stopping_areas")])
def test_jobs_over_a_crowded_sea(spark, crowded, module, job):
    found = getattr(module, job)(spark, crowded)
    assert found.count() > 1
    assert_same(found, crowded, getattr(module, f"{job.upper()}_SQL"))


def test_meetings_end_after_a_day_apart(spark, tmp_path):
    """Two tankers at one place meet again 24 hours later, which goes on, and a second more than that later, which starts afresh."""
    day = timedelta(hours=24)
    times = [START, START + day, START + 2 * day + timedelta(seconds=1)]
    lines = [(10 * k + m, "rx", at, at, f"0\t0\t0\t{k}\t511\t{mmsi}\tN\t1") for k, at in enumerate(times) for m, mmsi in enumerate([100, 200])]
    messages = [(m, START, json.dumps({"pn": f"9{m}-{m}-x", "t": "1", "type": TYPES[m]})) for m in (100, 200)]
    _write(spark, str(tmp_path), position_lines=lines, vessel_info=messages, port_zones=[(1, "A", 0.0, 0.0, 1.0, 1.0)])
    got = [tuple(r) for r in tanker_watch.tanker_meetings(spark, str(tmp_path)).select("reports", "max_speed_kn", "min_km", "zone_ids").orderBy("reports").collect()]
    assert got == [(2, 0.2, 0.0, [1]), (4, 0.1, 0.0, [1])]


def test_flag_periods_do_not_depend_on_stretches(spark, tmp_path):
    rng = random.Random(3)
    texts = ["Malta", "Malta ", "malta", "Panama", None, "", "N/A", "premium users only"]
    rows = [(seq, rng.choice(["1", " 1", "1", "2", "", None]), rng.choice(texts), rng.choice(texts), *[None] * 11, rng.choice(["Jan 2, 2026 05:00 UTC", "soon", None]))
            for seq in range(-20, 300) if rng.random() < 0.8]
    _write(spark, str(tmp_path), detail_rows=rows)
    for stretch in (1, 7, 1000):
        assert_same(flag_history.vessel_flag_history(spark, str(tmp_path), stretch), str(tmp_path), flag_history.VESSEL_FLAG_HISTORY_SQL)
