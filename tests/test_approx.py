"""Sketch-based results stay within their stated error of the exact ones."""

from __future__ import annotations

import os

import pytest

from seaboard.operators.selection import large_vessels, segment_oil_lng, type_registry
from seaboard.plans import positions, registry
from seaboard.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_approx_fleet_profile_rank_error(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    exact = {(r.segment, r.measure): r for r in registry.fleet_profile(spark, root).collect()}
    approx = {(r.segment, r.measure): r for r in registry.approx_fleet_profile(spark, root).collect()}
    assert exact.keys() == approx.keys()
    rows = segment_oil_lng(large_vessels(type_registry(read_table(spark, root, "registry_rows")))).collect()
    for key, a in approx.items():
        e = exact[key]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        values = sorted(float(r[key[1]]) for r in rows if r.segment == key[0] and r[key[1]] is not None)
        for q, got in zip((0.25, 0.5, 0.75), (a.p25, a.p50, a.p75)):
            if not values:
                assert got is None
                continue
            below = sum(v < got for v in values) / len(values)
            at_or_below = sum(v <= got for v in values) / len(values)
            assert got in values and below <= q + 0.01 and at_or_below >= q - 0.01


def test_approx_zone_vessel_counts_within_five_percent(spark, sf01):
    exact = {r.zone_id: r for r in positions.zone_vessel_counts(spark, sf01).collect()}
    for r in positions.approx_zone_vessel_counts(spark, sf01).collect():
        assert r.reports == exact[r.zone_id].reports
        v = exact[r.zone_id].vessels
        assert abs(r.vessels_estimate - v) <= 0.05 * v
