"""Per-page records and enrichment, recomputed in plain Python from the long
attribute table, over the stored detail pages."""

from __future__ import annotations

import os

import pytest

from seaboard.plans import detail_pages

CONSUMED = set(detail_pages.CONSUMED_LABELS)


def _cut(value, suffix, keep):
    if value is None:
        return None
    if value.endswith(suffix):
        return value[: -len(suffix)]
    return value if keep else None


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_records_and_enrichment_match_sequential_fold(spark, data_root, tmp_path, folder):
    root = os.path.join(data_root, folder)
    status = {r.page_id: r for r in detail_pages.detail_page_status(spark, root).collect()}
    folded: dict[int, dict] = {pid: {} for pid, r in status.items() if r.status == "ok"}
    times: dict[int, str] = {}
    attrs = sorted(detail_pages.detail_attributes(spark, root).collect(),
                   key=lambda a: (a.page_id, {"ais": 0, "master": 1, "time": 2}[a.section], a.pos))
    for a in attrs:
        if a.section == "time":
            times[a.page_id] = a.value
        else:
            folded[a.page_id][a.label] = a.value
    records = {r.page_id: r for r in detail_pages.detail_records(spark, root).collect()}
    assert set(records) == set(status)
    for pid, r in records.items():
        assert r.attrs == folded.get(pid, {})
        assert r.last_report_ts == times.get(pid)

    latest = {}
    for r in records.values():
        if r.url not in latest or (r.fetched_at, r.page_id) > (latest[r.url].fetched_at, latest[r.url].page_id):
            latest[r.url] = r
    enriched = {r.seq: r for r in detail_pages.enrich_registry(spark, root, out=str(tmp_path / "e")).collect()}
    assert set(enriched) == {r.seq for r in detail_pages.oil_candidates(spark, root).collect()}
    for r in enriched.values():
        path = r.ship_details_url_path
        page = latest.get("https://registry.example" + path) if path and path.startswith("/vessels") else None
        m = page.attrs if page else {}
        assert r.attrs == {k: v for k, v in m.items() if k not in CONSUMED}
        assert (r.nt, r.dw) == (_cut(m.get("Net Tonnage"), " t", True), _cut(m.get("Deadweight"), " t", True))
        assert r.draught_m == _cut(m.get("Draught"), " m", False)
        assert r.current_draught_m == _cut(m.get("Current draught"), " m", False)
        assert r.last_report_ts == (page.last_report_ts if page else None)
