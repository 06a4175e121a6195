"""The registry's page-series cut, recomputed in plain Python from the page
status and pagination tables, over the stored listing crawls."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from seaboard.plans import listings


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_series_cut_matches_sequential_rule(spark, data_root, tmp_path, folder):
    root = os.path.join(data_root, folder)
    status = listings.listing_page_status(spark, root).collect()
    pagination = {r.page_id: r for r in listings.listing_pagination(spark, root).collect()}
    chosen = {}
    for r in status:
        if r.status != "ok" or r.type_code is None or r.page is None:
            continue
        key = (r.crawl_id, r.url)
        if key not in chosen or (r.fetched_at, r.page_id) > (chosen[key].fetched_at, chosen[key].page_id):
            chosen[key] = r
    series: dict[tuple, list] = {}
    for r in chosen.values():
        series.setdefault((r.crawl_id, r.type_code), []).append(r)
    kept = set()
    for pages in series.values():
        pages = sorted(p for p in pages if p.page >= 1)
        done = [p.page for p in pages if pagination[p.page_id].completed]
        last = min(done) if done else None
        kept |= {p.page_id for p in pages if last is None or p.page <= last}
    rows_per_page = Counter(r.page_id for r in listings.listing_rows(spark, root).collect())
    expected = Counter()
    by_id = {r.page_id: r for r in status}
    for pid in kept:
        expected[(by_id[pid].crawl_id, by_id[pid].page)] += rows_per_page[pid]
    got = Counter((r.crawl_id, r.page) for r in listings.build_registry(spark, root, out=str(tmp_path / "b")).collect())
    assert got == +expected


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_resume_and_refetch_match_sequential_rule(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    status = listings.listing_page_status(spark, root).collect()
    pagination = {r.page_id: r for r in listings.listing_pagination(spark, root).collect()}
    chosen = {}
    for r in status:
        if r.status == "ok" and r.type_code is not None and r.page is not None:
            key = (r.crawl_id, r.url)
            if key not in chosen or (r.fetched_at, r.page_id) > (chosen[key].fetched_at, chosen[key].page_id):
                chosen[key] = r
    usable: dict[tuple, dict] = {}
    for r in chosen.values():
        usable.setdefault((r.crawl_id, r.type_code), {})[r.page] = pagination[r.page_id].completed
    expected = {}
    for crawl, code in {(r.crawl_id, r.type_code) for r in status if r.type_code is not None}:
        pages = usable.get((crawl, code), {})
        nxt = 1
        while nxt in pages:
            nxt += 1
        if not any(done and p < nxt for p, done in pages.items()):
            expected[crawl] = (code, nxt)
    got = {r.crawl_id: (r.type_code, r.next_page) for r in listings.resume_listing_crawl(spark, root).collect()}
    assert got == expected

    groups: dict[tuple, list] = {}
    for r in status:
        groups.setdefault((r.crawl_id, r.url), []).append(r)
    expected_queue = {k: (len(v), max(v, key=lambda r: (r.fetched_at, r.page_id)).status)
                      for k, v in groups.items() if all(r.status != "ok" for r in v)}
    got_queue = {(r.crawl_id, r.url): (r.bad_fetches, r.last_status)
                 for r in listings.listing_refetch_queue(spark, root).collect()}
    assert got_queue == expected_queue


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_registry_listing_reconcile_matches_sequential_rule(spark, data_root, folder):
    from seaboard.plans import registry

    root = os.path.join(data_root, folder)
    reg = {}
    for r in registry.registry_typed(spark, root).collect():
        key = r.imo.strip()
        if key not in reg or r.seq > reg[key].seq:
            reg[key] = r
    fetched = {r.page_id: r.fetched_at for r in listings.listing_page_status(spark, root).collect()}
    lst = {}
    for r in listings.listing_rows(spark, root).collect():
        if r.imo == "":
            continue
        rank = (fetched[r.page_id], r.page_id, r.row_pos)
        if r.imo not in lst or rank > lst[r.imo][0]:
            lst[r.imo] = (rank, r)

    def differs(a, b):
        return a is not None and b is not None and a != b

    expected = {}
    for imo in set(reg) & set(lst):
        g, l_ = reg[imo], lst[imo][1]
        expected[imo] = (g.gt, l_.gross_tons, g.length, l_.length_m, g.width, l_.width_m,
                         differs(g.gt, l_.gross_tons),
                         differs(g.length, l_.length_m) or differs(g.width, l_.width_m))
    got = {r.imo: tuple(r)[1:] for r in listings.registry_listing_reconcile(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_flag_changes_match_sequential_rule(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    fetched = {r.page_id: r.fetched_at for r in listings.listing_page_status(spark, root).collect()}
    lst = {}
    for r in listings.listing_rows(spark, root).collect():
        rank = (fetched[r.page_id], r.page_id, r.row_pos)
        if r.imo != "" and (r.imo not in lst or rank > lst[r.imo][0]):
            lst[r.imo] = (rank, r.country)
    reg = {}
    for r in spark.read.parquet(os.path.join(root, "registry_rows.parquet")).collect():
        key = r.imo.strip()
        if key and (key not in reg or r.seq > reg[key][0]):
            reg[key] = (r.seq, r.flag)
    det = {}
    for r in spark.read.parquet(os.path.join(root, "detail_rows.parquet")).collect():
        key = (r.imo or "").strip()
        if key and r.flag is not None and (key not in det or r.seq > det[key][0]):
            det[key] = (r.seq, r.flag)
    expected = {}
    for imo in set(lst) | set(reg) | set(det):
        vals = [lst.get(imo, (None, None))[1], reg.get(imo, (None, None))[1], det.get(imo, (None, None))[1]]
        distinct = {v.strip() for v in vals if v is not None}
        if len(distinct) >= 2:
            expected[imo] = (*vals, len(distinct))
    got = {r.imo: tuple(r)[1:] for r in listings.flag_changes(spark, root).collect()}
    assert got == expected
