"""Round trips through page extraction: pages rendered here from known rows are
extracted again and must give those rows back.  The markup follows the
listing/detail/index layouts the extractors read; all values are made up for
the test."""

from __future__ import annotations

import html as html_lib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from seaboard.operators.extract import (
    extract_detail_pages, extract_index_pages, extract_listing_pages, fold_attributes, listing_rows_of,
    pagination_of, report_time_of, vessel_types_of,
)
from seaboard.plans.detail_pages import enrich, records_of
from seaboard.plans.listings import cut_series, refetch_queue

PAGE_SCHEMA = "page_id bigint, url string, crawl_id bigint, fetched_at timestamp, html string"


def listing_html(rows, total="1", with_tbody=True, with_pagination=True) -> str:
    trs = []
    for r in rows:
        flag = f'<div class="flag-icon" title="{html_lib.escape(r["country"])}"></div>' if r.get("country") is not None else ""
        trs.append(
            f'<tr><td class="v1"><a href="/x"><img src="/i.png"></a></td>'
            f'<td class="v2"><a href="/vessels/details/{r["imo"]}">{flag}'
            f'<div class="slna">{r["name"]}</div><div class="slty">{r["type"]}</div></a></td>'
            f'<td class="v3">{r["v3"]}</td><td class="v4">{r["v4"]}</td><td class="v5">{r["v5"]}</td>'
            f'<td class="v6">{r["v6"]}</td></tr>')
    body = "".join(trs)
    table = f'<table class="results"><thead><tr><th>x</th></tr></thead>{"<tbody>" + body + "</tbody>" if with_tbody else body}</table>'
    pager = f'<div class="pagination-controls"><span>page 1 / {total}</span></div>' if with_pagination else ""
    return f"<html><head><script>var a = '<td class=\"v2\">';</script></head><body><br>{table}{pager}</body></html>"


ROWS = [
    {"imo": "9000002", "country": " NATION_2 ", "name": "VESSEL 2", "type": "Crude Oil Tanker",
     "v3": "2015", "v4": "156,914", "v5": "-", "v6": "333 / 60"},
    {"imo": "", "country": None, "name": "A & B ", "type": "LNG Tanker",
     "v3": " 1999 ", "v4": "-5", "v5": "1.5", "v6": "274 / -"},
    {"imo": "9000004", "country": "Malta", "name": "ÅSGARD<br>II", "type": "Bulk Carrier",
     "v3": "", "v4": "80,000", "v5": "99,999", "v6": "301"},
]


def pages_df(spark, pages):
    return spark.createDataFrame(pages, PAGE_SCHEMA)


def test_listing_rows_round_trip(spark):
    t = datetime(2026, 1, 1)
    df = pages_df(spark, [(1, "https://s/vessels?type=601&page=1", 7, t, listing_html(ROWS, total="1,204"))])
    ex = extract_listing_pages(df)
    rows = listing_rows_of(ex).orderBy("row_pos").collect()
    assert [r.imo for r in rows] == ["9000002", "", "9000004"]
    assert [r.country for r in rows] == ["NATION_2", None, "Malta"]
    assert [r.name for r in rows] == ["VESSEL 2", "A & B", "ÅSGARDII"]
    assert [r.year_built for r in rows] == [2015, 1999, None]
    assert [r.gross_tons for r in rows] == [156914, None, 80000]
    assert [r.deadweight_tons for r in rows] == [None, None, 99999]
    assert [(r.length_m, r.width_m) for r in rows] == [(333, 60), (274, None), (None, None)]
    assert {(r.type_code, r.page) for r in rows} == {(601, 1)}
    (pg,) = pagination_of(ex).collect()
    assert (pg.stated_last, pg.completed) == (1204, False)


def test_listing_page_faults(spark):
    t = datetime(2026, 1, 1)
    bad_row = listing_html(ROWS).replace('<a href="/vessels/details/9000004">', "<a>")
    pages = [
        (1, "https://s/vessels?type=4&page=1", 1, t, listing_html(ROWS, with_tbody=False)),
        (2, "https://s/vessels?type=4&page=2", 1, t, "<html><p>Service unavailable</p></html>"),
        (3, "https://s/vessels?type=4&page=3", 1, t, bad_row),
        (4, "https://s/vessels?type=4&page=4", 1, t, listing_html(ROWS, with_pagination=False)),
        (5, "https://s/vessels?type=x&page=5", 1, t, listing_html(ROWS)),
    ]
    got = {r.page_id: (r.status, r.type_code) for r in extract_listing_pages(pages_df(spark, pages)).collect()}
    assert got == {1: ("no_results", 4), 2: ("no_results", 4), 3: ("bad_row", 4),
                   4: ("no_pagination", 4), 5: ("ok", None)}


def test_series_cut_at_first_completed_page_and_refetch(spark):
    t = datetime(2026, 1, 1)
    pages = [(p, f"https://s/vessels?type=6&page={p}", 1, datetime(2026, 1, 1, 0, p), listing_html(ROWS[:1], total="3"))
             for p in range(1, 6)]
    # Page 2 was first fetched broken, then fetched again.
    pages.append((10, "https://s/vessels?type=6&page=2", 1, t, "<html>error</html>"))
    pages.append((11, "https://s/vessels?type=6&page=9", 1, t, "<html>error</html>"))
    ex = extract_listing_pages(pages_df(spark, pages))
    assert sorted(r.page for r in cut_series(ex).collect()) == [1, 2, 3]
    assert sorted(r.page for r in cut_series(ex, page_max=2).collect()) == [1, 2]
    queue = refetch_queue(ex).collect()
    assert [(r.url, r.bad_fetches, r.last_status) for r in queue] == [("https://s/vessels?type=6&page=9", 1, "no_results")]


def test_vessel_types_from_latest_menu(spark):
    menu = ('<select id="advsearch-ship-type"><option value="601"> Crude Oil Tankers </option>'
            '<option value="4">All &amp; Cargos</option><option value="x">skip</option>'
            '<option value="601">Crude (all)</option></select>')
    pages = [(1, "u", 0, datetime(2026, 1, 1), "<select id='advsearch-ship-type'><option value='9'>Old</option></select>"),
             (2, "u", 0, datetime(2026, 2, 1), menu),
             (3, "u", 0, datetime(2026, 3, 1), "<p>error</p>")]
    df = spark.createDataFrame(pages, PAGE_SCHEMA).drop("crawl_id")
    got = sorted(tuple(r) for r in vessel_types_of(extract_index_pages(df)).collect())
    assert got == [(4, "All & Cargos"), (601, "Crude (all)")]


DETAIL = """<div id="ais-data">
  <div class="row param"><span itemprop="name">Destination</span><span itemprop="value">N/A</span></div>
  <div class="row param"><span class="name">Flag:</span><span class="value">NATION_1</span></div>
  <div class="row param"><span class="name">Current draught:</span><span class="value"> 12.2 m </span></div>
  <div class="row param"><span class="name">Orphan label</span></div>
  <time id="last_report_ts">Sep 10, 2016 08:31 UTC</time>
</div>
<section id="master-data">
  <div class="row param"><div class="name">Flag:</div><div class="value">NATION_2</div></div>
  <div class="row param"><div class="name">Deadweight:</div><div class="value">299999 t</div></div>
  <div class="row param"><div class="name">Net Tonnage:</div><div class="value">n/a</div></div>
  <div class="row param"><div class="name">Gross Tonnage:</div><div class="value">156914 t</div></div>
  <div class="row param"><div class="name">Crude (bbl):</div><div class="value">Premium users only</div></div>
  <div class="row param"><div class="name">Size:</div><div class="value">333 x 60 m</div></div>
  <div class="row param"><div class="name">Builder:</div><div class="value">Yard &amp; Sons<br>Hull 1</div></div>
</section>"""


def test_detail_attributes_and_enrichment(spark):
    t = datetime(2026, 1, 1)
    url = "https://registry.example/vessels/details/9000002"
    pages = [(1, url, 0, t, DETAIL), (2, url, 0, datetime(2025, 1, 1), DETAIL.replace("NATION_2", "OLD")),
             (3, "https://registry.example/vessels/details/1", 0, t, "<section id='master-data'></section>"),
             (4, "https://registry.example/vessels/details/2", 0, t, "<div id='ais-data'></div>")]
    ex = extract_detail_pages(spark.createDataFrame(pages, PAGE_SCHEMA).drop("crawl_id"))
    status = {r.page_id: (r.status, r.has_report_time) for r in ex.collect()}
    assert status == {1: ("ok", True), 2: ("ok", True), 3: ("no_ais_data", False), 4: ("no_master_data", False)}
    (page,) = ex.filter("page_id = 1").select(fold_attributes(F.col("attrs")).alias("m"),
                                             report_time_of(F.col("attrs")).alias("t")).collect()
    assert page.t == "Sep 10, 2016 08:31 UTC"
    assert page.m["Destination"] == "N/A" and page.m["Flag"] == "NATION_2"
    assert page.m["Net Tonnage"] == "" and page.m["Crude (bbl)"] == "" and page.m["Builder"] == "Yard & SonsHull 1"
    assert "Orphan label" not in page.m
    vessels = spark.createDataFrame(
        [(1, "9000002", "V", "Crude Oil Tanker", "F", "2015", 1, 1, 1, "/vessels/details/9000002"),
         (2, "9000003", "W", "Crude Oil Tanker", "F", "2015", 1, 1, 1, "/other/9000003")],
        "seq long, imo string, name string, ship_type string, flag string, built string, gt long, "
        "length long, width long, ship_details_url_path string")
    rows = {r.seq: r for r in enrich(vessels, records_of(ex)).collect()}
    assert (rows[1].dw, rows[1].nt, rows[1].current_draught_m, rows[1].draught_m) == ("299999", "", "12.2", None)
    assert rows[1].attrs["Flag"] == "NATION_2" and "Size" not in rows[1].attrs
    assert rows[2].attrs == {} and rows[2].last_report_ts is None


def test_resume_points_name_the_first_gap(spark):
    from seaboard.plans.listings import resume_points

    t = datetime(2026, 1, 1)
    ok5, ok3 = listing_html(ROWS[:1], total="5"), listing_html(ROWS[:1], total="3")
    pages = []
    # crawl 1: pages 1, 2, 4 of 5 usable -> page 3 is next
    pages += [(10 + p, f"https://s/vessels?type=1&page={p}", 1, t, ok5) for p in (1, 2, 4)]
    # crawl 2: pages 1-3 of 3 usable -> finished
    pages += [(20 + p, f"https://s/vessels?type=2&page={p}", 2, t, ok3) for p in (1, 2, 3)]
    # crawl 3: only page 3 (completed) usable, after a gap -> page 1 is next
    pages += [(33, "https://s/vessels?type=3&page=3", 3, t, ok3)]
    # crawl 4: only a failed fetch -> page 1 is next
    pages += [(41, "https://s/vessels?type=4&page=1", 4, t, "<p>error</p>")]
    got = {(r.crawl_id, r.next_page, r.url) for r in resume_points(extract_listing_pages(pages_df(spark, pages)), "https://s").collect()}
    assert got == {(1, 3, "https://s/vessels?type=1&page=3"), (3, 1, "https://s/vessels?type=3&page=1"),
                   (4, 1, "https://s/vessels?type=4&page=1")}


def test_listing_url_plan(spark):
    from seaboard.operators.crawl import listing_urls

    types = spark.createDataFrame([(4, 3), (6, None), (7, 0)], "type_code bigint, last bigint")
    got = sorted((r.type_code, r.page) for r in listing_urls(types, "https://s", last_col="last").collect())
    assert got == [(4, 1), (4, 2), (4, 3), (6, 1), (7, 1)]
    capped = sorted((r.type_code, r.page) for r in listing_urls(types, "https://s", 2, 2, last_col="last").collect())
    assert capped == [(4, 2), (6, 2), (7, 2)]
    (url,) = {r.url for r in listing_urls(types, "https://s", last_col="last").filter("type_code = 6").collect()}
    assert url == "https://s/vessels?type=6&page=1"
    with pytest.raises(ValueError):
        listing_urls(types, "https://s", page_start=0)


def test_head_keeps_exactly_n_rows(spark, sf, tmp_path):
    from seaboard.plans import detail_pages

    oil = detail_pages.oil_candidates(spark, sf)
    first = sorted(r.seq for r in oil.collect())[:3]
    enriched = detail_pages.enrich_registry(spark, sf, head=3, out=str(tmp_path / "e"))
    assert sorted(r.seq for r in enriched.collect()) == first
    urls = detail_pages.detail_urls(spark, sf, head=3).collect()
    assert {r.seq for r in urls} <= set(first)
