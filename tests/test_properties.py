"""Properties: results do not depend on partitioning or input order, folds are
idempotent, the LNG split is a partition, boxes ignore corner order."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seaboard.functions.geo import normalize_bbox
from seaboard.operators.aggregates import latest_per_key
from seaboard.operators.details_state import detail_state, merge_states, state_view
from seaboard.operators.ordering import union_listings, with_seq
from seaboard.operators.selection import split_lng, to_canonical
from seaboard.schemas import DETAIL_TEXT_COLUMNS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
value = st.one_of(st.none(), st.sampled_from(["", "a", " b", "12.2 m"]))
detail_rows = st.lists(st.tuples(st.sampled_from(["1", "2", "", "  "]), value, value), min_size=1, max_size=12)


def _frame(spark, rows):
    data = [(i, imo, a, b) for i, (imo, a, b) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, imo string, flag string, built string")


@SETTINGS
@given(rows=detail_rows, parts=st.integers(1, 5))
def test_latest_per_key_ignores_partitioning(spark, rows, parts):
    df = _frame(spark, rows)
    base = sorted(latest_per_key(df, "imo", "seq", ["flag", "built"]).collect())
    shuffled = sorted(latest_per_key(df.repartition(parts), "imo", "seq", ["flag", "built"]).collect())
    assert base == shuffled
    for r in base:
        mine = [x for x in enumerate(rows) if x[1][0] == r.imo]
        assert r.flag == next((a for _, (_, a, _) in reversed(mine) if a is not None), None)


@SETTINGS
@given(rows=detail_rows, cut=st.integers(0, 12))
def test_state_merge_is_order_free_and_idempotent(spark, rows, cut):
    df = _frame(spark, rows)
    for c in DETAIL_TEXT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    whole = sorted(state_view(detail_state(df)).collect())
    a, b = detail_state(df.filter(F.col("seq") < cut)), detail_state(df.filter(F.col("seq") >= cut))
    merged = merge_states(a, b)
    assert sorted(state_view(merged).collect()) == whole
    assert sorted(state_view(merge_states(b, a)).collect()) == whole
    assert sorted(state_view(merge_states(merged, b)).collect()) == whole


@SETTINGS
@given(types=st.lists(st.one_of(st.none(), st.sampled_from(["LNG Tanker", "LNG/Oil Carrier", "Bulk Carrier",
                                                            "lng barge", "Oil"])), min_size=1, max_size=10))
def test_lng_split_is_a_partition(spark, types):
    df = spark.createDataFrame([(t,) for t in types], "ship_type string")
    out = split_lng(df).collect()
    assert len(out) == len(types)
    assert all(r.segment == ("lng" if r.ship_type and "LNG" in r.ship_type else "oil") for r in out)


@SETTINGS
@given(x1=st.floats(-180, 180), y1=st.floats(-90, 90), x2=st.floats(-180, 180), y2=st.floats(-90, 90))
def test_boxes_ignore_corner_order(spark, x1, y1, x2, y2):
    df = spark.createDataFrame([(x1, y1, x2, y2), (x2, y2, x1, y1), (x1, y2, x2, y1)], "a double, b double, c double, d double")
    boxes = {tuple(r) for r in df.select(*normalize_bbox(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()}
    assert len(boxes) == 1


def test_canonical_names_and_union(spark):
    listing = spark.createDataFrame([("A", "X", "Oil", "1", 2015, 1000)],
                                    "country string, name string, type string, imo string, `year-built` int, `gross-tons` int")
    details = spark.createDataFrame([("1", "Z", "9.1", "12° / 1 kn", "1 x 2 m")],
                                    "IMO string, Flag string, Draught string, `Course/Speed` string, Size string")
    canon = union_listings(to_canonical(listing, "listing"), to_canonical(details, "details"))
    assert set(canon.columns) == {"flag", "name", "ship_type", "imo", "built", "gross_tons", "draught_m"}
    assert canon.count() == 2


def test_with_seq_follows_file_order(spark, sf):
    stored = spark.read.parquet(f"{sf}/registry_rows.parquet").withColumnRenamed("seq", "stored_seq")
    order = [r.stored_seq for r in with_seq(stored).orderBy("seq").select("stored_seq").collect()]
    assert order == sorted(order)


cell_text = st.one_of(st.sampled_from(["-", "", "1.5", "-5", " 2015 "]),
                      st.integers(0, 999999).map(lambda n: f"{n:,}"))
name_text = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cc", "Cs", "Zl", "Zp"]),
                    min_size=0, max_size=12)


def _digits(text):
    t = text.strip().replace(",", "")
    return int(t) if t and t.isascii() and t.isdigit() else None


@SETTINGS
@given(rows=st.lists(st.tuples(name_text, cell_text, cell_text, st.one_of(cell_text, st.just("274 / -"))),
                     min_size=1, max_size=6))
def test_listing_extraction_round_trip(spark, rows):
    import html as html_lib
    from datetime import datetime

    from seaboard.operators.extract import extract_listing_pages, listing_rows_of

    trs = "".join(
        f'<tr><td class="v2"><a href="/vessels/details/{i}"><div class="flag-icon" title="{html_lib.escape(n)}"></div>'
        f'<div class="slna">{html_lib.escape(n)}</div><div class="slty">T</div></a></td>'
        f'<td class="v3">{html_lib.escape(a)}</td><td class="v4">{html_lib.escape(b)}</td><td class="v5">x</td>'
        f'<td class="v6">{html_lib.escape(c)}</td></tr>' for i, (n, a, b, c) in enumerate(rows))
    page = (f'<table class="results"><tbody>{trs}</tbody></table>'
            '<div class="pagination-controls"><span>page 1 / 1</span></div>')
    df = spark.createDataFrame([(1, "https://s/vessels?type=6&page=1", 1, datetime(2026, 1, 1), page)],
                               "page_id bigint, url string, crawl_id bigint, fetched_at timestamp, html string")
    got = sorted(listing_rows_of(extract_listing_pages(df)).collect(), key=lambda r: r.row_pos)
    assert len(got) == len(rows)
    for r, (n, a, b, c) in zip(got, rows):
        assert r.imo == str(r.row_pos - 1)
        assert r.name == n.strip() and r.country == n.strip()
        assert (r.year_built, r.gross_tons) == (_digits(a), _digits(b))
        sides = c.split("/") if c.count("/") == 1 else None
        assert (r.length_m, r.width_m) == ((_digits(sides[0]), _digits(sides[1])) if sides else (None, None))
