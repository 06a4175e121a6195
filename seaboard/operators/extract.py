"""Page tables to record tables.

Each stored page is tokenized once, on the executors, by ``mapInArrow``; the
Python side only walks the element tree and emits raw texts.  Typing,
stripping, placeholder handling and folding happen afterwards in native
column expressions.  Pages are never shuffled: the page text stays in the
scan's partitions, and only the small extracted rows move.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaboard.functions import html as H
from seaboard.functions.text import (
    blank_placeholders, clean_label, imo_from_href, parse_dimensions, parse_grouped_int, strip_text,
)

# Executors receive the extraction code with the task, so they need not
# have this package installed.
cloudpickle.register_pickle_by_value(H)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PASS = [("page_id", pa.int64()), ("url", pa.string()), ("fetched_us", pa.int64())]


def _pass_ddl() -> str:
    return "page_id bigint, url string, fetched_us bigint"


def _prepare(pages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return pages.select("page_id", "url", F.unix_micros("fetched_at").alias("fetched_us"), *extra, "html")


def _restore(df: DataFrame) -> DataFrame:
    return df.withColumn("fetched_at", F.timestamp_micros("fetched_us")).drop("fetched_us")


# --- listing pages -------------------------------------------------------------------------

_LISTING_ROW = pa.struct([("row_pos", pa.int64()), ("country", pa.string()), ("name", pa.string()),
                          ("ship_type", pa.string()), ("href", pa.string()), ("v3", pa.string()),
                          ("v4", pa.string()), ("v5", pa.string()), ("v6", pa.string())])
_LISTING_SCHEMA = pa.schema(_PASS + [("crawl_id", pa.int64()), ("status", pa.string()),
                                     ("pagination_text", pa.string()), ("rows", pa.list_(_LISTING_ROW))])
LISTING_DDL = (_pass_ddl() + ", crawl_id bigint, status string, pagination_text string, rows array<struct<"
               "row_pos: bigint, country: string, name: string, ship_type: string, href: string, "
               "v3: string, v4: string, v5: string, v6: string>>")


def _text_of(el):
    return el.text() if el is not None else None


def read_listing_page(text: str) -> tuple[str, str | None, list[dict]]:
    """(status, pagination span text, raw result rows) of one listing page."""
    root = H.parse_html(text)
    table = root.find(H.tag_with_class("table", "results"))
    tbody = table.find(lambda el: el.tag == "tbody") if table is not None else None
    if tbody is None:
        return "no_results", None, []
    rows = []
    for pos, tr in enumerate(tbody.find_all(lambda el: el.tag == "tr"), start=1):
        cell = tr.find(H.tag_with_class("td", "v2"))
        link = cell.find(lambda el: el.tag == "a") if cell is not None else None
        if link is None or "href" not in link.attrs:
            return "bad_row", None, []
        flag = cell.find(H.tag_with_class("div", "flag-icon"))
        rows.append({
            "row_pos": pos,
            "country": flag.attrs.get("title") if flag is not None else None,
            "name": _text_of(cell.find(H.tag_with_class("div", "slna"))),
            "ship_type": _text_of(cell.find(H.tag_with_class("div", "slty"))),
            "href": link.attrs["href"],
            **{k: _text_of(tr.find(H.tag_with_class("td", k))) for k in ("v3", "v4", "v5", "v6")},
        })
    controls = root.find(H.tag_with_class("div", "pagination-controls"))
    if controls is None:
        return "no_pagination", None, []
    return "ok", _text_of(controls.find(lambda el: el.tag == "span")), rows


def _listing_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for rec in batch.to_pylist():
            status, pagination, rows = read_listing_page(rec.pop("html"))
            out.append({**rec, "status": status, "pagination_text": pagination, "rows": rows})
        yield pa.RecordBatch.from_pylist(out, schema=_LISTING_SCHEMA)


def url_number(url: Column, key: str) -> Column:
    """The whole number that a URL gives for a query key, or null."""
    v = F.regexp_extract(url, rf"[?&]{key}=([^&#]*)", 1)
    return F.when(v.rlike(r"^[0-9]+\z"), v.try_cast("bigint"))


def extract_listing_pages(pages: DataFrame) -> DataFrame:
    """One row per stored listing fetch: ids, type_code, page, status, pagination and raw rows."""
    raw = _restore(_prepare(pages, ("crawl_id",)).mapInArrow(_listing_batches, LISTING_DDL))
    return raw.withColumns({"type_code": url_number(F.col("url"), "type"),
                            "page": url_number(F.col("url"), "page")})


def listing_rows_of(extracted: DataFrame) -> DataFrame:
    """Typed listing fields of every result row of the usable pages."""
    length, width = parse_dimensions(F.col("r.v6"))
    return (extracted.filter(F.col("status") == "ok")
            .select("page_id", "crawl_id", "type_code", "page", "fetched_at", F.explode("rows").alias("r"))
            .select("page_id", "crawl_id", "type_code", "page", "fetched_at",
                    F.col("r.row_pos").alias("row_pos"), F.col("r.href").alias("href"),
                    imo_from_href(F.col("r.href")).alias("imo"),
                    strip_text(F.col("r.name")).alias("name"),
                    strip_text(F.col("r.ship_type")).alias("ship_type"),
                    strip_text(F.col("r.country")).alias("country"),
                    parse_grouped_int(F.col("r.v3")).alias("year_built"),
                    parse_grouped_int(F.col("r.v4")).alias("gross_tons"),
                    parse_grouped_int(F.col("r.v5")).alias("deadweight_tons"),
                    length.alias("length_m"), width.alias("width_m")))


def stated_last_page(pagination_text) -> Column:
    """The part after the only '/' of the pagination text, commas removed, as a number."""
    t = pagination_text
    one_slash = (F.length(t) - F.length(F.replace(t, F.lit("/"), F.lit("")))) == 1
    return F.when(one_slash, parse_grouped_int(F.substring_index(t, "/", -1)))


def pagination_of(extracted: DataFrame, page_max: int | None = None) -> DataFrame:
    """Stated last page and whether each usable page completes its series."""
    last = stated_last_page(F.col("pagination_text"))
    completed = last.isNull() | (F.col("page") >= last)
    if page_max is not None:
        completed = completed | (F.col("page") >= page_max)
    return (extracted.filter(F.col("status") == "ok")
            .select("page_id", "crawl_id", "type_code", "page", "fetched_at", "url",
                    last.alias("stated_last"), F.coalesce(completed, F.lit(False)).alias("completed")))


# --- index pages ---------------------------------------------------------------------------

_OPTION = pa.struct([("pos", pa.int64()), ("value", pa.string()), ("text", pa.string())])
_INDEX_SCHEMA = pa.schema(_PASS + [("has_menu", pa.bool_()), ("options", pa.list_(_OPTION))])
INDEX_DDL = _pass_ddl() + ", has_menu boolean, options array<struct<pos: bigint, value: string, text: string>>"


def read_index_page(text: str) -> tuple[bool, list[dict]]:
    menu = H.parse_html(text).find(H.tag_with_id(None, "advsearch-ship-type"))
    if menu is None:
        return False, []
    options = menu.find_all(lambda el: el.tag == "option")
    return True, [{"pos": i, "value": o.attrs.get("value"), "text": o.text()} for i, o in enumerate(options, 1)]


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for rec in batch.to_pylist():
            has_menu, options = read_index_page(rec.pop("html"))
            out.append({**rec, "has_menu": has_menu, "options": options})
        yield pa.RecordBatch.from_pylist(out, schema=_INDEX_SCHEMA)


def extract_index_pages(pages: DataFrame) -> DataFrame:
    return _restore(_prepare(pages).mapInArrow(_index_batches, INDEX_DDL))


def vessel_types_of(extracted: DataFrame) -> DataFrame:
    """Type codes and names of the latest fetch carrying the menu; last option wins per code."""
    latest = (extracted.filter("has_menu")
              .agg(F.max_by(F.col("options"), F.struct("fetched_at", "page_id")).alias("options")))
    opts = latest.select(F.explode("options").alias("o")).select("o.*")
    return (opts.filter(F.col("value").rlike(r"^[0-9]+\z"))
            .withColumn("code", F.col("value").try_cast("bigint")).filter(F.col("code").isNotNull())
            .groupBy("code").agg(F.max_by("text", "pos").alias("name")))


# --- detail pages --------------------------------------------------------------------------

_ATTR = pa.struct([("section", pa.string()), ("pos", pa.int64()), ("label", pa.string()),
                   ("value", pa.string()), ("style", pa.string())])
_DETAIL_SCHEMA = pa.schema(_PASS + [("has_ais", pa.bool_()), ("has_master", pa.bool_()),
                                    ("has_time", pa.bool_()), ("attrs", pa.list_(_ATTR))])
DETAIL_DDL = (_pass_ddl() + ", has_ais boolean, has_master boolean, has_time boolean, attrs array<struct<"
              "section: string, pos: bigint, label: string, value: string, style: string>>")


def _param_rows(section: H.Element) -> list[H.Element]:
    return section.find_all(lambda el: el.tag == "div" and " ".join(el.classes()) == "row param")


def _master_pair(row: H.Element) -> dict[str, H.Element]:
    """The elements that hold a master-data row's ``name`` and ``value``, from one walk over the row.

    Each is the first div or span marked with that word: as a class, or
    anywhere in the text of its other attributes.
    """
    pair: dict[str, H.Element] = {}
    for el in row.descendants():
        if el.tag in ("div", "span"):
            other = "\n".join(text for key, text in el.attrs.items() if key != "class")
            for mark in {"name", "value"} - pair.keys():
                if mark in el.classes() or mark in other:
                    pair[mark] = el
        if len(pair) == 2:
            break
    return pair


def read_detail_page(text: str) -> tuple[bool, bool, bool, list[dict]]:
    """(has ais-data, has master-data, has report time, raw attribute rows) of one page."""
    root = H.parse_html(text)
    ais = root.find(H.tag_with_id("div", "ais-data"))
    master = root.find(H.tag_with_id("section", "master-data"))
    time_tag = root.find(H.tag_with_id("time", "last_report_ts"))
    if ais is None or master is None:
        return ais is not None, master is not None, time_tag is not None, []
    attrs = []
    for pos, row in enumerate(_param_rows(ais), start=1):
        name, value = (row.find(H.tag_with_attr("span", "itemprop", "name")),
                       row.find(H.tag_with_attr("span", "itemprop", "value")))
        style = "itemprop"
        if name is None or value is None:
            name, value = row.find(H.tag_with_class("span", "name")), row.find(H.tag_with_class("span", "value"))
            style = "class"
        if name is not None and value is not None:
            attrs.append({"section": "ais", "pos": pos, "label": name.text(), "value": value.text(),
                          "style": style})
    for pos, row in enumerate(_param_rows(master), start=1):
        pair = _master_pair(row)
        if len(pair) == 2:
            attrs.append({"section": "master", "pos": pos, "label": pair["name"].text(), "value": pair["value"].text(),
                          "style": "master"})
    if time_tag is not None and time_tag.children:
        first = time_tag.children[0]
        attrs.append({"section": "time", "pos": 1, "label": "last_report_ts",
                      "value": first if isinstance(first, str) else first.text(), "style": "time"})
    return True, True, time_tag is not None, attrs


def _detail_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for rec in batch.to_pylist():
            has_ais, has_master, has_time, attrs = read_detail_page(rec.pop("html"))
            out.append({**rec, "has_ais": has_ais, "has_master": has_master, "has_time": has_time,
                        "attrs": attrs})
        yield pa.RecordBatch.from_pylist(out, schema=_DETAIL_SCHEMA)


def extract_detail_pages(pages: DataFrame) -> DataFrame:
    """One row per stored detail fetch: status, report-time flag and cleaned attribute rows.

    Labels lose their colons and placeholder values become '' except on the
    ``itemprop`` path; values are stripped; the report time is kept as is.
    """
    raw = _restore(_prepare(pages).mapInArrow(_detail_batches, DETAIL_DDL))
    status = (F.when(~F.col("has_ais"), "no_ais_data").when(~F.col("has_master"), "no_master_data")
              .otherwise("ok"))
    cleaned = F.transform("attrs", lambda a: F.struct(
        a["section"].alias("section"), a["pos"].alias("pos"),
        F.when(a["style"].isin("class", "master"), clean_label(a["label"])).otherwise(a["label"]).alias("label"),
        F.when(a["style"] == "time", a["value"])
         .when(a["style"].isin("class", "master"), blank_placeholders(strip_text(a["value"])))
         .otherwise(strip_text(a["value"])).alias("value"),
        a["style"].alias("style")))
    return raw.select("page_id", "url", "fetched_at", status.alias("status"),
                      F.col("has_time").alias("has_report_time"), cleaned.alias("attrs"))


def fold_attributes(attrs) -> Column:
    """Map of each ais/master label to the value of its last occurrence (ais rows before master).

    Works on the page's own array, so folding needs no shuffle.
    """
    entries = F.filter(attrs, lambda a: a["section"].isin("ais", "master"))
    last = F.filter(entries, lambda a, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1),
                                                    lambda b: b["label"] == a["label"]))
    return F.map_from_entries(F.transform(last, lambda a: F.struct(a["label"], a["value"])))


def report_time_of(attrs) -> Column:
    return F.try_element_at(F.transform(F.filter(attrs, lambda a: a["section"] == "time"),
                                        lambda a: a["value"]), F.lit(1))
