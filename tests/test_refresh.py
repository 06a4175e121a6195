"""The full refresh is one row per IMO and agrees with the tables it combines."""

from __future__ import annotations

from pyspark.sql import functions as F

from seaboard.plans import details, refresh


def test_refresh_is_one_row_per_imo_and_flags_its_sources(spark, sf, tmp_path):
    out = refresh.full_registry_refresh(spark, sf, out=str(tmp_path / "r"))
    assert out.columns == refresh.REFRESH_COLUMNS
    assert out.count() == out.select("imo").distinct().count()
    cleaned = {r.imo: r for r in details.clean_details(spark, sf, out=str(tmp_path / "c")).collect()}
    rows = {r.imo: r for r in out.collect()}
    assert {i for i, r in rows.items() if r.cleaned} == set(cleaned)
    for imo, c in cleaned.items():
        assert rows[imo].deadweight_tons == c.deadweight or c.deadweight is None
        assert rows[imo].flag == c.flag
    vessels = {r.imo.strip() for r in spark.read.parquet(f"{sf}/registry_rows.parquet").collect()} - {""}
    assert {i for i, r in rows.items() if r.in_registry} == vessels and "" not in rows
    assert out.filter(~(F.col("in_listing") | F.col("in_registry") | F.col("enriched") | F.col("cleaned"))).count() == 0
