"""CSV exports: quoting, white space, empty versus missing text, row order, layout.

The registry rows are made up for the test."""

from __future__ import annotations

import glob
import os

from seaboard.plans import listings
from seaboard.sources.csv_io import registry_csv_roundtrip, write_csv

ODD_ROWS = [
    (1, "9000001", 'QUOTE "Q" , COMMA', "Crude Oil Tanker", " Panama ", "2001", "85000 t", "274 x 48 m", "/vessels/1"),
    (2, "  ", "LINE\nBREAK", None, "", "", None, "", "/other/2"),
    (3, " 9000003", "ÅSGARD ☃", "LNG Tanker", "Malta\t", None, "N/A", "274x48", ""),
    (4, "9000004", "back\\slash", "oil barge", "#hash", "1999", "", " 300 x 50 m ", "/vessels/4"),
]
SCHEMA = ("seq bigint, imo string, name string, ship_type string, flag string, built string, gt string, "
          "size string, ship_details_url_path string")


def test_registry_round_trip_keeps_values(spark, tmp_path):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA).repartition(3)
    back = {r.seq: tuple(r) for r in registry_csv_roundtrip(df, str(tmp_path / "csv")).collect()}
    for row in ODD_ROWS:
        assert back[row[0]] == tuple("" if v is None else v for v in row)


def test_csv_has_sorted_header(spark, tmp_path):
    df = spark.createDataFrame([(1, "b", "A")], "seq bigint, b string, A string")
    write_csv(df, str(tmp_path / "x"))
    parts = glob.glob(str(tmp_path / "x" / "part-*.csv"))
    assert parts
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            assert fh.readline().strip() == "A,b,seq"


def test_build_registry_writes_one_folder_per_type_code(spark, sf, tmp_path):
    out = str(tmp_path / "reg")
    rows = listings.build_registry(spark, sf, out=out)
    codes = {r.type_code for r in rows.select("type_code").distinct().collect()}
    folders = {int(os.path.basename(p).split("=")[1]) for p in glob.glob(os.path.join(out, "csv", "type_code=*"))}
    assert folders == codes
    first = sorted(glob.glob(os.path.join(out, "csv", "type_code=*", "part-*.csv")))[0]
    with open(first, encoding="utf-8") as fh:
        header = fh.readline().strip().split(",")
    assert header == sorted(header)
    assert os.path.isdir(os.path.join(out, "refetch_queue"))


def test_export_without_seq_is_numbered_in_file_order(spark, tmp_path):
    from seaboard.sources.csv_io import read_registry

    path = tmp_path / "raw"
    path.mkdir()
    (path / "ship-db.csv").write_text("IMO,GT,Size\n9000001,85000 t,274 x 48 m\n,N/A,\n9000003, 1 t ,x\n",
                                      encoding="utf-8")
    rows = read_registry(spark, str(path), ["IMO", "GT", "Size"]).orderBy("seq").collect()
    assert [r.IMO for r in rows] == ["9000001", "", "9000003"]
    assert [r.GT for r in rows] == ["85000 t", "N/A", " 1 t "]
