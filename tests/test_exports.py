"""CSV exports under their original headers, in small files made up for these tests."""

import pytest

from seaboard.plans.exports import load_exports


def write(path, *lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_exports_become_one_vessel_table(spark, tmp_path):
    registry = write(tmp_path / "registry.csv", "Size,GT,Ship type,IMO", "300 x 50 m,90000 t,Crude Oil Tanker,1000001",
                     "-,n/a,Barge,1000002", "10 x 2 m,5 t,Barge,")
    details = write(tmp_path / "details.csv", "IMO,Flag,ship_country_owner,Size,Draught,Course/Speed,Deadweight",
                    "1000001,Malta,Malta,300 x 50 m,16.5 m,87° / 11.4 kn,100 t", "1000001,Malta,Malta,301 x 51 m,,,",
                    "1000003,Malta,Cyprus,1 x 1 m,,,")
    out = str(tmp_path / "out")
    found = load_exports(spark, registry, details, out).select(
        "source", "imo", "ship_type", "owner_country", "gross_tons", "deadweight_tons", "length_m", "draught_m", "speed_kn")
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("details", "1000001", None, "Malta", None, 100.0, 300.0, 16.5, 11.4),
        ("details", "1000001", None, "Malta", None, None, 301.0, None, None),
        ("registry", "1000001", "Crude Oil Tanker", None, 90000.0, None, 300.0, None, None),
        ("registry", "1000002", "Barge", None, None, None, None, None, None)]
    assert spark.read.parquet(out + "/profile").count() == 6


def test_a_missing_header_is_an_error(spark, tmp_path):
    path = write(tmp_path / "registry.csv", "IMO,GT,Size", "1000001,5 t,1 x 1 m")
    with pytest.raises(ValueError, match="Ship type"):
        load_exports(spark, path, path)
