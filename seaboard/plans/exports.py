"""Registry and detail CSV exports under their original headers, loaded into one vessel table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaboard.functions.text import empty_to_null
from seaboard.operators.cleaning import clean_detail_rows, to_numeric
from seaboard.operators.selection import type_registry
from seaboard.plans.details import cleaned_details
from seaboard.plans.registry import profile_of
from seaboard.session import run_dir
from seaboard.sources.csv_io import header_of, read_text_csv

# Column names of the library and the headers under which exports carry them.
REGISTRY_HEADERS = {
    "imo": "IMO", "name": "name", "ship_type": "Ship type", "flag": "flag", "built": "built", "gt": "GT", "size": "Size",
    "ship_details_url_path": "ship_details_url_path",
}
DETAIL_HEADERS = {
    "imo": "IMO", "ship_country_owner": "ship_country_owner", "flag": "Flag", "built": "Built",
    "current_draught": "Current draught", "draught": "Draught", "deadweight": "Deadweight",
    "gross_tonnage": "Gross Tonnage", "net_tonnage": "Net Tonnage", "course_speed": "Course/Speed", "size": "Size",
    "gt": "GT", "crude_bbl": "Crude (bbl)", "destination": "destination", "last_report_ts": "last_report_ts",
}
REGISTRY_REQUIRED = ["imo", "ship_type", "gt", "size"]
DETAIL_REQUIRED = ["imo", "ship_country_owner", "flag", "size"]

VESSEL_COLUMNS = {
    "source": "string", "imo": "string", "name": "string", "ship_type": "string", "flag": "string",
    "owner_country": "string", "built": "string", "gross_tons": "double", "deadweight_tons": "double",
    "net_tons": "double", "length_m": "double", "width_m": "double", "draught_m": "double", "current_draught_m": "double",
    "course_deg": "double", "speed_kn": "double", "details_path": "string",
}


def read_export(spark: SparkSession, path: str, headers: dict[str, str], required: list[str],
                multiline: bool = False) -> DataFrame:
    """An export's rows as text in file order (``seq``), null for optional columns that it lacks."""
    known = set(header_of(spark, path))
    present = [name for name, header in headers.items() if header in known or name in required]
    rows = read_text_csv(spark, path, [headers[name] for name in present], multiline, number_rows=True)
    return rows.select("seq", *[(F.col(f"`{header}`") if name in present else F.lit(None).cast("string")).alias(name)
                                for name, header in headers.items()])


def _vessels(rows: DataFrame, source: str, **columns) -> DataFrame:
    columns |= {"source": F.lit(source)}
    return rows.select(*[F.col(columns[c]).cast(kind).alias(c) if isinstance(columns.get(c), str)
                         else columns.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in VESSEL_COLUMNS.items()])


def load_exports(spark: SparkSession, registry_path: str, details_path: str, out: str | None = None,
                 multiline: bool = False) -> DataFrame:
    """One table of the vessels in a registry and a details export, a row for each usable row of the files.

    Also saves, below ``out``, the fleet profile of the registry
    (``profile``) and the cleaned details (``cleaned``).  A missing required
    header is an error.  ``multiline`` allows line breaks inside values, at
    the price of reading each file in one task.
    """
    out = out or run_dir(spark, "load_exports")
    typed = type_registry(read_export(spark, registry_path, REGISTRY_HEADERS, REGISTRY_REQUIRED, multiline))
    details = read_export(spark, details_path, DETAIL_HEADERS, DETAIL_REQUIRED, multiline)
    profile_of(typed).write.parquet(os.path.join(out, "profile"))
    cleaned_details(details, work=os.path.join(out, "work")).orderBy("imo").write.parquet(os.path.join(out, "cleaned"))
    registry = _vessels(typed, "registry", imo="imo", name="name", ship_type="ship_type", flag="flag",
                        built=empty_to_null("built"), gross_tons="gt", length_m="length", width_m="width",
                        details_path="ship_details_url_path")
    return registry.unionByName(_vessels(
        to_numeric(clean_detail_rows(details)), "details", imo="imo", flag="flag", owner_country="ship_country_owner",
        built="built", gross_tons="gross_tonnage", deadweight_tons="deadweight", net_tons="net_tonnage",
        length_m="length", width_m="width", draught_m="draught", current_draught_m="current_draught",
        course_deg="course", speed_kn="speed"))
