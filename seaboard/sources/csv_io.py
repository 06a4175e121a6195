"""CSV exports at the edges of the pipeline.

Exports carry a header, columns in code-point order of their names, values
quoted where needed (quotes doubled), leading and trailing white space kept
and missing values written as empty text.  Reading goes by header name with
a declared all-text schema; Spark's CSV reader returns both empty fields and
``""`` as null, which the readers turn back into ''.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from seaboard.operators.ordering import with_seq

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

REGISTRY_COLUMNS = ["seq", "imo", "name", "ship_type", "flag", "built", "gt", "size",
                    "ship_details_url_path"]


def sorted_columns(df: DataFrame) -> DataFrame:
    """Columns in code-point order of their names (capitals first)."""
    return df.select(*sorted(df.columns))


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as header CSV with sorted columns; optionally one folder per value."""
    out = sorted_columns(df)
    writer = out.write.options(**_WRITE_OPTIONS).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str],
                  multiline: bool = True, number_rows: bool = False) -> DataFrame:
    """Read header CSV files by name, every column as text, null read as ''.

    ``columns`` are the names to return; they are looked up in the files'
    header, which may list them in any order.
    ``multiline`` allows quoted line breaks, at the cost of reading each file
    in one task.  ``number_rows`` adds ``seq``, the row's position in the
    files, for exports that carry none.
    """
    header = header_of(spark, path)
    missing = [c for c in columns if c not in header]
    if missing:
        raise ValueError(f"CSV export at {path} lacks column(s) {missing}; header is {header}")
    schema = StructType([StructField(c, StringType()) for c in header])
    df = (spark.read.schema(schema)
          .options(header="true", escape='"', quote='"', encoding="UTF-8",
                   multiLine=str(multiline).lower(), enforceSchema="false",
                   ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                   mode="FAILFAST")
          .csv(path))
    if number_rows:
        df = with_seq(df)
    return df.fillna("", subset=list(columns))


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names of a header CSV export, in file order (reads one line)."""
    first = spark.read.options(header="false", escape='"', quote='"', encoding="UTF-8").csv(path).first()
    if first is None:
        raise ValueError(f"no CSV rows at {path}")
    return [c if c is not None else "" for c in first]


def read_registry(spark: SparkSession, path: str, columns: Sequence[str] = REGISTRY_COLUMNS) -> DataFrame:
    """A registry CSV export as all-text rows in file order.

    A ``seq`` column in the export is restored as a number; without one,
    ``seq`` is the row's position in the files (a sortable struct).
    """
    if "seq" not in columns:
        return read_text_csv(spark, path, columns, number_rows=True).select("seq", *columns)
    df = read_text_csv(spark, path, columns)
    return df.select(*[F.col(c).try_cast("bigint").alias(c) if c == "seq" else F.col(c) for c in columns])


def read_details(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A detail CSV export; every required column must be in the header."""
    return read_registry(spark, path, columns)


def registry_csv_roundtrip(registry: DataFrame, path: str) -> DataFrame:
    """Export registry rows as CSV and read them back as text rows with ``seq``."""
    write_csv(registry.select(*REGISTRY_COLUMNS), path)
    return read_registry(registry.sparkSession, path)


def write_listings(df: DataFrame, path: str, by: str = "type_code") -> None:
    """One CSV folder per vessel-type code (``<path>/type_code=<code>/``)."""
    write_csv(df, path, partition_by=by)


def write_details(df: DataFrame, path: str) -> None:
    """A registry with nested columns as CSV; maps and arrays are written as JSON text."""
    cols = [F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("map", "array") else F.col(f.name)
            for f in df.schema.fields]
    write_csv(df.select(*cols), path)
