"""File-stream sources over folders of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seaboard.schemas import table_schema


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the ``<name>*.parquet`` files arriving in ``folder``, with the table's declared schema."""
    reader = (spark.readStream.schema(table_schema(name))
              .option("pathGlobFilter", f"{name}*.parquet"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
