"""The per-IMO latest-value table of detail snapshots, kept mergeable.

Besides each column's latest non-null value the saved state keeps the seq
that value came from (``<column>__seq``).  Merging two states is then a
keyed ``max_by`` per column: it does not depend on batch order, and merging
the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from seaboard.schemas import DETAIL_TEXT_COLUMNS

LATEST_COLUMNS = ["imo", "last_seq", *DETAIL_TEXT_COLUMNS]

STATE_SCHEMA = StructType(
    [StructField("imo", StringType()), StructField("last_seq", LongType())]
    + [f for c in DETAIL_TEXT_COLUMNS
       for f in (StructField(c, StringType()), StructField(f"{c}__seq", LongType()))]
)


def detail_state(rows: DataFrame) -> DataFrame:
    """Fold detail snapshot rows (non-null imo) into the mergeable per-IMO state."""
    aggs = [F.max("seq").alias("last_seq")]
    for c in DETAIL_TEXT_COLUMNS:
        seq = F.when(F.col(c).isNotNull(), F.col("seq"))
        aggs += [F.max_by(F.col(c), seq).alias(c), F.max(seq).alias(f"{c}__seq")]
    return rows.filter(F.col("imo").isNotNull()).groupBy("imo").agg(*aggs).select(*STATE_SCHEMA.names)


def merge_states(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Combine two states: per imo and column the value with the greater seq wins."""
    aggs = [F.max("last_seq").alias("last_seq")]
    for c in DETAIL_TEXT_COLUMNS:
        aggs += [F.max_by(F.col(c), F.col(f"{c}__seq")).alias(c), F.max(f"{c}__seq").alias(f"{c}__seq")]
    both = current.select(*STATE_SCHEMA.names).unionByName(batch.select(*STATE_SCHEMA.names))
    return both.groupBy("imo").agg(*aggs).select(*STATE_SCHEMA.names)


def state_view(state: DataFrame) -> DataFrame:
    """The public latest-value columns of a state."""
    return state.select(*LATEST_COLUMNS)
