"""Rows of a vessel in order of time: the row before, and the next event after.

No window spans a vessel's whole history.  Rows are ordered within UTC days;
what lies before or after a day comes from a table with one row per vessel
and day.  A vessel that sends a large share of all reports is so spread over
as many tasks as it has days.  Both operators read their input twice: pass a
saved table where it is costly to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaboard.functions.geo import utc_day


def with_previous(rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` of the row before, or null for the first row of ``key``.

    ``order`` starts with the time; the columns after it settle ties.
    """
    days = rows.withColumn("_day", utc_day(F.col(order[0])))
    value = F.struct(*columns)
    last = days.groupBy(key, "_day").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    earlier = last.select(key, "_day", F.lag("_last").over(Window.partitionBy(key).orderBy("_day")).alias("_earlier"))
    inside = F.lag(value).over(Window.partitionBy(key, "_day").orderBy(*order))
    return (days.withColumn("previous", inside).join(earlier, [key, "_day"])
            .withColumn("previous", F.coalesce("previous", "_earlier")).drop("_day", "_earlier"))


def with_next(rows: DataFrame, events: DataFrame, keys: Sequence[str], at: str) -> DataFrame:
    """Add ``next``: the first of ``events`` with the row's ``keys`` strictly after its time, however late, or null.

    Both tables have the time column ``at``.  ``next`` is a struct of the
    events' other columns behind ``at``; of simultaneous events the least one
    counts.
    """
    event = F.struct(at, *[c for c in events.columns if c != at and c not in keys])
    day = utc_day(F.col(at)).alias("_day")
    asked = rows.select(*keys, day, F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    both = asked.unionByName(events.select(*keys, day, F.col(at).alias("_at"), event.alias("_event")), allowMissingColumns=True)
    # From the end of the day back, the event seen last is the next one; rows stand before events of their own time.
    backwards = Window.partitionBy(*keys, "_day").orderBy(F.desc("_at"), F.desc_nulls_first("_event"))
    seen = F.last("_event", ignorenulls=True)
    inside = both.withColumn("_next", seen.over(backwards)).where("_row is not null")
    first = both.groupBy(*keys, "_day").agg(F.min("_event").alias("_event"))
    later = first.select(*keys, "_day", seen.over(Window.partitionBy(*keys).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)).alias("_later"))
    return inside.join(later, [*keys, "_day"]).select("_row.*", F.coalesce("_next", "_later").alias("next"))
