"""Bounding boxes of tracking zones and the text form of their corners."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_bbox(x1: Column, y1: Column, x2: Column, y2: Column) -> tuple[Column, Column, Column, Column]:
    """(min_lon, min_lat, max_lon, max_lat) from two opposite corners in any order."""
    return F.least(x1, x2), F.least(y1, y2), F.greatest(x1, x2), F.greatest(y1, y2)


def coord_text(c: Column) -> Column:
    """Shortest round-trip decimal text with a trailing '.0' dropped: -94.0 -> '-94'."""
    return F.regexp_replace(c.cast("string"), r"\.0$", "")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two places along the great circle of a sphere."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))
