"""Cleaning and parsing of unit-bearing text fields.

All functions build native Spark expressions (no Python UDFs), so they stay
inside whole-stage code generation.  Patterns use ``(?U)`` where white space
or word characters must follow Unicode rules rather than ASCII ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# 'digits<ws>x<ws>digits' at the start of a size text, e.g. '333 x 60 m'.
SIZE_PATTERN = r"(?U)^([0-9]+)\sx\s([0-9]+)"
# Course digits, non-word characters, then digits or dots: '132° / 12.7 kn'.
COURSE_SPEED_PATTERN = r"(?U)^([0-9]+)\W+([0-9.]+)"
# Course with an optional decimal part, for the corrected reading.
COURSE_SPEED_DECIMAL_PATTERN = r"(?U)^([0-9]+(?:\.[0-9]+)?)\W+([0-9.]+)"
# A plain decimal number, as accepted by the numeric conversion.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Placeholder values the site shows instead of data.
PLACEHOLDERS = ["PREMIUM USERS ONLY", "N/A"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove Unicode white space at both ends (``trim`` removes spaces only)."""
    return F.regexp_replace(_c(c), _EDGE_SPACE, "")


def unit_value(c, unit: str) -> Column:
    """Text before a final ``' <unit>'``; null when the suffix is absent."""
    c = _c(c)
    suffix = f" {unit}"
    return F.when(c.endswith(suffix), c.substr(F.lit(1), F.length(c) - F.lit(len(suffix))))


def strip_unit(c, unit: str) -> Column:
    """Text without one final ``' <unit>'``; unchanged when the suffix is absent."""
    c = _c(c)
    suffix = f" {unit}"
    return F.when(c.endswith(suffix), c.substr(F.lit(1), F.length(c) - F.lit(len(suffix)))).otherwise(c)


def parse_gt(c) -> Column:
    """Stripped ``'85000 t'`` -> 85000; null unless digits are followed by ``' t'``."""
    s = strip_text(c)
    return F.when(s.rlike(r"^[0-9]+ t\z"), F.regexp_extract(s, r"^([0-9]+) t$", 1).try_cast("bigint"))


def _size_part(s: Column, group: int) -> Column:
    return F.when(s.rlike(SIZE_PATTERN), F.regexp_extract(s, SIZE_PATTERN, group))


def parse_size(c, strip: bool = True, as_text: bool = False) -> tuple[Column, Column]:
    """``'333 x 60 m'`` -> (333, 60), matched at the start; both or neither.

    ``strip`` removes edge white space first (the registry reading); the
    detail-export reading matches the raw text.  ``as_text`` keeps the digits
    as text.
    """
    s = strip_text(c) if strip else _c(c)
    length, width = _size_part(s, 1), _size_part(s, 2)
    if as_text:
        return length, width
    length_n, width_n = length.try_cast("bigint"), width.try_cast("bigint")
    both = length_n.isNotNull() & width_n.isNotNull()
    return F.when(both, length_n), F.when(both, width_n)


def parse_course_speed(c, decimal_course: bool = False) -> tuple[Column, Column]:
    """Leading course digits and the speed after the separator, as text.

    With the default reading a decimal course such as ``'132.2° / 12.7 kn'``
    gives course ``'132'`` and speed ``'2'``, because the dot acts as the
    separator; ``decimal_course=True`` reads it as (132.2, 12.7).
    """
    c = _c(c)
    pattern = COURSE_SPEED_DECIMAL_PATTERN if decimal_course else COURSE_SPEED_PATTERN
    ok = c.rlike(pattern)
    return (F.when(ok, F.regexp_extract(c, pattern, 1)),
            F.when(ok, F.regexp_extract(c, pattern, 2)))


def parse_grouped_int(c) -> Column:
    """Stripped, commas removed, ASCII digits only: ``'156,914'`` -> 156914."""
    s = F.replace(strip_text(c), F.lit(","), F.lit(""))
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))


def parse_dimensions(c) -> tuple[Column, Column]:
    """``'333 / 60'`` -> (333, 60); each side read independently, nulls without one '/'."""
    c = _c(c)
    one_slash = (F.length(c) - F.length(F.replace(c, F.lit("/"), F.lit("")))) == 1
    parts = F.split(c, "/", -1)
    return (F.when(one_slash, parse_grouped_int(F.try_element_at(parts, F.lit(1)))),
            F.when(one_slash, parse_grouped_int(F.try_element_at(parts, F.lit(2)))))


def imo_from_href(c) -> Column:
    """Text after the last '/' of a link, unvalidated."""
    return F.substring_index(_c(c), "/", -1)


def blank_placeholders(c) -> Column:
    """Placeholder texts (in any case) become ''."""
    c = _c(c)
    return F.when(F.upper(c).isin(PLACEHOLDERS), F.lit("")).otherwise(c)


def clean_label(c) -> Column:
    """Remove every colon from a label; no trimming."""
    return F.replace(_c(c), F.lit(":"), F.lit(""))


def empty_to_null(c) -> Column:
    return F.nullif(_c(c), F.lit(""))


def to_number(c) -> Column:
    """Text to double; unparsable text (and NaN) becomes null."""
    s = strip_text(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def is_digits(c) -> Column:
    return _c(c).rlike(r"^[0-9]+\z")
