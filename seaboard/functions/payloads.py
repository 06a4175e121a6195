"""Decoding of AIS position lines and vessel-info JSON messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seaboard.functions.geo import utc_day

# Scale factors of the position-line layout: degrees x 600000, course and speed x 10.
COORD_SCALE = 600000.0
MOTION_SCALE = 10.0
POSITION_FIELDS = 8
# Latitude and longitude values that mark a missing position.
MISSING_LAT, MISSING_LON = 91.0, 181.0

_INT = r"^-?[0-9]+\z"


def position_fields(line: Column) -> Column:
    """The tab-separated fields of a line after removing trailing CR/LF."""
    return F.split(F.regexp_replace(line, r"[\r\n]+$", ""), "\t", -1)


def _gate(df, keep: list[str], cond: Column, fields: list[Column]):
    """Rows where ``cond`` holds, with ``fields`` expanded.

    An ``explode`` of a one-element array stands in for a filter: a filter on
    a computed column would be pushed below the projections with the parsing
    expressions copied into its condition, evaluating them again.
    """
    gated = df.select(*keep, F.explode(F.when(cond, F.array(F.struct(*fields)))).alias("_g"))
    return gated.select(*keep, "_g.*")


def _position_stages(lines, keep: list[str]):
    staged = lines.select(*keep, "line", position_fields(F.col("line")).alias("_f"))
    fields = staged.select(*keep, "line", F.size("_f").alias("_n"),
                           *[F.try_element_at(F.col("_f"), F.lit(i)).alias(f"_f{i}") for i in range(1, 9)])
    ints = (1, 2, 3, 4, 6)
    typed = fields.select(*keep, "line", "_n", "_f5", "_f7", "_f8",
                          *[F.col(f"_f{i}").rlike(_INT).alias(f"_d{i}") for i in ints],
                          *[F.col(f"_f{i}").try_cast("bigint").alias(f"_i{i}") for i in ints])
    ok = F.col("_n") == POSITION_FIELDS
    for i in ints:
        ok = ok & F.col(f"_d{i}") & F.col(f"_i{i}").isNotNull()
    return typed, F.coalesce(ok, F.lit(False))


def position_quality_columns(lines, keep: list[str]):
    """The ``keep`` columns with ``decodes`` and, for lines that do, ``no_position``: coordinates beyond the globe."""
    typed, ok = _position_stages(lines, keep)
    lat, lon = F.col("_i1") / F.lit(600000.0), F.col("_i2") / F.lit(600000.0)
    return typed.select(*keep, ok.alias("decodes"),
                        F.coalesce(ok & ~(lat.between(-90, 90) & lon.between(-180, 180)), F.lit(False)).alias("no_position"))


def decode_position_columns(lines, keep: list[str]):
    """Decoded positions of the lines that parse, with the ``keep`` columns.

    The split runs once per line; every field is then read from the split.
    """
    typed, ok = _position_stages(lines, keep)
    return _gate(typed, keep, ok, [
        (F.col("_i1") / F.lit(COORD_SCALE)).alias("lat"), (F.col("_i2") / F.lit(COORD_SCALE)).alias("lon"),
        (F.col("_i3") / F.lit(MOTION_SCALE)).alias("course"), (F.col("_i4") / F.lit(MOTION_SCALE)).alias("speed"),
        F.col("_f5").alias("heading_raw"), F.col("_i6").alias("mmsi"), F.col("_f7").alias("name"),
        F.col("_f8").alias("status_raw")])


def reject_position_columns(lines, keep: list[str]):
    """Lines that do not parse, kept unchanged, with their field count."""
    typed, ok = _position_stages(lines, keep)
    return _gate(typed, keep, ~ok, [F.col("line"), F.col("_n").cast("bigint").alias("fields")])


def is_missing_position(lat: Column, lon: Column) -> Column:
    return (lat == MISSING_LAT) | (lon == MISSING_LON)


# Keys of a vessel-info message read as text, and their output names.
VESSEL_INFO_TEXT_KEYS = {
    "imo": "imo", "name": "name", "type": "ship_type", "dest": "destination",
    "etastamp": "eta_text", "timestamp": "timestamp", "__id": "site_id", "pn": "pn",
    "direct_link": "direct_link", "year": "year", "gt": "gt", "t": "t",
}
VESSEL_INFO_TYPED_KEYS = {
    "ship_speed": ("double", "speed_kn"), "ship_course": ("double", "course_deg"),
    "draught": ("double", "draught_m"), "sar": ("boolean", "sar"), "ff": ("boolean", "ff"),
    "vo": ("bigint", "vo"),
}
_NUMBER = "^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"
_WHOLE = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,0\))"
_KINDS = {"double": _NUMBER, "bigint": _WHOLE, "boolean": "^BOOLEAN"}
LAST_SECOND = 253402300799
"""The end of the year 9999, beyond which a time is taken as damaged."""
# Report-time text layout, e.g. 'Sep 10, 2016 08:31 UTC'.
REPORT_TIME_FORMAT = "MMM d, yyyy HH:mm z"


def _is_object(v: Column, payload: Column) -> Column:
    """True when the payload is one JSON object with nothing after it.

    Parsers stop behind the first value, so the payload is also read as the
    first of two array elements: anything after it breaks or lengthens the array.
    An object that repeats a key is still one, though it has no variant.
    """
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit(",0]"))) == 2
    keys = F.json_object_keys(payload)
    is_object = F.when(v.isNotNull(), F.schema_of_variant(v).startswith("OBJECT")).otherwise(F.size(keys) > F.size(F.array_distinct(keys)))
    return F.coalesce(is_object & alone, F.lit(False))


def _message_stages(messages, keep: list[str]):
    parsed = messages.select(*keep, "payload", F.try_parse_json("payload").alias("_v"))
    return parsed.select(*keep, "payload", _is_object(F.col("_v"), F.col("payload")).alias("_ok"))


def _number_text(payload: Column, key: str, value: Column) -> Column:
    """A number under ``key`` as the payload spells it; parsers drop trailing zeros and exponents.

    The quotes of a key are never escaped, so the pattern finds keys only; of
    several, as in nested objects, the one with the parsed value counts.
    """
    spelled = F.regexp_extract_all(payload, F.lit(f'"{key}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(spelled, lambda text: text.try_cast("double") == value.try_cast("double"))
    return F.coalesce(F.try_element_at(same, F.lit(-1)), value)


def decode_vessel_info_columns(messages, keep: list[str]):
    """Typed fields of the messages whose payload is one JSON object, with the ``keep`` columns.

    Every key is read with its JSON type.  Text keys keep a JSON number's
    literal text; a JSON null, a missing key or a value of another JSON type
    gives null, as does a number too large for its column.  The last of
    repeated keys counts.
    """
    checked = _message_stages(messages, keep)
    keys = [*VESSEL_INFO_TEXT_KEYS, *VESSEL_INFO_TYPED_KEYS]
    read = _gate(checked, keep, F.col("_ok"), [F.col("payload"), F.from_json("payload", ", ".join(f"`{k}` variant" for k in keys)).alias("_j")])
    kinds = read.select(*keep, "payload", *[F.col("_j")[k].alias(f"_v{i}") for i, k in enumerate(keys)],
                        *[F.schema_of_variant(F.col("_j")[k]).alias(f"_t{i}") for i, k in enumerate(keys)])
    cols = []
    for i, (key, out) in enumerate(VESSEL_INFO_TEXT_KEYS.items()):
        text = F.try_variant_get(f"_v{i}", "$", "string")
        cols.append(F.when(F.col(f"_t{i}") == "STRING", text)
                    .when(F.col(f"_t{i}").rlike(_NUMBER), _number_text(F.col("payload"), key, text)).alias(out))
    for i, (kind, out) in enumerate(VESSEL_INFO_TYPED_KEYS.values(), start=len(VESSEL_INFO_TEXT_KEYS)):
        value = F.when(F.col(f"_t{i}").rlike(_KINDS[kind]), F.try_variant_get(f"_v{i}", "$", kind))
        cols.append((F.when(F.abs(value) < float("inf"), value) if kind == "double" else value).alias(out))
    return kinds.select(*keep, *cols)


def reject_vessel_info_columns(messages, keep: list[str]):
    """Messages whose payload is not one JSON object, payload unchanged."""
    return _gate(_message_stages(messages, keep), keep, ~F.col("_ok"), [F.col("payload")])


def epoch_text_to_timestamp(t: Column) -> Column:
    """Digits as seconds since 1970; null for other text and for times beyond the year 9999."""
    seconds = t.try_cast("bigint")
    return F.timestamp_seconds(F.when(t.rlike(r"^[0-9]+\z") & (seconds <= LAST_SECOND), seconds))


def report_time(text: Column) -> Column:
    """'MMM d, yyyy HH:mm UTC' in English as an instant; else null."""
    return F.when(text.endswith(" UTC"), F.try_to_timestamp(text, F.lit(REPORT_TIME_FORMAT)))


def eta_near(text: Column, reported_at: Column) -> Column:
    """A year-less English 'MMM d, HH:mm' (UTC) in the year that puts it nearest to ``reported_at``.

    That year and its two neighbours are tried; of two equally near times the
    earlier counts.  Null for other text, and for 29 February only years that
    have it are tried.
    """
    year = F.year(utc_day(reported_at))
    tries = [F.try_to_timestamp(F.concat(text, F.lit(" "), (year + step).cast("string"), F.lit(" UTC")), F.lit("MMM d, HH:mm yyyy z")) for step in (-1, 0, 1)]
    near = [F.when(t.isNotNull(), F.struct(F.abs(F.unix_micros(t) - F.unix_micros(reported_at)).alias("off"), t.alias("eta"))) for t in tries]
    return F.array_min(F.array_compact(F.array(*near)))["eta"]
