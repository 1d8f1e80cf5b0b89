"""Column expressions that turn feature JSON into flat event columns and back.

Everything here is a built-in Spark expression, so it runs inside the JVM and
works unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremor.functions.documents import parse_object
from tremor.schema import (
    COORDINATE_COLUMNS,
    CORRUPT_COLUMN,
    FLAT_COLUMNS,
    PROPERTY_FIELDS,
    PROPERTY_KEY,
    feature_schema,
)


def message_text(value: Column) -> Column:
    """Message bytes decoded as UTF-8 text."""
    return value.cast("string")


def parse_feature(text: Column, columns: list[str] | None = None) -> Column:
    """Parse feature JSON with the fixed schema; bad input gives nulls, never an error.

    The struct carries `_corrupt_record`, set whenever the text is not exactly
    one JSON object or a known field holds a JSON type its column cannot take.
    """
    return parse_object(text, feature_schema(columns))


def coordinates(parsed: Column) -> Column:
    """The coordinate array of a parsed feature, or null when it holds text."""
    return parsed.getField("geometry").getField("coordinates")


def flat_column(parsed: Column, name: str, coords: Column | None = None) -> Column:
    """One flat event column read from a parsed feature struct.

    `coords` may carry `coordinates(parsed)` computed once for all three
    coordinate columns."""
    if name in COORDINATE_COLUMNS:
        arr = coordinates(parsed) if coords is None else coords
        return F.get(arr, COORDINATE_COLUMNS.index(name))
    if name == "id":
        return parsed.getField("id")
    return parsed.getField("properties").getField(PROPERTY_KEY[name])


def flat_columns(parsed: Column, columns: list[str] | None = None, coords: Column | None = None) -> list[Column]:
    return [flat_column(parsed, c, coords).alias(c) for c in (columns or FLAT_COLUMNS)]


def malformed_flag(value: Column, parsed: Column) -> Column:
    """True when a message value is not a well-formed feature.

    That is: null or empty bytes, text that is not exactly one JSON object, or
    a known field holding a JSON type its column cannot take.  A number in a
    text field and a missing key are fine.  `parsed` must come from
    `parse_feature` over the full schema.
    """
    return value.isNull() | (F.octet_length(value) == 0) | parsed.getField(CORRUPT_COLUMN).isNotNull()


def _in_calendar(ms: Column) -> Column:
    return ms.between(-62_135_596_800_000, 253_402_300_799_999)


def epoch_millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp instant, keeping the fraction; null
    outside the years 1 to 9999."""
    return F.when(_in_calendar(ms), F.timestamp_millis(ms))


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant, whatever the session zone;
    null outside the years 1 to 9999."""
    days = F.when(_in_calendar(ms), F.floor(ms / F.lit(86_400_000)))
    return F.date_from_unix_date(days.cast("int"))


def encode_feature(row_columns: dict[str, Column] | None = None) -> Column:
    """JSON text of a GeoJSON Feature built from flat columns, null fields kept.

    `row_columns` maps flat column names to columns; it defaults to the
    columns of the same names.  The result parses back to the same flat row.
    """
    cols = row_columns or {c: F.col(c) for c in FLAT_COLUMNS}
    properties = F.struct(*[cols[flat].alias(key) for key, flat, _ in PROPERTY_FIELDS])
    geometry = F.struct(
        F.lit("Point").alias("type"),
        F.array(*[cols[c] for c in COORDINATE_COLUMNS]).alias("coordinates"),
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        properties.alias("properties"),
        geometry.alias("geometry"),
        cols["id"].alias("id"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})
