"""Event layout.

One field table describes the GeoJSON feature; the nested parse schema, the
flat 30-column event row and the time-first layout are all generated from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Feature properties in flat-row order: (JSON key under properties, flat column, Spark type).
PROPERTY_FIELDS = [
    ("mag", "magnitude", "double"),
    ("place", "place", "string"),
    ("time", "time", "bigint"),
    ("updated", "updated", "bigint"),
    ("tz", "tz", "string"),
    ("url", "url", "string"),
    ("detail", "detail", "string"),
    ("felt", "felt", "bigint"),
    ("cdi", "cdi", "double"),
    ("mmi", "mmi", "double"),
    ("alert", "alert", "string"),
    ("status", "status", "string"),
    ("tsunami", "tsunami", "bigint"),
    ("sig", "sig", "bigint"),
    ("net", "net", "string"),
    ("code", "code", "string"),
    ("ids", "ids", "string"),
    ("sources", "sources", "string"),
    ("types", "types", "string"),
    ("nst", "nst", "bigint"),
    ("dmin", "dmin", "double"),
    ("rms", "rms", "double"),
    ("gap", "gap", "double"),
    ("magType", "magType", "string"),
    ("type", "type", "string"),
    ("title", "title", "string"),
]

# geometry.coordinates elements 0, 1 and 2.
COORDINATE_COLUMNS = ["longitude", "latitude", "depth"]

FLAT_COLUMNS = [flat for _, flat, _ in PROPERTY_FIELDS] + COORDINATE_COLUMNS + ["id"]

FLAT_TYPES = {flat: kind for _, flat, kind in PROPERTY_FIELDS}
FLAT_TYPES.update({c: "double" for c in COORDINATE_COLUMNS})
FLAT_TYPES["id"] = "string"

PROPERTY_KEY = {flat: key for key, flat, _ in PROPERTY_FIELDS}

# The layout of the record-by-record path: these eight first, the rest in flat order.
TIME_FIRST_LEAD = ["time", "place", "magnitude", "longitude", "latitude", "depth", "tsunami", "title"]
TIME_FIRST_COLUMNS = TIME_FIRST_LEAD + [c for c in FLAT_COLUMNS if c not in TIME_FIRST_LEAD]

# Columns of the tsunami report.
REPORT_COLUMNS = ["time", "place", "magnitude", "longitude", "latitude", "depth"]

# Keys a feature must carry for the record-by-record path, as (check code, location).
REQUIRED_KEY_CHECKS = [
    ("missing_time", "properties.time"),
    ("missing_place", "properties.place"),
    ("missing_mag", "properties.mag"),
    ("short_coordinates", "geometry.coordinates"),
    ("missing_id", "id"),
]

DEFAULT_TOPIC = "earthquake-data"
MESSAGE_KEY_COLUMNS = ["topic", "partition", "offset"]
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

CORRUPT_COLUMN = "_corrupt_record"

_SPARK_TYPES = {"double": T.DoubleType(), "bigint": T.LongType(), "string": T.StringType()}


def spark_type(kind: str) -> T.DataType:
    return _SPARK_TYPES[kind]


def feature_schema(columns: list[str] | None = None) -> T.StructType:
    """Nested parse schema of a feature, narrowed to what `columns` need.

    A narrow schema lets the JSON parser skip every other field.  Narrowing
    never changes the values of the fields it keeps: a mistyped field only
    nulls itself, and a document that is not an object nulls all of them.
    """
    wanted = FLAT_COLUMNS if columns is None else columns
    props = [
        T.StructField(key, spark_type(kind))
        for key, flat, kind in PROPERTY_FIELDS
        if flat in wanted
    ]
    fields = [T.StructField("type", T.StringType())] if columns is None else []
    if props:
        fields.append(T.StructField("properties", T.StructType(props)))
    if any(c in wanted for c in COORDINATE_COLUMNS):
        geometry = [T.StructField("coordinates", T.ArrayType(T.DoubleType()))]
        if columns is None:
            geometry.insert(0, T.StructField("type", T.StringType()))
        fields.append(T.StructField("geometry", T.StructType(geometry)))
    if "id" in wanted:
        fields.append(T.StructField("id", T.StringType()))
    return T.StructType(fields)


def flat_schema(columns: list[str] | None = None) -> T.StructType:
    return T.StructType(
        [T.StructField(c, spark_type(FLAT_TYPES[c])) for c in (columns or FLAT_COLUMNS)]
    )


def envelope_schema() -> T.StructType:
    """Columns of a topic message as the topic or its file export carries them."""
    return T.StructType(
        [
            T.StructField("key", T.BinaryType()),
            T.StructField("value", T.BinaryType()),
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("timestampType", T.IntegerType()),
        ]
    )
