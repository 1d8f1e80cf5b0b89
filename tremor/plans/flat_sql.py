"""DuckDB SQL that states the flat event row independently of Spark.

These constants are test oracles: DuckDB reads the same stored tables
(registered as views under their own names) and these statements say what
the Spark jobs must return.  They mirror the parsing rules of the flat row:
a field of the wrong JSON type is null, a JSON number in a text field gives
its JSON text, a coordinate array holding a non-number nulls all three
coordinates, and a value that is null, empty or not a JSON object gives an
all-null row.  Copies of one message (equal topic, partition and offset)
count once.
"""

from tremor.schema import PROPERTY_FIELDS


def _property_sql(key: str, flat: str, kind: str) -> str:
    path = f"'$.properties.{key}'"
    if kind == "string":
        return f"json_extract_string(f, {path}) AS \"{flat}\""
    if kind == "bigint":
        return (
            f"CASE WHEN json_type(f, {path}) IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(f, {path}) AS BIGINT) END AS \"{flat}\""
        )
    return (
        f"CASE WHEN json_type(f, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(json_extract(f, {path}) AS DOUBLE) END AS \"{flat}\""
    )


_PROPERTIES_SQL = ",\n    ".join(_property_sql(k, f, t) for k, f, t in PROPERTY_FIELDS)

# Distinct messages with their parsed document `f` (null unless a JSON object).
MESSAGE_DOCS_SQL = """
msg AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType"
  FROM feed_messages
),
doc AS (
  SELECT *,
    CASE WHEN value IS NOT NULL AND octet_length(value) > 0
              AND json_valid(try(decode(value)))
              AND json_type(try(decode(value))) = 'OBJECT'
         THEN CAST(try(decode(value)) AS JSON) END AS f
  FROM msg
),
coords AS (
  SELECT *,
    CASE WHEN json_type(f, '$.geometry.coordinates') = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(
                    CAST(json_extract(f, '$.geometry.coordinates') AS JSON[]),
                    lambda x: x IS NULL OR json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))), true)
         THEN CAST(json_extract(f, '$.geometry.coordinates') AS JSON[]) END AS c
  FROM doc
)"""

# All distinct messages with envelope columns and the 30 flat columns.
FLAT_MESSAGES_SQL = (
    "WITH "
    + MESSAGE_DOCS_SQL
    + """,
flat AS (
  SELECT key, value, topic, "partition", "offset", "timestamp",
    """
    + _PROPERTIES_SQL
    + """,
    TRY_CAST(c[1] AS DOUBLE) AS longitude,
    TRY_CAST(c[2] AS DOUBLE) AS latitude,
    TRY_CAST(c[3] AS DOUBLE) AS depth,
    json_extract_string(f, '$.id') AS id
  FROM coords
)
"""
)

FLAT_SELECT_LIST = ", ".join(
    [f'"{f}"' for _, f, _ in PROPERTY_FIELDS] + ["longitude", "latitude", "depth", "id"]
)

# The latest version of each non-null id, on top of FLAT_MESSAGES_SQL.
LATEST_VERSIONS_SQL = (
    FLAT_MESSAGES_SQL
    + """,
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY updated DESC NULLS LAST, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM flat WHERE id IS NOT NULL
),
latest AS (SELECT * FROM ranked WHERE rn = 1)
"""
)
