"""Jobs over the event topic (its file export, `feed_messages`).

Every job reads the whole topic.  Copies of one message (equal topic,
partition and offset) count once: each job removes them after parsing and
filtering, so the shuffle that does it carries only the columns and rows
the job keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.features import epoch_millis_to_timestamp, message_text, parse_feature
from tremor.operators import reports
from tremor.operators.messages import distinct_messages, flagged, flatten_messages
from tremor.plans.flat_sql import FLAT_MESSAGES_SQL, FLAT_SELECT_LIST, MESSAGE_DOCS_SQL
from tremor.schema import (
    COORDINATE_COLUMNS,
    ENVELOPE_COLUMNS,
    FLAT_COLUMNS,
    FLAT_TYPES,
    MESSAGE_KEY_COLUMNS,
    PROPERTY_FIELDS,
    REPORT_COLUMNS,
    TIME_FIRST_COLUMNS,
)
from tremor.session import prepare_session
from tremor.sources import topic as topics
from tremor.sources.tables import feed_messages, spread

# 30-day slices of event time, counted from 2023-01-01T00:00Z.
SLICE_ORIGIN_MS = 1672531200000
SLICE_LENGTH_MS = 30 * 86_400_000


def _flat(spark: SparkSession, data_dir: str, columns: list[str], keep=MESSAGE_KEY_COLUMNS, **kw) -> DataFrame:
    prepare_session(spark)
    return flatten_messages(feed_messages(spark, data_dir), columns, keep=keep, **kw)


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded read of the whole topic from its earliest offset to its current
    end, envelope unchanged, one row per message.  Reads the file form
    exported into `data_dir`; `sources.topic.scan` with a Kafka `Topic`
    reads a live topic the same way."""
    scanned = spread(topics.scan(spark, topics.exported(spark, data_dir)))
    return distinct_messages(scanned.select(*ENVELOPE_COLUMNS))


TOPIC_SCAN_SQL = (
    'SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType" '
    "FROM feed_messages"
)


def parse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's value decoded as UTF-8 and parsed with the fixed feature
    schema into the nested feature struct, before flattening; malformed
    values give a null or all-null struct and a set `_corrupt_record`."""
    prepare_session(spark)
    msgs = feed_messages(spark, data_dir)
    parsed = msgs.select(*MESSAGE_KEY_COLUMNS, parse_feature(message_text(F.col("value"))).alias("feature"))
    return distinct_messages(parsed).select("partition", "offset", "feature")


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message as the 30-column flat event row; malformed ones stay as all-null rows."""
    rows = distinct_messages(_flat(spark, data_dir, FLAT_COLUMNS))
    return rows.select(*FLAT_COLUMNS)


FLATTEN_EVENTS_SQL = FLAT_MESSAGES_SQL + f"SELECT {FLAT_SELECT_LIST} FROM flat"


def tsunami_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full flat rows of the messages that carry the tsunami flag.

    The flag test runs before the copies are removed, so only flagged rows
    are shuffled."""
    rows = flagged(_flat(spark, data_dir, FLAT_COLUMNS))
    return distinct_messages(rows).select(*FLAT_COLUMNS)


TSUNAMI_FILTER_SQL = FLAT_MESSAGES_SQL + f"SELECT {FLAT_SELECT_LIST} FROM flat WHERE tsunami = 1"


def tsunami_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: time, place, magnitude and location of every flagged message.

    Parses only the six report fields and the flag, filters, and only then
    removes copies, so the one shuffle carries about one row in forty."""
    rows = flagged(_flat(spark, data_dir, REPORT_COLUMNS + ["tsunami"]))
    return distinct_messages(rows.select(*MESSAGE_KEY_COLUMNS, *REPORT_COLUMNS)).select(*REPORT_COLUMNS)


TSUNAMI_REPORT_SQL = (
    FLAT_MESSAGES_SQL
    + "SELECT time, place, magnitude, longitude, latitude, depth FROM flat WHERE tsunami = 1"
)


def tsunami_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: how many messages are flagged, and the report heading or the empty message."""
    rows = flagged(_flat(spark, data_dir, ["tsunami"]))
    return reports.tsunami_status(distinct_messages(rows))


TSUNAMI_STATUS_SQL = (
    FLAT_MESSAGES_SQL
    + """SELECT count(*) FILTER (WHERE tsunami = 1) AS tsunami_events,
  CASE WHEN count(*) FILTER (WHERE tsunami = 1) > 0 THEN 'Tsunami Events Data:'
       ELSE 'No Tsunami Events Found' END AS message
FROM flat"""
)


def parse_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message, whether its value is not a well-formed feature."""
    rows = _flat(spark, data_dir, [], with_malformed=True)
    return distinct_messages(rows).select("partition", "offset", "malformed")


def extract_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude, latitude and depth of each message, tolerating short or bad arrays."""
    rows = _flat(spark, data_dir, COORDINATE_COLUMNS)
    return distinct_messages(rows).select("partition", "offset", *COORDINATE_COLUMNS)


EXTRACT_COORDINATES_SQL = (
    FLAT_MESSAGES_SQL + 'SELECT "partition", "offset", longitude, latitude, depth FROM flat'
)


def events_time_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat table in the time-first layout, with time as a UTC timestamp."""
    rows = distinct_messages(_flat(spark, data_dir, FLAT_COLUMNS))
    return rows.select(
        *[
            epoch_millis_to_timestamp(F.col(c)).alias(c) if c == "time" else F.col(c)
            for c in TIME_FIRST_COLUMNS
        ]
    )


EVENTS_TIME_FIRST_SQL = (
    FLAT_MESSAGES_SQL
    + "SELECT "
    + ", ".join(
        ["epoch_ms(time) AS time"] + [f'"{c}"' for c in TIME_FIRST_COLUMNS if c != "time"]
    )
    + " FROM flat"
)


def map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points behind the event map: all located messages, and flagged ones again."""
    rows = distinct_messages(_flat(spark, data_dir, ["longitude", "latitude", "magnitude", "tsunami"]))
    return reports.map_layers(rows)


MAP_LAYERS_SQL = (
    FLAT_MESSAGES_SQL
    + """SELECT 'Earthquakes' AS layer, longitude, latitude, magnitude, "partition", "offset"
FROM flat WHERE longitude IS NOT NULL AND latitude IS NOT NULL
UNION ALL
SELECT 'Tsunami Events', longitude, latitude, magnitude, "partition", "offset"
FROM flat WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND tsunami = 1"""
)


def magnitude_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each magnitude scaled between the global least and greatest, for the colour bar."""
    rows = distinct_messages(_flat(spark, data_dir, ["magnitude"]))
    return reports.magnitude_scale(rows)


MAGNITUDE_SCALE_SQL = (
    FLAT_MESSAGES_SQL
    + """, b AS (SELECT min(magnitude) AS lo, max(magnitude) AS hi FROM flat)
SELECT "partition", "offset", magnitude, lo AS mag_min, hi AS mag_max,
  CASE WHEN hi <> lo THEN (magnitude - lo) / (hi - lo) END AS scaled
FROM flat, b WHERE magnitude IS NOT NULL"""
)


def map_grid(spark: SparkSession, data_dir: str, cell_degrees: float = 1.0) -> DataFrame:
    """Event density per one-degree cell, every message counted once."""
    rows = _flat(spark, data_dir, ["longitude", "latitude", "magnitude", "tsunami"])
    located = rows.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return reports.density_grid(distinct_messages(located), cell_degrees)


MAP_GRID_SQL = (
    FLAT_MESSAGES_SQL
    + """SELECT CAST(floor(longitude) AS INTEGER) AS cell_lon, CAST(floor(latitude) AS INTEGER) AS cell_lat,
  count(*) AS events, max(magnitude) AS max_magnitude,
  count(*) FILTER (WHERE tsunami = 1) AS tsunami_events
FROM flat WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY 1, 2"""
)


def preview_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last five messages by time, with the row count."""
    rows = distinct_messages(_flat(spark, data_dir, ["time", "id", "place", "magnitude"]))
    return reports.preview_head_tail(rows)


PREVIEW_HEAD_TAIL_SQL = (
    FLAT_MESSAGES_SQL
    + """, o AS (
  SELECT *, row_number() OVER (ORDER BY time ASC NULLS LAST, id ASC NULLS LAST, "partition", "offset") AS h,
            row_number() OVER (ORDER BY time DESC NULLS FIRST, id DESC NULLS FIRST, "partition" DESC, "offset" DESC) AS t,
            count(*) OVER () AS total_rows
  FROM flat)
SELECT 'head' AS side, CAST(h AS INTEGER) AS rank, "partition", "offset", time, id, place, magnitude, total_rows FROM o WHERE h <= 5
UNION ALL
SELECT 'tail', CAST(t AS INTEGER), "partition", "offset", time, id, place, magnitude, total_rows FROM o WHERE t <= 5"""
)


def data_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical size of the flat event table: rows, bytes and MiB.

    Each row's size is computed before copies are removed (copies have equal
    sizes), so the copy-removal shuffle carries four columns, not thirty."""
    rows = _flat(spark, data_dir, FLAT_COLUMNS)
    sized = distinct_messages(rows.select(*MESSAGE_KEY_COLUMNS, reports.logical_row_bytes().alias("row_bytes")))
    return sized.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("row_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    ).withColumn("mib", F.col("bytes") / F.lit(1048576.0))


def _size_term(col: str, kind: str) -> str:
    if kind == "string":
        return f'coalesce(octet_length(encode("{col}")), 0)'
    return f'CASE WHEN "{col}" IS NULL THEN 0 ELSE 8 END'


def _data_size_sql() -> str:
    terms = " + ".join(_size_term(c, FLAT_TYPES[c]) for c in FLAT_COLUMNS)
    return (
        FLAT_MESSAGES_SQL
        + f"SELECT count(*) AS rows, CAST(coalesce(sum({terms}), 0) AS BIGINT) AS bytes, "
        + f"coalesce(sum({terms}), 0) / 1048576.0 AS mib FROM flat"
    )


DATA_SIZE_SQL = _data_size_sql()


def message_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose key, as text, differs from the event id inside the value."""
    rows = _flat(spark, data_dir, ["id"], keep=MESSAGE_KEY_COLUMNS + ["key"])
    mismatched = rows.select(
        *MESSAGE_KEY_COLUMNS, F.col("key").cast("string").alias("key_text"), "id"
    ).where(~F.col("key_text").eqNullSafe(F.col("id")))
    return distinct_messages(mismatched).select("partition", "offset", "key_text", "id")


MESSAGE_KEY_MISMATCH_SQL = (
    FLAT_MESSAGES_SQL
    + """SELECT "partition", "offset", decode(key) AS key_text, id FROM flat
WHERE decode(key) IS DISTINCT FROM id"""
)


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: message count, offset range and broker-time range.

    Counting distinct offsets plans as two aggregations, the first keyed by
    the offset itself, so a partition of any size spreads over all tasks."""
    msgs = feed_messages(spark, data_dir)
    return msgs.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


TOPIC_OFFSET_RANGES_SQL = """SELECT topic, "partition", count(DISTINCT "offset") AS messages,
  min("offset") AS min_offset, max("offset") AS max_offset,
  min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM feed_messages GROUP BY topic, "partition\""""


def slice_of_millis(ms):
    """30-day slice number of an epoch-millisecond time (negative before 2023)."""
    return F.floor((ms - F.lit(SLICE_ORIGIN_MS)) / F.lit(SLICE_LENGTH_MS)).cast("int")


def approx_distinct_events(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct event ids per 30-day slice (HyperLogLog++).

    Copies cannot add distinct ids, so no copy removal and no extra shuffle:
    each task ships one sketch per slice."""
    rows = _flat(spark, data_dir, ["time", "id"], keep=[])
    present = rows.where(F.col("time").isNotNull() & F.col("id").isNotNull())
    return present.groupBy(slice_of_millis(F.col("time")).alias("slice_id")).agg(
        F.approx_count_distinct("id", rsd).alias("distinct_ids")
    )


APPROX_DISTINCT_EVENTS_SQL = (
    FLAT_MESSAGES_SQL
    + f"""SELECT CAST(floor((time - {SLICE_ORIGIN_MS}) / {SLICE_LENGTH_MS}) AS INTEGER) AS slice_id,
  count(DISTINCT id) AS distinct_ids
FROM flat WHERE time IS NOT NULL AND id IS NOT NULL GROUP BY 1"""
)


def approx_magnitude_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th magnitude percentiles (rank error 1/accuracy)."""
    rows = distinct_messages(_flat(spark, data_dir, ["magnitude"]).where(F.col("magnitude").isNotNull()))
    q = F.percentile_approx("magnitude", [0.05, 0.5, 0.95], accuracy)
    return rows.agg(q.alias("q")).select(
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def _mistyped_sql() -> str:
    checks = []
    for key, _, kind in PROPERTY_FIELDS:
        path = f"'$.properties.{key}'"
        if kind == "double":
            checks.append(f"coalesce(json_type(f, {path}), 'NULL') IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY')")
        elif kind == "bigint":
            checks.append(
                f"coalesce(json_type(f, {path}), 'NULL') IN ('DOUBLE', 'VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY') "
                f"OR (json_type(f, {path}) = 'UBIGINT' AND TRY_CAST(json_extract(f, {path}) AS BIGINT) IS NULL)"
            )
    checks.append("coalesce(json_type(f, '$.properties'), 'NULL') NOT IN ('NULL', 'OBJECT')")
    checks.append("coalesce(json_type(f, '$.geometry'), 'NULL') NOT IN ('NULL', 'OBJECT')")
    checks.append("coalesce(json_type(f, '$.geometry.coordinates'), 'NULL') NOT IN ('NULL', 'ARRAY')")
    checks.append("(json_type(f, '$.geometry.coordinates') = 'ARRAY' AND c IS NULL)")
    return " OR ".join(f"coalesce({c}, false)" for c in checks)


# A message is malformed when its value is not a JSON object or a known field is mistyped.
MALFORMED_MESSAGES_SQL = (
    "WITH "
    + MESSAGE_DOCS_SQL
    + f""",
checked AS (
  SELECT *, (f IS NULL OR {_mistyped_sql()}) AS malformed FROM coords
)
"""
)

PARSE_MALFORMED_SQL = MALFORMED_MESSAGES_SQL + 'SELECT "partition", "offset", malformed FROM checked'
