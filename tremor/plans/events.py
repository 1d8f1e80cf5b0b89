"""Per-event jobs: latest versions, revision history, duplicate audit, the
durable event table and the event catalog merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremor.functions.features import encode_feature, epoch_millis_to_timestamp, utc_date_of_millis
from tremor.operators import events, reports
from tremor.operators.messages import distinct_messages, flatten_messages
from tremor.operators.ordered import running_aggregate
from tremor.plans.flat_sql import FLAT_MESSAGES_SQL, LATEST_VERSIONS_SQL
from tremor.plans.topic import SLICE_LENGTH_MS, SLICE_ORIGIN_MS, slice_of_millis
from tremor.schema import DEFAULT_TOPIC, FLAT_COLUMNS, MESSAGE_KEY_COLUMNS, REPORT_COLUMNS, flat_schema
from tremor.session import new_run_dir, prepare_session
from tremor.sources import versioned
from tremor.sources.tables import event_catalog, feed_messages

_VERSION_KEEP = MESSAGE_KEY_COLUMNS + ["timestamp"]


def _latest(spark: SparkSession, data_dir: str, payload: list[str]) -> DataFrame:
    prepare_session(spark)
    flat = [c for c in FLAT_COLUMNS if c in payload or c in ("id", "updated")]
    rows = flatten_messages(feed_messages(spark, data_dir), flat, keep=_VERSION_KEEP)
    return events.latest_versions(rows, payload)


def latest_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id: the 30 flat columns of its latest version and
    where that version sits in the topic."""
    latest = _latest(spark, data_dir, FLAT_COLUMNS + ["partition", "offset", "timestamp"])
    return latest.select(*FLAT_COLUMNS, "partition", "offset", "timestamp")


_FLAT_LIST = ", ".join(f'"{c}"' for c in FLAT_COLUMNS)

LATEST_EVENT_VERSIONS_SQL = LATEST_VERSIONS_SQL + f'SELECT {_FLAT_LIST}, "partition", "offset", "timestamp" FROM latest'


def tsunami_report_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tsunami-flagged events once each, by their latest version."""
    latest = _latest(spark, data_dir, REPORT_COLUMNS + ["tsunami"])
    return latest.where(F.col("tsunami") == 1).select("id", *REPORT_COLUMNS)


TSUNAMI_REPORT_LATEST_SQL = (
    LATEST_VERSIONS_SQL
    + "SELECT id, time, place, magnitude, longitude, latitude, depth FROM latest WHERE tsunami = 1"
)


def map_grid_latest(spark: SparkSession, data_dir: str, cell_degrees: float = 1.0) -> DataFrame:
    """One-degree density grid of distinct events, each at its latest version."""
    latest = _latest(spark, data_dir, ["longitude", "latitude", "magnitude", "tsunami"])
    return reports.density_grid(latest, cell_degrees)


MAP_GRID_LATEST_SQL = (
    LATEST_VERSIONS_SQL
    + """SELECT CAST(floor(longitude) AS INTEGER) AS cell_lon, CAST(floor(latitude) AS INTEGER) AS cell_lat,
  count(*) AS events, max(magnitude) AS max_magnitude, count(*) FILTER (WHERE tsunami = 1) AS tsunami_events
FROM latest WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY 1, 2"""
)


def slice_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per 30-day slice of event time, by latest version, with
    their tsunami count and largest magnitude."""
    latest = _latest(spark, data_dir, ["time", "tsunami", "magnitude"]).where(F.col("time").isNotNull())
    counted = latest.groupBy(slice_of_millis(F.col("time")).alias("slice_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(reports.is_flagged(F.col("tsunami"))).cast("bigint").alias("tsunami_events"),
        F.max("magnitude").alias("max_magnitude"),
    )
    start = epoch_millis_to_timestamp(
        F.lit(SLICE_ORIGIN_MS) + F.col("slice_id").cast("bigint") * F.lit(SLICE_LENGTH_MS)
    )
    return counted.select("slice_id", start.alias("slice_start"), "events", "tsunami_events", "max_magnitude")


SLICE_EVENT_COUNTS_SQL = (
    LATEST_VERSIONS_SQL
    + f""", s AS (SELECT *, CAST(floor((time - {SLICE_ORIGIN_MS}) / {SLICE_LENGTH_MS}) AS INTEGER) AS slice_id
  FROM latest WHERE time IS NOT NULL)
SELECT slice_id, epoch_ms({SLICE_ORIGIN_MS} + CAST(slice_id AS BIGINT) * {SLICE_LENGTH_MS}) AS slice_start,
  count(*) AS events, count(*) FILTER (WHERE tsunami = 1) AS tsunami_events, max(magnitude) AS max_magnitude
FROM s GROUP BY slice_id"""
)


def event_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's distinct revisions in update order, with delivery counts."""
    prepare_session(spark)
    rows = flatten_messages(feed_messages(spark, data_dir), ["updated", "id"], keep=_VERSION_KEEP)
    return events.revision_history(distinct_messages(rows))


EVENT_REVISIONS_SQL = (
    FLAT_MESSAGES_SQL
    + """, p AS (SELECT id, updated, count(*) AS messages, min("timestamp") AS first_seen
  FROM flat WHERE id IS NOT NULL AND updated IS NOT NULL GROUP BY id, updated)
SELECT id, updated, messages, first_seen,
  CAST(row_number() OVER (PARTITION BY id ORDER BY updated) AS INTEGER) AS revision FROM p"""
)


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeated id: messages, distinct revisions and byte-identical copies."""
    prepare_session(spark)
    msgs = feed_messages(spark, data_dir).withColumn("value_hash", F.unhex(F.sha2(F.col("value"), 256)))
    rows = flatten_messages(msgs, ["updated", "id"], keep=MESSAGE_KEY_COLUMNS + ["value_hash"])
    return events.duplicate_audit(distinct_messages(rows))


DUPLICATE_EVENT_AUDIT_SQL = (
    FLAT_MESSAGES_SQL
    + """SELECT id, count(*) AS messages, count(DISTINCT updated) AS versions,
  count(*) - count(DISTINCT value) AS exact_copies
FROM flat WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""
)


def event_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the topic's latest versions into the catalog would do to each id."""
    latest = _latest(spark, data_dir, ["updated"])
    return events.catalog_changes(event_catalog(spark, data_dir), latest)


EVENT_CATALOG_CHANGES_SQL = (
    LATEST_VERSIONS_SQL
    + """SELECT coalesce(c.id, l.id) AS id,
  CASE WHEN c.id IS NULL THEN 'insert' WHEN l.id IS NULL THEN 'catalog_only'
       WHEN l.updated IS NOT NULL AND (c.updated IS NULL OR c.updated < l.updated) THEN 'update'
       ELSE 'unchanged' END AS change,
  c.updated AS catalog_updated, l.updated AS topic_updated
FROM event_catalog c FULL OUTER JOIN latest l ON c.id = l.id"""
)


def catalog_schema() -> T.StructType:
    flat = flat_schema()
    fields = [T.StructField("id", T.StringType())] + [f for f in flat.fields if f.name != "id"]
    fields += [T.StructField("event_date", T.DateType()), T.StructField("ingested_at", T.TimestampType())]
    return T.StructType(fields)


def merge_into_catalog(catalog: DataFrame, latest: DataFrame, root: str, merged_at: dt.datetime) -> str | None:
    """Merge latest versions into `catalog` and commit the result as the next
    version of the table at `root`, partitioned by event date.

    When `root` already has a version and the merge would neither insert nor
    update any event (a replayed batch, or only older versions), nothing is
    written and None is returned; otherwise the committed folder."""
    spark = catalog.sparkSession
    if versioned.current_path(spark, root) is not None:
        latest = latest.checkpoint()  # read twice below; parse the topic once
        changes = events.catalog_changes(catalog, latest)
        if changes.where(F.col("change").isin(events.CHANGE_INSERT, events.CHANGE_UPDATE)).isEmpty():
            return None
    merged = events.merge_catalog(catalog, latest, merged_at).select(*events.CATALOG_COLUMNS)
    return versioned.write_version(merged, root, partition_by=["event_date"], cluster_by=["id"])


def upsert_catalog(catalog: DataFrame, messages: DataFrame, root: str, merged_at: dt.datetime) -> str | None:
    """Merge the latest version of every event in `messages` into `catalog`
    and commit it at `root` (see `merge_into_catalog`)."""
    rows = flatten_messages(messages, FLAT_COLUMNS, keep=_VERSION_KEEP)
    latest = events.latest_versions(rows, FLAT_COLUMNS)
    return merge_into_catalog(catalog, latest, root, merged_at)


def event_catalog_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The event catalog after merging the topic's latest versions into it,
    committed as a new version of the durable table at `root` (a fresh folder
    unless given).  A root that already holds the catalog is merged into;
    otherwise the stored `event_catalog` of `data_dir` is the starting point."""
    prepare_session(spark)
    root = root or new_run_dir(spark, "event_catalog")
    if versioned.current_path(spark, root) is not None:
        catalog = versioned.read_current(spark, root, catalog_schema())
    else:
        catalog = event_catalog(spark, data_dir)
    merged_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    upsert_catalog(catalog, feed_messages(spark, data_dir), root, merged_at)
    return versioned.read_current(spark, root, catalog_schema()).select(*events.CATALOG_COLUMNS)


EVENT_TABLE_COLUMNS = ["partition", "offset"] + FLAT_COLUMNS + ["event_date"]


def event_table_schema() -> T.StructType:
    fields = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    fields += flat_schema().fields + [T.StructField("event_date", T.DateType())]
    return T.StructType(fields)


def event_table_rows(messages: DataFrame) -> DataFrame:
    """Distinct messages as durable event rows: position, flat row and UTC event date.

    Copies are removed before the rows are laid out by date: the removal's
    partial aggregation collapses copies on every task, so even a message
    copied a billion times ships one row per task, whereas range-partitioning
    first would send every copy of it to a single task."""
    rows = distinct_messages(flatten_messages(messages, FLAT_COLUMNS))
    return rows.select(
        "partition", "offset", *FLAT_COLUMNS, utc_date_of_millis(F.col("time")).alias("event_date")
    )


def event_table_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Parse the whole topic into a durable event table partitioned by event
    date at `root` (a fresh folder unless given); each load commits a
    complete new version that replaces the table as a whole."""
    prepare_session(spark)
    root = root or new_run_dir(spark, "event_table")
    versioned.write_version(
        event_table_rows(feed_messages(spark, data_dir)), root, ["event_date"], cluster_by=["partition", "offset"]
    )
    return versioned.read_current(spark, root, event_table_schema()).select(*EVENT_TABLE_COLUMNS)


EVENT_TABLE_LOAD_SQL = (
    FLAT_MESSAGES_SQL
    + f'SELECT "partition", "offset", {_FLAT_LIST}, CAST(epoch_ms(time) AS DATE) AS event_date FROM flat'
)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog row as a keyed feature message, null fields kept, for republishing."""
    catalog = event_catalog(spark, data_dir)
    return catalog.select(
        F.encode(F.col("id"), "UTF-8").alias("key"),
        F.encode(encode_feature(), "UTF-8").alias("value"),
        F.lit(DEFAULT_TOPIC).alias("topic"),
    )


def watermark_late_events(spark: SparkSession, data_dir: str, delay_days: int = 1) -> DataFrame:
    """Messages an event-time watermark with the given delay would drop as late.

    The watermark of a message is the greatest event time among messages that
    arrived before it, minus the delay.  That prefix maximum over the whole
    arrival order runs as a range-partitioned running aggregate, not as one
    global window."""
    prepare_session(spark)
    rows = flatten_messages(feed_messages(spark, data_dir), ["time", "id"], keep=_VERSION_KEEP)
    timed = distinct_messages(rows.where(F.col("time").isNotNull())).withColumn(
        "event_time", epoch_millis_to_timestamp(F.col("time"))
    )
    marked = running_aggregate(
        timed, ["timestamp", "partition", "offset"], "event_time", "max", "_prior_max", exclusive=True
    )
    watermark = F.col("_prior_max") - F.make_dt_interval(F.lit(delay_days))
    late = marked.withColumn("watermark", watermark).where(F.col("event_time") < F.col("watermark"))
    return late.select("partition", "offset", "id", "event_time", "watermark")


WATERMARK_LATE_EVENTS_SQL = (
    FLAT_MESSAGES_SQL
    + """, t AS (SELECT *, epoch_ms(time) AS event_time FROM flat WHERE time IS NOT NULL),
w AS (SELECT *, max(event_time) OVER (ORDER BY "timestamp", "partition", "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 DAY AS watermark FROM t)
SELECT "partition", "offset", id, event_time, watermark FROM w WHERE event_time < watermark"""
)
