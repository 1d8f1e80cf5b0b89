"""Jobs that follow events across tables and relate events to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.features import flat_columns, parse_feature
from tremor.operators import feed
from tremor.operators.events import latest_versions
from tremor.operators.messages import distinct_messages, flatten_messages
from tremor.plans.feed import RESPONSES_SQL, feature_flat_sql
from tremor.plans.events import LATEST_VERSIONS_SQL
from tremor.plans.flat_sql import FLAT_MESSAGES_SQL
from tremor.schema import MESSAGE_KEY_COLUMNS
from tremor.session import prepare_session
from tremor.sources.tables import event_catalog, feed_messages, feed_responses

_EARTH_RADIUS_KM = 6371.0
_DAY_MS = 86_400_000


# --- delivery audit -----------------------------------------------------------

def _lags(earlier: Column, later_present: Column, later: Column) -> Column:
    return ~later_present | (earlier.isNotNull() & (later.isNull() | (later < earlier)))


def delivery_gaps(fetched: DataFrame, published: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events lost or left outdated between fetch, topic and catalog.

    Each input holds `id` and `updated`, one row per feature, message or
    catalog event.  The three are stacked and reduced in one aggregate, partial
    on every task, so an id that fills a third of a table ships one row per task.
    """
    stages = None
    for name, rows in (("fetched", fetched), ("topic", published), ("catalog", catalog)):
        part = rows.where(F.col("id").isNotNull()).select("id", "updated", F.lit(name).alias("stage"))
        stages = part if stages is None else stages.unionByName(part)
    at = lambda name: F.col("stage") == name
    events = stages.groupBy("id").agg(
        F.count_if(at("fetched")).alias("features"),
        F.count_if(at("topic")).alias("messages"),
        F.count_if(at("catalog")).alias("_stored"),
        *[F.max(F.when(at(s), F.col("updated"))).alias(f"{s}_updated") for s in ("fetched", "topic", "catalog")],
    )
    not_published = (F.col("features") > 0) & _lags(
        F.col("fetched_updated"), F.col("messages") > 0, F.col("topic_updated")
    )
    not_stored = (F.col("messages") > 0) & _lags(F.col("topic_updated"), F.col("_stored") > 0, F.col("catalog_updated"))
    gap = F.when(not_published, F.lit("not_published")).when(not_stored, F.lit("not_stored"))
    return events.withColumn("gap", gap).where(F.col("gap").isNotNull()).select(
        "id", "gap", "features", "messages", "fetched_updated", "topic_updated", "catalog_updated"
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event that was fetched but not published, or published but not
    stored, in its newest version."""
    prepare_session(spark)
    ok = feed.successful(feed.classify_responses(feed_responses(spark, data_dir), "text"))
    columns = ["id", "updated"]
    features = feed.explode_features(ok, ["request_id"]).select(parse_feature(F.col("feature"), columns).alias("_f"))
    fetched = features.select(*flat_columns(F.col("_f"), columns))
    published = distinct_messages(flatten_messages(feed_messages(spark, data_dir), columns))
    return delivery_gaps(fetched, published, event_catalog(spark, data_dir))


DELIVERY_AUDIT_SQL = (
    RESPONSES_SQL.rstrip()
    + f""",
fetched AS (SELECT id, count(*) AS n, max(updated) AS u FROM ({feature_flat_sql("feat")}) WHERE id IS NOT NULL GROUP BY id),
topic AS (SELECT id, count(*) AS n, max(updated) AS u FROM ({FLAT_MESSAGES_SQL} SELECT * FROM flat) WHERE id IS NOT NULL GROUP BY id),
joined AS (
  SELECT id, coalesce(f.n, 0) AS features, coalesce(t.n, 0) AS messages, c.id IS NOT NULL AS stored,
    f.u AS fetched_updated, t.u AS topic_updated, c.updated AS catalog_updated
  FROM fetched f FULL JOIN topic t USING (id) LEFT JOIN event_catalog c USING (id)),
gaps AS (
  SELECT *, CASE
    WHEN features > 0 AND (messages = 0 OR (fetched_updated IS NOT NULL AND coalesce(topic_updated < fetched_updated, true)))
      THEN 'not_published'
    WHEN messages > 0 AND (NOT stored OR (topic_updated IS NOT NULL AND coalesce(catalog_updated < topic_updated, true)))
      THEN 'not_stored' END AS gap FROM joined)
SELECT id, gap, features, messages, fetched_updated, topic_updated, catalog_updated FROM gaps WHERE gap IS NOT NULL"""
)


# --- aftershocks --------------------------------------------------------------

def _distance_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.lit(2 * _EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _axes(lon: Column, lat: Column) -> list[Column]:
    """The place as a point of a sphere, in kilometres from its centre."""
    r = F.lit(_EARTH_RADIUS_KM)
    across = F.cos(F.radians(lat))
    return [r * across * F.cos(F.radians(lon)), r * across * F.sin(F.radians(lon)), r * F.sin(F.radians(lat))]


def aftershocks(events: DataFrame, min_magnitude: float = 6.0, max_km: float = 100.0, max_days: int = 30) -> DataFrame:
    """For every event of at least `min_magnitude`, the weaker ones that followed
    within `max_days` and `max_km`: their number, greatest magnitude and last time.

    A range join as an equi-join: space is cut into cubes as wide as the
    greatest distance and time into spans as long as the greatest delay.  A
    straight line is shorter than the way round the sphere, so an event near a
    mainshock lies in its cube or a neighbouring one, also at the poles and
    across the date line.  Only mainshocks are copied to those cells.
    """
    # A little wider than the distance, so that rounding loses no event at its edge.
    cell = lambda axis: F.floor(axis / F.lit(max_km * 1.001)).cast("int")
    span = max_days * _DAY_MS
    located = events.where(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)).where(
        F.col("time").isNotNull() & F.col("magnitude").isNotNull()
    )
    axes = [cell(a) for a in _axes(F.col("longitude"), F.col("latitude"))]
    followers = located.select(
        *[a.alias(n) for a, n in zip(axes, ["_x", "_y", "_z"])], F.floor(F.col("time") / span).alias("_t"),
        F.col("time").alias("a_time"), F.col("magnitude").alias("a_magnitude"),
        F.col("longitude").alias("a_lon"), F.col("latitude").alias("a_lat"),
    )
    main = located.where(F.col("magnitude") >= min_magnitude)
    cells = main.select("id", "time", "magnitude", "longitude", "latitude")
    for axis, name in zip(axes, ["_x", "_y", "_z"]):
        cells = cells.withColumn(name, F.explode(F.sequence(axis - 1, axis + 1)))
    start = F.floor(F.col("time") / span)
    cells = cells.withColumn("_t", F.explode(F.array(start, start + 1)))
    near = cells.join(followers, ["_x", "_y", "_z", "_t"]).where(
        (F.col("a_magnitude") < F.col("magnitude"))
        & (F.col("a_time") > F.col("time"))
        & (F.col("a_time") - F.col("time") <= span)
        & (_distance_km(F.col("longitude"), F.col("latitude"), F.col("a_lon"), F.col("a_lat")) <= max_km)
    )
    found = near.groupBy("id").agg(
        F.count(F.lit(1)).alias("aftershocks"), F.max("a_magnitude").alias("max_magnitude"), F.max("a_time").alias("last_time")
    )
    return main.select("id", "time", "place", "magnitude").join(found, "id", "left").fillna(0, ["aftershocks"])


def aftershock_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aftershocks of every strong earthquake of the topic, each event in its latest version."""
    prepare_session(spark)
    columns = ["time", "place", "magnitude", "longitude", "latitude"]
    rows = flatten_messages(
        feed_messages(spark, data_dir), columns + ["updated", "id"], keep=MESSAGE_KEY_COLUMNS + ["timestamp"]
    )
    return aftershocks(latest_versions(rows, columns))


AFTERSHOCK_SEQUENCES_SQL = (
    LATEST_VERSIONS_SQL.rstrip()
    + """, located AS (
  SELECT * FROM latest WHERE time IS NOT NULL AND magnitude IS NOT NULL
    AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90)
SELECT m.id, m.time, any_value(m.place) AS place, any_value(m.magnitude) AS magnitude, count(a.id) AS aftershocks,
  max(a.magnitude) AS max_magnitude, max(a.time) AS last_time
FROM located m LEFT JOIN located a ON a.magnitude < m.magnitude AND a.time > m.time AND a.time - m.time <= 2592000000
  AND 2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(a.latitude - m.latitude) / 2), 2)
    + cos(radians(m.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - m.longitude) / 2), 2)))) <= 100
WHERE m.magnitude >= 6 GROUP BY m.id, m.time"""
)
