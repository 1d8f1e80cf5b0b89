"""Events that arrive under several ids.

Seismic networks share and renumber events.  A message lists the other ids of its event
beside its own, so ids that appear together, directly or through a chain of messages,
belong to one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators.components import connected_components
from tremor.operators.events import VERSION_ORDER
from tremor.operators.messages import distinct_messages, flatten_messages
from tremor.plans.flat_sql import FLAT_MESSAGES_SQL
from tremor.schema import MESSAGE_KEY_COLUMNS
from tremor.session import prepare_session
from tremor.sources.tables import feed_messages

_SHOWN = ["id", "updated", "time", "place", "magnitude", "longitude", "latitude", "depth", "tsunami"]


def merged_identities(rows: DataFrame) -> DataFrame:
    """One row per event: its first id, how many ids and messages it has, and its latest version.

    `rows` holds distinct messages with `ids`, the columns shown and those that order
    versions.  Messages that name the same ids are reduced first, partially on every
    task, so an event with a third of all messages is one row when ids are linked.
    """
    listed = F.split(F.coalesce("ids", F.lit("")), ",", -1)
    names = F.array_sort(F.array_distinct(F.filter(F.concat(F.array("id"), listed), lambda n: n != "")))
    version = F.struct(*VERSION_ORDER, *[c for c in _SHOWN if c not in VERSION_ORDER])
    named = rows.withColumn("names", names).where(F.size("names") > 0)
    named = named.groupBy("names").agg(F.count("*").alias("messages"), F.max(version).alias("latest")).checkpoint()

    ids = named.select(F.col("names")[0].alias("first"), F.explode("names").alias("name")).distinct()
    component = connected_components(ids.where("first <> name"))
    known = ids.select("name").distinct().join(component, F.col("name") == F.col("node"), "left")
    known = known.select("name", F.coalesce("component", "name").alias("event_id"))
    counts = known.groupBy("event_id").agg(F.count("*").alias("id_count"))
    events = named.join(known, F.col("names")[0] == F.col("name")).groupBy("event_id").agg(
        F.sum("messages").alias("messages"), F.max("latest").alias("latest")
    )
    return events.join(counts, "event_id").select(
        "event_id", "id_count", "messages", *[F.col("latest").getField(c).alias(c) for c in _SHOWN]
    )


def event_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of the topic once, under whichever ids its messages came."""
    prepare_session(spark)
    rows = flatten_messages(feed_messages(spark, data_dir), _SHOWN + ["ids"], keep=MESSAGE_KEY_COLUMNS + ["timestamp"])
    return merged_identities(distinct_messages(rows))


EVENT_IDENTITIES_SQL = FLAT_MESSAGES_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """, named AS (
  SELECT *, list_sort(list_distinct(list_filter(list_concat([id], string_split(coalesce(ids, ''), ',')), lambda n: n <> ''))) AS names
  FROM flat),
link AS (SELECT DISTINCT names[1] AS a, unnest(names) AS b FROM named WHERE len(names) > 0),
both_ways AS (SELECT a, b FROM link UNION SELECT b, a FROM link),
reach AS (SELECT a, b FROM both_ways UNION SELECT r.a, w.b FROM reach r JOIN both_ways w ON r.b = w.a),
event AS (SELECT a AS name, min(b) AS event_id FROM reach GROUP BY a),
sized AS (SELECT event_id, count(*) AS id_count FROM event GROUP BY event_id),
ranked AS (
  SELECT e.event_id, count(*) OVER (PARTITION BY e.event_id) AS messages, n.*,
    row_number() OVER (PARTITION BY e.event_id ORDER BY updated DESC NULLS LAST, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM named n JOIN event e ON n.names[1] = e.name)
SELECT event_id, id_count, messages, id, updated, time, place, magnitude, longitude, latitude, depth, tsunami
FROM ranked JOIN sized USING (event_id) WHERE rn = 1"""
