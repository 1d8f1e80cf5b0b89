"""Per-event operators: latest versions, revision history, catalog merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.functions.features import utc_date_of_millis
from tremor.operators.ordered import running_aggregate
from tremor.schema import FLAT_COLUMNS

# What makes a version later: greater updated (null lowest), then later broker
# time, higher partition, higher offset.
VERSION_ORDER = ["updated", "timestamp", "partition", "offset"]

CHANGE_INSERT = "insert"
CHANGE_UPDATE = "update"
CHANGE_UNCHANGED = "unchanged"
CHANGE_CATALOG_ONLY = "catalog_only"


def latest_versions(rows: DataFrame, payload: list[str]) -> DataFrame:
    """One row per non-null id: `payload` columns of its latest version.

    `rows` carries id, the VERSION_ORDER columns and `payload`.  The latest
    version is the max of a struct that leads with the version order, an
    aggregate Spark computes partially on every task before the shuffle:
    an id delivered a billion times still ships one row per task.  Copies of
    a message tie on every field, so they need no removal first.
    """
    fields = [c for c in VERSION_ORDER] + [c for c in payload if c not in VERSION_ORDER and c != "id"]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_latest")
    latest = rows.where(F.col("id").isNotNull()).groupBy("id").agg(best)
    return latest.select("id", *[F.col("_latest").getField(c).alias(c) for c in fields])


def revision_history(rows: DataFrame) -> DataFrame:
    """One row per distinct (id, updated): messages, first broker time, and the
    revision number, the rank of updated among the id's distinct values.

    `rows` must hold distinct messages with id, updated and timestamp.  The
    rank is a running count in (id, updated) order computed by
    `running_aggregate`, so an id with millions of revisions is spread
    over many tasks instead of one window partition.
    """
    present = rows.where(F.col("id").isNotNull() & F.col("updated").isNotNull())
    pairs = present.groupBy("id", "updated").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen")
    )
    ranked = running_aggregate(
        pairs.withColumn("_one", F.lit(1)), ["updated"], "_one", "sum", "revision", group_by=["id"]
    )
    return ranked.select(
        "id", "updated", "messages", "first_seen", F.col("revision").cast("int").alias("revision")
    )


def duplicate_audit(rows: DataFrame) -> DataFrame:
    """Per id delivered more than once: messages, distinct revisions and
    byte-identical copies.  `rows` holds distinct messages with id, updated
    and `value_hash`, a SHA-256 of the value bytes.

    The distinct counts plan as an aggregation keyed by (id, value) first,
    then a partial count per id on every task, so a hot id stays cheap.
    """
    per_id = rows.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("updated").alias("versions"),
        F.count_distinct("value_hash").alias("distinct_values"),
    )
    return per_id.where(F.col("messages") > 1).select(
        "id",
        "messages",
        "versions",
        (F.col("messages") - F.col("distinct_values")).alias("exact_copies"),
    )


def _replaces(catalog_updated, topic_updated):
    return topic_updated.isNotNull() & (catalog_updated.isNull() | (catalog_updated < topic_updated))


def catalog_changes(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """What merging latest versions into the catalog does to each id.

    A full outer join on id; both sides hold one row per id, so no key is hot.
    """
    c = catalog.select("id", F.col("updated").alias("catalog_updated"), F.lit(True).alias("_in_catalog"))
    t = latest.select("id", F.col("updated").alias("topic_updated"), F.lit(True).alias("_in_topic"))
    j = c.join(t, "id", "full_outer")
    change = (
        F.when(F.col("_in_catalog").isNull(), F.lit(CHANGE_INSERT))
        .when(F.col("_in_topic").isNull(), F.lit(CHANGE_CATALOG_ONLY))
        .when(_replaces(F.col("catalog_updated"), F.col("topic_updated")), F.lit(CHANGE_UPDATE))
        .otherwise(F.lit(CHANGE_UNCHANGED))
    )
    return j.select("id", change.alias("change"), "catalog_updated", "topic_updated")


CATALOG_COLUMNS = ["id"] + [c for c in FLAT_COLUMNS if c != "id"] + ["event_date", "ingested_at"]


def merge_catalog(catalog: DataFrame, latest: DataFrame, merged_at, keep: list[str] | None = None) -> DataFrame:
    """The catalog after merging latest versions: a version replaces a catalog
    row when the catalog's updated is null or lower than its non-null
    updated; new ids are added.  Replaced and added rows get `merged_at` (a
    time, or a column of `latest`) as ingested_at; other rows keep theirs.  Merging the result again with the
    same versions changes nothing.  The `keep` columns of `latest` follow, null in rows that stayed."""
    flat = [c for c in FLAT_COLUMNS if c != "id"]
    cat = catalog.select(*[F.col(c).alias(f"c_{c}") for c in CATALOG_COLUMNS], F.lit(True).alias("_in_catalog"))
    top = latest.select(*[F.col(c).alias(f"t_{c}") for c in ["id"] + flat + (keep or [])],
                        F.lit(merged_at).cast("timestamp").alias("t_ingested_at"), F.lit(True).alias("_in_topic"))
    j = cat.join(top, F.col("c_id") == F.col("t_id"), "full_outer")
    take_topic = F.col("_in_catalog").isNull() | (
        F.col("_in_topic").isNotNull() & _replaces(F.col("c_updated"), F.col("t_updated"))
    )
    cols = [F.coalesce(F.col("c_id"), F.col("t_id")).alias("id")]
    cols += [F.when(take_topic, F.col(f"t_{c}")).otherwise(F.col(f"c_{c}")).alias(c) for c in flat]
    cols.append(
        F.when(take_topic, utc_date_of_millis(F.col("t_time"))).otherwise(F.col("c_event_date")).alias("event_date")
    )
    cols.append(F.when(take_topic, F.col("t_ingested_at")).otherwise(F.col("c_ingested_at")).alias("ingested_at"))
    cols += [F.when(take_topic, F.col(f"t_{c}")).alias(c) for c in keep or []]
    return j.select(*cols)
