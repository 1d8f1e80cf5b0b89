"""The durable event catalog under a stream.

Every micro-batch stores only its own changes, in a folder of its own, and readers merge
them into the catalog.  From time to time a maintenance job folds the changes into a new
version of the catalog, so that readers have little left to merge.

The number of a version says which changes it holds: version n + 1 holds the first n
batches.  So one commit makes the new version visible and its changes obsolete, and a
reader sees the one or the other state, never a mix.  Nothing is deleted, so readers that
are still at work on the old state finish undisturbed; a retention policy may remove the
versions and changes that no reader needs any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremor.operators import events
from tremor.operators.events import CATALOG_COLUMNS
from tremor.operators.messages import flatten_messages
from tremor.plans.events import catalog_schema
from tremor.plans.flat_sql import LATEST_VERSIONS_SQL
from tremor.schema import FLAT_COLUMNS, MESSAGE_KEY_COLUMNS, envelope_schema, flat_schema
from tremor.session import new_run_dir, prepare_session
from tremor.sources import topic as topics
from tremor.sources import versioned
from tremor.sources.tables import event_catalog, feed_messages
from tremor.streaming import runner, steps

# Where the topic holds a row's version.  It settles ties with later batches; rows that no
# message has replaced since the stream began have none.
_POSITION = [f for f in envelope_schema().fields if f.name in ("partition", "offset", "timestamp")]
_POSITION_COLUMNS = [f.name for f in _POSITION]


def _catalog_schema() -> T.StructType:
    return T.StructType(catalog_schema().fields + _POSITION)


def _changes_schema() -> T.StructType:
    return T.StructType(flat_schema().fields + _POSITION + [T.StructField("ingested_at", T.TimestampType())])


def begin_catalog(catalog: DataFrame, run_dir: str) -> None:
    """Store `catalog` as the version that changes are merged into, unless there is one."""
    root = f"{run_dir}/catalog"
    if versioned.current_number(catalog.sparkSession, root) is None:
        versioned.write_version(catalog.select(*CATALOG_COLUMNS), root, ["event_date"], ["id"], number=1)


def store_changes(messages: DataFrame, run_dir: str, batch_id: int) -> None:
    """The latest version of every event in a micro-batch, replacing an earlier attempt at it."""
    rows = flatten_messages(messages, FLAT_COLUMNS, keep=MESSAGE_KEY_COLUMNS + ["timestamp"])
    changes = events.latest_versions(rows, FLAT_COLUMNS).withColumn("ingested_at", F.current_timestamp())
    runner.overwrite_batch(changes, f"{run_dir}/changes", batch_id)


def stream_catalog_upsert(
    spark: SparkSession,
    data_dir: str | topics.Topic,
    trigger_seconds: float | None = None,
    run_dir: str | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Merge each micro-batch's latest versions into the durable event catalog.

    No batch rewrites the catalog, a replayed batch replaces itself, and batch
    boundaries make no difference to the rows."""
    prepare_session(spark)
    run_dir = run_dir or new_run_dir(spark, "stream_catalog_upsert")
    begin_catalog(event_catalog(spark, catalog_dir or data_dir), run_dir)
    stream = topics.stream(spark, topics.exported(spark, data_dir))
    each = lambda batch, batch_id: store_changes(batch, run_dir, batch_id)
    runner.start_batches(stream, each, f"{run_dir}/checkpoint", trigger_seconds=trigger_seconds)
    return merged_catalog(spark, run_dir)


def pending_batches(spark: SparkSession, run_dir: str) -> list[int]:
    """The batches whose changes lie beside the current version of the catalog."""
    folded = versioned.current_number(spark, f"{run_dir}/catalog") - 1
    return runner.stored_batches(spark, f"{run_dir}/changes", folded)


def _merged(spark: SparkSession, run_dir: str, batches: list[int]) -> DataFrame:
    catalog = versioned.read_current(spark, f"{run_dir}/catalog", _catalog_schema())
    if not batches:
        return catalog
    schema = _changes_schema()
    changes = spark.read.schema(schema).parquet(*[f"{run_dir}/changes/batch_id={b}" for b in batches])
    from_topic = catalog.where(F.col("offset").isNotNull()).select(*schema.fieldNames())
    latest = events.latest_versions(changes.unionByName(from_topic), FLAT_COLUMNS + ["ingested_at"])
    untouched = catalog.where(F.col("offset").isNull())
    return events.merge_catalog(untouched, latest, F.col("ingested_at"), keep=_POSITION_COLUMNS)


def merged_catalog(spark: SparkSession, run_dir: str) -> DataFrame:
    """The event catalog of a streaming upsert, as far as its stream has come."""
    return _merged(spark, run_dir, pending_batches(spark, run_dir)).select(*CATALOG_COLUMNS)


def compact_catalog(spark: SparkSession, run_dir: str) -> str | None:
    """Fold all stored changes into a new version of the catalog; returns its folder, or
    None if there is nothing to fold.

    The stream may go on meanwhile: what it stores after this job has looked stays beside
    the new version.  Readers get the same rows before and after.  A run that breaks off
    leaves the old version current, and the next one starts over.  Run one at a time."""
    batches = pending_batches(spark, run_dir)
    if not batches:
        return None
    merged = _merged(spark, run_dir, batches)
    return versioned.write_version(merged, f"{run_dir}/catalog", ["event_date"], ["id"], number=batches[-1] + 2)


def catalog_compaction(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, messages_per_batch: int | None = None
) -> DataFrame:
    """The catalog after a stream has merged the whole topic into it in several
    micro-batches and their changes were folded.

    The export is taken in order of arrival, `messages_per_batch` at a time (a quarter
    of them unless given)."""
    prepare_session(spark)
    run_dir = run_dir or new_run_dir(spark, "catalog_compaction")
    begin_catalog(event_catalog(spark, data_dir), run_dir)
    messages = feed_messages(spark, data_dir)
    size = messages_per_batch or max(1, -(-messages.count() // 4))
    steps.stage(messages, f"{run_dir}/arrivals", ["timestamp", "partition", "offset"], F.lit(1), size, size)
    each = lambda batch, batch_id: store_changes(batch, run_dir, batch_id)
    steps.start(messages, f"{run_dir}/arrivals", each, f"{run_dir}/checkpoint")
    compact_catalog(spark, run_dir)
    return merged_catalog(spark, run_dir)


# The merged catalog but for ingested_at, the time of the merge.
MERGED_CATALOG_SQL = LATEST_VERSIONS_SQL + """, pairs AS (
  SELECT c, l, l.id IS NOT NULL AND (c.id IS NULL OR (l.updated IS NOT NULL AND (c.updated IS NULL OR c.updated < l.updated))) AS newer
  FROM event_catalog c FULL OUTER JOIN latest l ON c.id = l.id)
SELECT """ + ", ".join(
    ["coalesce(c.id, l.id) AS id"]
    + [f'CASE WHEN newer THEN l."{f}" ELSE c."{f}" END AS "{f}"' for f in FLAT_COLUMNS if f != "id"]
    + ["CASE WHEN newer THEN CAST(epoch_ms(l.time) AS DATE) ELSE c.event_date END AS event_date"]
) + " FROM pairs"
