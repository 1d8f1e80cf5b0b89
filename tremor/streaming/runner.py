"""Starting streaming queries and the sinks they write to.

Every query has a checkpoint folder, so a stopped query resumes where it
left off.  Sinks are replay-safe:

* append streams use Spark's Parquet file sink, which commits each batch
  exactly once through its metadata log;
* per-batch reports overwrite their own `batch_id` folder, so a batch that
  is replayed after a failure replaces its earlier output;
* aggregations by event keep their state in Spark's state store and write a
  changelog (each changed key with its batch id); the table view takes the
  newest row per key.

The export of a topic can hold byte-identical copies of a message.  Append
streams store them and their table views remove them; jobs that count or sort
messages drop them by a ledger of the offsets read (`tremor.streaming.ledger`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tremor.sources import versioned

BatchFn = Callable[[DataFrame, int], None]

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (one entry per event id) in RocksDB on local
    disk instead of executor memory, unless a provider was chosen already.
    A query keeps the provider its checkpoint was started with."""
    if spark.conf.get(_STATE_PROVIDER, None) is None:
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)


def _trigger(writer, trigger_seconds: float | None):
    if trigger_seconds:
        return writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.trigger(availableNow=True)


def finish(query: StreamingQuery, trigger_seconds: float | None) -> StreamingQuery:
    """Wait until everything available is processed; nothing keeps running.  A
    query on a trigger interval would go on for ever, so it is stopped then."""
    if trigger_seconds:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return query
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start_file_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    trigger_seconds: float | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once per batch.  With
    `wait=False` the running query is returned, for the caller to stop."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = _trigger(writer, trigger_seconds).start(path)
    return finish(query, trigger_seconds) if wait else query


def start_batches(
    stream: DataFrame,
    fn: BatchFn,
    checkpoint: str,
    output_mode: str = "append",
    trigger_seconds: float | None = None,
    wait: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Run `fn(batch_df, batch_id)` for every micro-batch.  With `wait=False` the
    running query is returned, for the caller to stop."""
    writer = stream.writeStream.foreachBatch(fn).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = _trigger(writer, trigger_seconds).start()
    return finish(query, trigger_seconds) if wait else query


def overwrite_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one batch's output to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch_id={batch_id}")


def stored_batches(spark: SparkSession, path: str, first: int = 0) -> list[int]:
    """The batches from `first` on that `overwrite_batch` has stored whole.  Batches run one
    after another, so only the last one can be unfinished."""
    found = [b for b in versioned.folder_numbers(spark, path, "batch_id=") if b >= first]
    if found and not versioned.exists(spark, f"{path}/batch_id={found[-1]}/_SUCCESS"):
        found.pop()
    return found


def changelog_writer(path: str) -> BatchFn:
    """A batch function appending changed aggregate rows tagged with the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, path, batch_id)

    return write


def read_changelog(spark: SparkSession, path: str, keys: list[str], schema=None) -> DataFrame:
    """The newest row per key of a changelog written by `changelog_writer`.

    `schema` is the schema of the changed rows (the batch id is added); with
    it an empty changelog reads as an empty table.  `max` over a struct led
    by the batch id is computed partially on every task, so a key changed in
    every batch is still one row per task.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())]))
    log = reader.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_n"))
    return newest.select(*keys, *[F.col("_n").getField(c).alias(c) for c in values])
