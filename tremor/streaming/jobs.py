"""Streaming jobs over the event topic.

Each job reads the topic from the earliest offset with a checkpoint, so a
restart continues where it stopped.  Every job reads to the end of available
data and stops; with `trigger_seconds` it starts a micro-batch on that
interval.  `tremor.streaming.live` holds the job that runs until it is stopped.
Wherever a job takes `data_dir`, it also takes a `Topic`, of Kafka or files.  The `(spark, data_dir)` functions run
a job over the topic export in `data_dir` and return the final state of its
output.  They keep output and checkpoint in `run_dir`, a fresh folder under
the shared root unless given; calling a job again with the same `run_dir`
resumes it from its checkpoint.
"""

from __future__ import annotations

import logging
import time
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremor.functions.features import epoch_millis_to_timestamp, utc_date_of_millis
from tremor.operators import events, feed, reports
from tremor.operators.messages import distinct_messages, flagged, flatten_messages
from tremor.plans import events as _events_plans
from tremor.plans import topic as _topic_plans
from tremor.plans.events import EVENT_TABLE_COLUMNS
from tremor.plans.flat_sql import FLAT_MESSAGES_SQL, FLAT_SELECT_LIST
from tremor.plans.jobs import feature_messages, flatten_topic, run_feed_batch
from tremor.schema import ENVELOPE_COLUMNS, FLAT_COLUMNS, MESSAGE_KEY_COLUMNS, REPORT_COLUMNS, envelope_schema, flat_schema
from tremor.session import new_run_dir, partition_count, prepare_session
from tremor.sources import topic as topics
from tremor.sources import versioned
from tremor.sources.tables import feed_responses
from tremor.streaming import progress, runner, steps
from tremor.streaming.ledger import Ledger
from tremor.streaming.progress import ProgressLog

log = logging.getLogger(__name__)

_KEYS = MESSAGE_KEY_COLUMNS


def _start(spark: SparkSession, data_dir: str | topics.Topic, job: str, run_dir: str | None) -> tuple[DataFrame, str]:
    prepare_session(spark)
    return topics.stream(spark, topics.exported(spark, data_dir)), run_dir or new_run_dir(spark, job)


def _keyed_flat_schema() -> T.StructType:
    keys = [f for f in envelope_schema().fields if f.name in _KEYS]
    return T.StructType(keys + flat_schema().fields)


# --- append streams -----------------------------------------------------------

def stream_topic_scan(
    spark: SparkSession,
    data_dir: str | topics.Topic,
    trigger_seconds: float | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Unbounded read of the topic into a durable copy, envelope unchanged."""
    stream, run_dir = _start(spark, data_dir, "stream_topic_scan", run_dir)
    runner.start_file_sink(stream.select(*ENVELOPE_COLUMNS), f"{run_dir}/messages", f"{run_dir}/checkpoint",
                           trigger_seconds=trigger_seconds)
    return distinct_messages(spark.read.schema(envelope_schema()).parquet(f"{run_dir}/messages"))


def flat_stream(stream: DataFrame) -> DataFrame:
    """Stateless parse and flatten: one 30-column row per message, keys kept."""
    return flatten_messages(stream, FLAT_COLUMNS, keep=_KEYS)


def stream_flatten(
    spark: SparkSession,
    data_dir: str | topics.Topic,
    trigger_seconds: float | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Append every message's flat row to a durable table."""
    stream, run_dir = _start(spark, data_dir, "stream_flatten", run_dir)
    runner.start_file_sink(flat_stream(stream), f"{run_dir}/flat", f"{run_dir}/checkpoint",
                           trigger_seconds=trigger_seconds)
    rows = spark.read.schema(_keyed_flat_schema()).parquet(f"{run_dir}/flat")
    return distinct_messages(rows).select("partition", "offset", *FLAT_COLUMNS)


def stream_triggered_run(
    spark: SparkSession,
    data_dir: str | topics.Topic,
    trigger_seconds: float = 1.0,
    run_dir: str | None = None,
) -> DataFrame:
    """The flatten stream on a processing-time trigger (a batch every second by
    default), as a long-running deployment runs it; here it is stopped once
    everything available has been processed, and the sink is returned."""
    stream, run_dir = _start(spark, data_dir, "stream_triggered_run", run_dir)
    runner.start_file_sink(flat_stream(stream), f"{run_dir}/flat", f"{run_dir}/checkpoint",
                           trigger_seconds=trigger_seconds)
    rows = spark.read.schema(_keyed_flat_schema()).parquet(f"{run_dir}/flat")
    return distinct_messages(rows).select("partition", "offset", *FLAT_COLUMNS)


def event_rows_stream(stream: DataFrame) -> DataFrame:
    rows = flatten_messages(stream, FLAT_COLUMNS, keep=_KEYS)
    return rows.withColumn("event_date", utc_date_of_millis(F.col("time")))


def each_message_once(
    stream: DataFrame, source: str | topics.Topic, run_dir: str, fn: runner.BatchFn, trigger_seconds: float | None
) -> None:
    """Run `fn` for every micro-batch of a stream that carries the message keys, without
    the copies of a message that an export holds, however far apart they arrive.

    Kafka gives an offset once, so its batches are passed on as they are."""
    ledger = Ledger(stream.sparkSession, f"{run_dir}/read")
    exact = isinstance(source, topics.Topic) and source.is_kafka

    def each(batch: DataFrame, batch_id: int) -> None:
        if exact:
            return fn(batch, batch_id)
        batch.persist()
        try:
            fn(ledger.unread(batch, batch_id), batch_id)
            ledger.record(batch, batch_id)
        finally:
            batch.unpersist()

    runner.start_batches(stream, each, f"{run_dir}/checkpoint", trigger_seconds=trigger_seconds)


def _store_events(rows: DataFrame, run_dir: str, batch_id: int) -> None:
    """Store a batch by event date; every task writes a few neighbouring days, not all of them."""
    by_date = rows.repartitionByRange(partition_count(rows), "event_date", "partition", "offset")
    runner.overwrite_batch(by_date, f"{run_dir}/events", batch_id, ("event_date",))


def stream_event_table(
    spark: SparkSession,
    data_dir: str | topics.Topic,
    trigger_seconds: float | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Streaming load of the topic into the durable event table, partitioned by
    event date; copies of a message are dropped before they are stored."""
    stream, run_dir = _start(spark, data_dir, "stream_event_table", run_dir)
    store = lambda batch, batch_id: _store_events(batch, run_dir, batch_id)
    each_message_once(event_rows_stream(stream), data_dir, run_dir, store, trigger_seconds)
    fields = [T.StructField("batch_id", T.LongType()), T.StructField("event_date", T.DateType())]
    schema = T.StructType(_keyed_flat_schema().fields + fields)
    return spark.read.schema(schema).parquet(f"{run_dir}/events").select(*EVENT_TABLE_COLUMNS)


# --- per-batch reports -----------------------------------------------------------

def batch_reports(run_dir: str, flat: DataFrame, batch_id: int, started: float, keep_events: bool = False) -> None:
    """Everything the per-batch report shows, each part in its batch's folder;
    with `keep_events` the flat rows too."""
    flat.persist()
    try:
        if keep_events:
            runner.overwrite_batch(flat.select(*FLAT_COLUMNS), f"{run_dir}/events", batch_id)
        # Writing the tsunami list passes over every row, so the size and the tsunami
        # status of the batch are taken on the way.
        measured = Observation()
        observed = flat.observe(
            measured,
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(reports.logical_row_bytes()), F.lit(0)).cast("bigint").alias("bytes"),
            F.count_if(reports.is_flagged(F.col("tsunami"))).cast("bigint").alias("tsunami_events"),
        )
        flagged = observed.where(F.col("tsunami") == 1).select(*_KEYS, *REPORT_COLUMNS)
        runner.overwrite_batch(flagged, f"{run_dir}/tsunami", batch_id)
        m = measured.get
        runner.overwrite_batch(reports.map_layers(flat), f"{run_dir}/map_layers", batch_id)
        runner.overwrite_batch(reports.preview_head_tail(flat, total=m["rows"]), f"{run_dir}/preview", batch_id)
        mib = m["bytes"] / 1048576.0
        message = reports.REPORT_HEADING if m["tsunami_events"] > 0 else reports.EMPTY_REPORT
        elapsed = time.time() - started
        row = [(batch_id, m["rows"], m["bytes"], mib, elapsed,
                mib / elapsed if elapsed > 0 else None, m["tsunami_events"], message)]
        flat.sparkSession.createDataFrame(row, BATCH_METRICS_SCHEMA).write.mode("overwrite").parquet(
            f"{run_dir}/batch_metrics/batch_id={batch_id}"
        )
        log.info("batch %d: %s; rows=%d, %.2f MiB", batch_id, message, m["rows"], mib)
    finally:
        flat.unpersist()


BATCH_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("mib", T.DoubleType()),
        T.StructField("latency_seconds", T.DoubleType()),
        T.StructField("mib_per_second", T.DoubleType()),
        T.StructField("tsunami_events", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)


def run_microbatch_reports(
    spark: SparkSession, data_dir: str | topics.Topic, run_dir: str, trigger_seconds: float | None = None,
    max_offsets_per_trigger: int | None = None,
):
    """The streaming report job: flatten each micro-batch and write its preview,
    map layers, tsunami list or empty message, and metrics by batch id."""
    stream = topics.stream(spark, topics.exported(spark, data_dir), max_offsets_per_trigger=max_offsets_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch_reports(run_dir, distinct_messages(batch), batch_id, time.time())

    with ProgressLog(spark, f"{run_dir}/progress") as durations:
        runner.start_batches(flat_stream(stream), each, f"{run_dir}/checkpoint", trigger_seconds=trigger_seconds, name=durations.name)


def _tsunami_union(spark: SparkSession, run_dir: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
         T.StructField("offset", T.LongType()), T.StructField("time", T.LongType()),
         T.StructField("place", T.StringType()), T.StructField("magnitude", T.DoubleType()),
         T.StructField("longitude", T.DoubleType()), T.StructField("latitude", T.DoubleType()),
         T.StructField("depth", T.DoubleType()), T.StructField("batch_id", T.LongType())]
    )
    rows = spark.read.schema(schema).parquet(f"{run_dir}/tsunami")
    return distinct_messages(rows.drop("batch_id"))


def stream_microbatch_report(
    spark: SparkSession,
    data_dir: str | topics.Topic,
    trigger_seconds: float | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Whole streaming report job; returns the tsunami rows of all batches."""
    prepare_session(spark)
    run_dir = run_dir or new_run_dir(spark, "stream_microbatch_report")
    run_microbatch_reports(spark, data_dir, run_dir, trigger_seconds)
    return _tsunami_union(spark, run_dir).select(*REPORT_COLUMNS)


def stream_tsunami_report(
    spark: SparkSession,
    data_dir: str | topics.Topic,
    trigger_seconds: float | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Per-batch tsunami reports; returns their union, each flagged message once."""
    prepare_session(spark)
    run_dir = run_dir or new_run_dir(spark, "stream_tsunami_report")
    run_microbatch_reports(spark, data_dir, run_dir, trigger_seconds)
    return _tsunami_union(spark, run_dir).select("partition", "offset", *REPORT_COLUMNS)


def stream_batch_metrics(
    spark: SparkSession,
    data_dir: str | topics.Topic,
    trigger_seconds: float | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Per micro-batch latency, rows, logical size and throughput, by batch id.

    The latency is the batch's whole duration, planning and commit included.  A batch
    after which the job died has only that of its report."""
    prepare_session(spark)
    run_dir = run_dir or new_run_dir(spark, "stream_batch_metrics")
    run_microbatch_reports(spark, data_dir, run_dir, trigger_seconds)
    metrics = spark.read.schema(BATCH_METRICS_SCHEMA).parquet(f"{run_dir}/batch_metrics")
    whole = progress.stored(spark, f"{run_dir}/progress").select("batch_id", "batch_seconds")
    seconds = F.coalesce("batch_seconds", "latency_seconds")
    timed = metrics.join(whole, "batch_id", "left").withColumn("latency_seconds", seconds)
    timed = timed.withColumn("mib_per_second", F.try_divide("mib", "latency_seconds"))
    return timed.select(*BATCH_METRICS_SCHEMA.fieldNames())


def stream_quarantine(
    spark: SparkSession,
    data_dir: str | topics.Topic,
    trigger_seconds: float | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Good messages to the event table, malformed ones with their raw bytes to a
    quarantine table; returns the quarantine."""
    stream, run_dir = _start(spark, data_dir, "stream_quarantine", run_dir)
    parsed = flatten_messages(stream, FLAT_COLUMNS, keep=ENVELOPE_COLUMNS, with_malformed=True)

    def sort_out(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where(~F.col("malformed")).select(*_KEYS, *FLAT_COLUMNS)
            _store_events(good.withColumn("event_date", utc_date_of_millis(F.col("time"))), run_dir, batch_id)
            bad = batch.where(F.col("malformed")).select("topic", "partition", "offset", "timestamp", "key", "value")
            runner.overwrite_batch(bad, f"{run_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    each_message_once(parsed, data_dir, run_dir, sort_out, trigger_seconds)
    env = {f.name: f for f in envelope_schema().fields}
    schema = T.StructType([env[c] for c in ["topic", "partition", "offset", "timestamp", "key", "value"]])
    q = spark.read.schema(schema).parquet(f"{run_dir}/quarantine")
    return q.select("partition", "offset", "timestamp", "key", "value")


# --- running aggregates ------------------------------------------------------------


def _running(
    spark: SparkSession, data_dir: str | topics.Topic, job: str, columns: list[str], aggregate, keys: list[str],
    trigger_seconds: float | None, run_dir: str | None, **flatten,
) -> DataFrame:
    """Keep an aggregate over all messages read so far, one row for each of the `keys`.

    A batch is aggregated alone and added to the table that the one before it left:
    greatest values by maximum, all others by sum.  The keys are few whatever the
    number of messages, so the table is written whole.  The rows that a batch changed
    are emitted under its id."""
    stream, run_dir = _start(spark, data_dir, job, run_dir)
    flat = flatten_messages(stream, columns, keep=_KEYS, **flatten)
    empty = aggregate(spark.createDataFrame([], flat.schema))
    values = [c for c in empty.columns if c not in keys]
    total = lambda c: (F.max(c) if c.startswith("max_") else F.sum(c)).alias(c)

    def add(batch: DataFrame, batch_id: int) -> None:
        own = aggregate(batch).persist()
        try:
            before = versioned.read_number(spark, f"{run_dir}/totals", batch_id, empty.schema)
            after = before.unionByName(own).groupBy(*keys).agg(*map(total, values))
            versioned.write_number(after, f"{run_dir}/totals", batch_id + 1)
            after = versioned.read_number(spark, f"{run_dir}/totals", batch_id + 1, empty.schema)
            same_key = reduce(and_, [after[k].eqNullSafe(own[k]) for k in keys], F.lit(True))
            runner.overwrite_batch(after.join(own, same_key, "left_semi"), f"{run_dir}/changes", batch_id)
        finally:
            own.unpersist()

    each_message_once(flat, data_dir, run_dir, add, trigger_seconds)
    if versioned.current_path(spark, f"{run_dir}/totals") is None:
        return empty
    return versioned.read_current(spark, f"{run_dir}/totals", empty.schema)


def ingest_totals(flat: DataFrame) -> DataFrame:
    return flat.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("malformed")).cast("bigint").alias("malformed"),
        F.count_if(reports.is_flagged(F.col("tsunami"))).cast("bigint").alias("tsunami_events"),
    )


def stream_ingest_totals(
    spark: SparkSession,
    data_dir: str | topics.Topic,
    trigger_seconds: float | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Running totals: messages, malformed messages, flagged messages."""
    return _running(spark, data_dir, "stream_ingest_totals", ["tsunami"], ingest_totals, [],
                    trigger_seconds, run_dir, with_malformed=True)


def stream_map_grid(
    spark: SparkSession,
    data_dir: str | topics.Topic,
    trigger_seconds: float | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Continuously updated one-degree density grid; changed cells are emitted each batch."""
    columns = ["longitude", "latitude", "magnitude", "tsunami"]
    return _running(spark, data_dir, "stream_map_grid", columns, reports.density_grid, ["cell_lon", "cell_lat"],
                    trigger_seconds, run_dir)


def daily_counts(flat: DataFrame) -> DataFrame:
    timed = flat.where(F.col("time").isNotNull())
    return timed.groupBy(utc_date_of_millis(F.col("time")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(reports.is_flagged(F.col("tsunami"))).cast("bigint").alias("tsunami_events"),
        F.max("magnitude").alias("max_magnitude"),
    )


def stream_daily_counts(
    spark: SparkSession,
    data_dir: str | topics.Topic,
    trigger_seconds: float | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Messages per UTC day of event time; late events update their day, none is dropped."""
    return _running(spark, data_dir, "stream_daily_counts", ["time", "magnitude", "tsunami"], daily_counts, ["day"],
                    trigger_seconds, run_dir)


_LATEST_PAYLOAD = FLAT_COLUMNS + ["partition", "offset", "timestamp"]


def latest_versions_stream(stream: DataFrame) -> DataFrame:
    rows = flatten_messages(stream, FLAT_COLUMNS, keep=_KEYS + ["timestamp"])
    return events.latest_versions(rows, _LATEST_PAYLOAD)


def stream_latest_versions(
    spark: SparkSession,
    data_dir: str | topics.Topic,
    trigger_seconds: float | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """The latest version of every event, kept as per-id state."""
    stream, run_dir = _start(spark, data_dir, "stream_latest_versions", run_dir)
    runner.prefer_rocksdb_state(spark)
    latest_stream = latest_versions_stream(stream)
    runner.start_batches(latest_stream, runner.changelog_writer(f"{run_dir}/changes"),
                         f"{run_dir}/checkpoint", output_mode="update", trigger_seconds=trigger_seconds)
    latest = runner.read_changelog(spark, f"{run_dir}/changes", ["id"], latest_stream.schema)
    return latest.select(*FLAT_COLUMNS, "partition", "offset", "timestamp")


def stream_dedup_ingest(
    spark: SparkSession,
    data_dir: str | topics.Topic,
    trigger_seconds: float | None = None,
    run_dir: str | None = None,
    delay: str = "1 day",
) -> DataFrame:
    """Ingest that keeps the first delivery of every event and drops those that
    repeat its id within `delay`.

    The watermark follows the time of ingestion, not of the earthquake: an old
    event that is delivered late for the first time is stored like any other.
    Rows without an id cannot be matched and are all kept."""
    stream, run_dir = _start(spark, data_dir, "stream_dedup_ingest", run_dir)
    runner.prefer_rocksdb_state(spark)
    flat = flatten_messages(stream, FLAT_COLUMNS, keep=_KEYS).withColumn(
        "event_time", epoch_millis_to_timestamp(F.col("time"))
    )
    matched = flat.withColumn("_unmatched", F.when(F.col("id").isNull(), F.uuid())).withColumn("_seen_at", F.current_timestamp())
    kept = matched.withWatermark("_seen_at", delay).dropDuplicatesWithinWatermark(["id", "_unmatched"])
    out = kept.drop("_unmatched", "_seen_at")
    runner.start_file_sink(out, f"{run_dir}/events", f"{run_dir}/checkpoint", trigger_seconds=trigger_seconds)
    return spark.read.schema(out.schema).parquet(f"{run_dir}/events")


# --- paced backfill -------------------------------------------------------------------


def publish_step(responses: DataFrame, target: topics.Topic, run_dir: str, step: int) -> None:
    """Publish the features of one step's good responses and list its failed requests
    apart.  A step that runs again replaces both."""
    classified = feed.classify_responses(responses, "text").persist()
    try:
        runner.overwrite_batch(feed.failed_requests(classified), f"{run_dir}/failed_slices", step)
        topics.publish(feature_messages(classified), target, step)
    finally:
        classified.unpersist()


def run_backfill(
    spark: SparkSession, responses: DataFrame, run_dir: str, target: topics.Topic | None = None,
    trigger_seconds: float | None = None, bytes_per_step: int = 64 * 1024 * 1024, slices_per_step: int = 1000,
) -> topics.Topic:
    """Publish fetched responses to the topic in order of request, a bounded number of
    slices at a time; failed slices go to a side table.

    The responses are first stored in numbered steps.  Starting the job again with
    the same folder goes on where it broke off, while staging or later."""
    target = target or topics.Topic(path=f"{run_dir}/topic")
    feed_dir = f"{run_dir}/slice_feed"
    steps.stage(responses, feed_dir, ["request_id"], F.octet_length("body"), bytes_per_step, slices_per_step)
    publish = lambda rows, step: publish_step(rows, target, run_dir, step)
    steps.start(responses, feed_dir, publish, f"{run_dir}/checkpoint", trigger_seconds)
    return target


def _backfilled(spark: SparkSession, data_dir: str, trigger_seconds: float | None, run_dir: str) -> topics.Topic:
    prepare_session(spark)
    return run_backfill(spark, feed_responses(spark, data_dir), run_dir, trigger_seconds=trigger_seconds)


def stream_backfill(
    spark: SparkSession,
    data_dir: str,
    trigger_seconds: float | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Paced backfill of the fetched slices into the topic; returns the published messages."""
    target = _backfilled(spark, data_dir, trigger_seconds, run_dir or new_run_dir(spark, "stream_backfill"))
    schema = "key binary, value binary, topic string, batch_id bigint"
    return spark.read.schema(schema).parquet(target.path).select("key", "value", "topic")


def stream_backfill_failed_slices(
    spark: SparkSession,
    data_dir: str,
    trigger_seconds: float | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """The failed requests that the paced backfill sets aside, with the reason for each."""
    run_dir = run_dir or new_run_dir(spark, "stream_backfill")
    _backfilled(spark, data_dir, trigger_seconds, run_dir)
    schema = "request_id bigint, run_id bigint, slice_id int, attempt int, status_code int, reason string"
    failed = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{run_dir}/failed_slices")
    return failed.drop("batch_id")


# --- comparison -----------------------------------------------------------------------


def processing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same fetched events processed record by record, in one batch over the
    topic, and in micro-batches: rows, logical size, seconds from the stored
    input to the finished tsunami report, and throughput.  The three run one
    after another, so that none takes another's cores."""
    prepare_session(spark)
    run_dir = new_run_dir(spark, "processing_comparison")
    responses = feed_responses(spark, data_dir)
    published = topics.Topic(path=f"{run_dir}/topic")
    topics.publish(feature_messages(feed.classify_responses(responses, "text")), published)

    def report(flat: DataFrame, path: str) -> None:
        flagged(flat).select(*REPORT_COLUMNS).write.parquet(f"{run_dir}/{path}/tsunami")

    started = time.time()
    flat, records = run_feed_batch(spark, responses, f"{run_dir}/records")
    report(flat, "records")
    measured = [("records", records.rows, records.bytes, time.time() - started)]

    started = time.time()
    flat, batch = flatten_topic(spark, published, f"{run_dir}/batch", started)
    report(flat, "batch")
    measured.append(("batch", batch.rows, batch.bytes, time.time() - started))

    started = time.time()
    run_microbatch_reports(spark, published, f"{run_dir}/microbatch")
    seconds = time.time() - started
    metrics = spark.read.schema(BATCH_METRICS_SCHEMA).parquet(f"{run_dir}/microbatch/batch_metrics")
    total = metrics.agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")).first()
    measured.append(("microbatch", total["rows"] or 0, total["bytes"] or 0, seconds))

    table = spark.createDataFrame(measured, "path string, rows bigint, bytes bigint, seconds double")
    mib = F.col("bytes") / F.lit(1048576.0)
    return table.select("path", "rows", "bytes", mib.alias("mib"), "seconds", (mib / F.col("seconds")).alias("mib_per_second"))


# --- DuckDB statements of the final state of each stream -------------------------

STREAM_TOPIC_SCAN_SQL = _topic_plans.TOPIC_SCAN_SQL
STREAM_FLATTEN_SQL = FLAT_MESSAGES_SQL + f'SELECT "partition", "offset", {FLAT_SELECT_LIST} FROM flat'
STREAM_EVENT_TABLE_SQL = _events_plans.EVENT_TABLE_LOAD_SQL
STREAM_MICROBATCH_REPORT_SQL = _topic_plans.TSUNAMI_REPORT_SQL
STREAM_TSUNAMI_REPORT_SQL = (
    FLAT_MESSAGES_SQL
    + 'SELECT "partition", "offset", time, place, magnitude, longitude, latitude, depth FROM flat WHERE tsunami = 1'
)
STREAM_MAP_GRID_SQL = _topic_plans.MAP_GRID_SQL
STREAM_LATEST_VERSIONS_SQL = _events_plans.LATEST_EVENT_VERSIONS_SQL
STREAM_DAILY_COUNTS_SQL = (
    FLAT_MESSAGES_SQL
    + """SELECT CAST(epoch_ms(time) AS DATE) AS day, count(*) AS messages,
  count(*) FILTER (WHERE tsunami = 1) AS tsunami_events, max(magnitude) AS max_magnitude
FROM flat WHERE time IS NOT NULL GROUP BY 1"""
)
STREAM_INGEST_TOTALS_SQL = (
    _topic_plans.MALFORMED_MESSAGES_SQL
    + """SELECT count(*) AS messages, count(*) FILTER (WHERE malformed) AS malformed,
  count(*) FILTER (WHERE NOT malformed AND json_type(f, '$.properties.tsunami') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract(f, '$.properties.tsunami') AS BIGINT) = 1) AS tsunami_events
FROM checked"""
)
STREAM_QUARANTINE_SQL = (
    _topic_plans.MALFORMED_MESSAGES_SQL + 'SELECT "partition", "offset", "timestamp", key, value FROM checked WHERE malformed'
)
