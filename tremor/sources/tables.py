"""Reading the stored tables a job works on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremor.schema import envelope_schema
from tremor.sources.topic import Topic, scan

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("slice_id", T.IntegerType()),
        T.StructField("slice_start", T.TimestampType()),
        T.StructField("slice_end", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

RANGES_SCHEMA = T.StructType(
    [
        T.StructField("range_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("range_start", T.TimestampType()),
        T.StructField("range_end", T.TimestampType()),
        T.StructField("step_days", T.IntegerType()),
        T.StructField("job_kind", T.StringType()),
    ]
)

# Known layouts; reading with them skips Spark's schema-inference job.
KNOWN_SCHEMAS = {
    "feed_messages": envelope_schema(),
    "feed_responses": RESPONSES_SCHEMA,
    "fetch_ranges": RANGES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that lands in fewer tasks than the cluster has cores.

    A file written as one large row group is read by one task, which would
    then parse every message alone.  When the scan already has at least one
    split per core (any large table), this returns `df` unchanged and adds
    no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    # The row count observed here also keeps Catalyst from pushing filters on
    # parsed fields below the repartition, back into the single scan task.
    return df.repartition(cores).observe(f"spread_rows_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("rows"))


def feed_messages(spark: SparkSession, data_dir: str | Topic) -> DataFrame:
    """The event topic, one row per delivered message, copies included: the export
    in `data_dir`, or a live topic given in its place."""
    if isinstance(data_dir, Topic):
        return scan(spark, data_dir)
    return spread(read_table(spark, data_dir, "feed_messages"))


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per HTTP request for a time slice."""
    return spread(read_table(spark, data_dir, "feed_responses"))


def fetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested time ranges, to be cut into request slices."""
    return read_table(spark, data_dir, "fetch_ranges")


def event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The durable flat event table, one row per event id."""
    return read_table(spark, data_dir, "event_catalog")


def recorded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of a recorded feed service, by request parameters."""
    return read_table(spark, data_dir, "recorded_responses")
