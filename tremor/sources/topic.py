"""The event topic, in two interchangeable forms.

* Kafka: Spark's own `kafka` source and sink (needs the
  `spark-sql-kafka-0-10` package on the classpath).
* Files: a folder of Parquet files holding the same message columns, for
  exports, replays and environments without a broker.

Both forms give the same envelope columns, so every operator downstream is
the same.  Reads start at the earliest offset; by default a read fails when
offsets were lost instead of silently skipping them.

Publishing is at-least-once: after a failure a message may lie on the topic
twice, under two offsets.  So every message names its origin in a header, by
which a reader knows the second one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremor.schema import DEFAULT_TOPIC, MESSAGE_KEY_COLUMNS, envelope_schema

ORIGIN = "origin"
HEADERS = T.StructField(
    "headers",
    T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])),
)

# Messages that one task reads; a larger topic partition is split by offset.
RECORDS_PER_TASK = 500_000


@dataclass(frozen=True)
class Topic:
    """Where the event topic lives.

    Give `bootstrap_servers` for Kafka, or `path` for the file form; with
    `file_name`, the file form reads only files of that name inside `path`.
    `options` go to Kafka as they are, so consumer and producer settings
    need their `kafka.` prefix.
    """

    name: str = DEFAULT_TOPIC
    bootstrap_servers: str | None = None
    path: str | None = None
    file_name: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def kafka_options(
    topic: Topic, streaming: bool, fail_on_data_loss: bool = True, max_offsets_per_trigger: int | None = None,
    headers: bool = False,
) -> dict:
    """Options for Spark's Kafka source: the whole topic from the earliest offset.

    A topic partition with many messages is read by several tasks, so the number of
    tasks follows the data and not the topic's layout."""
    opts = {
        "maxRecordsPerPartition": str(RECORDS_PER_TASK),
        "includeHeaders": str(headers).lower(),
        "kafka.bootstrap.servers": topic.bootstrap_servers,
        "subscribe": topic.name,
        "startingOffsets": "earliest",
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if not streaming:
        opts["endingOffsets"] = "latest"
    if streaming and max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(topic.options)
    return opts


def _file_reader(reader, topic: Topic, headers: bool = False):
    reader = reader.schema(T.StructType(envelope_schema().fields + [HEADERS] * headers))
    if topic.file_name:
        return reader.option("pathGlobFilter", topic.file_name)
    return reader.option("recursiveFileLookup", "true")  # published steps have folders of their own


def scan(spark: SparkSession, topic: Topic) -> DataFrame:
    """Bounded read of the whole topic, from the earliest offset to its current end."""
    if topic.is_kafka:
        return spark.read.format("kafka").options(**kafka_options(topic, streaming=False)).load()
    return _file_reader(spark.read, topic).parquet(topic.path)


def stream(
    spark: SparkSession,
    topic: Topic,
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = 16 * 1024**3,
    headers: bool = False,
) -> DataFrame:
    """Unbounded read of the topic from the earliest offset.  A long history
    is taken in micro-batches of a bounded number of offsets, files or bytes.
    With `headers`, the messages' headers follow as a further column."""
    if topic.is_kafka:
        opts = kafka_options(topic, True, fail_on_data_loss, max_offsets_per_trigger, headers)
        return spark.readStream.format("kafka").options(**opts).load()
    reader = _file_reader(spark.readStream, topic, headers)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(topic.path)


def origin_header(source: list[Column], position: Column) -> Column:
    """A message's headers: what it was made from, and its place in there."""
    value = F.encode(F.concat_ws("/", *[c.cast("string") for c in source], position.cast("string")), "UTF-8")
    return F.array(F.struct(F.lit(ORIGIN).alias("key"), value.alias("value"))).alias(HEADERS.name)


def message_position() -> tuple[Column, Column]:
    """What names a message, as a log and a number in it: its origin, however often it was
    published, or else its topic partition and offset."""
    named = F.filter(HEADERS.name, lambda h: h["key"] == ORIGIN)
    origin = F.get(named, 0)["value"].cast("string")
    place = F.substring_index(origin, "/", -1)
    source = F.concat(F.lit("origin/"), F.left(origin, F.length(origin) - F.length(place)))
    topic, partition, offset = map(F.col, MESSAGE_KEY_COLUMNS)
    log = F.coalesce(source, F.concat_ws("/", topic, partition.cast("string")))
    return log, F.when(origin.isNotNull(), place.try_cast("bigint")).otherwise(offset)


def _outgoing(messages: DataFrame, topic: Topic) -> DataFrame:
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
        *[c for c in messages.columns if c == HEADERS.name],
    )


def publish(messages: DataFrame, topic: Topic, step: int | None = None) -> None:
    """Append keyed messages (`key`, `value` as binary or text, and `headers` if there
    are any) to the topic.  In the file form the messages of a numbered `step` replace
    those of an earlier attempt at it; Kafka keeps both, under one origin."""
    out = _outgoing(messages, topic)
    if topic.is_kafka:
        out.write.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers).options(**topic.options).save()
    elif step is None:
        out.write.mode("append").parquet(topic.path)
    else:
        out.write.mode("overwrite").parquet(f"{topic.path}/batch_id={step}")


def exported(spark: SparkSession, data_dir: str | Topic, name: str = "feed_messages") -> Topic:
    """The file form of a topic exported as the table `name` in `data_dir`,
    whether that table is one Parquet file or a folder of them.  A topic is
    returned as it is, so jobs take either."""
    if isinstance(data_dir, Topic):
        return data_dir
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return Topic(path=path.toString())
    return Topic(path=data_dir, file_name=f"{name}.parquet")


def read_published(spark: SparkSession, topic: Topic) -> DataFrame:
    """The key, value and topic of every message in a file-form topic."""
    return spark.read.parquet(topic.path).select("key", "value", "topic")
