"""Topic transport: Kafka options are built right; the file form round-trips."""

from __future__ import annotations

import os
import tempfile

from tremor.sources import topic as topics


def test_kafka_options_read_whole_topic_and_fail_on_loss():
    t = topics.Topic(bootstrap_servers="broker:9092", options={"kafka.max.partition.fetch.bytes": "104857600"})
    batch = topics.kafka_options(t, streaming=False)
    assert batch["subscribe"] == "earthquake-data"
    assert batch["startingOffsets"] == "earliest" and batch["endingOffsets"] == "latest"
    assert batch["failOnDataLoss"] == "true"
    assert batch["kafka.max.partition.fetch.bytes"] == "104857600"
    stream = topics.kafka_options(t, streaming=True, max_offsets_per_trigger=1000)
    assert "endingOffsets" not in stream and stream["maxOffsetsPerTrigger"] == "1000"
    # Large topic partitions are split by offset, in batch and in streams.
    assert batch["maxRecordsPerPartition"] == stream["maxRecordsPerPartition"] == "500000"
    own = topics.Topic(bootstrap_servers="broker:9092", options={"maxRecordsPerPartition": "10"})
    assert topics.kafka_options(own, streaming=False)["maxRecordsPerPartition"] == "10"
    assert topics.kafka_options(t, streaming=True, headers=True)["includeHeaders"] == "true"


def test_file_topic_publish_then_scan(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tremor-topic-"), "topic")
    t = topics.Topic(path=path)
    msgs = spark.createDataFrame([("a", '{"id": "a"}'), (None, "not json")], "key string, value string")
    topics.publish(msgs, t)
    topics.publish(msgs, t)
    scanned = topics.read_published(spark, t)
    assert scanned.count() == 4
    assert {r["topic"] for r in scanned.collect()} == {"earthquake-data"}
