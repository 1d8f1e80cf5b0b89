"""Streams resume from their checkpoint: a restart with no new input emits
nothing, and a new file is processed once."""

from __future__ import annotations

import json
import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_same, spark_rows
from tremor.plans.events import event_catalog_upsert
from tremor.sources import topic as topics
from tremor.streaming import catalog, jobs, runner


def _copy_export(src_dir: str, dst_dir: str, name: str) -> None:
    os.makedirs(dst_dir, exist_ok=True)
    shutil.copy(os.path.join(src_dir, "feed_messages.parquet"), os.path.join(dst_dir, name))


def test_flatten_stream_restart_emits_nothing_twice(spark, sf0001):
    work = tempfile.mkdtemp(prefix="tremor-stream-")
    feed_dir = os.path.join(work, "feed")
    _copy_export(sf0001, feed_dir, "part-0.parquet")
    topic = topics.Topic(path=feed_dir)
    sink, checkpoint = os.path.join(work, "flat"), os.path.join(work, "cp")

    def run_once():
        runner.start_file_sink(jobs.flat_stream(topics.stream(spark, topic)), sink, checkpoint)
        return spark.read.parquet(sink).count()

    first = run_once()
    assert run_once() == first
    _copy_export(sf0001, feed_dir, "part-1.parquet")
    assert run_once() == 2 * first


def test_map_grid_state_survives_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="tremor-stream-")
    feed_dir = os.path.join(work, "feed")
    _copy_export(sf0001, feed_dir, "part-0.parquet")
    topic = topics.Topic(path=feed_dir)
    run_once = lambda: spark_rows(jobs.stream_map_grid(spark, topic, run_dir=os.path.join(work, "run")))
    once = run_once()
    assert run_once() == once
    # The same messages in another file are late copies and count for nothing.
    _copy_export(sf0001, feed_dir, "part-1.parquet")
    assert run_once() == once


def test_stream_results_match_batch_statements(spark, sf001):
    for job, sql in [
        (jobs.stream_flatten, jobs.STREAM_FLATTEN_SQL),
        (jobs.stream_tsunami_report, jobs.STREAM_TSUNAMI_REPORT_SQL),
        (jobs.stream_map_grid, jobs.STREAM_MAP_GRID_SQL),
        (jobs.stream_ingest_totals, jobs.STREAM_INGEST_TOTALS_SQL),
        (jobs.stream_latest_versions, jobs.STREAM_LATEST_VERSIONS_SQL),
        (jobs.stream_quarantine, jobs.STREAM_QUARANTINE_SQL),
    ]:
        assert_same(job(spark, sf001), sf001, sql)


def test_streams_read_folder_exports_and_empty_ones(spark, sf0001):
    from tremor.plans import topic as topic_jobs
    from tremor.schema import envelope_schema

    work = tempfile.mkdtemp(prefix="tremor-export-")
    folder = os.path.join(work, "full")
    _copy_export(sf0001, os.path.join(folder, "feed_messages.parquet"), "part-00000.parquet")
    assert jobs.stream_flatten(spark, folder).count() == topic_jobs.flatten_events(spark, sf0001).count()

    empty = os.path.join(work, "empty")
    spark.createDataFrame([], envelope_schema()).write.parquet(os.path.join(empty, "feed_messages.parquet"))
    grid = jobs.stream_map_grid(spark, empty)
    assert grid.count() == 0
    assert grid.columns == ["cell_lon", "cell_lat", "events", "max_magnitude", "tsunami_events"]
    assert jobs.stream_quarantine(spark, empty).count() == 0


def test_jobs_resume_from_their_run_folder(spark, sf0001):
    run_dir = tempfile.mkdtemp(prefix="tremor-resume-")
    first = jobs.stream_flatten(spark, sf0001, run_dir=os.path.join(run_dir, "flatten"))
    n = first.count()
    files_before = sorted(os.listdir(os.path.join(run_dir, "flatten", "flat")))
    again = jobs.stream_flatten(spark, sf0001, run_dir=os.path.join(run_dir, "flatten"))
    assert again.count() == n
    assert sorted(os.listdir(os.path.join(run_dir, "flatten", "flat"))) == files_before

    grid_dir = os.path.join(run_dir, "grid")
    events = jobs.stream_map_grid(spark, sf0001, run_dir=grid_dir).agg(F.sum("events")).first()[0]
    assert jobs.stream_map_grid(spark, sf0001, run_dir=grid_dir).agg(F.sum("events")).first()[0] == events

    cat_dir = os.path.join(run_dir, "catalog")
    cat = sorted(tuple(r) for r in catalog.stream_catalog_upsert(spark, sf0001, run_dir=cat_dir).collect())
    assert sorted(tuple(r) for r in catalog.stream_catalog_upsert(spark, sf0001, run_dir=cat_dir).collect()) == cat


def test_backfill_resumes_without_publishing_twice(spark, sf0001):
    run_dir = os.path.join(tempfile.mkdtemp(prefix="tremor-backfill-"), "run")
    first = jobs.stream_backfill(spark, sf0001, run_dir=run_dir).count()
    assert jobs.stream_backfill(spark, sf0001, run_dir=run_dir).count() == first


def _split_topic(spark, sf_dir: str, parts: int):
    """The topic export in `parts` steps of broker time: adds one step at each call."""
    folder = tempfile.mkdtemp(prefix="tremor-steps-")
    messages = spark.read.parquet(os.path.join(sf_dir, "feed_messages.parquet"))
    step = F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset"))
    steps = messages.withColumn("step", step).cache()
    topic = topics.Topic(path=os.path.join(folder, "feed"))

    def deliver(number: int) -> None:
        steps.where(F.col("step") == number + 1).drop("step").coalesce(1).write.parquet(f"{topic.path}/step={number}")

    return topic, deliver


def test_catalog_does_not_depend_on_batches(spark, sf0001):
    topic, deliver = _split_topic(spark, sf0001, 4)
    run_dir = tempfile.mkdtemp(prefix="tremor-catalog-")
    for number in range(4):
        deliver(number)
        streamed = catalog.stream_catalog_upsert(spark, topic, run_dir=run_dir, catalog_dir=sf0001)
    at_once = catalog.stream_catalog_upsert(spark, sf0001)
    merged = event_catalog_upsert(spark, sf0001)
    rows = [spark_rows(df.drop("ingested_at")) for df in (streamed, at_once, merged)]
    assert rows[0] == rows[1] == rows[2]


def test_streams_on_a_trigger_interval_give_whole_results_and_stop(spark, sf0001):
    for job in (jobs.stream_tsunami_report, jobs.stream_flatten, jobs.stream_event_table, jobs.stream_daily_counts):
        assert spark_rows(job(spark, sf0001, trigger_seconds=1)) == spark_rows(job(spark, sf0001))
        assert not spark.streams.active


def test_three_ways_of_processing_measure_the_same_events(spark, sf0001):
    rows = {r["path"]: r for r in jobs.processing_comparison(spark, sf0001).collect()}
    assert (rows["batch"]["rows"], rows["batch"]["bytes"]) == (rows["microbatch"]["rows"], rows["microbatch"]["bytes"])
    assert 0 < rows["records"]["rows"] <= rows["batch"]["rows"]


def test_every_batch_has_its_whole_duration_after_a_restart(spark, sf0001):
    topic, deliver = _split_topic(spark, sf0001, 2)
    run_dir = tempfile.mkdtemp(prefix="tremor-latency-")
    for number in range(2):
        deliver(number)
        metrics = jobs.stream_batch_metrics(spark, topic, run_dir=run_dir).orderBy("batch_id").collect()
    own = {r.batch_id: r.latency_seconds for r in spark.read.parquet(f"{run_dir}/batch_metrics").collect()}
    assert [r.batch_id for r in metrics] == [0, 1]
    assert all(r.latency_seconds > own[r.batch_id] for r in metrics)
