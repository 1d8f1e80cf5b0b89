"""A scripted stream: one small topic file per step, each processed as one
micro-batch, checking what each batch reports.  All events are made up for
the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from tremor.operators import reports
from tremor.operators.messages import flatten_messages
from tremor.schema import envelope_schema
from tremor.sources import topic as topics
from tremor.session import new_run_dir
from tremor.streaming import jobs, runner

DAY_MS = 86_400_000
T0 = 1_700_000_000_000


def _event(eid: str, tsunami: int, time_ms: int) -> tuple[str, str]:
    return eid, json.dumps({
        "type": "Feature",
        "properties": {"mag": 5.0, "place": f"near {eid}", "time": time_ms, "updated": time_ms + 1000,
                       "tsunami": tsunami, "title": eid},
        "geometry": {"type": "Point", "coordinates": [10.0, 20.0, 5.0]},
        "id": eid,
    })


# Made-up malformed message value.
NOT_JSON = (None, "not json")


STEPS = [
    [_event("a", 1, T0), _event("b", 0, T0), _event("c", 0, T0)],
    [_event("d", 0, T0 + DAY_MS), _event("e", 0, T0 + DAY_MS)],
    [_event("a", 1, T0), _event("f", 0, T0 + 2 * DAY_MS)],
    [NOT_JSON],
    [_event("g", 0, T0 - 10 * DAY_MS)],
]


def _write_step(spark, folder: str, step: int, messages: list[tuple[str | None, str]], first_offset: int) -> None:
    rows = [
        (None if key is None else key.encode(), value.encode(), "earthquake-data", 0,
         first_offset + i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=first_offset + i), 0)
        for i, (key, value) in enumerate(messages)
    ]
    spark.createDataFrame(rows, envelope_schema()).coalesce(1).write.parquet(os.path.join(folder, f"step={step}"))


def test_each_step_is_one_batch_with_its_own_report(spark):
    work = tempfile.mkdtemp(prefix="tremor-script-")
    feed_dir = os.path.join(work, "feed")
    topic = topics.Topic(path=feed_dir)
    run_dir = os.path.join(work, "run")
    offset = 0
    seen_batches = []
    for step, values in enumerate(STEPS):
        _write_step(spark, feed_dir, step, values, offset)
        offset += len(values)
        stream = topics.stream(spark, topic, max_files_per_trigger=1)

        def each(batch, batch_id):
            jobs.batch_reports(run_dir, batch, batch_id, 0.0)
            seen_batches.append(batch_id)

        runner.start_batches(jobs.flat_stream(stream), each, os.path.join(run_dir, "checkpoint"))

    metrics = {r["batch_id"]: r for r in spark.read.parquet(os.path.join(run_dir, "batch_metrics")).collect()}
    assert sorted(metrics) == [0, 1, 2, 3, 4]
    assert [metrics[b]["rows"] for b in range(5)] == [3, 2, 2, 1, 1]
    assert [metrics[b]["tsunami_events"] for b in range(5)] == [1, 0, 1, 0, 0]
    assert metrics[1]["message"] == "No Tsunami Events Found"
    assert metrics[0]["message"] == "Tsunami Events Data:"
    tsunami = spark.read.parquet(os.path.join(run_dir, "tsunami"))
    assert sorted(r["batch_id"] for r in tsunami.collect()) == [0, 2]

    # A restart with no new file processes nothing and writes nothing new.
    before = len(seen_batches)
    stream = topics.stream(spark, topic, max_files_per_trigger=1)
    runner.start_batches(jobs.flat_stream(stream), lambda b, i: seen_batches.append(i), os.path.join(run_dir, "checkpoint"))
    assert len(seen_batches) == before


def test_dedup_ingest_keeps_late_first_deliveries(spark):
    work = tempfile.mkdtemp(prefix="tremor-script-")
    topic = topics.Topic(path=os.path.join(work, "feed"))
    offset = 0
    for step, values in enumerate(STEPS):
        _write_step(spark, topic.path, step, values, offset)
        offset += len(values)
        rows = jobs.stream_dedup_ingest(spark, topic, run_dir=os.path.join(work, "run"))
    # "a" repeats and is dropped; "g" is far older than the newest event but new; the
    # message without an id stays.
    assert sorted(str(r["id"]) for r in rows.collect()) == ["None", "a", "b", "c", "d", "e", "f", "g"]


def _flat(spark, values: list[str | None]):
    """The flat rows of one batch with these message values."""
    at = dt.datetime(2024, 1, 1)
    rows = [(None, None if v is None else v.encode(), "earthquake-data", 0, i, at, 0) for i, v in enumerate(values)]
    return flatten_messages(spark.createDataFrame(rows, envelope_schema()))


def test_reports_of_a_batch_with_odd_rows_and_of_an_empty_one(spark):
    run_dir = new_run_dir(spark, "odd_batches")
    event = _event("a", 1, T0)[1]
    jobs.batch_reports(run_dir, _flat(spark, [event, event, None, "", "not json", _event("b", 0, T0)[1]]), 0, 0.0)
    jobs.batch_reports(run_dir, _flat(spark, []), 1, 0.0)
    read = lambda name: spark.read.parquet(os.path.join(run_dir, name))
    size = reports.data_size(_flat(spark, [event, event, _event("b", 0, T0)[1]])).first()["bytes"]
    found = [tuple(r) for r in read("batch_metrics").select("batch_id", "rows", "bytes", "tsunami_events", "message").orderBy("batch_id").collect()]
    assert found == [(0, 6, size, 2, reports.REPORT_HEADING), (1, 0, 0, 0, reports.EMPTY_REPORT)]
    assert sorted(r["offset"] for r in read("tsunami").collect()) == [0, 1]
    assert {(r["batch_id"], r["total_rows"]) for r in read("preview").collect()} == {(0, 6)}


def test_preview_does_not_count_rows_that_are_counted(spark):
    flat = _flat(spark, [value for _, value in STEPS[0]])
    counted, given = reports.preview_head_tail(flat), reports.preview_head_tail(flat, total=3)
    scans = lambda rows: rows._jdf.queryExecution().executedPlan().toString().count("CollectMetrics")
    assert sorted(map(str, given.collect())) == sorted(map(str, counted.collect()))
    assert given.schema["total_rows"].dataType == counted.schema["total_rows"].dataType
    assert scans(given) < scans(counted)
