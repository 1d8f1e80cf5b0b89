"""Fetching from a service that refuses requests for more than three events."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tremor.plans import busy
from tremor.session import prepare_session

UTC = dt.timezone.utc
START = dt.datetime(2023, 1, 1, tzinfo=UTC)
DAYS = 5

# Made-up event times in milliseconds after the start: crowded, on the common bound of both slices, and five at once.
TIMES = [*range(0, 40, 3), 86_400_000 * DAYS, 86_400_000 * DAYS, 86_400_000 * DAYS + 1, 7_777, *[9_999_999] * 5, 10_000_000]


def answer(request: dict, attempt: int) -> tuple:
    if request["slice_id"] == 9:
        return 400, "unknown parameter", None
    bounds = [dt.datetime.fromisoformat(request[c]).replace(tzinfo=UTC) for c in ("starttime", "endtime")]
    first, last = ((b - START) / dt.timedelta(milliseconds=1) for b in bounds)
    held = [(i, t) for i, t in enumerate(TIMES) if first <= t <= last]
    if len(held) > 3:
        return 400, f"{len(held)} matching events exceeds search limit of 3.", None
    epoch = int(START.timestamp() * 1000)
    features = [{"id": f"e{i}", "properties": {"time": epoch + t}} for i, t in held]
    return 200, json.dumps({"features": features}), None


def test_every_event_is_delivered_once(spark):
    prepare_session(spark)
    day = dt.timedelta(days=DAYS)
    slices = [(1, 0, START, START + day), (1, 1, START + day, START + 2 * day), (1, 9, START, START + day)]
    schema = "run_id bigint, slice_id int, slice_start timestamp, slice_end timestamp"
    run_dir = tempfile.mkdtemp(prefix="tremor-busy-")
    found = busy.fetch_until_it_fits(spark.createDataFrame(slices, schema), run_dir, fetcher=answer)
    events = sorted(r.id for r in busy.delivered_events(found.responses).select("id").collect())
    assert events == sorted(f"e{i}" for i, t in enumerate(TIMES) if t != 9_999_999)
    refused = found.refused.select("slice_id", F.unix_millis("slice_start").alias("at"), F.unix_millis("slice_end").alias("end")).collect()
    at = int(START.timestamp() * 1000) + 9_999_999
    assert [tuple(r) for r in refused] == [(0, at, at)]
    asked = found.responses.groupBy("slice_id", "slice_start", "slice_end").count()
    assert asked.where("count > 1").count() == 0
    assert found.responses.where("slice_id = 9").count() == 1


def test_parts_follow_the_count_and_cover_the_slice(spark):
    prepare_session(spark)
    end = START + dt.timedelta(milliseconds=999, microseconds=500)
    told = ["450 matching events exceeds search limit of 100.", "exceeds search limit", "9000000 matching events exceeds search limit of 0"]
    rows = [(1, i, START, end, body) for i, body in enumerate(told)]
    refused = spark.createDataFrame(rows, "run_id bigint, slice_id int, slice_start timestamp, slice_end timestamp, body string")
    first = int(START.timestamp() * 1_000_000)
    micros = [(F.unix_micros(c) - first).alias(c) for c in ("slice_start", "slice_end")]
    for slice_id, parts in enumerate((9, 4, 1000)):
        found = [tuple(r) for r in busy.shorter(refused, 4).where(F.col("slice_id") == slice_id).select(*micros).orderBy("slice_start").collect()]
        assert len(found) == parts and found[0][0] == 0 and found[-1][1] == 999_500
        assert all(b[0] - a[1] == 1000 for a, b in zip(found, found[1:]))


def test_few_rounds_reach_a_crowded_millisecond(spark):
    prepare_session(spark)
    schema = "run_id bigint, slice_id int, slice_start timestamp, slice_end timestamp"
    run_dir = tempfile.mkdtemp(prefix="tremor-busy-")
    slices = spark.createDataFrame([(1, 0, START, START + dt.timedelta(days=30))], schema)
    found = busy.fetch_until_it_fits(slices, run_dir, fetcher=answer)
    assert found.refused.count() == 1
    assert len(os.listdir(f"{run_dir}/responses")) <= 11
