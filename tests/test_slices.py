"""Time slicing and request parameters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tremor.operators import feed


def _slices(spark, start, end, step, inclusive):
    ranges = spark.createDataFrame(
        [(1, dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end), step)],
        "range_id bigint, range_start timestamp, range_end timestamp, step_days int",
    )
    return feed.time_slices(ranges, end_inclusive=inclusive).orderBy("slice_id").collect()


@pytest.mark.parametrize(
    "start,end,inclusive,count",
    [
        ("2023-01-01", "2023-12-31", True, 13),
        ("2023-01-01", "2023-12-31", False, 13),
        ("2023-01-01", "2023-01-31", True, 2),
        ("2023-01-01", "2023-01-31", False, 1),
        ("2023-01-01", "2023-01-01", True, 1),
        ("2023-01-01", "2023-01-01", False, 0),
        ("2023-02-01", "2023-01-01", True, 0),
        ("2023-02-01", "2023-01-01", False, 0),
    ],
)
def test_slice_counts(spark, start, end, inclusive, count):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(_slices(spark, start, end, 30, inclusive)) == count


def test_year_of_slices_is_back_to_back_and_unclipped(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = _slices(spark, "2023-01-01", "2023-12-31", None, True)
    assert rows[-1]["slice_end"] == dt.datetime(2024, 1, 26)
    for a, b in zip(rows, rows[1:]):
        assert a["slice_end"] == b["slice_start"]


def test_request_times_show_microseconds_only_when_present(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame(
        [(dt.datetime(2023, 1, 1, 5, 6, 7),), (dt.datetime(2023, 1, 1, 5, 6, 7, 120),)], "ts timestamp"
    )
    got = [r[0] for r in df.select(feed.request_time_text(F.col("ts"))).collect()]
    assert got == ["2023-01-01T05:06:07", "2023-01-01T05:06:07.000120"]


def test_clip_ends_the_last_slice_at_the_range_end(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ranges = spark.createDataFrame(
        [(1, dt.datetime(2023, 1, 1), dt.datetime(2023, 12, 31), 30)],
        "range_id bigint, range_start timestamp, range_end timestamp, step_days int",
    )
    rows = feed.time_slices(ranges, clip=True).orderBy("slice_id").collect()
    assert len(rows) == 13
    assert rows[-1]["slice_end"] == dt.datetime(2023, 12, 31)
    assert rows[-2]["slice_end"] == rows[-1]["slice_start"]


def test_date_only_requests(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    slices = spark.createDataFrame(
        [(1, 0, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 31, 12))],
        "range_id bigint, slice_id int, slice_start timestamp, slice_end timestamp",
    )
    r = feed.slice_requests(slices, date_only=True).first()
    assert (r["format"], r["starttime"], r["endtime"]) == ("geojson", "2023-01-01", "2023-01-31")


def test_union_loads_keeps_repeats(spark):
    a = spark.createDataFrame([(1, "x")], "request_id bigint, feature string")
    b = spark.createDataFrame([("x", 1)], "feature string, request_id bigint")
    assert feed.union_loads(a, b, a).count() == 3
