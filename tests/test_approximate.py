"""Approximate and open-ended jobs, checked against exact answers computed
independently (DuckDB over the same files, or brute force)."""

from __future__ import annotations

import math
import os

import pytest

from pyspark.sql import functions as F

from tests.oracle import duck
from tremor.plans import  topic
from tremor.plans.flat_sql import FLAT_MESSAGES_SQL
from tremor.streaming import jobs as streams


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_ids_within_five_percent(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["slice_id"]: r["distinct_ids"] for r in topic.approx_distinct_events(spark, data_dir).collect()}
    con = duck(data_dir)
    exact = dict(con.execute(topic.APPROX_DISTINCT_EVENTS_SQL).fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_magnitude_quantiles_within_rank_error(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    row = topic.approx_magnitude_quantiles(spark, data_dir).first()
    con = duck(data_dir)
    mags = sorted(m for (m,) in con.execute(FLAT_MESSAGES_SQL + "SELECT magnitude FROM flat WHERE magnitude IS NOT NULL").fetchall())
    n = len(mags)

    def exact(r):
        return mags[max(0, math.ceil(r * n) - 1)]

    for q, got in [(0.05, row["p05"]), (0.5, row["p50"]), (0.95, row["p95"])]:
        assert exact(max(q - 0.01, 0)) <= got <= exact(min(q + 0.01, 1)), (q, got)


def test_dedup_ingest_keeps_one_row_per_id_in_one_batch(spark, sf001):
    out = streams.stream_dedup_ingest(spark, sf001)
    keyed = out.where(F.col("id").isNotNull() & F.col("time").isNotNull())
    assert keyed.count() == keyed.select("id").distinct().count()
    flat = topic.flatten_events(spark, sf001)
    assert keyed.select("id").distinct().count() == flat.where(
        F.col("id").isNotNull() & F.col("time").isNotNull()
    ).select("id").distinct().count()
