"""Events under several ids, times still to fetch, and magnitude statistics."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same
from tremor.plans import gaps, identities, magnitudes

CASES = [
    (identities.event_identities, identities.EVENT_IDENTITIES_SQL),
    (gaps.fetch_gap_plan, gaps.FETCH_GAP_PLAN_SQL),
    (magnitudes.magnitude_frequency, magnitudes.MAGNITUDE_FREQUENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_its_statement(spark, job, sql, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_ids_connect_through_chains(spark):
    # Made-up messages: id, other ids, updated.
    rows = [(f"n{i}", f",n{i},n{i + 1},", i) for i in range(9)]
    rows += [(None, ",,", 1), (None, None, 1), (None, "b,,a", 5), ("b", None, None), ("B", "", 2), ("a ", "a ", 3)]
    schema = "id string, ids string, updated long"
    others = ["0L AS time", "'' AS place", "1D AS magnitude", "0D AS longitude", "0D AS latitude", "0D AS depth", "0L AS tsunami",
              "timestamp_millis(0) AS timestamp", "0 AS partition", "monotonically_increasing_id() AS offset"]
    found = identities.merged_identities(spark.createDataFrame(rows, schema).selectExpr("*", *others)).collect()
    got = {r["event_id"]: (r["id_count"], r["messages"], r["id"], r["updated"]) for r in found}
    assert got == {"n0": (10, 9, "n8", 8), "a": (2, 2, None, 5), "B": (1, 1, "B", 2), "a ": (1, 1, "a ", 3)}


def test_gaps_are_what_no_span_covers(spark):
    spans = lambda rows: spark.createDataFrame(rows, "a long, b long").selectExpr("timestamp_millis(a) AS start", "timestamp_millis(b) AS end")
    wanted = spans([(0, 10), (10, 20), (5, 12), (30, 40), (50, 60), (70, 70), (90, 80)])
    covered = spans([(2, 4), (4, 6), (6, 6), (15, 35), (50, 60), (38, 37), (0, 1), (0, 1)])
    found = gaps.uncovered(wanted, covered).selectExpr("unix_millis(gap_start)", "unix_millis(gap_end)").collect()
    assert sorted(map(tuple, found)) == [(1, 2), (6, 15), (35, 40)]
    assert gaps.uncovered(spans([(1, 2)]).limit(0), covered).count() == 0
