"""Per-event jobs against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same
from tremor.plans import audit, events

CASES = [
    (events.latest_event_versions, events.LATEST_EVENT_VERSIONS_SQL),
    (events.tsunami_report_latest, events.TSUNAMI_REPORT_LATEST_SQL),
    (events.map_grid_latest, events.MAP_GRID_LATEST_SQL),
    (events.slice_event_counts, events.SLICE_EVENT_COUNTS_SQL),
    (events.event_revisions, events.EVENT_REVISIONS_SQL),
    (events.duplicate_event_audit, events.DUPLICATE_EVENT_AUDIT_SQL),
    (events.event_catalog_changes, events.EVENT_CATALOG_CHANGES_SQL),
    (events.event_table_load, events.EVENT_TABLE_LOAD_SQL),
    (events.watermark_late_events, events.WATERMARK_LATE_EVENTS_SQL),
    (audit.delivery_audit, audit.DELIVERY_AUDIT_SQL),
    (audit.aftershock_sequences, audit.AFTERSHOCK_SEQUENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_oracle(spark, job, sql, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_aftershocks_across_the_date_line_and_at_the_pole(spark):
    day = 86_400_000
    # Made-up events: id, time, magnitude, longitude, latitude.
    rows = [("main", 0, 6.5, 179.9, 0.0), ("over the line", day, 4.0, -179.9, 0.0), ("too far", day, 4.0, 178.9, 0.0),
            ("last moment", 30 * day, 5.0, 179.9, 0.5), ("too late", 30 * day + 1, 5.0, 179.9, 0.0),
            ("as strong", day, 6.5, 179.9, 0.0), ("before", -1, 4.0, 179.9, 0.0),
            ("polar", 0, 7.0, 10.0, 89.9), ("over the pole", 5, 3.0, -170.0, 89.9), ("nowhere", 5, 3.0, None, 89.9)]
    schema = "id string, time long, magnitude double, longitude double, latitude double"
    found = audit.aftershocks(spark.createDataFrame(rows, schema).selectExpr("*", "id AS place"))
    got = {r["id"]: (r["aftershocks"], r["max_magnitude"], r["last_time"]) for r in found.collect()}
    assert got == {"main": (2, 5.0, 30 * day), "as strong": (2, 5.0, 30 * day + 1), "polar": (1, 3.0, 5)}
