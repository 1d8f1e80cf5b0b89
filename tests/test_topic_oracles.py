"""Topic jobs against their DuckDB statements, on the clean and the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tremor.plans import topic

CASES = [
    (topic.topic_scan, topic.TOPIC_SCAN_SQL),
    (topic.flatten_events, topic.FLATTEN_EVENTS_SQL),
    (topic.tsunami_filter, topic.TSUNAMI_FILTER_SQL),
    (topic.tsunami_report, topic.TSUNAMI_REPORT_SQL),
    (topic.tsunami_status, topic.TSUNAMI_STATUS_SQL),
    (topic.extract_coordinates, topic.EXTRACT_COORDINATES_SQL),
    (topic.events_time_first, topic.EVENTS_TIME_FIRST_SQL),
    (topic.map_layers, topic.MAP_LAYERS_SQL),
    (topic.magnitude_scale, topic.MAGNITUDE_SCALE_SQL),
    (topic.map_grid, topic.MAP_GRID_SQL),
    (topic.preview_head_tail, topic.PREVIEW_HEAD_TAIL_SQL),
    (topic.data_size, topic.DATA_SIZE_SQL),
    (topic.message_key_mismatch, topic.MESSAGE_KEY_MISMATCH_SQL),
    (topic.topic_offset_ranges, topic.TOPIC_OFFSET_RANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_oracle(spark, job, sql, scale):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, data_dir), data_dir, sql)
