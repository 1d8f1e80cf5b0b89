"""Folding a stream's changes into the durable catalog."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from tests.oracle import assert_same
from tremor.schema import envelope_schema
from tremor.sources.tables import event_catalog
from tremor.streaming import catalog


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_folded_catalog_matches_its_statement(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    run_dir = tempfile.mkdtemp(prefix="tremor-fold-")
    folded = catalog.catalog_compaction(spark, data_dir, run_dir=run_dir)
    assert_same(folded.drop("ingested_at"), data_dir, catalog.MERGED_CATALOG_SQL)
    assert len(os.listdir(f"{run_dir}/changes")) >= 4
    assert catalog.pending_batches(spark, run_dir) == []


def _message(spark, offset: int, event: str, updated: int | None, place: str):
    """A made-up message; the broker time follows the offset."""
    value = {"type": "Feature", "properties": {"updated": updated, "place": place, "time": 0}, "id": event}
    row = {f.name: None for f in envelope_schema().fields}
    row |= {"value": json.dumps(value).encode(), "topic": "t", "partition": 0, "offset": offset}
    timed = spark.createDataFrame([row], envelope_schema())
    return timed.selectExpr(*[f"timestamp_millis({offset}) AS timestamp" if c == "timestamp" else c for c in timed.columns])


def test_ties_fall_the_same_way_whenever_changes_are_folded(spark, sf0001):
    start = event_catalog(spark, sf0001).limit(1).selectExpr("* EXCEPT (id, updated)", "'held' AS id", "5L AS updated")
    batches = [[("new", 7, "a"), ("held", 5, "a"), ("undated", None, "a")], [("new", 7, "b"), ("undated", None, "b")],
               [("new", 6, "c"), ("held", 6, "c"), ("undated", 1, "c")], [("held", 6, "d"), ("undated", None, "d")]]
    results = []
    for fold_after in ([], [3], [0, 1, 2, 3], [1]):
        run_dir = tempfile.mkdtemp(prefix="tremor-fold-")
        catalog.begin_catalog(start, run_dir)
        for number, rows in enumerate(batches):
            parts = [_message(spark, 10 * number + i, *row) for i, row in enumerate(rows)]
            messages = parts[0]
            for part in parts[1:]:
                messages = messages.unionByName(part)
            catalog.store_changes(messages, run_dir, number)
            if number in fold_after:
                catalog.compact_catalog(spark, run_dir)
        found = catalog.merged_catalog(spark, run_dir).select("id", "updated", "place").collect()
        results.append(sorted(map(tuple, found)))
    assert results[0] == [("held", 6, "d"), ("new", 7, "b"), ("undated", 1, "c")]
    assert all(r == results[0] for r in results)
