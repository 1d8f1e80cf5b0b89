"""Catalog merge, durable tables and message encoding."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tremor.functions.features import flat_columns, parse_feature
from tremor.plans import events
from tremor.schema import FLAT_COLUMNS
from tremor.sources.tables import event_catalog


def test_upsert_keeps_newer_catalog_rows_and_adds_new_ids(spark, sf001):
    changes = events.event_catalog_changes(spark, sf001)
    merged = events.event_catalog_upsert(spark, sf001)
    counts = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    assert merged.count() == sum(counts.values())
    assert merged.select("id").distinct().count() == merged.count()


def test_encoded_messages_parse_back_to_catalog_rows(spark, sf001):
    encoded = events.encode_messages(spark, sf001)
    parsed = encoded.select(parse_feature(F.col("value").cast("string")).alias("f")).select(
        *flat_columns(F.col("f"))
    )
    catalog = event_catalog(spark, sf001).select(*FLAT_COLUMNS)
    assert parsed.exceptAll(catalog).count() == 0
    assert catalog.exceptAll(parsed).count() == 0


def test_event_table_is_partitioned_by_date(spark, sf0001):
    table = events.event_table_load(spark, sf0001)
    assert table.columns[-1] == "event_date"
    bad = table.where(F.col("time").isNotNull() & (F.col("event_date") != F.to_date(F.timestamp_millis("time"))))
    assert bad.count() == 0


def test_catalog_job_merges_into_an_existing_root(spark, sf0001):
    root = os.path.join(tempfile.mkdtemp(prefix="tremor-catalog-"), "catalog")
    first = sorted(tuple(r) for r in events.event_catalog_upsert(spark, sf0001, root=root).collect())
    second = sorted(tuple(r) for r in events.event_catalog_upsert(spark, sf0001, root=root).collect())
    assert first == second
    table_root = os.path.join(tempfile.mkdtemp(prefix="tremor-table-"), "events")
    a = events.event_table_load(spark, sf0001, root=table_root).count()
    b = events.event_table_load(spark, sf0001, root=table_root).count()
    assert a == b
    assert sorted(os.listdir(table_root)) == ["version=00000001", "version=00000002"]
