"""The ledger of messages read, against a plain set of positions."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from tremor.sources import topic as topics

SCHEMA = "topic string, partition int, offset bigint, value string"


def test_origin_names_a_message_wherever_it_lies(spark):
    schema = f"{SCHEMA}, headers {topics.HEADERS.dataType.simpleString()}"
    rows = spark.createDataFrame([("t", 0, 5, "a", None), ("t", 0, 6, "b", []), ("t", 0, 7, "c", None)], schema)
    header = topics.origin_header([F.lit(12), F.lit(3), F.lit(1)], F.lit(40))
    named = rows.where("value = 'c'").drop("headers").select("*", header)
    place = [c.alias(n) for c, n in zip(topics.message_position(), ("log", "number"))]
    found = rows.where("value <> 'c'").unionByName(named).select("value", *place).collect()
    assert sorted(map(tuple, found)) == [("a", "t/0", 5), ("b", "t/0", 6), ("c", "origin/12/3/1/", 40)]
