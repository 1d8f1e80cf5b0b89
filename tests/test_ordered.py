"""The range-partitioned running aggregate equals a brute-force window,
including when one group holds most rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tremor.operators.ordered import running_aggregate


@pytest.mark.parametrize("how,exclusive", [("sum", False), ("max", True), ("max", False)])
def test_matches_single_window(spark, how, exclusive):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else f"g{rng.randrange(40)}"
        rows.append((group, i, float(rng.randrange(1000))))
    df = spark.createDataFrame(rows, "g string, o bigint, v double")
    got = running_aggregate(df, ["o"], "v", how, "r", group_by=["g"], exclusive=exclusive, num_partitions=7)
    frame_end = -1 if exclusive else Window.currentRow
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, frame_end)
    agg = F.sum if how == "sum" else F.max
    want = df.withColumn("r", agg("v").over(w))
    if how == "sum":
        want = want.withColumn("r", F.coalesce("r", F.lit(0.0)))
    a = sorted(tuple(r) for r in got.select("g", "o", "r").collect())
    b = sorted(tuple(r) for r in want.select("g", "o", "r").collect())
    assert a == b


def test_global_order_without_groups(spark):
    df = spark.createDataFrame([(i, float((i * 37) % 101)) for i in range(500)], "o bigint, v double")
    got = running_aggregate(df, ["o"], "v", "max", "r", exclusive=True, num_partitions=5)
    rows = sorted(got.collect(), key=lambda r: r["o"])
    best = None
    for r in rows:
        assert r["r"] == best
        best = r["v"] if best is None else max(best, r["v"])


def test_partition_count_grows_with_the_data(spark):
    from tremor.session import partition_count

    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    small = spark.range(10)
    big = spark.range(10**6)
    assert partition_count(small) == base
    assert partition_count(big, target_bytes=1024) > base
