"""Connected components of a link table, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )


def _normal(pairs: DataFrame) -> DataFrame:
    return pairs.filter("node <> other").select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    ).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of `links` (two id columns), the smallest id it can reach.

    Returns `node`, `component`; nodes without links do not appear.  Each
    round points the larger neighbours of every node at its smallest one, then
    does the same for the smaller neighbours, which turns every component into
    a star within O(log^2 n) rounds.  A hub's links are aggregated before they
    are shuffled, and the joins may be split when a hub is hot.  Every round is
    cut from its lineage by a reliable checkpoint.
    """
    a, b = links.columns
    links = _normal(links.select(F.col(a).alias("node"), F.col(b).alias("other"))).checkpoint()
    before = _state(links)
    while before[0]:
        pairs = _both_ways(links)
        least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = pairs.filter("other > node").join(least, "node")
        links = _normal(larger.select(F.col("other").alias("node"), F.col("least").alias("other")))
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        smaller = links.join(least, "high")
        links = _normal(
            smaller.select(F.col("low").alias("node"), F.col("least").alias("other")).unionByName(
                least.select(F.col("high").alias("node"), F.col("least").alias("other"))
            )
        ).checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
