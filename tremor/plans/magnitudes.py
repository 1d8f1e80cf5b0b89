"""How complete the records of a region are, and how its magnitudes are distributed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.operators.events import latest_versions
from tremor.operators.messages import flatten_messages
from tremor.plans.flat_sql import LATEST_VERSIONS_SQL
from tremor.schema import MESSAGE_KEY_COLUMNS
from tremor.session import prepare_session
from tremor.sources.tables import feed_messages


def frequency_by_region(events: DataFrame, cell_degrees: int = 10) -> DataFrame:
    """Per cell of the map: its events, the magnitude from which on they are recorded
    completely, the events from there on and their b-value.

    Small earthquakes are the most frequent but are often missed, so the most frequent
    magnitude marks where the records become complete (the greatest one, if several tie).
    The b-value says how fast numbers fall as magnitude grows; it is Aki's estimate with
    half a step of 0.1 for rounded magnitudes.

    Events are counted by tenth of magnitude first, so that a busy region is a few dozen
    rows when its figures are drawn up.
    """
    cell = lambda c: (cell_degrees * F.floor(F.col(c) / cell_degrees)).cast("int")
    located = events.where("magnitude IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL")
    counted = located.groupBy(
        cell("longitude").alias("cell_lon"), cell("latitude").alias("cell_lat"),
        F.floor(10 * F.col("magnitude") + 0.5).alias("tenths"),
    ).agg(F.count("*").alias("n"))
    region = Window.partitionBy("cell_lon", "cell_lat")
    marked = counted.withColumn("least", F.max(F.struct("n", "tenths")).over(region)["tenths"])
    complete = F.col("tenths") >= F.col("least")
    figures = marked.groupBy("cell_lon", "cell_lat").agg(
        F.sum("n").alias("events"),
        (F.first("least") / 10).alias("completeness"),
        F.sum(F.when(complete, F.col("n"))).alias("complete_events"),
        F.sum(F.when(complete, F.col("n") * (F.col("tenths") - F.col("least")))).alias("above"),
    )
    mean_above = F.col("above") / F.col("complete_events") / 10
    return figures.withColumn("b_value", F.lit(math.log10(math.e)) / (mean_above + 0.05)).drop("above")


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Magnitude statistics of every ten-degree cell, each event in its latest version."""
    prepare_session(spark)
    columns = ["magnitude", "longitude", "latitude"]
    rows = flatten_messages(feed_messages(spark, data_dir), columns + ["updated", "id"], keep=MESSAGE_KEY_COLUMNS + ["timestamp"])
    return frequency_by_region(latest_versions(rows, columns))


MAGNITUDE_FREQUENCY_SQL = LATEST_VERSIONS_SQL.rstrip() + """, located AS (
  SELECT CAST(10 * floor(longitude / 10) AS INTEGER) AS cell_lon, CAST(10 * floor(latitude / 10) AS INTEGER) AS cell_lat,
    floor(10 * magnitude + 0.5) / 10 AS m
  FROM latest WHERE magnitude IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL),
counted AS (SELECT cell_lon, cell_lat, m, row_number() OVER (PARTITION BY cell_lon, cell_lat ORDER BY count(*) DESC, m DESC) AS place
  FROM located GROUP BY cell_lon, cell_lat, m),
peak AS (SELECT cell_lon, cell_lat, m AS completeness FROM counted WHERE place = 1)
SELECT cell_lon, cell_lat, count(*) AS events, any_value(peak.completeness) AS completeness,
  count(*) FILTER (WHERE m >= peak.completeness) AS complete_events,
  log10(exp(1)) / (avg(m) FILTER (WHERE m >= peak.completeness) - any_value(peak.completeness) + 0.05) AS b_value
FROM located JOIN peak USING (cell_lon, cell_lat) GROUP BY cell_lon, cell_lat"""
