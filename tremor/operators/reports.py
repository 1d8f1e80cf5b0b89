"""Reports over flat event rows: tsunami list, map data, scale, preview and size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.schema import FLAT_COLUMNS, FLAT_TYPES

REPORT_HEADING = "Tsunami Events Data:"
EMPTY_REPORT = "No Tsunami Events Found"

EARTHQUAKE_LAYER = "Earthquakes"
TSUNAMI_LAYER = "Tsunami Events"


def is_flagged(tsunami: Column) -> Column:
    return F.coalesce(tsunami == 1, F.lit(False))


def tsunami_status(flat: DataFrame) -> DataFrame:
    """One row: the number of flagged rows and the heading or empty-report message."""
    counted = flat.agg(F.count_if(is_flagged(F.col("tsunami"))).alias("tsunami_events"))
    return counted.select(
        F.col("tsunami_events").cast("bigint").alias("tsunami_events"),
        F.when(F.col("tsunami_events") > 0, F.lit(REPORT_HEADING))
        .otherwise(F.lit(EMPTY_REPORT))
        .alias("message"),
    )


def map_layers(flat: DataFrame, extra: list[str] = ("partition", "offset")) -> DataFrame:
    """Points of the event map: every located row on the earthquake layer, and
    flagged rows once more on the tsunami layer.  One scan, no union."""
    located = flat.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    layers = F.filter(
        F.array(
            F.lit(EARTHQUAKE_LAYER),
            F.when(is_flagged(F.col("tsunami")), F.lit(TSUNAMI_LAYER)),
        ),
        lambda x: x.isNotNull(),
    )
    return located.select(
        F.explode(layers).alias("layer"), "longitude", "latitude", "magnitude", *extra
    )


def magnitude_scale(flat: DataFrame, extra: list[str] = ("partition", "offset")) -> DataFrame:
    """Each magnitude scaled linearly between the global least and greatest.

    Both bounds come from one scalar subquery: Spark computes it once (a
    global aggregate, partial on every task) and uses it as a constant, so
    there is no join and no shuffle of the rows.
    """
    bounds = flat.select(F.struct(F.min("magnitude").alias("lo"), F.max("magnitude").alias("hi"))).scalar()
    measured = flat.where(F.col("magnitude").isNotNull()).select(*extra, "magnitude", bounds.alias("_bounds"))
    lo, hi = F.col("_bounds.lo"), F.col("_bounds.hi")
    return measured.select(
        *extra,
        "magnitude",
        lo.alias("mag_min"),
        hi.alias("mag_max"),
        F.try_divide(F.col("magnitude") - lo, F.when(hi != lo, hi - lo)).alias("scaled"),
    )


def density_grid(flat: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Counts per longitude-latitude cell: a map whose size does not grow with the rows.

    A hash aggregate with map-side partial aggregation: each task ships at
    most one row per cell, so a crowded cell costs nothing extra.  Coordinates
    too large for a cell number are counted under a null one.
    """
    cell = F.lit(float(cell_degrees))
    located = flat.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return located.groupBy(
        F.floor(F.col("longitude") / cell).try_cast("int").alias("cell_lon"),
        F.floor(F.col("latitude") / cell).try_cast("int").alias("cell_lat"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.max("magnitude").alias("max_magnitude"),
        F.count_if(is_flagged(F.col("tsunami"))).cast("bigint").alias("tsunami_events"),
    )


def preview_head_tail(
    flat: DataFrame,
    n: int = 5,
    columns: list[str] = ("partition", "offset", "time", "id", "place", "magnitude"),
    total: int | None = None,
) -> DataFrame:
    """First and last `n` rows by (time, id) with nulls last, then partition and
    offset, plus the row count, which costs a pass of its own unless given as
    `total`.  Each side is a top-k (TakeOrderedAndProject): every task keeps its
    own best `n`, so only 2n rows per task move."""
    asc = [
        F.col("time").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("partition").asc(),
        F.col("offset").asc(),
    ]
    desc = [
        F.col("time").desc_nulls_first(),
        F.col("id").desc_nulls_first(),
        F.col("partition").desc(),
        F.col("offset").desc(),
    ]
    total_rows = flat.select(F.count(F.lit(1))).scalar() if total is None else F.lit(total).cast("bigint")

    def side(name: str, order: list[Column]) -> DataFrame:
        top = flat.select(*columns).orderBy(*order).limit(n)
        # The window sees only the n rows that survived the top-k.
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        return ranked.select(F.lit(name).alias("side"), "rank", *columns)

    return side("head", asc).unionByName(side("tail", desc)).withColumn("total_rows", total_rows)


def logical_row_bytes(columns: list[str] | None = None) -> Column:
    """Logical size of a flat row: UTF-8 bytes per text value, 8 per number, 0 per null."""
    parts = []
    for c in columns or FLAT_COLUMNS:
        if FLAT_TYPES[c] == "string":
            parts.append(F.coalesce(F.octet_length(F.col(c)).cast("bigint"), F.lit(0).cast("bigint")))
        else:
            parts.append(F.when(F.col(c).isNotNull(), F.lit(8)).otherwise(F.lit(0)).cast("bigint"))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def data_size(flat: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: rows, logical bytes and mebibytes of a flat table."""
    return flat.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(logical_row_bytes(columns)), F.lit(0)).cast("bigint").alias("bytes"),
    ).withColumn("mib", F.col("bytes") / F.lit(1048576.0))
