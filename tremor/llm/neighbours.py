"""Exact top-k search by inner product over Voronoi groups."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.llm.common import read

_SLICE = 20_000  # vectors that one task compares at once
_BLOCK = 20_000  # queries that one task compares them with
_GROUP = 4_000  # vectors a Voronoi group is meant to hold
_MOST_PIVOTS = 1_024


def _matrix(rows: list[bytes], width: int) -> np.ndarray:
    """Packed vectors as rows, the shorter ones filled up with zeros."""
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        own = np.frombuffer(row, np.int64)
        out[i, : len(own)] = own
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where its 53 bits suffice."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def scaled_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Vectors with every component x as floor(scale * x), packed as 64-bit
    integers; those that are null or hold a null, NaN or infinite one are left out."""

    def convert(batches):
        for batch in batches:
            ids, packed = [], []
            for vec_id, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist()):
                own = np.array([math.nan if v is None else v for v in values], np.float64)
                if np.isfinite(own).all():
                    ids.append(vec_id)
                    packed.append(np.floor(own * scale).astype(np.int64).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], ["vec_id", "v"])

    usable = vectors.filter("vec_id is not null and embedding is not null")
    return usable.select("vec_id", "embedding").mapInArrow(convert, "vec_id long, v binary")


def _best(queries: pa.Table, group: pa.Table, width: int, k: int) -> pa.Table:
    """The k best of `group` for each query by score, ties to the smaller id."""
    ids = group.column("vec_id").to_numpy()
    data = _matrix(group.column("v").to_pylist(), width)
    out: list[tuple[np.ndarray, ...]] = []
    asked, own = queries.column("query_id").to_numpy(), queries.column("q").to_pylist()
    floors = queries.column("floor").fill_null(-(2**63)).to_numpy()
    for at in range(0, len(asked), 256):
        scores = _products(_matrix(own[at : at + 256], width), data)
        for query, floor, row in zip(asked[at : at + 256], floors[at : at + 256], scores):
            others = np.flatnonzero((ids != query) & (row >= floor))
            row = row[others]
            if len(row) > k:
                near = np.flatnonzero(row >= np.partition(row, -k)[-k])
                others, row = others[near], row[near]
            top = np.lexsort((ids[others], -row))[:k]
            out.append((np.full(len(top), query), ids[others[top]], row[top]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """For every query the `k` vectors with the largest inner product.

    Both tables have `vec_id` and `embedding`.  A vector with the query's own id
    is no candidate; ties go to the smaller id.  Returns `query_id`, `rank` from
    1, `vec_id`, `score`; queries without candidates do not appear.  A query that is
    stored repeatedly is asked once.

    Vectors join the group of their nearest pivot.  A query first meets its own
    group, whose k-th score is a floor for its answer.  By Cauchy-Schwarz no
    member of another group scores above `q.p + |q| r`, with p the pivot and r
    the group's radius, so the query is copied only to groups that reach the
    floor, and gets only scores that reach it from there.  Large groups are cut into slices, so a cluster that holds a third of
    all vectors is still compared in pieces of bounded size.  So are the queries
    sent to a group: they are cut into blocks, and each slice is copied to every
    block of its group.
    """
    result = "query_id long, vec_id long, score long"
    data = scaled_vectors(vectors, scale).checkpoint()
    size = data.agg(F.count("*"), F.max(F.length("v"))).first()
    count, width = size[0], (size[1] or 0) // 8
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(_MOST_PIVOTS, count // _GROUP + 1)).select("v")
    pivots = _matrix([r.v for r in sample.collect()], width).astype(np.float64)

    def place(batches):
        for batch in batches:
            own = _matrix(batch.column("v").to_pylist(), width).astype(np.float64)
            away = (own**2).sum(1)[:, None] - 2 * own @ pivots.T + (pivots**2).sum(1)
            group = away.argmin(1) if len(own) else np.empty(0, np.int64)
            far = np.sqrt(np.maximum(away[np.arange(len(own)), group], 0)) if len(own) else np.empty(0)
            names = ["vec_id", "v", "cell", "far"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group, pa.int64()), pa.array(far)], names)

    placed = data.mapInArrow(place, "vec_id long, v binary, cell long, far double")
    summary = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("radius")).collect()
    slices, radius = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for r in summary:
        slices[r.cell], radius[r.cell] = -(-r.n // _SLICE), r.radius
    parts = F.element_at(F.lit([int(max(1, s)) for s in slices] or [1]), F.col("cell").cast("int") + 1)
    groups = placed.select("cell", F.pmod(F.xxhash64("vec_id"), parts).alias("slice"), "vec_id", "v")

    def send(home: bool):
        def run(batches):
            for batch in batches:
                own = _matrix(batch.column("q").to_pylist(), width).astype(np.float64)
                away = (pivots**2).sum(1) - 2 * own @ pivots.T
                nearest_cell = away.argmin(1) if len(own) else np.empty(0, np.int64)
                reach = np.zeros((len(own), len(pivots)), bool)
                if home:
                    reach[np.arange(len(own)), nearest_cell] = True
                else:
                    bound = own @ pivots.T + np.sqrt((own**2).sum(1))[:, None] * (radius * (1 + 1e-9) + 1e-3)
                    floor = np.array([-np.inf if f is None else f for f in batch.column("floor").to_pylist()])
                    reach = bound >= floor[:, None]
                    reach[np.arange(len(own)), nearest_cell] = False
                row, cell = np.nonzero(reach & (slices > 0))
                sent = [batch.column(c).take(pa.array(row)) for c in ("query_id", "q", "floor")]
                yield pa.RecordBatch.from_arrays([pa.array(cell), *sent], ["cell", "query_id", "q", "floor"])

        return run

    def solve(asked: pa.Table, group: pa.Table) -> pa.Table:
        return _best(asked, group, width, k)

    def search(asked: DataFrame, home: bool) -> DataFrame:
        sent = asked.mapInArrow(send(home), "cell long, query_id long, q binary, floor long")
        blocks = [0] * len(pivots)
        for r in sent.groupBy("cell").count().collect():
            blocks[r["cell"]] = -(-r["count"] // _BLOCK)
        count = F.element_at(F.lit(blocks or [0]), F.col("cell").cast("int") + 1)
        cut = sent.withColumn("block", F.pmod(F.xxhash64("query_id"), count).cast("int"))
        cut = cut.withColumn("slice", F.explode(F.sequence(F.lit(0), parts - 1)))
        copied = groups.filter(count > 0).withColumn("block", F.explode(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1)))
        keys = ["cell", "slice", "block"]
        cut, copied = (t.withColumn("slice", F.col("slice").cast("int")) for t in (cut, copied))
        return cut.groupBy(*keys).cogroup(copied.groupBy(*keys)).applyInArrow(solve, result)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def top(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)

    asked = scaled_vectors(queries, scale).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("v").alias("q"))
    own = top(search(asked.withColumn("floor", F.lit(None).cast("long")), True)).drop("rank").checkpoint()
    floors = own.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    others = search(asked.join(floors, "query_id", "left"), False)
    return top(own.unionByName(others)).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))
