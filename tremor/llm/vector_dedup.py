"""Near-duplicate vectors, found by the reference points that they have in common.

A vector is described by its nearest pivots.  Two kinds of inverted lists then
bring possible neighbours together:

* Dense groups.  Vectors within half the angle limit of a pivot all link to each
  other, so they form its core and are only counted.  Whoever links to a member
  of a core lies within one and a half times the limit of its pivot, and is
  compared with that core.
* All other vectors.  Two of them are compared if they share enough pivots.  It
  is enough to look under the rarer ones: with pivots in order of frequency, two
  vectors that share `s` of `n` have one in common among the first `n - s + 1`.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.common import read
from tremor.operators.components import connected_components

_BLOCK = 8_000  # vectors of a list that one task compares at once
_STRIP = 256
_NEAREST = 8  # pivots that describe a vector
_SHARED = 3  # of which two vectors must have this many in common
_POSTED = _NEAREST - _SHARED + 1
_SAMPLE_BYTES = 32 * 1024 * 1024
_CORE, _GUEST, _FREE = 0, 1, 2


def unit_rows(packed: list[bytes]) -> np.ndarray:
    """Packed doubles as rows of length one, the shorter ones filled up with zeros."""
    out = np.zeros((len(packed), max(map(len, packed), default=0) // 8))
    for i, row in enumerate(packed):
        own = np.frombuffer(row)
        out[i, : len(own)] = own
    out /= np.abs(out).max(1, keepdims=True, initial=1e-300)
    return out / np.sqrt((out**2).sum(1, keepdims=True))


class Pivots(NamedTuple):
    """Reference points of length one, the rarest in the sample first."""

    points: np.ndarray
    limit: float  # cosine from which two vectors link

    @classmethod
    def fit(cls, sample: np.ndarray, limit: float, most: int) -> "Pivots":
        """Sampled vectors of which no two link, each moved to the middle of those that link to it."""
        chosen = np.empty((0, sample.shape[1]))
        for at in range(0, len(sample), _STRIP):
            if len(chosen) >= most:
                break
            strip = sample[at : at + _STRIP]
            for row in strip[(strip @ chosen.T < limit).all(1)]:
                if not len(chosen) or (chosen @ row).max() < limit:
                    chosen = np.vstack([chosen, row])
        chosen = chosen[:most]
        if not len(chosen):
            return cls(chosen, limit)
        near = sample @ chosen.T
        best = near.argmax(1)
        own = near[np.arange(len(sample)), best] >= limit
        middle = np.zeros_like(chosen)
        np.add.at(middle, best[own], sample[own])
        points = middle / np.sqrt((middle**2).sum(1, keepdims=True))
        listed = np.argsort(-(sample @ points.T), axis=1, kind="stable")[:, :_NEAREST]
        return cls(points[np.argsort(np.bincount(listed.ravel(), minlength=len(points)), kind="stable")], limit)

    def angles(self) -> tuple[float, float]:
        """Cosines of half the angle limit, and of one and a half times it."""
        angle = np.arccos(self.limit)
        return np.cos(angle / 2) + 1e-9, np.cos(min(np.pi, 1.5 * angle)) - 1e-9

    def lists(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The core of each vector (-1: none), its nearest pivots in order of
        frequency, and what it posts: vector, pivot and role."""
        core_at, guest_at = self.angles()
        near = rows @ self.points.T
        order = np.argsort(-near, axis=1, kind="stable")[:, :_NEAREST]
        core = np.where(near[np.arange(len(rows)), order[:, 0]] >= core_at, order[:, 0], -1)
        nearest = np.sort(order, axis=1)
        # A pair from two cores is compared in the list of the first of them.
        guest = (near >= guest_at) & ((core[:, None] < 0) | (core[:, None] > np.arange(len(self.points))))
        free = np.zeros_like(guest)
        alone = np.flatnonzero(core < 0)
        free[alone[:, None], nearest[alone, :_POSTED]] = True
        own = np.flatnonzero(core >= 0)
        posts = [(own, core[own], _CORE), (*np.nonzero(guest), _GUEST), (*np.nonzero(free), _FREE)]
        role = np.concatenate([np.full(len(p[0]), p[2], np.int32) for p in posts])
        return core, nearest, np.concatenate([p[0] for p in posts]), np.concatenate([p[1] for p in posts]), role


def _roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`root` after joining the groups of each pair, every group named by its first member."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low < high
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while not np.array_equal(root, deeper := root[root]):
            root = deeper
    return root


def compare(limit: float):
    """Compare the two sides of a list's block; returns for each linked vector how
    many others it links to here, and the first vector of its linked group."""

    def run(block: pa.Table) -> pa.Table:
        side, role = block["side"].to_numpy(), block["role"].to_numpy()
        node, copies = block["node"].to_numpy(), block["copies"].to_numpy()
        order = np.argsort(node, kind="stable")
        rows = unit_rows(block["v"].to_pylist())
        # Both sides of a block compared with itself are the same rows.
        left = order[np.isin(side[order], (0, 2))]
        right = order[np.isin(side[order], (1, 2))]
        free = role[0] == _FREE
        if free:
            near = np.array([np.frombuffer(p, np.int32) for p in block["near"].to_pylist()])
            wanted = min(_SHARED, near.shape[1])
            pivot = block["pivot"][0].as_py()
            bits = np.zeros((len(rows), near.max() // 64 + 1), np.uint64)
            for column in near.T:
                bits[np.arange(len(rows)), column // 64] |= np.uint64(1) << (column % 64).astype(np.uint64)
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        place = np.empty(len(rows), np.int64)
        place[order] = np.arange(len(rows))
        for at in range(0, len(left), _STRIP):
            own = left[at : at + _STRIP]
            if free:
                shared = sum(np.bitwise_count(bits[own, w][:, None] & bits[right, w]).astype(np.int8) for w in range(bits.shape[1]))
                i, j = np.nonzero(shared >= wanted)
                a, b = own[i], right[j]
                # The pair belongs to the list of the first pivot that both have.
                both = bits[a] & bits[b]
                word = (both != 0).argmax(1)
                low = both[np.arange(len(a)), word]
                first = 64 * word + np.bitwise_count((low & (~low + np.uint64(1))) - np.uint64(1))
                here = first == pivot
                a, b = a[here], b[here]
                linked = np.concatenate(
                    [np.einsum("ij,ij->i", rows[a[k : k + 2**16]], rows[b[k : k + 2**16]]) >= limit for k in range(0, len(a), 2**16)]
                    or [np.empty(0, bool)]
                )
                a, b = a[linked], b[linked]
            else:
                i, j = np.nonzero(rows[own] @ rows[right].T >= limit)
                a, b = own[i], right[j]
            if side[own[0]] == 2:
                once = node[a] < node[b]
                a, b = a[once], b[once]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            root = _roots(root, place[a], place[b])
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found], "root": node[order[root[place[found]]]]})

    return run


def _packed(batches):
    """Usable vectors as packed doubles: not null, not zero, all components finite."""
    for batch in batches:
        packed = []
        for values in batch.column("embedding").to_pylist():
            own = np.array([np.nan if v is None else v for v in values or ()], np.float64) + 0.0
            packed.append(own.tobytes() if own.any() and np.isfinite(own).all() else None)
        names = ["vec_id", "label", "v"]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(packed, pa.binary())], names)


def _in_blocks(posts: DataFrame) -> DataFrame:
    """Copy the posts of long lists to every pair of blocks they take part in."""
    keys = ["label", "pivot", "role"]
    sizes = posts.groupBy(*keys).count().filter(F.col("count") > _BLOCK)
    by_role = lambda role: F.max(F.when(F.col("role") == role, F.ceil(F.col("count") / _BLOCK)).otherwise(1)).cast("int")
    # At most one row for every block of posts.
    long = sizes.groupBy("label", "pivot").agg(*[by_role(r).alias(f"_n{r}") for r in (_CORE, _GUEST, _FREE)])
    cut = posts.join(F.broadcast(long), ["label", "pivot"], "left").na.fill(1, [f"_n{r}" for r in (_CORE, _GUEST, _FREE)])
    own = lambda role: F.pmod(F.xxhash64("node"), F.col(f"_n{role}")).cast("int")
    others = lambda role: F.sequence(F.lit(0), F.col(f"_n{role}") - 1)
    task = lambda i, j, side: F.struct(i.alias("i"), j.alias("j"), side.cast("int").alias("side"))
    free = own(_FREE)
    tasks = (
        F.when(F.col("role") == _CORE, F.transform(others(_GUEST), lambda j: task(own(_CORE), j, F.lit(0))))
        .when(F.col("role") == _GUEST, F.transform(others(_CORE), lambda i: task(i, own(_GUEST), F.lit(1))))
        .otherwise(F.transform(others(_FREE), lambda k: task(
            F.least(free, k), F.greatest(free, k), F.when(free == k, 2).when(free < k, 0).otherwise(1)
        )))
    )
    return cut.withColumn("_task", F.explode(tasks)).select(*posts.columns, "_task.*", (F.col("role") == _FREE).alias("free"))


def near_duplicates(vectors: DataFrame, limit: float = 0.93, max_pivots: int = 256) -> DataFrame:
    """Vectors of equal label whose cosine is at least `limit`, as links and groups.

    `vectors` has `vec_id`, `embedding` and `label`.  Returns every row's `vec_id`,
    `n_links` (other vectors it links to), `component_id` (smallest id reachable
    by links, its own included) and `kept` (whether that is its own).

    Vectors that are null, empty, zero or hold null or non-finite components link
    with nothing, nor does a vector without a label.  A row stored twice is two
    vectors, which link.  A row without an id counts like any other, but gives no
    component its name.  Vectors of unequal length compare as if filled up with zeros.

    Every link found is checked, so none is below the limit.  The pivots come from a
    sample of the vectors, at most 32 MB of them.  Links to dense groups are all
    found; of those between other vectors, the few that share too few pivots are
    missed, most at the limit itself (of 64 dimensions about one in a hundred).
    Equal vectors are counted before the search, and dense groups are never
    compared within, so neither grows with the square of its size.
    """
    data = vectors.select("vec_id", "embedding", F.col("label").cast("string").alias("label"))
    data = data.mapInArrow(_packed, "vec_id long, label string, v binary")
    usable = F.col("v").isNotNull() & F.col("label").isNotNull()
    key = F.when(usable, F.unhex(F.md5(F.concat("v", F.encode("label", "UTF-8"))))).alias("key")
    data = data.select("vec_id", "label", "v", key)
    distinct = data.filter("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("v").alias("v"), F.count("*").alias("copies"), F.min("vec_id").alias("least")
    )
    nodes = distinct.withColumn("node", F.monotonically_increasing_id()).checkpoint()

    count, width = nodes.agg(F.count("*"), F.max(F.length("v"))).first()
    rows = min(count, 20_000, _SAMPLE_BYTES // (width or 1) + 1)
    sample = nodes.select("v", F.xxhash64("v").alias("order")).orderBy("order", "v").limit(rows).select("v").collect()
    pivots = Pivots.fit(unit_rows([r.v for r in sample]), limit, int(min(max_pivots, max(16, count // 200))))

    def place(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                own = batch.slice(at, 2_000)
                packed = own.column("v").to_pylist()
                rows = np.zeros((len(packed), pivots.points.shape[1]))
                short = unit_rows(packed)[:, : rows.shape[1]]
                rows[:, : short.shape[1]] = short
                core, nearest, row, pivot, role = pivots.lists(rows)
                take = pa.array(row)
                near = pa.array([p.astype(np.int32).tobytes() for p in nearest], pa.binary())
                columns = [own.column(c).take(take) for c in ("label", "node", "copies", "v")]
                columns += [near.take(take), pa.array(core[row], pa.int64()), pa.array(pivot, pa.int64()), pa.array(role)]
                yield pa.RecordBatch.from_arrays(columns, ["label", "node", "copies", "v", "near", "core", "pivot", "role"])

    schema = "label string, node long, copies long, v binary, near binary, core long, pivot long, role int"
    posts = nodes.select("label", "node", "copies", "v").mapInArrow(place, schema)
    blocks = _in_blocks(posts).groupBy("label", "pivot", "free", "i", "j")
    compared = blocks.applyInArrow(compare(limit), "node long, links long, root long").checkpoint()

    members = posts.filter(F.col("role") == _CORE).select("label", "core", "node", "copies")
    cores = members.groupBy("label", "core").agg(F.sum("copies").alias("all"), F.min("node").alias("root"))
    dense = members.join(cores, ["label", "core"]).select("node", (F.col("all") - F.col("copies")).alias("links"), "root")
    found = compared.unionByName(dense)
    groups = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("key", "node", "copies", "least").join(links, "node", "left").join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(names, "component").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    alone = F.coalesce("component_id", "vec_id")
    return data.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), alone.alias("component_id"),
        F.coalesce(alone == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_duplicates(read(spark, data_dir, "embeddings"))
