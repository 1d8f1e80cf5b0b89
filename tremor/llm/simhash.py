"""Near-duplicate groups by SimHash fingerprints, matched with vantage-point trees."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.common import read, utf8_values
from tremor.operators.components import connected_components

HASH_SEED = 42
_EVERY_EIGHTH = np.uint64(0x0101010101010101)
_LEAF = 1024  # fingerprints compared pair by pair
_SHARD = 40_000  # distinct fingerprints a shard is meant to hold
_SAMPLE = 16_384  # fingerprints from which the shards' vantage points are chosen


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of every shingle of `size` words, ASCII letters in lower case; a
    text with fewer words is one shingle, an empty one none."""
    words = text.lower().split()
    if len(words) <= size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else [], np.uint64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(words) - size + 1)


def majority(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One fingerprint for each run of `hashes` (`lengths` long): a bit is set
    if it is set in over half of the run.  An empty run gives zero.

    Eight bit counters share one 64-bit sum, over blocks short enough that no
    counter overflows into the next.
    """
    out = np.zeros(len(lengths), np.uint64)
    full = np.flatnonzero(lengths)
    if not len(full):
        return out
    sizes = lengths[full]
    blocks = -(-sizes // 255)
    first = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first, blocks)
    starts = np.repeat(np.cumsum(sizes) - sizes, blocks) + 255 * within
    found = np.zeros(len(full), np.uint64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _EVERY_EIGHTH, starts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            found |= (2 * counts[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + bit)
    out[full] = found
    return out


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of each text as a long; null and blank texts give zero."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        done = []
        for at in range(0, len(texts), 512):
            hashes = [shingle_hashes(t, shingle_words) for t in utf8_values(texts.slice(at, 512))]
            lengths = np.array([len(h) for h in hashes])
            done.append(majority(np.concatenate(hashes), lengths))
        return pa.array(np.concatenate(done).view(np.int64) if done else np.empty(0, np.int64))

    return simhash(text)


def distances(fingerprints: np.ndarray, other) -> np.ndarray:
    return np.bitwise_count(fingerprints ^ other).astype(np.int16)


def vantage(fingerprints: np.ndarray, reach: int) -> tuple[np.uint64, int, float]:
    """A vantage point and radius that cut `fingerprints` in two, and the share
    that the larger side keeps.  The inner side has the distances up to the
    radius, the outer side those above it less `reach`."""
    best = (fingerprints[0], 64, 1.0)
    for point in fingerprints[:: max(1, len(fingerprints) // 4)][:4]:
        away = distances(fingerprints, point)
        radius = int(np.partition(away, len(away) // 2)[len(away) // 2])
        for r in (radius - 1, radius):
            share = max(np.mean(away <= r), np.mean(away > r - reach))
            if share < best[2]:
                best = (point, r, share)
    return best


def vantage_tree(sample: np.ndarray, depth: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a full binary tree, node i above 2i+1 and 2i+2."""
    points, radii = np.zeros(2**depth - 1, np.uint64), np.full(2**depth - 1, 64)
    members = {0: sample}
    for node in range(len(points)):
        own = members.pop(node)
        if len(own):
            points[node], radii[node], _ = vantage(own, reach)
        away = distances(own, points[node])
        members[2 * node + 1], members[2 * node + 2] = own[away <= radii[node]], own[away > radii[node]]
    return points, radii


def shards(fingerprints: np.ndarray, tree: tuple[np.ndarray, np.ndarray], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in `fingerprints` and the shards they go to.

    Two fingerprints within `reach` always meet: if a sphere parts them, the
    triangle inequality puts the inner one within `reach` of the sphere, and
    such fingerprints go to the outer side too.
    """
    points, radii = tree
    at, node = np.arange(len(fingerprints)), np.zeros(len(fingerprints), np.int64)
    for _ in range(len(points).bit_length()):
        away, radius = distances(fingerprints[at], points[node]), radii[node]
        inner, outer = away <= radius, away > radius - reach
        at = np.concatenate([at[inner], at[outer]])
        node = np.concatenate([2 * node[inner] + 1, 2 * node[outer] + 2])
    return at, node


class _Groups:
    """Disjoint sets over positions."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, at: np.ndarray) -> np.ndarray:
        while True:
            up = self.parent[at]
            if np.array_equal(up, at):
                return at
            at = up

    def join(self, at: np.ndarray) -> None:
        roots = np.unique(self.find(at))
        self.parent[roots] = roots[0]


def linked_groups(fingerprints: np.ndarray, reach: int) -> np.ndarray:
    """For each of the distinct `fingerprints`, the position of a member of its
    component under links of at most `reach` bits.

    A local vantage-point tree prunes the comparisons.  Where no sphere parts
    the points (a dense ball, which holds few distinct fingerprints) they are
    compared in blocks; links become set unions at once, never a list of pairs.
    """
    groups, todo = _Groups(len(fingerprints)), [np.arange(len(fingerprints))]
    while todo:
        at = todo.pop()
        own = fingerprints[at]
        if len(at) > _LEAF:
            point, radius, share = vantage(own, reach)
            if share < 0.9:
                away = distances(own, point)
                todo += [at[away <= radius], at[away > radius - reach]]
                continue
        rows = max(1, 2**19 // max(1, len(at)))
        for start in range(0, len(at), rows):
            near = np.bitwise_count(own[start : start + rows, None] ^ own[None, start:]) <= reach
            for i in np.flatnonzero(np.count_nonzero(near, axis=1) > 1):
                groups.join(at[start:][near[i]])
    return groups.find(np.arange(len(fingerprints)))


def linked_prints(prints: DataFrame, max_distance: int) -> DataFrame:
    """For each of the distinct fingerprints in `_print`, its component `_group`: one of the
    fingerprints that it reaches over links of at most `max_distance` differing bits.

    A vantage-point tree, whose points come from a bounded sample, cuts the fingerprints
    into shards; their count follows the number of fingerprints.  Links leave a shard as
    one link per member.
    """
    spark = prints.sparkSession
    sample = prints.orderBy(F.xxhash64("_print"), "_print").limit(_SAMPLE).select("_print").toPandas()["_print"]
    depth = max(0, int(np.ceil(np.log2(max(1, prints.count() / _SHARD)))))
    tree = spark.sparkContext.broadcast(
        vantage_tree(sample.to_numpy(np.int64).view(np.uint64), depth, max_distance)
    )

    def place(batches):
        for batch in batches:
            own = batch.column("_print").to_numpy(zero_copy_only=False)
            at, shard = shards(own.view(np.uint64), tree.value, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(own[at])], ["_shard", "_print"])

    def link(shard: pa.Table) -> pa.Table:
        own = shard.column("_print").to_numpy()
        found = linked_groups(own.view(np.uint64), max_distance)
        apart = np.flatnonzero(found != np.arange(len(found)))
        return pa.table({"a": own[apart], "b": own[found[apart]]})

    placed = prints.select("_print").mapInArrow(place, "_shard long, _print long")
    component = connected_components(placed.groupBy("_shard").applyInArrow(link, "a long, b long"))
    return prints.select("_print").join(component, F.col("_print") == F.col("node"), "left").select(
        "_print", F.coalesce("component", "_print").alias("_group")
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_column: str = "doc_id"
) -> DataFrame:
    """Every document's fingerprint and near-duplicate component.

    Returns one row per row of `documents`: its id, `fingerprint` (long) and
    `component_id`, the smallest id it reaches over links of at most
    `max_distance` differing bits, its own included.  Null, empty and blank
    texts have fingerprint zero, which links like any other.  Repeated rows
    repeat in the result; a row without an id links like any other and gets the
    smallest id it reaches, null if no linked row has one.  Different texts under
    one id do not link by it.  An empty table gives an empty result.

    Equal fingerprints are grouped first, so thousands of copies count once in
    the search.
    """
    prints = documents.select(
        F.col(id_column).alias("_id"), fingerprint(F.col("text"), shingle_words).alias("_print")
    ).checkpoint()
    distinct = prints.groupBy("_print").agg(F.min("_id").alias("_first"))
    groups = distinct.join(linked_prints(distinct, max_distance), "_print")
    named = groups.groupBy("_group").agg(F.min("_first").alias("component_id"))
    return prints.join(groups.join(named, "_group").select("_print", "component_id"), "_print").select(
        F.col("_id").alias(id_column), F.col("_print").alias("fingerprint"), "component_id"
    )


def one_per_group(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """`documents` with one row of each near-duplicate group: the one with the smallest id,
    or one without an id if no row of the group has any.  Groups go by text alone, so
    unrelated texts that share an id all stay."""
    text_hash = F.xxhash64("text")
    prints = documents.select(
        "doc_id", text_hash.alias("_text"), fingerprint(F.col("text"), shingle_words).alias("_print")
    ).checkpoint()
    groups = prints.join(linked_prints(prints.select("_print").distinct(), max_distance), "_print")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_text")).alias("_first")
    kept = groups.groupBy("_group").agg(first).select(
        F.col("_first.doc_id").alias("_kept_id"), F.col("_first._text").alias("_kept_text")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (text_hash == F.col("_kept_text"))
    return documents.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the documents table, fingerprints as 16 hex digits."""
    groups = near_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
