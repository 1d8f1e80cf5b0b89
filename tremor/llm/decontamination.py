"""Benchmark leaks: SimHash windows as long as an item, checked by weighted shingles."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.common import read, str_values

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 15  # differing bits up to which a window may still be a copy
ITEMS_PER_PASS = 20_000  # items that one pass over the documents looks for
_BLOCKS = 8  # bytes of a fingerprint; of 15 differing bits, some byte has at most one
_MIX = 0x9E3779B97F4A7C15
_REMEMBERED = 200_000
_MASK = 2**64 - 1

MATCHES = "array<struct<item_id: long, first_word: int, end_word: int, similarity: double>>"


def _word_hashes(words: list[str], memory: dict[str, int]) -> np.ndarray:
    if len(memory) > _REMEMBERED:
        memory.clear()
    new = set(words).difference(memory)
    memory.update((w, xxhash.xxh64_intdigest(w)) for w in new)
    return np.fromiter(map(memory.__getitem__, words), np.uint64, len(words))


def _shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A rolling hash of every `size` words; none if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : i + n]) * np.uint64(_MIX)
        out ^= out >> np.uint64(29)
    return out


class BenchmarkIndex:
    """Benchmark items by fingerprint bytes and by shingle.

    An item with fewer than five words is one shingle of its own length.  A
    shingle's weight is higher the fewer items hold it.  If the items are part of a
    larger benchmark, `held_by` says how many of all its `total_items` hold each of
    their shingles.
    """

    def __init__(
        self, items: list[tuple[int, str | None]], held_by: dict[int, int] | None = None, total_items: int | None = None
    ):
        self.memory: dict[str, int] = {}
        self.ids, self.lengths, self.shingles, prints = [], [], [], []
        for item_id, text in items:
            words = _word_hashes((text or "").lower().split(), self.memory)
            if len(words):
                self.ids.append(item_id)
                self.lengths.append(len(words))
                self.shingles.append(Counter(_shingles(words, min(SHINGLE_WORDS, len(words))).tolist()))
                prints.append(self._prints(words, len(words))[0])
        if held_by is None:
            held_by, total_items = Counter(s for item in self.shingles for s in item), len(self.ids)
        self.weight = {s: 1 + math.log(total_items / n) for s, n in held_by.items()}
        self.total = [sum(self.weight[s] * n for s, n in item.items()) for item in self.shingles]
        self.prints = np.array(prints, np.uint64)
        self.sizes = sorted({min(SHINGLE_WORDS, n) for n in self.lengths})
        self.known = {k: self._filter(k) for k in self.sizes}
        self.by_length = defaultdict(list)
        for i, n in enumerate(self.lengths):
            self.by_length[n].append(i)
        self.blocks = {n: self._index(np.array(own)) for n, own in self.by_length.items()}

    def _filter(self, size: int) -> np.ndarray:
        """Whether any item has a shingle whose hash ends in these 20 bits."""
        own = [s for item, n in zip(self.shingles, self.lengths) if min(SHINGLE_WORDS, n) == size for s in item]
        table = np.zeros(2**20, bool)
        table[np.array(own, np.uint64) & np.uint64(2**20 - 1)] = True
        return table

    @staticmethod
    def _prints(hashes: np.ndarray, length: int) -> np.ndarray:
        """SimHash of the words of every window of `length` words."""
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
        majority = 2 * (sums[length:] - sums[:-length]) > length
        return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()

    def _index(self, items: np.ndarray) -> np.ndarray:
        """For each byte position and value, the items whose byte differs in at
        most one bit, as a table of (position, value, item) flags."""
        table = np.zeros((_BLOCKS, 256, len(items)), bool)
        own = self.prints[items].view(np.uint8).reshape(-1, _BLOCKS)
        values = np.arange(256, dtype=np.uint8)
        for block in range(_BLOCKS):
            table[block] = np.bitwise_count(values[:, None] ^ own[None, :, block]) <= RADIUS // _BLOCKS
        return table

    def candidates(self, prints: np.ndarray, length: int) -> list[tuple[int, int]]:
        """Every (window, item) of this length within the radius.  By the
        pigeonhole principle such a pair has a byte with at most one differing
        bit, so only pairs that share an index entry are compared in full."""
        own = np.array(self.by_length[length])
        window_bytes = prints.view(np.uint8).reshape(-1, _BLOCKS)
        close = np.zeros((len(prints), len(own)), bool)
        for block in range(_BLOCKS):
            close |= self.blocks[length][block][window_bytes[:, block]]
        window, item = np.nonzero(close)
        within = np.bitwise_count(prints[window] ^ self.prints[own[item]]) <= RADIUS
        return list(zip(window[within].tolist(), own[item[within]].tolist()))

    def similarity(self, shingles: np.ndarray, item: int) -> float:
        """The weight of the item's shingles that the window holds, as a share of all."""
        found = Counter(shingles.tolist())
        shared = sum(self.weight[s] * min(n, found[s]) for s, n in self.shingles[item].items() if s in found)
        return shared / self.total[item]

    def _stretches(self, hashes: np.ndarray, length: int, hits: np.ndarray, size: int) -> list[tuple[int, int]]:
        """Word ranges that hold every window of `length` words with a known
        shingle; no other window can resemble an item."""
        low = np.maximum(hits - (length - size), 0)
        high = np.minimum(hits + length, len(hashes))
        breaks = np.flatnonzero(low[1:] > high[:-1]) + 1
        return [(int(a[0]), int(b[-1])) for a, b in zip(np.split(low, breaks), np.split(high, breaks))]

    def matches(self, text: str) -> list[dict]:
        """Each item the text holds, with the window that resembles it most.  A
        text shorter than the item is one window."""
        hashes = _word_hashes(text.lower().split(), self.memory)
        best: dict[int, tuple[float, int, int]] = {}
        for size in self.sizes:
            shingles = _shingles(hashes, size)
            hits = np.flatnonzero(self.known[size][shingles & np.uint64(2**20 - 1)])
            hits = hits[[s in self.weight for s in shingles[hits].tolist()]] if len(hits) else hits
            if not len(hits):
                continue
            for length in self.by_length:
                if min(SHINGLE_WORDS, length) != size:
                    continue
                for start, end in self._stretches(hashes, length, hits, size):
                    window = min(length, end - start)
                    for at, item in self.candidates(self._prints(hashes[start:end], window), length):
                        at += start
                        alike = self.similarity(shingles[at : at + window - size + 1], item)
                        if alike >= SIMILARITY and alike > best.get(item, (0.0,))[0]:
                            best[item] = alike, at, at + window
        return [
            {"item_id": self.ids[i], "first_word": at, "end_word": end, "similarity": alike}
            for i, (alike, at, end) in sorted(best.items())
        ]


def _search(index: Broadcast):
    kind = pa.struct(
        [("item_id", pa.int64()), ("first_word", pa.int32()), ("end_word", pa.int32()), ("similarity", pa.float64())]
    )

    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        slices = (texts.slice(at, 512) for at in range(0, len(texts), 512))
        return pa.array([index.value.matches(t) for s in slices for t in str_values(s)], pa.list_(kind))

    return search


def _item_shingles(items: DataFrame) -> DataFrame:
    """Every item that has words, as its part and its distinct shingles."""

    def shingled(batches):
        for batch in batches:
            memory: dict[str, int] = {}
            parts, found = [], []
            for part, text in zip(batch.column("part").to_pylist(), str_values(batch.column("text"))):
                words = _word_hashes(text.lower().split(), memory)
                if len(words):
                    parts.append(part)
                    found.append(np.unique(_shingles(words, min(SHINGLE_WORDS, len(words)))).view(np.int64))
            columns = [pa.array(parts, pa.int64()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "shingles"])

    return items.select("part", "text").mapInArrow(shingled, "part long, shingles array<long>")


def _searches(benchmark: DataFrame, items_per_pass: int) -> Iterator[tuple[Callable, Callable]]:
    """A search for each part of the benchmark, with what stores the rows found by it.

    Only one part at a time is in the workers' memory.  Shingles are weighted over the
    whole benchmark, so its division changes no similarity."""
    items = benchmark.select("item_id", "text").filter("item_id is not null")
    context = benchmark.sparkSession.sparkContext
    passes = math.ceil(items.count() / items_per_pass)
    if passes <= 1:
        yield _search(context.broadcast(BenchmarkIndex([tuple(r) for r in items.collect()]))), lambda rows: rows
        return
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(passes)))
    shingles = _item_shingles(items).checkpoint()
    total = shingles.count()
    held = shingles.select("part", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("items"), F.collect_set("part").alias("parts")
    ).checkpoint()
    for i in range(passes):
        own = held.filter(F.array_contains("parts", F.lit(i).cast("long"))).select("shingle", "items").toPandas()
        held_by = dict(zip(own["shingle"].to_numpy(np.int64).view(np.uint64).tolist(), own["items"].tolist()))
        part = [tuple(r) for r in items.filter(F.col("part") == i).select("item_id", "text").collect()]
        index = context.broadcast(BenchmarkIndex(part, held_by, total))
        yield _search(index), lambda rows: rows.checkpoint()
        index.unpersist()


def leaks(documents: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """The benchmark items that each document holds: one row per document and item.

    A window as long as the item, or the whole of a shorter text, matches if its SimHash lies within the radius
    and it holds at least 0.8 of the item's five-word shingles by weight.  Case
    and white space do not count.  Null and empty texts match
    nothing, nor do such items; repeated items match each by their own id.

    A benchmark of any size is searched whole, `items_per_pass` items at a time, with
    the matches of each pass stored before the next."""
    found = [
        store(documents.select("doc_id", F.inline(search(F.col("text")))))
        for search, store in _searches(benchmark, items_per_pass)
    ]
    return reduce(DataFrame.unionByName, found)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document: one row per document and item."""
    return leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """`documents` without those that hold a benchmark item."""
    for search, store in _searches(benchmark, items_per_pass):
        documents = store(documents.filter(F.size(search(F.col("text"))) == 0))
    return documents
