"""Katz back-off language model of order three over a whole corpus, counted and evaluated by Spark.

Every word, word pair and word triple has a count of its own, under a 64-bit
hash.  No table of them has to fit into a task: texts are held in chunks of
token hashes, each chunk sends its keys to buckets cut by key range, and the
buckets send back the counts over the whole corpus in the same order.  Most long
keys need not be sent: what holds a rarer key occurs no more often than that.

A chunk then knows all counts of its own texts.  From them it adds up its share
of the back-off weight of each context, and a second round of buckets completes
the weights that texts outside the training set need.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.common import in_fold, read, utf8_values
from tremor.session import new_run_dir, partition_count

END = b" "  # the token after a text's last word; no word holds a space
ORDER = 3
DISCOUNTED = 5  # counts up to this have discounts estimated from the corpus
_TOKENS = 500_000  # tokens of a chunk
_BUCKET_BYTES = 4 * 1024 * 1024
_REMEMBERED = 300_000
_TURNS = 2  # in which contexts are exchanged
_CODEC = pa.Codec("zstd", 1)
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"  # Spark drops a write's shuffle files once it ends

DOCS = np.dtype([("doc_id", "i8"), ("missing", "?"), ("training", "?"), ("tokens", "i8"), ("known", "i8"), ("base", "f8"), ("score", "f8")])
CHUNKS = "chunk long, docs binary, words binary, tokens binary"
SENT = "chunk long, bucket int, keys binary, counts binary, alone long"
COUNTS = "chunk long, bucket int, counts binary"
WEIGHTS = "chunk long, docs binary, own binary, weights binary"
CONTEXTS = "chunk long, docs binary, bucket int, keys binary, left binary, total binary, mass binary, own binary"


def _pack(values: np.ndarray) -> bytes:
    """Numbers in few bytes: all lowest bytes first, as small and similar numbers then
    compress well, and after the length that they unpack to."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T).tobytes()
    return len(planes).to_bytes(8, "little") + _CODEC.compress(planes, asbytes=True)


def _unpack(packed: bytes, kind: str = "<u8") -> np.ndarray:
    planes = _CODEC.decompress(packed[8:], int.from_bytes(packed[:8], "little"))
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed), dtype=np.uint64)


def _pack_repeated(values: np.ndarray) -> bytes:
    """Doubles of which many are equal: the different ones, and each value's place among them."""
    table, place = np.unique(values, return_inverse=True)
    packed = _pack(table)
    return len(packed).to_bytes(8, "little") + packed + _pack(place.astype("<u4"))


def _unpack_repeated(packed: bytes) -> np.ndarray:
    end = 8 + int.from_bytes(packed[:8], "little")
    return _unpack(packed[8:end], "<f8")[_unpack(packed[end:], "<u4")]


def _order(keys: np.ndarray) -> np.ndarray:
    """Where each of the sorted keys stands.  Sorting values is much faster than sorting
    places, so each hash lends its lowest bits to its place; few hashes differ in these alone."""
    places = np.arange(len(keys), dtype=np.uint64)
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort((keys & ~low) | places) & low).astype(np.int64)
    found = keys[order]
    return order if (found[1:] >= found[:-1]).all() else np.argsort(keys)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, sorted, and each key's place among them."""
    order = _order(keys)
    found = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = found[1:] != found[:-1]
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(new) - 1
    return found[new], at


def _by_bucket(keys: np.ndarray, buckets: int) -> list[tuple[int, slice]]:
    """The buckets that sorted keys fall into, each with its stretch of them."""
    bounds = np.array([b * 2**64 // buckets for b in range(1, buckets)], np.uint64)
    edges = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    return [(b, slice(*edges[b : b + 2])) for b in range(buckets) if edges[b] < edges[b + 1]]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(","))])


class _Words(dict):
    """Numbers words as they are met, and hashes each once."""

    def __init__(self):
        self.hashes = array("Q")

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return number


def _chunk(batches):
    """Documents as token hashes, some `_TOKENS` at a time: the distinct hashes
    and each token's position among them."""
    memory = _Words()
    numbers, docs, held = [], [], 0

    def row():
        tokens = np.concatenate(numbers)
        times = np.bincount(tokens)
        order = np.flatnonzero(times)
        order = order[np.argsort(-times[order])]
        place = np.empty(len(times), "<u4")  # small numbers for frequent words
        place[order] = np.arange(len(order))
        return _batch([(first, np.concatenate(docs).tobytes(), _pack(np.array(memory.hashes)[order]), _pack(place[tokens]))], _schema(CHUNKS))

    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = [[*t.lower().split(), END] for t in utf8_values(part.column("text"))]
            own = np.zeros(len(texts), DOCS)
            own["doc_id"] = part.column("doc_id").fill_null(0).to_numpy()
            own["missing"] = part.column("doc_id").is_null().to_numpy(zero_copy_only=False)
            own["training"] = part.column("training").to_numpy(zero_copy_only=False)
            own["tokens"] = [len(t) for t in texts]
            if not held:
                first = part.column("row")[0].as_py()
            numbers.append(np.fromiter(map(memory.__getitem__, chain.from_iterable(texts)), np.int64, own["tokens"].sum()))
            docs.append(own)
            held += len(numbers[-1])
            if held >= _TOKENS:
                yield row()
                numbers, docs, held = [], [], 0
                if len(memory) > _REMEMBERED:
                    memory = _Words()
    if held:
        yield row()


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each two hashes, in order."""
    out = a >> np.uint64(29)
    out ^= a
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out += b
    for factor in (0x94D049BB133111EB, 0xD6E8FEB86659FD93):
        out ^= out >> np.uint64(32)
        out *= np.uint64(factor)
    return out


START = np.full(1, 0x9E3779B97F4A7C15, np.uint64)  # stands before a text's first word
STARTS = (START[0], _join(START, START)[0])  # one and two of them


def _before(values: np.ndarray, first: np.ndarray, start) -> np.ndarray:
    """For each token the value of the one before it, `start` for a text's first."""
    out = np.roll(values, 1)
    out[first] = start
    return out


class Chunk(NamedTuple):
    """A chunk's documents and, for each token, the keys of the one, two and three words (or as
    many as asked for) that end there; also its different words, sorted, and each token's place among them."""

    docs: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    keys: list[np.ndarray]
    words: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, row: dict, orders: int = ORDER) -> "Chunk":
        docs = np.frombuffer(row["docs"], DOCS).copy()
        distinct, places = _distinct(_unpack(row["words"]))
        places = places[_unpack(row["tokens"], "<u4")]
        first = np.cumsum(docs["tokens"]) - docs["tokens"]
        keys = [distinct[places]]
        for start in STARTS[: orders - 1]:
            keys.append(_join(_before(keys[-1], first, start), keys[0]))
        return cls(docs, np.repeat(np.arange(len(docs)), docs["tokens"]), first, keys, distinct, places)


# An answer is twice a key's count in training texts, plus one if it occurs in another text.
_NOWHERE_ELSE = np.uint64(2)  # once in training and in no other text
_UNSEEN = np.uint64(1)  # in other texts only
_UNKNOWN = np.uint64(2**64 - 1)
_AT_START = np.uint64(3)  # stands for the start of a text, which nothing can be concluded from


def _concluded(chunk: Chunk, shorter: np.ndarray) -> np.ndarray:
    """What the answers for each key's two `shorter` parts say about it, or `_UNKNOWN`.

    If a part occurs once in training and in no other text, so does the key, and
    only here.  If a part does not occur in training, neither does the key."""
    training = chunk.docs["training"][chunk.owner]
    before = _before(shorter, chunk.first, _AT_START)
    alone = (before == _NOWHERE_ELSE) | (shorter == _NOWHERE_ELSE)
    unseen = (before <= _UNSEEN) | (shorter <= _UNSEEN)
    return np.where(training, np.where(alone, _NOWHERE_ELSE, _UNKNOWN), np.where(unseen, _UNSEEN, _UNKNOWN))


def _answers(chunk: Chunk, answers: pa.Table, orders: int) -> np.ndarray:
    """The answer for every token's key, in each of the first `orders` orders."""
    parts = sorted(answers.select(["order", "bucket", "counts"]).to_pylist(), key=lambda r: (r["order"], r["bucket"]))
    found = np.empty((orders, len(chunk.owner)), np.uint64)
    for order in range(orders):
        own = [_unpack(r["counts"]) for r in parts if r["order"] == order]
        if not order:
            found[order] = np.concatenate(own)[chunk.places]
            continue
        found[order] = _concluded(chunk, found[order - 1])
        asked = found[order] == _UNKNOWN
        if asked.any():
            found[order][asked] = np.concatenate(own)[_distinct(chunk.keys[order][asked])[1]]
    return found


def _sent(row: dict, chunk: Chunk, order: int, buckets: int, concluded: np.ndarray | None = None) -> pa.RecordBatch:
    """A chunk's distinct keys of one order with its own share of their answers.  The first
    row also says how many keys with a single occurrence are left out."""
    asked = slice(None) if concluded is None else concluded == _UNKNOWN
    training = chunk.docs["training"][chunk.owner][asked]
    keys, at = _distinct(chunk.keys[order][asked]) if order else (chunk.words, chunk.places)
    counts = np.bincount(at[training], minlength=len(keys)).astype(np.uint64) * np.uint64(2)
    other = np.zeros(len(keys), np.uint64)
    other[at[~training]] = 1
    counts += other
    alone = 0 if concluded is None else int((concluded == _NOWHERE_ELSE).sum())
    rows = [
        (row["chunk"], b, _pack_sorted(keys[s]), _pack(counts[s]), 0 if i else alone)
        for i, (b, s) in enumerate(_by_bucket(keys, buckets))
    ]
    return _batch(rows, _schema(SENT))


def _send_words(buckets: int):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield _sent(row, Chunk.of(row, 1), 0, buckets)

    return run


def _send(order: int, buckets: int):
    """The keys of a higher order that the answers for the lower ones leave open."""

    def run(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunks.to_pylist()[0]
        chunk = Chunk.of(row, order + 1)
        concluded = _concluded(chunk, _answers(chunk, answers, order)[-1])
        return pa.Table.from_batches([_sent(row, chunk, order, buckets, concluded)])

    return run


def _sum(bucket: pa.Table) -> pa.Table:
    """Answer every chunk with the counts over all of them.  One more row, of
    chunk -1, sums up the bucket: occurrences, keys, and how many keys occur
    0, 1, ... times, those included that were not sent."""
    keys = [_unpack_sorted(k) for k in bucket.column("keys").to_pylist()]
    edges = np.cumsum([0, *map(len, keys)])
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    sent = np.concatenate([_unpack(c) for c in bucket.column("counts").to_pylist()])
    counts = np.bincount(at, sent >> np.uint64(1), len(found)).astype(np.uint64)
    other = np.zeros(len(found), np.uint64)
    other[at[(sent & np.uint64(1)) > 0]] = 1
    answers = (2 * counts + other)[at]
    number = bucket.column("bucket")[0].as_py()
    rows = [(c, number, _pack(answers[a:b])) for c, a, b in zip(bucket.column("chunk").to_pylist(), edges, edges[1:])]
    own = counts[counts > 0].astype(np.int64)
    stats = np.array([own.sum(), len(own), *np.bincount(own[own <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)], np.int64)
    stats[[0, 1, 3]] += sum(bucket.column("alone").to_pylist())
    rows.append((-1, number, stats.tobytes()))
    return pa.Table.from_batches([_batch(rows, _schema(COUNTS))])


class Discounts(NamedTuple):
    """What a count is worth once some of it is set aside for unseen events."""

    total: int
    distinct: int
    few: np.ndarray  # the worth of the counts 0 to DISCOUNTED
    unseen: float  # share of all occurrences that is set aside

    @classmethod
    def of(cls, stats: np.ndarray) -> "Discounts":
        """Katz's Good-Turing estimate for small counts.  Where too few keys occur
        for it to make sense, and for larger counts, half an occurrence is set
        aside, so every context leaves something for words not seen after it."""
        total, distinct, n, k = int(stats[0]), int(stats[1]), stats[2:].astype(float), DISCOUNTED
        few = np.zeros(k + 1)
        share = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
        for r in range(1, k + 1):
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - share) / (1 - share) if n[r] and share != 1 else 0.0
            few[r] = r * factor if 0 < factor < 1 else r - 0.5
        aside = ((np.arange(k + 1) - few) * n[: k + 1]).sum() + 0.5 * (distinct - n[1 : k + 1].sum())
        return cls(total, distinct, few, aside / total if total else 1.0)

    def worth(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > DISCOUNTED, counts - 0.5, self.few[np.minimum(counts, DISCOUNTED)])


def _turn(contexts: np.ndarray) -> np.ndarray:
    """The turn in which each context is exchanged: equal stretches of the keys."""
    return (contexts >> np.uint64(32)) * np.uint64(_TURNS) >> np.uint64(32)


def _weigh(discounts: list[Discounts], buckets: int, turn: int):
    """Score each text as far as its chunk's counts allow, in the first turn, and tell the
    buckets what they need for the rest, in each turn for a share of the contexts.

    A context's back-off weight is what the discounts leave in it, over the
    chance that the shorter context gives to the words not seen after it.  Both
    are sums over the words seen.  Each occurrence of such a word adds an equal
    part, so chunks can add up their own occurrences.
    """

    def run(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunks.to_pylist()[0]
        chunk = Chunk.of(row)
        docs, owner, first = chunk.docs, chunk.owner, chunk.first
        found = _answers(chunk, answers, ORDER)
        counts, other = (found >> np.uint64(1)).view(np.int64), (found & np.uint64(1)) > 0
        training, texts = docs["training"][owner], counts[0][first[0] + docs["tokens"][0] - 1]  # every text has one end
        words = discounts[0]
        chance = lambda at: words.worth(counts[0][at]) / max(words.total, 1)  # of words seen in their context
        log_chance = np.full(len(owner), np.log10(words.unseen))
        shares, asked = [], []
        for order in range(ORDER):
            seen = counts[order] > 0
            if order:
                context = _before(chunk.keys[order - 1], first, STARTS[order - 1])
                total, wanted = _before(counts[order - 1], first, texts), _before(other[order - 1], first, True)
                own, now = discounts[order], _turn(context) == turn
                use = np.flatnonzero(training & wanted & now)
                n = counts[order][use]
                shares.append((context[use], 1 - own.worth(n) / n, total[use], chance(use) / n))
                back = np.flatnonzero(~seen & (total > 0) & now)
                asked = [(k[~seen[i]], i[~seen[i]]) for k, i in asked] + [(context[back], back)]
                chance = lambda at, own=own, n=counts[order], total=total: own.worth(n[at]) / total[at]
            if not turn:
                at = np.flatnonzero(seen)
                log_chance[at] = np.log10(chance(at))
        out = []
        if not turn:
            docs["known"] = np.bincount(owner, counts[0] > 0, len(docs))
            docs["base"] = np.bincount(owner, np.log10(counts[0] + 1.0), len(docs)) - docs["tokens"] * np.log10(words.total + words.distinct + 1.0)
            docs["score"] = np.bincount(owner, log_chance, len(docs))
            # The documents wait in any bucket for their weights, so that no bucket gets them all.
            home = xxhash.xxh64_intdigest(str(row["chunk"])) % buckets
            out.append((row["chunk"], docs.tobytes(), home, None, None, None, None, None))
        keys, left, total, mass = map(np.concatenate, zip(*shares))
        keys, at = _distinct(keys)
        totals = np.empty(len(keys), np.int64)
        totals[at] = total  # the same for each occurrence
        left, mass = np.bincount(at, left, len(keys)), np.bincount(at, mass, len(keys))
        out += [
            (row["chunk"], None, b, _pack_sorted(keys[s]), _pack_repeated(left[s]), _pack(totals[s]), _pack_repeated(mass[s]), None)
            for b, s in _by_bucket(keys, buckets)
        ]
        keys, at = map(np.concatenate, zip(*asked))
        order = _order(keys)
        keys, own = keys[order], owner[at[order]].astype("<u4")
        out += [(row["chunk"], None, b, _pack_sorted(keys[s]), None, None, None, _pack(own[s])) for b, s in _by_bucket(keys, buckets)]
        return pa.Table.from_batches([_batch(out, _schema(CONTEXTS))])

    return run


def _back_off(bucket: pa.Table) -> pa.Table:
    """Complete the weights of a bucket's contexts and add them up for each text that needs
    them.  Documents that wait here are passed on."""
    rows = bucket.to_pylist()
    shares = [r for r in rows if r["left"] is not None]
    keys, at = np.unique(np.concatenate([np.empty(0, np.uint64), *(_unpack_sorted(r["keys"]) for r in shares)]), return_inverse=True)
    added = lambda parts: np.bincount(at, np.concatenate([np.empty(0), *parts]), len(keys))
    left = added(_unpack_repeated(r["left"]) / _unpack(r["total"], "<i8") for r in shares)
    mass = added(_unpack_repeated(r["mass"]) for r in shares)
    weight = np.log10(left / (1 - mass))
    out = [(r["chunk"], r["docs"], None, None) for r in rows if r["docs"] is not None]
    for row in rows:
        if row["own"] is not None:
            docs, own = np.unique(_unpack(row["own"], "<u4"), return_inverse=True)
            sums = np.bincount(own, weight[np.searchsorted(keys, _unpack_sorted(row["keys"]))])
            out.append((row["chunk"], None, _pack(docs), sums.tobytes()))
    return pa.Table.from_batches([_batch(out, _schema(WEIGHTS))])


def _combine(chunk: pa.Table) -> pa.Table:
    """Add the back-off weights to their chunk's documents."""
    rows = chunk.to_pylist()
    docs = np.frombuffer(next(r["docs"] for r in rows if r["docs"] is not None), DOCS).copy()
    for row in rows:
        if row["docs"] is None:
            docs["score"][_unpack(row["own"], "<u4")] += np.frombuffer(row["weights"])
    names = {"n_tokens": "tokens", "n_known": "known", "base_score": "base", "score": "score"}
    ids = pa.array(docs["doc_id"].copy(), mask=docs["missing"].copy())
    return pa.table({"doc_id": ids} | {name: docs[c].copy() for name, c in names.items()})


@contextmanager
def _bucketed(chunks: DataFrame, path: str, partitions: int) -> Iterator[DataFrame]:
    """The chunks as a table stored under `path` in buckets by their number, so that what is
    joined to them by it comes to them and they stay where they are.  Spark reads buckets
    only through a named table; dropping the name leaves the files."""
    spark, name = chunks.sparkSession, f"chunks_{uuid.uuid4().hex}"
    try:
        chunks.write.format("parquet").option("path", path).bucketBy(partitions, "chunk").saveAsTable(name)
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def score(documents: DataFrame, path: str) -> tuple[DataFrame, int]:
    """log10 probability of every document (`doc_id`, `text`) under a model of
    those marked `training`, and the number of tokens in these.

    A text's tokens are its words, ASCII letters in lower case, and one end; a
    null text has only the end.  `n_known` counts tokens seen in training and
    `base_score` is the add-one unigram score.  All words never seen share one
    chance.  Repeated rows repeat in the result; an empty table gives an empty
    one.  Intermediate tables are kept under `path`.
    """
    spark = documents.sparkSession
    buckets = partition_count(documents, _BUCKET_BYTES)

    def stored(table: DataFrame, name: str) -> DataFrame:
        before = spark.conf.get(_CLEANUP, "false")
        spark.conf.set(_CLEANUP, "true")
        try:
            table.write.parquet(f"{path}/{name}")
        finally:
            spark.conf.set(_CLEANUP, before)
        return spark.read.schema(table.schema).parquet(f"{path}/{name}")

    rows = documents.select("doc_id", "text", "training", F.monotonically_increasing_id().alias("row"))
    counts, discounts, weights = [], [], []
    with _bucketed(rows.mapInArrow(_chunk, CHUNKS), f"{path}/chunks", partition_count(documents)) as chunks:
        known = lambda: chunks.groupBy("chunk").cogroup(reduce(DataFrame.unionByName, counts).groupBy("chunk"))
        for order in range(ORDER):  # one after the other, so that only one order's keys are under way
            sent = known().applyInArrow(_send(order, buckets), SENT) if order else chunks.mapInArrow(_send_words(buckets), SENT)
            found = stored(sent.groupBy("bucket").applyInArrow(_sum, COUNTS), f"counts_{order + 1}")
            stats = np.zeros(DISCOUNTED + 4, np.int64)
            for row in found.filter("chunk = -1").select("counts").collect():
                stats += np.frombuffer(row["counts"], np.int64)
            discounts.append(Discounts.of(stats))
            counts.append(found.filter("chunk >= 0").withColumn("order", F.lit(order)))
        for turn in range(_TURNS):  # contexts are the largest table, so only a share of them is under way
            contexts = known().applyInArrow(_weigh(discounts, buckets, turn), CONTEXTS)
            weights.append(stored(contexts.groupBy("bucket").applyInArrow(_back_off, WEIGHTS), f"weights_{turn + 1}"))
    result = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    found = reduce(DataFrame.unionByName, weights).groupBy("chunk").applyInArrow(_combine, result)
    return found, discounts[0].total


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of those outside the held-out fold."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 7, 2)
    found, total = score(documents.withColumn("training", ~held_out), new_run_dir(spark, "language_model"))
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
