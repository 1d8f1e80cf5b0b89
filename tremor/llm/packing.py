"""Packing tokenized documents into sequences with a grouping genetic algorithm."""

from __future__ import annotations

import math
import os
import zlib
from array import array
from bisect import bisect_left, insort
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from tremor.llm.common import read, str_values

SEPARATOR = 0  # id that ends every document
_CELL = 4096  # pieces that are packed together
_ISLANDS = 2  # populations for each cell
_EPOCHS = 2  # rounds of breeding, with migration between them
_GENERATIONS = 20
_POPULATION = 6
_REMEMBERED = 500_000  # tokenized words a worker keeps at once

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: printable
    Latin-1 characters stand for themselves, the other bytes for 256 upwards."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokens(dict):
    """The ids of white-space separated words as little-endian 32-bit bytes.

    For byte-pair tokenizers that mark word ends, fold case and drop white
    space, a text's ids are those of its words one after another, so a word is
    tokenized once while it is remembered.  Plain Latin words, most of a text,
    go straight to the vocabulary's merges; all others through the tokenizer.
    """

    _END = b"\xff"  # marks a word's end; no UTF-8 text holds this byte

    def __init__(self, tokenizer_json: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        letters, ranks = _byte_letters(), {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            word = token.removesuffix("</w>")
            if all(c in letters for c in word):
                ranks[bytes(letters[c] for c in word) + self._END * (word != token)] = rank
        self.encode_piece = Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece

    def __missing__(self, word: str) -> bytes:
        stem = word[:-1] if word.endswith((",", ".")) else word
        latin = stem.isalpha() and (stem.isascii() or (max(stem) < "\u0250" and "\u0130" not in stem))
        if latin and stem is word and word.islower():
            ids = self.encode_piece(word.encode() + self._END)
            found = array("I", ids).tobytes()
        elif latin:
            found = self[stem.lower()] + (b"" if stem is word else self[word[-1]])
        else:
            found = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found

    def ids(self, text: str) -> bytes:
        if len(self) > _REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int) -> DataFrame:
    """Every document's tokens and a final separator, cut every `capacity` tokens.

    A null or empty text is one separator.  Returns where each piece starts in
    its document, its length and the CRC-32 of its ids, not the ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches):
        tokens = WordTokens(shared.value)
        end = np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = []
                part = batch.slice(at, 512)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), str_values(part.column("text"))):
                    ids = tokens.ids(text) + end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(bins: list[list[int]], pieces: list[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each of `pieces`, longest first, into the fullest bin that has room for it."""
    room = sorted((capacity - sum(lengths[p] for p in b), i) for i, b in enumerate(bins))
    for piece in sorted(pieces, key=lengths.__getitem__, reverse=True):
        at = bisect_left(room, (lengths[piece], -1))
        if at < len(room):
            left, i = room.pop(at)
            bins[i].append(piece)
        else:
            left, i = capacity, len(bins)
            bins.append([piece])
        insort(room, (left - lengths[piece], i))
    return bins


class Population:
    """Packings of one cell's pieces, bred by exchanging whole bins."""

    def __init__(self, lengths: list[int], capacity: int, seed: int):
        self.lengths, self.capacity = lengths, capacity
        self.random = np.random.default_rng(seed)
        self.members: list[tuple[float, list[list[int]]]] = []

    def fitness(self, bins: list[list[int]]) -> float:
        """The mean squared fill (Falkenauer): fewer bins, and among as many, fuller ones."""
        return sum((sum(self.lengths[p] for p in b) / self.capacity) ** 2 for b in bins) / max(1, len(bins))

    def add(self, bins: list[list[int]]) -> None:
        self.members.append((self.fitness(bins), bins))
        self.members.sort(key=lambda m: -m[0])
        del self.members[_POPULATION:]

    def seed(self) -> None:
        """Best fit by falling length, then variants with some bins filled at random first."""
        pieces = list(range(len(self.lengths)))
        self.add(best_fit([], pieces, self.lengths, self.capacity))
        while len(self.members) < _POPULATION:
            first = self.random.permutation(len(pieces))[: len(pieces) // 8].tolist()
            bins: list[list[int]] = []
            for p in first:
                best_fit(bins, [p], self.lengths, self.capacity) if len(bins) < 8 else bins.append([p])
            self.add(best_fit(bins, list(set(pieces).difference(first)), self.lengths, self.capacity))

    def cross(self, host: list[list[int]], donor: list[list[int]]) -> list[list[int]]:
        """`host` with a share of the donor's well-filled bins: bins that hold
        any of their pieces dissolve, and what that displaces is placed by best fit."""
        fill = np.array([sum(self.lengths[p] for p in b) for b in donor])
        good = np.flatnonzero(fill >= np.median(fill))
        given = [donor[i] for i in self.random.permutation(good)[: max(1, len(good) // 4)]]
        moved = set(chain.from_iterable(given))
        kept = [b for b in host if moved.isdisjoint(b)]
        # The emptiest kept bins dissolve too, so that displaced pieces meet new partners.
        kept.sort(key=lambda b: sum(self.lengths[p] for p in b))
        loose, kept = kept[: len(kept) // 20 + 1], kept[len(kept) // 20 + 1 :]
        bins = [list(b) for b in chain(given, kept)]
        placed = set(chain.from_iterable(bins))
        return best_fit(bins, [p for p in range(len(self.lengths)) if p not in placed], self.lengths, self.capacity)

    def breed(self, least: int) -> None:
        """Breed for some generations, or until `least` bins, the fewest possible, suffice."""
        for _ in range(_GENERATIONS):
            if len(self.members[0][1]) <= least:
                return
            a, b = self.random.choice(len(self.members), 2, replace=len(self.members) < 2)
            self.add(self.cross(self.members[a][1], self.members[b][1]))


def _number(bins: list[list[int]], n: int) -> list[int]:
    out = [0] * n
    for i, own in enumerate(bins):
        for p in own:
            out[p] = i
    return out


def _bins(numbers: list[int]) -> list[list[int]]:
    bins: list[list[int]] = [[] for _ in range(max(numbers, default=-1) + 1)]
    for p, i in enumerate(numbers):
        bins[i].append(p)
    return bins


def _evolve(capacity: int, epoch: int):
    """Breed each island for one epoch, from its own elite and the neighbour's."""

    def run(batches):
        for batch in batches:
            found, scores = [], []
            for row in batch.to_pylist():
                lengths = row["lengths"]
                island = Population(lengths, capacity, (row["cell"] * _ISLANDS + row["island"]) * _EPOCHS + epoch)
                island.seed()
                for elite in (row["bins"], row["guest"]):
                    if elite:
                        island.add(_bins(elite))
                island.breed(-(-sum(lengths) // capacity))
                scores.append(island.members[0][0])
                found.append(_number(island.members[0][1], len(lengths)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("cell"), batch.column("island"), batch.column("lengths"), pa.array(found, pa.list_(pa.int32())), pa.array(scores, pa.float64())],
                ["cell", "island", "lengths", "bins", "score"],
            )

    return run


def pack(documents: DataFrame, tokenizer_json: str, capacity: int = 2048) -> DataFrame:
    """Place every document's tokens into as few sequences of `capacity` as possible.

    Only documents longer than a sequence are cut.  Returns one row per piece
    with its `sequence_id` and its `offset` there; the pieces of a sequence
    follow one another without gaps.  Repeated rows are packed as often as they
    occur; an empty table gives an empty result.

    Pieces are dealt at random into cells of a fixed expected size, whose
    number grows with the data.  Each cell is packed by several islands of a
    grouping genetic algorithm; between epochs every island receives its
    neighbour's best packing.
    """
    pieces = token_pieces(documents, tokenizer_json, capacity)
    pieces = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    cells = max(1, math.ceil(pieces.count() / _CELL))
    info = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    dealt = (
        pieces.groupBy(F.pmod(F.xxhash64("_row"), F.lit(cells)).alias("cell"))
        .agg(F.array_sort(F.collect_list(info)).alias("pieces"))
        .checkpoint()
    )
    state = "cell long, island int, lengths array<long>, bins array<int>, score double"
    nothing = F.lit(None).cast("array<int>")
    islands = dealt.select(
        "cell",
        F.explode(F.sequence(F.lit(0), F.lit(_ISLANDS - 1))).alias("island"),
        F.col("pieces.length").alias("lengths"),
        nothing.alias("bins"),
        nothing.alias("guest"),
    ).repartition(cells * _ISLANDS if cells < 1000 else cells, "cell", "island")
    for epoch in range(_EPOCHS):
        bred = islands.mapInArrow(_evolve(capacity, epoch), state).checkpoint()
        neighbour = bred.select("cell", F.pmod(F.col("island") + 1, F.lit(_ISLANDS)).alias("island"), F.col("bins").alias("guest"))
        islands = bred.drop("score").join(neighbour, ["cell", "island"])
    best = bred.groupBy("cell").agg(F.max_by("bins", F.struct("score", -F.col("island"))).alias("bins"))
    placed = dealt.join(best, "cell").select("cell", F.inline(F.arrays_zip("pieces", "bins"))).select("cell", "bins", "pieces.*")
    return _with_offsets(placed)


def _with_offsets(placed: DataFrame) -> DataFrame:
    """Lay the pieces of every bin one after another."""
    item = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    sequences = placed.groupBy("cell", "bins").agg(F.array_sort(F.collect_list(item)).alias("own"))
    offsets = F.transform(
        "own",
        lambda x, i: F.struct(
            x.alias("p"),
            F.aggregate(F.slice("own", 1, i), F.lit(0).cast("long"), lambda total, y: total + y["length"]).alias("offset"),
        ),
    )
    sequence = F.shiftleft(F.col("cell"), 32) + F.col("bins")
    return sequences.select(sequence.alias("sequence_id"), F.inline(offsets)).select("p.*", "sequence_id", "offset")


def word_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file for packing, from `folder` or the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read(spark, data_dir, "documents"), word_tokenizer())
