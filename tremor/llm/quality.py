"""Document quality: a byte-level convolutional network written in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.llm.common import in_fold, labelled_sample, read, utf8_values

GOOD_AT = 0.5
_STEP = 4  # bytes between chunks
_CHUNK = 2 * _STEP  # bytes a filter sees, so that chunks overlap by half
_WIDTH = 8  # numbers that stand for a byte
_FILTERS = 32
_SEGMENT = 2**17  # bytes convolved at once


@dataclass
class QualityNetwork:
    """Byte vectors, filters over chunks of eight bytes, and the weights that
    combine each filter's strongest response into one probability."""

    embedding: np.ndarray  # (256, _WIDTH)
    filters: np.ndarray  # (_CHUNK * _WIDTH, _FILTERS)
    shift: np.ndarray  # (_FILTERS,)
    combine: np.ndarray  # (_FILTERS + 1,), the last is the intercept

    @classmethod
    def new(cls, seed: int = 0) -> "QualityNetwork":
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(
            draw(256, _WIDTH, scale=0.5),
            draw(_CHUNK * _WIDTH, _FILTERS, scale=(_CHUNK * _WIDTH) ** -0.5),
            np.zeros(_FILTERS, np.float32),
            draw(_FILTERS + 1, scale=0.1),
        )

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Every filter's response to every chunk of `data`, whose length is a
        multiple of the step.  A chunk is two steps, so each step is multiplied
        once with either half of the filters and the halves are added."""
        steps = self.embedding[data].reshape(-1, _STEP * _WIDTH)
        half = _STEP * _WIDTH
        return steps[:-1] @ self.filters[:half] + steps[1:] @ self.filters[half:] + self.shift

    def strongest(self, texts: list[bytes], places: bool = False):
        """Each filter's strongest response to each whole text, at least zero;
        with `places`, also the byte at which its chunk starts."""
        pooled = np.zeros((len(texts), _FILTERS), np.float32)
        where = np.zeros((len(texts), _FILTERS), np.int64)
        for i, data in enumerate(map(padded, texts)):
            for at in range(0, len(data) - _STEP, _SEGMENT):
                found = self.responses(data[at : at + _SEGMENT + _STEP])
                if places:
                    best = found.argmax(0)
                    top = found[best, np.arange(_FILTERS)]
                    where[i] = np.where(top > pooled[i], at + _STEP * best, where[i])
                    np.maximum(pooled[i], top, out=pooled[i])
                else:
                    np.maximum(pooled[i], found.max(0), out=pooled[i])
        return (pooled, where) if places else pooled

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        raw = pooled @ self.combine[:-1] + self.combine[-1]
        return 1 / (1 + np.exp(-np.clip(raw.astype(np.float64), -30, 30)))


def padded(text: bytes) -> np.ndarray:
    """The text's bytes, filled up with zeros to whole steps and one step more:
    at least one chunk, even for an empty text."""
    return np.frombuffer(text + bytes(_STEP + -len(text) % _STEP if text else _CHUNK), np.uint8)


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 10, batch: int = 64, rate: float = 0.01) -> QualityNetwork:
    """Fit a network to whole labelled texts with Adam.

    Only a filter's strongest chunk carries its gradient, so a step back
    touches one chunk per text and filter.  The rarer class weighs as much as
    the other in the loss's gradient up to a factor of three.
    """
    net, rng = QualityNetwork.new(), np.random.default_rng(1)
    parts = [net.embedding, net.filters, net.shift, net.combine]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    share = np.clip(labels.mean(), 0.25, 0.75)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    data, step = list(map(padded, texts)), 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            own = order[at : at + batch]
            pooled, where = net.strongest([texts[i] for i in own], places=True)
            error = ((net.probability(pooled) - labels[own]) * weight[own] / len(own)).astype(np.float32)
            back = error[:, None] * net.combine[:-1] * (pooled > 0)
            chunk = np.stack([data[i][w[:, None] + np.arange(_CHUNK)] for i, w in zip(own, where)])
            seen = net.embedding[chunk].reshape(len(own), _FILTERS, -1)
            by_byte = (back[:, :, None] * net.filters.T).reshape(-1, _WIDTH)
            to_bytes = np.zeros_like(net.embedding)
            np.add.at(to_bytes, chunk.ravel(), by_byte)
            slopes = [
                to_bytes,
                np.einsum("bf,bfk->kf", back, seen),
                back.sum(0),
                np.append(error @ pooled, error.sum()).astype(np.float32) + 1e-4 * net.combine,
            ]
            step += 1
            pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for part, slope, a, b in zip(parts, slopes, first, second):
                a += 0.1 * (slope - a)
                b += 0.001 * (slope**2 - b)
                part -= pace * a / (np.sqrt(b) + 1e-8)
    return net


def fit(sample: DataFrame, max_bytes: int = 64 * 1024 * 1024) -> QualityNetwork:
    """Train on a bounded sample of labelled documents (`text`, `label`).

    The sample's shortest texts take part, whole, for as long as they fit into
    `max_bytes` together; one text always does.  An empty sample gives an
    untrained network."""
    size = F.octet_length("text")
    order = Window.orderBy(size, F.xxhash64("text"), "label").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(size).over(order)
    fitting = sample.withColumn("_fits", (total <= max_bytes) | (total == size)).filter("_fits")
    rows = fitting.select("text", "label").orderBy(F.xxhash64("text")).toPandas()
    return train([t.encode() for t in rows["text"]], rows["label"].to_numpy(np.float64)) if len(rows) else QualityNetwork.new()


def quality(text: Column, net: QualityNetwork) -> Column:
    """Probability that a text is of good quality.  Null and empty texts are
    scored like any other, by the network's answer to no bytes."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = [utf8_values(texts.slice(at, 512)) for at in range(0, len(texts), 512)]
        return pa.array(np.concatenate([net.probability(net.strongest(t)) for t in slices] or [np.empty(0)]))

    return score(text)


def quality_scores(spark: SparkSession, data_dir: str, max_rows: int = 4_000) -> DataFrame:
    """Quality of every document, learned from at most `max_rows` labelled ones
    outside the held-out fold."""
    documents = read(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    net = fit(labelled_sample(documents, read(spark, data_dir, "labels"), "quality", held_out, max_rows))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_AT).cast("int"))
