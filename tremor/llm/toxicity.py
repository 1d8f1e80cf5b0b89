"""Toxic passages: maximum-scoring segments over token log-odds, judged by extreme values."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.common import in_fold, labelled_sample, read, str_values

TOXIC_AT = 0.3  # score from which a document counts as toxic
_EDGES = re.compile(r"^[^\w]+|[^\w]+$")
_STEMS = (4, 5, 6)  # leading characters that stand for a word's stem
_DRIFT = 0.5  # what a token without evidence takes from a passage
_CERTAIN = 10.0  # evidence beyond this changes no probability
_REMEMBERED = 200_000  # token scores a worker keeps at once

PASSAGES = "struct<score: double, passages: array<struct<first_word: int, end_word: int, score: double>>>"


def pieces(token: str) -> list[str]:
    """The units that carry evidence for a token: the word in lower case
    without surrounding punctuation, and its stems (marked by a final `*`)."""
    word = _EDGES.sub("", token.lower())
    return [word, *(f"{word[:n]}*" for n in _STEMS if len(word) > n)] if word else []


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of `scores` as (start, end, sum), found in
    one pass (Ruzzo and Tompa): no segment can grow or shrink to a higher sum,
    and they do not overlap."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum through
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = i, i + 1, total[i], total[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= high:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        found.append((start, end, low, high))
    return [(start, end, high - low) for start, end, low, high in found]


@dataclass
class ToxicityModel:
    """Token log-odds and what they are worth.

    `weights` holds a bounded number of pieces.  `decay` is the rate at which
    chance segment sums die out in clean text (the Karlin-Altschul lambda), and
    `intercept`, `slope` turn a document's summed excess over chance into a
    probability.
    """

    weights: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    intercept: float = -2.0
    slope: float = 1.0

    def token_score(self, token: str) -> float:
        best = max((self.weights.get(p, 0.0) for p in pieces(token)), default=0.0)
        return best - _DRIFT

    def passages(self, text: str, memory: dict[str, float]) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's evidence, and its significant passages.  A segment's
        excess is its scaled sum less the log of the text's length, as the
        largest of more chance segments is higher."""
        tokens = text.split()
        if len(memory) > _REMEMBERED:
            memory.clear()
        scores = np.array([memory[t] if t in memory else memory.setdefault(t, self.token_score(t)) for t in tokens])
        if not len(scores) or scores.max() <= 0:
            return -_CERTAIN, []
        chance = np.log(len(tokens) + 1.0)
        found = [(a, b, self.decay * s - chance) for a, b, s in segments(scores)]
        significant = [x for x in found if x[2] > 0]
        return sum(x[2] for x in significant) or max(x[2] for x in found), significant

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.intercept - self.slope * np.clip(evidence, -_CERTAIN, _CERTAIN)))


def _count_pieces(batches):
    for batch in batches:
        tokens = Counter(), Counter()
        for text, label in zip(str_values(batch.column("text")), batch.column("label").to_pylist()):
            tokens[label].update(set(text.split()))
        counts = Counter(), Counter()
        for label in (0, 1):
            for token, n in tokens[label].items():
                for piece in pieces(token):
                    counts[label][piece] += n
        found = list(counts[0] | counts[1])
        columns = [pa.array(found, pa.string()), *(pa.array([c[p] for p in found], pa.int64()) for c in counts)]
        yield pa.RecordBatch.from_arrays(columns, ["piece", "clean", "toxic"])


def log_odds(
    sample: DataFrame, prior: float = 0.1, significance: float = 4.0, least: float = 3.0, max_pieces: int = 50_000
) -> DataFrame:
    """Pieces that mark toxic documents, with their log-odds.

    A piece's share of each class is smoothed by a Dirichlet prior that follows
    the piece's share of both; its log-odds count if they exceed `significance`
    standard errors.  At most `max_pieces` of the surest are kept, which bounds
    the model.
    """
    counts = sample.mapInArrow(_count_pieces, "piece string, clean long, toxic long")
    counts = counts.groupBy("piece").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    docs, toxic_docs = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = prior * (F.col("clean") + F.col("toxic")) / max(docs, 1)
    in_toxic = (F.col("toxic") + share) / (toxic_docs + prior)
    in_clean = (F.col("clean") + share) / (docs - toxic_docs + prior)
    odds = F.log(in_toxic / in_clean)
    error = F.sqrt(1 / (F.col("toxic") + share) + 1 / (F.col("clean") + share + 0.5))
    return (
        counts.filter("toxic >= 3")
        .select("piece", F.least(odds, F.lit(8.0)).alias("odds"), (odds / error).alias("sure"))
        .filter((F.col("sure") > significance) & (F.col("odds") >= least))
        .orderBy(F.desc("sure"), "piece")
        .limit(max_pieces)
    )


def _decay(values: np.ndarray, counts: np.ndarray) -> float:
    """The positive root of sum(p * exp(x * value)) = 1: how fast chance segment sums die out."""
    share = counts / counts.sum()
    low, high = 0.0, 8.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if np.sum(share * np.exp(mid * values)) < 1 else (low, mid)
    return max(low, 0.05)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a ridge logistic regression, by Newton's method."""
    design, w = np.column_stack([np.ones(len(x)), np.clip(x, -_CERTAIN, _CERTAIN)]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ w))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        w += np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * w)
    return float(w[0]), float(max(w[1], 0))


def fit(sample: DataFrame) -> ToxicityModel:
    """Learn a model from a bounded sample of labelled documents (`text`, `label`).

    Two thirds of it give the log-odds; the rest, which those have not seen,
    give the chance behaviour of clean text and the calibration.  A sample
    without both classes gives a model that calls nothing toxic.
    """
    sample = sample.withColumn("_part", F.pmod(F.xxhash64("text"), F.lit(3))).checkpoint()
    seen, unseen = sample.filter("_part < 2").select("text", "label"), sample.filter("_part = 2")
    model = ToxicityModel({r.piece: r.odds for r in log_odds(seen).collect()})

    def token_scores(batches):
        for batch in batches:
            for text in str_values(batch.column("text")):
                scores, counts = np.unique(np.round([model.token_score(t) for t in text.split()], 1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(scores, pa.float64()), pa.array(counts)], ["score", "n"])

    clean = unseen.filter("label = 0").select("text").mapInArrow(token_scores, "score double, n long")
    clean = clean.groupBy("score").agg(F.sum("n").alias("n")).toPandas()
    if clean.empty:
        return model
    # One pseudo-token at the highest weight keeps the rate finite if clean text has no toxic token at all.
    top = max(model.weights.values(), default=1.0)
    model.decay = _decay(np.append(clean["score"], top), np.append(clean["n"], 1.0))

    def evidence(batches):
        memory = {}
        for batch in batches:
            found = [model.passages(t, memory)[0] for t in str_values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column("label")], ["x", "label"])

    judged = unseen.select("text", "label").mapInArrow(evidence, "x double, label int").toPandas()
    if judged["label"].nunique() == 2:
        model.intercept, model.slope = _logistic(judged["x"].to_numpy(), judged["label"].to_numpy())
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, with its significant passages as word
    ranges.  Null and blank texts have no passage and the lowest score."""

    memory: dict[str, float] = {}

    @F.arrow_udf(PASSAGES)
    def judge(texts: pa.Array) -> pa.Array:
        found = [model.passages(t, memory) for at in range(0, len(texts), 512) for t in str_values(texts.slice(at, 512))]
        scores = model.probability(np.array([x for x, _ in found]))
        passages = [[{"first_word": a, "end_word": b, "score": s} for a, b, s in p] for _, p in found]
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(passages, kind)], ["score", "passages"])

    return judge(text)


def learned(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> ToxicityModel:
    """A model from at most `max_rows` labelled documents outside the held-out fold."""
    return fit(labelled_sample(documents, labels, "toxic", in_fold("doc_id", 4, 2), max_rows))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with its toxic passages."""
    documents = read(spark, data_dir, "documents")
    model = learned(documents, read(spark, data_dir, "labels"))
    judged = documents.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), toxicity(F.col("text"), model).alias("t"))
    return judged.select(
        "doc_id",
        "held_out",
        "t.score",
        (F.col("t.score") >= TOXIC_AT).cast("int").alias("predicted"),
        "t.passages",
    )


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """`documents` without those whose score reaches the threshold."""
    return documents.filter(toxicity(F.col("text"), model)["score"] < TOXIC_AT)
