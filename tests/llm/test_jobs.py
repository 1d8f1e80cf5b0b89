"""Every job over small tables with null, empty, repeated and very long rows, and over empty tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tremor.llm import chat, decontamination, extraction, language_model, neighbours, packing, pii, quality, simhash, toxicity
from tremor.session import new_run_dir

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, label string, row string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def odd_rows() -> dict[str, list[tuple]]:
    """Made-up rows: prose of random words, some with insults, leaks or contact data."""
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    item = prose(30)
    docs = [[i, prose(60)] for i in range(120)]
    for i in range(0, 60, 3):
        docs[i][1] += " nastyword and nastyword " + prose(5)
    docs[100][1] += f" {item} {prose(20)}"
    docs[101][1] += " mail me@example.com now"
    docs += [[120, None], [121, ""], [122, " \n"], [123, prose(30_000)], [124, docs[1][1]], [1, docs[1][1]], [None, "no id"]]
    return {
        "documents": [(i, t, None, "s", len(t or ""), None, "x") for i, t in docs],
        "labels": [(i, int(i % 4 > 0), int(i < 60 and i % 3 == 0)) for i in range(120)] + [(1, None, None), (None, 1, 1)],
        "benchmark": [(1, item), (2, None), (3, ""), (4, "two words")],
        "embeddings": [(i, [rng.random() - 0.5 for _ in range(6)], 0) for i in range(300)]
        + [(300, None, 0), (301, [1.0, None], 0), (302, [float("nan")] * 6, 0), (400, [0.1] * 6, None), (401, [0.1] * 6, None)],
        "pages": [(1, "u", "<article><p>Some text here.</p></article>"), (2, None, None), (3, "u", ""), (3, "u", "<p")],
        "conversations": [(1, 0, "system", "s"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 2, "bob", None), (2, 0, None, "?"), (None, 0, "ann", "x")],
    }


@pytest.fixture(scope="module")
def odd_dir(spark):
    folder = new_run_dir(spark, "odd_rows")
    for name, rows in odd_rows().items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = new_run_dir(spark, "empty_tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


JOBS = [
    (neighbours.nearest_embeddings, None),
    (quality.quality_scores, 127),
    (language_model.language_model_scores, 127),
    (toxicity.toxicity_scores, 127),
    (chat.speaker_perspectives, 4),
    (decontamination.benchmark_leaks, None),
    (packing.packed_documents, None),
    (pii.personal_data_spans, 127),
    (extraction.article_texts, 4),
    (simhash.simhash_components, 127),
]


@pytest.mark.parametrize("job, rows", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_odd_rows_and_empty_tables(spark, odd_dir, empty_dir, job, rows):
    found = job(spark, odd_dir).toPandas()
    assert len(found) == rows if rows else len(found)
    if "score" in found and job is not neighbours.nearest_embeddings:
        assert np.isfinite(found["score"].astype(float)).all()
    assert job(spark, empty_dir).count() == 0


def test_pipeline_keeps_clean_documents(spark, odd_dir, empty_dir):
    packed = corpus_pipeline.run(spark, odd_dir).toPandas()
    kept = set(packed["doc_id"].dropna())
    assert 1 in kept and not kept & {100, 124} and len(kept) > 90
    assert corpus_pipeline.run(spark, empty_dir).count() == 0


def test_nearest_equals_brute_force(spark, odd_dir):
    rows = {i: v for i, v, _ in odd_rows()["embeddings"] if v and all(x is not None and x == x for x in v)}
    data = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int) for i, v in rows.items()}
    want = []
    for q in (i for i in data if i % 100 == 0):
        best = sorted((-int(data[q] @ v), i) for i, v in data.items() if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    found = neighbours.nearest_embeddings(spark, odd_dir).collect()
    assert sorted(map(tuple, found)) == sorted(want)


class PlainKatz:
    """The language model over plain dictionaries."""

    def __init__(self, texts):
        self.counts, self.after = [Counter(), Counter(), Counter()], defaultdict(set)
        for words in texts:
            padded = [None, None, *words]
            for i in range(2, len(padded)):
                for n in range(3):
                    self.counts[n][tuple(padded[i - n : i + 1])] += 1
                    self.after[tuple(padded[i - n : i])].add(padded[i])
        stats = []
        for counts in self.counts:
            times = Counter(counts.values())
            stats.append([sum(counts.values()), len(counts), *(times[r] for r in range(language_model.DISCOUNTED + 2))])
        self.discounts = [language_model.Discounts.of(np.array(s)) for s in stats]

    def chance(self, context, word):
        n = len(context)
        seen = self.after[context]
        worth = lambda w: float(self.discounts[n].worth(np.array(self.counts[n][*context, w])))
        total = sum(self.counts[n][*context, w] for w in seen)
        if word in seen:
            return worth(word) / total
        if not n:
            return self.discounts[0].unseen
        if not seen:
            return self.chance(context[1:], word)
        left = 1 - sum(map(worth, seen)) / total
        return left / (1 - sum(self.chance(context[1:], w) for w in seen)) * self.chance(context[1:], word)


def test_katz_probabilities_sum_to_one(spark):
    """Rare words, pairs and triples all count, and every context's chances add up."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(40)], k=rng.randint(0, 30))) for _ in range(150)]
    texts += ["w1 w2 never", "W3 w3 w3 w1"]
    rows = [(i, t, i % 5 > 0 and i < 150) for i, t in enumerate(texts)]
    found, total = language_model.score(
        spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(4), new_run_dir(spark, "katz")
    )
    tokens = [[*t.lower().split(), " "] for t in texts]
    plain = PlainKatz([t for t, (_, _, training) in zip(tokens, rows) if training])
    vocabulary = [w for (w,) in plain.counts[0]]
    for context in list(plain.after):
        assert abs(sum(plain.chance(context, w) for w in [*vocabulary, "never"]) - 1) < 1e-9
    assert total == sum(plain.counts[0].values())
    rows_found = {r.doc_id: r for r in found.collect()}
    scores = {i: r.score for i, r in rows_found.items()}
    counts, size = {w: c for (w,), c in plain.counts[0].items()}, total + len(vocabulary) + 1
    for i, own in enumerate(tokens):
        base = sum(np.log10((counts.get(w, 0) + 1) / size) for w in own)
        assert (rows_found[i].n_tokens, rows_found[i].n_known) == (len(own), sum(w in counts for w in own))
        assert abs(rows_found[i].base_score - base) < 1e-9
    for i, own in enumerate(tokens):
        padded = [None, None, *own]
        want = sum(np.log10(plain.chance(tuple(padded[j - 2 : j]), padded[j])) for j in range(2, len(padded)))
        assert abs(scores[i] - want) < 1e-6


def test_held_out_toxicity(spark, sf001):
    """Learned scores separate the held-out fold of the stored sample."""
    found = toxicity.toxicity_scores(spark, sf001).filter("held_out")
    judged = found.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    means = {r.toxic: r.m for r in judged.groupBy("toxic").agg(F.avg("score").alias("m")).collect()}
    assert means[1] > means[0] + 0.2
