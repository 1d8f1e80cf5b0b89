"""Benchmark items in texts that are shorter than they are."""

from __future__ import annotations

from tremor.llm.decontamination import BenchmarkIndex, leaks, without_leaks


def test_a_shortened_item_alone_is_a_leak():
    for seed in range(20):
        words = [f"w{seed}x{i}" for i in range(40)]
        index = BenchmarkIndex([(7, " ".join(words))])
        found = index.matches(" ".join(words[:20] + words[21:]))
        assert [(m["item_id"], m["first_word"], m["end_word"]) for m in found] == [(7, 0, 39)]
        assert abs(found[0]["similarity"] - 31 / 36) < 1e-9
        assert index.matches(" ".join(words[:20])) == []


def test_dividing_the_benchmark_changes_no_match(spark):
    # Made-up items: all share a passage, which therefore weighs little.
    shared = " ".join(f"common{i}" for i in range(12))
    items = [(i, f"{shared} " + " ".join(f"own{i}x{j}" for j in range(20))) for i in range(6)] + [(6, None), (7, "")]
    around = " ".join(f"around{i}" for i in range(50))
    texts = [f"{around} {text} {around}" for _, text in items[:6]]
    texts += [f"{around} {text.replace('common5', 'other')} {around}" for _, text in items[:6]] + [None, "", around]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(tuple, leaks(documents, benchmark).collect()))
    assert {(d, i) for d, i, *_ in whole} >= {(d, d % 6) for d in range(12)}
    divided = sorted(map(tuple, leaks(documents, benchmark, items_per_pass=2).collect()))
    assert [row[:4] for row in divided] == [row[:4] for row in whole]
    assert all(abs(a[4] - b[4]) < 1e-12 for a, b in zip(divided, whole))
    kept = {r["doc_id"] for r in without_leaks(documents, benchmark, items_per_pass=2).collect()}
    assert kept == {12, 13, 14}
