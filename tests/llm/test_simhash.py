"""Near-duplicate components against a plain search, and the row that each group keeps."""

from __future__ import annotations

import random

from tremor.llm import chat, simhash


def test_components_equal_a_plain_search(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(40)]
    for text in texts[:25]:  # near copies, and near copies of those
        for _ in range(3):
            changed = text.split()
            changed[rng.randrange(120)] = "changed"
            text = " ".join(changed)
            texts.append(text)
    texts += [None, "", " ", texts[0]]
    rows = list(enumerate(texts))
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {r["doc_id"]: r["fingerprint"] & (2**64 - 1) for r in found}
    component = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in component:
            least = min(component[b] for b in component if (prints[a] ^ prints[b]).bit_count() <= 3)
            if least < component[a]:
                component[a], changed = least, True
    assert {r["doc_id"]: r["component_id"] for r in found} == component
    assert 40 < len(set(component.values())) < len(rows) - 3


def test_unrelated_texts_under_one_id_all_stay(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(10_000)}" for _ in range(80)) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (None, texts[0]), (None, texts[2]), (None, texts[2]), (3, texts[3])]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, texts[0]), (1, texts[1]), (None, texts[2]), (3, texts[3])]))


def test_long_dialogues_can_stay_whole(spark):
    # Made-up chat turns.
    turns = spark.createDataFrame([(1, i, "ab"[i % 2], "word " * 20) for i in range(30)], "conv_id long, turn long, role string, text string")
    assert chat.perspectives(turns, max_chars=500).count() > 2
    whole = chat.perspectives(turns, max_chars=None).collect()
    assert [(r["part"], r["n_messages"]) for r in whole] == [(0, 30), (0, 30)]
    for view in whole:
        own = [view["text"][s["start"] : s["end"]] for s in view["trained_spans"]]
        assert own == ["word " * 20 + "\n"] * 15
