"""The operators' building blocks against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tremor.llm import decontamination, extraction, packing, page_layouts, pii, quality, simhash, toxicity


def test_fingerprint_is_the_majority_of_shingle_hashes():
    texts = [b"", b" \n", b"One", b"one two three", b"A b\tC d e", b"x y " * 900]
    for text in texts:
        words = text.lower().split()
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        own = simhash.shingle_hashes(text, 3)
        assert int(simhash.majority(own, np.array([len(own)]))[0]) == want


def test_vantage_trees_find_every_link():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 60, dtype=np.uint64)
    flips = [sum((1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 4))), 0) & (2**64 - 1) for _ in range(3000)]
    near = np.array([int(centres[i % 60]) ^ f for i, f in enumerate(flips)], np.uint64)
    prints = np.unique(np.concatenate([near, rng.integers(0, 2**63, 3000, dtype=np.uint64)]))
    links = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    label = np.arange(len(prints))
    while True:
        new = np.array([label[row].min() for row in links])
        if np.array_equal(new, label):
            break
        label = new
    found = simhash.linked_groups(prints, 3)
    assert len(set(zip(label.tolist(), found.tolist()))) == len(set(label.tolist())) == len(set(found.tolist()))
    at, shard = simhash.shards(prints, simhash.vantage_tree(prints[::7], 3, 3), 3)
    held = np.zeros((len(prints), 15), bool)
    held[at, shard] = True
    a, b = np.nonzero(links)
    assert (held[a] & held[b]).any(1).all()


def test_segments_are_the_maximal_ones():
    rng = random.Random(5)
    for _ in range(200):
        scores = [rng.choice([-2.0, -1.0, -0.5, 1.0, 2.0]) for _ in range(rng.randint(0, 12))]

        def best(start, end):
            """The highest sum within a range, then the same left and right of it."""
            spans = [(sum(scores[a:b]), -(b - a), -a, a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
            top = max(spans, default=(0,))
            return best(start, top[3]) + [(top[3], top[4])] + best(top[4], end) if top[0] > 0 else []

        found = toxicity.segments(np.array(scores))
        assert sum(s for *_, s in found) == sum(sum(scores[a:b]) for a, b in best(0, len(scores)))
        assert all(s == sum(scores[a:b]) for a, b, s in found)


def test_strict_spans_follow_the_patterns():
    # Invented contact data for the test.
    text = "to a.b@c.example.com, 10.0.0.1.5 or 300.1.1.1, 4111 1111 1111 1111 +1 (555) 555-0100 x@y @z.com"
    good, _ = pii.strict_spans(text)
    assert [(s.kind, text[s.start : s.end]) for s in sorted(good)] == [
        ("email", "a.b@c.example.com"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 555-0100"),
    ]
    assert pii.luhn("79927398713") and not pii.luhn("79927398710")


def test_words_tokenize_like_whole_texts():
    words = packing.WordTokens(packing.word_tokenizer())
    texts = ["", "  Ein  Ölfaß, teuer.\n", "don't <|endoftext|> stop", "été ΣΟΦΟΣ İstanbul 12.5% a.,b ...", "日本 語　x\ty"]
    for text in texts:
        want = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.ids(text), "<u4").tolist() == want


def test_breeding_never_loses_a_piece():
    rng = random.Random(2)
    lengths = [rng.randint(300, 1100) for _ in range(200)]
    island = packing.Population(lengths, 2048, 1)
    island.seed()
    first = len(island.members[0][1])
    island.breed(0)
    bins = island.members[0][1]
    assert sorted(p for b in bins for p in b) == list(range(200))
    assert all(sum(lengths[p] for p in b) <= 2048 for b in bins) and len(bins) <= first


def test_leaks_are_found_in_edited_copies_only():
    item = " ".join(f"w{i}" for i in range(40))
    index = decontamination.BenchmarkIndex([(7, item), (8, None), (9, "")])
    edited = item.replace("w20 ", "other ")
    around = " ".join(f"x{i}" for i in range(300))
    assert [m["item_id"] for m in index.matches(f"{around} {edited.upper()} {around}")] == [7]
    assert index.matches(f"{around} {' '.join(item.split()[:20])} {around}") == []
    assert index.matches("") == []


def test_articles_are_found_in_unseen_layouts():
    model = extraction.fit(page_layouts.example_pages(300))
    wrong = total = 0
    for page, article in page_layouts.example_pages(100, seed=99):
        own = extraction.blocks(page)
        wrong += sum(kept != (b.text in article) for b, kept in zip(own, model.article(own)))
        total += len(own)
    assert wrong < 0.01 * total
    broken = "<nav><a href=x>menu</a></nav><article><h1>T &amp; U</h1><p>one<br>two<p>three&nbsp;four</p><script>var x='</p>'"
    own = extraction.blocks(broken)
    assert [b.text for b, kept in zip(own, model.article(own)) if kept] == ["T & U", "one two", "three four"]


def test_network_learns_marks_anywhere_in_a_text():
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(400):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randint(5, 120))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] += "###"
        texts.append(" ".join(words).encode())
        labels.append(float(i % 3 != 0))
    net = quality.train(texts[:300], np.array(labels[:300]))
    found = net.probability(net.strongest(texts[300:])) >= 0.5
    assert np.mean(found == np.array(labels[300:])) > 0.95
    long = b"abcde " * 60_000
    assert net.probability(net.strongest([long + b"x### " + long]))[0] < 0.5


def test_network_trains_on_empty_and_tiny_texts():
    texts = [b"abcdefghi"[:n] for n in range(10)] * 3
    net = quality.train(texts, np.array([float(len(t) > 4) for t in texts]))
    assert np.isfinite(net.probability(net.strongest(texts))).all()


def test_long_texts_take_part_in_training(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "train", lambda texts, labels: seen.append(sorted(map(len, texts))))
    sample = spark.createDataFrame([("", 1), ("a" * 30_000, 1), ("b" * 50_000, 0)], "text string, label int")
    quality.fit(sample)
    quality.fit(sample, max_bytes=40_000)
    quality.fit(sample.filter("length(text) > 40000"), max_bytes=10)
    assert seen == [[0, 30_000, 50_000], [0, 30_000], [50_000]]
