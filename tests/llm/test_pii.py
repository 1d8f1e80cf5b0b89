"""Disguised addresses in texts without any other personal data."""

from __future__ import annotations

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from tremor.llm import boosting, pii


def test_disguised_addresses_are_found(spark):
    # Invented addresses and prose for the test.
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 8)))
    texts = [f"{word()} {word()} {word()}@{word()}.{rng.choice(['com', 'co.uk', 'org'])} {word()}" for _ in range(300)]
    texts += [f"{word()} {word()} jane @ example.com {word()}" for _ in range(300)]
    model = pii.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    for address in ("jane @ example.com", "jane(at)example.org", "jane [at] example [dot] com"):
        assert pii._redact(f"write to me, {address} or call", model).count("[email]") == 1, address
        assert "example" not in pii._redact(f"write to me, {address} or call", model)
    assert pii._redact("see you @ home. Then we talk", model) == "see you @ home. Then we talk"


def test_every_document_is_learned_from(spark):
    # Invented addresses, all in texts with large hashes, among many texts without any.
    place = F.xxhash64("text")
    mail = spark.range(4_000).select(F.concat(F.lit("mail ann"), "id", F.lit("@b"), "id", F.lit(".org now")).alias("text"))
    plain = spark.range(21_000).select(F.concat(F.lit("nothing to see in "), "id").alias("text"))
    model = pii.fit(mail.orderBy(place.desc()).limit(40).unionByName(plain))
    assert pii._redact("write to jane(at)example.org today", model) == "write to [email] today"


def test_trees_are_the_same_wherever_the_sums_are_made(spark, monkeypatch):
    rng = random.Random(3)
    rows = [([float(rng.randint(0, 9)) for _ in range(3)], rng.randint(1, 5)) for _ in range(300)]
    rows = [(x, int(x[0] > 4 or x[1] == 2), n) for x, n in rows]
    examples = spark.createDataFrame(rows, "features array<double>, label int, n long").repartition(3)
    few = boosting.BoostedTrees(rounds=4).fit(examples)
    monkeypatch.setattr(boosting, "_FEW", 0)
    many = boosting.BoostedTrees(rounds=4).fit(examples)
    x = np.array([r[0] for r in rows])
    assert np.allclose(few.probability(x), many.probability(x))
    assert ((few.probability(x) > 0.5) == [r[1] for r in rows]).mean() > 0.95


# The plain patterns of strict matches.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    digits = lambda t: re.sub("[^0-9]", "", t)
    good = {
        "email": lambda t: True,
        "ip": lambda t: all(int(part) <= 255 for part in t.split(".")),
        "card": lambda t: 12 <= len(digits(t)) <= 19 and pii.luhn(digits(t)),
        "phone": lambda t: 9 <= len(digits(t)) <= 15,
    }
    return [(*m.span(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if good[kind](m[0])]


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(6)
    parts = ["a", "B_", "9", "25", "255", "0004", "4111 1111 1111 1111", ".", ".", "@", "@", "-", "+", " ", "(", ")", "é", "x.y@z.com", "10.0.0.1"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert sorted(pii.strict_spans(text)[0]) == sorted(plain_spans(text)), text


def test_long_runs_take_linear_time(spark):
    # Made-up texts in which every character could begin a match.
    size = 1_000_000
    texts = ["7" * size, "a" * size + "@", "a@" * (size // 2), "1.2." * (size // 4), "+1 (555) 555-0100 " * (size // 18)]
    texts += ["12 " * (size // 30), "+1" + "(" * size, "0" * 5_000 + "1.1.1.1 " + "9" * 5_000 + ".1.1.1"]
    model = pii.fit(spark.createDataFrame([("mail a@b.org or +1 555 555 0100 now 1234567",)] * 40, "text string"))
    for text in texts:
        started = time.time()
        found = model.spans(text)
        assert time.time() - started < 30, text[:20]
    assert [text[s.start : s.end] for s, strict in found if strict] == ["0" * 5_000 + "1.1.1.1"]
