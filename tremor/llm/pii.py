"""Personal data: strict patterns, and boosted trees over the candidates they miss."""

from __future__ import annotations

import re
import string
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.boosting import BoostedTrees, matrix
from tremor.llm.common import read, str_values

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean>>"

_NAME = frozenset(string.ascii_letters + string.digits + "._%+-")  # what stands before an address's @
_AT_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_RUN = re.compile(r"[+(]?[0-9](?:[\x20().0-9-]{0,3}[0-9])+")
_GROUP = re.compile(r"[0-9]+")
_HIDDEN_AT = re.compile(r"@|\(at\)|\[at\]")
_HIDDEN_HOST = re.compile(r" ?[A-Za-z0-9-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]+)+")

# What stands for "@" and for each dot in a disguised address, and in text that only looks like one.
_DISGUISES = [(" @ ", "."), (" @ ", " . "), ("(at)", "."), ("[at]", "."), (" (at) ", " (dot) "), (" [at] ", " [dot] ")]
_SENTENCE_ENDS = [(" @ ", ". "), ("@", ". "), (" (at) ", ". ")]

_STEPS = 10_000  # of probability, between which thresholds lie
_ROWS_PER_TASK = 20_000  # different rows of features that one task learns from, where there are cores enough


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def _digits(text: str) -> str:
    return "".join(_GROUP.findall(text))


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


class _Held:
    """Spans to look others up in, in logarithmic time."""

    def __init__(self, spans: list[Span]):
        ordered = sorted(spans)
        self.starts = [s.start for s in ordered]
        self.reach = list(accumulate((s.end for s in ordered), max))

    def contains(self, span: Span) -> bool:
        """Whether one of the spans holds all of `span`."""
        before = bisect_right(self.starts, span.start)
        return before > 0 and self.reach[before - 1] >= span.end

    def overlaps(self, span: Span) -> bool:
        before = bisect_left(self.starts, span.end)
        return before > 0 and self.reach[before - 1] > span.start


def _addresses(text: str) -> Iterator[Span]:
    """Matches of `[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+`, looked for from each @."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = _name_start(text, at, end)
        host = _AT_HOST.match(text, at) if start < at else None
        if host:
            end = host.end()
            yield Span(start, end, "email")
        at = text.find("@", max(at + 1, end))


def _name_start(text: str, at: int, least: int) -> int:
    while at > least and text[at - 1] in _NAME:
        at -= 1
    return at


def _dotted_quads(text: str) -> Iterator[Span]:
    """Matches of four numbers joined by dots: every chain of numbers, cut from its start."""
    for quads in _DOTTED.finditer(text):
        if quads[0].count(".") >= 3:
            groups = [g.span() for g in _GROUP.finditer(text, *quads.span())]
            for i in range(0, len(groups) - 3, 4):
                yield Span(groups[i][0], groups[i + 3][1], "ip")


def _strict(kind: str, text: str) -> bool:
    if kind == "ip":
        parts = [part.lstrip("0") for part in text.split(".")]
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    if kind == "card":
        digits = _digits(text)
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(_digits(text)) <= 15


def strict_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The matches of each kind's pattern that pass its check, and those that fail
    it and are not part of a good one."""
    found = list(_addresses(text))
    if _DIGIT.search(text):
        found += _dotted_quads(text)
        found += [Span(*m.span(), "card") for m in _CARD.finditer(text)]
        found += [Span(*m.span(), "phone") for m in _PHONE.finditer(text)]
    good, bad = [], []
    for span in found:
        (good if _strict(span.kind, text[span.start : span.end]) else bad).append(span)
    held = _Held(good)
    return good, [b for b in bad if not held.contains(b)]


def candidates(text: str) -> Iterator[Span]:
    """Spans that might be personal data, overlapping and of any kind: every
    series of digit groups with 7 to 19 digits inside a run of digits and
    phone punctuation that touches no letter, and addresses with a disguised @ or dot."""
    if _DIGIT.search(text):
        for run in _RUN.finditer(text):
            groups = [m.span() for m in _GROUP.finditer(text, *run.span())]
            for i, (start, _) in enumerate(groups):
                digits = 0
                for first, end in groups[i : i + 8]:
                    digits += end - first
                    if digits > 19:
                        break
                    plus = start > 0 and text[start - 1] == "+"
                    joined = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
                    if digits >= 7 and not joined:
                        yield Span(start - plus, end, "phone")
                        if digits >= 12 and not plus:
                            yield Span(start, end, "card")
    end = 0
    for at in _HIDDEN_AT.finditer(text) if "@" in text or "(at)" in text or "[at]" in text else ():
        name_end = at.start() - (text[max(end, at.start() - 1) : at.start()] == " ")
        start = _name_start(text, name_end, end)
        host = _HIDDEN_HOST.match(text, at.end()) if end <= start < name_end else None
        if host:
            end = host.end()
            yield Span(start, end, "email")


def features(text: str, span: Span) -> list[float]:
    """A candidate's format and its surroundings as numbers."""
    own = text[span.start : span.end]
    groups = [len(g) for g in _GROUP.findall(own)] or [0]
    digits = _digits(own)
    before, after = text[max(0, span.start - 1) : span.start], text[span.end : span.end + 1]
    near = text[max(0, span.start - 3) : span.start] + text[span.end : span.end + 3]
    return [
        KINDS.index(span.kind), len(digits), len(groups), groups[0], groups[-1], max(groups), min(groups),
        own.startswith("+"), own.count("("), own.count(")") - own.count("("), own.count("-"), own.count(" "), own.count("."),
        bool(digits) and luhn(digits), own.count("@"), before in "\"'=#/_", after in "-.()",
        sum(c.isdigit() for c in near), sum(c == "." for c in near),
        own.count(". ") - own.count(" . "), own.count("(at)") + own.count("[at]"), own.count("(dot)") + own.count("[dot]"),
    ]


class PiiModel(NamedTuple):
    """Boosted trees and, for each kind, the probability from which a candidate counts."""

    trees: BoostedTrees | None
    thresholds: dict[str, float]

    def spans(self, text: str) -> list[tuple[Span, bool]]:
        """All personal data in `text`, in order: strict matches, which always
        stay, and the surest candidates that overlap nothing found so far."""
        good, _ = strict_spans(text)
        found = [(s, True) for s in good]
        if self.trees is not None:
            held = _Held(good)
            sure: list[tuple[float, Span]] = []
            for block in batched((c for c in candidates(text) if not held.overlaps(c)), 10_000):
                chances = self.trees.probability(np.array([features(text, c) for c in block], float))
                sure += [(-p, c) for p, c in zip(chances, block) if p >= self.thresholds[c.kind]]
            taken: list[Span] = []  # in order, and apart from each other
            for _, c in sorted(sure):
                place = bisect_left(taken, (c.end,))
                if place == 0 or taken[place - 1].end <= c.start:
                    insort(taken, c)
            found += [(c, False) for c in taken]
        return sorted(found, key=lambda f: (f[0].start, KINDS.index(f[0].kind), f[0].end))


def disguised(text: str, address: Span) -> list[tuple[str, Span, bool]]:
    """`text` with a strict address disguised in every known way, and with its
    dots made ends of sentences, which leaves no address."""
    name, host = text[address.start : address.end].split("@")
    out = []
    for right, ways in ((True, _DISGUISES), (False, _SENTENCE_ENDS)):
        for at, dot in ways:
            own = name + at + host.replace(".", dot)
            changed = text[: address.start] + own + text[address.end :]
            out.append((changed, Span(address.start, address.start + len(own), "email"), right))
    return out


def _settled(text: str) -> Iterator[tuple[str, Span, int]]:
    """Candidates that strict patterns settle: right if they equal a match, wrong
    if they only overlap one or lie in text where none failed.  A disguised
    address is settled by no pattern, so examples of it are made from strict ones."""
    good, bad = strict_spans(text)
    right, held, failed = set(good), _Held(good), _Held(bad)
    for c in chain(candidates(text), good):
        if c in right or (held.overlaps(c) if c.kind == "email" else not failed.overlaps(c)):
            yield text, c, int(c in right)
    for address in good:
        if address.kind == "email":
            near = text[max(0, address.start - 3) : address.end + 3]
            start = min(3, address.start)
            own = Span(start, start + address.end - address.start, "email")
            for changed, span, fits in disguised(near, own):
                yield changed, span, int(fits)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each row of features occurs with each label."""
    for batch in batches:
        settled = ((*features(*c[:2]), c[2]) for text in str_values(batch.column("text")) for c in _settled(text))
        for block in batched(settled, 100_000):
            rows = Counter(block)
            columns = [
                pa.array([r[:-1] for r in rows], pa.list_(pa.float64())), pa.array([r[-1] for r in rows], pa.int32()),
                pa.array(rows.values(), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["features", "label", "n"])


def _calibrated(trees: BoostedTrees, aside: DataFrame, precision: float) -> dict[str, float]:
    """Each kind's lowest probability, in steps of 1 / _STEPS, from which at least `precision` of the examples are right."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("features"))
            step = np.floor(trees.probability(x) * _STEPS).astype(np.int32)
            columns = [pa.array(x[:, 0].astype(np.int32)), pa.array(step), batch.column("label"), batch.column("n")]
            yield pa.RecordBatch.from_arrays(columns, ["kind", "step", "label", "n"])

    placed = aside.select("features", "label", "n").mapInArrow(place, "kind int, step int, label int, n long")
    steps = placed.groupBy("kind", "step").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).toPandas()
    thresholds = {}
    for i, kind in enumerate(KINDS):
        own = steps[steps["kind"] == i].sort_values("step", ascending=False)
        sure = own["step"][own["right"].cumsum() >= precision * own["n"].cumsum()]
        thresholds[kind] = max(0.5, sure.min() / _STEPS) if len(sure) else 2.0
    return thresholds


def fit(documents: DataFrame, precision: float = 0.99) -> PiiModel:
    """Learn what personal data looks like from the strict matches of all documents.

    A third of the candidates calibrate the thresholds: each kind's lowest probability
    from which at least `precision` of them are right.  Without examples of
    both classes the model adds nothing.
    """
    seen = documents.select("text").mapInArrow(_examples, "features array<double>, label int, n long")
    counted = seen.groupBy("features", "label").agg(F.sum("n").alias("all"))
    third = F.floor((F.col("all") + F.pmod(F.xxhash64("features", "label"), F.lit(3))) / 3)
    split = counted.withColumn("aside", third).sortWithinPartitions("features", "label").checkpoint()
    rows, total = split.agg(F.count("*"), F.sum("all")).first()
    split = split.coalesce(min(documents.sparkSession.sparkContext.defaultParallelism, 1 + rows // _ROWS_PER_TASK))
    learned = split.withColumn("n", F.col("all") - F.col("aside")).where("n > 0")
    if (total or 0) < 12 or learned.agg(F.count_distinct("label")).first()[0] < 2:
        return PiiModel(None, dict.fromkeys(KINDS, 2.0))
    trees = BoostedTrees().fit(learned)
    return PiiModel(trees, _calibrated(trees, split.withColumn("n", F.col("aside")).where("n > 0"), precision))


def personal_data(text: Column, model: PiiModel) -> Column:
    """All spans of personal data in each text, in code points; null texts have none."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        found = [
            [{"kind": s.kind, "start": s.start, "end": s.end, "strict": strict} for s, strict in model.spans(t)]
            for at in range(0, len(texts), 512)
            for t in str_values(texts.slice(at, 512))
        ]
        return pa.array(found, pa.list_(kind))

    return find(text)


def redacted(text: Column, model: PiiModel) -> Column:
    """Each text with its personal data replaced by the kind in brackets, such as
    `[email]`; of overlapping spans the first names the whole stretch.  A null
    text stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else _redact(t, model) for t in texts.to_pylist()], pa.string())

    return redact(text)


def _redact(text: str, model: PiiModel) -> str:
    out, at = [], 0
    for span, _ in model.spans(text):
        if span.start >= at:
            out += [text[at : span.start], f"[{span.kind}]"]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the strict
    matches, and all spans as `kind:start:end`."""
    documents = read(spark, data_dir, "documents")
    found = documents.select("doc_id", personal_data(F.col("text"), fit(documents)).alias("found"))
    strict = F.filter("found", lambda s: s["strict"])
    counts = [_count(strict, kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
