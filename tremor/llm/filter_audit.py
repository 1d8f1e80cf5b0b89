"""How quality filters work together: what each one removes in every order, and its fair share.

A document's outcome depends only on which filters it fails, so a corpus comes
down to one count for each set of failed filters.  From these follow the
removals of every coalition of filters; their differences are the steps of any
filter order, and a regression over them gives each filter's Shapley value.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremor.llm.common import read

FILTERS = "ABCDE"
_COPY = 1 << len(FILTERS) - 1  # set where a document fails the last filter, as a copy of an earlier one
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"


def failures(text: str) -> int:
    """The bit set of filters that a text fails on its own: too few words, too many
    repeated words, too many capitals, and a symbol of markup or code."""
    data = text.encode()
    words = data.split()  # bytes split at ASCII white space only
    failed = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * (len(data) - len(data.translate(None, _CAPITALS))) > 5 * len(text),
        len(data.translate(None, _SYMBOLS)) < len(data),
    )
    return sum(1 << i for i, fails in enumerate(failed) if fails)


@F.arrow_udf(T.IntegerType())
def _failures(texts: pa.Array) -> pa.Array:
    return pa.array([failures(t.as_py()) for t in texts], pa.int32())


def _solve(rows: list[list[Fraction]]) -> list[list[Fraction]]:
    """The right-hand sides of a regular linear system, solved exactly."""
    size = len(rows)
    for i in range(size):
        pivot = next(r for r in range(i, size) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[size:] for row in rows]


def shapley_weights(players: int) -> list[list[Fraction]]:
    """For each player, the weight of every coalition's worth in its Shapley value.

    The values minimise the squared error of an additive model of the worths,
    weighted by the Shapley kernel, on condition that they add up to the worth of
    all players.  The worths enter the normal equations linearly, so they are
    solved once for all of them, in rationals.  Coalitions are bit sets.
    """
    everyone = 2**players - 1
    has = lambda coalition, player: coalition >> player & 1
    weight = [Fraction(0)] * (everyone + 1)
    for c in range(1, everyone):
        size = c.bit_count()
        weight[c] = Fraction(players - 1, comb(players, size) * size * (players - size))
    rows = []
    for i in range(players):
        squares = [sum((w for c, w in enumerate(weight) if has(c, i) and has(c, j)), Fraction(0)) for j in range(players)]
        rows.append([*squares, Fraction(1), *(w * has(c, i) for c, w in enumerate(weight))])
    rows.append([Fraction(1)] * players + [Fraction(0)] + [Fraction(int(c == everyone)) for c in range(everyone + 1)])
    return _solve(rows)[:players]


def _outcomes(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones by `part` and `failed`, the bit set of failed filters.

    The copies of a text fail the same filters but the last, which only the copy
    with the smallest id passes.  So all documents are first counted as failing
    it, then one of each text is counted over to those that pass."""
    text = F.coalesce("text", F.lit(""))
    judged = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"),
        _failures(text).alias("own"), F.unhex(F.md5(text.cast("binary"))).alias("digest"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).cast("long").alias("good"),
        F.coalesce(F.max("toxic") == 1, F.lit(False)).cast("long").alias("toxic"),
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    rows = judged.join(marks, "doc_id", "left").select("part", "own", "digest", "doc_id", zero("good"), zero("toxic"))
    # One short row for each text; later steps start from it and read no text again.
    by_text = rows.groupBy("digest", "part", "own").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "good", "toxic")).alias("first"),
        F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"),
    ).checkpoint()
    first = by_text.groupBy("digest").agg(F.min(F.struct("first", "part", "own")).alias("f"))
    moved = first.select(
        F.col("f.part").alias("part"), F.col("f.own").alias("own"), "f.first.good", "f.first.toxic",
        F.explode(F.lit([-1, 1]).cast("array<long>")).alias("docs"),
    )
    passing = F.col("docs") > 0
    moved = moved.select(
        "part", F.when(passing, F.col("own")).otherwise(F.col("own") + _COPY).alias("failed"), "docs",
        (F.col("docs") * F.col("good")).alias("good"), (F.col("docs") * F.col("toxic")).alias("toxic"),
    )
    copies = by_text.select("part", (F.col("own") + _COPY).alias("failed"), "docs", "good", "toxic")
    every = copies.unionByName(moved)
    return every.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each source, every order of the five filters and each of its steps: the
    documents kept, removed there, failing but removed earlier, failing that filter
    alone, good and toxic ones removed there, and the filter's removals over all orders.

    `documents` has `doc_id`, `text` and `source`, `labels` has `doc_id`, `quality`
    and `toxic`; further columns are ignored.  A null text is empty and a null
    source is an empty name.  A document without a label, or with null ones, is
    neither good nor toxic; of several labels for one id the largest counts.  Of
    rows that share id and text one counts as the first.  Copies may be of any
    number: they are counted up in each task before they are shuffled.  Without
    documents there are no rows.
    """
    everyone = 2 ** len(FILTERS) - 1
    counts = ("docs", "good", "toxic")
    by_coalition = _outcomes(documents, labels).withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everyone))))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    removed = by_coalition.groupBy("part", "coalition").agg(
        F.sum("docs").alias("all"), *[F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in counts]
    )
    table = removed.groupBy("part").agg(  # 32 coalitions each
        F.max("all").alias("all"), F.array_sort(F.collect_list(F.struct("coalition", *counts))).alias("worths")
    )
    worths = table.select("part", "all", *[F.col("worths")[c].alias(c) for c in counts])
    # Over all orders, a filter's removals are whole multiples of the coalitions' worths.
    shares = [[int(w * factorial(len(FILTERS))) for w in own] for own in shapley_weights(len(FILTERS))]
    worths = worths.withColumn(
        "shapley", F.array(*[sum(s * F.get("docs", F.lit(c)) for c, s in enumerate(own) if s) for own in shares])
    )
    orders = F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " ")
    steps = worths.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    place = [F.instr("filter_order", name) for name in FILTERS]
    among = lambda reached: sum((F.when(reached(p), 1 << i).otherwise(0) for i, p in enumerate(place)), F.lit(0))
    steps = steps.withColumn("now", among(lambda p: p <= F.col("step"))).withColumn("own", among(lambda p: p == F.col("step")))
    worth = F.get
    here = lambda what: worth(what, F.col("now")) - worth(what, F.col("now") - F.col("own"))
    return steps.select(
        "part", "filter_order", "step",
        (F.col("all") - worth("docs", F.col("now"))).alias("kept"),
        here("docs").alias("removed"),
        (worth("docs", F.col("own")) - here("docs")).alias("redundant"),
        (worth("docs", F.lit(everyone)) - worth("docs", everyone - F.col("own"))).alias("unique_fails"),
        here("good").alias("good_lost"),
        here("toxic").alias("toxic_lost"),
        F.get("shapley", F.round(F.log2("own")).cast("int")).alias("shapley"),
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the five filters interact on the documents of every source."""
    return filter_interactions(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


# Every document goes through every order of the filters, one by one.
FILTER_AUDIT_SQL = r"""WITH RECURSIVE words AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
fails AS (
  SELECT doc_id, part, {
    'A': len(w) < 50,
    'B': 100 * len(list_distinct(w)) < 65 * len(w),
    'C': 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * len(text),
    'D': regexp_matches(text, '[#$%&*|]'),
    'E': doc_id > min(doc_id) OVER (PARTITION BY text)} AS f FROM words),
tests AS (
  SELECT doc_id, part, unnest(['A', 'B', 'C', 'D', 'E']) AS name, unnest([f.A, f.B, f.C, f.D, f.E]) AS failed FROM fails),
orders(o) AS (
  SELECT '' UNION ALL SELECT o || name FROM orders, (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS name)
  WHERE length(o) < 5 AND NOT contains(o, name)),
run AS (
  SELECT t.*, o, instr(o, name) AS step,
    min(CASE WHEN failed THEN instr(o, name) END) OVER (PARTITION BY doc_id, o) AS gone,
    count(*) FILTER (WHERE failed) OVER (PARTITION BY doc_id, o) AS times
  FROM tests t, orders WHERE length(o) = 5),
counts AS (
  SELECT part, o AS filter_order, step, name,
    count(*) FILTER (WHERE coalesce(gone, 6) > step) AS kept,
    count(*) FILTER (WHERE gone = step) AS removed,
    count(*) FILTER (WHERE failed AND gone < step) AS redundant,
    count(*) FILTER (WHERE failed AND times = 1) AS unique_fails,
    count(*) FILTER (WHERE gone = step AND quality = 1) AS good_lost,
    count(*) FILTER (WHERE gone = step AND toxic = 1) AS toxic_lost
  FROM run LEFT JOIN labels USING (doc_id) GROUP BY ALL)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
  CAST(sum(removed) OVER (PARTITION BY part, name) AS BIGINT) AS shapley
FROM counts"""
