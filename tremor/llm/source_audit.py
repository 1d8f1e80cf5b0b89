"""How far the sources of a language differ in their words.

Words are cut, encoded and counted by Arrow's own column functions inside each
task; only counts leave it.  They are merged by Spark and compared in shards of
the vocabulary, each a small matrix of words by sources.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.llm.common import read
from tremor.session import estimated_bytes

_BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_SCALE = 1_000_000_000
_HELD = 500_000  # distinct words and groups that a task counts before it passes them on
_SHARD_BYTES = 64 * 1024 * 1024  # of text for each shard of a language's vocabulary
_COUNTS = "lang string, source string, term string, n long, docs long"
_GROUP = ["lang", "source", "term"]


def _merged(parts: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(parts).group_by(_GROUP).aggregate([("n", "sum"), ("docs", "sum")])
    return found.rename_columns({"n_sum": "n", "docs_sum": "docs"})


def term_counts(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences of every term by language and source, and the documents that hold it."""
    texts = pc.ascii_lower(batch.column("text"))
    pieces = pc.split_pattern_regex(texts, pattern=_BETWEEN_TERMS)
    row, terms = pc.list_parent_indices(pieces), pc.list_flatten(pieces)
    held = pc.not_equal(terms, "")
    coded = terms.filter(held).dictionary_encode()
    once = pa.table({"row": row.filter(held), "code": coded.indices}).group_by(["row", "code"]).aggregate([([], "count_all")])
    own = pa.table({
        "lang": batch.column("lang").take(once["row"]), "source": batch.column("source").take(once["row"]),
        "code": once["code"], "n": once["count_all"],
    })
    own = own.group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ("n", "count")])
    words = coded.dictionary.take(own["code"].combine_chunks()).cast(pa.string())
    return pa.table({"lang": own["lang"], "source": own["source"], "term": words, "n": own["n_sum"], "docs": own["n_count"]})


def _count(batches):
    """Counts of a task's texts, merged for as long as they stay few."""
    held: list[pa.Table] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 1_000):
            held.append(term_counts(batch.slice(at, 1_000)))
            if sum(t.num_rows for t in held) > _HELD:
                held = [_merged(held)]
                if held[0].num_rows > _HELD // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from _merged(held).to_batches()


def shares(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)) in whole numbers, by long
    division in steps that stay within 64 bits."""
    left, whole = count + 2, total + 2 * terms
    out = np.zeros(np.broadcast(left, whole).shape, np.int64)
    for _ in range(3):
        left = left * 1_000
        out = out * 1_000 + left // whole
        left = left % whole
    return out + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """A term's part of the divergence of two sources."""
    return (p - q) ** 2 // (p + q)


def _compare(totals: dict[str, tuple[list[str], np.ndarray, int]], top: int):
    """Compare the sources of a language over one shard of its vocabulary: partial sums
    for every pair, and each source's own `top` terms."""

    def run(shard: pa.Table) -> pa.Table:
        lang = shard["lang"][0].as_py()
        sources, total, size = totals[lang]
        place = {s: i for i, s in enumerate(sources)}
        shard = shard.sort_by("term")
        coded = shard["term"].combine_chunks().dictionary_encode()
        row, terms = coded.indices.to_numpy(), coded.dictionary
        column = np.array([place[s] for s in shard["source"].to_pylist()], np.int64)
        n = shard["n"].to_numpy()
        sums = np.zeros((len(sources), len(sources)), np.int64)
        step = max(1, 2**20 // len(sources))
        best: list[list[tuple[int, str]]] = [[] for _ in sources]
        for at in range(0, len(terms), step):
            lo, hi = np.searchsorted(row, [at, at + step])
            count = np.zeros((min(step, len(terms) - at), len(sources)), np.int64)
            count[row[lo:hi] - at, column[lo:hi]] = n[lo:hi]
            p = shares(count, total, size)
            for i in range(len(sources)):
                sums[i, i + 1 :] += gap(p[:, i + 1 :], p[:, i : i + 1]).sum(0)
            q = shares(count.sum(1), total.sum(), size)[:, None]
            value = np.where((count > 0) & (p > q), gap(p, q), -1)
            for i in range(len(sources)):
                own = np.flatnonzero(value[:, i] >= 0)
                # Terms are in order, so a stable sort settles ties.
                own = own[np.argsort(-value[own, i], kind="stable")[:top]]
                found = [(-int(value[t, i]), terms[at + int(t)].as_py()) for t in own]
                best[i] = sorted(best[i] + found)[:top]
        sums += sums.T
        a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
        rows = [(sources[i], "pair", sources[j], int(sums[i, j])) for i, j in zip(a, b)]
        rows += [(sources[i], "term", term, -value) for i, own in enumerate(best) for value, term in own]
        names = ["source", "part", "item", "value"]
        table = pa.table({n: pa.array([r[k] for r in rows], pa.int64() if n == "value" else pa.string()) for k, n in enumerate(names)})
        return table.add_column(0, "lang", pa.array([lang] * len(rows), pa.string()))

    return run


def source_divergence(documents: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """For every source of a language its distance to each other source of that
    language (part `pair`), and the `top` terms it uses more than the language does
    (part `term`), ranked from 1.

    `documents` has `text`, `lang` and `source`, further columns are ignored; nulls
    are read as empty.  Terms are runs of letters and non-ASCII characters, of which
    only A to Z are lower-cased; a language keeps those in at least `min_documents`
    of its documents.  Repeated rows are documents of their own.  A source without
    terms is compared like any other.  Equal values rank by item.  No documents, or
    one source without terms, give no rows.

    Texts are counted where they are read, a million words at a time at most; the counts
    of a frequent word are added up in every task before they meet.  The names
    and totals of the sources are known to every task.  They are few against the
    result, which holds every pair of them.
    """
    clean = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    # Every shard returns a row for each pair of sources, so there are no more than the texts need.
    shards = (estimated_bytes(documents) or 0) // _SHARD_BYTES + 1
    counts = clean.mapInArrow(_count, _COUNTS).groupBy(*_GROUP).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    shard = F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int").alias("shard")

    def keep(own: pa.Table) -> pa.Table:
        docs = own.group_by("term").aggregate([("docs", "sum")])
        frequent = docs.filter(pc.greater_equal(docs["docs_sum"], min_documents))["term"]
        return own.filter(pc.is_in(own["term"], value_set=frequent.combine_chunks())).select(["lang", "shard", "source", "term", "n"])

    columns = "lang string, shard int, source string, term string, n long"
    kept = counts.select("*", shard).groupBy("lang", "shard").applyInArrow(keep, columns).checkpoint()
    groups = clean.select("lang", "source").distinct()
    sizes = kept.groupBy("lang").agg(F.count_distinct("term").alias("size"))
    known = groups.join(kept.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    known = known.join(sizes, "lang", "left").na.fill(0).checkpoint()
    totals: dict[str, tuple[list[str], np.ndarray, int]] = {}
    for r in known.orderBy("lang", "source").collect():
        sources, total, size = totals.get(r.lang, ([], np.empty(0, np.int64), r["size"]))
        totals[r.lang] = [*sources, r.source], np.append(total, r.n), size

    schema = "lang string, source string, part string, item string, value long"
    compared = kept.groupBy("lang", "shard").applyInArrow(_compare(totals, top), schema)
    others = known.select("lang", F.col("source").alias("item"))
    silent = known.filter("size = 0").select("lang", "source").join(others, "lang").filter("source <> item")
    silent = silent.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    added = compared.unionByName(silent).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = added.withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of all sources of the documents, language by language."""
    return source_divergence(read(spark, data_dir, "documents"))


SOURCE_AUDIT_SQL = r"""WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
uses AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
vocabulary AS (SELECT lang, term, count(*) AS q_count FROM uses GROUP BY 1, 2 HAVING count(DISTINCT doc) >= 10),
counts AS (SELECT lang, source, term, count(*) AS n FROM uses JOIN vocabulary USING (lang, term) GROUP BY 1, 2, 3),
groups AS (
  SELECT g.*, (SELECT count(*) FROM vocabulary v WHERE v.lang = g.lang) AS size,
    (SELECT coalesce(sum(n), 0) FROM counts c WHERE c.lang = g.lang AND c.source = g.source) AS total,
    (SELECT coalesce(sum(n), 0) FROM counts c WHERE c.lang = g.lang) AS lang_total
  FROM (SELECT DISTINCT lang, source FROM docs) g),
share AS (
  SELECT lang, source, term, coalesce(n, 0) AS n,
    1 + CAST(1000000000 AS HUGEINT) * (coalesce(n, 0) + 2) // (total + 2 * size) AS p,
    1 + CAST(1000000000 AS HUGEINT) * (q_count + 2) // (lang_total + 2 * size) AS q
  FROM groups JOIN vocabulary USING (lang) LEFT JOIN counts USING (lang, source, term)),
sums AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM share a JOIN share b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY 1, 2, 3),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM share WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10"""
