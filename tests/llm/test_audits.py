"""The audits of sources and filters against SQL and a plain run over made-up documents."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import permutations

import duckdb
import pyarrow as pa
import pytest

from tests.oracle import normalized, spark_rows
from tremor.llm import filter_audit, source_audit

DOCUMENTS = "doc_id long, text string, lang string, source string, part string, failed long, n long"
LABELS = "doc_id long, quality int, toxic int, part string"


def rows():
    """Random words with nulls, copies, empty and long texts, and a source without terms."""
    rng = random.Random(3)
    words = ["Été", "über", "ONE", "two", "three-four", "a1b", "x&y", "Ȉ", "日本", "it's", "#", "6"]
    texts = [" ".join(rng.choices(words[: rng.randint(2, 12)], k=rng.randint(0, 90))) for _ in range(300)]
    texts += [None, "", " \t\n", texts[0], texts[0], "word\x1fword word " * 30, "long " * 20_000]
    docs = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "B", "ß", None])) for i, t in enumerate(texts)]
    docs += [(900, "1 2 3", "fr", "a"), (901, None, "fr", "b"), (902, "7", "en", "digits")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 300, 2)]
    return docs, labels


def tables(spark, docs, labels):
    """Further columns have names that the audits use themselves."""
    documents = spark.createDataFrame([(*d, "x", 1, 2) for d in docs], DOCUMENTS)
    return documents.repartition(4), spark.createDataFrame([(*r, "x") for r in labels], LABELS)


def by_sql(sql):
    docs, labels = rows()
    con = duckdb.connect()
    documents = pa.table(dict(zip(["doc_id", "text", "lang", "source"], map(list, zip(*docs)))))
    marks = pa.table(dict(zip(["doc_id", "quality", "toxic"], map(list, zip(*labels)))))
    con.register("documents", documents)
    con.register("labels", marks)
    return normalized(con.execute(sql).fetchall())


def test_sources_equal_sql(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "_HELD", 10)  # tasks pass their counts on again and again
    documents, _ = tables(spark, *rows())
    found = spark_rows(source_audit.source_divergence(documents))
    assert found == by_sql(source_audit.SOURCE_AUDIT_SQL)
    assert {r[2] for r in found} == {"pair", "term"}


def test_filters_equal_sql(spark):
    assert spark_rows(filter_audit.filter_interactions(*tables(spark, *rows()))) == by_sql(filter_audit.FILTER_AUDIT_SQL)


@pytest.mark.parametrize("audit", [source_audit.SOURCE_AUDIT_SQL, filter_audit.FILTER_AUDIT_SQL])
def test_stored_documents_equal_sql(spark, sf001, audit):
    job = source_audit.source_audit if audit is source_audit.SOURCE_AUDIT_SQL else filter_audit.filter_audit
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    assert spark_rows(job(spark, sf001)) == normalized(con.execute(audit).fetchall())


def test_no_documents_give_no_rows(spark):
    documents, labels = tables(spark, [], [])
    assert source_audit.source_divergence(documents).count() == 0
    assert filter_audit.filter_interactions(documents, labels).count() == 0


def test_shapley_weights_average_over_all_orders():
    rng = random.Random(1)
    worth = [0] + [rng.randint(0, 99) for _ in range(15)]
    for player, own in enumerate(filter_audit.shapley_weights(4)):
        added = []
        for order in permutations(range(4)):
            before = sum(1 << i for i in order[: order.index(player)])
            added.append(worth[before | 1 << player] - worth[before])
        assert sum(w * v for w, v in zip(own, worth)) == Fraction(sum(added), len(added))
